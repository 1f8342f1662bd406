"""Tests for model quality on holdout data, data leakage and edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickweir.definitions import load_definition
from clickweir.plans.ads.fraud import click_fraud_classifier, score_clickers
from clickweir.plans.audience.segments import visitor_segments
from clickweir.plans.carts.propensity import cart_purchase_propensity, score_carts
from clickweir.plans.items.recommendations import item_recommendations
from clickweir.plans.logins.anomalies import (
    compute_anomaly_scores,
    login_anomaly_scores,
)
from clickweir.plans.traffic.forecast import forecast_last_day, page_view_forecast
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import (
    AD_CLICK_EVENTS,
    AD_USER_LABELS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
)
from tests.support import MIDNIGHT, at, make_dataframe, query_duckdb, rows

VIEWS_SUBQUERY = f"({load_definition('stored_views')})"


def area_under_roc(labeled_scores) -> float:
    positives, negatives = (
        np.array([score for score, label in labeled_scores if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def stored(spark, output_dir, name):
    (path,) = output_dir.glob(f"*/{name}")
    return rows(spark.read.parquet(str(path)))


def test_fraud_model_meets_holdout_auc_without_label_leakage(
    spark, medium_dir, tmp_path
):
    actual = rows(click_fraud_classifier(spark, medium_dir, str(tmp_path)))
    click_counts_sql = "SELECT user_id, count(*) FROM ad_click_events WHERE user_id IS NOT NULL GROUP BY 1"
    assert [row[:2] for row in actual] == sorted(
        query_duckdb(medium_dir, click_counts_sql)
    )
    holdout_labels = dict(
        query_duckdb(
            medium_dir, "SELECT user_id, is_fraud FROM ad_user_labels WHERE holdout"
        )
    )
    auc = area_under_roc(
        [(score, holdout_labels.get(user)) for user, _, score in actual]
    )
    assert auc >= 0.88
    assert dict(stored(spark, tmp_path, "quality"))["area_under_roc"] == pytest.approx(
        auc
    )
    assert list(tmp_path.glob("*/model/metadata"))

    clicks_df, labels_df = (
        t.read(spark, medium_dir) for t in (AD_CLICK_EVENTS, AD_USER_LABELS)
    )
    flipped_labels_df = labels_df.withColumn("is_fraud", F.expr("is_fraud != holdout"))
    rescored_df = score_clickers(
        clicks_df, flipped_labels_df, RunFolder(spark, str(tmp_path))
    )
    assert [row[2] for row in rows(rescored_df)] == pytest.approx(
        [row[2] for row in actual], abs=1e-12
    )


def test_fraud_scores_are_constant_with_single_class_labels(spark, odd_dir, tmp_path):
    labels_df = AD_USER_LABELS.read(spark, odd_dir).filter("is_fraud is not false")
    clicks_df = AD_CLICK_EVENTS.read(spark, odd_dir)
    scores_df = score_clickers(clicks_df, labels_df, RunFolder(spark, str(tmp_path)))
    assert len({score for _, _, score in rows(scores_df)}) == 1


def test_cart_model_meets_test_week_auc_without_temporal_leakage(
    spark, medium_dir, tmp_path
):
    actual = rows(cart_purchase_propensity(spark, medium_dir, str(tmp_path)))
    abandoned_carts = query_duckdb(medium_dir, load_definition("unbought_carts"))
    test_week_carts = [
        cart[:3] for cart in abandoned_carts if cart[2] >= at(MIDNIGHT - 6 * 86_400)
    ]
    assert [row[:3] for row in actual if not row[3]] == sorted(test_week_carts)
    assert (
        area_under_roc([(score, purchased) for *_, purchased, score in actual]) >= 0.56
    )
    assert list(tmp_path.glob("*/model/metadata"))

    cutoff = MIDNIGHT - 3 * 86_400
    only_carts_after_cutoff = f"behavior = 'cart' or bigint(ts) < {cutoff}"
    events_df = BEHAVIOR_EVENTS.read(spark, medium_dir).filter(only_carts_after_cutoff)
    rescored = rows(score_carts(events_df, RunFolder(spark, str(tmp_path))))
    scores_before, scores_after = (
        [row[4] for row in scored if row[2] <= at(cutoff)]
        for scored in (actual, rescored)
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_recommendations_exclude_seen_items_and_beat_popularity_baseline(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_dir":
        request.getfixturevalue("hot")
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recommendations = defaultdict(list)
    views_sql = f"""SELECT user_id, item_id, day >= max(day) OVER () - 6 FROM {VIEWS_SUBQUERY}
                WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""
    for user, item, is_holdout in query_duckdb(data_dir, views_sql):
        (holdout_items if is_holdout else train_items)[user].add(item)
    for user, rank, item in rows(item_recommendations(spark, data_dir, str(tmp_path))):
        recommendations[user].append(item)
        assert rank == len(recommendations[user])
    viewer_counts = Counter(item for items in train_items.values() for item in items)
    items_by_popularity = sorted(
        viewer_counts, key=lambda item: (-viewer_counts[item], item)
    )
    unseen_items = {
        user: [item for item in items_by_popularity if item not in train_items[user]]
        for user in train_items
    }
    assert recommendations.keys() <= train_items.keys()
    for user in train_items:
        assert len(recommendations[user]) == len(unseen_items[user][:10])
        assert len(recommendations[user]) == len(
            set(recommendations[user]) & set(unseen_items[user])
        )
    if tables == "medium_dir":
        returning_users = train_items.keys() & holdout_items.keys()
        hit_rate, baseline_hit_rate = (
            np.mean(
                [
                    bool(holdout_items[user] & set(rankings[user][:10]))
                    for user in returning_users
                ]
            )
            for rankings in (recommendations, unseen_items)
        )
        assert hit_rate > baseline_hit_rate
        metrics = dict(stored(spark, tmp_path, "quality"))
        assert metrics == pytest.approx(
            {"hit_rate": hit_rate, "popular_hit_rate": baseline_hit_rate}
        )


def test_forecast_beats_prior_week_mean_without_target_leakage(spark, medium_dir):
    forecasts = rows(page_view_forecast(spark, medium_dir))
    hourly_counts_sql = (
        f"SELECT category_id, window_end, count(*) FROM {VIEWS_SUBQUERY} GROUP BY ALL"
    )
    hourly_counts = query_duckdb(medium_dir, hourly_counts_sql)
    observed_views, mean_views = Counter(), Counter()
    for category, end, views in hourly_counts:
        observed_views[category, end] = views
        mean_views[category] += (
            views / 168 * (timedelta(0) <= at(MIDNIGHT) - end < timedelta(days=7))
        )
    window_ends = [at(MIDNIGHT + 3600 * hour) for hour in range(1, 25)]
    expected_keys = [
        (category, end)
        for category in sorted(mean_views.keys() - {None})
        for end in window_ends
    ]
    assert [(c, end, views) for c, end, _, views in forecasts] == [
        (*key, observed_views[key]) for key in expected_keys
    ]
    squared_error = sum((forecast - views) ** 2 for _, _, forecast, views in forecasts)
    assert squared_error < sum(
        (mean_views[category] - views) ** 2 for category, _, _, views in forecasts
    )

    events_df = BEHAVIOR_EVENTS.read(spark, medium_dir)
    rerun_df = forecast_last_day(
        events_df.union(events_df.filter(f"bigint(ts) >= {MIDNIGHT}"))
    )
    assert [row[2] for row in rows(rerun_df)] == pytest.approx(
        [row[2] for row in forecasts]
    )


def test_forecast_is_finite_with_single_old_view(spark):
    events = [(1, 1, 7, "pv", at(0)), (1, 1, 8, "pv", at(MIDNIGHT))]
    forecasts = rows(
        forecast_last_day(make_dataframe(spark, BEHAVIOR_EVENTS.schema, events))
    )
    assert len(forecasts) == 24
    assert all(
        category == 7 and 0 <= forecast < math.inf
        for category, _, forecast, _ in forecasts
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_segments_explain_most_feature_variance(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    actual = rows(visitor_segments(spark, data_dir, str(tmp_path)))
    features_sql = f"""
        SELECT user_id, count(*) FILTER (behavior = 'pv'), count(*) FILTER (behavior = 'cart'),
               count(*) FILTER (behavior = 'buy'), count(DISTINCT ts::DATE)
        FROM ({load_definition("stored_clickstream")})
        WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""
    assert [row[:5] for row in actual] == sorted(query_duckdb(data_dir, features_sql))
    features = np.log1p([row[1:5] for row in actual])
    segments = np.array([row[5] for row in actual])
    clusters = [features[segments == segment] for segment in range(5)]
    within_cluster_sse = sum(
        len(cluster) * cluster.var(axis=0).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.32 * len(features) * features.var(axis=0).sum()
    expected_summary = [
        (segment, len(cluster), *cluster.mean(axis=0))
        for segment, cluster in enumerate(clusters)
    ]
    assert np.allclose(stored(spark, tmp_path, "segments"), expected_summary)


def test_anomaly_scores_match_sequential_reference(spark, odd_dir, hot):
    expected, history = {}, defaultdict(list)
    logins_sql = f"""SELECT seq, user_id, ip, hour(ts) // 4, event_type = 'success'
                  FROM ({load_definition("sign_ins")}) ORDER BY ts, seq"""
    for seq, user, ip, hour_bucket, succeeded in query_duckdb(odd_dir, logins_sql):
        attempt_count, successes = len(history[user]), [
            attempt for attempt in history[user] if attempt[2]
        ]
        known_ips = {attempt[0] for attempt in successes}
        probability = (sum(attempt[1] == hour_bucket for attempt in successes) + 1) / (
            len(successes) + 6
        )
        probability *= (
            1 if ip in known_ips else (len(known_ips) + 0.5) / (len(successes) + 1)
        )
        probability *= (
            1
            if succeeded
            else (attempt_count - len(successes) + 1) / (attempt_count + 5)
        )
        expected[seq] = -math.log2(probability)
        history[user].append((ip, hour_bucket, succeeded))
    scores_df = login_anomaly_scores(spark, odd_dir).select("seq", "score")
    assert dict(rows(scores_df)) == pytest.approx(expected)


def test_night_takeover_from_new_ip_scores_above_all_normal_logins(spark):
    # The account and its IP addresses are synthetic.
    normal_attempts = [
        ("192.0.2.1", "success", at(86_400 * day + 36_000)) for day in range(30)
    ]
    attack_attempts = [
        ("203.0.113.9", event_type, at(86_400 * 31))
        for event_type in ["fail"] * 20 + ["success"]
    ]
    logins = [
        (seq, 1, *attempt)
        for seq, attempt in enumerate(normal_attempts + attack_attempts)
    ]
    scores = [
        row[-1]
        for row in rows(
            compute_anomaly_scores(make_dataframe(spark, LOGIN_EVENTS.schema, logins))
        )
    ]
    assert min(scores[30:]) > max(scores[:30])


def test_anomaly_scores_meet_holdout_auc(spark, medium_dir):
    labels_path = f"'{medium_dir}/login_attempt_labels.parquet'"
    holdout_labels = query_duckdb(
        medium_dir, f"SELECT seq, is_attack FROM {labels_path} WHERE holdout"
    )
    scores = dict(rows(login_anomaly_scores(spark, medium_dir).select("seq", "score")))
    assert (
        area_under_roc(
            [
                (scores[seq], is_attack)
                for seq, is_attack in holdout_labels
                if seq in scores
            ]
        )
        > 0.7
    )
