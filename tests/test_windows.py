"""Tests comparing sliding counts, distinct counts and rankings with brute-force results."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from clickweir.functions.time import SECOND
from clickweir.operators.distinct import sliding_distinct
from clickweir.operators.ranking import LeaderboardFormat, top_n_by_frequency, top_n
from clickweir.operators.windows import SlidingWindow, trailing_count, window_count
from clickweir.plans.marketing.channels import channel_counts
from clickweir.plans.web.hot import hot_urls
from tests.support import at, make_dataframe, rows

parametrize_windows = pytest.mark.parametrize(
    ("size", "slide"), [(60, 5), (10, 10), (25, 7), (4, 9)]
)


@pytest.fixture(scope="module")
def events():
    rng, users = Random(1), [None, *range(9)]
    return [
        (int(rng.paretovariate(0.9)), rng.choice(users), rng.randint(-300, 700))
        for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, events):
    records = [(key, user, at(second)) for key, user, second in events]
    return make_dataframe(
        spark, "key bigint, user int, ts timestamp", [*records, (1, 1, None)]
    )


def collect_users_by_window(events, size, slide):
    users_by_window = defaultdict(list)
    for key, user, second in events:
        for start in range(second - second % slide, second - size, -slide):
            users_by_window[at(start), at(start + size), key].append(user)
    return users_by_window


@parametrize_windows
def test_sliding_counts(table, events, size, slide):
    expected = [
        (*group, len(users))
        for group, users in collect_users_by_window(events, size, slide).items()
    ]
    actual_df = window_count(
        table, ["key"], SlidingWindow(size * SECOND, slide * SECOND)
    )
    assert rows(actual_df) == sorted(expected)


@parametrize_windows
def test_sliding_distinct_counts(table, events, size, slide):
    expected = [
        (*group, len(users), len(set(users) - {None}))
        for group, users in collect_users_by_window(events, size, slide).items()
    ]
    actual_df = sliding_distinct(
        table, ["key"], "user", SlidingWindow(size * SECOND, slide * SECOND)
    )
    assert rows(actual_df) == sorted(expected)


@parametrize_windows
def test_pruning_infrequent_keys_preserves_ranking(table, events, hot, size, slide):
    candidates_by_window = defaultdict(list)
    for (_, end, key), users in collect_users_by_window(events, size, slide).items():
        candidates_by_window[end].append((-len(users), key))
    expected = [
        (end, rank, key, -negated_count)
        for end, candidates in candidates_by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(candidates)[:2], start=1)
    ]
    actual_df = top_n_by_frequency(
        table, "key", SlidingWindow(size * SECOND, slide * SECOND), n=2
    )
    assert rows(actual_df) == sorted(expected)


def test_trailing_counts_span_block_boundaries(table, events):
    counts = Counter((key, second) for key, _, second in events)
    expected = [
        (key, at(second), count, sum(counts[key, second - lag] for lag in range(3)))
        for (key, second), count in counts.items()
    ]
    assert rows(trailing_count(table, ["key"], 3 * SECOND)) == sorted(expected)


def test_top_n_above_spark_window_group_limit_threshold(spark):
    ranked_df = top_n(
        spark.range(5000).withColumn("group", F.lit(1)), ["group"], [F.desc("id")], 1200
    )
    assert rows(ranked_df.select("rank", "id")) == [
        (rank, 5000 - rank) for rank in range(1, 1201)
    ]


def test_channel_counts_include_install_in_360_windows_and_exclude_uninstall(spark):
    events = [("store", "install", at(5)), ("store", "uninstall", at(5))]
    counts_df = channel_counts(
        make_dataframe(spark, "channel string, behavior string, ts timestamp", events)
    )
    assert rows(counts_df.select("behavior", "cnt")) == [("install", 1)] * 360


def test_ranking_breaks_ties_by_url_ascending(spark):
    urls = ["/home"] * 4 + ["/sale", "/wish", "/logo.png", "/home"]
    requests_df = make_dataframe(
        spark, "url string, ts timestamp", zip(urls, map(at, range(3, 11)))
    )
    ranking = rows(hot_urls(requests_df))
    assert len(ranking) == 362
    assert [row[1:] for row in ranking if row[0] == at(15)] == [
        (1, "/home", 5),
        (2, "/logo.png", 1),
        (3, "/sale", 1),
    ]


def test_leaderboard_renders_with_configured_templates(spark):
    records = [(at(60), 2, "b", 4), (at(60), 1, "a", 9)]
    ranking_df = make_dataframe(
        spark, "window_end timestamp, rank int, key string, cnt bigint", records
    )
    formatter = LeaderboardFormat(
        "At {time}", "{position}. {key}: {count}", "--", first_position=0
    )
    assert rows(formatter.render(ranking_df, "key")) == [
        (at(60), "At 1970-01-01 00:01:00.0\n0. a: 9\n1. b: 4\n--")
    ]


def test_sliding_window_requires_positive_slide():
    with pytest.raises(ValueError, match="positive"):
        SlidingWindow(SECOND, 0 * SECOND)
