"""Physical plan tests for column pruning, predicate and limit pushdown, and shuffle counts."""

from datetime import date

import pytest

from clickweir.plans.ads.quota import blacklist
from clickweir.plans.audience.visits import visits
from clickweir.plans.clickstream import page_views
from clickweir.plans.logins.pairs import failure_pairs
from clickweir.plans.logins.streaks import build_failure_streak_rule
from clickweir.plans.marketing.channels import channel_counts
from clickweir.sinks.days import DayRange
from clickweir.sources.tables import (
    AD_CLICK_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    MARKETING_EVENTS,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_pushes_down_filters_and_prunes_columns(spark, small_dir, plan_of):
    events_df = DayRange(first=date(2025, 3, 30)).events(
        BEHAVIOR_EVENTS.read(spark, small_dir)
    )
    plan = plan_of(page_views(events_df, "item_id").select("item_id"), "formatted")
    assert "GreaterThanOrEqual(ts," in plan and "EqualTo(behavior,pv)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan


@pytest.mark.parametrize(
    ("table", "job"),
    [
        (AD_CLICK_EVENTS, blacklist),
        (BEHAVIOR_EVENTS, visits),
        (LOGIN_EVENTS, failure_pairs),
        (LOGIN_EVENTS, lambda logins_df: build_failure_streak_rule().alerts(logins_df)),
    ],
)
def test_ordered_job_shuffles_once_without_hot_keys(
    spark, small_dir, plan_of, table, job
):
    assert plan_of(job(table.read(spark, small_dir))).count("Exchange") == 1


def test_blacklist_applies_window_group_limit_before_shuffle(spark, small_dir, plan_of):
    _, before_shuffle = plan_of(
        blacklist(AD_CLICK_EVENTS.read(spark, small_dir))
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_sliding_windows_preaggregate_without_exploding_events(
    spark, small_dir, plan_of
):
    plan = plan_of(channel_counts(MARKETING_EVENTS.read(spark, small_dir)))
    before_shuffle = plan.rpartition("Exchange")[2]
    assert "partial_count" in before_shuffle
    assert "Expand" not in before_shuffle and "Generate" not in before_shuffle


@pytest.mark.parametrize(
    ("table", "job"), [(BEHAVIOR_EVENTS, visits), (LOGIN_EVENTS, failure_pairs)]
)
def test_source_is_not_rescanned_after_splitting_hot_keys(
    spark, odd_dir, hot, table, job
):
    files = job(table.read(spark, odd_dir)).inputFiles()
    assert files and not any(table.name in file for file in files)
