"""Tests that skew handling distributes hot keys across tasks without changing results."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickweir import settings
from clickweir.operators.skew import SaltedJoin
from clickweir.operators.timeline import Max, NearestNonNull, Timeline, Sum
from tests.support import rows

ROWS = 300_000


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE coalescing and auto-broadcast so small test data is planned like large data."""
    overrides = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings.applied(spark, overrides):
        yield


def events(spark, num_rows: int, hot_key: str = "0") -> DataFrame:
    """Generate skewed events where two thirds of the rows share one key and timestamp."""
    return spark.range(num_rows).selectExpr(
        f"if(id % 3 > 0, {hot_key}, id % 1000 + 1) as key",
        "timestamp_micros(if(id % 3 > 0, 1234567, hash(id))) as ts",
        "xxhash64(id) as seq",
        "if(hash(id) % 40 = 0, id, null) as value",
    )


def largest_task_share(df: DataFrame) -> float:
    by_partition = df.groupBy(F.spark_partition_id())
    partition_stats = by_partition.agg(F.count("*"), F.sum(F.hash("*"))).collect()
    sizes = [size for _, size, _ in partition_stats]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keys", [["key"], []])
def test_split_timeline_matches_native_window_functions(spark, hot, keys):
    events_df = events(spark, 3000, hot_key="null")
    value = F.col("value")
    timeline = (
        Timeline.of(events_df, keys)
        .before(last=NearestNonNull(value), highest=Max(value), total=Sum(value))
        .after(following=NearestNonNull(value))
    )
    window = Window.partitionBy(*keys).orderBy("ts", "seq")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = events_df.select(
        "*",
        F.last(value, ignorenulls=True).over(preceding_window),
        F.max(value).over(preceding_window),
        F.zeroifnull(F.sum(value).over(preceding_window)),
        F.first(value, ignorenulls=True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
    )
    assert rows(timeline.rows) == rows(expected_df)


def test_timeline_distributes_hot_key_with_identical_timestamps(
    spark, unmerged_partitions
):
    numbered_df = (
        Timeline.of(events(spark, ROWS), ["key"]).before(earlier=Sum(F.lit(1))).rows
    )
    assert largest_task_share(numbered_df) < 0.35


def test_timeline_distributes_hot_key_with_explicit_partition_count(spark):
    timeline = Timeline.of(events(spark, ROWS), ["key"]).in_tasks(23)
    numbered_df = timeline.before(earlier=Sum(F.lit(1))).rows
    assert numbered_df.rdd.getNumPartitions() == 23
    assert largest_task_share(numbered_df) < 0.35


def test_timeline_deduplicates_hot_key_before_sorting(spark):
    duplicates_df = events(spark, ROWS).select("key", "ts")
    timeline = Timeline.of(
        duplicates_df, ["key"], ["ts"], merge_ties=DataFrame.distinct
    )
    assert timeline.rows.filter("key = 0").count() == 1


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, hot, how):
    fact_df = events(spark, 3000)
    lookup_df = spark.range(0, 500, 2).selectExpr("id as key", "-id as note")
    assert rows(SaltedJoin(fact_df, ["key"]).join(lookup_df, how)) == rows(
        fact_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key(spark, unmerged_partitions):
    lookup_df = spark.range(2000).selectExpr("id as key", "-id as note")
    assert (
        largest_task_share(SaltedJoin(events(spark, ROWS), ["key"]).join(lookup_df))
        < 0.4
    )
