"""Category reach and audience overlap, estimated from mergeable sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.sketches import hll_sketch, theta_sketch
from clickweir.functions.time import utc_day
from clickweir.operators.skew import get_parallelism
from clickweir.plans.clickstream import VIEW, page_views
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path


def build_daily_audience_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of viewers per category and day."""
    return (
        page_views(events, "user_id", "category_id")
        .groupBy("category_id", utc_day("ts").alias("day"))
        .agg(hll_sketch("user_id").alias("sketch"))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate each category's unique viewers per day, per week (starting Monday) and overall."""
    periods_sql = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', null)"
    return (
        sketches.selectExpr(
            "category_id", "sketch", f"{periods_sql} as (grain, period_start)"
        )
        .groupBy("category_id", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_uv"))
    )


def approx_category_reach(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
) -> DataFrame:
    """Write audience sketches for ``days`` and estimate category reach from the stored sketches."""
    events = days.events(BEHAVIOR_EVENTS.read(spark, data_dir))
    output = output or new_temp_path(spark, "audiences")
    return reach(
        overwrite_day_partitions(
            build_daily_audience_sketches(events), output, F.col("day"), events, days
        )
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the number of shared viewers for each pair of categories.

    Views are scanned once to build one sketch per category. Only the sketches are joined, so the
    join cost scales with the result size rather than with the number of users or views.
    """
    sketches = materialize(
        events.filter(f"behavior = '{VIEW}'")
        .filter(known("user_id", "category_id"))
        .groupBy("category_id")
        .agg(theta_sketch("user_id").alias("sketch"))
    )
    # Partition the self-join as a square grid: each cell joins a row bucket with a column bucket.
    num_buckets = math.isqrt(get_parallelism(events.sparkSession)) + 1
    bucket = f"pmod(hash(category_id), {num_buckets})"
    all_buckets = f"explode(sequence(0, {num_buckets - 1}))"
    left = sketches.selectExpr("*", bucket, all_buckets).toDF(
        "category_a", "sketch_a", "i", "j"
    )
    right = sketches.selectExpr("*", bucket, all_buckets).toDF(
        "category_b", "sketch_b", "j", "i"
    )
    joined = left.repartition(num_buckets**2, "i", "j").join(right, ["i", "j"])
    pairs = joined.filter("category_a < category_b")
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return pairs.select("category_a", "category_b", overlap.alias("approx_shared"))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the shared viewers for each pair of categories in the stored clickstream."""
    return estimate_audience_overlap(BEHAVIOR_EVENTS.read(spark, data_dir))
