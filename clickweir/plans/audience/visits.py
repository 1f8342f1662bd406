"""Sessionization of each user's clickstream."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import MINUTE
from clickweir.operators.patterns import with_session_start
from clickweir.operators.timeline import Timeline
from clickweir.plans.clickstream import behavior_counts
from clickweir.sources.tables import BEHAVIOR_EVENTS

SESSION_GAP = 30 * MINUTE


def visits(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row of activity counts per session. Inactivity longer than ``gap`` ends one."""
    order_cols = ["ts", "item_id", "behavior"]
    valid_events = events.filter(known("user_id", "ts")).selectExpr(
        "user_id", *order_cols, "1L as count"
    )
    timeline = Timeline.of(
        valid_events,
        ["user_id"],
        order_cols,
        merge_ties=lambda df: df.groupBy("user_id", *order_cols).count(),
    )
    return (
        with_session_start(timeline, gap)
        .groupBy("user_id", F.col("session_start").alias("first_ts"))
        .agg(
            F.max("ts").alias("last_ts"),
            F.sum("count").alias("events"),
            *behavior_counts(weight="count"),
            F.count_distinct("item_id").alias("distinct_items"),
        )
    )


def visitor_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the stored clickstream and count views, carts and purchases per session."""
    return visits(BEHAVIOR_EVENTS.read(spark, data_dir), gap)
