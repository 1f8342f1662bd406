"""Detect late-arriving page views and reconcile the hourly counts that missed them."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR, MINUTE, SECOND, micros, utc_day, window_end
from clickweir.operators.arrival import ArrivalWatermark
from clickweir.plans.clickstream import page_views
from clickweir.sinks.days import overwrite_day_partitions
from clickweir.sinks.keyed import KeyedTableSpec, KeyedTable
from clickweir.sources.lines import CLICKSTREAM
from clickweir.storage import materialize, new_temp_path, scratch_scope
from clickweir.streaming.options import LIVE

CANDIDATE_DELAYS = (0 * SECOND, SECOND, MINUTE, 10 * MINUTE, HOUR, 12 * HOUR)

# Current counts per hour, alongside the original counts from the streaming jobs.
HOURLY_COUNTS = KeyedTableSpec(
    "hourly_counts",
    "window_end timestamp, live_pv bigint, live_uv bigint, pv bigint, uv bigint, repaired boolean",
    keys=("window_end",),
)


def late_views(events: DataFrame, delay: timedelta = LIVE.delay) -> DataFrame:
    """Return views that arrived after the ``watermark`` reached their ``window_end``.

    Events of any behavior advance the watermark.
    """
    views = page_views(events).select("seq", "user_id", "item_id", "ts")
    return ArrivalWatermark(events, delay).late_among(views)


@scratch_scope()
def late_page_views(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: timedelta = LIVE.delay,
) -> DataFrame:
    """Write the views that hourly jobs with this watermark delay would drop as late."""
    events = CLICKSTREAM.read(spark, data_dir)
    output = output or new_temp_path(spark, "late_views")
    return overwrite_day_partitions(
        late_views(events, delay), output, utc_day("ts"), events
    )


def count_dropped_views_per_delay(
    events: DataFrame, delays: Sequence[timedelta]
) -> DataFrame:
    """Count total ``views``, ``dropped`` views and affected hours for each watermark delay."""
    lateness = F.expr("unix_micros(watermark) - unix_micros(window_end) as overdue")
    late_counts = (
        late_views(events, timedelta(0)).groupBy("window_end", lateness).count()
    )
    return (
        page_views(events)
        .selectExpr("count(*) as views")
        .unionByName(late_counts, allowMissingColumns=True)
        .withColumn("delay", F.explode(F.lit(sorted(set(map(micros, delays))))))
        .groupBy((F.col("delay") / micros(SECOND)).alias("delay_s"))
        .agg(
            F.sum("views").alias("views"),
            F.expr("sum(if(overdue >= delay, count, 0)) as dropped"),
            F.expr(
                "count(distinct if(overdue >= delay, window_end, null)) as hours_affected"
            ),
        )
        .filter("views > 0")
    )


def watermark_delay_tradeoff(
    spark: SparkSession, data_dir: str, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the archived page views the hourly jobs would drop with each watermark delay."""
    return count_dropped_views_per_delay(
        materialize(CLICKSTREAM.read(spark, data_dir)), delays
    )


def hourly_counts(views: DataFrame) -> DataFrame:
    """Count page views (``pv``) and unique visitors (``uv``) per hour."""
    return views.groupBy(window_end("ts").alias("window_end")).agg(
        F.count("*").alias("pv"), F.count_distinct("user_id").alias("uv")
    )


def upsert_live_counts(table: KeyedTable, live_counts: DataFrame) -> None:
    """Upsert hourly ``pv`` and ``uv`` from the streaming jobs into the table."""
    updates = live_counts.selectExpr(
        "*", "pv as live_pv", "uv as live_uv", "false as repaired"
    )
    table.upsert(updates, table.next_batch_id())


def reconcile_counts(table: KeyedTable, archived_events: DataFrame) -> None:
    """Recompute hourly counts from the archived events and upsert only the hours that differ."""
    stored_counts = table.read().selectExpr(
        "window_end", "live_pv", "live_uv", "(pv, uv) as stored"
    )
    corrections = materialize(
        hourly_counts(page_views(archived_events))
        .join(stored_counts, "window_end", "left")
        .filter("stored is distinct from (pv, uv)")
        .fillna(0, ["live_pv", "live_uv"])
        .withColumn("repaired", F.expr("pv != live_pv"))
    )
    if not corrections.isEmpty():
        table.upsert(corrections, table.next_batch_id())


@scratch_scope()
def hourly_counts_repair(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    delay: timedelta = LIVE.delay,
) -> DataFrame:
    """Reconcile the stored hourly counts with the archive.

    A new table is first seeded with the counts a streaming run would have produced.
    """
    table = HOURLY_COUNTS.open(spark, output or new_temp_path(spark, "repair"))
    archived_events = CLICKSTREAM.read(spark, data_dir)
    if not table.next_batch_id():
        archived_events = materialize(archived_events)
        views = ArrivalWatermark(archived_events, delay).with_lateness(
            page_views(archived_events)
        )
        upsert_live_counts(table, hourly_counts(views.filter("not late")))
    reconcile_counts(table, archived_events)
    return table.read()
