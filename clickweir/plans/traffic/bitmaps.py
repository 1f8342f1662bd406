"""Unique visitor counts using fixed-size bitmaps: streaming, rollups and collision analysis."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.bitmap import Bitmap
from clickweir.functions.time import HOUR, utc_day, window_day
from clickweir.operators.distinct import merge_bitmaps, running_distinct, window_bitmaps
from clickweir.plans.clickstream import page_views
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.end_mark import drop_end_marker
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.repeats import deduplicate_per_window

VISITOR_BITMAP = Bitmap()

VISITOR_COUNTS = KeyedTableSpec(
    "count",
    "window_end timestamp, uv bigint",
    keys=("window_end",),
    combine={"uv": "sum"},
)


def stream_bitmap_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    size: timedelta = HOUR,
    bitmap: Bitmap = VISITOR_BITMAP,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Incrementally update each window's visitor count in the keyed table ``count``.

    A window's state holds only its set bits, so it is bounded by the bitmap size and is evicted
    when the window closes. Each batch increments the count by the number of newly set bits.
    """
    job = StreamJob("bitmap_visitors", spark, source, output, options)
    counts_table = VISITOR_COUNTS.open(spark, output)

    def upsert_counts(new_bits: DataFrame, batch_id: int) -> None:
        increments = (
            drop_end_marker(new_bits)
            .groupBy("window_end")
            .agg(F.count("*").alias("uv"))
        )
        increments = materialize(increments, spark) if options.console else increments
        counts_table.upsert(increments, batch_id)
        if options.console:
            job.show(
                "count", counts_table.read().join(increments, "window_end", "semi")
            )

    views = page_views(job.read_lines(CLICKSTREAM))
    bits = job.watermarked(views.select("ts", bitmap.bit("user_id").alias("bit")))
    job.for_each_batch(
        "bitmap",
        deduplicate_per_window(bits, ["bit"], size),
        upsert_counts,
        mode="update",
    )
    job.run()
    return counts_table.read()


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly unique visitors in the archived clickstream topic using a bitmap."""
    return process_backlog(stream_bitmap_visitors, spark, CLICKSTREAM.table, data_dir)


def running_bitmap_visitors(
    spark: SparkSession,
    data_dir: str,
    size: timedelta = HOUR,
    bitmap: Bitmap = VISITOR_BITMAP,
) -> DataFrame:
    """Return the window's running bitmap visitor count after each page view, in arrival order."""
    views = page_views(CLICKSTREAM.read(spark, data_dir)).withColumn(
        "bit", bitmap.bit("user_id")
    )
    return running_distinct(views, "bit", size, order=["seq"]).withColumnRenamed(
        "ids", "uv"
    )


def roll_up_bitmaps(hourly_bitmaps: DataFrame) -> DataFrame:
    """Compute ``uv_day`` and ``uv_7d`` for each day with a bitmap. Duplicates have no effect."""
    daily_bitmaps = merge_bitmaps(
        hourly_bitmaps.withColumn("day", window_day()), ["day"]
    )
    rolling_bitmaps = (
        daily_bitmaps.selectExpr("*", "explode(sequence(0, 6)) as age")
        .groupBy(F.date_add("day", "age").alias("day"), "word_no")
        .agg(
            F.expr("bit_or(if(age = 0, word, 0)) as of_day"),
            F.bit_or("word").alias("of_week"),
        )
    )
    counts = rolling_bitmaps.groupBy("day").agg(
        F.expr("sum(bit_count(of_day)) as uv_day"),
        F.expr("sum(bit_count(of_week)) as uv_7d"),
    )
    return counts.filter("uv_day > 0")


def visitor_bitmap_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    bitmap: Bitmap = VISITOR_BITMAP,
) -> DataFrame:
    """Write hourly bitmaps for a date range, then roll the table up to daily and 7-day counts."""
    events = days.events(BEHAVIOR_EVENTS.read(spark, data_dir))
    hourly_bitmaps = window_bitmaps(page_views(events), "user_id", bitmap)
    output = output or new_temp_path(spark, "bitmaps")
    return roll_up_bitmaps(
        overwrite_day_partitions(hourly_bitmaps, output, window_day(), events, days)
    )


def bitmap_losses(events: DataFrame, sizes_log2: Sequence[int]) -> DataFrame:
    """Count visitors lost to collisions per day and bitmap size (``2 ** size_log2`` bits)."""
    largest_bitmap = Bitmap(bits=2 ** max(sizes_log2))
    visitors = page_views(events, "user_id").select(
        utc_day("ts").alias("day"), "user_id"
    )
    return (
        visitors.distinct()
        .withColumn("bit", largest_bitmap.bit("user_id"))
        .withColumn("size_log2", F.explode(F.lit(sorted(set(sizes_log2)))))
        .groupBy("day", "size_log2", F.expr("bit % shiftleft(1L, size_log2)"))
        .agg(F.count("*").alias("users"))
        .groupBy("day", "size_log2")
        .agg(
            F.sum("users").alias("uv"),
            F.count("*").alias("bits_set"),
            F.expr("count_if(users > 1) as shared_bits"),
            F.expr("sum(users - 1) as lost"),
        )
    )


def visitor_bitmap_collisions(
    spark: SparkSession, data_dir: str, sizes_log2: Sequence[int] = (16, 20, 24, 27, 29)
) -> DataFrame:
    """Measure the daily visitor undercount for each bitmap size on the stored clickstream."""
    return bitmap_losses(BEHAVIOR_EVENTS.read(spark, data_dir), sizes_log2)
