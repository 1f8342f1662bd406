"""Hourly unique visitor counts: exact, approximate, sliding-window and running."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.sketches import hll_sketch
from clickweir.functions.time import HOUR, MINUTE
from clickweir.operators.distinct import (
    running_distinct,
    sliding_distinct,
    window_distinct,
)
from clickweir.operators.windows import SlidingWindow, tumbling_aggregate
from clickweir.plans.clickstream import is_view, page_views
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import EVENT_TIME, StreamJob
from clickweir.streaming.options import LIVE, StreamOptions

LAST_HOUR = SlidingWindow(HOUR, 5 * MINUTE)


def stream_unique_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    size: timedelta = HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each closed window's exact unique visitor count to ``uv``.

    Any event can advance the watermark and close a window, not just a page view.
    """
    job = StreamJob("unique_visitors", spark, source, output, options)
    events = job.read_lines(CLICKSTREAM).withColumn(
        "viewer", F.when(is_view(), F.col("user_id"))
    )
    visitors = window_distinct(
        job.watermarked(events), "viewer", size, EVENT_TIME
    ).filter("ids > 0")
    job.append_closed_windows("uv", visitors.withColumnRenamed("ids", "uv"))
    job.run()
    return job.result("uv", "window_end timestamp, uv bigint")


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly unique visitor counts from the archived clickstream topic."""
    return process_backlog(stream_unique_visitors, spark, CLICKSTREAM.table, data_dir)


def stream_estimated_visitors(
    spark: SparkSession,
    source: Source,
    output: str,
    size: timedelta = HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append page views and estimated visitors to ``uv``, using one HLL sketch per window."""
    job = StreamJob("estimated_visitors", spark, source, output, options)
    views = job.watermarked(page_views(job.read_lines(CLICKSTREAM)))
    metrics = {
        "pv": F.count("*"),
        "approx_uv": F.hll_sketch_estimate(hll_sketch("user_id")),
    }
    windows = tumbling_aggregate(views, [], metrics, size, EVENT_TIME)
    job.append_closed_windows("uv", windows.drop("window_start"))
    job.run()
    return job.result("uv", "window_end timestamp, pv bigint, approx_uv bigint")


def approx_unique_visitors_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly page views and estimated visitors from the archived clickstream topic."""
    return process_backlog(
        stream_estimated_visitors, spark, CLICKSTREAM.table, data_dir
    )


def running_unique_visitors(
    spark: SparkSession, data_dir: str, size: timedelta = HOUR
) -> DataFrame:
    """For each page view, return the exact running count of unique visitors in its window."""
    views = page_views(CLICKSTREAM.read(spark, data_dir))
    return running_distinct(views, "user_id", size).withColumnRenamed("ids", "uv")


def sliding_unique_visitors(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Count page views and exact unique visitors per sliding window of the stored clickstream."""
    views = page_views(BEHAVIOR_EVENTS.read(spark, data_dir))
    counts = sliding_distinct(views, [], "user_id", window)
    return counts.selectExpr("window_end", "cnt as pv", "ids as uv")
