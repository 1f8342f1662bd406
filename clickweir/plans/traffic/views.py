"""Hourly page view counts and generic windowed sums over any numeric column."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR
from clickweir.operators.windows import tumbling_aggregate, window_sum
from clickweir.plans.clickstream import is_view
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.sources.tables import EVENTS
from clickweir.streaming.archive import replay, process_backlog
from clickweir.streaming.job import EVENT_TIME, StreamJob
from clickweir.streaming.options import LIVE, StreamOptions


def stream_page_views(
    spark: SparkSession,
    source: Source,
    output: str,
    size: timedelta = HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each closed window's view count to ``pv``. Any event type advances the watermark."""
    job = StreamJob("page_views", spark, source, output, options)
    events = job.watermarked(job.read_lines(CLICKSTREAM))
    view_count = F.count_if(is_view())
    counts = tumbling_aggregate(events, [], {"pv": view_count}, size, EVENT_TIME)
    job.append_closed_windows("pv", counts.filter("pv > 0").drop("window_start"))
    job.run()
    return job.result("pv", "window_end timestamp, pv bigint")


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views per hour in the archived clickstream topic."""
    return process_backlog(stream_page_views, spark, CLICKSTREAM.table, data_dir)


def page_views_live_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive with the live watermark and count hourly views, dropping late arrivals."""
    return replay(stream_page_views, spark, CLICKSTREAM.table, data_dir, LIVE)


def event_value_window_sums(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("event_type",),
    value_col: str = "value",
    size: timedelta = HOUR,
    time_col: str = "ts",
) -> DataFrame:
    """Count generic events and sum ``value_col`` per window and key."""
    return window_sum(EVENTS.read(spark, data_dir), keys, value_col, size, time_col)
