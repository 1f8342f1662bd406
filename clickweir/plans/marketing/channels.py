"""Marketing event counts by channel and behavior over a sliding hour, and per-channel funnels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import HOUR, SECOND, window_day
from clickweir.operators.patterns import funnel_counts, funnel_depth
from clickweir.operators.windows import SlidingWindow, window_count
from clickweir.plans.marketing import FUNNEL_STEPS, UNINSTALL
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sources.streams import Source
from clickweir.sources.tables import MARKETING_EVENTS
from clickweir.storage import new_temp_path
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.sliding import TriggeredWindows, on_closed_windows

LAST_HOUR = SlidingWindow(HOUR, 10 * SECOND)
COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, channel string, behavior string, cnt bigint"

_KEYS = ("channel", "behavior")


def exclude_uninstalls(events: DataFrame) -> DataFrame:
    """Filter out uninstall events, keeping rows with a null behavior."""
    return events.filter(~F.col("behavior").eqNullSafe(UNINSTALL))


def channel_counts(events: DataFrame, window: SlidingWindow = LAST_HOUR) -> DataFrame:
    """Count events (``cnt``) per sliding window, channel and behavior, excluding uninstalls."""
    return window_count(exclude_uninstalls(events), _KEYS, window)


def stream_channel_counts(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = LAST_HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each closed window's counts per channel and behavior to ``counts``."""
    job = StreamJob("channel_counts", spark, source, output, options)

    def emit_counts(closed_windows: TriggeredWindows) -> None:
        job.emit("counts", closed_windows.counts(), closed_windows.batch_id)

    on_closed_windows(
        job, exclude_uninstalls(job.read(MARKETING_EVENTS)), _KEYS, window, emit_counts
    )
    job.run()
    return job.result("counts", COUNTS_SCHEMA)


def channel_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored events and return sliding-window counts per channel and behavior."""
    return process_backlog(stream_channel_counts, spark, MARKETING_EVENTS, data_dir)


def channel_counts_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    window: SlidingWindow = LAST_HOUR,
) -> DataFrame:
    """Backfill counts per channel and behavior for windows ending in the given date range."""
    events = days.events(MARKETING_EVENTS.read(spark, data_dir), before=window.size)
    counts = channel_counts(events, window)
    output = output or new_temp_path(spark, "channel_counts")
    return overwrite_day_partitions(
        counts, output, window_day(), events, days, window.size
    )


def compute_channel_funnel(events: DataFrame) -> DataFrame:
    """Count users per channel at each ordered funnel step: click, download, install, uninstall."""
    valid_events = events.filter(known("user_id", "ts"))
    depths = funnel_depth(
        valid_events, ["channel", "user_id"], "behavior", FUNNEL_STEPS
    )
    return funnel_counts(
        depths, "channel", ["clicked", "downloaded", "installed", "uninstalled"]
    )


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's click-to-uninstall funnel from the stored marketing events."""
    return compute_channel_funnel(MARKETING_EVENTS.read(spark, data_dir))
