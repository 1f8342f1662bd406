"""Rank the most viewed items over a one-hour window that slides every five minutes."""

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.time import HOUR, MINUTE, window_day
from clickweir.operators.ranking import LeaderboardFormat, top_n_by_frequency
from clickweir.operators.windows import SlidingWindow, window_count
from clickweir.plans.clickstream import page_views
from clickweir.plans.wording import ITEM_LEADERBOARD
from clickweir.sinks.console import print_reports
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.tables import append_batch
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.streams import Source
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path, scratch_scope
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.sliding import TriggeredWindows, on_closed_windows

LAST_HOUR = SlidingWindow(HOUR, 5 * MINUTE)


def hot_items(
    events: DataFrame, window: SlidingWindow = LAST_HOUR, top: int = 3
) -> DataFrame:
    """Return each window's most viewed items as ``window_end``, ``rank``, ``item_id``, ``cnt``."""
    return top_n_by_frequency(page_views(events), "item_id", window, top)


def stream_hot_items(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = LAST_HOUR,
    top: int = 3,
    leaderboard: LeaderboardFormat = ITEM_LEADERBOARD,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each closed window's top items to ``ranking`` and its leaderboard to ``reports``."""
    job = StreamJob("hot_items", spark, source, output, options)

    def publish_rankings(closed_windows: TriggeredWindows) -> None:
        ranking = materialize(closed_windows.top(top))
        reports = leaderboard.render(ranking, "item_id")
        append_batch(ranking, job.path("ranking"), closed_windows.batch_id)
        append_batch(reports, job.path("reports"), closed_windows.batch_id)
        if options.console:
            print_reports(reports)

    on_closed_windows(
        job,
        page_views(job.read_lines(CLICKSTREAM)),
        ["item_id"],
        window,
        publish_rankings,
    )
    job.run()
    return job.result(
        "ranking", "window_end timestamp, rank int, item_id bigint, cnt bigint"
    )


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per window in the archived clickstream topic."""
    return process_backlog(stream_hot_items, spark, CLICKSTREAM.table, data_dir)


@scratch_scope()
def hot_items_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    window: SlidingWindow = LAST_HOUR,
    top: int = 3,
) -> DataFrame:
    """Backfill hot items from the stored clickstream for windows that end within ``days``."""
    events = days.events(BEHAVIOR_EVENTS.read(spark, data_dir), before=window.size)
    ranking = hot_items(events, window, top)
    output = output or new_temp_path(spark, "hot_items")
    return overwrite_day_partitions(
        ranking, output, window_day(), events, days, window.size
    )


def item_window_counts(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Count views per item and sliding window in the stored clickstream, with no top-N limit."""
    views = page_views(BEHAVIOR_EVENTS.read(spark, data_dir), "item_id")
    return window_count(views, ["item_id"], window).drop("window_start")


@scratch_scope()
def hot_items_leaderboard_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: SlidingWindow = LAST_HOUR,
    top: int = 3,
    leaderboard: LeaderboardFormat = ITEM_LEADERBOARD,
) -> DataFrame:
    """Write the rendered hot item leaderboard for each window in the archived clickstream topic."""
    events = CLICKSTREAM.read(spark, data_dir)
    output = output or new_temp_path(spark, "item_reports")
    reports = leaderboard.render(hot_items(events, window, top), "item_id")
    return overwrite_day_partitions(
        reports, output, window_day(), events, reach=window.size
    )
