"""Rank the most requested URLs over a ten-minute window that slides every five seconds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.time import MINUTE, SECOND, window_day
from clickweir.operators.ranking import LeaderboardFormat, top_n_by_frequency
from clickweir.operators.windows import SlidingWindow
from clickweir.plans.wording import URL_LEADERBOARD
from clickweir.sinks.console import print_reports
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.keyed import KeyedTableSpec
from clickweir.sources.lines import WEB_LOG
from clickweir.sources.streams import Source
from clickweir.storage import materialize, new_temp_path, scratch_scope
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.sliding import TriggeredWindows, on_closed_windows

LAST_TEN_MINUTES = SlidingWindow(10 * MINUTE, 5 * SECOND)
ALLOWED_LATENESS = 60 * SECOND

URL_RANKING = KeyedTableSpec(
    "ranking",
    "window_end timestamp, rank int, url string, cnt bigint",
    keys=("window_end", "rank"),
)
URL_REPORTS = KeyedTableSpec(
    "reports", "window_end timestamp, report string", keys=("window_end",)
)


def hot_urls(
    requests: DataFrame, window: SlidingWindow = LAST_TEN_MINUTES, top: int = 3
) -> DataFrame:
    """Return ``window_end``, ``rank``, ``url`` and ``cnt`` for each window's top URLs."""
    return top_n_by_frequency(requests, "url", window, top)


def stream_hot_urls(
    spark: SparkSession,
    source: Source,
    output: str,
    window: SlidingWindow = LAST_TEN_MINUTES,
    top: int = 3,
    lateness: timedelta = ALLOWED_LATENESS,
    leaderboard: LeaderboardFormat = URL_LEADERBOARD,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Upsert each closed window's top URLs into ``ranking`` and its report text into ``reports``.

    Late requests that arrive within ``lateness`` of a window closing cause it to be re-ranked
    from its full counts.
    """
    job = StreamJob("hot_urls", spark, source, output, options)
    ranking_table = URL_RANKING.open(spark, output)
    report_table = URL_REPORTS.open(spark, output)

    def publish(triggered: TriggeredWindows) -> None:
        ranking = materialize(triggered.top(top))
        reports = leaderboard.render(ranking, "url")
        ranking_table.upsert(ranking, triggered.batch_id)
        report_table.upsert(reports, triggered.batch_id)
        if options.console:
            print_reports(reports)

    on_closed_windows(job, job.read_lines(WEB_LOG), ["url"], window, publish, lateness)
    job.run()
    return ranking_table.read()


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most requested URLs per window in the archived web log."""
    return process_backlog(stream_hot_urls, spark, WEB_LOG.table, data_dir)


@scratch_scope()
def hot_urls_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    window: SlidingWindow = LAST_TEN_MINUTES,
    top: int = 3,
    landed: bool = False,
) -> DataFrame:
    """Backfill hot URLs from the archived web log for the windows that end within ``days``.

    If ``landed``, ``data_dir`` is an output of ``ingest_access_log`` and only the required day
    partitions are read.
    """
    requests = days.events(WEB_LOG.read(spark, data_dir, landed), before=window.size)
    ranking = hot_urls(requests, window, top)
    output = output or new_temp_path(spark, "hot_urls")
    return overwrite_day_partitions(
        ranking, output, window_day(), requests, days, window.size
    )


@scratch_scope()
def hot_urls_leaderboard_text(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    window: SlidingWindow = LAST_TEN_MINUTES,
    top: int = 3,
    leaderboard: LeaderboardFormat = URL_LEADERBOARD,
) -> DataFrame:
    """Write each window's rendered hot URL leaderboard, including all late requests."""
    requests = WEB_LOG.read(spark, data_dir)
    output = output or new_temp_path(spark, "url_reports")
    reports = leaderboard.render(hot_urls(requests, window, top), "url")
    return overwrite_day_partitions(
        reports, output, window_day(), requests, reach=window.size
    )
