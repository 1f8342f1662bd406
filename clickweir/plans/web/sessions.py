"""Sessionize requests by IP address, recording each session's entry and exit URLs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import MINUTE, interval_text
from clickweir.sources.lines import WEB_LOG
from clickweir.sources.streams import Source
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import EVENT_TIME, StreamJob
from clickweir.streaming.options import LIVE, StreamOptions

SESSION_SCHEMA = (
    "ip string, first_ts timestamp, last_ts timestamp, requests bigint, "
    "entry_url string, exit_url string"
)


def stream_web_sessions(
    spark: SparkSession,
    source: Source,
    output: str,
    gap: timedelta = 30 * MINUTE,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each session to ``sessions`` once its IP has been inactive for more than ``gap``.

    An open session uses one state row, regardless of its number of requests.
    """
    job = StreamJob("web_sessions", spark, source, output, options)
    sessions = (
        job.watermarked(job.read_lines(WEB_LOG).select("seq", "ip", "ts", "url"))
        .groupBy("ip", F.session_window(EVENT_TIME, interval_text(gap)))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("requests"),
            F.expr("min(struct(ts, seq, url)).url as entry_url"),
            F.expr("max(struct(ts, seq, url)).url as exit_url"),
        )
    )
    job.append_closed_windows(
        "sessions", sessions.drop("session_window"), time="first_ts"
    )
    job.run()
    return job.result("sessions", SESSION_SCHEMA)


def web_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions of each IP address in the archived web log."""
    return process_backlog(stream_web_sessions, spark, WEB_LOG.table, data_dir)
