"""Validate raw lines, load them into typed tables and quarantine malformed records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from clickweir.functions.time import utc_day
from clickweir.sinks.quarantine import (
    build_quarantine_rows,
    get_provenance_columns,
    quarantine,
    parse_and_quarantine,
)
from clickweir.sinks.tables import insert_missing, read_table
from clickweir.sources.lines import (
    CLICKSTREAM,
    LINE_FEEDS,
    ORDER_FILES,
    WEB_LOG,
    LineFeed,
)
from clickweir.sources.text import read_text_lines
from clickweir.storage import new_temp_path, scratch_scope


@scratch_scope()
def land(
    feed: LineFeed, lines: DataFrame, output: str, strict: bool = False
) -> DataFrame:
    """Load lines into the ``events`` and ``quarantine`` tables in ``output``; return ``events``.

    Lines are keyed by ``seq`` or ``file_name``, so reruns are idempotent. If ``strict``, a
    malformed line fails the job with an error that identifies it, and nothing is loaded.
    """
    provenance_cols = get_provenance_columns(lines)
    events_path = f"{output}/events"
    events = parse_and_quarantine(feed, lines, f"{output}/quarantine", strict).select(
        *provenance_cols, *feed.columns
    )
    insert_missing(
        events.withColumn("day", utc_day("ts")),
        events_path,
        provenance_cols,
        partition="day",
    )
    return read_table(lines.sparkSession, events_path, events.schema)


def ingest_behavior_lines(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest the clickstream topic's messages as typed events."""
    lines = CLICKSTREAM.table.read(spark, data_dir)
    return land(
        CLICKSTREAM, lines, output or new_temp_path(spark, "clickstream"), strict
    )


def ingest_access_log(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Ingest the web log as typed requests, with both raw and timezone-adjusted timestamps."""
    lines = WEB_LOG.table.read(spark, data_dir)
    return land(WEB_LOG, lines, output or new_temp_path(spark, "requests"), strict)


def ingest_archived_order_lines(
    spark: SparkSession, data_dir: str, output: str, strict: bool = False
) -> DataFrame:
    """Ingest lines from the archived order files as typed order events."""
    return land(ORDER_FILES, ORDER_FILES.table.read(spark, data_dir), output, strict)


def quarantine_malformed_lines(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Ingest a folder of headerless order text files as typed order events."""
    return land(ORDER_FILES, read_text_lines(spark, folder), output, strict).drop(
        "file_name"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed lines from all raw feeds, each with a reason. Reruns are idempotent."""
    output = output or new_temp_path(spark, "quarantine")
    malformed_per_feed = (
        build_quarantine_rows(
            feed, feed.parse(feed.table.read(spark, data_dir).select("seq", "line"))
        )
        for feed in LINE_FEEDS
    )
    malformed = reduce(DataFrame.union, malformed_per_feed)
    quarantine(malformed, output)
    return read_table(spark, output, malformed.schema)
