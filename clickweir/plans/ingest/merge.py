"""Merge the web shop's raw clickstream into the event table populated by the app."""

from pyspark.sql import DataFrame, SparkSession

from clickweir import storage
from clickweir.functions.time import utc_day
from clickweir.sinks.quarantine import parse_and_quarantine
from clickweir.sinks.tables import insert_missing, read_table, replace_partitions
from clickweir.sources.lines import CLICKSTREAM
from clickweir.sources.tables import BEHAVIOR_EVENTS, BEHAVIOR_LINES


def merge_clickstream(lines: DataFrame, output: str, strict: bool = False) -> DataFrame:
    """Deduplicate events, insert new ones into the ``events`` table in ``output``, and return it.

    Only the day partitions present in the input are compared. The merge is insert-only and
    idempotent, so it can be rerun on all or part of the input after a failure at any point.
    """
    target_path = f"{output}/events"
    events = parse_and_quarantine(CLICKSTREAM, lines, f"{output}/quarantine", strict)
    deduplicated = _add_day_column(events.select(*CLICKSTREAM.columns).distinct())
    insert_missing(deduplicated, target_path, CLICKSTREAM.columns, partition="day")
    return read_table(lines.sparkSession, target_path, BEHAVIOR_EVENTS.schema)


def merge_behavior_table(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the clickstream topic into a table initialized from a copy of the stored events."""
    output = output or storage.new_temp_path(spark, "merged")
    if not storage.exists(spark, f"{output}/_copied"):
        stored_events = _add_day_column(BEHAVIOR_EVENTS.read(spark, data_dir))
        replace_partitions(stored_events, f"{output}/events", "day")
        storage.touch(spark, f"{output}/_copied")
    return merge_clickstream(BEHAVIOR_LINES.read(spark, data_dir), output, strict)


def _add_day_column(events: DataFrame) -> DataFrame:
    return events.withColumn("day", utc_day("ts"))
