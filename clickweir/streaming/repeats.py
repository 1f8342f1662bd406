"""Deduplication of streaming events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR
from clickweir.operators.windows import tumbling_aggregate
from clickweir.streaming.job import EVENT_TIME


def deduplicate_per_window(
    events: DataFrame, columns: Sequence[str], size: timedelta = HOUR
) -> DataFrame:
    """Emit each distinct row of ``window_end`` and ``columns`` in the first batch that contains it.

    Requires update mode. ``dropDuplicates`` would shuffle every duplicate of an event to one task,
    whereas an aggregation combines them map-side. An event is new as long as all of its occurrences
    share the same batch timestamp.
    """
    timestamped = events.withColumn("batch_time", F.current_timestamp())
    aggregations = {"first_seen": F.min("batch_time"), "last_seen": F.max("batch_time")}
    aggregated = tumbling_aggregate(
        timestamped, columns, aggregations, size, EVENT_TIME
    )
    return aggregated.filter("first_seen = last_seen").select("window_end", *columns)
