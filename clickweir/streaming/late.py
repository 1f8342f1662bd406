"""Capture late events that Spark's stateful operators drop for being behind the watermark.

Spark counts dropped events but does not expose them. To recover them, each micro-batch also
includes its input events and their timestamps after deduplication under the same watermark. Any
event before the earliest surviving timestamp was dropped. This relies on Spark's own late-data
filter, so it works for any number of sources and across restarts, at the cost of two extra scans of
each batch's input.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import interval_text
from clickweir.storage import materialize
from clickweir.streaming.job import EVENT_TIME, BatchHandler, StreamJob
from clickweir.streaming.options import FOREVER


def on_finalized_rows(
    job: StreamJob,
    query_name: str,
    events: DataFrame,
    aggregated_df: DataFrame,
    handler: BatchHandler,
    period: timedelta | None = None,
) -> None:
    """Materialize each batch's finalized rows for ``handler`` and route late events to ``late``.

    ``aggregated_df`` aggregates the watermarked ``events``. It drops events at or behind the
    watermark or, if ``period`` is set, those whose period has closed. A backlog has no late events.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(materialize(batch_df, job.spark), batch_id)

    def process_batch_with_late_events(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df, job.spark)
        min_event_time, open_from = df.select(F.min("time"), F.min("open_from")).first()
        if min_event_time is not None and (
            open_from is None or min_event_time < open_from
        ):
            is_late = df.time.isNotNull() if open_from is None else df.time < open_from
            job.emit_late(
                df.filter(is_late).select("event.*").drop(EVENT_TIME), batch_id
            )
        handler(df.filter("released is not null").select("released.*"), batch_id)

    if job.options.delay >= FOREVER:
        job.for_each_batch(query_name, aggregated_df, process_batch)
        return
    input_events = events.select(
        F.struct("*").alias("event"), F.unix_micros(EVENT_TIME).alias("time")
    )
    combined_df = (
        aggregated_df.select(F.struct("*").alias("released"))
        .unionByName(input_events, allowMissingColumns=True)
        .unionByName(_get_open_periods(events, period), allowMissingColumns=True)
    )
    job.for_each_batch(query_name, combined_df, process_batch_with_late_events)


def _get_open_periods(events: DataFrame, period: timedelta | None) -> DataFrame:
    """Return a batch's event times or period starts that Spark still accepts, as ``open_from``."""
    time_key = (
        F.window(EVENT_TIME, interval_text(period)) if period else F.col(EVENT_TIME)
    )
    # Include the batch timestamp in the key to avoid deduplicating across micro-batches.
    deduplicated_df = events.select(
        time_key, F.current_timestamp().alias("batch")
    ).dropDuplicates()
    return deduplicated_df.select(
        F.unix_micros("window.start" if period else EVENT_TIME).alias("open_from")
    )
