"""Streaming daily quotas, with usage tracked as a running count in Spark's state store.

Counts are pre-aggregated map-side, so a hot key shuffles only one row per task. A batch updates
only the keys it contains, and the watermark evicts each day's counts. Every micro-batch includes
its events and the updated totals for their keys, from which each event's ordinal is derived.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.functions.time import (
    DAY,
    interval_text,
    micros,
    add_duration,
    window_end,
)
from clickweir.operators.arrival import with_max_event_time
from clickweir.operators.quota import DailyQuota
from clickweir.operators.ranking import top_n
from clickweir.operators.timeline import EVENT_ORDER
from clickweir.storage import materialize
from clickweir.streaming.end_mark import END_MARKER_THRESHOLD_MICROS, drop_end_marker
from clickweir.streaming.job import EVENT_TIME, StreamJob


@dataclass(frozen=True)
class QuotaBatch:
    """A batch's input events (``arrived``) and the events that pass or alert (``admitted``).

    Both have a ``clock`` column: the watermark when the event arrived, initially null. ``now`` is
    the watermark at the end of the batch, in epoch microseconds. No admitted event is later.
    """

    batch_id: int
    now: int
    arrived: DataFrame
    admitted: DataFrame


def is_state_expired(retention: timedelta = timedelta(0)) -> Column:
    """Return whether the counts for an event's day had already expired when it arrived."""
    return (
        F.col("clock") >= add_duration(window_end("ts", DAY), retention)
    ).eqNullSafe(True)


def on_admitted(
    job: StreamJob,
    events: DataFrame,
    quota: DailyQuota,
    handler: Callable[[QuotaBatch], None],
    retention: timedelta = timedelta(0),
    by_arrival: bool = False,
) -> None:
    """Apply the quota to a stream, keeping each day's counts for ``retention`` after the day ends.

    Events are buffered for the job's watermark delay, then numbered in event-time order. A late
    event still gets the next number for its day until that day's state expires. With ``by_arrival``
    there is no buffering: events are numbered by ``seq``, and ``clock`` is updated after each one.
    """
    delay_micros = 0 if by_arrival else micros(job.options.delay)
    order_cols = ["seq"] if by_arrival else list(EVENT_ORDER)
    buffer_table = job.carried("waiting")
    stream = job.watermarked(quota.countable(events), retention)
    day_window = F.window(EVENT_TIME, interval_text(DAY))
    totals = (
        stream.groupBy(day_window, *quota.account)
        .agg(F.count("*").alias("total"))
        .drop("window")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = materialize(batch_df, job.spark)
        snapshot = buffer_table.contents(before=batch_id)
        ts_micros = F.unix_micros("ts")
        if (max_ts_micros := df.select(F.max(ts_micros)).first()[0]) is None:
            return
        prev_watermark = snapshot and snapshot.as_of
        watermark = (
            max(max_ts_micros - delay_micros, prev_watermark)
            if snapshot
            else max_ts_micros - delay_micros
        )
        input_events = drop_end_marker(df, "ts").drop("total")
        if by_arrival:
            input_events = materialize(
                with_max_event_time(input_events, prev_watermark)
            )
        else:
            input_events = input_events.withColumn(
                "clock", F.timestamp_micros(F.lit(prev_watermark).cast("long"))
            )
        queue = _build_admission_queue(
            input_events, df.filter("total is not null"), quota, order_cols
        )
        candidates = queue.withColumn("is_new", F.lit(True))
        if snapshot and snapshot.paths:
            weight = F.when(ts_micros > prev_watermark, F.col("weight")).otherwise(0)
            buffered_events = snapshot.rows(queue.schema).withColumn("weight", weight)
            candidates = candidates.unionByName(
                buffered_events, allowMissingColumns=True
            )
        candidates = materialize(_number_queued_events(candidates, quota, order_cols))
        # While a key has pending events, buffer its new arrivals too, as they hold its latest total.
        events_to_buffer = candidates.filter(
            f"is_new and unix_micros(last_ts) > {watermark}"
        ).select(queue.columns)
        buffer_table.append(
            batch_id,
            events_to_buffer,
            watermark,
            expires=min(watermark + delay_micros, END_MARKER_THRESHOLD_MICROS),
        )
        ready_events = candidates.filter(
            (ts_micros <= watermark) & ~is_state_expired(retention)
        ).select(*input_events.columns, "number")
        handler(
            QuotaBatch(batch_id, watermark, input_events, quota.judge(ready_events))
        )

    combined_df = stream.drop(EVENT_TIME).unionByName(totals, allowMissingColumns=True)
    job.for_each_batch("quota", combined_df, process_batch, mode="update")


def _build_admission_queue(
    events: DataFrame, totals: DataFrame, quota: DailyQuota, order_cols: list[str]
) -> DataFrame:
    """Return the events that may still be admitted, joined with their key's ``total``.

    Keys over the limit are truncated to ``quota.limit + 1`` events. The last one's ``weight``
    counts both itself and the dropped events.
    """
    counts = events.groupBy(*quota.account).agg(F.count("*").alias("size"))
    excess_counts = counts.filter(f"size > {quota.limit}").withColumn(
        "size", F.col("size") - quota.limit
    )
    return (
        top_n(events, quota.account, order_cols, quota.limit + 1)
        .join(totals.select(*quota.account, "total"), quota.account)
        .join(excess_counts, quota.account, "left")
        .withColumn("weight", F.expr(f"if(rank > {quota.limit}, size, 1)"))
        .drop("rank", "size")
    )


def _number_queued_events(
    queue: DataFrame, quota: DailyQuota, order_cols: list[str]
) -> DataFrame:
    """Number positive-weight events backwards from their key's total and add its ``last_ts``."""
    desc_window = Window.partitionBy(*quota.account).orderBy(*map(F.desc, order_cols))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ordinal = F.max("total").over(full_window) - cumulative_weight + 1
    last_ts = F.max("ts").over(full_window)
    return queue.withColumns({"number": ordinal, "last_ts": last_ts}).filter(
        "weight > 0"
    )
