"""Streaming failure streak detection, processing attempts in event-time or arrival order.

Each batch runs through the batch operator, which splits hot accounts. Updated counters and timers
are appended to a state table, where the latest row per key is current. Other keys are not written.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import add_duration
from clickweir.operators.arrival import with_max_event_time
from clickweir.operators.streaks import StreakRule
from clickweir.storage import materialize
from clickweir.streaming.end_mark import END_MARKER_THRESHOLD_MICROS, drop_end_marker
from clickweir.streaming.job import EVENT_TIME, BatchHandler, StreamJob
from clickweir.streaming.late import on_finalized_rows
from clickweir.streaming.options import FOREVER
from clickweir.streaming.periods import Periods


def on_streaks(
    job: StreamJob, events: DataFrame, rule: StreakRule, handler: BatchHandler
) -> None:
    """Call ``handler`` with the rule's alerts. Events for any key advance time and fire timers.

    Events are buffered in Spark's state store until the watermark closes their period; later
    arrivals go to the ``late`` output. To fire timers even when no event follows, a failure also
    adds a null placeholder row to each period up to the one in which its timer would be due.
    """
    periods = Periods.of(job.options, rule.delay)
    columns = events.columns
    is_event_period = F.col("window.end") <= add_duration(EVENT_TIME, periods.length)
    watermarked = job.watermarked(events)
    buffered = (
        watermarked.select("*", periods.window())
        .filter(is_event_period | rule.is_failure)
        .select(
            "window",
            *(F.when(is_event_period, F.col(name)).alias(name) for name in columns),
        )
        .groupBy("window", *columns)
        .count()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (period_end := _latest(batch_df, "end")) is not None:
            # A backlog is only flushed at the end of the stream.
            now = (
                END_MARKER_THRESHOLD_MICROS
                if job.options.delay >= FOREVER
                else period_end - 1
            )
            handler(
                _advance_streak_state(
                    job, rule, drop_end_marker(batch_df, "ts"), now, batch_id
                ),
                batch_id,
            )

    on_finalized_rows(
        job,
        "ordered",
        watermarked,
        buffered.select("window.end", *columns),
        process_batch,
        periods.length,
    )


def on_streaks_by_arrival(
    job: StreamJob, events: DataFrame, rule: StreakRule, handler: BatchHandler
) -> None:
    """Like ``on_streaks``, but process every event on arrival, regardless of lateness."""
    rule = replace(rule, by_arrival=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_events = materialize(batch_df, job.spark)
        state = job.carried("streaks").contents(batch_id)
        if (now := _latest(batch_events, "ts")) is not None:
            timestamped = materialize(
                with_max_event_time(
                    drop_end_marker(batch_events, "ts"), state and state.as_of
                )
            )
            now = max(now, state.as_of) if state else now
            handler(
                _advance_streak_state(job, rule, timestamped, now, batch_id), batch_id
            )

    job.for_each_batch(
        "arrivals", job.with_end_mark(events.dropna(subset=rule.key)), process_batch
    )


def _latest(df: DataFrame, time_column: str) -> int | None:
    return df.select(F.unix_micros(F.max(time_column))).first()[0]


def _advance_streak_state(
    job: StreamJob, rule: StreakRule, events: DataFrame, now: int, batch_id: int
) -> DataFrame:
    """Return alerts for keys with new events or due timers, and persist their updated state.

    A key with a zero counter and no timer gets a tombstone (a row with empty ``moments``) and is
    dropped at the next full compaction. All state expires at the end of the stream.
    """
    state_table = job.carried("streaks")
    key = rule.key
    pending = None

    def get_latest_states(df: DataFrame, drop_tombstones: bool = True) -> DataFrame:
        latest_state = F.max(F.struct("batch_id", "next_due", "moments")).alias("state")
        states = df.groupBy(key).agg(latest_state).select(key, "state.*")
        return states.filter("size(moments) > 0") if drop_tombstones else states

    if (state := state_table.contents(before=batch_id)) and state.paths:
        stored_states = job.spark.read.parquet(*state.paths)
        due_states = stored_states.filter(F.col("next_due").between(state.as_of, now))
        active_keys = events.select(key).union(due_states.select(key)).distinct()
        active_states = get_latest_states(
            stored_states.join(materialize(active_keys), key, "semi")
        )
        pending = materialize(active_states.select(key, F.inline("moments")))
    if now >= END_MARKER_THRESHOLD_MICROS:
        state_table.append(batch_id, events.limit(0), now, expires=now)
        return rule.alerts(events, pending)
    alerts, remaining = rule.advance(events, pending, now)
    updated = (
        remaining
        if pending is None
        else remaining.unionByName(pending.select(key), True)
    )
    state_changes = updated.groupBy(key).agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.expr("min(if(repeats, due, null)) as next_due"),
        F.collect_list(
            F.when(updated.at.isNotNull(), F.struct(remaining.columns[1:]))
        ).alias("moments"),
    )
    state_table.append(
        batch_id,
        state_changes,
        now,
        expires=END_MARKER_THRESHOLD_MICROS,
        merge=get_latest_states,
    )
    return alerts
