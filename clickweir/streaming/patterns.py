"""Streaming pattern matching. The only state is the events buffered in Spark's state store.

Event time is divided into short periods. Spark buffers each event in the sliding window of every
period it may affect, and emits a window once the watermark passes it. Each window contains all the
events needed to compute the outcomes resolved in its period, so the batch operator can be reused.

A per-key stateful Python function would send each hot key through a single task and every event
through a Python worker. Here, state is keyed by event, hot keys are split across tasks, and live
runs and backfills share the same code.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.time import window_end
from clickweir.operators.patterns import SequencePattern
from clickweir.streaming.end_mark import drop_end_marker
from clickweir.streaming.job import EVENT_TIME, BatchHandler, StreamJob, event_time
from clickweir.streaming.late import on_finalized_rows
from clickweir.streaming.options import FOREVER
from clickweir.streaming.periods import Periods


def on_pattern_outcomes(
    job: StreamJob,
    streams: Sequence[DataFrame],
    pattern: SequencePattern,
    handler: BatchHandler,
) -> None:
    """Pass each match, failure or timeout to ``handler`` at the end of the period it occurs in.

    All streams must have the same columns. The watermark follows the slowest stream and, after a
    restart, only advances once every stream has received data. Events behind the watermark are
    routed to the ``late`` output. Events that are identical in every column are deduplicated.
    """
    columns = streams[0].columns
    events = reduce(
        DataFrame.unionByName, (job.watermarked(pattern.relevant(df)) for df in streams)
    )
    periods = Periods.of(job.options, pattern.within)
    on_time_events = events
    if job.options.delay < FOREVER:
        # Drop late events from all of their windows, not just the closed ones.
        on_time_events = events.groupBy(EVENT_TIME, *columns).count()
    buffered_events = on_time_events.groupBy(periods.window(), *columns).count()
    period_pattern = replace(pattern, keys=["period", *pattern.keys])

    def emit_outcomes(batch_df: DataFrame, batch_id: int) -> None:
        df = drop_end_marker(batch_df, "ts")
        if not df.isEmpty():
            outcome_period = window_end(
                event_time(F.least("next.ts", "deadline")), periods.length
            )
            handler(
                period_pattern.outcomes(df).filter(outcome_period == F.col("period")),
                batch_id,
            )

    on_finalized_rows(
        job,
        "outcomes",
        events,
        buffered_events.selectExpr("window.end as period", *columns),
        emit_outcomes,
    )
