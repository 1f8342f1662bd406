"""Per-key event sequence patterns: two-step matches, timeouts, funnels and sessionization."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import add_duration
from clickweir.operators.timeline import EVENT_ORDER, Max, NearestNonNull, Timeline


@dataclass(frozen=True)
class SequencePattern:
    """A ``first`` event followed by a ``second`` event with the same key in less than ``within``.

    If ``adjacent``, the second event must immediately follow the first. Otherwise other events are
    skipped and the earliest second event is used. Matches may overlap and share a second event.
    Each first event is paired with at most one other, so hot keys do not cause a row explosion.
    """

    keys: Sequence[str]
    first: Column
    second: Column
    within: timedelta
    adjacent: bool = False
    order: Sequence[str] = EVENT_ORDER

    def relevant(self, events: DataFrame) -> DataFrame:
        """Filter to the events that can affect a match."""
        valid_events = events.filter(known(*self.keys, "ts"))
        return (
            valid_events
            if self.adjacent
            else valid_events.filter(self.first | self.second)
        )

    def outcomes(self, events: DataFrame) -> DataFrame:
        """Return every first event with its ``deadline``, a ``matched`` flag and ``next``.

        ``next`` is the candidate second event, even if past the deadline, or null if there is none.
        """
        is_second = F.coalesce(self.second, F.lit(False))
        non_key_columns = [name for name in events.columns if name not in self.keys]
        candidate = F.struct(*non_key_columns, is_second.alias("is_second"))
        if not self.adjacent:
            candidate = F.when(is_second, candidate)
        return (
            Timeline.of(self.relevant(events), self.keys, self.order)
            .after(next=NearestNonNull(candidate))
            .rows.filter(self.first)
            .withColumn("deadline", add_duration("ts", self.within))
            .withColumn(
                "matched", F.expr("(next.is_second and next.ts < deadline) is true")
            )
        )

    def matches(self, events: DataFrame) -> DataFrame:
        """Return the outcomes whose second event occurred before the deadline."""
        return self.outcomes(events).filter("matched")

    def timeouts(self, events: DataFrame) -> DataFrame:
        """Return the unmatched outcomes, including those still pending at the end of the input."""
        return self.outcomes(events).filter("not matched")


def funnel_depth(
    events: DataFrame,
    keys: Sequence[str],
    step_column: str,
    steps: Sequence[str],
    within: timedelta | None = None,
) -> DataFrame:
    """Return ``depth``, the number of steps completed in order, per key that entered the funnel.

    ``steps`` are values of ``step_column`` and may share a timestamp. Any first-step event may
    start the sequence, which must then finish in less than ``within``. Each event tracks only the
    latest start it can be reached from, since that leaves the most time for the remaining steps.
    """
    step = F.array_position(F.lit(list(steps)), F.col(step_column))
    step_events = events.filter(F.col(step_column).isin(*steps)).select(
        *keys, "ts", step.alias("step")
    )
    timeline = Timeline.of(
        step_events, keys, ["ts", "step"], merge_ties=DataFrame.distinct
    )
    timeline = timeline.with_columns(started=F.expr("if(step = 1, ts, null)"))
    for step_number in range(2, len(steps) + 1):
        previous_step_start = Max(
            F.expr(f"if(step = {step_number - 1}, started, null)")
        )
        start_ts = F.expr(f"if(step = {step_number}, reached, started)")
        timeline = timeline.before(reached=previous_step_start).with_columns(
            started=start_ts
        )
    completed_steps = timeline.rows.filter("started is not null")
    if within is not None:
        completed_steps = completed_steps.filter(
            F.col("ts") < add_duration("started", within)
        )
    return completed_steps.groupBy(*keys).agg(F.max("step").alias("depth"))


def funnel_counts(
    depths: DataFrame, group_column: str, step_names: Sequence[str]
) -> DataFrame:
    """Count the ``funnel_depth`` keys reaching each step per group, in columns ``step_names``."""
    count_exprs = (
        f"count_if(depth > {index}) as {name}" for index, name in enumerate(step_names)
    )
    return depths.groupBy(group_column).agg(*map(F.expr, count_exprs))


def with_session_start(timeline: Timeline, gap: timedelta) -> DataFrame:
    """Add ``session_start``, starting a new session after more than ``gap`` of inactivity."""
    is_same_session = F.col("ts") <= add_duration("previous_ts", gap)
    return (
        timeline.before(previous_ts=Max(F.col("ts")))
        .with_columns(opens=F.when(is_same_session, None).otherwise(F.col("ts")))
        .before(opened=Max(F.col("opens")))
        .rows.select(
            *timeline.rows.columns, F.coalesce("opens", "opened").alias("session_start")
        )
    )
