"""Timer-based detection of consecutive failures.

Each key has a counter. A failure increments it and, if it was already above 0, sets a timer that is
due after ``delay``. Any other event resets the counter but does not cancel timers. A timer fires
after the events with the same timestamp, raises an alert if the counter exceeds ``max_failures``,
and resets the counter.

Whether a failure sets a timer depends on earlier timers, which no window function can express.
Events with the same timestamp are therefore merged into an *event group*, and each key's groups are
replayed in order. A hot key is split into time blocks, even if it fails continuously: the blocks
are condensed in parallel, a short sequential pass computes each block's initial state, and the
blocks are then replayed in parallel. Only segments of history with enough failures for an alert
are replayed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickweir.functions.nulls import known
from clickweir.functions.time import SECOND, floor_div, micros
from clickweir.operators import streak_timers
from clickweir.operators.skew import get_parallelism, build_hot_key_condition
from clickweir.operators.timeline import NearestNonNull, Timeline, Sum
from clickweir.storage import materialize

cloudpickle.register_pickle_by_value(streak_timers)

# Block length as a multiple of the delay. Condensing keeps about three delays' worth of events.
DELAYS_PER_BLOCK = 512

_EVENT_GROUP_FIELDS = streak_timers.EventGroup._fields
_EVENT_GROUP_SCHEMA = (
    "at bigint, tag bigint, due bigint, opens boolean, repeats boolean, resets boolean, "
    "failures bigint"
)
_TIMER_FIRING_SCHEMA = "due bigint, failures bigint, first bigint, last bigint"
# Groups that restore state sort before real event groups with the same timestamp.
_EVENT_GROUP_ORDER = ("at", "opens or resets", "tag")


@dataclass(frozen=True)
class StreakRule:
    """A rule that alerts when a ``key`` has more than ``max_failures`` consecutive failures.

    If ``by_arrival`` is set, events are ordered by ``seq`` alone. They must have a ``clock`` column
    with the latest time seen so far, and timers due before that time fire first.
    """

    key: str
    is_failure: Column
    max_failures: int
    delay: timedelta
    by_arrival: bool = False

    def alerts(
        self, events: DataFrame, initial_state: DataFrame | None = None
    ) -> DataFrame:
        """Return the alerts for a complete event history.

        The columns are the key, ``alert_ts``, ``failures`` and ``first_fail_ts``. With
        ``by_arrival``, the last is instead ``last_seq``, the ``seq`` of the last failure counted.
        """
        return self._alerts_in(self._replay(events, initial_state, math.inf))

    def advance(
        self, events: DataFrame, initial_state: DataFrame | None, now: int
    ) -> tuple[DataFrame, DataFrame]:
        """Resume from ``initial_state`` and process ``events`` up to ``now`` (epoch microseconds).

        Returns the alerts and the next state: counters and pending timers encoded as event groups.
        """
        replayed = materialize(
            self._replay(events, initial_state, now - 1 if self.by_arrival else now)
        )
        next_state = replayed.where("moment is not null").select(self.key, "moment.*")
        return self._alerts_in(replayed), next_state

    def _replay(
        self, events: DataFrame, initial_state: DataFrame | None, now: float
    ) -> DataFrame:
        failed = F.coalesce(self.is_failure, F.lit(False)).alias("failed")
        time_micros = F.unix_micros("clock" if self.by_arrival else "ts").alias("at")
        attempts = events.where(known(self.key, "ts")).select(
            self.key, "ts", "seq", time_micros, failed
        )
        is_hot = build_hot_key_condition(attempts, [self.key], ["seq"])
        if self.by_arrival:
            event_groups = self._arrivals(attempts)
        elif is_hot is None:
            partitioned = attempts.repartition(self.key)
            event_groups = self._moments(
                Timeline.unsplit(partitioned, [self.key, "at"], ["seq"])
            )
        else:
            event_groups = self._moments(
                Timeline.of(materialize(attempts), [self.key, "at"], ["seq"])
            )
        if initial_state is not None:
            event_groups = event_groups.unionByName(initial_state)
        if is_hot is None:
            blocks = event_groups.selectExpr("*", "bigint(null) as block")
        else:
            blocks = self._in_blocks(materialize(event_groups), is_hot)
        return self._run(
            partial(streak_timers.replay, max_failures=self.max_failures, now=now),
            self._effective(blocks, with_last=now < math.inf),
            f"alert struct<{_TIMER_FIRING_SCHEMA}>, moment struct<{_EVENT_GROUP_SCHEMA}>",
        )

    def _effective(self, blocks: DataFrame, with_last: bool) -> DataFrame:
        """Keep the event groups that can affect an alert or, if ``with_last``, the final state.

        History splits into independent segments where the counter is 0 and no timer can be pending.
        """
        over_preceding = self._over_block(
            "rows between unbounded preceding and 1 preceding"
        )
        over_cumulative = self._over_block("rows unbounded preceding")
        partition_cols = f"{self.key}, block"
        segments = (
            blocks.selectExpr(
                "*",
                f"lag(resets and failures = 0, 1, true) {self._over_block()} as zeroed",
                f"(max(if(opens or repeats, due, null)) {over_preceding} >= at) is true as timed",
            )
            .where("repeats or failures > 0 or not zeroed")
            .selectExpr(
                "*", f"count_if(zeroed and not timed) {over_cumulative} as piece"
            )
        )
        is_relevant = f"sum(failures) over (partition by {partition_cols}, piece) > {self.max_failures}"
        if with_last:
            is_relevant += (
                f" or piece = max(piece) over (partition by {partition_cols})"
            )
        relevant_groups = segments.withColumn("matters", F.expr(is_relevant)).where(
            "matters"
        )
        return relevant_groups.select(self.key, "block", *_EVENT_GROUP_FIELDS)

    def _alerts_in(self, replayed: DataFrame) -> DataFrame:
        first_fail_ts = "timestamp_micros(alert.first) as first_fail_ts"
        last_seq = "alert.last as last_seq"
        return replayed.where("alert is not null").selectExpr(
            self.key,
            "timestamp_micros(alert.due) as alert_ts",
            "alert.failures",
            last_seq if self.by_arrival else first_fail_ts,
        )

    def _over_block(self, frame: str = "") -> str:
        return f"over (partition by {self.key}, block order by {', '.join(_EVENT_GROUP_ORDER)} {frame})"

    def _arrivals(self, attempts: DataFrame) -> DataFrame:
        """Build one event group per attempt, as a late one's timer may be due before the next."""
        return attempts.selectExpr(
            self.key,
            "at",
            "seq as tag",
            f"unix_micros(ts) + {micros(self.delay)} as due",
            "failed as opens",
            "false as repeats",
            "not failed as resets",
            "bigint(failed) as failures",
        )

    def _moments(self, timeline: Timeline) -> DataFrame:
        """Aggregate attempts into one ``streak_timers.EventGroup`` per key and timestamp."""
        with_history = timeline.before(
            previous=NearestNonNull(F.col("failed")), earlier=Sum(F.col("failed"))
        )
        trailing_failures = (
            "max(earlier + int(failed)) - nvl(max(if(failed, null, earlier)), 0)"
        )
        return (
            with_history.rows.groupBy(self.key, "at")
            .agg(
                F.expr("bool_or(failed and previous is null) as opens"),
                F.expr("bool_or(failed and previous is true) as repeats"),
                F.expr("bool_or(not failed) as resets"),
                F.expr(f"{trailing_failures} as failures"),
            )
            .withColumns({"tag": F.col("at"), "due": F.col("at") + micros(self.delay)})
            .select(self.key, *_EVENT_GROUP_FIELDS)
        )

    def _in_blocks(self, event_groups: DataFrame, is_hot: Column) -> DataFrame:
        """Assign hot keys' groups to a ``block``, and add groups that restore its initial state."""
        delay_micros = micros(self.delay)
        over = self._over_block()
        block = floor_div(
            F.col("at"), DELAYS_PER_BLOCK * max(delay_micros, micros(SECOND))
        )
        event_groups = event_groups.withColumn("block", F.when(is_hot, block))
        hot_groups = event_groups.where(is_hot).repartition(
            get_parallelism(event_groups.sparkSession), self.key, "block"
        )
        with_boundary_flags = hot_groups.selectExpr(
            self.key,
            "block",
            f"(lag(at) {over} < first(at) {over} + {delay_micros}) is not false as in_head",
            f"(lead(at) {over} + {delay_micros} >= max(at) over (partition by {self.key}, block))"
            " is not false as in_tail",
            *_EVENT_GROUP_FIELDS,
        )
        condensed_schema = (
            f"block bigint, number bigint, need array<bigint>, {_EVENT_GROUP_SCHEMA}"
        )
        condensed = self._run(
            streak_timers.condense, with_boundary_flags, condensed_schema
        ).repartition(self.key)
        block_states = self._run(
            streak_timers.link_blocks, condensed, f"block bigint, {_EVENT_GROUP_SCHEMA}"
        )
        return event_groups.unionByName(materialize(block_states))

    def _run(self, step: Callable, df: DataFrame, output_ddl: str) -> DataFrame:
        """Apply a ``streak_timers`` step. ``df`` must already be partitioned as the step requires."""
        schema = StructType([df.schema[self.key], *StructType.fromDDL(output_ddl)])
        sorted_df = df.sortWithinPartitions(
            self.key, "block", *map(F.expr, _EVENT_GROUP_ORDER)
        )
        return sorted_df.mapInArrow(
            streak_timers.make_keyed_arrow_mapper(step, to_arrow_schema(schema)), schema
        )
