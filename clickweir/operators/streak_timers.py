"""Sequential steps of the streak rule: setting timers and evaluating them when they fire.

The steps run inside Spark tasks on sorted Arrow batches and buffer only the pending timers. This
module imports nothing from the package, so executors do not need it installed.
"""

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

# Condition ``n`` is true if event group ``n`` of a block set a timer, and ``-n`` if it did not.
_ALWAYS, _NEVER, _FIRST_NUMBER = 1, -1, 2
_FIRST_TAG = -(2**63)
_ROWS_PER_BATCH = 10_000


class EventGroup(NamedTuple):
    """Consecutive events of one key between which no timer can fire.

    Attributes:
        at: Time at which the group is applied, in epoch microseconds.
        tag: Identifier by which alerts refer to the group.
        due: Due time of any timer the group sets, at most one delay after ``at``.
        opens: Whether the group starts with a failure.
        repeats: Whether the group contains consecutive failures.
        resets: Whether the group resets the failure counter.
        failures: Number of consecutive failures at the end of the group.
    """

    at: int
    tag: int
    due: int
    opens: bool
    repeats: bool
    resets: bool
    failures: int


class TimerFiring(NamedTuple):
    """A fired timer, with the ``failures`` counted from the group tagged ``first`` to ``last``."""

    due: int
    failures: int
    first: int
    last: int


class StreakState:
    """The failure counter and pending timers of one key."""

    def __init__(self):
        self._failures = 0
        self._first = self._latest = None
        self._timers = []

    def add(self, group: EventGroup, in_streak: bool | None = None) -> bool:
        """Apply a group and return whether it set a timer. ``in_streak`` overrides the counter."""
        in_streak = self._failures > 0 if in_streak is None else in_streak
        sets_timer = group.repeats or (group.opens and in_streak)
        if sets_timer:
            heappush(self._timers, group.due)
        if group.resets or not in_streak:
            self._failures, self._first = 0, group.tag
        self._failures += group.failures
        self._latest = group
        return sets_timer

    def fire_until(self, now: float) -> TimerFiring | None:
        """Fire all timers due by ``now`` and return the first, as only it can see any failures."""
        if not self._timers or self._timers[0] > now:
            return None
        firing = TimerFiring(
            self._timers[0], self._failures, self._first, self._latest.tag
        )
        while self._timers and self._timers[0] <= now:
            heappop(self._timers)
        self._failures = 0
        return firing

    def as_moments(self) -> Iterator[EventGroup]:
        """Yield event groups that restore this state. None has ``opens`` or ``resets`` set."""
        for due in sorted(set(self._timers)):
            yield EventGroup(self._latest.at, _FIRST_TAG, due, False, True, False, 0)
        if self._failures:
            at, last_tag = self._latest[:2]
            if prior_failures := self._failures - 1:
                yield EventGroup(
                    at,
                    min(self._first, last_tag),
                    at,
                    False,
                    False,
                    False,
                    prior_failures,
                )
            yield EventGroup(at, last_tag, at, False, False, False, 1)


def replay(rows: Iterable[tuple], max_failures: int, now: float) -> Iterator[tuple]:
    """Replay ``(block, *group)`` rows, yielding alerts and the null block's state at ``now``.

    Each result is either ``(TimerFiring, None)`` or ``(None, EventGroup)``.
    """
    for block, block_rows in groupby(rows, itemgetter(0)):
        state = StreakState()
        for row in block_rows:
            group = EventGroup._make(row[1:])
            # An overdue timer must not fire until the state has been fully restored.
            firing = (group.opens or group.resets) and state.fire_until(group.at - 1)
            if firing and firing.failures > max_failures:
                yield firing, None
            state.add(group)
        if block is None:
            if (firing := state.fire_until(now)) and firing.failures > max_failures:
                yield firing, None
            yield from ((None, state_group) for state_group in state.as_moments())


def condense(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Reduce each block to the event groups needed to propagate any state from start to end.

    These are the block's head, which earlier timers can affect, its tail, and the groups that
    depend on several unresolved timers. For groups outside the head, the ``need`` column lists
    the conditions under which the failure counter is nonzero before the group.
    """
    for block, block_rows in groupby(rows, itemgetter(0)):
        timers, previous_failed = [], False
        for group_id, (_, in_head, in_tail, *values) in enumerate(
            block_rows, _FIRST_NUMBER
        ):
            group = EventGroup._make(values)
            conditions = set() if previous_failed else {_NEVER}
            while timers and timers[0][0] < group.at:
                conditions.add(-heappop(timers)[1])
            conditions = (
                [_NEVER]
                if _NEVER in conditions
                else list(conditions - {_ALWAYS}) or [_ALWAYS]
            )
            if group.repeats or not group.opens:
                timer_condition = _ALWAYS if group.repeats else _NEVER
            else:
                timer_condition = (
                    group_id if in_head or len(conditions) > 1 else conditions[0]
                )
            if in_head or in_tail or timer_condition == group_id:
                yield block, group_id, None if in_head else conditions, *group
            heappush(timers, (group.due, timer_condition))
            previous_failed = group.failures > 0


def link_blocks(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield each condensed block's initial state, then the final state under the null block."""
    state = StreakState()
    for block, block_rows in groupby(rows, itemgetter(0)):
        yield from ((block, *group) for group in state.as_moments())
        true_conditions = {_ALWAYS}
        for _, group_id, conditions, *values in block_rows:
            group = EventGroup._make(values)
            state.fire_until(group.at - 1)
            sets_timer = state.add(
                group,
                None if conditions is None else true_conditions.issuperset(conditions),
            )
            true_conditions.add(group_id if sets_timer else -group_id)
    yield from ((None, *group) for group in state.as_moments())


def make_keyed_arrow_mapper(
    step: Callable[[Iterable[tuple]], Iterator[tuple]], schema: pa.Schema
) -> Callable:
    """Build a ``mapInArrow`` function that runs ``step`` per key. The key is the first column."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        keyed_rows = (
            pair for keys, *values in columns for pair in zip(keys, zip(*values))
        )
        results = (
            (key, *result)
            for key, pairs in groupby(keyed_rows, itemgetter(0))
            for result in step(map(itemgetter(1), pairs))
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=schema
            )

    return map_batches
