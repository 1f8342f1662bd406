"""Tests comparing the failure streak rule with sequential reference implementations."""

import math
from itertools import accumulate, groupby, pairwise, takewhile
from operator import itemgetter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickweir.operators.streak_timers import EventGroup, condense, link_blocks, replay
from clickweir.operators.streaks import StreakRule
from clickweir.plans.logins.streaks import build_failure_streak_rule
from tests.support import at, make_login_attempts, rows

ALERT_CASES = {
    "F0 F500": [],
    "F0 F500 F1000": [2500],
    "F0 F500 F1000 S1500": [],
    "F0 F500 F2500": [2500],
    "F0 F500 F2501": [],
    "F0 F60000 F60500": [62000],
    "F0 F500 S600 F2300 F2400 F2600": [],
    "F0 F0 F0": [2000],
}


def reference_event_time_alerts(history, max_failures, delay):
    """Return (alert time, failure count, first failure time) alerts for (time, failed) pairs."""
    alerts, timers, streak = [], set(), []
    for time, failed in [*history, (math.inf, False)]:
        for due in sorted(timer for timer in timers if timer < time):
            if len(streak) > max_failures:
                alerts.append((due, len(streak), streak[0]))
            timers.remove(due)
            streak = []
        if failed and streak:
            timers.add(time + delay)
        streak = [*streak, time] if failed else []
    return alerts


def aggregate_by_timestamp(history, delay):
    for time, attempts in groupby(history, itemgetter(0)):
        failed = [flag for _, flag in attempts]
        trailing_failures = len(list(takewhile(bool, reversed(failed))))
        has_consecutive_failures = (True, True) in pairwise(failed)
        yield EventGroup(
            time,
            time,
            time + delay,
            failed[0],
            has_consecutive_failures,
            not all(failed),
            trailing_failures,
        )


def with_block_boundaries(blocks, delay):
    for block_id, groups in blocks.items():
        times = [group.at for group in groups]
        for prev_time, group, next_time in zip(
            [-math.inf, *times], groups, [*times[1:], math.inf]
        ):
            yield block_id, prev_time < times[0] + delay, next_time + delay >= times[
                -1
            ], *group


def test_alerts_for_short_histories(spark):
    actual_df = (
        build_failure_streak_rule()
        .alerts(make_login_attempts(spark, ALERT_CASES))
        .select("user_id", "alert_ts")
    )
    assert rows(actual_df) == [
        (user, at(time / 1000))
        for user, times in enumerate(ALERT_CASES.values())
        for time in times
    ]


@pytest.mark.parametrize("split", [False, True])
def test_long_histories_match_reference_including_continuous_failures(
    spark, request, split
):
    if split:
        request.getfixturevalue("hot")
    rng = Random(3)
    scenarios = [
        ([250], 1),
        ([300, 310], 1),
        ([0, 100, 500, 2000], 0.9),
        ([0, 1, 700, 40_000], 0.7),
    ]
    histories = [
        [
            (time, rng.random() < failure_rate)
            for time in accumulate(rng.choices(gaps, k=1500))
        ]
        for gaps, failure_rate in scenarios
    ]
    encoded = [
        " ".join(f"{'SF'[failed]}{time}" for time, failed in history)
        for history in histories
    ]
    assert rows(
        build_failure_streak_rule().alerts(make_login_attempts(spark, encoded))
    ) == [
        (user, at(due / 1000), failures, at(streak_start / 1000))
        for user, history in enumerate(histories)
        for due, failures, streak_start in reference_event_time_alerts(history, 2, 2000)
    ]


def replay_in_blocks(groups, block_length, max_failures, delay, now):
    by_block = groupby(groups, lambda group: group.at // block_length)
    blocks = {block_id: list(block_groups) for block_id, block_groups in by_block}
    states = list(link_blocks(condense(with_block_boundaries(blocks, delay))))
    for block_id in [*blocks, None]:
        initial_state = sorted(state[1:] for state in states if state[0] == block_id)
        block_rows = [
            (block_id, *group) for group in initial_state + blocks.get(block_id, [])
        ]
        yield from replay(block_rows, max_failures, now)


@settings(max_examples=1000, deadline=None, database=None)
@given(
    steps=st.lists(
        st.tuples(st.integers(0, 5), st.integers(0, 11)), min_size=30, max_size=90
    ),
    delay=st.integers(0, 8),
    block_length=st.integers(1, 80),
    batch_length=st.integers(1, 200),
    max_failures=st.integers(0, 3),
)
def test_block_and_batch_sizes_do_not_affect_alerts(
    steps, delay, block_length, batch_length, max_failures
):
    history = list(
        zip(accumulate(gap for gap, _ in steps), (outcome < 11 for _, outcome in steps))
    )
    batch_ends = [*range(0, history[-1][0], batch_length), math.inf]
    alerts, pending = [], []
    for prev_end, now in pairwise([-1, *batch_ends]):
        batch = [
            group
            for group in aggregate_by_timestamp(history, delay)
            if prev_end < group.at <= now
        ]
        results = list(
            replay_in_blocks(pending + batch, block_length, max_failures, delay, now)
        )
        alerts += [alert[:3] for alert, _ in results if alert]
        pending = sorted(state for _, state in results if state)
    assert alerts == reference_event_time_alerts(history, max_failures, delay)


def test_condense_reduces_continuous_failures_to_block_boundaries():
    groups = list(
        aggregate_by_timestamp(
            ((time, True) for time in range(0, 1_000_000, 100)), 2000
        )
    )
    assert (
        len(list(condense(with_block_boundaries({0: groups}, 2000))))
        < len(groups) / 200
    )


def reference_arrival_order_alerts(arrivals, max_failures, delay):
    """Return (alert time, failure count, last failure seq) for (clock, time, failed) arrivals."""
    alerts, timers, streak = [], set(), []
    for seq, (clock, time, failed) in enumerate([*arrivals, (math.inf, None, False)]):
        for due in sorted(timer for timer in timers if timer < clock):
            if len(streak) > max_failures:
                alerts.append((due, len(streak), streak[-1]))
            timers.remove(due)
            streak = []
        if failed and streak:
            timers.add(time + delay)
        streak = [*streak, seq] if failed else []
    return alerts


@settings(max_examples=1000, deadline=None, database=None)
@given(
    steps=st.lists(
        st.tuples(st.integers(0, 3), st.integers(-12, 12), st.integers(0, 11)),
        min_size=30,
        max_size=90,
    ),
    delay=st.integers(0, 8),
    block_length=st.integers(1, 80),
    batch_size=st.integers(1, 90),
    max_failures=st.integers(0, 3),
)
def test_block_and_batch_sizes_do_not_affect_alerts_with_late_events(
    steps, delay, block_length, batch_size, max_failures
):
    clocks = accumulate(gap for gap, _, _ in steps)
    arrivals = [
        (now, now - max(lag, 0), outcome < 11)
        for now, (_, lag, outcome) in zip(clocks, steps)
    ]
    groups = [
        EventGroup(clock, seq, time + delay, failed, False, not failed, int(failed))
        for seq, (clock, time, failed) in enumerate(arrivals)
    ]
    alerts, pending = [], []
    for start in range(0, len(groups) + batch_size, batch_size):
        batch = groups[start : start + batch_size]
        now = batch[-1].at - 1 if batch else math.inf
        results = list(
            replay_in_blocks(pending + batch, block_length, max_failures, delay, now)
        )
        alerts += [
            (alert.due, alert.failures, alert.last) for alert, _ in results if alert
        ]
        pending = sorted(state for _, state in results if state)
    assert alerts == reference_arrival_order_alerts(arrivals, max_failures, delay)


def test_non_alerting_histories_are_filtered_before_python_stage(spark, monkeypatch):
    captured_rows, original_run = [], StreakRule._run

    def spy_run(rule, step, groups_df, result):
        captured_rows.extend(rows(groups_df.select("user_id", "at")))
        return original_run(rule, step, groups_df, result)

    monkeypatch.setattr(StreakRule, "_run", spy_run)
    histories = ["F0 F1 S2", "F0 F1 S2 F9000 F9001", "F0 S1 F9000 F9001 F9002"]
    assert (
        build_failure_streak_rule()
        .alerts(make_login_attempts(spark, histories))
        .count()
        == 1
    )
    assert captured_rows == [(2, 9_000_000), (2, 9_001_000), (2, 9_002_000)]
