"""Test that backfills remove stale results and read only the required days."""

from datetime import date

import pytest

from clickweir.cli import discover_plan_commands
from clickweir.functions.time import HOUR
from clickweir.plans.logins.streaks import login_fail_streaks_backfill
from clickweir.sinks.days import DayRange
from tests.support import (
    EPOCH,
    assert_matches_reference_sql,
    at,
    behavior_line,
    write_tables,
)

CREATED = {"order_file_lines": [(1, "a.txt", "7,create,,100")]}
PAID = {"order_file_lines": [(2, "b.txt", "7,pay,t1,105")]}
# The streak's timer fires on the next day, which has no login attempts.
FAILED = {
    "login_events": [(n, 1, None, "fail", at(86_399 + n / 10)) for n in (0, 2, 4)]
}
SUCCEEDED = {
    "login_events": [(n, 1, None, "success", at(86_399 + n / 10)) for n in (1, 3)]
}
CLICKED = {"ad_click_events": [(n, 1, 1, None, None, at(n)) for n in range(150)]}
VIEWED = {
    "behavior_lines": [(1, EPOCH, behavior_line(3700)), (2, EPOCH, behavior_line(3500))]
}

# Per job: the initial input, then the extra rows or options that make a rerun's result empty.
RERUN_CASES = {
    "ad-blacklist-backfill": (CLICKED, {}, {"limit": 200}),
    "late-page-views": (VIEWED, {}, {"delay": HOUR}),
    "login-fail-pairs-backfill": (FAILED, SUCCEEDED, {}),
    "login-fail-streaks-backfill": (FAILED, SUCCEEDED, {}),
    "order-timeouts-backfill": (CREATED, PAID, {}),
}
END_DATE_PARAMS = {"days": DayRange(last=date(1970, 1, 5))}
SPLIT_DAY_RANGES = DayRange(last=date(2025, 3, 29)), DayRange(first=date(2025, 3, 30))


@pytest.mark.parametrize(
    ("command", "days"),
    [(job, {}) for job in RERUN_CASES]
    + [(job, END_DATE_PARAMS) for job in RERUN_CASES if "backfill" in job],
)
def test_rerun_with_empty_result_clears_stale_partition(spark, tmp_path, command, days):
    job = discover_plan_commands()[command]
    output_dir = f"{tmp_path}/out"
    initial_rows, extra_rows, options = RERUN_CASES[command]
    assert (
        job(
            spark, write_tables(tmp_path / "first", **initial_rows), output_dir, **days
        ).count()
        > 0
    )
    combined_rows = {
        table: records + extra_rows.get(table, [])
        for table, records in initial_rows.items()
    }
    assert job(
        spark,
        write_tables(tmp_path / "both", **combined_rows),
        output_dir,
        **days,
        **options,
    ).isEmpty()


def test_streak_backfill_resumes_from_previous_day_state(spark, odd_dir, tmp_path):
    for days in SPLIT_DAY_RANGES:
        alerts_df = login_fail_streaks_backfill(
            spark, odd_dir, str(tmp_path), days, resume=True
        )
    assert_matches_reference_sql(alerts_df, "failure_streaks", odd_dir)
