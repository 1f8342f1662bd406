"""Tests for micro-batch write amplification, late event handling and state eviction."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from clickweir.cli import discover_plan_commands
from clickweir.functions.time import HOUR
from clickweir.plans.ads.quota import stream_ad_blacklist
from clickweir.plans.ads.regions import stream_ad_clicks_by_province
from clickweir.plans.logins.streaks import stream_login_fail_streaks
from clickweir.sinks import parts
from clickweir.sources.tables import (
    ACCESS_LINES,
    AD_CLICK_EVENTS,
    LOGIN_EVENTS,
    ORDER_FILE_LINES,
)
from clickweir.streaming.health import read_health_log
from clickweir.streaming.options import LIVE
from tests.support import EPOCH, FileFeed, at, log_line, rows

CATCH_UP = LIVE.for_delivery(False)
FINISH = LIVE.for_delivery(True)

# Maps each job to its source table and a factory (id, second) for events that create state.
STATEFUL_JOBS = {
    "stream-ad-clicks-by-province": (
        AD_CLICK_EVENTS,
        lambda n, s: (n, n, 1, "north", None, at(s)),
    ),
    "stream-hot-urls": (ACCESS_LINES, lambda n, s: (n, EPOCH, log_line(s, f"/{n}"))),
    "stream-login-fail-streaks": (
        LOGIN_EVENTS,
        lambda n, s: (n, n, None, "fail", at(s)),
    ),
    "stream-order-payments": (
        ORDER_FILE_LINES,
        lambda n, s: (n, "a.txt", f"{n},create,,{s}"),
    ),
}
# With this payment timeout, the ten-row batch neither expires orders in state nor closes their period.
JOB_PARAMS = {"stream-order-payments": {"within": HOUR}}


def click(seq, second, user=1):
    return seq, user, 5, "north", None, at(second)


def get_file_sizes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_size for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize("command", STATEFUL_JOBS)
def test_micro_batch_bytes_written_do_not_scale_with_state_size(
    spark, tmp_path, command
):
    (table, make_event), bytes_written = STATEFUL_JOBS[command], []
    for state_size in (40, 40_000):
        feed, output = FileFeed(tmp_path / f"feed-{state_size}", table), tmp_path / str(
            state_size
        )
        job = partial(
            discover_plan_commands()[command],
            spark,
            feed.source,
            str(output),
            options=CATCH_UP,
        )
        feed.deliver(
            [
                *(make_event(n, 1000) for n in range(state_size)),
                make_event(state_size, 1003),
            ]
        )
        job(**JOB_PARAMS.get(command, {}))
        existing_files = get_file_sizes(output)
        feed.deliver(make_event(state_size + n, 1009) for n in range(1, 11))
        job(**JOB_PARAMS.get(command, {}))
        bytes_written.append(
            sum(
                size
                for path, size in get_file_sizes(output).items()
                if path not in existing_files
            )
        )
    assert bytes_written[1] < 1.5 * bytes_written[0]


@pytest.mark.parametrize("by_arrival", [False, True])
def test_late_click_counts_toward_quota_and_open_windows(spark, tmp_path, by_arrival):
    feed = FileFeed(tmp_path / "feed", AD_CLICK_EVENTS)
    batches = [
        [click(1, 10_006, user=2)],
        [click(2, 10_003), click(3, 10_004), click(4, 9, 3)],
    ]
    for batch, options in zip(batches, (CATCH_UP, FINISH)):
        feed.deliver(batch)
        counts_df = stream_ad_clicks_by_province(
            spark,
            feed.source,
            str(tmp_path),
            limit=1,
            options=options,
            by_arrival=by_arrival,
        )
    assert sum(count for _, _, count in rows(counts_df)) == 720 + 719
    assert rows(spark.read.parquet(f"{tmp_path}/black").select("seq")) == [(3,)]
    assert rows(spark.read.parquet(f"{tmp_path}/late").select("seq")) == [(4,)]


def test_late_click_older_than_buffered_burst_emits_one_warning(spark, tmp_path):
    feed = FileFeed(tmp_path / "feed", AD_CLICK_EVENTS)
    for batch in (
        [click(seq, 100) for seq in range(9)],
        [click(9, 50)],
        [click(10, 200, 2)],
    ):
        feed.deliver(batch)
        warnings_df = stream_ad_blacklist(
            spark, feed.source, str(tmp_path), 2, options=CATCH_UP
        )
    assert rows(warnings_df.select("seq")) == [(1,)]


def test_expired_daily_quota_state_is_evicted_across_restarts(spark, tmp_path):
    feed = FileFeed(tmp_path / "feed", AD_CLICK_EVENTS)
    log_path = f"{tmp_path}/log"
    source = replace(feed.source, batch_limit=1)
    options = replace(CATCH_UP, health_log=log_path)
    for day in range(5):
        feed.deliver(
            click(100 * day + user, 86_400 * day + 60, user) for user in range(30)
        )
        stream_ad_blacklist(spark, source, str(tmp_path), options=options)
    feed.deliver([click(999, 60)])
    stream_ad_blacklist(spark, source, str(tmp_path), options=options)
    state_sizes = [
        n
        for _, n in rows(
            read_health_log(spark, log_path).select("batch_id", "state_rows")
        )
    ]
    assert state_sizes == [30, 60, 60, 60, 60, 30]
    assert rows(spark.read.parquet(f"{tmp_path}/late").select("seq")) == [(999,)]


def test_counts_late_failures_and_evicts_idle_account_state(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parts, "MAX_PARTS", 2)
    feed = FileFeed(tmp_path / "feed", LOGIN_EVENTS)
    failures = [
        (seq, 1, None, "fail", at(second)) for seq, second in enumerate((100, 100, 40))
    ]
    for batch in (failures[:2], [failures[2], (3, 2, None, "fail", at(200))]):
        feed.deliver(batch)
        alerts_df = stream_login_fail_streaks(
            spark, feed.source, str(tmp_path), options=CATCH_UP, by_arrival=True
        )
    assert rows(alerts_df.drop("msg")) == [(1, 2, at(42), 3)]
    state = parts.VersionedTable(spark, f"{tmp_path}/_carried/streaks").contents()
    assert rows(state.rows("user_id bigint")) == [(2,)]
