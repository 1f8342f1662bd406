"""Tests for streaming output, late data handling and state eviction as time advances."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.definitions import load_definition
from clickweir.functions.time import MILLISECOND, SECOND
from clickweir.operators.windows import SlidingWindow
from clickweir.plans.ingest.topics import stream_topic_tail
from clickweir.plans.items.hot import stream_hot_items
from clickweir.plans.logins.streaks import stream_login_fail_streaks
from clickweir.plans.monitoring.health import get_feed_status, stream_health_log
from clickweir.plans.traffic.bitmaps import stream_bitmap_visitors
from clickweir.plans.traffic.views import page_views_live_watermark, stream_page_views
from clickweir.plans.traffic.visitors import stream_unique_visitors
from clickweir.plans.web.hot import stream_hot_urls
from clickweir.sources.tables import ACCESS_LINES, BEHAVIOR_LINES, LOGIN_EVENTS
from clickweir.streaming.health import HEALTH_SCHEMA, read_health_log
from clickweir.streaming.options import BACKLOG, LIVE, StopCondition
from tests.support import (
    FileFeed,
    at,
    behavior_line,
    make_dataframe,
    log_line,
    query_duckdb,
    rows,
)

CATCH_UP = replace(LIVE, until=StopCondition.IDLE)


@pytest.fixture
def clickstream(tmp_path):
    return FileFeed(tmp_path / "feed", BEHAVIOR_LINES)


def test_late_view_is_counted_only_while_window_is_open(
    spark, clickstream, tmp_path, caplog
):
    snapshots = []
    for event_times in ([101, 102, 104, 112], [118], [111, 103, 1000]):
        clickstream.deliver_lines(map(behavior_line, event_times))
        counts_df = stream_page_views(
            spark, clickstream.source, str(tmp_path), 10 * SECOND, CATCH_UP
        )
        snapshots.append(rows(counts_df))
    assert snapshots == [[(at(110), 3)], [(at(110), 3)], [(at(110), 3), (at(120), 3)]]
    assert "page_views dropped late input" in caplog.text


@pytest.mark.parametrize("job", [stream_page_views, stream_unique_visitors])
def test_any_event_type_closes_hourly_window(spark, clickstream, tmp_path, job):
    cart_lines = [
        behavior_line(second, 2, behavior="cart") for second in (6, 4000, 8000)
    ]
    clickstream.deliver_lines([behavior_line(5), *cart_lines])
    assert rows(job(spark, clickstream.source, str(tmp_path), options=CATCH_UP)) == [
        (at(3600), 1)
    ]


def test_watermark_drops_only_late_views(spark, medium_dir):
    live_counts = dict(rows(page_views_live_watermark(spark, medium_dir)))
    for hour, on_time, _, total, _, _ in query_duckdb(
        medium_dir, load_definition("repaired_hourly_counts")
    ):
        assert on_time <= live_counts.pop(hour, 0) <= total
    assert not live_counts


def test_late_view_is_counted_only_in_open_sliding_windows(
    spark, clickstream, tmp_path, capsys
):
    window = SlidingWindow(20 * SECOND, 10 * SECOND)
    options = replace(CATCH_UP, console=True)
    for event_times in ([105, 111], [106], [121]):
        clickstream.deliver_lines(map(behavior_line, event_times))
        ranking_df = stream_hot_items(
            spark, clickstream.source, str(tmp_path), window, options=options
        )
    assert rows(ranking_df) == [(at(110), 1, 1, 1), (at(120), 1, 1, 3)]
    assert (
        "时间:1970-01-01 00:02:00.0\nNo:0商品id:1浏览量:3\n====="
        in capsys.readouterr().out
    )


def test_late_requests_update_ranking_within_allowed_lateness(spark, tmp_path):
    feed = FileFeed(tmp_path / "feed", ACCESS_LINES)
    window = SlidingWindow(10 * SECOND, 10 * SECOND)

    def ingest_and_rank_first_window(*requests):
        feed.deliver_lines(log_line(*request) for request in requests)
        ranking_df = stream_hot_urls(
            spark, feed.source, str(tmp_path), window, options=CATCH_UP
        )
        return [
            (url, count) for end, _, url, count in rows(ranking_df) if end == at(110)
        ]

    assert ingest_and_rank_first_window((101, "/a"), (102, "/b"), (170, "/")) == [
        ("/a", 1),
        ("/b", 1),
    ]
    assert ingest_and_rank_first_window((103, "/b"), (171, "/")) == [
        ("/b", 2),
        ("/a", 1),
    ]
    assert ingest_and_rank_first_window((104, "/a"), (105, "/a")) == [
        ("/b", 2),
        ("/a", 1),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/late").select("url", "cnt")) == [
        ("/a", 2)
    ]


def test_bitmap_count_updates_before_window_closes(spark, clickstream, tmp_path):
    for users, expected_count in (([1, 108001], 2), ([1, 360690, 2], 3)):
        clickstream.deliver_lines(behavior_line(10, user) for user in users)
        counts_df = stream_bitmap_visitors(
            spark, clickstream.source, str(tmp_path), options=CATCH_UP
        )
        assert rows(counts_df) == [(at(3600), expected_count)]


def test_failure_streak_alert_fires_for_idle_account(spark, tmp_path):
    feed = FileFeed(tmp_path / "feed", LOGIN_EVENTS)
    failures = [(seq, 1, None, "fail", at(10 + seq / 10)) for seq in range(3)]
    other_user_logins = [
        (second, 2, None, "success", at(second)) for second in (13, 14)
    ]
    for batch, expected in (
        (failures + other_user_logins[:1], []),
        (other_user_logins[1:], [(1, at(12.1))]),
    ):
        feed.deliver(batch)
        alerts_df = stream_login_fail_streaks(
            spark, feed.source, str(tmp_path), options=CATCH_UP
        )
        assert rows(alerts_df.drop("msg")) == expected


@pytest.mark.parametrize("by_arrival", [False, True])
def test_end_of_feed_fires_all_timers_and_persists_no_state(
    spark, tmp_path, by_arrival
):
    feed = FileFeed(tmp_path / "feed", LOGIN_EVENTS)
    feed.deliver((seq, seq // 3, None, "fail", at(10 + seq / 10)) for seq in range(4))
    alerts_df = stream_login_fail_streaks(
        spark, feed.source, str(tmp_path), options=BACKLOG, by_arrival=by_arrival
    )
    assert rows(alerts_df.select("user_id", "alert_ts")) == [(0, at(12.1))]
    assert not list(tmp_path.glob("_carried/**/*.parquet"))


@pytest.mark.parametrize("job", [stream_page_views, stream_hot_items])
def test_input_after_end_of_feed_is_rejected(spark, clickstream, tmp_path, job):
    clickstream.deliver_lines([behavior_line(5)])
    job(spark, clickstream.source, str(tmp_path), options=BACKLOG)
    commit_files = set(tmp_path.glob("_checkpoints/*/commits/*"))
    clickstream.deliver_lines([behavior_line(90_000)])
    for _ in range(2):
        with pytest.raises(
            StreamingQueryException, match="input after the end of the feed"
        ):
            job(spark, clickstream.source, str(tmp_path), options=BACKLOG)
    assert set(tmp_path.glob("_checkpoints/*/commits/*")) == commit_files


def test_malformed_lines_are_quarantined_or_fail_in_strict_mode(
    spark, clickstream, tmp_path
):
    # The second line is intentionally malformed.
    clickstream.deliver_lines([behavior_line(5), "1,x,7,cart,5"])
    counts_df = stream_page_views(
        spark, clickstream.source, f"{tmp_path}/lenient", options=BACKLOG
    )
    assert rows(counts_df) == [(at(3600), 1)]
    quarantined = rows(spark.read.parquet(f"{tmp_path}/lenient/quarantine"))
    assert quarantined == [("behavior_lines", 1, "bad_id", "1,x,7,cart,5")]
    strict_options = replace(BACKLOG, strict=True)
    with pytest.raises(StreamingQueryException, match="malformed line.*1,x,7,cart,5"):
        stream_page_views(
            spark, clickstream.source, f"{tmp_path}/strict", options=strict_options
        )


def test_new_consumer_group_starts_at_latest_offset(
    spark, clickstream, tmp_path, capsys
):
    def consume_and_count(group):
        counts_df = stream_topic_tail(
            spark, clickstream.source, str(tmp_path), group, CATCH_UP
        )
        return sum(count for (count,) in rows(counts_df.select("messages")))

    clickstream.deliver_lines([behavior_line(1)])
    assert consume_and_count("early") == 0
    clickstream.deliver_lines([behavior_line(2)] * 2)
    assert consume_and_count("late") == 0
    clickstream.deliver_lines([behavior_line(3)] * 4)
    assert (consume_and_count("early"), consume_and_count("late")) == (6, 4)
    printed_lines = capsys.readouterr().out.splitlines()
    assert [line.partition("> ")[0] for line in printed_lines] == ["early", "late"]


def test_live_job_consumes_feed_until_stopped(spark, clickstream, tmp_path):
    options = replace(LIVE, every=100 * MILLISECOND)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_page_views, spark, clickstream.source, str(tmp_path), options=options
        )
        clickstream.deliver_lines([behavior_line(5), behavior_line(4000)])
        deadline = time.monotonic() + 120
        while (
            not list(tmp_path.glob("pv/day=*/batch_id=*"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
    assert rows(future.result()) == [(at(3600), 1)]
    assert not spark.streams.active


def test_health_log_counts_all_input_rows(spark, small_dir):
    log_df = stream_health_log(spark, small_dir)
    input_rows_by_job = dict(
        rows(log_df.filter("step != 'quarantine'").groupBy("job").sum("input_rows"))
    )
    assert input_rows_by_job == {
        "page_views": BEHAVIOR_LINES.read(spark, small_dir).count(),
        "web_sessions": ACCESS_LINES.read(spark, small_dir).count(),
    }
    stateful_df = log_df.filter("state_rows > 0 and watermark is not null")
    assert stateful_df.select("job").distinct().count() == 2
    assert log_df.filter("stalled").isEmpty()


def test_feed_is_marked_stalled_after_idle_timeout(spark, tmp_path):
    input_rows_by_second = {0: 5, 200: 0, 400: 0, 500: 1}
    entries = [
        ("pv", "pv", 0, at(second), n, 0.0, None, 0, 0, 0)
        for second, n in input_rows_by_second.items()
    ]
    make_dataframe(spark, HEALTH_SCHEMA, entries).write.parquet(f"{tmp_path}/log")
    log_df = read_health_log(spark, f"{tmp_path}/log", timedelta(minutes=5))
    assert rows(log_df.filter("stalled").select("observed_at")) == [(at(400),)]
    status_df = get_feed_status(spark, f"{tmp_path}/log")
    assert rows(status_df.select("observed_at", "stalled")) == [(at(500), True)]
