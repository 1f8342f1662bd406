"""Tests that streaming results are unaffected by batch boundaries, restarts and crashes."""

import math
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clickweir.cli import discover_plan_commands
from clickweir.definitions import load_definition
from clickweir.plans.ads.conversions import stream_ad_conversions
from clickweir.plans.ads.quota import WARNING_SCHEMA
from clickweir.sinks.tables import read_table
from clickweir.sources import tables
from clickweir.sources.tables import Table
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import BACKLOG, LIVE
from tests.support import (
    MIDNIGHT,
    FileFeed,
    assert_matches_reference_sql,
    query_duckdb,
    rows,
)

JOBS = {
    "stream-ad-blacklist": (tables.AD_CLICK_EVENTS, "blacklist_warnings"),
    "stream-ad-clicks-by-province": (
        tables.AD_CLICK_EVENTS,
        "passed_clicks_by_province",
    ),
    "stream-bitmap-visitors": (tables.BEHAVIOR_LINES, "hourly_bitmap_visitors"),
    "stream-channel-counts": (tables.MARKETING_EVENTS, "sliding_channel_counts"),
    "stream-dashboard": (tables.BEHAVIOR_LINES, "dashboard_figures"),
    "stream-deduplicated-events": (tables.BEHAVIOR_LINES, "distinct_event_counts"),
    "stream-hot-items": (tables.BEHAVIOR_LINES, "hot_items_in_topic"),
    "stream-hot-urls": (tables.ACCESS_LINES, "hot_urls"),
    "stream-login-fail-pairs": (tables.LOGIN_EVENTS, "failure_pair_warnings"),
    "stream-login-fail-streaks": (tables.LOGIN_EVENTS, "failure_streak_alerts"),
    "stream-order-payments": (tables.ORDER_FILE_LINES, "payment_status"),
    "stream-page-views": (tables.BEHAVIOR_LINES, "hourly_page_views"),
    "stream-unique-visitors": (tables.BEHAVIOR_LINES, "hourly_visitors"),
    "stream-web-sessions": (tables.ACCESS_LINES, "web_sessions"),
}
UPSERT_JOBS = {
    "stream-item-counts": (tables.BEHAVIOR_LINES, "hourly_item_views"),
    "stream-order-states": (tables.ORDER_FILE_LINES, "order_states"),
}
PARSED_QUERY_NAMES = {
    tables.BEHAVIOR_LINES: "parsed_clickstream",
    tables.ACCESS_LINES: "parsed_web_log",
    tables.ORDER_FILE_LINES: "parsed_order_lines",
}


def split_into_time_ordered_batches(
    spark, table: Table, data_dir: str
) -> list[list[tuple]]:
    """Split rows into three batches around peak traffic, out of order by less than a second."""
    parsed_subquery = (
        f"({load_definition(PARSED_QUERY_NAMES[table])})"
        if table in PARSED_QUERY_NAMES
        else None
    )
    event_times_by_seq = (
        dict(query_duckdb(data_dir, f"SELECT seq, epoch(ts) FROM {parsed_subquery}"))
        if parsed_subquery
        else {}
    )
    events_df = table.read(spark, data_dir).selectExpr(
        "*", "seq" if parsed_subquery else "double(ts) as second"
    )
    batches = [[], [], []]
    for index, (*row, seq_or_time) in enumerate(
        rows(events_df.toDF(*events_df.columns[:-1], "last"))
    ):
        event_time = event_times_by_seq.get(seq_or_time, seq_or_time)
        arrival_time = (
            math.inf if event_time is None else event_time + 0.9 * (index % 2)
        )
        batches[(arrival_time > MIDNIGHT - 15) + (arrival_time > MIDNIGHT + 15)].append(
            tuple(row)
        )
    return batches


@pytest.fixture
def crash_once(monkeypatch):
    """Provide a hook to fail one micro-batch after it writes its outputs but before it commits."""
    crash_schedule = []
    original_for_each_batch = StreamJob.for_each_batch

    def for_each_batch(job, step, stream, handler, mode="append"):
        def crashing_handler(batch_df, batch_id):
            handler(batch_df, batch_id)
            if crash_schedule and crash_schedule.pop():
                raise RuntimeError("lost the cluster")

        original_for_each_batch(job, step, stream, crashing_handler, mode)

    monkeypatch.setattr(StreamJob, "for_each_batch", for_each_batch)
    return lambda batches_before: crash_schedule.extend(
        [True] + [False] * batches_before
    )


@pytest.mark.parametrize("command", JOBS)
def test_live_run_with_restarts_matches_reference_sql(
    spark, odd_dir, tmp_path, hot, command
):
    table, query_name = JOBS[command]
    job = discover_plan_commands()[command]
    feed = FileFeed(tmp_path / "feed", table)
    for index, batch in enumerate(
        split_into_time_ordered_batches(spark, table, odd_dir)
    ):
        feed.deliver(batch)
        result_df = job(
            spark, feed.source, str(tmp_path), options=LIVE.for_delivery(index == 2)
        )
    assert_matches_reference_sql(result_df, query_name, odd_dir)


@pytest.mark.parametrize(
    ("command", "batches_before"),
    [
        ("stream-ad-clicks-by-province", 0),
        ("stream-deduplicated-events", 0),
        ("stream-hot-items", 0),
        ("stream-item-counts", 0),
        ("stream-login-fail-streaks", 1),
        ("stream-order-states", 0),
    ],
)
def test_batch_replay_is_idempotent(
    spark, odd_dir, tmp_path, crash_once, command, batches_before
):
    table, query_name = (JOBS | UPSERT_JOBS)[command]
    job = discover_plan_commands()[command]
    feed = FileFeed(tmp_path / "feed", table)
    output_dir = str(tmp_path)
    first_batch, second_batch, third_batch = split_into_time_ordered_batches(
        spark, table, odd_dir
    )
    feed.deliver(first_batch)
    job(spark, feed.source, output_dir, options=LIVE.for_delivery(False))
    feed.deliver(second_batch)
    crash_once(batches_before)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        job(spark, feed.source, output_dir, options=LIVE.for_delivery(False))
    feed.deliver(third_batch)
    result_df = job(spark, feed.source, output_dir, options=LIVE.for_delivery(True))
    assert_matches_reference_sql(result_df, query_name, odd_dir)
    assert not spark.streams.active

    if command == "stream-ad-clicks-by-province":
        warnings_df = read_table(spark, f"{output_dir}/black", WARNING_SCHEMA)
        assert_matches_reference_sql(warnings_df, "blacklist_warnings", odd_dir)
    if command == "stream-hot-items":
        reports_df = read_table(
            spark, f"{output_dir}/reports", "window_end timestamp, report string"
        )
        assert_matches_reference_sql(reports_df, "item_leaderboards", odd_dir)
    if command == "stream-deduplicated-events":
        deduplicated_df = read_table(
            spark, f"{output_dir}/clean", tables.BEHAVIOR_EVENTS.schema
        )
        source_events = query_duckdb(odd_dir, load_definition("clickstream_events"))
        assert rows(deduplicated_df) == sorted({event[1:] for event in source_events})


@pytest.mark.parametrize(
    ("command", "name"),
    [
        ("stream-ad-clicks-by-province", "live_clicks_by_province"),
        ("stream-login-fail-streaks", "live_streak_alerts"),
    ],
)
def test_arrival_order_mode_recovers_from_crash(
    spark, small_dir, tmp_path, crash_once, command, name
):
    table = JOBS[command][0]
    feed = FileFeed(tmp_path / "feed", table)
    events = rows(table.read(spark, small_dir))
    job = partial(
        discover_plan_commands()[command],
        spark,
        feed.source,
        str(tmp_path),
        by_arrival=True,
    )
    feed.deliver(events[:150])
    job(options=LIVE.for_delivery(False))
    feed.deliver(events[150:450])
    crash_once(0)
    with pytest.raises(StreamingQueryException, match="lost the cluster"):
        job(options=LIVE.for_delivery(False))
    feed.deliver(events[450:])
    assert_matches_reference_sql(job(options=LIVE.for_delivery(True)), name, small_dir)


@pytest.mark.parametrize(
    "command",
    ["stream-ad-blacklist", "stream-channel-counts", "stream-login-fail-pairs"],
)
def test_backlog_handles_one_file_per_batch_in_reverse_order(
    spark, odd_dir, tmp_path, command
):
    table, query_name = JOBS[command]
    feed = FileFeed(tmp_path / "feed", table)
    for batch in reversed(split_into_time_ordered_batches(spark, table, odd_dir)):
        feed.deliver(batch)
    for _ in range(2):
        source = replace(feed.source, batch_limit=1)
        result_df = discover_plan_commands()[command](
            spark, source, str(tmp_path), options=BACKLOG
        )
        assert_matches_reference_sql(result_df, query_name, odd_dir)


def test_conversion_join_waits_for_lagging_stream(spark, odd_dir, tmp_path):
    click_feed = FileFeed(tmp_path / "clicks", tables.AD_CLICK_EVENTS)
    purchase_feed = FileFeed(tmp_path / "purchases", tables.BEHAVIOR_EVENTS)
    first_batch, second_batch, third_batch = split_into_time_ordered_batches(
        spark, tables.AD_CLICK_EVENTS, odd_dir
    )
    leading_click_batches = [first_batch + second_batch, third_batch, []]
    row_counts = []
    for index, batch in enumerate(
        split_into_time_ordered_batches(spark, tables.BEHAVIOR_EVENTS, odd_dir)
    ):
        click_feed.deliver(leading_click_batches[index])
        purchase_feed.deliver(batch)
        options = LIVE.for_delivery(index == 2)
        result_df = stream_ad_conversions(
            spark,
            click_feed.source,
            purchase_feed.source,
            str(tmp_path),
            timedelta(hours=1),
            options,
        )
        row_counts.append(result_df.count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2]
    assert_matches_reference_sql(result_df, "click_conversions", odd_dir)
