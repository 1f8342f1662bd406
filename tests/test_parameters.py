"""Tests that streaming jobs honor custom parameters and match the equivalent batch results."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clickweir.functions.bitmap import Bitmap
from clickweir.functions.time import MINUTE, SECOND
from clickweir.operators.distinct import count_bits, window_bitmaps
from clickweir.operators.windows import SlidingWindow, window_sum
from clickweir.plans.ads.quota import blacklist
from clickweir.plans.ads.regions import (
    count_clicks_by_province,
    stream_ad_clicks_by_province,
)
from clickweir.plans.logins.pairs import failure_pairs, stream_login_fail_pairs
from clickweir.plans.logins.streaks import (
    build_failure_streak_rule,
    stream_login_fail_streaks,
)
from clickweir.plans.marketing.channels import channel_counts, stream_channel_counts
from clickweir.plans.orders.payments import (
    payment,
    payment_status,
    stream_order_payments,
)
from clickweir.plans.traffic.bitmaps import stream_bitmap_visitors
from clickweir.sources.lines import CLICKSTREAM, ORDER_FILES
from clickweir.sources.tables import AD_CLICK_EVENTS, LOGIN_EVENTS, MARKETING_EVENTS
from clickweir.streaming.options import BACKLOG
from tests.support import at, make_dataframe, rows

UNALIGNED_WINDOW = SlidingWindow(25 * SECOND, 7 * SECOND)


@pytest.fixture
def stream(spark, odd_dir, tmp_path, capsys):
    """Provide a runner that streams edge-case data and returns the result and console labels."""

    def run(job, table, **parameters):
        options = replace(BACKLOG, console=True)
        result_df = job(
            spark,
            table.as_source(odd_dir),
            str(tmp_path),
            options=options,
            **parameters,
        )
        return result_df, {
            line.partition("> ")[0] for line in capsys.readouterr().out.splitlines()
        }

    return run


def test_window_size_not_divisible_by_slide(spark, odd_dir, stream):
    counts_df, labels = stream(
        stream_channel_counts, MARKETING_EVENTS, window=UNALIGNED_WINDOW
    )
    assert rows(counts_df) == rows(
        channel_counts(MARKETING_EVENTS.read(spark, odd_dir), UNALIGNED_WINDOW)
    )
    assert labels == {"counts"}


def test_custom_daily_limit_and_warning_message(spark, odd_dir, tmp_path, stream):
    counts_df, labels = stream(
        stream_ad_clicks_by_province,
        AD_CLICK_EVENTS,
        limit=3,
        window=UNALIGNED_WINDOW,
        message="> {limit}",
    )
    clicks_df = AD_CLICK_EVENTS.read(spark, odd_dir)
    expected_df = (
        count_clicks_by_province(clicks_df, 3, UNALIGNED_WINDOW)
        .filter("cnt > 0")
        .drop("blocked")
    )
    assert (rows(counts_df), labels) == (rows(expected_df), {"count", "black"})
    warnings_df = spark.read.parquet(f"{tmp_path}/black").select("seq", "msg")
    assert rows(warnings_df) == rows(
        blacklist(clicks_df, 3).select("seq", F.lit("> 3"))
    )


def test_custom_failure_streak_rule(spark, odd_dir, stream):
    rule_params = {"max_failures": 4, "timer": 5 * SECOND}
    alerts_df, labels = stream(
        stream_login_fail_streaks, LOGIN_EVENTS, message="locked", **rule_params
    )
    streaks_df = build_failure_streak_rule(**rule_params).alerts(
        LOGIN_EVENTS.read(spark, odd_dir)
    )
    assert rows(alerts_df) == rows(
        streaks_df.select("user_id", "alert_ts", F.lit("locked"))
    )
    assert labels == {"alerts"}


def test_custom_failure_pair_interval(spark, odd_dir, stream):
    actual_df, labels = stream(
        stream_login_fail_pairs, LOGIN_EVENTS, within=MINUTE, message="{second}"
    )
    pairs_df = failure_pairs(LOGIN_EVENTS.read(spark, odd_dir), MINUTE)
    expected_df = pairs_df.selectExpr("first_seq", "string(unix_millis(second_ts))")
    assert (rows(actual_df.select("first_seq", "msg")), labels) == (
        rows(expected_df),
        {"warnings"},
    )


def test_custom_payment_timeout(spark, odd_dir, stream):
    status_df, labels = stream(
        stream_order_payments, ORDER_FILES.table, within=15 * MINUTE
    )
    expected_df = payment_status(
        payment(15 * MINUTE).outcomes(ORDER_FILES.read(spark, odd_dir))
    )
    assert (rows(status_df), labels) == (rows(expected_df), {"pay", "timeout"})


def test_small_bitmap_saturates(spark, odd_dir, stream):
    bitmap_params = {"bitmap": Bitmap(bits=4, multiplier=31), "size": MINUTE}
    counts_df, labels = stream(
        stream_bitmap_visitors, CLICKSTREAM.table, **bitmap_params
    )
    views_df = CLICKSTREAM.read(spark, odd_dir).filter("behavior = 'pv'")
    expected_df = count_bits(
        window_bitmaps(views_df, "user_id", **bitmap_params), ["window_end"], "uv"
    )
    assert (rows(counts_df), labels) == (rows(expected_df), {"count"})
    assert max(count for _, count in rows(counts_df)) == 4


def test_window_sum_accepts_custom_value_and_time_columns(spark):
    sales = [("a", 2, at(1)), ("a", None, at(9)), ("a", 5, at(10)), ("a", 7, None)]
    sales_df = make_dataframe(spark, "shop string, amount int, sold timestamp", sales)
    assert rows(window_sum(sales_df, ["shop"], "amount", 10 * SECOND, time="sold")) == [
        (at(0), at(10), "a", 2, 2),
        (at(10), at(20), "a", 1, 5),
    ]
