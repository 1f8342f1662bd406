"""Test that order-sensitive jobs process each event or route it to the late output, never both."""

import time
from dataclasses import replace

import pytest

from clickweir.plans.ads.conversions import stream_ad_conversions
from clickweir.plans.logins.pairs import stream_login_fail_pairs
from clickweir.plans.logins.streaks import stream_login_fail_streaks
from clickweir.plans.orders.payments import stream_order_payments
from clickweir.sources.tables import (
    AD_CLICK_EVENTS,
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_FILE_LINES,
)
from clickweir.streaming.options import LIVE
from tests.support import FileFeed, at, rows

CATCH_UP = LIVE.for_delivery(is_last=False)
FINISH = LIVE.for_delivery(is_last=True)


def read_late_values(spark, output_dir, column: str) -> list:
    return [
        value
        for (value,) in rows(spark.read.parquet(f"{output_dir}/late").select(column))
    ]


@pytest.mark.parametrize("restarts", [True, False])
def test_each_order_is_either_processed_or_routed_to_late_output(
    spark, tmp_path, restarts
):
    feed = FileFeed(tmp_path / "feed", ORDER_FILE_LINES)
    source = feed.source if restarts else replace(feed.source, batch_limit=1)
    batches = [[101], [50, 201], [99, 100, 102, 200, 202]]
    for seconds in batches:
        feed.deliver(
            (second, "orders.txt", f"{second},create,,{second}") for second in seconds
        )
        # Files are processed in modification-time order.
        time.sleep(0.02)
        if restarts and seconds is not batches[-1]:
            stream_order_payments(spark, source, str(tmp_path), options=CATCH_UP)
    result_df = stream_order_payments(spark, source, str(tmp_path), options=FINISH)
    processed_ids = [order_id for (order_id,) in rows(result_df.select("order_id"))]
    late_ids = read_late_values(spark, tmp_path, "order_id")
    assert sorted(processed_ids + late_ids) == sorted(sum(batches, []))
    # For back-to-back micro-batches, Spark detects late events with the previous batch's watermark.
    assert late_ids == ([50, 99, 100, 102, 200] if restarts else [99, 100])


@pytest.mark.parametrize(
    ("job", "late"),
    [(stream_login_fail_pairs, [1, 2, 3]), (stream_login_fail_streaks, [1, 2])],
)
def test_late_logins_are_routed_to_late_output(spark, tmp_path, job, late):
    feed = FileFeed(tmp_path / "feed", LOGIN_EVENTS)
    feed.deliver([(0, 2, None, "success", at(100.5))])
    job(spark, feed.source, str(tmp_path), options=CATCH_UP)
    assert not (tmp_path / "late").exists()
    feed.deliver(
        (seq, 1, None, "fail", at(s)) for seq, s in enumerate([98.8, 98.9, 99.2], 1)
    )
    assert rows(job(spark, feed.source, str(tmp_path), options=CATCH_UP)) == []
    assert read_late_values(spark, tmp_path, "seq") == late


def test_lateness_uses_minimum_watermark_across_streams(spark, tmp_path):
    clicks = FileFeed(tmp_path / "clicks", AD_CLICK_EVENTS)
    purchases = FileFeed(tmp_path / "purchases", BEHAVIOR_EVENTS)
    purchases.deliver([(2, 1, 1, "buy", at(100))])
    for seconds, options in (([500], CATCH_UP), ([50, 300], FINISH)):
        clicks.deliver(
            (second, 1, 1, "north", "port", at(second)) for second in seconds
        )
        result_df = stream_ad_conversions(
            spark, clicks.source, purchases.source, str(tmp_path), options=options
        )
    assert result_df.count() == 2
    assert read_late_values(spark, tmp_path, "ts") == [at(50)]
