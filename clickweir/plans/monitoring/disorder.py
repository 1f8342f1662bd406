"""Arrival delay and out-of-order event metrics for tuning watermark delays."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import (
    MICROSECOND,
    MILLISECOND,
    SECOND,
    time_diff,
    micros,
    utc_day,
)
from clickweir.operators.arrival import with_arrival_watermark
from clickweir.sources.lines import CLICKSTREAM, LINE_FEEDS, WEB_LOG
from clickweir.sources.tables import AD_CLICK_EVENTS, LOGIN_EVENTS

PERCENTILES = (50, 90, 95, 99)


def compute_out_of_order_stats(feeds: dict[str, DataFrame]) -> DataFrame:
    """Count out-of-order events per feed and measure their lag behind the max event time so far."""
    events = _union_feeds(feeds, "feed", "seq", "ts")
    lag = F.greatest(time_diff("ts", "watermark", MICROSECOND), F.lit(0))
    return (
        with_arrival_watermark(events, timedelta(0), feeds=["feed"])
        .withColumn("lag", lag)
        .groupBy("feed")
        .agg(
            F.expr("count(*) as events"),
            F.expr("count_if(lag > 0) as out_of_order"),
            F.expr(f"count_if(lag > {micros(SECOND)}) as over_1s"),
            F.expr(f"count_if(lag > {micros(61 * SECOND)}) as over_61s"),
            F.expr(f"max(lag) div {micros(MILLISECOND)} as max_lag_ms"),
        )
    )


def feed_out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-order statistics for each archived feed."""
    parsed_feeds = {feed.table.name: feed.read(spark, data_dir) for feed in LINE_FEEDS}
    typed_feeds = {
        table.name: table.read(spark, data_dir)
        for table in (AD_CLICK_EVENTS, LOGIN_EVENTS)
    }
    return compute_out_of_order_stats(parsed_feeds | typed_feeds)


def estimate_arrival_delays(
    topics: dict[str, DataFrame], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the delay from event time to ``received_at`` per topic and day.

    Uses a mergeable quantile sketch with a relative rank error of at most 0.05%.
    """
    delay = time_diff("ts", "received_at", MILLISECOND)
    estimates = F.percentile_approx(
        delay, [percentile / 100 for percentile in percentiles], 2000
    )
    return (
        _union_feeds(topics, "topic", "received_at", "ts")
        .groupBy("topic", utc_day("received_at").alias("day"))
        .agg(F.count("*").alias("events"), estimates.alias("delay_ms"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "topic", "day", "events", F.inline(F.arrays_zip("percentile", "delay_ms"))
        )
        .select("topic", "day", "percentile", "events", "delay_ms")
    )


def approx_arrival_delay_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate event-to-broker delay percentiles per archived topic and day."""
    topics = {
        feed.table.name: feed.read(spark, data_dir) for feed in (CLICKSTREAM, WEB_LOG)
    }
    return estimate_arrival_delays(topics, percentiles)


def _union_feeds(
    feeds: dict[str, DataFrame], label_col: str, *columns: str
) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), *columns) for name, df in feeds.items()
    )
    return reduce(DataFrame.union, labelled_dfs).filter("ts is not null")
