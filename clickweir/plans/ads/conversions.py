"""Conversion attribution: match ad clicks to subsequent purchases."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR
from clickweir.operators.patterns import SequencePattern
from clickweir.plans.clickstream import BUY
from clickweir.sources.streams import Source
from clickweir.sources.tables import AD_CLICK_EVENTS, BEHAVIOR_EVENTS
from clickweir.storage import new_temp_path
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import BACKLOG, LIVE, StreamOptions
from clickweir.streaming.patterns import on_pattern_outcomes

CONVERSION_SCHEMA = (
    "seq bigint, user_id bigint, ad_id bigint, click_ts timestamp, buy_ts timestamp"
)


def stream_ad_conversions(
    spark: SparkSession,
    click_source: Source,
    purchase_source: Source,
    output: str,
    within: timedelta = HOUR,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append each click to ``conversions`` on the user's next purchase or on timeout.

    An interval join would pair every click of a highly active user with all their purchases.
    Instead, both streams are merged into one sequence per user, keeping only pending clicks.
    """
    job = StreamJob("ad_conversions", spark, click_source, output, options)
    clicks = (
        job.read(AD_CLICK_EVENTS)
        .filter("ad_id is not null")
        .selectExpr("user_id", "ts", "false as is_buy", "seq", "ad_id")
    )
    purchases = (
        job.read(BEHAVIOR_EVENTS, purchase_source)
        .filter(f"behavior = '{BUY}'")
        .selectExpr(
            "user_id", "ts", "true as is_buy", "bigint(null) seq", "bigint(null) ad_id"
        )
    )
    is_buy = F.col("is_buy")
    pattern = SequencePattern(
        ["user_id"], ~is_buy, is_buy, within, order=("ts", "is_buy", "seq")
    )

    def write_batch(outcomes: DataFrame, batch_id: int) -> None:
        conversions = outcomes.selectExpr(
            "seq",
            "user_id",
            "ad_id",
            "ts as click_ts",
            "if(matched, next.ts, null) as buy_ts",
        )
        job.emit("conversions", conversions, batch_id)

    on_pattern_outcomes(job, [clicks, purchases], pattern, write_batch)
    job.run()
    return job.result("conversions", CONVERSION_SCHEMA)


def ad_click_conversions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored ad click with the user's next purchase time within an hour, if any."""
    clicks = AD_CLICK_EVENTS.as_source(data_dir)
    purchases = BEHAVIOR_EVENTS.as_source(data_dir)
    output = new_temp_path(spark, "conversions")
    return stream_ad_conversions(spark, clicks, purchases, output, options=BACKLOG)
