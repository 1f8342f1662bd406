"""Blacklist IP addresses whose request rate suggests automated traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import MINUTE, utc_day
from clickweir.operators.windows import trailing_count
from clickweir.sources.lines import WEB_LOG


def detect_request_bursts(
    requests: DataFrame, limit: int = 30, period: timedelta = MINUTE
) -> DataFrame:
    """Return one row per IP and day on which it exceeded ``limit`` requests within ``period``."""
    return (
        trailing_count(requests, ["ip"], period)
        .filter(F.col("load") > limit)
        .groupBy("ip", utc_day("ts").alias("day"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("load").alias("peak_load"),
            F.sum("cnt").alias("over_limit"),
        )
    )


def request_burst_blacklist(
    spark: SparkSession, data_dir: str, limit: int = 30, period: timedelta = MINUTE
) -> DataFrame:
    """Build the daily blacklist of IP addresses with request bursts in the archived web log."""
    return detect_request_bursts(WEB_LOG.read(spark, data_dir), limit, period)
