"""Hourly top pages excluding static files, and daily heavy-hitter URLs in bounded memory."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import utc_day
from clickweir.operators.ranking import top_n
from clickweir.operators.windows import tumbling_aggregate
from clickweir.sources.lines import WEB_LOG

STATIC_FILE_TYPES = ("css", "js", "png", "jpg", "ico")


def rank_top_pages(
    requests: DataFrame, top: int = 10, static_types: Sequence[str] = STATIC_FILE_TYPES
) -> DataFrame:
    """Return each hour's most requested pages and their distinct IP counts (``ips``).

    Query strings and fragments are stripped from URLs before counting.
    """
    static_pattern = rf"(?i)\.({'|'.join(map(re.escape, static_types))})\z"
    page = F.substring_index(F.substring_index("url", "?", 1), "#", 1)
    pages = requests.withColumn("page", page).filter(
        ~F.col("page").rlike(static_pattern)
    )
    metrics = {"cnt": F.count("*"), "ips": F.count_distinct("ip")}
    counts = tumbling_aggregate(pages, ["page"], metrics)
    ranked = top_n(counts, ["window_end"], [F.desc("cnt"), "page"], top)
    return ranked.select("window_end", "rank", "page", *metrics)


def hot_pages(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the most requested pages per hour in the archived web log, excluding static files."""
    return rank_top_pages(WEB_LOG.read(spark, data_dir), top)


def find_heavy_hitter_urls(requests: DataFrame, share: float = 0.005) -> DataFrame:
    """Find the URLs with at least ``share`` of a day's requests, using one sketch per day.

    The sketch is sized to keep the count error below 10% of ``share``. The reporting threshold is
    90% of ``share``, so there are no false negatives and no URL below 80% of it is reported.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError("the share must lie between 0.0001 and 1")
    # The error of a frequent-items sketch is at most 3.5 / max_items_tracked of the total.
    max_items_tracked = math.ceil(35 / share)
    threshold = 0.9 * share
    frequent_urls = F.expr(
        f"approx_top_k(url, {math.ceil(2 / share)}, {max_items_tracked})"
    )
    return (
        requests.groupBy(utc_day("ts").alias("day"))
        .agg(frequent_urls.alias("frequent"), F.count("*").alias("day_requests"))
        .selectExpr("day", "inline(frequent) as (url, approx_cnt)", "day_requests")
        .filter(F.col("approx_cnt") >= F.col("day_requests") * threshold)
    )


def approx_heavy_hitter_urls(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Return the daily heavy-hitter URLs in the archived web log, with approximate counts."""
    return find_heavy_hitter_urls(WEB_LOG.read(spark, data_dir), share)
