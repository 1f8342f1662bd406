"""Item trends: top items per category, trending items and ranking streaks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.time import HOUR, micros, add_duration
from clickweir.operators.ranking import top_n
from clickweir.operators.windows import SlidingWindow, tumbling_aggregate
from clickweir.plans.clickstream import page_views
from clickweir.plans.items.hot import LAST_HOUR, hot_items
from clickweir.sources.tables import BEHAVIOR_EVENTS


def rank_items_per_category(events: DataFrame, top: int = 3) -> DataFrame:
    """Return the most viewed items per category and hour, with total views as ``category_pv``."""
    group_keys = ["window_end", "category_id"]
    counts = _count_hourly_views(events, "category_id", "item_id")
    totals = counts.groupBy(*group_keys).agg(F.sum("cnt").alias("category_pv"))
    top_items = top_n(counts, group_keys, [F.desc("cnt"), "item_id"], top)
    return top_items.join(totals, group_keys).select(
        *group_keys, "rank", "item_id", "cnt", "category_pv"
    )


def hot_items_per_category(
    spark: SparkSession, data_dir: str, top: int = 3
) -> DataFrame:
    """Return the most viewed items per category and hour in the stored clickstream."""
    return rank_items_per_category(BEHAVIOR_EVENTS.read(spark, data_dir), top)


def rank_items_by_view_gain(events: DataFrame, top: int = 3) -> DataFrame:
    """Return each hour's items with the largest hour-over-hour ``gain`` in views."""
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = F.lag("window_end").over(item_window) == add_duration(
        "window_end", -HOUR
    )
    gains = (
        _count_hourly_views(events, "item_id")
        .withColumn(
            "prev_cnt",
            F.when(is_consecutive, F.lag("cnt").over(item_window)).otherwise(0),
        )
        .withColumn("gain", F.expr("cnt - prev_cnt"))
        .filter("gain > 0")
    )
    ranked = top_n(gains, ["window_end"], [F.desc("gain"), "item_id"], top)
    return ranked.select("window_end", "rank", "item_id", "cnt", "prev_cnt", "gain")


def trending_items(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Return the items whose views increased most in each hour of the stored clickstream."""
    return rank_items_by_view_gain(BEHAVIOR_EVENTS.read(spark, data_dir), top)


def find_ranking_streaks(
    ranking: DataFrame, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Return one row per item and streak of consecutive windows in which it was ranked."""
    row_num = F.row_number().over(Window.partitionBy("item_id").orderBy("window_end"))
    # Gaps and islands: window_end - row_num * slide is constant within a streak.
    streak_id = F.unix_micros("window_end") - row_num.cast("long") * micros(
        window.slide
    )
    return (
        ranking.withColumn("run", streak_id)
        .groupBy("item_id", "run")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count("*").alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("run")
    )


def hot_item_streaks(
    spark: SparkSession, data_dir: str, window: SlidingWindow = LAST_HOUR, top: int = 3
) -> DataFrame:
    """Return the start, length and best rank of each streak in the hot item ranking."""
    return find_ranking_streaks(
        hot_items(BEHAVIOR_EVENTS.read(spark, data_dir), window, top), window
    )


def _count_hourly_views(events: DataFrame, *keys: str) -> DataFrame:
    return tumbling_aggregate(page_views(events, *keys), keys, {"cnt": F.count("*")})
