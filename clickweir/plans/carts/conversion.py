"""Item conversion funnels and cart abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import DAY, HOUR
from clickweir.operators.patterns import SequencePattern, funnel_counts, funnel_depth
from clickweir.plans.clickstream import BUY, CART, VIEW
from clickweir.sources.tables import BEHAVIOR_EVENTS

CHECKOUT_TIMEOUT = HOUR

_USER_ITEM_KEYS = ("user_id", "item_id")


def compute_item_funnels(events: DataFrame, within: timedelta = DAY) -> DataFrame:
    """Count the users who viewed, then carted, then bought each item in less than ``within``."""
    valid_events = events.filter(known(*_USER_ITEM_KEYS, "ts"))
    depths = funnel_depth(
        valid_events, _USER_ITEM_KEYS, "behavior", (VIEW, CART, BUY), within
    )
    return funnel_counts(depths, "item_id", ["viewers", "carters", "buyers"])


def view_cart_buy_funnel(
    spark: SparkSession, data_dir: str, within: timedelta = DAY
) -> DataFrame:
    """Compute the view-cart-purchase funnel for each item in the stored clickstream."""
    return compute_item_funnels(BEHAVIOR_EVENTS.read(spark, data_dir), within)


def compute_cart_outcomes(
    events: DataFrame, within: timedelta = CHECKOUT_TIMEOUT
) -> DataFrame:
    """Return each distinct cart addition, its ``deadline`` and whether it was ``bought`` by then."""
    steps = events.filter(F.col("behavior").isin(CART, BUY))
    steps = steps.selectExpr(
        *_USER_ITEM_KEYS, "ts", f"behavior = '{BUY}' as is_buy"
    ).distinct()
    is_buy = F.col("is_buy")
    pattern = SequencePattern(
        _USER_ITEM_KEYS, ~is_buy, is_buy, within, order=("ts", "is_buy")
    )
    return pattern.outcomes(steps).selectExpr(
        *_USER_ITEM_KEYS, "ts as cart_ts", "deadline", "matched as bought"
    )


def abandoned_carts(
    spark: SparkSession, data_dir: str, within: timedelta = CHECKOUT_TIMEOUT
) -> DataFrame:
    """Return the stored cart additions whose item was not purchased by the deadline."""
    outcomes = compute_cart_outcomes(BEHAVIOR_EVENTS.read(spark, data_dir), within)
    return outcomes.filter("not bought").drop("bought")
