"""Clickstream behavior types, with their shared filters and aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.nulls import known

VIEW, CART, BUY = "pv", "cart", "buy"


def is_view() -> Column:
    """Return a predicate that matches page view events."""
    return F.col("behavior") == VIEW


def page_views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return the page views where ``ts`` and all ``required_cols`` are non-null."""
    return events.filter(is_view()).filter(known("ts", *required_cols))


def behavior_counts(weight: str = "1") -> list[Column]:
    """Return ``views``, ``carts`` and ``buys`` aggregates, counting a row as ``weight`` events."""
    behavior_by_alias = {"views": VIEW, "carts": CART, "buys": BUY}
    return [
        F.expr(f"sum(if(behavior = '{behavior}', {weight}, 0)) as {name}")
        for name, behavior in behavior_by_alias.items()
    ]
