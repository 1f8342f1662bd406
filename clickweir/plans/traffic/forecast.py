"""Forecast each category's hourly page views for one day.

The forecast is the product of the category's average daily views, a day-of-week factor and the
hour's share of daily views. Recent days are weighted more heavily. For low-traffic categories,
weekly and daily seasonality shrink toward the global (shop-wide) seasonality.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.time import DAY, HOUR, time_diff, micros, utc_hour
from clickweir.operators.holdout import get_holdout_start
from clickweir.operators.windows import tumbling_aggregate
from clickweir.plans.clickstream import page_views
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize

HALF_LIFE_DAYS = 14
# Prior strength: the view count at which category and global seasonality have equal weight.
SEASONALITY_PRIOR_VIEWS = 500

_WEIGHT = f"pow(0.5, age / {HALF_LIFE_DAYS})"
_WEEKDAY_WEIGHT = f"if(age % 7 = 0, {_WEIGHT}, 0)"


def forecast_last_day(events: DataFrame) -> DataFrame:
    """Return hourly ``forecast_pv`` and ``actual_pv`` for the last day, fitting on earlier days."""
    views = page_views(events, "category_id")
    hourly_views = materialize(
        tumbling_aggregate(views, ["category_id"], {"pv": F.count("*")})
    )
    holdout_start = get_holdout_start(hourly_views, 1, "window_start")
    age_days = -time_diff(holdout_start, "window_start", DAY)
    hourly_views = hourly_views.withColumns(
        {"age": age_days, "hour": utc_hour("window_start")}
    )
    actuals = hourly_views.filter("age = 0").select("category_id", "hour", "pv")
    hour_end_micros = F.unix_micros(holdout_start) + (F.col("hour") + 1) * micros(HOUR)
    return (
        _forecast_hourly_views(hourly_views.filter("age > 0"))
        .join(actuals, ["category_id", "hour"], "left")
        .select(
            "category_id",
            F.timestamp_micros(hour_end_micros).alias("window_end"),
            "forecast_pv",
            F.zeroifnull("pv").alias("actual_pv"),
        )
    )


def page_view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's hourly views for the latest day of the stored clickstream."""
    return forecast_last_day(BEHAVIOR_EVENTS.read(spark, data_dir))


def _forecast_hourly_views(history: DataFrame) -> DataFrame:
    """Compute ``forecast_pv`` per category and ``hour`` from hourly views with ``age`` in days."""
    total_weight, weekday_weight, global_factor = _compute_global_weekday_seasonality(
        history
    )
    hourly_totals = (
        history.select(
            "category_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
        )
        .distinct()
        .unionByName(history, allowMissingColumns=True)
        .groupBy("category_id", "hour")
        .agg(
            F.expr(f"nvl(sum(pv * {_WEIGHT}), 0) as views"),
            F.expr(f"nvl(sum(pv * {_WEEKDAY_WEIGHT}), 0) as weekday_views"),
        )
    )
    category_window = Window.partitionBy("category_id")
    prior = SEASONALITY_PRIOR_VIEWS
    total_views = F.sum("views").over(category_window)
    weekday_views = F.sum("weekday_views").over(category_window)
    avg_daily_views = total_views / total_weight
    weekday_factor = (weekday_views + prior * global_factor) / (
        avg_daily_views * weekday_weight + prior
    )
    hourly_share = (
        F.col("views")
        + prior * F.get(F.lit(_compute_global_hourly_shares(history)), "hour")
    ) / (total_views + prior)
    forecast = avg_daily_views * weekday_factor * hourly_share
    return hourly_totals.select("category_id", "hour", forecast.alias("forecast_pv"))


def _compute_global_weekday_seasonality(
    history: DataFrame,
) -> tuple[float, float, float]:
    """Return the total weight of all days, the forecast weekday's weight and its global factor."""
    total_weight, weekday_weight, total_views, weekday_views = (
        history.groupBy("age")
        .agg(F.sum("pv").alias("pv"))
        .selectExpr(
            f"sum({_WEIGHT})",
            f"sum({_WEEKDAY_WEIGHT})",
            f"sum(pv * {_WEIGHT})",
            f"sum(pv * {_WEEKDAY_WEIGHT})",
        )
        .first()
    )
    if not weekday_weight:
        return total_weight or 1.0, 0.0, 1.0
    return (
        total_weight,
        weekday_weight,
        (weekday_views / weekday_weight) / (total_views / total_weight),
    )


def _compute_global_hourly_shares(history: DataFrame) -> list[float]:
    """Return the share of weighted views for each of the 24 hours, across all categories."""
    views_by_hour = dict(
        history.groupBy("hour").agg(F.expr(f"sum(pv * {_WEIGHT})")).collect()
    )
    total_views = sum(views_by_hour.values()) or 1.0
    return [views_by_hour.get(hour, 0.0) / total_views for hour in range(24)]
