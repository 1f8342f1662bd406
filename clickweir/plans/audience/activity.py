"""Daily active, new and weekly active visitors, and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickweir.functions.time import utc_day
from clickweir.plans.clickstream import page_views
from clickweir.sources.tables import BEHAVIOR_EVENTS


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Compute ``pv`` and exact visitor counts ``uv``, ``new_uv`` and ``uv_7d`` per day with views.

    A visit adds its user to the rolling seven-day count only on days not covered by their previous
    visit, starting ``fresh_from`` days after it. This avoids exploding each user into seven rows.
    """
    gap_days = F.datediff(
        "day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    )
    counts_by_gap = (
        page_views(events)
        .groupBy("user_id", utc_day("ts").alias("day"))
        .agg(F.count("*").alias("views"))
        .withColumn("pause", gap_days)
        .groupBy("day", F.expr("greatest(7 - pause, 0) as fresh_from"))
        .agg(
            F.sum("views").alias("views"),
            F.count("user_id").alias("users"),
            F.expr("count_if(user_id is not null and pause is null) as newcomers"),
        )
    )
    return (
        counts_by_gap.selectExpr("*", "explode(sequence(0, 6)) as age")
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.expr("sum(if(age = 0, views, 0)) as pv"),
            F.expr("sum(if(age = 0, users, 0)) as uv"),
            F.expr("sum(if(age = 0, newcomers, 0)) as new_uv"),
            F.expr("sum(if(age >= fresh_from, users, 0)) as uv_7d"),
        )
        .filter("pv > 0")
    )


def daily_active_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and daily, new and seven-day visitors per day in the stored events."""
    return compute_daily_activity(BEHAVIOR_EVENTS.read(spark, data_dir))


def retention(events: DataFrame) -> DataFrame:
    """Compute the retention rate per cohort (day of first view) and number of days since."""
    visit_days = page_views(events, "user_id").select(
        "user_id", utc_day("ts").alias("day")
    )
    return (
        visit_days.distinct()
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_day"))
        )
        .withColumn("retention", F.expr("visitors / cohort_size"))
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new visitors in the stored clickstream."""
    return retention(BEHAVIOR_EVENTS.read(spark, data_dir))
