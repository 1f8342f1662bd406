"""The daily click quota per user and ad, and the blacklist of users who exceed it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.text import format_template
from clickweir.functions.time import utc_day
from clickweir.operators.quota import ALERT, STATUSES, DailyQuota
from clickweir.plans.wording import DAILY_LIMIT_EXCEEDED
from clickweir.sinks.days import ALL_DAYS, DayRange, overwrite_day_partitions
from clickweir.sinks.tables import write_by_label
from clickweir.sources.streams import Source
from clickweir.sources.tables import AD_CLICK_EVENTS
from clickweir.storage import new_temp_path, scratch_scope
from clickweir.streaming.archive import process_backlog
from clickweir.streaming.job import StreamJob
from clickweir.streaming.options import LIVE, StreamOptions
from clickweir.streaming.quota import QuotaBatch, is_state_expired, on_admitted

DAILY_LIMIT = 100
WARNING_SCHEMA = "user_id bigint, ad_id bigint, ts timestamp, seq bigint, msg string"


def build_click_quota(limit: int = DAILY_LIMIT) -> DailyQuota:
    """Build a quota that allows the first ``limit`` clicks per user, ad and day."""
    return DailyQuota(("user_id", "ad_id"), limit)


def get_blacklist_warnings(
    tagged: DataFrame, limit: int = DAILY_LIMIT, message: str = DAILY_LIMIT_EXCEEDED
) -> DataFrame:
    """Extract blacklist warnings from status-tagged clicks. ``message`` may use ``{limit}``."""
    msg_col = format_template(message, limit=F.lit(limit)).alias("msg")
    return tagged.filter(f"status = '{ALERT}'").select(
        "user_id", "ad_id", "ts", "seq", msg_col
    )


def blacklist(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Return one warning per user, ad and day, for the first click over the limit."""
    return get_blacklist_warnings(build_click_quota(limit).admit(clicks), limit)


def stream_ad_blacklist(
    spark: SparkSession,
    source: Source,
    output: str,
    limit: int = DAILY_LIMIT,
    message: str = DAILY_LIMIT_EXCEEDED,
    options: StreamOptions = LIVE,
) -> DataFrame:
    """Append a warning to ``black`` when a user first exceeds an ad's daily limit.

    A late click still counts, unless its day's state has expired, in which case it goes to ``late``.
    """
    job = StreamJob("ad_blacklist", spark, source, output, options)

    def write_batch(batch: QuotaBatch) -> None:
        job.emit(
            "black",
            get_blacklist_warnings(batch.admitted, limit, message),
            batch.batch_id,
        )
        if not (late_clicks := batch.arrived.filter(is_state_expired())).isEmpty():
            job.emit_late(late_clicks, batch.batch_id)

    on_admitted(
        job,
        job.read(AD_CLICK_EVENTS).drop("province", "city"),
        build_click_quota(limit),
        write_batch,
    )
    job.run()
    return job.result("black", WARNING_SCHEMA)


def ad_blacklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the stored ad clicks as a stream and return the blacklist warnings."""
    return process_backlog(stream_ad_blacklist, spark, AD_CLICK_EVENTS, data_dir)


def ad_blacklist_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: DayRange = ALL_DAYS,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Backfill the blacklist warnings for ``days`` from the stored clicks."""
    clicks = days.events(AD_CLICK_EVENTS.read(spark, data_dir))
    output = output or new_temp_path(spark, "blacklist")
    return overwrite_day_partitions(
        blacklist(clicks, limit), output, utc_day("ts"), clicks, days
    )


@scratch_scope()
def ad_click_quota_routing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    limit: int = DAILY_LIMIT,
) -> DataFrame:
    """Number the stored clicks and route each to the output for its quota status."""
    clicks = AD_CLICK_EVENTS.read(spark, data_dir).drop("province", "city")
    tagged = (
        build_click_quota(limit).tag(clicks).withColumnRenamed("number", "click_no")
    )
    return write_by_label(
        tagged, output or new_temp_path(spark, "routed_clicks"), "status", STATUSES
    )


def count_quota_outcomes(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Count passed and blocked clicks per day and ad. The counts do not require a sort."""
    return (
        _count_daily_clicks(clicks)
        .withColumn("excess", F.expr(f"greatest(clicks - {limit}, 0)"))
        .groupBy("day", "ad_id")
        .agg(
            F.expr("sum(clicks - excess) as passed"),
            F.expr("sum(excess) as blocked"),
            F.expr("count(*) as users"),
            F.expr("count_if(excess > 0) as blacklisted_users"),
            F.expr("sum(excess) / sum(clicks) as blocked_share"),
        )
    )


def ad_invalid_click_report(
    spark: SparkSession, data_dir: str, limit: int = DAILY_LIMIT
) -> DataFrame:
    """Build the advertiser report of passed and blocked clicks and users per ad and day."""
    return count_quota_outcomes(AD_CLICK_EVENTS.read(spark, data_dir), limit)


def count_outcomes_per_limit(clicks: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Simulate the passed, blocked and warning counts per day and ``daily_limit``."""
    return (
        _count_daily_clicks(clicks)
        .withColumn("daily_limit", F.explode(F.lit(sorted(set(limits)))))
        .groupBy("day", "daily_limit")
        .agg(
            F.expr("sum(least(clicks, daily_limit)) as passed"),
            F.expr("sum(greatest(clicks - daily_limit, 0)) as blocked"),
            F.expr("count_if(clicks > daily_limit) as warnings"),
        )
    )


def click_limit_tradeoff(
    spark: SparkSession,
    data_dir: str,
    limits: Sequence[int] = (5, 10, 20, 50, 100, 200),
) -> DataFrame:
    """Backtest each candidate daily limit against the stored clicks."""
    return count_outcomes_per_limit(AD_CLICK_EVENTS.read(spark, data_dir), limits)


def _count_daily_clicks(clicks: DataFrame) -> DataFrame:
    quota = build_click_quota()
    return (
        quota.countable(clicks)
        .groupBy(*quota.account)
        .agg(F.count("*").alias("clicks"))
    )
