"""Detect attacks that per-account failure rules miss: takeovers, password spraying and rings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import HOUR, MINUTE
from clickweir.operators.components import connected_components
from clickweir.operators.distinct import sliding_distinct
from clickweir.operators.skew import SaltedJoin
from clickweir.operators.timeline import NearestNonNull, Timeline, Sum
from clickweir.operators.windows import SlidingWindow
from clickweir.plans.logins import FAILED, SUCCEEDED
from clickweir.sources.tables import LOGIN_EVENTS
from clickweir.storage import materialize

LAST_HOUR = SlidingWindow(HOUR, 5 * MINUTE)


def detect_account_takeovers(logins: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return successful logins directly after a failure streak, flagging IPs new to the account."""
    attempts = logins.filter(known("user_id", "ts")).withColumn(
        "failed", F.expr(FAILED)
    )
    streak_start = F.expr(
        "if(failed and after_failure is not true, struct(ts, failed_before), null)"
    )
    suspicious_logins = (
        Timeline.of(attempts, ["user_id"])
        .before(
            after_failure=NearestNonNull(F.col("failed")),
            failed_before=Sum(F.col("failed")),
        )
        .before(run=NearestNonNull(streak_start))
        .rows.withColumn("failures", F.expr("failed_before - run.failed_before"))
        .filter(f"{SUCCEEDED} and after_failure and failures >= {min_failures}")
    )
    first_success_per_ip = (
        attempts.filter(SUCCEEDED)
        .groupBy("user_id", "ip")
        .agg(F.expr("min(struct(ts, seq)).seq as seq"))
        .selectExpr("seq", "true as debut")
    )
    return suspicious_logins.join(first_success_per_ip, "seq", "left").selectExpr(
        "seq",
        "user_id",
        "ts",
        "ip",
        "failures",
        "run.ts as first_fail_ts",
        "if(ip is null, null, debut is not null) as new_ip",
    )


def account_takeover_alerts(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Flag the stored logins that succeeded directly after several failures."""
    return detect_account_takeovers(LOGIN_EVENTS.read(spark, data_dir), min_failures)


def detect_password_spraying(
    logins: DataFrame, min_accounts: int = 5, window: SlidingWindow = LAST_HOUR
) -> DataFrame:
    """Return the IPs with failed logins on at least ``min_accounts`` accounts per sliding window."""
    counts = sliding_distinct(
        _filter_attributable_failures(logins), ["ip"], "user_id", window
    )
    spraying_ips = counts.filter(F.col("ids") >= min_accounts)
    return spraying_ips.selectExpr(
        "window_end", "ip", "ids as accounts", "cnt as failures"
    )


def password_spraying_addresses(
    spark: SparkSession,
    data_dir: str,
    min_accounts: int = 5,
    window: SlidingWindow = LAST_HOUR,
) -> DataFrame:
    """Find the IP addresses with failed logins on many distinct accounts within an hour."""
    return detect_password_spraying(
        LOGIN_EVENTS.read(spark, data_dir), min_accounts, window
    )


def find_attack_rings(logins: DataFrame) -> DataFrame:
    """Return accounts transitively linked by failures from shared IPs, with their ring and its size.

    Each account is linked to the minimum user ID for the IP, which connects all of that IP's
    accounts with only one edge per account.
    """
    failures = materialize(
        _filter_attributable_failures(logins).select("ip", "user_id").distinct()
    )
    min_user_per_ip = materialize(
        failures.groupBy("ip").agg(F.min("user_id").alias("node"))
    )
    edges = (
        SaltedJoin(failures, ["ip"])
        .join(min_user_per_ip)
        .selectExpr("node", "user_id as other")
    )
    components = connected_components(edges)
    ip_counts = min_user_per_ip.groupBy("node").agg(F.count("*").alias("ips"))
    rings = (
        components.join(ip_counts, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("*").alias("ring_users"),
            F.sum("ips").alias("ring_ips"),
        )
    )
    ring_members = SaltedJoin(components, ["component"]).join(rings)
    return ring_members.selectExpr(
        "node as user_id", "ring_id", "ring_users", "ring_ips"
    )


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack campaigns by the source IPs of their failed logins."""
    return find_attack_rings(LOGIN_EVENTS.read(spark, data_dir))


def _filter_attributable_failures(logins: DataFrame) -> DataFrame:
    return logins.filter(f"{FAILED} and user_id is not null and ip != ''")
