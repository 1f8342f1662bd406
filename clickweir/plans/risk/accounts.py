"""Account risk profiles: alert counts and purchases since the first alert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.operators.skew import SaltedJoin
from clickweir.plans.ads.quota import blacklist
from clickweir.plans.clickstream import BUY
from clickweir.plans.logins.pairs import failure_pairs
from clickweir.sources.tables import AD_CLICK_EVENTS, BEHAVIOR_EVENTS, LOGIN_EVENTS
from clickweir.storage import materialize


def build_risk_profiles(
    logins: DataFrame, clicks: DataFrame, events: DataFrame
) -> DataFrame:
    """Count login failure pairs, blacklistings and post-alert purchases per flagged account."""
    login_alerts = failure_pairs(logins).selectExpr(
        "user_id", "second_ts as ts", "true as is_pair"
    )
    flagged_accounts = materialize(
        login_alerts.union(blacklist(clicks).selectExpr("user_id", "ts", "false"))
        .groupBy("user_id")
        .agg(
            F.expr("count_if(is_pair) as fail_pairs"),
            F.expr("count_if(not is_pair) as blacklistings"),
            F.min("ts").alias("first_alert_ts"),
        )
    )
    purchases = events.filter(f"behavior = '{BUY}'").filter(known("user_id", "ts"))
    post_alert_purchases = (
        SaltedJoin(purchases.groupBy("user_id", "ts").count(), ["user_id"], by=["ts"])
        .join(flagged_accounts)
        .filter("ts >= first_alert_ts")
        .groupBy("user_id")
        .agg(F.sum("count").alias("buys_after"))
    )
    return flagged_accounts.join(post_alert_purchases, "user_id", "left").fillna(
        0, "buys_after"
    )


def account_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-account risk profiles from login alerts, ad blacklistings and later purchases."""
    tables = (LOGIN_EVENTS, AD_CLICK_EVENTS, BEHAVIOR_EVENTS)
    return build_risk_profiles(*(table.read(spark, data_dir) for table in tables))
