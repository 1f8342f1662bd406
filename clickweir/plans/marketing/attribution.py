"""Attribute installs to channels using last-click or multi-touch (Markov chain) attribution."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import DAY, add_duration
from clickweir.operators.removal import compute_removal_probabilities
from clickweir.operators.skew import SaltedJoin
from clickweir.operators.timeline import NearestNonNull, Timeline
from clickweir.plans.marketing import CLICK, INSTALL
from clickweir.sources.tables import MARKETING_EVENTS
from clickweir.storage import materialize, scratch_scope


def last_click_attribution(events: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Return each user's first install and last click less than ``lookback`` before it, if any."""
    installs = _get_first_installs(events)
    last_clicks = (
        SaltedJoin(_get_distinct_clicks(events), ["user_id"])
        .join(installs)
        .filter("ts <= install_ts")
        .filter(F.col("ts") > add_duration("install_ts", -lookback))
        .groupBy("user_id")
        .agg(
            F.expr("min(struct(-unix_micros(ts), channel)).channel as channel"),
            F.max("ts").alias("click_ts"),
        )
    )
    return installs.join(last_clicks, "user_id", "left")


def install_attribution(
    spark: SparkSession, data_dir: str, lookback: timedelta = DAY
) -> DataFrame:
    """Attribute each user's first install to the channel of the last preceding click."""
    return last_click_attribution(MARKETING_EVENTS.read(spark, data_dir), lookback)


def count_channel_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from channel ``node`` to channel ``target`` up to each user's first install.

    A path starts at a null node and ends at a null target, where ``success`` marks an install.
    """
    clicks = materialize(
        SaltedJoin(_get_distinct_clicks(events), ["user_id"])
        .join(_get_first_installs(events), "left")
        .filter("install_ts is null or ts <= install_ts")
    )
    click_transitions = (
        Timeline.of(clicks, ["user_id"], ["ts", "channel"])
        .before(node=NearestNonNull(F.col("channel")))
        .rows.selectExpr("node", "channel as target", "false as success")
    )
    terminal_transitions = clicks.groupBy("user_id").agg(
        F.expr("max(struct(ts, channel)).channel as node"),
        F.expr("count(install_ts) > 0 as success"),
    )
    transitions = click_transitions.unionByName(
        terminal_transitions, allowMissingColumns=True
    )
    return transitions.groupBy("node", "target", "success").agg(
        F.count("*").alias("cnt")
    )


@scratch_scope()
def removal_effects(events: DataFrame) -> DataFrame:
    """Return the relative drop in install probability when each channel is removed."""
    effects = compute_removal_probabilities(
        count_channel_transitions(events)
    ).selectExpr(
        "node as channel",
        "chance as p_install",
        "chance_without as p_without",
        "if(chance = 0, 0, 1 - chance_without / chance) as removal_effect",
    )
    return materialize(effects, is_result=True)


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute installs across the stored click paths by each channel's removal effect."""
    return removal_effects(MARKETING_EVENTS.read(spark, data_dir))


def _get_distinct_clicks(events: DataFrame) -> DataFrame:
    columns = ("user_id", "ts", "channel")
    return (
        events.filter(f"behavior = '{CLICK}'")
        .filter(known(*columns))
        .select(*columns)
        .distinct()
    )


def _get_first_installs(events: DataFrame) -> DataFrame:
    installs = events.filter(f"behavior = '{INSTALL}'").filter(known("user_id", "ts"))
    return installs.groupBy("user_id").agg(F.min("ts").alias("install_ts"))
