"""Item-to-item view transitions and PageRank over the transition graph."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import MINUTE, add_duration
from clickweir.operators.ranking import top_n
from clickweir.operators.timeline import NearestNonNull, Timeline
from clickweir.operators.walks import page_rank
from clickweir.plans.clickstream import page_views
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, scratch_scope

MAX_VIEW_GAP = 30 * MINUTE


def browse_steps(events: DataFrame, within: timedelta = MAX_VIEW_GAP) -> DataFrame:
    """Count users' consecutive-view transitions from ``item_id`` to ``next_item_id`` as ``cnt``."""
    views = page_views(events, "user_id", "item_id").select("user_id", "ts", "item_id")
    return (
        Timeline.of(
            views, ["user_id"], ["ts", "item_id"], merge_ties=DataFrame.distinct
        )
        .after(next=NearestNonNull(F.struct("ts", "item_id")))
        .rows.filter("next.item_id != item_id")
        .filter(F.col("next.ts") <= add_duration("ts", within))
        .groupBy("item_id", F.col("next.item_id").alias("next_item_id"))
        .agg(F.count("*").alias("cnt"))
    )


def items_viewed_next(
    spark: SparkSession, data_dir: str, top: int = 3, within: timedelta = MAX_VIEW_GAP
) -> DataFrame:
    """Return the items most often viewed immediately after each item."""
    transitions = browse_steps(BEHAVIOR_EVENTS.read(spark, data_dir), within)
    ranked = top_n(transitions, ["item_id"], [F.desc("cnt"), "next_item_id"], top)
    return ranked.select("item_id", "rank", "next_item_id", "cnt")


@scratch_scope()
def browse_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each viewed item's PageRank ``score`` and number of incoming transitions."""
    views = materialize(page_views(events, "user_id", "item_id").drop("category_id"))
    edges = materialize(browse_steps(views).toDF("node", "target", "cnt"))
    scores = page_rank(views.selectExpr("item_id as node"), edges, damping)
    return materialize(scores.toDF("item_id", "score", "steps_in"), is_result=True)


def item_browse_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Score the items in the stored clickstream by PageRank over view transitions."""
    return browse_rank(BEHAVIOR_EVENTS.read(spark, data_dir), damping)
