"""Recommend unseen items to each user based on category affinity and item popularity.

The model assumes a user picks a category, then an item within it. Category probabilities come from
the user's history, smoothed with pseudo-counts from the global distribution. Item probabilities are
proportional to distinct viewers. A user's best items are therefore among the top unseen entries of
the popularity rankings for their categories and of the global ranking. The ``chart`` column
identifies a ranking, and ``place`` is the zero-based rank within it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.operators.holdout import get_holdout_start
from clickweir.operators.ranking import top_n
from clickweir.operators.skew import SaltedJoin, get_parallelism
from clickweir.operators.timeline import Max, Timeline, Sum
from clickweir.plans.clickstream import page_views
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path, scratch_scope

AVERAGE_VIEWS = 2

# Candidates outnumber views and compress well, so sizing partitions by bytes would overload tasks.
ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_PLACES = 500_000

# Rankings are keyed by category ID. These two sentinel keys are outside the category ID range.
_OVERALL, _UNCATEGORIZED = 2**32, 2**32 + 1


@scratch_scope()
def recommend(
    events: DataFrame, run: RunFolder, top: int = 10, test_days: int = 7
) -> DataFrame:
    """Write recommendations to ``lists``, holding out the last ``test_days`` days for evaluation.

    The report also includes the hit rate of a baseline that recommends the most popular unseen items.
    """
    views = page_views(events, "user_id", "item_id")
    is_held_out = F.col("ts") >= get_holdout_start(views, test_days)
    candidates = _generate_candidates(views.filter(~is_held_out), top)
    scored = candidates.groupBy("user_id", "item_id").max("score")
    top_items = top_n(scored, ["user_id"], [F.desc("max(score)"), "item_id"], top)
    recommendations = run.store("lists", top_items.select("user_id", "rank", "item_id"))
    recs_by_metric = {
        "hit_rate": recommendations,
        "popular_hit_rate": candidates.filter(f"chart = {_OVERALL}"),
    }
    run.report(compute_hit_rates(recs_by_metric, views.filter(is_held_out)))
    return recommendations


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top: int = 10,
    test_days: int = 7,
) -> DataFrame:
    """Recommend unseen items to each user based on the stored views."""
    run = RunFolder(spark, output or new_temp_path(spark, "recommendations"))
    return recommend(BEHAVIOR_EVENTS.read(spark, data_dir), run, top, test_days)


def compute_hit_rates(
    recs_by_metric: dict[str, DataFrame], holdout_views: DataFrame
) -> dict[str, float | None]:
    """Return, per recommendation set, the share of its returning users with at least one hit."""
    num_rows = sum(df.count() for df in (holdout_views, *recs_by_metric.values()))
    user_items = (
        holdout_views.select("user_id", "item_id")
        .distinct()
        .withColumn("viewed", F.lit(True))
    )
    for name, recommendations in recs_by_metric.items():
        flagged = recommendations.selectExpr("user_id", "item_id", f"true as {name}")
        user_items = user_items.unionByName(flagged, allowMissingColumns=True)
    return (
        user_items.repartition(
            _estimate_num_partitions(user_items.sparkSession, num_rows),
            "user_id",
            "item_id",
        )
        .groupBy("user_id", "item_id")
        .agg(
            F.expr("count(viewed) > 0 as viewed"),
            *(F.max(name).alias(name) for name in recs_by_metric),
        )
        .groupBy("user_id")
        .agg(
            F.max("viewed").alias("returned"),
            *(
                F.expr(f"max(viewed) filter (where {name}) as {name}")
                for name in recs_by_metric
            ),
        )
        .filter("returned")
        .selectExpr(*(f"avg(int({name})) as {name}" for name in recs_by_metric))
        .first()
        .asDict()
    )


def _estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to use all cores, with at most about ``ROWS_PER_TASK`` rows each."""
    return max(get_parallelism(spark), rows // ROWS_PER_TASK + 1)


def _generate_candidates(views: DataFrame, top: int) -> DataFrame:
    """Return the first ``top`` unseen items per user and ranking, with their ``score``."""
    ranking_key = F.expr(f"nvl(max(category_id), {_UNCATEGORIZED}) as chart")
    interactions = materialize(views.groupBy("user_id", "item_id").agg(ranking_key))
    num_interactions = interactions.count()
    rankings = materialize(_build_popularity_rankings(interactions, num_interactions))
    seen_ranks = (
        SaltedJoin(interactions.drop("chart"), ["item_id"])
        .join(rankings)
        .select("user_id", "chart", "place")
    )
    # Each item appears in two rankings (category and global), which doubles the row count.
    unseen_ranks = materialize(
        _get_top_unseen_ranks(
            seen_ranks,
            top,
            _estimate_num_partitions(views.sparkSession, 2 * num_interactions),
        )
    )
    score_expr = (
        f"if(chart = {_OVERALL}, 0, seen * share) + {AVERAGE_VIEWS} * overall_share"
    )
    candidates = _lookup_items_by_rank(
        unseen_ranks,
        rankings,
        _estimate_num_partitions(views.sparkSession, top * unseen_ranks.count()),
    )
    return candidates.selectExpr(
        "user_id", "item_id", "chart", f"{score_expr} as score"
    )


def _lookup_items_by_rank(
    free: DataFrame, rankings: DataFrame, num_partitions: int
) -> DataFrame:
    """Look up the items at the unseen ranks in ``free``, partitioning the result by user.

    Most users share the same few ranks. If those entries are small enough to broadcast, repartition
    by user before exploding the ranks to avoid shuffling the candidates.
    """
    join_keys = ["chart", "place"]
    explode_exprs = ("user_id", "chart", "seen", "explode(places) as place")
    user_ranks = free.selectExpr(*explode_exprs)
    item_lookup = materialize(
        rankings.join(user_ranks.select(*join_keys).distinct(), join_keys, "semi")
    )
    if item_lookup.count() <= MAX_BROADCAST_PLACES:
        by_user = free.repartition(num_partitions, "user_id")
        return by_user.selectExpr(*explode_exprs).join(
            F.broadcast(item_lookup), join_keys
        )
    # A shuffle hash join holds one lookup partition per task; sort-merge would sort the candidates.
    candidates = SaltedJoin(user_ranks, join_keys, by=["user_id"]).join(
        item_lookup.hint("shuffle_hash")
    )
    return candidates.repartition(num_partitions, "user_id")


def _build_popularity_rankings(
    interactions: DataFrame, num_interactions: int
) -> DataFrame:
    """Return each item's zero-based rank and viewer share, globally and in its modal category."""
    items = materialize(
        interactions.groupBy("item_id", "chart")
        .count()
        .groupBy("item_id")
        .agg(
            F.expr("max(struct(count, chart)).chart as chart"),
            F.sum("count").alias("viewers"),
        )
    )
    entries = items.selectExpr(
        f"explode(array(chart, {_OVERALL})) as chart",
        "item_id",
        "viewers",
        "-viewers as standing",
        f"viewers / {num_interactions} as overall_share",
    )
    viewer_sum = Sum(F.col("viewers"))
    return (
        Timeline.of(entries, ["chart"], ["standing", "item_id"])
        .before(place=Sum(F.lit(1)), above=viewer_sum)
        .after(below=viewer_sum)
        .rows.withColumn("share", F.expr("viewers / (above + viewers + below)"))
        .select("chart", "place", "item_id", "share", "overall_share")
    )


def _get_top_unseen_ranks(
    seen_ranks: DataFrame, top: int, num_partitions: int
) -> DataFrame:
    """Return the ``seen`` count and first ``top`` unseen ranks (``places``) per user and ranking."""
    # Keep only gaps preceded by fewer than ``top`` unseen ranks, to bound the array size.
    gap_expr = f"""if(free < place and free - earlier < {top},
                 sequence(free, least(place, free + {top}) - 1), null)"""
    tail_expr = f"sequence(max(place) + 1, max(place) + {top})"
    unseen_ranks_expr = (
        f"slice(sort_array(flatten(collect_list({gap_expr})) || {tail_expr}), 1, {top})"
    )
    return (
        Timeline.of(seen_ranks, ["user_id", "chart"], ["place"])
        .in_tasks(num_partitions)
        .before(free=Max(F.expr("place + 1")), earlier=Sum(F.lit(1)))
        .rows.fillna(0, "free")
        .groupBy("user_id", "chart")
        .agg(F.count("*").alias("seen"), F.expr(unseen_ranks_expr).alias("places"))
    )
