"""Random walks over transitions from ``node`` to ``target``, weighted by their count ``cnt``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.skew import SaltedJoin
from clickweir.storage import materialize

# Iterations chained into one query plan before materializing and checking for convergence.
_ITERATIONS_PER_CHECK = 8
# A change below this fraction of a node's visits is indistinguishable from summation rounding error.
_ROUNDING_TOLERANCE = 1e-11


def with_transition_probability(transitions: DataFrame) -> DataFrame:
    """Add ``chance``: the transition's count divided by its node's total outgoing count."""
    totals = transitions.groupBy("node").agg(F.sum("cnt").alias("total"))
    return (
        SaltedJoin(transitions, ["node"])
        .join(totals)
        .selectExpr(*transitions.columns, "cnt / total as chance")
    )


def page_rank(
    nodes: DataFrame,
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return each node's PageRank ``score`` and weighted in-degree, ``moves_in``.

    ``nodes`` may contain duplicates.

    The score is the stationary probability of a random walk that follows a transition with
    probability ``damping`` and otherwise, or from a dangling node, teleports to a random node. It
    is proportional to the expected visits of walks that start once at each node and terminate
    instead of teleporting. As many walks must terminate as start, and rescaling each estimate to
    satisfy this speeds up convergence. Isolated nodes have exactly one visit and are excluded from
    the iteration.

    Every score has a relative error of at most ``tolerance``, regardless of graph size. This holds
    because an estimate's error equals the expected visits of walks whose start counts are its
    per-node changes: if no change exceeds ``c``, no error exceeds ``c`` times the true visits.
    """
    if not 0 <= damping < 1:
        raise ValueError("the damping must be at least 0 and less than 1")
    endpoints = transitions.selectExpr(
        f"stack(2, node, {1 - damping}D, 0L, target, 1D, cnt)"
    )
    graph = materialize(
        nodes.selectExpr("node", "double(null) as stops", "0L as cnt")
        .union(endpoints)
        .groupBy("node")
        .agg(F.min("stops").alias("stops"), F.sum("cnt").alias("moves_in"))
    ).withColumns({"visits": F.lit(1.0), "change": F.lit(1.0)})
    estimate = graph.filter("stops is not null")
    isolated_nodes = graph.filter("stops is null")
    initial_visits = estimate.select("node", "visits")
    damped_transitions = with_transition_probability(transitions).selectExpr(
        "node", "target", f"chance * {damping}D as chance"
    )
    salted_transitions = SaltedJoin(materialize(damped_transitions), ["node"])
    while True:
        max_change, scale = estimate.selectExpr(
            f"max(abs(change) - {_ROUNDING_TOLERANCE} * visits)",
            "count(*) / sum(visits * stops)",
        ).first()
        if max_change is None or max_change <= tolerance / 2:
            break
        estimate = _update_visit_estimate(
            estimate.withColumn("visits", F.col("visits") * scale),
            initial_visits,
            salted_transitions,
        )
    final_visits = estimate.unionByName(isolated_nodes)
    total_visits = final_visits.select(F.sum("visits")).first()[0]
    return final_visits.select(
        "node", (F.col("visits") / total_visits).alias("score"), "moves_in"
    )


def _update_visit_estimate(
    estimate: DataFrame, initial_visits: DataFrame, salted_transitions: SaltedJoin
) -> DataFrame:
    """Refine the expected ``visits`` and record their last ``change``, preserving other columns."""

    def compute_contributions(visits: DataFrame) -> DataFrame:
        # Iterations reuse the shuffled transitions, and a hash join avoids sorting them each time.
        joined = salted_transitions.join(visits.hint("shuffle_hash"))
        return joined.selectExpr("target as node", "visits * chance as visits").union(
            initial_visits
        )

    def sum_by_node(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name != "node")
        return df.groupBy("node").agg(*sums)

    visits = estimate.select("node", "visits")
    for _ in range(_ITERATIONS_PER_CHECK - 1):
        visits = sum_by_node(compute_contributions(visits))
    updated = compute_contributions(visits).withColumn("change", F.col("visits"))
    previous = estimate.withColumn("change", -F.col("visits")).drop("visits")
    return materialize(
        sum_by_node(updated.unionByName(previous, allowMissingColumns=True))
    )
