"""Purchase propensity: predict at add-to-cart time whether an item will be bought."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.operators.classifier import Classifier, quality
from clickweir.operators.holdout import get_holdout_start
from clickweir.operators.skew import SaltedJoin
from clickweir.operators.timeline import Timeline, Sum
from clickweir.plans.carts.conversion import compute_cart_outcomes
from clickweir.plans.clickstream import behavior_counts
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path, scratch_scope

# The user's activity before the cart addition. Rates are smoothed with pseudocounts of ten views
# or three carts, so that a short history carries little weight.
FEATURES = {
    "log_views": "log1p(views)",
    "buys_per_view": "ln((buys + 0.5) / (views + 10))",
    "carts_per_view": "ln((carts + 1) / (views + 10))",
    "buys_per_cart": "ln((buys + 1) / (carts + 3))",
}


def build_cart_features(events: DataFrame) -> DataFrame:
    """Join each cart outcome to point-in-time features from the user's strictly earlier events."""
    valid_events = events.filter(known("user_id", "item_id", "ts"))
    counts = valid_events.groupBy("user_id", F.col("ts").alias("cart_ts")).agg(
        *behavior_counts()
    )
    features = (
        Timeline.of(
            counts.withColumn("has_cart", F.expr("carts > 0")), ["user_id"], ["cart_ts"]
        )
        .before(**{name: Sum(F.col(name)) for name in ("views", "carts", "buys")})
        .rows.filter("has_cart")
        .selectExpr(
            "user_id",
            "cart_ts",
            *(f"{sql} as {name}" for name, sql in FEATURES.items()),
        )
    )
    return SaltedJoin(
        materialize(compute_cart_outcomes(valid_events)), ["user_id", "cart_ts"]
    ).join(features)


@scratch_scope()
def score_carts(events: DataFrame, run: RunFolder, test_days: int = 7) -> DataFrame:
    """Score the last ``test_days`` of carts, training on carts whose deadline had already passed."""
    carts = materialize(build_cart_features(events))
    test_start = get_holdout_start(carts, test_days, "cart_ts")
    train_df = carts.filter(F.col("deadline") <= test_start)
    model = Classifier.train(train_df, FEATURES, "bought", run.path("model"))
    scored = model.score(carts.filter(F.col("cart_ts") >= test_start))
    scores = run.store(
        "scores", scored.select("user_id", "item_id", "cart_ts", "bought", "score")
    )
    run.report(quality(scores, "bought"))
    return scores


def cart_purchase_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None, test_days: int = 7
) -> DataFrame:
    """Train a model of purchase within an hour and score the last ``test_days`` of carts."""
    run = RunFolder(spark, output or new_temp_path(spark, "propensity"))
    return score_carts(BEHAVIOR_EVENTS.read(spark, data_dir), run, test_days)
