"""Click fraud scoring, to detect bots that stay under the daily quota."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.time import window_start
from clickweir.operators.classifier import Classifier, quality
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import AD_CLICK_EVENTS, AD_USER_LABELS
from clickweir.storage import materialize, new_temp_path, scratch_scope

# Bots click the same ads repeatedly, click in bursts, and appear in more locations than real users.
FEATURES = {
    "log_clicks": "ln(cnt)",
    "ads_per_click": "(ads + 1) / (cnt + 1)",
    "hours_per_click": "(hours + 1) / (cnt + 1)",
    "log_provinces": "log1p(provinces)",
    "log_cities": "log1p(cities)",
}


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Compute the click count ``cnt`` and the fraud features per user.

    Multiple distinct counts expand their input rows, so duplicate clicks are pre-aggregated.
    """
    return (
        clicks.filter("user_id is not null")
        .groupBy(
            "user_id", "ad_id", window_start("ts").alias("hour"), "province", "city"
        )
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("cnt"),
            F.count_distinct("ad_id").alias("ads"),
            F.count_distinct("hour").alias("hours"),
            F.count_distinct("province").alias("provinces"),
            F.count_distinct("city").alias("cities"),
        )
        .selectExpr(
            "user_id", "cnt", *(f"{sql} as {name}" for name, sql in FEATURES.items())
        )
    )


@scratch_scope()
def score_clickers(clicks: DataFrame, verdicts: DataFrame, run: RunFolder) -> DataFrame:
    """Predict each user's fraud probability. Holdout labels are used only for evaluation."""
    features = materialize(build_click_features(clicks))
    train_df = features.join(verdicts.filter("not holdout"), "user_id")
    model = Classifier.train(
        materialize(train_df), FEATURES, "is_fraud", run.path("model")
    )
    scores = run.store(
        "scores", model.score(features).select("user_id", "cnt", "score")
    )
    run.report(quality(scores.join(verdicts.filter("holdout"), "user_id"), "is_fraud"))
    return scores


def click_fraud_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a classifier on the fraud team's labels and score every user who clicked an ad."""
    clicks = AD_CLICK_EVENTS.read(spark, data_dir)
    labels = AD_USER_LABELS.read(spark, data_dir)
    return score_clickers(
        clicks, labels, RunFolder(spark, output or new_temp_path(spark, "click_fraud"))
    )
