"""User segmentation by views, cart additions, purchases and active days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickweir.functions.nulls import known
from clickweir.functions.time import utc_day
from clickweir.plans.clickstream import behavior_counts
from clickweir.sinks.runs import RunFolder
from clickweir.sources.tables import BEHAVIOR_EVENTS
from clickweir.storage import materialize, new_temp_path

FEATURE_COLUMNS = ("views", "carts", "buys", "active_days")


def segment_users(
    events: DataFrame, run: RunFolder, num_segments: int = 5
) -> DataFrame:
    """Return each user's features and ``segment``; write centroids and sizes to ``segments``.

    Features are scaled with ``ln(1 + x)`` so that a crawler does not get a segment of its own.
    Most users share their feature values with many others, so k-means fits weighted distinct points.
    """
    users = materialize(
        events.filter(known("user_id", "ts"))
        .groupBy("user_id")
        .agg(*behavior_counts(), F.count_distinct(utc_day("ts")).alias("active_days"))
    )
    weighted_points = materialize(
        users.groupBy(*FEATURE_COLUMNS).agg(F.count("*").alias("users"))
    )
    if weighted_points.isEmpty():
        return users.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, weightCol="users", predictionCol="segment", tol=0.01, seed=0
    )
    model = kmeans.fit(_with_features(weighted_points))
    segmented = model.transform(_with_features(users)).drop("features")
    centroid = (
        F.avg(F.log1p(feature)).alias(f"log_{feature}") for feature in FEATURE_COLUMNS
    )
    run.store(
        "segments",
        segmented.groupBy("segment").agg(F.count("*").alias("users"), *centroid),
    )
    return segmented


def visitor_segments(
    spark: SparkSession, data_dir: str, output: str | None = None, segments: int = 5
) -> DataFrame:
    """Cluster the users in the stored clickstream into behavioral segments."""
    run = RunFolder(spark, output or new_temp_path(spark, "segments"))
    return segment_users(BEHAVIOR_EVENTS.read(spark, data_dir), run, segments)


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, FEATURE_COLUMNS)))
    )
