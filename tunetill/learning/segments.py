"""Cluster listeners into segments by their hourly listening patterns."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import utc_hour
from tunetill.music.events import filter_logged_in_plays, read_log
from tunetill.session import run_concurrently
from tunetill.sources.scratch import checkpoint

SEEDS = (1, 2, 3)


def segment_listeners(
    events: DataFrame, num_segments: int = 4, min_plays: int = 10
) -> DataFrame:
    """Return (user_id, n_plays, segment) from k-means on each listener's play share by UTC hour."""
    hour = utc_hour(F.col("ts"))
    hourly_shares = [F.count_if(F.col("hour") == h) / F.count("*") for h in range(24)]
    listeners = checkpoint(
        filter_logged_in_plays(events, "ts")
        .select("userid", "ts")
        .distinct()
        .withColumn("hour", hour)
        .groupBy(F.col("userid").alias("user_id"))
        .agg(F.count("*").alias("n_plays"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("n_plays") >= min_plays)
    )
    if listeners.isEmpty():
        return listeners.select("user_id", "n_plays", F.lit(0).alias("segment"))

    listeners = listeners.withColumn("features", array_to_vector("profile"))
    # K-means can converge to a poor local optimum, so try several seeds and keep the lowest cost.
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, predictionCol="segment")
        for seed in SEEDS
    ]
    models = run_concurrently(
        events.sparkSession, *[partial(kmeans.fit, listeners) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    assignments = best_model.transform(listeners)
    non_empty = {
        segment for segment, size in enumerate(best_model.summary.clusterSizes) if size
    }
    for segment in sorted(set(range(num_segments)) - non_empty):
        assignments = _fill_empty_segment(assignments, segment)
    return assignments.select("user_id", "n_plays", "segment")


def listener_segments(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster the archive's regular listeners into four segments."""
    return segment_listeners(read_log(spark, archive))


def _fill_empty_segment(assignments: DataFrame, segment: int) -> DataFrame:
    """Reassign one profile to an empty segment from a segment with several distinct profiles."""
    bounds = assignments.groupBy("segment").agg(
        F.min("profile").alias("least"), F.max("profile").alias("greatest")
    )
    (profile,) = (
        bounds.filter(F.col("least") != F.col("greatest"))
        .agg(F.max("greatest"))
        .first()
    )
    if profile is None:
        return assignments
    new_segment = F.when(F.col("profile") == F.lit(profile), segment).otherwise(
        F.col("segment")
    )
    return assignments.withColumn("segment", new_segment)
