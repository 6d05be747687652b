"""Approximate aggregations using bounded-size sketches, for when exact counts are expensive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import month_start, utc_date
from tunetill.music.events import (
    TRACK_KEY,
    filter_logged_in_plays,
    filter_plays,
    read_log,
)
from tunetill.sources.datasets import replace_dataset
from tunetill.sources.scratch import new_folder

# A theta sketch keeps the 2**13 smallest hashes: exact up to that, then about 1.1% standard error.
LOG2_SKETCH_ENTRIES = 13
MERGE_SALT_BUCKETS = 64


def build_daily_listener_sketches(log: DataFrame) -> DataFrame:
    """Return (artist, day, sketch) rows with a theta sketch of listeners per artist and UTC day."""
    return (
        filter_logged_in_plays(log, "ts", "artist")
        .groupBy("artist", utc_date(F.col("ts")).alias("day"))
        .agg(F.theta_sketch_agg("userid", LOG2_SKETCH_ENTRIES).alias("sketch"))
    )


def estimate_distinct_listeners(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and month. A null ``month`` is the all-time total."""
    sketch_union = F.theta_union_agg("sketch", LOG2_SKETCH_ENTRIES)
    return (
        sketches.groupBy("artist", month_start(F.col("day")).alias("month"))
        .agg(sketch_union.alias("sketch"))
        .groupingSets([["artist", "month"], ["artist"]], "artist", "month")
        .agg(F.theta_sketch_estimate(sketch_union).alias("listeners"))
    )


def find_heavy_hitter_tracks(log: DataFrame, inverse_support: int = 5000) -> DataFrame:
    """Find tracks with at least ``1 / inverse_support`` of all N plays, in a single pass.

    Tracks below half that threshold are never reported, and the estimation error is at most a
    quarter of it. A frequent-items sketch with ``11 * inverse_support`` counters guarantees this:
    it never underestimates, and overestimates by at most 3.5 N divided by its table size, which is
    4/3 of the number of counters.
    """
    n_counters = F.lit(11 * inverse_support)
    track_json = F.to_json(F.struct(*TRACK_KEY))
    # Merge the partial sketches by salt bucket first, so no single task has to merge them all.
    bucket_sketches = (
        filter_plays(log, *TRACK_KEY)
        .select(
            track_json.alias("track"),
            (F.spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane"),
        )
        .groupBy("lane")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("track"), n_counters
            ).alias("sketch"),
            F.count("*").alias("n_plays"),
        )
    )
    # Group by a constant so that an empty log, which has no sketch to merge, yields no rows.
    merged = bucket_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
        F.sum("n_plays").alias("n_plays"),
    )
    top_tracks = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(2 * inverse_support)
    )
    return (
        merged.select("n_plays", F.inline(top_tracks))
        .filter(F.col("count") * inverse_support >= F.col("n_plays"))
        .select(
            F.json_tuple("item", *TRACK_KEY).alias(*TRACK_KEY),
            F.col("count").alias("estimated_plays"),
        )
    )


def approx_artist_listeners(spark: SparkSession, archive: str) -> DataFrame:
    """Write the archive's daily listener sketches and estimate monthly and all-time listeners."""
    sketches = build_daily_listener_sketches(read_log(spark, archive))
    stored_sketches = replace_dataset(sketches, new_folder(spark, "listener_sketches"))
    return estimate_distinct_listeners(stored_sketches)


def approx_heavy_songs(spark: SparkSession, archive: str) -> DataFrame:
    """Return the archive's most played tracks with their estimated play counts."""
    return find_heavy_hitter_tracks(read_log(spark, archive))
