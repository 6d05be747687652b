"""Recommend songs based on each listener's artist preferences.

The model assumes a listener picks an artist and then one of that artist's songs:

    score(user, song) = P(artist | user) * P(song | artist)

``P(song | artist)`` is the song's share of its artist's listeners. ``P(artist | user)`` is the
posterior mean under a Dirichlet prior centred on global popularity, so new users get popular songs
and established users get more songs by the artists they play most.

The top songs are found exactly without scoring each user against the full catalogue. Songs are
ranked by popularity in candidate lists (the ``shelf`` column): one per artist and one for the whole
catalogue. If a user has played h songs in a list, its top n unplayed songs are in the first h + n.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import midnight_ms
from tunetill.music.events import (
    filter_logged_in_plays,
    join_plays_to_songs,
    read_log,
    read_songs,
)
from tunetill.operators.ranking import (
    running_count,
    top_n_per_group,
    with_running_aggregates,
)
from tunetill.operators.skew import salted_join
from tunetill.session import get_shuffle_partitions
from tunetill.sources.scratch import checkpoint

# Strength of the prior, as a pseudo-count of played songs.
PRIOR_WEIGHT = 5.0
_RANKS_PER_ROW = 1000
_CATALOGUE = "catalogue"


def recommend_songs(log: DataFrame, songs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return (user_id, rank, song_id, score) for each user's top songs played only by others."""
    songs_with_id = songs.filter(F.col("song_id").isNotNull())
    # The square root keeps repeated plays of one song from outweighing several songs played once.
    interactions = checkpoint(
        join_plays_to_songs(
            filter_logged_in_plays(log, "ts"),
            songs_with_id,
            ["userid", "ts"],
            ["song_id"],
        )
        .groupBy(F.col("userid").alias("user_id"), "song_id")
        .agg(
            F.sqrt(F.count_distinct("ts")).alias("liking"),
            F.min("artist").alias("artist"),
        )
    )
    list_keys = F.array(F.concat(F.lit("artist:"), F.min("artist")), F.lit(_CATALOGUE))
    popularity = checkpoint(
        interactions.groupBy("song_id")
        .agg(F.count("*").alias("listeners"), list_keys.alias("shelves"))
        .select("song_id", "listeners", F.explode("shelves").alias("shelf"))
    )
    sortable = popularity.withColumn("descending", -F.col("listeners"))
    ranked = with_running_aggregates(
        sortable, ["shelf"], ["descending", "song_id"], place=running_count()
    )

    # An artist list yields a song's full score. The catalogue list yields only the prior term,
    # which is the full score if the user has never played the artist. Played songs are added with
    # an infinite score, so the aggregation that deduplicates candidates also flags them to drop.
    candidates = (
        salted_join(
            _explode_candidate_ranks(
                _compute_user_preferences(interactions, popularity), top_n
            ),
            ranked,
            ["shelf", "place"],
        )
        .select(
            "user_id", "song_id", (F.col("weight") * F.col("listeners")).alias("score")
        )
        .union(interactions.select("user_id", "song_id", F.lit(float("inf"))))
        .groupBy("user_id", "song_id")
        .agg(F.max("score").alias("score"))
        .filter(F.col("score") < float("inf"))
    )
    recommendations = top_n_per_group(
        candidates, ["user_id"], [F.desc("score"), "song_id"], top_n
    )
    return recommendations.select("user_id", "rank", "song_id", "score")


def song_recommendations(
    spark: SparkSession, archive: str, cutoff: date = date(2025, 1, 18)
) -> DataFrame:
    """Recommend ten unplayed songs per archived listener, based on plays before ``cutoff``."""
    training = read_log(spark, archive).filter(F.col("ts") < midnight_ms(cutoff))
    return recommend_songs(training, read_songs(spark, archive))


def _compute_user_preferences(
    interactions: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Return (user_id, shelf, n_heard, weight); a song's score is weight times listener count.

    Scores remain posterior expected counts, since normalising per user would not change the ranks.
    """
    prior = PRIOR_WEIGHT / max(interactions.count(), 1)
    listener_totals = popularity.groupBy("shelf").agg(
        F.sum("listeners").alias("audience")
    )
    user_stats = checkpoint(
        salted_join(interactions, popularity, ["song_id"])
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("n_heard"), F.round(F.sum("liking"), 6).alias("liking"))
    )
    affinity = F.when(
        F.col("shelf") != _CATALOGUE, F.col("liking") / F.col("audience")
    ).otherwise(0)
    joined = salted_join(user_stats, listener_totals, ["shelf"])
    return checkpoint(
        joined.select("user_id", "shelf", "n_heard", (affinity + prior).alias("weight"))
    )


def _explode_candidate_ranks(preferences: DataFrame, top_n: int) -> DataFrame:
    """Emit one row per rank from 1 to ``n_heard + top_n``, splitting long ranges across tasks."""
    max_rank = F.col("n_heard") + top_n
    ranks = F.sequence("first", F.least(F.col("first") + _RANKS_PER_ROW - 1, max_rank))
    return (
        preferences.withColumn(
            "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_ROW)))
        )
        .repartition(
            get_shuffle_partitions(preferences.sparkSession), "user_id", "first"
        )
        .select("user_id", "shelf", "weight", F.explode(ranks).alias("place"))
    )
