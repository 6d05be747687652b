"""Co-listening reports: related artists, communities, frequent song sets and similar listeners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.text import trim_and_lower
from tunetill.music.events import (
    SESSION_KEY,
    filter_logged_in_plays,
    join_plays_to_songs,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.operators.baskets import (
    checkpoint_baskets,
    find_frequent_pairs,
    find_frequent_triples,
    prepare_baskets,
    with_items,
)
from tunetill.operators.graphs import label_propagation
from tunetill.operators.ranking import top_n_per_group
from tunetill.operators.similarity import likely_similar_sets, similar_sets
from tunetill.operators.skew import salted_join
from tunetill.sources.scratch import checkpoint


def build_artist_graph(log: DataFrame, min_shared: int = 1) -> DataFrame:
    """Build (artist, related_artist, n_shared, jaccard) co-listening edges, in both directions."""
    baskets = prepare_baskets(
        _build_session_baskets(filter_plays(log, *SESSION_KEY, "artist"), "artist"),
        min_shared,
    )
    n_shared = F.col("n_baskets")
    jaccard = n_shared / (F.col("support_1") + F.col("support_2") - n_shared)
    artist_a = F.col("item_1")
    artist_b = F.col("item_2")
    return with_items(find_frequent_pairs(baskets), baskets).select(
        F.stack(F.lit(2), artist_a, artist_b, artist_b, artist_a).alias(
            "artist", "related_artist"
        ),
        n_shared.alias("n_shared"),
        jaccard.alias("jaccard"),
    )


def find_related_artists(
    log: DataFrame, count: int = 10, min_shared: int = 3
) -> DataFrame:
    """Return each artist's top ``count`` related artists by Jaccard similarity of session sets."""
    edges = build_artist_graph(log, min_shared)
    top_related = top_n_per_group(
        edges, ["artist"], [F.desc("jaccard"), "related_artist"], count
    )
    return top_related.select("artist", "rank", "related_artist", "n_shared", "jaccard")


def detect_artist_communities(log: DataFrame) -> DataFrame:
    """Return (artist, community, community_size) using label propagation on the artist graph.

    Any two artists played in the same session share an edge. Jaccard weights prevent a very popular
    artist from merging all communities. Names that differ only in case or surrounding spaces share
    a community. Each community is named after its most played artist; isolated artists form their
    own communities.
    """
    normalized_name = trim_and_lower(F.col("artist"))
    graph = build_artist_graph(log.withColumn("artist", normalized_name)).drop(
        "n_shared"
    )
    edges = checkpoint(graph.toDF("src", "dst", "weight"))
    artists = (
        filter_plays(log, *SESSION_KEY, "artist")
        .groupBy("artist")
        .count()
        .withColumn("id", normalized_name)
    )
    labelled = artists.join(label_propagation(edges), "id", "left")
    members = checkpoint(labelled.withColumn("label", F.coalesce("label", "id")))
    communities = members.groupBy("label").agg(
        F.min(F.struct(-F.col("count"), "artist"))["artist"].alias("community"),
        F.count("*").alias("community_size"),
    )
    return salted_join(members, communities, ["label"]).select(
        "artist", "community", "community_size"
    )


def find_frequent_song_sets(
    log: DataFrame, songs: DataFrame, min_sessions: int = 10
) -> DataFrame:
    """Find pairs and triples of song ids that co-occur in at least ``min_sessions`` sessions."""
    songs_with_id = songs.filter(F.col("song_id").isNotNull())
    matched_plays = join_plays_to_songs(
        filter_plays(log, *SESSION_KEY), songs_with_id, SESSION_KEY, ["song_id"]
    )
    memberships = _build_session_baskets(matched_plays, "song_id")
    baskets = checkpoint_baskets(prepare_baskets(memberships, min_sessions))
    pairs = checkpoint(find_frequent_pairs(baskets))
    itemsets = with_items(pairs, baskets).unionByName(
        with_items(find_frequent_triples(baskets, pairs), baskets),
        allowMissingColumns=True,
    )
    song_ids = F.array_sort(F.array("item_1", "item_2", "item_3"))
    total_sessions = memberships.agg(F.count_distinct("basket")).scalar()
    return itemsets.select(
        *[song_ids[index].alias(f"song_{index + 1}") for index in range(3)],
        F.col("n_baskets").alias("n_sessions"),
        (F.col("n_baskets") / total_sessions).alias("support"),
    )


def like_minded_listeners(
    log: DataFrame,
    min_jaccard: float = 0.4,
    min_artists: int = 5,
    *,
    exhaustive: bool = False,
) -> DataFrame:
    """Find listener pairs whose artist sets have a Jaccard similarity of at least ``min_jaccard``.

    Recall is about 99% by default. ``exhaustive`` finds all pairs, at a cost quadratic in the
    number of listeners of the most popular artist.
    """
    similarity_join = similar_sets if exhaustive else likely_similar_sets
    user_artists = (
        filter_logged_in_plays(log, "artist").select("userid", "artist").distinct()
    )
    pairs = similarity_join(
        user_artists.toDF("owner", "element"), min_jaccard, min_artists
    )
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})


def artist_colistening(spark: SparkSession, archive: str) -> DataFrame:
    """Return the top ten related artists for each artist in the archive."""
    return find_related_artists(read_log(spark, archive))


def artist_communities(spark: SparkSession, archive: str) -> DataFrame:
    """Return the community of each artist in the archive."""
    return detect_artist_communities(read_log(spark, archive))


def frequent_song_sets(spark: SparkSession, archive: str) -> DataFrame:
    """Return the song pairs and triples in the archive that are often played in one session."""
    return find_frequent_song_sets(read_log(spark, archive), read_songs(spark, archive))


def similar_listeners(spark: SparkSession, archive: str) -> DataFrame:
    """Return the listener pairs in the archive that have similar artist sets."""
    return like_minded_listeners(read_log(spark, archive))


def _build_session_baskets(plays: DataFrame, item_col: str) -> DataFrame:
    session_items = plays.select(*SESSION_KEY, item_col).distinct()
    return checkpoint(
        session_items.select(
            F.struct(*SESSION_KEY).alias("basket"), F.col(item_col).alias("item")
        )
    )
