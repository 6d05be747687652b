"""Song catalogue cleanup: artist golden records and fuzzy matching of plays to song ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.text import normalize_nfc, trim_and_lower, is_non_empty
from tunetill.music.events import (
    SONG_JOIN_KEYS,
    TRACK_KEY,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.operators.ranking import (
    reverse_running_min,
    running_max,
    with_running_aggregates,
)
from tunetill.schemas import SONG_SCHEMA


def build_artist_golden_records(songs: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates.

    Coordinates are taken from records with the selected location. Ties go to the smallest value.
    """
    records = (
        songs.filter(F.col("artist_id").isNotNull())
        .select(*SONG_SCHEMA.names)
        .distinct()
    )
    records = records.select(
        "artist_id",
        "song_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.when(
            F.col("artist_latitude").isNotNull()
            & F.col("artist_longitude").isNotNull(),
            F.struct("artist_latitude", "artist_longitude"),
        ).alias("point"),
    )
    name_counts = records.groupBy("artist_id", "name").count()
    point_counts = records.groupBy("artist_id", "location", "point").count()
    top_point = F.min(
        F.when(F.col("point").isNotNull(), F.struct(-F.col("count"), "point"))
    )
    location_counts = point_counts.groupBy("artist_id", "location").agg(
        F.sum("count").alias("count"), top_point["point"].alias("point")
    )
    return (
        records.groupBy("artist_id")
        .agg(F.count_distinct("song_id").alias("n_songs"))
        .join(_most_frequent(name_counts, ["name"]), "artist_id", "left")
        .join(
            _most_frequent(location_counts, ["location", "point"]), "artist_id", "left"
        )
        .select(
            "artist_id",
            "name",
            "location",
            F.col("point.artist_latitude").alias("latitude"),
            F.col("point.artist_longitude").alias("longitude"),
            "n_songs",
        )
    )


def resolve_tracks(
    log: DataFrame, songs: DataFrame, tolerance: float = 2.0
) -> DataFrame:
    """Match each played (artist, song, length) to the song with the closest duration.

    Names are compared ignoring case, surrounding spaces and Unicode form. Durations may differ by
    up to ``tolerance`` seconds. Ties go to the smallest ``song_id``, then the shortest duration.

    Tracks and song records with the same name are unioned and sorted by length, and each track is
    compared only with the preceding and following record. This avoids a many-to-many join, so a
    title with many recordings and many played lengths costs no more than a sort.
    """
    track_columns = [*TRACK_KEY, "length"]
    tracks = (
        filter_plays(log, *track_columns)
        .groupBy(*track_columns)
        .agg(F.count("*").alias("n_plays"))
    )
    records = (
        songs.withColumnsRenamed(SONG_JOIN_KEYS)
        .select(*track_columns, "song_id")
        .dropna()
    )
    match_keys = {
        f"{name}_key": trim_and_lower(normalize_nfc(F.col(name))) for name in TRACK_KEY
    }
    record = F.struct(
        F.col("length").alias("duration"), F.min("song_id").alias("song_id")
    )
    combined = tracks.withColumns(match_keys).unionByName(
        records.withColumns(match_keys)
        .groupBy(*match_keys, "length")
        .agg(record.alias("record")),
        allowMissingColumns=True,
    )
    with_neighbors = with_running_aggregates(
        combined,
        list(match_keys),
        ["length"],
        below=running_max(F.col("record")),
        above=reverse_running_min(F.col("record")),
    )
    candidates = []
    for neighbor in (F.col("below"), F.col("above")):
        gap = F.abs(neighbor.duration - F.col("length"))
        candidate = F.struct(
            gap.alias("gap"),
            neighbor.song_id.alias("song_id"),
            neighbor.duration.alias("duration"),
        )
        candidates.append(F.when(gap <= tolerance, candidate))
    resolved = with_neighbors.filter(F.col("n_plays").isNotNull()).withColumn(
        "best", F.least(*candidates)
    )
    return resolved.select(*track_columns, "n_plays", "best.song_id", "best.duration")


def find_missing_tracks(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Return played tracks that are missing from the catalogue, so they can be requested.

    Matching ignores case and surrounding spaces. Spelling variants of a track are aggregated into
    one row, labelled with the variant that sorts first.
    """
    join_keys = {f"{name}_key": trim_and_lower(F.col(name)) for name in TRACK_KEY}
    known_tracks = (
        songs.withColumnsRenamed(SONG_JOIN_KEYS)
        .withColumns(join_keys)
        .select(*join_keys)
        .distinct()
    )
    return (
        filter_plays(log, *TRACK_KEY)
        .groupBy(*TRACK_KEY)
        .agg(F.count("*").alias("n"), F.min("file_date").alias("since"))
        .withColumns(join_keys)
        .groupBy(*join_keys)
        .agg(
            F.min(F.struct(*TRACK_KEY)).alias("track"),
            F.count("*").alias("n_spellings"),
            F.sum("n").alias("n_plays"),
            F.min("since").alias("first_file_date"),
        )
        .join(known_tracks, list(join_keys), "left_anti")
        .select("track.*", "n_spellings", "n_plays", "first_file_date")
    )


def artists_golden_record(spark: SparkSession, archive: str) -> DataFrame:
    """Return one row per artist id in the archive, so that joins to artists do not fan out."""
    return build_artist_golden_records(read_songs(spark, archive))


def songplays_tolerant_match(spark: SparkSession, archive: str) -> DataFrame:
    """Match the archive's played tracks to song ids, tolerating name and length variations."""
    return resolve_tracks(read_log(spark, archive), read_songs(spark, archive))


def catalogue_gaps(spark: SparkSession, archive: str) -> DataFrame:
    """Return archived tracks whose plays are dropped because no song record was delivered."""
    return find_missing_tracks(read_log(spark, archive), read_songs(spark, archive))


def _most_frequent(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each artist's most frequent ``columns`` among rows where the first is non-empty."""
    candidate = F.when(
        is_non_empty(F.col(columns[0])), F.struct(-F.col("count"), *columns)
    )
    top_per_artist = counts.groupBy("artist_id").agg(F.min(candidate).alias("best"))
    return top_per_artist.select("artist_id", *[f"best.{column}" for column in columns])
