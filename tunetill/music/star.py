"""The star schema: a songplays fact table with song, artist, user and time dimensions.

Rows are deduplicated on all columns, not by id, so a user who changed level or an artist with two
locations has two rows. For unique keys, use ``catalogue.build_artist_golden_records`` and
``loads.merge_users``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import (
    calendar_fields,
    calendar_year_and_month,
    year_and_month,
)
from tunetill.music.events import (
    join_plays_to_songs,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from tunetill.sources.datasets import read_dataset, write_dataset
from tunetill.sources.folders import (
    read_high_cardinality_partitions,
    write_high_cardinality_partitions,
)
from tunetill.sources.scratch import new_folder

FIRST_SHARD = "A/A/A"
ARTIST_PARTITION_COLUMNS = ("artist_id", "year")
MONTH_PARTITION_COLUMNS = ("year", "month")

SONGPLAY_SCHEMA = build_schema(
    ts=BIGINT,
    year=INT,
    month=INT,
    user_id=STRING,
    level=STRING,
    song_id=STRING,
    artist_id=STRING,
    session_id=BIGINT,
    artist_location=STRING,
    user_agent=STRING,
)
STAR_SCHEMAS = {
    "songs_table": build_schema(
        song_id=STRING, title=STRING, artist_id=STRING, year=BIGINT, duration=DOUBLE
    ),
    "artists_table": build_schema(
        artist_id=STRING,
        name=STRING,
        location=STRING,
        latitude=DOUBLE,
        longitude=DOUBLE,
    ),
    "users_table": build_schema(
        user_id=STRING, first_name=STRING, last_name=STRING, gender=STRING, level=STRING
    ),
    "time_table": build_schema(
        ts=BIGINT,
        start_time=STRING,
        year=INT,
        month=INT,
        week=INT,
        weekday=INT,
        day=INT,
        hour=INT,
    ),
    "songplays_table": SONGPLAY_SCHEMA,
}

# Maps log column names to star schema column names.
LOG_RENAMES = {
    "userid": "user_id",
    "firstname": "first_name",
    "lastname": "last_name",
    "sessionid": "session_id",
    "useragent": "user_agent",
}
# Log columns required to build the fact table.
SONGPLAY_LOG_COLUMNS = (
    "page",
    "artist",
    "song",
    "length",
    "ts",
    "userid",
    "level",
    "sessionid",
    "useragent",
)


def select_song_columns(songs: DataFrame) -> DataFrame:
    """Select (song_id, title, artist_id, year, duration) from the song records."""
    return songs.select("song_id", "title", "artist_id", "year", "duration")


def select_artist_columns(songs: DataFrame) -> DataFrame:
    """Select (artist_id, name, location, latitude, longitude) from the song records."""
    attributes = ("name", "location", "latitude", "longitude")
    return songs.select(
        "artist_id", *[F.col(f"artist_{name}").alias(name) for name in attributes]
    )


def build_song_dimension(songs: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`select_song_columns`."""
    return select_song_columns(songs).distinct()


def build_artist_dimension(songs: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`select_artist_columns`."""
    return select_artist_columns(songs).distinct()


def build_user_dimension(log: DataFrame) -> DataFrame:
    """Return the distinct (user_id, first_name, last_name, gender, level) rows from song plays."""
    users = filter_plays(log).withColumnsRenamed(LOG_RENAMES)
    return users.select(
        "user_id", "first_name", "last_name", "gender", "level"
    ).distinct()


def build_time_dimension(log: DataFrame) -> DataFrame:
    """Return each distinct play ``ts`` with its calendar fields, derived after the shuffle."""
    return (
        filter_plays(log)
        .select("ts")
        .distinct()
        .withColumns(calendar_fields(F.col("ts")))
    )


def build_songplay_candidates(
    log: DataFrame,
    songs: DataFrame,
    extra_log_columns: tuple[str, ...] = (),
    extra_song_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Return fact rows before deduplication, with optional extra columns from either input."""
    matched_plays = join_plays_to_songs(
        filter_plays(log, "ts"),
        songs,
        ["ts", "userid", "level", "sessionid", "useragent", *extra_log_columns],
        ["song_id", "artist_id", "artist_location", *extra_song_columns],
    )
    candidates = matched_plays.withColumnsRenamed(LOG_RENAMES).withColumns(
        year_and_month(F.col("ts"))
    )
    return candidates.select(
        *SONGPLAY_SCHEMA.names, *extra_log_columns, *extra_song_columns
    )


def build_songplay_fact(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the distinct plays that have a timestamp and exactly match a song record.

    Year and month are derived from ``ts``, so no join to the time dimension is needed.
    """
    return build_songplay_candidates(log, songs).distinct()


def build_star_tables(log: DataFrame, songs: DataFrame) -> dict[str, DataFrame]:
    """Build the five star schema tables, keyed by table name."""
    return {
        "songs_table": build_song_dimension(songs),
        "artists_table": build_artist_dimension(songs),
        "users_table": build_user_dimension(log),
        "time_table": build_time_dimension(log),
        "songplays_table": build_songplay_fact(log, songs),
    }


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def read_star_table(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read a stored star schema table using its declared schema."""
    return read_dataset(spark, f"{output}/{name}", STAR_SCHEMAS[name])


def write_songs_table(songs: DataFrame, output: str) -> None:
    """Overwrite ``<output>/songs_table``, partitioned by artist and year."""
    write_high_cardinality_partitions(
        build_song_dimension(songs), f"{output}/songs_table", ARTIST_PARTITION_COLUMNS
    )


def write_artists_table(songs: DataFrame, output: str) -> None:
    """Overwrite ``<output>/artists_table``."""
    write_dataset(build_artist_dimension(songs), f"{output}/artists_table")


def store_users(log: DataFrame, output: str) -> None:
    """Overwrite ``<output>/users_table``."""
    write_dataset(build_user_dimension(log), f"{output}/users_table")


def write_time_table(log: DataFrame, output: str) -> None:
    """Overwrite ``<output>/time_table``, partitioned by year and month."""
    write_dataset(
        build_time_dimension(log), f"{output}/time_table", MONTH_PARTITION_COLUMNS
    )


def store_songplays(
    log: DataFrame, songs: DataFrame, output: str, *, like_time_table: bool = False
) -> None:
    """Overwrite ``<output>/songplays_table``, partitioned by year and month.

    Partition values are derived from ``ts``, at whole-second precision if ``like_time_table``.
    """
    fact = build_songplay_fact(log, songs)
    if like_time_table:
        fact = fact.withColumns(calendar_year_and_month(F.col("ts")))
    write_dataset(fact, f"{output}/songplays_table", MONTH_PARTITION_COLUMNS)


def songs_table(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store the song dimension from the archive."""
    output = new_folder(spark, "star")
    write_songs_table(read_songs(spark, archive), output)
    return read_high_cardinality_partitions(
        spark,
        f"{output}/songs_table",
        STAR_SCHEMAS["songs_table"],
        ARTIST_PARTITION_COLUMNS,
    )


def artists_table(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store the artist dimension from the archive."""
    output = new_folder(spark, "star")
    write_artists_table(read_songs(spark, archive), output)
    return read_star_table(spark, output, "artists_table")


def users_table(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store the user dimension from the archive."""
    output = new_folder(spark, "star")
    store_users(read_log(spark, archive), output)
    return read_star_table(spark, output, "users_table")


def time_table(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store the time dimension from the archive."""
    output = new_folder(spark, "star")
    write_time_table(read_log(spark, archive), output)
    return read_star_table(spark, output, "time_table")


def songplays_table(spark: SparkSession, archive: str) -> DataFrame:
    """Build and store the fact table from the archive, using the full song catalogue."""
    output = new_folder(spark, "star")
    log = read_log(spark, archive)
    songs = read_songs(spark, archive)
    store_songplays(log, songs, output, like_time_table=True)
    return read_star_table(spark, output, "songplays_table")
