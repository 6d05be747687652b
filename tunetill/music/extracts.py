"""Flat extracts of the music archive: intermediate stages of the star schema, and play counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import SECOND_MS, calendar_fields
from tunetill.music import star
from tunetill.music.events import (
    SESSION_KEY,
    TRACK_KEY,
    deduplicate_events,
    join_plays_to_songs,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.operators.skew import salted_join


def song_listing(spark: SparkSession, archive: str) -> DataFrame:
    """Return the song columns of every delivered record."""
    return star.select_song_columns(read_songs(spark, archive))


def artist_listing(spark: SparkSession, archive: str) -> DataFrame:
    """Return the artist columns of every delivered record, named as in the artist dimension."""
    return star.select_artist_columns(read_songs(spark, archive))


def log_events(spark: SparkSession, archive: str) -> DataFrame:
    """Return the deduplicated log events."""
    return deduplicate_events(read_log(spark, archive))


def song_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Return the log rows that are song plays."""
    return filter_plays(read_log(spark, archive))


def plays_with_clock(spark: SparkSession, archive: str) -> DataFrame:
    """Return each play with its start time and calendar fields."""
    plays = song_plays(spark, archive).select(*SESSION_KEY, "ts")
    return plays.withColumns(calendar_fields(F.col("ts")))


def plays_with_songs(spark: SparkSession, archive: str) -> DataFrame:
    """Join each play to all songs that match exactly on artist, title and length."""
    plays = song_plays(spark, archive)
    songs = read_songs(spark, archive)
    return join_plays_to_songs(
        plays, songs, ["ts", *SESSION_KEY], ["song_id", "artist_id"]
    )


def plays_with_time_dimension(spark: SparkSession, archive: str) -> DataFrame:
    """Join plays to the time dimension. Plays with a null ``ts`` have no match."""
    plays = song_plays(spark, archive)
    return salted_join(
        plays.select("ts", *SESSION_KEY, *TRACK_KEY),
        star.build_time_dimension(plays),
        ["ts"],
    )


def songs_heard(spark: SparkSession, archive: str) -> DataFrame:
    """Return the distinct catalogue songs played by each user."""
    return (
        plays_with_songs(spark, archive)
        .select("userid", "song_id", "artist_id")
        .distinct()
    )


def play_start_seconds(spark: SparkSession, archive: str) -> DataFrame:
    """Return each play with its start time in epoch seconds, the same unit as ``length``."""
    start_seconds = (F.col("ts") / SECOND_MS).alias("start_seconds")
    return song_plays(spark, archive).select(*SESSION_KEY, start_seconds, "length")


def monthly_level_mix(spark: SparkSession, archive: str) -> DataFrame:
    """Count fact rows and distinct users by month and level, using the star schema's SQL views."""
    star.register_views(
        star.build_star_tables(read_log(spark, archive), read_songs(spark, archive))
    )
    return spark.sql("""
        SELECT year, month, level, count(*) AS n_plays, count(DISTINCT user_id) AS n_users
        FROM songplays_table
        GROUP BY year, month, level
        """)


def count_plays_by(log: DataFrame, field: str) -> DataFrame:
    """Count plays grouped by the given time dimension field."""
    group_column = calendar_fields(F.col("ts"))[field].alias(field)
    return filter_plays(log).groupBy(group_column).agg(F.count("*").alias("n_plays"))


def plays_per_second(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by ``start_time``, giving the track request rate."""
    return count_plays_by(read_log(spark, archive), "start_time")


def plays_per_hour(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by hour of the day."""
    return count_plays_by(read_log(spark, archive), "hour")


def plays_per_weekday(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by weekday (Sunday = 1)."""
    return count_plays_by(read_log(spark, archive), "weekday")


def plays_per_day_of_month(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by day of the month."""
    return count_plays_by(read_log(spark, archive), "day")


def plays_per_week(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by ISO week."""
    return count_plays_by(read_log(spark, archive), "week")


def plays_per_month(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by month of the year."""
    return count_plays_by(read_log(spark, archive), "month")


def plays_per_year(spark: SparkSession, archive: str) -> DataFrame:
    """Count plays by year. Plays in 1970 have timestamps in seconds instead of milliseconds."""
    return count_plays_by(read_log(spark, archive), "year")
