"""Song play reports: charts, royalty statements, geographic aggregates and the plays cube."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.times import month_start, utc_date, utc_hour, week_start
from tunetill.music.events import (
    SESSION_KEY,
    TRACK_KEY,
    listener_id,
    join_plays_to_songs,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.music.star import register_views, build_star_tables
from tunetill.operators.ranking import running_count, with_running_aggregates
from tunetill.sources.scratch import checkpoint


def build_plays_cube(fact: DataFrame) -> DataFrame:
    """Count plays and distinct users by level, weekday and hour, including all subtotals.

    ``rolled_up`` is the grouping id bitmask: 4 for level, 2 for weekday and 1 for hour. The fact
    is pre-aggregated to one row per user and cell, so the cube expands those rows, not every play.
    """
    ts = F.col("ts")
    user_counts = fact.groupBy(
        "level",
        F.dayofweek(utc_date(ts)).alias("weekday"),
        utc_hour(ts).alias("hour"),
        F.nullif("user_id", F.lit("")).alias("user"),
    ).count()
    return (
        user_counts.cube("level", "weekday", "hour")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("count").alias("n_plays"),
            F.count_distinct("user").alias("n_users"),
        )
        .select("rolled_up", "level", "weekday", "hour", "n_plays", "n_users")
    )


def build_weekly_song_chart(
    log: DataFrame, songs: DataFrame, places: int = 50
) -> DataFrame:
    """Return each week's top ``places`` songs, with their overall rank in the previous week."""
    play_columns = ["ts", *SESSION_KEY]
    songs_with_id = songs.filter(F.col("song_id").isNotNull())
    weekly_counts = (
        join_plays_to_songs(
            filter_plays(log, "ts"), songs_with_id, play_columns, ["song_id"]
        )
        .select(*play_columns, "song_id")
        .distinct()
        .groupBy(week_start(utc_date(F.col("ts"))).alias("week_start"), "song_id")
        .agg(
            F.count("*").alias("n_plays"),
            F.count_distinct(listener_id()).alias("n_listeners"),
        )
        .withColumn("descending", -F.col("n_plays"))
    )
    ranked = with_running_aggregates(
        weekly_counts, ["week_start"], ["descending", "song_id"], rank=running_count()
    )
    ranked = checkpoint(ranked.withColumn("rank", F.col("rank").cast("int")))
    previous_ranks = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        "song_id",
        F.col("rank").alias("previous_rank"),
    )
    return (
        ranked.filter(F.col("rank") <= places)
        .join(previous_ranks, ["week_start", "song_id"], "left")
        .select(
            "week_start", "rank", "song_id", "n_plays", "n_listeners", "previous_rank"
        )
    )


def build_royalty_statement(log: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate plays, listeners, seconds and share of monthly paid plays per artist and month.

    Plays are deduplicated, so a redelivered row or a song issued under two ids counts once.
    """
    play_columns = ["ts", *SESSION_KEY, "level"]
    songs_with_artist = songs.filter(F.col("artist_id").isNotNull())
    statement = checkpoint(
        join_plays_to_songs(
            filter_plays(log, "ts"), songs_with_artist, play_columns, ["artist_id"]
        )
        .select(*play_columns, "song", "length", "artist_id")
        .distinct()
        .groupBy("artist_id", month_start(utc_date(F.col("ts"))).alias("month"))
        .agg(
            F.count("*").alias("n_plays"),
            F.count_if(F.col("level") == "paid").alias("n_paid_plays"),
            F.count_distinct(listener_id()).alias("n_listeners"),
            F.sum("length").alias("seconds"),
        )
    )
    # One row per calendar month, so it is safe to broadcast regardless of log size.
    monthly_totals = statement.groupBy(F.col("month").alias("pool_month")).agg(
        F.sum("n_paid_plays").alias("pool")
    )
    same_month = F.col("month").eqNullSafe(F.col("pool_month"))
    return statement.join(F.broadcast(monthly_totals), same_month).select(
        *statement.columns, F.try_divide("n_paid_plays", "pool").alias("paid_share")
    )


def aggregate_plays_by_grid_cell(
    log: DataFrame, songs: DataFrame, degrees: int = 5
) -> DataFrame:
    """Count plays, artists and listeners per grid cell of the artist's coordinates.

    Records with missing or invalid coordinates are grouped into the cell (null, null).
    """
    latitude = F.col("artist_latitude")
    longitude = F.col("artist_longitude")
    has_valid_coords = latitude.between(-90, 90) & longitude.between(-180, 180)
    cells = {
        name: F.when(has_valid_coords, F.floor(coord / degrees) * degrees).cast("int")
        for name, coord in (("lat_cell", latitude), ("lon_cell", longitude))
    }
    play_columns = ["ts", *SESSION_KEY]
    return (
        join_plays_to_songs(
            filter_plays(log, "ts"),
            songs.withColumns(cells),
            play_columns,
            [*cells, "artist_id"],
        )
        .groupBy(*cells)
        .agg(
            F.count_distinct(F.struct(*play_columns, *TRACK_KEY)).alias("n_plays"),
            F.count_distinct("artist_id").alias("n_artists"),
            F.count_distinct(listener_id()).alias("n_listeners"),
        )
    )


def star_plays_cube(spark: SparkSession, archive: str) -> DataFrame:
    """Register the archive's star schema as SQL views and build a cube over the fact table."""
    register_views(
        build_star_tables(read_log(spark, archive), read_songs(spark, archive))
    )
    return build_plays_cube(spark.table("songplays_table"))


def weekly_song_chart(spark: SparkSession, archive: str) -> DataFrame:
    """The top fifty songs of every archived week."""
    return build_weekly_song_chart(read_log(spark, archive), read_songs(spark, archive))


def artist_monthly_statement(spark: SparkSession, archive: str) -> DataFrame:
    """Build the monthly royalty statement for each artist in the archive."""
    return build_royalty_statement(read_log(spark, archive), read_songs(spark, archive))


def plays_by_artist_area(spark: SparkSession, archive: str) -> DataFrame:
    """Aggregate the archive's plays by artist location on a five-degree grid."""
    return aggregate_plays_by_grid_cell(
        read_log(spark, archive), read_songs(spark, archive)
    )
