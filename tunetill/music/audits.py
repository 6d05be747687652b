"""Data quality audits for the music data deliveries and the star schema built from them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill import schemas
from tunetill.functions.text import trim_and_lower, is_non_empty
from tunetill.functions.times import utc_date
from tunetill.music.events import (
    SONG_JOIN_KEYS,
    TRACK_KEY,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.music.star import (
    FIRST_SHARD,
    build_artist_dimension,
    build_song_dimension,
    build_user_dimension,
)
from tunetill.operators.skew import compute_hot_key_fanout, join_with_fanout
from tunetill.sources.scratch import checkpoint


def audit_key_uniqueness(dimension: DataFrame, name: str) -> DataFrame:
    """Return a one-row summary of missing and duplicate keys in a dimension's first column."""
    has_id = is_non_empty(F.col("id"))
    row_count = F.col("count")
    return (
        dimension.groupBy(F.col(dimension.columns[0]).alias("id"))
        .count()
        .agg(
            F.lit(name).alias("dimension"),
            F.zeroifnull(F.sum(row_count)).alias("n_rows"),
            F.zeroifnull(F.sum(F.when(~has_id, row_count))).alias("n_without_id"),
            F.count_if(has_id).alias("n_ids"),
            F.count_if(has_id & (row_count > 1)).alias("n_repeated_ids"),
            F.zeroifnull(F.max(F.when(has_id, row_count))).alias("max_rows_per_id"),
        )
    )


def count_match_outcomes(
    log: DataFrame, songs: DataFrame, shard: str = FIRST_SHARD
) -> DataFrame:
    """Count plays per delivery date and song match outcome, for a fact table built on ``shard``.

    A play gets the first outcome that applies: ``incomplete``, ``matched``, ``other_shard``,
    ``length_differs``, ``text_differs`` (only in case or surrounding spaces) or ``unknown_song``.
    """
    exact_keys = [*TRACK_KEY, "length"]
    normalized_keys = {f"{name}_key": trim_and_lower(F.col(name)) for name in TRACK_KEY}
    is_complete = reduce(
        lambda a, b: a & b, [F.col(name).isNotNull() for name in ("ts", *exact_keys)]
    )
    play_counts = (
        filter_plays(log)
        .groupBy("file_date", is_complete.alias("complete"), *exact_keys)
        .count()
    )
    play_counts = checkpoint(play_counts.withColumns(normalized_keys))
    keyed_songs = songs.withColumnsRenamed(SONG_JOIN_KEYS).withColumns(normalized_keys)

    # A match on any of the three join keys implies a match on the normalized key, so all three
    # joins can reuse its fanout.
    fanout = compute_hot_key_fanout(play_counts, list(normalized_keys))
    for match_col, keys in (
        ("exactly", exact_keys),
        ("by_name", TRACK_KEY),
        ("loosely", ()),
    ):
        lookup = keyed_songs.groupBy(*normalized_keys, *keys).agg(
            F.max(F.col("shard") == shard).alias(match_col)
        )
        play_counts = join_with_fanout(
            play_counts, lookup, [*normalized_keys, *keys], fanout, "left"
        )

    outcome = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.col("exactly"), "matched")
        .when(F.col("exactly").isNotNull(), "other_shard")
        .when(F.col("by_name").isNotNull(), "length_differs")
        .when(F.col("loosely").isNotNull(), "text_differs")
        .otherwise("unknown_song")
    )
    day_total = F.sum("n_plays").over(Window.partitionBy("file_date"))
    return (
        play_counts.groupBy("file_date", outcome.alias("outcome"))
        .agg(F.sum("count").alias("n_plays"))
        .withColumn("share", F.col("n_plays") / day_total)
    )


def audit_delivery_health(log: DataFrame) -> DataFrame:
    """Count the rows per delivery date that are new, resent, late, or lack a timestamp or user."""
    # Duplicates are aggregated map-side, leaving at most one row per event and delivery date.
    event_counts = log.groupBy(*schemas.LOG_SCHEMA.names, "file_date").count()
    first_delivery = F.min("file_date").over(
        Window.partitionBy(*schemas.LOG_SCHEMA.names)
    )
    lag_days = F.datediff("file_date", utc_date(F.col("ts")))

    def count_rows(condition):
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return (
        event_counts.withColumn("is_new", F.col("file_date") == first_delivery)
        .groupBy("file_date")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_if("is_new").alias("n_new"),
            (F.sum("count") - F.count_if("is_new")).alias("n_resent"),
            count_rows(lag_days > 0).alias("n_late"),
            F.max(lag_days).alias("max_lag_days"),
            count_rows(F.col("ts").isNull()).alias("n_without_ts"),
            count_rows(~is_non_empty(F.col("userid"))).alias("n_without_user"),
        )
    )


def compute_arrival_curve(log: DataFrame) -> DataFrame:
    """Count events per UTC event date and arrival lag in days, with the cumulative share arrived.

    This shows how long late data keeps changing a day's metrics, and therefore how much delay a
    watermark should allow. An event's arrival date is the date of its first delivery.
    """
    event_date = utc_date(F.col("ts"))
    # Each window partition holds one row per ``lag_days`` value.
    day_window = Window.partitionBy("day")
    cumulative_events = F.sum("n_events").over(day_window.orderBy("lag_days"))
    return (
        log.filter(F.col("ts").isNotNull())
        .groupBy(*schemas.LOG_SCHEMA.names)
        .agg(F.min("file_date").alias("arrived_on"))
        .groupBy(
            event_date.alias("day"),
            F.datediff("arrived_on", event_date).alias("lag_days"),
        )
        .agg(F.count("*").alias("n_events"))
        .withColumn(
            "share_arrived", cumulative_events / F.sum("n_events").over(day_window)
        )
    )


def dimension_key_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Audit key uniqueness in the song, artist and user dimensions built from the archive."""
    songs = read_songs(spark, archive)
    return (
        audit_key_uniqueness(build_song_dimension(songs), "songs")
        .union(audit_key_uniqueness(build_artist_dimension(songs), "artists"))
        .union(
            audit_key_uniqueness(
                build_user_dimension(read_log(spark, archive)), "users"
            )
        )
    )


def songplay_match_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Report why each archived delivery's plays are included in or excluded from the fact table."""
    return count_match_outcomes(read_log(spark, archive), read_songs(spark, archive))


def log_delivery_health(spark: SparkSession, archive: str) -> DataFrame:
    """Count resent, late and incomplete rows in each archived log delivery."""
    return audit_delivery_health(read_log(spark, archive))


def log_arrival_curve(spark: SparkSession, archive: str) -> DataFrame:
    """Report the completeness of each event date in the archived log after each delivery."""
    return compute_arrival_curve(read_log(spark, archive))
