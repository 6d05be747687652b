"""Incremental loads, upserts, backfills and compaction for the stored music tables."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill import schemas
from tunetill.functions.times import midnight_ms, year_and_month
from tunetill.music.events import (
    SONG_JOIN_KEYS,
    filter_logged_in_plays,
    filter_plays,
    read_log,
    read_songs,
    with_may_match,
)
from tunetill.music.star import (
    MONTH_PARTITION_COLUMNS,
    FIRST_SHARD,
    LOG_RENAMES,
    SONGPLAY_SCHEMA,
    SONGPLAY_LOG_COLUMNS,
    build_songplay_candidates,
    build_songplay_fact,
    store_songplays,
)
from tunetill.operators.ranking import max_per_group
from tunetill.schemas import BIGINT, DATE, STRING, build_schema
from tunetill.session import cached
from tunetill.sources.archive import Period, split_delivery_periods
from tunetill.sources.datasets import (
    append_new_rows,
    get_partition_values,
    read_dataset,
    read_dataset_or_empty,
    replace_dataset,
    write_dataset,
)
from tunetill.sources.merging import LayeredDataset
from tunetill.sources.scratch import new_folder

CURRENT_USER_SCHEMA = build_schema(
    user_id=STRING,
    first_name=STRING,
    last_name=STRING,
    gender=STRING,
    level=STRING,
    first_ts=BIGINT,
    last_ts=BIGINT,
)
DATED_SONGPLAY_SCHEMA = build_schema(SONGPLAY_SCHEMA, available_date=DATE)
TRACK_DAY_SCHEMA = build_schema(track=BIGINT, play_date=DATE)


def current_users_dataset(path: str) -> LayeredDataset:
    """Return the dataset at ``path`` that holds the current row for each user."""
    return LayeredDataset(
        path, CURRENT_USER_SCHEMA, "user_id", _get_latest_user_records
    )


def merge_users(log_batch: DataFrame, path: str) -> DataFrame:
    """Upsert log rows into the current users table and return the table.

    Each user's attributes come from their latest play by event time, so late-arriving rows and
    repeated loads are safe.
    """
    table = current_users_dataset(path)
    plays = filter_logged_in_plays(log_batch, "ts").withColumnsRenamed(LOG_RENAMES)
    updates = plays.withColumns({"first_ts": plays.ts, "last_ts": plays.ts})
    table.add(updates)
    return table.read(log_batch.sparkSession)


def load_songplays_incrementally(
    log: DataFrame, songs: DataFrame, period: Period, path: str
) -> DataFrame:
    """Append the fact rows that became available in ``period`` and return the stored fact table.

    ``log`` and ``songs`` hold all deliveries so far. New plays are joined to all songs known by the
    end of the period. For new song records, an index of play dates per track determines which
    earlier deliveries to read. Both tables are scanned once. Periods must be loaded in order.
    """
    spark = log.sparkSession
    index_path = f"{path}/_index/track_days"
    log = log.withColumnRenamed("file_date", "play_date")
    known_songs = (
        songs.filter(F.col("file_date") <= period.last)
        .groupBy(*SONG_JOIN_KEYS, "song_id", "artist_id", "artist_location")
        .agg(F.min("file_date").alias("song_date"))
    )
    track_index = read_dataset_or_empty(spark, index_path, TRACK_DAY_SCHEMA)
    available_date = F.greatest("play_date", "song_date")

    with cached(known_songs), cached(
        _select_candidate_plays(log, known_songs, track_index, period)
    ) as plays:
        candidates = build_songplay_candidates(
            plays, known_songs, ("play_date",), ("song_date",)
        )
        fact = (
            candidates.filter(available_date >= period.first)
            .groupBy(*SONGPLAY_SCHEMA.names)
            .agg(F.min(available_date).alias("available_date"))
        )
        append_new_rows(
            fact, path, SONGPLAY_SCHEMA.names, MONTH_PARTITION_COLUMNS, "ts"
        )
        new_plays = plays.filter(period.covers("play_date"))
        track_days = new_plays.select(
            _track_hash(SONG_JOIN_KEYS.values()), "play_date"
        ).distinct()
        write_dataset(track_days, f"{index_path}/load={period.first}_{period.last}")
    return read_dataset(spark, path, DATED_SONGPLAY_SCHEMA)


def rebuild_month(
    log: DataFrame, songs: DataFrame, path: str, year: int, month: int
) -> DataFrame:
    """Overwrite one month partition of the fact table at ``path`` and return the full table."""
    start = date(year, month, 1)
    end = date(year + month // 12, month % 12 + 1, 1)
    month_log = log.filter(
        (F.col("ts") >= midnight_ms(start)) & (F.col("ts") < midnight_ms(end))
    )
    month_fact = build_songplay_fact(month_log, songs).drop(*MONTH_PARTITION_COLUMNS)
    write_dataset(month_fact, f"{path}/year={year}/month={month}")
    return read_dataset(log.sparkSession, path, SONGPLAY_SCHEMA)


def compact_log(log: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with deduplicated events and delivery counts, partitioned by month."""
    events = log.groupBy(*schemas.LOG_SCHEMA.names).agg(
        F.min("file_date").alias("first_file_date"), F.count("*").alias("n_copies")
    )
    return replace_dataset(
        events.withColumns(year_and_month(F.col("ts"))), path, MONTH_PARTITION_COLUMNS
    )


def users_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log in batches, upserting each into the current users table."""
    log = read_log(spark, archive)
    path = new_folder(spark, "current_users")
    for period in split_delivery_periods(log):
        users = merge_users(log.filter(period.covers()), path)
    return users


def songplays_incremental_load(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived deliveries as incremental loads into the songplays fact table."""
    log = read_log(spark, archive)
    songs = read_songs(spark, archive)
    path = new_folder(spark, "songplays")
    for period in split_delivery_periods(log, songs):
        fact = load_songplays_incrementally(log, songs, period, path)
    return fact


def songplays_month_backfill(
    spark: SparkSession, archive: str, year: int = 2024, month: int = 12
) -> DataFrame:
    """Build the fact table from one song shard, then backfill one month from the full catalogue.

    Return row and user counts by month and song.
    """
    log = read_log(spark, archive)
    songs = read_songs(spark, archive)
    output = new_folder(spark, "star")
    store_songplays(log, songs.filter(F.col("shard") == FIRST_SHARD), output)
    fact = rebuild_month(log, songs, f"{output}/songplays_table", year, month)
    return fact.groupBy(*MONTH_PARTITION_COLUMNS, "song_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def log_archive_compaction(spark: SparkSession, archive: str) -> DataFrame:
    """Deduplicate the archive's daily log deliveries and compact them into monthly partitions."""
    return compact_log(read_log(spark, archive), new_folder(spark, "log_by_month"))


def _select_candidate_plays(
    log: DataFrame, known_songs: DataFrame, track_index: DataFrame, period: Period
) -> DataFrame:
    """Return the period's plays, plus earlier plays that may match its new song records."""
    new_songs = known_songs.filter(period.covers("song_date"))
    prior_track_days = track_index.filter(F.col("play_date") < period.first)
    matched_track_days = prior_track_days.join(
        new_songs.select(_track_hash(SONG_JOIN_KEYS)), "track", "left_semi"
    )
    plays = filter_plays(log, "ts").select(*SONGPLAY_LOG_COLUMNS, "play_date")
    is_new = period.covers("play_date")
    backfill_dates = get_partition_values(matched_track_days, "play_date")
    if not backfill_dates:
        return plays.filter(is_new)
    flagged_plays = with_may_match(
        plays.filter(is_new | F.col("play_date").isin(backfill_dates)), new_songs
    )
    return flagged_plays.filter(is_new | F.col("may_match")).drop("may_match")


def _track_hash(columns: Iterable[str]) -> Column:
    return F.xxhash64(*columns).alias("track")


def _get_latest_user_records(rows: DataFrame) -> DataFrame:
    return max_per_group(
        rows,
        ["user_id"],
        ["last_ts", "level", "last_name", "first_name", "gender"],
        F.min("first_ts").alias("first_ts"),
    )
