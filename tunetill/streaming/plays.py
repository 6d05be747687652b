"""Streaming jobs that maintain the songplay fact table, hourly counts and artist charts."""

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill import schemas
from tunetill.functions.times import HOUR_MS, floor_div
from tunetill.music.events import (
    SONG_JOIN_KEYS,
    filter_logged_in_plays,
    filter_plays,
    read_log,
    read_songs,
)
from tunetill.music.star import (
    MONTH_PARTITION_COLUMNS,
    SONGPLAY_SCHEMA,
    build_songplay_fact,
)
from tunetill.operators.ranking import max_per_group, top_n_per_group
from tunetill.operators.skew import will_be_broadcast
from tunetill.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from tunetill.session import cached
from tunetill.sources.archive import split_delivery_periods
from tunetill.sources.datasets import append_new_rows, read_dataset_or_empty
from tunetill.sources.lines import require_no_hidden_files
from tunetill.sources.merging import MergedDataset
from tunetill.sources.restore import restore_log_folder
from tunetill.sources.scratch import new_folder
from tunetill.streaming.events import (
    MAX_DELAY_DAYS,
    deduplicate_stream,
    is_on_time,
    deduplicate_within_arrow_batches,
    with_event_time_watermark,
)
from tunetill.streaming.runtime import (
    NO_FILE_EXPIRY_OPTIONS,
    replay_archive_table,
    run_streams,
)

HOURLY_PLAYS_SCHEMA = build_schema(
    hour_start=TIMESTAMP, level=STRING, n_plays=BIGINT, seconds=DOUBLE
)
COUNTED_COLUMNS = ("ts", "level", "length")
ARTIST_CHART_SCHEMA = build_schema(
    window_start=TIMESTAMP, rank=INT, artist=STRING, n_listeners=BIGINT
)
RECENT_LISTENERS_SCHEMA = build_schema(step=BIGINT, artist=STRING, userid=STRING)
CHART_TOP_N = 10
CHART_WINDOW_HOURS = 24
CHART_STEP_HOURS = 6
_STEP_MS = CHART_STEP_HOURS * HOUR_MS
_STEPS_PER_WINDOW = CHART_WINDOW_HOURS // CHART_STEP_HOURS
# Retention covers the chart's watermark delay plus one window.
_RETENTION_STEPS = ((MAX_DELAY_DAYS + 2) * 24 + CHART_WINDOW_HOURS) // CHART_STEP_HOURS


def read_log_stream(
    spark: SparkSession, root: str, file_names: str = "*.json"
) -> DataFrame:
    """Stream the JSON files that arrive in ``<root>/log-data`` and whose names match a glob.

    Fails before starting if the folder contains a hidden file that Spark would skip. Rename the
    file to load it.
    """
    folder = require_no_hidden_files(spark, f"{root}/log-data", file_names)
    reader = spark.readStream.schema(schemas.LOG_JSON_SCHEMA).options(
        **NO_FILE_EXPIRY_OPTIONS
    )
    return reader.json(folder, pathGlobFilter=file_names).toDF(
        *schemas.LOG_SCHEMA.names
    )


def prepare_song_lookup(songs_df: DataFrame) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields a deduplicated song lookup for reuse across batches.

    The lookup is cached unless Spark will broadcast it. Caching would increase its estimated
    size, which could cause Spark to shuffle the plays instead.
    """
    lookup_df = songs_df.select(
        *SONG_JOIN_KEYS, "song_id", "artist_id", "artist_location"
    ).distinct()
    return nullcontext(lookup_df) if will_be_broadcast(lookup_df) else cached(lookup_df)


def maintain_songplays(
    log: DataFrame, songs_df: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Append new plays from the stream to the fact table ``<output>/songplays_table``.

    Duplicate and late plays can arrive after any delay, so a watermark cannot be used. Instead,
    each batch is deduplicated against the stored fact rows for the same days.

    Every batch reads ``songs_df``. Use :func:`prepare_song_lookup` when expecting several batches.
    """
    spark = log.sparkSession
    path = f"{output}/songplays_table"

    def append_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            append_new_rows(
                build_songplay_fact(batch_df, songs_df),
                path,
                SONGPLAY_SCHEMA.names,
                MONTH_PARTITION_COLUMNS,
                "ts",
            )

    run_streams(
        spark,
        output,
        every,
        songplays=filter_plays(log, "ts").writeStream.foreachBatch(append_batch),
    )
    return read_dataset_or_empty(spark, path, SONGPLAY_SCHEMA)


def keep_hourly_plays(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain play counts and total seconds by hour and level in ``<output>/hourly_plays``.

    Only distinct, on-time plays are counted. Plays that are not on time are written to
    ``<output>/late_plays``.
    """
    hourly_table = MergedDataset(f"{output}/hourly_plays", HOURLY_PLAYS_SCHEMA)
    hour_start = F.timestamp_millis(floor_div(F.col("ts"), HOUR_MS) * HOUR_MS).alias(
        "hour_start"
    )
    # Hash the remaining columns to limit deduplication state to a few dozen bytes per play.
    hash_columns = [
        name for name in schemas.LOG_SCHEMA.names if name not in COUNTED_COLUMNS
    ]
    digest = F.unhex(F.sha2(F.to_json(F.struct(*hash_columns)), 256)).alias("digest")
    counts_df = (
        deduplicate_stream(
            filter_plays(log).filter(is_on_time()).select(*COUNTED_COLUMNS, digest)
        )
        .groupBy(F.window("event_time", "1 hour"), hour_start, "level")
        .agg(
            F.count("*").alias("n_plays"),
            F.sum(F.zeroifnull("length")).alias("seconds"),
        )
    )

    def get_latest_counts(df: DataFrame) -> DataFrame:
        # Hourly counts only increase, so the maximum is the latest value.
        return max_per_group(df, ["hour_start", "level"], ["n_plays", "seconds"])

    counts_writer = counts_df.drop("window").writeStream.outputMode("update")
    late_writer = filter_plays(log).filter(~is_on_time()).writeStream.format("parquet")
    run_streams(
        log.sparkSession,
        output,
        every,
        hourly_plays=counts_writer.foreachBatch(
            lambda batch_df, _: hourly_table.merge(batch_df, get_latest_counts)
        ),
        late_plays=late_writer.option("path", f"{output}/late_plays"),
    )
    return hourly_table.read(log.sparkSession)


def keep_trending_artists(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the top ten artists by distinct listeners for each 24-hour sliding window.

    Charts are stored in ``<output>/trending_artists``. The state store holds one row per step,
    artist and listener, avoiding per-window duplicates and separate aggregation state. Window
    counts are computed from each batch and ``<output>/recent_listeners``, which retains rows one
    day longer than the state store.
    """
    chart_table = MergedDataset(f"{output}/trending_artists", ARTIST_CHART_SCHEMA)
    listeners_table = MergedDataset(
        f"{output}/recent_listeners", RECENT_LISTENERS_SCHEMA
    )
    # All timestamps in a step fall in the same windows, so listeners can be deduplicated per step.
    step = floor_div(F.col("ts"), _STEP_MS).alias("step")
    listeners_df = (
        filter_logged_in_plays(log, "artist")
        .filter(is_on_time())
        .select(step, "artist", "userid")
    )
    step_start = F.timestamp_millis(F.col("step") * _STEP_MS)
    deduplicated_df = (
        with_event_time_watermark(
            deduplicate_within_arrow_batches(listeners_df), step_start, extra_days=1
        )
        .dropDuplicates()
        .drop("event_time")
    )

    def rank_top_artists(df: DataFrame) -> DataFrame:
        # Counts only increase, so only an artist whose count just changed can enter a stored chart.
        latest_counts_df = df.groupBy("window_start", "artist").agg(
            F.max("n_listeners").alias("n_listeners")
        )
        order_by = [F.desc("n_listeners"), "artist"]
        return top_n_per_group(
            latest_counts_df, ["window_start"], order_by, CHART_TOP_N
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_df = listeners_table.read(batch_df.sparkSession)
        with cached(batch_df):
            min_batch_step = batch_df.agg(F.min("step")).first()[0]
            overlapping_df = history_df.filter(
                F.col("step") > F.lit(min_batch_step) - _STEPS_PER_WINDOW
            )
            # Windows starting before these rows are undercounted, but the merge keeps the maximum.
            chart_table.merge(
                _count_listeners_per_window(batch_df.unionByName(overlapping_df)),
                rank_top_artists,
            )
            # Like the watermark, the cutoff lags previous batches and only applies after the epoch.
            cutoff_step = (
                history_df.agg(F.max("step")).first()[0] or 0
            ) - _RETENTION_STEPS
            is_retained = F.greatest("step", F.lit(0)) >= cutoff_step
            listeners_table.merge(batch_df, lambda df: df.filter(is_retained), batch_id)

    writer = deduplicated_df.writeStream.foreachBatch(merge_batch)
    run_streams(log.sparkSession, output, every, trending_artists=writer)
    return chart_table.read(log.sparkSession)


def stream_songplays(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log, as gzipped JSON files, through :func:`maintain_songplays`."""
    log = read_log(spark, archive)
    songs_df = read_songs(spark, archive)
    input_dir = new_folder(spark, "inbox")
    output = new_folder(spark, "stream")
    with prepare_song_lookup(songs_df) as lookup_df:
        for period in split_delivery_periods(log):
            restore_log_folder(log.filter(period.covers()), input_dir, gzipped=True)
            fact_df = maintain_songplays(
                read_log_stream(spark, input_dir, "*.json.gz"), lookup_df, output
            )
    return fact_df


def stream_hourly_plays(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log through :func:`keep_hourly_plays`."""
    return replay_archive_table(spark, archive, "log_data", keep_hourly_plays)


def stream_trending_artists(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log through :func:`keep_trending_artists`."""
    return replay_archive_table(spark, archive, "log_data", keep_trending_artists)


def _count_listeners_per_window(listeners_df: DataFrame) -> DataFrame:
    """Count distinct listeners per window and artist from (step, artist, userid) rows.

    The input may contain duplicates. Returns (window_start, artist, n_listeners) rows.
    """
    step = F.col("step")
    previous_step = F.lag(step).over(
        Window.partitionBy("artist", "userid").orderBy(step)
    )
    # To avoid double counting, use only windows that start after the listener's previous row.
    first_window_step = F.greatest(step - _STEPS_PER_WINDOW, previous_step) + 1
    return (
        listeners_df.withColumn("first", first_window_step)
        .filter(F.col("first") <= step)
        .select("artist", F.explode(F.sequence("first", step)).alias("opening"))
        .groupBy(
            F.timestamp_millis(F.col("opening") * _STEP_MS).alias("window_start"),
            "artist",
        )
        .agg(F.count("*").alias("n_listeners"))
    )
