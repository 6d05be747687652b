"""Per-user streaming jobs: sessionization and attribution of subscriptions to preceding plays."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetill.functions.text import is_non_empty
from tunetill.functions.times import HOUR_MS, MINUTE_MS, floor_div, utc_date, week_start
from tunetill.music.events import TRACK_KEY, is_play, filter_logged_in_plays
from tunetill.schemas import BIGINT, DATE, STRING, build_schema
from tunetill.session import cached
from tunetill.sources.merging import MergedDataset
from tunetill.streaming.events import (
    deduplicate_stream,
    is_on_time,
    deduplicate_within_arrow_batches,
    with_event_time_watermark,
)
from tunetill.streaming.runtime import replay_archive_table, run_streams

SESSION_GAP_MS = 30 * MINUTE_MS
LISTENING_SESSION_SCHEMA = build_schema(
    user_id=STRING, start_ts=BIGINT, end_ts=BIGINT, n_plays=BIGINT, week=DATE
)

LOOKBACK_MS = HOUR_MS
JOIN_BUCKET_MS = 10 * MINUTE_MS
# Plays for each user and time bucket are salted over this many keys; subscriptions are replicated.
NUM_JOIN_SALTS = 16
SUBSCRIPTION_LINK_SCHEMA = build_schema(
    user_id=STRING,
    subscribe_ts=BIGINT,
    play_ts=BIGINT,
    artist=STRING,
    song=STRING,
    week=DATE,
)


def keep_listening_sessions(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``<output>/listening_sessions``, sessionizing plays with a 30-minute inactivity gap.

    ``session_window`` would not emit open sessions and would shuffle all plays of a shared account
    to one task. Instead, new plays are pre-aggregated into 30-minute buckets, which can never span
    two sessions, and then merged with the existing sessions that end late enough to be affected.
    """
    table = MergedDataset(
        f"{output}/listening_sessions", LISTENING_SESSION_SCHEMA, "week"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bucket = floor_div(F.col("ts"), SESSION_GAP_MS).alias("slot")
        buckets = batch_df.groupBy("userid", bucket).agg(
            F.min("ts"), F.max("ts"), F.count("*")
        )
        with cached(
            buckets.drop("slot").toDF(*LISTENING_SESSION_SCHEMA.names[:-1])
        ) as intervals:
            week = week_start(utc_date(F.col("end_ts")))
            min_week_expr = week_start(utc_date(F.min("start_ts") - SESSION_GAP_MS))
            min_week, batch_weeks = intervals.agg(
                min_week_expr, F.collect_set(week)
            ).first()
            if min_week is not None:
                affected_weeks = [
                    p
                    for p in table.partitions(batch_df.sparkSession)
                    if p >= str(min_week)
                ]
                table.rewrite(
                    batch_df.sparkSession,
                    lambda existing_df: _merge_session_intervals(
                        existing_df.drop("week").union(intervals)
                    ),
                    [*batch_weeks, *affected_weeks],
                    number=batch_id,
                )

    plays = (
        filter_logged_in_plays(log)
        .filter(is_on_time())
        .select("userid", "ts", *TRACK_KEY)
    )
    writer = deduplicate_stream(plays).writeStream.foreachBatch(process_batch)
    run_streams(log.sparkSession, output, every, listening_sessions=writer)
    return table.read(log.sparkSession).drop("week")


def keep_subscription_links(
    log: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``<output>/subscription_links``, joining subscriptions to the prior hour's plays.

    The stream-stream join is keyed on user, 10-minute bucket and salt to reduce skew from busy
    accounts. An outer join would not emit an unmatched subscription until the watermark passes, so
    each subscription is written immediately with a null play. That placeholder row is removed when
    a matching play arrives.
    """
    table = MergedDataset(
        f"{output}/subscription_links", SUBSCRIPTION_LINK_SCHEMA, "week"
    )
    events = log.filter(is_on_time() & is_non_empty(F.col("userid")))
    user_id = F.col("userid").alias("user_id")
    ts = F.col("ts")
    plays = events.filter(is_play()).select(user_id, ts.alias("play_ts"), *TRACK_KEY)
    subscriptions = events.filter(F.col("page") == "Subscribe").select(
        user_id, ts.alias("subscribe_ts")
    )
    changes = (
        _join_preceding_plays(subscriptions, plays)
        .unionByName(subscriptions, allowMissingColumns=True)
        .withColumn("week", week_start(utc_date(F.col("subscribe_ts"))))
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            table.merge(batch_df, _finalize_subscription_links)

    writer = changes.writeStream.foreachBatch(process_batch)
    run_streams(log.sparkSession, output, every, subscription_links=writer)
    return table.read(log.sparkSession).drop("week")


def stream_listening_sessions(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log through :func:`keep_listening_sessions`."""
    return replay_archive_table(spark, archive, "log_data", keep_listening_sessions)


def stream_plays_before_subscription(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived log through :func:`keep_subscription_links`."""
    return replay_archive_table(spark, archive, "log_data", keep_subscription_links)


def _merge_session_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each user's intervals that overlap or fall within the session gap.

    A user has few intervals per day, so window partitions stay small.
    """
    user_window = Window.partitionBy("user_id").orderBy("start_ts", "end_ts")
    prev_max_end_ts = F.max("end_ts").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens", F.col("start_ts") - prev_max_end_ts > SESSION_GAP_MS
        )
        .withColumn("session", F.count_if("opens").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_plays").alias("n_plays"),
        )
        .withColumn("week", week_start(utc_date(F.col("end_ts"))))
    )


def _join_preceding_plays(subscriptions: DataFrame, plays: DataFrame) -> DataFrame:
    """Inner join subscriptions to the same user's plays within the lookback window.

    Redelivered rows may produce duplicate links.
    """
    subscribe_ts = F.col("subscribe_ts")
    play_ts = F.col("play_ts")
    lookback_start = subscribe_ts - LOOKBACK_MS
    buckets = F.sequence(
        floor_div(lookback_start, JOIN_BUCKET_MS),
        floor_div(subscribe_ts, JOIN_BUCKET_MS),
    )
    left = (
        with_event_time_watermark(
            deduplicate_within_arrow_batches(subscriptions),
            F.timestamp_millis(subscribe_ts),
        )
        .dropDuplicates()
        .withColumn("slot", F.explode(buckets))
        .withColumn("salt", F.explode(F.lit(list(range(NUM_JOIN_SALTS)))))
        .withColumnRenamed("event_time", "subscribed_at")
    )
    right = with_event_time_watermark(
        deduplicate_within_arrow_batches(plays), F.timestamp_millis(play_ts)
    )
    salt = F.pmod(F.hash(play_ts, *TRACK_KEY), F.lit(NUM_JOIN_SALTS))
    right = right.withColumns(
        {"slot": floor_div(play_ts, JOIN_BUCKET_MS), "salt": salt}
    )
    # Repeat the range condition in event time so Spark can evict state on both sides of the join.
    subscribed_at = F.col("subscribed_at")
    lookback = F.expr(f"INTERVAL {LOOKBACK_MS} MILLISECONDS")
    return (
        left.join(right, ["user_id", "slot", "salt"])
        .filter(play_ts.between(lookback_start, subscribe_ts))
        .filter(F.col("event_time").between(subscribed_at - lookback, subscribed_at))
        .select("user_id", subscribe_ts, play_ts, *TRACK_KEY)
    )


def _finalize_subscription_links(rows: DataFrame) -> DataFrame:
    """Deduplicate links, keeping a null-play placeholder only for unmatched subscriptions."""
    key_cols = ["user_id", "subscribe_ts"]
    links = rows.filter(F.col("play_ts").isNotNull()).distinct()
    placeholders = rows.filter(F.col("play_ts").isNull()).distinct()
    matched_keys = links.select(*key_cols).distinct()
    return links.unionByName(placeholders.join(matched_keys, key_cols, "left_anti"))
