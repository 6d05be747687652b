"""Tests for streaming jobs across micro-batches and restarts, including failures after a write."""

import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    to_multiset,
    make_df,
    to_epoch_ms,
    make_play_event,
    scans_counted,
    song,
    stop,
    write_archive,
    write_files,
)
from tunetill.functions.times import HOUR_MS, MINUTE_MS
from tunetill.session import settings
from tunetill.sources.lines import HiddenDelivery
from tunetill.sources.merging import MergedDataset
from tunetill.sources.restore import restore_log_folder
from tunetill.streaming import listeners, orders, plays
from tunetill.streaming.runtime import LateDataError, read_delivery_stream

MIDNIGHT_MS = to_epoch_ms("2025-01-06")
LAST_ON_TIME = DAY + timedelta(3)
TOO_LATE = DAY + timedelta(4)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    def run_batch(job, rows, *, fail_after_publish=False, table="log_data"):
        def run_job():
            return job(
                read_delivery_stream(spark, f"{tmp_path}/inbox", table),
                output=f"{tmp_path}/out",
            )

        make_df(spark, rows, table).write.mode("append").parquet(f"{tmp_path}/inbox")
        if fail_after_publish:
            original_publish = MergedDataset._publish
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    MergedDataset,
                    "_publish",
                    lambda *args: stop(original_publish(*args)),
                )
                run_job()
        return run_job()

    return run_batch


def test_hourly_plays_deduplicate_and_count_events_within_allowed_lateness(
    spark, feed, tmp_path
):
    latest_event = make_play_event(
        ts=to_epoch_ms("2025-01-09 23:59:59.999"), level="paid", file_date=LAST_ON_TIME
    )
    feed(plays.keep_hourly_plays, [make_play_event(ts=MIDNIGHT_MS), latest_event])
    feed(
        plays.keep_hourly_plays,
        [latest_event | dict(userid="8"), make_play_event(ts=None)],
        fail_after_publish=True,
    )
    last_batch = [
        make_play_event(ts=MIDNIGHT_MS, file_date=LAST_ON_TIME),
        make_play_event(ts=MIDNIGHT_MS, length=None, file_date=LAST_ON_TIME),
        make_play_event(ts=MIDNIGHT_MS + 1, file_date=TOO_LATE),
    ]
    counts_df = feed(plays.keep_hourly_plays, last_batch)
    assert to_multiset(
        counts_df.withColumn("hour_start", F.unix_millis("hour_start"))
    ) == to_multiset(
        [
            (MIDNIGHT_MS, "free", 2, 200.5),
            (to_epoch_ms("2025-01-09 23:00"), "paid", 2, 401.0),
        ]
    )
    late_df = spark.read.parquet(f"{tmp_path}/out/late_plays")
    assert to_multiset(late_df.select("ts")) == to_multiset(
        [(None,), (MIDNIGHT_MS + 1,)]
    )


def test_trending_artists_ranking_includes_listeners_from_earlier_batches(feed):
    latest_event = make_play_event(
        ts=to_epoch_ms("2025-01-09 23:59:59.999"), file_date=LAST_ON_TIME
    )
    feed(
        plays.keep_trending_artists,
        [
            latest_event,
            *[make_play_event(ts=MIDNIGHT_MS, artist=a) for a in "abcdefghijz"],
        ],
    )
    feed(
        plays.keep_trending_artists,
        [latest_event | dict(userid="8")],
        fail_after_publish=True,
    )
    late_events = [
        make_play_event(ts=MIDNIGHT_MS, artist="z", userid=user, file_date=LAST_ON_TIME)
        for user in "78"
    ]
    rankings_df = feed(plays.keep_trending_artists, late_events).filter(
        "artist <> 'Kit'"
    )
    expected = [(1, "z", 2)] + [
        (rank, artist, 1) for rank, artist in enumerate("abcdefghi", 2)
    ]
    assert to_multiset(rankings_df.drop("window_start")) == to_multiset(expected * 4)


def test_trending_counts_are_exact_with_one_state_row_per_listener_and_slide(
    spark, feed, tmp_path
):
    rng = random.Random(1)
    state_keys = set()
    slide_ms = 6 * HOUR_MS
    for days in (range(8), range(8, 9), range(9, 11)):
        rows = []
        for day in [*days] * 8:
            slide, artist = 4 * day + rng.randint(-12, 3), rng.choice("ab")
            state_keys.add((slide, artist, user := rng.choice("123")))
            fields = dict(artist=artist, userid=user, file_date=DAY + timedelta(day))
            rows.append(
                make_play_event(ts=MIDNIGHT_MS + slide * slide_ms + day, **fields)
            )
        rankings_df = feed(plays.keep_trending_artists, rows)
        if days.start == 0:
            checkpoint_path = f"{tmp_path}/out/checkpoints/trending_artists"
            assert spark.read.format("statestore").load(checkpoint_path).count() == len(
                state_keys
            )

    window_listeners = {
        (slide - n, artist, user)
        for slide, artist, user in state_keys
        for n in range(4)
    }
    expected_counts = Counter(
        (MIDNIGHT_MS + slide * slide_ms, artist)
        for slide, artist, _ in window_listeners
    )
    actual_df = rankings_df.select(
        F.unix_millis("window_start"), "artist", "n_listeners"
    )
    assert to_multiset(actual_df) == to_multiset(
        (*key, count) for key, count in expected_counts.items()
    )
    recent_listeners_df = MergedDataset.at(
        spark, f"{tmp_path}/out/recent_listeners"
    ).read(spark)
    assert recent_listeners_df.count() < len(state_keys)


def test_late_play_merges_sessions_across_week_boundary(feed):
    before_ts = MIDNIGHT_MS - 30 * MINUTE_MS
    after_ts = MIDNIGHT_MS + 30 * MINUTE_MS
    next_session_ts = after_ts + 30 * MINUTE_MS + 1
    job = listeners.keep_listening_sessions
    assert (
        feed(
            job,
            [make_play_event(ts=ts) for ts in (before_ts, after_ts, next_session_ts)],
        ).count()
        == 3
    )
    late_events = [
        make_play_event(ts=ts, file_date=LAST_ON_TIME) for ts in (MIDNIGHT_MS, after_ts)
    ]
    assert to_multiset(feed(job, late_events, fail_after_publish=True)) == to_multiset(
        [("7", before_ts, after_ts, 3), ("7", next_session_ts, next_session_ts, 1)]
    )


def test_subscription_has_null_play_until_matched_in_either_arrival_order(feed):
    job = listeners.keep_subscription_links
    lookback_start = MIDNIGHT_MS - HOUR_MS
    subscription = make_play_event(ts=MIDNIGHT_MS, page="Subscribe")
    first_batch = [
        subscription,
        make_play_event(ts=lookback_start - 1),
        make_play_event(ts=MIDNIGHT_MS, userid="8"),
    ]
    assert to_multiset(feed(job, first_batch)) == to_multiset(
        [("7", MIDNIGHT_MS, None, None, None)]
    )
    second_batch = [
        make_play_event(ts=lookback_start, song=None),
        subscription | dict(userid="8"),
        *first_batch,
    ]
    assert to_multiset(feed(job, second_batch, fail_after_publish=True)) == to_multiset(
        [
            ("7", MIDNIGHT_MS, lookback_start, "Kit", None),
            ("8", MIDNIGHT_MS, MIDNIGHT_MS, "Kit", "One"),
        ]
    )


def test_reassigned_order_is_retracted_exactly_once(spark, feed):
    salesmen_df = make_df(
        spark, [dict(salesman_id=n) for n in (1, 2, 2, None)], "salesman_lo"
    )
    run_batch = partial(
        feed,
        partial(orders.keep_sales_totals, salesmen=salesmen_df),
        table="retail_orders",
    )
    first_batch = [
        (10, 5.0, DAY, 1, 1, DAY),
        (11, None, DAY, 1, 2, DAY),
        (12, 1.5, DAY, 1, 99, DAY),
    ]
    assert to_multiset(run_batch(first_batch)) == to_multiset(
        [(1, 1, 5), (2, 1, 0), (None, 1, 1.5)]
    )
    second_batch = [
        (10, 7.25, DAY, 1, 2, TOO_LATE),
        (None, 9.0, DAY, 1, 2, TOO_LATE),
        first_batch[2],
    ]
    assert to_multiset(run_batch(second_batch, fail_after_publish=True)) == to_multiset(
        [(2, 2, 7.25), (None, 1, 1.5)]
    )
    assert to_multiset(run_batch(second_batch)) == to_multiset(
        [(2, 2, 7.25), (None, 1, 1.5)]
    )


def test_songplays_are_written_exactly_once_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    def run_job():
        log_stream = plays.read_log_stream(spark, str(tmp_path))
        songs_df = make_df(spark, [song()], "song_data")
        return plays.maintain_songplays(log_stream, songs_df, f"{tmp_path}/out")

    restore_log_folder(
        make_df(spark, [make_play_event(ts=MIDNIGHT_MS)], "log_data"), str(tmp_path)
    )
    run_job()
    restore_log_folder(
        make_df(
            spark, [make_play_event(ts=MIDNIGHT_MS), make_play_event(ts=1)], "log_data"
        ),
        str(tmp_path),
    )
    original_append = plays.append_new_rows
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            plays, "append_new_rows", lambda *args: stop(original_append(*args))
        )
        run_job()
    assert to_multiset(run_job().select("ts", "year")) == to_multiset(
        [(MIDNIGHT_MS, 2025), (1, 1970)]
    )


def test_replay_log_files_stay_within_size_limit(spark, tmp_path, monkeypatch):
    timestamps = range(MIDNIGHT_MS, MIDNIGHT_MS + 1000)
    events = [
        make_play_event(ts=ts, file_date=day)
        for ts in timestamps
        for day in (DAY, TOO_LATE)
    ]
    archive = write_archive(tmp_path, log_data=events, song_data=[song()])
    monkeypatch.setattr(plays, "new_folder", lambda _, label: str(tmp_path / label))
    assert to_multiset(
        plays.stream_songplays(spark, archive).select("ts")
    ) == to_multiset(zip(timestamps))
    assert sum(
        file.stat().st_size for file in tmp_path.glob("inbox/*/part-*")
    ) < 20 * len(events)


def test_replay_scans_songs_once_across_batches(spark, tmp_path, monkeypatch):
    edge_cases = [
        {"ts": 1, "userid": None},
        {"ts": 2, "song": ""},
        {"ts": 3, "song": None},
        {"ts": None},
    ]
    events = [
        make_play_event(file_date=day, **fields)
        for fields in edge_cases
        for day in (DAY, TOO_LATE)
    ]
    song_records = [
        song(),
        song(),
        song(song_id=None),
        song(title=""),
        song(title=None),
    ]
    scan_count = spark.sparkContext.accumulator(0)
    songs_df = scans_counted(make_df(spark, song_records, "song_data"), scan_count)
    monkeypatch.setattr(plays, "read_songs", lambda *_: songs_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        songplays_df = plays.stream_songplays(
            spark, write_archive(tmp_path, log_data=events)
        )
    assert to_multiset(songplays_df.select("ts", "song_id")) == to_multiset(
        [(1, "S1"), (1, None), (2, "S1")]
    )
    assert scan_count.value == 1


def test_read_log_stream_raises_on_hidden_file(spark, tmp_path):
    root = write_files(
        tmp_path, {"log-data/1.json": "{}\n", "log-data/_retry.json": "{}\n"}
    )
    with pytest.raises(HiddenDelivery, match="_retry.json"):
        plays.read_log_stream(spark, root)


def test_stream_restores_session_config_and_leaves_no_active_queries(spark, feed):
    original_conf = spark.conf.getAll
    feed(listeners.keep_listening_sessions, [make_play_event()])
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active


def test_out_of_order_delivery_raises_late_data_error(feed):
    for user in "12":
        feed(listeners.keep_listening_sessions, [make_play_event(userid=user)])
    late_event = make_play_event(
        ts=to_epoch_ms("2024-12-06"), file_date=DAY - timedelta(31)
    )
    for event in (late_event, make_play_event(userid="3")):
        with pytest.raises(LateDataError):
            feed(listeners.keep_listening_sessions, [event])


def test_high_volume_user_does_not_skew_state_partitions(spark, feed, tmp_path):
    feed(
        listeners.keep_subscription_links,
        [make_play_event(ts=MIDNIGHT_MS + n) for n in range(4000)],
    )
    state_dir = tmp_path / "out/checkpoints/subscription_links/state"
    changelog_sizes = [file.stat().st_size for file in state_dir.rglob("1.changelog")]
    assert max(changelog_sizes) < 0.5 * sum(changelog_sizes)


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    log_stream = read_delivery_stream(spark, f"{tmp_path}/inbox", "log_data")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            listeners.keep_listening_sessions, log_stream, f"{tmp_path}/out", "1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for ts in (MIDNIGHT_MS, MIDNIGHT_MS + MINUTE_MS):
                make_df(spark, [make_play_event(ts=ts)], "log_data").write.parquet(
                    f"{tmp_path}/inbox", "append"
                )
                query.processAllAvailable()
        finally:
            query.stop()
        assert to_multiset(future.result()) == to_multiset(
            [("7", MIDNIGHT_MS, MIDNIGHT_MS + MINUTE_MS, 2)]
        )
