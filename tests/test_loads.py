"""Tests for incremental loads: late-arriving data, idempotency and which files stay untouched."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    to_multiset,
    list_parquet_files,
    make_df,
    to_epoch_ms,
    get_physical_plan,
    make_play_event,
    scans_counted,
    song,
)
from tunetill.music import loads as music
from tunetill.music.star import store_songplays
from tunetill.retail import loads as retail
from tunetill.session import settings
from tunetill.sources import datasets
from tunetill.sources.archive import Period, read_table

DAYS = [DAY + timedelta(days) for days in range(5)]
NOVEMBER = to_epoch_ms("2024-11-30 23:59:59.999")
DECEMBER = to_epoch_ms("2024-12-01")
JANUARY = to_epoch_ms("2025-01-01")


def test_late_event_updates_first_ts_but_not_current_attributes(spark, tmp_path):
    current_batch = [
        make_play_event(ts=20, level="paid"),
        make_play_event(ts=20, level="free", firstname="Lee"),
    ]
    late_batch = [
        make_play_event(ts=5, firstname="Old"),
        make_play_event(ts=6, userid="007"),
    ]
    for batch in (current_batch, late_batch, late_batch):
        users_df = music.merge_users(
            make_df(spark, batch, "log_data"), str(tmp_path / "users")
        )
    assert to_multiset(users_df) == to_multiset(
        [
            ("7", None, None, None, "paid", 5, 20),
            ("007", None, None, None, "free", 6, 6),
        ]
    )


def test_plays_are_matched_when_their_song_arrives(spark, tmp_path):
    events = [
        make_play_event(ts=NOVEMBER),
        make_play_event(ts=DECEMBER, song="Two"),
        make_play_event(ts=NOVEMBER, file_date=DAYS[1]),
    ]
    songs = [song(), song(song_id="S2", title="Two", file_date=DAYS[1])]
    tables = make_df(spark, events, "log_data"), make_df(spark, songs, "song_data")
    path = tmp_path / "fact"
    assert (
        music.load_songplays_incrementally(*tables, Period(DAY, DAY), str(path)).count()
        == 1
    )
    november_files = list_parquet_files(path / "year=2024/month=11")
    for _ in range(2):
        fact_df = music.load_songplays_incrementally(
            *tables, Period(DAYS[1], DAYS[2]), str(path)
        )
        assert to_multiset(fact_df.select("song_id", "available_date")) == to_multiset(
            [("S1", DAY), ("S2", DAYS[1])]
        )
    assert list_parquet_files(path / "year=2024/month=11") == november_files


def test_rebuild_month_overwrites_only_target_partition(spark, tmp_path):
    log_df = make_df(
        spark,
        [make_play_event(ts=ts) for ts in (NOVEMBER, DECEMBER, JANUARY)],
        "log_data",
    )
    store_songplays(log_df, make_df(spark, [song()], "song_data"), str(tmp_path))
    path = tmp_path / "songplays_table"
    other_month_files = list_parquet_files(path) - list_parquet_files(
        path / "year=2024/month=12"
    )
    for songs, december_rows in (([song(song_id="S9")], [(12, "S9")]), ([], [])):
        fact_df = music.rebuild_month(
            log_df, make_df(spark, songs, "song_data"), str(path), 2024, 12
        )
        assert to_multiset(fact_df.select("month", "song_id")) == to_multiset(
            [(11, "S1"), (1, "S1"), *december_rows]
        )
        assert other_month_files < list_parquet_files(path)


def test_compaction_deduplicates_and_writes_few_bounded_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(datasets, "MAX_ROWS_PER_FILE", 100)
    log_df = make_df(
        spark, [make_play_event(ts=DECEMBER + n // 2) for n in range(500)], "log_data"
    )
    compacted_df = music.compact_log(log_df.repartition(40), str(tmp_path))
    assert to_multiset(compacted_df.select("n_copies")) == {(2,): 250}
    assert len(list_parquet_files(tmp_path)) == 3


def test_merge_orders_upserts_corrections_and_quarantines_null_ids(spark, tmp_path):
    first_batch = [(1, 1.0, DAY, 1, 1, DAY), (2**62, 2.0, DAY, 1, 1, DAY)]
    second_batch = [(2**62, None, DAY, 1, 2, DAYS[1]), (None, 3.0, DAY, 1, 1, DAYS[1])]
    for batch_id, batch in enumerate([first_batch, second_batch, second_batch]):
        batch_df = make_df(spark, batch, "retail_orders")
        merged_df = retail.merge_orders(
            batch_df, f"{tmp_path}/orders", f"{tmp_path}/bad/{batch_id}"
        )
    assert to_multiset(merged_df) == to_multiset(
        [(*first_batch[0], DAY), (*second_batch[0], DAY)]
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/bad/2")) == to_multiset(
        second_batch[1:]
    )


@pytest.mark.parametrize("table, share", [("retail_orders", 0.01), ("log_data", 0.25)])
def test_daily_load_does_not_rewrite_history(
    spark, large_archive, tmp_path, table, share
):
    def load_and_count_rows_per_file(df):
        if table == "log_data":
            music.merge_users(df, f"{tmp_path}/table")
        else:
            retail.merge_orders(df, f"{tmp_path}/table", f"{tmp_path}/bad")
        return {
            file: pq.read_metadata(file).num_rows
            for file in list_parquet_files(tmp_path / "table")
        }

    source_df = read_table(spark, large_archive, table)
    counts_before = load_and_count_rows_per_file(
        source_df.filter("file_date < '2025-01-30'")
    )
    counts_after = load_and_count_rows_per_file(
        source_df.filter("file_date = '2025-01-30'")
    )
    assert counts_before.keys() < counts_after.keys()
    assert sum(counts_after.values()) < (1 + share) * sum(counts_before.values())


@pytest.mark.parametrize(
    "table, key", [("retail_orders", "order_id"), ("log_data", "ts")]
)
def test_daily_range_predicate_is_pushed_down_and_selective(
    spark, large_archive, table, key
):
    source_df = read_table(spark, large_archive, table)
    batch_df = source_df.filter("file_date = '2025-01-30'")
    in_range_df = source_df.filter(datasets.build_range_predicate(batch_df, key))
    assert (
        f"GreaterThanOrEqual({key},"
        in get_physical_plan(in_range_df).partition("PushedFilters")[2]
    )
    assert batch_df.count() <= in_range_df.count() < 0.2 * source_df.count()


def test_late_song_rescans_only_partitions_with_matching_plays(spark, tmp_path):
    events = [
        make_play_event(ts=n, song=title, file_date=DAYS[n])
        for n, title in enumerate(["One", "Two"])
    ]
    songs = [song(), song(file_date=DAYS[2]), song(title="Two", file_date=DAYS[2])]
    make_df(spark, events, "log_data").write.partitionBy("file_date").parquet(
        f"{tmp_path}/log"
    )
    tables = spark.read.parquet(f"{tmp_path}/log"), make_df(spark, songs, "song_data")
    music.load_songplays_incrementally(
        *tables, Period(DAYS[0], DAYS[1]), f"{tmp_path}/fact"
    )
    # Corrupt the first day's partition so that any rescan of it fails.
    for file in list_parquet_files(tmp_path / f"log/file_date={DAYS[0]}"):
        file.write_bytes(b"unreadable")
    fact_df = music.load_songplays_incrementally(
        *tables, Period(DAYS[2], DAYS[2]), f"{tmp_path}/fact"
    )
    assert to_multiset(fact_df.select("ts", "available_date")) == to_multiset(
        [(0, DAY), (1, DAYS[2])]
    )


def test_incremental_load_scans_log_and_songs_once(spark, tmp_path):
    log_df = make_df(
        spark,
        [make_play_event(ts=1, song="Two"), make_play_event(ts=2, file_date=DAYS[1])],
        "log_data",
    )
    songs_df = make_df(
        spark, [song(), song(title="Two", file_date=DAYS[1])], "song_data"
    )
    for day in DAYS[:2]:
        scan_counters = [spark.sparkContext.accumulator(0) for _ in range(2)]
        tables = map(scans_counted, (log_df, songs_df), scan_counters)
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            fact_df = music.load_songplays_incrementally(
                *tables, Period(day, day), f"{tmp_path}/fact"
            )
        assert [counter.value for counter in scan_counters] == [1, 1]
    assert to_multiset(fact_df.select("ts", "available_date")) == to_multiset(
        [(1, DAYS[1]), (2, DAYS[1])]
    )


def test_late_song_matching_handles_nulls_duplicates_and_edge_case_join_keys(
    spark, tmp_path
):
    nan = float("nan")
    events = [
        make_play_event(ts=1, userid=None),
        make_play_event(ts=2, length=-0.0),
        make_play_event(ts=3, length=nan),
    ]
    events += [
        make_play_event(ts=4, song=""),
        make_play_event(ts=5, artist=None),
        make_play_event(ts=6, page=None),
        make_play_event(ts=None),
    ]
    late_song_overrides = [{}, {"song_id": None}, {"duration": 0.0}, {"duration": nan}]
    late_song_overrides += [{"title": ""}, {"artist_name": None}]
    songs = [
        song(),
        *[song(file_date=DAYS[2], **fields) for fields in late_song_overrides],
    ]
    tables = make_df(spark, events * 2, "log_data"), make_df(
        spark, songs * 2, "song_data"
    )
    for day in DAYS[:3]:
        fact_df = music.load_songplays_incrementally(
            *tables, Period(day, day), f"{tmp_path}/fact"
        )
    assert to_multiset(
        fact_df.select("ts", "song_id", "available_date")
    ) == to_multiset(
        [(1, "S1", DAY), (1, None, DAYS[2]), *[(ts, "S1", DAYS[2]) for ts in (2, 3, 4)]]
    )


def test_customer_history_closes_on_absence_and_reopens_on_return(spark, tmp_path):
    original = (1, "Ada", None, None, None)
    updated = (1, "Ada", "Rome", None, None)
    null_id_row = (None, "No id", None, None, None)
    path = str(tmp_path / "history")
    deliveries: dict[date, list] = dict(
        zip(
            DAYS,
            [[original], [original], [null_id_row], [original], [original, updated]],
        )
    )
    for day in [*DAYS, DAYS[-1]]:
        retail.merge_customer_delivery(
            make_df(spark, deliveries[day], "customer_lo"), day, path
        )
    history_df = retail.customer_history_dataset(path).read(spark)
    assert to_multiset(
        history_df.select("valid_from", "valid_to", "city")
    ) == to_multiset(
        [(DAYS[0], DAYS[2], None), (DAYS[3], DAYS[4], None), (DAYS[4], None, "Rome")]
    )
