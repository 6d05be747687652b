"""Tests for erasing listeners from a stored star schema. All listener data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    list_parquet_files,
    make_df,
    to_epoch_ms,
    make_play_event,
    song,
    stop,
)
from tunetill.music import erasure, star

NOVEMBER = to_epoch_ms("2024-11-05")
DECEMBER = to_epoch_ms("2024-12-05")


@pytest.fixture
def output(spark, tmp_path):
    events = [
        make_play_event(ts=NOVEMBER, userid="gone", sessionid=n, useragent="gone's")
        for n in (1, 2)
    ]
    events += [
        make_play_event(ts=NOVEMBER, userid="later"),
        make_play_event(ts=DECEMBER),
        make_play_event(ts=-999, userid=""),
    ]
    log_df = make_df(spark, events, "log_data")
    star.store_users(log_df, str(tmp_path))
    songs_df = make_df(spark, [song()], "song_data")
    star.store_songplays(log_df, songs_df, str(tmp_path), like_time_table=True)
    return tmp_path


def erase(spark, output_dir, *user_ids):
    fact_df = erasure.erase_listeners(
        make_df(spark, zip(user_ids), "user_id string"), str(output_dir)
    )
    return to_multiset(fact_df.select("month", "user_id", "session_id", "user_agent"))


def read_names_from_files(directory):
    columns = [
        pq.ParquetFile(file).read()["user_id"] for file in list_parquet_files(directory)
    ]
    return {user_id for column in columns for user_id in column.to_pylist()}


def test_erasure_anonymizes_plays_and_leaves_other_partitions_untouched(spark, output):
    december_files = list_parquet_files(output / "songplays_table/year=2024/month=12")
    unaffected_rows = [(11, "later", 1, None), (12, "7", 1, None), (1, "", 1, None)]
    for _ in range(2):
        fact_rows = erase(spark, output, "gone", "gone", "", None, "unknown")
        assert fact_rows == to_multiset(unaffected_rows + [(11, None, None, None)] * 2)
    assert december_files < list_parquet_files(output)
    erase(spark, output, "later")
    assert read_names_from_files(output) == {"7", "", None}


def test_erasure_retry_recovers_from_interrupted_overwrite(spark, output, monkeypatch):
    original_write = erasure.write_dataset

    def truncate_target_and_fail(df, path, *partition_by):
        is_staging = "/_erasure/" in path
        original_write(df if is_staging else df.limit(0), path, *partition_by)
        if not is_staging:
            stop()

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(erasure, "write_dataset", truncate_target_and_fail)
        erase(spark, output, "gone")
    assert erase(spark, output, "gone").total() == 5
    assert read_names_from_files(output / "users_table") == {"7", "", "later"}
    assert "gone" not in read_names_from_files(output)
