"""Tests for loading a landing area into a queryable archive, using synthetic deliveries."""

import os

import pytest

from tests.deliveries import (
    DELIVERY_FILES,
    LOG_EVENTS,
    MONDAY,
    ONE,
    ORDERS_HEADER,
    EXPECTED_REFRESH_ROWS,
    TUESDAY,
    SONG_TWO,
    json_lines,
)
from tests.support import to_multiset, write_files
from tunetill.landing.loads import json_quarantine
from tunetill.landing.profiles import delivery_readiness
from tunetill.music.loads import songplays_incremental_load
from tunetill.plans.archiving import archive_day
from tunetill.retail.summaries import retail_summary
from tunetill.schemas import ARCHIVE_TABLES
from tunetill.sources.archive import read_table
from tunetill.sources.markers import DeliveryNotAnnounced, write_marker


def test_daily_archiving_is_idempotent_and_output_is_queryable(spark, tmp_path):
    archive = str(tmp_path / "archive")

    def write_delivery(day, retail_feeds, music_files):
        files = {
            f"{day}/b0/{feed}.csv": text for feed, text in retail_feeds.items()
        } | music_files
        write_files(tmp_path / "landing/source", files)
        return str(tmp_path / "landing")

    music_files = {
        "log-data/1.json": json_lines(*LOG_EVENTS) + "{\n",
        "song-data/A/A/A/1.json": json_lines(ONE),
    }
    landing = write_delivery(MONDAY, DELIVERY_FILES, music_files)
    with pytest.raises(DeliveryNotAnnounced):
        archive_day(spark, landing, archive, MONDAY)
    write_marker(spark, landing, MONDAY)
    archive_day(spark, landing, archive, MONDAY)
    write_delivery(
        TUESDAY,
        DELIVERY_FILES | {"orders": ORDERS_HEADER},
        {"song-data/A/B/C/2.json": json_lines(SONG_TWO)},
    )
    write_marker(spark, landing, TUESDAY)
    for _ in range(2):
        archive_day(spark, landing, archive, TUESDAY)

    assert all(
        read_table(spark, archive, name).schema == s
        for name, s in ARCHIVE_TABLES.items()
    )
    assert to_multiset(retail_summary(spark, archive)) == to_multiset(
        EXPECTED_REFRESH_ROWS
    )
    assert to_multiset(delivery_readiness(spark, archive).select("ready")) == {
        (True,): 2
    }
    assert to_multiset(
        json_quarantine(spark, archive).select("line_no", "line")
    ) == to_multiset([(7, "{")])
    songs_df = read_table(spark, archive, "song_data").select("song_id", "shard")
    assert to_multiset(songs_df) == to_multiset([("S1", "A/A/A"), ("S2", "A/B/C")])
    snapshots_df = read_table(spark, archive, "customer_snapshots").select("shard")
    assert to_multiset(snapshots_df) == {("lo",): 6, ("ny",): 6}
    songplays_df = songplays_incremental_load(spark, archive).select(
        "song_id", "available_date"
    )
    assert to_multiset(songplays_df) == to_multiset([("S1", MONDAY), ("S2", TUESDAY)])


def test_previously_archived_json_files_are_not_reread(spark, tmp_path):
    landing = str(tmp_path)
    archive = str(tmp_path / "archive")
    log_dir = tmp_path / "source/log-data"
    write_files(log_dir, {"1.json": json_lines(LOG_EVENTS[0])})
    os.utime(log_dir / "1.json", (1, 1))
    write_marker(spark, landing, MONDAY)
    archive_day(spark, landing, archive, MONDAY)

    # Write an invalid checksum so that Hadoop fails on any read of the first file.
    (log_dir / ".1.json.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4, "big") + bytes(4)
    )
    write_files(log_dir, {"2.json": json_lines(LOG_EVENTS[0])})
    write_marker(spark, landing, TUESDAY)
    archive_day(spark, landing, archive, TUESDAY)
    assert to_multiset(
        read_table(spark, archive, "json_lines").select("path", "file_date")
    ) == to_multiset(
        [("source/log-data/1.json", MONDAY), ("source/log-data/2.json", TUESDAY)]
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.text(str(log_dir)).collect()
