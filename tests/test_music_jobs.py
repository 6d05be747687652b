"""Tests for the music jobs, from source files to the star schema. All input data is synthetic."""

import re
from pathlib import Path

import pytest

from tests.deliveries import LOG_EVENTS, ONE, PLAY_EVENT, SONG_TWO, json_lines
from tests.support import get_physical_plan, song, write_files
from tunetill.music import star
from tunetill.music.events import read_log, read_songs

EXPECTED_ROW_COUNTS = dict(songs_table=2, artists_table=2, users_table=3, time_table=4)


def sizes(spark, output_dir):
    return {
        path.name: spark.read.parquet(str(path)).count()
        for path in Path(output_dir).iterdir()
    }


def list_partition_dirs(root):
    return {str(path.parent.relative_to(root)) for path in root.rglob("*.parquet")}


@pytest.fixture
def source(tmp_path):
    files = {
        "song-data/A/A/A/1.json": json_lines(ONE, ONE),
        "song-data/A/B/C/2.json": json_lines(SONG_TWO),
        "song-data/A/shallow.json": json_lines(ONE | dict(song_id="stray")),
        "log-data/1.json": json_lines(*LOG_EVENTS),
        "log-data/held/2.json": json_lines(PLAY_EVENT | dict(ts=5)),
        "log-data/3.json.tmp": json_lines(PLAY_EVENT | dict(ts=6)),
    }
    return write_files(tmp_path / "source", files)


def test_songplay_fact_pushes_down_page_filter_and_prunes_columns(spark, small_archive):
    plan = get_physical_plan(
        star.build_songplay_fact(
            read_log(spark, small_archive), read_songs(spark, small_archive)
        )
    )
    assert re.search(r"PushedFilters: .*EqualTo\(page,NextSong\)", plan)
    assert not re.search("firstname|artist_latitude|file_date", plan)
    assert plan.count("Join type") == 1
