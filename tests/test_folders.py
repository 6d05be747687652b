"""Tests for high-cardinality partition I/O, compared with Spark's built-in writer and reader."""

from pathlib import Path

import pytest

from tests.support import to_multiset, list_parquet_files, make_df, song, write_archive
from tunetill.music import star
from tunetill.schemas import BIGINT, STRING, build_schema
from tunetill.session import settings, get_shuffle_partitions
from tunetill.sources import datasets, folders

ROW_SCHEMA = build_schema(title=STRING, key=STRING, year=BIGINT)
PARTITION_COLUMNS = ("key", "year")


def list_partition_dirs(root: Path) -> set[Path]:
    return {file.parent.relative_to(root) for file in list_parquet_files(root)}


def test_partition_paths_match_spark_for_special_values(spark, tmp_path):
    # Synthetic keys that cover characters requiring escaping in partition paths.
    keys = [
        None,
        "",
        "007",
        "A",
        "a",
        " a ",
        "..",
        "_a",
        "a/b=c",
        "%41+",
        "\t\"#'*:?\\{[]}^",
    ]
    df = make_df(
        spark, [("", key, year) for key in keys for year in (None, 0, -1)], ROW_SCHEMA
    )
    custom_path = tmp_path / "our 100%25"
    spark_path = tmp_path / "sparks"
    folders.write_high_cardinality_partitions(
        make_df(spark, [("", "earlier", 1)], ROW_SCHEMA),
        str(custom_path),
        PARTITION_COLUMNS,
    )
    folders.write_high_cardinality_partitions(df, str(custom_path), PARTITION_COLUMNS)
    expected = to_multiset(
        datasets.replace_dataset(df, str(spark_path), PARTITION_COLUMNS)
    )
    assert list_partition_dirs(custom_path) == list_partition_dirs(spark_path)
    assert (
        to_multiset(datasets.read_dataset(spark, str(custom_path), ROW_SCHEMA))
        == expected
    )
    for root in (custom_path, spark_path):
        assert (
            to_multiset(
                folders.read_high_cardinality_partitions(
                    spark, str(root), ROW_SCHEMA, PARTITION_COLUMNS
                )
            )
            == expected
        )


@pytest.mark.parametrize("mounted", [True, False])
def test_large_partition_respects_max_rows_per_file(
    spark, tmp_path, monkeypatch, mounted
):
    for module in (folders, datasets):
        monkeypatch.setattr(module, "MAX_ROWS_PER_FILE", 5)
    if not mounted:
        monkeypatch.setattr(folders, "_mounted_uri", lambda *_: None)
    rows = [(str(i), "a", 1) for i in range(100)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        folders.write_high_cardinality_partitions(
            make_df(spark, rows, ROW_SCHEMA), str(tmp_path), PARTITION_COLUMNS
        )
    assert to_multiset(
        folders.read_high_cardinality_partitions(
            spark, str(tmp_path), ROW_SCHEMA, PARTITION_COLUMNS
        )
    ) == to_multiset(rows)
    assert (
        max(
            to_multiset(
                spark.read.parquet(str(tmp_path)).select("_metadata.file_name")
            ).values()
        )
        == 5
    )


def test_songs_read_task_count_does_not_grow_with_partition_dirs(spark, tmp_path):
    archive = write_archive(
        tmp_path, song_data=[song(artist_id=str(n)) for n in range(400)]
    )
    songs_df = star.songs_table(spark, archive)
    assert songs_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)
    assert to_multiset(songs_df) == to_multiset(
        ("S1", "One", str(n), 2001, 200.5) for n in range(400)
    )
