"""Tests for dataset writes, merges, zones and landing files."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    list_parquet_files,
    unregister_tables,
    make_df,
    get_physical_plan,
    scans_counted,
    stop,
    list_table_names,
    write_files,
)
from tunetill.schemas import BIGINT, LINE_SCHEMA, STRING, build_schema
from tunetill.session import settings
from tunetill.sources import datasets, feeds, filesystem, lines, merging, scratch, zones
from tunetill.sources.restore import restore_landing

KEY_VALUE_SCHEMA = build_schema(key=STRING, value=BIGINT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, rows, KEY_VALUE_SCHEMA)


def summed(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value")).filter("value <> 0")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    checkpoint_dir = filesystem.qualify_path(
        spark, spark.conf.get("spark.checkpoint.dir")
    )
    assert scratch.new_folder(spark, "x").startswith(checkpoint_dir)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_dataset_drops_old_partitions_and_preserves_types(
    spark, pairs, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        datasets.replace_dataset(pairs(("old", 1)), str(tmp_path), ["key"])
        stored_df = datasets.replace_dataset(
            pairs(("007", 2), (None, 3)), str(tmp_path), ["key"]
        )
    assert to_multiset(stored_df) == to_multiset([("007", 2), (None, 3)])
    assert "PartitionFilters: [isnotnull(key" in get_physical_plan(
        stored_df.filter("key = '007'")
    )


def test_replace_partitions_clears_target_partitions_without_new_rows(
    spark, pairs, tmp_path
):
    path = str(tmp_path)
    datasets.replace_dataset(pairs(("a", 1), ("b", 2), ("c", 3)), path, ["key"])
    files_before = list_parquet_files(tmp_path / "key=c")
    datasets.replace_partitions(pairs(("a", 9)), path, "key", ["a", "b"])
    assert to_multiset(
        datasets.read_dataset(spark, path, KEY_VALUE_SCHEMA)
    ) == to_multiset([("a", 9), ("c", 3)])
    assert list_parquet_files(tmp_path / "key=c") == files_before


def test_append_adds_only_new_rows(spark, pairs, tmp_path):
    path = str(tmp_path / "data")
    rows = [("a", None), (None, 1), ("a", 1), ("b", 2)]
    for batch in (rows[:2], rows, rows):
        datasets.append_new_rows(
            pairs(*batch), path, KEY_VALUE_SCHEMA.names, ["key"], "value"
        )
    assert to_multiset(
        datasets.read_dataset(spark, path, KEY_VALUE_SCHEMA)
    ) == to_multiset(rows)


def test_append_adds_new_rows_inside_and_outside_existing_range(spark, pairs, tmp_path):
    path = str(tmp_path / "data")
    rows = [("a", value) for value in (None, *range(200))]
    for batch in (rows[50:150:2], rows):
        datasets.append_new_rows(
            pairs(*batch), path, KEY_VALUE_SCHEMA.names, ["key"], "value"
        )
    assert to_multiset(
        datasets.read_dataset(spark, path, KEY_VALUE_SCHEMA)
    ) == to_multiset(rows)


def test_append_scans_existing_rows_once(spark, pairs, tmp_path, monkeypatch):
    path = str(tmp_path / "data")
    rows = [("a", value) for value in range(9)]
    original_read = datasets.read_dataset
    scan_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        datasets,
        "read_dataset",
        lambda *args: scans_counted(original_read(*args), scan_count),
    )
    for batch in (rows[:6], rows[3:]):
        datasets.append_new_rows(
            pairs(*batch), path, KEY_VALUE_SCHEMA.names, ["key"], "value"
        )
    assert scan_count.value == 1
    assert to_multiset(original_read(spark, path, KEY_VALUE_SCHEMA)) == to_multiset(
        rows
    )


def test_append_handles_hash_collisions(spark, tmp_path):
    # Spark's hash functions skip nulls, so these two rows collide.
    rows = [("a", 1, "x", None), ("a", 1, None, "x")]
    path = str(tmp_path / "data")
    schema = build_schema(KEY_VALUE_SCHEMA, left=STRING, right=STRING)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch in (rows[:1], [], rows):
            batch_df = make_df(spark, batch, schema)
            datasets.append_new_rows(batch_df, path, schema.names, ["key"], "value")
    assert to_multiset(datasets.read_dataset(spark, path, schema)) == to_multiset(rows)


def test_append_does_not_commit_temporary_files_from_failed_write(
    spark, pairs, new_zone
):
    zone = new_zone("raw")
    stale_task_dir = "_temporary/0/task_202501060000_0001_m_000000"
    zones.ensure_zone(spark, zone)
    df = pairs(("a", 1))
    dataset_path = zone.folder("dataset")
    df.write.partitionBy("key").parquet(f"{dataset_path}/{stale_task_dir}")
    df.write.parquet(f"{zone.folder('table')}/{stale_task_dir}")
    datasets.append_new_rows(df, dataset_path, KEY_VALUE_SCHEMA.names, ["key"], "value")
    stored_dfs = datasets.read_dataset(
        spark, dataset_path, KEY_VALUE_SCHEMA
    ), zones.append_to_table(df, zone, "table")
    assert [to_multiset(stored_df) for stored_df in stored_dfs] == [to_multiset(df)] * 2


def test_range_predicate_matches_all_values_and_excludes_large_gaps(spark):
    values = [-(2**63), *range(10**17, 10**17 + 500, 7), 2**63 - 1, None]
    predicate = datasets.build_range_predicate(
        make_df(spark, zip(values), "id long"), "id"
    )
    out_of_range = [0, 10**17 - 1, 10**17 + 500, 2**62]
    assert to_multiset(
        make_df(spark, zip(values + out_of_range), "id long").filter(predicate)
    ) == to_multiset(zip(values))


@pytest.mark.parametrize("partition_by", ["key", None])
def test_merge_is_atomic_and_idempotent_on_retry(
    spark, pairs, tmp_path, monkeypatch, partition_by
):
    table = merging.MergedDataset(
        str(tmp_path / "totals"), KEY_VALUE_SCHEMA, partition_by
    )
    first_df = pairs(("a", 1), ("b", 2), ("c", 3))
    second_df = pairs(("a", 10), ("b", -2))
    table.merge(first_df, summed, number=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(merging.MergedDataset, "_publish", stop)
        table.merge(first_df, summed, number=2)
    assert to_multiset(table.read(spark)) == to_multiset(first_df)
    for _ in range(2):
        table.merge(second_df, summed, number=2)
        reopened = merging.MergedDataset.at(spark, table.path)
        assert to_multiset(reopened.read(spark)) == to_multiset([("a", 11), ("c", 3)])


def test_truncated_manifest_does_not_lose_or_duplicate_updates(spark, pairs, tmp_path):
    table = merging.MergedDataset(str(tmp_path / "totals"), KEY_VALUE_SCHEMA)
    for batch_id in (0, 1):
        table.merge(pairs(("a", 1)), summed, number=batch_id)
    filesystem.write_text_file(spark, f"{table.path}/manifest-1.json", '{"seq')
    for batch_id in (0, 1, 2):
        table.merge(pairs(("a", 1)), summed, number=batch_id)
    assert to_multiset(table.read(spark)) == to_multiset([("a", 3)])


def test_merge_write_failure_leaves_table_unchanged(spark, pairs, tmp_path):
    table = merging.MergedDataset(str(tmp_path / "totals"), KEY_VALUE_SCHEMA, "key")
    table.merge(pairs(("a", 1)), summed)
    with pytest.raises(Exception, match="task failed"):
        table.merge(
            pairs(("a", 1)),
            lambda rows: rows.withColumn(
                "value", F.raise_error("task failed").cast("long")
            ),
            number=5,
        )
    assert to_multiset(table.read(spark)) == to_multiset([("a", 1)])
    table.merge(pairs(("a", 1)), summed, number=5)
    assert to_multiset(table.read(spark)) == to_multiset([("a", 2)])


def test_reset_zone_drops_tables_and_preserves_unrelated_files(
    spark, pairs, new_zone, tmp_path
):
    zone = new_zone("raw")
    zones.reset_zone(spark, zone)
    zones.replace_table(pairs(("a", 1)), zone, "old")
    spark.sql(
        f"CREATE VIEW {zone.table('recent')} AS SELECT * FROM {zone.table('old')}"
    )
    write_files(Path(zone.location), {"notes.txt": "not ours"})
    relocated_zone = zones.Zone(zone.name, str(tmp_path / "moved"))
    zones.reset_zone(spark, relocated_zone)
    assert list_table_names(spark, relocated_zone) == set()
    assert spark.catalog.getDatabase(zone.name).locationUri.endswith("/moved")
    assert Path(zone.location, "notes.txt").exists()


@pytest.mark.parametrize(
    "store",
    [
        zones.create_table_if_absent,
        zones.append_to_table,
        partial(zones.append_run, run_date=date(2025, 1, 1), delivery="x"),
    ],
)
def test_reset_zone_at_same_location_deletes_all_rows(spark, pairs, new_zone, store):
    zone = new_zone("raw")
    zones.ensure_zone(spark, zone)
    store(pairs(("old", 1)), zone, "kept")
    write_files(Path(zone.location), {"foreign/notes.txt": "not ours"})
    for in_new_session in (False, True):
        if in_new_session:
            unregister_tables(spark, zone)
        zones.reset_zone(spark, zone)
        input_df = pairs(("new", int(in_new_session)))
        assert to_multiset(
            store(input_df, zone, "kept").select(*KEY_VALUE_SCHEMA.names)
        ) == to_multiset(input_df)
    unregister_tables(spark, zone)
    assert to_multiset(
        store(pairs(), zone, "kept").select(*KEY_VALUE_SCHEMA.names)
    ) == to_multiset(input_df)
    assert [file.name for file in Path(zone.location, "foreign").iterdir()] == [
        "notes.txt"
    ]


def test_existing_tables_are_reregistered_in_empty_catalog(spark, pairs, new_zone):
    zone = new_zone("raw")
    zones.ensure_zone(spark, zone)
    zones.create_table_if_absent(pairs(), zone, "kept")
    zones.append_to_table(pairs(("a", 1)), zone, "grown")
    files_before = list_parquet_files(zone.folder("kept"))
    unregister_tables(spark, zone)
    assert zones.create_table_if_absent(pairs(("b", 2)), zone, "kept").isEmpty()
    assert list_parquet_files(zone.folder("kept")) == files_before
    appended_df = zones.append_to_table(
        pairs(("b", 2)).toDF("other", "names"), zone, "grown"
    )
    assert (appended_df.columns, to_multiset(appended_df)) == (
        KEY_VALUE_SCHEMA.names,
        to_multiset([("a", 1), ("b", 2)]),
    )


def test_csv_round_trip_preserves_values_except_empty_strings(spark, pairs, tmp_path):
    texts = [
        ' x "y", z ',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#",
        " ",
        '"',
        "null",
        "😀" * 5000,
    ]
    rows = [(text, n) for n, text in enumerate(texts)] + [(None, None)]
    feeds.write_csv(pairs(*rows, ("", -1)), str(tmp_path))
    assert to_multiset(
        feeds.read_csv(spark, str(tmp_path), KEY_VALUE_SCHEMA, multiline=True)
    ) == to_multiset([*rows, (None, -1)])


def test_read_json_returns_empty_for_unmatched_glob_and_raises_for_missing_root(
    spark, tmp_path
):
    assert feeds.read_json(spark, str(tmp_path), "*/*.json", KEY_VALUE_SCHEMA).isEmpty()
    with pytest.raises(AnalysisException):
        feeds.read_json(spark, str(tmp_path / "typo"), "*/*.json", KEY_VALUE_SCHEMA)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    texts = ["" if n % 7 == 0 else f"line {n}" for n in range(3000)]
    files = {
        "source/a b+%20/big.csv": "\r\n".join(texts),
        "source/small.csv": "x\n",
        "source/x.txt": "y",
    }
    landing = write_files(tmp_path / "landing area", files)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df = lines.read_lines(spark, landing, "*.csv")
        text_df = spark.read.text(f"{landing}/source", **lines.text_options("*.csv"))
        headers = to_multiset(
            lines.number_first_lines(lines.with_file_location(text_df, landing)).filter(
                "line_no = 1"
            )
        )
    expected = [("source/a b+%20/big.csv", n, line) for n, line in enumerate(texts, 1)]
    expected.append(("source/small.csv", 1, "x"))
    assert to_multiset(numbered_df) == to_multiset(expected)
    assert headers == to_multiset([expected[0], expected[-1]])


def test_restore_preserves_line_numbers_and_rejects_path_traversal(spark, tmp_path):
    lines_df = make_df(
        spark, [("source/a.csv", 4, "d"), ("source/a.csv", 2, "é")], LINE_SCHEMA
    )
    restore_landing(
        lines_df,
        str(tmp_path / "a b"),
        make_df(spark, [("source/marker",)], "path string"),
    )
    assert (tmp_path / "a b/source/a.csv").read_bytes() == "\né\n\nd\n".encode()
    assert (tmp_path / "a b/source/marker").read_bytes() == b""
    with pytest.raises(Exception, match="leaves the landing area"):
        restore_landing(
            make_df(spark, [("../x.csv", 1, "x")], LINE_SCHEMA),
            str(tmp_path / "landing"),
        )


def test_restore_round_trips_edge_case_paths_and_lines(spark, tmp_path):
    paths = [
        "_retry/a.csv",
        ".x.csv",
        f"{lines.HIDDEN_PATH_ESCAPE}_y.csv",
        "a//../b.csv",
        "c/_/.d.csv",
    ]
    lines_by_number = {1: "\ufeffa,b", 2: "\ufeff", 4: "cr\r", 9: "last"}
    rows = [
        (f"source/{path}", *line) for path in paths for line in lines_by_number.items()
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        restore_landing(make_df(spark, rows, LINE_SCHEMA), str(tmp_path))
    assert to_multiset(
        lines.read_lines(spark, str(tmp_path), "*.csv").filter("line <> ''")
    ) == to_multiset(rows)


@pytest.mark.parametrize("hidden", ["_x.csv", "a/b/.x.csv", "a/_retry/b/orders.csv"])
def test_read_blocks_raises_on_hidden_data_file(spark, tmp_path, hidden):
    files = {
        "source/a/ok.csv": "1",
        "source/a/_SUCCESS": "",
        "source/.cache/x.tmp": "2",
    }
    landing = write_files(tmp_path, files)
    assert lines.read_blocks(spark, landing, "*.csv").count() == 1
    write_files(tmp_path / "source", {hidden: "3"})
    with pytest.raises(lines.HiddenDelivery, match=hidden):
        lines.read_blocks(spark, landing, "*.csv")


def test_append_run_is_idempotent(spark, pairs, new_zone):
    zone = new_zone("results")
    first_date = date(2025, 1, 1)
    second_date = date(2025, 1, 2)
    zones.ensure_zone(spark, zone)
    for value, run_key in enumerate(
        [(first_date, "x"), (first_date, "x"), (second_date, "x"), (second_date, "y")]
    ):
        stored_df = zones.append_run(pairs(("a", value)), zone, "totals", *run_key)
    assert to_multiset(stored_df) == to_multiset(
        [
            ("a", 0, first_date, "x"),
            ("a", 2, second_date, "x"),
            ("a", 3, second_date, "y"),
        ]
    )
