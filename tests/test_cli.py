"""Smoke tests that run each CLI command against the small archive."""

from datetime import date

import pytest

from tests.support import list_parquet_files
from tunetill import cli
from tunetill.retail.tables import read_feeds
from tunetill.sources.archive import read_table
from tunetill.sources.restore import restore_landing, restore_retail_delivery

ZONE_ARGS = "--inputs {name}_in={out}/in --results {name}_out={out}"
# Maps each command to its argument template and a dataset it must write.
COMMAND_CASES = {
    "music-star-schema": (
        "--source {raw}/source --output {out} --shard */*/*",
        "songplays_table",
    ),
    "music-landing": ("--landing {raw} --output {out}", "quarantine"),
    "music-daily": (
        "--archive {archive} --output {out} --day 2024-12-01",
        "current_users",
    ),
    "rebuild-month": (
        "--archive {archive} --output {out} --month 2024-12",
        "songplays_table",
    ),
    "erase-listeners": (
        "--path {out}/ids.txt --output {out}",
        "songplays_table/_erasure",
    ),
    "compact-log": ("--archive {archive} --output {out}", "log_by_month"),
    "retail-refresh": (
        "--landing {clean} --day 2025-02-01 " + ZONE_ARGS,
        "retail_summary",
    ),
    "retail-append": (
        "--landing {clean} --staging {out}/s --day 2025-02-01 " + ZONE_ARGS,
        "result_summary",
    ),
    "store-csv": (
        "--path {clean}/source/orders.csv --inputs {name}={out} --into any",
        "any",
    ),
    "append-csv": (
        "--path {clean}/source/orders.csv --inputs {name}={out} --into any",
        "any",
    ),
    "retail-backfill": ("--landing {raw} --output {out} --day 2025-02-01", "summary"),
    "merge-orders": ("--archive {archive} --output {out} --day 2024-12-06", "orders"),
    "merge-customers": (
        "--archive {archive} --output {out} --day 2024-12-01",
        "customer_history",
    ),
    "archive-delivery": (
        "--landing {raw} --archive {out} --day 2025-02-01",
        "log_data.parquet",
    ),
    "promote": ("--landing {raw} --staging {out}", "feed=orders"),
    "ingest-orders": ("--landing {raw} --output {out}", "orders"),
    "stream-log": (
        "--table hourly-plays --inbox {inbox}/log_data --output {out}",
        "hourly_plays",
    ),
    "stream-songplays": (
        "--source {raw}/source --archive {archive} --output {out}",
        "songplays_table",
    ),
    "stream-sales": (
        "--inbox {inbox}/retail_orders --archive {archive} --output {out}",
        "sales_totals",
    ),
    "query": (
        "--name sales_rollup --archive {archive} --output {out}/rollup",
        "rollup",
    ),
}


@pytest.fixture(scope="module")
def inputs(spark, small_archive, tmp_path_factory):
    raw, clean, inbox = (
        str(tmp_path_factory.mktemp(name)) for name in ("raw", "clean", "inbox")
    )
    for table in ("csv_lines", "json_lines"):
        markers = read_table(spark, small_archive, "arrival_markers")
        restore_landing(read_table(spark, small_archive, table), raw, markers)
    restore_retail_delivery(
        spark, read_feeds(spark, small_archive), clean, date(2025, 2, 1)
    )
    for table in ("log_data", "retail_orders"):
        read_table(spark, small_archive, table).write.parquet(f"{inbox}/{table}")
    return dict(archive=small_archive, raw=raw, clean=clean, inbox=inbox)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_writes_its_output(inputs, tmp_path, command):
    name = command.__name__.replace("_", "-")
    args_template, dataset = COMMAND_CASES[name]
    values = inputs | dict(out=tmp_path, name=command.__name__)
    if command is cli.erase_listeners:
        (tmp_path / "ids.txt").write_text("7\n")
        source = f"{inputs['raw']}/source"
        cli.main(
            [
                "music-star-schema",
                "--stage=log",
                f"--source={source}",
                f"--output={tmp_path}",
            ]
        )
    cli.main([name, *[arg.format(**values) for arg in args_template.split()]])
    assert list_parquet_files(tmp_path / dataset)


def test_missing_marker_exits_with_error_message(inputs, tmp_path):
    zones = ZONE_ARGS.format(name="held", out=tmp_path).split()
    with pytest.raises(SystemExit, match="No marker for 2025-02-02"):
        cli.main(
            [
                "retail-refresh",
                "--landing",
                inputs["clean"],
                "--day",
                "2025-02-02",
                *zones,
            ]
        )


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "The top fifty songs of every archived week." in capsys.readouterr().out
