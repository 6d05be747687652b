"""Test helpers for building small inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunetill.schemas import ARCHIVE_TABLES
from tunetill.sources.zones import Zone

DAY = date(2025, 1, 6)


def to_epoch_ms(timestamp: str) -> int:
    """Convert an ISO-format UTC timestamp to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc).timestamp()
        * 1000
    )


def make_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing fields with null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame. ``schema`` is a StructType, a DDL string or an archive table name."""
    if isinstance(schema, str):
        schema = ARCHIVE_TABLES.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_play_event(**overrides) -> dict:
    """Build a play event for the default :func:`song` track, with optional field overrides."""
    defaults = dict(
        ts=to_epoch_ms("2025-01-06 12:00"), page="NextSong", userid="7", level="free"
    )
    defaults |= dict(artist="Kit", song="One", length=200.5, sessionid=1, file_date=DAY)
    return defaults | overrides


def song(**overrides) -> dict:
    """Build a song record with optional field overrides."""
    defaults = dict(
        song_id="S1", title="One", artist_id="AR1", year=2001, duration=200.5
    )
    return defaults | dict(artist_name="Kit", shard="A/A/A", file_date=DAY) | overrides


def write_archive(folder: Path, **tables: Iterable) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    for name, schema in ARCHIVE_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``root``, preserving line endings."""
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def list_parquet_files(folder: Path | str) -> set[Path]:
    """List Parquet part files under ``folder`` recursively. Rewritten files get new names."""
    return set(Path(folder).rglob("part-*.parquet"))


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def unregister_tables(spark: SparkSession, *zones: Zone) -> None:
    """Simulate a new session: drop the zones' tables from the catalog but keep their files."""
    for zone in zones:
        for table in list_table_names(spark, zone):
            spark.sql(f"DROP TABLE {zone.table(table)}")


def list_table_names(spark: SparkSession, zone: Zone) -> set[str]:
    """Return the names of the non-temporary tables in a zone."""
    return {
        table.name
        for table in spark.catalog.listTables(zone.name)
        if not table.isTemporary
    }


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


def stop(*args, **kwargs):
    """Raise ``SimulatedJobFailure``. Patch a step with this to fail the job at that step."""
    raise SimulatedJobFailure


def get_physical_plan(rows: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    # Call the JVM directly instead of capturing stdout, which is shared by all threads.
    sql_utils = rows.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(rows._jdf.queryExecution(), "formatted")


def scans_counted(rows: DataFrame, scans: Accumulator) -> DataFrame:
    """Wrap a DataFrame so that each scan increments the ``scans`` accumulator."""

    def count_scan(batches):
        scans.add(1)
        yield from batches

    return rows.coalesce(1).mapInArrow(count_scan, rows.schema)


def run_sql(archive: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the archive's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ARCHIVE_TABLES:
            connection.execute(f"CREATE VIEW {name} AS FROM '{archive}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order (float tolerance 1e-9)."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _get_sorted_rows(actual)
    expected_rows = _get_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )

    def sort_key(row: tuple) -> list:
        return [(row[i] is None, row[i] != row[i], row[i]) for i in column_order]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
