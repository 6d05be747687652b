"""Data lake zones: databases whose tables are stored at ``<location>/<table>``.

Tables are external, so a session with an empty catalog can re-register them by path. Resetting a
zone starts a new generation, and table folders from earlier generations are treated as empty.
"""

import threading
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunetill.schemas import DATE, STRING, build_schema
from tunetill.session import create_empty_df, settings
from tunetill.sources import filesystem
from tunetill.sources.datasets import isolated_append_options, write_dataset
from tunetill.sources.scratch import new_folder, generate_unique_name

_GENERATION = "_generation"
# Appends temporarily change the session config, so they must not run concurrently.
_APPEND_LOCK = threading.Lock()


@dataclass(frozen=True)
class Zone:
    """A database and the storage location of its tables."""

    name: str
    location: str

    def table(self, table: str) -> str:
        """Return the qualified, quoted name of a table in this zone."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def folder(self, table: str) -> str:
        """Return the storage path of a table in this zone."""
        return f"{self.location}/{table}"


def make_scratch_zone(spark: SparkSession, prefix: str) -> Zone:
    """Return a uniquely named zone on scratch storage, without creating its database."""
    return Zone(generate_unique_name(prefix), new_folder(spark, prefix))


def ensure_zone(spark: SparkSession, zone: Zone) -> None:
    """Create the zone's database if it does not exist, leaving existing data intact."""
    _create_at_location(
        spark, f"DATABASE IF NOT EXISTS {_quote_identifier(zone.name)}", zone.location
    )


def reset_zone(spark: SparkSession, zone: Zone) -> None:
    """Create the zone if needed, drop all its tables and views, and update its location.

    ``DROP DATABASE`` is avoided because it deletes the whole location, which may contain data that
    this library did not write. A table's files remain until a table of the same name overwrites
    them, but they are never re-registered.
    """
    ensure_zone(spark, zone)
    filesystem.write_text_file(
        spark, f"{zone.location}/{_GENERATION}", generate_unique_name("reset")
    )
    database = _quote_identifier(zone.name)
    for table in spark.catalog.listTables(database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {object_type} IF EXISTS {zone.table(table.name)}")
    location = filesystem.qualify_path(spark, zone.location)
    if unquote(spark.catalog.getDatabase(database).locationUri) != location:
        spark.sql(f"ALTER DATABASE {database} SET LOCATION ?", [location])


def find_table(spark: SparkSession, zone: Zone, table: str) -> DataFrame | None:
    """Return a table written by this or an earlier session, or None if it does not exist."""
    folder = zone.folder(table)
    if _is_committed(spark, folder) and _is_current_generation(spark, zone, table):
        _create_at_location(
            spark, f"TABLE IF NOT EXISTS {zone.table(table)} USING parquet", folder
        )
    return (
        spark.table(zone.table(table))
        if spark.catalog.tableExists(zone.table(table))
        else None
    )


def replace_table(rows: DataFrame, zone: Zone, table: str) -> DataFrame:
    """Create or overwrite a Parquet table with ``rows`` and return the table."""
    spark = rows.sparkSession
    path = filesystem.qualify_path(spark, zone.folder(table))
    rows.write.saveAsTable(zone.table(table), "parquet", "overwrite", path=path)
    _mark_current_generation(spark, zone, table)
    return spark.table(zone.table(table))


def create_table_if_absent(rows: DataFrame, zone: Zone, table: str) -> DataFrame:
    """Return the existing table, even if empty, or a new Parquet table created from ``rows``."""
    existing_df = find_table(rows.sparkSession, zone, table)
    return replace_table(rows, zone, table) if existing_df is None else existing_df


def append_to_table(rows: DataFrame, zone: Zone, table: str) -> DataFrame:
    """Append ``rows`` by column position, creating the table if needed, and return the table."""
    spark = rows.sparkSession
    if find_table(spark, zone, table) is None:
        create_table_if_not_exists(spark, zone, table, rows.schema)
    with _APPEND_LOCK, settings(spark, isolated_append_options()):
        rows.write.insertInto(zone.table(table))
    return spark.table(zone.table(table))


def create_table_if_not_exists(
    spark: SparkSession, zone: Zone, table: str, schema: StructType, *partition_by: str
) -> None:
    """Create a Parquet table with an explicit schema if it does not exist."""
    folder = zone.folder(table)
    if spark.catalog.tableExists(zone.table(table)):
        return
    if filesystem.exists(spark, folder) and not _is_current_generation(
        spark, zone, table
    ):
        write_dataset(create_empty_df(spark, schema), folder, partition_by)
    _mark_current_generation(spark, zone, table)
    ddl = f"TABLE IF NOT EXISTS {zone.table(table)} ({_schema_to_ddl(schema)}) USING parquet"
    if partition_by:
        ddl += f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
    _create_at_location(spark, ddl, folder)


def drop_table(spark: SparkSession, zone: Zone, table: str) -> None:
    """Drop a table. As with :func:`reset_zone`, its files remain but are never re-registered."""
    filesystem.write_text_file(
        spark, f"{zone.folder(table)}/{_GENERATION}", "discarded"
    )
    spark.sql(f"DROP TABLE IF EXISTS {zone.table(table)}")


def recreate_table(
    rows: DataFrame, zone: Zone, table: str, schema: StructType
) -> DataFrame:
    """Recreate a table with ``schema``, insert ``rows`` by column position and return the table."""
    spark = rows.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {zone.table(table)}")
    create_table_if_not_exists(spark, zone, table, schema)
    rows.write.insertInto(zone.table(table), overwrite=True)
    return spark.table(zone.table(table))


def append_run(
    rows: DataFrame, zone: Zone, table: str, run_date: date, delivery: str
) -> DataFrame:
    """Idempotently append the rows for one run date and delivery, and return the table.

    The table is partitioned by ``run_date`` and ``delivery``. A committed partition is skipped,
    while a partially written one is overwritten.
    """
    spark = rows.sparkSession
    partition_cols = {"run_date": DATE, "delivery": STRING}
    create_table_if_not_exists(
        spark, zone, table, build_schema(rows.schema, **partition_cols), *partition_cols
    )
    partition_path = f"{zone.folder(table)}/run_date={run_date}/delivery={delivery}"
    if not _is_committed(spark, partition_path):
        rows.write.mode("overwrite").parquet(partition_path)
    spark.catalog.recoverPartitions(zone.table(table))
    return spark.table(zone.table(table))


def get_run_schema(spark: SparkSession, zone: Zone, table: str) -> StructType | None:
    """Return the schema of the first partition committed by :func:`append_run`, or None."""
    folder = zone.folder(table)
    if _is_current_generation(spark, zone, table):
        for day in filesystem.list_names(spark, folder, "run_date=*"):
            for delivery in filesystem.list_names(
                spark, f"{folder}/{day}", "delivery=*"
            ):
                if _is_committed(spark, partition_path := f"{folder}/{day}/{delivery}"):
                    return spark.read.parquet(partition_path).schema
    return None


def register_external_table(
    spark: SparkSession,
    zone: Zone,
    table: str,
    path: str,
    file_format: str,
    schema: StructType,
    options: Mapping[str, str],
) -> DataFrame:
    """Register files as an external table without copying them. Dropping it keeps the files.

    An existing table is pointed at ``path`` and refreshed to pick up replaced files.
    """
    name = zone.table(table)
    location = filesystem.qualify_path(spark, path)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION ?", [location])
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, location, file_format, schema, **options)
    return spark.table(name)


def _create_at_location(spark: SparkSession, ddl: str, location: str) -> None:
    # Unlike file readers, the catalog resolves relative paths against the warehouse directory.
    spark.sql(f"CREATE {ddl} LOCATION ?", [filesystem.qualify_path(spark, location)])


def _generation(spark: SparkSession, folder: str) -> str:
    return filesystem.read_text_file(spark, f"{folder}/{_GENERATION}")


def _is_current_generation(spark: SparkSession, zone: Zone, table: str) -> bool:
    return _generation(spark, zone.folder(table)) == _generation(spark, zone.location)


def _mark_current_generation(spark: SparkSession, zone: Zone, table: str) -> None:
    generation_path = f"{zone.folder(table)}/{_GENERATION}"
    filesystem.write_text_file(
        spark, generation_path, _generation(spark, zone.location)
    )


def _is_committed(spark: SparkSession, folder: str) -> bool:
    return filesystem.exists(spark, f"{folder}/_SUCCESS")


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
