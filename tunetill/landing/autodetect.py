"""Load CSV files into a table using schema inference, accepting or rejecting each file as a whole.

If the table does not exist, its schema is inferred from the first well-formed file. Later files are
appended if they match by position. Each batch is profiled in one pass and appended in one write.
"""

import posixpath
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField, StructType

from tunetill.functions.csv_text import parse_csv_values
from tunetill.functions.detection import (
    WIDE_TYPES,
    first_type,
    compatible_type_mask,
    type_mask,
)
from tunetill.landing.validation import feed_name, is_source_file
from tunetill.operators.skew import salted_join
from tunetill.schemas import DOUBLE, RETAIL_FEEDS, STRING, build_schema
from tunetill.session import create_empty_df, run_concurrently
from tunetill.sources import filesystem, zones
from tunetill.sources.archive import read_table
from tunetill.sources.lines import (
    require_no_hidden_files,
    with_file_location,
    number_lines,
)
from tunetill.sources.scratch import materialize

SOURCE_COLUMN = "source_path"
LOADED_OUTCOMES = ("created", "appended")


def load_csv(spark: SparkSession, path: str, zone: zones.Zone, table: str) -> DataFrame:
    """Load a file or folder with :func:`append_csv_lines`, identifying files by full path."""
    text = spark.read.text(require_no_hidden_files(spark, path, "*.csv"), lineSep="\n")
    folder = posixpath.dirname(filesystem.qualify_path(spark, path))
    lines = number_lines(with_file_location(text, folder))
    lines = lines.withColumn("path", F.concat_ws("/", F.lit(folder), "path"))
    return append_csv_lines(lines, zone, table)


def append_csv_lines(lines: DataFrame, zone: zones.Zone, table: str) -> DataFrame:
    """Load files from (path, line_no, line) rows in path order and return (path, outcome).

    A file is ``malformed`` unless its header names are unique and every line is an RFC 4180 record
    with the same field count. Otherwise the outcome is ``created`` (it defined the table),
    ``appended`` or ``mismatch``. Empty lines are skipped, and each row records its file in
    ``SOURCE_COLUMN``. Not idempotent: reloading a file appends its rows again.
    """
    spark = lines.sparkSession
    is_header = F.col("line_no") == 1
    records = lines.filter(is_header | (F.col("line") != "")).select(
        "path",
        is_header.alias("is_header"),
        parse_csv_values(F.col("line")).alias("values"),
    )
    records = materialize(records, "csv_records")
    file_profiles = materialize(_profile_files(records), "csv_profiles")

    zones.ensure_zone(spark, zone)
    target, schema_file = zones.find_table(spark, zone, table), None
    if target is None:
        schema_file = file_profiles.filter("is_well_formed").orderBy("path").first()
        if schema_file is None:
            return file_profiles.select("path", F.lit("malformed").alias("outcome"))
        schema = _infer_schema(schema_file.header, schema_file.masks)
        target = zones.replace_table(create_empty_df(spark, schema), zone, table)
    elif target.columns[-1] != SOURCE_COLUMN:
        raise ValueError(f"The last column of {table} must be {SOURCE_COLUMN}")

    types = [field.dataType for field in target.schema[:-1]]
    outcome = (
        F.when(~F.col("is_well_formed"), "malformed")
        .when(F.col("path") == (schema_file and schema_file.path), "created")
        .when(_matches_types(F.col("masks"), types), "appended")
        .otherwise("mismatch")
    )
    outcomes = file_profiles.select("path", outcome.alias("outcome"))
    accepted = outcomes.filter(F.col("outcome").isin(*LOADED_OUTCOMES))
    rows = salted_join(records.filter("NOT is_header"), accepted, ["path"], "left_semi")
    values = [
        F.get("values", index).try_cast(dtype) for index, dtype in enumerate(types)
    ]
    zones.append_to_table(rows.select(*values, "path"), zone, table)
    return outcomes


def build_load_report(outcomes: DataFrame, zone: zones.Zone, table: str) -> DataFrame:
    """Report the table's column statistics per loaded file, plus one row per rejected file."""
    spark = outcomes.sparkSession
    target = zones.find_table(spark, zone, table)
    if target is None:
        target = create_empty_df(spark, _infer_schema(["none"], [None]))
    metadata = [
        F.struct(
            F.lit(field.name.removesuffix(f"#{position}")).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
        )
        for position, field in enumerate(target.schema[:-1], start=1)
    ]
    is_loaded = F.col("outcome").isin(*LOADED_OUTCOMES)
    columns = F.posexplode_outer(F.when(is_loaded, F.array(*metadata))).alias(
        "index", "column"
    )
    counts = [
        F.when(is_loaded, F.zeroifnull(n)).alias(n) for n in ("n_values", "n_distinct")
    ]
    position = (F.col("index") + 1).alias("position")
    return (
        outcomes.select("*", columns)
        .join(_compute_column_stats(target), ["path", "index"], "left")
        .select(*outcomes.columns, position, "column.*", *counts, "total")
    )


def autodetect_append_job(spark: SparkSession, archive: str) -> DataFrame:
    """Load archived CSV files into one inferred-schema table per feed and report on each file."""
    lines = read_table(spark, archive, "csv_lines").filter(is_source_file("csv"))
    zone = zones.make_scratch_zone(spark, "input")

    def load_feed(feed: str) -> DataFrame:
        outcomes = append_csv_lines(lines.filter(feed_name() == feed), zone, feed)
        feed_outcomes = outcomes.select("path", F.lit(feed).alias("feed"), "outcome")
        return build_load_report(feed_outcomes, zone, feed)

    zones.ensure_zone(spark, zone)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(load_feed, f) for f in RETAIL_FEEDS]),
    )


def _profile_files(records: DataFrame) -> DataFrame:
    """Return (path, header, masks, is_well_formed) from aggregates by file and column position."""
    cells = records.select(
        "path", "is_header", F.posexplode_outer("values").alias("index", "text")
    )
    column_stats = cells.groupBy("path", "index").agg(
        F.count("*").alias("n_lines"),
        F.max(F.when(F.col("is_header"), F.col("text"))).alias("name"),
        F.bit_and(
            F.when(~F.col("is_header"), compatible_type_mask(F.col("text")))
        ).alias("mask"),
    )
    # An unparseable line has a null index, and a missing header produces a null name.
    is_well_formed = (F.count_distinct("name") == F.count("*")) & (
        F.min("n_lines") == F.max("n_lines")
    )
    sorted_columns = F.sort_array(F.collect_list(F.struct("index", "name", "mask")))
    return column_stats.groupBy("path").agg(
        sorted_columns["name"].alias("header"),
        sorted_columns["mask"].alias("masks"),
        is_well_formed.alias("is_well_formed"),
    )


def _infer_schema(header: list[str], masks: list[int | None]) -> StructType:
    """Infer a schema, adding ``#<position>`` to names that could collide (Spark ignores case)."""
    types, used_names = {}, {SOURCE_COLUMN}
    for position, (name, mask) in enumerate(zip(header, masks), start=1):
        suffix = f"#{position}" if name.lower() in used_names or "#" in name else ""
        types[name + suffix] = first_type(mask, WIDE_TYPES)
        used_names.add(name.lower())
    return build_schema(**types, **{SOURCE_COLUMN: STRING})


def _matches_types(masks: Column, types: list[DataType]) -> Column:
    expected = F.lit([type_mask(dtype) for dtype in types])
    mismatches = F.zip_with(
        masks, expected, lambda mask, bit: mask.bitwiseAND(bit).eqNullSafe(0)
    )
    return (F.size(masks) == len(types)) & ~F.array_contains(mismatches, True)


def _compute_column_stats(df: DataFrame) -> DataFrame:
    """Return (path, index, n_values, n_distinct, total) per column for each file with rows."""
    fields = df.schema[:-1]

    def build_cell(index: int, field: StructField) -> Column:
        value = F.col(f"value_{index}")
        # Adding zero normalises -0.0 to 0.0, so they count as one distinct value.
        value = value + 0 if field.dataType == DOUBLE else value
        number = value if isinstance(field.dataType, NumericType) else F.lit(None)
        return F.struct(
            value.cast(STRING).alias("text"), number.cast(DOUBLE).alias("number")
        )

    by_position = df.toDF(*[f"value_{index}" for index in range(len(fields))], "path")
    cells = F.posexplode(F.array(*[build_cell(*entry) for entry in enumerate(fields)]))
    return (
        by_position.select("path", cells.alias("index", "cell"))
        .groupBy("path", "index")
        .agg(
            F.count("cell.text").alias("n_values"),
            F.count_distinct("cell.text").alias("n_distinct"),
            F.sum("cell.number").alias("total"),
        )
    )
