"""Readers for well-formed CSV and JSON Lines feeds."""

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunetill.functions.detection import first_type, compatible_type_mask
from tunetill.schemas import STRING, build_schema
from tunetill.session import create_empty_df
from tunetill.sources import filesystem


def csv_options(multiline: bool = False) -> dict[str, str]:
    """Return reader and writer options for RFC 4180 files with one header line.

    ``multiline`` allows line breaks inside quoted values. Each file is then read by a single task,
    so it suits feeds delivered as many files.
    """
    return {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": str(multiline).lower(),
        "mode": "FAILFAST",
    }


def has_line_breaks(*tables: DataFrame) -> bool:
    """Check whether any string value has a line break, which requires ``multiline`` CSV reads."""
    text_dfs = [
        df.select(
            F.concat_ws("", *[name for name, dtype in df.dtypes if dtype == "string"])
        )
        for df in tables
    ]
    return (
        not reduce(DataFrame.union, text_dfs)
        .toDF("text")
        .filter(r"text RLIKE '[\r\n]'")
        .isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV file or a folder of CSV files.

    An explicit schema is applied by position. Without one, names come from the header and all
    columns are strings.
    """
    return spark.read.options(**csv_options(multiline)).csv(path, schema=schema)


def read_csv_with_inferred_schema(
    spark: SparkSession, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read CSV with names from the header, inferring types in an extra pass over all values."""
    raw_df = read_csv(spark, path, multiline=multiline)
    fields = map(
        StructField, raw_df.columns, map(first_type, infer_column_type_masks(raw_df))
    )
    return typed(raw_df, StructType(list(fields)))


def infer_column_type_masks(raw_df: DataFrame) -> list[int | None]:
    """Return each string column's bitmask of types that fit all its values, or None if empty."""
    values_df = _as_array(raw_df).select(F.posexplode("values").alias("index", "text"))
    masks = dict(
        values_df.groupBy("index")
        .agg(F.bit_and(compatible_type_mask(F.col("text"))))
        .collect()
    )
    return [masks.get(index) for index in range(len(raw_df.columns))]


def typed(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and rename string columns by position to match ``schema``. Values must be castable."""
    values = F.col("values")
    columns = [
        values[i].cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema)
    ]
    return _as_array(raw_df).select(*columns)


def read_csv_by_header(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = False
) -> DataFrame:
    """Read CSV, matching columns to ``schema`` by header name. Undeclared columns are strings."""
    declared_types = {field.name: field.dataType for field in schema}
    header = read_csv(spark, path, multiline=multiline).columns
    types = {name.lower(): declared_types.get(name.lower(), STRING) for name in header}
    return read_csv(
        spark, path, build_schema(**(types or declared_types)), multiline=multiline
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a folder with CSV files, each with a header. Empty strings are written as null."""
    rows.write.mode("overwrite").options(**csv_options()).csv(path)


def read_json(
    spark: SparkSession, root: str, pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Read the JSON Lines files under ``root`` that match a glob.

    If no schema is given, it is inferred in an extra pass. A pattern with no matches returns an
    empty DataFrame, but a missing ``root`` raises an error.
    """
    try:
        return spark.read.json(f"{root}/{pattern}", schema=schema)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND" and filesystem.exists(spark, root):
            return create_empty_df(spark, schema or StructType())
        raise


def _as_array(raw_df: DataFrame) -> DataFrame:
    # Access columns by position, since header names may contain dots or backticks.
    return raw_df.select(F.array("*").cast("array<string>").alias("values"))
