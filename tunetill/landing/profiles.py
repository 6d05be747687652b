"""Profile the landing area and source feeds ahead of data modelling."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, StructField

from tunetill.functions.csv_text import parse_csv_fields
from tunetill.functions.detection import first_type_name, compatible_type_mask
from tunetill.functions.json_text import parse_json_members, token_type, token_value
from tunetill.landing.validation import feed_name, is_csv_data, is_source_file
from tunetill.schemas import DATE, DOUBLE, REGIONAL_FEEDS, RETAIL_FEEDS, STRING
from tunetill.sources.archive import read_table
from tunetill.sources.markers import extract_marker_date

SKETCH_BITS = 14


def check_delivery_readiness(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Check each daily retail delivery for an arrival marker and all five feeds in every folder."""
    folder = F.regexp_replace("path", r"/[^/]*\z", "")
    daily_counts = (
        lines.filter(is_source_file("csv") & feed_name().isin(*RETAIL_FEEDS))
        .groupBy("file_date", "path")
        .agg(F.count_if(is_csv_data()).alias("n_lines"))
        .groupBy("file_date", folder)
        .agg(F.count("*").alias("n_feeds"), F.sum("n_lines").alias("n_lines"))
        .groupBy(F.col("file_date").alias("run_date"))
        .agg(
            F.count("*").alias("n_folders"),
            F.count_if(F.col("n_feeds") < len(RETAIL_FEEDS)).alias("n_incomplete"),
            F.sum("n_lines").alias("n_data_lines"),
        )
    )
    arrivals = markers.select(
        extract_marker_date(F.col("path")).alias("run_date"),
        F.col("arrived_at").alias("marker_at"),
    ).dropna(subset="run_date")
    ready = (
        F.col("marker_at").isNotNull()
        & (F.col("n_folders") > 0)
        & (F.col("n_incomplete") == 0)
    )
    return (
        arrivals.join(daily_counts, "run_date", "full")
        .fillna(0)
        .withColumn("ready", ready)
    )


def detect_csv_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file from its non-empty values.

    Values are aggregated by file, field count and position before the join to the headers, so one
    pass handles any number of files and no large file is collected into a single partition.
    """
    join_keys = ["path", "width", "index"]
    cells = (
        lines.filter(is_source_file("csv") & (F.col("line") != ""))
        .select(
            "path",
            "line_no",
            F.explode(F.array(parse_csv_fields(F.col("line")))).alias("fields"),
        )
        .select(
            "path",
            "line_no",
            F.array_size("fields").alias("width"),
            F.posexplode("fields").alias("index", "text"),
        )
    )
    column_stats = (
        cells.filter((F.col("line_no") > 1) & (F.col("text") != ""))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_values"),
            F.bit_and(compatible_type_mask(F.col("text"))).alias("fits"),
        )
    )
    return (
        cells.filter(F.col("line_no") == 1)
        .join(column_stats, join_keys, "left")
        .select(
            "path",
            (F.col("index") + 1).alias("position"),
            F.col("text").alias("column_name"),
            F.zeroifnull("n_values").alias("n_values"),
            first_type_name(F.col("fits")).alias("inferred_type"),
        )
    )


def json_field_history(lines: DataFrame) -> DataFrame:
    """Return the line count and first and last dates per JSON feed, top-level field and type.

    If an object has duplicate keys, only the last occurrence is counted.
    """
    is_last_occurrence = ~F.array_contains(
        F.slice("names", F.col("index") + 2, F.size("names")), F.col("member.key")
    )
    return (
        lines.filter(is_source_file("json"))
        .select(
            feed_name().alias("feed"),
            "file_date",
            F.explode(F.array(parse_json_members(F.col("line")))).alias("members"),
        )
        .withColumn("names", F.col("members.key"))
        .withColumn("has_repeats", F.size(F.array_distinct("names")) < F.size("names"))
        .select("*", F.posexplode("members").alias("index", "member"))
        .filter(~F.col("has_repeats") | is_last_occurrence)
        .groupBy(
            "feed",
            token_value(F.col("member.key"), STRING).alias("field"),
            token_type(F.col("member.value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
        )
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts, min/max and string lengths in one pass, one row per column.

    ``n_distinct`` is approximate (about 1% error); all other metrics are exact. Numeric bounds
    ignore non-finite values, and metrics that do not apply to a column's type are null.
    """

    def profile_field(field: StructField) -> Column:
        value = df[field.name]

        def cast_if_type(source: type[DataType], target: DataType) -> Column:
            return (value if isinstance(field.dataType, source) else F.lit(None)).cast(
                target
            )

        number = cast_if_type(NumericType, DOUBLE)
        day = cast_if_type(DateType, DATE)
        finite = F.when(F.abs(number) < float("inf"), number)
        length = F.length(cast_if_type(StringType, STRING))
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        metrics = {
            "column_name": F.lit(field.name),
            "n_rows": F.count("*"),
            "n_null": F.count_if(value.isNull()),
            "n_distinct": F.hll_sketch_estimate(sketch),
            "min_number": F.min(finite),
            "max_number": F.max(finite),
            "min_date": F.min(day),
            "max_date": F.max(day),
            "n_empty": F.when(F.lit(field.dataType == STRING), F.count_if(length == 0)),
            "max_length": F.max(length),
        }
        return F.struct(*[metric.alias(name) for name, metric in metrics.items()])

    profiles = df.agg(F.array(*map(profile_field, df.schema)).alias("profiles"))
    return profiles.select(F.inline("profiles"))


def feed_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile every column of the seven archived feeds to help choose types and keys."""

    def profile_table(name: str) -> DataFrame:
        profile = profile_columns(read_table(spark, archive, name))
        return profile.select(F.lit(name).alias("table_name"), "*")

    feeds = ("log_data", "song_data", *REGIONAL_FEEDS, "retail_orders")
    return reduce(DataFrame.union, map(profile_table, feeds))


def delivery_readiness(spark: SparkSession, archive: str) -> DataFrame:
    """Report which archived retail deliveries have an arrival marker and are complete."""
    markers = read_table(spark, archive, "arrival_markers")
    return check_delivery_readiness(read_table(spark, archive, "csv_lines"), markers)


def detected_csv_schemas(spark: SparkSession, archive: str) -> DataFrame:
    """Infer the schema of each archived CSV file to expose differences between files."""
    return detect_csv_columns(read_table(spark, archive, "csv_lines"))


def json_schema_drift(spark: SparkSession, archive: str) -> DataFrame:
    """Report the fields and types observed in the archived JSON feeds and when they appeared."""
    return json_field_history(read_table(spark, archive, "json_lines"))
