"""Query raw customer and salesman files in place through external tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.landing.validation import validate_csv_lines, get_valid_rows
from tunetill.schemas import (
    CUSTOMER_FEEDS,
    REGIONAL_FEEDS,
    SALESMAN_FEEDS,
    STRING,
    build_schema,
)
from tunetill.sources.archive import read_table
from tunetill.sources.lines import (
    with_file_location,
    number_first_lines,
    get_validated_source_folder,
    text_options,
)
from tunetill.sources.restore import restore_landing
from tunetill.sources.scratch import new_folder
from tunetill.sources.zones import (
    Zone,
    ensure_zone,
    register_external_table,
    make_scratch_zone,
)


def register_regional_feeds(spark: SparkSession, landing: str, zone: Zone) -> DataFrame:
    """Register an external table per regional feed and return the validated lines of all four.

    Each table covers its feed's files for all dates without copying them. Tables use the text
    format, with the declared schemas applied on read, because the CSV format would accept some
    malformed lines as rows. Call this again after adding or replacing files.
    """
    ensure_zone(spark, zone)
    source = get_validated_source_folder(
        spark, landing, f"{{{','.join(REGIONAL_FEEDS)}}}.csv"
    )
    tables = [
        register_external_table(
            spark,
            zone,
            feed,
            source,
            "text",
            build_schema(value=STRING),
            text_options(f"{feed}.csv"),
        )
        for feed in REGIONAL_FEEDS
    ]
    blocks = reduce(
        DataFrame.union, [with_file_location(table, landing) for table in tables]
    )
    return validate_csv_lines(number_first_lines(blocks), REGIONAL_FEEDS)


def create_regional_views(spark: SparkSession, landing: str, zone: Zone) -> None:
    """Create a typed temporary view of each regional feed's valid rows, named after the feed."""
    validated = register_regional_feeds(spark, landing, zone)
    for feed in REGIONAL_FEEDS:
        get_valid_rows(validated, feed).createOrReplaceTempView(feed)


def regional_rows_in_place(spark: SparkSession, archive: str) -> DataFrame:
    """Restore the archived retail files and read valid customer and salesman rows in place."""
    landing = new_folder(spark, "landing")
    restore_landing(read_table(spark, archive, "csv_lines"), landing)
    validated = register_regional_feeds(
        spark, landing, make_scratch_zone(spark, "input")
    )
    customer = F.coalesce(*CUSTOMER_FEEDS)
    salesman = F.coalesce(*SALESMAN_FEEDS)
    return validated.filter(F.col("reason").isNull()).select(
        "feed",
        customer["customer_id"].alias("customer_id"),
        F.coalesce(customer["salesman_id"], salesman["salesman_id"]).alias(
            "salesman_id"
        ),
        F.coalesce(customer["cust_name"], salesman["name"]).alias("name"),
        F.coalesce(customer["city"], salesman["city"]).alias("city"),
        customer["grade"].alias("grade"),
        salesman["commission"].alias("commission"),
    )
