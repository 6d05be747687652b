"""Daily retail job that loads orders incrementally and appends a batch of totals on every run."""

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tunetill.functions.detection import WIDE_TYPES, first_type, type_mask
from tunetill.landing.promotion import promote_csv_files
from tunetill.retail.summaries import append_totals
from tunetill.retail.tables import RetailTables, read_feeds, read_orders
from tunetill.schemas import (
    BIGINT,
    DOUBLE,
    ORDER_SCHEMA,
    REGIONAL_FEEDS,
    RETAIL_FEEDS,
    STRING,
    build_schema,
)
from tunetill.session import create_empty_df, run_concurrently
from tunetill.sources import filesystem, zones
from tunetill.sources.feeds import (
    infer_column_type_masks,
    csv_options,
    has_line_breaks,
    read_csv,
    typed,
)
from tunetill.sources.lines import SOURCE_FOLDER
from tunetill.sources.markers import require_marker
from tunetill.sources.restore import restore_retail_delivery
from tunetill.sources.scratch import new_folder

RESULT_SUMMARY_SCHEMA = build_schema(name=STRING, city=STRING, tot_purch_amt=DOUBLE)
SUMMED_COLUMNS = ("purch_amt", "customer_id", "salesman_id")


class DeliveryRejected(RuntimeError):
    """A delivery is missing one of its five files, or its orders do not match the stored schema."""


def run_append(
    spark: SparkSession,
    landing: str,
    staging: str,
    inputs: zones.Zone,
    results: zones.Zone,
    run_date: date,
    *,
    multiline: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Stage a delivery, append its orders and the cumulative totals, and return ``result_summary``.

    Customers and salesmen are external tables over the staged files, which each delivery
    replaces. Both appends are idempotent per ``run_date`` and ``delivery``, a content hash of the
    orders. An interrupted run can therefore be resumed in any session, while different orders for
    the same date are still loaded. With ``overwrite``, both tables are replaced by this run's data.
    """
    require_marker(spark, landing, run_date)
    delivered_files = filesystem.list_names(
        spark, f"{landing}/{SOURCE_FOLDER}", "*.csv"
    )
    if missing := [
        feed for feed in RETAIL_FEEDS if f"{feed}.csv" not in delivered_files
    ]:
        raise DeliveryRejected(f"The delivery of {run_date} lacks {', '.join(missing)}")
    promote_csv_files(spark, landing, staging, multiline=multiline)
    for zone, table in ((inputs, "orders"), (results, "result_summary")):
        zones.ensure_zone(spark, zone)
        if overwrite:
            zones.drop_table(spark, zone, table)

    staged_dir = f"{staging}/{SOURCE_FOLDER}"
    options = csv_options(multiline)
    feeds = {
        feed: zones.register_external_table(
            spark, inputs, feed, f"{staged_dir}/{feed}.csv", "csv", schema, options
        )
        for feed, schema in REGIONAL_FEEDS.items()
    }
    raw_orders = read_csv(spark, f"{staged_dir}/orders.csv", multiline=multiline)
    orders, delivery_hash = run_concurrently(
        spark,
        partial(
            _cast_orders, raw_orders, zones.get_run_schema(spark, inputs, "orders")
        ),
        partial(_compute_content_hash, raw_orders),
    )
    stored_orders = zones.append_run(orders, inputs, "orders", run_date, delivery_hash)
    cast_columns = [
        F.col(name).cast(ORDER_SCHEMA[name].dataType) for name in SUMMED_COLUMNS
    ]
    feeds["orders"] = stored_orders.filter(F.col("run_date") <= run_date).select(
        *cast_columns
    )
    totals = append_totals(RetailTables.from_feeds(feeds)).to(RESULT_SUMMARY_SCHEMA)
    return zones.append_run(totals, results, "result_summary", run_date, delivery_hash)


def retail_append_job(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived retail feeds through :func:`run_append` as today's CSV delivery."""
    summary = _replay_deliveries(
        spark, archive, {date.today(): read_orders(spark, archive)}
    )
    return summary.select(*RESULT_SUMMARY_SCHEMA.names)


def retail_append_next_run(
    spark: SparkSession, archive: str, second_day: date = date(2025, 1, 31)
) -> DataFrame:
    """Replay the archive as two runs; the second loads orders delivered from ``second_day`` on."""
    orders = read_orders(spark, archive)
    is_first_run = F.col("file_date") < second_day
    deliveries = {
        second_day - timedelta(days=1): orders.filter(is_first_run),
        second_day: orders.filter(~is_first_run),
    }
    run_no = F.when(F.col("run_date") < second_day, 1).otherwise(2).alias("run_no")
    return _replay_deliveries(spark, archive, deliveries).select(
        run_no, *RESULT_SUMMARY_SCHEMA.names
    )


def _replay_deliveries(
    spark: SparkSession, archive: str, deliveries: Mapping[date, DataFrame]
) -> DataFrame:
    landing = new_folder(spark, "landing")
    staging = new_folder(spark, "staging")
    inputs = zones.make_scratch_zone(spark, "input")
    results = zones.make_scratch_zone(spark, "results")
    feeds = read_feeds(spark, archive)
    multiline = has_line_breaks(*feeds.values())
    for run_date, orders in deliveries.items():
        restore_retail_delivery(spark, feeds | {"orders": orders}, landing, run_date)
        summary = run_append(
            spark, landing, staging, inputs, results, run_date, multiline=multiline
        )
    return summary


def _cast_orders(text: DataFrame, stored: StructType | None) -> DataFrame:
    """Cast raw orders to the ``stored`` schema, or to an inferred schema if there is none.

    Inference sees only one file, so it widens types to allow for later files: integers become
    bigints, integer amounts become doubles, and a known column with no values gets its default type.
    """
    if not text.columns:
        return create_empty_df(text.sparkSession, stored or ORDER_SCHEMA)
    masks = infer_column_type_masks(text)
    default_types = {field.name: field.dataType for field in ORDER_SCHEMA}

    def infer_field(name: str, mask: int | None) -> StructField:
        dtype = (
            first_type(mask, WIDE_TYPES) if mask else default_types.get(name, STRING)
        )
        return StructField(
            name,
            DOUBLE if (dtype, default_types.get(name)) == (BIGINT, DOUBLE) else dtype,
        )

    schema = stored or StructType(
        list(map(infer_field, map(str.lower, text.columns), masks))
    )
    type_matches = [
        not mask or mask & type_mask(field.dataType)
        for mask, field in zip(masks, schema)
    ]
    if len(masks) != len(schema) or not all(type_matches):
        raise DeliveryRejected(
            f"The orders do not fit the stored {schema.simpleString()}"
        )
    return typed(text, schema)


def _compute_content_hash(text: DataFrame) -> str:
    """Return a content hash that is independent of row order."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)")
    row_count, hash_sum = (
        text.select(row_hash.alias("own")).agg(F.count("*"), F.sum("own")).first()
    )
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"
