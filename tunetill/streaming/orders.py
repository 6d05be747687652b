"""Streaming jobs for retail orders: marker-based file ingestion and running sales totals."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetill.functions.money import EXACT_DECIMAL, exact_sum, to_cents
from tunetill.landing.validation import (
    get_invalid_lines,
    validate_csv_blocks,
    get_valid_rows,
)
from tunetill.retail.loads import (
    current_orders_dataset,
    latest_versions,
    prepare_order_changes,
)
from tunetill.retail.tables import read_retail
from tunetill.schemas import BIGINT, DATE, ORDER_SCHEMA, STRING, build_schema
from tunetill.session import run_concurrently
from tunetill.sources.archive import split_delivery_periods, read_table
from tunetill.sources.datasets import (
    read_dataset_or_empty,
    build_range_predicate,
    write_dataset,
)
from tunetill.sources.lines import (
    with_file_location,
    get_validated_source_folder,
    text_options,
)
from tunetill.sources.markers import list_ready_and_pending_days, extract_folder_date
from tunetill.sources.merging import MergedDataset
from tunetill.sources.restore import (
    to_archived_path,
    relocate_to_date_folders,
    restore_landing,
)
from tunetill.sources.scratch import new_folder
from tunetill.streaming.runtime import (
    NO_FILE_EXPIRY_OPTIONS,
    replay_archive_table,
    run_streams,
)

INGESTED_ORDER_SCHEMA = build_schema(ORDER_SCHEMA, path=STRING, file_date=DATE)
SALES_TOTAL_SCHEMA = build_schema(
    salesman_id=BIGINT, n_orders=BIGINT, amount=EXACT_DECIMAL
)


@dataclass(frozen=True)
class IngestResult:
    """The result of :func:`ingest_ready_orders`."""

    orders: DataFrame
    held_days: list[date]


def ingest_ready_orders(spark: SparkSession, landing: str, output: str) -> IngestResult:
    """Ingest new order files for days with a marker into ``<output>/orders``, exactly once.

    Invalid lines go to ``<output>/quarantine``. Days without a marker are excluded from the file
    listing, so the stream does not record their files as processed and a later run picks them up.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("file_date", extract_folder_date(F.col("path")))
        validated = validate_csv_blocks(dated_df, {"orders": ORDER_SCHEMA})
        output_dfs = {
            "orders": get_valid_rows(validated, "orders", "path", "file_date"),
            "quarantine": get_invalid_lines(validated, "file_date").hint("rebalance"),
        }
        # Writes are idempotent: a batch retried after a restart overwrites its own folders.
        writes = [
            partial(write_dataset, df, f"{output}/{name}/batch={batch_id}")
            for name, df in output_dfs.items()
        ]
        run_concurrently(batch_df.sparkSession, *writes)

    ready_days, pending_days = list_ready_and_pending_days(spark, landing)
    if ready_days:
        source = get_validated_source_folder(spark, landing, "orders.csv")
        days = ",".join(map(str, ready_days))
        reader = spark.readStream.options(
            **text_options("orders.csv"), **NO_FILE_EXPIRY_OPTIONS
        )
        blocks = with_file_location(reader.text(f"{source}/{{{days}}}"), landing)
        run_streams(
            spark, output, None, orders=blocks.writeStream.foreachBatch(process_batch)
        )
    return IngestResult(
        read_dataset_or_empty(spark, f"{output}/orders", INGESTED_ORDER_SCHEMA),
        pending_days,
    )


def keep_sales_totals(
    orders: DataFrame, salesmen: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain ``<output>/sales_totals``: the order count and sales amount per salesman.

    Only the latest version of each order counts. Corrections can arrive at any time, so those
    versions are stored in a separate table. Each micro-batch reads only its order ID range from
    that table and retracts the contributions of the versions it supersedes. Orders with an unknown
    salesman are grouped under a null ID.
    """
    current_orders = current_orders_dataset(f"{output}/current_orders")
    totals = MergedDataset(f"{output}/sales_totals", SALES_TOTAL_SCHEMA)
    salesman_lookup = salesmen.select(
        "salesman_id", F.col("salesman_id").alias("known_id")
    ).distinct()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = prepare_order_changes(batch_df)
        candidates = current_orders.versions(batch_df.sparkSession).filter(
            build_range_predicate(changes, "order_id")
        )
        changed_ids = changes.select("order_id").distinct()
        old_versions = latest_versions(
            candidates.join(changed_ids, "order_id", "left_semi")
        )
        new_versions = latest_versions(old_versions.unionByName(changes))
        deltas = _compute_sales_deltas(new_versions, 1).union(
            _compute_sales_deltas(old_versions, -1)
        )
        attributed_deltas = deltas.join(salesman_lookup, "salesman_id", "left").select(
            F.col("known_id").alias("salesman_id"), "n_orders", "amount"
        )
        # Update the totals first and exactly once, as they depend on the versions being replaced.
        totals.merge(attributed_deltas, _aggregate_sales_totals, number=batch_id)
        current_orders.add(changes)

    spark = orders.sparkSession
    run_streams(
        spark,
        output,
        every,
        sales_totals=orders.writeStream.foreachBatch(process_batch),
    )
    return totals.read(spark).withColumn("amount", to_cents(F.col("amount")))


def ingest_on_arrival(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived retail files through :func:`ingest_ready_orders` in two runs."""
    lines = relocate_to_date_folders(read_table(spark, archive, "csv_lines"))
    markers = read_table(spark, archive, "arrival_markers")
    landing = new_folder(spark, "landing")
    output = new_folder(spark, "stream")
    for period in split_delivery_periods(lines, count=2):
        restore_landing(lines.filter(period.covers()), landing, markers)
        result = ingest_ready_orders(spark, landing, output)
    return result.orders.withColumn("path", to_archived_path(F.col("path")))


def stream_sales_totals(spark: SparkSession, archive: str) -> DataFrame:
    """Replay the archived order deliveries through :func:`keep_sales_totals`."""
    salesmen = read_retail(spark, archive).salesmen

    def run_job(orders: DataFrame, output: str) -> DataFrame:
        return keep_sales_totals(orders, salesmen, output)

    return replay_archive_table(spark, archive, "retail_orders", run_job)


def _compute_sales_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.groupBy("salesman_id").agg(
        (F.count("*") * sign).alias("n_orders"),
        exact_sum(F.zeroifnull("purch_amt"), sign).alias("amount"),
    )


def _aggregate_sales_totals(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("salesman_id")
        .agg(F.sum("n_orders").alias("n_orders"), F.sum("amount").alias("amount"))
        .filter(F.col("n_orders") > 0)
    )
