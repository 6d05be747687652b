"""End-to-end tests of the retail jobs, from source files to tables, using synthetic deliveries."""

from pathlib import Path

import pytest

from tests.deliveries import (
    EXPECTED_APPEND_ROWS,
    DELIVERY_FILES,
    MONDAY,
    ORDERS_HEADER,
    EXPECTED_REFRESH_ROWS,
    SALESMEN_HEADER,
    TUESDAY,
)
from tests.support import (
    SimulatedJobFailure,
    to_multiset,
    list_parquet_files,
    unregister_tables,
    get_physical_plan,
    stop,
    list_table_names,
    write_files,
)
from tunetill.landing import external, promotion
from tunetill.landing.loads import append_order_files, write_validated_feeds
from tunetill.landing.validation import validate_csv_lines
from tunetill.plans import retail_append
from tunetill.plans.retail_landing import run_backfill
from tunetill.plans.retail_refresh import run_refresh
from tunetill.retail.audits import audit_orders
from tunetill.retail.summaries import retail_summary
from tunetill.retail.tables import RetailTables
from tunetill.schemas import RETAIL_FEEDS
from tunetill.sources.feeds import read_csv
from tunetill.sources.lines import read_lines
from tunetill.sources.markers import DeliveryNotAnnounced, write_marker
from tunetill.streaming.orders import ingest_ready_orders


@pytest.fixture
def deliver(spark, tmp_path):
    def write_delivery(folder="source", marker=MONDAY, **overrides):
        files = {
            f"{folder}/{feed}.csv": text
            for feed, text in (DELIVERY_FILES | overrides).items()
        }
        landing = write_files(tmp_path / "landing", files)
        if marker:
            write_marker(spark, landing, marker)
        return landing

    return write_delivery


def test_refresh_is_idempotent_across_sessions(spark, deliver, new_zone):
    landing = deliver()
    raw_zone = new_zone("raw")
    results_zone = new_zone("results")
    for new_session in (False, False, True):
        if new_session:
            unregister_tables(spark, raw_zone, results_zone)
        assert to_multiset(
            run_refresh(spark, landing, raw_zone, results_zone, MONDAY)
        ) == to_multiset(EXPECTED_REFRESH_ROWS)
        assert list_table_names(spark, raw_zone) == set(RETAIL_FEEDS)
        assert list_table_names(spark, results_zone) == {"retail_summary"}
        assert spark.table(raw_zone.table("orders")).count() == 6
    with pytest.raises(DeliveryNotAnnounced):
        run_refresh(spark, landing, raw_zone, results_zone, TUESDAY)
    with pytest.raises(DeliveryNotAnnounced):
        run_refresh(spark, landing, raw_zone, results_zone, MONDAY, marker="json")
    assert to_multiset(
        spark.table(results_zone.table("retail_summary"))
    ) == to_multiset(EXPECTED_REFRESH_ROWS)


def test_refresh_resolves_columns_by_header_name(spark, deliver, new_zone):
    landing = deliver(
        orders="SALESMAN_ID,note,customer_id,purch_amt\n10,x,2,1.5\n",
        salesman_lo="name,salesman_id,city,commission,active\nSam,10,Rome,,y\nSam,10,Rome,,n\n",
    )
    raw_zone = new_zone("raw")
    summary_df = run_refresh(spark, landing, raw_zone, new_zone("results"), MONDAY)
    assert to_multiset(summary_df) == to_multiset([("Sam", "Rome", 1.5)])
    assert spark.table(raw_zone.table("orders")).first() == (10, "x", 2, 1.5)


def test_refresh_fails_when_total_exceeds_decimal_precision(spark, deliver, new_zone):
    job_args = (
        spark,
        deliver(orders=ORDERS_HEADER + "1,1e8,,1,10\n"),
        new_zone("raw"),
        new_zone("out"),
        MONDAY,
    )
    with pytest.raises(Exception, match="too large"):
        run_refresh(*job_args)
    assert to_multiset(run_refresh(*job_args, precision=11)) == to_multiset(
        [("Sam", "London", 10**8)]
    )


def test_refresh_and_backfill_fail_on_amount_overflow(
    spark, deliver, new_zone, tmp_path
):
    orders_csv = ORDERS_HEADER + "1,1e999,,1,10\n2,5.00,,1,10\n"
    deliver(f"source/{MONDAY}/b0", orders=orders_csv)
    landing = deliver(orders=orders_csv)
    with pytest.raises(Exception, match="too large"):
        run_refresh(spark, landing, new_zone("raw"), new_zone("out"), MONDAY)
    with pytest.raises(Exception, match="too large"):
        run_backfill(spark, landing, str(tmp_path / "output"))


def test_summary_is_sorted_by_name_with_nulls_first(spark, odd_archive):
    names = [row.name for row in retail_summary(spark, odd_archive).collect()]
    assert len(names) > 3
    assert names == sorted(names, key=lambda name: (name is not None, name))


def test_append_accumulates_and_resumes_without_duplicates(
    spark, deliver, new_zone, tmp_path, monkeypatch
):
    input_zone = new_zone("input")
    results_zone = new_zone("results")
    # The first day's amounts are all integers, which must not lock the column to an integer type.
    landing = deliver(orders=ORDERS_HEADER + "1,3,,2,13\n", stray="")
    job_args = (spark, landing, str(tmp_path / "staging"), input_zone, results_zone)
    monday_rows = [("Val", "New York", 3, MONDAY), (None, None, 0, MONDAY)]
    assert to_multiset(
        retail_append.run_append(*job_args, MONDAY).drop("delivery")
    ) == to_multiset(monday_rows)
    monday_files = list_parquet_files(results_zone.location)
    with pytest.raises(DeliveryNotAnnounced):
        retail_append.run_append(*job_args, TUESDAY)

    deliver(
        marker=TUESDAY,
        salesman_ny=DELIVERY_FILES["salesman_ny"].replace("Val", "Valery"),
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(retail_append, "append_totals", stop)
        retail_append.run_append(*job_args, TUESDAY)
    unregister_tables(spark, input_zone, results_zone)
    tuesday_rows = [
        (*row, TUESDAY) for row in [*EXPECTED_APPEND_ROWS, ("Valery", "New York", 3)]
    ]
    for _ in range(2):
        assert to_multiset(
            retail_append.run_append(*job_args, TUESDAY).drop("delivery")
        ) == to_multiset(monday_rows + tuesday_rows)
    assert spark.table(input_zone.table("orders")).count() == 7
    assert monday_files < list_parquet_files(results_zone.location)
    assert Path(landing, "source/orders.csv").read_text() == DELIVERY_FILES["orders"]


def test_append_loads_each_file_once_and_ignores_stale_files(
    spark, deliver, new_zone, tmp_path
):
    input_zone = new_zone("input")
    results_zone = new_zone("results")

    def append_and_get_totals(day, orders_csv, **options):
        landing = deliver(marker=day, orders=orders_csv or "")
        if orders_csv is None:
            Path(landing, "source/orders.csv").unlink()
        job_args = (
            spark,
            landing,
            str(tmp_path / "staging"),
            input_zone,
            results_zone,
            day,
        )
        summary_df = retail_append.run_append(*job_args, **options).filter(
            "name = 'Val'"
        )
        return sorted(row.tot_purch_amt for row in summary_df.collect())

    assert append_and_get_totals(MONDAY, ORDERS_HEADER + "1,5.5,,2,13\n") == [5.5]
    with pytest.raises(retail_append.DeliveryRejected, match="lacks orders"):
        append_and_get_totals(TUESDAY, None)
    assert append_and_get_totals(TUESDAY, "") == [5.5, 5.5]
    assert append_and_get_totals(TUESDAY, ORDERS_HEADER + "2,1,,2,13\n") == [
        5.5,
        5.5,
        6.5,
    ]
    assert append_and_get_totals(
        TUESDAY, ORDERS_HEADER + "3,2,,2,13\n", overwrite=True
    ) == [2]


def test_append_stores_inferred_schema_and_rejects_type_mismatches(
    spark, deliver, new_zone, tmp_path
):
    header = ORDERS_HEADER.replace("\n", ",items,weight,paid\n")
    landing = deliver(orders=header + "A-1,3,2025-02-03,2,13,4,0.5,true\n")
    job_args = (
        spark,
        landing,
        str(tmp_path / "staging"),
        new_zone("input"),
        new_zone("results"),
    )
    retail_append.run_append(*job_args, MONDAY)
    dtypes = [dtype for _, dtype in spark.table(job_args[3].table("orders")).dtypes]
    assert (
        dtypes[:8] == "string double date bigint bigint bigint double boolean".split()
    )
    deliver(marker=TUESDAY, orders=header + "A-2,3,2025-02-04,2,13,many,0.5,true\n")
    with pytest.raises(retail_append.DeliveryRejected, match="do not fit"):
        retail_append.run_append(*job_args, TUESDAY)


def test_backfill_defers_days_without_markers_and_overwrites_only_selected_days(
    spark, deliver, tmp_path
):
    output = tmp_path / "output"
    deliver(
        f"source/{MONDAY}/b0", orders=DELIVERY_FILES["orders"] + "\n106,n/a,,1,10\n"
    )
    landing = deliver(f"source/{TUESDAY}/b0", marker=None)
    result = run_backfill(spark, landing, str(output))
    assert (result.loaded_days, result.held_days) == ([MONDAY], [TUESDAY])
    assert to_multiset(result.summary) == to_multiset(
        (MONDAY, *row) for row in EXPECTED_REFRESH_ROWS
    )
    assert to_multiset(spark.read.parquet(f"{output}/quarantine")) == to_multiset(
        [
            (
                f"source/{MONDAY}/b0/orders.csv",
                9,
                "106,n/a,,1,10",
                "type",
                "purch_amt",
                MONDAY,
            )
        ]
    )

    write_marker(spark, landing, TUESDAY)
    monday_files = list_parquet_files(output)
    assert run_backfill(spark, landing, str(output), [TUESDAY]).summary.count() == 6
    assert monday_files < list_parquet_files(output)

    deliver(f"source/{MONDAY}/b0", orders=ORDERS_HEADER)
    summary_df = run_backfill(spark, landing, str(output), [MONDAY]).summary
    assert to_multiset(summary_df) == to_multiset(
        (TUESDAY, *row) for row in EXPECTED_REFRESH_ROWS
    )
    assert spark.read.parquet(f"{output}/quarantine").isEmpty()
    assert spark.read.parquet(f"{output}/customer_lo").count() == 6


def test_ingest_loads_each_file_exactly_once_after_marker_arrives(
    spark, deliver, tmp_path
):
    output = str(tmp_path / "output")
    landing = deliver(f"source/{MONDAY}/b0", marker=None)

    def ingest():
        result = ingest_ready_orders(spark, landing, output)
        return (
            dict(result.orders.groupBy("file_date").count().collect()),
            result.held_days,
        )

    assert ingest() == ({}, [MONDAY])
    deliver(
        f"source/{TUESDAY}/b0",
        TUESDAY,
        orders=ORDERS_HEADER + '1,2,,3,4\n1,2,,3,4\n1,"2\n',
    )
    assert ingest() == ({TUESDAY: 2}, [MONDAY])
    assert ingest() == ({TUESDAY: 2}, [MONDAY])
    deliver(f"source/{TUESDAY}/b1", MONDAY)
    assert ingest() == ({MONDAY: 6, TUESDAY: 8}, [])
    quarantine_df = spark.read.parquet(f"{output}/quarantine")
    assert to_multiset(
        quarantine_df.select("line_no", "line", "reason")
    ) == to_multiset([(4, '1,"2', "shape")])


def test_external_tables_reflect_replaced_files_and_keep_them_on_drop(
    spark, deliver, new_zone
):
    landing, zone = deliver(), new_zone("input")
    external.create_regional_views(spark, landing, zone)
    assert spark.sql("SELECT * FROM salesman_lo").count() == 2
    assert "Exchange" not in get_physical_plan(spark.table("salesman_lo"))
    deliver(salesman_lo=SALESMEN_HEADER + '007," A ""B"" ",,.5\n8,"open,Rome,0.1\n' * 9)
    external.create_regional_views(spark, landing, zone)
    assert to_multiset(spark.table("salesman_lo")) == {(7, ' A "B" ', None, 0.5): 9}
    unregister_tables(spark, zone)
    assert Path(landing, "source/salesman_lo.csv").exists()
    assert not any(Path(zone.location).iterdir())


def test_promotion_to_staging_is_idempotent(spark, deliver, tmp_path):
    landing, staging = deliver(), tmp_path / "staging"
    write_files(
        Path(landing), {"source/log-data/a.json": "{\n\n{\n", "source/b.CSV": "x"}
    )
    for _ in range(2):
        staged_df = promotion.promote_lines(spark, landing, str(staging))
        assert (
            staged_df.count()
            == sum(text.count("\n") for text in DELIVERY_FILES.values()) + 2
        )
    assert {path.name for path in staging.glob("feed=*")} == {
        f"feed={feed}" for feed in [*DELIVERY_FILES, "log-data"]
    }
    assert Path(landing, "source/orders.csv").read_text() == DELIVERY_FILES["orders"]


def test_every_validated_line_is_loaded_or_quarantined(spark, deliver, tmp_path):
    landing = deliver(salesman_lo=SALESMEN_HEADER * 2 + "\n \n1,A,B\n1,A,B,0.1\n")
    validated_df = validate_csv_lines(read_lines(spark, landing, "*.csv"))
    quarantine_df = write_validated_feeds(
        validated_df, RETAIL_FEEDS, str(tmp_path / "typed")
    )
    assert to_multiset(
        quarantine_df.select("line_no", "reason", "culprit")
    ) == to_multiset(
        [(2, "type", "salesman_id"), (4, "shape", None), (5, "shape", None)]
    )
    valid_count = sum(
        spark.read.parquet(f"{tmp_path}/typed/{feed}").count() for feed in RETAIL_FEEDS
    )
    assert (valid_count, validated_df.count()) == (16, 19)


def test_rejected_order_file_loads_no_rows(spark, deliver, new_zone):
    deliver("source/good")
    landing = deliver(
        "source/bad", orders=DELIVERY_FILES["orders"] + "1,2,2025-02-30,3,4\n"
    )
    zone = new_zone("input")
    report_df = append_order_files(read_lines(spark, landing, "*.csv"), zone)
    assert to_multiset(report_df) == to_multiset(
        [
            ("source/good/orders.csv", True, 0, 6, 32.5),
            ("source/bad/orders.csv", False, 1, 0, 0),
        ]
    )
    assert to_multiset(spark.table(zone.table("orders")).select("path")) == {
        ("source/good/orders.csv",): 6
    }


def test_orphaned_orders_are_quarantined(spark, deliver, tmp_path):
    source = f"{deliver()}/source"
    feeds = {
        feed: read_csv(spark, f"{source}/{feed}.csv", schema)
        for feed, schema in RETAIL_FEEDS.items()
    }
    feeds["orders"] = feeds["orders"].selectExpr("*", f"DATE '{MONDAY}' AS file_date")
    audit_orders(RetailTables.from_feeds(feeds), str(tmp_path / "orphans"))
    orphans_df = spark.read.parquet(str(tmp_path / "orphans"))
    assert to_multiset(
        orphans_df.select("order_id", "customer_status", "salesman_status")
    ) == to_multiset([(103, "single", "unknown"), (104, "unknown", "single")])
