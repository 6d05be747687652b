"""Test retail and landing reports against hand-computed results for ties, nulls and boundaries."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from tests.support import DAY, to_multiset, make_df, write_archive
from tunetill.landing import profiles
from tunetill.retail import audits, customers, extracts, identity, salesmen, summaries
from tunetill.retail.tables import RetailTables
from tunetill.schemas import RETAIL_FEEDS

JANUARY = date(2025, 1, 1)
LATER = DAY + timedelta(7)
SAM = (10, "Sam", "Rome", 0.5)
TAI = (11, "Tai", "Oslo", None)


def customer(number, name="Ada", city="Rome", owner=None):
    return number, name, city, 100, owner


def make_order(amount, buyer=1, seller=10, day=DAY, number=None, delivered=DAY):
    return number, amount, day, buyer, seller, delivered


@pytest.fixture
def tables(spark):
    def build_tables(*orders, buyers=(customer(1),), sellers=(SAM, TAI)):
        feeds = {"customer_lo": buyers, "salesman_lo": sellers, "retail_orders": orders}
        return RetailTables(
            *[make_df(spark, rows, name).coalesce(1) for name, rows in feeds.items()]
        )

    return build_tables


def test_duplicates_inflate_append_total_and_conflicts_inflate_both_totals(tables):
    buyers = [customer(1), customer(1), customer(1, "Eda"), customer(2)]
    result_df = summaries.reconcile_totals(
        tables(make_order(1.005), make_order(None, 2, 11), buyers=buyers)
    )
    expected_totals = [Decimal(text) for text in ("3.02", "2.01", "1.01")]
    assert to_multiset(result_df) == to_multiset(
        [("Sam", "Rome", *expected_totals, False), ("Tai", "Oslo", 0, 0, 0, True)]
    )


def test_leaderboard_ranks_ties_equally_and_leaves_null_totals_unranked(tables):
    sellers = [SAM, TAI, (12, None, "Rome", None), (13, "Sam", None, None)]
    orders = [
        make_order(amount, seller=10 + n)
        for n, amount in enumerate([5.0, 5.0, None, -1.0])
    ]
    assert to_multiset(
        summaries.build_leaderboard(tables(*orders, sellers=sellers))
    ) == to_multiset(
        [(None, "Rome", None, 1, None), ("Sam", None, -1, 2, 3)]
        + [("Sam", "Rome", 5, 3, 1), ("Tai", "Oslo", 5, 4, 1)]
    )


def test_rollup_depth_distinguishes_null_month_from_grand_total(tables):
    rollup_df = summaries.build_monthly_rollup(
        tables(make_order(2.0), make_order(None, day=None), make_order(9.0, 77))
    )
    expected = [(0, None, None, None, 2, 2)]
    for month, amount in ((JANUARY, 2), (None, 0)):
        levels = [
            (1, month, None, None),
            (2, month, "Rome", None),
            (3, month, "Rome", "Sam"),
        ]
        expected += [(*level, 1, amount) for level in levels]
    assert to_multiset(rollup_df) == to_multiset(expected)


def test_details_keep_customers_without_orders_and_unknown_salesmen_but_drop_unknown_customers(
    tables,
):
    orders = [
        make_order(1.0),
        make_order(1.0),
        make_order(2.0, seller=99),
        make_order(3.0, None),
    ]
    details_df = summaries.order_details(
        tables(*orders, buyers=[customer(1), customer(None)])
    )
    assert to_multiset(
        details_df.select("customer_id", "purch_amt", "salesman_id", "salesman_name")
    ) == to_multiset(
        [
            (1, 1.0, 10, "Sam"),
            (1, 1.0, 10, "Sam"),
            (1, 2.0, 99, None),
            (None, None, None, None),
        ]
    )


def test_summary_supports_higher_precision_but_rejects_infinite_amounts(
    spark, tmp_path
):
    feeds = dict(customer_lo=[customer(1)], salesman_lo=[SAM])
    archive = write_archive(tmp_path, retail_orders=[make_order(1e8)], **feeds)
    assert to_multiset(summaries.retail_summary(spark, archive, 11)) == to_multiset(
        [("Sam", "Rome", 10**8)]
    )
    write_archive(
        tmp_path, retail_orders=[make_order(float("inf")), make_order(5.0)], **feeds
    )
    with pytest.raises(Exception, match="too large"):
        summaries.retail_summary(spark, archive, 38).collect()


def test_salesman_directory_is_sorted_by_code_point_with_nulls_first(spark, tmp_path):
    names = [None, "", " Zoe", "Zoe", "ada", "é", "ｚ", "😀"]
    sellers = [
        (salesman_id, name, None, None)
        for salesman_id, name in enumerate(reversed(names))
    ]
    archive = write_archive(tmp_path, salesman_lo=sellers[::2], salesman_ny=sellers)
    assert [
        row.name for row in extracts.salesman_directory(spark, archive).collect()
    ] == names


def test_commission_uses_latest_order_version_and_max_rate(tables):
    orders = [
        make_order(9.0, number=1),
        make_order(4.0, number=1, delivered=LATER),
        make_order(7.0),
    ]
    orders += [
        make_order(8.0, number=2),
        make_order(8.0, number=2, day=None, delivered=LATER),
    ]
    orders += [make_order(None, number=3), make_order(-1.0, seller=11, number=3)]
    result_df = salesmen.compute_monthly_commissions(
        tables(*orders, sellers=[SAM, (*SAM[:3], 0.1), TAI])
    )
    assert to_multiset(result_df) == to_multiset(
        [(10, JANUARY, 1, 4, 0.5, 2.0), (11, JANUARY, 1, -1, None, None)]
    )


def test_top_customers_tie_on_rounded_amount(tables):
    buyers = [customer(1, None), customer(2, "b"), customer(2, "B"), customer(3)]
    orders = [
        make_order(5.0),
        make_order(5.004, 2),
        make_order(None, 2),
        make_order(-1.0, 3),
        make_order(99.0, 77),
    ]
    assert to_multiset(
        salesmen.get_top_customers(tables(*orders, buyers=buyers))
    ) == to_multiset(
        [(10, 1, 1, None, 1, 5), (10, 2, 2, "B", 2, 5), (10, 3, 3, "Ada", 1, -1)]
    )


def test_sale_by_other_salesman_counts_as_full_loss_for_each_account_owner(tables):
    buyers = [
        customer(1, owner=10),
        customer(1, owner=10),
        customer(1, owner=11),
        customer(2),
    ]
    orders = [
        make_order(1.0),
        make_order(2.0, seller=12),
        make_order(4.0, 2, 13),
        make_order(8.0, seller=None),
    ]
    assert to_multiset(
        salesmen.compute_credit_split(tables(*orders, buyers=buyers))
    ) == to_multiset([(10, 1, 0, 2), (11, 0, 0, 2), (12, 0, 2, 0)])


def test_city_trend_uses_seven_day_rolling_window(tables):
    sellers = [SAM, (10, "Sam", "Bern", None), (10, "Sam", None, None)]
    trend_df = salesmen.compute_city_trends(
        tables(make_order(1.0), make_order(2.0, day=LATER), sellers=sellers)
    )
    zero_sales_rows = [
        ("Bern", DAY + timedelta(days), 0, 0, 1, 1) for days in range(1, 7)
    ]
    assert to_multiset(trend_df) == to_multiset(
        [("Bern", DAY, 1, 1, 1, 1), *zero_sales_rows, ("Bern", LATER, 1, 2, 2, 3)]
    )


def test_orders_join_customer_snapshot_as_of_order_date(spark, tables):
    versions = [("Ada", 300, DAY), ("Bo", 100, DAY), ("Ada", 200, LATER)]
    rows = [(1, name, "Rome", grade, None, "lo", day) for name, grade, day in versions]
    orders = [
        make_order(2.0**n, day=DAY + timedelta(days))
        for n, days in enumerate([-1, 0, 6, 7])
    ]
    snapshots_df = make_df(spark, rows, "customer_snapshots")
    assert to_multiset(
        customers.compute_point_in_time_grade_sales(
            snapshots_df, tables(*orders).orders
        )
    ) == to_multiset(
        [(JANUARY, False, None, None, 1, 1), (JANUARY, True, 100, "Rome", 2, 6)]
        + [(JANUARY, True, 200, "Rome", 1, 8)]
    )


def test_rfm_scores_are_equal_for_ties_and_null_for_inactive_customers(tables):
    orders = [
        make_order(3.0),
        make_order(2.0, 2),
        make_order(None, 3),
        make_order(1.0, 3, day=LATER),
    ]
    buyers = map(customer, [1, 1, 2, 3, 4])
    scores_df = customers.compute_rfm_scores(
        tables(*orders, make_order(9.0, 4, day=None), buyers=buyers)
    )
    assert to_multiset(scores_df) == to_multiset(
        [(1, DAY, 1, 3, 4, 4, 5), (2, DAY, 1, 2, 4, 4, 4), (3, LATER, 2, 1, 5, 5, 2)]
        + [(4, None, 0, 0, None, None, None)]
    )


def test_cohort_offsets_use_calendar_months(tables):
    orders = [
        make_order(1.0, day=date(2025, 1, 31)),
        make_order(2.0, day=date(2025, 3, 1)),
        make_order(None, 2),
    ]
    assert to_multiset(
        customers.compute_cohort_sales(tables(*orders, make_order(5.0, None)).orders)
    ) == to_multiset([(JANUARY, 0, 2, 1, 1), (JANUARY, 2, 1, 2, 3)])


def test_order_audit_assigns_one_status_per_foreign_key(tables, tmp_path):
    buyers = [
        customer(1),
        customer(2, None),
        customer(2, None),
        customer(3),
        customer(3, "ada"),
    ]
    statuses = {
        None: "missing",
        9: "unknown",
        1: "single",
        2: "repeated",
        3: "conflicting",
    }
    orders = [make_order(1.0, customer_id) for customer_id in statuses]
    audit_df = audits.audit_orders(tables(*orders, buyers=buyers), str(tmp_path))
    assert to_multiset(audit_df) == to_multiset(
        (JANUARY, status, "single", 1, 1) for status in statuses.values()
    )


def test_key_conflicts_include_null_mismatches_but_not_exact_duplicates(spark):
    lo_rows = [
        customer(1),
        customer(1),
        customer(1, "ada", None),
        customer(2),
        customer(3, owner=10),
    ]
    ny_rows = [customer(2), customer(3), customer(None), customer(None, "Bo")]
    regions = {
        "lo": make_df(spark, lo_rows, "customer_lo"),
        "ny": make_df(spark, ny_rows, "customer_ny"),
    }
    assert to_multiset(audits.find_key_conflicts(regions, "customer")) == to_multiset(
        [
            ("customer", 1, 3, 2, False, "city,cust_name"),
            ("customer", 3, 2, 2, True, "salesman_id"),
        ]
    )


def test_only_amount_or_salesman_changes_count_as_corrections(tables):
    orders = [make_order(1.0, number=1), make_order(None, number=1, delivered=LATER)]
    orders += [
        make_order(1.0, number=2),
        make_order(1.0, buyer=5, number=2, delivered=LATER),
    ]
    assert to_multiset(
        audits.find_order_corrections(tables(*orders).orders)
    ) == to_multiset([(1, LATER, 7, 1.0, 10, None, 10)])


def test_identity_clusters_link_across_city_changes_but_not_on_blank_names(tables):
    buyers = [
        customer(3),
        customer(2, " ADA"),
        customer(2, city="Oslo"),
        customer(1, city="oslo "),
    ]
    buyers += [customer(4, " "), customer(5, " "), customer(None)]
    assert to_multiset(
        identity.build_identity_clusters(tables(buyers=buyers).customers)
    ) == to_multiset([(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)])


def test_delivery_readiness_requires_marker_and_all_five_feeds(spark):
    lines = [(f"source/a/{feed}.csv", 1, "header", DAY) for feed in RETAIL_FEEDS]
    lines += [
        ("source/b/orders.csv", *line, LATER) for line in enumerate(["h", "", "1"], 1)
    ]
    arrived_at = datetime(2025, 1, 20, tzinfo=timezone.utc)
    empty_day = DAY + timedelta(1)
    markers = [
        (f"source/dummy_{day}.csv", arrived_at)
        for day in (DAY, empty_day, LATER, "2025-1-6")
    ]
    result_df = profiles.check_delivery_readiness(
        make_df(spark, lines, "csv_lines"), make_df(spark, markers, "arrival_markers")
    )
    assert to_multiset(result_df.drop("marker_at")) == to_multiset(
        [(DAY, 1, 0, 0, True), (empty_day, 0, 0, 0, False), (LATER, 1, 1, 1, False)]
    )


def test_csv_inference_picks_first_type_matching_all_well_formed_records(spark):
    raw_lines = ['"a ""b""",c,d,e', "007,2147483648,1,", "+1,-1,2025-01-06,", "x,x,x"]
    lines_df = make_df(
        spark,
        [("source/f.csv", *line, DAY) for line in enumerate(raw_lines, 1)],
        "csv_lines",
    )
    assert to_multiset(
        profiles.detect_csv_columns(lines_df).drop("path")
    ) == to_multiset(
        [(1, 'a "b"', 2, "int"), (2, "c", 2, "bigint")]
        + [(3, "d", 2, "string"), (4, "e", 0, "string")]
    )


def test_json_field_history_reports_first_and_last_seen_per_field_and_type(spark):
    dated_lines = [
        ('{"a":1,"a":1.0}', DAY),
        ('{"a":2e0,"b":null}', LATER),
        ('{"c":', LATER),
    ]
    lines_df = make_df(
        spark,
        [("source/log-data/f.json", 1, *line) for line in dated_lines],
        "json_lines",
    )
    assert to_multiset(
        profiles.json_field_history(lines_df).drop("feed")
    ) == to_multiset([("a", "float", 2, DAY, LATER), ("b", "null", 1, LATER, LATER)])
