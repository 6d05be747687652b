"""Test archive queries against reference SQL on typical, edge-case, empty and skewed tables."""

import itertools
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import get_physical_plan
from tunetill.operators.skew import compute_hot_key_fanout
from tunetill.registry import discover_archive_queries
from tunetill.sources.archive import read_table

QUERIES = discover_archive_queries()
EXPENSIVE_OPERATORS_PATTERN = "Cartesian|NestedLoopJoin|BatchEvalPython"
CHECK_EVERY_STAGE_KEY = "spark.tunetill.test.checkEveryStage"
# Queries whose plans change when the input has hot keys.
SKEW_AWARE_QUERIES = [
    "artist_colistening",
    "city_sales_trend",
    "frequent_song_sets",
    "order_detail_table",
    "order_integrity_audit",
    "result_summary",
    "retail_summary_reconciliation",
    "songplays_incremental_load",
    "top_customers_per_salesman",
    "user_level_history",
    "weekly_song_chart",
]
CASES = [
    *itertools.product(QUERIES, ["small_archive", "odd_archive", "empty_archive"]),
    *itertools.product(SKEW_AWARE_QUERIES, ["skewed_archive"]),
]
# These queries have no reference SQL and are evaluated in test_models.py instead.
QUERIES_WITHOUT_SQL = {
    "approx_artist_listeners",
    "approx_heavy_songs",
    "approx_order_quantiles",
    "artist_communities",
    "city_sales_forecast",
    "customer_grade_model",
    "feed_column_profile",
    "listener_churn_model",
    "listener_segments",
    "similar_listeners",
    "song_recommendations",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case, run concurrently as small queries are latency-bound."""

    def run_query(query_name, archive_name, archive):
        session = spark.newSession()
        if archive_name == "skewed_archive":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(CHECK_EVERY_STAGE_KEY, archive_name == "odd_archive")
        result_df = QUERIES[query_name](session, archive)
        return result_df, result_df.toArrow()

    def with_plan_check(method):
        def wrapper(df, *args):
            if df.sparkSession.conf.get(CHECK_EVERY_STAGE_KEY, "false") == "true":
                assert not re.search(EXPENSIVE_OPERATORS_PATTERN, get_physical_plan(df))
            return method(df, *args)

        return wrapper

    # The final plan omits stages before a write or checkpoint, so check those plans as they run.
    patch = pytest.MonkeyPatch()
    dataframe_cls = type(spark.range(0))
    patch.setattr(
        dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
    )
    patch.setattr(
        dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
    )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["archive"]): pool.submit(
            run_query,
            case["name"],
            case["archive"],
            request.getfixturevalue(case["archive"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
    patch.undo()


@pytest.mark.parametrize(
    "table, key",
    [("log_data", "sessionid"), ("log_data", "song"), ("retail_orders", "customer_id")],
)
def test_skewed_archive_has_hot_keys(spark, skewed_archive, table, key):
    assert (
        compute_hot_key_fanout(read_table(spark, skewed_archive, table), [key])
        is not None
    )
