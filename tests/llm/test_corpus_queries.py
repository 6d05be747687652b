"""Test the corpus queries against their reference SQL and on an empty corpus."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import write_corpus
from tests.support import assert_same_table
from tunetill.llm import queries
from tunetill.llm.corpus import CORPUS_TABLES
from tunetill.registry import load_sql_spec

QUERIES_WITH_SQL = [
    queries.archived_pages,
    queries.best_inner_products,
    queries.duplicate_groups,
]
QUERIES_WITHOUT_SQL = [
    corpus_pipeline.run,
    queries.bucketed_batches,
    queries.personal_data_report,
    queries.quality_scores,
    queries.rule_verdicts,
    queries.secret_report,
    queries.source_mixture,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_archive, query):
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_archive}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(load_sql_spec(query)))
    assert_same_table(query(spark, medium_archive).toArrow(), expected)


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)

    def run_query(query):
        return query(spark.newSession(), corpus_dir).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        assert not any(
            list(pool.map(run_query, QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL))
        )
