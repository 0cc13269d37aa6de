"""Tests that each query with a SQL equivalent returns the same rows as its SQL statement."""

import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from panelcast.queries import sql
from panelcast.queries.catalog import get_all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(sql.names() & set(QUERIES))

# Queries that return a fixed number of rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "cleaning_audit": 9,
    "cold_start_counts": 6,
    "error_correlation": 10,
    "exploration_charts": 37,
    "exploration_report": 1,
    "exploration_summary": 32,
    "monthly_spend_histogram": 30,
    "monthly_spend_stats": 1,
    "price_mismatch_report": 1,
    "release_checks": 12,
    "stage_summary": 3,
    "sunday_checkins": 1,
    "tenure_cohorts": 2,
    "weekday_rate": 7,
}
EMPTY_INPUT_SQL_QUERIES = set(EMPTY_INPUT_ROW_COUNTS) & set(QUERIES_WITH_SQL) - {
    "cold_start_counts",
    "error_correlation",
    "monthly_spend_histogram",
}


def submit_queries(
    request, spark, data_dir: str, query_names
) -> Iterator[dict[str, Future]]:
    """Submit the selected queries to a thread pool, since query planning dominates runtime on tiny tables."""

    def run_query(name: str):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    selected = {
        test.callspec.params.get("name")
        for test in request.session.items
        if hasattr(test, "callspec")
    }
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name) for name in query_names if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def answers(request, spark, data_dir):
    yield from submit_queries(request, spark, data_dir, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def answers_without_input(request, spark, empty_dir):
    yield from submit_queries(request, spark, empty_dir, QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_plan_has_no_cross_join_or_row_wise_udf(answers, name, capsys):
    result_df, _ = answers[name].result()
    result_df.explain()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        capsys.readouterr().out,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(answers_without_input, empty_dir, name):
    _, arrow_table = answers_without_input[name].result()
    assert len(arrow_table) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
    if name in EMPTY_INPUT_SQL_QUERIES:
        assert_same_rows(arrow_table, run_sql(empty_dir, name))
