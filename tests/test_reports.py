"""Tests for the documents and reports written by end-to-end job runs."""

import re
from pathlib import Path

import pandas as pd
import pytest
from panelcast.queries.catalog import get_all_queries
from panelcast.runtime.workspace import get_shared_root
from tests.support import (
    to_pandas,
    month,
)


def run_and_list_outputs(
    spark, query_name: str, data_dir: str
) -> tuple[pd.DataFrame, dict[str, Path]]:
    """Run a query and return its result and the paths it created in shared storage, keyed by name."""
    shared_root = Path(get_shared_root(spark))
    existing = set(shared_root.iterdir())
    result = to_pandas(get_all_queries()[query_name](spark, data_dir))
    return result, {
        path.name: path
        for new_dir in set(shared_root.iterdir()) - existing
        for path in new_dir.rglob("*")
    }


@pytest.mark.parametrize(
    ("query", "sizes"),
    [
        ("build_daily_grid", {"rows_by_outcome": 9, "stages": 3}),
        ("build_monthly_panel", {"panel": 1, "first_unreconciled_months": 10}),
        ("history_coverage_report", {"history_coverage": 3, "cold_start": 6}),
        ("latest_forecast_report", {"highest_forecasts": 10}),
        ("release_checks", {"row_counts": 4, "best_models": 2, "budget": 1}),
        ("error_analysis", {"errors_by_cause": 4, "largest_misses": 10}),
    ],
)
def test_job_writes_reports_with_expected_row_counts(spark, sample_dir, query, sizes):
    _, outputs = run_and_list_outputs(spark, query, sample_dir)
    assert {
        name: sum(
            len(pd.read_csv(part)) for part in outputs[f"{name}.csv"].glob("*.csv")
        )
        for name in sizes
    } == sizes
