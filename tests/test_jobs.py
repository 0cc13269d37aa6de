"""End-to-end tests for jobs and the CLI: outputs, failure handling and recovery."""

import csv
import inspect
import shutil
import threading
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelcast import cli
from panelcast.plans import release
from panelcast.queries import accuracy, inputs
from panelcast.settings import EXPORT_HEADERS
from tests import odd_tables
from tests.support import assert_same_rows, month, run_sql, run_sql_as_pandas


def read_report(path: str) -> pd.DataFrame:
    return pd.concat(
        [pd.read_csv(part) for part in sorted(Path(path).glob("*.csv"))],
        ignore_index=True,
    )


@pytest.fixture(scope="module")
def holidays(odd_dir) -> str:
    return inputs.path(odd_dir, "company_holidays")


def test_release_checks_report_all_failures(spark, odd_dir):
    check_results = accuracy.release_checks(spark, odd_dir).collect()
    n_out_of_tolerance = (
        accuracy.budget_accuracy(spark, odd_dir).filter("NOT within_tolerance").count()
    )
    assert len(check_results) == 12
    assert {
        (row.check_name, row.subject): row.violations
        for row in check_results
        if not row.passed
    } == {
        ("unique_keys", "tree_forecasts"): 2,
        ("unique_keys", "neural_forecasts"): 2,
        ("budget_tolerance", "budget"): n_out_of_tolerance,
    }


def test_release_fails_on_leakage_null_lags_and_invalid_metrics(spark, odd_dir):
    features_df = inputs.load_feature_table(spark, odd_dir)
    leaky_df = features_df.selectExpr(
        "* EXCEPT (n70_lag_2)", "bigint(NULL) AS n70_lag_2", "0D AS au_share"
    )
    leaderboard_df = spark.range(3).selectExpr(
        "'f' AS family", "'m' AS model", "array(1D, -1D, NULL)[int(id)] AS mae_cost"
    )
    budget_df = spark.range(1).selectExpr(
        "100L AS actual_cost", "110D AS pred_cost", "10D AS bias_pct"
    )
    result = release.check_release({}, leaky_df, {"board": leaderboard_df}, budget_df)
    failed = {
        row.check_name: row.violations
        for row in result.table.collect()
        if not row.passed
    }
    assert (
        failed
        == {"no_leakage": 1, "lags_complete": features_df.count(), "valid_metrics": 2}
        and not result.ok
    )


def test_cli_builds_panel_from_csv_log_via_csv_grid(
    spark, tmp_path, odd_dir, holidays, capsys
):
    log, grid, quarantine, panel = (
        str(tmp_path / name) for name in ("log.csv", "grid.csv", "rejects", "panel")
    )
    with open(log, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows(
            [
                EXPORT_HEADERS.values(),
                *(
                    [row.get(name) for name in EXPORT_HEADERS]
                    for row in odd_tables.SWIPES
                ),
            ]
        )
    assert (
        cli.main(
            [
                "grid",
                "--log",
                log,
                "--grid",
                grid,
                "--holidays",
                holidays,
                "--quarantine",
                quarantine,
            ]
        )
        == 0
    )
    assert cli.main(["panel", "--grid", grid, "--panel", panel]) == 0
    assert_same_rows(spark.read.parquet(panel), run_sql(odd_dir, "build_monthly_panel"))
    columns = ["checkin_time", "reason", "drop_reason"]
    assert_same_rows(
        read_report(quarantine)[columns],
        run_sql_as_pandas(odd_dir, "quarantine_checkins")[columns],
    )
    assert all(
        months.is_monotonic_increasing
        for _, months in pd.read_parquet(panel).groupby("employee_id").month
    )
    assert (
        cli.main(["explore", "--log", log, "--grid", grid, "--reports", str(tmp_path)])
        == 0
    )
    assert read_report(f"{tmp_path}/overview.csv").n_meals[0] == len(
        run_sql(odd_dir, "clean_checkins")
    )
    stdout = capsys.readouterr().out
    assert "bad_timestamp" in stdout and "n_unreconciled" in stdout


def test_cli_builds_grid_from_export_directory(spark, tmp_path, holidays):
    inbox, output, rejected, grid = (
        tmp_path / name for name in ("inbox", "loaded", "refused.csv", "grid")
    )
    inbox.mkdir()
    for export in odd_tables.EXPORTS:
        (inbox / f"{export['file_id']}_{export['file_name']}").write_bytes(
            (export["csv_text"] or "").encode()
        )
    assert (
        cli.main(
            [
                "load-exports",
                f"--inbox={inbox}",
                f"--output={output}",
                f"--refused={rejected}",
            ]
        )
        == 0
    )
    options = [
        f"--log={output}",
        f"--grid={grid}",
        f"--holidays={holidays}",
        f"--quarantine={tmp_path}/rejects",
    ]
    assert cli.main(["grid", *options]) == 0
    assert sorted(read_report(rejected).file_id) == [40, 50, 60]
    assert dict(pd.read_parquet(grid).set_index("employee_id").total_amount) == {
        7: 44_000,
        8: 70_000,
    }


def test_cli_reports_bad_input_without_traceback(spark, tmp_path, capsys):
    assert (
        cli.main(["history", "--panel", str(tmp_path / "absent")]) == cli.EXIT_BAD_INPUT
    )
    assert "absent does not exist" in capsys.readouterr().err


def test_every_required_job_parameter_has_cli_option():
    for job in cli.JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert {p.name for p in parameters if p.default is p.empty} <= {
            "spark",
            *cli.OPTIONS,
        }
