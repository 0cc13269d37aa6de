"""Command-line interface: `python -m panelcast <job> <options>`. Options map to the job function's parameters."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.plans import (
    assessment,
    backtests,
    deployment,
    exploration,
    findings,
    full_run,
    preparation,
    release,
    results,
)
from panelcast.plans.result import JobResult
from panelcast.queries.catalog import get_all_queries
from panelcast.runtime.session import get_or_create_session
from panelcast.sources.tables import InputError, write_table
from panelcast.streaming import forecasts, late_exports, swipes

EXIT_CHECK_FAILED = 1
EXIT_BAD_INPUT = 2


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> JobResult:
    """Run a ready-made query over a folder of standard tables, and print or store its result."""
    result_df = get_all_queries()[name](spark, data_dir)
    return (
        JobResult(write_table(result_df, output_path))
        if output_path
        else JobResult(result_df, {name: result_df})
    )


def month(text: str) -> date:
    """Parse `YYYY-MM` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def setting(text: str) -> tuple[str, str]:
    """Parse `NAME=VALUE` into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


def secret(path: str) -> str:
    """Read a secret from a local file, since command-line arguments are visible to other users."""
    return Path(path).read_text(encoding="utf-8").strip()


JOBS: dict[str, Callable[..., JobResult | StreamingQuery]] = {
    "run-all": full_run.run_all,
    "load-exports": preparation.run_export_load,
    "grid": preparation.run_daily_grid,
    "panel": preparation.run_monthly_panel,
    "features": preparation.run_features,
    "pseudonymize": preparation.run_pseudonymization,
    "explore": exploration.run_exploration,
    "explore-summary": findings.run_exploration_summary,
    "explore-charts": findings.run_exploration_charts,
    "history": exploration.run_history_check,
    "departments": exploration.run_department_check,
    "baselines": backtests.run_baselines,
    "tree-models": backtests.run_tree_models,
    "neural-models": backtests.run_neural_models,
    "tune": backtests.run_tuning,
    "train": deployment.run_training,
    "score": deployment.run_scoring,
    "next-month": backtests.run_next_month,
    "next-month-blend": backtests.run_next_month_blend,
    "blend": assessment.run_blending,
    "evaluate": assessment.run_evaluation,
    "results": results.run_results_report,
    "errors": assessment.run_error_analysis,
    "latest": assessment.run_latest_forecast,
    "release-checks": release.run_release_checks,
    "merge-exports": late_exports.run_export_merge,
    "stream-exports": swipes.start_export_ingest,
    "stream-clean": swipes.start_cleaning,
    "stream-daily": swipes.start_daily_rollup,
    "stream-hourly": swipes.start_hourly_demand,
    "stream-forecast": forecasts.start_rolling_forecast,
    "stream-monitor": forecasts.start_forecast_monitor,
    "query": run_query,
}

_MONTH_ARG_KWARGS = {"type": month, "metavar": "YYYY-MM"}

# Job parameters exposed on the CLI, mapped to their flag and `add_argument` kwargs.
OPTIONS = {
    "log_path": (
        "--log",
        {"help": "the raw log: a CSV file, a folder of them, or a Parquet table"},
    ),
    "holidays_path": (
        "--holidays",
        {"help": "a table of holiday_date: the days on which the company is closed"},
    ),
    "quarantine_path": (
        "--quarantine",
        {"help": "where rejected rows are written as CSV"},
    ),
    "meals_path": ("--meals", {"help": "where the clean log is kept"}),
    "refused_path": ("--refused", {"help": "where refused files are listed"}),
    "grid_path": ("--grid", {"help": "the daily grid"}),
    "panel_path": ("--panel", {"help": "the monthly panel"}),
    "departments_path": (
        "--departments",
        {"help": "a table with the department of each employee-month"},
    ),
    "features_path": ("--features", {"help": "the feature table"}),
    "tree_path": ("--tree-forecasts", {"help": "the forecasts of m1 to m3"}),
    "neural_path": ("--neural-forecasts", {"help": "the forecasts of m4 and m5"}),
    "evaluated_path": ("--evaluated", {"help": "the final blend with its errors"}),
    "output_path": ("--output", {"help": "where the result is written"}),
    "report_folder": ("--reports", {"help": "the folder of reports"}),
    "model_folder": ("--model-folder", {"help": "the folder of fitted models"}),
    "folder": (
        "--folder",
        {"help": "the folder that holds the job's tables and progress"},
    ),
    "inbox": ("--inbox", {"help": "the folder in which input files arrive"}),
    "tree_inbox": (
        "--tree-inbox",
        {"help": "the folder in which tree forecasts arrive"},
    ),
    "neural_inbox": (
        "--neural-inbox",
        {"help": "the folder in which neural forecasts arrive"},
    ),
    "data_dir": ("--data", {"help": "the folder of standard tables"}),
    "name": (
        "--name",
        {
            "choices": sorted(get_all_queries()),
            "metavar": "QUERY",
            "help": "one of: %(choices)s",
        },
    ),
    "test_months": (
        "--test-months",
        {**_MONTH_ARG_KWARGS, "nargs": "+", "help": "default: the last three complete"},
    ),
    "validation_months": (
        "--validation-months",
        {**_MONTH_ARG_KWARGS, "nargs": "+", "help": "default: the two before those"},
    ),
    "start": (
        "--baseline-start",
        {**_MONTH_ARG_KWARGS, "help": "the baselines' first training month"},
    ),
    "cutoff": (
        "--cutoff",
        {**_MONTH_ARG_KWARGS, "help": "the first month that is not trained on"},
    ),
    "last_month": (
        "--last-month",
        {
            **_MONTH_ARG_KWARGS,
            "help": "the last month to learn from (default: the last complete)",
        },
    ),
    "first_merged_month": (
        "--merge-from",
        {**_MONTH_ARG_KWARGS, "help": "the first export month that is its own load"},
    ),
    "models": (
        "--models",
        {"help": "a JSON file of model settings, such as the one that tune writes"},
    ),
    "salt": (
        "--salt-file",
        {"type": secret, "help": "a local file that holds the secret salt"},
    ),
    "files_per_batch": (
        "--files-per-batch",
        {"type": int, "help": "default: all that have arrived"},
    ),
    "every": (
        "--every",
        {"help": "an interval such as '5 minutes' (default: drain the inbox and stop)"},
    ),
    "threshold": (
        "--threshold",
        {
            "type": int,
            "help": "meals a month that count as a large change (default: 10)",
        },
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Meal demand and spend forecasts on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit, or local)"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(command, help=summary, description=summary)
        for name, parameter in inspect.signature(job).parameters.items():
            if name in OPTIONS:
                flag, arg_kwargs = OPTIONS[name]
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    flag,
                    dest=name,
                    required=is_required,
                    default=argparse.SUPPRESS,
                    **arg_kwargs,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    job = JOBS[options.pop("job")]
    spark = get_or_create_session(options.pop("master"), dict(options.pop("conf")))
    try:
        if "models" in options:
            options["models"] = backtests.read_models(spark, options["models"])
        result = job(spark, **options)
    except InputError as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
        return 0
    result.show()
    return 0 if result.ok else EXIT_CHECK_FAILED
