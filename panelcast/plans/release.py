"""Acceptance job that validates a completed run before its forecasts are published."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import aggregate, literal, project, union_all
from panelcast.operators import acceptance
from panelcast.plans import assessment, backtests
from panelcast.plans.full_run import RunFolder
from panelcast.plans.result import JobResult
from panelcast.sources import schemas
from panelcast.sources.schemas import Schema
from panelcast.sources.tables import (
    InputError,
    conform_to_schema,
    is_csv,
    create_literal_table,
    open_table,
    require_columns,
)


def run_release_checks(spark: SparkSession, folder: str) -> JobResult:
    """Validate the tables, features, metrics and budget error of a completed run."""
    run_folder = RunFolder(folder)
    keyed_table_specs = {
        "panel": (run_folder.panel, schemas.MONTHLY_TOTALS),
        "tree_forecasts": (run_folder.tree_forecasts, schemas.TREE_FORECASTS),
        "neural_forecasts": (run_folder.neural_forecasts, schemas.NEURAL_FORECASTS),
    }
    model_leaderboard_names = (
        backtests.BASELINE_LEADERBOARD,
        backtests.TREE_LEADERBOARD,
        backtests.NEURAL_LEADERBOARD,
    )
    blend_leaderboard_name = assessment.ALL_MODEL_LEADERBOARD
    tables = load_required_tables(
        spark,
        {
            **keyed_table_specs,
            "features": (run_folder.features, schemas.TRAINING_TABLE),
            **{
                name: (run_folder.report(name), schemas.MODEL_LEADERBOARD)
                for name in model_leaderboard_names
            },
            blend_leaderboard_name: (
                run_folder.report(blend_leaderboard_name),
                schemas.BLEND_LEADERBOARD,
            ),
            "budget": (
                run_folder.report(assessment.BUDGET_REPORT),
                schemas.BUDGET_REPORT,
            ),
        },
    )
    tables[blend_leaderboard_name] = tables[blend_leaderboard_name].withColumnRenamed(
        "technique", "model"
    )
    leaderboards = {
        name: project(
            tables[name], "*", family=literal(name.removesuffix("_leaderboard"))
        )
        for name in (*model_leaderboard_names, blend_leaderboard_name)
    }
    return check_release(
        {name: tables[name] for name in keyed_table_specs},
        tables["features"],
        leaderboards,
        tables["budget"],
    )


def load_required_tables(
    spark: SparkSession, table_specs: Mapping[str, tuple[str, Schema]]
) -> dict[str, DataFrame]:
    """Load the tables, raising one `InputError` that lists all that are missing or lack a required column."""
    tables, errors = {}, []
    for name, (path, schema) in table_specs.items():
        try:
            table = open_table(spark, path)
            require_columns(table, schema, path)
            tables[name] = (
                conform_to_schema(table, schema, path) if is_csv(path) else table
            )
        except InputError as error:
            errors.append(str(error))
    if errors:
        raise InputError("; ".join(errors))
    return tables


def check_release(
    keyed_tables: Mapping[str, DataFrame],
    features: DataFrame,
    leaderboards: Mapping[str, DataFrame],
    budget: DataFrame,
) -> JobResult:
    """Run every check. The result is `ok` only if all pass. Leaderboards need `family` and `model` columns."""
    checks = union_all(
        [
            *(
                acceptance.check_keyed_table(table, name)
                for name, table in keyed_tables.items()
            ),
            acceptance.check_features(features),
            *(
                acceptance.check_leaderboard(leaderboard, name)
                for name, leaderboard in leaderboards.items()
            ),
            acceptance.check_budget(budget),
        ]
    )
    rows = checks.collect()
    materialized_checks = create_literal_table(
        features.sparkSession, rows, dict(checks.dtypes)
    )
    check_results = materialized_checks.drop("n_rows")
    scores = union_all(
        leaderboard.select("family", "model", "mae_cost")
        for leaderboard in leaderboards.values()
    )
    reports = {
        "checks": check_results,
        "row_counts": materialized_checks.filter("check_name = 'not_empty'").select(
            "subject", "n_rows"
        ),
        "best_models": aggregate(
            scores, "family", best="min(struct(mae_cost, model))"
        ).select("family", "best.*"),
        "budget": aggregate(budget, largest_error_pct="max(abs(bias_pct))"),
    }
    return JobResult(check_results, reports, ok=all(row.passed for row in rows))
