"""Accuracy queries and release checks for the stored models and the final blend."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import alignment, evaluation, features, metrics
from panelcast.plans import assessment, release, results
from panelcast.plans.full_run import RunFolder
from panelcast.queries import inputs
from panelcast.queries.blends import align_forecasts
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.workspace import create_scratch_folder
from panelcast.settings import BASELINE_START, MODELS

_FORECAST_INPUTS = ("tree_forecasts", "neural_forecasts", "employee_months")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's monthly cost MAE, RMSE and WAPE, and its MAE per target count."""
    return metrics.compute_monthly_metrics(
        metrics.unpivot_forecasts(
            inputs.load_aligned_forecasts(spark, data_dir), MODELS
        ),
        "model",
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models by mean monthly error and flag the best in each family."""
    return metrics.with_families(
        metrics.build_leaderboard(
            inputs.load_aligned_forecasts(spark, data_dir), MODELS
        )
    ).drop("n_rows")


def department_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's budget error and WAPE per department and month, with company totals."""
    return evaluation.compute_department_accuracy(align_forecasts(spark, data_dir))


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job and return the final walk-forward blend with its cost error per employee-month."""
    run_folder = RunFolder(create_scratch_folder(spark, "evaluation"))
    input_paths = (inputs.path(data_dir, name) for name in _FORECAST_INPUTS)
    return assessment.run_evaluation(
        spark, *input_paths, run_folder.evaluated, run_folder.reports
    ).table


def results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the results job, which ranks baselines, models and blends on the same employee-months and writes a report."""
    tree_path, neural_path, panel_path = (
        inputs.path(data_dir, name) for name in _FORECAST_INPUTS
    )
    output_dir = create_scratch_folder(spark, "write-up")
    return results.run_results_report(
        spark, panel_path, tree_path, neural_path, output_dir, BASELINE_START
    ).table


def error_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each of the final blend's errors by price tier and label its most likely cause."""
    input_paths = (inputs.path(data_dir, name) for name in _FORECAST_INPUTS)
    return assessment.run_error_analysis(
        spark, *input_paths, create_scratch_folder(spark, "errors")
    ).table


def budget_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the final blend's company-wide forecast with actual monthly spend, using a 10% tolerance."""
    return metrics.compute_monthly_budget(_evaluate_stored_forecasts(spark, data_dir))


def segment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final blend's errors for non-eaters and for low, medium and high spenders."""
    return evaluation.compute_segment_accuracy(
        _evaluate_stored_forecasts(spark, data_dir)
    )


def premium_user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final blend's errors for employee-months with and without Western meals."""
    return evaluation.compute_premium_user_accuracy(
        _evaluate_stored_forecasts(spark, data_dir)
    )


def top_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full details of the ten employee-months where the final blend has the largest cost error."""
    return evaluation.get_largest_errors(
        evaluation.evaluate_final_blend(align_forecasts(spark, data_dir))
    )


def latest_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest month of the best stored forecast table with actual spend."""
    evaluated_path = inputs.path(data_dir, "evaluated_forecasts")
    tree_path = inputs.path(data_dir, "tree_forecasts")
    result = assessment.run_latest_forecast(
        spark, evaluated_path, tree_path
    ).with_stored_reports(create_scratch_folder(spark, "latest"))
    return result.reports["latest_month"]


def top_predicted_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten employees with the highest forecast spend in the latest stored month."""
    return evaluation.highest_forecasts(
        evaluation.get_latest_forecasts(inputs.table(spark, data_dir, "tree_forecasts"))
    )


def release_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the acceptance checks on the stored tables, features, metrics and budget, and return each result."""
    table_names = (*_FORECAST_INPUTS, "company_holidays")
    tables = release.load_required_tables(
        spark,
        {
            name: (inputs.path(data_dir, name), inputs.TABLES[name])
            for name in table_names
        },
    )
    holidays = tables.pop("company_holidays")
    aligned = alignment.align(tables["tree_forecasts"], tables["neural_forecasts"])
    feature_table, evaluated = run_concurrently(
        spark,
        [
            lambda: features.build_feature_table(tables["employee_months"], holidays),
            lambda: evaluation.evaluate_final_blend(aligned),
        ],
    )
    leaderboard = metrics.with_families(metrics.build_leaderboard(evaluated, MODELS))
    result = release.check_release(
        tables,
        feature_table,
        {"leaderboard": leaderboard},
        metrics.compute_monthly_budget(evaluated),
    )
    return result.with_stored_reports(create_scratch_folder(spark, "release")).table


def _evaluate_stored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.evaluate_final_blend(
        inputs.load_aligned_forecasts(spark, data_dir)
    )
