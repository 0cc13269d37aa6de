"""Baseline forecasts of meal counts, spend and portions, and their backtests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import baselines, metrics, monthly, planning
from panelcast.plans import backtests
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder
from panelcast.settings import BASELINE_START, PANEL_KEY, TARGETS, TEST_MONTHS


def log_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a moving-average spend forecast on the last three complete months of the raw log."""
    meals = inputs.load_meals_without_department_names(spark, data_dir)
    return planning.backtest_moving_average_budget(monthly.activity_from_meals(meals))


def forecast_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's meal counts as those of their previous month."""
    return _run_baseline(spark, data_dir, "naive", "pred_cost")


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's meal counts as the mean of their previous three months."""
    return _run_baseline(spark, data_dir, "moving_average", "pred_cost")


def forecast_department_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast meal counts for all employees, including new ones, as their department's historical mean."""
    return _run_baseline(
        spark, data_dir, "department_mean", "pred_cost", "used_fallback"
    )


def forecast_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's meal counts with a ridge regression on six lags, refitted for each test month."""
    return _run_baseline(spark, data_dir, "ridge")


def forecast_shallow_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each employee's meal counts with a depth-four tree on six lags, refitted for each test month."""
    return _run_baseline(spark, data_dir, "shallow_tree")


def forecast_workday_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend as the department's historical cost per working day times the month's working days."""
    monthly_totals = inputs.load_monthly_totals(spark, data_dir)
    holidays = inputs.load_holidays(spark, data_dir)
    return baselines.workday_scaled_forecast(monthly_totals, holidays, TEST_MONTHS)


def backtest_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline job and return the five baselines ranked by mean monthly error."""
    panel_path = inputs.path(data_dir, "employee_months")
    return backtests.run_baselines(
        spark,
        panel_path,
        create_scratch_folder(spark, "baselines"),
        TEST_MONTHS,
        BASELINE_START,
    ).table


def gain_over_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the best stored tree model's improvement over the best baseline on the same employee-months."""
    tree_forecasts = inputs.table(spark, data_dir, "tree_forecasts")
    return baselines.gain_of_stored_models(
        tree_forecasts, inputs.load_monthly_totals(spark, data_dir)
    )


def cold_start_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving-average errors by months of available history to assess accuracy for new employees."""
    forecasts = baselines.single_baseline(
        inputs.load_monthly_totals(spark, data_dir), "moving_average", TEST_MONTHS
    )
    return metrics.compute_monthly_metrics(forecasts, "n_lags")


def forecast_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's meals and spend for each current employee, for payroll deduction or card top-up."""
    panel_path = inputs.path(data_dir, "employee_months")
    output_path = f"{create_scratch_folder(spark, 'outlook')}/forecasts.parquet"
    return backtests.run_next_month(
        spark, panel_path, output_path, BASELINE_START, last_month=date.max
    ).table


def department_portion_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's portions per meal type at department and company level, for ordering ingredients."""
    return planning.build_portion_plan(inputs.load_activity(spark, data_dir))


def meal_type_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portion forecast accuracy per meal type over the test months."""
    meals = inputs.load_meals_without_department_names(spark, data_dir)
    return planning.compute_portion_accuracy(
        monthly.activity_from_meals(meals), TEST_MONTHS
    )


def _run_baseline(
    spark: SparkSession, data_dir: str, model: str, *extra: str
) -> DataFrame:
    forecasts = baselines.single_baseline(
        inputs.load_monthly_totals(spark, data_dir), model, TEST_MONTHS
    )
    return forecasts.selectExpr(*PANEL_KEY, *TARGETS, *TARGETS.values(), *extra)
