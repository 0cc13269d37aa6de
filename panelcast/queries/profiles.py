"""Data profiling queries for meal patterns, spend and the history available for training."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import (
    daily,
    disruptions,
    distributions,
    history,
    profiling,
    sketches,
)
from panelcast.plans import exploration, findings, preparation
from panelcast.plans.full_run import RunFolder
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exploration job: write every profile of the log and its grid, and return the overview."""
    return exploration.explore(
        *_build_meals_and_grid(spark, data_dir),
        create_scratch_folder(spark, "exploration")
    ).table


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the findings document and return each reported metric with the line that reports it."""
    return _build_findings(spark, data_dir).figures


def exploration_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the findings document and return each data point of its six charts with the corresponding table row."""
    return _build_findings(spark, data_dir).points


def stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily, grid and monthly stages to detect dropped employees or periods."""
    return profiling.stage_summary(
        daily.roll_up_days(inputs.load_meals_without_department_names(spark, data_dir))
    )


def weekday_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the check-in rate of active employees for each day of the week."""
    return profiling.compute_weekday_rates(
        daily.roll_up_days(inputs.meals(spark, data_dir))
    )


def sunday_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Sunday meals to check whether the canteen is open on Sundays."""
    return profiling.count_sunday_meals(inputs.meals(spark, data_dir))


def meal_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meal type's share of all meals, and the range of that share across departments."""
    return profiling.compute_meal_type_mix(inputs.meals(spark, data_dir))


def department_meal_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute meal counts and shares by type for each department."""
    return profiling.compute_department_meal_mix(inputs.meals(spark, data_dir))


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the department check: compare size and Western share to see if extreme shares come from tiny departments."""
    return exploration.run_department_check(
        spark, inputs.path(data_dir, "meal_checkins")
    ).table


def hour_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count meals by shift and hour, grouping unrecognised shifts under `unknown`."""
    return profiling.count_meals_by_shift_and_hour(inputs.meals(spark, data_dir))


def mismatch_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five meals not charged at list price, with the columns needed to look them up."""
    return profiling.get_first_price_mismatches(inputs.meals(spark, data_dir))


def monthly_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of spend per employee-month, with exact quartiles."""
    return distributions.describe_amounts(
        inputs.load_activity(spark, data_dir), "total_amount"
    )


def monthly_spend_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored employee-months in 30 equal-width spend bins."""
    return distributions.amount_histogram(
        inputs.load_monthly_totals(spark, data_dir), "total_amount"
    )


def company_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute company-wide spend per month, flagging an incomplete final month."""
    return profiling.compute_company_monthly_spend(
        inputs.load_activity(spark, data_dir)
    )


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headcount and check-in rate between employees with under 90 days of history and the rest."""
    return profiling.tenure_cohorts(inputs.load_activity(spark, data_dir))


def department_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's department history. The panel keeps only the latest department."""
    return disruptions.department_spells(
        daily.roll_up_days(inputs.meals(spark, data_dir))
    )


def long_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find absences of two weeks or more after which the employee returned. These explain unusually low months."""
    return disruptions.long_absences(daily.roll_up_days(inputs.meals(spark, data_dir)))


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late meal records arrive in the log, to decide how long to wait before closing a month."""
    return disruptions.delivery_delays(inputs.meals(spark, data_dir))


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of monthly spend per department and company-wide."""
    return sketches.estimate_spend_quantiles(
        inputs.load_monthly_totals(spark, data_dir)
    )


def approx_distinct_diners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct diner counts by department and month, with subtotals and a grand total."""
    return sketches.estimate_distinct_diners(inputs.meals(spark, data_dir))


def history_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the history check: report how many months of employee history are present, spanned and missing."""
    panel_path = inputs.path(data_dir, "employee_months")
    return exploration.run_history_check(
        spark, panel_path, create_scratch_folder(spark, "history")
    ).table


def history_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by history length, including how many have gaps."""
    return history.length_distribution(
        history.history_lengths(inputs.load_monthly_totals(spark, data_dir))
    )


def cold_start_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees with and without sufficient history at each threshold."""
    return history.cold_start_counts(
        history.history_lengths(inputs.load_monthly_totals(spark, data_dir))
    )


def _build_findings(spark: SparkSession, data_dir: str) -> findings.Findings:
    profiles = exploration.profiles(*_build_meals_and_grid(spark, data_dir))
    return findings.write_findings(profiles, create_scratch_folder(spark, "findings"))


def _build_meals_and_grid(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    log_path = inputs.path(data_dir, "meal_checkins")
    grid_path = RunFolder(create_scratch_folder(spark, "grid")).grid
    meals_df = exploration.stored_meals(spark, log_path)
    return meals_df, preparation.write_grid(
        meals_df, inputs.load_holidays(spark, data_dir), log_path, grid_path
    )
