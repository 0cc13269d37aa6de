"""Queries that turn delivered exports and the raw log into the daily grid and the monthly panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import cleaning, daily, monthly
from panelcast.plans import preparation
from panelcast.plans.full_run import RunFolder
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder
from panelcast.sources import exports
from panelcast.streaming.late_exports import run_export_merge


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required headers missing from each export, so that invalid files can be rejected before loading."""
    return exports.check_headers(inputs.table(spark, data_dir, "checkin_exports"))


def read_checkin_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all valid exports into a single log of raw text records, numbered within each file."""
    output_dir = create_scratch_folder(spark, "exports")
    deliveries_df = inputs.table(spark, data_dir, "checkin_exports")
    return preparation.load_deliveries(
        deliveries_df, f"{output_dir}/records.parquet", f"{output_dir}/refused.csv"
    ).table


def clean_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, cast and deduplicate the log to one row per meal served."""
    return inputs.meals(spark, data_dir)


def quarantine_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every swipe rejected by cleaning, with its raw text and the first rule that it failed."""
    run_folder = RunFolder(create_scratch_folder(spark, "quarantine"))
    return preparation.write_quarantine(
        inputs.load_raw_log(spark, data_dir), run_folder.quarantine
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that were kept and those that were dropped for each reason."""
    return cleaning.audit(inputs.load_raw_log(spark, data_dir))


def price_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the charged amount differs from the list price, with the first five mismatches."""
    return cleaning.check_prices(
        cleaning.filter_valid_swipes(inputs.load_raw_log(spark, data_dir))
    )


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend and meal counts by type for each employee-day with at least one meal."""
    return daily.roll_up_days(inputs.meals(spark, data_dir))


def build_daily_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job: build one row per day of each employee's active span, with meals and calendar flags."""
    run_folder = RunFolder(create_scratch_folder(spark, "grid"))
    log_path = inputs.path(data_dir, "meal_checkins")
    holidays_path = inputs.path(data_dir, "company_holidays")
    result = preparation.run_daily_grid(
        spark, log_path, run_folder.grid, holidays_path, run_folder.quarantine
    )
    return result.with_stored_reports(run_folder.reports).table


def build_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly job: roll the stored grid up to employee-months, with reconciliation and first lags."""
    run_folder = RunFolder(create_scratch_folder(spark, "panel"))
    log_path = inputs.path(data_dir, "meal_checkins")
    holidays = inputs.load_holidays(spark, data_dir)
    preparation.write_grid(
        inputs.meals(spark, data_dir), holidays, log_path, run_folder.grid
    )
    return (
        preparation.run_monthly_panel(spark, run_folder.grid, run_folder.panel)
        .with_stored_reports(run_folder.reports)
        .table
    )


def merge_late_exports(
    spark: SparkSession, data_dir: str, first_merged_month: date = date(2026, 9, 1)
) -> DataFrame:
    """Build the panel from an initial load plus one merge per later export month. The result matches a full rebuild."""
    log_path = inputs.path(data_dir, "meal_checkins")
    return run_export_merge(
        spark, log_path, create_scratch_folder(spark, "merge"), first_merged_month
    ).table


def reconcile_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-months whose recorded spend differs from the list-price total by more than 0.01."""
    return monthly.unreconciled_months(inputs.load_monthly_totals(spark, data_dir))


def pseudonymize_panel(
    spark: SparkSession, data_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Return the monthly totals with salted pseudonyms. Pass a secret salt for any data that will be shared."""
    output_path = f"{create_scratch_folder(spark, 'shared')}/panel.parquet"
    return preparation.run_pseudonymization(
        spark, inputs.path(data_dir, "employee_months"), output_path, salt
    ).table
