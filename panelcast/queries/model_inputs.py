"""Point-in-time features, backtest folds and per-fold scaled model inputs."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import features, folds
from panelcast.plans import preparation
from panelcast.plans.full_run import RunFolder
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder
from panelcast.settings import PANEL_KEY, TEST_MONTHS
from panelcast.sources import schemas


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job: build both labels and 29 point-in-time features for each row with three prior rows."""
    run_folder = RunFolder(create_scratch_folder(spark, "features"))
    panel_path = inputs.path(data_dir, "employee_months")
    holidays_path = inputs.path(data_dir, "company_holidays")
    return preparation.run_features(
        spark, panel_path, run_folder.features, holidays_path
    ).table


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three lags of the five measures for each employee-month."""
    return _load_lagged_totals(spark, data_dir).selectExpr(
        *PANEL_KEY, *schemas.LAG_FEATURES
    )


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, standard deviations and the mean Western share over each employee's previous three months."""
    return features.with_rolling_features(
        _load_lagged_totals(spark, data_dir)
    ).selectExpr(*PANEL_KEY, *schemas.ROLLING_FEATURES)


def attendance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute working days, tenure, momentum, attendance and Western ratio for each employee-month."""
    features_df = features.with_attendance_features(
        _load_lagged_totals(spark, data_dir), inputs.load_holidays(spark, data_dir)
    )
    return features_df.selectExpr(*PANEL_KEY, *schemas.ATTENDANCE_FEATURES)


def department_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each row's department as its mean meal counts, using only earlier months to avoid leakage."""
    totals_df = inputs.load_monthly_totals(spark, data_dir)
    encoded_df = features.with_department_encoding(totals_df, totals_df)
    return encoded_df.selectExpr(*PANEL_KEY, "department", *schemas.DEPARTMENT_FEATURES)


def checkin_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread of each employee's check-in times over the previous three months."""
    return features.checkin_hour_features(inputs.meals(spark, data_dir))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/test split of each backtest fold, for the baselines and for the learned models."""
    return folds.build_cohort_folds(
        inputs.load_monthly_totals(spark, data_dir), TEST_MONTHS
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all model features within each fold using that fold's training statistics."""
    return folds.standardize(inputs.load_training_table(spark, data_dir), TEST_MONTHS)


def lag_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's history as three time steps of five channels, both raw and scaled per fold."""
    return folds.build_lag_sequences(
        _load_lagged_totals(spark, data_dir).filter(features.HAS_FULL_HISTORY),
        TEST_MONTHS,
    )


def _load_lagged_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_lags(inputs.load_monthly_totals(spark, data_dir))
