"""Loaders for the standard tables in a data folder, each stored as `<name>.parquet`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import alignment, cleaning, features, monthly
from panelcast.runtime.concurrency import repartition_if_small
from panelcast.runtime.splits import (
    read_with_small_splits,
    with_bounded_shuffle_partitions,
)
from panelcast.runtime.workspace import materialize
from panelcast.sources import schemas

TABLES = {
    "meal_checkins": schemas.RAW_LOG,
    "checkin_exports": schemas.EXPORT_FILES,
    "company_holidays": schemas.HOLIDAYS,
    "employee_months": schemas.MONTHLY_TOTALS,
    "tree_forecasts": schemas.TREE_FORECASTS,
    "neural_forecasts": schemas.NEURAL_FORECASTS,
    "network_units": schemas.NETWORK_UNITS,
}


def path(data_dir: str, name: str) -> str:
    """Return the Parquet path of the named table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(path(data_dir, name))


def load_raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw check-in log."""
    reader = partial(table, data_dir=data_dir, name="meal_checkins")
    return repartition_if_small(
        with_bounded_shuffle_partitions(
            read_with_small_splits(spark, reader, path(data_dir, "meal_checkins"))
        ),
        "row_seq",
    )


def load_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the company holiday calendar."""
    return table(spark, data_dir, "company_holidays")


def load_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored totals per employee and month."""
    return table(spark, data_dir, "employee_months")


def meals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the check-in log."""
    return cleaning.clean_log(load_raw_log(spark, data_dir))


def load_meals_without_department_names(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load the cleaned log with `department` reduced to true or null.

    Dropping the string values lets deduplication use hash aggregation instead of sort aggregation.
    """
    department_flag_expr = "nullif(department IS NOT NULL, false) AS department"
    return cleaning.clean_log(
        load_raw_log(spark, data_dir).selectExpr(
            "* EXCEPT (department)", department_flag_expr
        )
    )


def load_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned log and aggregate it by employee and month."""
    return monthly.activity_from_meals(meals(spark, data_dir))


def load_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from the stored monthly totals."""
    return features.build_feature_table(
        load_monthly_totals(spark, data_dir), load_holidays(spark, data_dir)
    )


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize keys, labels and features so a model can read them repeatedly without recomputation."""
    return materialize(
        load_feature_table(spark, data_dir).selectExpr(*schemas.TRAINING_TABLE),
        "features",
    )


def load_aligned_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored forecasts of all five models, aligned to one row per employee-month."""
    return alignment.align(
        table(spark, data_dir, "tree_forecasts"),
        table(spark, data_dir, "neural_forecasts"),
    )
