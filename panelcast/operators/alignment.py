"""Join the stored forecasts of all models into one wide table."""

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, project
from panelcast.functions.numeric import is_finite
from panelcast.settings import NEURAL_MODELS, PANEL_KEY, TREE_MODELS
from panelcast.sources.schemas import forecast_columns

# Default department when the source has no `department` column.
WHOLE_COMPANY = "company"


def filter_valid_forecasts(
    forecasts_df: DataFrame, models: tuple[str, ...]
) -> DataFrame:
    """Drop rows where any forecast from `models` is null, NaN or infinite."""
    return forecasts_df.filter(" AND ".join(map(is_finite, forecast_columns(models))))


def align(tree_df: DataFrame, neural_df: DataFrame) -> DataFrame:
    """Join tree and neural forecasts, returning one row per employee-month with a valid forecast from every model.

    Both sides are deduplicated on the join key to prevent fan-out, and the join reuses that shuffle.
    """
    join_key = list(PANEL_KEY)
    deduplicated_dfs = filter_valid_forecasts(tree_df, TREE_MODELS).dropDuplicates(
        join_key
    ), filter_valid_forecasts(neural_df, NEURAL_MODELS).dropDuplicates(join_key)
    return deduplicated_dfs[0].join(deduplicated_dfs[1], join_key)


def with_department(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Add each employee-month's department from `source_df`, or null if there is no matching row."""
    if "department" in source_df.columns:
        departments_df = aggregate(source_df, *PANEL_KEY, department="max(department)")
        df = df.join(departments_df, list(PANEL_KEY), "left")
    else:
        df = project(df, "*", department=literal(WHOLE_COMPANY))
    return df.selectExpr(
        *PANEL_KEY, "department", "* EXCEPT (employee_id, month, department)"
    )
