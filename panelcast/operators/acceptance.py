"""Data quality checks that a run must pass before its forecasts are published.

Each check returns rows of `check_name`, `subject`, `violations` and `passed` instead of raising, so one failure
never masks another. The subject's row count, `n_rows`, is computed in the same pass.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, explode_records
from panelcast.operators.metrics import WITHIN_TOLERANCE
from panelcast.settings import PANEL_KEY
from panelcast.sources.schemas import LAG_FEATURES
from panelcast.sources.tables import require_columns

# Panel columns that describe the forecast month and would cause target leakage in the feature table.
LEAKAGE_COLUMNS = ("au_share", "expected_amount", "amount_diff")

_KEY_CHECKS = {
    "not_empty": "count(*) = 0",
    "unique_keys": "coalesce(sum(copies - 1), 0)",
}


def check_keyed_table(df: DataFrame, subject: str) -> DataFrame:
    """Check that the table is non-empty and has no duplicate employee-month keys."""
    require_columns(df, PANEL_KEY, subject)
    return _evaluate_checks(
        aggregate(df, *PANEL_KEY, copies="count(*)"), subject, _KEY_CHECKS, "copies"
    )


def check_features(features_df: DataFrame, subject: str = "features") -> DataFrame:
    """Run the same checks as `check_keyed_table`, and also check for target leakage columns and null lag features."""
    require_columns(features_df, [*PANEL_KEY, *LAG_FEATURES], subject)
    has_null_lag = " OR ".join(f"{name} IS NULL" for name in LAG_FEATURES)
    key_counts_df = aggregate(
        features_df,
        *PANEL_KEY,
        copies="count(*)",
        incomplete=f"count_if({has_null_lag})",
    )
    n_leakage_cols = len(set(LEAKAGE_COLUMNS) & set(features_df.columns))
    checks = {
        **_KEY_CHECKS,
        "no_leakage": literal(n_leakage_cols),
        "lags_complete": "coalesce(sum(incomplete), 0)",
    }
    return _evaluate_checks(key_counts_df, subject, checks, "copies")


def check_leaderboard(
    leaderboard_df: DataFrame, subject: str = "leaderboard"
) -> DataFrame:
    """Check that the leaderboard is non-empty and that no cost MAE is null, NaN or negative."""
    return _evaluate_checks(
        leaderboard_df,
        subject,
        {
            "valid_metrics": _violation_count_expr(
                "mae_cost >= 0 AND NOT isnan(mae_cost)"
            )
        },
    )


def check_budget(budget_df: DataFrame, subject: str = "budget") -> DataFrame:
    """Check that the budget report is non-empty and every month has actual spend and a forecast within tolerance."""
    return _evaluate_checks(
        budget_df,
        subject,
        {"budget_tolerance": _violation_count_expr(WITHIN_TOLERANCE)},
    )


def _violation_count_expr(condition: str) -> str:
    return f"if(count(*) = 0, 1, count(*) - count_if({condition}))"


def _evaluate_checks(
    df: DataFrame,
    subject: str,
    violation_exprs: Mapping[str, str],
    row_count_expr: str = "1",
) -> DataFrame:
    agg_exprs = {
        name: f"bigint({count_expr})" for name, count_expr in violation_exprs.items()
    }
    results_expr = explode_records(
        {
            "check_name": literal(name),
            "subject": literal(subject),
            "violations": name,
            "passed": f"{name} = 0",
        }
        for name in violation_exprs
    )
    return aggregate(
        df, **agg_exprs, n_rows=f"coalesce(sum({row_count_expr}), 0)"
    ).selectExpr(results_expr, "n_rows")
