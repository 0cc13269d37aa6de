"""Historical department-level rates computed from prior months."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.expressions import aggregate, project
from panelcast.operators.skew import join_group_stats

_PRIOR_MONTHS_WINDOW = "ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def compute_historical_rates(
    history: DataFrame, amounts: Mapping[str, str], exposure: str = "1"
) -> DataFrame:
    """Compute each amount per unit of exposure by department and month, using strictly earlier months.

    With the default exposure, the rates are per-row means. A department with no prior exposure falls back to the
    company-wide rates (0 if the company has none either) and is flagged with `used_fallback`. `has_history` is
    false in the first month. The running sums operate on monthly aggregates, never on individual rows.
    """
    measures = {"exposure": exposure, **amounts}
    sum_exprs = {name: f"sum({expr})" for name, expr in measures.items()}
    monthly = aggregate(
        history, "department", "month", **sum_exprs, group_rows="sum(1)"
    )
    department_totals = project(
        monthly,
        "department",
        "month",
        "group_rows",
        **{
            f"own_{name}": f"sum({name}) OVER (PARTITION BY department {_PRIOR_MONTHS_WINDOW})"
            for name in measures
        },
    )
    company_totals = project(
        aggregate(monthly, "month", **{name: f"sum({name})" for name in measures}),
        "month",
        **{
            f"all_{name}": f"sum({name}) OVER ({_PRIOR_MONTHS_WINDOW})"
            for name in measures
        },
    )
    rate_exprs = {
        name: f"coalesce(try_divide(own_{name}, own_exposure), try_divide(all_{name}, all_exposure), 0D)"
        for name in amounts
    }
    # Safe to broadcast: `company_totals` has one row per calendar month.
    return project(
        department_totals.join(broadcast(company_totals), "month"),
        "department",
        "month",
        "group_rows",
        **rate_exprs,
        used_fallback="coalesce(own_exposure, 0) = 0",
        has_history="all_exposure IS NOT NULL",
    )


def with_rates(df: DataFrame, rates: DataFrame, *rate_cols: str) -> DataFrame:
    """Join `rate_cols` from `rates` to `df` on department and month, dropping unmatched rows."""
    stats = rates.selectExpr("department", "month", "group_rows", *rate_cols)
    return join_group_stats(df, stats, ["department", "month"], spread_by="employee_id")
