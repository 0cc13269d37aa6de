"""Window operations over each employee's daily or monthly history.

Inputs are always pre-aggregated by day or month. Each window partition is therefore bounded by the number of
calendar periods, even for a hot key such as a shared card with a third of all swipes.
"""

from collections.abc import Collection, Iterable
from typing import Literal

from pyspark.sql import DataFrame

from panelcast.functions.dates import calendar_months_between
from panelcast.functions.expressions import project
from panelcast.sources.schemas import LAG_STEPS

Period = Literal["date", "month"]


def history_window(period: Period = "month", frame: str = "") -> str:
    """Build a window clause partitioned by employee and ordered by `period`."""
    return f"OVER (PARTITION BY employee_id ORDER BY {period} {frame})"


def full_history_window(period: Period = "month") -> str:
    """Build a window clause with an unbounded frame that shares its sort with `history_window`."""
    return history_window(
        period, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )


def lag_exprs(measures: Iterable[str]) -> dict[str, str]:
    """Build `<measure>_lag_<k>` expressions for each measure over the employee's three previous rows."""
    return {
        f"{measure}_lag_{step}": f"lag({measure}, {step}) {history_window()}"
        for measure in measures
        for step in LAG_STEPS
    }


def tenure_months() -> str:
    """Build an expression for the number of calendar months since the employee's first month."""
    first_month = f"first(month) {history_window(frame='ROWS UNBOUNDED PRECEDING')}"
    return f"bigint({calendar_months_between('month', first_month)})"


def fill_gaps(
    df: DataFrame, period: Period, zero_fill_columns: Collection[str]
) -> DataFrame:
    """Add rows for the missing periods between each employee's first and last row.

    Each row is exploded to fill the gap after it, which avoids a calendar table join. New rows have 0 in
    `zero_fill_columns`; the other columns are forward-filled.
    """
    next_period = f"lead({period}) {history_window(period)}"
    if period == "date":
        periods_to_next = f"datediff({next_period}, date)"
        shifted_period = "date_add(date, step)"
    else:
        periods_to_next = calendar_months_between(next_period, "month")
        shifted_period = "add_months(month, step)"
    with_gaps = project(df, "*", gap=f"coalesce({periods_to_next} - 1, 0)")
    exploded = project(with_gaps, "*", step="explode(sequence(0, gap))")
    column_exprs = {
        name: f"if(step = 0, {name}, 0)" if name in zero_fill_columns else name
        for name in df.columns
    }
    return project(exploded, **{**column_exprs, period: shifted_period})
