"""Detect events that affect forecast accuracy: department transfers, long absences and late-arriving data."""

from pyspark.sql import DataFrame

from panelcast.functions.dates import truncate_to_day
from panelcast.functions.expressions import aggregate, project
from panelcast.operators.timeline import history_window

LONG_ABSENCE_DAYS = 14


def department_spells(daily: DataFrame) -> DataFrame:
    """Group each employee's consecutive meal days in the same department into spells, numbered from 1.

    Spells expose the transfers that the panel hides by applying the latest department to an entire history.
    """
    flagged = project(
        daily.filter("department IS NOT NULL"),
        "*",
        has_moved=f"NOT department <=> lag(department) {history_window('date')}",
    )
    numbered = project(
        flagged, "*", spell=f"count_if(has_moved) {history_window('date')}"
    )
    agg_exprs = {
        "first_date": "min(date)",
        "last_date": "max(date)",
        "n_meals": "sum(n_meals)",
    }
    return aggregate(numbered, "employee_id", "spell", "department", **agg_exprs)


def long_absences(daily: DataFrame, min_days: int = LONG_ABSENCE_DAYS) -> DataFrame:
    """Find gaps of at least `min_days` days between an employee's meals. Open-ended absences are excluded."""
    gaps = project(
        daily,
        "employee_id",
        first_date="date_add(date, 1)",
        last_date=f"date_sub(lead(date) {history_window('date')}, 1)",
    )
    return project(gaps, "*", n_days="datediff(last_date, first_date) + 1L").filter(
        f"n_days >= {min_days}"
    )


def delivery_delays(meals: DataFrame) -> DataFrame:
    """Count meal records by days from check-in to export, with the cumulative share delivered."""
    days_late_expr = (
        f"bigint(datediff(export_date, {truncate_to_day('checkin_time')})) AS days_late"
    )
    delays = aggregate(meals, days_late_expr, n_meals="count(*)")
    # Unpartitioned windows are safe here: there is one row per distinct delay, bounded by the date range.
    return project(
        delays,
        "*",
        delivered_share="sum(n_meals) OVER (ORDER BY days_late) / sum(n_meals) OVER ()",
    )
