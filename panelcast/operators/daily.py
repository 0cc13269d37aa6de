"""Daily meal aggregates per employee and the gap-filled daily grid."""

from pyspark.sql import DataFrame

from panelcast.functions.dates import truncate_to_day
from panelcast.functions.expressions import aggregate, project
from panelcast.functions.numeric import MONEY_TYPE
from panelcast.operators.timeline import fill_gaps, full_history_window
from panelcast.operators.workdays import with_day_flags
from panelcast.settings import MEAL_TYPES

TYPE_COUNTS = {
    f"n_{meal_type}": f"count_if(meal_type = '{meal_type}')" for meal_type in MEAL_TYPES
}
MEAL_MEASURES = {
    "total_amount": f"CAST(sum(amount) AS {MONEY_TYPE})",
    "n_meals": "count(*)",
    **TYPE_COUNTS,
}


def roll_up_days(meals: DataFrame) -> DataFrame:
    """Aggregate meals by employee and day, keeping the day's last non-null department by `row_seq`."""
    return aggregate(
        meals,
        "employee_id",
        f"{truncate_to_day('checkin_time')} AS date",
        department="max_by(department, if(department IS NULL, NULL, row_seq))",
        **MEAL_MEASURES,
    )


def build_daily_grid(daily: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build one row per day from each employee's first meal to their last, with calendar flags.

    The employee's latest non-null department is applied to their entire history.
    """
    latest_department_expr = (
        f"last(department, true) {full_history_window('date')} AS department"
    )
    meal_days = daily.selectExpr(
        "employee_id", "date", latest_department_expr, *MEAL_MEASURES
    )
    grid = project(
        fill_gaps(meal_days, "date", MEAL_MEASURES), "*", has_checkin="int(n_meals > 0)"
    )
    return with_day_flags(grid, holidays)
