"""Descriptive statistics of meal consumption by employee group, meal type and time.

Functions take `meals` (the cleaned log), `days` (the daily rollup or the grid) or `activity` (see
`panelcast.operators.monthly`). Unpartitioned windows only run over a few pre-aggregated rows.
"""

from pyspark.sql import DataFrame

from panelcast.functions.dates import (
    truncate_to_day,
    truncate_to_hour,
    truncate_to_month,
    calendar_months_between,
    count_weekday_occurrences,
)
from panelcast.functions.expressions import (
    aggregate,
    array,
    literal,
    project,
    struct,
    explode_records,
)
from panelcast.functions.numeric import MONEY_TOTAL_TYPE
from panelcast.operators.daily import TYPE_COUNTS
from panelcast.settings import MEAL_TYPES, UNKNOWN_SHIFT

SHORT_TENURE_DAYS = 90

_SHIFT_EXPR = f"coalesce(shift, {literal(UNKNOWN_SHIFT)}) AS shift"
_WEEKDAYS = range(7)
_SUNDAY_MEALS_EXPR = f"count_if(weekday({truncate_to_day('checkin_time')}) = 6)"


def build_overview(activity: DataFrame) -> DataFrame:
    """Summarise the log's size, date range, check-in rate and total spend in one row."""
    return aggregate(
        _aggregate_by_employee(activity),
        n_employees="count(*)",
        first_date="min(first_day)",
        last_date="max(last_day)",
        n_grid_rows="coalesce(sum(calendar_days), 0)",
        checkin_rate="sum(days_with_meal) / sum(calendar_days)",
        n_meals="coalesce(sum(n_meals), 0)",
        total_spend=f"CAST(coalesce(sum(total_amount), 0) AS {MONEY_TOTAL_TYPE})",
    )


def stage_summary(days: DataFrame) -> DataFrame:
    """Summarise the daily, grid and monthly stages in a single pass over `days`."""
    employee_months = aggregate(
        days.filter("n_meals > 0").repartition("employee_id"),
        "employee_id",
        f"{truncate_to_month('date')} AS month",
        n_meals="sum(n_meals)",
        meal_days="count(*)",
        multi_days="count_if(n_meals > 1)",
        first_day="min(date)",
        last_day="max(date)",
        in_panel="bool_or(department IS NOT NULL)",
    )
    employee_stats = aggregate(
        employee_months,
        "employee_id",
        meal_months="count(*)",
        multi_months="count_if(n_meals > 1)",
        meal_days="sum(meal_days)",
        multi_days="sum(multi_days)",
        first_day="min(first_day)",
        last_day="max(last_day)",
        in_panel="bool_or(in_panel)",
    )
    span_days = "datediff(last_day, first_day) + 1"
    span_months = f"{calendar_months_between('last_day', 'first_day')} + 1"
    stages_expr = array(
        [
            _stage_summary_expr("daily", "meal_days", "meal_days", "multi_days"),
            _stage_summary_expr("grid", span_days, "meal_days", "multi_days"),
            _stage_summary_expr(
                "monthly", span_months, "meal_months", "multi_months", monthly=True
            ),
        ]
    )
    return aggregate(employee_stats, stages=stages_expr).selectExpr("inline(stages)")


def compute_weekday_rates(days: DataFrame) -> DataFrame:
    """Compute the check-in rate per weekday (Monday is 0) over the employees' active date ranges."""
    weekday_aggs = {}
    for day in _WEEKDAYS:
        weekday_aggs[f"days_{day}"] = count_weekday_occurrences(
            day, "min(date)", "max(date)"
        )
        weekday_aggs[f"eaten_{day}"] = (
            f"count_if(weekday(date) = {day} AND n_meals > 0)"
        )
        weekday_aggs[f"meals_{day}"] = f"sum(if(weekday(date) = {day}, n_meals, 0))"
    employee_stats = aggregate(days, "employee_id", **weekday_aggs)
    totals = aggregate(
        employee_stats, **{name: f"coalesce(sum({name}), 0)" for name in weekday_aggs}
    )
    return totals.selectExpr(
        explode_records(
            {
                "weekday": literal(day),
                "n_days": f"days_{day}",
                "n_checkin_days": f"eaten_{day}",
                "n_meals": f"meals_{day}",
                "checkin_rate": f"try_divide(eaten_{day}, days_{day})",
            }
            for day in _WEEKDAYS
        )
    )


def count_sunday_meals(meals: DataFrame) -> DataFrame:
    """Return the number of Sunday meals as a single row."""
    return aggregate(meals, n_sunday_meals=_SUNDAY_MEALS_EXPR)


def count_price_mismatches(meals: DataFrame) -> DataFrame:
    """Return the count and share of meals not charged at list price as a single row."""
    return aggregate(
        meals,
        n_meals="count(*)",
        n_mismatches="count_if(price_mismatch)",
        mismatch_share="avg(int(price_mismatch))",
    )


def get_first_price_mismatches(meals: DataFrame, n_rows: int = 5) -> DataFrame:
    """Return the first `n_rows` meals not charged at list price, in log order."""
    mismatches = meals.filter("price_mismatch").selectExpr(
        "row_seq", "employee_id", "checkin_time", "meal_type", "amount"
    )
    return mismatches.orderBy("row_seq").limit(n_rows)


def compute_meal_type_mix(meals: DataFrame) -> DataFrame:
    """Compute each meal type's overall share and its minimum and maximum share across departments."""
    department_counts = aggregate(meals, "department", total="count(*)", **TYPE_COUNTS)
    unpivoted_counts = department_counts.selectExpr(
        "department",
        "total",
        explode_records(
            {"meal_type": literal(meal_type), "n": f"n_{meal_type}"}
            for meal_type in MEAL_TYPES
        ),
    )
    department_share = "if(department IS NULL, NULL, n / total)"
    return aggregate(
        unpivoted_counts,
        "meal_type",
        n_meals="sum(n)",
        share="sum(n) / sum(total)",
        min_department_share=f"min({department_share})",
        max_department_share=f"max({department_share})",
    ).filter("n_meals > 0")


def compute_department_meal_mix(meals: DataFrame) -> DataFrame:
    """Compute the count and share of each meal type per department."""
    share_exprs = {
        f"{meal_type}_share": f"{TYPE_COUNTS[f'n_{meal_type}']} / count(*)"
        for meal_type in MEAL_TYPES
    }
    return aggregate(
        meals.filter("department IS NOT NULL"),
        "department",
        **TYPE_COUNTS,
        **share_exprs,
    )


def profile_departments(meals: DataFrame) -> DataFrame:
    """Compute diner, meal and Sunday meal counts and the Western meal share per department, including null."""
    return aggregate(
        meals,
        "department",
        n_employees="count(DISTINCT employee_id)",
        n_meals="count(*)",
        au_share=f"{TYPE_COUNTS['n_au']} / count(*)",
        n_sunday_meals=_SUNDAY_MEALS_EXPR,
    )


def count_meals_by_shift_and_hour(meals: DataFrame) -> DataFrame:
    """Count meals per shift and hour of day, zero-filling hours with no meals."""
    hourly_counts = aggregate(
        meals, _SHIFT_EXPR, "hour(checkin_time) AS hour", n="count(*)"
    )
    shift_counts = aggregate(
        hourly_counts,
        "shift",
        by_hour="map_from_entries(collect_list(struct(hour, n)))",
        shift_meals="sum(n)",
    )
    shift_hours = project(shift_counts, "*", hour="explode(sequence(0, 23))")
    return shift_hours.selectExpr(
        "shift", "hour", "coalesce(by_hour[hour], 0) AS n_meals", "shift_meals"
    )


def hourly_demand(meals: DataFrame) -> DataFrame:
    """Count meals per hourly bucket and shift, in total and by price tier."""
    return aggregate(
        meals,
        f"{truncate_to_hour('checkin_time')} AS hour_start",
        _SHIFT_EXPR,
        n_meals="count(*)",
        n44=f"count(*) - {TYPE_COUNTS['n_au']}",
        n70=TYPE_COUNTS["n_au"],
    )


def daily_portions(meals: DataFrame) -> DataFrame:
    """Aggregate meal counts and revenue by date and meal type."""
    return aggregate(
        meals,
        f"{truncate_to_day('checkin_time')} AS date",
        "meal_type",
        n_meals="count(*)",
        total_amount=f"CAST(sum(amount) AS {MONEY_TOTAL_TYPE})",
    )


def compute_company_monthly_spend(activity: DataFrame) -> DataFrame:
    """Aggregate active employees, meals and spend by month, and flag months the log covers to their last day."""
    company_totals = aggregate(
        activity,
        "month",
        n_employees="count(*)",
        n_meals="sum(n_meals)",
        total_amount=f"CAST(sum(total_amount) AS {MONEY_TOTAL_TYPE})",
        last_seen="max(last_day)",
    )
    return project(
        company_totals,
        "* EXCEPT (last_seen)",
        is_complete="last_day(month) <= max(last_seen) OVER ()",
    )


def tenure_cohorts(
    activity: DataFrame, threshold_days: int = SHORT_TENURE_DAYS
) -> DataFrame:
    """Compare employees whose first and last meals are less than `threshold_days` apart with all others."""
    is_short_tenure = f"datediff(last_day, first_day) < {threshold_days}"

    def cohort_summary_expr(name: str, condition: str) -> str:
        n_employees = f"count_if({condition})"
        n_days = f"sum(calendar_days) FILTER (WHERE {condition})"
        return struct(
            cohort=literal(name),
            n_employees=n_employees,
            share=f"try_divide({n_employees}, count(*))",
            n_days=f"coalesce({n_days}, 0)",
            checkin_rate=f"sum(days_with_meal) FILTER (WHERE {condition}) / {n_days}",
        )

    cohorts_expr = array(
        [
            cohort_summary_expr("short", is_short_tenure),
            cohort_summary_expr("long", f"NOT {is_short_tenure}"),
        ]
    )
    return aggregate(_aggregate_by_employee(activity), cohorts=cohorts_expr).selectExpr(
        "inline(cohorts)"
    )


def _aggregate_by_employee(activity: DataFrame) -> DataFrame:
    sum_exprs = {
        name: f"sum({name})"
        for name in ("calendar_days", "days_with_meal", "n_meals", "total_amount")
    }
    return aggregate(
        activity,
        "employee_id",
        first_day="min(first_day)",
        last_day="max(last_day)",
        **sum_exprs,
    )


def _stage_summary_expr(
    name: str,
    rows_expr: str,
    meal_rows_expr: str,
    multi_meal_rows_expr: str,
    monthly: bool = False,
) -> str:
    """Build a stage's summary struct from expressions giving each employee's row counts in that stage."""
    filter_clause = "FILTER (WHERE in_panel)" if monthly else ""
    first_date = f"min(first_day) {filter_clause}"
    last_date = f"max(last_day) {filter_clause}"
    n_rows = f"sum({rows_expr}) {filter_clause}"
    n_multi_meal = f"sum({multi_meal_rows_expr}) {filter_clause}"
    return struct(
        stage=literal(name),
        n_rows=f"coalesce({n_rows}, 0)",
        n_employees=f"count(*) {filter_clause}",
        first_date=truncate_to_month(first_date) if monthly else first_date,
        last_date=truncate_to_month(last_date) if monthly else last_date,
        checkin_rate=f"sum({meal_rows_expr}) {filter_clause} / {n_rows}",
        n_multi_meal=f"coalesce({n_multi_meal}, 0)",
        multi_meal_share=f"{n_multi_meal} / {n_rows}",
    )
