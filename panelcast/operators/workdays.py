"""Working-day flags and counts.

Holidays are reduced to one row per date or month before they are broadcast, so the broadcast size is bounded
by the date range regardless of duplicates in the source.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelcast.functions.dates import (
    is_weekend,
    truncate_to_month,
    count_weekdays_in_month,
)
from panelcast.functions.expressions import aggregate, project


def with_day_flags(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_weekend`, `is_public_holiday` and `is_workday` for each row's `date`."""
    joined = df.join(
        broadcast(_get_holiday_dates(holidays)), expr("date = holiday_date"), "left"
    )
    return project(
        joined,
        *df.columns,
        is_weekend=is_weekend("date"),
        is_public_holiday="holiday_date IS NOT NULL",
        is_workday=f"NOT {is_weekend('date')} AND holiday_date IS NULL",
    )


def with_working_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `working_days` for each row's full `month` and `previous_working_days` for the month before."""
    weekday_holidays = project(
        _get_holiday_dates(holidays).filter(f"NOT {is_weekend('holiday_date')}"),
        "holiday_date",
        months_later="explode(array(0, 1))",
    )
    holiday_counts = aggregate(
        weekday_holidays,
        f"add_months({truncate_to_month('holiday_date')}, months_later) AS month",
        lost="count_if(months_later = 0)",
        lost_before="count_if(months_later = 1)",
    )
    return project(
        df.join(broadcast(holiday_counts), "month", "left"),
        *df.columns,
        working_days=f"{count_weekdays_in_month('month')} - coalesce(lost, 0)",
        previous_working_days=f"{count_weekdays_in_month('add_months(month, -1)')} - coalesce(lost_before, 0)",
    )


def _get_holiday_dates(holidays: DataFrame) -> DataFrame:
    return holidays.select("holiday_date").distinct()
