"""Date arithmetic that avoids timezone-aware timestamps, so results are independent of the session time zone."""

from datetime import date


def truncate_to_day(timestamp: str) -> str:
    """Truncate a local timestamp to its date."""
    return f"CAST({timestamp} AS date)"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or local timestamp to the first day of its month."""
    return f"trunc({truncate_to_day(timestamp)}, 'month')"


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a local timestamp to the hour."""
    return f"(CAST({truncate_to_day(timestamp)} AS timestamp_ntz) + make_dt_interval(0, hour({timestamp})))"


def month_index(day: str) -> str:
    """Convert a date to an integer index that increases by one each calendar month."""
    return f"(year({day}) * 12 + month({day}))"


def date_to_month_index(day: date) -> int:
    """Return the `month_index` of a Python date."""
    return day.year * 12 + day.month


def month_index_to_date(index: int) -> date:
    """Return the first day of the month with the given `month_index`."""
    return date((index - 1) // 12, (index - 1) % 12 + 1, 1)


def calendar_months_between(end_date: str, start_date: str) -> str:
    """Count the calendar months from `start_date` to `end_date`."""
    return f"({month_index(end_date)} - {month_index(start_date)})"


def is_weekend(day: str) -> str:
    """Check whether a date is a Saturday or Sunday."""
    return f"(weekday({day}) >= 5)"


def count_weekday_occurrences(weekday: int, start_date: str, end_date: str) -> str:
    """Count the occurrences of a weekday (Monday is 0) between two dates, inclusive."""
    return f"((datediff({end_date}, {start_date}) + 7 - pmod({weekday} - weekday({start_date}), 7)) div 7)"


def count_weekdays_in_month(month: str) -> str:
    """Count Mondays to Fridays in the month starting on `month`: 20 in the first four weeks, plus any after day 28."""
    extra_weekdays = (
        f"int(day(last_day({month})) > {28 + offset} AND (weekday({month}) + {offset}) % 7 < 5)"
        for offset in range(3)
    )
    return f"(20L + {' + '.join(extra_weekdays)})"
