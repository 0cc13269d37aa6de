"""Numeric expressions for counts, monetary amounts and forecasts."""

from collections.abc import Iterable

from panelcast.settings import PREMIUM_PRICE, STANDARD_PRICE

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"


def meal_cost(standard_count: str = "n44", premium_count: str = "n70") -> str:
    """Compute the total cost of standard and premium meals at list prices."""
    return (
        f"({STANDARD_PRICE} * ({standard_count}) + {PREMIUM_PRICE} * ({premium_count}))"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def percent_or_zero(part: str, total: str) -> str:
    """Compute `part` as a percentage of `total`, returning 0 if `total` is 0."""
    return ratio_or_zero(f"100D * ({part})", total)


def non_negative(value: str) -> str:
    """Clip `value` to a minimum of 0. Null also becomes 0, so filter out missing forecasts first."""
    return f"greatest({value}, 0D)"


def is_finite(value: str) -> str:
    """Check whether a double is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return f"abs({value}) < double('infinity')"


def row_mean(columns: Iterable[str]) -> str:
    """Compute the row-wise mean of `columns`."""
    columns = list(columns)
    return f"(({' + '.join(columns)}) / {len(columns)})"


def weighted_sum(weights: str, columns: Iterable[str]) -> str:
    """Compute the row-wise dot product of the `weights` array and `columns`."""
    terms = (f"{weights}[{index}] * {column}" for index, column in enumerate(columns))
    return f"({' + '.join(terms)})"
