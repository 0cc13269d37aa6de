"""Monthly means and covariances.

Moments can be merged across months, so a single table scan covers every expanding window, target and penalty.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby
from operator import add, attrgetter

import numpy as np
from pyspark.sql import DataFrame, Row

from panelcast.functions.expressions import aggregate, array, project

# Added to the standard deviation to avoid division by zero when scaling constant columns.
SCALING_EPSILON = 1e-6


@dataclass(frozen=True)
class Moments:
    """Row count, column means and scatter matrix (summed products of deviations) for a set of rows."""

    columns: tuple[str, ...]
    count: int
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        mean = self.mean + delta * (other.count / count)
        return Moments(
            self.columns, count, mean, self.scatter + other.scatter + between_scatter
        )

    @property
    def scale(self) -> np.ndarray:
        """Per-column divisor for standardisation: the population standard deviation plus `SCALING_EPSILON`."""
        return np.sqrt(np.diag(self.scatter) / self.count) + SCALING_EPSILON

    def select(self, columns: Iterable[str]) -> "Moments":
        """Return the moments for a subset of the columns, in the given order."""
        columns = tuple(columns)
        indices = [self.columns.index(name) for name in columns]
        return Moments(
            columns,
            self.count,
            self.mean[indices],
            self.scatter[np.ix_(indices, indices)],
        )


def monthly_moments(
    df: DataFrame, columns: Sequence[str], covariances: bool = True
) -> dict[date, Moments]:
    """Compute the moments of `columns` for each `month`. The columns must not contain nulls.

    If `covariances` is false, only the diagonal of the scatter matrix is computed.
    """
    # Unpivot to one row per column so the aggregate stays narrow enough for Spark codegen at any column count.
    numeric_df = project(df, "month", **{name: f"double({name})" for name in columns})
    summary_df = aggregate(
        numeric_df.selectExpr(
            "*", f"posexplode({array(columns)}) AS (position, value)"
        ),
        "month",
        "position",
        n="count(*)",
        low="min(value)",
        high="max(value)",
        mean="avg(value)",
        variance="var_pop(value)",
        products=(
            array(f"sum(value * {name})" for name in columns) if covariances else "NULL"
        ),
    )
    stats_by_month = groupby(sorted(summary_df.collect()), attrgetter("month"))
    return {
        month: _moments_from_summary(tuple(columns), list(stats))
        for month, stats in stats_by_month
    }


def training_moments(
    monthly: Mapping[date, Moments], test_months: Iterable[date]
) -> dict[date, Moments]:
    """Merge the moments of all months before each test month, omitting test months with no history."""
    history = {
        cutoff: [moments for month, moments in monthly.items() if month < cutoff]
        for cutoff in test_months
    }
    return {
        cutoff: reduce(add, prior_moments)
        for cutoff, prior_moments in history.items()
        if prior_moments
    }


def _moments_from_summary(columns: tuple[str, ...], stats: list[Row]) -> Moments:
    count = stats[0].n
    # Handle constant columns exactly, since scaling would amplify their rounding error a million times.
    is_varying = np.array([row.low < row.high for row in stats])
    mean = np.where(is_varying, [row.mean for row in stats], [row.low for row in stats])
    scatter = np.zeros((len(columns), len(columns)))
    if stats[0].products:
        scatter = np.array([row.products for row in stats]) - count * np.outer(
            mean, mean
        )
    np.fill_diagonal(scatter, [count * row.variance for row in stats])
    return Moments(columns, count, mean, scatter * np.outer(is_varying, is_varying))
