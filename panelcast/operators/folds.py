"""Expanding-window folds and per-fold feature scaling.

Each fold is identified by its test month and trains on all earlier months. Scaling is fitted on training rows only.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame

from panelcast.functions.dates import month_index_to_date, date_to_month_index
from panelcast.functions.expressions import (
    aggregate,
    array,
    lookup_by_month,
    literal,
    project,
)
from panelcast.learners.moments import Moments, monthly_moments, training_moments
from panelcast.operators.timeline import history_window
from panelcast.settings import BASELINE_START, PANEL_KEY
from panelcast.sources.schemas import (
    LAG_FEATURES,
    LAG_STEPS,
    LAGGED_MEASURES,
    MODEL_FEATURES,
)

FOLD_KEY = ("fold_month", *PANEL_KEY, "role")

# The lag columns as a sequence: one step per month, oldest first, and one channel per measure.
SEQUENCE_STEPS = [
    [f"{measure}_lag_{step}" for measure in LAGGED_MEASURES]
    for step in reversed(LAG_STEPS)
]


@dataclass(frozen=True)
class BacktestCalendar:
    """A backtest's baseline training start, validation and test months, and any incomplete month to exclude."""

    baseline_start: date
    validation_months: Sequence[date]
    test_months: Sequence[date]
    unfinished_month: date | None = None


def build_default_calendar(
    totals: DataFrame, n_validation: int = 2, n_test: int = 3
) -> BacktestCalendar:
    """Build a calendar from the first month that can have all lags to the last complete month.

    The latest month is complete if at least one employee was active for all its days. Scoring an incomplete month
    would make every forecast look too high.
    """
    is_full_by_month = dict(
        aggregate(
            totals, "month", is_full="max(calendar_days) >= day(last_day(month))"
        ).collect()
    )
    months = sorted(is_full_by_month)
    complete = [
        month for month in months if is_full_by_month[month] or month < months[-1]
    ]
    start = (
        month_index_to_date(date_to_month_index(months[0]) + len(LAG_STEPS))
        if months
        else date.min
    )
    incomplete_month = months[-1] if months != complete else None
    return BacktestCalendar(
        start,
        complete[-n_test - n_validation : -n_test],
        complete[-n_test:],
        incomplete_month,
    )


def with_folds(df: DataFrame, test_months: Sequence[date]) -> DataFrame:
    """Explode each row into the folds it belongs to, adding `fold_month` and `role` (train or test)."""
    months_expr = (
        f"CAST({array(map(literal, sorted(set(test_months))))} AS array<date>)"
    )
    fold_rows = project(df, "*", fold_month=f"explode({months_expr})").filter(
        "month <= fold_month"
    )
    return project(fold_rows, "*", role="if(month = fold_month, 'test', 'train')")


def build_cohort_folds(
    totals: DataFrame, test_months: Sequence[date], start: date = BASELINE_START
) -> DataFrame:
    """Assign folds for the baseline cohort (all rows from `start`) and the model cohort (rows with three lags)."""
    cohorts = project(
        totals,
        *PANEL_KEY,
        in_baseline_cohort=f"month >= {literal(start)}",
        in_model_cohort=f"row_number() {history_window()} > {len(LAG_STEPS)}",
    )
    fold_rows = with_folds(
        cohorts.filter("in_baseline_cohort OR in_model_cohort"), test_months
    )
    return fold_rows.selectExpr(*FOLD_KEY, "in_baseline_cohort", "in_model_cohort")


def compute_fold_moments(
    df: DataFrame,
    columns: Sequence[str],
    test_months: Sequence[date],
    covariances: bool = False,
) -> dict[date, Moments]:
    """Compute the moments of `columns` over each fold's training rows, omitting folds with no training data."""
    if not test_months:
        return {}
    # Months between consecutive test months belong to the same training sets, so aggregate them as one period.
    months = sorted(set(test_months), reverse=True)
    when_clauses = " ".join(
        f"WHEN month >= {literal(month)} THEN {literal(month)}" for month in months
    )
    training_rows = df.filter(f"month < {literal(months[0])}")
    periods = project(
        training_rows,
        *columns,
        month=f"CASE {when_clauses} ELSE {literal(date.min)} END",
    )
    return training_moments(monthly_moments(periods, columns, covariances), test_months)


def pool_channel_moments(moments: Moments) -> Moments:
    """Pool the moments of each of the five sequence channels across the three time steps."""
    return reduce(add, map(moments.select, SEQUENCE_STEPS))


def standardize(features: DataFrame, test_months: Sequence[date]) -> DataFrame:
    """Return each fold's rows with the model features standardized using that fold's training statistics."""
    fold_rows = _with_scaling_stats(
        features, compute_fold_moments(features, list(MODEL_FEATURES), test_months)
    )
    return project(
        fold_rows,
        *FOLD_KEY,
        **dict(
            zip(MODEL_FEATURES, _standardize_exprs(list(MODEL_FEATURES)), strict=True)
        ),
    )


def build_lag_sequences(lagged: DataFrame, test_months: Sequence[date]) -> DataFrame:
    """Build raw and per-channel standardized lag sequences for each fold. Input rows must have all lags."""
    moments = compute_fold_moments(lagged, list(LAG_FEATURES), test_months)
    return project(
        _with_scaling_stats(
            lagged,
            {month: pool_channel_moments(stats) for month, stats in moments.items()},
        ),
        *FOLD_KEY,
        raw_sequence=array(
            array(f"double({column})" for column in step) for step in SEQUENCE_STEPS
        ),
        scaled_sequence=array(
            array(_standardize_exprs(step)) for step in SEQUENCE_STEPS
        ),
    )


def _with_scaling_stats(df: DataFrame, moments: Mapping[date, Moments]) -> DataFrame:
    return project(
        with_folds(df, list(moments)),
        "*",
        means=lookup_by_month(
            "fold_month", {month: stats.mean for month, stats in moments.items()}
        ),
        scales=lookup_by_month(
            "fold_month", {month: stats.scale for month, stats in moments.items()}
        ),
    )


def _standardize_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"(double({column}) - means[{i}]) / scales[{i}]"
        for i, column in enumerate(columns)
    ]
