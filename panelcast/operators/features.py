"""Point-in-time features per employee-month, using only data available before the month starts.

Lags are row-based, so missing months are skipped. All employee history features are derived from those
lags, requiring one shuffle and one sort in total.
"""

from pyspark.sql import DataFrame

from panelcast.functions.dates import truncate_to_month
from panelcast.functions.expressions import aggregate, project
from panelcast.functions.numeric import row_mean, ratio_or_zero
from panelcast.operators.departments import compute_historical_rates, with_rates
from panelcast.operators.timeline import (
    fill_gaps,
    lag_exprs,
    history_window,
    tenure_months,
)
from panelcast.operators.workdays import with_working_days
from panelcast.settings import PANEL_KEY, TARGETS
from panelcast.sources import schemas
from panelcast.sources.schemas import LAG_STEPS, LAGGED_MEASURES

# Cap on the attendance rate, which can exceed 1 because employees also eat on non-working days.
MAX_ATTENDANCE = 1.5

HAS_FULL_HISTORY = f"n44_lag_{LAG_STEPS[-1]} IS NOT NULL"

_ROLLING_MEASURES = ("n44", "n70", "total_meals")


def lag_count_expr(measure: str) -> str:
    """Return SQL for the number of non-null lags of `measure`."""
    return "({})".format(
        " + ".join(f"int({measure}_lag_{step} IS NOT NULL)" for step in LAG_STEPS)
    )


def rolling_mean_expr(measure: str) -> str:
    """Return SQL for the mean of the non-null lags of `measure`; null if there are none."""
    total = " + ".join(f"coalesce({measure}_lag_{step}, 0)" for step in LAG_STEPS)
    return f"try_divide({total}, {lag_count_expr(measure)})"


def rolling_stddev_expr(measure: str) -> str:
    """Return SQL for the sample standard deviation of the non-null lags of `measure`; 0 with fewer than two."""
    squared_diffs = " + ".join(
        f"coalesce(pow({measure}_lag_{a} - {measure}_lag_{b}, 2), 0D)"
        for a in LAG_STEPS
        for b in LAG_STEPS
        if a < b
    )
    count = lag_count_expr(measure)
    return f"sqrt({ratio_or_zero(squared_diffs, f'{count} * ({count} - 1)')})"


def mean_premium_share_expr() -> str:
    """Return SQL for the mean of the three lagged monthly premium (Western) meal shares; null if any is missing."""
    return row_mean(
        f"if(total_meals_lag_{step} = 0, 0D, try_divide(n70_lag_{step}, total_meals_lag_{step}))"
        for step in LAG_STEPS
    )


def with_lags(totals: DataFrame) -> DataFrame:
    """Add three lag columns for each of the five measures."""
    return project(totals, "*", **lag_exprs(LAGGED_MEASURES))


def with_rolling_features(lagged: DataFrame) -> DataFrame:
    """Add rolling means, standard deviations and the mean premium meal share, computed from the lags."""
    return project(
        lagged,
        "*",
        **{
            f"{measure}_mean_3m": rolling_mean_expr(measure)
            for measure in _ROLLING_MEASURES
        },
        **{
            f"{measure}_std_3m": rolling_stddev_expr(measure)
            for measure in _ROLLING_MEASURES
        },
        au_share_3m=mean_premium_share_expr(),
    )


def with_attendance_features(lagged: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add working days, tenure, meal momentum, and the previous month's attendance rate and premium meal ratio."""
    df = with_working_days(
        project(lagged, "*", tenure_months=tenure_months()), holidays
    )
    # `least` ignores nulls, so a month with meals but no working days evaluates to MAX_ATTENDANCE.
    attendance_expr = f"least(try_divide(days_with_meal_lag_1, previous_working_days), {MAX_ATTENDANCE}D)"
    return project(
        df,
        "* EXCEPT (previous_working_days)",
        meal_momentum_1_2="(total_meals_lag_1 + 1) / (total_meals_lag_2 + 1)",
        attendance_rate_lag1=f"if(days_with_meal_lag_1 > 0, {attendance_expr}, 0D)",
        au_ratio_lag1="least(coalesce(n70_lag_1 / (total_meals_lag_1 + 1e-5), 0D), 1D)",
    )


def with_department_encoding(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Target-encode each row's department using its mean counts over the prior months of `totals`."""
    department_means = compute_historical_rates(
        totals, {f"dept_enc_{target}": target for target in TARGETS}
    )
    return with_rates(df, department_means, *schemas.DEPARTMENT_FEATURES)


def build_feature_table(panel: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build the table of monthly totals and model features for rows that have all three lags.

    Rows with incomplete history are excluded but still contribute to the department encoding. Other columns of
    `panel` are dropped to prevent target leakage, since some describe the month being forecast.
    """
    totals = panel.selectExpr(*schemas.MONTHLY_TOTALS)
    employee_features = with_rolling_features(
        with_attendance_features(with_lags(totals), holidays)
    )
    return with_department_encoding(
        employee_features.filter(HAS_FULL_HISTORY), totals
    ).selectExpr(*schemas.FEATURE_TABLE)


def checkin_hour_features(meals: DataFrame) -> DataFrame:
    """Compute the check-in hour's mean and standard deviation over the prior three months, per employee-month.

    Meals are pre-aggregated into exact monthly sums of seconds, so the window never processes individual meals.
    """
    seconds_expr = (
        "hour(checkin_time) * 3600L + minute(checkin_time) * 60 + second(checkin_time)"
    )
    agg_exprs = {
        "n": "count(*)",
        "total": "sum(seconds)",
        "squares": "sum(CAST(seconds * seconds AS decimal(18,0)))",
    }
    checkins = project(
        meals,
        "employee_id",
        month=truncate_to_month("checkin_time"),
        seconds=seconds_expr,
    )
    monthly = fill_gaps(
        aggregate(checkins, *PANEL_KEY, **agg_exprs), "month", agg_exprs
    )
    window = history_window(
        frame=f"ROWS BETWEEN {len(LAG_STEPS)} PRECEDING AND 1 PRECEDING"
    )
    rolling_sums = project(
        monthly, *PANEL_KEY, **{name: f"sum({name}) {window}" for name in agg_exprs}
    )
    variance_numerator = "double(n * squares - CAST(total AS decimal(19,0)) * total)"
    return project(
        rolling_sums,
        *PANEL_KEY,
        n_meals="coalesce(n, 0)",
        hour_mean="try_divide(total, n) / 3600",
        hour_std=f"sqrt({ratio_or_zero(variance_numerator, 'double(n) * (n - 1)')}) / 3600",
    )
