"""Budget and portion forecasts, and backtests of their accuracy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from panelcast.functions.dates import truncate_to_month
from panelcast.functions.expressions import (
    aggregate,
    literal,
    to_aliased_columns,
    is_in,
    project,
    explode_records,
)
from panelcast.functions.numeric import meal_cost, non_negative, percent_or_zero
from panelcast.operators.baselines import count_history, with_ridge
from panelcast.operators.metrics import compute_monthly_budget
from panelcast.operators.monthly import TIER_COUNTS
from panelcast.operators.timeline import history_window
from panelcast.runtime.workspace import materialize
from panelcast.settings import (
    BASELINE_START,
    MEAL_PRICES,
    MEAL_TYPES,
    PANEL_KEY,
    TARGETS,
)
from panelcast.sources.schemas import LAG_STEPS

_PREVIOUS_MONTHS_WINDOW = history_window(
    frame=f"ROWS BETWEEN {len(LAG_STEPS)} PRECEDING AND 1 PRECEDING"
)
_LATEST_MONTHS_WINDOW = history_window(frame=f"ROWS {len(LAG_STEPS) - 1} PRECEDING")


def backtest_moving_average_budget(activity: DataFrame, n_months: int = 3) -> DataFrame:
    """Compare company spend with its moving-average forecast over the latest `n_months` complete months.

    Employees without a department are not forecast, but their meals still count towards the log's end date.
    """
    actual_cost_expr = (
        f"if(department IS NULL, NULL, {meal_cost(*TIER_COUNTS.values())})"
    )
    costs = project(
        project(activity, *PANEL_KEY, "last_day", actual_cost=actual_cost_expr),
        "*",
        pred_cost=f"coalesce(avg(actual_cost) {_PREVIOUS_MONTHS_WINDOW}, 0D)",
    )
    monthly_budget = project(
        compute_monthly_budget(costs, last_seen="max(last_day)"),
        "*",
        is_complete="last_day(month) <= max(last_seen) OVER ()",
    )
    latest_months = (
        monthly_budget.filter("is_complete AND n_employees > 0")
        .orderBy("month", ascending=False)
        .limit(n_months)
    )
    return latest_months.selectExpr(
        "month", "n_employees", "actual_cost", "pred_cost", "bias", "bias_pct"
    ).orderBy("month")


def build_next_month_forecast(
    monthly_totals: DataFrame, train_start: date = BASELINE_START
) -> DataFrame:
    """Forecast the next month with the ridge baseline for every employee present in the latest month."""
    next_month = monthly_totals.selectExpr("add_months(max(month), 1)").first()[0]
    forecast_months = [next_month] if next_month else []
    history = count_history(monthly_totals)
    shifted_lags = {
        f"{target}_lag_{step}": f"{target}_lag_{step - 1}" if step > 1 else target
        for target in TARGETS
        for step in LAG_STEPS
    }
    scoring_rows = project(
        history,
        "employee_id",
        "add_months(month, 1) AS month",
        "department",
        **shifted_lags,
    )
    training_rows = history.filter(f"month >= {literal(train_start)}")
    forecasts = with_ridge(
        scoring_rows.filter(is_in("month", forecast_months)),
        training_rows,
        forecast_months,
    ).filter("ridge_p44 IS NOT NULL")
    p44 = non_negative("ridge_p44")
    p70 = non_negative("ridge_p70")
    return project(
        forecasts,
        *PANEL_KEY,
        "department",
        p44=p44,
        p70=p70,
        pred_cost=meal_cost(p44, p70),
    )


def build_portion_plan(activity: DataFrame) -> DataFrame:
    """Forecast portions and revenue per meal type for the month after the last complete month.

    Each employee active in the last complete month is forecast at their three-month moving average. Results
    are rolled up to department and company level.
    """
    moving_avg_exprs = {
        meal_type: f"avg(n_{meal_type}) {_LATEST_MONTHS_WINDOW}"
        for meal_type in MEAL_TYPES
    }
    forecasts = aggregate(
        project(activity, "department", "month", "last_day", **moving_avg_exprs),
        "department",
        "add_months(month, 1) AS month",
        n="count(*)",
        last_seen="max(last_day)",
        **{meal_type: f"sum({meal_type})" for meal_type in MEAL_TYPES},
    )
    forecasts = materialize(forecasts, "portion-outlook")
    plan_month = forecasts.selectExpr(
        truncate_to_month("date_add(max(last_seen), 1)")
    ).scalar()
    department_plan = forecasts.filter("department IS NOT NULL").filter(
        forecasts["month"] == plan_month
    )
    plan_rollup = department_plan.rollup("department").agg(
        *to_aliased_columns(
            level="if(grouping(department) = 1, 'company', 'department')",
            month="max(month)",
            n_employees="sum(n)",
            **{meal_type: f"sum({meal_type})" for meal_type in MEAL_TYPES},
        )
    )
    unpivot_expr = explode_records(
        {
            "meal_type": literal(meal_type),
            "portions": meal_type,
            "revenue": f"{meal_type} * {price}",
        }
        for meal_type, price in MEAL_PRICES.items()
    )
    return plan_rollup.selectExpr("*", unpivot_expr).selectExpr(
        "level",
        "department",
        "meal_type",
        "month",
        "n_employees",
        "portions",
        "revenue",
    )


def compute_portion_accuracy(
    activity: DataFrame, test_months: Sequence[date]
) -> DataFrame:
    """Compute MAE and WAPE of the three-month moving-average portion forecast per test month and meal type."""
    moving_avg_exprs = {
        meal_type: f"coalesce(avg(n_{meal_type}) {_PREVIOUS_MONTHS_WINDOW}, 0D)"
        for meal_type in MEAL_TYPES
    }
    forecasts = project(
        activity.filter("department IS NOT NULL"), "*", **moving_avg_exprs
    ).filter(is_in("month", test_months))
    unpivot_expr = explode_records(
        {
            "meal_type": literal(meal_type),
            "actual": f"n_{meal_type}",
            "forecast": meal_type,
        }
        for meal_type in MEAL_TYPES
    )
    return aggregate(
        forecasts.selectExpr("month", unpivot_expr),
        "month",
        "meal_type",
        n_employees="count(*)",
        actual_portions="sum(actual)",
        pred_portions="sum(forecast)",
        mae="avg(abs(forecast - actual))",
        wape_pct=percent_or_zero("sum(abs(forecast - actual))", "sum(actual)"),
    )
