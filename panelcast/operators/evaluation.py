"""The final forecast, its errors, and the reports on them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from panelcast.functions.expressions import aggregate, literal, named, project
from panelcast.functions.numeric import cost, non_negative, percent_or_zero
from panelcast.learners.blend_weights import fit_convex_weights
from panelcast.operators.blending import with_weighted_blend
from panelcast.operators.metrics import BIAS_PCT, COST_ERROR, FORECAST_COST, by_model
from panelcast.runtime.workspace import materialize
from panelcast.settings import HIGH_SPEND, MEDIUM_SPEND, MODELS, PANEL_KEY, TARGETS
from panelcast.sources.tables import InputError, require_columns

TOP_ROWS = 10

# The forecasts that a stored table may offer, best first, with the columns that hold each.
PREFERRED_FORECASTS = {
    "blend": ("pred_n44", "pred_n70"),
    "m3": ("m3_p44", "m3_p70"),
    "m1": ("m1_p44", "m1_p70"),
}

_SEGMENT = f"""CASE
    WHEN actual_cost = 0 THEN 'none'
    WHEN actual_cost < {MEDIUM_SPEND} THEN 'low'
    WHEN actual_cost < {HIGH_SPEND} THEN 'medium'
    ELSE 'high'
END"""


def evaluate_final_blend(aligned: DataFrame) -> DataFrame:
    """Add the walk-forward convex blend to the aligned forecasts, with its priced errors and each segment."""
    rows = materialize(aligned, "aligned")
    weights = {month: fit.weights for month, fit in fit_convex_weights(rows).items()}
    return with_errors(with_weighted_blend(rows, weights))


def with_errors(blended: DataFrame) -> DataFrame:
    """Add the priced errors of `pred_n44` and `pred_n70`, and each row's segments."""
    return project(
        blended,
        "*",
        actual_cost=cost(),
        pred_cost=cost("pred_n44", "pred_n70"),
        error_cost="pred_cost - actual_cost",
        abs_error_cost="abs(error_cost)",
        segment=_SEGMENT,
        has_au="n70 > 0",
    )


def segment_accuracy(evaluated: DataFrame) -> DataFrame:
    """Errors by how much the employee really spent, all months pooled."""
    return aggregate(
        evaluated,
        "segment",
        n_rows="count(*)",
        actual_cost="sum(actual_cost)",
        pred_cost="sum(pred_cost)",
        mae_cost="avg(abs_error_cost)",
        rmse_cost="sqrt(avg(error_cost * error_cost))",
        wape_pct=percent_or_zero("sum(abs_error_cost)", "sum(actual_cost)"),
    )


def premium_user_accuracy(evaluated: DataFrame) -> DataFrame:
    """Errors in employee-months with and without Western meals."""
    return aggregate(
        evaluated,
        "has_au",
        n_rows="count(*)",
        mae_n70="avg(abs(n70 - pred_n70))",
        mae_cost="avg(abs_error_cost)",
    )


def largest_errors(evaluated: DataFrame, n_rows: int = TOP_ROWS) -> DataFrame:
    """The employee-months that were missed by the most money, in either direction."""
    return _top(evaluated, "abs_error_cost", n_rows)


def department_accuracy(aligned: DataFrame) -> DataFrame:
    """Each model's budget error and WAPE per month, for each department and for the company."""
    departments = aggregate(
        by_model(aligned, MODELS),
        "model",
        "month",
        "department",
        n="count(*)",
        actual=f"sum({cost()})",
        forecast=f"sum({FORECAST_COST})",
        error=f"sum(abs({COST_ERROR}))",
    )
    keys = ["model", "month", "department"]
    levels = departments.groupingSets([keys, keys[:-1]], *keys).agg(
        *named(
            level="if(grouping(department) = 1, 'company', 'department')",
            n_rows="sum(n)",
            actual_cost="sum(actual)",
            pred_cost="sum(forecast)",
            error="sum(error)",
        )
    )
    return project(
        levels,
        *(
            "model",
            "month",
            "level",
            "department",
            "n_rows",
            "actual_cost",
            "pred_cost",
        ),
        bias_pct=BIAS_PCT,
        wape_pct=percent_or_zero("error", "actual_cost"),
    )


def latest_forecasts(stored: DataFrame) -> DataFrame:
    """The priced forecasts of a table's latest month, by the best model that the table has columns for.

    `actual_cost` is there only if the table has the actual counts.
    """
    require_columns(stored, PANEL_KEY, "The forecast table")
    columns = set(stored.columns)
    model = next(
        (
            name
            for name, pair in PREFERRED_FORECASTS.items()
            if columns.issuperset(pair)
        ),
        None,
    )
    if model is None:
        wanted = "; ".join(" and ".join(pair) for pair in PREFERRED_FORECASTS.values())
        raise InputError(
            f"The forecast table needs one of these pairs of columns: {wanted}"
        )
    p44, p70 = map(non_negative, PREFERRED_FORECASTS[model])
    actuals = {"actual_cost": cost()} if columns.issuperset(TARGETS) else {}
    latest = stored.filter(stored["month"] == stored.selectExpr("max(month)").scalar())
    priced = project(
        latest, *PANEL_KEY, p44=p44, p70=p70, pred_cost=cost(p44, p70), **actuals
    )
    return project(priced.dropDuplicates(list(PANEL_KEY)), "*", model=literal(model))


def latest_summary(latest: DataFrame) -> DataFrame:
    """Head count and forecast spend of `latest_forecasts`, with the total error if actuals are known."""
    measures = {
        "n_employees": "count(*)",
        "pred_cost": "sum(pred_cost)",
        "mean_pred_cost": "avg(pred_cost)",
    }
    if "actual_cost" in latest.columns:
        error = "(sum(pred_cost) - sum(actual_cost))"
        measures["actual_cost"] = "sum(actual_cost)"
        measures["error_cost"] = error
        measures["error_pct"] = (
            f"if(sum(actual_cost) > 0, 100 * {error} / sum(actual_cost), NULL)"
        )
    return aggregate(latest, "month", "model", **measures)


def highest_forecasts(latest: DataFrame, n_rows: int = TOP_ROWS) -> DataFrame:
    """The employees of `latest_forecasts` who are expected to spend the most."""
    return _top(
        latest.selectExpr(*PANEL_KEY, "p44", "p70", "pred_cost"), "pred_cost", n_rows
    )


def _top(rows: DataFrame, measure: str, n_rows: int) -> DataFrame:
    """Each partition keeps its own best rows, so only the final few are ranked together."""
    best = rows.orderBy(desc(measure), *PANEL_KEY).limit(n_rows)
    return best.selectExpr(
        f"row_number() OVER (ORDER BY {measure} DESC, employee_id, month) AS rank", "*"
    )
