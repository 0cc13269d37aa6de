"""Forecast errors and leaderboards.

Forecasts are clipped at 0 before they are scored. Actual cost is the observed counts at list prices, not the
recorded spend, since counts are what is forecast. Windows without a partition see one row per model.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, one_of, project, unfold
from panelcast.functions.numeric import cost, non_negative, percent_or_zero
from panelcast.settings import BUDGET_TOLERANCE_PCT, NEURAL_MODELS, TREE_MODELS
from panelcast.sources.schemas import METRICS

FAMILIES = {"tree": TREE_MODELS, "neural": NEURAL_MODELS}

# Models are ranked by scores rounded to a millionth of a dong, so the order of summation cannot break a tie.
SCORE_DECIMALS = 6

FORECAST_COST = cost(non_negative("p44"), non_negative("p70"))
COST_ERROR = f"({FORECAST_COST} - {cost()})"

BIAS_PCT = percent_or_zero("pred_cost - actual_cost", "actual_cost")
WITHIN_TOLERANCE = f"(actual_cost > 0 AND abs({BIAS_PCT}) <= {BUDGET_TOLERANCE_PCT})"


def by_model(forecasts: DataFrame, models: Iterable[str]) -> DataFrame:
    """Each row of a table of several models once per model that forecasts it, as `model`, `p44` and `p70`."""
    records = (
        {"model": literal(name), "p44": f"{name}_p44", "p70": f"{name}_p70"}
        for name in models
    )
    return forecasts.selectExpr("*", unfold(records)).filter(
        "p44 IS NOT NULL AND p70 IS NOT NULL"
    )


def monthly_metrics(forecasts: DataFrame, *keys: str, **extra: str) -> DataFrame:
    """MAE, RMSE and WAPE of cost and MAE of each count, per value of `keys` and month."""
    return aggregate(
        project(forecasts, "*", cost_error=COST_ERROR),
        *keys,
        "month",
        n_rows="count(*)",
        mae_cost="avg(abs(cost_error))",
        rmse_cost="sqrt(avg(cost_error * cost_error))",
        wape_pct=percent_or_zero("sum(abs(cost_error))", f"greatest(sum({cost()}), 0)"),
        mae_n44=f"avg(abs({non_negative('p44')} - n44))",
        mae_n70=f"avg(abs({non_negative('p70')} - n70))",
        **extra,
    )


def mean_over_months(monthly: DataFrame, *keys: str, **extra: str) -> DataFrame:
    """The unweighted means of `monthly_metrics`: a small month counts as much as a large one."""
    means = {name: f"avg({name})" for name in METRICS}
    means["mae_cost"] = f"round(avg(mae_cost), {SCORE_DECIMALS})"
    return aggregate(
        monthly, *keys, n_months="count(*)", n_rows="sum(n_rows)", **means, **extra
    )


def leaderboard(forecasts: DataFrame, models: Iterable[str]) -> DataFrame:
    """The mean monthly metrics of each model in a table of several, ranked by cost MAE and then by name."""
    means = mean_over_months(
        monthly_metrics(by_model(forecasts, models), "model"), "model"
    )
    return project(
        means, "*", rank="row_number() OVER (ORDER BY mae_cost, model)"
    ).orderBy("rank")


def with_families(
    board: DataFrame, families: Mapping[str, Iterable[str]] = FAMILIES
) -> DataFrame:
    """Add each model's `family` to a leaderboard, and whether it is the `best_in_family`."""
    cases = " ".join(
        f"WHEN {one_of('model', models)} THEN {literal(name)}"
        for name, models in families.items()
    )
    labelled = board.selectExpr(
        "model", f"CASE {cases} END AS family", "* EXCEPT (model)"
    )
    return project(
        labelled, "*", best_in_family="rank = min(rank) OVER (PARTITION BY family)"
    )


def gain_over_baseline(board: DataFrame, baselines: Iterable[str]) -> DataFrame:
    """How much lower the cost MAE of a leaderboard's best model is than that of its best baseline.

    One row, or none unless the leaderboard has both.
    """
    is_baseline = one_of("model", baselines)
    best = aggregate(
        board,
        baseline=f"min(struct(mae_cost, model)) FILTER (WHERE {is_baseline})",
        learned=f"min(struct(mae_cost, model)) FILTER (WHERE NOT {is_baseline})",
    )
    return project(
        best.filter("baseline IS NOT NULL AND learned IS NOT NULL"),
        best_baseline="baseline.model",
        baseline_mae="baseline.mae_cost",
        best_model="learned.model",
        model_mae="learned.mae_cost",
        gain="baseline_mae - model_mae",
        gain_pct="try_divide(100 * gain, baseline_mae)",
    )


def budget_by_month(priced: DataFrame, **extra: str) -> DataFrame:
    """Per month, the summed `actual_cost` and `pred_cost` of the rows, and how far apart they are."""
    sums = {name: f"sum({name})" for name in ("actual_cost", "pred_cost")}
    return with_budget_error(
        aggregate(priced, "month", n_employees="count(actual_cost)", **sums, **extra)
    )


def with_budget_error(months: DataFrame) -> DataFrame:
    """Add how far each month's `pred_cost` is from its `actual_cost`, and whether that is tolerable."""
    return project(
        months,
        "*",
        bias="pred_cost - actual_cost",
        bias_pct=BIAS_PCT,
        within_tolerance=WITHIN_TOLERANCE,
    )
