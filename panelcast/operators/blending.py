"""Ensemble blending of the aligned model forecasts.

Input forecasts are not clipped; only the blended result is clipped at 0. Blend parameters for each month
are fitted on strictly earlier months.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.expressions import (
    aggregate,
    array,
    lookup_by_month,
    literal,
    project,
    struct,
    explode_records,
)
from panelcast.functions.numeric import meal_cost, row_mean, non_negative, weighted_sum
from panelcast.learners.blend_weights import fit_convex_weights, select_greedily
from panelcast.learners.linear import LinearModel, fit_ridge, with_linear_forecast
from panelcast.learners.moments import monthly_moments, training_moments
from panelcast.operators.metrics import (
    SCORE_DECIMALS,
    average_monthly_metrics,
    compute_monthly_metrics,
)
from panelcast.operators.pair_weights import PAIRS, cost_weights
from panelcast.operators.workdays import with_working_days
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.workspace import materialize
from panelcast.settings import MODELS, PANEL_KEY, TARGETS, TIE_MARGIN
from panelcast.sources.schemas import METRICS, forecast_columns
from panelcast.sources.tables import create_literal_table

STACKING_PENALTY = 10.0
ALL_MEMBERS = "all"

# Maps each equal-weight blend name to its member models.
_EQUAL_WEIGHT_BLENDS = {**{"+".join(pair): pair for pair in PAIRS}, ALL_MEMBERS: MODELS}
_CANDIDATES_SCHEMA = {
    "month": "date",
    "technique": "string",
    "members": "string",
    "weights": "array<double>",
    "weight_a": "double",
}


def compute_mean_blend(aligned: DataFrame) -> DataFrame:
    """Compute the equal-weight blend of all models, with actual cost, forecast cost and signed error per row."""
    p44, p70 = (
        non_negative(_mean_forecast_expr(MODELS, forecast_col))
        for forecast_col in TARGETS.values()
    )
    return project(
        aligned,
        *PANEL_KEY,
        p44=p44,
        p70=p70,
        actual_cost=meal_cost(),
        pred_cost=meal_cost("p44", "p70"),
        error_cost="pred_cost - actual_cost",
    )


def with_weighted_blend(
    aligned: DataFrame, weights: Mapping[date, Sequence[float]]
) -> DataFrame:
    """Add each month's model `weights` and the blended forecasts `pred_n44` and `pred_n70`."""
    blend_exprs = {
        f"pred_{target}": _weighted_forecast_expr(forecast_col)
        for target, forecast_col in TARGETS.items()
    }
    return project(
        project(aligned, "*", weights=lookup_by_month("month", weights)),
        "*",
        **blend_exprs,
    )


def compute_bias_corrected_blend(aligned: DataFrame, holidays: DataFrame) -> DataFrame:
    """Subtract the mean historical error from the equal-weight blend and clip to [0, working days in the month]."""
    mean_exprs = {
        "raw44": _mean_forecast_expr(MODELS, "p44"),
        "raw70": _mean_forecast_expr(MODELS, "p70"),
    }
    mean_blend = materialize(
        project(aligned, *PANEL_KEY, *TARGETS, **mean_exprs), "mean-blend"
    )
    monthly = aggregate(
        mean_blend,
        "month",
        n="count(*)",
        excess44="sum(raw44 - n44)",
        excess70="sum(raw70 - n70)",
    )
    prior_window = (
        "OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    corrections = project(
        with_working_days(monthly, holidays),
        "month",
        "working_days",
        bias44=f"coalesce(sum(excess44) {prior_window} / sum(n) {prior_window}, 0D)",
        bias70=f"coalesce(sum(excess70) {prior_window} / sum(n) {prior_window}, 0D)",
    )
    # Safe to broadcast: `corrections` has one row per calendar month.
    return project(
        mean_blend.join(broadcast(corrections), "month"),
        *PANEL_KEY,
        "working_days",
        "bias44",
        "bias70",
        p44=f"least({non_negative('raw44 - bias44')}, working_days)",
        p70=f"least({non_negative('raw70 - bias70')}, working_days)",
        pred_cost=meal_cost("p44", "p70"),
    )


def compute_stacked_blend(
    aligned: DataFrame, penalty: float = STACKING_PENALTY
) -> DataFrame:
    """Stack the model forecasts with one ridge regression per target, using their mean for the first month."""
    df = materialize(aligned, "aligned")
    moments_by_month = monthly_moments(df, [*forecast_columns(MODELS), *TARGETS])
    folds = training_moments(moments_by_month, moments_by_month)
    mean_model = LinearModel(0.0, [1 / len(MODELS)] * len(MODELS))
    for target, forecast_col in TARGETS.items():
        input_cols = [f"{model}_{forecast_col}" for model in MODELS]
        fitted = {
            month: fit_ridge(moments, input_cols, target, penalty)
            for month, moments in folds.items()
        }
        df = with_linear_forecast(
            df,
            f"stacked_{forecast_col}",
            input_cols,
            dict.fromkeys(moments_by_month, mean_model) | fitted,
        )
    p44 = non_negative("stacked_p44")
    p70 = non_negative("stacked_p70")
    return project(
        df, *PANEL_KEY, *TARGETS, p44=p44, p70=p70, pred_cost=meal_cost(p44, p70)
    )


def convex_weights(aligned: DataFrame) -> DataFrame:
    """Return each month's final blend weights, `w1` to `w5`, and their cost MAE on prior months."""
    fits = fit_convex_weights(materialize(aligned, "aligned"))
    weight_fields = {f"w{i}": "double" for i in range(1, len(MODELS) + 1)}
    return create_literal_table(
        aligned.sparkSession,
        (
            (month, *fit.weights, fit.n_prior_rows, fit.prior_mae)
            for month, fit in fits.items()
        ),
        {
            "month": "date",
            **weight_fields,
            "n_prior_rows": "bigint",
            "prior_mae": "double",
        },
    )


def run_greedy_selection(aligned: DataFrame) -> DataFrame:
    """Run greedy forward selection and return the added model and resulting cost MAE per month and step."""
    selections_by_month = select_greedily(materialize(aligned, "aligned"))
    steps = (
        (month, step, selection.model, selection.prior_mae)
        for month, selections in selections_by_month.items()
        for step, selection in enumerate(selections, start=1)
    )
    schema = {"month": "date", "step": "int", "model": "string", "prior_mae": "double"}
    return create_literal_table(aligned.sparkSession, steps, schema)


def build_blend_candidates(aligned: DataFrame) -> DataFrame:
    """Build monthly equal and fitted `weights` for each pair and for all models. Expects materialized input."""
    spark = aligned.sparkSession
    pair_fits, convex_fits = run_concurrently(
        spark, [cost_weights(aligned).collect, partial(fit_convex_weights, aligned)]
    )
    candidates = []
    for month, fit in convex_fits.items():
        candidates.append((month, "all_convex", ALL_MEMBERS, fit.weights, None))
        for name, members in _EQUAL_WEIGHT_BLENDS.items():
            technique = "all_mean" if name == ALL_MEMBERS else "pair_mean"
            candidates.append(
                (
                    month,
                    technique,
                    name,
                    _to_weight_vector(dict.fromkeys(members, 1 / len(members))),
                    None,
                )
            )
    for fit in pair_fits:
        weights = {fit.model_a: fit.weight_a, fit.model_b: 1 - fit.weight_a}
        candidates.append(
            (
                fit.month,
                "pair_weighted",
                "+".join(weights),
                _to_weight_vector(weights),
                fit.weight_a,
            )
        )
    return create_literal_table(spark, candidates, _CANDIDATES_SCHEMA)


def with_blends(aligned: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join to the output of `build_blend_candidates` on month and add each blend's forecasts as `p44` and `p70`."""
    # Safe to broadcast: the number of candidates per calendar month is fixed.
    joined = aligned.join(broadcast(candidates), "month")
    return project(
        joined,
        "*",
        **{
            forecast_col: _weighted_forecast_expr(forecast_col)
            for forecast_col in TARGETS.values()
        },
    )


def build_blend_leaderboard(aligned: DataFrame) -> DataFrame:
    """Compute the mean monthly metrics of every blend from `build_blend_candidates`."""
    df = materialize(aligned, "aligned")
    monthly = compute_monthly_metrics(
        with_blends(df, build_blend_candidates(df)), "technique", "members", "weight_a"
    )
    mean_metrics = average_monthly_metrics(
        monthly, "technique", "members", weight_a="avg(weight_a)"
    )
    return mean_metrics.selectExpr("technique", "members", *METRICS, "weight_a")


def rank_pair_blends(leaderboard: DataFrame) -> DataFrame:
    """Return the two-model blends from `build_blend_leaderboard`, sorted by ascending cost MAE."""
    return leaderboard.filter(f"members != {literal(ALL_MEMBERS)}").orderBy(
        "mae_cost", "technique", "members"
    )


def count_winning_months(aligned: DataFrame) -> DataFrame:
    """Count the months in which each equal-weight blend outperforms the best single model."""
    candidates = {**{model: (model,) for model in MODELS}, **_EQUAL_WEIGHT_BLENDS}
    forecasts_expr = explode_records(
        {
            "entrant": literal(i),
            "p44": _mean_forecast_expr(members, "p44"),
            "p70": _mean_forecast_expr(members, "p70"),
        }
        for i, members in enumerate(candidates.values())
    )
    # This aggregation leaves one row per candidate and calendar month, so the windows below are small.
    monthly = compute_monthly_metrics(
        aligned.selectExpr("month", *TARGETS, forecasts_expr), "entrant"
    )
    scored = project(
        monthly,
        "month",
        "mae_cost",
        members=f"{array(map(literal, candidates))}[entrant]",
        is_single=f"entrant < {len(MODELS)}",
        score=f"round(avg(mae_cost) OVER (PARTITION BY entrant), {SCORE_DECIMALS})",
    )
    best_model_expr = "min(if(is_single, struct(score, members, mae_cost), NULL)) OVER (PARTITION BY month)"
    return aggregate(
        project(scored, "*", best=best_model_expr).filter("NOT is_single"),
        "members",
        mae_cost="max(score)",
        best_model="max(best.members)",
        best_model_mae="max(best.score)",
        n_months="count(*)",
        months_won=f"count_if(mae_cost < best.mae_cost * (1 - {literal(TIE_MARGIN)}))",
    )


def error_correlation(aligned: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of signed cost errors per model pair; null if either error is constant."""
    error_exprs = {
        m: f"{meal_cost(non_negative(f'{m}_p44'), non_negative(f'{m}_p70'))} - {meal_cost()}"
        for m in MODELS
    }

    def build_correlation_struct(a: str, b: str) -> str:
        pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({a}) * stddev_pop({b}))"
        correlation = (
            f"if(min({a}) < max({a}) AND min({b}) < max({b}), {pearson}, NULL)"
        )
        return struct(
            model_a=literal(a),
            model_b=literal(b),
            n_rows="count(*)",
            correlation=correlation,
        )

    pairs_expr = array(build_correlation_struct(a, b) for a, b in PAIRS)
    return aggregate(project(aligned, **error_exprs), pairs=pairs_expr).selectExpr(
        "inline(pairs)"
    )


def _mean_forecast_expr(models: Sequence[str], forecast_col: str) -> str:
    return row_mean(f"{model}_{forecast_col}" for model in models)


def _weighted_forecast_expr(forecast_col: str) -> str:
    return non_negative(
        weighted_sum("weights", (f"{model}_{forecast_col}" for model in MODELS))
    )


def _to_weight_vector(weights_by_model: Mapping[str, float]) -> list[float]:
    return [weights_by_model.get(model, 0.0) for model in MODELS]
