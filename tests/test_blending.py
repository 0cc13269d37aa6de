"""Tests for blend weights, the final blend and its reports against single-machine exhaustive search."""

import numpy as np
import pandas as pd
import pytest
from panelcast.operators import evaluation, metrics
from panelcast.queries import accuracy, blends, inputs
from panelcast.settings import MODELS, TARGETS
from panelcast.sources import schemas
from panelcast.sources.tables import InputError
from tests import brute_force
from tests.brute_force import COUNTS, KEY, PRICES
from tests.support import (
    assert_same_rows,
    to_pandas,
    make_table,
    month,
    to_records,
    run_sql_as_pandas,
)

WEIGHTS = ["w1", "w2", "w3", "w4", "w5"]


@pytest.fixture(scope="module")
def usable(data_dir) -> pd.DataFrame:
    return run_sql_as_pandas(data_dir, "align_forecasts")


@pytest.fixture(scope="module")
def convex(spark, data_dir) -> pd.DataFrame:
    return to_pandas(blends.fit_convex_weights(spark, data_dir)).set_index("month")


@pytest.fixture(scope="module")
def pair_fits(spark, data_dir) -> pd.DataFrame:
    return to_pandas(blends.fit_pair_weights(spark, data_dir))


@pytest.fixture(scope="module")
def evaluated(usable, convex) -> pd.DataFrame:
    weights = convex.loc[usable.month, WEIGHTS].to_numpy()
    counts = blend_forecasts(usable, weights)
    actual_cost = usable[COUNTS] @ PRICES
    return usable.assign(
        weights=weights.tolist(),
        pred_n44=counts[:, 0],
        pred_n70=counts[:, 1],
        actual_cost=actual_cost,
        pred_cost=counts @ PRICES,
        error_cost=counts @ PRICES - actual_cost,
        abs_error_cost=(counts @ PRICES - actual_cost).abs(),
        segment=pd.cut(
            actual_cost,
            [0, 1, 300_000, 800_000, np.inf],
            right=False,
            labels=["none", "low", "medium", "high"],
        ),
        has_au=usable.n70 > 0,
    ).astype({"segment": str})


def to_forecast_array(pdf: pd.DataFrame) -> np.ndarray:
    """Return the forecasts as an array of shape (n_rows, n_models, n_targets)."""
    return (
        pdf[schemas.forecast_columns(MODELS)]
        .to_numpy()
        .reshape(len(pdf), len(MODELS), 2)
    )


def model_errors(pdf: pd.DataFrame, prices=PRICES) -> np.ndarray:
    return (to_forecast_array(pdf) - pdf[COUNTS].to_numpy()[:, None, :]) @ prices


def blend_forecasts(pdf: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return (to_forecast_array(pdf) * weights[..., None]).sum(axis=1).clip(0)


def make_pair_weight_vectors(model_a: str, model_b: str, weight_a) -> np.ndarray:
    one_hot = np.eye(len(MODELS))
    return np.outer(weight_a, one_hot[MODELS.index(model_a)]) + np.outer(
        1 - weight_a, one_hot[MODELS.index(model_b)]
    )


def monthly_weights(
    pair_fits: pd.DataFrame, model_a: str, model_b: str, pdf: pd.DataFrame
) -> np.ndarray:
    matching_fits = pair_fits[
        (pair_fits.model_a == model_a) & (pair_fits.model_b == model_b)
    ]
    return matching_fits.set_index("month").weight_a[pdf.month].to_numpy()


def assert_best_pair_weight(fit, prior_pdf: pd.DataFrame, prices) -> None:
    assert fit.n_prior_rows == len(prior_pdf)
    if prior_pdf.empty:
        assert fit.weight_a == 0.5 and pd.isna(fit.prior_mae)
        return
    errors_a, errors_b = model_errors(prior_pdf, prices).T[
        [MODELS.index(fit.model_a), MODELS.index(fit.model_b)]
    ]
    low, high = brute_force.find_optimal_weight_range(errors_a, errors_b)
    assert (
        fit.weight_a == 0.5
        if np.array_equal(errors_a, errors_b)
        else low - 1e-4 <= fit.weight_a <= high + 1e-4
    )
    assert fit.prior_mae == pytest.approx(
        np.abs(fit.weight_a * errors_a + (1 - fit.weight_a) * errors_b).mean(), rel=1e-9
    )


def test_convex_weights_minimize_prior_mae(usable, convex):
    rng = np.random.default_rng(0)
    assert set(convex.index) == set(usable.month)
    for fitted_month, fit in convex.iterrows():
        errors = model_errors(usable[usable.month < fitted_month])
        weights = fit[WEIGHTS].to_numpy()
        assert fit.n_prior_rows == len(errors)
        if not len(errors):
            assert set(weights) == {0.2} and pd.isna(fit.prior_mae)
            continue
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1, abs=1e-12)
        assert fit.prior_mae == pytest.approx(
            np.abs(errors @ weights).mean(), rel=1e-9, abs=1e-6
        )
        step_sizes = 10 ** rng.uniform(-3, 0, (20_000, 1))
        candidate_weights = (1 - step_sizes) * weights + step_sizes * rng.dirichlet(
            np.full(5, 0.3), 20_000
        )
        assert (
            fit.prior_mae
            <= np.abs(errors @ candidate_weights.T).mean(axis=0).min() * 1.0001
        )


def test_greedy_selection(spark, data_dir, usable):
    expected = []
    for fitted_month in sorted(set(usable.month))[1:]:
        errors = model_errors(usable[usable.month < fitted_month])
        error_sum = 0
        for step in range(1, 11):
            losses = np.abs((errors + error_sum) / step).mean(axis=0)
            best_index = np.flatnonzero(losses <= losses.min() * (1 + 1e-9))[0]
            error_sum = error_sum + errors[:, [best_index]]
            expected.append(
                {
                    "month": fitted_month,
                    "step": step,
                    "model": MODELS[best_index],
                    "prior_mae": losses[best_index],
                }
            )
    assert_same_rows(blends.greedy_model_selection(spark, data_dir), expected)


def test_stacked_blend(spark, data_dir, usable):
    expected = []
    for fitted_month, month_pdf in usable.groupby("month"):
        prior_pdf = usable[usable.month < fitted_month]
        counts = to_forecast_array(month_pdf).mean(axis=1)
        for index, target in enumerate(COUNTS if len(prior_pdf) else []):
            x_train = to_forecast_array(prior_pdf)[..., index]
            x_test = to_forecast_array(month_pdf)[..., index]
            counts[:, index] = brute_force.predict_ridge(
                x_train, prior_pdf[target], x_test, 10
            )
        expected.append(
            brute_force.with_forecasts(month_pdf, counts.clip(0)).assign(
                pred_cost=counts.clip(0) @ PRICES
            )
        )
    assert_same_rows(blends.stacked_blend(spark, data_dir), pd.concat(expected))


def test_final_blend_and_top_outliers(spark, data_dir, evaluated):
    assert_same_rows(accuracy.evaluate_forecasts(spark, data_dir), evaluated)
    outliers = evaluated.sort_values(
        ["abs_error_cost", *KEY], ascending=[False, True, True]
    ).head(10)
    expected = [
        {"rank": rank, **row} for rank, row in enumerate(to_records(outliers), start=1)
    ]
    assert_same_rows(accuracy.top_outliers(spark, data_dir), expected)


def test_budget_accuracy(spark, data_dir, evaluated):
    expected = []
    for month_start, month_pdf in evaluated.groupby("month"):
        actual_cost = int(month_pdf.actual_cost.sum())
        bias = month_pdf.error_cost.sum()
        expected.append(
            {
                "month": month_start,
                "n_employees": len(month_pdf),
                "actual_cost": actual_cost,
                "pred_cost": actual_cost + bias,
                "bias": bias,
                "bias_pct": 100 * bias / actual_cost if actual_cost else 0.0,
                "within_tolerance": bool(actual_cost and abs(bias) <= actual_cost / 10),
            }
        )
    assert_same_rows(accuracy.budget_accuracy(spark, data_dir), expected)


def test_segment_and_premium_user_accuracy(spark, data_dir, evaluated):
    expected_segments = [
        {
            "segment": segment,
            "n_rows": len(pdf),
            "actual_cost": int(pdf.actual_cost.sum()),
            "pred_cost": pdf.pred_cost.sum(),
            "mae_cost": pdf.abs_error_cost.mean(),
            "rmse_cost": np.sqrt((pdf.error_cost**2).mean()),
            "wape_pct": (
                0.0
                if segment == "none"
                else 100 * pdf.abs_error_cost.sum() / pdf.actual_cost.sum()
            ),
        }
        for segment, pdf in evaluated.groupby("segment")
    ]
    assert_same_rows(accuracy.segment_accuracy(spark, data_dir), expected_segments)
    groups = evaluated.assign(
        error70=(evaluated.n70 - evaluated.pred_n70).abs()
    ).groupby("has_au", as_index=False)
    expected = groups.agg(
        n_rows=("n70", "size"),
        mae_n70=("error70", "mean"),
        mae_cost=("abs_error_cost", "mean"),
    )
    assert_same_rows(accuracy.premium_user_accuracy(spark, data_dir), expected)


def test_metrics_match_hand_computed_values(spark):
    schema = {**schemas.LABELLED_KEY, "p44": "double", "p70": "double"}
    values = [(10, 0, 12, -1), (20, 2, 17, 1), (0, 0, -2, 0.5)]
    df = make_table(
        spark,
        (dict(zip(schema, (1, month("2026-01"), *row), strict=True)) for row in values),
        schema,
    )
    scores = metrics.compute_monthly_metrics(df).select(*schemas.METRICS).first()
    assert tuple(scores) == pytest.approx(
        (108_333.33, 128_806.06, 22.2603, 1.666667, 0.5), rel=1e-5
    )


def test_latest_forecasts_use_best_available_model(spark, sample_dir):
    forecasts_df = inputs.table(spark, sample_dir, "tree_forecasts")
    blended_df = forecasts_df.selectExpr("*", "1D AS pred_n44", "-1D AS pred_n70")
    summary = evaluation.summarise_latest_forecasts(
        evaluation.get_latest_forecasts(blended_df)
    ).first()
    assert (summary.model, summary.mean_pred_cost) == ("blend", 44_000)
    fallback_df = evaluation.summarise_latest_forecasts(
        evaluation.get_latest_forecasts(forecasts_df.drop("m3_p70", *TARGETS))
    )
    assert fallback_df.first().model == "m1" and "error_cost" not in fallback_df.columns
    with pytest.raises(InputError, match="m1_p44 and m1_p70"):
        evaluation.get_latest_forecasts(forecasts_df.drop("m3_p70", "m1_p44"))
    with pytest.raises(InputError, match="employee_id"):
        evaluation.get_latest_forecasts(forecasts_df.drop("employee_id"))
