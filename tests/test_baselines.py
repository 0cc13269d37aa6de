"""Tests for fitted baselines and linear models against single-machine least-squares references."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from panelcast.queries import baselines, inputs, learned_models
from panelcast.settings import TEST_MONTHS, TREE_MODELS, VALIDATION_MONTHS
from tests import brute_force
from tests.brute_force import COUNTS, FEATURES, FORECASTS, KEY, LAGS, PRICES
from tests.support import assert_same_rows, to_pandas, month, run_sql_as_pandas


def test_ridge_forecast_matches_reference(spark, data_dir):
    expected = brute_force.baseline_forecasts(data_dir, TEST_MONTHS)["ridge"]
    assert_same_rows(baselines.forecast_ridge(spark, data_dir), expected)


def test_next_month_forecast_matches_reference(spark, data_dir):
    totals = brute_force.load_lagged_totals(data_dir).fillna(0)
    train = totals[totals.month >= date(2025, 10, 1)]
    latest = totals[totals.month == totals.month.max()]
    lag_features = latest[
        ["n44", "n44_lag_1", "n44_lag_2", "n70", "n70_lag_1", "n70_lag_2"]
    ]
    counts = brute_force.predict_ridge(
        train[LAGS], train[COUNTS], lag_features, 10
    ).clip(0)
    expected = latest[[*KEY, "department"]].assign(
        month=month("2026-10"),
        p44=counts[:, 0],
        p70=counts[:, 1],
        pred_cost=counts @ PRICES,
    )
    assert_same_rows(baselines.forecast_next_month(spark, data_dir), expected)


def test_backtest_ranks_baselines_by_cost_mae(spark, data_dir):
    forecasts = brute_force.baseline_forecasts(data_dir, TEST_MONTHS)
    forecasts["shallow_tree"] = to_pandas(
        baselines.forecast_shallow_tree(spark, data_dir)
    )
    leaderboard = pd.DataFrame(
        {
            "model": name,
            "n_months": pdf.month.nunique(),
            "n_rows": len(pdf),
            **brute_force.mean_metrics(pdf),
        }
        for name, pdf in forecasts.items()
    )
    expected = leaderboard.sort_values(["mae_cost", "model"]).assign(rank=range(1, 6))
    assert_same_rows(baselines.backtest_baselines(spark, data_dir), expected)


def test_shallow_tree_respects_leaf_limit_and_beats_mean_baseline(spark, larger_dir):
    totals = brute_force.load_lagged_totals(larger_dir).fillna(0)
    forecasts = to_pandas(baselines.forecast_shallow_tree(spark, larger_dir)).merge(
        totals
    )
    assert len(forecasts) == totals.month.isin(TEST_MONTHS).sum()
    assert forecasts.groupby("month")[FORECASTS].nunique().max(axis=None) <= 16
    assert forecasts.groupby(["month", *LAGS])[FORECASTS].nunique().max(axis=None) == 1
    mean_baseline = forecasts.assign(p44=totals.n44.mean(), p70=totals.n70.mean())
    assert (
        np.abs(brute_force.cost_errors(forecasts)).mean()
        < 0.85 * np.abs(brute_force.cost_errors(mean_baseline)).mean()
    )


def test_gain_over_baseline(spark, data_dir):
    tree_forecasts = pd.read_parquet(
        inputs.path(data_dir, "tree_forecasts")
    ).drop_duplicates()
    baseline_forecasts = brute_force.baseline_forecasts(
        data_dir, tree_forecasts.month.unique()
    )
    matched = tree_forecasts.merge(baseline_forecasts["ridge"][KEY])

    def compute_cost_mae(pdf: pd.DataFrame) -> float:
        return brute_force.mean_metrics(pdf)["mae_cost"]

    baseline_mae, best_baseline = min(
        (compute_cost_mae(matched.merge(pdf[KEY + FORECASTS])), name)
        for name, pdf in baseline_forecasts.items()
    )
    model_forecasts = {
        name: brute_force.with_forecasts(
            matched, matched[[f"{name}_p44", f"{name}_p70"]]
        )
        for name in TREE_MODELS
    }
    model_mae, best_model = min(
        (compute_cost_mae(pdf), name) for name, pdf in model_forecasts.items()
    )
    expected = {
        "best_baseline": best_baseline,
        "baseline_mae": baseline_mae,
        "best_model": best_model,
        "model_mae": model_mae,
        "gain": baseline_mae - model_mae,
        "gain_pct": 100 * (1 - model_mae / baseline_mae),
    }
    assert_same_rows(baselines.gain_over_baseline(spark, data_dir), [expected])


def test_lasso_satisfies_optimality_conditions(spark, data_dir):
    features = run_sql_as_pandas(data_dir, "build_features")
    train = features[features.month < min(TEST_MONTHS)]
    x_train = brute_force.standardize_features(train, train)
    terms = to_pandas(learned_models.fit_lasso(spark, data_dir))
    assert len(terms) == 60 and set(terms.n_rows) == {len(train)}
    for target, fit in terms.set_index("term").groupby("target"):
        weights = fit.coefficient[FEATURES].to_numpy()
        residuals = (
            train[target].to_numpy() - fit.coefficient["intercept"] - x_train @ weights
        )
        objective = (residuals**2).mean() / 2 + 0.05 * np.abs(weights).sum()
        assert fit.objective.to_numpy() == pytest.approx(objective)
        negative_gradient = x_train.T @ residuals / len(train)
        assert (
            abs(residuals.mean()) < 1e-9
            and np.abs(negative_gradient).max() <= 0.05 * 1.001
        )
        assert negative_gradient[weights != 0] == pytest.approx(
            0.05 * np.sign(weights[weights != 0]), rel=1e-3
        )
        assert 0 < np.count_nonzero(weights) < len(FEATURES)


def test_ridge_penalty_search(spark, data_dir):
    features = run_sql_as_pandas(data_dir, "build_features")
    expected = []
    for penalty in (0.1, 1.0, 10.0, 100.0, 1_000.0, 10_000.0):
        folds = []
        for validation_month in VALIDATION_MONTHS:
            train = features[features.month < validation_month]
            test = features[features.month == validation_month]
            x_train = brute_force.standardize_features(train, train)
            x_test = brute_force.standardize_features(train, test)
            folds.append(
                brute_force.with_forecasts(
                    test,
                    brute_force.predict_ridge(x_train, train[COUNTS], x_test, penalty),
                )
            )
        mae_cost = brute_force.mean_metrics(pd.concat(folds))["mae_cost"]
        expected.append(
            {"penalty": penalty, "n_months": 2, "mae_cost": mae_cost, "chosen": False}
        )
    min(expected, key=lambda row: row["mae_cost"])["chosen"] = True
    assert_same_rows(
        learned_models.tune_ridge_penalty(spark, data_dir), expected, rel=1e-7
    )
