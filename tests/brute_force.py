"""Single-machine reference implementations for validating the distributed models and metrics."""

from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd

from panelcast.queries import inputs
from panelcast.sources.schemas import COUNT_LAGS, MODEL_FEATURES
from tests.support import run_sql_as_pandas

KEY = ["employee_id", "month"]
COUNTS = ["n44", "n70"]
FORECASTS = ["p44", "p70"]
LAGS = list(COUNT_LAGS)
FEATURES = list(MODEL_FEATURES)
PRICES = np.array([44_000, 70_000])


def predict_ridge(x, y, x_test, penalty: float) -> np.ndarray:
    """Predict with ridge regression (unpenalized intercept), fitted by least squares on an augmented matrix."""
    x, y, x_test = (np.asarray(values, dtype=float) for values in (x, y, x_test))
    prior = np.sqrt(penalty) * np.eye(x.shape[1] + 1)[1:]
    design = np.vstack([np.insert(x, 0, 1, axis=1), prior])
    weights = np.linalg.lstsq(
        design, np.concatenate([y, np.zeros((len(prior), *y.shape[1:]))])
    )[0]
    return np.insert(x_test, 0, 1, axis=1) @ weights


def standardize_features(train: pd.DataFrame, df: pd.DataFrame) -> np.ndarray:
    """Standardize the features of `df` using the mean and standard deviation of `train`."""
    x_train = train[FEATURES].to_numpy(float)
    return (df[FEATURES].to_numpy(float) - x_train.mean(axis=0)) / (
        x_train.std(axis=0) + 1e-6
    )


def load_lagged_totals(data_dir: str) -> pd.DataFrame:
    """Load the monthly totals joined with their lag features. Missing lags are NaN."""
    totals = pd.read_parquet(inputs.path(data_dir, "employee_months"))
    return totals.merge(run_sql_as_pandas(data_dir, "lag_features")[KEY + LAGS])


def baseline_forecasts(data_dir: str, months) -> dict[str, pd.DataFrame]:
    """Compute forecasts for the four closed-form baselines."""
    totals = load_lagged_totals(data_dir)
    frames_by_model = {}
    for month in months:
        train = totals[(totals.month >= date(2025, 10, 1)) & (totals.month < month)]
        test = totals[totals.month == month]
        department_means = (
            train.groupby("department")[COUNTS].mean().reindex(test.department)
        )
        forecasts = {
            "naive": test[["n44_lag_1", "n70_lag_1"]].fillna(0),
            "moving_average": pd.concat(
                [test[LAGS[:3]].mean(axis=1), test[LAGS[3:]].mean(axis=1)], axis=1
            ).fillna(0),
            "department_mean": department_means.fillna(train[COUNTS].mean()),
            "ridge": predict_ridge(
                train[LAGS].fillna(0), train[COUNTS], test[LAGS].fillna(0), 10
            ),
        }
        for name, values in forecasts.items():
            frames_by_model.setdefault(name, []).append(with_forecasts(test, values))
    return {name: pd.concat(frames) for name, frames in frames_by_model.items()}


def with_forecasts(df: pd.DataFrame, forecasts) -> pd.DataFrame:
    """Return the key and count columns of `df` with the two forecast columns added."""
    p44, p70 = np.asarray(forecasts, dtype=float).T
    return df[KEY + COUNTS].assign(p44=p44, p70=p70)


def cost_errors(df: pd.DataFrame) -> np.ndarray:
    """Return the signed cost error of each row, clipping negative forecasts to zero."""
    return (df[FORECASTS].to_numpy().clip(0) - df[COUNTS].to_numpy()) @ PRICES


def mean_metrics(df: pd.DataFrame) -> dict[str, float]:
    """Compute the five error metrics per month and average them across months."""
    monthly_metrics = []
    for _, group in df.groupby("month"):
        errors = cost_errors(group)
        actual_cost = (group[COUNTS] @ PRICES).sum()
        monthly_metrics.append(
            {
                "mae_cost": np.abs(errors).mean(),
                "rmse_cost": np.sqrt((errors**2).mean()),
                "wape_pct": (
                    100 * np.abs(errors).sum() / actual_cost if actual_cost else 0.0
                ),
                "mae_n44": (group.p44.clip(0) - group.n44).abs().mean(),
                "mae_n70": (group.p70.clip(0) - group.n70).abs().mean(),
            }
        )
    return pd.DataFrame(monthly_metrics).mean().to_dict()


def find_optimal_weight_range(
    errors_a: np.ndarray, errors_b: np.ndarray
) -> tuple[float, float]:
    """Find the range of blend weights that minimize MAE by evaluating every breakpoint of the loss."""
    differs = errors_a != errors_b
    breakpoints = np.unique(
        np.clip([0, 1, *(errors_b[differs] / (errors_b - errors_a)[differs])], 0, 1)
    )
    losses = np.abs(
        np.outer(breakpoints, errors_a) + np.outer(1 - breakpoints, errors_b)
    ).mean(axis=1)
    best_weights = breakpoints[losses <= losses.min() * (1 + 1e-12)]
    return best_weights.min(), best_weights.max()


def min_convex_blend_loss(errors: np.ndarray) -> float:
    """Find the minimum MAE of any convex blend by vertex enumeration. Only practical for a few rows."""
    n_models, losses = errors.shape[1], []
    for constraints in combinations([*errors, *np.eye(n_models)], n_models - 1):
        system = np.vstack([*constraints, np.ones(n_models)])
        weights = np.linalg.lstsq(system, np.eye(n_models)[-1])[0].clip(0)
        if weights.sum() > 0:
            losses.append(np.abs(errors @ weights).mean() / weights.sum())
    return min(losses)
