"""Tests for the factorization machine: numerical correctness, model quality and edge-case training data."""

from dataclasses import replace

import numpy as np
import pytest
from panelcast.queries import learned_models
from panelcast.runtime.workspace import materialize
from panelcast.settings import PREMIUM_PRICE, STANDARD_PRICE, TEST_MONTHS
from tests.brute_force import COUNTS, FEATURES, KEY
from tests.support import to_pandas, month, run_sql_as_pandas

TEST_MONTH = month("2026-02")


@pytest.fixture(scope="module")
def rows(spark):
    """Generate synthetic months with different working days, where `n44` is a linear term plus an interaction."""
    feature_exprs = {
        "n44_lag_1": "pmod(xxhash64(id), 11)",
        "n70_lag_2": "pmod(xxhash64(id, 1), 11)",
        "n44_mean_3m": "30D",
        "working_days": "if(id < 3000, 22, 20)",
    }
    synthetic_df = spark.range(4_000).selectExpr(
        "id AS employee_id",
        "if(id < 3000, DATE '2026-01-01', DATE '2026-02-01') AS month",
        *(f"{feature_exprs.get(name, '0D')} AS {name}" for name in FEATURES),
        "25 + n44_lag_1 + (n44_lag_1 - 5) * (n70_lag_2 - 5) AS n44",
        "0L AS n70",
    )
    return materialize(synthetic_df, "products")


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


def test_forecasts_all_test_rows_and_beats_naive_baseline(spark, sample_dir):
    features = run_sql_as_pandas(sample_dir, "build_features")
    test_features = features[features.month.isin(TEST_MONTHS)]
    joined = to_pandas(learned_models.forecast_factorization(spark, sample_dir)).merge(
        test_features, on=[*KEY, *COUNTS]
    )
    model_mae, naive_mae = (
        np.abs(
            (joined[columns].to_numpy(float) - joined[COUNTS].to_numpy(float))
            @ [STANDARD_PRICE, PREMIUM_PRICE]
        ).mean()
        for columns in (["p44", "p70"], ["n44_lag_1", "n70_lag_1"])
    )
    assert len(joined) == len(test_features) and model_mae < 0.95 * naive_mae
