"""Tests for the five learned models: holdout accuracy, temporal leakage and related experiments."""

import json
import random
import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from panelcast.learners import trees
from panelcast.learners.binning import N_BINS, fit_binnings
from panelcast.models.supplied import score_with_network
from panelcast.operators.evaluation import evaluate_final_blend
from panelcast.operators.features import build_feature_table
from panelcast.queries import inputs, learned_models
from panelcast.runtime.workspace import materialize, get_shared_root
from panelcast.settings import MODELS, TEST_MONTHS
from panelcast.sources.tables import write_table
from tests import brute_force
from tests.brute_force import COUNTS, FEATURES, KEY
from tests.support import (
    assert_same_rows,
    to_pandas,
    make_data_dir,
    month,
    make_monthly_total,
    run_sql,
    run_sql_as_pandas,
)


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return inputs.load_training_table(spark, sample_dir)


@pytest.fixture(scope="module")
def forecasts(spark, sample_dir) -> pd.DataFrame:
    """Return the joined output of both backtest jobs, covering all five models with production settings."""
    jobs = learned_models.backtest_tree_models, learned_models.backtest_neural_models
    return pd.merge(
        *(to_pandas(job(spark, sample_dir)) for job in jobs), on=KEY, how="outer"
    )


def cost_mae(pdf: pd.DataFrame, forecast_columns: list[str]) -> float:
    return np.abs(
        brute_force.cost_errors(brute_force.with_forecasts(pdf, pdf[forecast_columns]))
    ).mean()


@pytest.mark.parametrize("model", MODELS)
def test_model_covers_test_set_and_beats_lag_1_baseline(sample_dir, forecasts, model):
    features_pdf = run_sql_as_pandas(sample_dir, "build_features")
    columns = [f"{model}_p44", f"{model}_p70"]
    test_pdf = features_pdf[features_pdf.month.isin(TEST_MONTHS)]
    assert_same_rows(forecasts[KEY + COUNTS], test_pdf[KEY + COUNTS])
    assert np.isfinite(forecasts[columns]).all(axis=None)
    assert cost_mae(forecasts, columns) < 0.9 * cost_mae(
        test_pdf, ["n44_lag_1", "n70_lag_1"]
    )


def test_forest_predicts_within_training_range_and_expected_counts_are_positive(
    features, forecasts
):
    max_counts = (
        features.filter("month < '2026-09-01'")
        .selectExpr("max(n44)", "max(n70)")
        .first()
    )
    assert (
        forecasts.m1_p44.between(0, max_counts[0]).all()
        and forecasts.m1_p70.between(0, max_counts[1]).all()
    )
    assert (forecasts.m2_p44 > 0).all()


def test_full_size_boosted_mae_model_fits_high_volume_employee(spark, tmp_path):
    rng = random.Random(4)
    months = [f"2026-{month_num:02}" for month_num in range(1, 8)]
    means = {employee: 3 + employee % 40 for employee in range(100, 400)} | {9999: 300}
    rows = [
        make_monthly_total(employee, period, mean + rng.randint(-3, 3))
        for employee, mean in means.items()
        for period in months
    ]
    result = to_pandas(
        learned_models.forecast_boosted_mae(
            spark, make_data_dir(tmp_path, employee_months=rows)
        )
    )
    assert result.p44[result.employee_id == 9999].item() == pytest.approx(300, rel=0.05)
    assert (result.p44 - result.n44).abs().mean() < 3 and (result.p70 == 0).all()


def test_forest_keeps_subsampling_rate_on_small_input(features):
    small_df = materialize(
        features.filter("month = '2026-06-01'").orderBy("employee_id").limit(3), "few"
    )
    (fitted,) = trees.fit_per_cutoff(
        small_df,
        TEST_MONTHS[:1],
        FEATURES,
        trees.ForestConfig(n_trees=5).estimators("m1"),
    ).values()
    assert [model.getSubsamplingRate() for model in fitted.pipeline.stages[1:]] == [
        0.8,
        0.8,
    ]


def test_forests_split_on_shared_bins_and_checkpoint_to_shared_storage(spark, features):
    cutoff = TEST_MONTHS[0]
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    binning = fit_binnings(features, FEATURES, [cutoff])[cutoff]
    mtime_before = checkpoint_dir.stat().st_mtime_ns
    fitted = trees.fit_before(
        features,
        cutoff,
        FEATURES,
        trees.ForestConfig(n_trees=3).estimators("m1"),
        binning,
    )
    for model in fitted.pipeline.stages[1:]:
        thresholds = np.array(re.findall(r"<= (\S+)\)", model.toDebugString), float)
        assert (
            model.getCacheNodeIds()
            and len(thresholds)
            and np.isin(thresholds, np.arange(0, N_BINS, 0.5)).all()
        )
    assert (
        checkpoint_dir.is_relative_to(get_shared_root(spark))
        and checkpoint_dir.stat().st_mtime_ns > mtime_before
    )


def test_large_supplied_network_is_scored_in_multiple_passes(spark, odd_dir):
    totals_df = inputs.load_monthly_totals(spark, odd_dir)
    units_df = inputs.table(spark, odd_dir, "network_units")
    assert_same_rows(
        score_with_network(totals_df, units_df, units_per_pass=2),
        run_sql(odd_dir, "score_with_supplied_model"),
    )


def test_single_model_queries_match_combined_backtest(spark, sample_dir, forecasts):
    queries = {
        "m1": learned_models.forecast_random_forest,
        "m4": learned_models.forecast_sequence,
        "m5": learned_models.forecast_interactions,
    }
    for model, query in queries.items():
        expected = brute_force.with_forecasts(
            forecasts, forecasts[[f"{model}_p44", f"{model}_p70"]]
        )
        assert_same_rows(query(spark, sample_dir), expected)
