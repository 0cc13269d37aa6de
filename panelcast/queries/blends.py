"""Queries that blend the five stored models. Each blend is fitted on earlier months only."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import alignment, blending, evaluation, pair_weights
from panelcast.plans import assessment
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder


def align_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee-month with its department, actual counts and all five models' forecasts."""
    return alignment.with_department(
        inputs.load_aligned_forecasts(spark, data_dir),
        inputs.load_monthly_totals(spark, data_dir),
    )


def blend_all_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all models with equal weights and compare predicted with actual cost per employee-month."""
    return blending.compute_mean_blend(inputs.load_aligned_forecasts(spark, data_dir))


def blend_bias_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the equal-weight blend for its historical bias and cap it at the month's working days."""
    return blending.compute_bias_corrected_blend(
        inputs.load_aligned_forecasts(spark, data_dir),
        inputs.load_holidays(spark, data_dir),
    )


def fit_pair_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the blend weight for each model pair and month by minimising cost error on earlier months."""
    return pair_weights.cost_weights(inputs.load_aligned_forecasts(spark, data_dir))


def fit_per_count_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit pair weights separately for standard and Western meals, since models differ on the sparse target."""
    return pair_weights.count_weights(inputs.load_aligned_forecasts(spark, data_dir))


def blend_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every employee-month with all ten model pairs, using both equal and walk-forward weights."""
    return pair_weights.pair_blends(inputs.load_aligned_forecasts(spark, data_dir))


def fit_convex_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each month's convex weights over all five models by minimising cost error on earlier months."""
    return blending.convex_weights(inputs.load_aligned_forecasts(spark, data_dir))


def greedy_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each month's blend in ten steps of greedy selection with replacement."""
    return blending.run_greedy_selection(inputs.load_aligned_forecasts(spark, data_dir))


def stacked_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the five models with one ridge meta-model per target count, refitted each month."""
    return blending.compute_stacked_blend(
        inputs.load_aligned_forecasts(spark, data_dir)
    )


def error_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between model errors. Models with less correlated errors blend better."""
    return blending.error_correlation(inputs.load_aligned_forecasts(spark, data_dir))


def blend_win_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the months in which each equal-weight blend beats the best single model, to separate gains from noise."""
    return blending.count_winning_months(inputs.load_aligned_forecasts(spark, data_dir))


def blend_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the blending job and return mean monthly errors for all twenty pair blends and both five-model blends."""
    tree_path = inputs.path(data_dir, "tree_forecasts")
    neural_path = inputs.path(data_dir, "neural_forecasts")
    return assessment.run_blending(
        spark, tree_path, neural_path, create_scratch_folder(spark, "blends")
    ).table


def top_blends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pair blends with the lowest cost error."""
    leaderboard = blending.build_blend_leaderboard(
        inputs.load_aligned_forecasts(spark, data_dir)
    )
    return blending.rank_pair_blends(leaderboard).limit(evaluation.TOP_ROWS)
