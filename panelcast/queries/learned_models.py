"""Out-of-fold forecasts and tuning studies for the five learned models."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import literal
from panelcast.models import ablation, studies
from panelcast.models.backtest import backtest
from panelcast.models.lineup import DEFAULT_MODELS, FACTORIZATION, ModelSettings
from panelcast.models.supplied import score_with_network
from panelcast.plans import backtests, deployment, preparation
from panelcast.plans.full_run import RunFolder, run_all
from panelcast.queries import inputs
from panelcast.runtime.workspace import create_scratch_folder
from panelcast.settings import (
    BASELINE_START,
    PANEL_KEY,
    TARGETS,
    TEST_MONTHS,
    VALIDATION_MONTHS,
)
from panelcast.sources import schemas
from panelcast.sources.tables import create_literal_table, open_table


def forecast_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both meal counts with 100-tree random forests."""
    return _backtest(spark, data_dir, DEFAULT_MODELS["m1"])


def forecast_poisson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast standard meals with Poisson boosting and the rare Western meals with absolute-error boosting."""
    return _backtest(spark, data_dir, DEFAULT_MODELS["m2"])


def forecast_boosted_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both meal counts with 250 boosted trees trained with absolute-error loss."""
    return _backtest(spark, data_dir, DEFAULT_MODELS["m3"])


def forecast_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both meal counts from the three-month sequence and static features, averaged over three seeds.

    Uses an echo state network with Huber loss in place of a fully trained recurrent network.
    """
    return _backtest(spark, data_dir, DEFAULT_MODELS["m4"])


def forecast_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both meal counts with a non-linear model of the standardised features, averaged over three seeds.

    Uses a random-feature network with Huber loss in place of a fully trained residual network.
    """
    return _backtest(spark, data_dir, DEFAULT_MODELS["m5"])


def forecast_factorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast both meal counts with a Huber trend plus pairwise feature interactions, averaged over three seeds.

    The interactions are learned by factorization machines. Scoring does not require a Python worker.
    """
    return _backtest(spark, data_dir, FACTORIZATION)


def backtest_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tree-model job and return the stored out-of-fold forecasts of the forest and both boosted models."""
    run_folder = _create_run_with_features(spark, data_dir)
    return backtests.run_tree_models(
        spark,
        run_folder.features,
        run_folder.tree_forecasts,
        run_folder.reports,
        TEST_MONTHS,
    ).table


def backtest_neural_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the neural-model job and return the stored out-of-fold forecasts of the recurrent and residual networks."""
    run_folder = _create_run_with_features(spark, data_dir)
    return backtests.run_neural_models(
        spark,
        run_folder.features,
        run_folder.neural_forecasts,
        run_folder.reports,
        TEST_MONTHS,
    ).table


def full_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the raw log, train all five models and return their blend for the test months."""
    log_path = inputs.path(data_dir, "meal_checkins")
    holidays_path = inputs.path(data_dir, "company_holidays")
    evaluated_df = run_all(
        spark,
        log_path,
        create_scratch_folder(spark, "full-run"),
        holidays_path,
        TEST_MONTHS,
        BASELINE_START,
    ).table
    return evaluated_df.selectExpr(
        *PANEL_KEY,
        "department",
        *TARGETS,
        "pred_n44",
        "pred_n70",
        "actual_cost",
        "pred_cost",
    )


def forecast_next_month_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next month by blending all five models with weights derived from their backtest."""
    panel_path = inputs.path(data_dir, "employee_months")
    holidays_path = inputs.path(data_dir, "company_holidays")
    output_path = f"{create_scratch_folder(spark, 'outlook')}/forecasts.parquet"
    return backtests.run_next_month_blend(
        spark, panel_path, output_path, holidays_path
    ).table


def forecast_from_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the deployment jobs: train and save five models on data before the test months, then score the rest."""
    run_folder = _create_run_with_features(spark, data_dir)
    cutoff = min(TEST_MONTHS)
    if (
        open_table(spark, run_folder.features)
        .filter(f"month < {literal(cutoff)}")
        .isEmpty()
    ):
        return create_literal_table(spark, [], schemas.DEPLOYED_FORECASTS)
    deployment.run_training(spark, run_folder.features, cutoff, run_folder.models)
    return deployment.run_scoring(
        spark,
        run_folder.models,
        run_folder.features,
        f"{run_folder.reports}/forecasts.parquet",
    ).table


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every employee-month that has a full history with the user-supplied network."""
    return score_with_network(
        inputs.load_monthly_totals(spark, data_dir),
        inputs.table(spark, data_dir, "network_units"),
    )


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model for each meal count to show which features drive the forecast."""
    return studies.lasso_coefficients(
        inputs.load_feature_table(spark, data_dir), min(TEST_MONTHS)
    )


def tune_ridge_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation error of a ridge model on all features for each penalty, and select the best one."""
    return studies.ridge_penalty_search(
        inputs.load_training_table(spark, data_dir), VALIDATION_MONTHS
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boosted models' errors after each tree, until the validation error stops improving."""
    return studies.boosting_curves(
        inputs.load_training_table(spark, data_dir), VALIDATION_MONTHS
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by permutation importance and report the forest's error without the uninformative ones."""
    return studies.permutation_importance(
        inputs.load_training_table(spark, data_dir), VALIDATION_MONTHS
    )


def model_ablation_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 50 trials across successive variants of each of the five models, and flag each model's best version."""
    return ablation.trial_table(
        spark,
        ablation.run_study(
            inputs.load_training_table(spark, data_dir), VALIDATION_MONTHS
        ),
    )


def _backtest(spark: SparkSession, data_dir: str, model: ModelSettings) -> DataFrame:
    forecasts_df = backtest(
        inputs.load_training_table(spark, data_dir), TEST_MONTHS, {"model": model}
    )
    return forecasts_df.toDF(*PANEL_KEY, *TARGETS, *TARGETS.values())


def _create_run_with_features(spark: SparkSession, data_dir: str) -> RunFolder:
    run_folder = RunFolder(create_scratch_folder(spark, "backtest"))
    panel_path = inputs.path(data_dir, "employee_months")
    holidays_path = inputs.path(data_dir, "company_holidays")
    preparation.run_features(spark, panel_path, run_folder.features, holidays_path)
    return run_folder
