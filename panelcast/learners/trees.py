"""MLlib decision tree and random forest regressors, refitted for each month.

All fits for a month share one cached DataFrame of feature vectors. Forests cache each row's node ID per tree, so
the cost of a level does not grow with depth, and checkpoint that cache to the shared directory.
`panelcast.learners.forests` trains the same forests much faster and falls back to this module only for
uncommon settings.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler, VectorSlicer
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, is_in, project
from panelcast.learners.binning import N_BINS, Binning
from panelcast.learners.layout import repartition_evenly
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.workspace import cached, enable_checkpoints
from panelcast.settings import TARGETS

# Each task sends statistics for every node of every tree. Below this row count, that overhead dominates.
MIN_ROWS_PER_TASK = 50_000

# Maximum number of iterations recomputed to rebuild the node ID cache after an executor is lost.
CHECKPOINT_INTERVAL = 4


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters for a squared-error random forest. Rows are sampled per tree and features per node.

    A non-empty `kept_features` restricts the forest to those inputs and requires fitting with a binning.
    """

    n_trees: int = 100
    depth: int = 5
    min_leaf: int = 5
    row_share: float = 0.8
    feature_share: float = 0.8
    with_replacement: bool = False
    n_bins: int = N_BINS
    seed: int = 42
    kept_features: tuple[str, ...] = ()

    def estimators(self, name: str) -> dict[str, Estimator]:
        """Build one random forest per target, keyed by prediction column."""
        forests = _build_estimators_per_target(
            RandomForestRegressor,
            name,
            numTrees=self.n_trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            bootstrap=self.with_replacement,
            maxBins=self.n_bins,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=CHECKPOINT_INTERVAL,
        )
        return {
            output: _restrict_features(forest, self.kept_features)
            for output, forest in forests.items()
        }


@dataclass(frozen=True, eq=False)
class FittedTrees:
    """A fitted pipeline (a `features` stage, then one model per output) and each output's training label range."""

    pipeline: PipelineModel
    ranges: Mapping[str, Sequence[float]]

    def only(self, outputs: Sequence[str]) -> Self:
        """Return a copy containing only the models for `outputs`."""
        preprocessor, *models = self.pipeline.stages
        selected = [models[list(self.ranges).index(output)] for output in outputs]
        return FittedTrees(
            PipelineModel([preprocessor, *selected]),
            {output: self.ranges[output] for output in outputs},
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add forecast columns, clipped to the training range because a tree with an empty sample predicts 0."""
        clipped = {
            c: f"least(greatest(nanvl({c}, 0), {low}), {high})"
            for c, (low, high) in self.ranges.items()
        }
        return project(self.pipeline.transform(rows), *rows.columns, **clipped)


def build_shallow_trees(name: str = "shallow_tree") -> dict[str, Estimator]:
    """Build one decision tree of maximum depth 4 per target, keyed by prediction column."""
    # MLlib has no minimum split size parameter. Requiring 5 rows per child implies at least 10 rows to split.
    return _build_estimators_per_target(
        DecisionTreeRegressor, name, maxDepth=4, minInstancesPerNode=5, seed=42
    )


def fit_before(
    rows: DataFrame,
    cutoff: date,
    inputs: Sequence[str],
    estimators: Mapping[str, Estimator],
    binning: Binning | None = None,
) -> FittedTrees | None:
    """Fit all estimators on the rows before the cutoff month, or return None if there are no such rows.

    If `binning` is given, its edges replace the split candidates that each fit would derive from a sample.
    `rows` must contain the count lag columns even if they are not in `inputs`.
    """
    history_df = rows.filter(f"month < {literal(cutoff)}")
    stats = aggregate(
        history_df,
        n_rows="count(*)",
        **{c: f"array(min({c}), max({c}))" for c in TARGETS},
    ).first()
    if not stats.n_rows:
        return None
    enable_checkpoints(rows.sparkSession)
    preprocessor = (
        _build_binning_pipeline(inputs, binning)
        if binning
        else _build_assembler(inputs)
    )
    features_df = preprocessor.transform(
        repartition_evenly(history_df, stats.n_rows, MIN_ROWS_PER_TASK)
    )
    with cached(features_df.selectExpr("features", *TARGETS)) as train_df:
        models = run_concurrently(
            rows.sparkSession,
            (partial(est.fit, train_df) for est in estimators.values()),
        )
    ranges = {output: stats[_get_label_col(est)] for output, est in estimators.items()}
    return FittedTrees(PipelineModel([preprocessor, *models]), ranges)


def fit_per_cutoff(
    rows: DataFrame,
    cutoffs: Iterable[date],
    inputs: Sequence[str],
    estimators: Mapping[str, Estimator],
) -> dict[date, FittedTrees]:
    """Fit models for each cutoff month with history. Materialize `rows` first, as it is read once per cutoff."""
    fit_tasks = {
        cutoff: partial(fit_before, rows, cutoff, inputs, estimators)
        for cutoff in sorted(cutoffs)
    }
    models = run_concurrently(rows.sparkSession, fit_tasks.values())
    return {
        cutoff: model for cutoff, model in zip(fit_tasks, models, strict=True) if model
    }


def transform_all(rows: DataFrame, models: Iterable[FittedTrees]) -> DataFrame:
    """Add forecasts from several models. Consecutive models that share a preprocessing stage run it only once."""
    for preprocessor, group in groupby(models, lambda model: model.pipeline.stages[0]):
        stages, ranges = [preprocessor], {}
        for model in group:
            stages += model.pipeline.stages[1:]
            ranges |= model.ranges
        rows = FittedTrees(PipelineModel(stages), ranges).transform(rows)
    return rows


def with_forecasts(
    rows: DataFrame, models: Mapping[date, FittedTrees], outputs: Iterable[str]
) -> DataFrame:
    """Score each row with the model for its `month`. The `outputs` are null for months without a model."""
    unmatched_df = rows.filter(f"NOT {is_in('month', models)}")
    result_df = project(unmatched_df, "*", **dict.fromkeys(outputs, "double(NULL)"))
    for model in dict.fromkeys(models.values()):
        matched_df = rows.filter(
            is_in("month", (month for month in models if models[month] is model))
        )
        result_df = result_df.unionByName(model.transform(matched_df))
    return result_df


def _build_assembler(inputs: Iterable[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(inputs), outputCol="features")


def _build_binning_pipeline(inputs: Sequence[str], binning: Binning) -> PipelineModel:
    # Adding 0 drops the bucketizer's nominal metadata, so MLlib does not treat the bins as unordered categories.
    bin_exprs = ", ".join(
        f"{name}_bin + 0 AS {_bin_column_name(name)}" for name in inputs
    )
    to_numeric = SQLTransformer(statement=f"SELECT *, {bin_exprs} FROM __THIS__")
    return PipelineModel(
        [
            binning.bucketizer(inputs),
            to_numeric,
            _build_assembler(map(_bin_column_name, inputs)),
        ]
    )


def _bin_column_name(feature: str) -> str:
    return f"{feature}_level"


def _restrict_features(estimator: Estimator, features: Sequence[str]) -> Estimator:
    if not features:
        return estimator
    sliced_col = f"{estimator.getPredictionCol()}_features"
    slicer = VectorSlicer(
        inputCol="features",
        outputCol=sliced_col,
        names=list(map(_bin_column_name, features)),
    )
    return Pipeline(stages=[slicer, estimator.setFeaturesCol(sliced_col)])


def _get_label_col(estimator: Estimator) -> str:
    return (
        estimator.getStages()[-1] if isinstance(estimator, Pipeline) else estimator
    ).getLabelCol()


def _build_estimators_per_target(
    estimator_cls: type[Estimator], name: str, **params
) -> dict[str, Estimator]:
    outputs = {label: f"{name}_{suffix}" for label, suffix in TARGETS.items()}
    return {
        output: estimator_cls(labelCol=label, predictionCol=output, **params)
        for label, output in outputs.items()
    }
