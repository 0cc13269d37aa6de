"""Fitting the learned models on the feature table, and applying them to feature rows."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from panelcast.functions.expressions import literal
from panelcast.learners import trees
from panelcast.learners.binning import Binning, fit_binnings
from panelcast.learners.blocks import CachedBlocks, with_predictions
from panelcast.learners.boosted_trees import Ensemble
from panelcast.learners.boosting import fit_boosters
from panelcast.learners.factorization import (
    Factorization,
    FittedFactorization,
    fit_factorizations,
)
from panelcast.learners.forests import FittedForest, fit_forests, supports_histogram_fit
from panelcast.learners.layout import repartition_evenly
from panelcast.learners.moments import Moments
from panelcast.learners.networks import FittedNetwork, Network, Scaling, fit_networks
from panelcast.learners.trees import FittedTrees, ForestConfig
from panelcast.models.lineup import BoostedPair, ModelSettings
from panelcast.operators.folds import (
    SEQUENCE_STEPS,
    pool_channel_moments,
    compute_fold_moments,
)
from panelcast.runtime.concurrency import run_concurrently
from panelcast.settings import TARGETS
from panelcast.sources.schemas import MODEL_FEATURES, TRAINING_TABLE, forecast_columns

FEATURES = list(MODEL_FEATURES)

# A network does so much arithmetic on a row that this many are worth a task of their own.
_NETWORK_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class FittedPair:
    """The boosted models of standard and of premium meals."""

    standard: Ensemble
    premium: Ensemble

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Both counts for each row of a feature matrix."""
        return np.column_stack(
            [self.standard.predict(features), self.premium.predict(features)]
        )


FittedModel = (
    FittedForest | FittedTrees | FittedPair | FittedNetwork | FittedFactorization
)

# A model's name, and the month before which it is trained.
FitKey = tuple[str, date]
_FitCallback = Callable[[FitKey, FittedModel], None]


def fit_models(
    features: DataFrame, wanted: Mapping[FitKey, ModelSettings], receive: _FitCallback
) -> None:
    """Fit each wanted model on the rows before its cutoff, of which there must be some, and hand it over at once.

    The families are fitted side by side, and a failure in one does not stop the others. `features` must hold no
    nulls. It is read several times, so it should be a stored table.
    """
    forests, pairs, networks, machines = (
        {
            key: settings
            for key, settings in wanted.items()
            if isinstance(settings, family)
        }
        for family in (ForestConfig, BoostedPair, Network, Factorization)
    )
    binnings = fit_binnings(features, FEATURES, _get_cutoffs(forests | pairs))
    fits = [
        partial(_fit_pairs, features, pairs, binnings, receive),
        partial(_fit_networks, features, networks, receive),
        partial(_fit_factorization_machines, features, machines, receive),
        *(
            partial(_fit_forests, features, forests, cutoff, binnings[cutoff], receive)
            for cutoff in _get_cutoffs(forests)
        ),
    ]
    run_concurrently(features.sparkSession, fits)


def with_forecasts(
    rows: DataFrame, models: Mapping[str, FittedModel], inputs: Sequence[str] = FEATURES
) -> DataFrame:
    """Add `<name>_p44` and `<name>_p70` for each model. They depend on nothing but the row's `inputs`."""
    rows = trees.transform_all(
        rows, [model for model in models.values() if isinstance(model, FittedTrees)]
    )
    for name, model in models.items():
        if isinstance(model, FittedFactorization):
            rows = model.transform(rows, inputs, forecast_columns([name]))
    others = {
        name: m
        for name, m in models.items()
        if isinstance(m, FittedForest | FittedPair | FittedNetwork)
    }

    def predict(values: np.ndarray) -> np.ndarray:
        return np.hstack([model.predict(values) for model in others.values()])

    return (
        with_predictions(rows, inputs, forecast_columns(others), predict)
        if others
        else rows
    )


def fit_forests_before_cutoff(
    features: DataFrame,
    cutoff: date,
    binning: Binning,
    forests: Mapping[str, ForestConfig],
) -> dict[str, FittedForest | FittedTrees]:
    """Some forests by name, fitted on the rows before the cutoff month, which `binning` must be of."""
    fitted = {}
    if usual := {
        name: forest
        for name, forest in forests.items()
        if supports_histogram_fit(forest)
    }:
        fitted |= zip(
            usual,
            fit_forests(features, cutoff, binning, [*usual.values()]),
            strict=True,
        )
    if others := [name for name in forests if name not in usual]:
        estimators = {
            output: each
            for name in others
            for output, each in forests[name].estimators(name).items()
        }
        together = trees.fit_before(features, cutoff, FEATURES, estimators, binning)
        fitted |= {name: together.only(forecast_columns([name])) for name in others}
    return fitted


def _get_cutoffs(keys: Iterable[FitKey]) -> list[date]:
    return sorted({cutoff for _, cutoff in keys})


def _fit_forests(
    features: DataFrame,
    wanted: Mapping[FitKey, ForestConfig],
    cutoff: date,
    binning: Binning,
    receive: _FitCallback,
) -> None:
    forests = {name: forest for (name, own), forest in wanted.items() if own == cutoff}
    for name, fitted in fit_forests_before_cutoff(
        features, cutoff, binning, forests
    ).items():
        receive((name, cutoff), fitted)


def _fit_pairs(
    features: DataFrame,
    wanted: Mapping[FitKey, BoostedPair],
    binnings: Mapping[date, Binning],
    receive: _FitCallback,
) -> None:
    tasks = [
        (booster, cutoff)
        for (_, cutoff), pair in wanted.items()
        for booster in pair.boosters
    ]
    # Of boosters that differ only in length, the longest is fitted; the others are its first trees.
    by_length = sorted(tasks, key=lambda task: task[0].n_rounds)
    longest = {
        (replace(booster, n_rounds=0), cutoff): (booster, cutoff)
        for booster, cutoff in by_length
    }
    fits = fit_boosters(features, list(longest.values()), binnings)
    for (name, cutoff), pair in wanted.items():
        ensembles = (
            fits[longest[replace(b, n_rounds=0), cutoff]].model.first(b.n_rounds)
            for b in pair.boosters
        )
        receive((name, cutoff), FittedPair(*ensembles))


def _fit_networks(
    features: DataFrame, wanted: Mapping[FitKey, Network], receive: _FitCallback
) -> None:
    if not wanted:
        return
    steps = np.array(
        [[FEATURES.index(column) for column in step] for step in SEQUENCE_STEPS]
    )
    scalings = {}
    for cutoff, moments in compute_fold_moments(
        features, FEATURES, _get_cutoffs(wanted)
    ).items():
        channels = pool_channel_moments(moments)
        scalings[cutoff] = Scaling(
            moments.mean,
            _compute_input_scale(moments),
            steps,
            channels.mean,
            _compute_input_scale(channels),
        )
    rows = features.filter(f"month < {literal(max(scalings))}").selectExpr(
        *TRAINING_TABLE
    )
    with CachedBlocks.pack(
        repartition_evenly(rows, rows.count(), _NETWORK_ROWS_PER_TASK),
        [*FEATURES, *TARGETS],
    ) as blocks:
        fitted = fit_networks(
            blocks,
            [(network, cutoff) for (_, cutoff), network in wanted.items()],
            scalings,
        )
    for (name, cutoff), network in wanted.items():
        receive((name, cutoff), fitted[network, cutoff])


def _fit_factorization_machines(
    features: DataFrame, wanted: Mapping[FitKey, Factorization], receive: _FitCallback
) -> None:
    def fit_fold(cutoff: date, moments: Moments) -> None:
        models = {
            name: settings for (name, own), settings in wanted.items() if own == cutoff
        }
        training = features.filter(f"month < {literal(cutoff)}")
        for name, fitted in zip(
            models,
            fit_factorizations(training, moments, [*models.values()]),
            strict=True,
        ):
            receive((name, cutoff), fitted)

    if wanted:
        folds = compute_fold_moments(features, FEATURES, _get_cutoffs(wanted))
        run_concurrently(
            features.sparkSession, (partial(fit_fold, *fold) for fold in folds.items())
        )


def _compute_input_scale(moments: Moments) -> np.ndarray:
    """An input that never varied in training is scaled to 0, where any later change would be blown up."""
    return np.where(np.diag(moments.scatter) > 0, moments.scale, np.inf)
