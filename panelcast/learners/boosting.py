"""Gradient boosting as a series of histogram aggregations shared by all models and folds of a job.

MLlib's `GBTRegressor` supports neither Poisson loss nor early stopping with patience, and it needs one pass per
level, tree and model: more than 8,000 for a single backtest of one model.

Here one table stores the employee-months of each `model` in chunks of a few thousand rows: their `bins` (one byte per
feature), `targets` and current `scores`. In each pass, tasks emit one row per model with the histogram cells that its
growing trees need, and these rows are summed by model. The scores are periodically updated and checkpointed to the
shared folder, so recovering from a lost executor only requires rereading its partitions of that table.

To avoid idle cores between passes, large workloads are split into a few fit groups, each with its own table and
passes. The tasks of one group run while another group chooses its splits.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import date
from functools import cache, partial
from itertools import groupby, pairwise
from math import ceil, log, prod
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from panelcast.functions.expressions import (
    literal,
    is_in,
    project,
    explode_records,
    union_all,
)
from panelcast.learners.binning import N_BINS, Binning
from panelcast.learners.boosted_trees import Booster, Ensemble, Tree
from panelcast.learners.layout import MAX_PARTITION_ROWS
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.session import clone_session
from panelcast.runtime.splits import read_one_split_per_file
from panelcast.runtime.workers import settle_worker
from panelcast.runtime.workspace import cached, temporary_folder
from panelcast.settings import PANEL_KEY

# Number of passes between score checkpoints. In between, tasks apply the newer trees on the fly.
REFRESH_INTERVAL = 32

# Rows needed to justify a task's startup cost. Each model's histograms add overhead equal to a few thousand rows.
TASK_ROWS = 60_000
_MODEL_ROWS = 4_000

# Each fit group plans and collects its own passes, which takes this many rows to amortize.
_ROWS_PER_FIT_GROUP = 1_000_000
_MAX_FIT_GROUPS = 4

# If a model has more partial histograms per pass than this, they are merged on the executors before being collected.
_MAX_FETCHED_PARTS = 3

# Approximate number of rows a task aggregates at a time, so its arrays fit in the CPU cache at any partition size.
_SLICE_ROWS = 100_000

# A chunk packs thousands of rows, so Spark's default batch sizes would put a whole partition in one batch.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 2,
    "spark.sql.inMemoryColumnarStorage.batchSize": 2,
    "spark.sql.execution.arrow.maxBytesPerBatch": 2**20,
}

# AQE has nothing to optimize in a pass, and replanning would cost an extra job.
_DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

# Trees are aggregated jointly as long as their leaf combinations are few enough to fit in the CPU cache,
# and a task has enough rows per combination to amortize marginalizing the joint histogram.
_MAX_JOINT_LEAVES = 1_024
_ROWS_PER_JOINT_LEAF = 200
_MAX_SIGNS = 3

# Residuals are quantized to multiples of this, so their sums are exact and independent of the partitioning.
_RESOLUTION = 2.0**-16

# A median is approximated by the mean residual in its band. Bands are 6% wide, or 0.003 meals near zero.
_BANDS_PER_SIDE = 256
_N_BANDS = 2 * _BANDS_PER_SIDE + 1

# Residuals up to this many meals get their band from a lookup table, which is several times faster than a logarithm.
_MAX_LOOKUP_RESIDUAL = 16

# Per cell, `amount` is the residual sum and `weight` the row count or expected meals. For split finding under absolute
# loss, `amount` sums absolute residuals, `pull` sums their signs and `exact` counts the zero residuals.
_SUM_FIELDS = ("amount", "weight", "pull", "exact")
_HISTOGRAM_SCHEMA = "model int, cells binary, sums binary"
_CHUNK_SCHEMA = "model int, is_training boolean, bins array<binary>, targets array<double>, scores array<double>"

# A booster and its training cutoff month (exclusive).
FitTask = tuple[Booster, date]


@dataclass
class FitResult:
    """A model with its training MAE and, if it was validated, its validation MAE after each tree."""

    model: Ensemble
    train_mae: list[float] = field(default_factory=list)
    validation_mae: list[float] = field(default_factory=list)

    @property
    def best_n_rounds(self) -> int:
        """The smallest number of trees that minimizes the validation error."""
        return int(np.argmin(self.validation_mae)) + 1


@dataclass(frozen=True)
class _TrainingChunk:
    """A chunk of training rows: `bins` of shape (features, rows), `residuals`, and `weights` (None if all are 1)."""

    bins: np.ndarray
    residuals: np.ndarray
    weights: np.ndarray | None


def fit_boosters(
    rows: DataFrame,
    tasks: Sequence[FitTask],
    binnings: Mapping[date, Binning],
    patience: int | None = None,
) -> dict[FitTask, FitResult]:
    """Fit each booster on the rows before its cutoff month, skipping tasks whose cutoff has no binning.

    If `patience` is set, the rows from a model's cutoff onward form its validation set, and training stops after that
    many consecutive trees without a new best validation error. `rows` is read once per cutoff, so it should be persisted.
    """
    tasks = [(booster, cutoff) for booster, cutoff in tasks if cutoff in binnings]
    if not tasks:
        return {}
    fits = _init_models(rows, tasks, binnings)
    groups = _split_fit_groups(fits)
    run_concurrently(
        rows.sparkSession,
        (
            partial(_train_fit_group, rows, group, len(groups), patience)
            for group in groups
        ),
    )
    return fits


def _split_fit_groups(
    fits: Mapping[FitTask, FitResult],
) -> list[dict[FitTask, FitResult]]:
    """Split the fits into balanced groups, keeping each cutoff together where possible so its rows are binned once."""
    n_groups = max(
        1,
        min(
            _MAX_FIT_GROUPS,
            len(fits),
            _count_rows_per_pass(fits) // _ROWS_PER_FIT_GROUP,
        ),
    )
    tasks = sorted(fits, key=itemgetter(1))
    bounds = (len(tasks) * i // n_groups for i in range(n_groups + 1))
    return [
        {task: fits[task] for task in tasks[start:end]}
        for start, end in pairwise(bounds)
    ]


def _count_rows_per_pass(fits: Mapping[FitTask, FitResult]) -> int:
    """Estimate the cost of one pass in rows, including the per-model overhead."""
    return sum(fit.model.binning.n_rows + _MODEL_ROWS for fit in fits.values())


def _train_fit_group(
    rows: DataFrame,
    fits: Mapping[FitTask, FitResult],
    n_teams: int,
    patience: int | None,
) -> None:
    """Train the models of one fit group to completion. `n_teams` is the number of concurrent groups."""
    active = dict(enumerate(fits.values()))
    examples, n_partitions = _build_examples(
        rows, fits, validate=patience is not None, n_teams=n_teams
    )
    session = clone_session(rows.sparkSession, _SMALL_BATCH_CONF | _DISABLE_AQE_CONF)
    with ExitStack() as stack:
        while active:
            # Release the previous checkpoint once the new one is written.
            with stack.pop_all():
                folder = stack.enter_context(
                    temporary_folder(rows.sparkSession, "boosting")
                )
                examples = stack.enter_context(
                    cached(_materialize_examples(examples, f"{folder}/runs", session))
                )
            n_scored_trees = {
                model_id: len(fit.model.trees) for model_id, fit in active.items()
            }
            for _ in range(REFRESH_INTERVAL):
                deltas = {
                    model_id: fit.model.since(n_scored_trees[model_id])
                    for model_id, fit in active.items()
                }
                for model_id, (errors, *histograms) in _sum_histograms(
                    examples, deltas, n_partitions
                ).items():
                    if _record_errors_and_check_stop(
                        active[model_id], errors, patience
                    ):
                        del active[model_id]
                    else:
                        active[model_id].model.grow(histograms)
                if not active:
                    break
            deltas = {
                model_id: fit.model.since(n_scored_trees[model_id])
                for model_id, fit in active.items()
            }
            examples = examples.filter(is_in("model", active)).mapInArrow(
                partial(_rescore, deltas), _CHUNK_SCHEMA
            )


def _init_models(
    rows: DataFrame, tasks: Sequence[FitTask], binnings: Mapping[date, Binning]
) -> dict[FitTask, FitResult]:
    """Initialize each model's base score from the median or mean of its training targets, and start its first tree."""

    def baseline_expr(booster: Booster, cutoff: date) -> str:
        # Meal counts have low cardinality, so an exact median needs little memory.
        counts = f"if(month < {literal(cutoff)}, double({booster.target}), NULL)"
        median = f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {counts})"
        return median if booster.loss == "absolute" else f"avg({counts})"

    agg_exprs = sorted({baseline_expr(*task) for task in tasks})
    baselines = dict(zip(agg_exprs, rows.selectExpr(*agg_exprs).first(), strict=True))
    fits = {}
    for booster, cutoff in tasks:
        baseline = baselines[baseline_expr(booster, cutoff)]
        base_score = (
            log(max(baseline, _RESOLUTION)) if booster.loss == "poisson" else baseline
        )
        fits[booster, cutoff] = FitResult(
            Ensemble(booster, binnings[cutoff], base_score)
        )
        fits[booster, cutoff].model.grow([])
    return fits


def _build_examples(
    rows: DataFrame, fits: Mapping[FitTask, FitResult], validate: bool, n_teams: int = 1
) -> tuple[DataFrame, int]:
    """Return the chunked table that each pass reads, and its partition count.

    Each partition emits its own partial histograms for a model, so it gets `TASK_ROWS` of that model's rows where possible.
    A large model therefore spans all partitions, which keeps every core busy when other models are cheaper or stop early.
    """
    fold_dfs = []
    for cutoff in {cutoff for _, cutoff in fits}:
        models = {
            model_id: fit.model
            for model_id, ((_, fit_cutoff), fit) in enumerate(fits.items())
            if fit_cutoff == cutoff
        }
        binning = next(iter(models.values())).binning
        is_training = f"month < {literal(cutoff)}"
        targets = sorted({model.booster.target for model in models.values()})
        binned_df = binning.packed(
            rows if validate else rows.filter(is_training), [*PANEL_KEY, *targets]
        )
        initial_records = (
            {
                "model": literal(model_id),
                "target": f"double({model.booster.target})",
                "score": literal(model.base_score),
            }
            for model_id, model in models.items()
        )
        fold_dfs.append(
            project(
                binned_df,
                *PANEL_KEY,
                "bins",
                explode_records(initial_records),
                is_training=is_training,
            )
        )
    n_rows = _count_rows_per_pass(fits)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Every pass waits for its last task, so schedule full waves of tasks. Two waves across all groups keep the cores busy.
    wave_size = min(n_cores, ceil(2 * n_cores / n_teams))
    n_partitions = min(
        wave_size * ceil(n_rows / MAX_PARTITION_ROWS / wave_size),
        ceil(n_rows / TASK_ROWS),
    )
    models_per_partition = max(1, min(len(fits), n_rows // n_partitions // TASK_ROWS))
    salt = (
        f"pmod(xxhash64({', '.join(PANEL_KEY)}), {n_partitions * models_per_partition})"
    )
    partition_id = (
        f"pmod((model * {n_partitions}L + {salt}) div {len(fits)}, {n_partitions})"
    )
    partitioned_df = union_all(fold_dfs).repartitionById(
        n_partitions, expr(f"int({partition_id})")
    )
    sorted_df = partitioned_df.drop(*PANEL_KEY).sortWithinPartitions(
        "model", "is_training"
    )
    return sorted_df.mapInArrow(_pack_chunks, _CHUNK_SCHEMA), n_partitions


def _materialize_examples(
    examples: DataFrame, path: str, spark: SparkSession
) -> DataFrame:
    """Write the chunks to Parquet and read them back with the same partitions. Size-based splits would skew row counts."""
    examples.write.parquet(path)
    return read_one_split_per_file(
        spark, lambda session: session.read.schema(_CHUNK_SCHEMA).parquet(path)
    )


def _sum_histograms(
    examples: DataFrame, models: Mapping[int, Ensemble], n_partitions: int
) -> dict[int, list]:
    """Return each model's errors followed by one histogram per growing tree. Their size is independent of the row count."""
    shapes = {model_id: _histogram_shapes(model) for model_id, model in models.items()}
    sizes = {
        model_id: sum(map(prod, model_shapes))
        for model_id, model_shapes in shapes.items()
    }

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for cells in filter(len, _partial_histograms(models, batches)):
            sums = np.array([cells[name].to_numpy() for name in _SUM_FIELDS])
            yield _encode_histogram_row(
                cells["model"][0].as_py(), cells["cell"].to_numpy(), sums
            )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        settle_worker()
        for model_id, sums in _merge_histogram_rows(sizes, batches).items():
            cells = np.flatnonzero(sums[:2].any(axis=0))
            yield _encode_histogram_row(model_id, cells, sums.take(cells, 1))

    partials = examples.mapInArrow(aggregate_chunks, _HISTOGRAM_SCHEMA)
    if (
        min(
            n_partitions,
            max(model.binning.n_rows for model in models.values()) / TASK_ROWS,
        )
        > _MAX_FETCHED_PARTS
    ):
        n_cores = examples.sparkSession.sparkContext.defaultParallelism
        partials = partials.repartitionById(
            min(n_cores, max(models) + 1), "model"
        ).mapInArrow(merge_partials, _HISTOGRAM_SCHEMA)
    totals = _merge_histogram_rows(sizes, partials.toArrow().to_batches())
    histograms = {}
    for model_id, model_shapes in shapes.items():
        segments = np.split(
            totals[model_id],
            np.cumsum([*map(prod, model_shapes[:-1])], dtype=int),
            axis=1,
        )
        histograms[model_id] = [
            sums.reshape(-1, *shape)
            for sums, shape in zip(segments, model_shapes, strict=True)
        ]
    return histograms


def _encode_histogram_row(
    number: int, cells: np.ndarray, sums: np.ndarray
) -> pa.RecordBatch:
    """Serialize a model's cell indices and sums into one row. A row per cell would cost more to transfer than to compute."""
    packed = {"cells": [cells.astype(np.int32).tobytes()], "sums": [sums.tobytes()]}
    return pa.record_batch({"model": np.array([number], np.int32), **packed})


def _merge_histogram_rows(
    sizes: Mapping[int, int], batches: Iterable[pa.RecordBatch]
) -> dict[int, np.ndarray]:
    """Merge sparse rows from `_encode_histogram_row` into a dense array of cell sums for each model present."""
    totals = {}
    for batch in batches:
        for model_id, cells, sums in zip(
            batch["model"].to_pylist(), batch["cells"], batch["sums"], strict=True
        ):
            if model_id not in totals:
                totals[model_id] = np.zeros((len(_SUM_FIELDS), sizes[model_id]))
            indices = np.frombuffer(cells.as_buffer(), np.int32).astype(np.intp)
            for total, values in zip(
                totals[model_id],
                np.frombuffer(sums.as_buffer()).reshape(len(_SUM_FIELDS), -1),
                strict=True,
            ):
                np.add.at(total, indices, values)
    return totals


def _histogram_shapes(model: Ensemble) -> list[tuple[int, ...]]:
    """Return a model's histogram shapes: train/validation errors, then (features, leaves, bins) or (leaves, bands) per tree."""
    shapes = [(2,)]
    n_bands = _N_BANDS if model.booster.loss == "absolute" else 1
    for tree in model.growing:
        needs_level = len(tree.splits) < model.booster.depth
        shapes.append(
            (len(tree.offered), tree.n_leaves, N_BINS)
            if needs_level
            else (tree.n_leaves, n_bands)
        )
    return shapes


def _record_errors_and_check_stop(
    fit: FitResult, errors: np.ndarray, patience: int | None
) -> bool:
    """Record the current ensemble's MAE and return whether training should stop."""
    (train_error, validation_error), (n_train, n_validation) = errors[:2].tolist()
    n_trees = len(fit.model.trees)
    if patience is not None and not n_validation:
        return True
    if n_trees > len(fit.train_mae):
        fit.train_mae.append(train_error / n_train)
        if patience is not None:
            fit.validation_mae.append(validation_error / n_validation)
            if n_trees - fit.best_n_rounds >= patience:
                return True
    return n_trees >= fit.model.booster.n_rounds


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack consecutive rows sharing `model` and `is_training` into one row of arrays, which is several times faster to read."""
    for batch in batches:
        group_keys = 2 * batch["model"].to_numpy() + batch["is_training"].to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            rows = batch[start:end]
            bins = np.frombuffer(
                b"".join(rows["bins"].to_numpy(zero_copy_only=False)), np.uint8
            ).reshape(len(rows), -1)
            chunk = {
                "model": rows["model"][:1],
                "is_training": rows["is_training"][:1],
                "bins": [[feature.tobytes() for feature in bins.T]],
                "targets": [rows["target"].to_numpy()],
                "scores": [rows["score"].to_numpy()],
            }
            yield pa.record_batch(chunk)


def _iter_model_chunks(
    models: Mapping[int, Ensemble], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield `(model_id, chunk)` for each chunk that belongs to one of `models`."""
    for batch in batches:
        for i, model_id in enumerate(batch["model"].to_pylist()):
            if model_id in models:
                yield model_id, batch[i : i + 1]


def _iter_slices(
    chunks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, list[pa.RecordBatch]]]:
    """Yield `(is_training, chunks)`, grouping consecutive chunks with the same flag into slices of about `_SLICE_ROWS` rows."""
    for is_training, group in groupby(
        chunks, lambda chunk: chunk["is_training"][0].as_py()
    ):
        pending, n_rows = [], 0
        for chunk in group:
            if n_rows >= _SLICE_ROWS:
                yield is_training, pending
                pending, n_rows = [], 0
            pending.append(chunk)
            n_rows += len(chunk["scores"][0])
        yield is_training, pending


def _score_chunks(
    model: Ensemble, chunks: Sequence[pa.RecordBatch]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunks' bins, of shape (features, rows), and their updated scores."""
    bins = []
    for features in (chunk["bins"][0].values for chunk in chunks):
        _, offsets, data = features.buffers()
        start, end = np.frombuffer(offsets, np.int32)[
            [features.offset, features.offset + len(features)]
        ]
        bins.append(np.frombuffer(data, np.uint8)[start:end].reshape(len(features), -1))
    bins = np.hstack(bins)
    return bins, model.advance(bins, _column_to_numpy(chunks, "scores"))


def _column_to_numpy(chunks: Sequence[pa.RecordBatch], column: str) -> np.ndarray:
    return np.concatenate([chunk[column][0].values.to_numpy() for chunk in chunks])


def _rescore(
    models: Mapping[int, Ensemble], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for model_id, chunk in _iter_model_chunks(models, batches):
        _, scores = _score_chunks(models[model_id], [chunk])
        yield chunk.drop_columns("scores").append_column("scores", [scores])


def _partial_histograms(
    models: Mapping[int, Ensemble], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into partial histograms, with one row per non-empty cell."""
    for model_id, chunks in groupby(_iter_model_chunks(models, batches), itemgetter(0)):
        sums = np.zeros(
            (len(_SUM_FIELDS), sum(map(prod, _histogram_shapes(models[model_id]))))
        )
        for is_training, slice_chunks in _iter_slices(chunk for _, chunk in chunks):
            start = 0
            for histogram in _compute_slice_histograms(
                models[model_id], slice_chunks, is_training
            ):
                sums[: len(histogram), start : start + len(histogram[0])] += histogram
                start += len(histogram[0])
        cells = np.flatnonzero(sums[:2].any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            [np.full_like(cells, model_id), cells, *sums.take(cells, 1)],
            ["model", "cell", *_SUM_FIELDS],
        )


def _compute_slice_histograms(
    model: Ensemble, chunks: Sequence[pa.RecordBatch], is_training: bool
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the histograms for one slice of a model's chunks in `_histogram_shapes` order, omitting unneeded sums."""
    booster, errors = model.booster, np.zeros((2, 2))
    bins, scores = _score_chunks(model, chunks)
    forecasts = model.counts(scores)
    residuals = _quantize(_column_to_numpy(chunks, "targets") - forecasts)
    errors[:, int(not is_training)] = np.abs(residuals).sum(), len(scores)
    yield errors
    if is_training:
        rows = _TrainingChunk(
            bins, residuals, _quantize(forecasts) if booster.loss == "poisson" else None
        )
        for tree in model.growing:
            if len(tree.splits) == booster.depth:
                yield _leaf_sums(booster.loss, tree, rows)
        if trees_to_split := [
            tree for tree in model.growing if len(tree.splits) < booster.depth
        ]:
            yield from _level_sums(booster.loss, trees_to_split, [rows])


def _leaf_sums(loss: str, tree: Tree, rows: _TrainingChunk) -> np.ndarray:
    """Sum residuals and weights by leaf and band. Only the median (absolute loss) needs more than one band."""
    n_bands = _N_BANDS if loss == "absolute" else 1
    indices = (tree.nodes * n_bands).take(tree.cells(rows.bins), mode="clip")
    if n_bands > 1:
        indices += _lookup_bands(rows.residuals)
    return np.array(
        [
            np.bincount(indices, values, tree.n_leaves * n_bands)
            for values in (rows.residuals, rows.weights)
        ]
    )


def _lookup_bands(residuals: np.ndarray) -> np.ndarray:
    """Look up the bands of quantized residuals, falling back to `_compute_bands` outside the table's range."""
    indices = ((residuals + _MAX_LOOKUP_RESIDUAL) * (1 / _RESOLUTION)).astype(np.intp)
    bands = _band_lookup_table().take(indices, mode="clip")
    misses = np.flatnonzero(np.abs(residuals) > _MAX_LOOKUP_RESIDUAL)
    bands[misses] = _compute_bands(residuals[misses])
    return bands


@cache
def _band_lookup_table() -> np.ndarray:
    return _compute_bands(
        np.arange(
            -_MAX_LOOKUP_RESIDUAL, _MAX_LOOKUP_RESIDUAL + _RESOLUTION, _RESOLUTION
        )
    )


def _compute_bands(residuals: np.ndarray) -> np.ndarray:
    """Return each residual's log-scale band index, where 0 is the most negative band."""
    bands = np.sign(residuals) * np.minimum(
        np.ceil(16 * np.log1p(20 * np.abs(residuals))), _BANDS_PER_SIDE
    )
    return bands.astype(np.int16) + _BANDS_PER_SIDE


def _level_sums(
    loss: str, trees: Sequence[Tree], chunks: Sequence[_TrainingChunk]
) -> Iterator[list]:
    """Yield each tree's sums by candidate feature, leaf and bin.

    A row is accumulated once per feature for a whole group of trees, keyed by its residual sign and its leaf in each
    tree. Each tree's histogram is then a marginal of that joint histogram. Consecutive trees have similar splits, so
    few of the possible combinations occur and all trees usually fit in one group.
    """
    n_signs = _MAX_SIGNS if loss == "absolute" else 1
    bins = _concat_parts([chunk.bins for chunk in chunks])
    residuals = _concat_parts([chunk.residuals for chunk in chunks])
    signs = (
        (residuals > 0).view(np.uint8) + (residuals >= 0)
        if n_signs > 1
        else np.zeros(len(residuals), np.uint8)
    )
    packed, unpack = _pack_amounts_and_weights(loss, chunks)
    cells = [tree.cells(bins) for tree in trees]
    sums = [None] * len(trees)

    def encode_group(group: Mapping[int, Tree]) -> tuple[np.ndarray, np.ndarray]:
        return _encode_leaf_combinations(
            signs, [(cells[tree_index], tree) for tree_index, tree in group.items()]
        )

    max_leaves = min(_MAX_JOINT_LEAVES, len(signs) // _ROWS_PER_JOINT_LEAF)
    groups = [dict(enumerate(trees))]
    encodings = [encode_group(groups[0])]
    if len(encodings[0][1]) > _MAX_SIGNS * max_leaves:
        groups = _group_trees(trees, max_leaves)
        encodings = map(encode_group, groups)
    for group, (codes, representative_rows) in zip(groups, encodings, strict=True):
        features = sorted(
            {feature for tree in group.values() for feature in tree.offered}
        )
        joint = _joint_sums(
            codes,
            len(representative_rows),
            [bins[feature] for feature in features],
            _concat_parts(packed),
        )
        for tree_index, tree in group.items():
            indices = (
                tree.nodes[cells[tree_index][representative_rows]]
                + signs[representative_rows].astype(np.intp) * tree.n_leaves
            )
            marginal = np.zeros(
                (n_signs * tree.n_leaves, len(features), N_BINS), joint.dtype
            )
            for index, histogram in zip(indices.tolist(), joint, strict=True):
                marginal[index] += histogram
            candidate_sums = marginal.swapaxes(0, 1)[
                np.searchsorted(features, tree.offered)
            ]
            sums[tree_index] = candidate_sums.reshape(
                len(tree.offered), n_signs, tree.n_leaves, N_BINS
            )
    for amounts, weights in map(unpack, sums):
        sign_stats = (
            [weights[:, 2] - weights[:, 0], weights[:, 1]] if n_signs > 1 else []
        )
        yield [
            stat.ravel()
            for stat in (amounts.sum(axis=1), weights.sum(axis=1), *sign_stats)
        ]


def _pack_amounts_and_weights(
    loss: str, chunks: Sequence[_TrainingChunk]
) -> tuple[list[np.ndarray], Callable[[np.ndarray], tuple]]:
    """Pack each row's amount and weight into one value to sum both at once. Return the values and a function to unpack sums.

    Values are packed as integers if the rows are unweighted and the sums fit in an int64, otherwise as complex numbers.
    """
    amounts = [
        np.abs(chunk.residuals) if loss == "absolute" else chunk.residuals
        for chunk in chunks
    ]
    count_bits = sum(map(len, amounts)).bit_length()
    if loss != "poisson" and sum(
        np.abs(values).sum() for values in amounts
    ) / _RESOLUTION < 2 ** (62 - count_bits):
        packed = [
            ((values / _RESOLUTION).astype(np.int64) << count_bits) + 1
            for values in amounts
        ]
        return packed, lambda sums: (
            (sums >> count_bits) * _RESOLUTION,
            sums & (2**count_bits - 1),
        )
    packed = [
        values + 1j * (1 if chunk.weights is None else chunk.weights)
        for values, chunk in zip(amounts, chunks, strict=True)
    ]
    return packed, lambda sums: (sums.real, sums.imag)


def _group_trees(trees: Sequence[Tree], max_leaves: int) -> list[dict[int, Tree]]:
    """Group the trees first-fit, keyed by index, allowing up to `max_leaves` leaf combinations per group."""
    groups = []
    for tree_index, tree in enumerate(trees):
        for group in groups:
            if (
                tree.n_leaves * prod(other.n_leaves for other in group.values())
                <= max_leaves
            ):
                group[tree_index] = tree
                break
        else:
            groups.append({tree_index: tree})
    return groups


def _encode_leaf_combinations(
    signs: np.ndarray, tree_cells: Iterable[tuple[np.ndarray, Tree]]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each row's combination of sign and leaves with `_dense_rank`, given its cell in each tree."""
    codes, n_codes = signs.astype(np.intp), _MAX_SIGNS
    for cells, tree in tree_cells:
        if n_codes * tree.n_leaves > len(codes):
            codes, representative_rows = _dense_rank(codes, n_codes)
            n_codes = len(representative_rows)
        codes += (tree.nodes * n_codes).take(cells, mode="clip")
        n_codes *= tree.n_leaves
    return _dense_rank(codes, n_codes)


def _dense_rank(codes: np.ndarray, n_codes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based dense rank of each code, and a representative row index for each rank."""
    representative_rows = np.full(n_codes, -1)
    representative_rows[codes] = np.arange(len(codes))
    is_present = representative_rows >= 0
    return (is_present.cumsum() - 1).take(codes, mode="clip"), representative_rows[
        is_present
    ]


def _joint_sums(
    codes: np.ndarray, n_codes: int, features: Sequence[np.ndarray], values: np.ndarray
) -> np.ndarray:
    """Sum `values` by code, feature and bin. With few distinct codes, two features are processed per step."""
    step = 2 if n_codes * N_BINS**2 <= len(values) else 1
    size = n_codes * N_BINS**step
    offsets = (codes * N_BINS**step).astype(np.min_scalar_type(size - 1))
    indices = np.empty_like(codes)
    joint = np.empty((n_codes, len(features), N_BINS), values.dtype)
    for first in range(0, len(features), step):
        last = min(first + step, len(features)) - 1
        histogram = np.zeros(size, values.dtype)
        narrow_indices = offsets + features[first]
        if last > first:
            narrow_indices += features[last] * offsets.dtype.type(N_BINS)
        indices[:] = narrow_indices
        np.add.at(histogram, indices, values)
        histogram = histogram.reshape(n_codes, -1, N_BINS)
        if last > first:
            joint[:, first], joint[:, last] = np.einsum(
                "nab->nb", histogram
            ), np.einsum("nab->na", histogram)
        else:
            joint[:, first] = histogram[:, 0]
    return joint


def _concat_parts(parts: Sequence[np.ndarray]) -> np.ndarray:
    return parts[0] if len(parts) == 1 else np.hstack(parts)


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.rint(values * (1 / _RESOLUTION)) * _RESOLUTION
