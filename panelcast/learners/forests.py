"""Random forests grown level by level from histograms that Spark aggregates over all rows.

The trees match those of `RandomForestRegressor`, which stores a kilobyte per row and accumulates each row for every tree
at every level. Here a row is stored once, as one byte per feature and one bit per tree, and most additions are avoided:

- Only the smaller of two sibling nodes is aggregated. The other's histogram is derived by subtraction from the parent's.
- Trees with the same splits share a node's histogram, and each subtracts its few out-of-bag rows.

Histograms stay in the cluster; only the chosen splits are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial, reduce
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, project
from panelcast.learners import forest_draws
from panelcast.learners.binning import N_BINS, Binning
from panelcast.learners.layout import MAX_PARTITION_ROWS, repartition_evenly
from panelcast.learners.trees import MIN_ROWS_PER_TASK, ForestConfig
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.session import clone_session
from panelcast.runtime.splits import read_one_split_per_file
from panelcast.runtime.workspace import cached, temporary_folder, temporary_tables
from panelcast.settings import PANEL_KEY, TARGETS
from panelcast.sources.schemas import COUNT_LAGS

# Rows a task aggregates at a time, regardless of partition size. They are stored in chunks a fifth of that size.
_SLICE_ROWS = 200_000
_CHUNK_ROWS = _SLICE_ROWS // 5

# Rows accumulated per step, so that their histogram indices stay in the CPU cache.
_STEP_ROWS = 8_192

# Maximum nodes per level, since one task holds all of a level's histograms at about 22 kB each.
_MAX_LEVEL_NODES = 12_800

_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": 4}

# `sums` holds the row count, label sum and sum of squared labels, each by feature and bin.
_HISTOGRAM_SCHEMA = "tree int, node int, sums binary"
_LEVEL_SCHEMA = f"{_HISTOGRAM_SCHEMA}, feature int, highest int, sides array<double>"

# (feature, threshold, goes_right), where the threshold is the highest bin that goes left.
_PathStep = tuple[int, int, bool]

# (tree index, node ID). The root is 1, and the children of n are 2n and 2n + 1.
_NodeKey = tuple[int, int]

# A leaf is stored as its forecast, and an internal node as [feature, threshold, left child, right child].
Node = float | list


@dataclass(frozen=True)
class FittedForest:
    """The trees for each target, fitted on the features of `binning`, and each target's range in the training data."""

    binning: Binning
    trees: Sequence[Sequence[Node]]
    ranges: Sequence[Sequence[float]]

    @classmethod
    def from_fields(cls, fields: Mapping) -> Self:
        """Build a fitted forest from its JSON-decoded fields."""
        return cls(Binning(**fields["binning"]), fields["trees"], fields["ranges"])

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict both targets for each row, clipped to the training range since a tree with no rows predicts 0."""
        bins = self.binning.apply(features)
        means = (_mean_forecast(trees, bins) for trees in self.trees)
        return np.column_stack(
            [
                np.clip(mean, *limits)
                for mean, limits in zip(means, self.ranges, strict=True)
            ]
        )


@dataclass
class _Branch:
    """A node in a trie of split paths. `wanted` lists the tree nodes that need its histogram; `onward` holds its children."""

    wanted: list[_NodeKey] = field(default_factory=list)
    onward: dict[_PathStep, "_Branch"] = field(default_factory=dict)

    def follow(self, path: Iterable[_PathStep]) -> "_Branch":
        """Return the descendant at `path`, creating any missing branches."""
        return reduce(
            lambda branch, step: branch.onward.setdefault(step, _Branch()), path, self
        )


class _HistogramSlice:
    """A slice of unpacked chunks, indexed for aggregating any subset of its rows by feature and bin."""

    def __init__(self, chunks: pa.Table, n_features: int, n_trees: int):
        def decode_column(column: str, dtype: type, height: int) -> list[np.ndarray]:
            return [
                np.frombuffer(chunk.as_buffer(), dtype).reshape(height, -1)
                for chunk in chunks[column]
            ]

        labels = decode_column("labels", np.float64, 1)
        bitmasks = decode_column("drawn", np.uint8, n_trees)
        in_bag = (
            np.unpackbits(bitmask, axis=1, count=chunk.size)
            for bitmask, chunk in zip(bitmasks, labels, strict=True)
        )
        self.drawn = np.hstack(list(in_bag)).view(bool)
        self.bins = np.hstack(decode_column("bins", np.uint8, n_features))
        values, self._ranks = np.unique(np.hstack(labels)[0], return_inverse=True)
        self._powers = np.stack([np.ones_like(values), values, values * values])
        self._size = n_features * N_BINS
        index_dtype = np.min_scalar_type(len(values) * self._size)
        self._slots = self.bins.T.astype(index_dtype, order="C") + np.arange(
            0, self._size, N_BINS, dtype=index_dtype
        )
        self._labelled_slots = (
            self._slots + (self._ranks * self._size).astype(index_dtype)[:, None]
        )

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Compute the histogram of the given rows. If they far outnumber the distinct labels, counting by label suffices."""
        n_labels = self._powers.shape[1]
        if len(rows) < 8 * n_labels:
            indices = self._slots.take(rows, axis=0).astype(np.intp).ravel()
            powers = self._powers.take(self._ranks[rows], axis=1).repeat(
                len(self.bins), axis=1
            )
            return np.array(
                [np.bincount(indices, values, self._size) for values in powers], float
            )
        counts = np.zeros(n_labels * self._size, np.intp)
        for start in range(0, len(rows), _STEP_ROWS):
            np.add.at(
                counts,
                self._labelled_slots.take(
                    rows[start : start + _STEP_ROWS], axis=0
                ).ravel(),
                1,
            )
        return self._powers @ counts.reshape(n_labels, -1).astype(float)


def supports_histogram_fit(forest: ForestConfig) -> bool:
    """Return whether `fit_forests` supports this configuration. Unsupported forests fall back to MLlib."""
    is_small = (
        0 < forest.depth
        and forest.n_trees * 2 ** (forest.depth - 1) <= _MAX_LEVEL_NODES
    )
    return is_small and not forest.with_replacement and forest.n_bins == N_BINS


def fit_forests(
    df: DataFrame, cutoff: date, binning: Binning, forests: Sequence[ForestConfig]
) -> list[FittedForest]:
    """Fit the forests on the rows before the cutoff month. `binning` must have been computed from the same rows."""
    spark = df.sparkSession
    features = list(binning.edges)
    n_rows = binning.n_rows
    train_df = df.filter(f"month < {literal(cutoff)}")
    seeds = {forest.seed for forest in forests}
    ranges = aggregate(
        train_df, **{c: f"array(double(min({c})), double(max({c})))" for c in TARGETS}
    ).first()
    binned_df = binning.packed(train_df, [*PANEL_KEY, *COUNT_LAGS, *TARGETS])
    mask_exprs = {
        forest: forest_draws.row_draws(forest.seed, forest.n_trees, forest.row_share)
        for forest in forests
    }
    mask_columns = {
        expression: f"drawn_{i}"
        for i, expression in enumerate(sorted(set(mask_exprs.values())))
    }
    schema = ", ".join(
        f"{name} binary" for name in ("bins", *TARGETS, *mask_columns.values())
    )
    with temporary_folder(spark, "forests") as folder:
        with cached(
            repartition_evenly(binned_df, n_rows, MIN_ROWS_PER_TASK).select(
                "bins", *TARGETS
            )
        ) as examples:
            with_masks_df = project(
                examples,
                "*",
                **{name: expression for expression, name in mask_columns.items()},
            )
            with_masks_df.mapInArrow(_pack_chunks, schema).write.parquet(
                f"{folder}/runs"
            )
            edges = {
                s: forest_draws.split_edges(
                    examples.select("bins"), n_rows, len(features), s
                )
                for s in seeds
            }
        n_nodes = max(forest.n_trees * (2**forest.depth - 1) for forest in forests)
        node_draws = {
            seed: forest_draws.node_draws(spark, seed, n_nodes, len(features))
            for seed in seeds
        }
        session = clone_session(spark, _SMALL_BATCH_CONF)
        chunks_df = read_one_split_per_file(
            session,
            lambda scan_session: scan_session.read.schema(schema).parquet(
                f"{folder}/runs"
            ),
        )
        # Every task emits its own partial histograms, so use no more tasks than the row or core count requires.
        n_cores = spark.sparkContext.defaultParallelism
        n_tasks = max(
            ceil(n_rows / MAX_PARTITION_ROWS), min(n_cores, ceil(n_rows / _SLICE_ROWS))
        )

        def fit_target(forest: ForestConfig, target: str) -> list[Node]:
            target_df = project(
                chunks_df, "bins", labels=target, drawn=mask_columns[mask_exprs[forest]]
            ).coalesce(n_tasks)
            feature_indices = [
                features.index(name) for name in forest.kept_features or features
            ]
            feature_subsets = forest_draws.offered_features(
                node_draws[forest.seed], feature_indices, forest.feature_share
            )
            return _grow_trees(
                target_df, forest, iter(feature_subsets.tolist()), edges[forest.seed]
            )

        results = iter(
            run_concurrently(
                spark,
                (
                    partial(fit_target, forest, target)
                    for forest in forests
                    for target in TARGETS
                ),
            )
        )
    return [
        FittedForest(binning, [next(results) for _ in TARGETS], list(ranges))
        for _ in forests
    ]


def _grow_trees(
    chunks_df: DataFrame,
    forest: ForestConfig,
    feature_subsets: Iterator[list[int]],
    edges: np.ndarray,
) -> list[Node]:
    """Grow the trees for one target, with one pass per level. `feature_subsets` yields each node's candidate features."""
    queue = [(tree, 1) for tree in range(forest.n_trees)]
    nodes_to_aggregate, splits, means, parents_df = list(queue), {}, {}, None
    with temporary_tables(chunks_df.sparkSession, "forest") as materialize:
        for level in range(1, forest.depth + 1):
            candidate_features = defaultdict(dict)
            for tree, node in reversed(queue):
                candidate_features[tree][node] = next(feature_subsets)
            root = _Branch()
            for node_key in nodes_to_aggregate:
                root.follow(_path_to_node(splits, *node_key)).wanted.append(node_key)
            partials = chunks_df.mapInArrow(
                partial(_partial_histograms, root, len(edges), forest.n_trees),
                _HISTOGRAM_SCHEMA,
            )
            if parents_df is not None:
                partials = partials.unionByName(parents_df.select(*partials.columns))
            choose_splits = partial(
                _choose_splits,
                dict(candidate_features),
                edges,
                forest.min_leaf,
                level < forest.depth,
            )
            parents_df = materialize(_apply_per_tree(partials, choose_splits))
            best_splits = {
                (row["tree"], row["node"]): row
                for row in parents_df.drop("sums").toArrow().to_pylist()
            }
            queue, nodes_to_aggregate = [], []
            for tree in forest_draws.tree_order(
                chunks_df.sparkSession, candidate_features
            ):
                for node in candidate_features[tree]:
                    split = best_splits[tree, node]
                    child_sums = np.reshape(split["sides"], (2, 3))
                    means[tree, node] = _mean(child_sums.sum(axis=0))
                    if split["feature"] is None:
                        continue
                    splits[tree, node] = split["feature"], split["highest"]
                    children = dict(
                        zip(
                            [(tree, 2 * node), (tree, 2 * node + 1)],
                            child_sums,
                            strict=True,
                        )
                    )
                    means |= {child: _mean(sums) for child, sums in children.items()}
                    impure_children = [
                        child
                        for child, sums in children.items()
                        if abs(_variance(sums)) >= 2**-52
                    ]
                    queue += impure_children
                    nodes_to_aggregate += (
                        [min(children, key=lambda child: children[child][0])]
                        if impure_children
                        else []
                    )
            if not queue:
                break

    def build_subtree(tree: int, node: int) -> Node:
        if (tree, node) not in splits:
            return means[tree, node]
        return [
            *splits[tree, node],
            build_subtree(tree, 2 * node),
            build_subtree(tree, 2 * node + 1),
        ]

    return [build_subtree(tree, 1) for tree in range(forest.n_trees)]


def _apply_per_tree(
    parts: DataFrame, choose_splits: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def apply_to_group(group: pa.Table) -> pa.Table:
        return choose_splits(group)

    return parts.groupBy("tree").applyInArrow(apply_to_group, _LEVEL_SCHEMA)


def _path_to_node(
    splits: Mapping[_NodeKey, tuple[int, int]], tree: int, node: int
) -> list[_PathStep]:
    """Return the path from the root to a node."""
    if node == 1:
        return []
    return [
        *_path_to_node(splits, tree, node // 2),
        (*splits[tree, node // 2], node % 2 == 1),
    ]


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int, count_rows: Callable = len
) -> Iterator[pa.Table]:
    """Combine consecutive batches into tables of about `target_rows` rows, as measured by `count_rows`."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += count_rows(batch)
        if n_rows >= target_rows:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into single-row chunks: bins of shape (features, rows), each target, and each forest's per-tree in-bag bitmasks."""
    for rows in _coalesce_batches(batches, _CHUNK_ROWS):
        chunk = {
            "bins": np.frombuffer(b"".join(rows["bins"].to_numpy()), np.uint8)
            .reshape(len(rows), -1)
            .T
        }
        chunk |= {
            target: rows[target].combine_chunks().to_numpy().astype(np.float64)
            for target in TARGETS
        }
        for name in rows.column_names[len(chunk) :]:
            in_bag = (
                rows[name]
                .combine_chunks()
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), -1)
            )
            chunk[name] = np.packbits(np.ascontiguousarray(in_bag.T), axis=1)
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in chunk.items()}
        )


def _partial_histograms(
    root: _Branch, n_features: int, n_trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partial histogram for each requested node, from the partition's in-bag rows that reach it."""
    totals = defaultdict(partial(np.zeros, (3, n_features * N_BINS)))

    def accumulate(
        data_slice: _HistogramSlice, branch: _Branch, rows: np.ndarray
    ) -> None:
        shared_sums = data_slice.sums(rows) if len(branch.wanted) > 1 else None
        for tree, node in branch.wanted:
            in_bag = data_slice.drawn[tree].take(rows)
            if shared_sums is None or 2 * np.count_nonzero(in_bag) < len(rows):
                totals[tree, node] += data_slice.sums(rows.compress(in_bag))
            else:
                totals[tree, node] += shared_sums - data_slice.sums(
                    rows.compress(~in_bag)
                )
        for (feature, threshold, goes_right), child in branch.onward.items():
            bins = data_slice.bins[feature].take(rows)
            if len(
                child_rows := rows.compress(
                    bins > threshold if goes_right else bins <= threshold
                )
            ):
                accumulate(data_slice, child, child_rows)

    single_chunks = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    for chunks in _coalesce_batches(
        single_chunks,
        _SLICE_ROWS,
        lambda chunk: chunk["labels"][0].as_buffer().size // 8,
    ):
        data_slice = _HistogramSlice(chunks, n_features, n_trees)
        accumulate(data_slice, root, np.arange(data_slice.bins.shape[1]))
    while totals:
        node_keys, sums = zip(
            *(totals.popitem() for _ in range(min(len(totals), 64))), strict=True
        )
        trees, nodes = np.array(node_keys, np.int32).T
        yield pa.record_batch(
            {
                "tree": trees,
                "node": nodes,
                "sums": [histogram.tobytes() for histogram in sums],
            }
        )


def _choose_splits(
    offered: Mapping[int, Mapping[int, list[int]]],
    edges: np.ndarray,
    min_leaf: int,
    keep_sums: bool,
    parts: pa.Table,
) -> pa.Table:
    """Find the best split for each of a tree's frontier nodes, from the parent histograms and the new partial ones."""
    tree = parts["tree"][0].as_py()
    totals = {}
    splits = []
    for node, sums in zip(parts["node"].to_pylist(), parts["sums"], strict=True):
        totals[node] = totals.get(node, 0) + np.frombuffer(sums.as_buffer()).reshape(
            3, *edges.shape
        )
    for node, features in offered.get(tree, {}).items():
        sums = totals[node] if node in totals else totals[node // 2] - totals[node ^ 1]
        left = sums[:, features].cumsum(axis=-1)
        node_total = left[:, :1, -1:]
        right = node_total - left
        n_rows = np.maximum(node_total[0], 1)
        gains = (
            _variance(node_total)
            - left[0] / n_rows * _variance(left)
            - right[0] / n_rows * _variance(right)
        )
        gains *= edges[features] & (np.minimum(left[0], right[0]) >= min_leaf)
        best_index, threshold = np.unravel_index(np.argmax(gains), gains.shape)
        splits.append(
            {
                "tree": tree,
                "node": node,
                "sums": sums.tobytes() if keep_sums else None,
                "feature": (
                    features[best_index] if gains[best_index, threshold] > 0 else None
                ),
                "highest": threshold,
                "sides": [
                    *left[:, best_index, threshold],
                    *right[:, best_index, threshold],
                ],
            }
        )
    split_fields = {
        "feature": pa.int32(),
        "highest": pa.int32(),
        "sides": pa.list_(pa.float64()),
    }
    return pa.Table.from_pylist(
        splits, pa.schema([*parts.schema, *split_fields.items()])
    )


def _mean(sums: np.ndarray) -> float:
    return float(sums[1] / max(sums[0], 1))


def _variance(sums: np.ndarray) -> np.ndarray:
    n_rows = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / n_rows) / n_rows


def _mean_forecast(trees: Sequence[Node], bins: np.ndarray) -> np.ndarray:
    """Average the trees' forecasts for `bins` of shape (features, rows). Splits shared by several nodes are evaluated once."""
    total, split_masks = np.zeros(bins.shape[1]), {}

    def assign_leaves(node: Node, leaf_values: list[float]) -> np.ndarray:
        if not isinstance(node, list):
            leaf_values.append(node)
            return np.min_scalar_type(len(leaf_values) - 1).type(len(leaf_values) - 1)
        feature, threshold, *children = node
        if (feature, threshold) not in split_masks:
            split_masks[feature, threshold] = (bins[feature] > threshold).view(np.uint8)
        left, right = (assign_leaves(child, leaf_values) for child in children)
        # Leaves are numbered from left to right.
        return np.maximum(left, split_masks[feature, threshold] * right)

    for tree in trees:
        leaf_values = []
        leaf_indices = assign_leaves(tree, leaf_values)
        total += np.take(leaf_values, leaf_indices)
    return total / len(trees)
