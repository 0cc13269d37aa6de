"""Quantile feature binning, shared by the random forest and gradient boosting models of a fold.

Spark builds a histogram over fixed, log-spaced fine bins, in one pass for all folds. Counts merge exactly, so
unlike with sampling or a quantile sketch, the resulting bins do not depend on how the rows are partitioned.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from panelcast.functions.expressions import aggregate, array, literal, project

N_BINS = 32

# Fine bins (the `rung` column) are 1.6% apart, with a minimum width of 0.000016, and extend beyond +/-1e17.
_MAGNIFICATION = 1_000
_RUNGS_PER_UNIT = 64
_RUNGS_PER_SIDE = 3_072
_FINE_BIN_EXPR = f"signum(value) * least(rint(asinh(abs(value) * {_MAGNIFICATION}) * {_RUNGS_PER_UNIT}), {_RUNGS_PER_SIDE})"


@dataclass(frozen=True)
class Binning:
    """Interior bin edges (inclusive lower bounds) for each feature, and the number of rows they were fitted on."""

    edges: Mapping[str, Sequence[float]]
    n_rows: int

    def bucketizer(self, features: Sequence[str]) -> Bucketizer:
        """Build a `Bucketizer` that adds `<feature>_bin` for each of `features`, which must not contain nulls."""
        # MLlib requires at least two bins, so a constant feature gets an empty second bin.
        splits = [
            [-inf, *(self.edges[name] or [sys.float_info.max]), inf]
            for name in features
        ]
        return Bucketizer(
            splitsArray=splits,
            inputCols=list(features),
            outputCols=[f"{name}_bin" for name in features],
        )

    def apply(self, values: np.ndarray) -> np.ndarray:
        """Bin an (n_rows, n_features) matrix of all features, returning indices of shape (n_features, n_rows)."""
        columns = zip(self.edges.values(), values.T, strict=True)
        return np.array(
            [np.searchsorted(edges, column, "right") for edges, column in columns],
            np.uint8,
        )

    def packed(self, df: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
        """Select `passthrough_columns` and `bins`, a one-byte bin index per feature. Features must not be null."""

        def pack_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = np.array(
                    [
                        column.to_numpy()
                        for column in batch.columns[len(passthrough_columns) :]
                    ]
                )
                buffer = pa.py_buffer(self.apply(values.T).T.tobytes())
                bins = pa.Array.from_buffers(
                    pa.binary(len(self.edges)), len(batch), [None, buffer]
                )
                yield batch.select(passthrough_columns).append_column(
                    "bins", bins.cast(pa.binary())
                )

        schema = df.select(
            *passthrough_columns, lit(b"").alias("bins")
        ).schema.toNullable()
        feature_exprs = {f"{name}_value": f"double({name})" for name in self.edges}
        return project(df, *passthrough_columns, **feature_exprs).mapInArrow(
            pack_bins, schema
        )


def fit_binnings(
    df: DataFrame, features: Sequence[str], cutoffs: Iterable[date]
) -> dict[date, Binning]:
    """Fit a `Binning` on the rows before each cutoff month, skipping cutoffs with no earlier rows."""
    cutoffs = sorted(set(cutoffs))
    if not cutoffs:
        return {}
    first_fold = " + ".join(f"int(month >= {literal(cutoff)})" for cutoff in cutoffs)
    unpivot_expr = f"posexplode({array(f'double({name})' for name in features)}) AS (feature, value)"
    long_df = project(
        df.filter(f"month < {literal(cutoffs[-1])}"),
        unpivot_expr,
        first_fold=first_fold,
    )
    # Safe to collect: there is at most one row per fold, feature and fine bin.
    counts = (
        aggregate(
            long_df,
            "first_fold",
            "feature",
            f"int({_FINE_BIN_EXPR}) AS rung",
            n="count(*)",
        )
        .toArrow()
        .to_pandas()
    )
    binnings = {}
    for fold, cutoff in enumerate(cutoffs):
        histograms = (
            counts[counts.first_fold <= fold].groupby(["feature", "rung"]).n.sum()
        )
        if len(histograms):
            edges = {
                name: _compute_bin_edges(*histograms[k].reset_index().to_numpy().T)
                for k, name in enumerate(features)
            }
            binnings[cutoff] = Binning(edges, int(histograms[0].sum()))
    return binnings


def _compute_bin_edges(fine_bins: np.ndarray, counts: np.ndarray) -> list[float]:
    """Compute one feature's bin edges, placed midway between non-empty fine bins.

    Each fine bin's count is capped at one bin's share of the rows, so a mostly-zero feature still has bins for its
    other values. The top quantile is split at its widest gap to separate outliers (shared cards) from heavy users.
    """
    split_indices = np.arange(len(fine_bins) - 1)
    if len(split_indices) >= N_BINS:
        cum_weights = np.cumsum(np.minimum(counts, counts.sum() / N_BINS))
        quantiles = np.searchsorted(
            cum_weights[:-2], cum_weights[-1] * np.arange(1, N_BINS - 1) / (N_BINS - 1)
        )
        split_indices = np.union1d(
            quantiles, quantiles[-1] + np.argmax(np.diff(fine_bins[quantiles[-1] :]))
        )
    midpoints = (fine_bins[split_indices] + fine_bins[split_indices + 1]) // 2 + 0.5
    return (np.sinh(midpoints / _RUNGS_PER_UNIT) / _MAGNIFICATION).tolist()
