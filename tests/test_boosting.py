"""Tests for distributed gradient boosting and the feature binning it shares with the forest model."""

import tracemalloc
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from panelcast.learners import boosting
from panelcast.learners.binning import N_BINS, fit_binnings
from panelcast.learners.blocks import MAX_PARTIALS, CachedBlocks
from panelcast.learners.boosting import fit_boosters
from panelcast.runtime import files
from panelcast.runtime.workspace import get_shared_root
from tests.support import to_pandas, make_table

CUTOFF = date(2026, 2, 1)
COLUMNS = ["a", "b", "noise", "n44", "n70"]


@pytest.fixture(scope="module")
def rows(spark):
    """Generate rows where `n44` is an exact function of `a` and `b`, and `n70` equals `a` with 10% outliers."""
    return spark.range(3_000).selectExpr(
        "id AS employee_id",
        "if(id < 2400, DATE '2026-01-01', DATE '2026-02-01') AS month",
        "pmod(xxhash64(id, 1), 4) AS a",
        "pmod(xxhash64(id, 2), 4) AS b",
        "pmod(xxhash64(id, 3), 1000) / 7 AS noise",
        "if(a >= 2, 20, 2) + if(a >= 2 AND b >= 1, 6, 0) AS n44",
        "a + if(id % 10 = 0, 100, 0) AS n70",
    )


def fit(df, *boosters, task_rows=4_000, patience=None):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(boosting, "TASK_ROWS", task_rows * len(boosters))
        tasks = [(booster, CUTOFF) for booster in boosters]
        fits = fit_boosters(
            df, tasks, fit_binnings(df, COLUMNS[:3], [CUTOFF]), patience
        )
    return [fits[booster, CUTOFF] for booster in boosters]


def compute_bins(spark, values: np.ndarray) -> np.ndarray:
    """Return the bin index of each value, asserting that Spark and NumPy agree."""
    records = [
        {"month": date(2026, 1, 1), "x": value, "constant": 1.0}
        for value in values.tolist()
    ]
    df = make_table(
        spark, records, {"month": "date", "x": "double", "constant": "double"}
    )
    binning = fit_binnings(df, ["x", "constant"], [CUTOFF])[CUTOFF]
    binned = to_pandas(binning.bucketizer(["x", "constant"]).transform(df))
    assert (
        binning.apply(binned[["x", "constant"]].to_numpy()).T
        == binned[["x_bin", "constant_bin"]]
    ).all(axis=None)
    return binned.x_bin.to_numpy()


def test_sparse_feature_keeps_bins_for_nonzero_values(spark):
    bins = compute_bins(
        spark, np.concatenate([np.zeros(9_000), np.linspace(0.01, 1, 1_000)])
    )
    assert 20 < len(np.unique(bins)) <= N_BINS and bins[0] < bins[9_000]


def test_large_outliers_get_separate_bin(spark):
    bins = compute_bins(spark, np.concatenate([np.arange(9_000) % 50, [280, 300]]))
    assert bins[:-2].max() < bins[-2]


def test_bin_edges_are_fitted_per_fold(rows):
    shifted_df = rows.selectExpr(
        "month", f"if(month < DATE '{CUTOFF}', -a, 10 + a) AS a"
    )
    binnings = fit_binnings(
        shifted_df, ["a"], [date(2026, 1, 1), CUTOFF, date(2026, 3, 1)]
    )
    assert [
        (binning.n_rows, len(binning.edges["a"])) for binning in binnings.values()
    ] == [(2_400, 3), (3_000, 7)]
    assert np.floor(binnings[CUTOFF].edges["a"]).tolist() == [-3, -2, -1]


def test_tree_reduce_sums_many_blocks(rows):
    with CachedBlocks.pack(rows.repartition(MAX_PARTIALS + 1), ["n44"]) as blocks:
        assert blocks.total(lambda block: {"n44": block["values"].sum()}) == {
            "n44": to_pandas(rows).n44.sum()
        }


def test_band_lookup_matches_logarithmic_formula():
    residuals = np.concatenate(
        [np.arange(-17, 17, boosting._RESOLUTION), [-1e9, -40.5, 40.5, 1e9]]
    )
    expected = (
        np.sign(residuals)
        * np.minimum(np.ceil(16 * np.log1p(20 * np.abs(residuals))), 256)
        + 256
    )
    assert np.array_equal(boosting._lookup_bands(residuals), expected)
