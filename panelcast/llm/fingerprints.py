"""Similarity digests from statistically improbable features (Roussev, 2010).

Each sliding window of bytes is ranked by how rare its entropy is in the corpus. Windows that are the rarest in
many neighbourhoods are selected as features and inserted, in text order, into a sequence of small Bloom filters.
The similarity of two digests is the bit overlap of their filters beyond what is expected by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from panelcast.functions.expressions import aggregate, project
from panelcast.llm.words import (
    split_bytes,
    get_bytes_and_offsets,
    find_run_boundaries,
    splitmix64,
    iter_slices,
    split_batches,
)

# WINDOW is both the window size in bytes and the neighbourhood size in windows.
WINDOW = 32
MIN_VOTES = 8

FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_FILTER_BYTES = FILTER_BITS // 8
_N_LEVELS = 1001

# Windows in the lowest tenth of the entropy scale, such as lines of dashes, are rare but uninformative.
_WEAK_LEVELS = 100

# Overlap only counts beyond this many standard deviations above the expected overlap of unrelated filters.
_CHANCE_DEVIATIONS = 3

_CHUNK_BYTES = 2**17
_BLOCK_FILTERS = 64

# Reduction in a window's entropy level from a byte value, indexed by its count, in units of 2 ** -16.
_COUNTS = np.arange(WINDOW + 1)
_REDUNDANCY = (
    _COUNTS
    * np.log2(np.maximum(_COUNTS, 1))
    / (WINDOW * np.log2(WINDOW))
    * (_N_LEVELS - 1)
    * 2**16
)
_REDUNDANCY_STEPS = np.diff(np.rint(_REDUNDANCY)).astype(np.int32)


def compute_rarity_ranks(docs: DataFrame) -> np.ndarray:
    """Rank entropy levels by frequency across all windows of `text`, rarest first, breaking ties by higher entropy.

    Digests are only comparable if they were built with the same ranks, so store the ranks alongside them.
    """
    partial_counts = project(docs, text="coalesce(text, '')").mapInArrow(
        _count_levels, "level long, n long"
    )
    histogram = aggregate(partial_counts, "level", n="sum(n)").toArrow()
    counts = np.zeros(_N_LEVELS, np.int64)
    counts[histogram["level"].to_numpy()] = histogram["n"].to_numpy()
    levels = np.arange(_N_LEVELS)
    return np.argsort(np.lexsort((-levels, counts, levels < _WEAK_LEVELS))).astype(
        np.uint32
    )


def digest(text: Column, rarity_ranks: np.ndarray) -> Column:
    """Compute the binary digest of the full text, with one 256-byte Bloom filter per roughly 5,000 bytes.

    Identical texts have identical digests. Null is treated as empty, and text shorter than a window is one feature.
    """

    @arrow_udf("binary")
    def digest_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _compute_digests(texts[row_slice], rarity_ranks)
                for row_slice in iter_slices(texts)
            ]
        ).cast(pa.binary())

    return digest_texts(coalesce(text, lit("")))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Score the similarity of two digests: 1 if identical, about 0 if unrelated, null if either is null.

    All pairs of Bloom filters are compared, so runtime is proportional to the product of the digest lengths.
    """

    @arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
        return pa.array(
            [_digest_similarity(a, b) if a and b else None for a, b in pairs],
            pa.float64(),
        )

    return compare(first, second)


def with_fingerprints(docs: DataFrame, rarity_ranks: np.ndarray) -> DataFrame:
    """Add or replace the `fingerprint` column with the `digest` of each row's `text`.

    No shuffle is required, and empty input returns no rows.
    """
    return docs.withColumn("fingerprint", digest(col("text"), rarity_ranks))


def _entropy_levels(data: np.ndarray) -> np.ndarray:
    """Compute the rolling entropy (0 to 1000) of each window, updating it for the incoming and outgoing byte."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        is_match = (data[lag:] == data[:-lag]).view(np.uint8)
        matches_before[lag:] += is_match
        matches_after[:-lag] += is_match
    deltas = _REDUNDANCY_STEPS.take(matches_before)
    deltas[WINDOW:] -= _REDUNDANCY_STEPS.take(matches_after[:-WINDOW])
    return _N_LEVELS - 1 - (np.cumsum(deltas, dtype=np.int32)[WINDOW - 1 :] >> 16)


def _window_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the entropy level at each byte of concatenated texts, or `_N_LEVELS` if the window overruns its text."""
    levels = np.full(len(data), _N_LEVELS, np.uint16)
    for start in range(0, len(data) - WINDOW + 1, _CHUNK_BYTES):
        chunk_levels = _entropy_levels(data[start : start + _CHUNK_BYTES + WINDOW - 1])
        levels[start : start + len(chunk_levels)] = chunk_levels
    partial_window_starts = (offsets[1:, None] - np.arange(1, WINDOW)).ravel()
    levels[partial_window_starts[partial_window_starts >= 0]] = _N_LEVELS
    return levels


def _count_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_LEVELS + 1, np.int64)
    for batch in split_batches(batches):
        counts += np.bincount(
            _window_levels(*get_bytes_and_offsets(batch["text"])), minlength=len(counts)
        )
    yield pa.record_batch({"level": np.arange(_N_LEVELS), "n": counts[:-1]})


def _select_popular_windows(levels: np.ndarray, rarity_ranks: np.ndarray) -> np.ndarray:
    """Return the positions of windows that are the rarest (leftmost on ties) in at least `MIN_VOTES` neighbourhoods."""
    shifted_ranks = np.append(rarity_ranks, _N_LEVELS).astype(np.uint32) << 20
    padded = np.pad(levels, WINDOW - 1, constant_values=_N_LEVELS)
    selected = [np.empty(0, np.int64)]
    for start in range(0, len(levels), _CHUNK_BYTES):
        minima = shifted_ranks.take(
            padded[start : start + _CHUNK_BYTES + 2 * (WINDOW - 1)]
        )
        minima |= np.arange(len(minima), dtype=np.uint32)
        for step in range(WINDOW.bit_length() - 1):
            minima = np.minimum(minima[: -(2**step)], minima[2**step :])
        bounds = find_run_boundaries(minima)
        candidates = (
            minima[bounds[:-1][np.diff(bounds) >= MIN_VOTES]] & (2**20 - 1)
        ).astype(np.int64) - (WINDOW - 1)
        selected.append(
            start + candidates[(candidates >= 0) & (candidates < _CHUNK_BYTES)]
        )
    positions = np.concatenate(selected)
    return positions[padded[positions + WINDOW - 1] < _N_LEVELS]


def _features(
    texts: pa.Array, rarity_ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's text index and hash, in order and deduplicated per text. Every text has at least one."""
    data, offsets = get_bytes_and_offsets(texts)
    positions = _select_popular_windows(_window_levels(data, offsets), rarity_ranks)
    short_indices = np.flatnonzero(np.diff(offsets) < WINDOW)
    text_indices = np.append(
        np.searchsorted(offsets, positions, "right") - 1, short_indices
    )
    windows = sliding_window_view(np.pad(data, (0, WINDOW)), WINDOW)[
        np.append(positions, offsets[short_indices])
    ]
    # Pad short texts with a byte that never occurs in UTF-8.
    windows[len(positions) :][
        np.arange(WINDOW) >= np.diff(offsets)[short_indices, None]
    ] = 0xFF
    hashes = np.zeros(len(text_indices), np.uint64)
    for block in windows.view("<u8").T:
        hashes = splitmix64(hashes ^ block)
    unique_indices = np.sort(
        np.unique(hashes + splitmix64(text_indices), return_index=True)[1]
    )
    order = unique_indices[np.argsort(text_indices[unique_indices], kind="stable")]
    return text_indices[order], hashes[order]


def _compute_digests(texts: pa.Array, rarity_ranks: np.ndarray) -> pa.Array:
    text_indices, hashes = _features(texts, rarity_ranks)
    bounds = find_run_boundaries(text_indices)
    filter_offsets = np.append(0, np.cumsum(-(-np.diff(bounds) // FEATURES_PER_FILTER)))
    filter_indices = (
        filter_offsets[text_indices]
        + (np.arange(len(text_indices)) - bounds[text_indices]) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for i in range(BITS_PER_FEATURE):
        bits[filter_indices, hashes // FILTER_BITS**i % FILTER_BITS] = True
    return split_bytes(np.packbits(bits), filter_offsets * _FILTER_BYTES)


def _digest_similarity(first: bytes, second: bytes) -> float:
    """Score each Bloom filter against its best match in the other digest, weighted by its number of set bits."""
    if first == second:
        return 1.0
    a, b = (
        np.frombuffer(buffer, np.uint64).reshape(-1, FILTER_BITS // 64)
        for buffer in (first, second)
    )
    bits_a, bits_b = (
        np.bitwise_count(filters).sum(1, dtype=float) for filters in (a, b)
    )
    matched_a, matched_b = 0.0, np.zeros(len(b))
    for start in range(0, len(a), _BLOCK_FILTERS):
        block = slice(start, start + _BLOCK_FILTERS)
        overlap = np.bitwise_count(a[block, None] & b).sum(2)
        block_bits = bits_a[block, None]
        max_overlap = np.minimum(block_bits, bits_b)
        expected = block_bits * bits_b / FILTER_BITS
        threshold = np.minimum(
            expected + _CHANCE_DEVIATIONS * np.sqrt(expected), max_overlap - 1
        )
        matched = (
            max_overlap * np.maximum(overlap - threshold, 0) / (max_overlap - threshold)
        )
        matched_a = matched_a + matched.max(1).sum()
        matched_b = np.maximum(matched_b, matched.max(0))
    return min(1.0, (matched_a + matched_b.sum()) / (bits_a.sum() + bits_b.sum()))
