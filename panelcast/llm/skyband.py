"""Executor-side computation of the k-skyband: terms dominated by fewer than k others (Papadias et al., 2005).

A term dominates a later term if its count `n` is greater or equal and its count `lang_n` is less or equal.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

from panelcast.llm.words import find_run_boundaries

# Terms are compared pairwise only within blocks of this size. Earlier blocks are checked using prefix minima.
BLOCK_TERMS = 512

_INT64_MAX = np.iinfo(np.int64).max


def skybands(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Yield the k-skyband rows for each `lang` and `source`. Input must be sorted by these keys, then by term.

    A term with k dominators also has k dominators in the skyband, so only the skyband is kept between blocks.
    """
    for _, blocks in groupby(_split_batches_by_group(batches), itemgetter(0)):
        band = np.empty((2, 0), np.int64)
        for _, block in blocks:
            points = np.stack([block["n"].to_numpy(), block["lang_n"].to_numpy()])
            skyband_indices = _find_skyband_indices(points, band, k)
            band = np.hstack([band, points[:, skyband_indices]])
            yield block.take(skyband_indices)


def _split_batches_by_group(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        keys = [batch[name] for name in ("lang", "source")]
        for start, end in pairwise(
            find_run_boundaries(
                *(key.dictionary_encode().indices.to_numpy() for key in keys)
            )
        ):
            group_key = tuple(key[start].as_py() for key in keys)
            yield from (
                (group_key, batch[offset : min(offset + BLOCK_TERMS, end)])
                for offset in range(start, end, BLOCK_TERMS)
            )


def _find_skyband_indices(points: np.ndarray, band: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of points with fewer than k dominators among `band` and the preceding points."""
    n_band_dominators = _count_dominators(points, band, k)
    candidates = np.flatnonzero(n_band_dominators < k)
    n, lang_n = points[:, candidates]
    n_block_dominators = np.tril(
        (n >= n[:, None]) & (lang_n <= lang_n[:, None]), -1
    ).sum(axis=1)
    return candidates[n_band_dominators[candidates] + n_block_dominators < k]


def _count_dominators(points: np.ndarray, band: np.ndarray, k: int) -> np.ndarray:
    """Count each point's dominators in `band`, capped at k.

    With the skyband sorted by descending `n`, each iteration finds the next smallest `lang_n` of every prefix.
    """
    n, lang_n = band[:, np.argsort(-band[0])]
    prefix_lengths = np.searchsorted(-n, -points[0], "right")
    counts = np.zeros(points.shape[1], np.int64)
    for _ in range(min(k, len(lang_n))):
        prefix_min = np.minimum.accumulate(np.append(_INT64_MAX, lang_n))
        counts += prefix_min[prefix_lengths] <= points[1]
        lang_n = np.maximum(lang_n, prefix_min[:-1])
    return counts
