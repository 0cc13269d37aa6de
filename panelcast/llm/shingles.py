"""Word shingling and detection of shingles shared between documents.

Nearly all shingles occur only once, and filtering them out dominates the cost of a similarity join. Shingles are
shuffled as packed arrays at about six bytes per shingle, and only the shared ones are returned. Shingles that occur
in exactly the same documents are interchangeable, so they are collapsed into one weighted token.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from panelcast.functions.expressions import aggregate
from panelcast.llm.words import (
    hash_strings,
    lookup_indices,
    find_run_boundaries,
    splitmix64,
    split_batches,
    split_words,
)

HASH_BITS = 56

# Shingles in at least this many documents are hot keys: they are counted up front and spread across tasks.
MIN_COMMON_COUNT = 1000
MAX_COMMON_SHINGLES = 2**19

BUCKET_POSTINGS = 2**20
_BUFFER_POSTINGS = 2**20
_MIN_BUCKET_BITS = 8

# Each shuffle partitions postings by this many bits. More buckets take several shuffles, to keep packed arrays large.
BITS_PER_EXCHANGE = 12
_NUM_SALTS = 16

_PACKED_SCHEMA = "bucket long, n long, doc_ids binary, shingles binary"

# Parallel arrays of document ids and shingle hashes.
_Postings = tuple[np.ndarray, np.ndarray]


class _CommonShingles(NamedTuple):
    shingles: np.ndarray
    counts: np.ndarray


def summarise_shingle_sets(texts: DataFrame, n_words: int) -> DataFrame:
    """Summarise shingle sets in a single pass over `doc_id` and `text`, returning two kinds of rows.

    Each text gets a row with its `doc_id`, shingle set `size` and `set_digest`. Shingles that occur in more than
    two texts of a batch get a row with `shingle` and a partial count `n_docs`.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            row_indices, shingles = _hash_shingles(batch["text"], n_words)
            hash_sums = np.zeros((2, len(batch)), np.uint64)
            np.add.at(hash_sums[0], row_indices, splitmix64(shingles))
            np.add.at(hash_sums[1], row_indices, shingles.view(np.uint64))
            digests = pa.array([row_sums.tobytes() for row_sums in hash_sums.T])
            set_stats = {
                "doc_id": batch["doc_id"],
                "size": np.bincount(row_indices, minlength=len(batch)),
                "set_digest": digests,
            }
            distinct, counts = np.unique(shingles, return_counts=True)
            frequent = {"shingle": distinct[counts > 2], "n_docs": counts[counts > 2]}
            yield from pa.concat_tables(
                [pa.table(set_stats), pa.table(frequent)], promote_options="default"
            ).to_batches()

    return texts.mapInArrow(
        summarise_partition,
        "doc_id long, size long, set_digest binary, shingle long, n_docs long",
    )


def build_shared_tokens(
    texts: DataFrame, summary: DataFrame, n_words: int
) -> DataFrame:
    """Return the tokens of each `doc_id`. A `token` represents `weight` shingles shared by the same `frequency` documents.

    `summary` is the materialised output of `summarise_shingle_sets`. The most common shingles each get their own token.
    """
    counts = aggregate(
        summary.filter("shingle IS NOT NULL"), "shingle", n_docs="sum(n_docs)"
    )
    common_counts = counts.filter(f"n_docs >= {MIN_COMMON_COUNT}").orderBy(
        desc("n_docs"), "shingle"
    )
    common_table = common_counts.limit(MAX_COMMON_SHINGLES).toArrow().sort_by("shingle")
    common = _CommonShingles(
        common_table["shingle"].to_numpy(), common_table["n_docs"].to_numpy()
    )
    n_postings = summary.selectExpr("coalesce(sum(size), 0)").first()[0]
    n_bits = max(_MIN_BUCKET_BITS, (n_postings // BUCKET_POSTINGS).bit_length())
    first_stage_bits, *later_stage_bits = [
        *range(BITS_PER_EXCHANGE, n_bits, BITS_PER_EXCHANGE),
        n_bits,
    ]

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_postings(
            _iter_postings(batches, n_words), first_stage_bits, common
        )

    def rebucket_postings(
        bits: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_postings(_unpack_postings(batches), bits, common)

    def compute_weights(bucket: pa.Table) -> pa.Table:
        return _compute_token_weights(
            *_concat_postings(_unpack_postings(bucket.to_batches())), common
        )

    packed = texts.filter("doc_id IS NOT NULL").mapInArrow(
        build_postings, _PACKED_SCHEMA
    )
    for bits in later_stage_bits:
        repartitioned = packed.repartition(
            "bucket", expr(f"pmod(xxhash64(shingles), {_NUM_SALTS})")
        )
        packed = repartitioned.sortWithinPartitions("bucket").mapInArrow(
            partial(rebucket_postings, bits), _PACKED_SCHEMA
        )
    weights = packed.groupBy("bucket").applyInArrow(
        compute_weights, "doc_id long, frequency long, token long, weight long"
    )
    return aggregate(weights, "doc_id", "frequency", "token", weight="sum(weight)")


def _hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles. A text under `n_words` words is one shingle."""
    words = split_words(pc.ascii_lower(texts))
    # Zero padding after each text completes short texts and stops shingles from crossing text boundaries.
    positions = np.arange(len(words.codes)) + words.owners * (n_words - 1)
    padded = np.zeros(len(positions) + (len(texts) + 1) * (n_words - 1), np.uint64)
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    window_hashes = np.zeros(len(padded) - n_words + 1, np.uint64)
    for offset in range(n_words):
        window_hashes *= np.uint64(0xD6E8FEB86659FD93)
        window_hashes += padded[offset : offset + len(window_hashes)]
    is_start = padded[positions + n_words - 1] != 0
    is_start[find_run_boundaries(words.owners)[:-1]] = True
    row_indices = words.owners[is_start]
    shingles = (splitmix64(window_hashes[positions[is_start]]) >> 64 - HASH_BITS).view(
        np.int64
    )
    dedup_keys = (
        shingles + splitmix64(np.arange(len(texts))).view(np.int64)[row_indices]
    )
    order = np.argsort(dedup_keys)
    is_distinct = np.zeros(len(dedup_keys), bool)
    is_distinct[order[find_run_boundaries(dedup_keys[order])[:-1]]] = True
    return row_indices[is_distinct], shingles[is_distinct]


def _iter_postings(
    batches: Iterable[pa.RecordBatch], n_words: int
) -> Iterator[_Postings]:
    for batch in split_batches(batches):
        row_indices, shingles = _hash_shingles(batch["text"], n_words)
        yield batch["doc_id"].to_numpy()[row_indices], shingles


def _concat_postings(parts: Iterable[_Postings]) -> _Postings:
    doc_ids, shingles = zip(*parts, strict=True)
    return np.concatenate(doc_ids), np.concatenate(shingles)


def _buffer_postings(parts: Iterable[_Postings]) -> Iterator[_Postings]:
    pending, n_pending = [], 0
    for part in parts:
        pending.append(part)
        n_pending += len(part[0])
        if n_pending >= _BUFFER_POSTINGS:
            pending = [_concat_postings(pending)]
            n_pending = 0
            yield pending.pop()
    if n_pending:
        yield _concat_postings(pending)


def _pack_postings(
    parts: Iterable[_Postings], n_bits: int, common: _CommonShingles
) -> Iterator[pa.RecordBatch]:
    """Pack postings into rows bucketed by shingle hash prefix. Common shingles are bucketed by document id instead."""

    def pack_buffer(doc_ids: np.ndarray, shingles: np.ndarray) -> pa.RecordBatch:
        buckets = (shingles >> HASH_BITS - n_bits).astype(
            np.min_scalar_type(2**n_bits - 1)
        )
        is_common = lookup_indices(common.shingles, shingles) >= 0
        buckets[is_common] = splitmix64(doc_ids[is_common]) >> 64 - n_bits
        order = np.argsort(buckets, kind="stable")
        bounds = find_run_boundaries(buckets[order])
        groups = np.split(order, bounds[1:-1])
        columns = {
            "bucket": buckets[order[bounds[:-1]]].astype(np.int64),
            "n": np.diff(bounds),
            "doc_ids": [
                _compress(np.diff(doc_ids[group], prepend=0)) for group in groups
            ],
            "shingles": [_compress(shingles[group]) for group in groups],
        }
        return pa.record_batch(columns)

    # Unlike a for loop, starmap releases each buffer before the next one is filled.
    return starmap(pack_buffer, _buffer_postings(parts))


def _unpack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[_Postings]:
    for batch in batches:
        for n, id_deltas, shingles in zip(
            batch["n"].to_pylist(), batch["doc_ids"], batch["shingles"], strict=True
        ):
            yield np.cumsum(_decompress(id_deltas.as_buffer(), n)), _decompress(
                shingles.as_buffer(), n
            )


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress with zstd. Grouping bytes by significance lets constant bytes compress away."""
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(data: pa.Buffer, n: int) -> np.ndarray:
    return (
        np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8)
        .reshape(8, n)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


def _compute_token_weights(
    doc_ids: np.ndarray, shingles: np.ndarray, common: _CommonShingles
) -> pa.Table:
    """Collapse one bucket's shared shingles into weighted tokens. A token is the sum of its documents' id hashes."""
    order = np.argsort(shingles)
    counts = np.diff(find_run_boundaries(shingles[order]))
    shared_indices = order[
        np.repeat(counts > 1, counts)
        | (lookup_indices(common.shingles, shingles[order]) >= 0)
    ]
    shared_indices = shared_indices[
        np.lexsort((doc_ids[shared_indices], shingles[shared_indices]))
    ]
    shared_indices = shared_indices[
        find_run_boundaries(doc_ids[shared_indices], shingles[shared_indices])[:-1]
    ]
    doc_ids = doc_ids[shared_indices]
    shingles = shingles[shared_indices]

    bounds = find_run_boundaries(shingles)
    tokens = np.repeat(
        np.add.reduceat(splitmix64(doc_ids), bounds[:-1]).view(np.int64),
        np.diff(bounds),
    )
    frequencies = np.repeat(np.diff(bounds), np.diff(bounds))
    common_indices = lookup_indices(common.shingles, shingles)
    tokens[common_indices >= 0], frequencies[common_indices >= 0] = (
        shingles[common_indices >= 0],
        common.counts[common_indices[common_indices >= 0]],
    )
    postings = pa.table({"doc_id": doc_ids, "frequency": frequencies, "token": tokens})
    weights = postings.group_by(postings.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return weights.rename_columns({"count_all": "weight"})
