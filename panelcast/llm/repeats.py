"""Corpus-wide deduplication of lines, paragraphs and copied passages embedded in them.

Each unit is normalised and hashed, units are grouped by digest across the corpus, and only the first occurrence
is kept. A passage copied into the middle of a line changes that line's digest, so the shortest sentence runs
that meet a minimum length are also hashed as units. Long sentences are split at words selected by their hash
(winnowing; Schleimer et al., 2003), so passages without punctuation are detected too.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr

from panelcast.functions.expressions import aggregate, project
from panelcast.llm.groups import left_join_results
from panelcast.llm.words import (
    TEXT_EXPR,
    Words,
    hash_strings,
    get_bytes_and_offsets,
    configure_arrow_batch_size,
    normalise,
    find_run_boundaries,
    splitmix64,
    iter_slices,
    split_words,
)

# Every window of this many consecutive words contains a unit boundary.
MAX_GAP_WORDS = 12

_NEWLINES_BY_UNIT = {"line": 1, "paragraph": 2}
_SENTENCE_END = r"""[.!?…。！？]["'\p{Pe}\p{Pf}]*$"""
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. Lines or paragraphs of any length are compared, unless empty after normalisation.

    Normalisation ignores case, punctuation outside numbers, Unicode form and whitespace differences. With
    `sentence_runs`, a copied passage is removed except for at most `MAX_GAP_WORDS` words at each end, provided the
    rest has at least `min_chars` normalised characters. Shorter runs are kept because they can match by chance.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_chars: int = 100
    sentence_runs: bool = True


def remove_duplicate_spans(
    docs: DataFrame, units: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove duplicate spans from `text` and list them in `removed`, replacing any existing column of that name.

    The first occurrence in the lowest `doc_id` is kept. Each removed span has `start` and `end` code point offsets
    into the original text and includes the whitespace on one side. Null or empty texts and rows with a null id are
    unchanged. Rows with the same id and text count as one document and have the same spans removed; different texts
    sharing an id are ordered by hash. Long texts are not truncated, and empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    join_keys = {"doc_id": "bigint(doc_id)", "text_hash": "hash(text)"}
    texts = project(docs.filter("doc_id IS NOT NULL"), **join_keys, text=TEXT_EXPR)
    schema = "digest long, settled boolean, doc_id long, text_hash int, span long"
    occurrences = texts.mapInArrow(partial(_extract_occurrences, units), schema)
    spans = aggregate(
        _find_duplicate_spans(occurrences),
        *join_keys,
        removed="sort_array(collect_set(span))",
    )

    remove_spans_udf = arrow_udf(
        _remove_spans_batch,
        "struct<text: string, cuts: array<struct<start: int, end: int>>>",
    )
    affected_text = expr(f"if(removed IS NULL, NULL, {TEXT_EXPR})")
    results = left_join_results(docs, spans, **join_keys).withColumn(
        "removed", remove_spans_udf(affected_text, "removed")
    )
    return results.withColumns(
        {"text": coalesce("removed.text", "text"), "removed": col("removed.cuts")}
    )


def _find_duplicate_spans(occurrences: DataFrame) -> DataFrame:
    """Return duplicate occurrences, excluding any that overlap the unit's first occurrence, which must stay intact."""
    window = "OVER (PARTITION BY digest, settled ORDER BY doc_id, text_hash, span ROWS UNBOUNDED PRECEDING)"
    first_exprs = {
        f"first_{name}": f"first({name}) {window}"
        for name in ("doc_id", "text_hash", "span")
    }
    in_other_doc = "doc_id != first_doc_id OR text_hash != first_text_hash"
    starts_after_first = f"shiftright(span, 32) >= (first_span & {2**32 - 1})"
    return project(occurrences, "*", **first_exprs).filter(
        f"settled OR {in_other_doc} OR {starts_after_first}"
    )


def _extract_occurrences(
    units: DedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield all unit occurrences, marking duplicates found within a batch as `settled`.

    Settled spans are merged and assigned new digests to avoid skew: a very common line sends only one row per batch
    to its group. A unit overlapping the batch's first occurrence is not settled, as another batch may have an earlier one.
    """
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        text_hashes = batch["text_hash"].to_numpy()
        parts = (
            _hash_units(batch["text"][rows], units, rows.start)
            for rows in iter_slices(batch["text"])
        )
        row_indices, spans, digests = map(np.concatenate, zip(*parts, strict=True))
        doc_ranks = np.unique(
            np.stack([doc_ids, text_hashes], axis=1), axis=0, return_inverse=True
        )[1]
        is_dup = _is_after_first_occurrence(digests, doc_ranks[row_indices], spans)
        dup_rows, dup_spans = _merge_overlaps(row_indices[is_dup], spans[is_dup])
        row_indices = np.append(row_indices[~is_dup], dup_rows)
        spans = np.append(spans[~is_dup], dup_spans)
        digests = np.append(
            digests[~is_dup], splitmix64(doc_ids[dup_rows]) + splitmix64(dup_spans)
        )
        is_settled = np.arange(len(spans)) >= len(spans) - len(dup_spans)
        yield pa.record_batch(
            [
                digests.view(np.int64),
                is_settled,
                doc_ids[row_indices],
                text_hashes[row_indices],
                spans,
            ],
            ["digest", "settled", "doc_id", "text_hash", "span"],
        )


def _is_after_first_occurrence(
    digests: np.ndarray, doc_ranks: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Flag units that start after the first occurrence of their digest ends. `doc_ranks` orders the documents."""
    order = np.lexsort((spans, doc_ranks, digests))
    bounds = find_run_boundaries(digests[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    return (doc_ranks != doc_ranks[first_indices]) | (
        spans >> 32 >= spans[first_indices] & 0xFFFFFFFF
    )


def _merge_overlaps(
    row_indices: np.ndarray, spans: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping spans within each row. The input must be sorted by row index and span."""
    starts = row_indices << 32 | spans >> 32
    max_ends = np.maximum.accumulate(row_indices << 32 | spans & 0xFFFFFFFF)
    bounds = find_run_boundaries(np.cumsum(starts > np.roll(max_ends, 1)))
    first, last = bounds[:-1], bounds[1:] - 1
    return row_indices[first], spans[first] >> 32 << 32 | max_ends[last] & 0xFFFFFFFF


def _hash_units(
    texts: pa.Array, units: DedupConfig, row_offset: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, span and digest of each unit. Spans are packed as `start << 32 | end`."""
    words = split_words(texts)
    data, offsets = get_bytes_and_offsets(texts)
    normalised = normalise(words.vocabulary)
    lengths = pc.utf8_length(normalised).to_numpy()[words.codes]
    hashes = hash_strings(normalised)[words.codes]
    # Each word's length includes one trailing space.
    cum_lengths = np.append(0, np.cumsum(lengths + (lengths > 0)))
    min_length = units.min_chars + 1

    line_numbers = np.searchsorted(np.flatnonzero(data == ord("\n")), words.starts)
    unit_numbers = np.cumsum(
        np.diff(line_numbers, prepend=0) >= _NEWLINES_BY_UNIT[units.kind]
    )
    bounds = find_run_boundaries(words.owners, unit_numbers)
    ranges = [bounds[:-1] << 32 | bounds[1:]]
    if units.sentence_runs:
        ranges += _find_shortest_ranges(
            _add_fallback_boundaries(_find_sentence_boundaries(words, bounds), hashes),
            cum_lengths,
            min_length,
        )
    ranges = np.sort(np.concatenate(ranges))
    range_starts, range_ends = np.divmod(
        ranges[find_run_boundaries(ranges)[:-1]], 2**32
    )
    is_valid = cum_lengths[range_ends] > cum_lengths[range_starts]
    is_valid[is_valid] = (
        words.owners[range_starts[is_valid]] == words.owners[range_ends[is_valid] - 1]
    )
    range_starts, range_ends = range_starts[is_valid], range_ends[is_valid]

    row_indices = words.owners[range_starts]
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_starts, starts, ends = (
        byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
        for byte_offsets in (
            offsets[row_indices],
            words.starts[range_starts],
            words.ends[range_ends - 1],
        )
    )
    digests = _hash_ranges(hashes, lengths > 0, range_starts, range_ends)
    return (
        row_indices + row_offset,
        (starts - text_starts) << 32 | (ends - text_starts),
        digests,
    )


def _find_sentence_boundaries(words: Words, unit_bounds: np.ndarray) -> np.ndarray:
    """Find candidate sentence starts: after terminal punctuation, or at a capitalised word after an uncapitalised one."""
    ends_sentence, is_capitalised = (
        pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )[words.codes]
        for pattern in (_SENTENCE_END, r"^\p{Lu}")
    )
    is_boundary = np.zeros(len(words.codes) + 1, bool)
    is_boundary[1:-1] = ends_sentence[:-1] | is_capitalised[1:] & ~is_capitalised[:-1]
    is_boundary[unit_bounds] = True
    return np.flatnonzero(is_boundary)


def _add_fallback_boundaries(bounds: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Add a boundary at the minimum hash of each `MAX_GAP_WORDS`-word window that has no interior boundary."""
    words_to_boundary = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    starts = np.flatnonzero(words_to_boundary >= MAX_GAP_WORDS)
    windows = sliding_window_view(
        np.pad(hashes.astype(np.uint16), (0, MAX_GAP_WORDS)), MAX_GAP_WORDS
    )
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[bounds] = is_boundary[starts + windows[starts].argmin(axis=1)] = True
    return np.flatnonzero(is_boundary)


def _find_shortest_ranges(
    bounds: np.ndarray, cum_lengths: np.ndarray, min_length: int
) -> list[np.ndarray]:
    """Return word ranges from each boundary to the nearest one at least `min_length` away, in both directions."""
    offsets = cum_lengths[bounds]
    next_bounds = bounds.take(
        np.searchsorted(offsets, offsets + min_length), mode="clip"
    )
    prev_bounds = bounds.take(
        np.searchsorted(offsets, offsets - min_length, "right") - 1, mode="clip"
    )
    ranges = (bounds, next_bounds), (prev_bounds, bounds)
    return [
        (starts << 32 | ends)[cum_lengths[ends] - cum_lengths[starts] >= min_length]
        for starts, ends in ranges
    ]


def _hash_ranges(
    hashes: np.ndarray, mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a polynomial hash of the words selected by `mask` in each range, using prefix sums."""
    powers = np.cumprod(np.where(mask, np.uint64(_HASH_BASE), np.uint64(1)))
    inverses = np.cumprod(
        np.where(
            np.append(False, mask), np.uint64(pow(_HASH_BASE, -1, 2**64)), np.uint64(1)
        )
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(hashes * powers * mask))
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        (
            _remove_spans(text.as_py(), row_spans.values.to_numpy())
            if text.is_valid
            else (None, [])
        )
        for text, row_spans in zip(texts, spans, strict=True)
    ]
    return pa.array(results, pa.struct({"text": pa.string(), "cuts": _SPANS_TYPE}))


def _remove_spans(text: str, spans: np.ndarray) -> tuple[str, list[tuple[int, int]]]:
    """Return the text without the sorted `spans`, and the removed spans. Keep the separator with more newlines."""
    merged = []
    for start, end in zip(
        (spans >> 32).tolist(),
        np.maximum.accumulate(spans & 0xFFFFFFFF).tolist(),
        strict=True,
    ):
        extends_previous = merged and not text[merged[-1][1] : start].strip()
        merged.append((merged.pop()[0] if extends_previous else start, end))
    segments = _get_text_between_spans(text, merged)
    removed_spans = []
    for (start, end), before, after in zip(
        merged, segments, segments[1:], strict=False
    ):
        left_sep = before[len(before.rstrip()) :]
        right_sep = after[: len(after) - len(after.lstrip())]
        trim_left = left_sep != before and (
            right_sep == after or right_sep.count("\n") > left_sep.count("\n")
        )
        removed_spans.append(
            (start - len(left_sep), end) if trim_left else (start, end + len(right_sep))
        )
    return "".join(_get_text_between_spans(text, removed_spans)), removed_spans


def _get_text_between_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return [
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    ]
