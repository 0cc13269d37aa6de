"""Vectorized word tokenization and hashing. Everything except `configure_arrow_batch_size` runs on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Sanitizes the `text` column so that tasks always receive non-null, valid UTF-8.
TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# Bytes of text a task processes at a time. Memory use is bounded by this size or by the longest text.
SLICE_BYTES = 2**20

# 1/32 of Spark's default limit, because several copies of each batch are held across the JVM and Python.
BATCH_BYTES = 2**21
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

WHITE_SPACE = b" \t\n\v\f\r"


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order.

    Word `i` is `vocabulary[codes[i]]` and belongs to text `owners[i]`. `starts` and `ends` hold its byte offsets
    in the concatenated texts.
    """

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit to `BATCH_BYTES`, unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Iterate over consecutive row slices containing about `SLICE_BYTES` of text each."""
    # Python workers are reused and would otherwise retain the peak memory of earlier batches. With the system
    # allocator, Arrow shares free pages with NumPy and the tokenizer, and releases theirs along with its own.
    pa.set_memory_pool(pa.system_memory_pool())
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(texts).to_numpy()
    bounds = find_run_boundaries(
        (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    ).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into smaller batches by applying `iter_slices` to its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    _, offsets, data = (
        texts.cast(pa.large_binary()).take(np.arange(len(texts))).buffers()
    )
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `data` into the byte strings between consecutive `offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Tokenize texts into non-empty words delimited by any of the ASCII `separators`."""
    data, offsets = get_bytes_and_offsets(texts)
    is_word_byte = np.frombuffer(
        data.tobytes().translate(bytes(byte not in separators for byte in range(256))),
        bool,
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(is_word_byte[boundaries[:-1]])
    starts = boundaries[word_runs]
    encoded = split_bytes(data, boundaries).take(word_runs).dictionary_encode()
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    vocabulary = encoded.dictionary.view(pa.large_string())
    return Words(
        text_indices,
        starts,
        boundaries[word_runs + 1],
        encoded.indices.to_numpy(),
        vocabulary,
    )


def normalise(words: pa.Array) -> pa.Array:
    """Apply NFKC normalization, lowercase the words, and strip punctuation and invisible format characters.

    A sign or separator before a digit is preserved, so that `1.5` and `15` remain distinct.
    """
    lowercased = pc.utf8_lower(pc.utf8_normalize(words, "NFKC"))
    return pc.replace_substring_regex(lowercased, r"([-.,:/]\d)|[\p{P}\p{Cf}]", r"\1")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers where each output bit depends on all input bits."""
    values = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def lookup_indices(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)
