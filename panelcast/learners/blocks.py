"""Iterative matrix computations over a DataFrame.

Iterative training scans the same rows many times, so they are packed once into NumPy blocks of bounded size and
cached. Each pass then maps every block to a few small arrays, which Spark sums. If an executor is lost, only
its partitions need to be repacked.
"""

import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from datetime import date
from math import ceil
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructType

from panelcast.functions.dates import month_index, date_to_month_index
from panelcast.functions.expressions import array, project
from panelcast.runtime.workers import settle_worker

# A newly packed block has `months` (month indices, ascending) and `values` (one row of doubles per entry).
Block = dict[str, Any]
Sums = dict[Hashable, Any]

BLOCK_ROWS = 50_000

# Process this many rows at a time so that intermediate arrays fit in the CPU cache.
SLICE_ROWS = 2_048

# Approximate fan-in when merging partial sums. Above this, a tree aggregation is used.
MAX_PARTIALS = 32

_PAYLOAD = StructType().add("payload", BinaryType()).add("size", LongType())
_CODEC = "lz4"


class CachedBlocks:
    """A cached, distributed collection of blocks. Use it as a context manager to unpersist on exit."""

    def __init__(self, payloads_df: DataFrame):
        self._payloads = payloads_df.persist()
        self._n_partitions = self._payloads.rdd.getNumPartitions()

    @classmethod
    def pack(cls, df: DataFrame, columns: Iterable[str]) -> Self:
        """Pack `month` and the numeric expressions in `columns` into blocks, for each partition of `df`."""
        numeric_df = project(
            df, months=month_index("month"), values=_to_double_array(columns)
        )
        return cls(numeric_df.mapInArrow(_pack_blocks, _PAYLOAD))

    def total(self, summarize: Callable[[Block], Sums]) -> Sums:
        """Apply `summarize` to every block slice and sum the results by key. Summaries must be of fixed size."""

        def summarize_partition(batches):
            settle_worker()
            yield _serialize(
                _merge_sums(
                    summarize(chunk)
                    for block in _deserialize(batches)
                    for chunk in _iter_slices(block)
                )
            )

        def merge_partials(batches):
            yield _serialize(_merge_sums(_deserialize(batches)))

        partials_df = self._payloads.mapInArrow(summarize_partition, _PAYLOAD)
        n_partials = self._n_partitions
        while n_partials > MAX_PARTIALS:
            n_partials = ceil(n_partials / MAX_PARTIALS)
            partials_df = partials_df.repartition(n_partials).mapInArrow(
                merge_partials, _PAYLOAD
            )
        # Unlike `collect`, `toArrow` raises if the transfer is interrupted, so a sum is never silently incomplete.
        return _merge_sums(_deserialize(partials_df.toArrow().to_batches()))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._payloads.unpersist()


def count_rows_before(block: Block, month: date) -> int:
    """Count a block's rows before `month`. Blocks are sorted by month, so these rows form a prefix."""
    return int(np.searchsorted(block["months"], date_to_month_index(month)))


def with_predictions(
    df: DataFrame,
    inputs: Iterable[str],
    outputs: Sequence[str],
    predict: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Add the `outputs` columns by applying `predict` to a matrix of the `inputs` columns."""

    @arrow_udf(ArrayType(DoubleType()))
    def score(vectors: pa.Array) -> pa.Array:
        offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(outputs)
        return pa.ListArray.from_arrays(offsets, predict(_to_matrix(vectors)).ravel())

    scored_df = df.withColumn("predictions", score(expr(_to_double_array(inputs))))
    output_exprs = {name: f"predictions[{index}]" for index, name in enumerate(outputs)}
    return project(scored_df, "* EXCEPT (predictions)", **output_exprs)


def _to_double_array(columns: Iterable[str]) -> str:
    return array(f"double({column})" for column in columns)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            yield _serialize(_build_block(buffer))
            buffer = []
    if sum(map(len, buffer)):
        yield _serialize(_build_block(buffer))


def _build_block(batches: list[pa.RecordBatch]) -> Block:
    table = pa.Table.from_batches(batches).sort_by("months")
    return {
        "months": table["months"].to_numpy(),
        "values": _to_matrix(table["values"].combine_chunks()),
    }


def _iter_slices(block: Block) -> Iterator[Block]:
    for start in range(0, len(block["months"]), SLICE_ROWS):
        yield {
            name: values[start : start + SLICE_ROWS] for name, values in block.items()
        }


def _serialize(item: Block | Sums) -> pa.RecordBatch:
    # Histograms are sparse, so compressing them is cheaper than transferring them uncompressed.
    pickled = pickle.dumps(item, pickle.HIGHEST_PROTOCOL)
    return pa.record_batch(
        {
            "payload": [pa.compress(pickled, _CODEC, asbytes=True)],
            "size": [len(pickled)],
        }
    )


def _deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    for batch in batches:
        for payload, size in zip(
            batch["payload"], batch["size"].to_pylist(), strict=True
        ):
            yield pickle.loads(pa.decompress(payload.as_buffer(), size, _CODEC))


def _merge_sums(partials: Iterable[Sums]) -> Sums:
    total = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total
