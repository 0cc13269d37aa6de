"""Training sequences that need no padding and never cross document boundaries (Pouransari et al., 2024).

Each document is split by the binary decomposition of its token count, so every piece has a power-of-two length.
Pieces are bucketed by length, and each training batch is sampled from a single bucket.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from panelcast.functions.expressions import aggregate, project
from panelcast.llm.tokens import ID_TYPE, Encoder
from panelcast.llm.words import (
    TEXT_EXPR,
    split_bytes,
    configure_arrow_batch_size,
    split_batches,
)
from panelcast.runtime.workspace import materialize

# Shards per bucket for row numbering, so the bucket of full-length sequences is distributed across the cluster.
N_SHARDS = 1024


def split_into_token_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 0
) -> DataFrame:
    """Tokenize each `text`, append `end_id`, and split into descending power-of-two pieces of up to `max_length`.

    Each piece has `doc_id`, `start`, `length`, `doc_tokens` and its token `ids` as little-endian uint32 values.
    A null or empty text yields only `end_id`, and a long text yields as many full-length pieces as needed. Every
    row is treated as a document, including duplicates and rows with a null id. Other columns are ignored, and
    empty input returns no rows. `tokenizer_file` only needs to exist on the driver.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = encoder.value.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indexes, piece_lengths = _power_of_two_pieces(doc_lengths, max_length)
            boundaries = np.append(0, np.cumsum(piece_lengths))
            pieces = {
                "doc_id": batch["doc_id"].take(doc_indexes),
                "start": boundaries[:-1] - offsets[doc_indexes] - doc_indexes,
                "length": piece_lengths,
                "doc_tokens": doc_lengths[doc_indexes],
                "ids": split_bytes(
                    ids.view(np.uint8), boundaries * ID_TYPE.itemsize
                ).cast(pa.binary()),
            }
            yield pa.record_batch(pieces)

    configure_arrow_batch_size(docs.sparkSession)
    texts = project(docs, doc_id="bigint(doc_id)", text=TEXT_EXPR)
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_by_length(
    pieces: DataFrame, batch_tokens: int = 2**16, seed: int = 42
) -> DataFrame:
    """Assign a `sequence_id` and `batch` to each piece, replacing any existing columns with those names.

    Ids are contiguous from 0, longest bucket first and in a seeded random order within each bucket; duplicate
    pieces get consecutive ids. `batch` indexes the groups of `batch_tokens` tokens within each bucket.
    """
    shuffle_key = f"xxhash64(doc_id, start, doc_tokens, {seed})"
    keyed = project(
        pieces.drop("sequence_id", "batch"),
        "length",
        piece="struct(*)",
        draw=shuffle_key,
    )
    sharded = materialize(
        project(keyed, "*", shard=f"pmod(draw, {N_SHARDS})"), "pieces"
    )
    # One row per length and shard, so this stays small regardless of corpus size.
    shard_offsets = project(
        aggregate(sharded, "length", "shard", n="count(*)"),
        "length",
        "shard",
        earlier="sum(n) OVER (ORDER BY length DESC, shard) - n",
        earlier_in_bucket="sum(n) OVER (PARTITION BY length ORDER BY shard) - n",
    )
    rank = "row_number() OVER (PARTITION BY length, shard ORDER BY draw, piece) - 1"
    return project(
        project(sharded, "*", rank=rank).join(
            broadcast(shard_offsets), ["length", "shard"]
        ),
        "piece.*",
        sequence_id="earlier + rank",
        batch=f"(earlier_in_bucket + rank) div greatest({batch_tokens} div length, 1)",
    )


def _power_of_two_pieces(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each piece, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] &= 1
    return np.repeat(np.arange(len(sizes)), counts.sum(1)), np.repeat(
        np.tile(powers, len(sizes)), counts.ravel()
    )
