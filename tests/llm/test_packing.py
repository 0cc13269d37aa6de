"""Test splitting documents into power-of-two token sequences, using exact round trips with the tokenizer."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import packing, queries, tokens
from panelcast.llm.tokens import Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    make_partitioned_table,
    with_conflicting_columns,
)
from tests.support import to_pandas, to_records

TOKENIZER_PATH = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
FRAGMENTS = [
    *" \n\t\N{NO-BREAK SPACE}\N{EM SPACE}a'é×÷.,!",
    "  ",
    "The",
    "'s",
    "12",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = (
        Path(TOKENIZER_PATH).with_name(request.param).read_text(encoding="utf-8")
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    encoder, tokenizer = encoders
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 200_000)
    for seed in (1, 1, 2, 3, 1, 3):
        text = generate_text(5_000, seed)
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_pieces_follow_binary_decomposition_and_reconstruct_each_document(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                generate_text(200, 1),
                generate_text(200, 1),
                generate_text(2000, 2) * 40,
            ]
        )
    )
    docs = with_conflicting_columns(
        make_partitioned_table(spark, texts.items()), "length start ids"
    )
    pieces = to_pandas(
        packing.bucket_by_length(
            packing.split_into_token_pieces(docs, TOKENIZER_PATH, max_length=64),
            batch_tokens=256,
        )
    )
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    for doc_id, text in texts.items():
        doc_pieces = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert np.frombuffer(b"".join(doc_pieces.ids), "<u4").tolist() == ids
        assert doc_pieces.length.tolist() == [64] * (len(ids) // 64) + [
            n for n in (32, 16, 8, 4, 2, 1) if len(ids) & n
        ]
        assert (
            doc_pieces.start == doc_pieces.length.cumsum() - doc_pieces.length
        ).all() and (doc_pieces.doc_tokens == len(ids)).all()
    ordered = pieces.sort_values("sequence_id")
    assert (
        ordered.sequence_id.tolist() == list(range(len(pieces)))
        and ordered.length.is_monotonic_decreasing
    )
    assert (
        ordered.batch == ordered.groupby("length").cumcount() // (256 // ordered.length)
    ).all()


def test_duplicate_rows_and_null_ids_count_as_separate_documents(spark):
    manifest = to_pandas(
        queries.sequence_manifest(
            make_partitioned_table(spark, [(1, "a"), (1, "a"), (None, "a")])
        )
    )
    assert sorted(manifest.sequence_id) == [0, 1, 2] and (manifest.length == 2).all()


def test_manifest_contains_checksum_of_every_piece(spark, sample_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    docs = collect_by_key(queries.table(spark, sample_dir, "documents"))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0]
        for doc_id, row in docs.items()
    }
    manifest = to_records(queries.packed_sequences(spark, sample_dir))
    assert sum(row["length"] for row in manifest) == sum(map(len, ids_by_doc.values()))
    for row in manifest:
        piece = ids_by_doc[row["doc_id"]][row["start"] :][: row["length"]]
        assert (
            row["ids_crc32"] == zlib.crc32(np.array(piece, "<u4"))
            and row["length"] <= 1024
            and row["offset"] == 0
        )


def test_empty_table_and_invalid_max_length(spark):
    assert (
        to_records(queries.sequence_manifest(make_partitioned_table(spark, []))) == []
    )
    with pytest.raises(ValueError, match="power of two"):
        packing.split_into_token_pieces(
            make_partitioned_table(spark, []), TOKENIZER_PATH, max_length=1000
        )
