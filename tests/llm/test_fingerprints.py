"""Test similarity digests of statistically improbable features against a naive per-window implementation."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from panelcast.llm import fingerprints
from panelcast.llm.fingerprints import MIN_VOTES, WINDOW
from panelcast.llm.words import get_bytes_and_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    make_partitioned_table,
    with_conflicting_columns,
)
from tests.support import to_records

TEXTS = [
    generate_text(300, 1),
    "",
    "short",
    generate_text(6, 2),
    "-" * 90 + generate_text(40, 3),
]


@pytest.fixture(scope="module")
def rarity(spark):
    return fingerprints.compute_rarity_ranks(
        make_partitioned_table(spark, enumerate([*TEXTS, None]))
    )


def _compute_window_levels(text: str) -> list[int]:
    return fingerprints._window_levels(*get_bytes_and_offsets(pa.array([text])))[
        : -WINDOW + 1
    ].tolist()


def test_rolling_entropy_matches_per_window_entropy():
    data = TEXTS[-1].encode()
    distributions = (
        [n / WINDOW for n in Counter(data[i : i + WINDOW]).values()]
        for i in range(len(data) - WINDOW + 1)
    )
    expected = [
        -1000 * sum(p * log2(p) for p in distribution) / log2(WINDOW)
        for distribution in distributions
    ]
    assert _compute_window_levels(TEXTS[-1]) == pytest.approx(expected, abs=1.001)


def test_rare_levels_rank_first_and_low_entropy_levels_last(rarity):
    counts = Counter(level for text in TEXTS for level in _compute_window_levels(text))
    ranked = np.argsort(rarity).tolist()
    assert set(ranked[-100:]) == set(range(100))
    assert [counts[level] for level in ranked[:-100]] == sorted(
        counts[level] for level in ranked[:-100]
    )


def test_selects_windows_with_enough_votes_across_chunk_boundaries(rarity, monkeypatch):
    expected, text_offset = [], 0
    for text in TEXTS:
        ranked = [
            (rarity[level], position)
            for position, level in enumerate(_compute_window_levels(text))
        ]
        neighbourhoods = (
            ranked[max(start, 0) : start + WINDOW]
            for start in range(1 - WINDOW, len(ranked))
        )
        votes = Counter(
            min(neighbours)[1] for neighbours in neighbourhoods if neighbours
        )
        expected += sorted(
            text_offset + position for position, n in votes.items() if n >= MIN_VOTES
        )
        text_offset += len(text.encode())
    monkeypatch.setattr(fingerprints, "_CHUNK_BYTES", 100)
    levels = fingerprints._window_levels(*get_bytes_and_offsets(pa.array(TEXTS)))
    assert fingerprints._select_popular_windows(levels, rarity).tolist() == expected


def test_similarity_reflects_content_overlap(spark, rarity):
    text = generate_text(3000, 5)
    other = generate_text(3000, 6)
    variants = [
        text,
        text.replace(text[900:905], "#"),
        text[: len(text) // 2] + other[len(other) // 2 :],
        other,
    ]
    digests = [
        fingerprints.digest(column, rarity) for column in (lit(text), col("text"))
    ]
    scores = make_partitioned_table(spark, enumerate(variants)).select(
        "doc_id",
        fingerprints.fingerprint_similarity(*digests).alias("forth"),
        fingerprints.fingerprint_similarity(*reversed(digests)).alias("back"),
        fingerprints.fingerprint_similarity(digests[0], lit(None).cast("binary")).alias(
            "unknown"
        ),
    )
    identical, edited, half_overlap, unrelated = (
        row["forth"] for _, row in sorted(collect_by_key(scores).items())
    )
    assert (
        identical == 1
        and edited > 0.9
        and 0.35 < half_overlap < 0.6
        and unrelated < 0.03
    )
    assert all(
        row["forth"] == pytest.approx(row["back"]) and row["unknown"] is None
        for row in to_records(scores)
    )


def test_only_identical_texts_share_a_fingerprint(spark, rarity):
    long_text = generate_text(2000, 7) * 200
    texts = [
        *EDGE_CASE_TEXTS,
        "x\x00",
        long_text,
        long_text + generate_text(50, 8),
        *TEXTS,
        *TEXTS,
    ]
    docs = with_conflicting_columns(
        make_partitioned_table(spark, [(None, text) for text in texts]),
        "fingerprint level",
    )
    actual = {
        (row["text"] or "", row["fingerprint"])
        for row in to_records(fingerprints.with_fingerprints(docs, rarity))
    }
    assert (
        len(actual)
        == len({text or "" for text in texts})
        == len({digest for _, digest in actual})
    )


def test_empty_table(spark):
    empty_df = make_partitioned_table(spark, [])
    assert (
        to_records(
            fingerprints.with_fingerprints(
                empty_df, fingerprints.compute_rarity_ranks(empty_df)
            )
        )
        == []
    )
