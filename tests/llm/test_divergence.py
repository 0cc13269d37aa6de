"""Test the source audit against SQL over a dense term table, and the k-skyband against pairwise comparison."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import divergence, queries, skyband
from panelcast.llm.divergence import AuditConfig, audit_sources
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    make_partitioned_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, to_records

COLUMNS = {"lang": "string", "source": "string", "text": "string"}

# In UTF-16 the emoji would sort before the ligature.
TIED_TERMS_TEXT = "ﬁ 😀 z é Z É ab aB a1b a_b " + " ".join(words(20, 1))


def make_edge_case_corpus() -> list[tuple]:
    rng, vocabulary = random.Random(1), words(120, 2)
    random_rows = [
        ("en", f"s{n % 9}", " ".join(rng.choices(vocabulary[n % 9 * 8 :], k=40)))
        for n in range(150)
    ]
    edge_case_rows = [
        (lang, source, text)
        for lang in ("en", None, "")
        for source in ("s0", None)
        for text in EDGE_CASE_TEXTS
    ] * 3
    tied_rows = [("xx", "tied", TIED_TERMS_TEXT)] * 10 + [
        ("xx", "other", "filler " * 50)
    ] * 10
    sparse_rows = [
        ("yy", "a", "rare"),
        ("yy", "b", None),
        ("yy", "c", "12"),
        ("zz", "alone", "one source"),
    ]
    return [
        *random_rows,
        *edge_case_rows,
        *tied_rows,
        *sparse_rows,
        ("en", "silent", "!"),
        ("en", "long", " ".join(vocabulary) * 3_000),
    ]


@settings(deadline=None, database=None, max_examples=200)
@given(
    points=st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(1, 6), st.integers(1, 6)),
        min_size=1,
        max_size=80,
    ),
    k=st.integers(1, 5),
    block=st.integers(1, 30),
    batch=st.integers(1, 50),
)
def test_skyband_contains_exactly_the_terms_with_fewer_than_k_dominators(
    points, k, block, batch
):
    points = sorted(points, key=lambda point: point[0])
    rows = [
        {"lang": "", "source": s, "term": t, "n": n, "lang_n": m}
        for t, (s, n, m) in enumerate(points)
    ]
    expected = [
        term
        for term, (source, n, lang_n) in enumerate(points)
        if sum(
            s == source and other_n >= n and other_lang_n <= lang_n
            for s, other_n, other_lang_n in points[:term]
        )
        < k
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(skyband, "BLOCK_TERMS", block)
        actual = pa.Table.from_batches(
            skyband.skybands(pa.Table.from_pylist(rows).to_batches(batch), k)
        )
    assert actual["term"].to_pylist() == expected


@pytest.mark.parametrize("tile", [(64, 2048), (3, 16)])
def test_edge_case_corpus_matches_reference_sql_across_tile_sizes(
    spark, monkeypatch, tile
):
    monkeypatch.setattr(divergence, "TILE_SOURCES", tile[0])
    monkeypatch.setattr(divergence, "TILE_TERMS", tile[1])
    docs = make_partitioned_table(spark, make_edge_case_corpus(), COLUMNS)
    actual = to_records(
        audit_sources(
            with_conflicting_columns(docs, "term n p rank value item part")
        ).orderBy("rank")
    )
    assert_same_rows(actual, run_reference_sql("source_divergence", docs))
    assert [(row["item"], row["value"]) for row in actual if row["source"] == "a"] == [
        ("b", 0),
        ("c", 0),
    ]
    assert not any(row["lang"] == "zz" for row in actual)


def test_audit_matches_hand_computed_values(spark):
    docs = make_partitioned_table(
        spark, [("en", "a", "X x x, y"), ("en", "b", "y y")], COLUMNS
    )
    actual = (
        audit_sources(docs, AuditConfig(min_docs=1, smoothing=1))
        .filter("source = 'a'")
        .orderBy("part")
    )
    # Smoothed probabilities of x and y: 4/6 and 2/6 in a, 1/4 and 3/4 in b, and 1/2 each across the language.
    assert [(row["item"], row["value"]) for row in to_records(actual)] == [
        ("b", 189393938 + 160256410),
        ("x", 23809523),
    ]


def test_query_matches_reference_sql(spark, larger_dir):
    expected = run_reference_sql(
        "source_divergence", queries.table(spark, larger_dir, "documents")
    )
    assert_same_rows(queries.source_divergence(spark, larger_dir), expected)


def test_empty_table(spark):
    assert to_records(audit_sources(make_partitioned_table(spark, [], COLUMNS))) == []
