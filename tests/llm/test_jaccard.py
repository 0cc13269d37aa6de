"""Test the Jaccard similarity join and connected components against brute-force implementations."""

import random
import re
from itertools import combinations, pairwise

import pytest

from panelcast.llm import groups, jaccard, queries, shingles
from panelcast.llm.components import connected_components
from panelcast.runtime.workspace import temporary_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    find_connected_components,
    make_partitioned_table,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows


def _brute_force_components(
    texts: dict[int, str | None], n_words: int = 5, min_percent: int = 75
) -> list[dict]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - n_words + 1, 1) if tokens else 0)
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + n_words]) for start in starts
        }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n
        and 100 * n >= min_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    roots = find_connected_components(shingle_sets, edges)
    return [
        {"doc_id": key, "n_shingles": len(shingle_set), "component_id": roots[key]}
        for key, shingle_set in shingle_sets.items()
    ]


def _generate_near_duplicates(seed: int) -> list[str]:
    """Generate texts by successive random edits, so many pairs fall on either side of the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        variants = [words(rng.choice([12, 40, 150]), 100 * seed + cluster_id)]
        for _ in range(rng.choice([3, 60])):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + len(variant) // 35)):
                start = rng.randrange(len(variant))
                variant[start : start + rng.randint(0, 2)] = words(
                    rng.randint(1, 2), rng.randrange(20)
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def test_components_match_brute_force(spark):
    long_text = generate_text(350_000, 1)
    exactly_at_threshold = ["a b c d e f g", "a b c d e f g h"]
    short_texts = ["Two  words", "two\tWORDS\n", "two words more", "É", "é"]
    texts = dict(
        enumerate(
            [
                *_generate_near_duplicates(1),
                *EDGE_CASE_TEXTS * 2,
                *exactly_at_threshold,
                *short_texts,
                long_text,
                f"x {long_text}",
            ],
            start=-5,
        )
    )
    edge_case_rows = [
        (None, texts[0]),
        (0, texts[0]),
        (2**62, "a b"),
        (2**62, "two words"),
    ]
    docs = with_conflicting_columns(
        make_partitioned_table(spark, [*texts.items(), *edge_case_rows]),
        "size component_id token",
    )
    expected = _brute_force_components(texts)
    expected += [expected[5] | {"doc_id": None, "component_id": None}, expected[5]]
    expected += [{"doc_id": 2**62, "n_shingles": 1, "component_id": 2**62}] * 2
    assert_same_rows(jaccard.jaccard_components(docs), expected)


def test_salting_multistage_shuffle_and_tiling_preserve_components_without_leader_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "MIN_COMMON_COUNT", 20)
    monkeypatch.setattr(shingles, "BITS_PER_EXCHANGE", 3)
    monkeypatch.setattr(groups, "TILE_ROWS", 7)
    monkeypatch.setattr(
        jaccard,
        "_leader_pairs",
        lambda *_: spark.range(0).selectExpr("id AS a", "id AS b"),
    )
    texts = dict(enumerate(_generate_near_duplicates(2)))
    assert_same_rows(
        jaccard.jaccard_components(make_partitioned_table(spark, texts.items()), 3, 85),
        _brute_force_components(texts, 3, 85),
    )


def test_generated_documents_match_brute_force(spark, sample_dir):
    texts = {
        doc_id: row["text"]
        for doc_id, row in collect_by_key(
            queries.table(spark, sample_dir, "documents")
        ).items()
    }
    assert_same_rows(
        queries.near_duplicate_texts(spark, sample_dir), _brute_force_components(texts)
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    edges = [
        *pairwise(random.Random(1).sample(range(40), 40)),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 50),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    with temporary_tables(spark, "test") as store:
        actual = connected_components(
            make_partitioned_table(spark, edges, {"a": "bigint", "b": "bigint"}), store
        )
        assert dict(actual.collect()) == {
            node: root for node, root in roots.items() if node != root
        }


def test_empty_table(spark):
    assert jaccard.drop_near_duplicates(make_partitioned_table(spark, [])).isEmpty()


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="min_percent"):
        jaccard.jaccard_components(make_partitioned_table(spark, []), min_percent=0)
