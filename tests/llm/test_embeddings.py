"""Test near-duplicate vector detection against brute-force cosine similarity."""

import numpy as np
import pytest

from panelcast.llm import binary_codes, queries
from panelcast.llm.embeddings import IndexConfig, embedding_components
from tests.llm.support import (
    collect_by_key,
    find_connected_components,
    make_partitioned_table,
    with_conflicting_columns,
)
from tests.support import to_pandas, to_records

VECTORS = {"vec_id": "bigint", "embedding": "array<double>"}


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (
        _normalize_vectors(vectors) @ _normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)


def test_recall_near_threshold_and_in_large_cluster(spark):
    rng = np.random.default_rng(1)
    anchors = _normalize_vectors(rng.normal(size=(800, 64)))
    noise = rng.normal(size=(800, 64))
    orthogonal = _normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosines = rng.uniform(0.89, 0.92, (800, 1))
    cluster = rng.normal(size=64) + 0.05 * rng.normal(size=(300, 64))
    neighbours = 3 * (cosines * anchors + np.sqrt(1 - cosines**2) * orthogonal)
    vectors = np.vstack([anchors, neighbours, cluster, cluster[[0] * 200]])
    df = make_partitioned_table(spark, enumerate(vectors.tolist()), VECTORS)
    actual = to_pandas(
        embedding_components(df, index=IndexConfig(max_sample=700, band_rows=64))
    ).sort_values("vec_id")

    adjacency = _build_adjacency_matrix(vectors)
    actual_degrees = actual.n_links.to_numpy()
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    assert (actual_degrees <= adjacency.sum(axis=1)).all()
    assert actual_degrees[:1600].sum() >= 0.95 * adjacency[:1600].sum()
    assert (actual_degrees[1600:] == 499).all() and (
        actual.component_id[1600:] == 1600
    ).all()
    assert all(
        root in (vec_id, roots[vec_id])
        for vec_id, root in zip(actual.vec_id, actual.component_id, strict=True)
    )
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1.1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(22, None), (23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    actual = collect_by_key(
        embedding_components(
            with_conflicting_columns(
                make_partitioned_table(spark, rows, VECTORS), "digest kept code"
            )
        ),
        "vec_id",
    )
    expected = {vec_id: (0, vec_id) for vec_id in [*range(12), 23, 24]} | dict.fromkeys(
        (20, 21, 22), (2, 20)
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == expected


def test_threshold_is_inclusive_and_high_dimensional_vectors_are_indexed_separately(
    spark,
):
    high_dim = np.random.default_rng(3).normal(size=200_000)
    vectors = [
        [1.0, 0.0, 0.0, 0.0],
        [9.0, 3.0, 3.0, 1.0],
        high_dim.tolist(),
        (high_dim + 0.1).tolist(),
        high_dim[1:].tolist(),
    ]
    actual = to_pandas(
        embedding_components(make_partitioned_table(spark, enumerate(vectors), VECTORS))
    ).sort_values("vec_id")
    assert actual.component_id.tolist() == [0, 0, 2, 2, 4]


def test_long_keys_maintain_recall_with_fixed_size_filter():
    rng = np.random.default_rng(4)
    encoder = binary_codes.fit_binary_encoder(
        _normalize_vectors(rng.normal(size=(500, 64))),
        20,
        0.9,
        IndexConfig.recall,
        seed=1,
    )
    anchors = _normalize_vectors(rng.normal(size=(1000, 64)))
    noise = rng.normal(size=(1000, 64))
    orthogonal = _normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    anchor_bits = encoder.bits(anchors)
    neighbour_bits = encoder.bits(0.9 * anchors + np.sqrt(0.19) * orthogonal)
    within_radius = (anchor_bits != neighbour_bits)[:, : binary_codes.FILTER_BITS].sum(
        axis=1
    ) <= encoder.radius
    assert (
        encoder.key_bits == 20
        and (
            within_radius
            & (encoder.keys(anchor_bits) == encoder.keys(neighbour_bits)).any(axis=1)
        ).mean()
        >= 0.95
    )


def test_rotation_reduces_quantization_error_and_balances_bits():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) * np.linspace(0.2, 2, 16)
    rotation = binary_codes.learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert (
        np.abs(points @ rotation).sum()
        > np.abs(points @ np.linalg.qr(rng.normal(size=(16, 16))).Q).sum()
    )
    assert (points @ rotation > 0).mean(axis=0) == pytest.approx(0.5, abs=0.05)


def test_generated_vectors_match_brute_force(spark, sample_dir):
    vectors = np.stack(
        to_pandas(queries.table(spark, sample_dir, "embeddings"))
        .sort_values("vec_id")
        .embedding
    )
    actual = to_pandas(queries.near_duplicate_vectors(spark, sample_dir)).sort_values(
        "vec_id"
    )
    assert (
        actual.n_links.tolist() == _build_adjacency_matrix(vectors).sum(axis=1).tolist()
    )


def test_empty_table(spark):
    assert (
        to_records(embedding_components(make_partitioned_table(spark, [], VECTORS)))
        == []
    )
