"""Near-duplicate embedding detection using multi-index hashing (Norouzi et al., 2012) over learned binary codes.

Each substring of a code is the key of one hash table. Vectors in the same bucket are candidates if their filter bits
are within a Hamming radius, and only candidates are joined back to their embeddings for exact cosine similarity. Large
buckets are split into tiles that return one row per vector, so a cluster's pairs are counted but never emitted.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from panelcast.functions.expressions import aggregate, project, union_all
from panelcast.llm.binary_codes import FILTER_BITS, BinaryEncoder, fit_binary_encoder
from panelcast.llm.components import connected_components, relabel
from panelcast.llm.groups import bounded_sample, with_group_totals
from panelcast.llm.words import split_bytes, get_bytes_and_offsets
from panelcast.runtime.workspace import Materializer, materialize, temporary_tables

_MIN_KEY_BITS, _MAX_KEY_BITS = 6, 30
_LINK_SCHEMA = "a long, b long, n_partners long"
_TILE_KEYS = ["table", "key", "first_band", "second_band"]


@dataclass(frozen=True)
class IndexConfig:
    """Settings for the approximate nearest neighbour index.

    The encoder is fitted on at most `max_sample` distinct vectors with `max_sample_values` elements in total,
    sampled by id hash. All vectors are indexed, with a separate index per dimensionality. Keys are sized for about
    `bucket_rows` vectors per bucket, and the number of tables is chosen to reach `recall` for pairs exactly at
    the similarity threshold. Recall is higher for more similar pairs.
    """

    max_sample: int = 4096
    max_sample_values: int = 2**24
    recall: float = 0.99
    bucket_rows: int = 256
    band_rows: int = 512
    seed: int = 42


def embedding_components(
    vectors: DataFrame, min_cosine: float = 0.9, index: IndexConfig = IndexConfig()
) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest id in its connected component) and a `kept` flag per `vec_id`.

    Two vectors are linked only if the double-precision cosine similarity of `embedding` is at least `min_cosine`.
    Identical valid vectors are always linked. Vectors of different dimensions never are, nor are invalid ones (null,
    zero, or with a null or non-finite element). Rows are deduplicated by id, keeping the valid vector with the
    smallest hash. Rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"min_cosine must be above 0 and at most 1, not {min_cosine}")
    df = project(
        vectors.filter("vec_id IS NOT NULL"), "embedding", vec_id="bigint(vec_id)"
    )
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    hashed = project(
        df,
        "*",
        digest=f"if({is_valid}, struct(xxhash64(embedding), xxhash64(1, embedding)), NULL)",
    )
    with temporary_tables(vectors.sparkSession, "embeddings") as store:
        by_id = store(
            aggregate(
                hashed,
                "vec_id",
                digest="min(digest)",
                embedding="min_by(embedding, digest)",
            )
        )
        dedup_aggs = {"representative": ("min", "vec_id"), "n_copies": ("sum", "1L")}
        digests = by_id.filter("digest IS NOT NULL").drop("embedding")
        members = store(
            with_group_totals(digests, ["digest"], "vec_id", **dedup_aggs).drop(
                "digest"
            )
        )
        representatives = members.filter("vec_id = representative").select(
            "vec_id", "n_copies"
        )
        deduped = store(by_id.drop("digest").join(representatives, "vec_id"))
        dim_counts = (
            aggregate(deduped, "size(embedding) AS width", n="count(*)")
            .filter("n > 1")
            .collect()
        )
        edge_dfs = (
            _find_similar_vectors(deduped, dim, n_vectors, min_cosine, index, store)
            for dim, n_vectors in dim_counts
        )
        edges = store(
            union_all(edge_dfs)
            if dim_counts
            else vectors.sparkSession.createDataFrame([], _LINK_SCHEMA)
        )

        neighbour_counts = aggregate(
            edges, "a AS representative", n_partners="sum(n_partners)"
        )
        link_counts = project(
            members.join(store(neighbour_counts), "representative", "left"),
            "vec_id",
            n_links="n_copies - 1 + coalesce(n_partners, 0)",
            component_id="representative",
        )
        clustered = relabel(
            link_counts, "component_id", connected_components(edges, store)
        )
        result = project(
            by_id.select("vec_id").join(clustered, "vec_id", "left"),
            "vec_id",
            n_links="coalesce(n_links, 0)",
            component_id="coalesce(component_id, vec_id)",
            kept="coalesce(component_id = vec_id, true)",
        )
        return materialize(result, "embedding-components")


def _find_similar_vectors(
    deduped: DataFrame,
    dim: int,
    n_rows: int,
    min_cosine: float,
    index: IndexConfig,
    store: Materializer,
) -> DataFrame:
    """Return `n_partners` and the smallest reachable id `b`, per tile, for each linked vector `a` of length `dim`."""
    deduped = deduped.filter(f"size(embedding) = {dim}")
    sample_limit = max(index.max_sample_values // dim, 32)
    sample = bounded_sample(
        deduped, "vec_id", min(index.max_sample, sample_limit)
    ).toArrow()["embedding"]
    key_bits = min(
        max((n_rows // index.bucket_rows).bit_length(), _MIN_KEY_BITS), _MAX_KEY_BITS
    )
    encoder = fit_binary_encoder(
        _to_unit_vectors(sample.combine_chunks()),
        key_bits,
        min_cosine,
        index.recall,
        index.seed,
    )

    @arrow_udf("struct<code: binary, keys: array<int>>")
    def encode(embeddings: pa.Array) -> pa.Array:
        bits = encoder.bits(_to_unit_vectors(embeddings))
        packed = np.packbits(bits[:, :FILTER_BITS], axis=1)
        row_offsets = np.arange(len(bits) + 1, dtype=np.int32)
        keys = pa.ListArray.from_arrays(
            row_offsets * encoder.n_tables, encoder.keys(bits).ravel()
        )
        codes = split_bytes(packed, row_offsets * packed.shape[1]).cast(pa.binary())
        return pa.StructArray.from_arrays([codes, keys], ["code", "keys"])

    def filter_candidates(tile: pa.Table) -> pa.Table:
        return tile.filter(_candidate_mask(tile, encoder).any(axis=1))

    def rerank(tile: pa.Table) -> pa.Table:
        return _rerank(tile.sort_by("vec_id"), encoder, min_cosine)

    encoded = store(
        deduped.withColumn("coded", encode("embedding")).select("vec_id", "coded.*")
    )
    tiles = _assign_tiles(
        encoded.selectExpr("vec_id", "code", "posexplode(keys) AS (table, key)"),
        index.band_rows,
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        filter_candidates, tiles.schema
    )
    return (
        candidates.join(deduped, "vec_id")
        .groupBy(*_TILE_KEYS)
        .applyInArrow(rerank, _LINK_SCHEMA)
    )


def _assign_tiles(entries: DataFrame, band_rows: int) -> DataFrame:
    """Split each bucket into bands and replicate each vector to every tile (pair of bands) that includes its band."""
    with_counts = with_group_totals(
        entries, ["table", "key"], "vec_id", n_rows=("sum", "1L")
    ).filter("n_rows > 1")
    n_bands = f"ceil(n_rows / {band_rows})"
    replicated = project(
        with_counts,
        *entries.columns,
        band=f"pmod(xxhash64(vec_id, table), {n_bands})",
        other=f"explode(sequence(0L, {n_bands} - 1))",
    )
    return project(
        replicated,
        *entries.columns,
        "band",
        first_band="least(band, other)",
        second_band="greatest(band, other)",
    )


def _candidate_mask(tile: pa.Table, encoder: BinaryEncoder) -> np.ndarray:
    """Return a boolean matrix of the pairs that are within the Hamming radius and belong to this tile."""
    packed, _ = get_bytes_and_offsets(tile["code"].combine_chunks())
    signs = (
        2 * np.unpackbits(packed.reshape(len(tile), -1), axis=1).astype(np.float32) - 1
    )
    mask = signs @ signs.T >= FILTER_BITS - 2 * encoder.radius
    np.fill_diagonal(mask, False)
    if tile["first_band"][0] != tile["second_band"][0]:
        bands = tile["band"].to_numpy()
        mask &= bands[:, None] != bands
    return mask


def _rerank(tile: pa.Table, encoder: BinaryEncoder, min_cosine: float) -> pa.Table:
    """Verify a tile's candidates by exact cosine similarity and return the resulting links.

    Hash keys are recomputed so that each pair is counted only in the first table where it collides.
    """
    embeddings = tile["embedding"].combine_chunks()
    matrix = _to_scaled_matrix(embeddings)
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = np.triu(
        _candidate_mask(tile, encoder)
        & (matrix @ matrix.T / np.outer(norms, norms) >= min_cosine)
    )
    for prior_keys in (
        encoder.keys(encoder.bits(_to_unit_vectors(embeddings)))
        .T[: tile["table"][0].as_py()]
        .copy()
    ):
        if adjacency.any():
            adjacency &= prior_keys[:, None] != prior_keys
    adjacency |= adjacency.T

    roots = np.arange(len(tile))
    while (
        (
            new_roots := np.minimum(
                roots, np.where(adjacency, roots, len(tile)).min(axis=1)
            )
        )
        != roots
    ).any():
        roots = new_roots[new_roots]
    ids = tile["vec_id"].to_numpy()
    n_partners = adjacency @ tile["n_copies"].to_numpy()
    return pa.table({"a": ids, "b": ids[roots], "n_partners": n_partners}).filter(
        n_partners > 0
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors into a matrix, scaling each row by a power of two so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
