"""Measure vocabulary divergence between sources of the same language and find the terms that drive it.

Terms are runs of letters and non-ASCII characters, with A to Z lowercased. A group is a (language, source) pair.
Term shares (relative frequencies) are smoothed and scaled by 10^9, so all results are integers and independent of
partitioning. The divergence between two shares is their triangular discrimination, `(p - q)^2 div (p + q)`.

Texts are scanned once and only counts are shuffled. Counts are sparse: each group has a single placeholder row,
with an empty term, that represents all terms absent from the group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelcast.functions.expressions import aggregate, project
from panelcast.llm.skyband import skybands
from panelcast.llm.words import iter_slices, split_words
from panelcast.operators.skew import join_group_stats
from panelcast.runtime.workspace import materialize, temporary_tables

GROUP_KEYS = ("lang", "source")
SCALE = 10**9

# Approximate tile size for the pairwise comparison: sources per side and terms per shard.
TILE_SOURCES = 64
TILE_TERMS = 2048

# Pre-merge each group's skybands in this many buckets, so no task receives a full skyband from every partition.
_MERGE_PARTS = 16

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TERM_COUNT_SCHEMA = "lang string, source string, term string, n long, n_docs long"
_DIVERGENCE_SCHEMA = "lang string, source string, item string, value long"


@dataclass(frozen=True)
class AuditConfig:
    """Minimum document frequency per language, additive smoothing constant, and number of top terms to report."""

    min_docs: int = 10
    smoothing: int = 2
    n_terms: int = 10


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Build a two-part divergence report per `lang` and `source`, ranking each `item` by descending `value`.

    Rows with `part = 'pair'` give the divergence from every other source of the language, summed over the retained
    vocabulary (0 if it is empty). Rows with `part = 'term'` give the group's most overrepresented terms relative
    to its language. Ties are broken by `item` in UTF-8 order.

    A null `text`, `lang` or `source` is treated as an empty string, and groups with no terms are still compared.
    Texts are not truncated, and duplicate rows count as separate documents. Other columns are ignored,
    and empty input returns no rows.
    """
    shares = term_shares(docs, config)
    pairs = project(_rank_by_value(source_distances(shares)), "*", part="'pair'")
    terms = project(overused_terms(shares, config.n_terms), "*", part="'term'")
    return pairs.unionByName(terms).select(*GROUP_KEYS, "part", "item", "value", "rank")


def term_shares(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Materialize one row per group and retained `term` it uses, plus an empty-term placeholder for absent terms.

    Each row has the group's count `n` and share `p`, the language's count `lang_n` and share `q`, and the
    language's `n_terms` and `n_sources`.
    """
    texts = project(
        docs,
        **{
            name: f"make_valid_utf8(coalesce(string({name}), ''))"
            for name in (*GROUP_KEYS, "text")
        },
    )
    with temporary_tables(docs.sparkSession, "term-counts") as store:
        partial_counts = texts.mapInArrow(_count_terms, _TERM_COUNT_SCHEMA)
        counts = store(
            aggregate(
                partial_counts, *GROUP_KEYS, "term", n="sum(n)", n_docs="sum(n_docs)"
            )
        )
        lang_counts = aggregate(
            counts,
            "lang",
            "term",
            lang_n="sum(n)",
            n_docs="sum(n_docs)",
            group_rows="count(*)",
        )
        vocabulary = store(
            lang_counts.filter(f"n_docs >= {config.min_docs} OR term = ''").drop(
                "n_docs"
            )
        )
        lang_stats = aggregate(
            vocabulary,
            "lang",
            lang_total="sum(lang_n)",
            n_terms="count(*) - 1",
            n_sources="max(group_rows)",
            group_rows="max(group_rows)",
        )
        vocab_counts = store(
            join_group_stats(
                counts.drop("n_docs"), vocabulary, ["lang", "term"], "source"
            )
        )
        group_stats = aggregate(
            vocab_counts, *GROUP_KEYS, total="sum(n)", n_rows="count(*)"
        )
        totals = join_group_stats(
            group_stats, lang_stats, ["lang"], "source"
        ).withColumnRenamed("n_rows", "group_rows")

        def build_share_expr(count_col: str, total_col: str) -> str:
            smoothed = (
                f"CAST({count_col} + {config.smoothing} AS decimal(20, 0)) * {SCALE}"
            )
            return f"1 + ({smoothed}) div greatest({total_col} + {config.smoothing} * n_terms, 1)"

        with_totals = join_group_stats(vocab_counts, totals, GROUP_KEYS, "term")
        shares = project(
            with_totals,
            "*",
            p=build_share_expr("n", "total"),
            q=build_share_expr("lang_n", "lang_total"),
        )
        return materialize(shares.drop("total", "lang_total"), "term-shares")


def overused_terms(shares: DataFrame, k: int) -> DataFrame:
    """Return each group's top `k` overrepresented terms with their `rank`, given the output of `term_shares`.

    Divergence never decreases as `n` rises or `lang_n` falls, and ties are broken by term. The top `k` are therefore
    in the k-skyband of any partition that contains them, so only the merged skybands need to be ranked.
    """

    def prune_to_skyband(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*GROUP_KEYS, "term").mapInArrow(
            partial(skybands, k=k), df.schema
        )

    candidates = prune_to_skyband(
        shares.filter("n > 0 AND p > q").select(
            *GROUP_KEYS, "term", "n", "lang_n", "p", "q"
        )
    )
    candidates = prune_to_skyband(
        candidates.repartition(
            *GROUP_KEYS, expr(f"pmod(xxhash64(term), {_MERGE_PARTS})")
        )
    )
    candidates = prune_to_skyband(candidates.repartition(*GROUP_KEYS))
    return _rank_by_value(
        project(
            candidates, *GROUP_KEYS, item="term", value="(p - q) * (p - q) div (p + q)"
        )
    ).filter(f"rank <= {k}")


def source_distances(shares: DataFrame) -> DataFrame:
    """Compute each group's divergence (`value`) from every other same-language source (`item`), given `term_shares`."""
    n_bands = f"ceil(n_sources / {TILE_SOURCES})"
    n_shards = f"(n_terms div {TILE_TERMS} + 1)"
    shards = f"if(term = '', sequence(0L, {n_shards} - 1), array(pmod(xxhash64(term), {n_shards})))"
    sharded = project(
        shares,
        "*",
        band=f"pmod(xxhash64(source), {n_bands})",
        shard=f"explode({shards})",
    )
    tiled = project(
        project(sharded, "*", other=f"explode(sequence(0L, {n_bands} - 1))"),
        *(*GROUP_KEYS, "term", "p", "n_terms", "shard", "band"),
        low="least(band, other)",
        high="greatest(band, other)",
    )
    partial_sums = tiled.groupBy("lang", "shard", "low", "high").applyInArrow(
        _compare_tile, _DIVERGENCE_SCHEMA
    )
    return aggregate(partial_sums, *GROUP_KEYS, "item", value="sum(value)")


def _rank_by_value(df: DataFrame) -> DataFrame:
    return project(
        df,
        "*",
        rank="row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item)",
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group and term, one slice of a group's texts at a time."""
    for batch in batches:
        indexed = pa.table(
            {
                "lang": batch["lang"],
                "source": batch["source"],
                "row": np.arange(len(batch)),
            }
        )
        groups = indexed.group_by(list(GROUP_KEYS), use_threads=False).aggregate(
            [("row", "list")]
        )
        for lang, source, row_indices in zip(
            groups["lang"], groups["source"], groups["row_list"], strict=True
        ):
            texts = batch["text"].take(row_indices.values)
            for row_slice in iter_slices(texts):
                words = split_words(pc.ascii_lower(texts[row_slice]), _SEPARATORS)
                size = len(words.vocabulary) + 1
                doc_terms = np.sort(words.owners * size + words.codes)
                columns = {
                    "lang": pa.repeat(lang, size),
                    "source": pa.repeat(source, size),
                    "term": pa.concat_arrays(
                        [words.vocabulary.cast(pa.string()), pa.array([""])]
                    ),
                    "n": np.bincount(words.codes, minlength=size),
                    "n_docs": np.bincount(
                        doc_terms[np.diff(doc_terms, prepend=-1) > 0] % size,
                        minlength=size,
                    ),
                }
                yield pa.record_batch(columns)


def _compare_tile(key: tuple, tile: pa.Table) -> pa.Table:
    """Compute one term shard's contribution to the pairwise divergences between two bands of sources.

    Shard 0 adds a baseline that treats every term as absent from both sources. Each shard corrects for its own terms.
    """
    lang, shard, low, high = (scalar.as_py() for scalar in key)
    sources = tile.filter(pc.equal(tile["term"], ""))
    present = tile.filter(pc.not_equal(tile["term"], ""))
    absent_shares = sources["p"].to_numpy()
    bands = sources["band"].to_numpy()
    terms = present["term"].combine_chunks().dictionary_encode()
    matrix = np.repeat(absent_shares[:, None], len(terms.dictionary), axis=1)
    matrix[
        pc.index_in(present["source"], sources["source"]).to_numpy(),
        terms.indices.to_numpy(),
    ] = present["p"].to_numpy()
    n_absent = (tile["n_terms"][0].as_py() if shard == 0 else 0) - matrix.shape[1]

    pair_mask = np.triu((bands[:, None] != bands) | (low == high), 1)
    divergences = (
        n_absent * _chi_square_term(absent_shares[:, None], absent_shares) * pair_mask
    )
    for i, row_mask in enumerate(pair_mask):
        divergences[i, row_mask] += _chi_square_term(matrix[i], matrix[row_mask]).sum(
            axis=1
        )
    left_indices, right_indices = np.nonzero(pair_mask | pair_mask.T)
    columns = {
        "lang": pa.repeat(lang, len(left_indices)),
        "source": sources["source"].take(left_indices),
        "item": sources["source"].take(right_indices),
        "value": (divergences + divergences.T)[left_indices, right_indices],
    }
    return pa.table(columns)


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)
