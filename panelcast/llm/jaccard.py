"""Near-duplicate clustering with an exact Jaccard similarity join on word shingles (based on Xiao et al., 2008).

Shingles are ordered by ascending frequency. Two similar documents must share a prefix token, so that is the join
key. The length, positional and suffix filters prune most candidate pairs, and the rest are verified once.

A near-duplicate cluster has an edge for almost every pair, so we avoid enumerating all pairs. Identical shingle
sets are deduplicated first. Each document is then compared with two leaders per prefix token, which connects most
of each cluster. The full join only has to compare documents that are still in different components.
"""

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, array, project, struct
from panelcast.llm.components import connected_components, relabel
from panelcast.llm.groups import hint_hash_join_if_small, tiled_join, with_group_totals
from panelcast.llm.shingles import build_shared_tokens, summarise_shingle_sets
from panelcast.llm.words import TEXT_EXPR, configure_arrow_batch_size
from panelcast.runtime.workspace import Materializer, materialize, temporary_tables

# Number of 64-bit words in the parity bitmap that summarises a suffix.
_PARITY_WORDS = 8


def jaccard_components(
    docs: DataFrame, n_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `n_words` is a single
    shingle. Two documents match if the Jaccard similarity of their shingle sets is at least `min_percent` percent.
    Null and empty texts never match. Duplicate rows get the same result. A null id gets a null component, and an
    id with conflicting texts never matches. Other columns are ignored. Texts are never truncated, and empty input
    returns no rows.
    """
    if not (n_words > 0 and 0 < min_percent <= 100):
        raise ValueError("n_words must be positive, and min_percent from 1 to 100")
    configure_arrow_batch_size(docs.sparkSession)
    texts = project(docs, doc_id="bigint(doc_id)", text=TEXT_EXPR)
    with temporary_tables(docs.sparkSession, "jaccard") as store:
        summary = store(summarise_shingle_sets(texts, n_words))
        shingle_sets = summary.filter("size IS NOT NULL")
        members = store(_group_identical_sets(shingle_sets))
        representatives = members.filter("doc_id = component_id").select(
            "doc_id", "size"
        )
        tokens = build_shared_tokens(texts, summary, n_words).join(
            representatives, "doc_id"
        )
        for components in _link_similar_documents(
            store(_rank_tokens(tokens, min_percent)), min_percent, store
        ):
            members = relabel(members, "component_id", components)
        labelled = shingle_sets.join(members.drop("size"), "doc_id", "left")
        result = project(
            labelled,
            "doc_id",
            n_shingles="size",
            component_id="coalesce(component_id, doc_id)",
        )
        return materialize(result, "jaccard-components")


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Drop rows that `jaccard_components` connects to a smaller id, and return the rest unchanged.

    Rows are also deduplicated on `doc_id` and `text`.
    """
    components = jaccard_components(docs, n_words, min_percent)
    drop_ids = components.filter("doc_id != component_id").select("doc_id")
    retained = docs.join(
        hint_hash_join_if_small(drop_ids),
        docs["doc_id"] == drop_ids["doc_id"],
        "left_anti",
    )
    has_duplicate_ids = (
        not aggregate(components, "doc_id", n="count(*)").filter("n > 1").isEmpty()
    )
    return (
        retained.dropDuplicates(["doc_id", "text"]) if has_duplicate_ids else retained
    )


def _group_identical_sets(shingle_sets: DataFrame) -> DataFrame:
    """Return each comparable document's `size` and, as `component_id`, the smallest id with the same shingle set."""
    by_id = aggregate(
        shingle_sets.filter("doc_id IS NOT NULL"),
        "doc_id",
        size="min(size)",
        digest="min(set_digest)",
        unambiguous="min(set_digest) = max(set_digest)",
    )
    comparable = by_id.filter("unambiguous AND size > 0")
    grouped = with_group_totals(
        comparable, ["digest"], "doc_id", component_id=("min", "doc_id")
    )
    return grouped.select("doc_id", "size", "component_id")


def _rank_tokens(tokens: DataFrame, min_percent: int) -> DataFrame:
    """Return the tokens of documents with enough shared shingles to match, adding a `posting` to prefix tokens.

    A posting describes the suffix starting at its token: `rest` is the shingle count, `parity` is a bitmap in which
    each shingle flips at most one bit, and `previous` is the preceding token.
    """
    totals = project(tokens, "*", n_shared="sum(weight) OVER (PARTITION BY doc_id)")
    reverse_order = "PARTITION BY doc_id ORDER BY frequency DESC, token DESC"
    window = f"OVER ({reverse_order} ROWS UNBOUNDED PRECEDING)"
    bits = "shiftrightunsigned(shiftleft(-1L, 64 - int(least(weight, 64))), int(pmod(token div 64, 64)))"
    words = (
        f"bit_xor(if(pmod(token, {_PARITY_WORDS}) = {k}, {bits}, 0)) {window}"
        for k in range(_PARITY_WORDS)
    )
    posting = struct(
        doc_id="doc_id",
        size="size",
        rest=f"sum(weight) {window}",
        previous=f"lead(token) OVER ({reverse_order})",
        parity=array(words),
    )
    columns = ["doc_id", "size", "token", "weight"]
    ranked = project(
        totals.filter(f"100 * n_shared >= {min_percent} * size"),
        *columns,
        posting=posting,
    )
    return project(
        ranked,
        *columns,
        posting=f"if(100 * posting.rest >= {min_percent} * size, posting, NULL)",
    )


def _link_similar_documents(
    tokens: DataFrame, min_percent: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return two component mappings: documents to leader-connected groups, and those groups to merged components."""
    postings = tokens.filter("posting IS NOT NULL").select("token", "posting")
    sets = store(
        aggregate(
            tokens,
            "doc_id",
            "size",
            weights="map_from_entries(collect_list(struct(token, weight)))",
        )
    )
    checked = store(
        _verify_pairs(_leader_pairs(postings, min_percent), sets, min_percent)
    )
    groups = connected_components(checked.filter("similar"), store)

    grouped = store(
        relabel(project(postings, "*", group="posting.doc_id"), "group", groups)
    )
    unchecked = _pairs_across_groups(grouped, min_percent, store).join(
        checked, ["a", "b"], "left_anti"
    )
    cross_group_edges = _verify_pairs(unchecked, sets, min_percent).filter("similar")
    return groups, connected_components(
        project(cross_group_edges, a="groups[0]", b="groups[1]"), store
    )


def _meets_threshold(overlap: str, min_percent: int) -> str:
    """Build a SQL predicate for whether `x` and `y` meet the Jaccard threshold given `overlap` shared shingles."""
    return f"{100 + min_percent} * ({overlap}) >= {min_percent} * (x.size + y.size)"


def _passes_filters(min_percent: int) -> str:
    """Build a SQL predicate that applies the length, positional and suffix filters to postings `x` and `y`.

    Assumes the postings are for the first token that the two documents share.
    """
    length_filter = (
        f"100 * least(x.size, y.size) >= {min_percent} * greatest(x.size, y.size)"
    )
    positional_filter = _meets_threshold("least(x.rest, y.rest)", min_percent)
    min_distance = " + ".join(
        f"bit_count(x.parity[{k}] ^ y.parity[{k}])" for k in range(_PARITY_WORDS)
    )
    suffix_filter = _meets_threshold(
        f"(x.rest + y.rest - ({min_distance})) div 2", min_percent
    )
    return f"{length_filter} AND {positional_filter} AND {suffix_filter}"


def _distinct_pairs(candidates: DataFrame, **exprs: str) -> DataFrame:
    return project(
        candidates,
        a="least(x.doc_id, y.doc_id)",
        b="greatest(x.doc_id, y.doc_id)",
        **exprs,
    ).distinct()


def _leader_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Generate candidates by pairing each posting with two leaders for its token.

    One leader has the smallest fraction of rarer shingles, and the other is chosen pseudorandomly by id hash.
    """
    with_leaders = with_group_totals(
        postings,
        ["token"],
        "posting.doc_id",
        central=("min", "struct(-posting.rest / posting.size, posting)"),
        drawn=("min", "struct(xxhash64(posting.doc_id), posting)"),
    )
    candidates = project(
        with_leaders, x="posting", y="explode(array(central.posting, drawn.posting))"
    )
    return _distinct_pairs(
        candidates.filter(f"x.doc_id != y.doc_id AND {_passes_filters(min_percent)}")
    )


def _pairs_across_groups(
    postings: DataFrame, min_percent: int, store: Materializer
) -> DataFrame:
    """Return all cross-group pairs that pass the filters, avoiding a self-join of each token's largest group."""
    group_sizes = aggregate(postings, "token", "group", n="count(*)")
    token_stats = aggregate(
        group_sizes, "token", largest="max(struct(n, group)).group", n_groups="count(*)"
    )
    multi_group = postings.join(store(token_stats.filter("n_groups > 1")), "token")
    # For the smaller document of a similar pair, the first shared token must fall in an even shorter prefix.
    short_prefix = multi_group.filter(
        f"{100 + min_percent} * posting.rest >= {2 * min_percent} * posting.size"
    )
    smaller = project(
        short_prefix,
        "token",
        with_largest="group = largest",
        x="posting",
        x_group="group",
    )
    join_flags = "explode(if(group = largest, array(false), array(false, true)))"
    larger = project(
        multi_group, "token", with_largest=join_flags, y="posting", y_group="group"
    )
    is_ordered = "(x.size < y.size OR x.size = y.size AND x.doc_id < y.doc_id)"
    previous_differs = "coalesce(x.previous != y.previous, true)"
    candidates = tiled_join(smaller, larger, ["token", "with_largest"], store).filter(
        f"x_group != y_group AND {is_ordered} AND {previous_differs} AND {_passes_filters(min_percent)}"
    )
    return _distinct_pairs(candidates, groups="sort_array(array(x_group, y_group))")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Add a `similar` column indicating whether documents `a` and `b` meet the Jaccard threshold."""
    left = project(sets, a="doc_id", x="struct(size, weights)")
    right = project(sets, b="doc_id", y="struct(size, weights)")
    shared_weights = (
        "map_values(map_zip_with(x.weights, y.weights, (_, v, w) -> if(v = w, v, 0)))"
    )
    is_similar = _meets_threshold(
        f"aggregate({shared_weights}, 0L, (total, v) -> total + v)", min_percent
    )
    return project(
        pairs.join(left, "a").join(right, "b"), *pairs.columns, similar=is_similar
    )
