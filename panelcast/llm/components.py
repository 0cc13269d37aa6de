"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from panelcast.functions.expressions import aggregate, project, explode_records
from panelcast.llm.groups import with_group_totals
from panelcast.runtime.workspace import Materializer


def connected_components(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges (`a`, `b`), map each non-root `node` to its `root`, the smallest ID in its component.

    The edge count never increases, and the number of iterations is logarithmic in the longest path length.
    """
    edges_df = materialize(
        project(
            pairs.filter("a != b"), high="greatest(a, b)", low="least(a, b)"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return project(edges_df, node="high", root="low")


def relabel(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Replace the IDs in `id_col` with their roots in `components`, leaving unmatched IDs unchanged."""
    joined_df = df.join(components.withColumnRenamed("node", id_col), id_col, "left")
    return joined_df.withColumn(id_col, coalesce("root", id_col)).select(df.columns)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        explode_records(
            [{"node": "high", "other": "low"}, {"node": "low", "other": "high"}]
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest ID among the node and its neighbours."""
    neighbours_df = with_group_totals(
        _symmetrize_edges(edges), ["node"], "other", smallest=("min", "other")
    )
    return project(
        neighbours_df.filter("other > node"), high="other", low="least(node, smallest)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest ID among them."""
    neighbours_df = with_group_totals(edges, ["high"], "low", smallest=("min", "low"))
    return project(
        neighbours_df, high="if(low = smallest, high, low)", low="smallest"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats_df = aggregate(
        _symmetrize_edges(edges), "node", n_edges="count(*)", smallest="min(other)"
    )
    return node_stats_df.filter("smallest < node AND n_edges > 1").isEmpty()
