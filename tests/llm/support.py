"""Helpers for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelcast.llm import sql
from tests.support import make_table, to_records

DOCUMENTS = {"doc_id": "bigint", "text": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ẞ K\N{NO-BREAK SPACE}é 😀 \x00 中文",
    "!!! ???",
]


def words(n: int, seed: int) -> list[str]:
    """Generate `n` random words, with little overlap between seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeiobdklmnprstü", k=rng.randint(3, 8))) for _ in range(n)
    ]


def generate_text(n: int, seed: int) -> str:
    """Generate a text of `n` random words, with up to seven words per sentence."""
    tokens = words(n, seed)
    return " ".join(
        f"{' '.join(tokens[start : start + 7]).capitalize()}."
        for start in range(0, n, 7)
    )


def make_partitioned_table(
    spark: SparkSession, rows: Iterable[tuple], schema: dict[str, str] = DOCUMENTS
) -> DataFrame:
    """Create a DataFrame with three partitions from tuples."""
    return make_table(
        spark, (dict(zip(schema, row, strict=True)) for row in rows), schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those used by the operator under test."""
    return df.withColumns({name: lit("mine") for name in column_names.split()})


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect the rows as dictionaries, indexed by the `key` column."""
    return {row[key]: row for row in to_records(df)}


def run_reference_sql(name: str, documents: DataFrame) -> pa.Table:
    """Run the package's SQL statement `name` against `documents` in DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", documents.toArrow())
        return connection.sql(sql.get_statement(name)).to_arrow_table()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
