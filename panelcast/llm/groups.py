"""Skew-resistant joins, aggregations and sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, project
from panelcast.runtime.workspace import Materializer, materialize

# Approximate number of rows on each side of a join tile.
TILE_ROWS = 1000

# Maximum number of narrow rows per partition on the build side of a hash join, which cannot spill to disk.
MAX_HASH_JOIN_ROWS = 500_000


def uniform(*keys: str) -> str:
    """Return a SQL expression that hashes `keys` to a uniform value in [0, 1), deterministic across task retries."""
    return f"(shiftrightunsigned(xxhash64({', '.join(keys)}), 11) / {literal(2.0**53)})"


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows, never more, by lowest `key` hash. Return all rows if they fit within the limit."""
    uniform_expr = uniform(key, "'sample'")
    return (
        df.filter(f"{uniform_expr} * {df.count()} < {max_rows}")
        .orderBy(key)
        .limit(max_rows)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], spread_by: str, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to each row, each specified as a function (`min`, `max` or `sum`) and an expression.

    Groups are salted by `spread_by`, so only partial aggregates are merged in a single task. Keys must be non-null.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2 + 1
    salted = project(df, "*", salt=f"pmod(xxhash64({spread_by}), {n_salts})")
    partials = aggregate(
        salted,
        *keys,
        "salt",
        **{name: f"{func}({expr})" for name, (func, expr) in aggs.items()},
    )
    window_spec = f"OVER (PARTITION BY {', '.join(keys)})"
    totals = {name: f"{func}({name}) {window_spec}" for name, (func, _) in aggs.items()}
    return salted.join(
        project(partials, *keys, "salt", **totals), [*keys, "salt"]
    ).drop("salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], store: Materializer
) -> DataFrame:
    """Inner-join two DataFrames, splitting keys that are skewed on either side into tiles spread across tasks."""
    n_bands = f"ceil(count(*) / {TILE_ROWS})"
    band_counts = store(
        aggregate(left, *keys, n_left=n_bands).join(
            aggregate(right, *keys, n_right=n_bands), list(keys)
        )
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        band_exprs = {
            f"{side}_band": f"pmod(xxhash64({', '.join(df.columns)}), n_{side})",
            f"{other_side}_band": f"explode(sequence(0L, n_{other_side} - 1))",
        }
        return project(df.join(band_counts, list(keys)), *df.columns, **band_exprs)

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left"), [*keys, "left_band", "right_band"]
    )
    return joined.drop("left_band", "right_band")


def hint_hash_join_if_small(materialized: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if this unique-key table is small enough, to avoid sorting the wide probe side."""
    n_partitions = int(
        materialized.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        materialized.hint("shuffle_hash")
        if materialized.count() <= n_partitions * MAX_HASH_JOIN_ROWS
        else materialized
    )


def left_join_results(df: DataFrame, results: DataFrame, **keys: str) -> DataFrame:
    """Left-join `results` onto `df` without column name conflicts.

    `keys` maps each join key of `results` to an expression over `df`. The remaining columns of `results`
    are added, replacing existing columns of the same name. `results` is materialized before the join.
    """
    results = hint_hash_join_if_small(materialize(results, "results"))
    return unpack(
        project(df, original="struct(*)", **keys)
        .join(results, list(keys), "left")
        .drop(*keys)
    )


def unpack(df: DataFrame) -> DataFrame:
    """Flatten the `original` struct and append the other columns, which replace struct fields of the same name."""
    added_cols = [name for name in df.columns if name != "original"]
    original_cols = [
        name
        for name in df.schema["original"].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(
        *(df["original"][name].alias(name) for name in original_cols), *added_cols
    )
