"""Skew-aware joins of group statistics back to their source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BinaryType, StringType, StructType

from panelcast.functions.expressions import aggregate, project
from panelcast.runtime.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20

# A group is salted once it holds more than 1 / _SHARES of all rows, so fewer than _SHARES groups are salted.
_SHARES = 20_000


def join_group_stats(
    df: DataFrame,
    stats: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join `df` with `stats`, which has one row per group and the group's row count in `group_rows`.

    `stats` is broadcast if its estimated size is at most `max_broadcast_bytes`. Otherwise both sides are
    shuffled, with each skewed group's rows salted by `spread_by` and its statistics replicated once per salt.
    """
    stats = materialize(stats, "group-stats")
    size = aggregate(
        stats,
        n_bytes=f"coalesce(sum({_row_bytes_expr(stats.schema)}), 0)",
        n_rows="sum(group_rows)",
    ).first()
    if size.n_bytes <= max_broadcast_bytes:
        return _null_safe_join(df, broadcast(stats.drop("group_rows")), join_keys)

    # Look up skewed groups by key hash to bound the broadcast's size in bytes as well as its row count.
    rows_per_salt = size.n_rows // _SHARES + 1
    group_hash = f"xxhash64({', '.join(join_keys)}) AS group_hash"
    skewed_groups = stats.filter(f"group_rows > {rows_per_salt}")
    salt_counts = broadcast(
        aggregate(
            skewed_groups,
            group_hash,
            n_salts=f"max(group_rows) div {rows_per_salt} + 1",
        )
    )

    def with_salt(join_side: DataFrame, salt_expr: str) -> DataFrame:
        joined = join_side.selectExpr("*", group_hash).join(
            salt_counts, "group_hash", "left"
        )
        return project(joined, *join_side.columns, salt=salt_expr)

    salted_rows = with_salt(df, f"pmod(xxhash64({spread_by}), coalesce(n_salts, 1))")
    replicated_stats = with_salt(
        stats.drop("group_rows"), "explode(sequence(0L, coalesce(n_salts, 1) - 1))"
    )
    return _null_safe_join(salted_rows, replicated_stats, [*join_keys, "salt"]).drop(
        "salt"
    )


def _row_bytes_expr(schema: StructType, prefix: str = "") -> str:
    """Build an expression estimating the size in bytes of a row of numeric, string, binary and struct fields."""
    size_exprs = []
    for field in schema:
        field_path = f"{prefix}{field.name}"
        if isinstance(field.dataType, StructType):
            size_exprs.append(
                f"16 + {_row_bytes_expr(field.dataType, f'{field_path}.')}"
            )
        else:
            is_variable_length = isinstance(field.dataType, StringType | BinaryType)
            size_exprs.append(
                f"16 + coalesce(octet_length({field_path}), 0)"
                if is_variable_length
                else "8"
            )
    return " + ".join(size_exprs)


def _null_safe_join(
    df: DataFrame, stats: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner-join on `join_keys` using null-safe equality."""
    key_aliases = {key: f"stats_{key}" for key in join_keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(stats.withColumnsRenamed(key_aliases), join_condition).drop(
        *key_aliases.values()
    )
