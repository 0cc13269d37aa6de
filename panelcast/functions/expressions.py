"""Helpers for SQL literals, and for projections and aggregations written as `name="expression"`."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def literal(value: str | int | float | date) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def array(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def struct(**fields: str) -> str:
    """Build a struct from the given named expressions."""
    return f"struct({', '.join(_alias_expressions(fields))})"


def is_in(column: str, values: Iterable[str | int | date]) -> str:
    """Build an `IN` predicate on `column`, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{column} IN ({in_list})" if in_list else "false"


def lookup_by_month(month: str, vectors: Mapping[date, Iterable[float]]) -> str:
    """Look up the fitted parameter vector for `month`, returning null if there is none."""
    if not vectors:
        return "CAST(NULL AS array<double>)"
    entries = (
        f"{literal(key)}, {array(literal(float(x)) for x in vector)}"
        for key, vector in vectors.items()
    )
    return f"try_element_at(map({', '.join(entries)}), {month})"


def explode_records(records: Iterable[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per record."""
    return f"inline({array(struct(**record) for record in records)})"


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert named expressions to aliased columns."""
    return [F.expr(expr) for expr in _alias_expressions(expressions)]


def project(df: DataFrame, /, *kept: str, **derived: str) -> DataFrame:
    """Select the `kept` expressions, followed by the `derived` expressions aliased to their keyword names."""
    return df.selectExpr(*kept, *_alias_expressions(derived))


def aggregate(df: DataFrame, /, *keys: str, **aggregations: str) -> DataFrame:
    """Compute `aggregations` grouped by the `keys` expressions, or globally if no keys are given."""
    return df.groupBy(*map(F.expr, keys)).agg(*to_aliased_columns(**aggregations))


def collect_distinct_values(df: DataFrame, expression: str) -> list:
    """Collect an expression's sorted distinct values. Its cardinality must be bounded, as for a month or bucket."""
    return sorted(row[0] for row in df.selectExpr(expression).distinct().collect())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name. All must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [f"{expr} AS `{name}`" for name, expr in expressions.items()]
