"""Test helpers for comparing results and building small input tables."""

import math
from collections.abc import Iterable, Mapping
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from panelcast.learners.trees import ForestConfig
from panelcast.queries import inputs, sql
from panelcast.runtime.session import get_or_create_session
from panelcast.settings import VALID_STATUS
from panelcast.sources import schemas
from panelcast.sources.schemas import Schema

VIET = "Cơm (Vietnamese Meal)"
CHAY = "Rau (Vegetarian Meal)"
AU = "Nướng (Western Meal)"


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    """Create a local session in a time zone with daylight saving to expose any time zone dependence."""
    settings = {
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_or_create_session("local[*]", settings)


def run_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements by name."""
    return run_statement(data_dir, sql.get_statement(name))


def run_statement(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement against the standard tables using DuckDB."""
    with duckdb.connect() as connection:
        for table in inputs.TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{inputs.path(data_dir, table)}'"
            )
        return connection.sql(statement).to_arrow_table()


def run_sql_as_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(data_dir, name).to_pandas()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to a pandas DataFrame."""
    return df.toArrow().to_pandas()


def to_records(
    table: DataFrame | pa.Table | pd.DataFrame | Iterable[Mapping],
) -> list[dict]:
    """Convert any supported table type to a list of dictionaries."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    return table.to_pylist() if isinstance(table, pa.Table) else list(table)


def assert_same_rows(
    actual, expected, rel: float = 1e-9, tolerance: float = 1e-6
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing doubles within a tolerance."""
    actual, expected = (
        sorted(to_records(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name, value in expected_row.items():
            assert _is_close(
                actual_row[name], value, rel, tolerance
            ), f"{name} should be {value!r} in {actual_row}"


def month(year_month: str) -> date:
    """Parse a `YYYY-MM` string into the first day of that month."""
    return date.fromisoformat(f"{year_month}-01")


def make_swipe(
    checkin_time: str | None = "5/4/2026 12:00", employee: str | None = "1", **overrides
) -> dict:
    """Build a synthetic raw swipe from valid defaults and the given overrides."""
    defaults = {
        "export_date": date(2026, 5, 5),
        "employee_id": employee,
        "department": "A",
        "meal_type_raw": VIET,
        "shift_raw": "Sáng (Shift 1)",
        "amount": "44000",
        "checkin_time": checkin_time,
        "status": VALID_STATUS,
    }
    return defaults | overrides


def with_row_seq(swipes: Iterable[Mapping]) -> list[dict]:
    """Add a 1-based `row_seq` to swipes that do not already have one."""
    return [{"row_seq": row_seq, **row} for row_seq, row in enumerate(swipes, start=1)]


def make_monthly_total(
    employee: int,
    year_month: str,
    n44: int,
    n70: int = 0,
    department: str = "A",
    **overrides,
) -> dict:
    """Build an employee-month record at list prices, with the given overrides."""
    row = {
        "employee_id": employee,
        "department": department,
        "month": month(year_month),
        "n44": n44,
        "n70": n70,
        "total_meals": n44 + n70,
        "total_amount": Decimal(44_000 * n44 + 70_000 * n70),
        "days_with_meal": min(n44 + n70, 28),
        "calendar_days": 28,
    }
    return row | overrides


def make_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from the rows, filling missing columns with null."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schemas.to_ddl(schema))
    )


def make_log(spark: SparkSession, swipes: Iterable[Mapping]) -> DataFrame:
    """Create a raw log DataFrame from the swipes."""
    return make_table(spark, with_row_seq(swipes), schemas.RAW_LOG)


def write_parquet_file(path: Path, rows: Iterable[Mapping], schema: Schema) -> str:
    """Write the rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def make_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all standard tables to `folder` and return its path. Omitted tables are written empty."""
    for name, schema in inputs.TABLES.items():
        write_parquet_file(
            Path(inputs.path(str(folder), name)), tables.get(name, []), schema
        )
    return str(folder)


def _to_arrow_table(rows: Iterable[Mapping], schema: Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(schema)))
    )


def _sort_key(row: Mapping) -> tuple:
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, float | list | None)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _is_close(actual, expected, rel: float, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, rel, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=tolerance)
    return actual == expected
