"""Read and write stage tables and reports, as CSV if the path ends in `.csv` and as Parquet otherwise."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.csv_text import opens_quote
from panelcast.runtime import files
from panelcast.runtime.concurrency import run_concurrently
from panelcast.sources import buckets, schemas
from panelcast.sources.schemas import Schema

# Standard CSV that preserves text: quotes are escaped by doubling and whitespace is not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InputError(ValueError):
    """Raised when an input is missing or lacks required columns."""


def require_columns(
    table: DataFrame, required_columns: Iterable[str], name: str
) -> None:
    """Raise `InputError` listing any required columns that are missing from `table`."""
    actual_columns = set(table.columns)
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    if missing_columns:
        raise InputError(f"{name} lacks the columns {', '.join(missing_columns)}")


def is_csv(path: str) -> bool:
    """Return whether `path` has a `.csv` extension."""
    return path.rstrip("/").lower().endswith(".csv")


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table without enforcing a schema. CSV columns are read as strings.

    CSV files are first scanned for quoted line breaks. If there are none, Spark can split the files across tasks.
    """
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    if is_csv(path):
        is_splittable = spark.read.text(path).filter(opens_quote("value")).isEmpty()
        return spark.read.csv(path, multiLine=not is_splittable, **_CSV_OPTIONS)
    return buckets.read_parquet(spark, path)


def conform_to_schema(table: DataFrame, schema: Schema, name: str) -> DataFrame:
    """Select the columns of `schema` in order and cast them to the declared types."""
    require_columns(table, schema, name)
    return table.selectExpr(
        *(
            f"CAST(`{column}` AS {dtype}) AS `{column}`"
            for column, dtype in schema.items()
        )
    )


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a table and conform it to `schema`."""
    return conform_to_schema(open_table(spark, path), schema, path)


def stream_reader(
    spark: SparkSession, schema: Schema, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that processes the oldest files first."""
    # By default Spark ignores files that are a week older than the newest one it has seen.
    reader = spark.readStream.schema(schemas.to_ddl(schema)).option(
        "maxFileAge", "36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_table_stream(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream."""
    return stream_reader(spark, schema, files_per_batch).parquet(folder)


def find_first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first of `paths` that exists."""
    for path in paths:
        if files.exists(spark, path):
            return path
    raise InputError(f"None of these exists: {', '.join(paths)}")


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Read the company holiday calendar."""
    return read_table(spark, path, schemas.HOLIDAYS)


def fingerprint_files(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """Return the number of files at `path` and a hash of their paths, sizes and modification times."""
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return tuple(
        files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and read it back."""
    if is_csv(path):
        return write_csv(table, path)
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory `path` with UTF-8 CSV files, including headers, and read the table back.

    Arrays and structs are serialized as JSON.
    """
    nested_columns = {
        field.name
        for field in table.schema
        if isinstance(field.dataType, ArrayType | StructType)
    }
    serialized_df = (
        table.withColumns({name: to_json(name) for name in nested_columns})
        if nested_columns
        else table
    )
    serialized_df.write.mode("overwrite").csv(path, lineSep="\n", **_CSV_OPTIONS)
    return table.sparkSession.read.csv(
        path, serialized_df.schema, multiLine=True, lineSep="\n", **_CSV_OPTIONS
    )


def write_reports(
    reports: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Write the reports concurrently, overwriting each `<folder>/<name>.csv`, and read them back."""
    write_tasks = [
        partial(write_csv, report, f"{folder}/{name}.csv")
        for name, report in reports.items()
    ]
    written_reports = run_concurrently(
        next(iter(reports.values())).sparkSession, write_tasks
    )
    return dict(zip(reports, written_reports, strict=True))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Schema
) -> DataFrame:
    """Create a local relation from a few Python rows, such as fitted parameters, without running a Spark job."""
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
