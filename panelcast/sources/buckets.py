"""Parquet tables bucketed by one column, so that downstream jobs can avoid shuffling on it.

Spark stores the bucket spec in its catalog, which a new session may not share. The spec is therefore also saved in a
sidecar file, and a table is registered in the catalog only while it is being written or opened. Other readers see
plain Parquet.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.expressions import aggregate, array, literal
from panelcast.runtime import files, splits

# Spark's limit on the number of buckets.
MAX_BUCKETS = 100_000

_LAYOUT_FILE = "_buckets.json"

# With this many candidate keys per bucket, at least one almost certainly hashes to each bucket.
_CANDIDATES_PER_BUCKET = 20


@dataclass(frozen=True)
class BucketSpec:
    """A table's bucket count, bucketing column and sort order within each file."""

    count: int
    key: str
    order: Sequence[str]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key to get one file per bucket. No shuffle occurs if the partitioning matches."""
        return df.repartition(self.count, self.key)

    def key_in_turn(self, spark: SparkSession, index_expr: str) -> str:
        """Build a SQL expression for an integer key that assigns consecutive indexes to buckets round-robin.

        Hashing `index_expr` directly would skew the buckets.
        """
        candidates_df = spark.range(
            _CANDIDATES_PER_BUCKET * self.count, numPartitions=1
        )
        bucket_keys_df = aggregate(
            candidates_df, f"pmod(hash(int(id)), {self.count})", key="min(int(id))"
        )
        keys = sorted(row.key for row in bucket_keys_df.collect())
        return f"{array(map(literal, keys))}[{index_expr} % {len(keys)}]"

    def write(self, df: DataFrame, path: str) -> DataFrame:
        """Overwrite the bucketed table at `path` without a shuffle, and return the stored table."""
        spark = df.sparkSession
        with _temporary_table_name(spark) as table_name:
            writer = df.write.bucketBy(self.count, self.key).sortBy(*self.order)
            writer.saveAsTable(
                table_name, "parquet", "overwrite", path=files.qualify_path(spark, path)
            )
            if not files.has_glob_match(spark, path, "part-*"):
                # Spark writes no files for empty buckets, so write an empty file to preserve the schema.
                spark.table(table_name).limit(0).write.mode("append").parquet(path)
                return spark.read.parquet(path)
            files.write_text(spark, f"{path}/{_LAYOUT_FILE}", json.dumps(asdict(self)))
            return splits.read_with_small_splits(
                spark, lambda session: session.table(table_name), path
            )


def get_employee_bucket_spec(
    spark: SparkSession, input_path: str, period_column: str
) -> BucketSpec:
    """Return the bucket spec for an employee-day or employee-month table, reusing the input's bucket count if any."""
    if input_spec := _read_bucket_spec(spark, input_path):
        n_buckets = input_spec.count
    else:
        # A single task sorts a whole bucket, so use one bucket per input split.
        n_splits = ceil(
            files.get_total_bytes(spark, input_path) / splits.MAX_SPLIT_BYTES
        )
        n_buckets = min(
            max(n_splits, spark.sparkContext.defaultParallelism), MAX_BUCKETS
        )
    return BucketSpec(n_buckets, "employee_id", ("employee_id", period_column))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, registering its bucket spec with Spark if it has one."""
    df = splits.read_with_small_splits(
        spark, lambda session: session.read.parquet(path), path
    )
    if (spec := _read_bucket_spec(spark, path)) is None:
        return df
    with _temporary_table_name(spark) as table_name:
        spark.sql(f"""CREATE TABLE {table_name} ({df.schema.toDDL()}) USING parquet
            CLUSTERED BY ({spec.key}) SORTED BY ({", ".join(spec.order)}) INTO {spec.count} BUCKETS
            LOCATION {literal(files.qualify_path(spark, path))}""")
        return splits.read_with_small_splits(
            spark, lambda session: session.table(table_name), path
        )


def _read_bucket_spec(spark: SparkSession, path: str) -> BucketSpec | None:
    fields = files.is_folder(spark, path) and files.read_json(
        spark, f"{path}/{_LAYOUT_FILE}"
    )
    return BucketSpec(**fields) if fields else None


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table when the context exits.

    The table is external, so dropping it does not affect its files or open readers.
    """
    table_name = f"`{spark.catalog.currentDatabase()}`.panelcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
