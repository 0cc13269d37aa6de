"""Idempotent appends and upserts on Parquet directories. Each batch writes only its own rows."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.dates import truncate_to_month
from panelcast.functions.expressions import collect_distinct_values, is_in, project
from panelcast.runtime import files
from panelcast.runtime.splits import (
    read_with_small_splits,
    with_bounded_shuffle_partitions,
)
from panelcast.sources.schemas import Schema, to_ddl
from panelcast.sources.tables import create_literal_table

# A keyed table is compacted once it has more batches than this.
MAX_BATCHES = 100


@dataclass(frozen=True)
class AppendLog:
    """A log that is deduplicated across batches, partitioned by month and ingestion `batch`, and sorted by `day`.

    `is_repeat` is the join condition that identifies a `new` row as a duplicate of a `stored` row from the same day.
    """

    path: str
    schema: Schema
    day: str
    is_repeat: str

    def read(
        self, spark: SparkSession, months: Collection[date] | None = None
    ) -> DataFrame:
        """Read the rows for the given months, or all rows by default."""
        return self._scan(spark, months).drop("day")

    def read_days(self, spark: SparkSession, days: Collection[date]) -> DataFrame:
        """Read the rows for the given days, skipping the Parquet pages of other days."""
        return (
            self._scan(spark, {day.replace(day=1) for day in days})
            .filter(is_in("day", days))
            .drop("day")
        )

    def months_of(self, spark: SparkSession, batch: int) -> list[date]:
        """Return every month partition that `batch` has ever written to."""
        return [
            month
            for month in self._months(spark)
            if files.exists(spark, self._folder(month, batch))
        ]

    def add(self, rows: DataFrame, days: Collection[date], batch: int) -> DataFrame:
        """Deduplicate `rows` against other batches, then write and return the remaining rows.

        All `rows` must fall on `days`. Any previous output of the same batch is overwritten.
        """
        spark = rows.sparkSession
        for month in self.months_of(spark, batch):
            create_literal_table(spark, [], self.schema).write.mode(
                "overwrite"
            ).parquet(self._folder(month, batch))
        stored_df = (
            self.read_days(spark, days).filter(f"batch != {batch}").alias("stored")
        )
        # Duplicates can only occur on days that already have rows, so rows from other days skip the joins.
        new_df = rows
        if existing_days := collect_distinct_values(stored_df, self.day):
            is_existing_day = is_in(self.day, existing_days)
            candidates_df = rows.filter(is_existing_day).alias("new")
            # Semi-join the stored side first so Spark can broadcast a small batch instead of shuffling whole days.
            duplicates_df = stored_df.join(
                candidates_df, expr(self.is_repeat), "left_semi"
            )
            new_df = rows.filter(f"NOT {is_existing_day}").unionByName(
                candidates_df.join(duplicates_df, expr(self.is_repeat), "left_anti")
            )
        output_df = project(
            new_df,
            *self.schema,
            day=self.day,
            month=truncate_to_month(self.day),
            batch=f"{batch}L",
        )
        replace_partitions(
            output_df.sortWithinPartitions("month", "batch", "day"),
            self.path,
            "month",
            "batch",
        )
        return self.read_days(spark, days).filter(f"batch = {batch}")

    def _folder(self, month: date, batch: int) -> str:
        return f"{self.path}/month={month}/batch={batch}"

    def _months(self, spark: SparkSession) -> list[date]:
        names = files.list_names(spark, self.path)
        return [
            date.fromisoformat(name.removeprefix("month="))
            for name in names
            if name.startswith("month=")
        ]

    def _scan(self, spark: SparkSession, months: Collection[date] | None) -> DataFrame:
        schema = {**self.schema, "day": "date", "batch": "bigint"}
        month_paths = [
            f"{self.path}/month={month}"
            for month in self._months(spark)
            if months is None or month in months
        ]
        if not month_paths:
            return create_literal_table(spark, [], schema)

        def read_partitions(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(to_ddl(schema))
                .option("basePath", self.path)
                .parquet(*month_paths)
            )

        return read_with_small_splits(spark, read_partitions, self.path).drop("month")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that supports upserts by `key`.

    Each upsert appends a `batch` partition, and reads return each key's rows from the latest batch containing that
    key. Compaction rewrites the table into the next `generation` directory. Files are never modified or deleted,
    so readers see a consistent snapshot of the table as of when they opened it.
    """

    path: str
    schema: Schema
    key: Sequence[str]

    def read(self, spark: SparkSession, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `among`, which contains a subset of the key columns."""
        folder, batch_paths = self._current(spark)
        if not batch_paths:
            return create_literal_table(spark, [], self.schema)
        schema = {**self.schema, "is_deleted": "boolean", "batch": "bigint"}

        def read_partitions(session: SparkSession) -> DataFrame:
            return (
                session.read.schema(to_ddl(schema))
                .option("basePath", folder)
                .parquet(*batch_paths)
            )

        rows = with_bounded_shuffle_partitions(
            read_with_small_splits(spark, read_partitions, folder)
        )
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        if len(batch_paths) > 1:
            latest_batch_expr = f"max(batch) OVER (PARTITION BY {', '.join(self.key)})"
            rows = project(rows, "*", newest=latest_batch_expr).filter("batch = newest")
        return rows.filter("NOT is_deleted").selectExpr(*self.schema)

    def upsert(self, updates_df: DataFrame, stale: DataFrame | None = None) -> None:
        """Upsert `updates_df` by key and delete any other rows whose keys are in `stale`."""
        folder, batch_paths = self._current(updates_df.sparkSession)
        rows = project(updates_df, *self.schema, is_deleted="false")
        if stale is not None and batch_paths:
            rows = rows.unionByName(
                project(stale, *self.key, is_deleted="true"), allowMissingColumns=True
            )
        append_batch(rows, folder)
        if len(batch_paths) >= MAX_BATCHES:
            self.compact(updates_df.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Rewrite the current rows as one batch. Earlier generations can be deleted once they have no readers."""
        append_batch(
            project(self.read(spark), "*", is_deleted="false"),
            _next_partition_path(spark, self.path, "generation"),
        )

    def _current(self, spark: SparkSession) -> tuple[str, list[str]]:
        """Return the latest generation with committed batches and their paths, or a new, empty generation."""
        for generation in reversed(
            _list_partition_values(spark, self.path, "generation")
        ):
            folder = f"{self.path}/generation={generation}"
            batch_paths = (
                f"{folder}/batch={batch}"
                for batch in _list_partition_values(spark, folder, "batch")
            )
            if committed_paths := [
                path
                for path in batch_paths
                if files.exists(spark, f"{path}/{files.SUCCESS_MARKER}")
            ]:
                return folder, committed_paths
        return _next_partition_path(spark, self.path, "generation"), []


def append_batch(rows: DataFrame, folder: str) -> None:
    """Write the next `batch` partition in `folder`. It is committed only once Spark writes the success marker."""
    writer = rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(_next_partition_path(rows.sparkSession, folder, "batch"))


def replace_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*columns).parquet(path)


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    every: str | None,
) -> StreamingQuery:
    """Start an update-mode `foreachBatch` query, triggered at the interval `every`, or by `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    partitions = (name.partition("=") for name in files.list_names(spark, folder))
    return sorted(int(value) for name, _, value in partitions if name == column)


def _next_partition_path(spark: SparkSession, folder: str, column: str) -> str:
    return f"{folder}/{column}={max(_list_partition_values(spark, folder, column), default=-1) + 1}"
