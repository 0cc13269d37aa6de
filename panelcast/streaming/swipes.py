"""Clean incoming swipes and incrementally update meal summaries.

Swipes must arrive in log order across batches. Each batch is deduplicated against the clean table itself:
a duplicate always falls on the same day as its original, so only the batch's days need to be checked, and no
state store has to hold the full swipe history.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.dates import truncate_to_day
from panelcast.functions.expressions import aggregate, collect_distinct_values, is_in
from panelcast.operators import cleaning, daily, profiling
from panelcast.runtime import files
from panelcast.runtime.concurrency import run_concurrently
from panelcast.runtime.splits import (
    read_with_small_splits,
    with_bounded_shuffle_partitions,
)
from panelcast.runtime.workspace import cached
from panelcast.sources import exports, schemas
from panelcast.sources.schemas import Schema
from panelcast.sources.tables import read_table_stream
from panelcast.streaming import sinks
from panelcast.streaming.sinks import AppendLog, KeyedTable

IS_SAME_MEAL = " AND ".join(
    f"new.{name} <=> stored.{name}" for name in cleaning.SWIPE_KEY
)


@dataclass(frozen=True)
class SummarySpec:
    """Definition of a summary table in which each row depends on only one day's meals."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    schema: Schema
    key: tuple[str, ...]

    def table(self, folder: str) -> KeyedTable:
        """Return the summary table in a job's output directory."""
        return KeyedTable(f"{folder}/{self.name}", self.schema, self.key)


DAILY_ROLLUP = SummarySpec(
    "daily", daily.roll_up_days, schemas.DAILY, ("employee_id", "date")
)
HOURLY_DEMAND = SummarySpec(
    "hourly_demand",
    profiling.hourly_demand,
    schemas.HOURLY_DEMAND,
    ("hour_start", "shift"),
)
DAILY_PORTIONS = SummarySpec(
    "daily_portions",
    profiling.daily_portions,
    schemas.DAILY_PORTIONS,
    ("date", "meal_type"),
)


def get_meal_log(
    folder: str, schema: Schema = schemas.MEALS, duplicate_condition: str = IS_SAME_MEAL
) -> AppendLog:
    """Return the clean meal log in a job's output directory."""
    return AppendLog(
        f"{folder}/meals", schema, truncate_to_day("checkin_time"), duplicate_condition
    )


def start_cleaning(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that appends valid swipes from `inbox` to the clean table and quarantines rejected ones."""

    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        with cleaning.routed_log(with_bounded_shuffle_partitions(raw_df)) as log:
            new_df, _ = _ingest_batch(log.meals(), batch_id, get_meal_log(folder))
            _write_batch(log.rejected(new_df), f"{folder}/quarantine", batch_id)

    return sinks.start(
        _read_swipe_stream(spark, inbox, files_per_batch), process_batch, folder, every
    )


def start_daily_rollup(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates the swipes in `inbox` to one row per employee and day."""
    return _start_summary_stream(
        _read_swipe_stream(spark, inbox, files_per_batch), DAILY_ROLLUP, folder, every
    )


def start_hourly_demand(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that aggregates the swipes in `inbox` to meal counts per clock hour and shift."""
    return _start_summary_stream(
        _read_swipe_stream(spark, inbox, files_per_batch), HOURLY_DEMAND, folder, every
    )


def start_export_ingest(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the daily portions from the CSV exports arriving in `inbox`.

    Rejected files and records are quarantined with their rejection reasons and do not stop the stream.
    """

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(files_df), cleaning.routed_log(
            exports.as_log(exports.export_records(files_df))
        ) as log:
            new_df, affected_df = _ingest_batch(
                log.meals(), batch_id, get_meal_log(folder, schemas.EXPORTED_MEALS)
            )
            run_concurrently(
                files_df.sparkSession,
                [
                    lambda: _record_rejected_files(
                        files_df, inbox, f"{folder}/refused", batch_id
                    ),
                    lambda: _write_batch(
                        log.rejected(new_df), f"{folder}/quarantine", batch_id
                    ),
                    lambda: _recompute_summary(
                        DAILY_PORTIONS, folder, new_df, affected_df
                    ),
                ],
            )

    return sinks.start(
        exports.watch_deliveries(spark, inbox, files_per_batch),
        process_batch,
        folder,
        every,
    )


def _read_swipe_stream(
    spark: SparkSession, inbox: str, files_per_batch: int | None
) -> DataFrame:
    return read_with_small_splits(
        spark,
        lambda session: read_table_stream(
            session, inbox, schemas.RAW_LOG, files_per_batch
        ),
    )


def _start_summary_stream(
    swipes_df: DataFrame, summary: SummarySpec, folder: str, every: str | None
) -> StreamingQuery:
    def process_batch(raw_df: DataFrame, batch_id: int) -> None:
        meals_df = cleaning.clean_log(with_bounded_shuffle_partitions(raw_df))
        _recompute_summary(
            summary,
            folder,
            *_ingest_batch(
                meals_df, batch_id, get_meal_log(folder, schemas.ANALYSED_MEALS)
            ),
        )

    return sinks.start(swipes_df, process_batch, folder, every)


def _ingest_batch(
    meals_df: DataFrame, batch_id: int, log: AppendLog
) -> tuple[DataFrame, DataFrame]:
    """Append a batch's new meals to the log. Return those meals and all stored meals for the days in the batch."""
    with cached(meals_df.selectExpr(*log.schema)) as meals_df:
        days = collect_distinct_values(meals_df, log.day)
        new_df = log.add(meals_df, days, batch_id)
    return new_df, log.read_days(meals_df.sparkSession, days)


def _recompute_summary(
    summary: SummarySpec, folder: str, new_df: DataFrame, affected_df: DataFrame
) -> None:
    """Recompute the summary rows affected by the meals in `new_df`. Unlike incrementing them, this is idempotent.

    Only days that span multiple batches need a semi-join to select the affected rows.
    """
    day_expr = truncate_to_day("checkin_time")
    days_df = aggregate(
        affected_df, f"{day_expr} AS day", is_shared="min(batch) != max(batch)"
    )
    multi_batch_days = collect_distinct_values(days_df.filter("is_shared"), "day")
    is_multi_batch = is_in(day_expr, multi_batch_days)
    updates_df = summary.compute(new_df.filter(f"NOT {is_multi_batch}"))
    if multi_batch_days:
        affected_keys = summary.compute(new_df.filter(is_multi_batch)).select(
            *summary.key
        )
        recomputed_df = summary.compute(affected_df.filter(is_multi_batch)).join(
            affected_keys, list(summary.key), "left_semi"
        )
        updates_df = updates_df.unionByName(recomputed_df)
    summary.table(folder).upsert(updates_df)


def _record_rejected_files(
    files_df: DataFrame, inbox: str, path: str, batch_id: int
) -> None:
    """Record a batch's rejected files and any empty files in `inbox`, skipping those recorded by earlier batches."""
    spark = files_df.sparkSession
    rejected_df = exports.refused_files(
        files_df.unionByName(exports.empty_deliveries(spark, inbox))
    )
    if files.exists(spark, path):
        recorded_df = (
            spark.read.schema(rejected_df.schema)
            .parquet(path)
            .filter(f"batch < {batch_id}")
        )
        rejected_df = rejected_df.join(
            recorded_df, ["file_id", "file_name"], "left_anti"
        )
    _write_batch(rejected_df, path, batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
