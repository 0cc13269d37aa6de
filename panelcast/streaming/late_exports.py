"""Incrementally merge raw log loads into an existing panel without a full rebuild.

The output directory contains the clean log, the totals for each month with meals, and the panel. A load recomputes
only the affected employee-months and updates only those employees' panel rows.
"""

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.dates import date_to_month_index, truncate_to_month
from panelcast.functions.expressions import (
    aggregate,
    collect_distinct_values,
    literal,
    is_in,
    project,
    union_all,
)
from panelcast.operators import cleaning, monthly
from panelcast.plans.result import JobResult
from panelcast.runtime import files
from panelcast.runtime.concurrency import repartition_if_small
from panelcast.runtime.splits import with_bounded_shuffle_partitions
from panelcast.runtime.workspace import cached, temporary_tables
from panelcast.settings import PANEL_KEY
from panelcast.sources import schemas
from panelcast.sources.tables import read_table
from panelcast.streaming.sinks import KeyedTable
from panelcast.streaming.swipes import IS_SAME_MEAL, get_meal_log

# Loads may be out of log order, so a swipe with a lower `row_seq` than its stored duplicate is kept and supersedes it.
_IS_LATER_DUPLICATE = f"{IS_SAME_MEAL} AND new.row_seq >= stored.row_seq"


def get_panel_table(folder: str) -> KeyedTable:
    """Return the panel table in `folder`."""
    return KeyedTable(f"{folder}/panel", schemas.PANEL, ("employee_id",))


def merge_load(raw_df: DataFrame, load_id: int, folder: str) -> None:
    """Merge the raw rows for `load_id`, replacing any earlier version of that load.

    The merge is idempotent, even after an interruption. If the load's rows have changed, re-merge all later loads.
    """
    spark = raw_df.sparkSession
    panel = get_panel_table(folder)
    log = get_meal_log(
        folder,
        schemas.ANALYSED_MEALS,
        f"{_IS_LATER_DUPLICATE} AND stored.batch < {load_id}",
    )
    meals_df = cleaning.clean_log(raw_df).selectExpr(*log.schema)
    monthly_totals = KeyedTable(
        f"{folder}/eaten_months", dict(monthly.eaten_months(meals_df).dtypes), PANEL_KEY
    )
    replaced_months = log.months_of(spark, load_id)
    with cached(meals_df):
        days = collect_distinct_values(meals_df, log.day)
        if not (days or replaced_months):
            return
        new_keys = project(
            log.add(meals_df, days, load_id),
            "employee_id",
            month=truncate_to_month(log.day),
        )

    with temporary_tables(spark, "merge") as materialize:
        # A replaced load's rows have been overwritten, so recompute every employee in the months it covered.
        stale_dfs = (
            table.read(spark).filter(is_in("month", replaced_months))
            for table in (monthly_totals, panel)
        )
        affected_keys = materialize(
            union_all(df.select(*PANEL_KEY) for df in (new_keys, *stale_dfs)).distinct()
        )
        stored_df = log.read(
            spark, {*replaced_months, *(day.replace(day=1) for day in days)}
        )
        affected_df = project(
            stored_df, *log.schema, month=truncate_to_month(log.day)
        ).join(affected_keys, list(PANEL_KEY), "left_semi")
        is_only_load = stored_df.filter(f"batch != {load_id}").isEmpty()
        updates_df = monthly.eaten_months(
            stored_df
            if is_only_load
            else cleaning.deduplicate_swipes(affected_df.drop("month"))
        )
        monthly_totals.upsert(updates_df, stale=affected_keys)
        affected_employees = affected_keys.select("employee_id").distinct()
        activity_df = monthly.activity_from_eaten_months(
            monthly_totals.read(spark, among=affected_employees)
        )
        panel.upsert(monthly.monthly_panel(activity_df), stale=affected_employees)


def run_export_merge(
    spark: SparkSession, log_path: str, folder: str, first_merged_month: date
) -> JobResult:
    """Load all rows exported before `first_merged_month`, then merge each remaining export month in order.

    A load completed by a previous run is skipped unless its rows, or those of an earlier load, have changed.
    """
    raw_df = with_bounded_shuffle_partitions(
        read_table(spark, log_path, schemas.RAW_LOG)
    )
    initial_load_month = f"add_months({literal(first_merged_month)}, -1)"
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in raw_df.columns)})"
    )
    checksums_df = aggregate(
        raw_df,
        f"greatest({truncate_to_month('export_date')}, {initial_load_month}) AS month",
        content=f"sum(CAST({row_hash} AS decimal(28)))",
    )
    cumulative_hash = sha256()
    for month, checksum in sorted(checksums_df.collect()):
        cumulative_hash.update(f"{month} {checksum};".encode())
        commit_marker_path = f"{folder}/receipts/{month}"
        if files.read_text(spark, commit_marker_path) != cumulative_hash.hexdigest():
            load_df = raw_df.filter(f"export_date < add_months({literal(month)}, 1)")
            if month >= first_merged_month:
                load_df = load_df.filter(f"export_date >= {literal(month)}")
            files.write_text(spark, commit_marker_path, "")
            merge_load(
                repartition_if_small(load_df, "row_seq"),
                date_to_month_index(month),
                folder,
            )
            files.write_text(spark, commit_marker_path, cumulative_hash.hexdigest())
    return JobResult(get_panel_table(folder).read(spark))
