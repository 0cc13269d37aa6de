"""Tests that streaming and merge jobs match batch results regardless of batch boundaries, failures and replays."""

from datetime import date
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from panelcast.queries import inputs
from panelcast.sources import schemas
from panelcast.streaming import forecasts, late_exports, sinks, swipes
from panelcast.streaming.sinks import KeyedTable
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    with_row_seq,
    make_log,
    run_sql,
    make_swipe,
    write_parquet_file,
)


class Stop(Exception):
    """Simulated application crash."""


def write_inbox_file(inbox: Path, file_index: int, rows, schema) -> None:
    write_parquet_file(inbox / f"{file_index}.parquet", reversed(rows), schema)


def fail_after_writes(monkeypatch, n_writes: int) -> None:
    """Patch the sinks to raise `Stop` once, immediately after `n_writes` data writes have completed."""
    call_counter = count(1)

    def inject_failure(write_fn):
        def wrapper(*args):
            result = write_fn(*args)
            if next(call_counter) == n_writes:
                raise Stop
            return result

        return wrapper

    monkeypatch.setattr(
        sinks, "replace_partitions", inject_failure(sinks.replace_partitions)
    )
    monkeypatch.setattr(sinks, "append_batch", inject_failure(sinks.append_batch))


def stream_swipes_with_restarts(
    spark, tmp_path, monkeypatch, start_query, n_writes: int
) -> str:
    """Stream swipes with duplicates spanning micro-batches, including a restart and then a mid-batch crash."""
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    write_inbox_file(inbox, 0, odd_tables.SWIPES[:1], schemas.RAW_LOG)
    start_query(spark, str(inbox), job_dir).awaitTermination()
    write_inbox_file(inbox, 1, odd_tables.SWIPES[1:12], schemas.RAW_LOG)
    fail_after_writes(monkeypatch, n_writes)
    with pytest.raises(StreamingQueryException, match="Stop"):
        start_query(spark, str(inbox), job_dir).awaitTermination()
    write_inbox_file(inbox, 2, odd_tables.SWIPES[12:14], schemas.RAW_LOG)
    start_query(spark, str(inbox), job_dir).awaitTermination()
    write_inbox_file(inbox, 3, odd_tables.SWIPES[14:], schemas.RAW_LOG)
    start_query(spark, str(inbox), job_dir).awaitTermination()
    return job_dir


def test_cleaning_matches_batch(spark, tmp_path, monkeypatch, odd_dir):
    job_dir = stream_swipes_with_restarts(
        spark, tmp_path, monkeypatch, swipes.start_cleaning, n_writes=1
    )
    assert_same_rows(
        swipes.get_meal_log(job_dir).read(spark).select(*schemas.MEALS),
        run_sql(odd_dir, "clean_checkins"),
    )
    assert_same_rows(
        spark.read.parquet(f"{job_dir}/quarantine").drop("batch"),
        run_sql(odd_dir, "quarantine_checkins"),
    )


def test_daily_rollup_matches_batch(spark, tmp_path, monkeypatch, odd_dir):
    job_dir = stream_swipes_with_restarts(
        spark, tmp_path, monkeypatch, swipes.start_daily_rollup, n_writes=2
    )
    assert_same_rows(
        swipes.DAILY_ROLLUP.table(job_dir).read(spark), run_sql(odd_dir, "daily_rollup")
    )


def test_hourly_demand_matches_batch(spark, tmp_path, monkeypatch, odd_dir):
    job_dir = stream_swipes_with_restarts(
        spark, tmp_path, monkeypatch, swipes.start_hourly_demand, n_writes=1
    )
    assert_same_rows(
        swipes.HOURLY_DEMAND.table(job_dir).read(spark),
        run_sql(odd_dir, "hourly_demand"),
    )


def test_export_ingest_matches_batch(spark, tmp_path, odd_dir):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    inbox.mkdir()
    for batch in (
        odd_tables.EXPORTS[:2],
        odd_tables.EXPORTS[2:6],
        odd_tables.EXPORTS[6:],
    ):
        for export in batch:
            (inbox / f"{export['file_id']}_{export['file_name']}").write_bytes(
                (export["csv_text"] or "").encode()
            )
        swipes.start_export_ingest(spark, str(inbox), job_dir).awaitTermination()
    assert_same_rows(
        swipes.DAILY_PORTIONS.table(job_dir).read(spark),
        run_sql(odd_dir, "exported_daily_portions"),
    )
    rejected = dict(
        spark.read.parquet(f"{job_dir}/refused")
        .select("file_id", "missing_headers")
        .collect()
    )
    assert spark.read.parquet(f"{job_dir}/refused").count() == len(rejected)
    assert sorted(rejected) == [40, 50, 60] and rejected[40] == ["Ca ăn", "Lý do"]
    duplicates_df = spark.read.parquet(f"{job_dir}/quarantine").filter(
        "drop_reason = 'duplicate'"
    )
    assert duplicates_df.select("row_seq.file_id", "amount").collect() == [
        (70, "50000")
    ]


def test_rolling_forecast_matches_batch(spark, tmp_path, odd_dir):
    inbox = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    for i in range(3):
        write_inbox_file(
            inbox,
            i,
            odd_tables.TOTALS[i::3] + odd_tables.TOTALS[:1],
            schemas.MONTHLY_TOTALS,
        )
        forecasts.start_rolling_forecast(spark, str(inbox), job_dir).awaitTermination()
    assert_same_rows(
        forecasts.get_rolling_forecast_table(job_dir).read(spark),
        run_sql(odd_dir, "rolling_forecast"),
    )


def test_forecast_monitor_matches_batch(spark, tmp_path, odd_dir):
    tree_inbox = tmp_path / "tree"
    neural_inbox = tmp_path / "neural"
    job_dir = str(tmp_path / "job")
    for i in range(3):
        write_inbox_file(
            tree_inbox, i, odd_tables.TREE_FORECASTS[i::3], schemas.TREE_FORECASTS
        )
        write_inbox_file(
            neural_inbox,
            i,
            odd_tables.NEURAL_FORECASTS[6 * i :][:6],
            schemas.NEURAL_FORECASTS,
        )
        forecasts.start_forecast_monitor(
            spark, str(tree_inbox), str(neural_inbox), job_dir
        ).awaitTermination()
    write_inbox_file(tree_inbox, 3, odd_tables.TREE_FORECASTS, schemas.TREE_FORECASTS)
    forecasts.start_forecast_monitor(
        spark, str(tree_inbox), str(neural_inbox), job_dir
    ).awaitTermination()
    assert_same_rows(
        forecasts.get_monitored_budget_table(job_dir).read(spark),
        run_sql(odd_dir, "mean_blend_budget"),
    )


def test_merge_resumes_after_failure_and_ignores_replayed_load(
    spark, tmp_path, monkeypatch, odd_dir
):
    log_path = inputs.path(odd_dir, "meal_checkins")
    job_dir = str(tmp_path)
    fail_after_writes(monkeypatch, 6)
    with pytest.raises(Stop):
        late_exports.run_export_merge(spark, log_path, job_dir, date(2026, 9, 1))
    late_exports.run_export_merge(spark, log_path, job_dir, date(2026, 9, 1))
    late_exports.merge_load(
        inputs.load_raw_log(spark, odd_dir).filter("export_date < '2026-10-01'"),
        1,
        job_dir,
    )
    assert_same_rows(
        late_exports.get_panel_table(job_dir).read(spark),
        run_sql(odd_dir, "build_monthly_panel"),
    )


def test_merge_removes_employee_whose_only_department_is_superseded(spark, tmp_path):
    late_exports.merge_load(make_log(spark, [make_swipe(row_seq=2)]), 1, str(tmp_path))
    assert late_exports.get_panel_table(str(tmp_path)).read(spark).count() == 1
    late_exports.merge_load(
        make_log(spark, [make_swipe(row_seq=1, department=None)]), 2, str(tmp_path)
    )
    assert late_exports.get_panel_table(str(tmp_path)).read(spark).isEmpty()


def test_changed_load_with_same_row_count_replaces_original(spark, tmp_path):
    def run_merge(first_swipe: dict) -> list[tuple]:
        rows = with_row_seq(
            [
                first_swipe,
                make_swipe(amount="50000", export_date=date(2026, 9, 2)),
                make_swipe("4/1/2026 12:00", "3"),
            ]
        )
        rows[2]["employee_id"] += first_swipe["employee_id"]
        log_path = write_parquet_file(tmp_path / "log.parquet", rows, schemas.RAW_LOG)
        panel_df = late_exports.run_export_merge(
            spark, log_path, str(tmp_path / "job"), date(2026, 9, 1)
        ).table
        return sorted(panel_df.select("employee_id", "total_amount").collect())

    assert run_merge(make_swipe()) == [(1, 44_000), (31, 44_000)]
    assert run_merge(make_swipe("3/2/2026 12:00", "2")) == [
        (1, 50_000),
        (2, 44_000),
        (32, 44_000),
    ]


def make_key_value_table(spark, start: int, end: int, value: str):
    return spark.range(start, end, 1, 1).selectExpr("id AS key", f"'{value}' AS value")


def test_upserts_and_compaction_preserve_existing_files_and_reader_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "MAX_BATCHES", 3)
    table = KeyedTable(str(tmp_path), {"key": "bigint", "value": "string"}, ["key"])
    table.upsert(make_key_value_table(spark, 0, 100_000, "old"))
    mtimes_before = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    table.upsert(
        make_key_value_table(spark, 0, 40, "a"),
        stale=make_key_value_table(spark, 0, 50, ""),
    )
    snapshot_df = table.read(spark)
    for value in "bcde":
        table.upsert(make_key_value_table(spark, 10, 40, value))
    assert {file: file.stat().st_mtime_ns for file in mtimes_before} == mtimes_before
    assert len({Path(file).parent for file in table.read(spark).inputFiles()}) == 3
    assert dict(snapshot_df.groupBy("value").count().collect()) == {
        "old": 99_950,
        "a": 40,
    }
    assert dict(table.read(spark).groupBy("value").count().collect()) == {
        "old": 99_950,
        "a": 10,
        "e": 30,
    }


def test_uncommitted_upsert_and_compaction_are_ignored(spark, tmp_path):
    table = KeyedTable(str(tmp_path), {"key": "bigint", "value": "string"}, ["key"])
    table.upsert(make_key_value_table(spark, 1, 3, "old"))
    table.upsert(make_key_value_table(spark, 1, 2, "lost"))
    (tmp_path / "generation=0" / "batch=1" / "_SUCCESS").unlink()
    table.compact(spark)
    (tmp_path / "generation=1" / "batch=0" / "_SUCCESS").unlink()
    table.upsert(make_key_value_table(spark, 3, 4, "new"))
    assert dict(table.read(spark).collect()) == {1: "old", 2: "old", 3: "new"}
