"""Scalability tests: physical plans, data skew and shared storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from panelcast.operators import cleaning, features
from panelcast.operators.skew import join_group_stats
from panelcast.queries import inputs
from panelcast.queries.catalog import get_all_queries
from panelcast.runtime import files, workspace
from panelcast.runtime.session import setting
from panelcast.sources.tables import read_table
from tests.support import assert_same_rows, make_log, make_swipe

QUERIES = get_all_queries()


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


def test_forecast_tables_are_shuffled_once_each(spark, sample_dir, capsys):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            count_hash_shuffles(
                get_physical_plan(QUERIES["align_forecasts"](spark, sample_dir), capsys)
            )
            == 3
        )


def test_feature_table_shuffles_panel_once(spark, sample_dir, capsys):
    plan = get_physical_plan(inputs.load_feature_table(spark, sample_dir), capsys)
    assert len(re.findall(r"hashpartitioning\((employee_id|department)", plan)) == 1


@pytest.mark.parametrize(
    "name", ["build_daily_grid", "build_features", "evaluate_forecasts"]
)
def test_write_plans_have_no_cross_join_or_row_wise_udf(
    spark, sample_dir, name, capsys, monkeypatch
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def capture_df(writer, df) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_df)
    QUERIES[name](spark, sample_dir)
    plans = "".join(get_physical_plan(df, capsys) for df in written_dfs)
    assert "Exchange" in plans and not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plans
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, capsys):
    duplicates_df = make_log(spark, [make_swipe()]).selectExpr(
        "* EXCEPT (row_seq)", "explode(sequence(1L, 50000L)) AS row_seq"
    )
    meals_df = cleaning.clean_log(duplicates_df)
    plan = get_physical_plan(meals_df, capsys)
    assert "partial_min" in plan and "Window" not in plan
    assert [row.row_seq for row in meals_df.collect()] == [1]


def test_invalid_rows_are_quarantined_without_shuffle(spark, sample_dir, capsys):
    raw_df = inputs.table(spark, sample_dir, "meal_checkins")
    with setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), cleaning.routed_log(raw_df) as log:
        rejected_df = log.rejected(log.meals())
        assert "Exchange" not in get_physical_plan(
            rejected_df.filter("drop_reason != 'duplicate'"), capsys
        )


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame at write time."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df) -> None:
        plans.append(
            df._sc._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_join_salts_skewed_key_when_stats_exceed_broadcast_limit(spark):
    df = spark.range(60_000).selectExpr(
        "id", "if(id % 2 = 0, NULL, string(id % 20001)) AS department"
    )
    stats_df = (
        df.groupBy("department")
        .count()
        .selectExpr("department", "count AS group_rows", "count AS size")
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        salted_df = join_group_stats(
            df, stats_df, ["department"], "id", max_broadcast_bytes=0
        )
        partition_sizes = (
            salted_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
        assert sum(size for _, size in partition_sizes) == 60_000
        assert max(size for _, size in partition_sizes) < 0.2 * 60_000
        assert_same_rows(
            salted_df, join_group_stats(df, stats_df, ["department"], "id")
        )


def test_materialize_writes_to_shared_storage(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(
        spark.conf.get(workspace.CHECKPOINT_DIR_KEY) in path
        for path in materialized_df.inputFiles()
    )


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with workspace.temporary_tables(spark, "numbers") as materialize:
        (path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_get_shared_root_raises_on_cluster_without_checkpoint_dir():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.get_shared_root(fake_spark)
