"""Incrementally update forecasts and their budget error from monthly rows that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions.expressions import aggregate, project
from panelcast.functions.numeric import meal_cost
from panelcast.operators.alignment import filter_valid_forecasts
from panelcast.operators.blending import compute_mean_blend
from panelcast.operators.metrics import with_budget_error
from panelcast.settings import NEURAL_MODELS, PANEL_KEY, TREE_MODELS
from panelcast.sources import schemas
from panelcast.sources.tables import read_table_stream
from panelcast.streaming import sinks
from panelcast.streaming.sinks import KeyedTable

_SUMS = {
    "n_employees": "bigint",
    "actual_cost": "bigint",
    "pred_cost": "double",
    "abs_error": "double",
}


def get_rolling_forecast_table(folder: str) -> KeyedTable:
    """Return the output table of `start_rolling_forecast` in `folder`."""
    return KeyedTable(f"{folder}/forecasts", schemas.ROLLING_FORECAST, ("employee_id",))


def get_monitored_budget_table(folder: str) -> KeyedTable:
    """Return the output table of `start_forecast_monitor` in `folder`."""
    return KeyedTable(f"{folder}/budget", schemas.MONITORED_BUDGET, ("month",))


def start_rolling_forecast(
    spark: SparkSession,
    inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts each employee's next-month moving average from the monthly totals in `inbox`.

    The state per employee is the set of their monthly rows, so it is bounded by the number of calendar months.
    """
    months_desc = "sort_array(collect_set(struct(month, department, n44, n70)), false)"
    recent_months_df = aggregate(
        read_table_stream(spark, inbox, schemas.MONTHLY_TOTALS, files_per_batch),
        "employee_id",
        recent=f"slice({months_desc}, 1, {len(schemas.LAG_STEPS)})",
    )
    forecasts_df = project(
        recent_months_df,
        "employee_id",
        month="add_months(recent[0].month, 1)",
        department="recent[0].department",
        n_months="bigint(size(recent))",
        p44="aggregate(recent.n44, 0L, (total, n) -> total + n) / size(recent)",
        p70="aggregate(recent.n70, 0L, (total, n) -> total + n) / size(recent)",
        pred_cost=meal_cost("p44", "p70"),
    )
    table = get_rolling_forecast_table(folder)
    return sinks.start(
        forecasts_df, lambda updates_df, _: table.upsert(updates_df), folder, every
    )


def start_forecast_monitor(
    spark: SparkSession,
    tree_inbox: str,
    neural_inbox: str,
    folder: str,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the equal-weight blend's monthly budget error from two forecast streams.

    The streams are matched with one aggregation instead of a stream-stream join. This keeps one state row per
    employee-month and deduplicates before the shuffle, whereas a join would retain every duplicate and fan out.
    Each match is counted in the batch that completes it, so a month is recomputed from one row of sums per batch.
    """
    tree_df = filter_valid_forecasts(
        read_table_stream(spark, tree_inbox, schemas.TREE_FORECASTS, files_per_batch),
        TREE_MODELS,
    )
    neural_df = filter_valid_forecasts(
        read_table_stream(
            spark, neural_inbox, schemas.NEURAL_FORECASTS, files_per_batch
        ),
        NEURAL_MODELS,
    )
    tree_df = project(tree_df, "*", is_tree="true")
    neural_df = project(neural_df, "*", is_tree="false")
    union_df = tree_df.unionByName(neural_df, allowMissingColumns=True)
    merged_df = aggregate(
        project(union_df, "*", batch_time="current_timestamp()"),
        *PANEL_KEY,
        **{name: f"max({name})" for name in union_df.columns if name not in PANEL_KEY},
        matched_at="greatest(min(batch_time) FILTER (WHERE is_tree), min(batch_time) FILTER (WHERE NOT is_tree))",
        seen_at="max(batch_time)",
    )
    new_matches_df = compute_mean_blend(
        merged_df.dropna().filter("matched_at = seen_at")
    )
    batch_sums = KeyedTable(
        f"{folder}/batch_sums",
        {"month": "date", "batch": "bigint", **_SUMS},
        ("month", "batch"),
    )

    def process_batch(matches_df: DataFrame, batch_id: int) -> None:
        errors_df = project(
            matches_df,
            "*",
            batch=f"{batch_id}L",
            n_employees="1L",
            abs_error="abs(error_cost)",
        )
        sum_exprs = {name: f"sum({name})" for name in _SUMS}
        batch_sums.upsert(aggregate(errors_df, "month", "batch", **sum_exprs))
        monthly_df = aggregate(
            batch_sums.read(matches_df.sparkSession),
            "month",
            **sum_exprs,
            last_batch="max(batch)",
        )
        updates_df = project(
            monthly_df.filter(f"last_batch = {batch_id}"),
            "*",
            mae_cost="abs_error / n_employees",
        )
        get_monitored_budget_table(folder).upsert(with_budget_error(updates_df))

    return sinks.start(new_matches_df, process_batch, folder, every)
