"""Approximate aggregations that keep fixed-size state per group, regardless of group size."""

from pyspark.sql import DataFrame

from panelcast.functions.dates import truncate_to_month
from panelcast.functions.expressions import (
    aggregate,
    array,
    literal,
    to_aliased_columns,
)

SPEND_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def estimate_spend_quantiles(
    monthly_totals: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate quantiles of employee-month spend at department and company level.

    Each estimate is an observed value from its group, with a relative rank error of at most 1 / `accuracy`.
    """
    probabilities = array(map(literal, SPEND_QUANTILES.values()))
    quantiles_expr = f"percentile_approx(total_amount, {probabilities}, {accuracy})"
    measures = to_aliased_columns(
        level="if(grouping(department) = 1, 'company', 'department')",
        n_rows="count(*)",
        min_amount="min(total_amount)",
        **{
            name: f"{quantiles_expr}[{index}]"
            for index, name in enumerate(SPEND_QUANTILES)
        },
        max_amount="max(total_amount)",
    )
    return (
        monthly_totals.rollup("department")
        .agg(*measures)
        .selectExpr("level", "* EXCEPT (level)")
    )


def estimate_distinct_diners(meals: DataFrame, precision: int = 14) -> DataFrame:
    """Count meals and estimate distinct diners by department and month, with subtotals and a grand total.

    HyperLogLog sketches are built once and merged for the totals. The standard error is about
    1.04 / sqrt(2 ** `precision`), which is 0.8% by default.
    """
    sketches = aggregate(
        meals,
        "department",
        f"{truncate_to_month('checkin_time')} AS month",
        n="count(*)",
        diners=f"hll_sketch_agg(employee_id, {precision})",
    )
    measures = to_aliased_columns(
        level="array('department_month', 'department', 'month', 'company')[int(grouping_id())]",
        n_meals="sum(n)",
        n_diners="hll_sketch_estimate(hll_union_agg(diners))",
    )
    return (
        sketches.cube("department", "month")
        .agg(*measures)
        .selectExpr("level", "* EXCEPT (level)")
    )
