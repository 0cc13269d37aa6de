"""Clean raw swipes into meal records: validation, deduplication, quarantine and audit counts.

A raw log has ten string columns plus `row_seq`, which can be any orderable type and solely determines row
order. Deduplication uses aggregation, so map-side partial aggregation limits even a heavily duplicated
swipe to one shuffled row per input partition.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelcast.functions import parsing
from panelcast.functions.expressions import (
    aggregate,
    literal,
    project,
    struct,
    explode_records,
)
from panelcast.functions.numeric import ratio_or_zero
from panelcast.runtime.session import setting
from panelcast.runtime.workspace import (
    Materializer,
    materialize_with_metrics,
    temporary_folder,
    temporary_tables,
)
from panelcast.settings import MEAL_LABELS, MEAL_PRICES, SHIFT_LABELS, VALID_STATUS
from panelcast.sources import schemas
from panelcast.sources.buckets import MAX_BUCKETS, BucketSpec
from panelcast.sources.tables import create_literal_table

# Deduplication key that identifies a meal. The timestamp comes first because that makes the sort cheapest.
SWIPE_KEY = ("checkin_time", "employee_id", "meal_type", "shift")

# Maps each drop reason to the predicate a valid row must satisfy. Only the first failed rule is reported.
_VALIDATION_RULES = {
    "invalid_status": f"status <=> {literal(VALID_STATUS)}",
    "bad_employee_id": "parsed.employee_id IS NOT NULL",
    "bad_timestamp": "parsed.checkin_time IS NOT NULL",
    "unknown_meal_type": "parsed.meal_type IS NOT NULL",
    "bad_amount": "parsed.amount IS NOT NULL",
}
DUPLICATE = "duplicate"

_PARSERS = {
    "employee_id": parsing.parse_integer("employee_id"),
    "checkin_time": parsing.parse_local_timestamp("checkin_time"),
    "meal_type": parsing.parse_bracketed_label("meal_type_raw", MEAL_LABELS),
    "shift": parsing.parse_bracketed_label(
        "shift_raw", {label: label for label in SHIFT_LABELS}
    ),
    "amount": parsing.parse_money("amount"),
}
_FAILED_RULE_EXPR = "CASE {} END".format(
    " ".join(
        f"WHEN NOT {rule} THEN '{reason}'" for reason, rule in _VALIDATION_RULES.items()
    )
)
_LIST_PRICE_EXPR = "CASE parsed.meal_type {} END".format(
    " ".join(
        f"WHEN '{meal_type}' THEN {price}" for meal_type, price in MEAL_PRICES.items()
    )
)

_GROUP_COUNTS_SCHEMA = {"drop_reason": "string", "n": "bigint", "n_kept": "bigint"}

# When enabled, Spark shuffles a bucketed table if the join keys include columns beyond the bucket key.
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class RoutedLog:
    """A log materialized in one pass: `rows` with parsed values and drop reasons, and their observed `counts`.

    Rows are bucketed by `split`, which is derived from their input partition. This layout requires no shuffle and
    lets results computed elsewhere, such as detected duplicates, be joined back to the rows.
    """

    rows: DataFrame
    counts: Observation
    store: Materializer

    def meals(self) -> DataFrame:
        """Return the same result as `clean_log` without parsing the log again."""
        return deduplicate_swipes(
            _select_typed_columns(self.rows.filter("drop_reason IS NULL"))
        )

    def rejected(self, meals: DataFrame) -> DataFrame:
        """Return the raw rows excluded from `meals`, unchanged, with their `drop_reason`.

        Raw text is never shuffled. Duplicates are found by an anti join on `row_seq` alone, which avoids skew from
        heavily duplicated swipes. Their keys are broadcast if few, and otherwise shuffled to their split's bucket.
        """
        valid_keys = self.rows.filter("drop_reason IS NULL").select("split", "row_seq")
        duplicate_keys = self.store(
            valid_keys.join(meals.select("row_seq"), "row_seq", "left_anti")
        )
        duplicates = self.rows.join(
            duplicate_keys, valid_keys.columns, "left_semi"
        ).withColumn("drop_reason", lit(DUPLICATE))
        return (
            self.rows.filter("drop_reason IS NOT NULL")
            .unionByName(duplicates)
            .drop("parsed", "split")
        )

    def audit(self, n_meals: int) -> DataFrame:
        """Build the same report as the module-level `audit` from the counts observed during the write."""
        counts = self.counts.get
        group_counts = [
            *((reason, counts[reason], 0) for reason in _VALIDATION_RULES),
            (DUPLICATE, counts["valid"], n_meals),
        ]
        return _build_audit(
            create_literal_table(
                self.rows.sparkSession, group_counts, _GROUP_COUNTS_SCHEMA
            )
        )


@contextmanager
def routed_log(
    raw: DataFrame, kept: Sequence[str] | None = None
) -> Iterator[RoutedLog]:
    """Read and parse `raw` once for reuse in a `with` block. `kept` lists the raw columns to retain (default: all)."""
    spark = raw.sparkSession
    validated = project(
        _parse(raw), *(kept or raw.columns), "parsed", drop_reason=_FAILED_RULE_EXPR
    )
    count_exprs = {
        reason: f"count_if(drop_reason = '{reason}')" for reason in _VALIDATION_RULES
    }
    # Sort invalid rows to the end of each file so that scans for them can skip the pages of valid rows.
    bucket_spec = BucketSpec(
        min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS),
        "split",
        ["drop_reason"],
    )
    with (
        temporary_folder(spark, "routed-log") as temp_dir,
        temporary_tables(spark, "repeats") as materializer,
        setting(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"),
    ):
        keyed = project(
            validated, "*", split=bucket_spec.key_in_turn(spark, "spark_partition_id()")
        )
        write = partial(bucket_spec.write, path=f"{temp_dir}/rows")
        yield RoutedLog(
            *materialize_with_metrics(
                keyed, write, **count_exprs, valid="count_if(drop_reason IS NULL)"
            ),
            materializer,
        )


def filter_valid_swipes(raw: DataFrame) -> DataFrame:
    """Return the typed rows that pass every validation rule, including duplicates."""
    return _select_typed_columns(
        _parse(raw).filter(" AND ".join(_VALIDATION_RULES.values()))
    )


def deduplicate_swipes(swipes: DataFrame) -> DataFrame:
    """Deduplicate valid swipes on `SWIPE_KEY`, keeping the row with the lowest `row_seq`.

    Each column is aggregated separately so that Spark can prune unused columns from the scan and the shuffle.
    """
    columns = swipes.columns
    value_aggs = {
        name: f"min_by({name}, row_seq)"
        for name in columns
        if name not in (*SWIPE_KEY, "row_seq")
    }
    return aggregate(
        swipes, *SWIPE_KEY, row_seq="min(row_seq)", **value_aggs
    ).selectExpr(*columns)


def clean_log(raw: DataFrame) -> DataFrame:
    """Validate and deduplicate the raw log, returning one typed row per meal."""
    return deduplicate_swipes(filter_valid_swipes(raw))


def audit(raw: DataFrame) -> DataFrame:
    """Count raw, kept and removed rows, with a breakdown by drop reason, in a single scan of the log."""
    validated = project(_parse(raw), "parsed", failed=_FAILED_RULE_EXPR)
    key_exprs = (
        f"if(failed IS NULL, parsed.{name}, NULL) AS {name}" for name in SWIPE_KEY
    )
    group_counts = aggregate(validated, "failed", *key_exprs, n="count(*)")
    return _build_audit(
        project(
            group_counts,
            "n",
            drop_reason=f"coalesce(failed, '{DUPLICATE}')",
            n_kept="int(failed IS NULL)",
        )
    )


def check_prices(swipes: DataFrame, n_examples: int = 5) -> DataFrame:
    """Report list price mismatches in valid swipes, with the `row_seq` of the first `n_examples` affected meals."""
    meals = aggregate(
        swipes,
        *SWIPE_KEY,
        first_seq="min(row_seq)",
        mismatch="min_by(price_mismatch, row_seq)",
        mismatched_swipes="count_if(price_mismatch)",
    )
    # The second predicate in each branch is redundant, but makes both reference every aggregate of `meals`.
    # Their shuffles then stay identical after column pruning, so Spark reuses the exchange and parses the log once.
    examples = (
        meals.filter("mismatch AND mismatched_swipes > 0")
        .orderBy("first_seq")
        .limit(n_examples)
    )
    example_rows = examples.agg(F.expr("array_sort(collect_list(first_seq))")).scalar()
    totals = aggregate(
        meals,
        n_meals="count(*)",
        n_mismatches="count_if(mismatch AND first_seq IS NOT NULL)",
        mismatch_share="avg(int(mismatch))",
        n_before_dedup="coalesce(sum(mismatched_swipes), 0)",
    )
    return totals.withColumn("example_rows", example_rows)


def _build_audit(group_counts: DataFrame) -> DataFrame:
    """Build the audit report from group counts: of `n` rows, `n_kept` are kept and the rest have `drop_reason`."""
    outcomes = {"raw": "n", "kept": "n_kept", "removed": "n - n_kept"}
    outcomes |= {
        reason: f"if(drop_reason = '{reason}', n - n_kept, 0)"
        for reason in (*_VALIDATION_RULES, DUPLICATE)
    }
    totals = aggregate(
        group_counts,
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in outcomes.items()},
    )
    records = (
        {"outcome": literal(name), "n_rows": name, "share": ratio_or_zero(name, "raw")}
        for name in outcomes
    )
    return totals.selectExpr(explode_records(records))


def _select_typed_columns(valid_rows: DataFrame) -> DataFrame:
    typed_exprs = {name: f"parsed.{name}" for name in _PARSERS} | {
        "price_mismatch": f"parsed.amount != {_LIST_PRICE_EXPR}"
    }
    available_cols = {*typed_exprs, *valid_rows.columns}
    return project(
        valid_rows,
        **{
            name: typed_exprs.get(name, name)
            for name in schemas.MEALS
            if name in available_cols
        },
    )


def _parse(raw: DataFrame) -> DataFrame:
    # A generator (`explode`) is evaluated once per row; with a plain projection, each filter would repeat the parsing.
    return project(raw, "*", parsed=f"explode(array({struct(**_PARSERS)}))")
