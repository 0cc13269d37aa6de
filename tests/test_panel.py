"""Tests for cleaning, the grid, the panel and features against hand-calculated values."""

from datetime import date

import pytest

from panelcast.operators import cleaning, features, folds
from panelcast.queries import inputs
from panelcast.settings import PANEL_KEY
from panelcast.sources import schemas
from tests import odd_tables
from tests.support import (
    assert_same_rows,
    make_log,
    make_table,
    month,
    make_monthly_total,
    to_records,
    make_swipe,
)

HOLIDAYS = [
    {"holiday_date": date(2026, *day)}
    for day in [(4, 26), (4, 27), (4, 30), (5, 1), (5, 2)]
]


def test_drop_reason_is_first_failed_rule(spark):
    with cleaning.routed_log(make_log(spark, odd_tables.SWIPES)) as log:
        drop_reasons = dict(
            log.rejected(log.meals()).select("row_seq", "drop_reason").collect()
        )
    assert drop_reasons == {
        2: "duplicate",
        5: "duplicate",
        13: "duplicate",
        15: "invalid_status",
        16: "bad_employee_id",
        17: "bad_timestamp",
        18: "unknown_meal_type",
        19: "bad_amount",
        20: "bad_employee_id",
    }


@pytest.mark.parametrize("swipes", [odd_tables.SWIPES, []])
def test_single_pass_audit_matches_raw_log_audit(spark, swipes):
    raw_df = make_log(spark, swipes)
    with cleaning.routed_log(raw_df) as log:
        assert_same_rows(log.audit(log.meals().count()), cleaning.audit(raw_df))


def test_deduplication_ignores_rejected_rows(spark):
    meals_df = cleaning.clean_log(
        make_log(
            spark, [make_swipe(amount="NaN"), make_swipe(department=None), make_swipe()]
        )
    )
    assert to_records(meals_df.select("row_seq", "department")) == [
        {"row_seq": 2, "department": None}
    ]


def test_feature_values_for_short_panel(spark):
    history = {
        (1, "A"): {
            1: (20, 0, 20),
            2: (10, 2, 11),
            3: (0, 0, 0),
            4: (18, 2, 19),
            5: (16, 4, 18),
        },
        (2, "A"): {3: (4, 0, 4), 4: (8, 0, 8)},
        (3, "B"): {4: (6, 6, 12), 5: (2, 0, 2)},
    }
    rows = [
        make_monthly_total(
            employee, f"2026-{month_num:02}", n44, n70, department, days_with_meal=days
        )
        for (employee, department), months in history.items()
        for month_num, (n44, n70, days) in months.items()
    ]
    holidays_df = make_table(spark, HOLIDAYS, schemas.HOLIDAYS)
    features_df = features.build_feature_table(
        make_table(spark, rows, schemas.PANEL), holidays_df
    )
    assert features_df.columns == list(schemas.FEATURE_TABLE)
    april, may = features_df.orderBy("month").collect()
    expected = {
        "working_days": (20, 20),
        "n44_mean_3m": (10, 9.333333),
        "n44_std_3m": (10, 9.018500),
        "au_share_3m": (0.055556, 0.088889),
        "meal_momentum_1_2": (0.076923, 21),
        "attendance_rate_lag1": (0, 0.95),
        "au_ratio_lag1": (0, 0.09999995),
        "dept_enc_n44": (8.5, 10),
        "dept_enc_n70": (0.5, 0.666667),
        "tenure_months": (3, 4),
    }
    for name, values in expected.items():
        assert (april[name], may[name]) == pytest.approx(values, abs=1e-6), name


def test_features_do_not_leak_current_or_future_months(spark, sample_dir):
    totals_df = inputs.load_monthly_totals(spark, sample_dir)
    holidays_df = inputs.load_holidays(spark, sample_dir)
    perturbed_df = totals_df.selectExpr(
        *(
            (
                f"if(month >= '2026-04-01', {name} * 2 + 1, {name}) AS {name}"
                if name in schemas.LAGGED_MEASURES
                else name
            )
            for name in totals_df.columns
        )
    )
    columns = [*PANEL_KEY, *schemas.MODEL_FEATURES]
    expected_df, actual_df = (
        features.build_feature_table(df, holidays_df)
        .filter("month <= '2026-04-01'")
        .select(columns)
        for df in (totals_df, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df, rel=0, tolerance=0)


@pytest.mark.parametrize(("days_in_september", "last_tested"), [(12, 8), (30, 9)])
def test_default_calendar_excludes_incomplete_month(
    spark, days_in_september, last_tested
):
    rows = [
        make_monthly_total(1, f"2026-{month_num:02}", 1) for month_num in range(1, 9)
    ]
    rows.append(make_monthly_total(1, "2026-09", 1, calendar_days=days_in_september))
    months = [date(2026, month_num, 1) for month_num in range(1, last_tested + 1)]
    calendar = folds.build_default_calendar(
        make_table(spark, rows, schemas.MONTHLY_TOTALS)
    )
    incomplete_month = None if last_tested == 9 else month("2026-09")
    assert calendar == folds.BacktestCalendar(
        month("2026-04"), months[-5:-3], months[-3:], incomplete_month
    )
