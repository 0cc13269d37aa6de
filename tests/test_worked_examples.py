"""Tests for queries on small synthetic datasets against hand-calculated results."""

from datetime import date
from math import sqrt

import pytest

from panelcast.queries.catalog import get_all_queries
from tests.support import (
    AU,
    CHAY,
    assert_same_rows,
    with_row_seq,
    make_data_dir,
    month,
    make_monthly_total,
    make_swipe,
)

JAN, FEB, MAR, APR, MAY, JUN, JUL = (
    month(f"2026-{month_num:02}") for month_num in range(1, 8)
)

# Employee 1 is absent in February and returns in a different department. The April swipe makes March a complete month.
SWIPES = [
    make_swipe("1/5/2026 11:00", export_date=date(2026, 1, 5)),
    make_swipe("1/6/2026 13:00", export_date=date(2026, 1, 9)),
    make_swipe(
        "3/2/2026 12:00",
        export_date=date(2026, 3, 2),
        department="B",
        meal_type_raw=AU,
        amount="70000",
    ),
    make_swipe("3/3/2026 12:00", "2", export_date=date(2026, 3, 3), meal_type_raw=CHAY),
    make_swipe("3/4/2026 12:00", "2", export_date=date(2026, 3, 4), meal_type_raw=CHAY),
    make_swipe("4/1/2026 18:00", export_date=date(2026, 4, 1), department="B"),
]
TOTALS = [
    make_monthly_total(1, "2026-05", 21),
    make_monthly_total(1, "2026-06", 21),
    make_monthly_total(1, "2026-07", 10),
    make_monthly_total(2, "2026-05", 0, department="B"),
    make_monthly_total(2, "2026-07", 5, department="B"),
    make_monthly_total(3, "2026-07", 1, department="C"),
]

# With a duplicated Monday holiday and a Saturday holiday, May and June have 21 working days each and July has 23.
HOLIDAYS = [{"holiday_date": day} for day in (JUN, JUN, date(2026, 7, 4))]

# The actual count is 10 standard meals per month. The five models' mean forecast is 12 in May and 25 in June.
FORECASTS = [
    {"employee_id": 1, "month": month_start, "n44": 10, "n70": 0}
    | {
        f"m{model_num}_p44": float(count)
        for model_num, count in enumerate(counts, start=1)
    }
    | {f"m{model_num}_p70": -1.0 for model_num in range(1, 6)}
    for month_start, counts in ((MAY, (11, 9, 12, 13, 15)), (JUN, (11, 13, 32, 33, 36)))
]
BLEND_ERRORS = {
    "m1+m2": 1,
    "m1+m3": 6.5,
    "m1+m4": 7,
    "m1+m5": 8.25,
    "m2+m3": 6.5,
    "m2+m4": 7,
    "m2+m5": 8.25,
    "m3+m4": 12.5,
    "m3+m5": 13.75,
    "m4+m5": 14.25,
    "all": 8.5,
}

EXPECTED = {
    "log_to_budget": [
        (JAN, 1, 88_000, 0.0, -88_000.0, -100.0),
        (FEB, 1, 0, 88_000.0, 88_000.0, 0.0),
        (MAR, 2, 158_000, 44_000.0, -114_000.0, -114_000 / 1_580),
    ],
    "checkin_hour_features": [
        (1, JAN, 0, None, 0.0),
        (1, FEB, 2, 12.0, sqrt(2)),
        (1, MAR, 2, 12.0, sqrt(2)),
        (1, APR, 3, 12.0, 1.0),
        (2, MAR, 0, None, 0.0),
    ],
    "department_portion_plan": [
        ("department", "A", "viet", APR, 1, 0.0, 0.0),
        ("department", "A", "chay", APR, 1, 2.0, 88_000.0),
        ("department", "A", "au", APR, 1, 0.0, 0.0),
        ("department", "B", "viet", APR, 1, 2 / 3, 88_000 / 3),
        ("department", "B", "chay", APR, 1, 0.0, 0.0),
        ("department", "B", "au", APR, 1, 1 / 3, 70_000 / 3),
        ("company", None, "viet", APR, 2, 2 / 3, 88_000 / 3),
        ("company", None, "chay", APR, 2, 2.0, 88_000.0),
        ("company", None, "au", APR, 2, 1 / 3, 70_000 / 3),
    ],
    "department_spells": [
        (1, 1, "A", date(2026, 1, 5), date(2026, 1, 6), 2),
        (1, 2, "B", date(2026, 3, 2), date(2026, 4, 1), 2),
        (2, 1, "A", date(2026, 3, 3), date(2026, 3, 4), 2),
    ],
    "long_absences": [
        (1, date(2026, 1, 7), date(2026, 3, 1), 54),
        (1, date(2026, 3, 3), date(2026, 3, 31), 29),
    ],
    "delivery_delays": [(0, 5, 5 / 6), (3, 1, 1.0)],
    "history_distribution": [(1, 1, 0), (2, 1, 1), (3, 1, 0)],
    "history_coverage_report": [
        ("n_months", 3, 2.0, 1.0, 1.0, 1.5, 2.0, 2.5, 3.0, 3),
        ("span_months", 3, 7 / 3, sqrt(4 / 3), 1.0, 2.0, 3.0, 3.0, 3.0, 3),
        ("missing_months", 3, 1 / 3, sqrt(1 / 3), 0.0, 0.0, 0.0, 0.5, 1.0, 1),
    ],
    "cold_start_counts": [
        (1, 0, 0.0, 3, 100.0),
        (2, 1, 100 / 3, 2, 200 / 3),
        (3, 2, 200 / 3, 1, 100 / 3),
        *((threshold, 3, 100.0, 0, 0.0) for threshold in (4, 6, 12)),
    ],
    "forecast_workday_scaled": [
        (1, JUL, 440_000, 23, 44_000.0, 23 * 44_000.0),
        (2, JUL, 220_000, 23, 0.0, 0.0),
        (3, JUL, 44_000, 23, 88_000 / 3, 23 * 88_000 / 3),
    ],
    "blend_bias_corrected": [
        (1, MAY, 21, 0.0, 0.0, 12.0, 0.0, 528_000.0),
        (1, JUN, 21, 2.0, -1.0, 21.0, 0.0, 924_000.0),
    ],
    # In May, the absolute error is 1 meal for m1, 0 for m1+m2 and 0.5 for m2+m3. m2+m4 ties m1, which is not a win.
    "blend_win_months": [
        (
            members,
            44_000.0 * error,
            "m1",
            44_000.0,
            2,
            int(members in ("m1+m2", "m2+m3")),
        )
        for members, error in BLEND_ERRORS.items()
    ],
}


@pytest.fixture(scope="module")
def example_dir(spark, tmp_path_factory) -> str:
    return make_data_dir(
        tmp_path_factory.mktemp("examples"),
        meal_checkins=with_row_seq(SWIPES),
        employee_months=TOTALS,
        company_holidays=HOLIDAYS,
        tree_forecasts=FORECASTS,
        neural_forecasts=FORECASTS,
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    result_df = get_all_queries()[name](spark, example_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
