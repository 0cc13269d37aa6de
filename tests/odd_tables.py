"""Small tables of edge-case rows. All people, notes and malformed texts are synthetic test data."""

import random
from datetime import date, timedelta
from decimal import Decimal

from panelcast.settings import EXPORT_HEADERS, NEURAL_MODELS, TREE_MODELS, VALID_STATUS
from tests.support import (
    AU,
    CHAY,
    VIET,
    with_row_seq,
    month,
    make_monthly_total,
    make_swipe,
)

SWIPES = with_row_seq(
    [
        # Employee 1 has a department transfer, a gap of several months, duplicate swipes and one zero amount.
        make_swipe("4/29/2026 11:05"),
        make_swipe("04/29/2026 11:05:00 AM", "1.0", amount="45000", department="Z"),
        make_swipe(
            "4/29/2026 18:00",
            department=None,
            meal_type_raw=AU,
            amount="70000",
            shift_raw="(Shift 2)",
        ),
        make_swipe(
            "5/4/2026 12:00",
            department="B",
            meal_type_raw=CHAY,
            shift_raw="(Night)",
            amount="0",
        ),
        make_swipe(
            "5/4/2026 12:00 PM", department="B", meal_type_raw=CHAY, shift_raw=None
        ),
        make_swipe(
            "9/30/2026 23:59:59",
            " 001 ",
            department="b ",
            export_date=date(2026, 10, 1),
        ),
        # This hour falls in a daylight saving gap in the test session's time zone.
        make_swipe(
            "9/6/2026 12:30 AM",
            "9007199254740993",
            amount="44000.505",
            export_date=date(2026, 9, 6),
        ),
        make_swipe(
            "9/6/2026 0:30:01",
            "9007199254740993",
            department="C",
            export_date=date(2026, 9, 7),
        ),
        make_swipe(
            "6/8/2026 7:00",
            "9007199254740993",
            department="Old",
            export_date=date(2026, 10, 2),
        ),
        # Employee 3 always has a null department, but has the latest meal in the log.
        make_swipe("8/3/2026 12:00", "3", department=None),
        make_swipe(
            "10/31/2026 12:00", "3", department=None, export_date=date(2026, 10, 31)
        ),
        # Employee 4 has a late-arriving department, and their first swipe arrives after its duplicate.
        make_swipe(
            "7/1/2026 8:00",
            "-4",
            department=None,
            amount="1",
            export_date=date(2026, 9, 2),
        ),
        make_swipe(
            "7/1/2026 8:00",
            "-4",
            department=None,
            amount="2",
            export_date=date(2026, 7, 1),
        ),
        make_swipe(
            "7/2/2026 8:00", "-4", department="A", export_date=date(2026, 10, 3)
        ),
        make_swipe(
            "bad",
            "x",
            status=None,
            amount="-1",
            reason='says "sorry",\r\nthen \\ leaves',
        ),
        make_swipe("bad", "x", amount="-1"),
        make_swipe("2/30/2026 1:00", "2"),
        make_swipe(employee="2", meal_type_raw=f"(Large) {AU}"),
        make_swipe(employee="2", amount="44,000"),
        make_swipe(
            None, None, department=None, meal_type_raw=None, shift_raw=None, amount=None
        ),
    ]
)

_HEADERS = list(EXPORT_HEADERS.values())
_FIELDS = [
    "7",
    "A",
    VIET,
    "",
    "(Shift 1)",
    "44000",
    '""',
    "5/4/2026 12:00",
    VALID_STATUS,
    " a \\ note ",
]
_PLAIN_FILE = f"{','.join(_HEADERS)}\n{','.join(_FIELDS)}\n"
_EXPORT_TEXTS = [
    _PLAIN_FILE,
    "\N{ZERO WIDTH NO-BREAK SPACE}\r\n\r\nSTT,"
    + ",".join(f'"{header}"' for header in reversed(_HEADERS))
    + f',{_HEADERS[0]}\r\n1,"two\r\n\r\nlines, ""quoted""",{VALID_STATUS},5/5/2026 1:00 PM,,7E4,,,{AU},"",8,99,surplus'
    + '\r\n\r\n2,short\r\n,\r\n""\r\n \r\n3,""""',
    ",".join(_HEADERS),
    _PLAIN_FILE.replace("Ca ăn", "ca ăn").replace("Lý do", "Lý do "),
    "",
    None,
    _PLAIN_FILE.replace("44000", "50000"),
]
EXPORTS = [
    {"file_id": 10 * index, "file_name": "kitchen a+b.csv", "csv_text": text}
    for index, text in enumerate(_EXPORT_TEXTS, start=1)
]

# The company is closed for all of June. One holiday is duplicated and one falls on a Sunday.
_CLOSED_DATES = (
    [date(2026, 6, 1) + timedelta(days) for days in range(30)]
    + [date(2026, 4, 30)] * 2
    + [date(2026, 9, 6)]
)
HOLIDAYS = [{"holiday_date": day} for day in _CLOSED_DATES]

TOTALS = [
    make_monthly_total(1, "2026-09", 9, 1, "B"),
    make_monthly_total(1, "2025-08", 20),
    make_monthly_total(1, "2025-12", 10, 2, total_amount=Decimal("580000.01")),
    make_monthly_total(1, "2026-03", 0),
    make_monthly_total(1, "2026-04", 18, 2, total_amount=Decimal("931999.98")),
    make_monthly_total(1, "2026-05", 16, 4),
    make_monthly_total(1, "2026-06", 3),
    make_monthly_total(1, "2026-07", 40, department="a"),
    make_monthly_total(2, "2026-06", 0, department="Closed"),
    make_monthly_total(2, "2026-07", 8, department="Closed"),
    make_monthly_total(2, "2026-08", 0, 7, department="Closed"),
    make_monthly_total(2, "2026-09", 5, 5),
    make_monthly_total(2**40, "2026-08", 6, 6, "New"),
    *(
        make_monthly_total(4, f"2026-{month_num:02}", 3 * month_num % 7, month_num % 2)
        for month_num in range(1, 9)
    ),
]

_random = random.Random(7)
_KEYS = [
    (employee, month(year_month))
    for year_month in ("2026-03", "2026-04", "2026-06")
    for employee in (1, 2, 4, 5, 6)
]


def _make_forecasts(models: tuple[str, ...]) -> list[dict]:
    rows = []
    for employee, month_start in _KEYS:
        row = {
            "employee_id": employee,
            "month": month_start,
            "n44": 4 * employee * (month_start.month < 6),
            "n70": 0,
        }
        row["n70"] = int(employee == 1 and month_start.month < 6)
        for model in models:
            row[f"{model}_p44"] = 4 * employee + _random.uniform(-6, 4)
            row[f"{model}_p70"] = _random.uniform(-1, 1)
        rows.append(row)
    return rows


# Models m1 and m2 have identical forecasts, June has no meals, and both tables have duplicate and unmatched rows.
TREE_FORECASTS = [
    row | {"m2_p44": row["m1_p44"], "m2_p70": row["m1_p70"]}
    for row in _make_forecasts(TREE_MODELS)
][1:]
TREE_FORECASTS += TREE_FORECASTS[-2:]
NEURAL_FORECASTS = _make_forecasts(NEURAL_MODELS)[:-1]
NEURAL_FORECASTS[6]["m4_p70"], NEURAL_FORECASTS[7]["m5_p44"] = None, float("nan")
NEURAL_FORECASTS[11]["m5_p70"] = float("-inf")
NEURAL_FORECASTS += NEURAL_FORECASTS[-2:]

NETWORK_UNITS = [
    {
        "unit_id": unit_id,
        "input_weights": [
            _random.uniform(-1, 1) / (1e5 if index % 5 == 4 else 1)
            for index in range(15)
        ],
        "bias": _random.uniform(-2, 2),
        "out44": _random.uniform(-1, 1),
        "out70": _random.uniform(-1, 1),
    }
    for unit_id in range(-2, 5)
]

TABLES = {
    "meal_checkins": SWIPES,
    "checkin_exports": EXPORTS,
    "company_holidays": HOLIDAYS,
    "employee_months": TOTALS,
    "tree_forecasts": TREE_FORECASTS,
    "neural_forecasts": NEURAL_FORECASTS,
    "network_units": NETWORK_UNITS,
}
