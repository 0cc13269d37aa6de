"""Tests for parsing and date expressions. The malformed inputs are synthetic."""

import calendar
import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

from panelcast.functions import dates, parsing
from panelcast.functions.expressions import literal
from panelcast.settings import MEAL_LABELS
from tests.support import make_table


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = make_table(spark, ({"x": value} for value in values), {"x": data_type})
    return dict(df.repartition(1).selectExpr("x", expression).collect())


def test_parse_integer(spark):
    expected = {
        "41": 41,
        "41.0": 41,
        "41.": 41,
        " 0041 ": 41,
        "+4.1E1": 41,
        "4100e-2": 41,
        "-7": -7,
        "-0.0": 0,
        "0e999999999999": 0,
        "0" * 60 + "5." + "0" * 60: 5,
        "9223372036854775807.0": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "41.5",
        "41." + "0" * 40 + "1",
        "9223372036854775808",
        "1e19",
        "1e-999999999",
    ]
    invalid += [
        "NaN",
        "inf",
        "4 1",
        "41,0",
        "0x29",
        "41L",
        "41\n",
        "\t41",
        "４１",
        "1e",
    ]
    assert evaluate_expression(
        spark, parsing.parse_integer("x"), [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_parse_money(spark):
    valid = {
        "44000": "44000",
        " 4.4E+04 ": "44000",
        "44.000": "44",
        "0.005": "0.01",
        "0.004" + "9" * 40: "0",
        ".5": "0.5",
        "-0": "0",
        "1e-999999999": "0",
        "9999999999999999.994": "9999999999999999.99",
    }
    invalid = [
        None,
        "",
        "-1",
        "-0.001",
        "44,000",
        "NaN",
        "inf",
        "44000 đ",
        "9999999999999999.995",
        "1e999999999",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate_expression(spark, parsing.parse_money("x"), expected) == expected


def test_numeric_parsers_match_python_decimal(spark):
    rng = random.Random(1)
    texts = {
        "".join(rng.choices("000159..eE+- ", k=rng.randint(1, 7)))
        for _ in range(20_000)
    }
    expected_integers = dict.fromkeys(texts)
    expected_amounts = dict.fromkeys(texts)
    with localcontext(prec=60):
        for text in filter(
            re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *").fullmatch, texts
        ):
            number = Decimal(text)
            if -(2**63) <= number < 2**63 and number == number.to_integral_value():
                expected_integers[text] = int(number)
            if 0 <= number < 10**16:
                expected_amounts[text] = number.quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert (
        evaluate_expression(spark, parsing.parse_integer("x"), texts)
        == expected_integers
    )
    assert (
        evaluate_expression(spark, parsing.parse_money("x"), texts) == expected_amounts
    )


def test_parse_local_timestamp(spark):
    expected = {
        "7/1/2025 0:47": datetime(2025, 7, 1, 0, 47),
        "07/01/2025 09:47:06": datetime(2025, 7, 1, 9, 47, 6),
        "12/12/2025 12:12 AM": datetime(2025, 12, 12, 0, 12),
        "12/12/2025 12:12:12 PM": datetime(2025, 12, 12, 12, 12, 12),
        "12/12/2025 1:12:12 AM": datetime(2025, 12, 12, 1, 12, 12),
        "2/29/2024 11:59 PM": datetime(2024, 2, 29, 23, 59),
        "9/6/2026 0:30": datetime(2026, 9, 6, 0, 30),
    }
    invalid = [
        None,
        "2/29/2025 1:00",
        "13/1/2025 1:00",
        "0/1/2025 1:00",
        "1/1/25 1:00",
        "1/1/0000 1:00",
        "1/1/2025",
    ]
    bad_times = [
        "24:00",
        "1:60",
        "1:00:60",
        "1:5",
        "0:30 AM",
        "13:00 PM",
        "1:00 pm",
        "1:00PM",
        "1:00 ",
        "1:00\n",
        "1:00Z",
    ]
    invalid += [
        "2025-01-01 01:00:00",
        *(f"1/1/2025 {time_text}" for time_text in bad_times),
    ]
    assert evaluate_expression(
        spark, parsing.parse_local_timestamp("x"), [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_parse_bracketed_label(spark):
    expected = {
        "C?m (Vietnamese Meal)": "viet",
        "(Western Meal) (counter 2)": "au",
        "() (\tVegetarian Meal\xa0\N{IDEOGRAPHIC SPACE})": "chay",
    }
    invalid = [
        None,
        "",
        "Western Meal",
        "(western meal)",
        "(Western Meal",
        "( ) (Western Meal)",
        "((Western Meal)",
    ]
    labels = evaluate_expression(
        spark, parsing.parse_bracketed_label("x", MEAL_LABELS), [*expected, *invalid]
    )
    assert labels == expected | dict.fromkeys(invalid)


def test_count_weekdays_in_month(spark):
    months = [
        date(year, month_num, 1)
        for year in range(2000, 2029)
        for month_num in range(1, 13)
    ]
    weeks = {start: calendar.monthcalendar(start.year, start.month) for start in months}
    expected = {
        start: sum(day > 0 for week in weeks[start] for day in week[:5])
        for start in months
    }
    assert (
        evaluate_expression(spark, dates.count_weekdays_in_month("x"), months, "date")
        == expected
    )


def test_count_weekday_occurrences(spark):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(30)]
    expected = {
        start: sum(day.weekday() == 2 for day in days if day >= start) for start in days
    }
    assert (
        evaluate_expression(
            spark,
            dates.count_weekday_occurrences(2, "x", literal(days[-1])),
            days,
            "date",
        )
        == expected
    )


def test_month_indexes_agree_between_spark_and_python(spark):
    months = [date(2025, 12, 1), date(2026, 1, 1)]
    for month_start, index in evaluate_expression(
        spark, dates.month_index("x"), months, "date"
    ).items():
        assert (
            dates.date_to_month_index(month_start),
            dates.month_index_to_date(index),
        ) == (index, month_start)


def test_literals_round_trip_through_sql_parser(spark):
    values = ["it's a \\ test", -3, 1e-07, date(2026, 2, 28)]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
