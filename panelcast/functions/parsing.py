"""Strict parsers for the log's string columns. Each returns null for invalid input.

Every cast is guarded by a regex. Spark's casts accept more than the log format allows, and a failed `try_cast`
throws and catches an exception internally, which is far more expensive than a failed match.
"""

from collections.abc import Mapping

from panelcast.functions.expressions import literal
from panelcast.functions.numeric import MONEY_TYPE

_NUMBER = r" *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+"
_DATE = r"\d\d?/\d\d?/(?!0000)\d{4}"
_MINUTES_AND_SECONDS = r":[0-5]\d(?::[0-5]\d)?"
_TIME_24_HOUR = rf"{_DATE} (?:[01]?\d|2[0-3]){_MINUTES_AND_SECONDS}"
_TIME_12_HOUR = rf"{_DATE} (?:0?[1-9]|1[0-2]){_MINUTES_AND_SECONDS} [AP]M"
_BRACKETED = r"\(([^)]+)\)"
_OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer in any decimal notation, such as `41`, `0041`, `41.0` or `4.1E1`."""
    # At any precision, a number is an integer if and only if rounding preserves its significant digits.
    significant_digits = f"btrim(translate({_mantissa(text)}, ' +-.', ''), '0')"
    rounded = f"try_cast(try_cast({text} AS decimal(20,0)) AS bigint)"
    is_plain_integer = _matches(text, r"\d{1,18}(?:\.0*)?")
    return f"""CASE
        WHEN {is_plain_integer} THEN bigint(substring_index({text}, '.', 1))
        WHEN {_matches(text, _NUMBER)} THEN CASE
            WHEN {significant_digits} = '' THEN 0L
            WHEN abs(double({text})) NOT BETWEEN 1 AND 1e19 THEN NULL
            WHEN {significant_digits} = btrim(string({rounded}), '-0') THEN {rounded}
        END
    END"""


def parse_money(text: str) -> str:
    """Parse a non-negative amount, rounding half up to two decimal places."""
    is_plain_integer = _matches(text, r"\d{1,16}")
    return f"""CASE
        WHEN {is_plain_integer} THEN CAST(bigint({text}) AS {MONEY_TYPE})
        WHEN {_matches(text, _NUMBER)} THEN CASE
            WHEN {_mantissa(text)} RLIKE '-.*[1-9]' OR double({text}) > 1e17 THEN NULL
            WHEN double({text}) < 1e-3 THEN CAST(0 AS {MONEY_TYPE})
            ELSE try_cast({text} AS {MONEY_TYPE})
        END
    END"""


def parse_local_timestamp(text: str) -> str:
    """Parse `M/D/YYYY H:MM[:SS]`, in 24-hour format or with an AM/PM suffix, into a `timestamp_ntz`."""
    month_and_day = f"replace(substring_index({text}, '/', 2), '/', '-')"
    year_and_time = f"substring_index({text}, '/', -1)"

    def to_timestamp(year_time_expr: str) -> str:
        iso = f"overlay({year_time_expr} PLACING concat('-', {month_and_day}) FROM 5 FOR 0)"
        return f"try_cast({iso} AS timestamp_ntz)"

    unadjusted_timestamp = to_timestamp(f"substring_index({year_and_time}, ' ', 2)")
    offset_hours = (
        f"if(endswith({text}, 'PM'), 12, 0) - if(contains({text}, ' 12:'), 12, 0)"
    )
    return f"""CASE
        WHEN {_matches(text, _TIME_24_HOUR)} THEN {to_timestamp(year_and_time)}
        WHEN {_matches(text, _TIME_12_HOUR)} THEN {unadjusted_timestamp} + make_dt_interval(0, {offset_hours})
    END"""


def parse_bracketed_label(text: str, label_map: Mapping[str, str]) -> str:
    """Look up the first non-empty `(label)` of `text` in `label_map`. Labels are trimmed and case-sensitive."""

    def look_up(key: str, key_format: str) -> str:
        entries = (
            f"{literal(key_format.format(label))}, {literal(value)}"
            for label, value in label_map.items()
        )
        return f"try_element_at(map({', '.join(entries)}), {key})"

    # Fast path: almost every value ends with an exact label, so no regex is needed.
    from_first_bracket = f"substr({text}, instr({text}, '('))"
    trimmed = f"regexp_replace(regexp_extract({text}, {literal(_BRACKETED)}, 1), {literal(_OUTER_WHITE_SPACE)}, '')"
    return f"coalesce({look_up(from_first_bracket, '({})')}, {look_up(trimmed, '{}')})"


def _matches(text: str, pattern: str) -> str:
    anchored = rf"\A{pattern}\z"
    return f"{text} RLIKE {literal(anchored)}"


def _mantissa(text: str) -> str:
    return f"substring_index(replace({text}, 'E', 'e'), 'e', 1)"
