"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader applies one column order to all files and alters line breaks inside quotes. The exports
have a different column order in each file and their content must be preserved, so they are parsed here.
"""

from panelcast.functions.expressions import literal

_QUOTED = r'(?:"[^"]*+")++'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"
_REST_OF_QUOTED = r'(?:[^"]++|"")*+"'
_COMPLETE_FIELD = rf'(?:"{_REST_OF_QUOTED}|(?!"))[^,]*+'
_COMPLETE_LINE = rf"\A{_COMPLETE_FIELD}(?:,{_COMPLETE_FIELD})*+\z"
_CLOSING_LINE = rf"\A{_REST_OF_QUOTED}(?:\r|(?:,{_COMPLETE_FIELD})*+)\z"
_BYTE_ORDER_MARK = "\ufeff"


def strip_byte_order_mark(text: str) -> str:
    """Remove a leading byte-order mark from `text`."""
    return f"if(startswith({text}, {literal(_BYTE_ORDER_MARK)}), substr({text}, 2), {text})"


def split_records(text: str) -> str:
    """Split a file's text into records, preserving order and skipping empty lines."""
    return f"regexp_extract_all({strip_byte_order_mark(text)}, {literal(_RECORD)}, 0)"


def extract_first_record(text: str) -> str:
    """Extract the first record from a file's text, or an empty string if there is none."""
    return f"coalesce(regexp_extract({strip_byte_order_mark(text)}, {literal(_RECORD)}, 0), '')"


def opens_quote(line: str) -> str:
    """Check whether a record's first line ends inside a quoted field. A mid-field quote is treated as literal text."""
    return f"""(contains({line}, '"') AND NOT {line} RLIKE {literal(_COMPLETE_LINE)})"""


def closes_quote(line: str) -> str:
    """Check whether a line that starts inside a quoted field completes its record."""
    return f"""(contains({line}, '"') AND {line} RLIKE {literal(_CLOSING_LINE)})"""


def split_raw_fields(record: str) -> str:
    """Split a record into fields without unquoting them."""
    quoted_split = (
        f"regexp_extract_all(concat(',', {record}), {literal(_FIELD_AFTER_COMMA)}, 1)"
    )
    return f"""if(contains({record}, '"'), {quoted_split}, split({record}, ','))"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a raw field. Empty fields, quoted or not, become null."""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN startswith({field}, '"') THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
        ELSE {field}
    END"""
