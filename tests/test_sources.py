"""Tests for reading and writing CSV and Parquet. The swipes and their fuzzed text are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from panelcast.settings import EXPORT_HEADERS
from panelcast.sources import schemas, tables
from tests.support import assert_same_rows, make_table

FIELDS = list(EXPORT_HEADERS)


def generate_fuzzed_rows(n_rows: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    tokens = ["a", "ệ", " ", ",", '"', "\\", "\n", "\r\n", "\n\n", "x" * 30]

    def generate_text() -> str | None:
        return "".join(rng.choices(tokens, k=rng.randint(0, 3))) or None

    return [{name: generate_text() for name in FIELDS} for _ in range(n_rows)]


def to_csv_text(
    rows: list[dict], columns: list[str], line_terminator: str = "\r\n"
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_terminator)
    writer.writerow(EXPORT_HEADERS[name] for name in columns)
    writer.writerows([row[name] for name in columns] for row in rows)
    return buffer.getvalue()


def to_raw_log_rows(rows: list[dict]) -> list[dict]:
    return [
        {"row_seq": row_seq, "export_date": None, **row}
        for row_seq, row in enumerate(rows, start=1)
    ]


def test_written_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    rows = generate_fuzzed_rows(100, seed=5)
    path = f"{tmp_path}/rows.csv"
    assert_same_rows(
        tables.write_table(make_table(spark, rows, schemas.LOG_FIELDS), path), rows
    )
    assert_same_rows(tables.read_table(spark, path, schemas.LOG_FIELDS), rows)
    parsed_rows = []
    for part in Path(path).glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as file:
            parsed_rows += [
                {name: text or None for name, text in row.items()}
                for row in csv.DictReader(file)
            ]
    assert_same_rows(parsed_rows, rows)


def test_fingerprint_detects_edit_with_same_file_size(spark, tmp_path):
    (tmp_path / "log.csv").write_text("44000")
    original_fingerprint = tables.fingerprint_files(spark, str(tmp_path))
    assert tables.fingerprint_files(spark, str(tmp_path)) == original_fingerprint
    (tmp_path / "log.csv").write_text("70000")
    assert tables.fingerprint_files(spark, str(tmp_path)) != original_fingerprint
