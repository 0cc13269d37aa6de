"""Tests for line and passage deduplication, using brute-force references and exact offset round trips."""

import random

import pytest

from panelcast.llm import queries
from panelcast.llm.repeats import MAX_GAP_WORDS, DedupConfig, remove_duplicate_spans
from panelcast.runtime.session import setting
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    make_partitioned_table,
    with_conflicting_columns,
    words,
)
from tests.support import to_records


def _remove_spans(text: str, spans: list[dict]) -> str:
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize(("kind", "separator"), [("line", "\n"), ("paragraph", "\n\n")])
def test_keeps_first_occurrence_of_each_unit(spark, kind, separator):
    rng = random.Random(1)
    pool = [
        generate_text(rng.choice([1, 9, 20]), seed).replace(". ", f".{separator[1:]} ")
        for seed in range(120)
    ]
    corpus = [rng.choices(pool, k=rng.randint(1, 8)) for _ in range(60)]
    seen, expected = set(), []
    for units in corpus:
        unique_units = []
        for unit in units:
            if unit not in seen:
                unique_units.append(unit)
            seen.add(unit)
        expected.append(separator.join(unique_units))
    docs_df = make_partitioned_table(spark, enumerate(map(separator.join, corpus)))
    actual = collect_by_key(
        remove_duplicate_spans(
            docs_df, DedupConfig(kind, min_chars=20, sentence_runs=False)
        )
    )
    assert [actual[doc_id]["text"] for doc_id in range(60)] == expected


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_deduplicates_short_lines(spark, batch_rows):
    # The boilerplate is synthetic test data.
    unique_lines = [
        f"{generate_text(7, seed)} Share this. {generate_text(7, 100 + seed)}"
        for seed in range(30)
    ]
    texts = [*(f"Home\n{line}\nShare this." for line in unique_lines), "ok\nOK!!!!"]
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        actual = collect_by_key(
            remove_duplicate_spans(make_partitioned_table(spark, enumerate(texts)))
        )
    assert [actual[doc_id]["text"] for doc_id in range(31)] == [
        texts[0],
        *unique_lines[1:],
        "ok",
    ]


def test_lines_with_different_numbers_are_not_duplicates(spark):
    lines = ["Dose: 1.5 mg", "Dose: 15 mg", "Dose: -15 mg", "Dose: 1/5 mg"]
    assert remove_duplicate_spans(
        make_partitioned_table(spark, [(1, "\n".join([*lines, "dose 15 mg."]))])
    ).first().text == "\n".join(lines)


def test_sentence_runs_remove_only_duplicates_and_cover_all_long_duplicates(spark):
    rng = random.Random(2)
    corpus = [
        [
            generate_text(7, base_seed + k)
            for base_seed in rng.choices(range(150), k=3)
            for k in range(5)
        ]
        for _ in range(20)
    ]
    actual = collect_by_key(
        remove_duplicate_spans(
            make_partitioned_table(spark, enumerate(map(" ".join, corpus)))
        )
    )
    for doc_id, sentences in enumerate(corpus):
        text, removed_spans = " ".join(sentences), actual[doc_id]["removed"]
        for index, sentence in enumerate(sentences):
            start = sum(len(previous) + 1 for previous in sentences[:index])
            preceding_text = "\n".join([*map(" ".join, corpus[:doc_id]), text[:start]])
            is_removed = any(
                span["start"] <= start < span["end"] for span in removed_spans
            )
            is_long_duplicate = (
                index + 4 <= len(sentences)
                and " ".join(sentences[index : index + 4]) in preceding_text
            )
            assert is_long_duplicate <= is_removed <= (sentence in preceding_text)


def test_handles_copied_passages_formatting_variants_and_edge_cases(spark):
    passage = generate_text(51, 1)
    line = generate_text(30, 2)
    unique_line = generate_text(40, 3)
    long_text = generate_text(400_000, 4)
    cases = [
        (1, f"one 😀 {passage} two\n{line}", None),
        (2, f"tré 😀 {passage} four", "tré 😀 four"),
        (
            3,
            f"Before\r\n  {line.upper().replace('.', ' !')}\r\nAfter",
            "Before\r\n  After",
        ),
        *[(4, f"{unique_line}\n{unique_line}", unique_line)] * 2,
        (5, line, ""),
        (6, f"{long_text}\n{line}", long_text),
        (None, line, None),
        *[
            (doc_id, text, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
        ],
        *zip(
            range(20, 26),
            EDGE_CASE_TEXTS,
            [None, None, None, "", "", None],
            strict=True,
        ),
    ]
    docs_df = with_conflicting_columns(
        make_partitioned_table(spark, [case[:2] for case in cases]),
        "removed text_hash original digest",
    )
    actual = to_records(remove_duplicate_spans(docs_df))
    assert len(actual) == len(cases) and {row["text_hash"] for row in actual} == {
        "mine"
    }
    rows_by_id = {row["doc_id"]: row for row in actual}
    for doc_id, text, expected_text in cases:
        row = rows_by_id[doc_id]
        assert (
            row["text"]
            == (text if expected_text is None else expected_text)
            == _remove_spans(text, row["removed"])
        )


def test_deduplicates_unpunctuated_passages_and_preserves_surrounding_text(spark):
    passages = [words(51, seed) for seed in range(20)]
    parts = [
        (words(30, 100 + doc_id), passages[doc_id % 20], words(30, 200 + doc_id))
        for doc_id in range(60)
    ]
    texts = [" ".join(prefix + passage + suffix) for prefix, passage, suffix in parts]
    actual = collect_by_key(
        remove_duplicate_spans(make_partitioned_table(spark, enumerate(texts)))
    )
    assert [actual[doc_id]["text"] for doc_id in range(20)] == texts[:20]
    for doc_id, (prefix, _, suffix) in enumerate(parts[20:], start=20):
        remaining_words = actual[doc_id]["text"].split()
        assert (
            remaining_words[:30] == prefix
            and remaining_words[-30:] == suffix
            and len(remaining_words) < 60 + 2 * MAX_GAP_WORDS
        )


def test_single_repeated_word_keeps_first_unit(spark):
    actual = collect_by_key(
        remove_duplicate_spans(
            make_partitioned_table(
                spark, [(1, "echo " * 5_000), (2, "Own words " + "echo " * 60)]
            )
        )
    )
    assert actual[1]["text"].split() == ["echo"] * 21 and actual[2]["text"].split() == [
        "Own",
        "words",
    ]


def test_deduplicated_documents_share_no_passage_over_fifty_words(spark, larger_dir):
    seen = set()
    for row in to_records(queries.deduplicated_texts(spark, larger_dir)):
        remaining_words = row["text"].split()
        passage_hashes = {
            hash(tuple(remaining_words[start : start + 51]))
            for start in range(len(remaining_words) - 50)
        }
        assert seen.isdisjoint(passage_hashes), row["doc_id"]
        seen |= passage_hashes


def test_offsets_refer_to_original_text(spark, sample_dir):
    originals = collect_by_key(queries.table(spark, sample_dir, "documents"))
    actual = collect_by_key(queries.deduplicated_texts(spark, sample_dir))
    assert all(
        _remove_spans(row["text"], actual[doc_id]["removed"]) == actual[doc_id]["text"]
        for doc_id, row in originals.items()
    )
    long_lines = [
        line
        for row in actual.values()
        for line in row["text"].split("\n")
        if len(line) > 300
    ]
    assert len(long_lines) == len(set(long_lines)) and any(
        row["n_removed_chars"] for row in actual.values()
    )


def test_empty_table(spark):
    assert to_records(remove_duplicate_spans(make_partitioned_table(spark, []))) == []


@pytest.mark.parametrize("batch_rows", ["1", "100"])
def test_self_overlapping_unit_deduplication_is_independent_of_batch_size(
    spark, batch_rows
):
    docs_df = make_partitioned_table(
        spark, [(1, "Buy it now. " * 12), (2, "Buy it now. " * 18)]
    ).coalesce(1)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows):
        actual = collect_by_key(remove_duplicate_spans(docs_df))
    assert actual[1]["removed"] == [] and actual[2]["text"].strip() == ""
