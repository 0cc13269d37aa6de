"""Read CSV records in parallel, splitting files across tasks and assigning sequential row numbers.

Spark's CSV source reads each file in a single task when quoted fields may contain line breaks, because a task that
starts mid-file cannot tell whether it is inside quotes. This reader resolves the quote state in a parallel first
pass that collects only *marks*: the few lines that are blank or may open or close a quote. The marks determine the
record boundaries and row numbers in each split. The second pass shuffles only the lines of multiline records;
single-line records stay in their partitions.

File-level windows process one row per split, no more than Spark has already listed to plan the scan.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions import csv_text
from panelcast.functions.expressions import aggregate, literal, project, struct
from panelcast.runtime import files
from panelcast.runtime.workspace import materialize
from panelcast.sources.tables import InputError

# A mark takes about 40 bytes. Above this total, splits are joined to lines with a shuffle instead of a broadcast.
MAX_BROADCAST_MARKS = 2_000_000

_MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"
_IS_BLANK = r"line IN ('', '\r')"
_SPLIT_ID = "xxhash64(file, split_start)"
_FILE_WINDOW = "OVER (PARTITION BY file ORDER BY split_start)"
_SPLIT_WINDOW = "OVER (PARTITION BY file, split_start ORDER BY place)"


def describe_splits(spark: SparkSession, path: str) -> DataFrame:
    """Materialize one metadata row per input split at `path`, including its `file` and that file's `header` record.

    Raises `InputError` with the file name if a file has an unclosed quote.
    """
    if not files.exists(spark, path):
        raise InputError(f"{path} does not exist")
    # Pin the partition count: it defaults to the number of cores, which changes if executors are lost between passes.
    if spark.conf.get(_MIN_PARTITION_NUM_KEY, None) is None:
        spark.conf.set(_MIN_PARTITION_NUM_KEY, spark.sparkContext.defaultParallelism)
    splits = materialize(
        _with_record_offsets(_summarize_split_marks(_read_lines(spark, path))),
        "csv-splits",
    )
    malformed_file, has_multiline_header = splits.selectExpr(
        "min(if(is_unclosed, file, NULL))", f"any({csv_text.opens_quote('header')})"
    ).first()
    if malformed_file:
        raise InputError(f"{malformed_file} has a quote that is never closed")
    if has_multiline_header:
        headers = (
            _assemble_records(splits, path, "file")
            .filter("is_header")
            .selectExpr("file", "record AS header")
        )
        return materialize(
            splits.drop("header").join(headers, "file", "left"), "csv-splits"
        )
    return splits


def read_records(splits: DataFrame, path: str, *split_columns: str) -> DataFrame:
    """Return each data `record` as text, with its `split_columns`. `row_seq` counts from 1 across all files."""
    return (
        _assemble_records(splits, path, *split_columns)
        .filter("NOT is_header")
        .drop("is_header")
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return project(
        spark.read.text(path, lineSep="\n"),
        file="_metadata.file_path",
        split_start="_metadata.file_block_start",
        place="monotonically_increasing_id()",
        line="value",
    )


def _summarize_split_marks(lines: DataFrame) -> DataFrame:
    """Return each split's `marks` and `starts_open` flag, with its file's first line and `is_unclosed` flag."""
    flagged_lines = project(
        lines,
        "*",
        opens=csv_text.opens_quote("line"),
        closes=csv_text.closes_quote("line"),
    )
    splits = aggregate(
        flagged_lines,
        "file",
        "split_start",
        first="min(place)",
        last="max(place)",
        first_line=f"min_by(line, if({_IS_BLANK}, NULL, place))",
        marks=f"sort_array(collect_list(struct(place, opens, closes)) FILTER (WHERE opens OR closes OR {_IS_BLANK}))",
    )
    ends_open_expr = "aggregate(marks, {}, (is_open, mark) -> if(is_open, NOT mark.closes, mark.opens))".format
    flagged_splits = project(
        splits,
        "*",
        opens=ends_open_expr("false"),
        closes=f"NOT {ends_open_expr('true')}",
    )
    full_window = "OVER (PARTITION BY file ORDER BY split_start ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return project(
        _with_quote_state(flagged_splits, _FILE_WINDOW, "false"),
        *("file", "split_start", "first", "last", "marks"),
        starts_open=f"lag(is_open, 1, false) {_FILE_WINDOW}",
        header=_strip_carriage_return(f"first_value(first_line, true) {full_window}"),
        is_unclosed=f"last_value(is_open) {full_window}",
    )


def _with_quote_state(
    transitions: DataFrame, window: str, initial_state: str
) -> DataFrame:
    """Add `is_open`, the quote state after each row. `opens` applies outside quotes and `closes` applies inside them.

    A row with exactly one flag set determines the state, and a row with both toggles it.
    """
    parity_df = project(
        transitions, "*", is_flipped=f"count_if(opens AND closes) {window} % 2 = 1"
    )
    base_state = (
        f"last_value(if(opens != closes, opens != is_flipped, NULL), true) {window}"
    )
    return project(
        parity_df, "*", is_open=f"coalesce({base_state}, {initial_state}) != is_flipped"
    )


def _with_record_offsets(splits: DataFrame) -> DataFrame:
    """Add each mark's quote state and running count of started records (`number`), and each split's `row_seq` offset."""
    # Pad each split with a sentinel blank line at both ends so that every line has a preceding mark.
    start_mark, end_mark = (
        struct(place=position, opens="false", closes="false")
        for position in ("first - 1", "last + 1")
    )
    marks = splits.selectExpr(
        "* EXCEPT (marks)",
        f"inline(concat(array({start_mark}), marks, array({end_mark})))",
    )
    transitions = project(
        _with_quote_state(
            marks.repartition("file", "split_start"), _SPLIT_WINDOW, "starts_open"
        ),
        "*",
        was_open=f"coalesce(lag(is_open) {_SPLIT_WINDOW}, true)",
        n_lines=f"place - lag(place) {_SPLIT_WINDOW} - int(NOT (opens OR closes))",
    )
    counts_df = aggregate(
        project(
            transitions, "*", number=f"sum(if(was_open, 0, n_lines)) {_SPLIT_WINDOW}"
        ),
        *("file", "split_start", "first", "last", "header", "is_unclosed"),
        marks="sort_array(collect_list(struct(place, number, was_open, is_open)))",
        n_records="max(number)",
    )
    window = "OVER (ORDER BY file, split_start)"
    offsets_df = project(
        counts_df,
        "*",
        offset=f"sum(n_records) {window} - n_records - dense_rank() OVER (ORDER BY file)",
    )
    return project(
        offsets_df, "*", header_seq=f"first_value(offset) {_FILE_WINDOW} + 1"
    )


def _assemble_records(splits: DataFrame, path: str, *split_columns: str) -> DataFrame:
    size_exprs = (
        f"coalesce({agg_func}(size(marks)), 0)" for agg_func in ("sum", "max")
    )
    n_marks, max_marks, has_multiline = splits.selectExpr(
        *size_exprs, "any(array_contains(marks.is_open, true))"
    ).first()
    split_metadata = project(
        splits,
        *split_columns,
        "first",
        "last",
        "marks",
        "offset",
        "header_seq",
        split=_SPLIT_ID,
    )
    lines = project(
        _read_lines(splits.sparkSession, path),
        "split_start",
        "place",
        "line",
        split=_SPLIT_ID,
    )
    lines = lines.join(
        split_metadata.hint("broadcast" if n_marks <= MAX_BROADCAST_MARKS else "merge"),
        "split",
        "left",
    )

    # Binary search for the last mark at or before each line, unrolled so Spark compiles it and never copies `marks`.
    error_expr = f"raise_error({literal(f'{path} or the way it is split has changed since it was opened')})"
    lines = project(lines, "*", at=f"if(place BETWEEN first AND last, 0, {error_expr})")
    for step in (2**bit for bit in reversed(range(max_marks.bit_length()))):
        lines = project(
            lines,
            "* EXCEPT (at)",
            at=f"if(get(marks, at + {step}).place <= place, at + {step}, at)",
        )
    record_info = struct(
        row_seq="offset + marks[at].number + if(marks[at].is_open, 0, place - marks[at].place)",
        is_part="marks[at].is_open OR marks[at].was_open AND marks[at].place = place",
    )
    # A generator is evaluated once per row; with plain columns, every filter on them would repeat the search.
    lines = project(
        lines,
        *split_columns,
        "split_start",
        "place",
        "line",
        "header_seq",
        f"inline(array({record_info}))",
    )
    lines = project(lines, "*", is_header="row_seq = header_seq")
    keys = (*split_columns, "row_seq", "is_header")

    records = project(
        lines.filter(f"NOT is_part AND NOT {_IS_BLANK}"), *keys, record="line"
    )
    if has_multiline:
        record_expr = r"array_join(sort_array(collect_list(struct(split_start, place, line))).line, '\n')"
        records = records.unionByName(
            aggregate(lines.filter("is_part"), *keys, record=record_expr)
        )
    return project(records, *keys, record=_strip_carriage_return("record"))


def _strip_carriage_return(text: str) -> str:
    return rf"if(endswith({text}, '\r'), left({text}, length({text}) - 1), {text})"
