"""Build training text from chat logs that snapshot the whole conversation after every exchange.

The input has columns `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn`, nulls first, with ties
broken by a hash of role and text; turn numbers only affect ordering. Duplicate rows count once, null `text` becomes
empty, null `role` becomes `unknown`, and rows with a null `conv_id` are dropped. Extra columns are ignored.

Conversations are hashed in ranges of turn numbers and rendered in parts, so a very long one cannot overload a task.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, literal, project, struct
from panelcast.runtime.workspace import materialize

TURNS_PER_PART = 4096

# The 128-bit rolling hash is stored as two 64-bit columns.
_HASH_COLUMNS = ["upper_hash", "lower_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around each turn's role and text, and the role whose turns the model is trained on.

    Any `markers` found in a role or text are escaped by inserting a space after their first character. This
    prevents injected special tokens from ending a turn or starting a new one.
    """

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    markers: tuple[str, ...] = ("<|im_start|>", "<|im_end|>")


def deduplicate_conversations(turns: DataFrame) -> DataFrame:
    """Return the `conv_id` of each conversation that is not a prefix of a longer one.

    For identical conversations, keep the smallest ID and report their count in `n_copies`.
    """
    return _drop_prefix_conversations(_rolling_hashes(turns))


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render deduplicated conversations as `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`.

    The spans hold the `start` and `end` code point offsets of the trained role's messages. Each conversation is
    split into rows of at most `TURNS_PER_PART` turns, with `part` numbered from 0. Text is never truncated. Empty
    input returns no rows.
    """

    def escape_markers(column: str) -> str:
        replacements = (
            f"{literal(marker)}, {literal(f'{marker[0]} {marker[1:]}')}"
            for marker in template.markers
        )
        return reduce("replace({}, {})".format, replacements, column)

    hashes_df = _rolling_hashes(turns)
    # Few turns fall beyond part 0. Materialize them so Spark knows they can be broadcast, avoiding a text shuffle.
    overflow_df = project(
        hashes_df, "conv_id", "place", part=f"(position - 1) div {TURNS_PER_PART}"
    ).filter("part > 0")
    assigned_df = (
        _clean_turns(turns)
        .join(materialize(overflow_df, "later-turns"), ["conv_id", "place"], "left")
        .fillna(0, "part")
    )
    turn_expr = struct(
        place="place",
        opening=f"concat({literal(template.before_role)}, {escape_markers('role')}, {literal(template.after_role)})",
        body=f"concat({escape_markers('text')}, {literal(template.after_text)})",
        trained=f"role = {literal(template.trained_role)}",
    )
    parts_df = aggregate(
        assigned_df, "conv_id", "part", pieces=f"sort_array(collect_set({turn_expr}))"
    )
    part_starts_df = hashes_df.filter(f"(position - 1) % {TURNS_PER_PART} = 0")
    deduped_df = project(
        part_starts_df, "conv_id", part=f"(position - 1) div {TURNS_PER_PART}"
    ).join(_drop_prefix_conversations(hashes_df), "conv_id")
    start_expr = "seen.size + length(piece.opening)"
    end_expr = f"{start_expr} + length(piece.body)"
    initial_state = struct(
        size="0L", spans="CAST(array() AS array<struct<start: bigint, end: bigint>>)"
    )
    spans_expr = f"if(piece.trained, array_append(seen.spans, {struct(start=start_expr, end=end_expr)}), seen.spans)"
    next_state = struct(size=end_expr, spans=spans_expr)
    return project(
        parts_df.join(deduped_df, ["conv_id", "part"]),
        "conv_id",
        "part",
        n_turns="size(pieces)",
        n_copies="n_copies",
        text="array_join(transform(pieces, piece -> concat(piece.opening, piece.body)), '')",
        trained_spans=f"aggregate(pieces, {initial_state}, (seen, piece) -> {next_state}, seen -> seen.spans)",
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    """Drop turns with a null `conv_id`, fill null roles and text, and add the `place` sort key."""
    filled_df = project(
        turns.filter("conv_id IS NOT NULL"),
        "conv_id",
        "turn",
        role="coalesce(role, 'unknown')",
        text="coalesce(text, '')",
    )
    return project(
        filled_df,
        "*",
        place=struct(turn="turn", content="md5(concat(length(role), ':', role, text))"),
    )


def _drop_prefix_conversations(hashes: DataFrame) -> DataFrame:
    conversations_df = aggregate(
        hashes.filter("is_last"),
        *_HASH_COLUMNS,
        conv_id="min(conv_id)",
        n_copies="count(*)",
    )
    prefixes_df = hashes.filter("NOT is_last").select(*_HASH_COLUMNS).distinct()
    return conversations_df.join(prefixes_df, _HASH_COLUMNS, "left_anti").select(
        "conv_id", "n_copies"
    )


def _rolling_hashes(turns: DataFrame) -> DataFrame:
    """Materialize one row per turn with its 1-based `position`, conversation prefix hash and `is_last` flag.

    The prefix hash is the XOR of per-turn hashes of position and content, so ranges can be hashed independently
    and then combined.
    """
    bucketed_df = project(
        _clean_turns(turns),
        "conv_id",
        "place",
        span=f"coalesce(turn div {TURNS_PER_PART}, {-(2**63)}L)",
    )
    numbered_df = _with_running_totals(
        bucketed_df.distinct(), "sum", "+", position="1L"
    )
    hash_exprs = {
        column: f"xxhash64({literal(column)}, position, place.content)"
        for column in _HASH_COLUMNS
    }
    return materialize(
        _with_running_totals(numbered_df.drop("is_last"), "bit_xor", "^", **hash_exprs),
        "turn-hashes",
    )


def _with_running_totals(
    turns: DataFrame, total: str, merge_op: str, **values: str
) -> DataFrame:
    """Add per-conversation running totals and `is_last`. Each window partition holds one span or one row per span."""
    span_spec = "PARTITION BY conv_id ORDER BY span"
    turn_window = "OVER (PARTITION BY conv_id, span ORDER BY place)"
    preceding_window = (
        f"OVER ({span_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    offsets_df = project(
        aggregate(
            turns,
            "conv_id",
            "span",
            **{name: f"{total}({value})" for name, value in values.items()},
        ),
        "conv_id",
        "span",
        is_last_span=f"lead(span) OVER ({span_spec}) IS NULL",
        earlier=struct(
            **{
                name: f"coalesce({total}({name}) {preceding_window}, 0)"
                for name in values
            }
        ),
    )
    running_totals = {
        name: f"{total}({value}) {turn_window} {merge_op} earlier.{name}"
        for name, value in values.items()
    }
    is_last = f"is_last_span AND lead(span) {turn_window} IS NULL"
    return project(
        turns.join(offsets_df, ["conv_id", "span"]),
        *turns.columns,
        **running_totals,
        is_last=is_last,
    )
