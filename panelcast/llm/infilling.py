"""Generate fill-in-the-middle (FIM) training examples for autoregressive models (Bavarian et al., 2022).

Each text is split at two random code points, and the middle is moved after the prefix and suffix. All random values
come from a hash of the seed and document id, so splits are reproducible across task retries and clusters. No shuffle
is required. Texts are split as bytes, using a `CharIndex` to locate the code points.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from panelcast.functions.expressions import literal, project
from panelcast.llm.char_index import CharIndex
from panelcast.llm.groups import unpack
from panelcast.llm.words import (
    TEXT_EXPR,
    split_bytes,
    get_bytes_and_offsets,
    iter_slices,
)

_PARTS = ("prefix", "middle", "suffix")
_SIZE_COLUMNS = (
    "n_chars",
    "prefix_chars",
    "middle_chars",
    "prefix_bytes",
    "middle_bytes",
)
_SPLIT_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _PARTS),
        *(f"{name} long" for name in _SIZE_COLUMNS),
    ]
)


@dataclass(frozen=True)
class InfillingConfig:
    """Sentinel tokens, the percentage of texts to transform, and the percentage of those that put the suffix first."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"
    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1

    def __post_init__(self):
        # Overlapping sentinels could match across a part boundary, making the original text unrecoverable.
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(self.sentinels, repeat=2)
            for n in range(1, len(b))
        )
        if has_overlap or any(a in b for a, b in permutations(self.sentinels, 2)):
            raise ValueError(
                f"The sentinels {self.sentinels} must neither contain nor overlap each other"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinel tokens."""
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Replace `text` with the FIM-transformed `output`, and add `form`, `n_chars` and the part sizes.

    `form` is the part order (`psm` or `spm`), or `plain` if the text is unchanged because it was not sampled,
    is null or empty, contains a sentinel, or has a null `doc_id`. `prefix_chars`, `middle_chars`, `prefix_bytes`
    and `middle_bytes` are null for `plain` rows. Any part may be empty, e.g. when the split points coincide.

    Invalid UTF-8 is replaced with U+FFFD before splitting, and texts are not truncated. Duplicate rows give duplicate
    results, and empty input returns no rows. Other columns are preserved unless an added column has the same name.
    """
    digest = f"sha2(concat('{config.seed}:', doc_id), 256)"
    first, second, sample_draw, order_draw = (
        f"bigint(conv(substr(digest, {8 * k + 1}, 8), 16, 10))" for k in range(4)
    )
    skip_conditions = [
        "text = ''",
        "digest IS NULL",
        *(f"contains(text, {literal(token)})" for token in config.sentinels),
    ]
    form_expr = (
        f"CASE WHEN {' OR '.join(skip_conditions)} OR {sample_draw} % 100 >= {config.percent} THEN 'plain' "
        f"WHEN {order_draw} % 100 < {config.suffix_first_percent} THEN 'spm' ELSE 'psm' END"
    )
    with_form = project(
        project(
            docs, original="struct(* EXCEPT (text))", text=TEXT_EXPR, digest=digest
        ),
        "*",
        form=form_expr,
    )
    draws = (expr(f"coalesce({draw}, 0)") for draw in (first, second))
    with_parts = with_form.select(
        "original",
        "form",
        arrow_udf(_split_texts, _SPLIT_SCHEMA)(col("text"), *draws).alias("cut"),
    )

    prefix, middle, suffix = (
        f"{literal(getattr(config, part))}, cut.{part}" for part in _PARTS
    )
    output_expr = (
        f"CASE form WHEN 'psm' THEN concat({prefix}, {suffix}, {middle}) "
        f"WHEN 'spm' THEN concat({suffix}, {prefix}, {middle}) ELSE concat(cut.prefix, cut.middle, cut.suffix) END"
    )
    size_exprs = {
        name: f"if(form = 'plain', NULL, cut.{name})" for name in _SIZE_COLUMNS[1:]
    }
    return unpack(
        project(
            with_parts,
            "original",
            "form",
            "cut.n_chars",
            **size_exprs,
            output=output_expr,
        )
    )


def restore_text(
    examples: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Reconstruct the original `text` from `output` and `form`, replacing any existing `text` column."""
    prefix, suffix, middle = map(literal, config.sentinels)
    before_middle = f"substring_index(output, {middle}, 1)"
    parts = (
        f"substring_index(substring_index({before_middle}, {prefix}, -1), {suffix}, 1)",
        f"substring_index(output, {middle}, -1)",
        f"substring_index(substring_index({before_middle}, {suffix}, -1), {prefix}, 1)",
    )
    return examples.withColumn(
        "text", expr(f"if(form = 'plain', output, concat({', '.join(parts)}))")
    )


def _split_texts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    draws = np.stack([first.to_numpy(), second.to_numpy()])
    return pa.concat_arrays(
        [
            _split_text_slice(texts[row_slice], draws[:, row_slice])
            for row_slice in iter_slices(texts)
        ]
    )


def _split_text_slice(texts: pa.Array, draws: np.ndarray) -> pa.Array:
    """Split each text and return its parts and their sizes. The texts share a buffer, so one index covers them all."""
    data, offsets = get_bytes_and_offsets(texts)
    index = CharIndex.of(data)
    char_offsets = index.to_chars(offsets)
    n_chars = np.diff(char_offsets)
    split_points = np.sort(draws % (n_chars + 1), axis=0)
    part_offsets = np.vstack(
        [offsets[:-1], index.to_bytes(char_offsets[:-1] + split_points)]
    )
    segments = split_bytes(data, np.append(part_offsets.T, len(data))).view(
        pa.large_string()
    )
    parts = (segments[i :: len(_PARTS)].cast(pa.string()) for i in range(len(_PARTS)))
    sizes = (
        n_chars,
        split_points[0],
        split_points[1] - split_points[0],
        *np.diff(part_offsets, axis=0),
    )
    return pa.StructArray.from_arrays([*parts, *sizes], [*_PARTS, *_SIZE_COLUMNS])
