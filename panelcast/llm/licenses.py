"""License notice detection using an exact set-similarity join of text blocks and templates, in DataFrame operations.

Tokens are word bigrams. Blocks overlap by half and are four times the length of the longest template, so any
notice fits in one block, even if it is line-wrapped or has extra words inserted. A block matches a template if it
contains enough of the template's tokens within a window of twice that template's length. Tokens are ordered by
corpus frequency, and only blocks that pass the prefix, length and positional filters are verified.
"""

import re
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from panelcast.functions.expressions import (
    aggregate,
    array,
    literal,
    project,
    explode_records,
)
from panelcast.runtime.workspace import materialize

# Words are delimited by non-alphanumeric ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "n_words"]


class Template(NamedTuple):
    """A phrase of at least two words that identifies the license `label`."""

    label: str
    text: str


# Standard phrases for three common licenses.
BASE_PHRASES = (
    Template("mit", "under the MIT license"),
    Template("apache-2", "Apache License, Version 2"),
    Template("cc-by-nc", "CC BY-NC"),
)

# Additional license names and identifiers, plus distinctive sentences from the best-known license texts.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2"),
    Template("apache-2", "apache.org/licenses/LICENSE-2"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl", "GNU General Public License"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    Template("mpl", "Mozilla Public License"),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    min_percent: int = 80,
) -> DataFrame:
    """Return `doc_id`, `n_words`, sorted `labels`, `score` (the maximum containment) and `matches` per document.

    Each match has the `template` index, its `label`, the block's word offset `block_start`, and `containment`: the
    fraction of template tokens found within the window, at least `min_percent` percent. `places` lists the word
    offsets of exact occurrences of the template; each occurrence is reported in only one match.

    Only A to Z are lowercased. Null and empty texts have no words, no matches and a score of 0. Rows are
    deduplicated on `doc_id` and `text`, with a null id treated like any other id. Other columns are ignored.
    Texts are never truncated, and empty input returns no rows.
    """
    bigrams = [
        list(pairwise(re.findall(_WORD, _lower_ascii(template.text))))
        for template in templates
    ]
    if not (bigrams and all(bigrams) and 0 < min_percent <= 100):
        raise ValueError(
            "Give templates of at least two words, and a min_percent from 1 to 100"
        )
    vocabulary = {
        pair: token
        for token, pair in enumerate(
            sorted({pair for pairs in bigrams for pair in pairs})
        )
    }
    stride = 2 * (max(map(len, bigrams)) + 1)

    hits = materialize(_token_hits(docs, vocabulary), "license-tokens")
    frequencies = dict(
        hits.filter("token IS NOT NULL").groupBy("token").count().collect()
    )
    by_frequency = sorted(
        vocabulary, key=lambda pair: (frequencies.get(vocabulary[pair], 0), pair)
    )
    ranks = {pair: rank for rank, pair in enumerate(by_frequency)}
    prefixes = [
        entry
        for index, (template, pairs) in enumerate(zip(templates, bigrams, strict=True))
        for entry in _prefix_entries(
            index, template.label, [ranks[pair] for pair in pairs], min_percent
        )
    ]
    blocks = _group_hits_into_blocks(hits, [ranks[pair] for pair in vocabulary], stride)
    matches = _match_templates(
        blocks, docs.sparkSession.range(1).selectExpr(explode_records(prefixes)), stride
    )

    matches_by_doc = aggregate(
        hits.filter("position = 0")
        .select(*_DOCUMENT_COLUMNS)
        .unionByName(matches, allowMissingColumns=True),
        *_DOCUMENT_COLUMNS,
        matches="sort_array(collect_list(match))",
    )
    return project(
        matches_by_doc,
        "doc_id",
        "n_words",
        labels="sort_array(array_distinct(matches.label))",
        score="coalesce(array_max(matches.containment), 0)",
        matches="matches",
    )


def _lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def _token_hits(docs: DataFrame, vocabulary: dict[tuple[str, str], int]) -> DataFrame:
    """Return the positions of template tokens, since only they affect containment. Position 0 is always included."""
    lowered = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    words = project(
        docs,
        "doc_id",
        text_hash="xxhash64(text)",
        words=f"regexp_extract_all({lowered}, r'{_WORD}', 0)",
    )
    bigrams = words.selectExpr(
        "doc_id",
        "text_hash",
        "bigint(size(words)) AS n_words",
        "posexplode_outer(arrays_zip(words, slice(words, 2, size(words)))) AS (position, pair)",
    )
    entries = (
        {"word": literal(a), "next": literal(b), "token": str(token)}
        for (a, b), token in vocabulary.items()
    )
    token_lookup = broadcast(
        docs.sparkSession.range(1).selectExpr(explode_records(entries))
    )
    joined = bigrams.join(
        token_lookup, expr("pair.words = word AND pair.`1` = next"), "left"
    )
    hits = project(
        joined, *_DOCUMENT_COLUMNS, "token", position="coalesce(position, 0)"
    )
    return hits.filter("token IS NOT NULL OR position = 0")


def _prefix_entries(
    template_index: int, label: str, token_ranks: list[int], min_percent: int
) -> list[dict[str, str]]:
    """Build a record per prefix token: the template's rarest tokens, of which any matching block must contain one."""
    tokens = sorted(set(token_ranks))
    min_overlap = -(-len(tokens) * min_percent // 100)
    template_fields = {
        "template": str(template_index),
        "label": literal(label),
        "wording": array(map(str, token_ranks)),
        "wanted": array(map(str, tokens)),
        "n_needed": str(min_overlap),
    }
    prefix = enumerate(tokens[: len(tokens) - min_overlap + 1])
    return [
        {"rank": str(rank), "n_skipped": str(n_skipped), **template_fields}
        for n_skipped, rank in prefix
    ]


def _group_hits_into_blocks(
    hits: DataFrame, ranks: list[int], stride: int
) -> DataFrame:
    """Group `hits` into overlapping blocks of `2 * stride` words, with their sorted distinct ranks as `held`."""
    start = f"position - position % {stride}"
    ranked = project(
        hits.filter("token IS NOT NULL"),
        *_DOCUMENT_COLUMNS,
        "position",
        rank=f"{array(map(str, ranks))}[token]",
        block_start=f"explode(array({start}, {start} - {stride}))",
    )
    blocks = aggregate(
        ranked.filter("block_start >= 0"),
        *_DOCUMENT_COLUMNS,
        "block_start",
        hits="map_from_entries(collect_set(struct(position, rank)))",
    )
    return project(blocks, "*", held="sort_array(array_distinct(map_values(hits)))")


def _match_templates(blocks: DataFrame, prefixes: DataFrame, stride: int) -> DataFrame:
    joined = blocks.selectExpr("*", "posexplode(held) AS (n_passed, rank)").join(
        broadcast(prefixes), "rank"
    )
    length_filter = "size(held) >= n_needed"
    positional_filter = (
        "least(size(held) - n_passed, size(wanted) - n_skipped) >= n_needed"
    )
    is_first_shared_token = "NOT arrays_overlap(held, slice(wanted, 1, n_skipped))"
    candidates = joined.filter(
        f"{length_filter} AND {positional_filter} AND {is_first_shared_token}"
    )
    window_tokens = "map_values(map_filter(hits, (place, _) -> place BETWEEN first AND first + 2 * size(wording)))"
    max_overlap = f"array_max(transform(map_keys(hits), first -> size(array_intersect({window_tokens}, wanted))))"
    verified = project(candidates, "*", n_common=max_overlap).filter(
        "n_common >= n_needed"
    )
    is_exact_match = "transform(wording, (_, step) -> try_element_at(hits, place + step)) <=> wording"
    offsets = f"sort_array(filter(map_keys(hits), place -> place < block_start + {stride} AND {is_exact_match}))"
    match = f"struct(block_start, template, label, n_common / size(wanted) AS containment, {offsets} AS places)"
    return project(verified, *_DOCUMENT_COLUMNS, match=match)
