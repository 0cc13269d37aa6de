"""Wrapper induction for a site's pages using union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

An expression is a sequence of terms. A term is a text slot, an element containing a sequence, or a group of terms,
and may be optional, repeated or both. Aligning two expressions produces one that matches the pages of both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from typing import Any

from panelcast.llm.html_tokens import ARTICLE_TAGS, TextBlock, Tag

SLOT = Tag("#text")
_GROUP_TAG_NAME = "#group"

# Tree height is capped because expressions are processed recursively. At the first limit, plain elements are
# unwrapped and their children keep their structure. At the second, the contents of boilerplate and article
# elements are flattened into a single text slot.
_MAX_PLAIN_HEIGHT, _MAX_HEIGHT = 100, 150


@dataclass(eq=False)
class Term:
    """A node in an expression tree. Slots carry `content`, which is combined with `+=` when two slots are aligned."""

    tag: Tag
    terms: list["Term"] = field(default_factory=list)
    content: Any = None
    optional: bool = False
    repeated: bool = False

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in document order."""
        stack = [self]
        while stack:
            term = stack.pop()
            yield term
            stack += reversed(term.terms)

    def slots(self) -> list["Term"]:
        """Return the text slots in document order."""
        return [term for term in self.walk() if term.tag == SLOT]

    def __str__(self) -> str:
        text = "".join(map(str, self.terms))
        if self.tag == SLOT:
            text = SLOT.name
        elif self.tag.name != _GROUP_TAG_NAME:
            text = f"<{' '.join(filter(None, self.tag[:2]))}>{text}</{self.tag.name}>"
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({text}){quantifier}" if quantifier else text


def build_page_expression(
    tokens: Iterable[Tag | TextBlock | None],
) -> tuple[Term, list[TextBlock]]:
    """Return a page's expression, with repeats collapsed, and its text blocks. Each slot lists its block indices."""
    stack = [Term(Tag("html"))]
    heights = [0]
    blocks = []
    for token in tokens:
        if isinstance(token, Tag):
            stack.append(Term(token))
            heights.append(0)
        elif token is not None:
            _append_sibling(stack[-1].terms, Term(SLOT, content=[len(blocks)]))
            blocks.append(token)
        else:
            terms, height = _close_element(stack.pop(), heights.pop())
            heights[-1] = max(heights[-1], height)
            for term in terms:
                _append_sibling(stack[-1].terms, term)
    return _collapse_repeated_groups(stack[0]), blocks


def align(wrapper: Term, sample: Term) -> Term:
    """Generalize `wrapper` in place to also match `sample`, which must have the same tag and must not be reused.

    A tag mismatch is first tried as another occurrence of a repeated group, and is otherwise marked optional.
    """
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    if wrapper.tag == SLOT:
        wrapper.content += sample.content
        return wrapper
    merged = []
    for wrapper_term, sample_term in _align_by_tag(wrapper.terms, sample.terms):
        term = (
            align(wrapper_term, sample_term)
            if wrapper_term and sample_term
            else wrapper_term or sample_term
        )
        term.optional |= not (wrapper_term and sample_term)
        merged.append(term)
    wrapper.terms = merged
    return wrapper


def find_matching_terms(wrapper: Term, sample: Term) -> Iterator[tuple[Term, Term]]:
    """Yield the pairs of terms that `align` would merge, without modifying `wrapper` or `sample`."""
    yield wrapper, sample
    for wrapper_term, sample_term in _align_by_tag(wrapper.terms, sample.terms):
        if wrapper_term and sample_term:
            yield from find_matching_terms(wrapper_term, sample_term)


def _close_element(element: Term, height: int) -> tuple[list[Term], int]:
    """Close an element containing `height` nested levels. Return the terms to add to its parent and their height."""
    is_semantic = element.tag.is_furniture or element.tag.name in ARTICLE_TAGS
    if not element.terms or height >= _MAX_PLAIN_HEIGHT and not is_semantic:
        return element.terms, height
    if height >= _MAX_HEIGHT:
        element.terms, height = [
            Term(
                SLOT,
                content=[index for slot in element.slots() for index in slot.content],
            )
        ], 0
    return [_collapse_repeated_groups(element)], height + 1


def _get_tags(terms: list[Term]) -> list[Tag]:
    return [term.tag for term in terms]


def _make_group(terms: list[Term]) -> Term:
    return (
        terms[0]
        if len(terms) == 1
        else Term(Tag(_GROUP_TAG_NAME, repr(list(map(tuple, _get_tags(terms))))), terms)
    )


def _collapse_repeated_groups(element: Term) -> Term:
    """Collapse repeated sibling sequences in a closed element. Single-term repeats must already be collapsed."""
    if len(set(_get_tags(element.terms))) < len(element.terms) - 1:
        siblings, element.terms = element.terms, []
        for term in siblings:
            _append_sibling(element.terms, term, len(siblings) // 2)
    return element


def _append_sibling(terms: list[Term], term: Term, max_period: int = 1) -> None:
    """Append a sibling. If the trailing siblings repeat the preceding ones, collapse them into one repeated term."""
    terms.append(term)
    for period in range(1, min(max_period + 1, len(terms))):
        previous = terms[-period - 1]
        tail = slice(-period, None)
        if (
            previous.tag.name == _GROUP_TAG_NAME
            and len(previous.terms) == period
            and _get_tags(previous.terms) == _get_tags(terms[tail])
        ):
            terms[-period - 1 :] = [align(previous, _make_group(terms[tail]))]
            return
        if previous.tag == term.tag and _get_tags(
            terms[-2 * period : -period]
        ) == _get_tags(terms[tail]):
            terms[-2 * period :] = [
                align(
                    _make_group(terms[-2 * period : -period]), _make_group(terms[tail])
                )
            ]
            terms[-1].repeated = True
            return


def _regroup_terms(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    """Return a copy of `terms` in which each sequence that matches a group in `other_terms` is also grouped."""
    terms = list(terms)
    for group_tags in {
        other.tag: _get_tags(other.terms)
        for other in other_terms
        if other.tag.name == _GROUP_TAG_NAME
    }.values():
        for start in range(len(terms) - len(group_tags), -1, -1):
            if _get_tags(terms[start : start + len(group_tags)]) == group_tags:
                terms[start : start + len(group_tags)] = [
                    _make_group(terms[start : start + len(group_tags)])
                ]
    return terms


def _align_by_tag(
    left_terms: list[Term], right_terms: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two term sequences by tag, preserving order. Unmatched terms are paired with `None`."""
    if _get_tags(left_terms) == _get_tags(right_terms):
        return zip(left_terms, right_terms, strict=True)
    left_terms, right_terms = _regroup_terms(left_terms, right_terms), _regroup_terms(
        right_terms, left_terms
    )
    pairs = []
    matcher = SequenceMatcher(
        None, _get_tags(left_terms), _get_tags(right_terms), autojunk=False
    )
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left, right = (
            left_terms[left_start:left_end],
            right_terms[right_start:right_end],
        )
        if opcode == "equal":
            pairs += zip(left, right, strict=True)
        else:
            pairs += [(term, None) for term in left] + [(None, term) for term in right]
    return pairs
