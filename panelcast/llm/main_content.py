"""Main content extraction based on per-slot statistics aggregated across the pages of a site."""

from collections.abc import Callable, Mapping
from typing import NamedTuple, Self

from panelcast.llm.html_tokens import ARTICLE_TAGS, HEADINGS
from panelcast.llm.wrappers import SLOT, Term

_MAX_LINKED_SHARE = 0.6
_DOMINANT_SHARE = 0.6

_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PROSE_TAGS = HEADINGS | {"p"}


class SlotStats(NamedTuple):
    """Content statistics for a slot. The min and max hashes show whether its text or the page's article varied."""

    n_pages: int
    n_chars: int
    n_linked: int
    min_text: int
    min_article: int
    max_text: int
    max_article: int

    def __add__(self, other: Self) -> Self:
        pairs = list(zip(self, other, strict=True))
        return SlotStats(
            *map(sum, pairs[:3]), *map(min, pairs[3:5]), *map(max, pairs[5:])
        )

    @property
    def is_shared(self) -> bool:
        """Whether the slot appears on pages with different articles."""
        return self.min_article != self.max_article

    @property
    def is_fixed(self) -> bool:
        """Whether the slot is shared across articles and always has the same text."""
        return self.is_shared and self.min_text == self.max_text


def article_key(page: Term, texts: Mapping[Term, str]) -> str:
    """Build a key that identifies an article before extraction, from its headlines and longest content slot."""
    boilerplate = {
        slot for term in page.walk() if term.tag.is_furniture for slot in term.slots()
    }
    longest = max(
        (text for slot, text in texts.items() if slot not in boilerplate),
        key=len,
        default="",
    )
    return " ".join(
        [
            *(
                texts[slot]
                for headline in _find_headlines(page)
                for slot in headline.slots()
            ),
            longest,
        ]
    )


def find_article_slots(page: Term) -> list[Term]:
    """Return the article's slots from a page expression whose slots contain `SlotStats`.

    The body is the `article` element, or else the innermost container, with most of the text that varies across
    pages. Ties go to the first. If a headline precedes the body, the article spans from the headline to the end of
    their common ancestor, excluding link lists and user comments outside the body.

    Only markup-identified boilerplate is removed from an `article` element. Elsewhere, static template notices are
    removed too.
    """
    page = _strip_boilerplate(page, _content_weight(page), bool(_find_headlines(page)))
    if page is None:
        return []
    comment_slots = _find_comment_slots(page)
    body = _find_dominant_container(
        page, lambda term: _content_weight(term, comment_slots)
    )
    body_slots = (
        body.slots()
        if body.tag.name == "article"
        else _slots_excluding(body, _is_static_notice)
    )
    terms = list(page.walk())
    before = terms[: terms.index(body)]
    headline = next(
        (
            term
            for term in reversed(before)
            if term.tag.name == "h1" and not _is_static(term)
        ),
        None,
    )
    if headline is None or _find_headlines(body):
        return body_slots
    if body.tag.name == "article":
        return headline.slots() + body_slots

    def is_excluded(term: Term) -> bool:
        return (
            term is body
            or term in comment_slots
            or _is_static(term)
            or _is_link_list(term)
        )

    ancestor = next(
        term
        for term in reversed(before[: before.index(headline)])
        if body in term.walk()
    )
    return body_slots + list(
        set(_slots_excluding(ancestor, is_excluded)).difference(
            before[: before.index(headline)]
        )
    )


def _slots_excluding(term: Term, is_excluded: Callable[[Term], bool]) -> list[Term]:
    if term.tag == SLOT:
        return [term]
    return [
        slot
        for child in term.terms
        if not is_excluded(child)
        for slot in _slots_excluding(child, is_excluded)
    ]


def _content_weight(term: Term, excluded: frozenset[Term] = frozenset()) -> float:
    """Return the term's average character count per page, excluding links and static text."""
    slot_stats = (slot.content for slot in term.slots() if slot not in excluded)
    return sum(
        (stats.n_chars - stats.n_linked) / stats.n_pages
        for stats in slot_stats
        if not stats.is_fixed
    )


def _find_headlines(term: Term) -> list[Term]:
    return [node for node in term.walk() if node.tag.name == "h1"]


def _is_static(term: Term) -> bool:
    return all(slot.content.is_fixed for slot in term.slots())


def _is_static_notice(term: Term) -> bool:
    """Check for a static block with its own class. Recurring headings and labels count as article content."""
    is_classed_block = term.tag.name in ("div", "p", "section") and term.tag.words
    return (
        bool(is_classed_block)
        and _is_static(term)
        and not any(node.tag.name in HEADINGS for node in term.walk())
    )


def _is_link_list(term: Term) -> bool:
    slot_stats = [slot.content for slot in term.slots()]
    is_link_dense = sum(s.n_linked for s in slot_stats) > _MAX_LINKED_SHARE * sum(
        s.n_chars for s in slot_stats
    )
    return is_link_dense and term.tag != SLOT and term.tag.name not in _PROSE_TAGS


def _find_comment_slots(page: Term) -> frozenset[Term]:
    """Return the slots of likely user comments: repeated records that follow prose and appear on only some pages."""
    comment_slots, n_pages = set(), 0
    for term in page.walk():
        slots = (
            term.slots() if term.repeated and term.tag.name not in _PROSE_TAGS else []
        )
        if len(slots) > 1 and max(slot.content.n_pages for slot in slots) < n_pages:
            comment_slots.update(slots)
        elif term.tag.name == "p" and _content_weight(term):
            n_pages = max(n_pages, *(slot.content.n_pages for slot in term.slots()))
    return frozenset(comment_slots)


def _strip_boilerplate(
    term: Term, page_weight: float, page_has_headline: bool
) -> Term | None:
    """Remove elements marked up as boilerplate, unless the slot statistics indicate they contain the article."""
    if term.tag == SLOT:
        return term
    children = term.terms
    if term.tag.is_furniture:
        has_title = (
            _find_headlines(term)
            if page_has_headline
            else term.tag.name in ARTICLE_TAGS
        )
        if not (has_title and _content_weight(term) > _DOMINANT_SHARE * page_weight):
            # The site name is static, so a headline that varies by article is the article title.
            titles = (
                h1
                for h1 in _find_headlines(term)
                if h1.slots()[0].content.is_shared and _content_weight(h1)
            )
            children = (
                list(titles)
                if "header" in (term.tag.name, *term.tag.words.split())
                else []
            )
    pruned = (
        _strip_boilerplate(child, page_weight, page_has_headline)
        for child in children
        if child is not term
    )
    return (
        Term(term.tag, terms, None, term.optional, term.repeated)
        if (terms := list(filter(None, pruned)))
        else None
    )


def _find_dominant_container(term: Term, weight: Callable[[Term], float]) -> Term:
    articles = [node for node in term.walk() if node.tag.name == "article"]
    if articles:
        best = max(
            articles,
            key=lambda article: (bool(_find_headlines(article)), weight(article)),
        )
        if _find_headlines(best) or weight(best) >= (1 - _DOMINANT_SHARE) * weight(
            term
        ):
            return best
    has_no_headline = not _find_headlines(term)
    while True:
        child = max(term.terms, key=weight)
        if child.tag.name not in _CONTAINER_TAGS or weight(
            child
        ) <= _DOMINANT_SHARE * weight(term):
            return term
        if has_no_headline and any(
            sibling.tag.name in _PROSE_TAGS for sibling in term.terms
        ):
            return term
        term = child
