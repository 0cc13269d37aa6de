"""Tokenize HTML into a balanced stream of opening tags, text blocks and closing tags."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# HTML elements, grouped by how they affect the surrounding text.
ARTICLE_TAGS = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base body col embed head hr html img input link meta param source track wbr".split()
)
_PHRASING_TAGS = _INLINE_TAGS | {"button", "label", "picture", "select"}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)

# Maps a start tag to the open elements it implicitly closes (those whose end tags are optional in HTML).
_IMPLIED_END_TAGS = {"li": {"li"}, "tr": {"tr", "td", "th"}, "option": {"option"}}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    ("dt", "dd"), {"dt", "dd"}
)

# A class, id or role indicates boilerplate if it has at least one boilerplate word and otherwise only layout words.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply share sharing "
    "side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global inline item items left links list main page "
    "panel posts primary right section site slot thread top unit user wrap wrapper".split()
)

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|noscript|template|textarea|iframe|svg)(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)
        |(/?)([a-z][^\s/<>]*+)({_ATTRIBUTES})(?:>|\Z)
        |[!?][^<>]*+>)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Tag(NamedTuple):
    """An opening tag. `words` holds the words in its class, id and role, excluding numbers, which vary by page."""

    name: str
    words: str = ""
    is_furniture: bool = False


class TextBlock(NamedTuple):
    """Unescaped, whitespace-normalized text and the approximate number of its characters inside links."""

    text: str
    n_linked: int


def tokenize(page: str) -> Iterator[Tag | TextBlock | None]:
    """Yield the tokens of a page, tolerating malformed markup. `None` closes the innermost open tag.

    Scripts, styles, comments and inline markup produce no tokens.
    """
    tag_stack: list[str] = []
    open_counts: Counter[str] = Counter()
    text_buffer: list[str] = []
    n_linked, in_link = 0, False
    parts = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}")) + [
        None,
        "/",
        "html",
        "",
    ]
    for text, closing, raw_name, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5], strict=True
    ):
        if text:
            text_buffer.append(html.unescape(text))
            n_linked += len(text_buffer[-1].strip()) if in_link else 0
        if raw_name is None:
            continue
        name = raw_name.lower()
        if name == "br":
            text_buffer.append(" ")
            continue
        if name == "a":
            in_link = not closing and "href" in attributes.lower()
        tag = (
            None
            if closing
            else _parse_tag(name, attributes, any(map(open_counts.get, ARTICLE_TAGS)))
        )
        if name in _INLINE_TAGS and not (
            tag_stack[-1:] == [name] or tag and tag.is_furniture
        ):
            continue

        if block := " ".join("".join(text_buffer).split()):
            yield TextBlock(block, min(n_linked, len(block)))
            in_link = in_link and not closing
        text_buffer, n_linked = [], 0
        if closing and not open_counts[name]:
            continue
        depth = (
            _depth_after_closing(tag_stack, name)
            if closing
            else _depth_before_opening(tag_stack, name)
        )
        while len(tag_stack) > depth:
            open_counts[tag_stack.pop()] -= 1
            yield None
        if tag and name not in _VOID_TAGS and not attributes.endswith("/"):
            tag_stack.append(name)
            open_counts[name] += 1
            yield tag
    yield from [None] * len(tag_stack)


def _parse_tag(name: str, attributes: str, in_article: bool) -> Tag:
    # A header inside an article contains the title, so it is not boilerplate.
    exempt = {"header"} if in_article else set()
    is_boilerplate = name in _BOILERPLATE_TAGS and name not in exempt
    if not attributes:
        return Tag(name, "", is_boilerplate)
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading ids, which are generated from the heading text.
    labels = " ".join(
        values.get(key, "")
        for key in ("class", "id", "role")
        if key != "id" or name not in HEADINGS
    )
    label_words = [
        [word.lower() for word in _NAME_PART.findall(label)] for label in labels.split()
    ]
    has_boilerplate_label = any(
        (keywords := set(words) - _LAYOUT_WORDS - exempt)
        and keywords <= _BOILERPLATE_WORDS
        for words in label_words
    )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return Tag(
        name,
        " ".join(word for words in label_words for word in words),
        is_boilerplate or is_hidden or has_boilerplate_label,
    )


def _depth_after_closing(tag_stack: list[str], name: str) -> int:
    return next(
        depth for depth in reversed(range(len(tag_stack))) if tag_stack[depth] == name
    )


def _depth_before_opening(tag_stack: list[str], name: str) -> int:
    depth = len(tag_stack)
    if name not in _PHRASING_TAGS:
        while depth and (
            tag_stack[depth - 1] == "p"
            or tag_stack[depth - 1] in _IMPLIED_END_TAGS.get(name, ())
        ):
            depth -= 1
    return depth
