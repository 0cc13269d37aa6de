"""Tests for wrapper induction and main-text extraction. All pages and hosts are synthetic."""

import random
import re
from functools import reduce

from hypothesis import given, settings
from hypothesis import strategies as st
from panelcast.llm.html_tokens import Tag, tokenize
from panelcast.llm.wrappers import SLOT, Term, align, build_page_expression
from tests.llm.support import generate_text, words

PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

SINGLE_PAGES = {
    None: "",
    "": "",
    "no markup &amp; 1 < 2": "no markup & 1 < 2",
    "<nav><a href='/'>Home</a></nav><footer>Bye</footer>": "",
    "<P>a<B>b</B>c<br>d&#233;&nbsp;\n e<p>&lt;p&gt; &amp;amp;": "abc dé e <p> &amp;",
    "<script>x = '</p>'</script><!-- <p>no</p> --><p title='a>b'>yes</p><style>p{}</style><p": "yes",
    "<article><header><h1>T</h1></header><p>a<span class=ad>Buy</span>b</p><aside>no</aside></article>": "T a b",
    "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table>f</article>": "T a b c d e f",
    "<form><div class='with-sidebar'><h1>Title</h1><p>The whole story</p></div><button>Go</button></form>": (
        "Title The whole story"
    ),
    "<main><article><h1>T</h1><p>a</p><p hidden>b</p></article><div id=comments><article>Long reply</article>": "T a",
    "<article class='post has-comments'><h2>T</h2><p>a</p></article><div class=comments-area>no</div>": "T a",
    "<h1>T</h1><article class='post category-social'><p>The body</p></article>": "T The body",
    "<article><h1>T</h1><h2 id=side-effects>a</h2><h2 id=notice>b</h2><section id=market-share>c": "T a b c",
    "<header><h1>Site</h1></header><main><header><h1>T</h1></header><p>The body</p></main>": "T The body",
    "<article><h1>T</h1><ul><li><a href=/a>a</a><li><a href=/b>b</a></ul><div class=cookie-banner>no": "T a b",
    "<div class=x><p>first</p></div><article>equal story 1</article>x<article>equal story 2": "equal story 1",
    "<form>"
    + "<div>" * 400
    + "<nav>no</nav><article><h1>T</h1><p>The body</p></article><footer>no": "T The body",
    "<article>" * 400 + "<p>deep</p>": "deep",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>word word</p>" * 50_000: " ".join(["word"] * 100_000),
}


def _induce_wrapper(*pages: str) -> str:
    return str(
        reduce(align, (build_page_expression(tokenize(page))[0] for page in pages))
    )


def _make_non_semantic_page(seed: int) -> tuple[str, str]:
    """Return an HTML page without semantic markup, along with its expected article text."""
    title = generate_text(4, seed)
    paragraphs = [generate_text(40, 10 * seed + k) for k in range(1 + seed % 4)]
    replies = (
        f"<div class=r><h4>Reader {seed}</h4><p>{generate_text(8, seed + 900)}</p></div>"
        * (seed % 3)
    )
    page = f"""<div class=a1><a href=/>{generate_text(3, seed + 500)}</a> <a href=/x>More</a></div>
        <div class=b><h1>{title}</h1><div class=c>{"".join(f"<p>{text}</p>" for text in paragraphs)}
        {"<div class=d>Please tell your friends about us</div>" * (seed % 2)}</div></div>
        <div class=e>{replies}</div><div class=f>{generate_text(150, 1000)}</div>"""
    return page, " ".join([title, *paragraphs])


def test_mismatches_become_optional_and_repeated_groups():
    wrapper = _induce_wrapper(
        "<h1>a</h1><ul><li>b</ul>", "<h1>c</h1><h2>d</h2><ul><li>e<li>f</ul>"
    )
    assert (
        wrapper
        == "<html><h1>#text</h1>(<h2>#text</h2>)?<ul>(<li>#text</li>)+</ul></html>"
    )


def test_single_occurrence_aligns_with_repeated_group():
    single = "<dt>a<dd>b"
    repeated = "<dt>a<dd>b<dt>c<dd>d<dd>e<dt>f<dd>g"
    expected = "<html>(<dt>#text</dt>(<dd>#text</dd>)+)+</html>"
    assert (
        _induce_wrapper(single, repeated)
        == _induce_wrapper(repeated, single)
        == expected
    )


def test_detects_repetition_of_long_sibling_sequence():
    siblings = "".join(f"<h{level}>x</h{level}>" for level in range(1, 7))
    assert (
        _induce_wrapper(siblings * 3)
        == f"<html>({siblings.replace('x', '#text')})+</html>"
    )


def test_wrapper_regex_matches_all_source_pages():
    def to_regex(term: Term) -> str:
        inner = "x" if term.tag == SLOT else "".join(map(to_regex, term.terms))
        outer = (
            inner
            if term.tag.name[0] == "#"
            else f"<{term.tag.name}>{inner}</{term.tag.name}>"
        )
        return f"(?:{outer}){{{1 - term.optional},{'' if term.repeated else 1}}}"

    def generate_element(depth: int) -> str:
        name = rng.choice(["div", "ul", "table"])
        return f"<{name}>{''.join(generate_element(depth - 1) for _ in range(rng.randint(0, 2 * depth))) or 'x'}</{name}>"

    rng = random.Random(1)
    for _ in range(200):
        pages = [generate_element(2) + generate_element(1) for _ in range(4)]
        wrapper_regex = to_regex(
            reduce(align, (build_page_expression(tokenize(page))[0] for page in pages))
        )
        assert all(
            re.fullmatch(wrapper_regex, f"<html>{page}</html>") for page in pages
        )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div>",
                "</div>",
                "<li>",
                "<h2>",
                "</h2>",
                "<hr>",
                "<",
                "x",
                "<!--",
            ]
        )
    )
)
def test_malformed_html_yields_balanced_tags_and_preserves_all_blocks(fragments):
    tokens = list(tokenize("".join(fragments)))
    assert tokens.count(None) == sum(isinstance(token, Tag) for token in tokens)
    page, blocks = build_page_expression(tokens)
    assert sorted(
        position for slot in page.slots() for position in slot.content
    ) == list(range(len(blocks)))
