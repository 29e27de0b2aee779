import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.html_text import extract_main_text, main_text
from tests.llm.corpus import generate_text, read_table_rows, with_conflicting_columns
from tests.llm.pages import STYLES, generate_page
from tests.support import make_df, collect_rows

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 90),
    generate_text(3, 40),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
FIRST, SECOND = (
    "".join(f"<p>{b}</p>" for b in part) for part in (BLOCKS[1:3], BLOCKS[3:])
)
ARTICLE_HTML = TITLE + FIRST + SECOND
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Link number {n}</a>' for n in range(9))
    + "</ul>"
)
# The reader comments and notices are synthetic test data.
COMMENTS_HTML = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n, 150)}</p></div>" for n in range(4)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{generate_text(5, 300)}</aside></main><footer>{generate_text(6, 80)}</footer>",
    "unnamed": f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{LINKS_HTML}<p>About us</p></div></div>"
    "<div>All rights reserved</div>",
    "unnamed notices": f"<div><p>{generate_text(7, 25)}</p></div><div>{LINKS_HTML}</div><div>{ARTICLE_HTML}</div>"
    f"<div><div><p>{generate_text(8, 30)}</p></div><div><p>{generate_text(9, 30)}</p></div></div>",
    "named": f'<div class="cookieNotice">{generate_text(7, 300)}</div><div class="page has-sidebar">'
    f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{COMMENTS_HTML}</div></div>',
    "long unnamed comments": f"{LINKS_HTML}<article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML}</div>",
    "comments inside": f"{LINKS_HTML}<div>{TITLE}<div>{FIRST}{SECOND}</div>"
    f"<div><h3>4 answers</h3>{COMMENTS_HTML}</div></div>",
    "divisions for paragraphs": f"<div>{LINKS_HTML}</div><div>"
    + "".join(f"<div>{block}</div>" for block in BLOCKS)
    + "</div><div>Imprint</div>",
    "lesser title": f"<div><h1>Site</h1><p>Our motto</p>{LINKS_HTML}</div>"
    f"<div>{ARTICLE_HTML.replace('h1', 'h2')}</div><div>{COMMENTS_HTML}</div>",
    "comments under headings": f"{LINKS_HTML}<div><div>{ARTICLE_HTML.replace('h1', 'h2')}</div>"
    f"<div><h3>4 answers</h3>{COMMENTS_HTML.replace('b>', 'h4>')}</div></div>",
    "main beside a longer notice": f'<div role="main">{ARTICLE_HTML.replace("h1", "h2")}</div>'
    f"<div><p>{generate_text(7, 400)}</p><p>{generate_text(8, 400)}</p></div>",
    "article beside a longer notice": f"<article>{ARTICLE_HTML.replace('h1', 'h2')}</article>"
    f"<div><p>{generate_text(7, 400)}</p><p>{generate_text(8, 400)}</p></div>",
    "blog theme": f'{LINKS_HTML}<div class="post tag-ads"><div class="entry-header">{TITLE}</div>'
    f'<div class="entry-content">{FIRST}{SECOND}</div></div><div id="comments">{COMMENTS_HTML}</div>',
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
    "form around all": f"<form>{LINKS_HTML}<div>{ARTICLE_HTML}</div></form><form>Your name <input></form>",
    "sections": f"{LINKS_HTML}<div>{TITLE}<section>{FIRST}</section><section>{SECOND}</section></div>",
    "series": f'{LINKS_HTML}<div class="text">{TITLE}{FIRST}</div><div>Buy now</div>'
    f'<div class="text">{SECOND}</div>',
    "own header": f"{LINKS_HTML}<article><header>{TITLE}<p>By someone</p></header><div>{FIRST}"
    f'<div class="ad-slot">Buy now</div><div>{LINKS_HTML}</div>{SECOND}</div>'
    f'<section class="comments">{COMMENTS_HTML}</section><footer>Tags</footer></article>',
    "bare": f"<title>x</title><style>p {{}}</style>{ARTICLE_HTML}<script>'</p>'</script><p hidden>no</p>",
    "unclosed": f"{LINKS_HTML}<div>{ARTICLE_HTML.replace('</p>', '<br>').replace('<p>', '<p><b>')}",
    "deep": "<div>" * 5000 + ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


@pytest.mark.parametrize("style", STYLES)
def test_extracts_articles_from_random_layouts(style):
    for seed in range(1000, 1300):
        page, blocks = generate_page(seed, style)
        assert main_text(page).split("\n\n") == blocks


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h2>Title</h2>{lead}<div>{parts}</div></div>",
        "<article><div><h2>Title</h2>{lead}</div><div>{parts}</div></article>",
        "<div><h1>Title</h1><div><h2>Start</h2>{lead}</div><div>{parts}</div></div>",
    ],
)
def test_sections_with_subheadings_are_not_classified_as_comments(layout):
    sections = "".join(
        f"<div><h4>Step {n}</h4><p>{generate_text(n, 40)}</p></div>" for n in range(3)
    )
    page = layout.format(lead=FIRST + SECOND, parts=sections)
    assert main_text(LINKS_HTML + page).split("\n\n") == re.findall(">([^<]+)<", page)


def test_normalizes_text_within_blocks():
    page = """<article><p> caf&eacute; &amp;lt;&#x1F600;\n\tin<b>line</b> <a href=x>link</a><br>end
        </p><!-- remark --><p> </p>loose<ul><li>one<li>two</ul><blockquote>said</blockquote>"""
    assert (
        main_text(page) == "café &lt;😀 inline link end\n\nloose\n\none\n\ntwo\n\nsaid"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS_HTML}</nav><div>{LINKS_HTML}</div><footer>Imprint</footer>"
        )
        == ""
    )


@settings(deadline=None, max_examples=400, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a href=x> </a> <li> <td> <table> <h1> <article> <header> "
            "<![ <!-- < > & &#0; &#xD800; <script> text".replace(
                "a href", "a\thref"
            ).split(" ")
        )
    )
)
def test_malformed_html_returns_utf8_encodable_text(fragments):
    assert main_text("".join(fragments)).encode() is not None


def test_handles_edge_case_pages(spark):
    long_page = "<div>" + "<p>many words</p>" * 50_000
    pages = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "😀"),
        (3, "u", "a"),
        (3, "u", "a"),
    ]
    df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [*pages, (4, "u", long_page)]), "text", "n_chars"
    )
    assert collect_rows(extract_main_text(df)) == [
        (None, "u", "😀", 1),
        (1, None, "", 0),
        (2, "u", "", 0),
        (3, "u", "a", 1),
        (3, "u", "a", 1),
        (4, "u", "\n\n".join(["many words"] * 50_000), 599_998),
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).count() == 0


def test_query_returns_article_text_for_each_sample_page(spark, data_root):
    expected = []
    for page_id, url, page in read_table_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(queries.page_texts(spark, str(data_root / "sf0.1"))) == sorted(
        expected
    )
