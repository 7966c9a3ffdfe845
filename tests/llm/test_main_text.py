"""All HTML pages in these tests are synthetic."""

import re
import subprocess
import sys
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle

from sheafcast.llm.main_text import LineBlockConfig, extract_main_text, main_text
from sheafcast.llm.queries import read_corpus_table, page_main_texts
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.sessions import get_executed_plan

ARTICLE_LINES = [
    "The title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 40),
    "End.",
]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*ARTICLE_LINES)
ARTICLE_BODY_HTML = ARTICLE_HTML.partition("</h1>")[2]
MENU_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(10 + n, 50)}</p></div>" for n in range(4)
)
BOILERPLATE_TEXT = generate_text(20, 45)
LONG_BOILERPLATE_HTML = "".join(f"<p>{generate_text(30 + n, 90)}</p>" for n in range(5))
SEMANTIC_COMMENTS_HTML = "".join(
    f"<article><b>reader {n}</b><p>{generate_text(10 + n, 150)}</p></article>"
    for n in range(4)
)
TEASER_HTML = f'<article><h2><a href="/other">Another story</a></h2><p>{generate_text(21, 20)}</p></article>'
TEASER_LIST_HTML = "".join(
    f'<div><h3><a href="/{n}">{generate_text(n, 6)}</a></h3><p>{generate_text(50 + n, 45)}</p></div>'
    for n in range(14)
)
THREAD_HTML = "".join(
    f'<div><div><a href="/{n}">reader {n}</a> 3 May</div><p>{generate_text(n, 70)}</p></div>'
    for n in range(12)
)
LIST_THREAD_HTML = "".join(
    f"<li><cite>reader {n}</cite> says:<p>{generate_text(n, 80)}</p></li>"
    for n in range(8)
)
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU_HTML}</header><div role="dialog">{BOILERPLATE_TEXT}</div><main><article>{ARTICLE_HTML}
        <aside>{BOILERPLATE_TEXT}</aside><section id="comments">{COMMENTS_HTML}</section><footer>tags</footer></article></main>
        <p>{BOILERPLATE_TEXT}</p><form><label>Name</label><textarea><p>x</textarea></form><footer>{BOILERPLATE_TEXT}</footer>""",
    "named": f"""<body class="has-sidebar"><div id="siteHeader">{BOILERPLATE_TEXT}</div><div class="cookie-bar">{BOILERPLATE_TEXT}</div>
        <div class="post">{ARTICLE_HTML.replace("Short.</p>", f'Short.</p><div class="ad"><p>{BOILERPLATE_TEXT}</div>')}</div>
        <div class="sidebar"><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div><div class="comments">{COMMENTS_HTML}</div>""",
    "unnamed": f"""<div><div>{MENU_HTML}</div><div>{BOILERPLATE_TEXT}</div><div>{ARTICLE_HTML}</div><div>{COMMENTS_HTML}</div>
        <div>{MENU_HTML}<p>All rights reserved</p></div></div>""",
    "table": f"<table><tr><td>{MENU_HTML}<td>{'<br><br>'.join(ARTICLE_LINES)}<td>Buy now<tr><td>Imprint</table>",
    "sections": "<div>{}</div><div><h1>{}</h1><section><p>{}<p>{}</section><section><p>{}<p>{}</section></div>".format(
        MENU_HTML, *ARTICLE_LINES
    ),
    "flat": f"Welcome{MENU_HTML}{ARTICLE_HTML}{MENU_HTML}Imprint",
    "one form": f"<form>{MENU_HTML}<div>{ARTICLE_HTML}</div></form>",
    "own header": f"<article><header><h1>The title</h1></header><div>{ARTICLE_BODY_HTML}</div>{MENU_HTML}</article>",
    "header in main": f"<header>{MENU_HTML}</header><main><header><h1>The title</h1></header>{ARTICLE_BODY_HTML}</main>",
    "comments inside": f"<article>{ARTICLE_HTML}<section>{SEMANTIC_COMMENTS_HTML}</section></article>",
    "comments beside": f"<main><article>{ARTICLE_HTML}</article><section>{SEMANTIC_COMMENTS_HTML}</section></main>",
    "counted comments": f"<div>{ARTICLE_HTML}</div><div><h2>12 Comments</h2>{LONG_BOILERPLATE_HTML}</div>",
    "headed comments": f"<article>{ARTICLE_HTML}<h3>Kommentare (4)</h3>{COMMENTS_HTML}<h3>Leave a reply</h3>{BOILERPLATE_TEXT}</article>",
    "teaser beside": f"<main><article>{ARTICLE_HTML}</article>{TEASER_HTML}</main>",
    "only teasers marked": f"<div>{ARTICLE_HTML}</div><div>{TEASER_HTML}</div>",
    "article in article": f"<article>{MENU_HTML}<article>{ARTICLE_HTML}</article></article>",
    "misnamed wrapper": f'<div class="content-sidebar"><div>{ARTICLE_HTML}</div></div><div id="comments">{LONG_BOILERPLATE_HTML}</div>',
    "misnamed, no h1": f'<div class="content-sidebar"><article><h2>The title</h2>{ARTICLE_BODY_HTML}</article>{MENU_HTML}</div>',
    "form, long footer": f"<form><div>{ARTICLE_HTML}</div></form><footer>{LONG_BOILERPLATE_HTML}</footer>",
    "hidden": f'<article>{ARTICLE_HTML}<div aria-hidden="true">{BOILERPLATE_TEXT}</div><ol class="commentlist">{COMMENTS_HTML}</ol></article>',
    "unclosed menu": f"<header><nav>{MENU_HTML}<main>{ARTICLE_HTML}</main>",
    "site name": f"<div><h1>Site</h1>{MENU_HTML}</div><div><h2>The title</h2>{ARTICLE_BODY_HTML}</div><div>{BOILERPLATE_TEXT}</div>",
    "body in a widget": f"""<div class="header"><h1>Site</h1></div><div class="widget"><h3 class="post-title">The title
        </h3><div class="post-body">{ARTICLE_BODY_HTML}</div><div class="comments">{LONG_BOILERPLATE_HTML}</div></div>""",
    "widget in a body": f'<h1>The title</h1><div class="post-content"><div class="widget">{ARTICLE_BODY_HTML}</div></div>',
    "misnamed body": f'<article><h1>The title</h1><div class="entry-content comments-open">{ARTICLE_BODY_HTML}</div></article>',
    "joined names": f'<div>{ARTICLE_HTML}<div id="commentsection">{BOILERPLATE_TEXT}</div><div class="adslot">{BOILERPLATE_TEXT}</div></div>',
    "header in a post": f'<div class="post"><header><h1>The title</h1></header><div>{ARTICLE_BODY_HTML}</div></div>',
    "thread beside": f"<div><h1>Site</h1>{MENU_HTML}</div><div><h2>The title</h2>{ARTICLE_BODY_HTML}</div><div>{THREAD_HTML}</div>",
    "thread inside": f"<article>{ARTICLE_HTML}<section>{THREAD_HTML}</section></article><div><p>Imprint</p></div>",
    "listed thread": f"<div>{ARTICLE_HTML}</div><ol>{LIST_THREAD_HTML}</ol>",
    "one huge comment": f"<div>{ARTICLE_HTML}</div><div><div><b>reader</b>{LONG_BOILERPLATE_HTML}</div></div>",
    "long notice": f"<div>{LONG_BOILERPLATE_HTML}<button>Accept</button></div><div>{ARTICLE_HTML}</div>",
    "many teasers": f"<div>{ARTICLE_HTML}</div><div>{TEASER_LIST_HTML}</div>",
    "title from the head": f"<title>The title | Site</title><div>{LONG_BOILERPLATE_HTML}</div><div><h3>The title</h3>{ARTICLE_BODY_HTML}</div>",
    "headed menus": f"<main><h1>The title</h1><div><h2>Contents</h2>{MENU_HTML}</div>{ARTICLE_BODY_HTML}<h3>Read more</h3>{MENU_HTML}</main>",
    "links in a line": f'<div><a href="/">Up</a> | <a href="/a">FAQ</a> | <a href="/b">Map</a><br>{ARTICLE_HTML}</div>',
    "flat with a footer": f"<div>{MENU_HTML}</div>{ARTICLE_HTML}<div>{BOILERPLATE_TEXT}</div>",
    "title in a header": f'{MENU_HTML}<div class="page-header"><h1>The title</h1></div><div><div>{ARTICLE_BODY_HTML}</div></div>',
    "doubtful names": f'<div>{ARTICLE_HTML}</div><div class="related-reading">{LONG_BOILERPLATE_HTML}</div>',
}
UNLABELED_LAYOUTS = [
    "unnamed",
    "table",
    "flat",
    "site name",
    "one huge comment",
    "long notice",
    "many teasers",
]
UNLABELED_LAYOUTS += ["title from the head", "flat with a footer", "doubtful names"]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == ARTICLE_LINES


def test_short_article_continues_past_ad_and_excludes_footer():
    html = f'<div><p>{BOILERPLATE_TEXT}</p><div class="ad"><div>Buy now</div></div><p>End.</p></div><div><p>Imprint</p></div>'
    assert main_text(html) == f"{BOILERPLATE_TEXT}\nEnd."


def test_keeps_article_section_titled_comments():
    html = f"<article>{ARTICLE_HTML}<h2>Comments</h2><p>They start with #.</p><h2>Strings</h2><p>{BOILERPLATE_TEXT}</p></article>"
    assert main_text(html).split("\n") == [
        *ARTICLE_LINES,
        "Comments",
        "They start with #.",
        "Strings",
        BOILERPLATE_TEXT,
    ]


@pytest.mark.parametrize(
    "html",
    [
        f"<div><h1>The title</h1><p>{BOILERPLATE_TEXT}</p></div><div><p>Short.</p>{LONG_BOILERPLATE_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div>{LONG_BOILERPLATE_HTML}</div>",
        f"<div><h1>A forum</h1><ol>{LIST_THREAD_HTML}</ol></div>",
        f"<article>{ARTICLE_HTML}<ol>{LIST_THREAD_HTML}</ol><p>{BOILERPLATE_TEXT}</p></article>",
        f"<article>{ARTICLE_HTML}<ol><li><b>Step 1</b><p>{BOILERPLATE_TEXT}</p><li><b>Step 2</b><p>{BOILERPLATE_TEXT}</p></ol></article>",
        f'<article>{ARTICLE_HTML}<div class="commentary">{BOILERPLATE_TEXT}</div><div class="address">{BOILERPLATE_TEXT}</div></article>',
    ],
    ids=[
        "summary apart",
        "rest apart",
        "only posts",
        "quoted posts",
        "steps",
        "similar names",
    ],
)
def test_keeps_content_that_resembles_boilerplate(html):
    assert main_text(html).split() == re.sub("<[^>]*>", " ", html).split()


TOPIC_SECTION_IDS = [
    "discussion",
    "side-effects",
    "binary-search",
    "social-history",
    "advertising",
    "ad-hoc-networks",
]
ARTICLE_FRAGMENTS = {
    "subjects": "".join(
        f'<section id="{name}"><h2>{name}</h2><p>{BOILERPLATE_TEXT}</p></section>'
        for name in TOPIC_SECTION_IDS
    ),
    "named link": '<p>The law was <a class="related-link" href="/">not approved</a> by the <b class="ad">senate</b>',
    "anchored heading": f'<h2><span id="Side_effects">Side effects</span></h2><p>{BOILERPLATE_TEXT}</p>',
    "linked cells": "<table><tbody>"
    + '<tr><td><a href="/land">A country</a><td>12' * 5
    + "</table>",
    "unlike boxes": "".join(
        f'<div class="{name}"><p>{BOILERPLATE_TEXT}</p><p>{BOILERPLATE_TEXT}</p></div>'
        for name in ("a", "b", "c")
    ),
    "deep like boxes": f'<div class="row"><div><div class="col"><p>{BOILERPLATE_TEXT}</p></div></div></div>'
    * 3,
    "live blog": "".join(
        f"<div><time>12:0{n}</time><p>{generate_text(n, 40)}</p></div>"
        for n in range(4)
    ),
    "embedded figure": f"<div><div><div><figure><figcaption>A map</figure></div></div></div><p>{BOILERPLATE_TEXT}</p>",
}


@pytest.mark.parametrize("wrapper", ["article", "main", "div"])
@pytest.mark.parametrize("part", ARTICLE_FRAGMENTS)
def test_keeps_article_fragments_with_misleading_attributes_or_markup(wrapper, part):
    article = f"<{wrapper}>{ARTICLE_HTML}{ARTICLE_FRAGMENTS[part]}</{wrapper}>"
    page = f"<div>{MENU_HTML}</div>{article}<div>{MENU_HTML}{BOILERPLATE_TEXT}</div>"
    assert main_text(page).split() == re.sub("<[^>]*>", " ", article).split()


@pytest.mark.parametrize("layout", UNLABELED_LAYOUTS)
def test_unlabeled_boilerplate_remains_without_line_block_segmentation(
    layout, monkeypatch
):
    monkeypatch.setattr(
        LineBlockConfig, "stretches", lambda _, lengths: [(0, len(lengths))]
    )
    assert set(main_text(LAYOUTS[layout]).split("\n")) > set(ARTICLE_LINES)


def extract_with_naive_line_blocks(html, window, surge_chars):
    """Reference line-block extractor that treats div tags and menu items as blank lines and paragraphs as text lines."""
    lines = re.findall("</?div>|<li>.*?</li>|<p>(.*?)</p>", html) + [""] * window
    window_sums = [sum(map(len, lines[i : i + window])) for i in range(len(lines))]
    content_lines, start = [], 0
    for end in (i for i, total in enumerate(window_sums) if total == 0):
        if any(
            lines[i] and window_sums[i] >= min(surge_chars, max(window_sums))
            for i in range(start, end)
        ):
            content_lines += filter(None, lines[start:end])
        start = end
    return "\n".join(content_lines)


@given(
    st.lists(
        st.sampled_from(["<div></div>", '<li><a href="/">Home</a></li>', MENU_HTML])
        | st.integers(1, 30)
    ),
    st.integers(1, 5),
    st.integers(1, 300),
)
def test_plain_pages_match_naive_implementation(parts, window, surge_chars):
    html = "".join(
        part if isinstance(part, str) else f"<p>{generate_text(i, part)}</p>"
        for i, part in enumerate(parts)
    )
    assert main_text(
        html, LineBlockConfig(window, surge_chars)
    ) == extract_with_naive_line_blocks(html, window, surge_chars)


def test_content_spans_run_from_dense_text_to_next_empty_window():
    lengths = [9, 0, 0, 0, 5, 70, 0, 60, 0, 0, 4, 0, 0, 0, 30, 0, 0, 0, 200]
    assert LineBlockConfig(window=3, surge_chars=100).stretches(lengths) == [
        (4, 11),
        (18, 19),
    ]
    assert LineBlockConfig().stretches([0, 2, 0, 0, 0, 7]) == [(5, 6)]
    assert LineBlockConfig().stretches([]) == LineBlockConfig().stretches([0, 0]) == []


@pytest.mark.parametrize(
    "html, expected",
    [
        ("<P>a\n\t<B>b</B>c &amp;lt; &#233;&#x1F600;&nbsp;d </P>", "a bc &lt; é😀 d"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">1 < 2',
            "1 < 2",
        ),
        (
            '<p>see <a href="/">it</a> now<span hidden>no</span><button>no</button><p>next<a href="',
            "see it now\nnext",
        ),
        ("</div></p>text<script>never closed", "text"),
        ("<p>&#" + "9" * 5000 + ";", "�"),
        ("<nav>only a menu</nav><article></article>", ""),
    ],
    ids=[
        "references",
        "no text",
        "inline",
        "stray tags",
        "huge reference",
        "no article",
    ],
)
def test_decodes_and_normalizes_text(html, expected):
    assert main_text(html) == expected


@given(
    st.lists(
        st.sampled_from(
            [
                *re.findall("<[^>]*>", "".join(LAYOUTS.values())),
                "x",
                BOILERPLATE_TEXT,
                "<",
                "<!--",
                "&",
            ]
        )
    )
)
def test_malformed_html_yields_normalized_non_empty_lines(parts):
    text = main_text("".join(parts))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_pickled_extractor_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['sheafcast'] = None; print(pickle.load(sys.stdin.buffer)('<p>text'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(main_text),
        capture_output=True,
    )
    assert result.stdout.strip() == b"text", result.stderr


def test_handles_edge_case_rows(spark):
    long_html = "<p>é😀 word</p>" * 100_000
    nested_html = "<div><b>" * 30_000 + "deep"
    rows = [(1, None), (2, ""), (None, long_html), (4, nested_html), (4, nested_html)]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, html string")
    )
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    expected = [
        ("", 0),
        ("", 0),
        ("\n".join(["é😀 word"] * 100_000), 799_999),
        ("deep", 4),
        ("deep", 4),
    ]
    assert extracted_df.select("text", "n_chars").collect() == expected
    assert (
        "Exchange" not in get_executed_plan(extracted_df)
        and extract_main_text(pages_df.limit(0)).collect() == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, medium_sample):
    def parse_article_text(html):
        inner_html = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = re.split("</?(?:p|h1|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            " ".join(unescape(block).split()) for block in blocks if block.strip()
        )

    expected = {
        page.page_id: parse_article_text(page.html)
        for page in read_corpus_table(spark, medium_sample, "pages").collect()
    }
    assert (
        dict(page_main_texts(spark, medium_sample).select("page_id", "text").collect())
        == expected
    )
