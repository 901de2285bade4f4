"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsekeep.llm.extraction import (
    BlockThresholds,
    extract_main_text,
    select_main_blocks,
)
from pulsekeep.llm.html_blocks import split_blocks
from tests.builders import make_df, sort_rows, collect_sorted_rows

GOOD_TEXT = (
    "This is one of the sentences that a reader of the page came for. " * 4
).strip()
NEAR_GOOD_TEXT = "It is a sentence of middling length, and so it could be on either side of the line."
NAVIGATION_HTML = "<ul><li><a href=/>Home</a><li><a href=/about>About the site</a></ul>"
KEYWORD_SPAM = "cheap shoes boots sandals trainers " * 8


def extract_main_texts(html):
    return [
        block.text
        for block in select_main_blocks(split_blocks(html), BlockThresholds())
    ]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            f"{NAVIGATION_HTML}<p>{GOOD_TEXT}<p>Short.<p>{GOOD_TEXT}{NAVIGATION_HTML}",
            [GOOD_TEXT, "Short.", GOOD_TEXT],
        ),
        (f"{NAVIGATION_HTML}<p>Short.{NAVIGATION_HTML}<p>{GOOD_TEXT}", [GOOD_TEXT]),
        (f"<p>{GOOD_TEXT}<p>Short.{NAVIGATION_HTML}", [GOOD_TEXT]),
        (
            f"<p>{GOOD_TEXT}<p>Short.<p>{NEAR_GOOD_TEXT}<p>Last.{NAVIGATION_HTML}",
            [GOOD_TEXT, "Short.", NEAR_GOOD_TEXT],
        ),
        (
            f"<p>{GOOD_TEXT}{NAVIGATION_HTML}<p>{NEAR_GOOD_TEXT}{NAVIGATION_HTML}",
            [GOOD_TEXT],
        ),
        (
            f"{NAVIGATION_HTML}<h1>Title</h1><p>{GOOD_TEXT}<h2>More</h2>{NAVIGATION_HTML}",
            ["Title", GOOD_TEXT],
        ),
        (f"<p>{GOOD_TEXT}<p>{KEYWORD_SPAM}<p>{GOOD_TEXT}", [GOOD_TEXT, GOOD_TEXT]),
        (f"<p>{GOOD_TEXT}<p><a href=/>{GOOD_TEXT}</a>", [GOOD_TEXT]),
        (f"{NAVIGATION_HTML}<p>{NEAR_GOOD_TEXT}{NAVIGATION_HTML}", [NEAR_GOOD_TEXT]),
        (NAVIGATION_HTML, []),
    ],
)
def test_pages_without_semantic_markup_use_two_pass_classification(html, expected):
    assert extract_main_texts(html) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav>{}</nav>",
        "<aside><article>{}</article></aside>",
        "<footer><p>{}</footer>",
        "<form><label>{}</label></form>",
        '<div class="top ad">{}</div>',
        '<div id="cookie-notice"><div>{}</div></div>',
        '<section class="comments"><article><p>{}</article></section>',
        '<div role="complementary">{}</div>',
        '<p style="display: none">{}</p>',
        '<script>var end = "</p>{}";</script>',
        "<style>{}</style>",
        "<!-- {} -->",
    ],
)
def test_removes_boilerplate_even_when_it_contains_prose(furniture):
    boilerplate = furniture.format(GOOD_TEXT.replace("reader", "visitor"))
    assert extract_main_texts(
        f"{boilerplate}<article><p>{GOOD_TEXT}</p>{boilerplate}<p>End.</article>"
    ) == [GOOD_TEXT, "End."]
    assert extract_main_texts(
        f"{boilerplate}<div><p>{GOOD_TEXT}</p></div>{boilerplate}"
    ) == [GOOD_TEXT]


def test_keeps_article_header_and_text_regardless_of_language():
    page = f"<header>Site</header><article><header><h1>T</h1></header><p>{KEYWORD_SPAM}</article>"
    assert extract_main_texts(f'<div class="has-sidebar">{page}</div>') == [
        "T",
        KEYWORD_SPAM.strip(),
    ]


def test_teaser_in_article_tag_does_not_replace_main_text():
    assert GOOD_TEXT in extract_main_texts(
        f"<div>{GOOD_TEXT}</div><article>Read more soon</article>"
    )


def test_normalizes_entities_whitespace_and_line_breaks():
    html = "<main><p> a&amp;b\n\t&lt;c&gt; &#233;<b>t</b>&eacute;<br>next<br> <br>last"
    assert extract_main_texts(html) == ["a&b <c> été next", "last"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/&;#=\"' \n![]-?x", "<p>", "</p>", "<a ", "<main>", "<![", "&#"]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert all(
        text == " ".join(text.split()) != ""
        for text in extract_main_texts("".join(fragments))
    )


def test_handles_edge_case_and_very_long_pages(spark):
    deeply_nested_html = (
        "<div><b>" * 20_000 + f"<p>{GOOD_TEXT}" * 10_000 + "</i>" * 20_000
    )
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, GOOD_TEXT, GOOD_TEXT),
        (4, deeply_nested_html, "\n\n".join([GOOD_TEXT] * 10_000)),
    ]
    cases += [(3, "<main>😀</main>", "😀")] * 2
    pages_df = make_df(spark, cases, "page_id bigint, html string").withColumn(
        "text", F.lit(0)
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df), "page_id", "text", "n_chars"
    ) == sort_rows((page_id, text, len(text)) for page_id, _, text in cases)
    assert collect_sorted_rows(extract_main_text(pages_df.limit(0))) == []
