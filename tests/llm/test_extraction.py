"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import to_multiset, create_dataframe, rows
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns
from tillhouse.llm.extraction import (
    cluster_threshold,
    extract_text,
    extract_main_blocks,
    text_to_tag_ratios,
)
from tillhouse.llm.page_lines import extract_text_lines

PAGES_SCHEMA = "page_id bigint, html string"
ARTICLE_BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    generate_text(2, 80),
    generate_text(3, 40),
    "The end.",
]
ARTICLE_HTML = f"<h1>{ARTICLE_BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in ARTICLE_BLOCKS[1:]
)
MENU_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">Section {number}</a></li>' for number in range(6)
    )
    + "</ul>"
)
SIDEBAR_TEXT = generate_text(4, 90)

LAYOUTS = {
    "declared article": f"<title>Site</title><header>Site</header><nav>{MENU_HTML}</nav><div>{SIDEBAR_TEXT}</div>"
    f"<article>{ARTICLE_HTML}</article><aside>{SIDEBAR_TEXT}</aside><footer>&copy; Site</footer>",
    "no hints at all": f"<div>Welcome</div><div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>All rights</div>",
    "classes only": f'<body class="sidebar"><div id="cookieNotice">{SIDEBAR_TEXT}</div><div class="post has-comments">{ARTICLE_HTML}'
    f'</div><div class="reader-comments"><article><p>{SIDEBAR_TEXT}</p></article></div>',
    "furniture inside": f'<main>{ARTICLE_HTML}<div class="ad">{SIDEBAR_TEXT}</div><form>Sign up <input></form><p hidden>Secret</p>'
    '<script>document.write("<p>no</p>")</script><style>p {}</style><!-- note --></main>',
    "all in a form": f"<form>{MENU_HTML}<main>{ARTICLE_HTML}</main></form>",
    "layout class": f'<div class="sidebar-layout"><main>{ARTICLE_HTML}</main><div>{SIDEBAR_TEXT}</div></div>',
    "a div per paragraph": f"<div>Welcome</div><div>{ARTICLE_HTML.replace('p>', 'div>')}</div><div>All rights</div>",
    "nothing else": ARTICLE_HTML,
    "no end tags": f"<nav>{MENU_HTML}</nav><p class=notice>Cookies<h1>{ARTICLE_BLOCKS[0]}</h1><p><b>"
    + "<p>".join(ARTICLE_BLOCKS[1:]),
    "table layout": f"<table><tr><td>{MENU_HTML}</td><td>{ARTICLE_HTML}</td></tr></table>",
}


@pytest.fixture(scope="module")
def extracted(spark):
    pages = create_dataframe(spark, "name string, html string", LAYOUTS.items())
    return collect_by_id(extract_text(pages), "blocks", key="name")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(extracted, layout):
    assert extracted[layout] == ARTICLE_BLOCKS


def test_entities_are_decoded_once_and_inline_tags_do_not_split_words():
    html = "<p> R&amp;D &amp;lt; &#233;t&eacute;\n\t un<b>bro</b>ken <i class='ad'>buy</i>text<br>next &bogus;</p>"
    assert [line.text for line in extract_text_lines(html)] == [
        "R&D &lt; été unbroken text",
        "next &bogus;",
    ]


def test_text_to_tag_ratio_counts_non_link_characters_per_tag():
    lines = extract_text_lines(
        '<p>twelve chars</p><p>abc <a href="/">link</a></p><footer>furniture</footer>'
    )
    assert text_to_tag_ratios(lines).tolist() == [12 / 2, 4 / 4, 0]


def test_threshold_separates_two_clusters_but_does_not_split_one():
    assert 1 < cluster_threshold(np.array([0, 0.5, 1, 9, 10, 11])) < 9
    assert cluster_threshold(np.array([8.0, 9, 10])) < 8


def test_handles_edge_case_pages(spark):
    long_text = generate_text(5, 200_000)
    data = [
        *[
            (1, None),
            (2, ""),
            (3, f"<nav>{MENU_HTML}</nav>"),
            (None, "plain text"),
            (5, "<p>twice"),
            (5, "<p>twice"),
        ],
        (6, "<div>" * 20_000 + "deep" + "</span>" * 20_000),
        (7, f"<p>{long_text}</p>"),
        (8, "<p>kept<![bogus[ x ]]> too &#" + "9" * 5000 + ";<a href='cut off"),
    ]
    result_df = extract_text(
        with_conflicting_columns(create_dataframe(spark, PAGES_SCHEMA, data), "blocks")
    )
    assert rows(
        result_df.selectExpr("page_id", "array_join(blocks, '|')")
    ) == to_multiset(
        *[(1, ""), (2, ""), (3, ""), (None, "plain text"), (5, "twice"), (5, "twice")],
        *[(6, "deep"), (7, long_text), (8, "kept too \ufffd")],
    )
    assert extract_text(create_dataframe(spark, PAGES_SCHEMA, [])).collect() == []


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/!&#;[]-= '",
                "a",
                "p",
                "div",
                "li",
                "class",
                "<p>",
                "<nav>",
                "<article>",
                "</",
            ]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    blocks = extract_main_blocks(
        extract_text_lines("".join(fragments)), np.array([0.25, 0.5, 0.25])
    )
    assert all(block == " ".join(block.split()) != "" for block in blocks)
