"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import queries
from millrace.llm.html_blocks import parse_blocks
from millrace.llm.html_extraction import (
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from millrace.llm.min_cut import find_min_cut
from millrace.llm.tables import read_table
from tests.llm.corpus import table, split_words
from tests.support.compare import assert_rows_equal, collect_tuples

SCHEMA = "page_id bigint, html string"
LONG_PARAGRAPH = "The old mill ground flour for the whole valley, until the river changed its course one spring."
MENU_HTML = "<ul>" + "<li><a href='/x'>Section</a>" * 5 + "</ul>"

CASES = {
    None: "",
    "": "",
    f"<nav>{MENU_HTML}</nav><footer><p>{LONG_PARAGRAPH}</footer>": "",
    "<article><p> a &amp;lt; b&#33;\n\t<b>bo</b>ld<br>next&nbsp;line 1 < 2 </article>": (
        "a &lt; b! bold next\xa0line 1 < 2"
    ),
    "<MAIN><P title='a>b'>One.<script>x = '</p><p>no';</script><!-- <p>no --> Two.<P>Three.": "One. Two.\n\nThree.",
    (
        f"<title>Site</title><header><h1>Site name</h1></header><div id='cookieNotice'><p>{LONG_PARAGRAPH}</div>"
        f"<main><article><header><h1>Headline</h1></header><p>{LONG_PARAGRAPH}<div class='ad slot'>{LONG_PARAGRAPH}</div>"
        f"<h2>Part</h2><ul><li>one<li>two</ul><p hidden>no<p>Yes<span class=share> no</span>.<form><p>{LONG_PARAGRAPH}</form>"
        f"</article><section class='comments'><article><p>{LONG_PARAGRAPH * 9}</article></section></main><aside><p>{LONG_PARAGRAPH}"
    ): f"Headline\n\n{LONG_PARAGRAPH}\n\nPart\n\none\n\ntwo\n\nYes.",
    (
        f"<div>{MENU_HTML}</div><div><h1>Headline</h1><p>{LONG_PARAGRAPH}</p><div>So</div><p>{LONG_PARAGRAPH}</p></div>"
        f"<div>{MENU_HTML}<div>© 2020 Some Site</div></div>"
    ): f"Headline\n\n{LONG_PARAGRAPH}\n\nSo\n\n{LONG_PARAGRAPH}",
    f"<form><div class=menu>{MENU_HTML}</div><h1>Headline</h1><p>{LONG_PARAGRAPH}</p></form>": f"Headline\n\n{LONG_PARAGRAPH}",
    f"<div class='page has-sidebar'><article class='tag-social'><p>{LONG_PARAGRAPH}</article><div class=sidebar>{LONG_PARAGRAPH}": LONG_PARAGRAPH,
    "<article>"
    + "<div>" * 5000
    + f"<p>{LONG_PARAGRAPH}" * 5000: "\n\n".join([LONG_PARAGRAPH] * 5000),
    f"<article><p>&#{'9' * 5000}; end.<p class='cut off": "\N{REPLACEMENT CHARACTER} end.",
}


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(-6, 6), min_size=6, max_size=6),
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=10),
)
def test_min_cut_returns_minimum_cost_labelling(terminal_weights, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        ), sum(labels)

    assert compute_cost(find_min_cut(terminal_weights, edges)) == min(
        map(compute_cost, product([False, True], repeat=6))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ p li td tr b a div nav <p> </p> <li> <td> </b> <b> <!-- --> ' = &# x".split()
            + [" "]
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_blocks(fragments):
    assert all(
        block.text == " ".join(split_words(block.text)) != ""
        for block in parse_blocks("".join(fragments))
    )


def test_extracts_main_text_with_fitted_classifier(spark):
    rows = [*enumerate(CASES), (3, list(CASES)[3]), (None, list(CASES)[4])]
    pages_df = table(spark, rows, SCHEMA, ["TEXT", "n_blocks", "added"])
    classifier = fit_block_classifier(pages_df)
    assert classifier != BlockClassifier()
    result_df = extract_main_text(pages_df, classifier).select(
        "page_id", "added", "text"
    )
    assert_rows_equal(
        result_df, [(page_id, "clash", CASES[page]) for page_id, page in rows]
    )


def test_smoothing_keeps_short_block_between_content_blocks(spark):
    pages_df = table(
        spark,
        [
            (
                1,
                f"<div><p>{LONG_PARAGRAPH}</p><div>So</div><p>{LONG_PARAGRAPH}</p></div>",
            )
        ],
        SCHEMA,
    )
    assert [
        extract_main_text(pages_df, smoothness=weight).first()["n_kept_blocks"]
        for weight in (0, 1.5)
    ] == [2, 3]


def test_empty_input(spark):
    pages_df = table(spark, [], SCHEMA)
    assert extract_main_text(pages_df, fit_block_classifier(pages_df)).count() == 0


def test_page_texts_query_extracts_article_text(spark, small_dir):
    expected = []
    for page_id, url, page in collect_tuples(read_table(spark, small_dir, "pages")):
        blocks = re.split(
            "<p>", page.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n\n".join(
            filter(
                None,
                (
                    " ".join(split_words(html.unescape(re.sub("<.*?>", "", block))))
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, small_dir), expected)
