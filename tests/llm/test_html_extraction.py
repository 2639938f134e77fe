"""Test article extraction across several synthetic page layouts."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import random_text, table
from tripmill.llm.html_extraction import (
    extract_main_text,
    gaussian_smooth,
    extract_article_text,
    two_means_threshold,
)
from tripmill.llm.queries import read_table, page_main_texts

RNG = random.Random(1)
BLOCKS = [
    "Headline",
    "Hi.",
    random_text(RNG, 90),
    "Yes.",
    "No.",
    "So.",
    random_text(RNG, 60),
    "End.",
]
ARTICLE_HTML = f"<h1>{BLOCKS[0]}</h1>" + "".join(
    f"<p>{block}</p>" for block in BLOCKS[1:]
)
NAV_LINKS_HTML = "<ul>" + "<li><a href='/'>Another page of this site</a>" * 8 + "</ul>"
FILLER_HTML = f"<p>{random_text(RNG, 300)}</p>"

LAYOUTS = {
    "bare": ARTICLE_HTML,
    "semantic": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<aside>{FILLER_HTML}</aside></main><footer>{FILLER_HTML}</footer>",
    "named": f"<div class='cookieBar'>{FILLER_HTML}</div><div id='post'>{ARTICLE_HTML}</div>"
    f"<section id='comments'><article>{FILLER_HTML}</article></section>",
    "nameless": f"<div>Site</div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div>"
    "<div><span>All</span> <b>rights</b> <i>kept</i></div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}</table>",
    "wrapped": f"<form><div class='has-sidebar'><main>{ARTICLE_HTML}</main>{NAV_LINKS_HTML}</div></form>",
    "interrupted": "<article>"
    + ARTICLE_HTML.replace(
        "<p>No.", "<div class='ad'>Buy it</div><form><p>Sign up</p></form><p>No."
    )
    + f"<p><a href='/'>Read on</a></p><div hidden>{FILLER_HTML}</div></article>",
    "discussed": f"<div><article>{ARTICLE_HTML}</article><div><h2>Readers say</h2>{FILLER_HTML}</div></div>",
    "unclosed": f"<nav>{NAV_LINKS_HTML}</nav><article>"
    + ARTICLE_HTML.replace("</p>", "<b><br>"),
}
FUZZ_FRAGMENTS = re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + [*"x<&#;![]>"] * 9


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='</p>long text'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body><!-- note -->{LAYOUTS[layout]}"
    assert extract_article_text(page) == "\n\n".join(BLOCKS)


def test_prefers_main_content_over_teaser_in_article_tag():
    teaser = f"<article><p>{random_text(random.Random(2), 15)}</p></article>"
    assert extract_article_text(f"<div>{ARTICLE_HTML}</div>{teaser}") == "\n\n".join(
        BLOCKS
    )


def test_extracts_all_articles_on_page():
    assert extract_article_text(
        f"<article>{ARTICLE_HTML}</article>" * 2
    ) == "\n\n".join(BLOCKS * 2)


def test_decodes_entities_and_collapses_whitespace():
    page = "<p> Fish &amp;\n\t chips&nbsp;&#8364;5 <b>to</b>day<br>&lt;only&gt; <a>here</a> </p>"
    assert extract_article_text(page) == "Fish & chips €5 today <only> here"


def test_smoothing_and_threshold_keep_short_content_line_and_drop_boilerplate():
    smoothed = gaussian_smooth(np.array([0, 1, 0, 0, 6, 6, 1, 6, 6, 0, 0, 1, 0.0]), 1.0)
    assert np.flatnonzero(smoothed >= two_means_threshold(smoothed)).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_fuzzed_html_yields_trimmed_text(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_handles_edge_case_pages(spark):
    nested_page = "<div>" * 20_000 + "deep"
    long_page = "<p>Some words here.</p>" * 20_000
    # Deliberately malformed: an unknown marked section and a huge, unterminated character reference.
    malformed_page = "<![odd[x]]>&#" + "9" * 5000
    pages = [
        None,
        "",
        "<nav>Menu</nav>",
        "plain",
        "plain",
        malformed_page,
        nested_page,
        long_page,
    ]
    pages_df = table(spark, list(enumerate(pages)), "n int, html string").selectExpr(
        "*", "n AS text"
    )
    texts = [row.text for row in extract_main_text(pages_df).orderBy("n").collect()]
    assert texts[:-1] == ["", "", "", "plain", "plain", "�", "deep"]
    assert texts[-1] == "\n\n".join(["Some words here."] * 20_000)
    assert extract_main_text(pages_df.filter("n < 0")).collect() == []


def test_sample_page_text_matches_article_elements(spark, sample_dir):
    expected = {}
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        expected[page.page_id] = "\n\n".join(filter(None, blocks))
    rows = page_main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
