"""Tests for main text extraction from synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapelake.llm import html_extraction
from tapelake.llm.html_extraction import (
    find_max_score_region,
    extract_page_text,
    weights_from_counts,
)
from tests.llm.support import collect_column, generate_text

PRIORS = weights_from_counts({})
BLOCKS = [
    "A short title",
    generate_text(1, 60),
    "Yes.",
    generate_text(2, 45),
    "It ends here.",
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "".join(f"<p>{block}</p>\n" for block in BLOCKS[1:])
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 3)}</a>' for n in range(6))
    + "</ul>"
)
NOISE = generate_text(3, 12)
CHATTER = generate_text(4, 400)
ADVERT = f'<div class="inlineAd"><p>{NOISE}</p></div>'
TAG_SOUP_TOKENS = "<p> </p> <a> </a> <li> <nav> </nav> <main> <br> <h1> < & x".split()
PAGE_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><header>{TITLE}"
    f"</header>{BODY}<footer>{NOISE}</footer></article><aside>{CHATTER}</aside></main>",
    "unnamed comments": f"<article>{TITLE}{BODY}</article><article><p>{CHATTER}</article>",
    "comments within": f'<article>{TITLE}{BODY}<section id="comments"><p>{CHATTER}</section>',
    "title outside": f"<div>{NOISE}</div>{TITLE}<article>{BODY}</article><p>{NOISE}</p>",
    "named divs": f'<div id="cookie-notice">{NOISE}</div><div class="page has-sidebar"><div>{TITLE}'
    f'{BODY.replace("<p>Yes", ADVERT + "<p>Yes")}</div><div class="sidebar">{CHATTER}</div></div>',
    "nameless divs": f"<div>{NOISE}</div><div>{LINKS}</div><div><div>{TITLE}{BODY}</div></div>"
    f"<div>{LINKS}</div><div><p>{NOISE}</p></div>",
    "nameless comments": f"<div>{TITLE}{BODY.replace('p>', 'div>')}</div>"
    + f"<div><div><p>{NOISE} {NOISE}</p></div></div>" * 30,
    "table": f"<table><tr><td>{LINKS}<td>{TITLE}{'<br> <br>'.join(BLOCKS[1:])}<td>{LINKS}</table>",
    "all in a form": f"<form><nav>{LINKS}</nav>{TITLE}{BODY}<button>Send it</button></form>",
    "menu within": f"<main>{TITLE}{LINKS}{BODY}<form><p>{NOISE}</p></form></main>",
    "teaser": f"<div>{TITLE}{BODY}</div><div><article><h2>More</h2><p>Read on</p></article></div>",
    "open menu": f"<nav>{LINKS}<article>{TITLE}{BODY}</article><p hidden>{CHATTER}",
}


@pytest.mark.parametrize("layout", PAGE_LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_page_text(PAGE_LAYOUTS[layout], PRIORS) == "\n\n".join(BLOCKS)


def test_strips_markup_decodes_entities_and_normalizes_whitespace():
    page = """<!DOCTYPE html><head><title>No</title><style>p{}</style></head><ARTICLE>
        <P title="a > b">un<B>brok</b>en&nbsp;&amp;lt; &#233;&#xE9;&eacute;\n 1 < 2<br>next
        <script>let end = "</p>";</script><!-- <p>no</p> --><p><b>open<p>last</b> one</article>"""
    assert (
        extract_page_text(page, PRIORS)
        == "unbroken &lt; ééé 1 < 2 next\n\nopen\n\nlast one"
    )


@pytest.mark.parametrize(
    "fragment", ["<a ", "<!--", "<div>", "<b>x</i>", '<a b="', "<p><b>", "9"]
)
def test_parses_long_malformed_markup(fragment):
    assert extract_page_text(
        f"<article><h1>Kept</h1>&#{fragment * 50_000}", PRIORS
    ).startswith("Kept")


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
def test_tag_soup_yields_trimmed_blocks(tokens):
    text = extract_page_text("".join(tokens), PRIORS)
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-5, 5)))
def test_max_score_region_matches_brute_force(scores):
    subarray_sums = [
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    ]
    assert sum(scores[find_max_score_region(scores)]) == max(subarray_sums)


def test_weights_learned_from_labels_outperform_priors(spark):
    labels = [generate_text(seed, 50) for seed in range(400)]
    rows = [
        (f"<p>{label}</p><div>{generate_text(999, 30)}</div>", label)
        for label in labels
    ]
    pages_df = spark.createDataFrame(rows[1:], "html string, truth string")
    weights = html_extraction.learn_weights(pages_df, label_column="truth")
    assert (
        extract_page_text(rows[0][0], weights)
        == rows[0][1]
        != extract_page_text(rows[0][0], PRIORS)
    )
    assert all(
        (score < 0) == kind.startswith("<") for (_, kind), score in weights.items()
    )


def test_extract_main_text_handles_edge_case_and_duplicate_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        ("bare  text", "bare text"),
    ]
    cases += [(page, "\n\n".join(BLOCKS)) for page in PAGE_LAYOUTS.values()] * 2
    rows = [(page_id, page) for page_id, (page, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").withColumn(
        "text", F.lit(0)
    )
    result_df = html_extraction.extract_main_text(
        pages_df, html_extraction.learn_weights(pages_df)
    )
    assert collect_column(result_df, "text", "page_id") == [text for _, text in cases]


def test_empty_input_returns_priors_and_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert html_extraction.learn_weights(pages_df) == PRIORS
    assert html_extraction.extract_main_text(pages_df, PRIORS).collect() == []
