"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import generate_text
from tianguis.llm import jobs
from tianguis.llm.bilstm import UNLABELLED, BiLSTM
from tianguis.llm.corpus import Corpus
from tianguis.llm.html_blocks import extract_leaf_blocks
from tianguis.llm.html_extraction import extract_main_text, fit_block_labeller

PAGES_SCHEMA = "page_id long, url string, html string"
MENU = "<ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/a'>About us</a></ul>"

# {0} is the headline, {1} to {3} are article paragraphs, and {4} and {5} are long boilerplate texts.
LAYOUTS = [
    f"""<body class="has-sidebar"><header><h1>The Daily Site</h1><nav>{MENU}</nav></header>
    <div id="cookieNotice">We use cookies to improve your visit. <button>Accept</button></div>
    <main><article><header><h1>{{0}}</h1></header><p>{{1}}</p><div class="ad-slot">{{4}}</div><p>{{2}}<p>{{3}}
    <footer>Filed under news</footer></article><section id="comments"><h2>2 comments</h2>
    <article class="comment"><p>{{5}}</p></article></section></main><aside><h3>Read on</h3><p>{{4}}</p></aside>
    <form><label>Mail</label><input><button>Join</button></form><footer>&copy; Site</footer>""",
    f"""<div class="topbar">{MENU}</div><div class="wrap"><div class="sidebar"><p>{{4}}</p></div><div class="post">
    <h1>{{0}}</h1><div class="entry-content"><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div></div>
    <div class="comment-list"><div><b>ann</b><p>{{5}}</p></div></div></div>
    <div id="footer">All rights reserved</div>""",
    f"<div>{MENU}</div><div><h1>{{0}}</h1><p>{{1}}</p><p>{{2}}</p><p>{{3}}</p></div>"
    f"<div>{MENU}</div><div>&copy; Site 2020</div>",
    f"<table><tr><td>{MENU}<td><h1>{{0}}</h1><p>{{1}}<p>{{2}}<p>{{3}}<tr><td>&copy; Site 2020</table>",
    f"""<form id="page"><div class="header">{MENU}</div><div class="main has-sidebar"><h1>{{0}}</h1><p>{{1}}</p>
    <p>{{2}}</p><p>{{3}}</p></div><div role="dialog"><p>{{4}}</p></div><div class="footer">Contact</div></form>""",
]


@pytest.fixture(scope="module")
def labeller(spark, small_tables):
    return fit_block_labeller(Corpus(spark, small_tables).pages)


def test_extracts_blocks_from_malformed_html():
    page = """<!DOCTYPE html><title>a < b</title><script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->
        <P title="a>b">One <b>bo</b>ld&nbsp;&amp;\n\t&#x1F600;<br>line<p>1 < 2 &lt;p&gt;<span hidden>no</span></i></p>
        <svg/><svg><text>no</text></svg><ul><li>a<li><a href=/x>b</ul>
        <div style="display: none"><p>no</div>end<a href="cut"""
    blocks = extract_leaf_blocks(page)
    assert [block.text for block in blocks] == [
        "One bold & 😀 line",
        "1 < 2 <p>",
        "a",
        "b",
        "end",
    ]
    assert [block.link_share for block in blocks] == [0, 0, 0, 1, 0] and blocks[
        -1
    ].depth == 0


def test_counts_elements_closed_before_each_block():
    blocks = extract_leaf_blocks(
        "<div><section><p>a <b>b</b><p>c</section></div><p>d</p>e<div>f</div>"
    )
    assert [block.levels_left for block in blocks] == [0, 1, 3, 1, 0]


@given(
    st.lists(
        st.sampled_from(
            [*"<>=\"'x ", "</", "<p", "<a ", "<!--", "<script>", "&#", "9" * 5000]
        )
    )
)
def test_parses_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in extract_leaf_blocks("".join(fragments))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = BiLSTM(5, 4, 3, dtype=np.float64)
    inputs = rng.standard_normal((9, 5))
    bounds = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(UNLABELLED, 2, 9)

    def compute_loss():
        logits = network.log_odds(network.embed(inputs), bounds)
        return (np.logaddexp(0, logits) - labels * logits)[labels != UNLABELLED].sum()

    for name, gradient in network.gradients(inputs, bounds, labels).items():
        perturbation = 1e-7 * rng.standard_normal(gradient.shape)
        baseline_loss = compute_loss()
        network.weights[name] += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_learns_long_range_dependencies_in_both_directions():
    def make_example(first, last):
        return np.array([[first], [0], [0], [0], [0], [last]], np.float32), np.full(
            6, int(first + last == 2)
        )

    examples = [make_example(first, last) for first in (-1, 1) for last in (-1, 1)]
    network = BiLSTM(1)
    network.fit(examples, n_steps=150)
    for inputs, labels in examples:
        assert (
            (network.log_odds(network.embed(inputs), np.array([0, 6])) > 0) == labels
        ).all()


def test_extracts_main_text_from_handwritten_layouts(spark, labeller):
    rng = random.Random(1)
    page_contents = [
        [
            generate_text(rng, 6),
            *(generate_text(rng, rng.randint(20, 80)) for _ in range(5)),
        ]
        for _ in range(30)
    ]
    pages = spark.createDataFrame(
        [
            (i, "", LAYOUTS[i % 5].format(*parts))
            for i, parts in enumerate(page_contents)
        ],
        PAGES_SCHEMA,
    )
    expected = [
        "\n\n".join(part.replace("\n", " ") for part in parts[:4])
        for parts in page_contents
    ]
    assert [
        row.text for row in extract_main_text(pages, labeller).collect()
    ] == expected


def test_extracts_short_paragraphs_in_divs(spark, labeller):
    layouts = [
        f"<nav>{MENU}</nav><article><h1>{{}}</h1><div>{{}}</div><div>{{}}</div><div>{{}}</div></article>",
        f"""<html><body><header>{MENU}</header><main><article><h1>{{}}</h1><div class="para">{{}}</div>
        <div class="para">{{}}</div><div class="para">{{}}</div></article></main><footer>Contact</footer>""",
    ]
    rng = random.Random(3)
    paragraph_lengths = [
        rng.sample([rng.randint(1, 7), rng.randint(20, 80), rng.randint(20, 80)], 3)
        for _ in range(200)
    ]
    page_contents = [
        [generate_text(rng, n).replace("\n", " ") for n in (6, *lengths)]
        for lengths in paragraph_lengths
    ]
    pages = spark.createDataFrame(
        [
            (i, "", layouts[i % 2].format(*parts))
            for i, parts in enumerate(page_contents)
        ],
        PAGES_SCHEMA,
    )
    actual = extract_main_text(pages, labeller).collect()
    assert (
        sum(row.text == "\n\n".join(page_contents[row.page_id]) for row in actual)
        >= 190
    )


def test_edge_case_rows(spark, labeller):
    rng = random.Random(2)
    paragraphs = [generate_text(rng, 20).replace("\n", " ") for _ in range(20_000)]
    long_page = f"<html><body><nav>{MENU}</nav><article><p>{'<p>'.join(paragraphs)}</article><footer>end</footer>"
    rows = [
        (1, None, None),
        (None, "u", ""),
        (2, "u", f"<nav>{MENU}</nav>"),
        (2, "u", "<div>" * 50_000),
        (3, "u", long_page),
    ]
    pages = spark.createDataFrame(rows + rows[:1], PAGES_SCHEMA).selectExpr(
        "*", "'extra' as text", "1 as n_blocks"
    )
    texts = [row.text for row in extract_main_text(pages, labeller).collect()]
    assert texts == ["", "", "", "", "\n\n".join(paragraphs), ""]


def test_empty_input(spark):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    assert (
        extract_main_text(
            pages, fit_block_labeller(pages, n_generated=20, n_steps=2)
        ).collect()
        == []
    )


def test_page_texts_job_matches_reference(spark, large_tables):
    def extract_article_text(page):
        blocks = re.split(
            "<p>|</h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in Corpus(spark, large_tables).pages.collect()
    }
    actual = jobs.page_texts(spark, large_tables).collect()
    assert {row.page_id: row.text for row in actual} == expected and all(
        row.n_chars == len(row.text) for row in actual
    )
