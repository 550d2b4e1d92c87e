"""Tests for main-text extraction from HTML. All test pages are synthetic."""

import re
from html import unescape
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from gridmorrow.llm import queries
from gridmorrow.llm.extraction.blocks import leaf_blocks
from gridmorrow.llm.extraction.crf import ChainCrf, forward_backward
from gridmorrow.llm.extraction.extractor import (
    align_blocks,
    extract_main_text,
    fit_extractor,
    main_text,
)
from gridmorrow.llm.extraction.supervision import SyntheticPage, generate_weak_labels
from tests.llm.texts import (
    COLLIDING_COLUMNS,
    collect_rows,
    generate_text,
    read_sample_table,
    get_preserved_columns,
    with_colliding_columns,
)

ONE, TWO, NOISE = (generate_text(40, seed) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>The title</h1><p>{ONE}</p><p>Short.</p><p>{TWO}</p>"
MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(
        generate_weak_labels(spark.createDataFrame([(None,)], "html string"))
    )


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<p>a <b>bo</b>ld\n\t word<br>next<p>b &amp; &lt;c&gt; &#233;&nbsp;</p>",
            ["a bold word next", "b & <c> é"],
        ),
        (
            "<script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no</p> -->1 < 2",
            ["1 < 2"],
        ),
        (
            "<div title='a > b'>in<div>deep</div>out</div></span>end",
            ["in", "deep", "out", "end"],
        ),
        (
            "<p hidden>no</p><div style='display: none'><p>no</div><svg/>yes<script>never closed",
            ["yes"],
        ),
        ("<b><p>one</b> two</p>&#" + "9" * 5_000 + ";", ["one two", "�"]),
    ],
    ids=["inline", "unseen", "nested", "hidden", "broken"],
)
def test_leaf_blocks(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(11)
    for length in (1, 2, 7):
        emissions, transitions = rng.normal(size=length), rng.normal(size=(2, 2))
        paths = np.array(list(product((0, 1), repeat=length)))
        path_transition_counts = np.array(
            [
                np.bincount([2 * a + b for a, b in pairwise(path)] + [4])[:4]
                for path in paths
            ]
        )
        path_weights = np.exp(
            paths @ emissions + path_transition_counts @ transitions.ravel()
        )
        crf = ChainCrf(
            {str(i): weight for i, weight in enumerate(emissions.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([[str(i)] for i in range(length)])
            == paths[path_weights.argmax()].tolist()
        )

        padded = np.pad(emissions, (0, 2))
        mask = np.arange(length + 2) < length
        marginals, transition_counts = forward_backward(
            padded[None], transitions, mask[None]
        )
        assert marginals[0, :length] == pytest.approx(
            path_weights @ paths / path_weights.sum()
        )
        assert transition_counts.ravel() == pytest.approx(
            path_weights @ path_transition_counts / path_weights.sum()
        )


def test_alignment_ignores_matching_words_in_menus():
    texts = ["The", "news", "The news today", "It rained.", "news", "today"]
    assert align_blocks(texts, "The news today\nIt rained. news") == [
        False,
        False,
        True,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site{MENU_HTML}</header><main><article>{ARTICLE_HTML}</article><aside><p>{NOISE}</aside></main><footer>{NOISE}",
        f"<div id=cookieNotice>{NOISE}</div><div class=post>{ARTICLE_HTML}</div><div id=comments><p>{NOISE}<p>{NOISE}</div>",
        f"<article>{ARTICLE_HTML}<div class=ad>{NOISE}</div><form><label>Name</label></form><section class=comments>{NOISE}",
        f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>&copy; 2020 Someone</div>",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table>",
        ARTICLE_HTML,
    ],
    ids=["elements", "names", "inside", "bare", "table", "plain"],
)
def test_handwritten_layouts(model, page):
    assert main_text(page, model) == f"The title {ONE} Short. {TWO}"


def test_held_out_layouts(model):
    pages = [SyntheticPage(Random(seed)).page() for seed in range(1_000, 1_300)]
    assert sum(main_text(html, model) == text for html, text in pages) >= 0.92 * len(
        pages
    )


def test_handles_edge_case_pages_and_tables(spark, model):
    long_page = f"<article>{f'<p>{ONE}' * 10_000}"
    deep_page = "<div>" * 50_000 + f"<article><p>{ONE}"
    htmls = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        "<a href='" * 50_000,
        long_page,
        deep_page,
        deep_page,
    ]
    pages_df = spark.createDataFrame(
        list(enumerate(htmls)), "page_id long, html string"
    )
    rows = collect_rows(
        extract_main_text(with_colliding_columns(pages_df), model), "page_id"
    )
    assert [row["text"] for row in rows] == [
        "",
        "",
        "",
        "",
        " ".join([ONE] * 10_000),
        ONE,
        ONE,
    ]
    assert get_preserved_columns(rows[0]) == set(COLLIDING_COLUMNS)
    assert extract_main_text(pages_df.limit(0), model).count() == 0
    with pytest.raises(ValueError, match="no labelled block"):
        fit_extractor(
            spark.createDataFrame([(None, None)], "html string, main_text string")
        )


def test_page_texts_query_returns_exact_article_text(spark, small_inputs):
    def extract_article_text(html: str) -> str:
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    articles = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_sample_table(small_inputs, "pages")
    }
    rows = collect_rows(queries.page_texts(spark, small_inputs))
    assert {row["page_id"]: row["text"] for row in rows} == articles
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
