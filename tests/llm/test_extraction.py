"""Tests for main text extraction. The HTML pages defined here are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tenantry.llm import lstm
from tenantry.llm.extraction import extract_main_text, main_texts, train_block_labeller
from tenantry.llm.layouts import SyntheticPage
from tenantry.llm.markup import parse_text_blocks
from tenantry.llm.queries import page_texts
from tests.comparing import assert_rows
from tests.llm.corpora import (
    make_text_df,
    generate_text,
    read_sample_column,
    with_conflicting_columns,
)

ONE, TWO, THREE, OTHER = (
    " ".join(generate_text(seed, 45).split()) + "." for seed in range(4)
)
NAV_LINKS_HTML = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "About")
)
ARTICLE_HTML = f"<h1>Big news</h1><p>{ONE}<p>{TWO}<p>{THREE}</p>"
LAYOUTS = {
    "tags": f"""<header><h1>Daily</h1></header><nav><ul>{NAV_LINKS_HTML}</ul></nav><main><article>{ARTICLE_HTML}
        <aside>{OTHER}</aside><footer>Filed under news</footer></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main><footer>{OTHER}</footer>""",
    "classes": f"""<body class="sidebar-left"><div class="cookieBanner">{OTHER}</div><div class="page has-sidebar">
        <div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{OTHER}</div></div><div id=sidebar><p>{OTHER}</div></div>""",
    "inside a form": f"<form><ul class='menu'>{NAV_LINKS_HTML}</ul><article>{ARTICLE_HTML}<form><p>{OTHER}</form></article></form>",
    "no hints": f"""<div class="x1"><ul>{NAV_LINKS_HTML}</ul></div><div class="x2">{ARTICLE_HTML}</div>
        <div class="x3"><h3>Most read</h3><ul>{NAV_LINKS_HTML}</ul></div>
        <div class="x4">© 2019 Daily. All rights reserved.</div>""",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td><a href=/>Privacy</a> <a href=/>Terms</a></table>",
    "bare": ARTICLE_HTML,
}


def make_pages_df(spark, rows):
    return make_text_df(spark, rows, "page_id", "html").withColumn(
        "url", lit(None).cast("string")
    )


@pytest.fixture(scope="module")
def labeller(spark):
    return train_block_labeller(make_pages_df(spark, []))


def extract_article_text(page):
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", page)[0])
        ).split()
    )


def test_extracts_sample_pages_without_semantic_tags_or_classes(samples, labeller):
    pages = list(read_sample_column(samples, "pages", "page_id", "html").values())
    stripped_pages = [
        re.sub(r'<(/?)(?:nav|article|footer|div class="ad")>', r"<\1div>", page)
        for page in pages
    ]
    actual = main_texts(labeller, pa.array(stripped_pages)).to_pylist()
    assert (
        np.mean(
            [
                text == extract_article_text(page)
                for text, page in zip(actual, pages, strict=True)
            ]
        )
        >= 0.9
    )


def test_extracts_article_text_from_sample_pages(spark, samples):
    expected = {
        page_id: extract_article_text(page)
        for page_id, page in read_sample_column(
            samples, "pages", "page_id", "html"
        ).items()
    }
    actual_df = page_texts(spark, f"{samples}/sf0.01").drop("url")
    assert_rows(
        actual_df, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p>a<b>b</b>\n c<br>d<p>e &amp;amp; &#x1F600;&nbsp;&lt;p&gt;",
            ["ab c d", "e &amp; 😀 <p>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no --><?xml?>a < b',
            ["a < b"],
        ),
        (
            '<div title="a>b">x</span></div>y<svg/>z<svg><text>no</text></svg>',
            ["x", "yz"],
        ),
        pytest.param(
            f"a&#{'9' * 5000};b", ["a\N{REPLACEMENT CHARACTER}b"], id="absurd reference"
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><p>cut <a href='",
            ["a", "b", "c", "d", "cut"],
        ),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [block.text for block in parse_text_blocks(markup)] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_handwritten_layouts(labeller, layout):
    assert main_texts(labeller, pa.array([LAYOUTS[layout]])).to_pylist() == [
        f"Big news {ONE} {TWO} {THREE}"
    ]


def test_accuracy_on_held_out_synthetic_pages(labeller):
    held_out_pages = [SyntheticPage(seed) for seed in range(10**6, 10**6 + 300)]
    expected = [
        " ".join(
            block.text
            for block in parse_text_blocks(page.html)
            if block.text in page.main
        )
        for page in held_out_pages
    ]
    actual = main_texts(
        labeller, pa.array([page.html for page in held_out_pages])
    ).to_pylist()
    assert (
        np.mean(
            [
                text == expected_text
                for text, expected_text in zip(actual, expected, strict=True)
            ]
        )
        >= 0.9
    )


def test_handles_empty_long_deeply_nested_and_duplicate_pages(spark, labeller):
    long_page = "<article>" + f"<p>{ONE}" * 5000
    nested_page = "<div>" * 50_000 + f"<article><p>{ONE}" + "</span>" * 50_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav><ul>{NAV_LINKS_HTML}</ul></nav>"),
        (4, long_page),
        (5, nested_page),
        (None, ONE),
        (None, ONE),
    ]
    actual_df = extract_main_text(
        with_conflicting_columns(make_pages_df(spark, rows), "text", "n_chars"),
        labeller,
    ).select("page_id", "text")
    assert_rows(
        actual_df,
        [
            (1, ""),
            (2, ""),
            (3, ""),
            (4, " ".join([ONE] * 5000)),
            (5, ONE),
            (None, ONE),
            (None, ONE),
        ],
    )
    assert main_texts(labeller, pa.array([None], pa.string())).to_pylist() == [""]
    assert extract_main_text(make_pages_df(spark, []), labeller).collect() == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(4, 5, 3, rng).items()
    }
    inputs = rng.normal(size=(9, 4))
    offsets = np.array([0, 2, 2, 7, 9])
    labels = rng.integers(2, size=9)

    def compute_loss(name, delta):
        probabilities = lstm.predict(
            {**weights, name: weights[name] + delta}, inputs, offsets
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in lstm.compute_gradients(
        weights, inputs, offsets, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)
