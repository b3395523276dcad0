"""Tests for HTML parsing, sum-product inference (checked by brute force) and text extraction on held-out pages."""

import random
import re
from html import unescape
from itertools import product

import numpy as np
import pytest

from starkiln.llm import queries
from starkiln.llm.dom import parse
from starkiln.llm.extraction import (
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from starkiln.llm.page_features import boilerplate_mask
from starkiln.llm.tree_model import Forest, sum_product
from tests.llm.corpus import generate_text
from tests.support.sessions import get_query_plan

LABELLED_PAGE_SCHEMA = "html string, paragraphs array<string>"


def generate_page(seed, semantic_markup):
    """Return a synthetic HTML page and its main paragraphs. Without `semantic_markup`, every section is a plain div."""
    rng = random.Random(seed)

    def generate_sentence(max_words):
        return f"{generate_text(rng.random(), rng.randint(8, max_words))}."

    def render_section(tag, class_name, inner_html):
        return (
            f'<{tag} class="{class_name}">{inner_html}</{tag}>'
            if semantic_markup
            else f"<div>{inner_html}</div>"
        )

    title, *body = paragraphs = [
        generate_sentence(9),
        *(generate_sentence(90) for _ in range(rng.randint(1, 6))),
        "Yes.",
    ]
    links = "".join(
        f'<li><a href="/">{generate_text(link_index, 2)}</a>'
        for link_index in range(rng.randint(2, 6))
    )
    comments = "".join(
        render_section(
            "div",
            "comment",
            f"<h4>{generate_text(seed, 1)}</h4><p>{generate_sentence(120)}",
        )
        for _ in range(seed % 4)
    )
    sections = [
        render_section("nav", "menu", f"<ul>{links}</ul>"),
        render_section(
            "div", "cookie-notice", f"<p>{generate_sentence(40)}<button>OK</button>"
        ),
        render_section(
            "article",
            "post",
            f"<h1>{title}</h1>" + "".join(f"<p>{paragraph}" for paragraph in body),
        ),
        render_section("section", "comments", comments),
        render_section("footer", "bottom", f"&copy; {generate_sentence(20)}"),
    ]
    return f"<title>{title}</title>{''.join(sections)}", paragraphs


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, generate_page(seed, True)[0]) for seed in range(80)]
    pages_df = spark.createDataFrame(rows, "page_id int, html string")
    return fit_content_model(label_by_markup(pages_df, max_pages=60))


def parse_text_blocks(html):
    return [node.text for node in parse(html).nodes if node.text]


def extract_texts(spark, model, html_pages):
    return [
        row.text
        for row in extract_main_text(
            spark.createDataFrame(zip(html_pages), "html string"), model
        ).collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a&amp;b &#233;&#x41; &lt;i&gt; &amp;lt;</p>", ["a&b éA <i> &lt;"]),
        ("<p> one\n\t<b>bo</b>ld<br>two </p>", ["one bold two"]),
        ("<p><b>open<p>next</b> on<div>last", ["open", "next on", "last"]),
        ('<script>var t="</p>";</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        (
            "<div>before<p>in</p>after</div></div></span>out",
            ["before", "in", "after", "out"],
        ),
        (
            '<p>seen<span hidden>un<span>seen</span>!</span> too<div style="display: none"><p>no</div>',
            ["seen too"],
        ),
        ("<div><svg><text>no</div>yes<select><option>no</select>", ["yes"]),
        ("<![odd]><p>1 < 2 <![CDATA[x]]>", ["1 < 2"]),
        ("<head><title>name</title><body hidden>text", ["text"]),
        ("<p>one<picture><source><img></picture>word", ["oneword"]),
    ],
)
def test_parses_visible_text_blocks(html, blocks):
    assert parse_text_blocks(html) == blocks


def test_missing_end_tags_do_not_cause_nesting():
    nodes = parse("<ul><li><p>a<li>b</ul><table><tr><td>c<td>d<tr><td>e").nodes
    assert [node.depth for node in nodes if node.text] == [4, 3, 4, 4, 4]


def test_implicit_tag_closing_is_scoped_to_enclosing_table_or_list():
    nodes = parse(
        "<table><tr><td><ul><li>a<td>b<table><tr><td>c</table><tr><td>d</table>"
    ).nodes
    assert [node.depth for node in nodes if node.text] == [6, 4, 7, 4]
    nodes = parse("<ul><li><div>a<ul><li>b</ul><li>c</ul>").nodes
    assert [node.depth for node in nodes if node.text] == [4, 6, 3]


@pytest.mark.parametrize(
    "html",
    [
        '<article class="post tag-social author-al">story</article><div class="box author-bio">{}</div>',
        '<div class="sidebar-layout"><main>story</main><div class="sidebar">{}</div></div>',
        '<div class="post comments-open"><h1>story</h1></div><div class="post-comments">{}</div>',
        "<news-item>story</news-item><cookie-banner>{}</cookie-banner>",
    ],
)
def test_boilerplate_names_on_wrappers_do_not_mask_main_content(html):
    page = parse(html.format(generate_text(0, 50)))
    assert [
        node.text
        for node, is_boilerplate in zip(page.nodes, boilerplate_mask(page))
        if node.text and not is_boilerplate
    ] == ["story"]


def test_block_inherits_inline_element_names_only_when_fully_spanned():
    nodes = parse(
        '<div class="has-ads topStory"> <span class="ad">buy <b>now</b></span><p><i id="x">a</i> b'
    ).nodes
    assert [node.names for node in nodes[1:]] == [("top", "story"), ("ad",), (), ()]


def test_sum_product_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 3, 0, -1, 6, -1])
    depths = np.array([0, 1, 2, 2, 3, 1, 0, 1, 0])
    forest = Forest(parents, depths, rng.integers(3, size=9))
    unary_scores = rng.normal(size=9)
    pairwise_scores = rng.normal(size=(3, 2, 2))
    labellings = np.array(list(product((0, 1), repeat=9)))
    edge_scores = pairwise_scores[
        forest.edge_kinds, labellings[:, parents], labellings
    ] * (depths > 0)
    weights = np.exp(labellings @ unary_scores + edge_scores.sum(axis=1))
    beliefs = sum_product(forest, unary_scores, pairwise_scores)
    assert beliefs.log_partition == pytest.approx(np.log(weights.sum()))
    assert beliefs.marginals == pytest.approx(weights @ labellings / weights.sum())
    assert beliefs.pairs[4, 1, 0] == pytest.approx(
        weights @ (labellings[:, 3] > labellings[:, 4]) / weights.sum()
    )


@pytest.mark.parametrize("marked", [True, False])
def test_extracts_held_out_pages_with_and_without_semantic_markup(spark, model, marked):
    html_pages, paragraphs = zip(
        *(generate_page(seed, marked) for seed in range(1_000, 1_060))
    )
    exact_matches = [
        text == " ".join(expected)
        for text, expected in zip(extract_texts(spark, model, html_pages), paragraphs)
    ]
    assert np.mean(exact_matches) >= 0.95


def test_trained_model_favours_matching_parent_and_child_labels(model):
    assert all(
        scores[0, 0] + scores[1, 1] > scores[0, 1] + scores[1, 0]
        for scores in model.tables
    )


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    paragraphs = [f"{generate_text(seed, 40)}." for seed in range(4_000)]
    article = "<article><h1>Title</h1>" + "".join(
        f"<p>{paragraph}" for paragraph in paragraphs
    )
    html_pages = [
        None,
        "",
        "<script>x</script>",
        "</p><",
        article,
        "<div>" * 5_000 + "x",
    ]
    *empty_texts, long_text, nested_text = extract_texts(spark, model, html_pages)
    assert empty_texts[:3] == ["", "", ""]
    assert long_text == " ".join(["Title", *paragraphs])
    assert nested_text in ("", "x")


def test_handles_duplicate_rows_column_conflicts_and_empty_input(spark, model):
    html, paragraphs = generate_page(500, True)
    df = spark.createDataFrame(
        [(html, 1, 2)] * 2, "html string, text int, extracted int"
    )
    rows = extract_main_text(df, model).select("text", "n_chars", "extracted").collect()
    assert rows == [(" ".join(paragraphs), len(" ".join(paragraphs)), 2)] * 2
    assert extract_main_text(df.limit(0), model).collect() == []
    untrained_model = fit_content_model(
        spark.createDataFrame([(None, ["x"]), ("<p>x", None)], LABELLED_PAGE_SCHEMA)
    )
    assert extract_texts(spark, untrained_model, ["<nav>all</nav><p>of it"]) == [
        "all of it"
    ]


def test_extracts_sample_pages_in_single_scan(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    result_df = extract_main_text(
        pages_df, fit_content_model(label_by_markup(pages_df, max_pages=50))
    )
    assert "Exchange" not in get_query_plan(result_df)
    for row in result_df.collect():
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
