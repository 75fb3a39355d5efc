"""Tests for main text extraction on synthetic sites."""

import math

import pytest

from ebbwatch.llm.markup import Page
from ebbwatch.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    build_site_style_tree,
)
from ebbwatch.operators.joins import local_table
from tests.llm.corpus import generate_text, with_colliding_columns


def pages(spark, html_sources, make_url=lambda i: f"https://site.example/{i}"):
    return local_table(
        spark,
        [(i, make_url(i), html) for i, html in enumerate(html_sources)],
        "page_id long, url string, html string",
    )


def collect_main_texts(pages_df, config=PruningConfig()):
    return [
        row.text
        for row in extract_main_text(pages_df, config).orderBy("page_id").collect()
    ]


def test_detects_boilerplate_from_repetition_without_semantic_markup(spark):
    def make_page(seed):
        return (
            f"<div class=w><div class=k1>{generate_text(20, 0)}</div><div class=k2 id=post-{seed}><h1>Title {seed}</h1>"
            f"<p>{generate_text(30, seed)}<p>A line of every article.</p><div class=k3>Tell your friends</div>"
            f"<div><p>{generate_text(10, -seed)}</div></div><div><p>{generate_text(80, 1)}<p>Printed on day {seed}</div></div>"
        )

    seeds = range(10, 30)
    expected = [
        f"Title {s}\n{generate_text(30, s)}\nA line of every article.\n{generate_text(10, -s)}"
        for s in seeds
    ]
    assert (
        collect_main_texts(
            pages(spark, map(make_page, seeds)), PruningConfig(trust_markup=False)
        )
        == expected
    )
    separate_host_texts = collect_main_texts(
        pages(spark, map(make_page, seeds), lambda i: f"https://site{i}.example/"),
        PruningConfig(trust_markup=False),
    )
    assert all("Tell your friends" in text for text in separate_host_texts)


def test_excludes_unmarked_comments_even_when_longer_than_article(spark):
    articles = [generate_text(5 if seed == 0 else 90, seed) for seed in range(8)]
    html_sources = [
        f"<table><tr><td>{generate_text(9, 99)}<td><div><h1>No. {seed}</h1><div><p>{article}</div></div>"
        f"<div><div>{generate_text(30, -seed - 1)}</div><div>{generate_text(8, -seed - 50)}</div></div></table>"
        for seed, article in enumerate(articles)
    ]
    assert collect_main_texts(pages(spark, html_sources)) == [
        f"No. {seed}\n{article}" for seed, article in enumerate(articles)
    ]


def test_importance_scores_match_layout_and_block_entropies(spark):
    html_sources = ["<p>aa</p>", "<p>aa</p><hr>", "<p>bb</p>", "<p>cc</p>", "<p>cc</p>"]
    (root,) = build_site_style_tree(pages(spark, html_sources)).collect()
    assert root.pages == 4
    assert root.presentation == pytest.approx(
        -0.75 * math.log(0.75, 4) - 0.25 * math.log(0.25, 4), abs=1e-6
    )
    assert root.content == pytest.approx(1 - 0.5 * math.log(2, 4), abs=1e-6)


def test_falls_back_to_markup_when_host_has_too_few_distinct_pages(spark):
    def make_page(ending):
        return (
            "<header><h1>Site</h1></header><div><a href=/a>Home</a> | <a href=/b>About</a></div>"
            f"<div class=has-sidebar><h1>Title</h1><p>{generate_text(90, 1)}</p><div><p>Kept part</p></div><p>{ending}</p>"
            f"<form>Sign up</form><div id=comments><p>Me too, {ending}</div><p hidden>Unseen</div><footer>Legal</footer>"
        )

    endings = ["one", "one", "two"]
    expected = [
        f"Title\n{generate_text(90, 1)}\nKept part\n{ending}" for ending in endings
    ]
    assert collect_main_texts(pages(spark, map(make_page, endings))) == expected
    assert (
        collect_main_texts(pages(spark, map(make_page, endings), lambda i: None))
        == expected
    )


def test_handles_edge_case_pages_and_column_name_collisions(spark):
    expected_by_html = {
        None: "",
        "": "",
        "bare text": "bare text",
        "<nav>Menu</nav><article></article><footer>Legal</footer>": "",
        "<div>" * 5_000 + "deep": "deep",
        "<article>" + "<p>long" * 30_000: "\n".join(["long"] * 30_000),
    }
    pages_df = with_colliding_columns(pages(spark, expected_by_html), "text", "ratings")
    assert collect_main_texts(pages_df.union(pages_df)) == [
        text for text in expected_by_html.values() for _ in range(2)
    ]
    assert collect_main_texts(pages(spark, [])) == []


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        (
            "<P>a &amp;lt; b&#233;&copy;\n\t c<br>d<b>e</b></P>f",
            ["a &lt; bé© c de", "f"],
        ),
        (
            '<script>t="</p><p>";</script><style>p{}</style><!-- <p>x --><title>t</title>a',
            ["a"],
        ),
        (
            '<p title="a>b" data-x=it\'s>1 < 2</div></p><ul><li>x<li>y',
            ["1 < 2", "x", "y"],
        ),
        ("<svg viewBox='0'/>a<script>never closed", ["a"]),
        ("a<p class='cut off", ["a"]),
        pytest.param(
            f"&#{'9' * 5_000};&#{'0' * 5_000}65;&#{'0' * 5_000};",
            ["\ufffdA\ufffd"],
            id="overlong references",
        ),
    ],
)
def test_parses_html_into_text_blocks(source, blocks):
    assert [text for _, text in Page(source).blocks] == blocks
