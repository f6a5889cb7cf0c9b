"""Tests for main text extraction from HTML. All pages are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from pyspark.sql import functions as F

from signtally.llm.html_blocks import extract_text_blocks
from signtally.llm.html_examples import generate_training_pages
from signtally.llm.html_extraction import extract_main_text, fit_block_tree
from signtally.llm.queries import html_main_text
from tests.llm.corpora import random_text, sample_rows
from tests.support import make_df, sort_rows, collect_sorted, sample_dir

LINKS = "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5))


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_training_pages(spark))


def extract_rows(pages: list[tuple], tree) -> list[tuple]:
    pages_df = make_df(pages, "page_id bigint, html string")
    input_df = pages_df.withColumns(
        {"url": F.lit(None).cast("string"), "text": F.lit(0)}
    )
    return collect_sorted(extract_main_text(input_df, tree).drop("url"))


def line_overlap(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the Jaccard similarity of actual and expected lines, micro-averaged over pages."""
    pairs = [
        (set(a[1].split("\n")), set(b[1].split("\n"))) for a, b in zip(actual, expected)
    ]
    return sum(len(a & b) for a, b in pairs) / sum(len(a | b) for a, b in pairs)


def test_extracts_exact_article_text_from_sample(spark):
    expected = []
    for page_id, url, page in sample_rows(
        "pages", "page_id", "url", "html", scale="sf0.01"
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))

    assert collect_sorted(html_main_text(spark, sample_dir("sf0.01"))) == expected


def test_removes_boilerplate_around_and_inside_article(tree):
    boilerplate = random_text(0, 60)
    page = f"""<html><head><title>Title</title><script>if (a<b) x("</p>")</script>
        <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav>
        <div id="cookie-consent">{boilerplate}</div><main><article>
        <header><h1>A &amp; B</h1></header><p>Short.<div class="ad slot">{boilerplate}</div>
        <p>One <b>bo</b>ld\n\t<a href="/x">link</a>&nbsp;here&#33;<!-- note --><p hidden>no</p>
        <ul><li>first<li>second</ul><form><p>{boilerplate}<input></form><style>p {{}}</style>
        <section id="comments"><article><p>{boilerplate}</p></article></section></article>
        <aside>{boilerplate}</aside></main><footer>{boilerplate}"""

    article = ["A & B", "Short.", "One bold link here!", "first", "second"]
    assert extract_rows([(1, page)], tree) == [(1, "\n".join(article))]


def test_keeps_nested_content_inside_article_tag(tree):
    long_text = random_text(5, 400)
    related_text = random_text(6, 500)
    page = f"""<div>{related_text}</div><article><h1>Title</h1><section><p>{long_text}</section><section>
        <div><div><p>Deep.</div></div><table><tr><td>1<td><a href="/">Source</a></table>"""

    assert extract_rows([(1, page)], tree) == [
        (1, f"Title\n{long_text}\nDeep.\n1\nSource")
    ]


def test_removes_unmarked_link_list_inside_article_tag(tree):
    first = random_text(7, 60)
    last = random_text(8, 40)
    page = (
        f"<article><h1>Title</h1><p>{first}</p><ul>{LINKS}</ul><p>{last}</p></article>"
    )

    assert extract_rows([(1, page)], tree) == [(1, f"Title\n{first}\n{last}")]


@pytest.mark.parametrize("wrapper", ["form", 'div class="layout sidebar-left"'])
def test_extracts_article_inside_page_level_wrapper(tree, wrapper):
    text = random_text(9, 80)
    with_article = (
        f"<{wrapper}><nav><ul>{LINKS}</ul></nav><article>{text}</article><footer>{text}"
    )
    without_article = f"<{wrapper}><p>{text}"

    assert extract_rows([(1, with_article), (2, without_article)], tree) == [
        (1, text),
        (2, ""),
    ]


def test_uses_word_and_link_features_without_semantic_markup(tree):
    article = [
        "A headline of some words",
        random_text(1, 70),
        random_text(2, 25),
        "So be it.",
        random_text(3, 90),
    ]
    body = f"<h1>{article[0]}</h1>" + "".join(f"<p>{text}</p>" for text in article[1:])
    page = f"<table><tr><td><ul>{LINKS}</ul><td>{body}<td><ul>{LINKS}</ul></table>(c) Example"

    assert extract_rows([(1, page)], tree) == [(1, "\n".join(article))]


def test_sample_extraction_is_accurate_without_semantic_markup(spark, tree):
    semantic_tag_pattern = re.compile(
        r'(?<=[</])(?:article|nav|footer|div class="ad")(?=>)'
    )
    pages = sample_rows("pages", "page_id", "html", scale="sf0.01")

    actual = extract_rows(
        [(n, semantic_tag_pattern.sub("div", page)) for n, page in pages], tree
    )

    assert line_overlap(actual, extract_rows(pages, tree)) >= 0.95


def test_block_classifier_is_accurate_on_unseen_pages(spark, tree):
    pages = collect_sorted(generate_training_pages(spark, 150, seed=1))

    actual = extract_rows([(n, page) for n, (page, _) in enumerate(pages)], tree)

    assert line_overlap(actual, pages) >= 0.95


def test_returns_text_for_every_edge_case_row(tree):
    long_text = random_text(4, 200_000)
    pages = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "<p><a href=x>"),
        (3, f"<article>{long_text}"),
    ]

    assert extract_rows(pages, tree) == sort_rows(
        [(None, ""), (1, ""), (1, ""), (2, ""), (3, long_text)]
    )
    assert extract_rows([], tree) == []


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("a</div>b</b></p>c<br/>d", ["a", "b", "c d"]),
        ("<b>a<p>b</b>c</p>", ["a", "bc"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("a&#" + "9" * 5000 + ";&bogus;", ["a\ufffd&bogus;"]),
        (
            "<p>a<svg><title>icon</title><path/></svg><noscript><p>no</p></noscript> b",
            ["a b"],
        ),
        ("<![odd]><?php x ?><p class>a < b", ["a < b"]),
    ],
    ids=["stray ends", "misnested", "deep", "references", "unseen", "declarations"],
)
def test_parser_tolerates_malformed_html(page, texts):
    assert [block.text for block in extract_text_blocks(page)] == texts
