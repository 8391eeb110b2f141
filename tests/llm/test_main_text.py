"""Main text of pages that are made up for the tests."""

from __future__ import annotations

import time

import pytest

from vitrine.llm.main_text import extract, main_text

PROSE = "The house of the old man is on the hill, and it was built for the family in the year of the war."
AROUND = [
    "<header><h1>The site</h1></header>", f"<nav><ul><li><a href=1>{PROSE}</a></ul></nav>",
    f"<div class='cookie-notice'><p>{PROSE}</div>", f"<form><p>{PROSE}</p><input value=x></form>",
    f"<aside>{PROSE}</aside>", f"<div id=comments><article><p>{PROSE}</article></div>",
    f"<script>let a = '<p>{PROSE}</p>';</script>", f"<!-- <p>{PROSE}</p> -->",
    f"<div class='ad'>{PROSE}</div>", f"<footer>{PROSE}</footer>", f"<p hidden>{PROSE}</p>"]


@pytest.mark.parametrize("around", AROUND)
def test_what_surrounds_the_article_is_left_out(around):
    inside = f"<h1>Title</h1><p>{PROSE}<p>Short <b>wo</b>rds.<br>More"
    want = f"Title {PROSE} Short words. More"
    assert main_text(f"<body>{around}<article>{inside}</article>{around}</body>") == want
    assert main_text(f"<body class='has-sidebar'>{around}<div>{inside}</div>{around}") == want
    if "header" not in around:
        assert main_text(f"<article>{inside}{around}</article>") == want


def test_references_and_white_space():
    page = "<article><p>a&amp;b &lt;p&gt;&nbsp;&#x4e2d;\n\n c</p></article>"
    assert main_text(page) == "a&b <p> 中 c"


def test_undecided_blocks_follow_their_neighbours():
    links = "<ul><li><a href=1>one</a><li><a href=2>two</a></ul>"
    page = f"<body>{links}<p>near links</p>{links}<h2>Heading</h2><p>{PROSE}</p><p>near prose</p><p>{PROSE}</p>"
    assert main_text(page) == f"Heading {PROSE} near prose {PROSE}"
    assert main_text(f"<article><p>{PROSE}</p><h2>Read on</h2>{links}</article>") == PROSE
    assert main_text("<body><p>中文没有停用词。</p></body>") == "中文没有停用词。"


@pytest.mark.parametrize("part", ["<", "<a ", "<!--", "<p>", "<a '", "<div></b>", "<script>", "</p", "&#"])
def test_broken_pages_take_linear_time(part):
    start = time.perf_counter()
    main_text(part * 300_000)
    assert time.perf_counter() - start < 10


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", None, "x"), (2, None, "", "x"), (3, "u", "<article>a", "x"), (3, "u", "<article>a", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.text, r.n_chars) for r in extract(pages).collect()) == [
        (1, "", 0), (2, "", 0), (3, "a", 1), (3, "a", 1)]
    assert extract(pages.limit(0)).count() == 0
