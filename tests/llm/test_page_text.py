"""Page texts: nothing of an article is lost, comments go, and bad markup takes linear time."""

from __future__ import annotations

import time

import pytest

from sheaf.llm import htmltext

PARAGRAPHS = [f"Paragraph {i} of an article that tells a story in whole sentences." for i in range(6)]
BODY = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)


def _lines(inner, after=""):
    return htmltext.main_text(f"<html><body><nav><a href=/>Home</a></nav><article>{inner}</article>{after}</body></html>").split("\n")


@pytest.mark.parametrize("name", ["share-price", "legal-history", "form", "header", "related"])
def test_article_parts_with_doubtful_names_stay(name):
    assert _lines(f'{BODY}<div class="{name}"><p>The price rose by a tenth.</p></div>') == [*PARAGRAPHS, "The price rose by a tenth."]


def test_linked_sources_stay_and_link_bars_go():
    sources = "<ul>" + "".join(f"<li><a href=x>Source {i}</a></li>" for i in range(5)) + "</ul>"
    bar = '<div class="share"><a href=x>Post</a> <a href=y>Send</a></div><div class="ad">Buy now</div>'
    assert _lines(BODY + bar + sources) == [*PARAGRAPHS, *(f"Source {i}" for i in range(5))]


@pytest.mark.parametrize("mark", ['id="respondents"', 'class="reader-replies"', 'id="discussion"', 'class="comments"'])
def test_comments_after_the_article_go(mark):
    comment = "<div><b>Jo</b><p>I read this with joy and have much to say about every part of it.</p></div>"
    assert _lines(BODY, f"<section {mark}>{comment}{comment}</section>") == PARAGRAPHS


def test_large_pages_of_bad_markup():
    pages = ["<a " * 330_000, "<svg>x" * 150_000, "<div>x" * 150_000, "<div>" * 80_000 + "</b>x" * 120_000,
             "<header>x" * 100_000, "<a href=\"x' " * 80_000, "<!-- x" * 150_000]
    start = time.monotonic()
    for page in pages:
        htmltext.main_text(page)
    assert time.monotonic() - start < 60


def test_table_of_pages(spark):
    long = "".join(f"<p>Line {i}</p>" for i in range(50_000))
    rows = [(1, "u", f"<article>{BODY}</article>"), (1, "u", f"<article>{BODY}</article>"), (None, None, "<p>a &amp; b"),
            (2, "v", None), (3, None, ""), (4, "w", f"<article>{long}</article>")]
    pages = spark.createDataFrame([(*r, "clash", 7) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, htmltext.extract_main_text(pages).collect()), key=repr)
    texts = ["\n".join(PARAGRAPHS)] * 2 + ["a & b", "", "", "\n".join(f"Line {i}" for i in range(50_000))]
    assert found == sorted(((p, u, t, len(t)) for (p, u, _), t in zip(rows, texts)), key=repr)
    assert htmltext.extract_main_text(pages.limit(0)).count() == 0
