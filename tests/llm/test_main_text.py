"""Extraction of the main text from made-up pages, and the minimum cut against all labellings."""

import itertools
import random

from aircast.llm.html_blocks import read_blocks
from aircast.llm.main_text import DEFAULT_WEIGHTS, content_blocks, extract_main_text, fit_text_weights
from aircast.llm.min_cut import min_cut_labels


def test_cut_costs_least_of_all_labellings():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 8)
        scores = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.4]

        def cost(labels):
            return (sum(max(0, -s) if keep else max(0, s) for s, keep in zip(scores, labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(cost(labels) for labels in itertools.product((False, True), repeat=n))
        assert abs(cost(min_cut_labels(scores, edges)) - best) < 1e-6


def text_of(html):
    return content_blocks(read_blocks(html))


def test_marked_article():
    assert text_of("""<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
        <nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice"><p>We use cookies. Please accept them all.</p></div>
        <article><header><h1>Title &amp; more</h1></header><p><b>A &lt;bold&gt;
           start<br>goes on.<p>Short.<div class="ad-slot">Buy this thing, which is good and cheap.</div><!-- <p>hidden</p> -->
        <form><label>Name</label><input><button>Send</button></form><p>The&nbsp;end &#8211; truly.</p></article>
        <section id="comments"><article class="comment"><p>What a nice article, thank you very much.</p></article></section>
        <footer>&copy; someone</footer>""") == ["Title & more", "A <bold> start goes on.", "Short.", "The end – truly."]


def test_page_without_marks():
    first = "This page marks nothing, but it has a long paragraph that goes on for some while, as texts do."
    second = "And so does this one, which is about as long as the one before it, and ends here."
    assert text_of(f"""<table><tr><td><a href=1>Home</a> <a href=2>News</a><td><p>{first}</p><p>{second}</p></table>
        <p><a href=3>Imprint</a></p>""") == [first, second]


def test_page_inside_a_form():
    assert text_of("""<form><header><p>Welcome to our site, dear reader.</p></header><div id="main-content"><h2>Title</h2>
        <p>The text of the page stands here.</p></div></form>""") == ["Title", "The text of the page stands here."]


def test_odd_pages_and_clashing_columns(spark):
    rows = [(1, None), (2, ""), (3, "plain words, without any markup, that fill a line and end."), (4, "<"), (5, "<p"), (6, "<article><p>a" + "</p><p>b" * 3000),
            (7, "<div>" * 3000 + "<p \"'<"), (2, "")]
    pages = spark.createDataFrame([(i, h, "own") for i, h in rows], "page_id long, html string, text string")
    got = sorted((r.page_id, r.text, r.main_text) for r in extract_main_text(pages).collect())
    assert [(i, t) for i, _, t in got] == [(1, ""), (2, ""), (2, ""), (3, rows[2][1]), (4, ""), (5, ""), (6, "a" + "\nb" * 3000), (7, "")]
    assert {t for _, t, _ in got} == {"own"}
    assert extract_main_text(pages.where("false")).count() == 0


def test_weights_are_learned_from_marked_pages(spark):
    page = "<nav><a href=1>Home</a></nav><article><p>Words of text, a whole sentence of them.</p></article><footer><a href=2>Imprint</a></footer>"
    pages = spark.createDataFrame([(page + f"<!-- {i} -->",) for i in range(20)], "html string")
    links = fit_text_weights(pages)[0]
    assert links < 0
    assert fit_text_weights(pages.where("false")) == list(DEFAULT_WEIGHTS)
