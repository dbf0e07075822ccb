from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from contrail.llm.dom import Page
from contrail.llm.extraction import choose, labels, main_texts, train, with_main_text
from contrail.llm.layouts import page


@pytest.fixture(scope="module")
def trees(spark):
    return train(spark)


def test_blocks_of_broken_markup():
    runs = Page('<p>a &amp; b<br>c<p><b>d &lt;i&gt;<li>e <li>f</ul></div><script>x="</p>"</script>g<!-- h --> i<td class="x').runs
    assert [text for _, text in runs] == ["a & b c", "d <i>", "e", "f", "g i"]
    assert [t for _, t in Page("a<style>b</style><title>c</TITLE>d<script>e").runs] == ["ad"]
    assert Page("").runs == [] and Page("1 < 2 > 0").runs == [(0, "1 < 2 > 0")]


def test_choice_is_the_best_consistent_one():
    pick = Random(1)
    for _ in range(100):
        n = pick.randint(1, 6)
        parent = [-1, *(pick.randrange(i) for i in range(1, n))]
        scores = [pick.randint(-9, 9) for _ in range(n)]
        value = lambda c: sum(s if x == 1 else -s for s, x in zip(scores, c))
        allowed = [c for c in product(range(3), repeat=n) if c[0] < 3 and all(c[i] >= c[parent[i]] for i in range(1, n))]
        chosen = choose(parent, scores)
        assert tuple(chosen) in allowed and value(chosen) == max(map(value, allowed))


def test_held_out_layouts(trees):
    pick = Random(7)
    pages = [Page(page(pick)) for _ in range(300)]
    wanted = ["\n".join(text for at, text in p.runs if label[at]) for p in pages for label in [labels(p)]]
    assert sum(a == b for a, b in zip(main_texts(pages, trees), wanted)) > 0.97 * len(pages)


def test_page_with_every_kind_of_other_text(trees):
    text = "Made-up words for this test, long enough to look like a paragraph of a story. " * 3
    html = f"""<html><head><title>no</title><style>no</style></head><body><header>no<nav><a href=/>no</a></nav></header>
        <div class="cookie-notice"><p>no cookies</p></div><div class="post-content"><h1>Title</h1><p>{text}</p>
        <div class="ad">buy</div><p>{text}</p><section class="comments"><p>{text}</p></section></div>
        <aside><p>no</p></aside><form>no<input></form><footer>no</footer></body></html>"""
    assert main_texts([Page(html)], trees) == [f"Title\n{text.strip()}\n{text.strip()}"]


@pytest.mark.parametrize("start", ['article class="post tags-politics"', 'article class="social-policy"', "article", "div",
                                   'div class="content related-science"', 'main id="menu-planning"'])
@pytest.mark.parametrize("size", [1, 4])
def test_names_of_subjects_keep_their_text(trees, start, size):
    """Made-up pages by hand, not from the layouts that the trees learn from."""
    text = "The council met on Monday to talk about the bridge, which has been closed since spring. " * size
    html = f"""<!doctype html><html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
        <{start}><header><h1>Bridge stays closed</h1></header><p>{text}</p><div class="social-care"><p>{text}</p></div>
        <p>{text}</p></{start.split()[0]}><footer><p>Made by hand. <a href="/about">About</a></p></footer></body></html>"""
    assert main_texts([Page(html)], trees) == ["\n".join(["Bridge stays closed", *[text.strip()] * 3])]


def test_odd_rows(spark, trees):
    deep = "<div>" * 3000 + "x"
    pages = spark.createDataFrame([(1, None), (2, ""), (None, "<"), (2, ""), (3, "<p>" + "word " * 100_000), (4, deep)],
                                  "page_id int, html string").withColumn("text", F.lit("own"))
    got = with_main_text(pages, trees=trees)
    assert got.columns == ["page_id", "text", "_text"]
    rows = got.collect()
    assert len(rows) == 6 and all(r["_text"] == "" for r in rows if r.page_id in (1, 2))
    assert with_main_text(pages.limit(0), trees=trees).count() == 0
