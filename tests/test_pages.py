"""Links of HTML pages, and the ranks of a small crawl."""

from __future__ import annotations

import pytest

from linkrank.plans.jobs import rank_crawled_pages
from linkrank.sources.pages import hrefs, page_links, resolved

BASE = "http://a/b/c/d;p?q"


@pytest.mark.parametrize("href, target", [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"), ("/g", "http://a/g"),
    ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"), (";x", "http://a/b/c/;x"),
    ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"), ("../g", "http://a/b/g"),
    ("../..", "http://a/"), ("../../../g", "http://a/g"), ("/./g", "http://a/g"), ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."),
    ("..g", "http://a/b/c/..g"), ("./g/.", "http://a/b/c/g/"), ("g/../h", "http://a/b/c/h"), ("g;x=1/../y", "http://a/b/c/y"),
    ("g?y/../x", "http://a/b/c/g?y/../x"), ("?", "http://a/b/c/d;p?"), ("HTTPS://Other/X", "HTTPS://Other/X")])
def test_addresses_resolve_as_the_standard_says(href, target):
    assert resolved(BASE, href) == target


def test_only_links_that_a_parser_sees_count():
    html = """<title><a href=no></title><!-- <a href="no"> --><script>"<a href='no'>"</script><A class=x HREF='/one'>1</A><a
      href=/two?a=1&amp;b=2&copy=3&lt;>2</a><a name=x>none</a><a href>self</a><abbr href=no><a href=first href=second /><textarea><a href=no></textarea>"""
    assert hrefs(html) == ["/one", "/two?a=1&b=2&copy=3<", "", "first"]


def test_crawl_ranks_every_address(spark, tmp_path):
    rows = [("http://x/1#top", '<a href=" /2#part ">a</a><a href="/2">a</a><a href="#here">b</a><a href="mailto:me@x">c</a>'),
            ("http://x/2", '<a href="http://y">y</a>'), ("http://x/3", None), (None, '<a href="/2">'), ("http://x/4", "no links")]
    crawl = spark.createDataFrame(rows, "url string, html string")
    links = [tuple(r) for r in page_links(crawl).collect()]
    assert sorted(links) == [("http://x/1", "http://x/1"), ("http://x/1", "http://x/2"), ("http://x/1", "http://x/2"), ("http://x/2", "http://y")]
    out = str(tmp_path / "links")
    got = {r.url: (r.rank, r.crawled) for r in rank_crawled_pages(crawl, out).collect()}
    one = 0.05 / (1 - 0.85 / 3)
    two = 0.05 + 0.85 * one * 2 / 3
    assert got == {"http://x/1": (pytest.approx(one, abs=1e-6), True), "http://x/2": (pytest.approx(two, abs=1e-6), True), "http://y": (pytest.approx(0.05 + 0.85 * two, abs=1e-6), False)}
    assert spark.read.parquet(out).count() == 4
    with pytest.raises(FileExistsError):
        rank_crawled_pages(crawl, out)
    assert rank_crawled_pages(crawl.limit(0), str(tmp_path / "none")).count() == 0
