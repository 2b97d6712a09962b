"""Operators on web pages: URL rules, main text and unchanged captures. All pages are made up."""

import time
from datetime import datetime

import numpy as np

from vitrine.llm import html_tree, main_text, revisits, url_rules

PAGE = """<!doctype html><html><head><title>Not this</title><style>p{}</style></head><body>
<header class="site-header"><a href="/">Home</a> <a href="/news">News</a></header><nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav>
<div class="cookie-notice">We use cookies. <button>Accept</button></div>
<div class="content"><h1>The  title &amp; more</h1><p>First <b>bold</b>
paragraph, of some length, with a <a href="/l">link</a> in it.<p>Second&#8212;one, rather
longer than the first, as it has more words to say.<br>And a break.</p><script>if (a < b) "</p>"</script>
<div class="advert">Buy now</div><blockquote><p>Quoted words, with a comma and a full stop.</p></blockquote></div>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I disagree with all of this.</p></div></section>
<form class="newsletter"><label>Mail</label><input></form><aside class="sidebar"><p>Related</p></aside><footer>&copy; 2026 Someone</footer>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<<p><"), (4, "<<p><")], "page_id long, html string")
    found = {r["page_id"]: r for r in main_text.extract(pages, main_text.train()).collect()}
    lines = found[1]["text"].split("\n")
    assert lines == [
        "The title & more",
        "First bold paragraph, of some length, with a link in it.",
        "Second—one, rather longer than the first, as it has more words to say. And a break.",
        "Quoted words, with a comma and a full stop.",
    ]
    assert found[1]["n_chars"] == len(found[1]["text"]) and found[2]["text"] == found[3]["text"] == ""


def test_untidy_pages_take_time_by_their_length():
    """Made-up pages of a megabyte: tags that are never closed, never end, or have broken quotes."""
    size = 1_000_000
    text = "<p>Some text.</p>"
    for part in ("<font>", "<a ", "<font><p></p>", "</b><font>", '<a ">"', "<!x ", "<a b=c" + "d" * 9999, "<div>"):
        began = time.process_time()
        tree = html_tree.parse(text + part * (size // len(part)) + '"')
        main_text.marginals(main_text.lay_out([tree]), main_text.TreeModel(np.zeros(main_text.BUCKETS), np.zeros((2, 2))))
        assert time.process_time() - began < 20, part
        assert tree.pieces[0][2] == "Some text."


def test_a_tag_without_end_is_text():
    tree = html_tree.parse("<p>Here x <y isn't</p><div title=\"a>b\">so</div> <b")
    assert "".join(text for *_, text in tree.pieces) == "Here x <y isn'tso <b"


def verdict(url, rules):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def test_rules_equal_brute_force(spark):
    rules = [*url_rules.SITE_RULES, ("example.com", "/en/private", "block"), ("a.net", "", "block")]
    urls = [
        None, "", "no scheme", "http://", "http:///x", "https://EXAMPLE.com/en/1", "https://www.example.com/en/", "http://www.example.com/en/private2",
        "http://notexample.com/en/x", "http://example.com/en", "http://example.com?a=/en/", "ftp://x.y.net/es/?q", "http://net/fr/#a", "http://a.net", "http://b.a.net/fr/x",
        "http://x.org/a://b.com/", "http://é.com/é", "http://example.com./en/", "http://example.com:80/en/",
    ]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    found = url_rules.judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], "host string, path string, verdict string")).collect()
    assert len(found) == 2 * len(urls)
    for r in found:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == verdict(r["url"], rules), r["url"]
    nothing = url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"))
    assert {r["verdict"] for r in nothing.collect()} == {"allow"}


def test_revisits_take_over_the_latest_earlier_response(spark):
    day = lambda d, h=0: datetime(2026, 1, d, h)
    rows = [
        (1, "http://A.example/x", day(1), "response", {"ETag": '"1"', "Content-Type": "text/html", "Date": "d1"}, "one"),
        (2, "https://a.example:443/x#top", day(1, 5), "revisit", {"etag": 'W/"1"', "Date": "d2", "Content-Type": "no"}, None),
        (3, "http://a.example/x", day(3), "response", {"ETag": '"3"', "Last-Modified": "m"}, "three"),
        (4, "http://a.example/x", day(5), "revisit", {"Last-Modified": "m"}, None),
        (5, "http://a.example/x", day(5), "revisit", {"ETag": '"1"', "Last-Modified": "m"}, None),
        (6, "http://a.example/y", day(5), "revisit", None, None),
        (7, "http://a.example/y", day(6), "response", None, "late"),
        (8, "http://a.example/y", day(7), "revisit", None, None),
        (9, None, day(7), "revisit", None, None),
        (10, "http://a.example/y", None, "revisit", None, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>, payload string"
    found = {r["record_id"]: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    got = {i: (r["refers_to"], r["outcome"], r["payload"]) for i, r in found.items()}
    assert got == {
        2: (1, "resolved", "one"), 4: (3, "resolved", "three"), 5: (3, "changed", None), 6: (None, "missing", None),
        8: (7, "resolved", "late"), 9: (None, "missing", None), 10: (None, "missing", None),
    }
    assert found[2]["headers"] == {"content-type": "text/html", "etag": 'W/"1"', "date": "d2"}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0
