"""Links that pages name in relative form. All addresses are made up for the test."""

from pricescope.llm.url_filters import Rule, page_links, url_verdicts

CASES = [
    ("http://a.example/x/page", '<link rel="canonical" href="other.html">', "a.example/x/other"),
    ("http://a.example", "<link href=other.html rel=canonical>", "a.example/other"),
    ("http://a.example/x/y/page", '<link rel="canonical" href="../z/./other?u=/..">', "a.example/x/z/other?u=/.."),
    ("http://a.example/x/page?id=1", '<link rel="canonical" href="?utm_source=x&b=2&a=1">', "a.example/x/page?a=1&b=2"),
    ("http://a.example/x/page?id=1", '<link rel="canonical" href="#top">', "a.example/x/page?id=1"),
    ("http://a.example/x/page", '<meta http-equiv="refresh" content="0; url=login.html">', "a.example/x/login"),
    ("http://a.example/x/page", '<meta content="0; url=login.html" http-equiv="refresh">', "a.example/x/login"),
    ("http://a.example/x/page", "<meta content='0; url=/login' http-equiv=refresh>", "a.example/login"),
    ("http://a.example/x/page", '<link rel="canonical" href="//b.example/q">', "b.example/q"),
    ("http://a.example/x/page", '<link rel="canonical" href="https://b.example/q">', "b.example/q"),
]


def test_relative_links_are_resolved(spark):
    pages = spark.createDataFrame([(url, html) for url, html, _ in CASES], "url string, html string").coalesce(1)
    assert [r.b for r in page_links(pages).collect()] == [address for _, _, address in CASES]


def test_pages_that_differ_in_their_query_are_judged_apart(spark):
    urls = ["http://a.example/view?id=1", "http://a.example/view?id=2", "http://www.a.example/view?fbclid=z&id=1#part", "http://a.example/view"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    redirects = spark.createDataFrame([(urls[0], "http://bad.example/")], "url string, target string")
    bad = spark.createDataFrame([(9, "http://bad.example/", None)], pages.schema)
    got = {r.page_id: r.verdict for r in url_verdicts(pages.union(bad), [Rule("block", "bad.example")], redirects).collect()}
    assert got == {0: "block", 1: "allow", 2: "block", 3: "allow", 9: "block"}
