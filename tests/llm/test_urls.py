import pytest

from sensorflow.llm.urls import FEW_RULES, RULES, alias_links, judge_urls

URLS = ["http://Example.NET/en/a", "http://example.net/de", "https://a.b.example.net/en/", "http://anet/", "http://x.net?q=/en/",
        "http://example.com/de/x#f", "http://sub.example.com/de/x", "http://example.com/den", "http://w.org/fr/1", "http://w.org/FR/1",
        "http://net", "http://example.com", "no url", "", None, "http:///only/path", "ftp://u@h.net:80/x", "http://a.net/\nb?c", "x://y://z/p"]


def _model(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), action, h + p) for action, h, p in RULES
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits)[1:] if fits else None


def _rules(spark):
    return spark.createDataFrame(RULES, "action string, host string, path string")


@pytest.mark.parametrize("others", [0, FEW_RULES])
def test_longest_rule_of_host_and_parents_decides(spark, others):
    rules = spark.createDataFrame(RULES + [("block", f"unrelated{n}.org", "/") for n in range(others)], "action string, host string, path string")
    pages = spark.createDataFrame([(n, u, None, 1) for n, u in enumerate(URLS)], "page_id long, url string, html string, rule int")
    found = {r.page_id: r for r in judge_urls(pages, rules, alias_links(pages)).collect()}
    assert len(found) == len(URLS)
    for n, url in enumerate(URLS):
        host, path, rule = _model(url)
        assert (found[n].host, found[n].path, found[n].rule) == (host, path, rule and rule[1]), url
        if rule:
            assert found[n].verdict == rule[0]


def test_aliases_share_decisions_and_allow_wins(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "http://a.com/1", link.format("http://bad.net/x")), (2, "http://bad.net/x", ""),
            (3, "http://b.com/1", '<meta http-equiv="refresh" content="0; url=http://a.com/1">'),
            (4, "http://c.com/1", link.format("http://worse.net/y")), (5, "http://worse.net/y", link.format("http://w.org/fr/z")),
            (6, "http://w.org/fr/z", None), (7, "http://alone.com/", None), (8, "http://a.com/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: (r.verdict, r.decided_by) for r in judge_urls(pages, _rules(spark), alias_links(pages)).collect()}
    assert found == {1: ("block", "alias"), 2: ("block", "rule"), 3: ("block", "alias"), 4: ("allow", "alias"),
                     5: ("block", "rule"), 6: ("allow", "rule"), 7: ("allow", "default"), 8: ("block", "alias")}


def test_relative_links_reach_their_pages(spark):
    links = ["/b/2?x=1&amp;y=2", "//bad.net/3", "4.html", "#", "mailto:me"]
    rows = [(n, f"https://site.com/a/{n}", f"<link rel=canonical href='{link}'>") for n, link in enumerate(links)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {(r.a, r.b) for r in alias_links(pages).collect()}
    assert {("site.com/a/0", "site.com/b/2?x=1&y=2"), ("site.com/a/1", "bad.net/3"), ("site.com/a/2", "site.com/a/4")} <= found
    assert not [b for a, b in found if a == "site.com/a/4" and "me" in b]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(pages, _rules(spark), alias_links(pages)).collect() == []
