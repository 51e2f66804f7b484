"""URL rules against a plain check of every rule on every URL."""

from sensorlake.llm.url_rules import SITE_RULES, judge_urls

URLS = [
    None, "", "no scheme.com/", "https://", "https://example.com", "HTTP://Example.COM/en/1?x=://a.net/es/#f", "http://com/", "http://www.example.com/en/",
    "http://a.www.example.com/en/x", "http://notexample.com/en/x", "http://xcom/", "https://a.net/es/", "https://a.net/es", "https://a.net/ES/",
    "https://a.net/fr/b/es/", "https://a.net?/es/", "https://a.net#/es/", "https://a.org/es/", "x://b.net/fr/\n/y", "https://a..net/fr/", "https://a.net/fr/", "https://a.net/fr/",
]


def expected(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fit = [(len(h + p), h + p, v) for h, p, v in SITE_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return (host, path, *(max(fit)[1:] if fit else (None, "allow")))


def test_every_url_is_judged(spark):
    rules = spark.createDataFrame([*SITE_RULES, ("", "/", "block"), (None, "/", "block"), ("never.org", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(i // 2, u, "x", "y") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    found = sorted(map(tuple, judge_urls(pages, rules).collect()), key=str)
    assert found == sorted(((i // 2, *expected(u)) for i, u in enumerate(URLS)), key=str)
    assert judge_urls(pages.limit(0), rules).collect() == []
