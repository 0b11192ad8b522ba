import re

from viewlens.llm.url_rules import RULES, judge_urls

# Made up for the test.
URLS = ["https://Example.ORG/es/1", "http://a.example.org/en/12?x", "http://a.example.org/en/2#x", "http://org/",
        "http://b.com/fr/9", "http://b.com/de/", "http://b.com", "http://com/de/x://y", "http://xorg/", "b.com/de/",
        None, "", "://", "http://example.net/fr/", "http://example.org", "http://a.b.example.org:80/es/", "x://ORG/?/es/",
        "http://exa mple.org/es/ü\n", "http://a." * 3 + "org/", "http://" + "a." * 5000 + "org/" + "p" * 50000]


def expected(url, rules, default="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, default, None))
    return host, path, best[3], best[2]


def check(spark, rules):
    rows = spark.createDataFrame([(i % 7, u, "old", 1) for i, u in enumerate(URLS * 2)],
                                 "page_id int, url string, verdict string, top int")
    got = judge_urls(rows, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == 2 * len(URLS)
    for row in got:
        assert (row.host, row.path, row.rule, row.verdict) == expected(row.url, rules), row.url


def test_rules_match_a_plain_search(spark):
    check(spark, RULES)


def test_nested_rules_repeated_rules_and_no_rules(spark):
    check(spark, [("org", "/", "allow"), ("example.org", "/e", "allow"), ("example.org", "/es/", "block"),
                  ("example.org", "/es/1", "allow"), ("a.example.org", "", "block"), ("b.com", "/de", "allow"),
                  ("b.com", "/de", "block"), ("com", "/de/", "allow"), ("example", "/", "block")])
    check(spark, [])


def test_no_urls(spark):
    rows = spark.createDataFrame([], "url string")
    assert judge_urls(rows, spark.createDataFrame(RULES, "host string, path string, verdict string")).count() == 0
