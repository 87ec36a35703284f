"""URL filter: parsing and rules against plain Python, and templates learned from labels."""

import re

from quotaflow.llm.url_filter import RULES, judge

URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "https://",
    "https://Example.ORG/es/1?x=1",
    "http://www.example.org/en/12#top",
    "http://www.example.org/en/2",
    "http://notexample.org/es/2",
    "http://www.example.org?q=/es/",
    "http://a.com/de/1",
    "http://com/fr/",
    "http://É.com/FR/1",
    "http://a.com/fr",
    "x://a.net/b://c/d",
    "http://a.net/\n/e?",
    "http://a.net/" + "deep/" * 3000,
    "http://a.com/de/1",
]


def plain_host_and_path(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "", re.S)
    host, path = match.groups() if match else ("", "")
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(host, path):
    fit = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string")
    pages = pages.selectExpr("*", "'x' AS host", "'y' AS segments", "1 AS labelled")
    rows = {r.page_id: r for r in judge(pages).collect()}
    assert len(rows) == len(URLS)
    for page_id, url in enumerate(URLS):
        row, (host, path) = rows[page_id], plain_host_and_path(url)
        rule = plain_rule(host, path)
        assert (row.host, row.path, row.segments) == (host, path, "y")
        assert row.rule == (rule and rule.host + rule.path)
        assert row.verdict == (rule.verdict if rule else "allow")
    assert judge(pages.limit(0)).count() == 0


def test_templates_learn_from_labels(spark):
    # Made-up site: lists and posts are fine, profiles and offers aren't, and half of the labels are missing.
    rows = []
    for i in range(60):
        for path, bad in [(f"post/{i}", False), (f"list/{i}", False), (f"user/{i}/profile", True), (f"user/{i}/offers", True)]:
            rows.append((f"http://a.net/{path}", bad if i % 2 else None))
        rows.append((f"http://b.net/user/{i}/profile", None))
        rows.append((f"http://c.net/{i}/ads", True if i % 2 else None))
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    found = {(r.host, r.template, r.verdict) for r in judge(pages, rejected="bad").collect()}
    assert found == {
        ("a.net", "/list|post/*", "allow"),
        ("a.net", "/user/*/offers|profile", "block"),
        ("b.net", "/user/*/profile", "allow"),
        ("c.net", "/*/ads", "block"),
    }
