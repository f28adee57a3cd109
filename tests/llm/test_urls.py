from tradelens.llm.urls import SITE_RULES, UrlRule, judged_urls, rule_index

SCHEMA = "page_id long, url string, verdict string"
#: Made-up URLs: host, path, deciding rule and verdict expected for each.
CASES = {
    "https://Example.ORG/es/a?x=/en/1": ("example.org", "/es/a", "example.org/es/", "block"),
    "http://www.example.org/en/12#top": ("www.example.org", "/en/12", "example.org/en/1", "block"),
    "http://www.example.org/en/2": ("www.example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
    "http://a.com/DE/x": ("a.com", "/DE/x", None, "allow"),
    "http://ads.a.com/fr/": ("ads.a.com", "/fr/", "com/fr/", "allow"),
    "http://ads.a.com/it/": ("ads.a.com", "/it/", None, "block"),
    "http://roads.net/ads": ("roads.net", "/ads", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://b.org?q": ("b.org", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x://" + "casino." * 3000 + "com/" + "y" * 9000: ("casino." * 3000 + "com", "/" + "y" * 9000, None, "block"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(i, url, "old") for i, url in enumerate([*CASES, None])], SCHEMA)
    found = judged_urls(pages)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(CASES) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == CASES


def test_rules_lie_under_their_rarest_token(spark):
    pages = spark.createDataFrame([(i, f"http://example.{end}/es/", "") for i, end in enumerate(["org", "com", "net"])], SCHEMA)
    index = rule_index(pages, (*SITE_RULES, UrlRule("block", path="")))
    assert {r.path for r in index["org"]} == {"/", "/es/", "/en/1"} - {r.path for r in index.get("en", ())}
    assert all(token == "" or token in rule.tokens for token, rules in index.items() for rule in rules)


def test_empty_table(spark):
    assert judged_urls(spark.createDataFrame([], SCHEMA)).count() == 0
