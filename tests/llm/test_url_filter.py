from fieldseal.llm.url_filter import UrlRule, judge_urls

RULES = (UrlRule("allow", "org/"), UrlRule("block", "example.org/es/"), UrlRule("block", "com/de/"))


def test_hosts_paths_and_rules(spark):
    cases = {
        "http://A.Example.ORG/es/x?q=1": ("a.example.org", "/es/x", "example.org/es/", "block"),
        "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "x://example.org#/es/": ("example.org", "", None, None),
        "http://b.com/de/1#z": ("b.com", "/de/1", "com/de/", "block"),
        "http://b.com?u=http://c.org/": ("b.com", "", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [(i, u, "h", "v") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "h", "v")]
    judged = judge_urls(spark.createDataFrame(rows, "page_id int, url string, host string, verdict string"), RULES).collect()
    assert len(judged) == len(rows)
    for r in judged:
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_templates_learn_from_ruled_neighbours(spark):
    """The long rules label most articles of one branch; the rest of it follows."""
    rules = (UrlRule("block", "site.net/spam/1"), UrlRule("allow", "site.net/news/1"))
    urls = [f"http://site.net/{part}/{n}" for part in ("spam", "news") for n in [*range(100, 160), 200, 201]]
    judged = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).where("rule IS NULL").collect()
    assert {(r.path, r.verdict) for r in judged} == {("/spam/200", "block"), ("/spam/201", "block"), ("/news/200", "allow"), ("/news/201", "allow")}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string")).collect() == []
