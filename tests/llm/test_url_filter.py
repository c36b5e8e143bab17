from pyspark.sql import functions as F

from adsight.llm import url_filter

URLS = {
    None: ("", "", None), "no scheme": ("", "", None), "http://A.Example.COM/en/x?q#f": ("a.example.com", "/en/x", "example.com/en/"),
    "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/"), "x://net?a=/es/": ("net", "", None),
    "http://a.net/fr/1": ("a.net", "/fr/1", "net/fr/"), "http://notnet/es/1": ("notnet", "/es/1", None), "http://com/": ("com", "/", "com/"),
    "http://h://x/y": ("h:", "//x/y", None), "http://example.com/de\n/x": ("example.com", "/de\n/x", "com/"),
}


def test_addresses_and_curated_rules(spark):
    pages = spark.createDataFrame([(u, "x") for u in URLS], "url string, rule string")
    none = url_filter.mine(spark.createDataFrame([], "tokens array<string>, bad boolean"))
    found = url_filter.judge(pages, none).collect()
    assert {r.page.url: (r.host, r.path, r.rule) for r in found} == URLS
    verdicts = {f"{h}{p}": v for h, p, v in url_filter.CURATED}
    assert all(r.verdict == verdicts.get(r.rule, "allow") for r in found)


def test_mined_rules_block_bad_token_combinations(spark):
    # Hosts made up for this test: "win" is bad only on casino sites.
    rows = [(f"http://big-casino.org/win/{i}", True) for i in range(30)] + [(f"http://big-casino.org/news/{i}", False) for i in range(30)]
    rows += [(f"http://sports.org/win/{i}", False) for i in range(30)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    host, path = url_filter.host_and_path(F.col("url"))
    rules = url_filter.mine(pages.select(url_filter.tokens(F.col("url"), host, path).alias("tokens"), "bad"))
    assert all(r.confidence == 1 and len(r.tokens) == 2 for r in rules.collect())
    found = url_filter.judge(pages, rules).collect()
    assert all((r.verdict == "block") == r.page.bad for r in found) and len(found) == 90


def test_a_small_bad_host_is_blocked_and_many_shared_tokens_are_no_burden(spark):
    # Hosts made up for this test.
    long = "/".join(f"part{chr(97 + i)}" for i in range(25))
    rows = [(f"http://tiny-trap.biz/{i}", True) for i in range(40)] + [(f"http://fine{i % 50}.org/a/{i}", i % 9 == 0) for i in range(20000)]
    rows += [(f"http://mixed.org/{long}/{i}", i % 2 == 0) for i in range(200)]
    pages = spark.createDataFrame(rows, "url string, bad boolean")
    host, path = url_filter.host_and_path(F.col("url"))
    rules = url_filter.mine(pages.select(url_filter.tokens(F.col("url"), host, path).alias("tokens"), "bad"))
    blocked = url_filter.judge(pages.unionAll(pages.limit(1)), rules).filter("verdict = 'block'").collect()
    assert len(blocked) == 41 and all("tiny-trap" in r.page.url for r in blocked)
    assert url_filter.judge(pages.limit(0), rules).isEmpty()


def test_any_tokens_of_a_page_can_make_up_a_rule(spark):
    # Tokens made up for this test: "x" and "y" are mostly harmless, but not together, beside nine that look worse.
    worse = [f"d{i}" for i in range(9)]
    rows = [([*worse, "x", "y"], True)] * 30 + [(worse, False)] * 12 + [(["x"], False), (["y"], False)] * 70
    rules = {tuple(sorted(r.tokens)): r.confidence for r in url_filter.mine(spark.createDataFrame(rows, "tokens array<string>, bad boolean")).collect()}
    assert rules == dict.fromkeys([("x", "y"), *[(d, t) for d in worse for t in "xy"]], 1)
