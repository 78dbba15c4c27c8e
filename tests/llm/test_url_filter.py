import re

from pyspark.sql import functions as F

from jamtrail.llm.url_filter import PAGE_RULES, match_rules, url_host, url_path

URLS = [None, "", "no address", "http://Example.COM/de/x?y#z", "https://a.b.example.net/en/", "https://a.net/en/1", "http://x.net", "http://x.net?/q", "ftp://fr.org/fr/a/b",
        "http://org/fr/", "http://notorg/fr/", "http://example.net/EN/1", "http://a.example.net/english", "x://y://example.net/en/", "http://a.net/" + "d/" * 2000, "http://" + "s." * 2000 + "net/", "http://x.net/\n/en/", "http://a.net/en/1"]
MORE = [*PAGE_RULES, ("example.net/engl", "allow"), ("a.net/en/1", "allow"), ("a.net/en/1", "block"), (None, "allow"), ("net/", "block")]


def expected(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        raw = re.split("[/?#]", rest)[0]
        host, path = re.sub("[A-Z]", lambda m: m[0].lower(), raw), re.split("[?#]", rest[len(raw):])[0]
    fits = []
    for rule, verdict in rules:
        if rule:
            own = rule.split("/", 1)[0]
            if (host == own or host.endswith("." + own)) and path.startswith("/" + rule.split("/", 1)[1]):
                fits.append((len(rule), verdict, rule))
    best = max(fits, default=(0, None, None))
    return host, path, best[2], best[1]


def test_verdicts_match_trying_every_rule(spark):
    table = spark.createDataFrame([(k, url) for k, url in enumerate(URLS)], "rule_no long, url string")
    pages = table.select("rule_no", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    for rules in (PAGE_RULES, MORE):
        got = match_rules(pages, spark.createDataFrame(rules, "rule string, verdict string")).orderBy("rule_no").collect()
        assert [tuple(r)[1:] for r in got] == [expected(url, rules) for url in URLS]
    none = match_rules(pages, spark.createDataFrame([], "rule string, verdict string"))
    assert none.where("rule IS NOT NULL").count() == 0 and none.count() == len(URLS)
    assert match_rules(pages.limit(0), spark.createDataFrame(MORE, "rule string, verdict string")).count() == 0
    clashing = match_rules(pages.selectExpr("*", "'x' AS best", "'y' AS rule"), spark.createDataFrame(MORE, "rule string, verdict string"))
    assert clashing.columns == ["rule_no", "host", "path", "best", "rule", "verdict"]
    assert [r.rule for r in clashing.orderBy("rule_no").collect()] == [expected(url, MORE)[2] for url in URLS]
