"""The filter cascade answers exactly; rules win over the list of hosts."""

import pytest
from pyspark.sql import functions as F

from saaspulse.llm import bloom
from saaspulse.llm.url_filter import BloomCascade, judge_pages


@pytest.mark.parametrize("sent", [1 << 20, 0])
@pytest.mark.parametrize("listed", ["id % 10 = 0", "false", "true"])
def test_cascade_is_exact_for_every_key_of_the_universe(spark, monkeypatch, sent, listed):
    monkeypatch.setattr(bloom, "WORDS_SENT", sent)
    universe = spark.range(3000).select(F.concat(F.lit("host"), "id").alias("key"), F.expr(listed).alias("on_list"))
    cascade = BloomCascade(universe.withColumnRenamed("on_list", "listed"))
    assert cascade.listed(universe).where("listed != on_list").count() == 0


def test_rules_hosts_and_odd_urls(spark):
    cases = [
        ("https://WWW.Example.org/es/1?x", "www.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12#a", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://other.org/en/12", "other.org", "/en/12", "org/", "allow"),
        ("http://notexample.org", "notexample.org", "", None, "allow"),
        ("http://casino-win.com/fr/", "casino-win.com", "/fr/", "com/fr/", "allow"),
        ("http://casino-win.com/en/", "casino-win.com", "/en/", None, "block"),
        ("http://a.net?u=http://b.com/de/", "a.net", "", None, "allow"),
        ("nothing", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "x", True) for i, c in enumerate(cases * 2)], "page_id long, url string, host string, listed boolean")
    got = judge_pages(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [c[1:] for c in cases * 2]
    assert judge_pages(pages.limit(0)).count() == 0


def verdicts(spark, hosts, unwanted=None):
    pages = spark.createDataFrame([(i, f"https://{h}/a") for i, h in enumerate(hosts)], "page_id long, url string")
    return {r.host: r.verdict for r in judge_pages(pages, unwanted).collect()}


def test_every_category_of_unwanted_sites_is_blocked(spark):
    # Host names made up for the test.
    bad = ["www.cheap-pills.net", "spam-hub.net", "phishing.bank.net", "free-malware.net", "casino.net:8080", "x.ads.net", "adult-x.net"]
    good = ["spammy.net", "news.net", "pillsbury.net"]
    assert verdicts(spark, bad + good) == dict.fromkeys(bad, "block") | dict.fromkeys(good, "allow")


@pytest.mark.parametrize("sent", [1 << 20, 0])
def test_a_given_list_blocks_its_domains_with_their_subdomains(spark, monkeypatch, sent):
    monkeypatch.setattr(bloom, "WORDS_SENT", sent)
    # A long list made up for the test.
    names = spark.range(20000).select(F.concat(F.lit("Site"), "id", F.lit(".net")).alias("name"))
    names = names.union(names.limit(5)).union(spark.createDataFrame([(None,), ("",), ("lottery",)], "name string"))
    bad = ["site7.net", "a.b.site19999.net", "site12.net:80", "my-lottery.net"]
    good = ["site20000.net", "mysite7.net", "site7.net.io", "casino.net", "net"]
    assert verdicts(spark, bad + good, names) == dict.fromkeys(bad, "block") | dict.fromkeys(good, "allow")
