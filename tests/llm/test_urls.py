import re

import pytest
from pyspark.sql import functions as F

from candlestack.llm import urls


def expected(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in urls.RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.text), default=None)
    return host, path, best and best.text, best and best.verdict


def test_rules_equal_a_plain_reading(spark):
    rows = [None, "", "no scheme/x", "http://", "http://A.Example.ORG/es/1?q#f", "https://example.org/en/12", "http://example.org/en/2",
            "http://x.com/fr/9", "http://x.com/de/", "http://com/de/x", "http://notorg/", "http://b.org", "http://É.ORG/es/",
            "http://a.b/c?u=http://x.com/de/", "ftp://h.net#x/y", "http://c.net/\nx", "://x.org/"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(rows)], "page_id long, url string, listed string")
    found = {r["page_id"]: r for r in urls.judge(pages).collect()}
    for i, url in enumerate(rows):
        host, path, rule, verdict = expected(url)
        r = found[i]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule), url
        assert r["verdict"] == (verdict or "allow")
    assert urls.judge(pages.limit(0)).count() == 0


@pytest.mark.parametrize("listed", [0, 1, 300, 2999, 3000])
def test_cascade_is_exact_for_its_universe(spark, listed):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") < listed).alias("listed"))
    cascade = urls.build_cascade(universe)
    assert universe.where(urls.is_listed(F.col("key"), cascade) != F.col("listed")).count() == 0


def test_more_keys_than_a_filter_holds_are_joined(spark, monkeypatch):
    monkeypatch.setattr(urls, "FILTER_BYTES", 1)
    universe = spark.range(50).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") < 20).alias("listed"))
    rows = urls.with_listed(universe.select(F.col("key").alias("host")), "host", universe)
    assert rows.where("listed").count() == 20 and rows.count() == 50
