from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagecraft.llm import hosts, mixing
from stagecraft.llm.queries import URL_RULES


@pytest.mark.parametrize("weights", [{"a": 5, "b": 3, "c": 2}, {"a": 1000, "b": 1}, {str(i): i + 1 for i in range(40)}])
def test_schedule_stays_within_one_block_of_the_weights(weights):
    quota = mixing.quotas(weights, 1024)
    assert sum(quota.values()) == 1024 and min(quota.values()) >= 1
    order = sorted((slot, k) for k, slots in mixing.frame(quota).items() for slot in slots)
    assert [slot for slot, _ in order] == list(range(1024))
    used = Counter()
    for slot, k in order:
        used[k] += 1
        assert all(abs(used[j] - (slot + 1) * quota[j] / 1024) < 1 for j in quota)


def test_mix_keeps_all_documents_and_the_target_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "big").otherwise(
        F.when(F.col("id") % 3 == 1, "small")).alias("source"), F.lit("x" * 10).alias("text"))
    rows = mixing.mix(docs, {"big": 3, None: 1}, block=100, id="doc_id").unionByName(
        mixing.mix(docs.limit(0), {"big": 1})).orderBy("slot", "source_offset").collect()
    assert len({r.doc_id for r in rows}) == 6000
    used = Counter()
    for i, r in enumerate(rows[:2400], 1):  # until the first source runs out
        used[r.source] += 1
        for source, share in (("big", 0.6), (None, 0.2), ("small", 0.2)):
            assert abs(used[source] - i * share) < 22  # ten documents a block


def test_mix_of_odd_rows(odd_docs):
    assert mixing.mix(odd_docs).count() == odd_docs.count()
    names = ["s", "b", "before", "slots", "size", "order", "inside", "doc", "id", "__mix"]
    mixed = mixing.mix(odd_docs.withColumns({c: F.lit(c) for c in names}))
    assert mixed.columns == [*odd_docs.columns, *names, "slot", "source_offset"]
    assert {tuple(r) for r in mixed.select(*names).collect()} == {tuple(names)}


def test_rules_and_trust(spark):
    pages = spark.createDataFrame([  # made-up pages
        (1, "http://a.org/x", '<a href="http://good.net/">x</a>'),
        (2, "http://Bad.net?q", '<A class=q HREF=//c.com/de/1>'),
        (3, "http://good.net/p?q#f", None), (4, None, "x"), (5, "no scheme", ""),
        (6, "HTTP://C.com/de/1", ""), (7, "http://www.example.org/en/12", ""), (8, "x://example.org/es/", ""),
        (9, "http://org/", ""), (10, "http://borg/", ""), (11, "http://a.org", ""),
    ], "page_id long, url string, html string").withColumn("verdict", F.lit("old"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in hosts.judge_urls(pages, URL_RULES).collect()}
    assert got == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("bad.net", "", None, "block"), 3: ("good.net", "/p", None, "allow"),
        4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("c.com", "/de/1", "com/de/", "block"),
        7: ("www.example.org", "/en/12", "example.org/en/1", "block"),
        8: ("example.org", "/es/", "example.org/es/", "block"), 9: ("org", "/", "org/", "allow"),
        10: ("borg", "/", None, "allow"), 11: ("a.org", "", None, "allow")}
    assert hosts.judge_urls(pages.limit(0), URL_RULES).count() == 0


def test_spread_equals_the_power_series(spark):
    links = spark.createDataFrame([("a", "b", 1.0), ("a", "c", 3.0), ("b", "c", 1.0), ("c", "a", 2.0)],
                                  "src string, dst string, weight double")
    got = {r.host: r.score for r in hosts.spread(links, spark.createDataFrame([("a", 2.0)], "host string, weight double"),
                                                 error=1e-6).collect()}
    want, now = Counter(), {"a": 0.15}
    for _ in range(200):
        want.update(now)
        now = {"a": 0.85 * now.get("c", 0), "b": 0.85 * now.get("a", 0) / 4,
               "c": 0.85 * (now.get("a", 0) * 3 / 4 + now.get("b", 0))}
    assert all(abs(got[k] - want[k]) < 1e-5 for k in "abc")
