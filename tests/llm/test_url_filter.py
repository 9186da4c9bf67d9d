import random

import numpy as np
from pyspark.sql import functions as F

from countylens.llm import url_filter

# Made-up addresses with odd forms: expected host, path and rule beside each.
ADDRESSES = [
    (None, "", "", None), ("", "", "", None), ("no-scheme.org/x", "", "", None),
    ("http://A.ORG/x", "a.org", "/x", "org/"), ("http://a.org", "a.org", "", None),
    ("http://org?q=://b.org/", "org", "", None), ("http://a.org/?q", "a.org", "/", "org/"),
    ("https://example.org/es/1", "example.org", "/es/1", "example.org/es/"),
    ("https://m.example.org/en/12#x", "m.example.org", "/en/12", "example.org/en/1"),
    ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/"),
    ("https://a.com/fr/2", "a.com", "/fr/2", "com/fr/"), ("ftp://a.com/de/", "a.com", "/de/", "com/de/"),
    ("http://É.com/Fr/", "É.com", "/Fr/", None), ("a://b://c.org/d", "b:", "//c.org/d", None),
    ("http://x.org/a\nb", "x.org", "/a\nb", "org/"),
]


def labelled(spark, n, seed):
    rng = random.Random(seed)

    def name():
        return "".join(rng.choice("abdeilmnorst") for _ in range(8))

    rows = [(f"http://{name()}.net/{rng.randint(1, 99)}", False) for _ in range(n)]
    rows += [(f"http://{name()}-{rng.choice(['casino', 'pills'])}.net/{name()}", True) for _ in range(n // 4)]
    return spark.createDataFrame(rows, "url string, blocked boolean")


def test_parts_and_rules(spark):
    rows = spark.createDataFrame([(k, a[0], "own") for k, a in enumerate(ADDRESSES)],
                                 "page_id long, url string, buckets string")
    judged = url_filter.judge_urls(rows, labelled(spark, 40, 1)).collect()
    verdicts = {r.host + r.path: r.verdict for r in url_filter.RULES}
    assert len(judged) == len(ADDRESSES)
    for row in judged:
        assert (row.url, row.host, row.path, row.rule) == ADDRESSES[row.page_id]
        assert row.verdict == verdicts.get(row.rule, row.verdict) and row.verdict in ("allow", "block")
        assert row.buckets == "own"


def test_filter_on_held_out_addresses(spark):
    judged = url_filter.judge_urls(labelled(spark, 400, 2), labelled(spark, 400, 3), rules=())
    right = judged.select(F.avg(((F.col("verdict") == "block") == F.col("blocked")).cast("int"))).first()[0]
    assert right > 0.97


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "url string, blocked boolean")
    some = labelled(spark, 8, 4)
    assert {r.verdict for r in url_filter.judge_urls(some, none, ()).collect()} == {"allow"}
    assert url_filter.judge_urls(none, some).count() == 0
    assert np.isfinite(url_filter.fit(["a", "", "abc"], [True, False, False])).all()
