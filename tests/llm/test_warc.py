import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from countylens.llm import warc

LONG = "<p>é" + "long page " * 20
# Made-up pages with copies, small copies, nulls and a line end in an address.
PAGES = [(5, "http://a.org/1", LONG), (3, "http://a.org/2", LONG), (9, None, LONG), (1, "http://a.org/3", "tiny"),
         (2, "http://a.org/\r\nX: y", "tiny"), (4, "", None), (6, "http://b.org", ""),
         (7, "http://b.org/big", "\r\n\r\nWARC/1.1\r\n\x00" + "x" * 3_000_000), (8, "http://b.org", LONG + "!")]


@pytest.fixture()
def folder(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, first string")
    warc.page_records(pages).repartition(3).write.format("warc").mode("append").save(f"{scratch}/archive")
    return f"{scratch}/archive"


def test_round_trip(spark, folder):
    rows = {int(r.record_id[10:-1]): r for r in spark.read.format("warc").load(folder).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        row, data = rows[page_id], (html or "").encode()
        assert row.payload_bytes == len(data)
        assert row.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert (row.target_uri or "") == " ".join((url or "").splitlines())
        again = page_id in (5, 9)
        assert (row.record_type, row.refers_to) == (("revisit", "<urn:page:3>") if again else ("response", None))
        assert row.payload == (None if again else data)


def test_filters_reach_the_reader(spark, folder):
    records = spark.read.format("warc").option("payloads", "false").load(folder)
    some = records.where((F.col("record_type") == "response") & F.col("target_uri").isin("http://b.org", "http://a.org/2"))
    assert sorted(r.record_id[10:-1] for r in some.collect()) == ["3", "6", "8"]
    assert {r.payload for r in some.collect()} == {None}
    reader = warc.WarcReader(folder, None, True)
    from pyspark.sql.datasource import EqualTo, GreaterThan
    left = GreaterThan(("payload_bytes",), 3)
    assert list(reader.pushFilters([EqualTo(("record_type",), "revisit"), left])) == [left]
    assert reader.wanted == {"record_type": {"revisit"}}


def test_archives_of_other_programs(spark, scratch):
    """Members without a length in their header, and records that are not HTTP."""
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Type: text/plain\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/x.warc.gz", "wb") as out:
        for _ in range(3):
            out.write(gzip.compress(record))
    warc.register(spark)
    rows = spark.read.format("warc").load(scratch).collect()
    assert [(r.record_type, r.payload_bytes, bytes(r.payload)) for r in rows] == [("resource", 5, b"hello")] * 3


def test_every_page_comes_back(spark, small_root):
    rows = warc.archived_pages(spark, small_root)
    pages = spark.read.parquet(f"{small_root}/pages.parquet")
    joined = rows.join(pages, "page_id").where(
        (F.sha2("html", 256) == F.col("payload_digest")) & (F.octet_length("html") == F.col("payload_bytes")))
    assert joined.count() == rows.count() == pages.count()


def test_no_pages(spark, scratch):
    warc.register(spark)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.page_records(none).write.format("warc").mode("append").save(f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0


def test_a_page_without_an_id_is_archived(spark, scratch):
    # Made-up pages, two of them without an id.
    pages = spark.createDataFrame([(None, "http://a.org/1", LONG), (2, "http://a.org/2", LONG), (None, None, None)],
                                  "page_id long, url string, html string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    rows = warc.archived_pages(spark, scratch).collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in rows) == [
        ("2", "response", None), ("None", "response", None), ("None", "response", None)]
