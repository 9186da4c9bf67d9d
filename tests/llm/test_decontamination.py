import hashlib
import random
import re

from countylens.llm import decontamination
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def by_brute_force(text, items, size):
    """Words of a text inside any window of an item, and the items with such windows."""
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        length = min(size, len(item))
        windows = {tuple(item[k:k + length]) for k in range(len(item) - length + 1)} if item else set()
        for k in range(len(words) - length + 1):
            if tuple(words[k:k + length]) in windows:
                hit.update(range(k, k + length))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def check(spark, texts, items, size, block=decontamination.BLOCK_BYTES):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    old, decontamination.BLOCK_BYTES = decontamination.BLOCK_BYTES, block
    try:
        found = decontamination.find_benchmark_text(documents(spark, texts), benchmark, size)
        rows = found.withColumn("hit", decontamination.covered_words(found.matches)).collect()
    finally:
        decontamination.BLOCK_BYTES = old
    assert len(rows) == len(texts)
    for row in rows:
        ids = sorted({m.item_id for m in row.matches})
        assert (row.n_words, row.hit, ids) == by_brute_force(texts[row.doc_id], items, size)
        assert row.n == f"extra {row.doc_id}"


def test_matches_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(k, made_up_text(rng, rng.randint(1, 14))) for k in range(25)]
    items += [(90, None), (91, ""), (92, "same text twice"), (93, items[0][1]), (94, "!!!")]
    texts = ODD_TEXTS + [made_up_text(rng, rng.randint(0, 400)) for _ in range(60)]
    texts += [f"before. {items[3][1].upper()}, after", items[5][1], items[5][1] + " " + items[6][1]]
    check(spark, texts, items, 4)
    check(spark, texts, items, 10)
    check(spark, texts, items, 4, block=200)


def test_without_items_or_documents(spark):
    check(spark, ODD_TEXTS, [], 10)
    check(spark, [], [(1, "a b c")], 10)
    check(spark, ODD_TEXTS, [(1, None), (2, " - ")], 10)


def test_clean_documents_stay(spark):
    benchmark = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents(spark, ["zero one two three four five", "one two three", None])
    kept = decontamination.remove_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_report_on_real_tables(spark, small_root):
    import pyarrow.parquet as pq

    items = [tuple(r.values()) for r in pq.read_table(f"{small_root}/benchmark.parquet").to_pylist()]
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{small_root}/documents.parquet").to_pylist()}
    rows = decontamination.contamination_report(spark, small_root).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, n_hit, ids = by_brute_force(texts[row.doc_id], items, 10)
        digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
        assert row[1:] == (n_words, n_hit, len(ids), digest, n_hit > 0)
