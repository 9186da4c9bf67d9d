import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countylens.llm import shingle_join
from countylens.llm.components import connected_components
from countylens.llm.shingle_join import Likeness
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    size = min(size, len(words))
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if words else set()


def groups_by_brute_force(texts, like):
    sets = {k: shingles(text, like.words) for k, text in texts.items()}
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in sets:
        for b in sets:
            if a < b and sets[a] and like.of * len(sets[a] & sets[b]) >= like.least * len(sets[a] | sets[b]) > 0:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(s), find(k)) for k, s in sets.items()}


def edited_copies(rng, n):
    """Made-up texts of many lengths, each with copies in which more and more words are changed."""
    texts = []
    for length in [*range(1, 12), *[rng.randint(12, 400) for _ in range(n)]]:
        words = [f"w{rng.randint(0, 5000)}" for _ in range(length)]
        for _ in range(rng.choice([2, 3, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 1 + length // 25)):
                copy[rng.randrange(length)] = f"x{rng.randint(0, 99)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("like", [Likeness(3, 90, 100, 3), Likeness(5, 80, 100, 2)])
def test_groups_equal_brute_force(spark, like):
    texts = edited_copies(random.Random(like.words), 50) + ODD_TEXTS
    docs = documents(spark, texts).withColumnRenamed("lang", "node")
    old, shingle_join.MEMBERS_PER_TASK = shingle_join.MEMBERS_PER_TASK, 5
    try:
        rows = shingle_join.link_documents(docs.repartition(3), like).collect()
    finally:
        shingle_join.MEMBERS_PER_TASK = old
    wanted = groups_by_brute_force(dict(enumerate(texts)), like)
    assert {r.doc_id: tuple(r[1:]) for r in rows} == wanted and len(rows) == len(texts)
    kept = shingle_join.drop_near_copies(docs, like)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group for _, group in wanted.values()})


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for like in (Likeness(3, 90, 100, 3), Likeness(5, 80, 100, 2), Likeness(5, 50, 100, 2)):
        for size in [*range(1, 60), *rng.integers(60, 4000, 150)]:
            # The largest change that keeps the sets linked: elements taken away, added, or both.
            a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
            for added in (0, 1, size):
                gone = new = 0
                while True:
                    more = new < added and new <= gone
                    g, n = gone + (not more), new + more
                    if (size - g) * like.of < like.least * (size + n) or g >= size:
                        break
                    gone, new = g, n
                b = np.concatenate([a[gone:], rng.integers(0, 1 << 63, new, dtype=np.uint64)])
                if gone + new:
                    assert np.intersect1d(shingle_join.signatures(a, like), shingle_join.signatures(b, like)).size
                    # One is left even if those they share are the most frequent ones of both.
                    assert any(x.band == y.band and np.intersect1d(x.found, y.found).size > max(x.spare, y.spare)
                               for x in shingle_join.signatures_by_band(a, like)
                               for y in shingle_join.signatures_by_band(b, like))


def test_shared_signatures_across_batches(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 60), rng.randint(0, 8)) for _ in range(300)] + [(99, 1)] * 5 + [(100, k) for k in range(40)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = shingle_join.shared_signatures(spark.createDataFrame(rows, "signature long, node long")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    wanted = {r for r in rows if len({n for s, n in rows if s == r[0]}) > 1}
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_components_of_long_paths_and_hubs(spark):
    edges = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    wanted = {k: 0 for k in range(1, 61)} | {k: 100 for k in range(101, 160)} | {201: 200}
    assert {r.node: r.root for r in found} == wanted and len(found) == len(wanted)


def test_empty_table(spark):
    assert shingle_join.link_documents(documents(spark, [])).count() == 0
    assert list(shingle_join.shingle_sets(pa.array([], pa.string()), 5)) == []


def test_sketches_and_outlines_rule_out_no_linked_sets(spark):
    """Long made-up texts with copies just inside the limit, on both sides of a level's least size, and unlike ones."""
    rng, texts = random.Random(3), []
    for length in (250, 262, 500, 520, 1020, 1100, 2050, 4100):
        words = [f"w{rng.randint(0, 99999)}" for _ in range(length)]
        texts += [" ".join(words), " ".join(words[length // 6:]), " ".join(words + [f"x{k}" for k in range(length // 5)])]
    like, columns = Likeness(), ["n_shingles", "level", *shingle_join.SKETCH, "outline"]
    sets = documents(spark, texts).select("doc_id", shingle_join.describe_sets(F.col("text"), like).alias("s")).select("doc_id", "s.*")
    pairs = sets.join(sets.select(F.col("doc_id").alias("other"), *[F.col(c).alias(f"other_{c}") for c in columns]),
                      F.col("doc_id") != F.col("other"))
    total = F.col("n_shingles") + F.col("other_n_shingles")
    found = pairs.select("doc_id", "other", shingle_join.sketch_allows(like, "other_").alias("sketch"),
                         shingle_join.outlines_allow(F.col("outline"), F.col("other_outline"), total, like).alias("outline")).collect()
    sets = [shingles(text, like.words) for text in texts]
    linked = {(a, b) for a in range(len(sets)) for b in range(len(sets))
              if a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert len(linked) >= 32
    assert linked <= {(r.doc_id, r.other) for r in found if r.sketch and r.outline}
    assert not [r for r in found if r.doc_id // 3 != r.other // 3 and r.sketch and r.outline]


def test_sets_close_to_the_limit_meet_once_for_each_central_node(spark):
    """Made-up copies of one text, and texts that share much with all of them but too little for a link."""
    rng, like = random.Random(4), Likeness(3, 90, 100, 3)
    words = [f"w{k}" for k in range(300)]

    def edited(n):
        copy = list(words)
        for k in range(n):
            copy[rng.randrange(300 // n * k, 300 // n * (k + 1))] = f"x{rng.randrange(10 ** 9)}"
        return " ".join(copy)

    texts = [edited(1) for _ in range(30)] + [edited(11) for _ in range(30)]
    wanted, met = groups_by_brute_force(dict(enumerate(texts)), like), []
    assert len({group for _, group in wanted.values()}) == 31
    confirmed = shingle_join._confirmed
    try:
        shingle_join._confirmed = lambda pairs, *more: met.append(pairs.count()) or confirmed(pairs, *more)
        rows = shingle_join.link_documents(documents(spark, texts), like).collect()
    finally:
        shingle_join._confirmed = confirmed
    assert {r.doc_id: tuple(r[1:]) for r in rows} == wanted
    # Pairs that differ too much are ruled out before their texts are moved.
    assert met[1] < 30


def test_texts_with_common_phrases_are_not_compared(spark):
    """Made-up texts, each with many of the same phrases between words of its own, and one edited copy."""
    rng, met = random.Random(5), []
    phrases = [" ".join(f"p{k}x{j}" for j in range(6)) for k in range(40)]
    texts = [" ".join(f"{phrase} " + " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(20))
                      for phrase in rng.sample(phrases, 12)) for _ in range(150)]
    texts.append(texts[7] + " more")
    unconnected = shingle_join._unconnected
    try:
        shingle_join._unconnected = lambda stars, *more: met.append(stars.count()) or unconnected(stars, *more)
        rows = shingle_join.link_documents(documents(spark, texts)).collect()
    finally:
        shingle_join._unconnected = unconnected
    assert {r.doc_id: r.component_id for r in rows} == {k: k for k in range(150)} | {150: 7}
    assert met[0] < 10
