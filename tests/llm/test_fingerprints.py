import hashlib
import random

from countylens.llm import fingerprints
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def edited(texts):
    """The last quarter of each text replaced by the next one's beginning."""
    for k, text in enumerate(texts):
        quarter = len(text) // 4
        yield text[:len(text) - quarter] + texts[(k + 1) % len(texts)][:quarter]


def test_edited_texts_and_likeness(spark):
    rng = random.Random(5)
    texts = ODD_TEXTS + [made_up_text(rng, rng.randint(1, 300)) for _ in range(30)]
    # Ids out of order and with gaps.
    ids = sorted(rng.sample(range(1000), len(texts)))
    rows = list(zip(ids, texts, [1] * len(ids)))
    rng.shuffle(rows)
    found = fingerprints.compare_edited(
        spark.createDataFrame(rows, "doc_id long, text string, high long").repartition(3)).collect()
    plain = [t or "" for t in texts]
    wanted = dict(zip(ids, zip(plain, edited(plain))))
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert len(found) == len(texts)
    for row in found:
        text, changed = wanted[row.doc_id]
        after = ids[(ids.index(row.doc_id) + 1) % len(ids)]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        differing = (prints[row.doc_id] ^ prints[after]).bit_count()
        assert row.near_next == 1 - differing / 128
        differing = (prints[row.doc_id] ^ int(row.edited_fingerprint, 16)).bit_count()
        assert row.near_edited == 1 - differing / 128
        near = sum((prints[row.doc_id] ^ other).bit_count() <= 7 for other in prints.values())
        assert row.n_within_radius == (near if row.doc_id % 100 == 0 else None)
    assert prints[ids[11]] == prints[ids[12]]


def test_one_row_repeats_and_none(spark):
    once = fingerprints.compare_edited(documents(spark, ["abcdefgh"])).collect()
    assert [r.edited_sha256 for r in once] == [hashlib.sha256(b"abcdefab").hexdigest()]
    twice = documents(spark, ["abcdefgh"]).union(documents(spark, ["abcdefgh"]))
    assert fingerprints.compare_edited(twice).collect() == once
    assert fingerprints.compare_edited(twice.limit(0)).count() == 0


def test_search_finds_all_within_the_radius(spark):
    rng = random.Random(6)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = {b ^ sum(1 << k for k in rng.sample(range(128), rng.randint(0, 9))) for b in base * 12}

    def long(x):
        return x - (1 << 64) if x >> 63 else x

    halves = {(long(v >> 64), long(v & (1 << 64) - 1)): v for v in values}
    known = spark.createDataFrame([*halves], "high long, low long")
    for radius in (1, 5, 7, 12):
        pairs = fingerprints.near_fingerprints(known.limit(60), known, radius).collect()
        found = {(halves[p[0], p[1]], halves[p[2], p[3]]) for p in pairs}
        asked = [halves[tuple(r)] for r in known.limit(60).collect()]
        assert found == {(a, b) for a in asked for b in values if (a ^ b).bit_count() <= radius}
        assert len(found) == len(pairs)


def test_edits_keep_texts_near(spark, small_root):
    rows = fingerprints.document_fingerprints(spark, small_root).collect()
    right = [r.near_edited > r.near_next for r in rows]
    assert sum(right) > 0.97 * len(right)
