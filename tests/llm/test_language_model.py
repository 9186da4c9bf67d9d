import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from countylens.llm import language_model
from tests.llm.rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def tokens(text):
    return [*WORD.findall((text or "").translate(LOWER)), None]


def check_base(rows, texts, held_out):
    counts = Counter(t for k, text in texts.items() if not held_out(k) for t in tokens(text))
    total, different = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for row in rows:
        own = tokens(texts[row.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (different + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.n_known) == (
            held_out(row.doc_id), len(own), sum(counts[t] > 0 for t in own))
        assert row.train_tokens == total
        assert row.base_score == pytest.approx(base, rel=1e-9)
        assert math.isfinite(row.score) and row.score < 0


def test_counts_and_scores_of_real_texts(spark, data_dir):
    import pyarrow.parquet as pq

    root = f"{data_dir}/sf0.01"
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{root}/documents.parquet").to_pylist()}
    rows = language_model.document_scores(spark, root).collect()
    check_base(rows, texts, lambda k: zlib.crc32(str(k).encode()) % 10 == 0)
    unseen = [(r.score - r.base_score) / r.n_tokens for r in rows if r.held_out]
    assert np.mean(unseen) > 0.1


def test_odd_rows_in_small_blocks(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("lang", "block")
    old, language_model.BLOCK_BYTES = language_model.BLOCK_BYTES, 500
    try:
        rows = language_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()
        check_base(rows, dict(enumerate(ODD_TEXTS)), lambda k: k % 3 == 0)
        assert language_model.score_texts(docs.limit(0), F.lit(False)).count() == 0
        rows = language_model.score_texts(docs, F.lit(True)).collect()
        assert all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in rows)
    finally:
        language_model.BLOCK_BYTES = old


def test_class_probabilities_sum_to_one():
    rng = np.random.default_rng(4)
    weights = rng.normal(size=(2 * (language_model.CLASSES + 1) + language_model.PAIR_FEATURES, language_model.CLASSES))
    found = language_model.class_log_probabilities(np.arange(500), weights, rng.normal(size=language_model.CLASSES))
    assert np.allclose(np.exp(found).sum(1), 1)
