import numpy as np
from pyspark.sql import functions as F

from countylens.llm import quality_model
from tests.llm.rows import ODD_TEXTS, documents


def test_probabilities_of_each_context_sum_to_one(spark):
    model = quality_model.train(documents(spark, ODD_TEXTS))
    model = 10 ** model.look_up(np.arange(256 ** 3)).reshape(256, 256, 256)
    assert np.allclose(model.sum(2), 1, atol=1e-3)
    assert model[ord("t"), ord("e"), ord("x")] > model[ord("t"), ord("e"), ord("q")] > 0


def test_counts_begin_anew_with_each_text(spark):
    counts = quality_model.count_ngrams(documents(spark, ["ab", "a", None, "", "abc"]))
    found = {r.gram.to_bytes(6, "big"): r.n for r in counts.collect()}
    assert found == {b"\0\0\0\0\0a": 3, b"\0\0\0\0ab": 2, b"\0\0\0abc": 1}


def test_junk_is_told_from_held_out_text(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    judged = quality_model.document_quality(spark, root)
    # Half of the labels train and calibrate; the other half judges the result.
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    judged = quality_model.judge_quality(docs, labels.where("doc_id % 2 = 0"))
    rows = judged.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "accepted").collect()
    right = [r.accepted == (r.quality == 1) for r in rows]
    assert np.mean(right) > 0.97


def kind_of_junk(text):
    """What most marks a junk text: repeated words, symbols, table bars or upper case."""
    words = text.split()
    marks = {"repeated": sum(a == b for a, b in zip(words, words[1:])),
             "symbols": sum(w.endswith(("###", "$$$", "%%%", "&&&", "***")) for w in words),
             "table": words.count("|"), "upper case": sum(w.endswith("!!") for w in words)}
    return max(marks, key=marks.get)


def test_each_kind_of_junk_is_rejected(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet").join(labels, "doc_id")
    judged = quality_model.judge_quality(docs, labels.where("doc_id % 2 = 0"))
    kinds = {}
    for row in judged.where("quality = 0").select("text", "accepted").collect():
        kinds.setdefault(kind_of_junk(row.text), []).append(row.accepted)
    assert len(kinds) == 4
    assert all(len(accepted) > 100 and np.mean(accepted) < 0.03 for accepted in kinds.values())


def test_repeated_sentences_are_rejected(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    labels = spark.read.parquet(f"{root}/labels.parquet")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    # Made up for the test: the first sentence of each good text, over and over.
    again = (docs.join(labels.where("quality = 1"), "doc_id").select(
        (-F.col("doc_id")).alias("doc_id"), "lang",
        F.repeat(F.concat(F.substring_index("text", ".", 1), F.lit(". ")), F.lit(40)).alias("text")))
    judged = quality_model.judge_quality(docs.union(again), labels).where("doc_id < 0")
    assert judged.select(F.avg(F.col("accepted").cast("int"))).first()[0] < 0.03


def test_odd_rows_have_defined_verdicts(spark):
    docs = documents(spark, ODD_TEXTS, lang=[None, "en"] * 8)
    nothing = spark.createDataFrame([], "doc_id long, quality long")
    rows = quality_model.judge_quality(docs, nothing).collect()
    assert len(rows) == len(ODD_TEXTS)
    assert all(r.accepted == bool(r.text) and r.n == f"extra {r.doc_id}" for r in rows)
    some = spark.createDataFrame([(11, 1), (12, 1), (6, 1), (7, 1), (None, 1), (8, None)],
                                 "doc_id long, quality long")
    assert len(quality_model.judge_quality(docs, some).collect()) == len(ODD_TEXTS)
    assert quality_model.judge_quality(docs.limit(0), some).count() == 0


def test_toxic_text_is_not_trusted(spark):
    # Made up for the test: the same good texts, and others labelled toxic that use letters of their own.
    texts = [f"the river and the stone {k}" for k in range(40)] + [f"zqx vkj wzzq {k}" for k in range(40)]
    labels = spark.createDataFrame([(k, 1, int(k >= 40)) for k in range(80)], "doc_id long, quality int, toxic int")
    rows = quality_model.judge_quality(documents(spark, texts), labels).collect()
    assert not any(r.accepted for r in rows if r.doc_id >= 40)
    assert np.mean([r.accepted for r in rows if r.doc_id < 40]) > 0.9


def test_all_trusted_text_is_learned_from(spark, monkeypatch):
    learned = []
    train = quality_model.train
    monkeypatch.setattr(quality_model, "train", lambda texts: learned.append(texts.count()) or train(texts))
    docs = spark.range(30_000).selectExpr("id AS doc_id", "'en' AS lang", "'sea' AS text")
    quality_model.judge_quality(docs, docs.selectExpr("doc_id", "1 AS quality"))
    # Every fifth text is held back for the thresholds.
    assert 23_500 < learned[0] < 24_500
