import hashlib
import random

import pytest

from countylens.llm import fill_in_middle
from countylens.llm.fill_in_middle import check_restoration
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def expected(doc_id, text):
    """Form, prefix and middle length, and output of one text, from the definition."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


@pytest.mark.parametrize("size", [1, 7, 8192])
def test_outputs_and_restored_texts(spark, size):
    rng = random.Random(size)
    texts = ODD_TEXTS + ["has <P> in it", "<M>", "< P > <", "é" * 10 * size] + [
        made_up_text(rng, rng.randint(0, 80)) for _ in range(120)]
    docs = documents(spark, texts)
    # Made up for the test: repeated rows, a second text under one id, and rows without an id.
    extra = [(4, texts[4]), (4, texts[4]), (5, "another text"), (None, "text without id"), (None, None)]
    docs = docs.select("doc_id", "text", "n").unionByName(
        spark.createDataFrame([(i, t, "") for i, t in extra], "doc_id long, text string, n string"))
    rows = [*enumerate(texts), *extra]
    forms = {expected(*row)[0] for row in rows}
    assert forms == {"plain", "psm", "spm"}

    made = fill_in_middle.fill_in_middle(docs, piece_chars=size).collect()
    assert sorted((str(r.doc_id), r.form, r.text) for r in made) == sorted(
        (str(i), expected(i, t)[0], expected(i, t)[3]) for i, t in rows)

    found = check_restoration(docs, piece_chars=size).collect()
    assert sorted(str(tuple(r)) for r in found) == sorted(
        str((i, len(t or ""), form, a, b, sha(out), sha(t)))
        for i, t in rows for form, a, b, out in [expected(i, t)])


def test_empty_table(spark):
    assert check_restoration(documents(spark, [])).collect() == []
    assert fill_in_middle.fill_in_middle(documents(spark, [])).collect() == []


def test_texts_pass_one_shuffle(spark):
    plan = check_restoration(documents(spark, ["a"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
