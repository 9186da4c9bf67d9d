import random
import re

import pytest

from countylens.llm import repeated_passages
from countylens.llm.repeated_passages import find_repeated_passages, remove_repeated_passages
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_brute_force(rows, size):
    """Words and removal mask of each (id, text) row, by comparing all windows."""
    found = [(10 ** 9 if i is None else i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, words in found:
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, words in found:
        gone = {k + j for k in range(len(words) - size + 1) for j in range(size)
                if first[tuple(words[k:k + size])] < i}
        out.append((len(words), gone, " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


def check(spark, rows, size):
    docs = spark.createDataFrame([(i, text, k, "extra") for k, (i, text) in enumerate(rows)],
                                 "doc_id long, text string, block int, repeats string")
    found = sorted(find_repeated_passages(docs, size).collect(), key=lambda r: r.doc.block)
    assert [r.doc.block for r in found] == list(range(len(rows)))
    for row, (n, gone, kept) in zip(found, by_brute_force(rows, size)):
        assert (row.repeats.n_words, row.repeats.kept) == (n, kept)
        spans = [(s.first, s.stop) for s in row.repeats.removed]
        assert {k for a, b in spans for k in range(a, b)} == gone
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


@pytest.mark.parametrize("size", [1, 2, 5, 8])
@pytest.mark.parametrize("block", [1 << 23, 500])
def test_equals_comparing_all_windows(spark, monkeypatch, size, block):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", block)
    rng = random.Random(size)
    passages = [made_up_text(rng, n) for n in (size, size + 3, 40)]
    texts = ODD_TEXTS + [made_up_text(rng, rng.randint(0, 60)) for _ in range(30)]
    texts += [" \n".join([made_up_text(rng, 9), rng.choice(passages), made_up_text(rng, 5)]) for _ in range(20)]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    # Made up for the test: rows that share an id, rows without one, and repeated rows.
    rows = list(zip(ids, texts)) + [(3, passages[2]), (3, passages[2]), (None, passages[2]), (None, texts[-1])]
    check(spark, rows, size)


def test_empty_table_and_other_columns(spark):
    assert remove_repeated_passages(documents(spark, []), 5).collect() == []
    text = "one two three four five six"
    rows = remove_repeated_passages(documents(spark, [text, "zero  " + text, None]), 5).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [text, "zero", ""]
    assert [r.n for r in rows] == ["extra 0", "extra 1", "extra 2"]
