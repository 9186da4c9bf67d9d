import hashlib
import os
import random
import re
from collections import Counter
from functools import reduce
from itertools import accumulate, product

import numpy as np
import pytest

from countylens.llm import token_alignment
from countylens.llm.token_alignment import align_tokens, finish, fragment, join, rate_links
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def group(a, b):
    """Aligned groups of two lists of (id, end), from the definition."""
    out, shared = [], sorted({e for _, e in a} & {e for _, e in b})
    for low, high in zip([0, *shared], shared):
        out.append(tuple([i for i, e in side if low < e <= high] for side in (a, b)))
    return out


def by_brute_force(texts, paths):
    """Groups of each text, from whole texts encoded by the two libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    # Every byte's character, by encoding texts that hold all bytes.
    level = __import__("tokenizers").pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    byte_of = {}
    for code in [*range(0x800), *range(0x800, 0xD800, 0x100), *range(0xE000, 0x110000, 0x1000)]:
        raw = chr(code).encode()
        byte_of.update(zip(level.pre_tokenize_str(chr(code))[0][0], raw))
    assert ByteLevel().decode(["Ġa"]) == " a"
    out = []
    for text in texts:
        if not text:
            out.append([])
            continue
        a = first.encode(" " + text, add_special_tokens=False).ids
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b = second.encode(text)
        b_bytes = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        raw = (" " + text).encode()
        if b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            out.append([])
            continue
        out.append(group([*zip(a, accumulate(map(len, a_bytes)))], [*zip(b, accumulate(map(len, b_bytes)))]))
    return out


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_fragments_join_in_any_order():
    rng = np.random.default_rng(5)
    for _ in range(60):
        n = int(rng.integers(2, 60))
        a_ends, b_ends = (np.array(sorted({n, *rng.integers(1, n + 1, rng.integers(1, n + 1)).tolist()}))
                          for _ in range(2))
        a, b = rng.integers(0, 5, len(a_ends)), rng.integers(0, 5, len(b_ends))
        cuts = [0, *sorted(rng.integers(0, n + 1, rng.integers(0, 6)).tolist()), n]
        parts = [fragment(a[(a_ends > x) & (a_ends <= y)], a_ends[(a_ends > x) & (a_ends <= y)],
                          b[(b_ends > x) & (b_ends <= y)], b_ends[(b_ends > x) & (b_ends <= y)])
                 for x, y in zip(cuts, cuts[1:])]
        expected = group([*zip(a.tolist(), a_ends.tolist())], [*zip(b.tolist(), b_ends.tolist())])
        links = Counter(x << 16 | y for g in expected for x, y in product(*g))
        from_left, from_right = reduce(join, parts), reduce(lambda x, y: join(y, x), reversed(parts))
        for found in map(finish, (from_left, from_right)):
            assert found.text == written(expected)
            assert dict(zip(found.pairs.tolist(), found.links.tolist())) == links
            assert (found.n_a, found.n_b, found.n_groups, found.n_links) == (
                len(a), len(b), len(expected), sum(links.values()))


def texts_to_align():
    rng = random.Random(8)
    texts = ODD_TEXTS + [made_up_text(rng, rng.randint(0, 80)) for _ in range(60)]
    texts += ["  two  blanks ", " a", "a ", "line\nnext  line\r\n\tend", "a b 　 c ▁ d", "don't 's 're",
              "<s> </s> <unk> <0x41>", "naïve café 한국어 文字 🙂🙂 end", "x x x", "\n a \n b"]
    return texts + ["".join(rng.choice("ab é\n.'1漢") for _ in range(rng.randint(1, 60))) for _ in range(60)]


@pytest.mark.parametrize("size", [1 << 16, 30])
def test_groups_and_ratings_equal_definition(spark, paths, monkeypatch, size):
    # Longer texts than this are cut into ranges and put together again.
    monkeypatch.setattr(token_alignment, "RANGE_CHARS", size)
    texts = texts_to_align() if size > 30 else texts_to_align()[:60]
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id in (4, 11, 20, 21)"))
    ids = [*range(len(texts)), 4, 11, 20, 21]
    groups = by_brute_force(texts, paths)
    made = {(r.doc_id, r.groups) for r in align_tokens(docs, *paths).collect()}
    assert made == {(i, written(groups[i])) for i in ids}

    links = [Counter((x, y) for g in groups[i] for x, y in product(*g)) for i in ids]
    n_texts = Counter(pair for found in links for pair in found)
    best = {}
    for (x, _), n in n_texts.items():
        best[x] = max(n, best.get(x, 0))
    expected = [(i, sum(len(a) for a, _ in groups[i]), sum(len(b) for _, b in groups[i]), len(groups[i]),
                 sum(own.values()), hashlib.sha256(written(groups[i]).encode()).hexdigest() if groups[i] else "",
                 sum(n for pair, n in own.items() if n_texts[pair] == best[pair[0]]),
                 sum(n * n_texts[pair] for pair, n in own.items())) for i, own in zip(ids, links)]
    assert sorted(map(tuple, rate_links(docs, *paths).collect())) == sorted(expected)


def test_long_texts_are_cut_at_blanks():
    text = " ".join(["word"] * 40_000) + "  end"
    ranges = token_alignment.cut_text(text, 1 << 16)
    assert len(ranges) == 4 and " ".join(ranges) == text


def test_tasks_need_one_python_worker(spark, paths):
    # Two Python functions without an exchange between them would run in two workers for each task.
    plan = align_tokens(documents(spark, ["a b"]), *paths)._jdf.queryExecution().executedPlan().toString()
    steps = re.findall(r"(InArrow|Exchange|Union|Scan)\b", plan)
    assert steps.count("InArrow") > 4
    assert ("InArrow", "InArrow") not in zip(steps, steps[1:])


def test_empty_table(spark, paths):
    assert rate_links(documents(spark, []), *paths).collect() == []
    assert rate_links(documents(spark, [None, ""]), *paths).count() == 2
