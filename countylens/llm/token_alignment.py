"""Align the tokens that two tokenizers give for the same text.

Token ends that both tokenizers share cut a text into groups; every token of
one side is linked with every token of the other side in its group.

A byte range of a text gives a fragment: an open prefix (tokens up to the first
shared end, whose group may have begun earlier), closed groups, and an open
suffix. Joining fragments is associative, so a very long text is cut into
ranges that Spark deals out to many tasks, and a tree of joins puts its
fragments together. Other texts are cut at blanks into units, which neither
tokenizer joins; each distinct unit is aligned once and kept for the texts
that follow.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.llm.byte_pairs import SPLIT_PATTERN
from countylens.llm.text_arrays import groups as runs_of
from countylens.session import materialize, table_path

# A blank between two other characters always begins a new token.
CUT = re.compile(r"(?<=\S) (?=\S)")
WIDE_SPACE = re.compile(r" \s"), re.compile(r"[^\S ] ")
RANGE_CHARS = 1 << 16
# Texts hold up to 2**31 bytes, so this many joins of so many fragments suffice.
FAN_IN, LEVELS = 32, 3

ROWS_AT_A_TIME = 1000
TEXT_BYTES = 1 << 20
BATCH_BYTES = 1 << 18
KEPT_BYTES = 1 << 26
UNIT_BYTES = 300
BLOCK_BYTES = 1 << 22
BLOCKS_PER_FILE = 4  # a block takes about as many bytes as its texts
WIDE_GROUP = 1 << 12

TEXTS = "doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups string"
BLOCKS = "block long, texts array<struct<{texts}>>, sizes binary, pairs binary, links binary"


class Groups(NamedTuple):
    """Closed groups in text order, and how often each pair of ids is linked in them."""

    text: str
    n_a: int
    n_b: int
    n_groups: int
    n_links: int
    pairs: np.ndarray
    links: np.ndarray


class Fragment(NamedTuple):
    """What a byte range tells: ids before the first shared end, closed groups, ids after the last.

    The open parts hold a list of ids for each tokenizer. Without a shared end,
    ``closed`` is None and all ids are in the prefix.
    """

    prefix: tuple[list[int], list[int]]
    closed: Groups | None
    suffix: tuple[list[int], list[int]]


def linked_pairs(owner: np.ndarray, a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray,
                 n_groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner of the group, pair of ids) in order, and the number of links of each.

    A pair is the first id times 2**16 plus the second.
    """
    n_a, n_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    first_b = np.cumsum(n_b) - n_b
    wide = n_a * n_b > WIDE_GROUP
    narrow = ~wide[a_group]
    group = a_group[narrow]
    each = n_b[group]
    place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(first_b[group], each)
    keys = [np.repeat(owner[group] << 32 | a[narrow] << 16, each) | b[place]]
    links = [np.ones(len(place), np.int64)]
    for g in np.flatnonzero(wide):
        ids_a, times_a = np.unique(a[a_group == g], return_counts=True)
        ids_b, times_b = np.unique(b[b_group == g], return_counts=True)
        keys.append((owner[g] << 32 | ids_a[:, None] << 16 | ids_b).ravel())
        links.append((times_a[:, None] * times_b).ravel())
    keys, at = np.unique(np.concatenate(keys), return_inverse=True)
    links = np.bincount(at, np.concatenate(links), len(keys)).astype(np.int64)
    return keys >> 32, keys & 0xFFFFFFFF, links


def write_groups(a: np.ndarray, a_group: np.ndarray, b: np.ndarray,
                 b_group: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Text of all tokens in the order of their groups, each with the mark that follows it, and their groups.

    Ids of one side are separated by a comma; a bar ends the first side and a
    semicolon the second.
    """
    a_last, b_last = (np.r_[g[1:] != g[:-1], True][:len(g)] for g in (a_group, b_group))
    order = np.argsort(np.r_[2 * a_group, 2 * b_group + 1], kind="stable")
    marked = np.r_[3 * a + a_last, 3 * b + 2 * b_last][order]
    names = id_names()
    return [names[k] for k in marked.tolist()], np.r_[a_group, b_group][order]


@lru_cache(maxsize=1)
def id_names() -> list[str]:
    """Every id followed by a comma, a bar and a semicolon."""
    return [f"{k}{mark}" for k in range(1 << 16) for mark in ",|;"]


def close(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray, n_groups: int) -> Groups:
    """Summarise groups from their tokens' ids and the number of each token's group."""
    n_a, n_b = np.bincount(a_group, minlength=n_groups), np.bincount(b_group, minlength=n_groups)
    _, pairs, links = linked_pairs(np.zeros(n_groups, np.int64), a, a_group, b, b_group, n_groups)
    return Groups("".join(write_groups(a, a_group, b, b_group)[0])[:-1],
                  len(a), len(b), n_groups, int((n_a * n_b).sum()), pairs, links)


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
    """The fragment of a byte range: ids and ends of the tokens that end in it."""
    shared = np.intersect1d(a_ends, b_ends)
    if not len(shared):
        return Fragment((a.tolist(), b.tolist()), None, ([], []))
    a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
    inner_a, inner_b = ((g > 0) & (g < len(shared)) for g in (a_group, b_group))
    return Fragment(
        (a[a_group == 0].tolist(), b[b_group == 0].tolist()),
        close(a[inner_a], a_group[inner_a] - 1, b[inner_b], b_group[inner_b] - 1, len(shared) - 1),
        (a[a_group == len(shared)].tolist(), b[b_group == len(shared)].tolist()))


def add(*parts: Groups) -> Groups:
    """The groups of consecutive parts as one."""
    pairs, at = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    links = np.bincount(at, np.concatenate([p.links for p in parts]), len(pairs)).astype(np.int64)
    return Groups(";".join(p.text for p in parts if p.n_groups),
                  *(sum(p[k] for p in parts) for k in range(1, 5)), pairs, links)


def one_group(a: list[int], b: list[int]) -> Groups:
    return close(np.array(a, np.int64), np.zeros(len(a), np.int64),
                 np.array(b, np.int64), np.zeros(len(b), np.int64), 1)


def join(x: Fragment | None, y: Fragment | None) -> Fragment | None:
    """The fragment of two adjacent byte ranges. None, for text that can't be aligned, stays None.

    Two tokens that end at one place end in the same range. So no shared end is
    overlooked, and what is open between two ranges is a single group.
    """
    if x is None or y is None:
        return None
    if x.closed is None:
        return Fragment((x.prefix[0] + y.prefix[0], x.prefix[1] + y.prefix[1]), y.closed, y.suffix)
    between = x.suffix[0] + y.prefix[0], x.suffix[1] + y.prefix[1]
    if y.closed is None:
        return x._replace(suffix=between)
    return Fragment(x.prefix, add(x.closed, one_group(*between), y.closed), y.suffix)


def finish(x: Fragment | None) -> Groups | None:
    """The groups of a whole text; both tokenizers end with it, so nothing stays open."""
    return None if x is None else add(one_group(*x.prefix), x.closed)


def byte_level_ids(path: str) -> dict[bytes, int]:
    """The bytes of every ordinary token of a byte-level ``.json`` vocabulary, with its id, in order of ids.

    Where each merge makes the token with the next id, as here, the ids are also
    the ranks that the much faster ``tiktoken`` encodes by.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    if [model["vocab"][token] for token in merges] != list(range(256, 256 + len(merges))):
        raise ValueError(f"{path} doesn't number its tokens in the order of its merges")
    # Byte-level vocabularies write printable bytes as themselves, the others by characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [k for k in range(256) if k not in printable]
    of_char = {chr(k): k for k in printable} | {chr(256 + k): byte for k, byte in enumerate(other)}
    tokens = sorted(model["vocab"].items(), key=lambda item: item[1])[:256 + len(merges)]
    return {bytes(map(of_char.__getitem__, token)): k for token, k in tokens}


def cut_into_units(text: str | None) -> list[str]:
    """A text in the parts between its cuts; most texts can simply be split at blanks."""
    if not text:
        return []
    if text[0] == " " or text[-1] == " " or any(pattern.search(text) for pattern in WIDE_SPACE):
        return CUT.split(text)
    return text.split(" ")


class Aligner:
    """Two tokenizers, and the units of text that have been aligned so far."""

    def __init__(self, path_a: str, path_b: str) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        ids = byte_level_ids(path_a)
        self.a = Encoding("aligned", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.b = SentencePieceProcessor(model_file=path_b)
        self.bytes_a = list(ids)
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        if max(len(ids), len(pieces)) > 1 << 16:
            raise ValueError("vocabularies of more than 65,536 ids can't be aligned")
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{path_b} has pieces with a blank inside, so texts can't be cut at blanks")
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(k) else piece.replace("▁", " ").encode()
                        for k, piece in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        # Rows: whether it can be aligned, tokens of each side, groups, links, first and number of its pairs.
        self.numbers = [np.zeros((7, 0), np.int64)]
        self.pairs, self.links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.n_pairs = self.held = 0

    def encode(self, units: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers for units with a blank before each.

        None if a tokenizer doesn't give back the bytes of the units.
        """
        text = "".join([" " + unit for unit in units])
        a, b = self.a.encode_ordinary(text), [*chain.from_iterable(self.b.encode(units, num_threads=1))]
        for ids, table in ((a, self.bytes_a), (b, self.bytes_b)):
            if b"".join(map(table.__getitem__, ids)) != text.encode():
                return None
        return np.array(a, np.int64), np.array(b, np.int64)

    def fragment(self, text: str) -> Fragment | None:
        found = self.encode([text])
        if found is None:
            return None
        a, b = found
        return fragment(a, np.cumsum(self.sizes_a[a]), b, np.cumsum(self.sizes_b[b]))

    def learn(self, units: list[str]) -> None:
        """Align units that are new, all at once, as if they were one text."""
        found = self.encode(units)
        if found is None and len(units) > 1:
            self.learn(units[:len(units) // 2])
            self.learn(units[len(units) // 2:])
            return
        n = len(units)
        a, b = found or (np.zeros(0, np.int64),) * 2
        a_ends, b_ends = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
        n_a, n_b = np.bincount(a_group, minlength=len(shared)), np.bincount(b_group, minlength=len(shared))
        # Every unit ends where tokens of both sides do.
        unit = np.searchsorted(np.cumsum([len(u.encode()) + 1 for u in units]), shared)
        owner, pairs, links = linked_pairs(unit, a, a_group, b, b_group, len(shared))
        n_pairs = np.bincount(owner, minlength=n)
        written, group = write_groups(a, a_group, b, b_group)
        ends = np.cumsum(np.bincount(unit[group], minlength=n)).tolist()
        self.known.update(zip(units, range(len(self.texts), len(self.texts) + n)))
        self.texts += ["".join(written[i:j]) for i, j in zip([0, *ends], ends)]
        self.numbers.append(np.stack([
            np.full(n, found is not None, np.int64), np.bincount(unit, n_a, n), np.bincount(unit, n_b, n),
            np.bincount(unit, minlength=n), np.bincount(unit, n_a * n_b, n),
            np.cumsum(n_pairs) - n_pairs + self.n_pairs, n_pairs]).astype(np.int64))
        self.n_pairs += len(pairs)
        self.pairs.append(pairs)
        self.links.append(links)
        self.held += sum(UNIT_BYTES + 12 * len(unit) for unit in units)

    def align(self, texts: list[str | None]) -> Iterator[Groups | None]:
        """The groups of each whole text; None for empty texts and those that can't be aligned."""
        for part in runs_of(texts, TEXT_BYTES):
            if self.held > KEPT_BYTES:
                self.forget()
            units = [*map(cut_into_units, part)]
            new = set().union(*units).difference(self.known)
            # White space at the ends of a text would run into the blanks between units.
            edges = new.intersection(unit for text in units for unit in text[:1] + text[-1:]
                                     if unit[0].isspace() or unit[-1].isspace())
            for batch in [*runs_of([*new.difference(edges)], BATCH_BYTES), *([unit] for unit in edges)]:
                self.learn(batch)
            for rows in (self.numbers, self.pairs, self.links):
                rows[:] = [np.concatenate(rows, -1)]
            (numbers,), (pairs,), (links_of,) = self.numbers, self.pairs, self.links
            places = [*map(self.known.__getitem__, chain.from_iterable(units))]
            at = np.array(places, np.int64)
            owner = np.repeat(np.arange(len(part)), list(map(len, units)))
            # Pairs of each text: of its distinct units, times their occurrences.
            used, times = np.unique(owner * len(self.texts) + at, return_counts=True)
            first, size = numbers[5:, used % len(self.texts)]
            place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(first, size)
            keys, where = np.unique(np.repeat(used // len(self.texts), size) << 32 | pairs[place],
                                    return_inverse=True)
            links = np.bincount(where, links_of[place] * np.repeat(times, size), len(keys)).astype(np.int64)
            cuts = np.searchsorted(keys, np.arange(len(part) + 1) << 32)
            keys = keys.astype(np.uint32)
            sums = np.stack([np.bincount(owner, row[at], len(part)) for row in numbers[:5]], 1).astype(np.int64)
            begin = 0
            for k, (text, (same, *sizes)) in enumerate(zip(units, sums.tolist())):
                own, begin = places[begin:begin + len(text)], begin + len(text)
                yield Groups("".join(map(self.texts.__getitem__, own))[:-1], *sizes, keys[cuts[k]:cuts[k + 1]],
                             links[cuts[k]:cuts[k + 1]]) if text and same == len(text) else None


@lru_cache(maxsize=1)
def aligner(path_a: str, path_b: str) -> Aligner:
    """The tokenizers and what they have learned, kept while the Python worker lives."""
    return Aligner(path_a, path_b)


def free_memory() -> None:
    """Give back what aligning has left in this Python worker, for tasks that only count."""
    aligner.cache_clear()
    id_names.cache_clear()
    pa.default_memory_pool().release_unused()


def hashed(found: Groups | None) -> Groups | None:
    """The groups with a SHA-256 in the place of their text."""
    return found and found._replace(text=hashlib.sha256(found.text.encode()).hexdigest())


def to_block(ids: list, found: list[Groups | None], id_type: pa.DataType) -> pa.RecordBatch:
    """Texts as one row: their numbers, and the pairs of all of them packed one after the other."""
    none = np.zeros(0, np.int64)
    found = [g or Groups("", 0, 0, 0, 0, none, none) for g in found]
    texts = [{"doc_id": i, "n_a": g.n_a, "n_b": g.n_b, "n_groups": g.n_groups, "n_links": g.n_links,
              "groups": g.text}
             for i, g in zip(ids, found)]
    kind = pa.struct([("doc_id", id_type), *((c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")),
                      ("groups", pa.string())])
    packed = (np.array([len(g.pairs) for g in found], np.uint32),
              np.concatenate([g.pairs for g in found], dtype=np.uint32, casting="unsafe"),
              np.concatenate([g.links for g in found]))
    return pa.RecordBatch.from_arrays(
        [pa.array([uuid.uuid4().int >> 65], pa.int64()), pa.array([texts], pa.list_(kind)),
         *(pa.array([x.data], pa.binary()) for x in packed)], ["block", "texts", "sizes", "pairs", "links"])


def cut_text(text: str, size: int) -> list[str]:
    """A long text in ranges of ``size`` or a few more characters, without the blanks between them."""
    out, begin = [], 0
    while (blank := CUT.search(text, begin + size)) is not None:
        out.append(text[begin:blank.start()])
        begin = blank.end()
    return [*out, text[begin:]]


def align_long_texts(docs: DataFrame, paths: tuple[str, str], id_type: str, size: int, schema: str,
                     digest: bool) -> DataFrame:
    """Very long texts, each in a block of its own.

    The ranges of a text go to different tasks; three rounds of joins, each of up
    to 32 neighbours, make one fragment of them. The last round also makes the
    blocks: a second function in its tasks would need Python workers of its own,
    which stay in memory for the tasks that follow.
    """
    key = f"doc_id {id_type}, version long, copies long, range int"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut_text(text, size) for text in batch.column(3).to_pylist()]
            rows = pa.array([k for k, ranges in enumerate(found) for _ in ranges], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k).take(rows) for k in range(3)),
                 pa.array([r for ranges in found for r in range(len(ranges))], pa.int32()),
                 pa.array([text for ranges in found for text in ranges], pa.string())],
                ["doc_id", "version", "copies", "range", "text"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (aligner(*paths).fragment(text) for text in batch.column(4).to_pylist())
            yield batch.drop_columns("text").append_column(
                "fragment", pa.array([pickle.dumps(f) for f in found], pa.binary()))

    def join_all(rows: pa.Table) -> Fragment | None:
        return reduce(join, map(pickle.loads, rows.sort_by("range")["fragment"].to_pylist()))

    def join_neighbours(rows: pa.Table) -> pa.Table:
        return pa.table({"doc_id": rows["doc_id"][:1], "version": rows["version"][:1], "copies": rows["copies"][:1],
                         "range": pa.array([rows["range"][0].as_py() // FAN_IN], pa.int32()),
                         "fragment": pa.array([pickle.dumps(join_all(rows))], pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        groups = finish(join_all(rows))
        for _ in range(rows["copies"][0].as_py()):
            yield to_block(rows["doc_id"][:1].to_pylist(), [hashed(groups) if digest else groups],
                           rows["doc_id"].type)

    # Repeated rows are aligned once.
    long = docs.groupBy("doc_id", F.xxhash64("text").alias("version")).agg(
        F.count("*").alias("copies"), F.first("text").alias("text"))
    found = (long.mapInArrow(cut, key + ", text string").repartition("doc_id", "version", "range")
             .mapInArrow(read, key + ", fragment binary"))
    neighbours = "doc_id", "version", F.floor(F.col("range") / FAN_IN)
    for _ in range(LEVELS - 1):
        found = found.groupBy(*neighbours).applyInArrow(join_neighbours, key + ", fragment binary")
    return found.groupBy(*neighbours).applyInArrow(pack, schema)


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str, digest: bool) -> DataFrame:
    """All texts in blocks, a row for each; with ``digest`` only a hash of the groups' text is kept."""
    id_field = docs.schema["doc_id"].dataType.simpleString()
    schema = BLOCKS.format(texts=TEXTS.format(id=id_field).replace(" ", ":").replace(",:", ","))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, held = [], [], 0
        # Few rows at a time become Python strings.
        for rows in (batch.slice(k, ROWS_AT_A_TIME) for batch in batches for k in range(0, len(batch), ROWS_AT_A_TIME)):
            id_type = rows.schema.field(0).type
            for i, text, groups in zip(rows.column(0).to_pylist(), texts := rows.column(1).to_pylist(),
                                       aligner(path_a, path_b).align(texts)):
                ids.append(i)
                found.append(hashed(groups) if digest else groups)
                held += len(text or "") if digest else 4 * len(text or "")
                if held > BLOCK_BYTES:
                    block, ids, found, held = to_block(ids, found, id_type), [], [], 0
                    yield block
                    del block
        # An executor's idle workers would otherwise each hold as much as the busy ones.
        aligner(path_a, path_b).forget()
        if ids:
            yield to_block(ids, found, id_type)
        pa.default_memory_pool().release_unused()

    size = RANGE_CHARS
    is_long = F.coalesce(F.char_length("text") > size, F.lit(False))
    texts = docs.select("doc_id", "text")
    return (texts.where(~is_long).mapInArrow(align, schema)
            .unionAll(align_long_texts(texts.where(is_long), (path_a, path_b), id_field, size, schema, digest)))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The aligned groups of each whole text under two vocabularies.

    ``path_a`` is a byte-level vocabulary file of the ``tokenizers`` library and
    ``path_b`` a ``sentencepiece`` model that adds a blank before a text; the first
    tokenizer gets that blank too. Special tokens are neither added nor read.

    Returns for each row doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of
    tokens that share a group) and groups, such as ``12,7|30;4|5,6``: ids of the
    first, a bar, ids of the second. Texts that are null or empty, or that a
    tokenizer changes, have no groups. Repeated rows are each returned; other
    columns are not read.
    """
    return aligned_blocks(docs, path_a, path_b, digest=False).selectExpr("inline(texts)")


def count_pairs(blocks: DataFrame) -> DataFrame:
    """Columns block, pair and n: in how many texts of the block each pair of ids is linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_memory()
        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                pairs, n = np.unique(np.frombuffer(packed, np.uint32), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs.astype(np.int64)), pa.array(n)],
                    ["block", "pair", "n"])

    return blocks.select("block", "pairs").mapInArrow(count, "block long, pair long, n long")


def rate_links(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Rate each text's links by how many texts of the corpus link the same two ids.

    Returns the columns of :func:`align_tokens`, with a SHA-256 in the place of
    the groups (empty without groups), and count_sum, the sum over all links of
    their number of texts, and n_best, the links for which no other id of the
    second vocabulary shares more texts with the first one's id.

    A block of texts asks once for each distinct pair, so frequent pairs cost
    one row for each block and no table of pairs has to fit into a worker.
    """
    blocks = materialize(aligned_blocks(docs, path_a, path_b, digest=True), "aligned-texts", BLOCKS_PER_FILE)
    asked = count_pairs(blocks)
    # An id has at most 65,536 partners.
    partners = Window.partitionBy(F.shiftright("pair", 16))
    counts = (asked.groupBy("pair").agg(F.sum("n").alias("n_texts"))
              .withColumn("best", F.col("n_texts") == F.max("n_texts").over(partners)))
    answers = asked.select("block", "pair").join(counts, "pair")

    def rate(block: pa.Table, known: pa.Table) -> pa.Table:
        free_memory()
        texts = block["texts"].combine_chunks().flatten()
        sizes, pairs, links = (np.frombuffer(block[c][0].as_buffer(), kind)
                               for c, kind in (("sizes", np.uint32), ("pairs", np.uint32), ("links", np.int64)))
        answered = known["pair"].to_numpy().astype(np.uint32)
        order = np.argsort(answered)
        answered, best, n_texts = answered[order], *(known[c].to_numpy()[order] for c in ("best", "n_texts"))
        n_best, count_sum, begin = [], [], 0
        # One text at a time, since the links of a block take much more room than its distinct pairs.
        for size in sizes.tolist():
            own, begin = slice(begin, begin + size), begin + size
            at = np.searchsorted(answered, pairs[own])
            n_best.append(int(links[own] @ best[at]))
            count_sum.append(int(links[own] @ n_texts[at]))
        return pa.table({**dict(zip(texts.type.names, texts.flatten())),
                         "n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())})

    schema = TEXTS.format(id=docs.schema["doc_id"].dataType.simpleString()) + ", n_best long, count_sum long"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(rate, schema)


def document_alignments(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Align a byte-level and a piece vocabulary over all documents, and rate the links."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return rate_links(docs, os.path.join(folder, "byte_bpe_50k.json"),
                      os.path.join(folder, "piece_bpe_32k.model")).withColumnRenamed("groups", "groups_sha256")
