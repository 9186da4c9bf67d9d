"""Find benchmark text inside training documents with suffix arrays of the training text.

Each task joins its documents' words into shards of bounded size and sorts the
positions of a shard by the words that follow: a suffix array. Every suffix of
every benchmark item is then located by binary search, which gives all places
of its verbatim matches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from countylens.llm.text_arrays import ALPHANUMERIC, Slice, slices, words
from countylens.session import table_path

WINDOW = 10
SHARD_BYTES = 1 << 23
BLOCK_BYTES = 1 << 24

MATCHES = "array<struct<first:int,stop:int,item_id:string>>"


class Items(NamedTuple):
    """A block of benchmark items: every suffix's first words, by the vocabulary of the block."""

    vocabulary: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    ids: list[str]


def item_windows(ids: list[str], texts: list[str | None], size: int) -> Items:
    """All distinct windows of ``size`` words of the items; a shorter item is one window.

    Word numbers begin at 1. Windows shorter than ``size`` are filled up with -1.
    """
    hashes, counts = [], []
    for part in slices(pa.array(texts, pa.string())):
        found = words(part, ALPHANUMERIC)
        hashes.append(found.hashes)
        counts.append(found.counts)
    vocabulary, numbers = np.unique(np.concatenate(hashes), return_inverse=True)
    rows, owners = [], []
    for k, item in enumerate(np.split(numbers + 1, np.cumsum(np.concatenate(counts))[:-1])):
        for first in range(max(min(len(item), 1), len(item) - size + 1)):
            row = np.full(size, -1)
            row[:len(item)] = item[first:first + size]
            rows.append(row)
            owners.append(k)
    windows = np.array(rows, np.int64).reshape(-1, size)
    return Items(vocabulary, windows, (windows >= 0).sum(1), np.array(owners, np.int64), ids)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of non-zero words, sorted by the ``depth`` or more words that begin there.

    ``text`` holds word numbers; a 0 is a word that no benchmark item has, and
    ends every match. The order is found by doubling the compared length.
    """
    order = np.flatnonzero(text)
    rank, step = text.astype(np.int64), 1
    while step < depth and len(order):
        following = np.zeros(len(text), np.int64)
        following[:-step] = rank[step:]
        key = rank[order] * (rank.max() + 1) + following[order]
        by = np.argsort(key, kind="stable")
        order, key = order[by], key[by]
        rank = np.zeros(len(text), np.int64)
        rank[order] = np.cumsum(np.r_[True, key[1:] != key[:-1]])
        step *= 2
    return order


def locate(text: np.ndarray, suffixes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the range of the suffix array whose suffixes begin with it."""
    size = items.windows.shape[1]
    text = np.append(text, np.zeros(size, text.dtype))

    def bound(beyond: bool) -> np.ndarray:
        low = np.zeros(len(items.windows), np.int64)
        high = np.full(len(items.windows), len(suffixes))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            there = text[suffixes[middle][:, None] + np.arange(size)]
            wanted = items.windows[open_]
            differs = (there != wanted) & (wanted >= 0)
            at = differs.argmax(1)
            rows = np.arange(len(open_))
            before = np.where(differs.any(1), there[rows, at] < wanted[rows, at], beyond)
            low[open_] = np.where(before, middle + 1, low[open_])
            high[open_] = np.where(before, high[open_], middle)
        return low

    return bound(False), bound(True)


def longest_matches(part: list[Slice], items: Items) -> Iterator[list[tuple[int, int, str]]]:
    """For each text of a shard, the longest stretches of words it shares with each item.

    A stretch is (first word, word after the last, item id). It joins the
    windows of one item that overlap or touch in the text.
    """
    found = [words(x, ALPHANUMERIC) for x in part]
    counts = np.concatenate([x.counts for x in found])
    hashes = np.concatenate([x.hashes for x in found])
    # One 0 after each text keeps matches from running into the next one.
    firsts = np.cumsum(counts + 1) - counts - 1
    text = np.zeros(int((counts + 1).sum()), np.int64)
    number = np.searchsorted(items.vocabulary, hashes)
    number[number == len(items.vocabulary)] = 0
    known = items.vocabulary[number] == hashes if len(items.vocabulary) else np.zeros(len(hashes), bool)
    text[np.arange(len(hashes)) + np.repeat(np.arange(len(counts)), counts)] = np.where(known, number + 1, 0)
    out: list[list[tuple[int, int, str]]] = [[] for _ in counts]
    if len(items.windows):
        suffixes = suffix_array(text, items.windows.shape[1])
        low, high = locate(text, suffixes, items)
        hits = high - low
        which = np.repeat(np.arange(len(hits)), hits)
        first = suffixes[np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits) + low[which]]
        owner, stop = items.owners[which], first + items.lengths[which]
        order = np.lexsort((first, owner))
        owner, first, stop = owner[order], first[order], stop[order]
        # Stretches of one item only ever grow to the right: those of its windows
        # have one length, so a gap or another item begins a new one.
        begins = np.flatnonzero(np.r_[len(first) > 0, (owner[1:] != owner[:-1]) | (first[1:] > stop[:-1])])
        row = np.searchsorted(firsts, first[begins], "right") - 1
        ends = stop[np.r_[begins[1:] - 1, len(stop) - 1]] if len(begins) else begins
        for k, a, b, item in zip(row, first[begins] - firsts[row], ends - firsts[row], owner[begins]):
            out[k].append((int(a), int(b), items.ids[item]))
    yield from out


def _shards(batches: Iterator[pa.Array], size: int) -> Iterator[list[Slice]]:
    for column in batches:
        held: list[Slice] = []
        for part in slices(column):
            if held and sum(len(x.data) for x in held) + len(part.data) > size:
                yield held
                held = []
            held.append(part)
        if held:
            yield held


def benchmark_matches(text: Column, items: Items) -> Column:
    """The longest verbatim matches of each whole text with a block of benchmark items."""
    shared = SparkSession.active().sparkContext.broadcast(items)

    @F.arrow_udf(MATCHES)
    def find(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [matches for shard in _shards(iter([column]), SHARD_BYTES)
                     for matches in longest_matches(shard, shared.value)]
            yield pa.array([[dict(zip(("first", "stop", "item_id"), m)) for m in row] for row in found],
                           pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32()),
                                               ("item_id", pa.string())])))

    return find(text)


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    """Number of words of ASCII letters, digits and non-ASCII characters; null has none."""
    counts = [words(part, ALPHANUMERIC).counts for part in slices(text)]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[tuple[list[str], list[str]]]:
    """Benchmark items in runs of bounded bytes, streamed one partition at a time."""
    ids, texts, held = [], [], 0
    for item_id, text in benchmark.where("text is not null").select(
            F.col("item_id").cast("string"), "text").toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        held += 4 * len(text)
        if held >= size:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document its ``n_words`` and its ``matches`` with benchmark items.

    A match is a longest stretch of words covered by ``window``-word windows of
    one item, given by its first word, the word after its last, and the item; a
    shorter item must occur whole. Words are lower-cased runs of ASCII letters,
    digits and non-ASCII characters. Documents or items without words match
    nothing, repeated rows are each judged, and other columns are kept. The
    items go to the tasks in blocks of bounded size.
    """
    found = [benchmark_matches(F.col("text"), item_windows(ids, texts, window))
             for ids, texts in _item_blocks(benchmark, BLOCK_BYTES)]
    matches = F.concat(*found) if found else F.array().cast(MATCHES)
    return docs.withColumns({"n_words": count_words(F.col("text")), "matches": matches})


def covered_words(matches: Column) -> Column:
    """Number of words inside at least one match."""
    step = F.aggregate(
        F.array_sort(matches),
        F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, m: F.struct(
            F.greatest(a.upto, m.stop).alias("upto"),
            (a.n + F.greatest(m.stop - F.greatest(a.upto, m.first), F.lit(0))).alias("n")),
        lambda a: a.n)
    return step


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the documents that share no window of words with any benchmark item."""
    found = find_benchmark_text(docs, benchmark, window)
    return found.where(F.size("matches") == 0).select(*docs.columns)


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, words found in benchmark items, and which items."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(table_path(root, "benchmark")))
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", covered_words(F.col("matches")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"))
