"""Remove passages that an earlier document already has.

Every window of ``size`` consecutive words has a Rabin-Karp hash. Spark brings
equal hashes of all documents together, and each document learns which of its
windows begin in a document with a smaller id; these windows merge into the
longest stretches of words to remove.

Most windows occur once, and sending them all would cost more than the text
itself. So the smallest hash of the shorter runs inside a window, its anchor,
goes first: neighbouring windows mostly share it, and a window can only occur
elsewhere if its anchor does. Only windows with such an anchor are then sent.

Documents are dealt out in blocks of bounded size. A block sends each distinct
hash once, so a passage that very many documents share arrives once for each
block, and hashes meet in shards whose number follows the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from countylens.llm.text_arrays import NOT_SPACE, Slice, rolling, slices, word_spans, words
from countylens.session import table_path

WINDOW = 50
BLOCK_BYTES = 1 << 23
SHARD_BYTES = 1 << 24

HASHES = "block int, shard int, hashes binary, firsts binary"
REPEATS = "n_words long, removed array<struct<first:int,stop:int>>, kept string"
NO_ID = np.iinfo(np.int64).max


class Windows(NamedTuple):
    """All windows of a block's texts: first word, hash, anchor, and the document's id."""

    starts: np.ndarray
    hashes: np.ndarray
    anchors: np.ndarray
    ids: np.ndarray


class Shared(NamedTuple):
    """Distinct hashes in ascending order, and the smallest document id of each."""

    hashes: np.ndarray
    firsts: np.ndarray


def anchors(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` words, the smallest hash of the runs of half its size inside it."""
    run = size // 2 + 1
    least, width, wanted = rolling(hashes, run), 1, size - run + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def find_windows(block: pa.Table, size: int) -> Windows:
    """The windows of all texts of a block; none reaches over the end of a text."""
    found = [words(part, NOT_SPACE, fold=False) for part in slices(block["text"].combine_chunks())]
    hashes = np.concatenate([f.hashes for f in found])
    counts = np.concatenate([f.counts for f in found])
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
    starts = np.flatnonzero(left >= size)
    ids = block["id"].fill_null(NO_ID).to_numpy()
    if not len(starts):
        return Windows(starts, hashes[:0], hashes[:0], ids[:0])
    return Windows(starts, rolling(hashes, size)[starts], anchors(hashes, size)[starts],
                   np.repeat(ids, counts)[starts])


def first_ids(hashes: np.ndarray, ids: np.ndarray) -> tuple[Shared, np.ndarray]:
    """The distinct hashes with their smallest ids, and for each whether several ids have it."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    begins = np.flatnonzero(np.r_[len(hashes) > 0, hashes[1:] != hashes[:-1]])
    if not len(begins):
        return Shared(hashes, ids), np.zeros(0, bool)
    firsts = np.minimum.reduceat(ids, begins)
    return Shared(hashes[begins], firsts), firsts < np.maximum.reduceat(ids, begins)


def look_up(shared: Shared, hashes: np.ndarray) -> np.ndarray:
    """The smallest id of each hash, or the greatest number where ``shared`` lacks it."""
    if not len(shared.hashes):
        return np.full(len(hashes), NO_ID)
    at = np.minimum(np.searchsorted(shared.hashes, hashes), len(shared.hashes) - 1)
    return np.where(shared.hashes[at] == hashes, shared.firsts[at], NO_ID)


def unpack(rows: pa.Table) -> Shared:
    """The hashes of several rows as one, in ascending order."""
    hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.uint64)
    firsts = np.frombuffer(b"".join(rows["firsts"].to_pylist()), np.int64)
    order = np.argsort(hashes, kind="stable")
    return Shared(hashes[order], firsts[order])


def to_shards(block: int, sent: Shared, shards: int) -> pa.Table:
    """One row for each shard that gets some of a block's hashes."""
    shard = (sent.hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1], True]) if len(shard) else np.zeros(1, int)
    runs = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "block": pa.array([block] * len(runs), pa.int32()),
        "shard": pa.array([int(shard[a]) for a, _ in runs], pa.int32()),
        "hashes": pa.array([sent.hashes[a:b].tobytes() for a, b in runs], pa.binary()),
        "firsts": pa.array([sent.firsts[a:b].tobytes() for a, b in runs], pa.binary())})


def in_several_blocks(shard: pa.Table) -> pa.Table:
    """Answer each block of a shard with those of its hashes that other blocks sent too."""
    sizes = np.array([len(x) // 8 for x in shard["hashes"].to_pylist()])
    hashes = np.frombuffer(b"".join(shard["hashes"].to_pylist()), np.uint64)
    firsts = np.frombuffer(b"".join(shard["firsts"].to_pylist()), np.int64)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    begins = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    lengths = np.diff(np.r_[begins, len(hashes)])
    firsts = np.repeat(np.minimum.reduceat(firsts[order], begins), lengths)
    several = np.repeat(lengths > 1, lengths)
    row = np.repeat(np.arange(len(sizes)), sizes)[order][several]
    by_row = np.argsort(row, kind="stable")
    hashes, firsts = hashes[several][by_row], firsts[several][by_row]
    used, cuts = np.unique(row, return_index=True)
    cuts = np.r_[np.searchsorted(row[by_row], used), len(row)]
    return pa.table({
        "block": shard["block"].combine_chunks().take(pa.array(used)),
        "shard": shard["shard"].combine_chunks().take(pa.array(used)),
        "hashes": pa.array([hashes[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
        "firsts": pa.array([firsts[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})


def covered_words(found: Windows, n_words: int, elsewhere: Shared, size: int) -> np.ndarray:
    """For each word of a block, whether a window that begins in an earlier document covers it."""
    here, _ = first_ids(found.hashes, found.ids)
    first = np.minimum(look_up(here, found.hashes), look_up(elsewhere, found.hashes))
    starts = found.starts[first < found.ids]
    steps = np.bincount(starts, minlength=n_words + 1) - np.bincount(starts + size, minlength=n_words + 1)
    return np.cumsum(steps)[:n_words] > 0


def stretches(removed: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Each text's longest runs of removed words, as first word and the word after the last."""
    firsts = np.cumsum(counts) - counts
    text = np.repeat(np.arange(len(counts)), counts)
    new_text = np.r_[True, text[1:] != text[:-1]][:len(text)]
    begins = np.flatnonzero(removed & (new_text | ~np.r_[False, removed[:-1]][:len(text)]))
    ends = np.flatnonzero(removed & np.r_[new_text[1:] | ~removed[1:], True][:len(text)]) + 1
    offsets = np.r_[0, np.cumsum(np.bincount(text[begins], minlength=len(counts)))]
    shift = firsts[text[begins]]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()),
        pa.StructArray.from_arrays([pa.array(begins - shift, pa.int32()), pa.array(ends - shift, pa.int32())],
                                   ["first", "stop"]))


def join_words(part: Slice, kept: np.ndarray) -> pa.Array:
    """The kept words of each text of a slice, joined by one space."""
    begins, ends, counts = word_spans(part, NOT_SPACE)
    text = np.repeat(np.arange(len(counts)), counts)[kept]
    begins, ends = begins[kept], ends[kept]
    steps = np.zeros(len(part.data) + 1, np.int8)
    steps[begins] += 1
    steps[ends] -= 1
    used = np.cumsum(steps, dtype=np.int8)[:-1] > 0
    # A word with a later one in its text is followed by white space, which becomes the separator.
    blanks = ends[:-1][text[1:] == text[:-1]]
    used[blanks] = True
    data = part.data.copy()
    data[blanks] = 0x20
    offsets = np.r_[0, np.cumsum(used)][part.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.tobytes()),
                                       pa.py_buffer(data[used].tobytes()))


def cut(block: pa.Table, found: Windows, elsewhere: Shared, size: int) -> pa.Table:
    """The rows of a block with their number of words, the removed stretches and the kept text."""
    parts = list(slices(block["text"].combine_chunks()))
    counts = [word_spans(part, NOT_SPACE)[2] for part in parts]
    sizes = np.concatenate(counts)
    removed = covered_words(found, int(sizes.sum()), elsewhere, size)
    ends = np.cumsum([c.sum() for c in counts])
    kept = [join_words(part, ~mask) for part, mask in zip(parts, np.split(removed, ends[:-1]))]
    repeats = pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), stretches(removed, sizes), pa.concat_arrays(kept)],
        ["n_words", "removed", "kept"])
    return pa.table({"doc": block["doc"], "repeats": repeats})


def find_repeated_passages(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """Find the words of each text that belong to a passage of an earlier document.

    A word is removed if a window of ``size`` words that covers it also begins
    in a document with a smaller id. Windows are judged on the texts as given,
    not on what is left of them. Returns one row for each row of ``docs``, with
    ``doc``, the whole row, and ``repeats``: ``n_words``, ``removed`` (the longest
    stretches of removed words, by first word and the word after the last) and
    ``kept``, the other words joined by one space.

    Words are what stands between white space. Null and empty texts have none,
    and shorter texts than a window lose nothing. Rows with equal ids, such as
    repeated rows, don't remove each other's words. Rows without an id come
    after all others. Ids are integers. Other columns may have any names.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    shards = ceil(total / SHARD_BYTES) + 1
    blocks = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).cast("long").alias("id"),
        F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(ceil(total / BLOCK_BYTES) + 1)).cast("int").alias("block"))

    def send_anchors(block: pa.Table) -> pa.Table:
        found = find_windows(block, size)
        return to_shards(block["block"][0].as_py(), first_ids(found.anchors, found.ids)[0], shards)

    def send_windows(block: pa.Table, shared: pa.Table) -> pa.Table:
        found = find_windows(block, size)
        here, several = first_ids(found.anchors, found.ids)
        repeated = np.union1d(here.hashes[several], unpack(shared).hashes)
        wanted = np.isin(found.anchors, repeated)
        return to_shards(block["block"][0].as_py(), first_ids(found.hashes[wanted], found.ids[wanted])[0], shards)

    def remove(block: pa.Table, shared: pa.Table) -> pa.Table:
        return cut(block, find_windows(block, size), unpack(shared), size)

    def with_texts(answers: DataFrame, work: Callable, schema) -> DataFrame:
        return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(work, schema)

    def shared_between_blocks(sent: DataFrame) -> DataFrame:
        return sent.groupBy("shard").applyInArrow(in_several_blocks, HASHES)

    repeated_anchors = shared_between_blocks(blocks.groupBy("block").applyInArrow(send_anchors, HASHES))
    repeated_windows = shared_between_blocks(with_texts(repeated_anchors, send_windows, HASHES))
    result = StructType([blocks.schema["doc"], StructField("repeats", StructType.fromDDL(REPEATS))])
    return with_texts(repeated_windows, remove, result)


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents with what is left of their texts; all other columns are unchanged."""
    found = find_repeated_passages(docs, size)
    return found.select(*[F.col("repeats.kept").alias(c) if c == "text" else F.col(f"doc.`{c}`")
                          for c in docs.columns])


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, removed words, and a digest of the text that is left."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    lengths = F.transform("repeats.removed", lambda r: (r.stop - r.first).cast("long"))
    return find_repeated_passages(docs).select(
        "doc.doc_id", "repeats.n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.sha2(F.col("repeats.kept").cast("binary"), 256).alias("kept_sha256"))
