"""Score texts with a hashed maximum-entropy language model trained on the corpus itself.

The model predicts a word in two steps. A softmax over word classes uses
features of the text before it: the class of the last word, the class of the
word before that with the last one skipped, and both together, hashed. Within
its class a word is as likely as its count in the corpus makes it. A class is
an ending of two bytes; rare endings share classes.

The softmax is trained by gradient steps over counts of all contexts. Word
counts are too many for any one machine: the corpus is cut into blocks of
bounded size, and each block is scored with the counts of its own words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.llm.text_arrays import LOWER, NOT_SPACE, Slice, mix, slices, word_spans, words
from countylens.session import materialize, table_path

CLASSES = 128
CONTEXTS = (CLASSES + 1) ** 2
PAIR_FEATURES = 4096
STEPS = 4
RATE = 0.7
SMOOTHING = 0.1
BLOCK_BYTES = 16 << 20
# The end of a text is a token with an ending of its own.
END = np.uint64(1)
ENDING_OF_END = 1 << 16

SCORES = "doc_id {id}, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Model(NamedTuple):
    """What scoring needs besides the counts of single words; its size doesn't depend on the corpus."""

    classes: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    words: int
    log_classes: np.ndarray


class Tokens(NamedTuple):
    """The words of a slice with an end after each text: hashes, endings and numbers in each text."""

    hashes: np.ndarray
    endings: np.ndarray
    counts: np.ndarray


def tokens(part: Slice) -> Tokens:
    begins, ends, counts = word_spans(part, NOT_SPACE)
    data = LOWER[part.data].astype(np.int64)
    endings = data[np.maximum(ends - 2, begins)] << 8 | data[ends - 1]
    after = np.cumsum(counts)
    return Tokens(np.insert(words(part, NOT_SPACE).hashes, after, END),
                  np.insert(endings, after, ENDING_OF_END), counts + 1)


def context_cells(found: Tokens, classes: np.ndarray) -> np.ndarray:
    """For each token, the number of its context and class; 0 stands before a text."""
    own = classes[found.endings]
    place = np.arange(len(own)) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
    last = np.where(place > 0, np.r_[0, own[:-1] + 1], 0)
    skipped = np.where(place > 1, np.r_[0, 0, own[:-2] + 1][:len(own)], 0)
    return (last * (CLASSES + 1) + skipped) * CLASSES + own


def features(contexts: np.ndarray) -> np.ndarray:
    """The three features of each context: last class, skipped class, and the hashed pair."""
    pair = mix(contexts.astype(np.uint64)) % np.uint64(PAIR_FEATURES)
    return np.stack([contexts // (CLASSES + 1), CLASSES + 1 + contexts % (CLASSES + 1),
                     2 * (CLASSES + 1) + pair.astype(np.int64)])


def class_log_probabilities(contexts: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Natural logarithms of the softmax over classes for each context."""
    z = bias + sum(weights[f] for f in features(contexts))
    z -= z.max(1, keepdims=True)
    return z - np.log(np.exp(z).sum(1, keepdims=True))


def block_words(docs: DataFrame) -> DataFrame:
    """Each block's distinct tokens with their counts in training texts, and over all blocks."""

    def count(block: pa.Table) -> pa.Table:
        found = [tokens(part) for part in slices(block["text"].combine_chunks())]
        trained = ~block["held_out"].to_numpy()
        hashes, first, place = np.unique(np.concatenate([f.hashes for f in found]),
                                         return_index=True, return_inverse=True)
        used = np.repeat(trained, np.concatenate([f.counts for f in found]))
        return pa.table({
            "block": pa.array(np.full(len(hashes), block["block"][0].as_py(), np.int32)),
            "token": hashes.view(np.int64), "n": np.bincount(place, used, len(hashes)).astype(np.int64),
            "ending": np.concatenate([f.endings for f in found])[first].astype(np.int32)})

    local = docs.groupBy("block").applyInArrow(count, "block int, token long, n long, ending int")
    everywhere = Window.partitionBy("token")
    return local.select("block", "token", "ending", F.sum("n").over(everywhere).alias("n"),
                        (F.min("block").over(everywhere) == F.col("block")).alias("first"))


def count_contexts(docs: DataFrame, classes: np.ndarray) -> DataFrame:
    """Columns cell and n: how often each class follows each context in training texts."""
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CLASSES, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(context_cells(tokens(part), shared.value), minlength=len(total))
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    return (docs.where("not held_out").select("text").mapInArrow(count, "cell long, n long")
            .groupBy("cell").agg(F.sum("n").alias("n")))


def gradient(counts: DataFrame, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Observed and expected numbers of each feature with each class, summed over all contexts."""
    shared = counts.sparkSession.sparkContext.broadcast((weights, bias))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [np.stack([c.to_numpy() for c in batch.columns]) for batch in batches]
        if not rows:
            return
        cells, n = np.concatenate(rows, 1)
        contexts, place = np.unique(cells // CLASSES, return_inverse=True)
        observed = np.zeros((len(contexts), CLASSES))
        observed[place, cells % CLASSES] = n
        expected = observed.sum(1, keepdims=True) * np.exp(class_log_probabilities(contexts, *shared.value))
        used, where = np.unique(features(contexts), return_inverse=True)
        sums = np.zeros((2, len(used), CLASSES))
        for feature in where.reshape(3, -1):
            np.add.at(sums[0], feature, observed)
            np.add.at(sums[1], feature, expected)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, CLASSES) * CLASSES + np.tile(np.arange(CLASSES), len(used))),
             pa.array(sums[0].ravel()), pa.array(sums[1].ravel())], ["weight", "observed", "expected"])

    total = (counts.mapInArrow(add, "weight long, observed double, expected double")
             .groupBy("weight").agg(F.sum("observed"), F.sum("expected")).toArrow())
    out = np.zeros((2, weights.size))
    out[:, total[0].to_numpy()] = [total[1].to_numpy(), total[2].to_numpy()]
    return out[0].reshape(weights.shape), out[1].reshape(weights.shape)


def train(docs: DataFrame, vocabulary: DataFrame, steps: int = STEPS) -> Model:
    """Fit the class softmax to all training texts.

    Only tables of fixed size reach the driver: counts of 65,537 endings, and
    the weights and gradients of the features.
    """
    known = F.col("first") & (F.col("n") > 0)
    endings = vocabulary.where(known).groupBy("ending").agg(F.sum("n"), F.count("*")).toArrow()
    counts = np.zeros((2, ENDING_OF_END + 1), np.int64)
    counts[:, endings[0].to_numpy()] = [endings[1].to_numpy(), endings[2].to_numpy()]
    # The end and the most frequent endings have classes of their own; the rest share a quarter of them.
    order = np.argsort(np.r_[-counts[0, :-1], -1 << 62], kind="stable")
    classes = (CLASSES * 3 // 4 + mix(np.arange(len(order), dtype=np.uint64)) % np.uint64(CLASSES // 4)).astype(np.int64)
    classes[order[:CLASSES * 3 // 4]] = np.arange(CLASSES * 3 // 4)
    class_tokens, class_words = (np.bincount(classes, c, CLASSES) for c in counts)

    bias = np.log((class_tokens + 0.5) / (class_tokens.sum() + 0.5 * CLASSES))
    weights = np.zeros((2 * (CLASSES + 1) + PAIR_FEATURES, CLASSES))
    cells = materialize(count_contexts(docs, classes), "contexts")
    cells = cells.repartition(F.floor(F.col("cell") / CLASSES))
    for _ in range(steps):
        observed, expected = gradient(cells, weights, bias)
        # Each step is scaled by the feature's own weight in the data, so rare features learn as fast.
        weights += RATE * (observed - expected) / (np.maximum(observed, expected) + 1)
    table = class_log_probabilities(np.arange(CONTEXTS), weights, bias) / np.log(10)
    return Model(classes, class_tokens, class_words, int(counts[0].sum()), int(counts[1].sum()),
                 table.astype(np.float32).ravel())


def score_block(docs: pa.Table, vocabulary: pa.Table, model: Model) -> pa.Table:
    """Score the texts of one block with the counts of its words."""
    order = np.argsort(known := vocabulary["token"].to_numpy().view(np.uint64))
    known, n = known[order], vocabulary["n"].to_numpy()[order]
    rows = [np.zeros((4, 0))]
    for part in slices(docs["text"].combine_chunks()):
        found = tokens(part)
        count = n[np.searchsorted(known, found.hashes)]
        cells = context_cells(found, model.classes)
        own = cells % CLASSES
        base = np.log10((count + SMOOTHING) / (model.tokens + SMOOTHING * (model.words + 1)))
        inside = np.log10((count + SMOOTHING) / (
            model.class_tokens[own] + SMOOTHING * (model.class_words[own] + 1)))
        first = np.cumsum(found.counts) - found.counts
        rows.append(np.stack([found.counts, *(np.add.reduceat(x, first) for x in (
            (count > 0).astype(float), base, inside + model.log_classes[cells]))]))
    sizes, n_known, base, score = np.concatenate(rows, 1)
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": sizes.astype(np.int64),
                     "n_known": n_known.astype(np.int64), "base_score": base, "score": score})


def score_texts(docs: DataFrame, held_out) -> DataFrame:
    """log10 probability of every text, learned from the texts for which ``held_out`` is false.

    Returns for each row doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (by single word counts) and score (by
    the model). Tokens are words between white space, without regard to the case
    of A-Z, and an end. Null and empty texts consist of the end alone. Repeated
    rows are each scored; without training texts nothing is known.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ceil(size / BLOCK_BYTES) + 1)).cast("int")
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"), block.alias("block"))
    vocabulary = materialize(block_words(docs), "block-words")
    model = train(docs, vocabulary)
    shared = spark.sparkContext.broadcast(model)
    scored = docs.groupBy("block").cogroup(vocabulary.select("block", "token", "n").groupBy("block")).applyInArrow(
        lambda texts, known: score_block(texts, known, shared.value),
        SCORES.format(id=docs.schema["doc_id"].dataType.simpleString()))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; a tenth of them, by a checksum of their ids, stays out of training."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
