"""A text quality classifier: perplexity under a language model of trusted text.

The model is an interpolated n-gram model of six bytes, which reach across word
borders, with modified Kneser-Ney discounts. Spark counts the n-grams of the
trusted texts and joins the count tables, sharded by their n-grams, into
probabilities. N-grams alone find a likely word as likely the hundredth time in
a row, so the model also knows how often trusted text repeats what it has just
said. Documents whose perplexity is above a quantile of trusted text in their
own language, held back from the counts, are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.text_arrays import Slice, kept, slices
from countylens.session import materialize, table_path

HELD_BACK = 5
QUANTILE = 0.995
SLACK = 1.1
BYTES = 256
ORDER = 6
WINDOW = 512  # bytes in which an n-gram that comes again is a repeat; longer than most sentences
SLICE_BYTES = 1 << 18  # each byte of text takes about 100 bytes while it is scored


def _ngrams(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the five before it as one number, and its place in its text; 0 stands before the text."""
    data = part.data.astype(np.int64)
    places = np.arange(len(data)) - np.repeat(part.offsets[:-1], np.diff(part.offsets))
    grams = data.copy()
    for k in range(1, ORDER):
        grams[k:] |= np.where(places[k:] >= k, data[:-k], 0) << 8 * k
    return grams, places


def _sorted(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that sorts the n-grams, equal ones as in the text, and which of them are the first of their kind."""
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    return order, np.r_[np.ones(min(len(order), 1), bool), ordered[1:] != ordered[:-1]]


def _repeats(order: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which n-grams also end within the window before, in the same text."""
    out = np.zeros(len(order), bool)
    out[order[1:]] = ~first[1:] & (np.diff(order) <= np.minimum(places[order[1:]], WINDOW))
    return out


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Columns gram and n: how often each n-gram of six bytes occurs in the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept.cache_clear()
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                grams, n = np.unique(_ngrams(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def share_of_repeats(texts: DataFrame) -> float:
    """Share of the bytes in the column ``text`` that end a repeated n-gram, never quite 0 or 1."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0), SLICE_BYTES):
                grams, places = _ngrams(part)
                found = _repeats(*_sorted(grams), places)
                yield pa.RecordBatch.from_arrays([pa.array([int(found.sum())]), pa.array([len(found)])], ["again", "n"])

    again, n = texts.select("text").mapInArrow(count, "again long, n long").agg(F.sum("again"), F.sum("n")).first()
    return ((again or 0) + 1) / ((n or 0) + 2)


def _discounts(counts: DataFrame) -> Column:
    """Modified Kneser-Ney discounts for counts of 1, 2, and 3 or more, as a column of ``n``."""
    having = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x) for x in having)
    y = n1 / (n1 + 2 * n2)
    d1, d2, d3 = (min(max(k - (k + 1) * y * more / fewer, 0.1), k - 0.1)
                  for k, fewer, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
    return F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)


def _smoothed(counts: DataFrame, size: int, lower: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Probability ``p`` of each counted n-gram, and the weight ``rest`` of each context's lower order."""
    counts = counts.withColumns({"context": F.shiftright("gram", 8), "d": _discounts(counts)})
    contexts = counts.groupBy("context").agg(
        F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("rest"))
    joined = counts.join(contexts, "context")
    below = F.lit(1 / BYTES)
    if lower is not None:
        joined = joined.withColumn("shorter", F.col("gram") % BYTES ** (size - 1)).join(
            lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        below = F.col("below")
    p = (F.col("n") - F.col("d")) / F.col("total") + F.col("rest") * below
    return joined.select("gram", p.alias("p")), contexts.select("context", "rest")


class Level(NamedTuple):
    """N-grams of one length and their contexts, both sorted, with log10 of ``p`` and ``rest``."""

    grams: np.ndarray
    p: np.ndarray
    contexts: np.ndarray
    rest: np.ndarray


class ByteModel(NamedTuple):
    """Levels from single bytes upwards, and log10 probabilities that a byte ends no repeat or one."""

    levels: list[Level]
    repeats: np.ndarray

    def look_up(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each n-gram after the others."""
        out = np.full(len(grams), -np.log10(BYTES))
        for size, level in enumerate(self.levels, 1):
            own = grams & BYTES ** size - 1
            place = np.minimum(np.searchsorted(level.contexts, own >> 8), len(level.contexts) - 1)
            out += np.where(level.contexts[place] == own >> 8, level.rest[place], 0)
            place = np.minimum(np.searchsorted(level.grams, own), len(level.grams) - 1)
            out = np.where(level.grams[place] == own, level.p[place], out)
        return out


def _sorted_logs(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (column.to_numpy() for column in table.toArrow().columns)
    order = np.argsort(keys)
    return keys[order], np.log10(values[order]).astype(np.float32)


def train(texts: DataFrame) -> ByteModel:
    """Fit the model to the column ``text``; without any text all bytes are equally likely."""
    counts = [materialize(count_ngrams(texts), "ngrams")]
    for size in range(ORDER - 1, 0, -1):
        shorter = (F.col("gram") % BYTES ** size).alias("gram")
        counts.append(materialize(counts[-1].groupBy(shorter).agg(F.count("*").alias("n")), "ngrams"))
    levels, lower = [], None
    for size, counted in enumerate(reversed(counts), 1):
        lower, contexts = _smoothed(counted, size, lower)
        lower = materialize(lower, "probabilities")
        levels.append(Level(*_sorted_logs(lower), *_sorted_logs(contexts)))
    share = share_of_repeats(texts)
    return ByteModel([level for level in levels if len(level.grams)], np.log10([1 - share, share]))


def perplexity(text: Column, model: Broadcast) -> Column:
    """Perplexity per byte of each whole text and its repeats; null for null and empty texts."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept.cache_clear()
        for column in columns:
            out = [np.zeros(0)]
            for part in slices(column, SLICE_BYTES):
                grams, places = _ngrams(part)
                order, first = _sorted(grams)
                logs = model.value.repeats[_repeats(order, first, places).astype(int)]
                logs[order] += model.value.look_up(grams[order[first]])[np.cumsum(first) - 1]
                sums = np.r_[0.0, np.cumsum(logs)]
                sizes = np.diff(part.offsets)
                with np.errstate(invalid="ignore"):
                    out.append(10 ** (-np.diff(sums[part.offsets]) / sizes))
            out = np.concatenate(out)
            yield pa.array(out, pa.float64(), mask=np.isnan(out))

    return score(text)


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE,
                  slack: float = SLACK) -> DataFrame:
    """Add ``perplexity``, its ``threshold`` and whether the document is ``accepted``.

    Trusted text is all documents that ``labels`` gives quality 1 and, where it
    has a column ``toxic``, doesn't call toxic. Every fifth of these stays out
    of the model and sets the thresholds: for each language, the
    given quantile of their perplexity times ``slack``. Languages without
    trusted text, null among them, take the quantile of all. Null and empty
    texts are rejected. Without trusted text nothing else is. Other columns and
    repeated rows are kept.
    """
    good = F.col("quality") == 1
    if "toxic" in labels.columns:
        # Labels may repeat an id; one that calls it toxic is enough.
        labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
        good &= F.coalesce("toxic", F.lit(0)) == 0
    chosen = labels.where(good & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    # Sending the ids of all labelled documents is far cheaper than shuffling the texts.
    trusted = docs.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id")
    held_back = F.pmod(F.xxhash64("doc_id", F.lit("held back")), F.lit(HELD_BACK)) == 0
    model = docs.sparkSession.sparkContext.broadcast(train(trusted.where(~held_back)))
    limits = (trusted.where(held_back).withColumn("perplexity", perplexity(F.col("text"), model))
              .rollup("lang").agg(F.percentile("perplexity", quantile).alias("limit"),
                                  F.grouping("lang").alias("every")).collect())
    everywhere = next((row.limit for row in limits if row.every), None)
    threshold = F.lit(slack * everywhere if everywhere else float("inf"))
    for row in limits:
        if row.lang is not None and row.limit:
            threshold = F.when(F.col("lang") == row.lang, slack * row.limit).otherwise(threshold)
    return (docs.withColumns({"perplexity": perplexity(F.col("text"), model), "threshold": threshold})
            .withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False))))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's perplexity, its language's threshold and the verdict."""
    judged = judge_quality(spark.read.parquet(table_path(root, "documents")),
                           spark.read.parquet(table_path(root, "labels")))
    return judged.select("doc_id", "lang", "perplexity", "threshold", "accepted")
