"""Allow or block web addresses: written rules first, a learned filter for the rest.

The filter is a logistic regression on hashed character n-grams of an
address's host and path. It is fitted on a small table of labelled addresses
and applied to whole columns of addresses at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.text_arrays import mix, slices

MAX_LABELLED = 5_000
BUCKETS = 1 << 16
SIZES = (3, 4, 5)
STEPS = 300
RATE = 2.0
SHRINK = 1e-4


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


# The rules in force where no others are given.
RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def first_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """The longest fitting rule, as text, and its verdict; null where none fits.

    Of rules that are equally long, one that blocks wins.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "block")):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def ngram_buckets(addresses: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashed n-grams of each address: buckets, the address each is from, number of addresses."""
    for part in slices(addresses):
        ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
        row = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))
        data = part.data.astype(np.uint64)
        buckets, rows = [], []
        for size in SIZES:
            whole = np.flatnonzero(np.arange(len(data)) + size <= ends)
            gram = np.full(len(whole), size, np.uint64)
            for k in range(size):
                gram = gram << np.uint64(8) | data[whole + k]
            buckets.append((mix(gram) % np.uint64(BUCKETS)).astype(np.int64))
            rows.append(row[whole])
        yield np.concatenate(buckets), np.concatenate(rows), len(part.offsets) - 1


def fit(addresses: list[str], blocked: list[bool]) -> np.ndarray:
    """Weights of the n-gram buckets, the last one for every address.

    Gradient descent on the mean log loss, in which both classes weigh the same.
    Without labels, or with one class only, the filter allows everything.
    """
    weights = np.zeros(BUCKETS + 1)
    y = np.array(blocked, float)
    if not len(y) or y.min() == y.max():
        weights[-1] = -1
        return weights
    found = list(ngram_buckets(pa.array(addresses, pa.string())))
    firsts = np.cumsum([0, *[n for _, _, n in found]])
    buckets = np.concatenate([b for b, _, _ in found])
    rows = np.concatenate([r + first for (_, r, _), first in zip(found, firsts)])
    scale = 1 / np.sqrt(np.maximum(np.bincount(rows, minlength=len(y)), 1))
    share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    for _ in range(STEPS):
        z = np.bincount(rows, weights[buckets], len(y)) * scale + weights[-1]
        error = (1 / (1 + np.exp(-z)) - y) * share
        weights[:-1] -= RATE * (np.bincount(buckets, (error * scale)[rows], BUCKETS) + SHRINK * weights[:-1])
        weights[-1] -= RATE * error.sum()
    return weights


def block_probability(address: Column, weights: np.ndarray) -> Column:
    """Probability that each address belongs to the blocked class; null is an empty address."""
    shared = SparkSession.active().sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = [np.zeros(0)]
            for buckets, rows, n in ngram_buckets(column):
                size = np.sqrt(np.maximum(np.bincount(rows, minlength=n), 1))
                z = np.bincount(rows, shared.value[buckets], n) / size + shared.value[-1]
                out.append(1 / (1 + np.exp(-z)))
            yield pa.array(np.concatenate(out), pa.float64())

    return score(address)


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = RULES,
               max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` to each row's ``url``.

    ``labelled`` has columns ``url`` and ``blocked``; at most ``max_labelled``
    distinct rows of it, chosen by hash, fit the filter. A rule decides where
    one fits, else the filter blocks what is more likely blocked than not. Null
    urls and urls without ``://`` have an empty host and path. Repeated rows
    are kept.
    """
    host, path = host_and_path(F.col("url"))
    examples = (labelled.where("url is not null and blocked is not null")
                .select(F.concat(*host_and_path(F.col("url"))).alias("address"), "blocked").distinct()
                .orderBy(F.xxhash64("address"), "address", "blocked").limit(max_labelled).collect())
    weights = fit([r.address for r in examples], [r.blocked for r in examples])
    out = pages.withColumns({"host": host, "path": path})
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    out = out.withColumns({"rule": rule, "verdict": verdict, "block_probability": block_probability(
        F.concat("host", "path"), weights)})
    learned = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return out.withColumn("verdict", F.coalesce("verdict", learned))
