"""Link documents whose sets of word shingles are similar, without comparing all pairs.

Candidates come from partition-and-enumerate signatures. Two sets of similar
size whose Jaccard similarity reaches the threshold differ in at most k
elements. The domain of shingles is cut by hash into more than k / 2 groups, so
some group holds at most one differing element; each group is cut into parts,
and all its parts but one then agree. A set's signatures are the contents of
each group without each of its parts, so linked sets share a signature. With some
groups to spare they share several, and each set can do without those that most
others have too, such as the ones made of common phrases.

Equal sets are one node. Among the nodes that share a signature, the most
central one is compared with all others first; after that, only nodes that are
not yet connected can matter. These meet once for each central node they have in
common, since similar sets may share a hundred signatures but few central nodes.
A small sketch of each set rules out most of the others, and one that grows with
the set nearly all the rest, so that few texts are moved. Every link is confirmed
on the texts themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.llm.components import connected_components
from countylens.llm.text_arrays import NOT_SPACE, mix, shingles, slices, words
from countylens.session import materialize, table_path

BAND = 1.5
SKETCH = [f"sketch{k}" for k in range(16)]
SKETCHED = 7  # linked sets differ in at most about 2**7 of the elements in their sketches
MEMBERS_PER_TASK = 1000


class Likeness(NamedTuple):
    """When two texts are linked: ``least`` of ``of`` parts of the union of their shingles are shared."""

    words: int = 5
    least: int = 80
    of: int = 100
    parts: int = 2

    def most_different(self, total):
        """How many elements may differ in two linked sets with ``total`` elements in all."""
        return total * (self.of - self.least) // (self.of + self.least)


class Band(NamedTuple):
    """Signatures for sets of one range of sizes.

    A set has at least ``shared`` of them in common with each set it is linked with.
    """

    number: int
    groups: int
    shared: int


def bands(size: int, like: Likeness) -> Iterator[Band]:
    """The size bands in which a set must have signatures: its own, and those of larger partners."""
    number, low = 0, 1
    largest = size * like.of // like.least
    while low <= largest:
        high = max(low, int(low * BAND))
        if size <= high:
            k = like.most_different(2 * high)
            if k:
                groups = k // 2 + 1
                # A signature without elements says nothing. With some groups to spare, linked
                # sets also share one that has elements, unless a set has many empty ones.
                filled = low * like.least / like.of / groups * (like.parts - 1) / like.parts
                empty = groups * like.parts * exp(-filled)
                groups += min(groups, int(empty + 3 * sqrt(empty)) + 1)
                # The first differing element of a group leaves one of its signatures, the second none.
                differing = like.most_different(size + min(high, largest))
                once = min(differing, groups)
                yield Band(number, groups, groups * like.parts - once * (like.parts - 1) - (differing - once))
        number, low = number + 1, high + 1


class BandSignatures(NamedTuple):
    """A set's signatures in one band, of which any ``spare`` that most sets have can be left out."""

    found: np.ndarray
    band: int
    spare: int


def signatures_by_band(elements: np.ndarray, like: Likeness) -> Iterator[BandSignatures]:
    """Signatures of one set for each band it belongs to."""
    hashes = mix(elements)
    for band in bands(len(elements), like) if len(elements) else ():
        cells = band.groups * like.parts
        cell = ((elements >> np.uint64(20)) % np.uint64(cells)).astype(np.int64)
        sums = np.zeros(cells, np.uint64)
        np.add.at(sums, cell, hashes)
        sums = sums.reshape(band.groups, like.parts)
        counts = np.bincount(cell, minlength=cells).reshape(band.groups, like.parts)
        left = counts.sum(1, keepdims=True) - counts
        place = np.arange(cells, dtype=np.uint64).reshape(sums.shape) + np.uint64(band.number << 40)
        found = mix(mix(place) + sums.sum(1, keepdims=True, dtype=np.uint64) - sums)
        # Those without elements are left out first, as any set may have them.
        keep = left > 0
        spare = band.shared - 1 - int((~keep).sum())
        if spare < 0:
            keep[:] = True
        yield BandSignatures(found[keep], band.number, max(spare, 0))


def signatures(elements: np.ndarray, like: Likeness) -> np.ndarray:
    """All signatures of one set; sets that are linked but not equal have one in common."""
    return np.concatenate([elements[:0], *[part.found for part in signatures_by_band(elements, like)]])


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text of a column."""
    for part in slices(column):
        found = words(part, NOT_SPACE)
        for row in np.split(found.hashes, np.cumsum(found.counts)[:-1]):
            yield shingles(row, size)


def set_node(elements: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets."""
    return int(mix(mix(elements ^ np.uint64(0x5DEECE66D)).sum(keepdims=True, dtype=np.uint64)
                   + np.uint64(len(elements))).view(np.int64)[0])


def parity_bits(elements: np.ndarray) -> np.ndarray:
    """A set's outline: packed bits, each telling whether an odd number of elements falls on it.

    Two outlines differ in no more bits than their sets do in elements. There is
    a power of two of them: 512, or for larger sets at least three for four elements.
    """
    bits = max(512, 1 << (len(elements) * 3 // 4).bit_length())
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def folded(outline: np.ndarray, size: int) -> np.ndarray:
    """The parity bits that the same set has in an outline of ``size`` bytes."""
    return np.bitwise_xor.reduce(outline.reshape(-1, size), axis=0)


def sketch(elements: np.ndarray, level: int) -> np.ndarray:
    """1024 parity bits, as 16 integers, of those elements whose hash begins with ``level`` zeros.

    The first half has the elements of the next level, so it can be compared
    with both halves, laid over each other, of a sketch of that level.
    """
    hashes = mix(elements)
    half = hashes >> np.uint64(63 - level)
    places = ((half << np.uint64(9)) + (hashes & np.uint64(511)))[half < 2]
    odd = np.bincount(places.astype(np.int64), minlength=1024) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def describe_sets(text: Column, like: Likeness) -> Column:
    """Struct of each text's set: its node, size, sketch of 1024 bits with its level, and outline.

    Texts without words have a null node.
    """
    fields = ["node", "n_shingles", "level", *SKETCH]

    @F.arrow_udf(", ".join(f"{name} long" for name in fields) + ", outline binary")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows, outlines = np.zeros((len(column), len(fields)), np.int64), []
            for k, elements in enumerate(shingle_sets(column, like.words)):
                level = max(0, like.most_different(2 * len(elements)).bit_length() - SKETCHED)
                rows[k] = [set_node(elements), len(elements), level, *sketch(elements, level)]
                outlines.append(parity_bits(elements).tobytes())
            arrays = [pa.array(rows[:, k], mask=rows[:, 1] == 0 if not k else None) for k in range(len(fields))]
            yield pa.StructArray.from_arrays([*arrays, pa.array(outlines, pa.binary())], [*fields, "outline"])

    return run(text)


def signature_rows(docs: DataFrame, like: Likeness) -> DataFrame:
    """Rows (signature, node, band, spare); a node that a task meets again is written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            parts, nodes = [], []
            for elements in shingle_sets(batch.column(0), like.words):
                node = set_node(elements)
                if node not in met:
                    met.add(node)
                    for part in signatures_by_band(elements, like):
                        parts.append(part)
                        nodes.append((node, part.band, part.spare))
            if parts:
                found = np.concatenate([part.found for part in parts]).view(np.int64)
                others = np.repeat(np.array(nodes, np.int64), [len(part.found) for part in parts], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(found), *[pa.array(others[:, k]) for k in range(3)]],
                                                 ["signature", "node", "band", "spare"])

    return docs.select("text").mapInArrow(run, "signature long, node long, band long, spare long")


def shared_signatures(rows: DataFrame) -> DataFrame:
    """The distinct rows whose signature has more than one node.

    Rows pass by in order of their signature, so that a signature of very many
    nodes needs no more memory than any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row of a batch waits for the next one, unless it is known to be shared.
        last, written = np.zeros((0, len(names)), np.int64), False
        for batch in batches:
            rows = np.concatenate([last, np.stack([c.to_numpy() for c in batch.columns], 1)])
            rows = rows[np.r_[True, (rows[1:] != rows[:-1]).any(1)]]
            same = rows[1:, 0] == rows[:-1, 0]
            keep = np.r_[False, same] | np.r_[same, False]
            if written:
                keep[0] = False
            written = bool(keep[-1]) or written and len(rows) == 1
            last = rows[-1:]
            yield pa.RecordBatch.from_arrays([pa.array(rows[keep, k]) for k in range(len(names))], names)

    names = rows.columns
    return (rows.repartition("signature").sortWithinPartitions("signature", "node")
            .mapInArrow(run, ", ".join(f"{name} long" for name in names)))


def telling_signatures(shared: DataFrame) -> DataFrame:
    """Rows (signature, node) without the ``spare`` signatures of each node and band that most nodes have.

    Linked sets have more signatures in common than either may leave out. Both
    leave out the most frequent ones first, so the rarest that they share stays.
    Texts that have only some common phrases in common no longer meet.
    """
    nodes = shared.groupBy("signature").agg(F.count("*").alias("nodes"))
    place = F.row_number().over(Window.partitionBy("node", "band").orderBy(F.desc("nodes"), "signature"))
    left = materialize(shared.join(nodes, "signature").withColumn("place", place).where("place > spare")
                       .select("signature", "node"), "signatures")
    again = left.groupBy("signature").agg(F.count("*").alias("nodes")).where("nodes > 1")
    return left.join(again, "signature", "left_semi")


def sketch_allows(like: Likeness, other: str) -> Column:
    """Whether two described sets can be linked, by their sizes and sketches.

    Sketches of level 0 are never wrong about links. On higher levels linked
    sets differ in a number of sampled elements that is random by their hashes;
    the chance that it exceeds the limit is below 1e-12 for a pair, so small
    that it matters no more than equal hashes of different shingles.
    """
    mine, others = [F.col(s) for s in SKETCH], [F.col(other + s) for s in SKETCH]
    size, other_size = F.col("n_shingles"), F.col(f"{other}n_shingles")
    level, other_level = F.col("level"), F.col(f"{other}level")

    def bits(pairs) -> Column:
        return sum((F.bit_count(a.bitwiseXOR(b)) for a, b in pairs), F.lit(0))

    def laid_over(halves: list[Column]) -> list[Column]:
        return [a.bitwiseXOR(b) for a, b in zip(halves[:8], halves[8:])]

    differing = (F.when(level == other_level, bits(zip(mine, others)))
                 .when(level + 1 == other_level, bits(zip(mine[:8], laid_over(others))))
                 .when(level == other_level + 1, bits(zip(laid_over(mine), others[:8])))
                 .otherwise(0))
    most = (size + other_size) * ((like.of - like.least) / (like.of + like.least))
    expected = most / F.pow(F.lit(2.0), F.greatest(level, other_level))
    # Hoeffding's bound is the lower one where much of a set is sampled.
    above = F.least(8 * F.sqrt(expected) + 12, F.sqrt(14 * most) + 1)
    limit = F.when(F.greatest(level, other_level) == 0, most + 0.001).otherwise(expected + above)
    return ((F.least(size, other_size) * like.of >= F.greatest(size, other_size) * like.least)
            & (differing <= limit))


def outlines_allow(one: Column, other: Column, total: Column, like: Likeness) -> Column:
    """Whether sets with these outlines and ``total`` elements in all can be linked; never false for links."""

    @F.arrow_udf("boolean")
    def run(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, others, totals in columns:
            differing = []
            for pair in zip(ones.to_pylist(), others.to_pylist()):
                size = min(map(len, pair))
                a, b = (folded(np.frombuffer(outline, np.uint8), size) for outline in pair)
                differing.append(int(np.bitwise_count((a ^ b).view(np.uint64)).sum()))
            yield pa.array(np.array(differing, np.int64) * (like.of + like.least)
                           <= totals.to_numpy() * (like.of - like.least))

    return run(one, other, total)


def texts_linked(one: Column, other: Column, like: Likeness) -> Column:
    """Whether two texts share enough of their shingles."""

    @F.arrow_udf("boolean")
    def run(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pair in columns:
            sets = zip(*(shingle_sets(column, like.words) for column in pair))
            yield pa.array([_linked(a, b, like) for a, b in sets], pa.bool_())

    return run(one, other)


def _linked(a: np.ndarray, b: np.ndarray, like: Likeness) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared > 0 and like.of * shared >= like.least * (len(a) + len(b) - shared)


def _confirmed(pairs: DataFrame, known: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (node, other) whose texts are linked."""
    outlines = known.select("node", "n_shingles", "outline")
    drawn = pairs.join(outlines, "node").join(outlines.toDF("other", "other_n_shingles", "other_outline"), "other")
    pairs = materialize(drawn.where(outlines_allow(F.col("outline"), F.col("other_outline"),
                                                   F.col("n_shingles") + F.col("other_n_shingles"), like))
                        .select("node", "other"), "likely")
    others = known.select(F.col("node").alias("other"), F.col("text").alias("other_text"))
    texts = pairs.join(known.select("node", "text"), "node").join(others, "other")
    return materialize(texts.where(texts_linked(F.col("text"), F.col("other_text"), like))
                       .select("node", "other"), "confirmed")


def _prefixed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(f"other_{c}") for c in columns])


def link_documents(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Columns doc_id, n_shingles and component_id for each row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached by links, the
    document itself included. Words are separated by white space and compared
    without regard to the case of A-Z. A text with fewer words than a shingle
    has all of them as its only shingle; null, empty and blank texts have none
    and are linked with nothing. Repeated rows get equal results. A row without a
    doc_id is linked with others only if a row that has one has the same shingles.
    """
    docs = docs.select("doc_id", "text")
    sets = materialize(docs.select("doc_id", describe_sets(F.col("text"), like).alias("set"))
                       .select("doc_id", "set.*"), "shingle-sets")
    shared = materialize(shared_signatures(signature_rows(docs, like)), "signatures")
    members = materialize(telling_signatures(shared), "signatures")
    degrees = members.groupBy("node").agg(F.count("*").alias("degree"))

    # One text for each node that shares a signature; the other documents are not needed again.
    facts = ["node", "n_shingles", "level", *SKETCH]
    first = sets.groupBy(*facts, "outline").agg(F.min("doc_id").alias("doc_id")).join(degrees, "node")
    known = docs.join(first, "doc_id").where(describe_sets(F.col("text"), like)["node"] == F.col("node"))
    known = materialize(known, "candidates")

    def near(pairs: DataFrame) -> DataFrame:
        described = pairs.join(known.select(*facts), "node").join(_prefixed(known, facts).withColumnRenamed(
            "other_node", "other"), "other")
        return described.where(sketch_allows(like, "other_")).select("node", "other")

    # The node that shares most signatures is the likeliest to be linked with the others.
    central = (members.join(degrees, "node").groupBy("signature")
               .agg(F.max(F.struct("degree", "node")).alias("best")).select("signature", F.col("best.node").alias("other")))
    stars = materialize(members.join(central, "signature").select("node", "other").distinct(), "stars")
    links = _confirmed(near(stars.where("node <> other")), known, like)
    roots = connected_components(links)

    links = links.union(_confirmed(_unconnected(stars, roots, known.select(*facts), like), known, like))
    roots = connected_components(links)
    placed = sets.select("doc_id", "n_shingles", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _unconnected(stars: DataFrame, roots: DataFrame, facts: DataFrame, like: Likeness) -> DataFrame:
    """Pairs that share a central node, are not connected yet and may be linked by their sketches.

    ``stars`` has each node with the central node (``other``) of each of its
    signatures, so nodes that share a signature share a central node. Most nodes
    of a star are connected with its central one; of two unconnected nodes at
    least one is not. Only these are compared with all nodes of the star, which
    are dealt out to several tasks if they are many.
    """
    placed = stars.withColumnRenamed("other", "centre").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    open_ = (placed.groupBy("centre").agg(F.count("*").alias("size"), F.min("root").alias("low"), F.max("root").alias("high"),
                                          F.max(F.when(F.col("node") == F.col("centre"), F.col("root"))).alias("home"))
             .where("low < high")
             .select("centre", "home", F.ceil(F.col("size") / MEMBERS_PER_TASK).cast("int").alias("shares")))
    rows = placed.join(open_, "centre").join(facts, "node")
    columns = ["node", "root", "n_shingles", "level", *SKETCH]
    left = rows.select("centre", "home", F.pmod(F.xxhash64("node"), "shares").cast("int").alias("share"), *columns)
    right = rows.where("root <> home").select(
        "centre", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"),
        *[F.col(c).alias(f"other_{c}") for c in columns])
    apart = ((F.col("root") != F.col("other_root"))
             & ((F.col("root") == F.col("home")) | (F.col("node") < F.col("other_node"))))
    return (left.join(right, ["centre", "share"]).where(apart & sketch_allows(like, "other_"))
            .select(F.least("node", "other_node").alias("node"), F.greatest("node", "other_node").alias("other"))
            .distinct())


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_documents(spark.read.parquet(table_path(root, "documents")),
                          Likeness(words=3, least=90, parts=3))


def drop_near_copies(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Keep of each group of linked documents the one with the smallest doc_id.

    Rows without a doc_id are kept, and so are texts without words.
    """
    groups = link_documents(docs, like).where("doc_id is not null and doc_id > component_id")
    return docs.join(groups.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
