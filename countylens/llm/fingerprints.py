"""Document fingerprints that stay alike when texts are edited, and a search among them.

A fingerprint is a SimHash of 128 bits. Every distinct word of a text votes on
each bit with the same bit of its own hash; longer words have more weight. The
search keeps one table for each block of the bits: fingerprints that differ in
at most ``radius`` bits agree in a whole block, so they meet in its table.
Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countylens.session import materialize, table_path

BITS = 128
RADIUS = 7
HEAVIEST = 8
# One vote counter in each half of a long: bits k and k + 32 of a hash are counted together.
PAIR = 0x0000000100000001
HALF = 0xFFFFFFFF


def _votes() -> list[Column]:
    """Sums of the weights of the words whose hash has each bit, two bits in a sum."""
    return [F.sum(F.shiftright(F.col(half), k).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"{half}{k}")
            for half in ("high", "low") for k in range(32)]


def _bits(half: str) -> Column:
    """64 bits from their votes: 1 where more than half of the weight is for it."""
    out = F.lit(0).cast("long")
    for k in range(32):
        sums = F.col(f"{half}{k}")
        for shift, votes in ((k, sums.bitwiseAND(F.lit(HALF))), (k + 32, F.shiftrightunsigned(sums, 32))):
            bit = F.when(2 * votes > F.col("weight"), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            out = out.bitwiseOR(F.shiftleft(bit, shift))
    return out


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per value of ``keys`` with its fingerprint in the longs ``high`` and ``low``.

    Words are lower-cased and separated by white space. Rows that share their
    keys are one text. Null, empty and blank texts have the fingerprint 0.
    """
    words = F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"\s+"))
    voters = texts.select(*keys, F.explode(words).alias("word")).select(
        *keys, F.xxhash64("word").alias("high"), F.xxhash64("word", F.lit(1)).alias("low"),
        F.least(F.octet_length("word"), F.lit(HEAVIEST)).cast("long").alias("weight"))
    return (voters.groupBy(*keys).agg(*_votes(), F.sum("weight").alias("weight"))
            .select(*keys, _bits("high").alias("high"), _bits("low").alias("low")))


def as_text(high: Column, low: Column) -> Column:
    """A fingerprint as 32 hexadecimal digits."""
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def distance(high: Column, low: Column, other_high: Column, other_low: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return F.bit_count(high.bitwiseXOR(other_high)) + F.bit_count(low.bitwiseXOR(other_low))


def _blocks(radius: int) -> list[Column]:
    """``radius`` + 1 blocks of bits that together are the whole fingerprint."""
    count = 1 << radius.bit_length()
    if radius < 1 or count > 32:
        raise ValueError("the radius must be from 1 to 31 bits")
    width = BITS // count
    mask = F.lit((1 << width) - 1 if width < 64 else -1).cast("long")
    return [F.shiftrightunsigned(F.col(half), shift).bitwiseAND(mask)
            for half in ("high", "low") for shift in range(0, 64, width)]


def near_fingerprints(wanted: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All fingerprints of ``known`` within ``radius`` bits of each one in ``wanted``.

    Both have columns ``high`` and ``low``; equal rows count once. Returns the
    distinct pairs: high, low, near_high, near_low, distance. No pair is lost:
    ``radius`` differing bits can't touch all of the more than ``radius`` blocks.
    A pair that meets in several tables is reported by the first of them.
    """
    def tables(rows: DataFrame, *names: str) -> DataFrame:
        blocks = F.array(*_blocks(radius))
        return (rows.select("high", "low").distinct()
                .select("high", "low", blocks.alias(names[2]), F.posexplode(blocks).alias("table", "block"))
                .select("table", "block", F.col("high").alias(names[0]), F.col("low").alias(names[1]), names[2]))

    pairs = tables(wanted, "high", "low", "own").join(
        tables(known, "near_high", "near_low", "other"), ["table", "block"])
    bits = distance(F.col("high"), F.col("low"), F.col("near_high"), F.col("near_low"))
    first = F.array_position(F.zip_with("own", "other", lambda a, b: a == b), True) == F.col("table") + 1
    return pairs.where((bits <= radius) & first).select(
        "high", "low", "near_high", "near_low", bits.alias("distance"))


def following(ids: DataFrame) -> DataFrame:
    """Each distinct ``doc_id`` with the next larger one as ``next_id``; after the last the first.

    Ids are sorted in ranges, one to a task; only the first id of each range is
    compared with other ranges.
    """
    ranges = materialize(ids.select("doc_id").distinct().repartitionByRange("doc_id")
                         .withColumn("range", F.spark_partition_id()), "id-ranges")
    firsts = ranges.groupBy("range").agg(F.min("doc_id").alias("first"))
    in_order = Window.orderBy("range")
    firsts = firsts.select("range", F.coalesce(
        F.lead("first").over(in_order),
        F.min("first").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    ).alias("beyond"))
    inside = F.lead("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ranges.withColumn("next_id", inside).join(firsts, "range")
            .select("doc_id", F.coalesce("next_id", "beyond").alias("next_id")))


def with_edited_text(docs: DataFrame) -> DataFrame:
    """Replace the last quarter of each text by the beginning of the next document.

    Columns: doc_id, next_id, text and edited. Null texts are empty; rows
    without an id have no place in the order and are left out.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id is not null")
    quarter = F.floor(F.length("text") / 4).cast("int")
    sizes = docs.groupBy("doc_id").agg(F.max(quarter).alias("quarter"))
    order = materialize(following(docs).join(sizes, "doc_id"), "id-order")
    before = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("previous"), "quarter")
    openings = (docs.join(before, "doc_id")
                .select(F.col("previous").alias("doc_id"), F.expr("left(text, quarter)").alias("opening"))
                .groupBy("doc_id").agg(F.min("opening").alias("opening")))
    kept = F.expr("left(text, length(text) - floor(length(text) / 4))")
    return (docs.join(openings, "doc_id").join(order.select("doc_id", "next_id"), "doc_id")
            .select("doc_id", "next_id", "text", F.concat(kept, "opening").alias("edited")))


def compare_edited(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of each text and its edited text, and how alike they and the next text's are.

    Likeness is the share of equal bits. ``n_within_radius`` is, for documents
    whose id is divisible by 100, the number of documents whose fingerprint lies
    within ``radius`` bits, itself included, and null for all others. Rows that
    share an id are one document.
    """
    versions = F.explode(F.array(F.struct(F.lit(False).alias("changed"), "text"),
                                 F.struct(F.lit(True).alias("changed"), F.col("edited").alias("text"))))
    edited = with_edited_text(docs)
    facts = edited.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                          F.sha2("edited", 256).alias("edited_sha256"), versions.alias("version"))
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "changed"]
    prints = fingerprints(facts.select(*keys[:-1], "version.*"), keys)
    own, other = ~F.col("changed"), F.col("changed")
    rows = materialize(prints.groupBy("doc_id").agg(
        F.max("next_id").alias("next_id"), F.max("n_chars").alias("n_chars"),
        F.max("edited_sha256").alias("edited_sha256"),
        *[F.max(F.when(which, F.col(half))).alias(name + half)
          for which, name in ((own, ""), (other, "edited_")) for half in ("high", "low")]), "fingerprints")
    after = rows.select(F.col("doc_id").alias("next_id"), F.col("high").alias("next_high"),
                        F.col("low").alias("next_low"))
    wanted = rows.where("doc_id % 100 = 0").select("high", "low")
    alike = rows.groupBy("high", "low").agg(F.count("*").alias("copies"))
    near = (near_fingerprints(wanted, alike, radius)
            .join(alike.select(F.col("high").alias("near_high"), F.col("low").alias("near_low"), "copies"),
                  ["near_high", "near_low"])
            .groupBy("high", "low").agg(F.sum("copies").alias("near")))

    def likeness(name: str) -> Column:
        return 1 - distance(F.col("high"), F.col("low"), F.col(f"{name}_high"), F.col(f"{name}_low")) / BITS

    return rows.join(after, "next_id").join(near, ["high", "low"], "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("high"), F.col("low")).alias("fingerprint"),
        as_text(F.col("edited_high"), F.col("edited_low")).alias("edited_fingerprint"),
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"),
        F.when(F.col("doc_id") % 100 == 0, F.col("near")).alias("n_within_radius"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Compare every document with an edited copy of itself and with the next document."""
    return compare_edited(spark.read.parquet(table_path(root, "documents")))
