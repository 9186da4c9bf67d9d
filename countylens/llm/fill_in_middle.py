"""Rearrange texts so that a language model learns to fill in their middle.

A text is cut into prefix, middle and suffix, and the middle is moved to the
end behind markers. No task ever holds a long text as a whole on the way:
texts become pieces keyed by document and output position, a repartition with
a sort inside each partition (the DataFrame form of
repartitionAndSortWithinPartitions) brings the pieces of a document together in
order, and tasks stream over them. To restore the texts, the same partitions are
sorted again by the original order, without another shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.session import table_path

PIECE_CHARS = 8192

# Markers before each part, and the order of the parts in each form.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
# Where each part stands in the original text; END comes after all of them.
PLACES = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
END = 3

KEY = "doc_id {id}, version long"
PIECES = KEY + ", form string, position int, piece string"
PARTS = KEY + (", place int, position int, piece binary, form string, n_prefix long, n_middle long,"
               " n_suffix long, output_sha256 string, copies int")
RESULT = ("doc_id {id}, n long, form string, prefix_chars long, middle_chars long,"
          " output_sha256 string, restored_sha256 string")


def draws(doc_id: Column) -> list[Column]:
    """Four pseudo-random 32-bit numbers that depend on the document's id alone."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(digest, k, 8), 16, 10).cast("long") for k in (1, 9, 17, 25)]


def plan_cuts(docs: DataFrame, plain_of_100: int, spm_of_100: int) -> DataFrame:
    """Columns doc_id, version, text, form, and the characters before the middle and the suffix."""
    text = F.coalesce("text", F.lit(""))
    n = F.char_length(text)
    h1, h2, h3, h4 = draws(F.col("doc_id"))
    a, b = h1 % (n + 1), h2 % (n + 1)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((n == 0) | marked | (h3 % 100 >= 100 - plain_of_100), "plain")
            .when(h4 % 100 < spm_of_100, "spm").otherwise("psm"))
    return docs.select("doc_id", F.xxhash64(text).alias("version"), text.alias("text"), form.alias("form"),
                       F.least(a, b).alias("first"), F.greatest(a, b).alias("second"))


def pieces_of(text: str, form: str, first: int, second: int, size: int) -> list[str]:
    """A document's output in pieces of up to ``size`` characters; each marker begins a piece."""
    if form == "plain":
        parts = [("", 0, len(text))]
    else:
        bounds = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
        parts = [(marker, *bounds[marker]) for marker in ORDERS[form]]
    return [(marker if k == begin else "") + text[k:min(k + size, end)]
            for marker, begin, end in parts for k in range(begin, max(end, begin + 1), size)]


def emit_pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in range(2, 6)]
        found = [pieces_of(*row, size) for row in zip(*columns)]
        rows = pa.array([k for k, pieces in enumerate(found) for _ in pieces], pa.int32())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k).take(rows) for k in (0, 1, 3)),
             pa.array([p for pieces in found for p in range(len(pieces))], pa.int32()),
             pa.array([piece for pieces in found for piece in pieces], pa.string())],
            ["doc_id", "version", "form", "position", "piece"])


def arranged_pieces(docs: DataFrame, plain_of_100: int, spm_of_100: int, piece_chars: int) -> DataFrame:
    """The output in pieces; those of a document are in one partition and in order."""
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())
    cuts = plan_cuts(docs, plain_of_100, spm_of_100)
    return (cuts.mapInArrow(lambda batches: emit_pieces(batches, piece_chars), schema)
            .repartition("doc_id", "version").sortWithinPartitions("doc_id", "version", "position"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows of sorted pieces: key, form, position, piece as bytes, and its number of characters."""
    for batch in batches:
        piece = batch.column(4)
        yield list(zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), batch.column(2).to_pylist(),
                       batch.column(3).to_pylist(), piece.cast(pa.binary()).to_pylist(),
                       pc.utf8_length(piece).to_pylist()))


def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole output of each document; a repeated row appears as often as it was given."""

    def rows(done: list[tuple]) -> pa.RecordBatch:
        full = [(key[0], form, b"".join(parts)) for key, form, parts, copies in done for _ in range(copies)]
        ids, forms, texts = zip(*full) if full else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, id_type), pa.array(forms, pa.string()),
                                           pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "form", "text"])

    key, form, parts, copies, at, id_type = None, None, [], 0, -1, pa.null()
    for batch in batches:
        id_type, done = batch.schema.field(0).type, []
        for new, new_form, position, piece, _ in next(runs(iter([batch]))):
            if new != key:
                done.append((key, form, parts, copies))
                key, form, parts, copies, at = new, new_form, [], 0, -1
            copies += position == 0
            if position != at:
                parts.append(piece)
                at = position
        yield rows(done)
    if key is not None:
        yield rows([(key, form, parts, copies)])


def fill_in_middle(docs: DataFrame, plain_of_100: int = 10, spm_of_100: int = 20,
                   piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Texts for training: ``doc_id``, ``form`` and the rearranged ``text``.

    Of 100 texts about ``plain_of_100`` stay as they are (form plain), as do
    empty texts and those that contain a marker. Of the others ``spm_of_100``
    in 100 have the suffix first (spm), the rest the prefix (psm). Cuts and forms
    depend on the id alone, so a text comes out the same in every run.

    Null texts count as empty. A null id draws like an empty one. Repeated rows
    and different texts under one id each keep a row of their own. Other columns
    of ``docs`` are not read.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, form string, text string"
    return arranged_pieces(docs, plain_of_100, spm_of_100, piece_chars).mapInArrow(join_pieces, schema)


def digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each document's output as it passes, and say where every piece belongs in the text.

    The place follows from the markers in the output. After its last piece, a
    document gets one more row with the digest and the length of each part.
    """
    key, form, at, place, copies, chars, digest = None, None, -1, 0, 0, [0, 0, 0], None
    names, out = None, []

    def close() -> None:
        if key is not None:
            out.append((*key, END, 0, None, form, *chars, digest.hexdigest(), copies))

    def flush() -> pa.RecordBatch:
        columns = zip(*out) if out else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, names.values())], list(names))

    for batch in batches:
        names = dict(doc_id=batch.schema.field(0).type, version=pa.int64(), place=pa.int32(), position=pa.int32(),
                     piece=pa.binary(), form=pa.string(), n_prefix=pa.int64(), n_middle=pa.int64(),
                     n_suffix=pa.int64(), output_sha256=pa.string(), copies=pa.int32())
        for new, new_form, position, piece, n in next(runs(iter([batch]))):
            if new != key:
                close()
                key, form, at, place, copies, chars, digest = new, new_form, -1, 0, 0, [0, 0, 0], hashlib.sha256()
            copies += position == 0
            if position == at:
                continue
            at = position
            digest.update(piece)
            if form != "plain" and piece[:3] in PLACES:
                place, piece, n = PLACES[piece[:3]], piece[3:], n - 3
            chars[place] += n
            out.append((*key, place, position, piece, None, None, None, None, None, None))
        yield flush()
        out.clear()
    if key is not None:
        close()
        yield flush()


def digest_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the restored texts, whose pieces arrive in their original order."""
    digest = hashlib.sha256()
    for batch in batches:
        ended = pc.equal(batch.column(2), END)
        ends, restored = batch.filter(ended), []
        for piece, last in zip(batch.column(4).to_pylist(), ended.to_pylist()):
            if last:
                restored.append(digest.hexdigest())
                digest = hashlib.sha256()
            else:
                digest.update(piece)
        n_prefix, n_middle, n_suffix = (ends.column(k) for k in (6, 7, 8))
        plain = pc.equal(ends.column(5), "plain")
        none = pa.scalar(None, pa.int64())
        result = pa.RecordBatch.from_arrays(
            [ends.column(0), pc.add(pc.add(n_prefix, n_middle), n_suffix), ends.column(5),
             pc.if_else(plain, none, n_prefix), pc.if_else(plain, none, n_middle), ends.column(9),
             pa.array(restored, pa.string())],
            ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])
        copies = ends.column(10).to_pylist()
        yield result.take(pa.array([k for k, n in enumerate(copies) for _ in range(n)], pa.int32()))


def check_restoration(docs: DataFrame, plain_of_100: int = 10, spm_of_100: int = 20,
                      piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Digests of every output of :func:`fill_in_middle` and of the text restored from it.

    One row for each row of ``docs``: doc_id, n (characters of the text), form,
    prefix_chars and middle_chars (null if plain), output_sha256 and
    restored_sha256. The text is restored from the output and its form alone.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    parts = (arranged_pieces(docs, plain_of_100, spm_of_100, piece_chars)
             .mapInArrow(digest_output, PARTS.format(id=id_type)))
    return (parts.sortWithinPartitions("doc_id", "version", "place", "position")
            .mapInArrow(digest_restored, RESULT.format(id=id_type)))


def rearranged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Rearrange all documents, and check that each text can be restored."""
    return check_restoration(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
