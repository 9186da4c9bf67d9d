"""Token counts of whole texts under a vocabulary file of the ``tokenizers`` library.

Only lengths leave the tasks. Texts are cut at blanks and line ends, where
the tokenizer cannot join anything because it drops white space; each
distinct piece is encoded once and its length kept for the pieces that follow.
New pieces go to the encoder in batches of about equal numbers of bytes, so
one very long text costs no more memory than many short ones.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm.text_arrays import groups
from countylens.session import table_path

TEXT_BYTES = 1 << 22
BATCH_BYTES = 1 << 18
KEPT_PIECES = 1_000_000


@lru_cache(maxsize=2)
def _encoder(path: str):
    """The tokenizer and the lengths it has given, kept while the Python worker lives."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder, {}


def _lengths(texts: list[str | None], path: str) -> Iterator[int]:
    encoder, known = _encoder(path)
    for part in groups(texts, TEXT_BYTES):
        pieces = [(text or "").replace("\n", " ").split(" ") for text in part]
        if len(known) > KEPT_PIECES:
            known.clear()
        for batch in groups([*set().union(*pieces).difference(known)], BATCH_BYTES):
            codes = encoder.encode_batch_fast(batch, add_special_tokens=False)
            known.update(zip(batch, map(len, codes)))
        yield from (sum(map(known.__getitem__, text)) for text in pieces)


def check_drops_white_space(path: str) -> None:
    """Raise unless texts may be cut at blanks and line ends without changing the tokens."""
    encoder, _ = _encoder(path)
    ids = [encoder.encode(x, add_special_tokens=False).ids for x in ("a b\nc", "a", "b", "c", " \n")]
    if ids[0] != ids[1] + ids[2] + ids[3] or ids[4]:
        raise ValueError(f"{path} keeps white space, so texts can't be cut there")


def count_tokens(text: Column, path: str) -> Column:
    """The number of tokens of each whole text; null and empty texts have 0.

    ``path`` is a ``.json`` vocabulary file of a tokenizer that drops white
    space, readable on every executor. No special tokens are added; their
    strings inside a text count as the library counts them.
    """
    check_drops_white_space(path)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(_lengths(column.to_pylist(), path), pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None,
                          limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), os.path.join(folder, "word_bpe_49k.json")).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
