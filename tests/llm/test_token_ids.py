import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countylens.llm import byte_pairs, token_counts
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts(small_root):
    import pyarrow.parquet as pq

    rng = random.Random(7)
    real = pq.read_table(f"{small_root}/documents.parquet").column("text").to_pylist()
    # Made up for the test: letters without a break, runs of one sign, letters of new scripts.
    unbroken = "".join(rng.choice("abcdefgh") for _ in range(500))
    return [*ODD_TEXTS, *real, unbroken, "=" * 999, " " * 70 + "x", "\U00031350՘꟎ a",
            made_up_text(rng, 20_000)]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    import tiktoken

    library = tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks=byte_pairs.read_ranks(RANKS))
    coded = documents(spark, texts).withColumn("ids", byte_pairs.encode(F.col("text"), RANKS))
    coded = coded.withColumn("both", byte_pairs.encode_and_decode(F.col("text"), RANKS))
    rows = coded.withColumn("back", byte_pairs.decode(F.col("ids"), RANKS)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()
        assert row.both == (row.ids, row.back)


def test_decoding_null_and_any_order_of_ids(spark):
    rows = spark.createDataFrame([(None,), (b"",), (np.array([300, 7, 50255], "<u4").tobytes(),)],
                                 "ids binary")
    back = [r[0] for r in rows.select(byte_pairs.decode(F.col("ids"), RANKS)).collect()]
    ranks = {rank: token for token, rank in byte_pairs.read_ranks(RANKS).items()}
    assert list(map(bytes, back)) == [b"", b"", ranks[300] + ranks[7] + ranks[50255]]


def test_token_counts_equal_the_library(spark, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    counted = documents(spark, texts).withColumn(
        "n_tokens", token_counts.count_tokens(F.col("text"), VOCABULARY)).collect()
    for row in counted:
        assert row.n_tokens == len(library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids)


def test_vocabularies_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        token_counts.check_drops_white_space(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_empty_tables(spark):
    none = documents(spark, [])
    assert none.select(byte_pairs.encode(F.col("text"), RANKS)).count() == 0
    assert none.select(token_counts.count_tokens(F.col("text"), VOCABULARY)).count() == 0


def test_long_columns_are_encoded_in_short_ones():
    column = pa.array([str(k) for k in range(2500)])
    parts = list(byte_pairs.short_columns([column, column[:0]]))
    assert max(map(len, parts)) <= byte_pairs.ROWS_AT_A_TIME < len(column)
    assert pa.chunked_array(parts).to_pylist() == column.to_pylist()
