"""Turn raw documents into token ids for training a language model.

Documents pass through the stages in order. Each stage works on everything the
one before it kept; its result is written as Parquet and read again.

    python corpus_pipeline.py <folder with documents, labels and benchmark> <target folder>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countylens.llm import byte_pairs
from countylens.llm.decontamination import remove_benchmark_text
from countylens.llm.quality_model import judge_quality
from countylens.llm.shingle_join import drop_near_copies
from countylens.session import build_session, materialize, table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    judged = judge_quality(docs, spark.read.parquet(table_path(root, "labels")))
    return judged.where("accepted").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return drop_near_copies(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with passages of the benchmark that models will be judged by."""
    return remove_benchmark_text(docs, spark.read.parquet(table_path(root, "benchmark")))


def to_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, and check that their ids decode to the same text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    coded = docs.withColumn("coded", byte_pairs.encode_and_decode(F.col("text"), ranks))
    restored = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "coded.token_ids",
                        (F.octet_length("coded.token_ids") / 4).cast("long").alias("n_tokens"),
                        restored.alias("restored"))


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark text", drop_benchmark_copies),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root`` and return the last one's result."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    run(build_session(app="corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
