"""Prepares a corpus for training: drops toxic texts and near copies, masks credentials,
balances sources and encodes what is left.

Every stage takes ``(spark, docs, data_dir)``; its result is stored and read again as the
next one's documents, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabtrail.llm import byte_encoding, jaccard_join, mixing, secrets, toxicity
from cabtrail.llm.queries import tokenizer_file
from cabtrail.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return jaccard_join.one_of_each_group(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return secrets.mask_live_secrets(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return byte_encoding.with_token_ids(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", balance_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded corpus."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
