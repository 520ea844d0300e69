"""The text operators as queries over a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cabtrail.llm import (byte_encoding, chat, collocations, jaccard_join, language_id, manifest, mixing, page_text, quality,
                          secrets, token_counts, toxicity, vector_search)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, and whether the corpus shows them to be live or copied."""
    return secrets.secret_report(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return jaccard_join.similar_documents(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by its nearest labelled examples."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules on every document, with cutoffs that spare good documents."""
    return quality.quality_verdicts(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token count of every document, and where to cut it to fit 4,096 tokens."""
    return token_counts.token_report(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return byte_encoding.encoding_round_trip(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep so that sources, languages and topics get their target shares."""
    return mixing.mixing_probabilities(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from other documents."""
    return language_id.language_report(_table(spark, data_dir, "documents"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations as training text, without logged snapshots of longer ones."""
    return chat.chat_texts(_table(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding among all others."""
    return vector_search.nearest_embeddings(_table(spark, data_dir, "embeddings"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hash tree over all documents, tested on every second one with its line ends taken out."""
    return manifest.verified_manifest(_table(spark, data_dir, "documents"), manifest.without_line_ends())


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.page_texts(_table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together beyond chance."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
