"""Named jobs over a corpus folder: each reads its tables and returns one result per document or search."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import (code_search, divergence, exact_dedup, language, mixing, packing, passages, quality, sharding,
                            simhash, toxicity)
from fleetspark.llm.common import held_out

#: Vocabulary that training sequences are made for, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have equal text up to white space, and which one of each group stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with similar wording: 4-word shingles, at most 4 of 64 fingerprint bits apart."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words to take from each document so that sources weigh 1, 2, 3 in turn, none repeated over 3 times."""
    return mixing.mix_sources(table(spark, data_dir, "documents"), max_epochs=3)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs = table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, table(spark, data_dir, "labels"), train=~held_out())
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_path(), capacity=1024, end=2)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out to measure it."""
    docs = table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, table(spark, data_dir, "labels"), train=~held_out(), threshold=0.3)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a fifth of the known languages is held out to measure it."""
    found = language.identify_languages(table(spark, data_dir, "documents"), train=~held_out())
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, 80% of the words equal at least."""
    return passages.shared_passages(table(spark, data_dir, "documents"), min_words=50, similarity=0.8)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 vectors with the nearest sign codes for every vector whose id is divisible by 100, against all vectors."""
    codes = code_search.sign_codes(table(spark, data_dir, "embeddings"))
    return code_search.nearest_codes(codes, codes.filter(F.col("id") % 100 == 0), k=10)


def source_word_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words stand out in each."""
    return divergence.source_divergence(table(spark, data_dir, "documents"), min_docs=30, smoothing=5, top_terms=50)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and place of every document: 40 shards with equal numbers of rows (law ``rows``)."""
    placed = sharding.assign_shards(table(spark, data_dir, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
