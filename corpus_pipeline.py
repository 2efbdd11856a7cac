"""From raw documents to packed training sequences, in five stages.

Every stage gets what the one before kept. Its result is written as Parquet and
read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetspark.llm import exact_dedup, language, mixing, packing, simhash
from fleetspark.llm.common import held_out
from fleetspark.llm.jobs import tokenizer_path
from fleetspark.session import output_root


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told: those without any letter go."""
    return language.drop_unknown_languages(docs, train=~held_out())


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first of all documents with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def keep_distinct_wordings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group with similar wording."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, none of them cut."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, max_epochs=3, whole_documents=True))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_path(), capacity=1024, end=2)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact duplicates", keep_distinct_texts),
    ("near duplicates", keep_distinct_wordings),
    ("source mix", mix_sources),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
