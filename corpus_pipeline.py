"""From raw documents to an encoded training corpus, in five stages.

Each stage takes the documents its predecessor kept, as a table with the columns of
``documents``, and returns such a table; the first one adds the language and the last one
what training reads.  ``run``
writes every stage to the shared checkpoint folder and reads it back, so a lost executor
costs at most the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion_spark.llm import bpe, exact_dedup, language_id, mixing, simhash
from medallion_spark.llm.jobs import WORD_TOKENIZER, tokenizer_file
from medallion_spark.session import scratch_dir
from medallion_spark.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the language of each document and its score, learnt from the labels in ``docs``.

    Only documents without a letter are dropped.  An unsure language, or none for want of
    labels, says nothing against a text.
    """
    found = language_id.identify(docs, language_id.fit(docs))
    return found.where(F.col("text").rlike(r"\p{L}"))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes documents as often as the target weights of their sources ask for."""
    return mixing.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text and the text they decode to."""
    path = tokenizer_file(WORD_TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table under ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
