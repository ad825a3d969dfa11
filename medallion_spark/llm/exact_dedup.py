"""Exact duplicates: documents whose lower-cased texts are identical.

Copies are combined in three steps, each of which groups by the digest and the full
content, so a digest collision never merges different texts:

1. every map task combines its own copies before anything is shuffled;
2. the remaining rows of a digest are spread over salts and combined per salt;
3. the salt winners, at most ``salts`` per text, are combined globally.

A text that a third of all documents share therefore reaches any task as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medallion_spark.llm.text import lower_ascii, unused

SALTS = 16


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    content = lower_ascii(F.col("text"))
    return docs.withColumns({"_digest": digest(content), "_check": F.xxhash64(content), "_content": content})


def duplicate_classes(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = SALTS) -> DataFrame:
    """One row per distinct content: digest, a second hash of the content, the largest
    ``doc_id`` that has it (null if none has an id) and the number of rows."""
    salted = (_keyed(docs.select("doc_id", "text"), digest)
              .withColumn("_salt", F.spark_partition_id() % salts)
              .groupBy("_digest", "_check", "_content", "_salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return (salted.groupBy("_digest", "_check", "_content")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("_content"))


def duplicate_verdicts(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lower-cased text.

    A null text counts as empty.  Of equal texts the largest ``doc_id`` is kept.  Rows
    that repeat an id and its text are the same document and are marked alike; rows
    without an id are kept only where no row with the same text has one.
    """
    rows = _keyed(docs.select("doc_id", "text"), digest).drop("_content")
    return (rows.select("doc_id", "_digest", "_check")
            .join(duplicate_classes(docs, digest), ["_digest", "_check"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("_digest").alias("text_sha256")))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without their exact copies, all columns unchanged, one row per text."""
    lowest, content = F.lit(-(1 << 63)), lower_ascii(F.col("text"))
    keys = unused(docs, "_digest", "_check", "_id")
    rows = docs.withColumns(dict(zip(keys, [sha256(content), F.xxhash64(content), F.coalesce("doc_id", lowest)])))
    keepers = duplicate_classes(docs).select("_digest", "_check", F.coalesce("keep_id", lowest)).toDF(*keys)
    return rows.join(keepers, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
