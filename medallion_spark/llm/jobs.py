"""Runnable jobs: each takes a session and the folder that holds the Parquet tables.

They apply the operators of this package to whole tables and return one row per document,
with digests in place of long texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medallion_spark.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    periodic_runs,
    quality,
    simhash,
    spelling,
    substring_dedup,
    token_counts,
    token_files,
)
from medallion_spark.llm.text import held_out
from medallion_spark.session import scratch_dir
from medallion_spark.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
#: Closes each document in token files.
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of identical texts, upper and lower case A-Z alike."""
    return exact_dedup.duplicate_verdicts(read_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    path = tokenizer_file(WORD_TOKENIZER)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    both = bpe.decode(bpe.encode(docs, path).drop("text"), path)
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(bpe.ids_text(F.col("ids")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier document has in a passage of 13 words or
    more, and a digest of what is left without them."""
    cut = substring_dedup.cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    counts = token_counts.token_counts(read_table(spark, data_dir, "documents"), tokenizer_file(BYTE_TOKENIZER),
                                       scratch_dir(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by target weights takes."""
    mix = mixing.mix(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under language models learnt from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    scores = language_model.score(docs, docs.where(~held_out(F.col("doc_id"), 10)))
    return scores.withColumn("held_out", held_out(F.col("doc_id"), 10))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"), 5)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id"), 5).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return quality.judge(read_table(spark, data_dir, "documents")).drop("n_capitals", "n_marks")


def formatted_conversations(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Formats conversations as training windows and reports what the windows hold."""
    return chat.read_back(chat.format_windows(turns, tokenizer_file(BYTE_TOKENIZER)))


def repetitive_passages(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, its most repetitive one, and digests of all
    runs and of the text without repetitions."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text"))
    # A quotient of whole numbers below 2^26 orders runs exactly.
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), -r["start"],
                                                    -r["period"], r["length"].alias("length")))
    best = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    picked = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), best.alias("best"),
                          F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                          F.sha2("collapsed", 256).alias("collapsed_sha256"))
    return picked.select(
        "doc_id", "n_runs", (-F.col("best.col2")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.col3")).alias("period"), F.expr("1000 * best.length div -best.col3").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every word of six letters and five occurrences or more with the spelling it stands for."""
    return spelling.group_spellings(spelling.word_counts(docs))


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as binary token ids and reports what the files hold for each."""
    docs, folder = read_table(spark, data_dir, "documents"), scratch_dir(spark, "token-files")
    token_files.write(docs, tokenizer_file(BYTE_TOKENIZER), folder, END_OF_DOCUMENT)
    return token_files.read(docs, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
