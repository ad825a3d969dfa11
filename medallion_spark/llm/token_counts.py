"""Token counts with a cache keyed by content and tokenizer version.

Counting tokens is the dear step, so each distinct text is counted once per tokenizer
version, ever: documents and the cache meet by the digests of the content and of the
tokenizer file; only texts without a stored count are encoded, and their counts are
appended to the cache.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHE_SCHEMA = "content_sha256 string, tokenizer_sha256 string, n_tokens bigint"

#: A space after another character always begins a new piece, so counts add up over these cuts.
_CUT = re.compile(r"(?<=\S) ")
#: White space on both sides of a space: splitting at every single space would be wrong.
_RUN = re.compile(r"\s (?:\s|\Z)")
_REMEMBERED = 500_000


class TokenCounter(dict):
    """Maps a chunk to the token count of one space and the chunk.

    For byte-level tokenizers without normalisation, whose pieces hold white space only at
    their start.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = self.tokenizer.pre_tokenizer.pre_tokenize_str("a b\n c") if self.tokenizer.pre_tokenizer else []
        self.by_chunk = self.tokenizer.normalizer is None and [p for p, _ in probe] == ["a", "Ġb", "Ċ", "Ġc"]

    def whole(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, chunk: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[chunk] = n = self.whole(" " + chunk)
        return n

    def count(self, text: str) -> int:
        if not self.by_chunk:
            return self.whole(text)
        first, *rest = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        return self.whole(first) + sum(map(self.__getitem__, rest))


@lru_cache(maxsize=2)
def _counter(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(spark: SparkSession, tokenizer: str):
    """A column function: the token count of a text; null counts as empty."""
    spec = spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    @F.arrow_udf("bigint")
    def run(texts: pa.Array) -> pa.Array:
        counter = _counter(spec.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return run


def token_counts(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    ``cache`` is a folder of Parquet files on shared storage, made on first use; counts of
    texts that it lacks are appended to it.  A null text counts as empty.  A text that many
    documents share is encoded once: copies combine before the shuffle.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer).read_bytes()).hexdigest()
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text, 256).alias("content_sha256"))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_sha256") == version)
    misses = (rows.groupBy("content_sha256").agg(F.first("text").alias("text"))
              .join(stored, "content_sha256", "left_anti"))
    counted = misses.select("content_sha256", F.lit(version).alias("tokenizer_sha256"),
                            count_tokens(spark, tokenizer)("text").alias("n_tokens"))
    counted.write.mode("append").parquet(cache)
    counts = (spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer_sha256") == version)
              .groupBy("content_sha256").agg(F.max("n_tokens").alias("n_tokens")))
    return (rows.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"), "content_sha256")
            .join(counts, "content_sha256").select("doc_id", "n_bytes", "n_tokens"))
