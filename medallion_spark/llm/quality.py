"""Quality rules: fixed limits, then robust multivariate outliers per language and source.

Every text is reduced to a vector of transformed statistics.  For each language and source
the minimum covariance determinant method estimates centre and covariance from the three
quarters of documents that lie closest together, so junk does not shape what counts
as normal.  Documents whose Mahalanobis distance is beyond a chi-square limit are rejected.

The estimates come from concentration steps over all documents: measure distances, keep
the closest share of each group, estimate again, until no determinant falls any more.  This
is done from three starts, and the smallest determinant wins.  A step is one aggregation by
group and rounded distance, which combines before it shuffles; a source with a third of all
documents is no hot spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.llm.text import covered, in_chunks, window_hashes, word_hashes
from medallion_spark.session import checkpoint_root

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Share of a group's documents that the estimates rest on.
CORE_SHARE = 0.75
#: Estimates of so many groups and starts travel to all tasks (about 3 MB); more are joined.
BROADCAST_ESTIMATES = 10_000
#: Parts over which a group's documents are dealt where estimates are joined.
SALTS = 64
#: Squared distance beyond which a document is rejected.  For five normal statistics one
#: document in about 10^8 lies beyond it; real texts have heavier tails.
MAX_DISTANCE = 45.0
#: Documents' worth of the tolerances below that every group's covariance starts with.
PRIOR_DOCUMENTS = 20

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
#: Transformed statistics and the spread below which differences do not matter.
_TOLERANCES = {"word_length": 0.25, "symbols": 0.2, "dup_lines": 0.15, "capitals": 0.15, "marks": 0.25}

_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(65, 91))
_MARKS = b".,;:!?\"'()-"


def text_counts(texts: list[bytes]) -> list[np.ndarray]:
    """The counts named in ``_COUNTS`` for UTF-8 texts, one array each."""
    words, n_words = word_hashes(texts)
    size = lambda drop: np.array([len(t) - len(t.translate(None, drop)) for t in texts], np.int64)
    chars = np.array([len(t.decode()) for t in texts], np.int64)
    lines = ([line for line in t.split(b"\n") if line.strip()] for t in texts)
    dup_lines = np.array([len(found) - len(set(found)) for found in lines], np.int64)
    hashes, starts = window_hashes(words, n_words, REPEAT_WINDOW)
    text = np.repeat(np.arange(len(texts)), n_words)
    # Windows repeat only within their own text.
    own = hashes ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    repeated = np.zeros(len(own), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    hit = covered(starts[repeated], REPEAT_WINDOW, len(words))
    repeat_words = np.bincount(text[hit], minlength=len(texts))
    return [n_words, chars - size(_SPACE), size(_SYMBOLS), dup_lines, repeat_words, size(_CAPITALS), size(_MARKS)]


def with_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every document; a null text has no words."""
    @F.arrow_udf(", ".join(f"{c} bigint" for c in _COUNTS))
    def run(texts: pa.Array) -> pa.Array:
        parts = [text_counts([t for t, in chunk]) for chunk in in_chunks((t.as_py(),) for t in texts)]
        columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * len(_COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], _COUNTS)

    rows = docs.select("doc_id", "lang", "source", run(F.coalesce("text", F.lit("")).cast("binary")).alias("_counts"))
    return rows.select("doc_id", "lang", "source", "_counts.*")


def base_failed() -> Column:
    """Too few words, or too many of them in passages that the text repeats."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def _statistics() -> dict[str, Column]:
    """Rates per word, drawn towards ordinary values for short texts and square-rooted to
    even out their spread."""
    words = F.col("n_words") + 20.0
    rate = lambda column, usual: F.sqrt((F.col(column) + 20 * usual) / words)
    return {"word_length": (F.col("word_chars") + 20 * 5.5) / words, "symbols": rate("n_symbols", 0.0),
            "dup_lines": rate("n_dup_lines", 0.0), "capitals": rate("n_capitals", 0.12), "marks": rate("n_marks", 0.2)}


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Centre, inverse covariance and log determinant from the sums of each group's core."""
    upper = np.triu_indices(len(_TOLERANCES))
    floor = np.diag(np.square(list(_TOLERANCES.values())))
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            n, centre = row["n"], np.array(row["sums"]) / row["n"]
            cov = np.zeros(floor.shape)
            cov[upper] = np.array(row["products"]) / n
            cov = cov + np.triu(cov, 1).T - np.outer(centre, centre)
            # Trimming narrows the spread of a normal cloud; 1.6 undoes it for the closest 75% in 5 dimensions.
            cov = (1.6 * n * cov + PRIOR_DOCUMENTS * floor) / (n + PRIOR_DOCUMENTS) + floor / 4
            size = float(np.linalg.slogdet(cov)[1])
            rows.append({"group": row["group"], "start": row["start"], "centre": centre.tolist(),
                         "inverse": np.linalg.inv(cov).ravel().tolist(), "size": size, "least": min(row["least"], size),
                         "fell": size < row["least"] - 1e-6})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _starts(rows: DataFrame) -> DataFrame:
    """Three ways to measure distances before anything is known of a group: from the medians by
    the tolerances or by the quartiles, and from the means by the standard deviations."""
    quartiles = rows.groupBy("group").agg(*[
        F.struct(F.percentile(F.round(c, 2), [0.25, 0.5, 0.75]).alias("q"), F.avg(c).alias("mean"),
                 F.stddev_pop(c).alias("deviation")).alias(c) for c in _TOLERANCES])
    median, mean = (F.array(*[of(F.col(c)) for c in _TOLERANCES]) for of in (lambda c: c["q"][1], lambda c: c["mean"]))

    def inverse(spread):
        diagonal = [1 / (spread(F.col(c)) * spread(F.col(c)) + t * t) for c, t in _TOLERANCES.items()]
        return F.array(*[d if i == j else F.lit(0.0) for i, d in enumerate(diagonal) for j in range(len(diagonal))])

    starts = [(median, lambda c: F.lit(0.0)), (median, lambda c: (c["q"][2] - c["q"][0]) / 1.35), (mean, lambda c: c["deviation"])]
    return quartiles.select("group", F.inline(F.array(*[
        F.struct(F.lit(n).alias("start"), centre.alias("centre"), inverse(spread).alias("inverse"),
                 F.lit(float("inf")).alias("least")) for n, (centre, spread) in enumerate(starts)])))


def _beside(rows: DataFrame, fitted: DataFrame, how: str = "inner") -> DataFrame:
    """The rows with their group's estimates, without gathering a group in one task."""
    if fitted.count() <= BROADCAST_ESTIMATES:
        return rows.join(F.broadcast(fitted), "group", how)
    spread = fitted.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.join(spread.withColumn("salt", F.col("salt").cast("bigint")), ["group", "salt"], how)


def core_estimates(rows: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group's closest documents, as arrays: of all cores
    found, those with the smallest determinant.  ``rows`` have ``group``, ``salt`` and the
    statistics."""
    names = list(_TOLERANCES)
    totals = {"sums": names, "products": [f"{a} * {b}" for i, a in enumerate(names) for b in names[i:]]}
    key = ["group", "start", "least"]
    ranked = Window.partitionBy(*key)
    fitted, falling = _starts(rows).checkpoint(), True
    while falling:
        # Distances that differ by under a hundredth count as equal.
        step = F.round(F.ln(_distance() + 1e-9) * 100).cast("int")
        binned = _beside(rows, fitted).groupBy(*key, step.alias("step")).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.expr(e)).alias(f"{t}{i}") for t, es in totals.items() for i, e in enumerate(es)])
        nearer = F.sum("n").over(ranked.orderBy("step")) - F.col("n")
        core = binned.withColumns({"nearer": nearer, "all": F.sum("n").over(ranked)}).where(F.col("nearer") < CORE_SHARE * F.col("all"))
        sums = core.groupBy(*key).agg(F.sum("n").alias("n"), *[
            F.array(*[F.sum(f"{t}{i}") for i in range(len(es))]).alias(t) for t, es in totals.items()])
        fitted = sums.mapInArrow(_fit, "group string, start bigint, centre array<double>, inverse array<double>, "
                                       "size double, least double, fell boolean").checkpoint()
        falling = not fitted.where("fell").isEmpty()
    best = F.min_by(F.struct("centre", "inverse"), F.struct("size", "start"))
    return fitted.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _distance() -> Column:
    names = list(_TOLERANCES)
    away = [F.col(c) - F.col("centre")[i] for i, c in enumerate(names)]
    terms = [away[i] * away[j] * F.col("inverse")[i * len(names) + j] for i in range(len(names)) for j in range(len(names))]
    return sum(terms[1:], terms[0])


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``distance`` (squared
    Mahalanobis distance from its group) and ``kept``.

    Null languages and sources form groups of their own.  In small groups the tolerances
    outweigh the few documents, so no document is rejected for being one of few.  Documents
    that fail the fixed limits do not take part in the estimates.
    """
    checkpoint_root(docs.sparkSession)
    name = lambda c: F.coalesce(F.concat(F.lit("="), F.regexp_replace(c, "/", "//")), F.lit(""))
    rows = with_counts(docs).withColumn("base_failed", base_failed())
    rows = rows.withColumns(_statistics() | {"group": F.concat(name("lang"), F.lit("/ "), name("source")),
                                             "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))}).checkpoint()
    fitted = core_estimates(rows.where(~F.col("base_failed")).select("group", "salt", *_TOLERANCES)).checkpoint()
    judged = _beside(rows, fitted, "left").withColumn("distance", _distance())
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)
    return judged.select("doc_id", *_COUNTS, "base_failed", "distance", kept.alias("kept"))
