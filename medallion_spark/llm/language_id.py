"""Language identification by hierarchical discrimination.

A text is first assigned to a language family, then linear support vector machines, one
per pair of related languages, decide between the languages of that family.  Both levels
look at the frequencies of byte triples in the whole text.  The machines are fitted on a
bounded sample of labelled documents; every document is then classified where it lies,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from medallion_spark.llm.text import in_chunks, unused

#: Related languages by ISO 639-1 code.  A language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "ky", "tr", "tk", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
#: Labelled documents per language that the machines are fitted on, at most.
SAMPLE_PER_LANGUAGE = 400
#: Parts in which a language's documents are ranked before the best of all parts are, so no task
#: sorts a frequent language.
SALTS = 16
UNDETERMINED = "und"

_BUCKETS = 4096


def features(texts: list[bytes]) -> np.ndarray:
    """One unit vector per text: square roots of its hashed byte-triple frequencies."""
    out = np.zeros((len(texts), _BUCKETS), np.float32)
    for row, text in enumerate(texts):
        chars = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
        if len(chars) > 2:
            triples = (chars[:-2] << np.uint32(16) | chars[1:-1] << np.uint32(8) | chars[2:]) * np.uint32(2654435761)
            out[row] = np.sqrt(np.bincount(triples >> np.uint32(20), minlength=_BUCKETS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss, fitted
    by accelerated gradient steps; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        moved = ahead - (penalty * ahead - 2 * x.T @ (share * y * slack)) / (4 + penalty)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


class Discriminator:
    """Chooses among classes by one machine per pair of them."""

    def __init__(self, x: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        picked = [np.isin(labels, [self.classes[a], self.classes[b]]) for a, b in self.pairs]
        machines = [fit_machine(x[p], labels[p] == self.classes[a]) for p, (a, _) in zip(picked, self.pairs)]
        self.weights = np.array(machines, np.float32).reshape(len(machines), x.shape[1] + 1)

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per row the class that wins most pairs (by margin among equals) and a confidence
        from 0 to 1: that of its closest pair."""
        votes = np.zeros((len(x), len(self.classes)))
        closest = np.full((len(x), len(self.classes)), np.inf)
        for machine, (a, b) in zip(self.weights, self.pairs):
            margin = x @ machine[:-1] + machine[-1]
            for own, value in ((a, margin), (b, -margin)):
                votes[:, own] += (value > 0) + 0.4 * np.tanh(value) / len(self.pairs)
                closest[:, own] = np.minimum(closest[:, own], value)
        best = votes.argmax(axis=1)
        margin = closest[np.arange(len(x)), best]
        return best, 1 / (1 + np.exp(-4 * np.clip(margin, -10, 10)))


class LanguageModel:
    def __init__(self, x: np.ndarray, languages: list[str]):
        family = {code: name for name, codes in FAMILIES.items() for code in codes}
        labels = np.array(languages, dtype=object)
        groups = np.array([family.get(code, code) for code in languages], dtype=object)
        self.families = Discriminator(x, groups)
        self.within = [Discriminator(x[groups == g], labels[groups == g]) for g in self.families.classes]

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        x = features(texts)
        family, score = self.families.choose(x)
        languages = np.empty(len(texts), dtype=object)
        for number, member in enumerate(self.within):
            rows = np.flatnonzero(family == number)
            if len(rows):
                found, sure = member.choose(x[rows])
                languages[rows] = np.array(member.classes, dtype=object)[found]
                score[rows] *= sure
        return languages.tolist(), score


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fits on at most ``per_language`` documents of each ``lang``, picked by a hash of their
    id.  Rows without text or language are left out; None if no row is left."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    picked = usable.select("doc_id", "lang", (F.spark_partition_id() % SALTS).alias("_salt"))
    for key in (["lang", "_salt"], ["lang"]):
        order = Window.partitionBy(*key).orderBy(F.xxhash64("doc_id"), "doc_id")
        picked = picked.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_language)
    picked = picked.select("doc_id").distinct()
    rows = usable.join(F.broadcast(picked), "doc_id").select("lang", F.col("text").cast("binary"), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [features([t.as_py()]).tobytes() for t in batch.column(1)]
            yield pa.record_batch([batch.column(2), batch.column(0), pa.array(vectors, pa.binary())],
                                  names=["doc_id", "lang", "vector"])

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, lang string, vector binary"
    sample = rows.mapInArrow(run, schema).toArrow().sort_by([("lang", "ascending"), ("doc_id", "ascending")])
    if not sample.num_rows:
        return None
    vectors = np.frombuffer(b"".join(sample["vector"].to_pylist()), np.float32).reshape(-1, _BUCKETS)
    return LanguageModel(vectors, sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``lang_score`` (0 to 1) added or replaced.

    Only the text is looked at.  A null text and a text without any letter are ``und``
    with score 0, as is everything if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def run(texts: pa.Array) -> pa.Array:
        languages, scores = [], []
        for chunk in in_chunks((t.as_py() or b"",) for t in texts):
            for start in range(0, len(chunk), 1000):
                found, sure = shared.value.predict([t for t, in chunk[start:start + 1000]])
                languages += found
                scores.append(sure)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores or [[]]))],
                                          ["lang", "score"])

    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)})
    letters, best = unused(docs, "_letters", "_found")
    found = docs.withColumns({letters: F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
                              best: run(F.col("text").cast("binary"))})
    return found.withColumns({
        "lang_pred": F.when(F.col(letters), F.col(f"{best}.lang")).otherwise(UNDETERMINED),
        "lang_score": F.when(F.col(letters), F.col(f"{best}.score")).otherwise(0.0)}).drop(letters, best)
