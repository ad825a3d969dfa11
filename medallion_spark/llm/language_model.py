"""Language-model scoring by context-tree weighting, next to a unigram word model.

The byte model predicts each byte of a text from up to six bytes before it, as eight
yes-or-no decisions.  Every decision has a tree of contexts: its root knows nothing of the
text so far, and each further level knows one byte more.  Each context holds a
Krichevsky-Trofimov estimate from its counts, and context-tree weighting mixes those of all
depths in proportion to how well they would have coded the training texts.  A context that
training never saw for a decision has no say in it.

Training counts every sequence of seven bytes in Spark; the counts of all shorter contexts
follow from these.  Weights grow from the longest contexts to the root: tasks weigh contexts
of three bytes and more, each for its own ones, and the driver the rest, whose number is
bounded.  The most frequent sequences and words, a fixed number, travel to the tasks; all
others meet their estimates or counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.llm.text import in_chunks
from medallion_spark.session import checkpoint_root

#: Bytes of the longest context.
CONTEXT_BYTES = 6
SMOOTHING = 0.1
#: Words whose counts are sent to every task: about 20 MB.
FREQUENT_WORDS = 200_000
#: Byte sequences whose estimates are sent to every task, at most: 48 MB, and 128 MB once unpacked.
FREQUENT_SEQUENCES = 4_000_000

#: Ends every text.  The byte never occurs in UTF-8; six of them precede the first byte.
_STOP = b"\xff"
#: An odd factor, so that multiplying by it modulo 2^56 keeps different sequences different.
_SPREAD = np.uint64(0x9E3779B97F4A7D)
#: The end of a text among the words; it cannot be a word.
_END = b"\n"


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Log of the gamma function for positive numbers, by Stirling's series shifted up by 6."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(product)


class _Rising:
    """Log of start * (start + 1) * ... with n factors."""

    def __init__(self, start: float, size: int = 1 << 12):
        self.start, self.known = start, np.cumsum(np.log(np.concatenate(([1.0], start + np.arange(size - 1)))))

    def __call__(self, n: np.ndarray) -> np.ndarray:
        out = self.known[np.minimum(n, len(self.known) - 1).astype(np.int64)]
        large = np.flatnonzero(n >= len(self.known))
        out[large] = _log_gamma(n[large] + self.start) - _log_gamma(np.array(self.start))
        return out


_HALVES, _WHOLES = _Rising(0.5), _Rising(1.0)


def _log_kt(total: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to the counted decisions."""
    return _HALVES(ones) + _HALVES(total - ones) - _WHOLES(total)


def _weigh(total: np.ndarray, ones: np.ndarray, longer: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each context: the log probability of its decisions mixed over all depths from here,
    the weight of its own estimate, and that estimate of a one.

    ``longer`` is the sum of the first of these over the contexts one byte longer.
    """
    own, estimate = _log_kt(total, ones), (ones + 0.5) / (total + 1)
    if longer is None:
        return own, np.ones(len(own)), estimate
    coded = np.logaddexp(own, longer) - np.log(2)
    return coded, np.exp(own - coded) / 2, estimate


def _shorter(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys without the earliest byte of their context, each once, and where each key's is.
    The last byte of a key is not part of the context."""
    return np.unique(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255), return_inverse=True)


def long_contexts(codes: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Weighs contexts of three bytes and more, one decision of the byte after another.

    ``codes`` are sequences, with all counted ones that share their latest three context bytes;
    ``wanted`` are places in it.  Yields for each decision the contexts of three bytes, cut to
    two, with the decision as last byte; their log probabilities, decisions and ones; and for
    each wanted sequence the same key and the mixed probability of a one, NaN where no context
    is known.
    """
    pairs, up = np.unique(codes, return_inverse=True)
    levels, places = [(pairs, np.bincount(up, counts, len(pairs)), up)], [up[wanted]]
    for _ in range(CONTEXT_BYTES - 3):
        n = levels[-1][1]
        pairs, up = _shorter(pairs)
        levels.append((pairs, np.bincount(up, n, len(pairs)), up))
        places.append(up[places[-1]])
    for bit in range(8):
        rest, longer, guess = np.uint64(8 - bit), None, np.full(len(wanted), np.nan)
        for (pairs, n, up), place in zip(levels, places):
            nodes = pairs >> rest
            starts = np.diff(nodes, prepend=~nodes[:1]) != 0
            first, owner = np.flatnonzero(starts), np.cumsum(starts) - 1
            if longer is not None:
                longer = np.bincount(owner[up[before]], coded, len(first))
            total = np.add.reduceat(n, first)
            ones = np.add.reduceat(n * (pairs >> rest - np.uint64(1) & np.uint64(1)), first)
            coded, weight, estimate = _weigh(total, ones, longer)
            longer, before, node = coded, first, owner[place]
            mixed = np.where(np.isnan(guess), estimate[node], weight[node] * estimate[node] + (1 - weight[node]) * guess)
            guess = np.where(total[node] > 0, mixed, guess)
        decision = lambda pair: np.uint64(1 << bit) | (pair & np.uint64(255)) >> rest
        yield (pairs[first] >> np.uint64(16) << np.uint64(8) | decision(pairs[first]), coded, total, ones,
               codes[wanted] >> np.uint64(40) << np.uint64(8) | decision(codes[wanted]), guess)


@dataclass
class ShortContexts:
    """Mixes estimates of up to two context bytes with what longer contexts say."""

    keys: np.ndarray
    #: What shorter contexts and the own one add to the probability of a one.
    added: np.ndarray
    #: The weight left for longer contexts.
    left: np.ndarray
    #: The own estimate, which takes that weight if no longer context is known.
    estimate: np.ndarray
    #: Probabilities where two bytes of context are not known, by the latest byte and decision.
    ends: np.ndarray

    @classmethod
    def weigh(cls, keys: np.ndarray, longer: np.ndarray, total: np.ndarray, ones: np.ndarray) -> ShortContexts:
        """From the sums over ``long_contexts`` by key, in rising order."""
        levels = []
        for _ in range(3):
            coded, weight, estimate = _weigh(total, ones, longer)
            shorter, up = _shorter(keys)
            levels.append((keys, up, weight, estimate))
            keys, (longer, total, ones) = shorter, (np.bincount(up, x, len(shorter)) for x in (coded, total, ones))
        ends, added, left = np.full((256, 256), 0.5), np.zeros(len(keys)), np.ones(len(keys))
        for depth, (keys, up, weight, estimate) in enumerate(reversed(levels)):
            if depth == 0:
                up = np.arange(len(keys))
                ends[:, keys.astype(np.int64)] = estimate
            elif depth == 1:
                ends.ravel()[keys.astype(np.int64)] = added[up] + left[up] * estimate
            added, left = added[up] + left[up] * weight * estimate, left[up] * (1 - weight)
        return cls(keys, *(x.astype(np.float32) for x in (added, left, estimate, ends.ravel())))

    def chance(self, keys: np.ndarray, guess: np.ndarray) -> np.ndarray:
        """Probability of a one for each key, given that of the longer contexts."""
        out = self.ends[(keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)).astype(np.int64)].astype(float)
        place = np.searchsorted(self.keys, keys)
        known = np.flatnonzero(np.append(self.keys, np.uint64(0))[place] == keys)
        place, guess = place[known], guess[known]
        out[known] = self.added[place] + self.left[place] * np.where(np.isnan(guess), self.estimate[place], guess)
        return out


def _sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends after its context, and where each text starts.

    A sequence is one number: the context from the latest byte to the earliest, then the byte.
    """
    stops = _STOP * CONTEXT_BYTES
    joined = np.frombuffer(stops + b"".join(t + stops for t in texts), np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    gap = CONTEXT_BYTES - 1
    size = len(joined) - CONTEXT_BYTES
    codes = joined[CONTEXT_BYTES:].astype(np.uint64)
    for back in range(1, CONTEXT_BYTES + 1):
        start = CONTEXT_BYTES - back
        codes |= joined[start:start + size].astype(np.uint64) << np.uint64(8 * (CONTEXT_BYTES + 1 - back))
    inside = np.ones(size, bool)
    ends = np.cumsum(sizes + gap)
    for step in range(1, gap + 1):
        inside[ends - step] = False
    return codes[inside], np.concatenate(([0], np.cumsum(sizes)[:-1]))


def estimates(codes: np.ndarray, counts: np.ndarray, wanted: np.ndarray, short: ShortContexts) -> np.ndarray:
    """log10 probability of the last byte of each wanted sequence after its context."""
    logs = np.zeros(len(wanted))
    for bit, (*_, keys, guess) in enumerate(long_contexts(codes, counts, wanted)):
        one = short.chance(keys, guess)
        logs += np.log10(np.where(codes[wanted] >> np.uint64(7 - bit) & np.uint64(1), one, 1 - one))
    return logs


class FrequentSequences:
    """Estimates by sequence.  Every sequence has one place; the most frequent one keeps it."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray, values: np.ndarray):
        order = np.argsort(counts, kind="stable")
        self.listed = codes[order].astype(np.uint64), values[order].astype(np.float32)

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Built where it is used: small inputs send little."""
        (codes, values), checks = self.listed, np.zeros(1 << 24, np.uint32)
        estimates = np.full(1 << 24, np.nan, np.float32)
        place, check = self._place(codes)
        checks[place], estimates[place] = check, values
        return checks, estimates

    @staticmethod
    def _place(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spread = codes * _SPREAD & np.uint64((1 << 56) - 1)
        return spread >> np.uint64(32), spread.astype(np.uint32)

    def get(self, codes: np.ndarray) -> np.ndarray:
        """The estimate of each sequence, NaN where there is none."""
        checks, estimates = self.table
        place, check = self._place(codes)
        return np.where(checks[place] == check, estimates[place], np.float32(np.nan))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.lit(None).cast("bigint"), F.coalesce("text", F.lit("")).cast("binary"))


def _chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[list[tuple[int, bytes]]]:
    return in_chunks(((i, t.as_py().lower()) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1))), limit)


def sequence_counts(docs: DataFrame) -> DataFrame:
    """How often each byte follows each context of six bytes in the lower-cased texts."""
    def run(batches):
        for chunk in _chunks(batches, 1 << 23):
            found, n = np.unique(_sequences([t for _, t in chunk])[0], return_counts=True)
            for start in range(0, len(found), 1 << 17):
                part = slice(start, start + (1 << 17))
                yield pa.record_batch([pa.array(found[part].astype(np.int64)), pa.array(n[part])], names=["code", "n"])

    return _texts(docs).mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n"))


def by_context(counts: DataFrame) -> DataFrame:
    """Sequences in order, all with the same latest three context bytes in one partition."""
    return counts.select("code", "n").repartition(F.shiftright("code", 32)).sortWithinPartitions("code")


def _whole_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sequences and counts in parts that never divide three latest context bytes."""
    codes, n, limit = [], [], 1 << 19
    for batch in batches:
        codes.append(batch.column(0).to_numpy().astype(np.uint64))
        n.append(batch.column(1).to_numpy())
        if sum(map(len, codes)) > limit:
            all_codes, all_n = np.concatenate(codes), np.concatenate(n)
            whole = np.searchsorted(all_codes, all_codes[-1] >> np.uint64(32) << np.uint64(32))  # the last may go on
            if whole:
                yield all_codes[:whole], all_n[:whole]
            codes, n = [all_codes[whole:]], [all_n[whole:]]
            limit = len(codes[0]) + (1 << 19)
    if sum(map(len, codes)):
        yield np.concatenate(codes), np.concatenate(n)


def short_contexts(counts: DataFrame) -> ShortContexts:
    """Weighs all contexts of sequences dealt ``by_context``; returns those of up to two bytes."""
    def run(batches):
        for codes, n in _whole_contexts(batches):
            for keys, *sums, _, _ in long_contexts(codes, n, np.zeros(0, np.int64)):
                found, place = np.unique(keys, return_inverse=True)
                yield pa.record_batch([pa.array(found.astype(np.int32)), *(pa.array(np.bincount(place, x)) for x in sums)],
                                      names=["key", "coded", "total", "ones"])

    sums = counts.mapInArrow(run, "key int, coded double, total double, ones double").groupBy("key").agg(
        *[F.sum(c).alias(c) for c in ("coded", "total", "ones")]).toArrow().sort_by("key")
    keys, *values = (c.to_numpy() for c in sums.columns)
    return ShortContexts.weigh(keys.astype(np.uint64), *values)


def sequence_estimates(counts: DataFrame, short: Broadcast, least: int | None = None) -> DataFrame:
    """The ``value`` of ``estimates`` for sequences counted ``least`` times or more, and for those
    listed with count 0, next to their counted row if they have one.  The sequences are dealt
    ``by_context``."""
    def run(batches):
        for codes, n in _whole_contexts(batches):
            wanted = np.flatnonzero((n == 0) | (n >= least) if least else n == 0)
            if len(wanted):
                values = estimates(codes, n, wanted, short.value).astype(np.float32)
                for start in range(0, len(wanted), 1 << 17):
                    part = wanted[start:start + (1 << 17)]
                    yield pa.record_batch([pa.array(codes[part].astype(np.int64)), pa.array(n[part]),
                                           pa.array(values[start:start + (1 << 17)])], names=["code", "n", "value"])

    return counts.mapInArrow(run, "code bigint, n bigint, value float")


def _least_count(counts: DataFrame, limit: int) -> int:
    """The lowest count that at most ``limit`` rows reach."""
    least, rows = None, 0
    for n, size in sorted(counts.groupBy("n").count().collect(), reverse=True):
        rows += size
        if rows > limit:
            return least or n + 1
        least = n
    return least or 1


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each lower-cased word occurs, and once per text its end."""
    def run(batches):
        counts: Counter = Counter()

        def flush():
            batch = pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
                                    names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(1):
                counts.update(text.as_py().lower().split())
                counts[_END] += 1
                if len(counts) > 400_000:
                    yield flush()
        yield flush()

    return _texts(docs).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every text of ``docs`` under models learnt from the texts of ``training``.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under the smoothed
    unigram model), ``score`` (log10 probability under the byte model) and
    ``bits_per_byte``, its code length over the bytes of the text and its end.  A null text
    counts as empty.  Without training texts every byte gets probability 1/256.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    vocabulary = word_counts(training).checkpoint()
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = float(np.log10(total + SMOOTHING * (distinct + 1)))
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    logs = np.log10(frequent["n"].to_numpy() + SMOOTHING).tolist()
    frequent = spark.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), logs)))
    counted = by_context(sequence_counts(training)).checkpoint()
    short = spark.sparkContext.broadcast(short_contexts(counted))
    common = sequence_estimates(counted, short, _least_count(counted, FREQUENT_SEQUENCES)).toArrow()
    table = spark.sparkContext.broadcast(FrequentSequences(*(common[c].to_numpy() for c in ("code", "n", "value"))))
    del common

    def run(batches):
        known, sequences = frequent.value, table.value
        for chunk in _chunks(batches, 1 << 20):
            texts = [t for _, t in chunk]
            codes, starts = _sequences(texts)
            logs = sequences.get(codes).astype(float)
            missing = np.flatnonzero(np.isnan(logs))
            logs[missing] = 0
            offsets = np.append(np.searchsorted(missing, starts), len(missing)).astype(np.int32)
            unseen = pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes[missing].astype(np.int64)))
            tokens, found, rest, base = [], [], [], []
            for text in texts:
                words = [*text.split(), _END]
                values = list(map(known.get, words))
                base.append(sum(filter(None, values)))
                rest.append([w for w, v in zip(words, values) if v is None])
                tokens.append(len(words))
                found.append(len(words) - len(rest[-1]))
            yield pa.record_batch([
                pa.array([i for i, _ in chunk], pa.int64()), pa.array([len(t) + 1 for t in texts], pa.int64()),
                pa.array(tokens, pa.int64()), pa.array(found, pa.int64()), pa.array(base, pa.float64()),
                pa.array(rest, pa.list_(pa.binary())), unseen, pa.array(np.add.reduceat(logs, starts))],
                names=["doc_id", "size", "n_tokens", "found", "base", "rest", "codes", "common_score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary"))
    scored = rows.mapInArrow(run, "doc_id bigint, size bigint, n_tokens bigint, found bigint, base double, "
                                  "rest array<binary>, codes array<bigint>, common_score double")
    scored = scored.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = (scored.select("row", F.explode("rest").alias("word")).join(vocabulary, "word", "left").groupBy("row")
            .agg(F.count("n").alias("rare_known"),
                 F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base")))
    open_codes = scored.select("row", F.explode("codes").alias("code"))
    needed = open_codes.select("code", F.lit(0).cast("bigint").alias("n")).distinct()
    values = sequence_estimates(by_context(counted.unionAll(needed)), short)
    rare_bytes = (open_codes.join(values, "code").groupBy("row")
                  .agg(F.sum(F.col("value").cast("double")).alias("rare_score")))
    scored = scored.join(rare_bytes, "row", "left").withColumn(
        "score", F.col("common_score") + F.coalesce("rare_score", F.lit(0.0)))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("found") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"), "score",
        (-F.col("score") * float(np.log2(10)) / F.col("size")).alias("bits_per_byte"))
