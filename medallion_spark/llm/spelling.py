"""Groups rare spellings of a word under its frequent one.

Two words are near if they differ by one inserted, deleted or replaced letter.  Instead of
comparing words, every word generates its edits: each letter left out, each letter replaced
by a later one.  The other edits are found from the other word.  Hardly any edit is a word,
so each is first looked up in Bloom filters that every task holds, one set for each word
length.  What passes meets the vocabulary in an exact join, which removes the false ones.

The filters have about 16 bits a word up to ``FILTER_BYTES`` in all.  A larger vocabulary
shares that space: more false edits then reach the join, and the result stays the same.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.session import checkpoint_root, scratch_dir

LETTERS = "a-zÀ-ÿ"
FILTER_BYTES = 32 << 20
#: A block has so many slots of 64 bits; a word sets up to four bits of one slot.
_SLOTS = 4096
_WORDS_A_SLOT = 4
#: Words of this length and above share one set of blocks.
_LONGEST = 64
_COUNTED = 1 << 18
_BASE = 0x5851F42D4C957F2D
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))


def word_counts(docs: DataFrame, shortest: int = 6, least: int = 5, text: str = "text") -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters, with A-Z lower-cased, that has at
    least ``shortest`` letters and occurs ``least`` times.  A null text has no words.  Tasks
    add up the occurrences they see before any shuffle."""
    pattern = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def batch(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for texts in batches:
            for raw in texts[0]:
                counts.update(pattern.findall(raw.as_py().lower().decode()))
                if len(counts) > _COUNTED:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    rows = docs.select(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Words of equal length with their code points and the powers that weigh them in a hash."""
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    for length, same in groups.items():
        codes = np.frombuffer("".join(same).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)
        powers = np.full(length, _BASE, np.uint64)
        powers[:1] = 1
        yield same, codes, np.cumprod(powers)


def _place(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block of each hash, its slot there and its bits in the slot."""
    h = _mix(hashes)
    bits, one = _mix(h), np.uint64(1)
    mask = np.zeros(h.shape, np.uint64)
    for shift in (0, 6, 12, 18):
        mask |= one << (bits >> np.uint64(shift) & np.uint64(63))
    return h % np.uint64(blocks), (h >> np.uint64(40)) % np.uint64(_SLOTS), mask


class LengthFilters:
    """Blocked Bloom filters, one set of blocks for each word length."""

    def __init__(self, blocks: dict[int, int]):
        self.blocks = blocks
        self.slots = {length: np.zeros(n * _SLOTS, np.uint64) for length, n in blocks.items()}

    def may_have(self, hashes: np.ndarray, length: int) -> np.ndarray:
        length = min(length, _LONGEST)
        if length not in self.slots:
            return np.zeros(hashes.shape, bool)
        block, slot, mask = _place(hashes, self.blocks[length])
        return self.slots[length][block * np.uint64(_SLOTS) + slot] & mask == mask


def build_filters(words: DataFrame, most_bytes: int = FILTER_BYTES) -> LengthFilters:
    """Filters over the column ``word``.  Each block is made in a task of its own from a
    bounded share of the words; the driver gathers the blocks, ``most_bytes`` or one block
    for each length at most."""
    length = F.least(F.length("word"), F.lit(_LONGEST))
    sizes = {r["length"]: r["n"] for r in words.groupBy(length.alias("length")).agg(F.count("*").alias("n")).collect()}
    room = max(1, most_bytes // (8 * _SLOTS))
    wanted = {k: -(-n // (_SLOTS * _WORDS_A_SLOT)) for k, n in sizes.items()}
    excess = max(1.0, sum(wanted.values()) / room)
    filters = LengthFilters({k: max(1, int(n / excess)) for k, n in wanted.items()})
    blocks = filters.blocks

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, codes, powers in _by_length(batch[0].to_pylist()):
                size = min(len(same[0]), _LONGEST)
                block, slot, mask = _place((codes * powers).sum(axis=1, dtype=np.uint64), blocks[size])
                yield pa.record_batch([pa.array(np.full(len(same), size, np.int32)), pa.array(block.astype(np.int32)),
                                       pa.array(slot.astype(np.int32)), pa.array(mask.view(np.int64))],
                                      ["length", "block", "slot", "mask"])

    # Words that share a slot combine before the shuffle, so no block receives more than its slots from a task.
    slots = (words.select("word").mapInArrow(place, "length int, block int, slot int, mask bigint")
             .groupBy("length", "block", "slot").agg(F.bit_or("mask").alias("mask")))

    def gather(rows: pa.Table) -> pa.Table:
        full = np.zeros(_SLOTS, np.uint64)
        full[rows["slot"].to_numpy()] = rows["mask"].to_numpy().view(np.uint64)
        return pa.table([rows["length"][:1], rows["block"][:1], pa.array([full.tobytes()], pa.binary())],
                        ["length", "block", "slots"])

    for row in slots.groupBy("length", "block").applyInArrow(gather, "length int, block int, slots binary").toLocalIterator():
        start = row["block"] * _SLOTS
        filters.slots[row["length"]][start:start + _SLOTS] = np.frombuffer(row["slots"], np.uint64)
    return filters


def _edits(words: list[str], letters: np.ndarray, filters: LengthFilters) -> Iterator[tuple[str, str]]:
    """Each word with those of its edits that may be words."""
    for same, codes, powers in _by_length(words):
        length = codes.shape[1]
        sums = np.cumsum(codes * powers, axis=1, dtype=np.uint64)
        whole = sums[:, -1:]
        shorter = sums - codes * powers + (whole - sums) * _BACK
        # Leaving out either of two equal letters gives the same word.
        fresh = np.ones(codes.shape, bool)
        fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
        for row, i in np.argwhere(filters.may_have(shorter, length - 1) & fresh):
            yield same[row], same[row][:i] + same[row][i + 1:]
        for letter in letters:
            replaced = whole + (letter - codes) * powers
            for row, i in np.argwhere(filters.may_have(replaced, length) & (codes < letter)):
                yield same[row], same[row][:i] + chr(letter) + same[row][i + 1:]


def near_words(words: DataFrame, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every ordered pair of near words in ``words``,
    a table of distinct ``word`` with ``n``."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).distinct().collect()
    codes = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint64)
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words, most_bytes))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = dict(zip(batch[0].to_pylist(), batch[1].to_pylist()))
            found = list(_edits(list(counts), codes, filters.value))
            yield pa.record_batch([pa.array([w for w, _ in found], pa.string()), pa.array([counts[w] for w, _ in found], pa.int64()),
                                   pa.array([e for _, e in found], pa.string())], ["word", "n", "near"])

    # A fixed number of tasks: the rows are small, but each of them makes hundreds of edits.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = words.select("word", "n").repartition(tasks, "word")
    edits = spread.mapInArrow(probe, "word string, n bigint, near string")
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct(F.col("word"), F.col("near"), F.col("near_n")),
                   F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that following ``form`` from it leads to.  Every
    round doubles the steps taken; a form is more frequent than its word, so none leads back."""
    checkpoint_root(forms.sparkSession)
    state = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = state.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                          F.col("next").isNotNull().alias("moved")).checkpoint()
        state = further.select("word", "root")
        if not further.where("moved").take(1):
            return state


def group_spellings(words: DataFrame, times: int = 5, most_bytes: int = FILTER_BYTES) -> DataFrame:
    """For each row of ``words`` (distinct ``word``, its number of occurrences ``n``): ``form``,
    the most frequent near word if it occurs at least ``times`` (2 or more) as often, else
    null; ``root``, where following forms ends, the word itself without one; ``n``; ``n_near``,
    the number of near words; ``form_n``.  Of equally frequent near words the first in code
    point order counts."""
    if times < 2:
        raise ValueError("a form has to be more frequent than its word")
    folder = scratch_dir(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{folder}/words")
    known = words.sparkSession.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = near_words(known, most_bytes).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= times * F.col("n")
    (known.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n")).write.parquet(f"{folder}/forms"))
    forms = words.sparkSession.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                   "form_n")
