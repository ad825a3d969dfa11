"""Near duplicates by SimHash, found through deletion-variant signatures.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all word
shingles.  Two fingerprints that differ in at most 4 bits differ in at most one bit of
at least one of three segments.  The index therefore holds, for every segment and every
bit of it, the segment with that bit masked out: 64 keys per distinct fingerprint, and
any linked pair shares one of them.  Rows meet by key equality, and inside a key every
candidate is verified on all 64 bits.

A key does not emit all its pairs.  It emits a spanning forest of its links, which keeps
every connection and grows with the number of fingerprints, not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from medallion_spark.llm.components import components
from medallion_spark.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(raw: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text as an unsigned number; a text without words has 0."""
    words = raw.lower().split()
    if not words:
        return 0
    text = b" ".join(words)
    if len(words) <= shingle_words:
        shingles = [text]
    else:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        starts = np.concatenate(([0], ends))[: len(words) - shingle_words + 1]
        cuts = map(slice, starts.tolist(), (ends[shingle_words - 1:] - 1).tolist())
        shingles = map(text.__getitem__, cuts)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part:part + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed bigint; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.array(prints, np.uint64).view(np.int64))],
                                  names=["doc_id", "bits"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, bits bigint")


def _segments(max_bits: int) -> list[range]:
    """The fewest segments of which one differs by at most one bit."""
    count = max_bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def spanning_links(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For fingerprints of one key: positions of members and of the first member of their
    component, found breadth first; only members not yet reached are compared."""
    rest, members, roots = np.arange(len(bits)), [], []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):
            near = np.bitwise_count(bits[rest] ^ bits[reached.pop()]) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                reached.extend(found)
                members.append(found)
                roots.append(np.full(len(found), root))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *members]), np.concatenate([empty, *roots])


#: Keys with up to this many fingerprints are compared all at once, by distance in the sorted rows.
_SMALL_KEY = 6


def _link_sorted(keys: np.ndarray, bits: np.ndarray, ids: np.ndarray, max_bits: int):
    """Links among rows sorted by key, all rows of a key present."""
    edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    sizes = np.diff(edges)
    small = np.repeat(sizes <= _SMALL_KEY, sizes)
    for gap in range(1, _SMALL_KEY):
        hit = (keys[gap:] == keys[:-gap]) & small[gap:]
        hit = np.flatnonzero(hit)
        hit = hit[np.bitwise_count(bits[hit] ^ bits[hit + gap]) <= max_bits]
        yield ids[hit], ids[hit + gap]
    for k in np.flatnonzero(sizes > _SMALL_KEY):
        part = slice(edges[k], edges[k + 1])
        order = np.argsort(ids[part])
        members, roots = spanning_links(bits[part][order], max_bits)
        yield ids[part][order][roots], ids[part][order][members]


def links(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints at most ``max_bits`` apart.

    ``classes`` has distinct fingerprints ``bits`` and their number ``id``.
    """
    keys = []
    for number, segment in enumerate(_segments(max_bits)):
        mask = (1 << len(segment)) - 1
        part = F.shiftrightunsigned("bits", segment.start).bitwiseAND(F.lit(mask).cast("bigint"))
        for bit in range(len(segment)):
            tag = F.lit((segment.start + bit) << 56)
            keys.append(part.bitwiseAND(F.lit(mask & ~(1 << bit)).cast("bigint")).bitwiseOR(tag))
    index = classes.select(F.explode(F.array(*keys)).alias("key"), "bits", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(parts):
            keys, bits, ids = (np.concatenate(x) for x in zip(*parts))
            for a, b in _link_sorted(keys, bits.view(np.uint64), ids, max_bits):
                if len(a):
                    yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
            last = int(np.searchsorted(rows[0], rows[0][-1]))  # the last key may go on in the next batch
            if last or (held and held[-1][0][-1] != rows[0][0]):
                yield from linked([*held, tuple(x[:last] for x in rows)])
                held = []
            held.append(tuple(x[last:] for x in rows))
        if held:
            yield from linked(held)

    return index.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a bigint, b bigint").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``, the smallest id
    reachable over links of at most ``max_bits`` differing bits.

    Null and empty texts have fingerprint 0 and are linked like any other.  Rows without
    an id take the component of their fingerprint; it is null if no document in it has
    an id.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    classes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")).checkpoint()
    roots = components(links(classes, max_bits))
    named = classes.join(roots, classes.id == roots.node, "left").select(
        "bits", F.coalesce("root", "id").alias("component_id"))
    return prints.join(named, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest
    id; rows without an id stay, as nothing tells them apart."""
    dropped = near_duplicates(docs, shingle_words, max_bits).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
