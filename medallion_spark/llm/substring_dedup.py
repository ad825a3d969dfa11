"""Substring duplicates: cut word passages that an earlier document already has.

Every window of 13 words gets a Rabin-Karp hash.  Spark deals the hashes out by range, so
one task sees all occurrences of a window and finds the smallest document id among them;
occurrences in later documents are repeats.  Per document, overlapping repeated windows
merge into maximal intervals, which are removed.

Windows outnumber documents by hundreds to one, so tasks ship them as sorted, packed
columns (one row per map task and hash range) instead of one row per window.  No document
or window is skipped; a window that most documents share adds one hash range entry per
occurrence, next to the hundreds of other windows of the same documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.llm.text import covered, in_chunks, unused, window_hashes, word_hashes

WINDOW_WORDS = 13

#: Windows that a map task gathers before it ships them.
_SHIPMENT = 3_000_000


def _pack(values: np.ndarray) -> bytes:
    """Bytes of the values by significance, so that the equal high bytes compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpack(packed: list[bytes], kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in packed]
    return np.ascontiguousarray(np.concatenate(parts)).view(kind).ravel()


def _shipments(batches: Iterator[pa.RecordBatch], width: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Hash, document and position of every window, sorted by hash and cut into ranges."""
    def ship(held):
        hashes, ids, places = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(hashes)
        hashes, ids, places = hashes[order], ids[order], places[order]
        step = (1 << 64) // ranges + 1
        cuts = np.searchsorted(hashes, np.array([i * step for i in range(1, ranges)], np.uint64))
        cuts = np.concatenate(([0], cuts, [len(hashes)]))
        full = np.flatnonzero(np.diff(cuts))
        pack = lambda x: pa.array([_pack(x[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())
        return pa.record_batch([pa.array(full.astype(np.int32)), pack(hashes), pack(ids), pack(places)],
                               names=["part", "hashes", "ids", "places"])

    rows = ((i, t.as_py()) for b in batches for i, t in zip(b.column(0).to_pylist(), b.column(1)))
    held, size = [], 0
    for chunk in in_chunks(rows):
        words, counts = word_hashes([t for _, t in chunk])
        hashes, starts = window_hashes(words, counts, width)
        if not len(hashes):
            continue
        row = np.repeat(np.arange(len(chunk)), counts)[starts]
        first = np.cumsum(counts) - counts
        ids = np.array([i for i, _ in chunk], np.int64)
        held.append((hashes, ids[row], (starts - first[row]).astype(np.int32)))
        size += len(hashes)
        if size >= _SHIPMENT:
            yield ship(held)
            held, size = [], 0
    if held:
        yield ship(held)


def _received(batches: Iterator[pa.RecordBatch], names: list[str]) -> list[list[bytes]]:
    packed: list[list[bytes]] = [[] for _ in names]
    for batch in batches:
        for column, name in zip(packed, names):
            column.extend(batch.column(name).to_pylist())
    return packed


def _repeats(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Windows of one hash range that also start in a document with a smaller id, packed
    by groups of documents."""
    packed = _received(batches, ["hashes", "ids", "places"])
    if not packed[0]:
        return
    hashes = _unpack(packed[0], np.uint64)
    order = np.argsort(hashes)
    hashes = hashes[order]
    ids, places = _unpack(packed[1], np.int64)[order], _unpack(packed[2], np.int32)[order]
    packed.clear()
    first = np.concatenate(([0], np.flatnonzero(hashes[1:] != hashes[:-1]) + 1))
    least = np.repeat(np.minimum.reduceat(ids, first), np.diff(np.concatenate((first, [len(ids)]))))
    later = ids > least
    ids, places = ids[later], places[later]
    group = (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(groups)
    order = np.lexsort((ids, group))
    ids, places = ids[order], places[order]
    cuts = np.searchsorted(group[order], np.arange(groups + 1, dtype=np.uint64))
    full = np.flatnonzero(np.diff(cuts))
    pack = lambda x: pa.array([_pack(x[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())
    yield pa.record_batch([pa.array(full.astype(np.int32)), pack(ids), pack(places)], names=["part", "ids", "places"])


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document of a group, with the places of all its repeated windows."""
    packed = _received(batches, ["ids", "places"])
    if not packed[0]:
        return
    ids, places = _unpack(packed[0], np.int64), _unpack(packed[1], np.int32)
    order = np.lexsort((places, ids))
    ids, places = ids[order], places[order]
    edges = np.concatenate(([0], np.flatnonzero(ids[1:] != ids[:-1]) + 1, [len(ids)]))
    for a in range(0, len(edges) - 1, 10_000):
        some = edges[a:a + 10_001]
        lists = pa.ListArray.from_arrays(pa.array((some - some[0]).astype(np.int32)), pa.array(places[some[0]:some[-1]]))
        yield pa.record_batch([pa.array(ids[some[:-1]]), lists], names=["doc_id", "starts"])


def repeated_windows(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per document with repeats: ``doc_id`` and ``starts``, the word positions at which a
    window begins that also begins in a document with a smaller id."""
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    shipped = rows.mapInArrow(lambda it: _shipments(it, width, ranges),
                              "part int, hashes binary, ids binary, places binary")
    found = shipped.repartitionById(ranges, F.col("part")).mapInArrow(
        lambda it: _repeats(it, ranges), "part int, ids binary, places binary")
    return found.repartitionById(ranges, F.col("part")).mapInArrow(_by_document, "doc_id bigint, starts array<int>")


def cut_repeats(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents with ``kept_text`` (kept words joined by one space), ``n_words`` and
    ``n_removed`` added; columns of these names are replaced.

    A null text has no words.  Rows without an id are kept whole and make nobody else's
    words repeats.  Rows that repeat an id count as one document delivered again: what is
    removed from one is removed from all.
    """
    @F.arrow_udf("kept_text string, n_words bigint, n_removed bigint")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, total, removed = [], [], []
        for text, begin in zip(texts, starts):
            words = text.as_py().split()
            total.append(len(words))
            if begin.is_valid:
                places = begin.values.to_numpy()
                gone = covered(places[places + width <= len(words)], width, len(words))
                words = [words[i] for i in np.flatnonzero(~gone)]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(total, pa.int64()),
                                           pa.array(removed, pa.int64())], ["kept_text", "n_words", "n_removed"])

    own, starts, parts = unused(docs, "_id", "_starts", "_cut")
    found = repeated_windows(docs, width).withColumnsRenamed({"doc_id": own, "starts": starts})
    joined = docs.join(found, F.col("doc_id").cast("bigint") == F.col(own), "left")
    cuts = joined.withColumn(parts, cut(F.coalesce("text", F.lit("")).cast("binary"), starts))
    return cuts.withColumns({c: F.col(f"{parts}.{c}") for c in ("kept_text", "n_words", "n_removed")}).drop(
        own, starts, parts)
