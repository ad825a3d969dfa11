"""Token ids as raw binary files with keyed access.

``write`` lays down three things in a folder on shared storage:

* ``ids/``: one file for each range of document ids, holding nothing but token ids, little-
  endian, of two bytes each if the vocabulary allows it and else four.  Files and the
  documents in them follow the order of the document ids.
* ``files``: a small Parquet table of these files with the number of ids before each.
* ``index``: Parquet rows, each with a minimal perfect hash function over about
  ``KEYS_A_PART`` document ids and, at the place it gives a document, a fingerprint of the
  id, the file, the offset and the number of token ids.  A lookup reads one row, computes
  one place and compares one fingerprint, however many documents there are.

An interrupted or repeated task writes its file anew under another name; only files that
``files`` names count.
"""

from __future__ import annotations

import json
import sys
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from medallion_spark.llm.token_counts import _CUT, _RUN, TokenCounter

KEYS_A_PART = 1 << 11
#: Chunks that a generation of a task's memory holds.
_REMEMBERED = 300_000
#: Line starts and closing marks that a task keeps besides, and bytes of text that it splits at once.
_REMEMBERED_BARE = 1 << 15
_SPLIT_BYTES = 1 << 24
_LAST_LATIN = "\u024f"
SLOT = np.dtype([("fingerprint", "<u4"), ("file", "<u4"), ("offset", "<u8"), ("n_tokens", "<u8")])
_FILES = "file int, name string, first_id bigint, start bigint, n_tokens bigint, width int"
_ODD = 0x9E3779B97F4A7C15


class _ByteSigns(dict):
    """Maps the code point of a character to the signs by which the vocabulary writes its bytes."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.pieces = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = signs = "".join(piece for piece, _ in self.pieces(chr(code)))
        return signs


class TokenPacker(TokenCounter):
    """Maps a chunk to the packed token ids of one space and the chunk.

    Words of Latin letters are pieces of their own, so they go straight to the merges, and so
    are the marks that close them.
    Chunks are remembered for two generations: frequent ones stay, rare ones make room.
    """

    def __init__(self, spec: str, dtype: str):
        super().__init__(spec)
        self.code = {"<u2": "H", "<u4": "I"}[dtype]
        self.older: dict[str, bytes] = {}
        self.closing = ""
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = self.by_chunk and not any(c.isalnum() for t in added for c in (t[:1], t[-1:]))
        if self.words:
            self.merge, self.signs = self.tokenizer.model.tokenize, _ByteSigns(self.tokenizer)
            self.space = self.signs[ord(" ")]
            self.bare = lru_cache(_REMEMBERED_BARE)(lambda text: self._piece(text, text))
            if all(t.strip(punctuation) for t in added):
                self.closing = punctuation

    def _packed(self, ids: list[int]) -> bytes:
        numbers = array(self.code, ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return numbers.tobytes()

    def whole(self, text: str) -> bytes:
        return self._packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _piece(self, text: str, word: str) -> bytes:
        """Ids of ``text``, which is ``word`` with or without a space before it."""
        if self.words and word.isalpha() and max(word) <= _LAST_LATIN:
            # ASCII letters stand for themselves.
            signs = self.space + word if word.isascii() and text is not word else text.translate(self.signs)
            return self._packed([t.id for t in self.merge(signs)])
        return self.whole(text)

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None and self.closing and not chunk[-1:].isalnum():
            word = chunk.rstrip(self.closing)
            if len(word) < len(chunk) and word.isalpha():
                return self[word] + self.bare(chunk[len(word):])
        if ids is None and self.words and "\n" in chunk:
            # A single line break between other characters is a piece of its own.
            before, _, after = chunk.partition("\n")
            if before and after and not before[-1].isspace() and not after[0].isspace():
                return self[before] + self.bare("\n") + (self.bare(after) if "\n" not in after else self.whole(after))
        if ids is None:
            ids = self._piece(" " + chunk, chunk)
        if len(self) >= _REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def pack(self, text: str) -> bytes:
        if not self.by_chunk:
            return self.whole(text)
        first, *rest = _CUT.split(text) if _RUN.search(text) else text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, rest))

    def pack_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The packed ids of each text.  A chunk is looked up once for many texts."""
        if not self.by_chunk:
            yield from (self.whole(text.as_py()) for text in texts)
            return
        parts = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // _SPLIT_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            yield from self._pack_part(texts[start:end])

    def _pack_part(self, texts: pa.Array) -> Iterator[bytes]:
        chunks = pc.split_pattern(texts, " ")
        starts = chunks.offsets.to_numpy()
        # No space stands before the first chunk of a text.
        later = np.ones(starts[-1], bool)
        later[starts[:-1]] = False
        firsts = chunks.values.take(pa.array(starts[:-1])).to_pylist()
        starts = starts - np.arange(len(starts))
        found = chunks.values.filter(pa.array(later)).dictionary_encode()
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Beside other white space a space may belong to another piece, which ``pack`` sorts out.
        spaced = np.array([not chunk or chunk[0].isspace() for chunk in distinct], bool)
        ids = pa.array([b"" if odd else self[chunk] for odd, chunk in zip(spaced.tolist(), distinct)], pa.large_binary())
        odd = np.concatenate([[0], np.cumsum(spaced[found.indices.to_numpy()])])[starts]
        _, ends, joined = ids.take(found.indices).buffers()
        at, joined = np.frombuffer(ends, np.int64)[starts].tolist(), memoryview(joined or b"")
        for i, (first, is_odd) in enumerate(zip(firsts, np.diff(odd).tolist())):
            yield self.pack(texts[i].as_py()) if is_odd else self.whole(first) + joined[at[i]:at[i + 1]]


@lru_cache(maxsize=1)
def _packer(spec: str, dtype: str) -> TokenPacker:
    return TokenPacker(spec, dtype)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well spread 64-bit numbers, different for different keys."""
    h = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * _ODD % (1 << 64))
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 1000) >> np.uint64(32)).astype(np.uint32)


class PerfectHash:
    """Gives each of n distinct keys its own place from 0 to n - 1.

    A level has two bits for each of its keys.  Keys that hit a bit alone set it; the others
    go on to the next level.  The place of a key is the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys)
            at = (_mixed(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(sizes, np.concatenate(levels).astype(np.int64) if levels else np.zeros(0, np.int64))

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key; -1 for some of the keys it was not built from."""
        found, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[at] == 1
            found[left[hit]] = self.before[at[hit]]
            left, start = left[~hit], start + size
        return found

    def packed(self) -> bytes:
        return np.packbits(self.bits.astype(bool)).tobytes()

    @classmethod
    def unpacked(cls, sizes: list[int], raw: bytes) -> PerfectHash:
        return cls(sizes, np.unpackbits(np.frombuffer(raw, np.uint8), count=sum(sizes)).astype(np.int64))


def _part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")


def _write_ids(docs: DataFrame, tokenizer: str, end_id: int, folder: str, dtype: str) -> DataFrame:
    """Writes the files of token ids; one row for each document, in the order of its file."""
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    end, width = np.array([end_id], dtype).tobytes(), np.dtype(dtype).itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        packer, offset, name = _packer(spec.value, dtype), 0, f"{uuid.uuid4().hex}.bin"
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/ids")
        with store.open_output_stream(f"{path}/ids/{name}") as out:
            for batch in chain([first], batches):
                counts = []
                for ids in packer.pack_all(batch["text"]):
                    out.write(ids + end)
                    counts.append(len(ids) // width + 1)
                offsets = offset + np.cumsum([0, *counts])
                offset = int(offsets[-1])
                yield pa.record_batch([batch["doc_id"], pa.array([name] * len(counts), pa.string()), pa.array(offsets[:-1]),
                                       pa.array(counts, pa.int64())], ["doc_id", "name", "offset", "n_tokens"])

    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(write, "doc_id bigint, name string, offset bigint, n_tokens bigint")


def _build_index(entries: DataFrame, parts: int) -> DataFrame:
    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("offset", "ascending")])
        keys, first = np.unique(rows["doc_id"].to_numpy(), return_index=True)
        slots = np.zeros(len(keys), SLOT)
        found = PerfectHash.build(keys)
        at = found.places(keys)
        slots["fingerprint"][at] = _fingerprints(keys)
        slots["file"][at], slots["offset"][at] = rows["file"].to_numpy()[first], rows["offset"].to_numpy()[first]
        slots["n_tokens"][at] = np.add.reduceat(rows["n_tokens"].to_numpy(), first)
        return pa.table([rows["part"][:1], pa.array([found.sizes], pa.list_(pa.int64())), pa.array([found.packed()], pa.binary()),
                         pa.array([slots.tobytes()], pa.binary())], ["part", "sizes", "bits", "slots"])

    return entries.where("doc_id is not null").select("*", _part("doc_id", parts)).groupBy("part").applyInArrow(
        build, "part int, sizes array<bigint>, bits binary, slots binary")


def write(docs: DataFrame, tokenizer: str, folder: str, end_id: int) -> None:
    """Encodes every text and writes it, followed by ``end_id``, to the new ``folder``, which
    is a path or URI that all executors share.

    ``tokenizer`` is a tokenizer file on the driver.  Special strings inside texts become
    special tokens, as the library does by default.  A null text counts as empty.  Rows that
    repeat a ``doc_id`` form one entry, their ids one after another.  Rows without a
    ``doc_id`` are written in front and are not in the index.
    """
    spark = docs.sparkSession
    parts = json.loads(Path(tokenizer).read_text(encoding="utf-8"))
    largest = max(end_id, *parts["model"]["vocab"].values(), *(t["id"] for t in parts["added_tokens"]))
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    _write_ids(docs, tokenizer, end_id, folder, dtype).write.parquet(f"{folder}/documents")
    entries = spark.read.parquet(f"{folder}/documents")
    # One row for each file: as many as there are shuffle partitions.
    files = entries.groupBy("name").agg(F.min("doc_id").alias("first_id"), F.sum("n_tokens").alias("n_tokens"),
                                        F.count(F.lit(1)).alias("documents")).collect()
    files.sort(key=lambda r: (r["first_id"] is not None, r["first_id"] or 0))
    starts = np.cumsum([0, *(r["n_tokens"] for r in files)]).tolist()
    table = spark.createDataFrame([(i, r["name"], r["first_id"], starts[i], r["n_tokens"], np.dtype(dtype).itemsize)
                                   for i, r in enumerate(files)], _FILES)
    table.coalesce(1).write.parquet(f"{folder}/files")
    numbered = entries.join(F.broadcast(spark.read.parquet(f"{folder}/files").select("file", "name")), "name")
    index = _build_index(numbered, max(1, -(-sum(r["documents"] for r in files) // KEYS_A_PART)))
    index.write.parquet(f"{folder}/index")


def locate(keys: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``file``, ``offset`` and ``n_tokens`` for each distinct ``doc_id`` in
    ``keys`` that the index knows.  Of the ids it doesn't know, about one in four billion is
    taken for one it does."""
    index = keys.sparkSession.read.parquet(f"{folder}/index")
    parts = (index.agg(F.max("part")).first()[0] or 0) + 1

    def look_up(wanted: pa.Table, index: pa.Table) -> pa.Table:
        ids, slots = wanted["doc_id"].to_numpy(), np.zeros(0, SLOT)
        if index.num_rows:
            slots = np.frombuffer(index["slots"][0].as_py(), SLOT)
            at = PerfectHash.unpacked(index["sizes"][0].as_py(), index["bits"][0].as_py()).places(ids)
            known = (at >= 0) & (slots["fingerprint"][at] == _fingerprints(ids))
            ids, slots = ids[known], slots[at[known]]
        else:
            ids = ids[:0]
        return pa.table([pa.array(ids), pa.array(slots["file"].astype(np.int32)), pa.array(slots["offset"].astype(np.int64)),
                         pa.array(slots["n_tokens"].astype(np.int64))], ["doc_id", "file", "offset", "n_tokens"])

    wanted = keys.select(F.col("doc_id").cast("bigint").alias("doc_id")).where("doc_id is not null").distinct()
    return (wanted.select("doc_id", _part("doc_id", parts)).groupBy("part").cogroup(index.groupBy("part"))
            .applyInArrow(look_up, "doc_id bigint, file int, offset bigint, n_tokens bigint"))


def read(keys: DataFrame, folder: str) -> DataFrame:
    """The token ids of each distinct ``doc_id`` in ``keys`` that the index knows.

    ``start`` is the number of ids written before the document, ``n_tokens`` the number of
    its own, ``ids`` these as little-endian unsigned 32-bit integers.  Each file is read by
    one task, in order.
    """
    spark: SparkSession = keys.sparkSession
    files = spark.read.parquet(f"{folder}/files").select("file", "name", F.col("start").alias("before"), "width")

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            found = []
            for row in batch.select(["name", "offset", "n_tokens", "width"]).to_pylist():
                if row["name"] != name:
                    name, source = row["name"], store.open_input_file(f"{path}/ids/{row['name']}")
                raw = source.read_at(row["n_tokens"] * row["width"], row["offset"] * row["width"])
                found.append(np.frombuffer(raw, f"<u{row['width']}").astype("<u4").tobytes())
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(found, pa.binary())],
                                  ["doc_id", "start", "n_tokens", "ids"])

    placed = locate(keys, folder).join(F.broadcast(files), "file").withColumn("start", F.col("before") + F.col("offset"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInArrow(
        fetch, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
