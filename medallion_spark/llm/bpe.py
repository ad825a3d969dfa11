"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word exactly one vocabulary token can be the last token of the
prefix's encoding.  An automaton over the vocabulary lists the tokens that end at each
position; a token is the last one if it can stand beside the last token of the prefix
before it, that is, if no merge joins across their border while the two are built.  The
ids follow from walking the stored last tokens backwards.  The work per word grows with
its length and the number of matches, whatever order the merges have.

Text rules (added strings, normalisation, splitting into pieces) are those of the
tokenizer file, applied by the ``tokenizers`` library.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache
from pathlib import Path

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Stands for the end of a word inside the automaton; byte-level pieces never contain it.
_END = "\0"
#: Distinct chunks that a generation of a task's memory holds, and pairs of tokens that it compares once.
_REMEMBERED = 150_000
_COMPARED = 250_000
#: Marks that may close a word.  An apostrophe and ``<`` can begin pieces of their own.
_CLOSING = b"!\"#$%&()*+,-./:;=>?@[\\]^_`{|}~"
#: A stop or comma right after a plain word, at the end of a chunk.
_STOP = re.compile(rb"[.,](?=[ \t-\r])(?<=[a-z].)")


def _packed(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _Neighbours(dict):
    """Maps two tokens (``left << 32 | right``) to whether encoding their joined text gives
    just these two: no merge joins across their border while they are built."""

    def __init__(self, merges: dict[int, int], halves: dict[int, tuple[int, int, int]]):
        super().__init__()
        self.merges, self.halves = merges, halves
        self.edges: tuple[dict[int, list], dict[int, list]] = {}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stand at one side of ``token`` while it is built, each with the rank
        of the merge that takes it in."""
        found = self.edges[side].get(token)
        if found is None:
            found, inner, until = [], token, float("inf")
            while True:
                found.append((inner, until))
                if inner not in self.halves:
                    break
                until = self.halves[inner][2]
                inner = self.halves[inner][side]
            self.edges[side][token] = found
        return found

    def _apart(self, left: int, right: int) -> bool:
        # Equal ranks merge from left to right: the left token is taken in before, the right one after.
        ys = self._edge(right, 0)
        for x, x_until in self._edge(left, 1):
            for y, y_until in ys:
                rank = self.merges.get(x << 32 | y)
                if rank is not None and rank < x_until and rank <= y_until:
                    return False
        return True

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _COMPARED:
            self.clear()
        self[pair] = known = self._apart(pair >> 32, pair & 0xFFFFFFFF)
        return known


class PrefixEncoder(dict):
    """Maps a chunk of UTF-8 bytes without ASCII white space to its token ids, packed as int32.

    Works for byte-pair vocabularies whose splitting drops white space, so that a text's
    ids are those of its white-space separated chunks in order.  Chunks are remembered for
    two generations, so frequent ones stay while rare ones make room.
    """

    def __init__(self, spec: str):
        super().__init__()
        parts = json.loads(spec)
        model = parts["model"]
        self.rules = Tokenizer.from_str(spec)
        if model["type"] != "BPE" or any(" " in p or "Ġ" in p for p in self._pieces("a b")):
            raise ValueError("the tokenizer must be a BPE model that drops white space")
        self.special = {t["content"].encode(): t["id"] for t in parts["added_tokens"]}
        self.special_pattern = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if self.special else None
        suffix = model["end_of_word_suffix"] or ""
        vocab = model["vocab"]
        self.end = _END if suffix else ""
        self.automaton = ahocorasick.Automaton()
        for token, number in vocab.items():
            key = token[: -len(suffix)] + _END if suffix and token.endswith(suffix) else token
            self.automaton.add_word(key, (len(key), number))
        self.automaton.make_automaton()
        merges: dict[int, int] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            merges.setdefault(vocab[left] << 32 | vocab[right], rank)
            halves.setdefault(vocab[left + right], (vocab[left], vocab[right], rank))
        self.neighbours = _Neighbours(merges, halves)
        self.older: dict[bytes, bytes] = {}
        # Whether plain words are lower-cased pieces of their own, apart from a stop or comma after them.
        self.plain_words = self._pieces("Ab. cD, e***") == ["ab", ".", "cd", ",", "e", "***"]
        # Latin, Greek and Cyrillic letters as they stand inside a piece, whatever letters are beside them.
        self.letters: dict[int, str] = {}
        for code in [*range(0x41, 0x250), *range(0x370, 0x530)] if self.plain_words else []:
            pieces = self._pieces(f"a{chr(code)}a")
            if chr(code).isalpha() and len(pieces) == 1:
                self.letters[code] = pieces[0][1:-1]
        self.is_word = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch if self.letters else lambda text: None

    def _pieces(self, text: str) -> list[str]:
        clean = self.rules.normalizer.normalize_str(text) if self.rules.normalizer else text
        return [piece for piece, _ in self.rules.pre_tokenizer.pre_tokenize_str(clean)]

    def piece(self, text: str) -> list[int]:
        """Token ids of one piece."""
        text += self.end
        last, starts = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        neighbours = self.neighbours
        for end, (size, token) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - size
                if not start or (last[start] >= 0 and neighbours[last[start] << 32 | token]):
                    last[end], starts[end] = token, start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = starts[at]
        return ids[::-1]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        if self.plain_words and chunk.isalpha():
            return _packed(self.piece(chunk.decode()))
        if self.is_word(text := chunk.decode()):
            return _packed(self.piece(text.translate(self.letters)))
        ids: list[int] = []
        for part in self.special_pattern.split(chunk) if self.special_pattern and b"<" in chunk else [chunk]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self._pieces(part.decode()):
                    ids.extend(self.piece(piece))
        return _packed(ids)

    def __missing__(self, chunk: bytes) -> bytes:
        # Bytes count as letters only if they are ASCII.  These forms are not worth remembering.
        if self.plain_words and not chunk.islower() and chunk.isalpha():
            return self[chunk.lower()]
        if self.plain_words and chunk[-1] in _CLOSING:
            word = chunk.rstrip(_CLOSING)
            if word.isalpha() or self.is_word(word.decode()):
                return self[word] + self[chunk[len(word):]]
        ids = self.older.get(chunk)
        if ids is None:
            ids = self._encode_chunk(chunk)
        if len(self) >= _REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[chunk] = ids
        return ids

    def encode(self, raw: bytes) -> bytes:
        # Words then look the same wherever they stand, so most are remembered.  Case matters in added
        # strings, which start with ``<``, and before combining accents: some join small letters only.
        if self.plain_words and not any(mark in raw for mark in (b"<", b"\xcc", b"\xcd")):
            raw = _STOP.sub(rb" \g<0>", raw.lower())
        return b"".join(map(self.__getitem__, raw.split()))


def _listed(pieces: Iterable[bytes], width: int) -> tuple[pa.Buffer, pa.Buffer]:
    """The ends of all pieces, in units of ``width`` bytes, and the pieces in one buffer.
    Holding a batch only once keeps a task's memory low."""
    joined, ends = bytearray(), array("i", [0])
    for piece in pieces:
        joined += piece
        ends.append(len(joined) // width)
    return pa.py_buffer(ends), pa.py_buffer(joined)


@lru_cache(maxsize=2)
def _encoder(spec: str) -> PrefixEncoder:
    return PrefixEncoder(spec)


@lru_cache(maxsize=2)
def _tokens(spec: str) -> list[str | None]:
    parts = json.loads(spec)
    if parts["decoder"] is not None:
        raise ValueError("the tokenizer must join its tokens by spaces, without a decoder of its own")
    numbered = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return [numbered.get(i) for i in range(max(numbered) + 1)]


def _spec(spark, tokenizer: str):
    return spark.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The documents with the token ids of each whole text in ``ids``, which replaces a column
    of that name.  A null text counts as empty and has no ids.  ``tokenizer`` is the path of a tokenizer file on the driver."""
    spec = _spec(docs.sparkSession, tokenizer)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoder = _encoder(spec.value)
        ends, ids = _listed((encoder.encode(t.as_py()) for t in texts), 4)
        numbers = pa.Array.from_buffers(pa.int32(), ids.size // 4, [None, ids])
        return pa.Array.from_buffers(pa.list_(pa.int32()), len(texts), [None, ends], children=[numbers])

    return docs.withColumn(ids, run(F.coalesce(text, F.lit("")).cast("binary")))


def decode(docs: DataFrame, tokenizer: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The documents with the text of their token ids in ``decoded``, which replaces a column of
    that name: tokens joined by spaces, special ones included.  Null ids give an empty text; ids outside the vocabulary are left out."""
    spec = _spec(docs.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def run(lists: pa.Array) -> pa.Array:
        tokens = _tokens(spec.value)
        known = lambda i: 0 <= i < len(tokens) and tokens[i] is not None

        def decoded(found: pa.ListScalar) -> bytes:
            numbers = found.values.to_numpy(zero_copy_only=False).tolist() if found.is_valid else []
            try:
                if min(numbers, default=0) >= 0:
                    return " ".join(map(tokens.__getitem__, numbers)).encode()
            except (IndexError, TypeError):
                pass
            return " ".join(tokens[i] for i in numbers if i is not None and known(int(i))).encode()

        ends, joined = _listed(map(decoded, lists), 1)
        return pa.Array.from_buffers(pa.string(), len(lists), [None, ends, joined])

    return docs.withColumn(text, run(F.col(ids)))


def ids_text(ids: Column) -> Column:
    """Decimal ids joined by one space."""
    return F.array_join(ids.cast("array<string>"), " ")
