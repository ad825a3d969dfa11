"""Shared text rules: ASCII white space splits words, only A-Z are lower-cased.

Python's ``bytes`` methods follow the same two rules, so tasks work on UTF-8 bytes:
``raw.lower()`` changes A-Z alone and ``raw.split()`` splits on space and \\x09-\\x0D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD = r"[^ \t-\r]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_MASK = (1 << 64) - 1


def lower_ascii(text: Column) -> Column:
    """The text with A-Z lower-cased and every other character kept; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())


def unused(docs: DataFrame, *names: str) -> list[str]:
    """The names for columns of one's own, lengthened until no column of ``docs`` has them."""
    taken, free = {c.lower() for c in docs.columns}, []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        free.append(name)
    return free


def held_out(doc_id: Column, folds: int) -> Column:
    """Whether a document belongs to the held-out fold: crc32 of its id modulo ``folds`` is 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2^64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            steps[0] = back[0] = 1
            self.up, self.down = np.cumprod(steps), np.cumprod(back)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _prefix(values: np.ndarray) -> np.ndarray:
    """Rabin-Karp prefix sums: entry i covers the first i values."""
    up, _ = _POWERS.get(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=out[1:])
    return out


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``texts`` in order, and the number of words of each text."""
    split = [t.split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    joined = b"".join(b" ".join(words) + b" " for words in split if words)
    if not joined:
        return np.zeros(0, np.uint64), counts
    chars = np.frombuffer(joined, np.uint8)
    ends = np.flatnonzero(chars == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    prefix = _prefix(chars.astype(np.uint64))
    _, down = _POWERS.get(len(prefix))
    return _mix((prefix[ends] - prefix[starts]) * down[starts]), counts


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all windows of ``width`` words that lie within one text, and
    the index in ``words`` at which each window starts."""
    if len(words) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    prefix = _prefix(words)
    _, down = _POWERS.get(len(words) + 1)
    hashes = _mix((prefix[width:] - prefix[:-width]) * down[: len(words) - width + 1])
    room = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    starts = np.flatnonzero(room >= width)
    return hashes[starts], starts


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in a window of ``width`` that begins at one of ``starts``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.asarray(starts) + width, -1)
    return np.cumsum(edge[:-1]) > 0


def in_chunks(rows: Iterable[tuple], limit: int = 1 << 20) -> Iterator[list[tuple]]:
    """Group rows whose last field is a text of bytes into lists of about ``limit`` bytes;
    a longer text forms its own list."""
    chunk, size = [], 0
    for row in rows:
        if chunk and size + len(row[-1]) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(row)
        size += len(row[-1])
    if chunk:
        yield chunk
