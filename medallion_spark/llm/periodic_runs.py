"""Stretches of a text that say the same few words over and over.

A run is a stretch of words with a period: words that many places apart are identical.
The search goes through a text word by word.  A suffix automaton holds every word sequence
of the text; the states on the way from the newest prefix to the root are its suffixes,
and each remembers where it ended last.  A link-cut tree keeps states with the same last
end together as one path, so that a new word recolours whole path segments at once.  A
segment whose last end is no further back than its length is a square, that is, a sequence
followed by itself; the square's length shows how far back the period holds, and the word
after it whether the run ends here.

Only stretches in which every word lies in a repeated window are searched.  No run lies
elsewhere, so ordinary prose costs little more than hashing its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medallion_spark.llm.text import covered, in_chunks, window_hashes, word_hashes

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
_DOCUMENT = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and length of every state, and the state of every prefix."""
    links, lengths, moves, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        state = len(links)
        links.append(0)
        lengths.append(lengths[last] + 1)
        moves.append({})
        at, last = last, state
        while at >= 0 and word not in moves[at]:
            moves[at][word] = state
            at = links[at]
        if at >= 0:
            target = moves[at][word]
            if lengths[target] > lengths[at] + 1:
                old, target = target, len(links)
                links.append(links[old])
                lengths.append(lengths[at] + 1)
                moves.append(moves[old].copy())
                links[old] = target
                while at >= 0 and moves[at].get(word) == old:
                    moves[at][word] = target
                    at = links[at]
            links[state] = target
        prefixes.append(state)
    return links, lengths, prefixes


class LastEnds:
    """Where each suffix of the words read so far ended last, as coloured paths.

    ``up`` leads to the parent inside a path's splay tree and, from the top of that tree, to
    the state above the path.  The top also holds the path's last end.
    """

    def __init__(self, links: list[int], lengths: list[int]):
        self.up, self.lengths = links.copy(), lengths
        self.shallower, self.deeper, self.ends = ([-1] * len(links) for _ in range(3))

    def _rotate(self, x: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        parent = up[x]
        above = up[parent]
        if shallower[parent] == x:
            inner = shallower[parent] = deeper[x]
            deeper[x] = parent
        else:
            inner = deeper[parent] = shallower[x]
            shallower[x] = parent
        if inner >= 0:
            up[inner] = parent
        up[parent], up[x] = x, above
        if above >= 0 and shallower[above] == parent:
            shallower[above] = x
        elif above >= 0 and deeper[above] == parent:
            deeper[above] = x
        else:
            self.ends[x] = self.ends[parent]

    def _to_top(self, x: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        while (parent := up[x]) >= 0 and (shallower[parent] == x or deeper[parent] == x):
            above = up[parent]
            if above >= 0 and (shallower[above] == parent or deeper[above] == parent):
                self._rotate(parent if (shallower[above] == parent) == (shallower[parent] == x) else x)
            self._rotate(x)

    def recolour(self, state: int, end: int) -> list[tuple[int, int]]:
        """Gives all suffixes of a prefix the last end ``end``.  Returns, for each segment of
        them that had one before, that end and the length of its longest suffix."""
        deeper, ends, found = self.deeper, self.ends, []
        below, x = -1, state
        while x >= 0:
            self._to_top(x)
            last, rest = ends[x], deeper[x]
            if last >= 0:
                found.append((last, self.lengths[x]))
            if rest >= 0:
                ends[rest] = last
            deeper[x] = below
            below, x = x, self.up[x]
        ends[below] = end
        self._to_top(state)
        return found


def runs_of(words: list[int], shortest: int, times: int) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run in ``words``, in order of their ends."""
    links, lengths, prefixes = suffix_automaton(words)
    paths, found = LastEnds(links, lengths), []
    for i, state in enumerate(prefixes):
        for last, shared in paths.recolour(state, i):
            period = i - last
            length = shared + period
            if length >= shortest and length >= times * period and (
                    i + 1 == len(words) or words[i + 1] != words[i + 1 - period]):
                found.append((i + 1 - length, length, period))
    return found


def _suspects(texts: list[bytes], shortest: int, times: int) -> Iterator[list[tuple[int, int]]]:
    """For each text, the stretches (from, to) of words that can hold a run.

    In a run of n words with period p, a window of up to n - 2p + 1 words has a copy p words
    before or after it within the run.
    """
    width = shortest * (times - 2) // times + 1
    words, counts = word_hashes(texts)
    windows, starts = window_hashes(words, counts, width)
    document = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)[starts]
    _, same, copies = np.unique(windows ^ (document * _DOCUMENT), return_inverse=True, return_counts=True)
    repeated = covered(starts[copies[same] > 1], width, len(words))
    ends = np.cumsum(counts)
    for begin, end in zip(ends - counts, ends):
        edges = np.flatnonzero(np.diff(repeated[begin:end], prepend=False, append=False))
        yield [(a, b) for a, b in edges.reshape(-1, 2).tolist() if b - a >= shortest]


def _search(words: list[bytes], stretches: list[tuple[int, int]], shortest: int,
            times: int) -> tuple[list[tuple[int, int, int]], list[bytes]]:
    """The runs of a text by start and period, and the words that stay without repetitions."""
    numbers: dict[bytes, int] = {}
    runs = sorted(
        ((start + a, length, period) for a, b in stretches for start, length, period in
         runs_of([numbers.setdefault(w, len(numbers)) for w in words[a:b]], shortest, times)),
        key=lambda run: (run[0], run[2]))
    if not runs:
        return runs, words
    edge = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edge[start + period] += 1
        edge[start + length] -= 1
    return runs, [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0)]


def find_runs(docs: DataFrame, shortest: int = 24, times: int = 3, text: str = "text", runs: str = "runs",
              collapsed: str = "collapsed") -> DataFrame:
    """The documents with their runs and their text without repetitions.

    A run has at least ``shortest`` words and ``times`` (3 or more) times its period, and no
    neighbouring word continues it.  ``runs`` lists number of the first word, length and
    smallest period of each run, by start and period.  ``collapsed`` has the words, joined by
    one space, without those that follow the first period of a run.  A null or empty text has
    no runs and collapses to an empty text.  Existing columns named like these two are
    replaced; all others stay.
    """
    if times < 3:
        raise ValueError("a run has its period three times or more")

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def search(texts: pa.Array) -> pa.Array:
        found, kept = [], []
        for chunk in in_chunks((t.as_py(),) for t in texts):
            raw = [t for t, in chunk]
            for one, stretches in zip(raw, _suspects(raw, shortest, times)):
                runs_here, words = _search(one.split(), stretches, shortest, times)
                found.append([dict(zip(("start", "length", "period"), run)) for run in runs_here])
                kept.append(b" ".join(words).decode())
        return pa.StructArray.from_arrays([pa.array(found, _ARROW_RUNS), pa.array(kept, pa.string())], ["runs", "collapsed"])

    searched = search(F.coalesce(F.col(text), F.lit("")).cast("binary"))
    return docs.withColumns({runs: searched["runs"], collapsed: searched["collapsed"]})
