"""Spelling groups against a comparison of all pairs, on words made up for the test."""

import random
import re
from collections import Counter

import pytest

from medallion_spark.llm import spelling

SCHEMA = "doc_id bigint, text string, word string, n string"


def is_near(a, b):
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def groups_by_hand(counts, times=5):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if is_near(word, other))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for row in out.values():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {word: tuple(row) for word, row in out.items()}


def vocabulary(rng, letters, size):
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(6, 10))) for _ in range(size)]
    for _ in range(4 * size):
        word = rng.choice(words)
        at = rng.randrange(len(word))
        words.append(word[:at] + rng.choice(["", letters[0], word[at] * 2, rng.choice(letters)]) + word[at + 1:])
    return {w: rng.choice([5, 5, 6, 25, 30, 125, 700, 4000]) for w in words if len(w) >= 6}


@pytest.mark.parametrize("most_bytes", [spelling.FILTER_BYTES, 1])
def test_groups_match_a_comparison_of_all_pairs(spark, most_bytes):
    rng = random.Random(3)
    counts = vocabulary(rng, "ab", 30) | vocabulary(rng, "abcdeéÿß", 60) | {"x" * 70: 9, "x" * 71: 50, "x" * 64: 7, "x" * 63: 9}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(words, most_bytes=most_bytes).collect()}
    assert got == groups_by_hand(counts)
    assert len({row[1] for row in got.values()}) < len(got)


def test_words_are_runs_of_latin_letters(spark):
    texts = [None, "", "Kitten kitten3KITTEN", "kittén kittÉn", "short tiny", "naïveté×÷ naïveté×÷", "x" * 2_000_000, "日本語kitten"] * 2
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    want = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", lower(t)) if len(w) >= 6)
    assert {r.word: r.n for r in spelling.word_counts(docs, least=1).collect()} == want
    assert {r.word for r in spelling.word_counts(docs).collect()} == {"kitten"}


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling.group_spellings(spelling.word_counts(docs)).collect() == []
