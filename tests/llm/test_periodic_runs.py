"""Periodic runs against a search of every start and period, on texts made up for the test."""

import hashlib
import random

import pytest

from medallion_spark.llm import jobs, periodic_runs

SCHEMA = "doc_id bigint, text string, runs string, start string"


def runs_by_hand(words, shortest=24, times=3):
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            inner = words[start:end]
            smallest = all(any(inner[i] != inner[i - q] for i in range(q, length)) for q in range(1, period))
            if length >= max(shortest, times * period) and smallest:
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(5)
    made = [None, "", " \n ", "one", "a " * 23, "a " * 24, "a " * 400, "a b " * 11 + "a", "a b " * 12, "x " + "a b c " * 9 + "a y",
            "   b\t" * 30, "é É " * 20, ("a b a b c " * 9 + "a b ") * 4, "w" * 3000 + " w" * 30]
    for _ in range(120):
        words = []
        while len(words) < rng.randrange(10, 260):
            unit = [rng.choice("abcd") for _ in range(rng.choice([1, 1, 2, 3, 5, 9, 20]))]
            words += unit * rng.choice([1, 1, 2, 3, 4, 12])
            if rng.random() < 0.3:
                words += words[-rng.randrange(1, 60):]
        made.append(" ".join(words))
    return made


def test_runs_of_short_alphabets():
    rng = random.Random(1)
    for size in [1, 2, 3, 8, 20, 60] * 12:
        words = [rng.randrange(2) for _ in range(size)] * rng.choice([1, 2, 5])
        found = sorted(periodic_runs.runs_of(words, 4, 3), key=lambda r: (r[0], r[2]))
        assert found == runs_by_hand(words, 4), words


@pytest.mark.parametrize("copies", [1, 2])
def test_documents_get_runs_and_collapsed_text(spark, copies):
    made = texts() * copies
    docs = spark.createDataFrame([(i, t, "replaced", "kept") for i, t in enumerate(made)], SCHEMA).repartition(3)
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "start", "collapsed"]
    rows = found.collect()
    assert len(rows) == len(made)
    for row in rows:
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = runs_by_hand(words)
        assert [tuple(r) for r in row.runs] == runs and row.start == "kept"
        assert row.collapsed == collapse(words, runs)


def test_report_names_the_most_repetitive_run(spark):
    made = [*texts(), "a b " * 12 + "x " + "c d " * 12]
    report = jobs.repetitive_passages(spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string"))
    for row in report.collect():
        words = [w.decode() for w in (made[row.doc_id] or "").encode().split()]
        runs = runs_by_hand(words)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert row.n_runs == len(runs)
        assert (row.start, row.length, row.period) == (best or (None,) * 3)
        assert row.exponent_milli == (1000 * best[1] // best[2] if best else None)
        assert row.runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(collapse(words, runs).encode()).hexdigest()


def test_no_documents(spark):
    assert periodic_runs.find_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_text_of_a_megabyte(spark):
    text = " ".join(f"w{i % 997}" for i in range(200_000))
    row = periodic_runs.find_runs(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 200_000, 997)] and len(row.collapsed.split()) == 997
