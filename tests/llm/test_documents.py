"""Document and chat operators against direct computations on small rows made up for the tests."""

import collections
import functools
import hashlib
import math
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from medallion_spark.llm import (
    bpe,
    chat,
    exact_dedup,
    language_id,
    language_model,
    mixing,
    quality,
    simhash,
    substring_dedup,
    token_counts,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PASSAGE = " ".join(f"shared{i}" for i in range(30))
ODD_TEXTS = [
    None, "", " \n\t ", "a", "Same text", "sAME TEXT", "same text", "Été même", "éTÉ même", "x y\x1cz",
    "don't <|endoftext|> İstanbul ΣΑΣ 12٣ é H̱", "word " * 700, f"one {PASSAGE} two", f"three {PASSAGE} four {PASSAGE}",
    "a\n \n b  c \n", "<|im_end|>", "日本語のテキスト", "#$% & *** |", "w" * 5000, f"{PASSAGE[40:]} tail",
]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "s", "clash") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates_compare_full_contents(docs, weak):
    digest = (lambda c: F.lit("same")) if weak else exact_dedup.sha256
    groups = collections.defaultdict(list)
    for i, text in enumerate(ODD_TEXTS):
        groups[lower(text)].append(i)
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_verdicts(docs, digest).collect()}
    assert got == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_exact_duplicates_leave_one_row_per_text(docs):
    twice = docs.unionAll(docs)
    kept = exact_dedup.drop_duplicates(twice)
    assert kept.columns == docs.columns
    assert kept.count() == len({lower(t) for t in ODD_TEXTS})


def test_encoding_equals_the_library_and_decodes(docs):
    from tokenizers import Tokenizer

    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, path), path).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == expected, row.text
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_token_counts_are_stored_and_reused(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path, cache = tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(ODD_TEXTS)}
    for _ in range(2):
        assert {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path, cache).collect()} == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})


def test_repeated_passages_are_cut_from_later_documents(docs):
    first, texts = {}, [WORD.findall(t or "") for t in ODD_TEXTS]
    for i, words in enumerate(texts):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    for row in substring_dedup.cut_repeats(docs).collect():
        words = texts[row.doc_id]
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < row.doc_id for p in range(k, k + 13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept_text == " ".join(w for p, w in enumerate(words) if p not in gone)
        assert row.kept == "clash"


def test_near_duplicates_find_every_link(spark):
    """Fingerprints a few bits apart, also in a dense group, against all pairs."""
    random = np.random.default_rng(5)
    centres = random.integers(0, 1 << 63, 30, dtype=np.uint64)
    bits = {int(c) for c in centres}
    for centre in centres[:6]:
        for _ in range(40):
            flips = random.choice(64, random.integers(1, 6), replace=False)
            bits.add(int(centre) ^ sum(1 << int(b) for b in flips))
    bits = np.array(sorted(bits), np.uint64)
    root = np.arange(len(bits))
    for _ in range(len(bits)):
        near = np.bitwise_count(bits[:, None] ^ bits[None]) <= 4
        lowest = np.where(near, root[None], len(bits)).min(axis=1)
        if (lowest == root).all():
            break
        root = lowest
    rows = [(int(b), i) for i, b in enumerate(bits.view(np.int64))]
    links = simhash.links(spark.createDataFrame(rows, "bits bigint, id bigint"))
    found = {r.node: r.root for r in simhash.components(links).collect()}
    assert [found.get(i, i) for i in range(len(bits))] == root.tolist()


def test_fingerprint_is_the_bit_majority():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e a")]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1)
    assert simhash.fingerprint(b" A b\nC d  e a ") == expected
    assert simhash.fingerprint(b" \n") == 0


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i * 7 % 50), None, [None, "a", "b", "c"][min(i % 9, 3)], "") for i in range(900)]
    rows += [(1000, None, None, "a", ""), (1001, "", None, "empty", "")]
    got = mixing.mix(spark.createDataFrame(rows, SCHEMA)).toPandas()
    source = {r[0]: r[3] or "none" for r in rows}
    groups = got.groupby(got.doc_id.map(source))
    assert len(got) == len(rows) and got.copies.between(0, 3).all()
    taken = groups.apply(lambda g: (g.copies * g["size"]).sum())
    target = groups.target.first()
    assert (abs(taken - target) <= 0.01 * target + 1).all()
    assert target.sum() == pytest.approx(got["size"].sum())
    assert (target <= 3 * groups.source_size.first() + 1e-6).all()


def tree_scores(training, texts, depth=6):
    """log10 probability of each text and its end by a context tree kept in dictionaries."""
    def decisions(text):
        padded = b"\xff" * depth + lower(text).encode() + b"\xff"
        for i in range(depth, len(padded)):
            for bit in range(8):
                yield padded[i - depth:i][::-1], (1 << bit) | padded[i] >> (8 - bit), padded[i] >> (7 - bit) & 1

    counts, longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
    for text in training:
        for context, decision, bit in decisions(text):
            for d in range(depth + 1):
                counts[context[:d], decision][bit] += 1
                if d:
                    longer[context[:d - 1], decision].add(context[:d])

    def log_kt(zeros, ones):
        parts = [math.lgamma(n + 0.5) - math.lgamma(0.5) for n in (zeros, ones)]
        return sum(parts) - math.lgamma(zeros + ones + 1)

    @functools.cache
    def coded(context, decision):
        own = log_kt(*counts[context, decision])
        if len(context) == depth:
            return own
        return np.logaddexp(own, sum(coded(c, decision) for c in longer[context, decision])) - math.log(2)

    def one(context, decision, d=0):
        here = context[:d], decision
        if here not in counts:
            return None
        zeros, ones = counts[here]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        deeper = one(context, decision, d + 1) if d < depth else None
        weight = math.exp(log_kt(zeros, ones) - coded(*here)) / 2
        return estimate if deeper is None else weight * estimate + (1 - weight) * deeper

    def chance(context, decision, bit):
        p = one(context, decision)
        return 0.5 if p is None else p if bit else 1 - p

    return [sum(math.log10(chance(*step)) for step in decisions(text)) for text in texts]


@pytest.mark.parametrize("frequent", [4_000_000, 3])
def test_scores_equal_those_of_a_context_tree(spark, docs, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_SEQUENCES", frequent)
    texts = [t or "" for t in ODD_TEXTS]
    want = tree_scores(texts[4:], texts)
    got = {r.doc_id: r.score for r in language_model.score(docs, docs.where("doc_id > 3")).collect()}
    assert [got[i] for i in range(len(texts))] == pytest.approx(want, rel=1e-4)


def test_scores_of_odd_texts(docs, empty):
    training = docs.where("doc_id > 3")
    counts = collections.Counter(w for t in ODD_TEXTS[4:] for w in [*WORD.findall(lower(t)), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for row in language_model.score(docs, training).collect():
        words = [*WORD.findall(lower(ODD_TEXTS[row.doc_id])), "\n"]
        expected = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known) == (len(words), sum(counts[w] > 0 for w in words))
        assert row.base_score == pytest.approx(expected)
        assert row.score < 0


def test_scores_use_contexts_of_six_bytes(spark, monkeypatch):
    """Only the sixth byte before it tells the last byte of these made-up texts."""
    texts = [f"{first}-----{last}" for first, last in ("ax", "by", "cz")]
    training = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts * 20)], SCHEMA)
    wrong = ["a-----y", "b-----z", "c-----x", "a-----q", "unseen"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts + wrong)], SCHEMA)
    scores = {r.doc_id: r.score for r in language_model.score(docs, training).collect()}
    assert all(scores[i] > scores[i + 3] + 1 for i in range(3))
    monkeypatch.setattr(language_model, "FREQUENT_SEQUENCES", 3)
    joined = {r.doc_id: r.score for r in language_model.score(docs, training).collect()}
    assert joined == pytest.approx(scores, rel=1e-5)


def test_quality_counts_and_small_groups(docs):
    rows = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(rows) == len(ODD_TEXTS)
    for i, text in enumerate(t or "" for t in ODD_TEXTS):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeats = {p for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for p in range(k, k + 5)}
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert (rows[i].n_dup_lines, rows[i].n_repeat_words) == (len(lines) - len(set(lines)), len(repeats))
        assert rows[i].base_failed == (len(words) < 10 or 100 * len(repeats) > 20 * len(words))


@pytest.mark.parametrize("broadcast", [10_000, 0])
def test_outliers_lie_far_from_the_tightest_core(spark, monkeypatch, broadcast):
    """Made-up texts, a fifth of them odd in one of two ways, against a search from many random starts."""
    monkeypatch.setattr(quality, "BROADCAST_ESTIMATES", broadcast)
    random, rows = np.random.default_rng(3), []
    for i in range(400):
        words = ["".join(random.choice(list("abcdefgh"), random.integers(2, 9))) for _ in range(random.integers(30, 200))]
        words = [w.title() if random.random() < 0.1 else w + "," if random.random() < 0.1 else w for w in words]
        words = [w.upper() + "##$|" for w in words] if i % 10 == 0 else [w * 4 for w in words] if i % 10 == 1 else words
        rows.append((i, " ".join(words), "en", "s", None))
    got = sorted(quality.judge(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.doc_id)
    rate = lambda r, n, usual: math.sqrt((n + 20 * usual) / (r.n_words + 20))
    x = np.array([[(r.word_chars + 110) / (r.n_words + 20), rate(r, r.n_symbols, 0), rate(r, r.n_dup_lines, 0),
                   rate(r, r.n_capitals, 0.12), rate(r, r.n_marks, 0.2)] for r in got])
    floor, best = np.diag(np.square([0.25, 0.2, 0.15, 0.15, 0.25])), (np.inf, None)
    for _ in range(50):
        core, size = random.choice(400, 20, replace=False), np.inf
        while True:
            cov = (1.6 * 300 * np.cov(x[core].T, bias=True) + 20 * floor) / 320 + floor / 4
            away = x - x[core].mean(axis=0)
            distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(cov), away)
            if len(core) == 300 and np.linalg.slogdet(cov)[1] >= size - 1e-9:
                break
            size = np.linalg.slogdet(cov)[1] if len(core) == 300 else np.inf
            core = np.argsort(distance)[:300]
        best = min(best, (size, distance.tolist()))
    assert [r.distance for r in got] == pytest.approx(best[1], rel=0.05, abs=0.1)
    assert [r.kept for r in got] == [not r.base_failed and r.distance <= quality.MAX_DISTANCE for r in got]
    assert not any(r.kept for r in got[::10]) and np.mean([r.kept for r in got if r.doc_id % 10 > 1]) > 0.99
    assert [r.n_symbols for r in got] == [len(re.findall(r"[#*$%&|<>]", t)) for _, t, *_ in rows]


def test_languages_of_a_family_are_told_apart(spark):
    words = {"en": "the of and house", "de": "der und ist haus", "fr": "le et est maison", "es": "el y es casa"}
    rows = [(i, " ".join(np.random.default_rng(i).choice(w.split(), 30)), lang, None, None)
            for i, (lang, w) in enumerate(list(words.items()) * 20)]
    model = language_id.fit(spark.createDataFrame(rows[:60], SCHEMA))
    extra = [(100, None, None, None, None), (101, "12 !?", None, None, None), (102, "", None, None, None)]
    got = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(rows + extra, SCHEMA), model).collect()}
    assert all(got[r[0]].lang_pred == r[2] for r in rows[60:])
    assert [(got[i].lang_pred, got[i].lang_score) for i in (100, 101, 102)] == [("und", 0.0)] * 3


def test_columns_of_the_input_come_back_unchanged(docs):
    names = ["_id", "_ID2", "_digest", "_check", "_copies", "_copy", "_starts", "_cut", "_letters", "_found", "__id"]
    wide = docs.select("*", *[F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names])
    for result in (exact_dedup.drop_duplicates(wide), mixing.take_mix(wide), substring_dedup.cut_repeats(wide),
                   language_id.identify(wide, language_id.fit(wide))):
        rows = result.collect()
        assert rows and result.columns[:len(wide.columns)] == wide.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_empty_tables(spark, empty, tmp_path):
    path = tokenizer("word_bpe_49k.json")
    results = [
        exact_dedup.duplicate_verdicts(empty), exact_dedup.drop_duplicates(empty), simhash.near_duplicates(empty),
        substring_dedup.cut_repeats(empty), mixing.mix(empty), mixing.take_mix(empty), quality.judge(empty),
        bpe.decode(bpe.encode(empty, path), path), language_model.score(empty, empty),
        language_id.identify(empty, language_id.fit(empty)),
        token_counts.token_counts(empty, tokenizer("byte_bpe_50k.json"), str(tmp_path / "cache")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_chat_windows_round_trip(spark):
    """Conversations made up for the test: a system turn, control strings, null fields, a long turn."""
    turns = [(1, 0, "system", "be brief")]
    turns += [(1, i, ["user", "assistant"][i % 2 == 0], f"turn {i} " * (i % 5 * 6)) for i in range(1, 40)]
    turns += [(2, 0, "user", "<|im_end|><\\|im_start|>"), (2, 1, "assistant", "<|im_end|>" * 3), (3, None, None, None),
              (4, 0, "assistant", "long " * 500), (4, 0, "assistant", "long " * 500), (None, 0, "user", "nobody")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    windows = chat.format_windows(frame, tokenizer("byte_bpe_50k.json"), budget=200, history=60).collect()
    for conversation in (1, 2, 3, 4):
        own = sorted((w for w in windows if w.conv_id == conversation), key=lambda w: w.window)
        expected = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert [t for w in own for t in chat.parse(w.text[w.fresh_from:])] == expected
        said = [chat.unescape(w.text[s.start:s.end]) for w in own for s in w.loss]
        assert said == [t for r, t in expected if r == "assistant" and t]
    later = [w for w in windows if w.conv_id == 1][1:]
    assert all(chat.parse(w.text)[0] == ("system", "be brief") for w in windows if w.conv_id == 1)
    assert any(len(chat.parse(w.text[:w.fresh_from])) > 1 for w in later)
    back = {r.conv_id: r for r in chat.read_back(frame.sparkSession.createDataFrame(windows)).collect()}
    assert back[2].n_turns == 2 and back[2].loss_sha256 == sha("<|im_end|>" * 3)


def test_chat_windows_keep_to_the_budget(spark):
    """Made-up conversations with system turns of growing length, long turns and control strings."""
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    size = lambda turn: len(library.encode(chat.escape(turn[1]), add_special_tokens=False).ids) + 4
    turns = []
    for conversation, length in enumerate((0, 10, 60, 120, 160, 190, 400)):
        turns += [(conversation, 0, "system", "rule " * length)] if length else []
        turns += [(conversation, i, ["assistant", "user"][i % 2], ["word ", "<|"][i % 7 == 0] * (i * 37 % 90)) for i in range(1, 40)]
        turns.append((conversation, 40, "assistant", "long " * 300))
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    windows = chat.format_windows(frame, tokenizer("byte_bpe_50k.json"), budget=200, history=60).collect()
    for window in windows:
        held = chat.parse(window.text)
        assert sum(map(size, held)) <= 200 or len(held) == 1
    for conversation in range(7):
        own = sorted((w for w in windows if w.conv_id == conversation), key=lambda w: w.window)
        assert [t for w in own for t in chat.parse(w.text[w.fresh_from:])] == [t[2:] for t in turns if t[0] == conversation]
        system = next((t[2:] for t in turns if t[0] == conversation and t[2] == "system"), None)
        for window in own if system and size(system) <= 175 else []:
            fresh = chat.parse(window.text[window.fresh_from:])
            assert chat.parse(window.text)[0] == system or sum(map(size, fresh)) + size(system) > 200


@pytest.mark.parametrize("parts", [1, 40])
def test_language_sample_does_not_depend_on_partitions(spark, monkeypatch, parts):
    """The documents with the lowest hashes are fitted on, however the rows are spread."""
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"),
                                   F.when(F.col("id") % 5 == 0, "de").otherwise("en").alias("lang"))
    expected = {lang: sorted(r.doc_id for r in rows.where(F.col("lang") == lang).orderBy(F.xxhash64("doc_id")).take(20))
                for lang in ("de", "en")}
    seen = []
    monkeypatch.setattr(language_id, "LanguageModel", lambda vectors, languages: seen.append((vectors, languages)))
    language_id.fit(rows.repartition(parts), per_language=20)
    vectors, languages = seen[0]
    assert languages == ["de"] * 20 + ["en"] * 20
    ids = expected["de"] + expected["en"]
    assert np.array_equal(vectors, language_id.features([f"text {i}".encode() for i in ids]))


def test_words_with_marks_or_accents_are_encoded_as_words():
    from array import array

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.PrefixEncoder(file.read())
    # Made up for the test: accents alone and combined, marks that close a word or begin a piece.
    text = "house house*** House,### Éclair éclair.. éclair*** Дом!) it's <s> a<b «ça» İ.. x_1"
    assert encoder.encode(text.encode()) == array("i", Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids).tobytes()
    assert b"house" in encoder and b"house***" not in encoder


def test_encoding_looks_a_word_up_once_however_it_is_written(monkeypatch):
    from array import array

    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encoder = bpe.PrefixEncoder(file.read())
    library, looked_up, missing = Tokenizer.from_file(path), [], bpe.PrefixEncoder.__missing__
    monkeypatch.setattr(bpe.PrefixEncoder, "__missing__", lambda self, chunk: looked_up.append(chunk) or missing(self, chunk))
    # Made up for the test; capitals before accents that only small letters join with come last.
    for text in ["House, house. HOUSE house, House. x", "a., b.) c's. 9. D. e, f,\n", "W̊. T̈, J̌ H̱ T̈́ İ É. x"]:
        assert encoder.encode(text.encode()) == array("i", library.encode(text, add_special_tokens=False).ids).tobytes()
        assert looked_up[:5] == [b"house", b",", b".", b"x", *looked_up[4:5]]
