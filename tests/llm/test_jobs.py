"""Whole jobs over a table of odd documents made up for the tests, digests included, and the
corpus pipeline from end to end."""

from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from medallion_spark.llm import jobs
from test_documents import ODD_TEXTS, WORD, lower, sha, tokenizer

# A megabyte of text, one word more than a copy of another text, and words that repeat.
LONG = " ".join(f"word{i % 9973}" for i in range(120_000))
NEAR = " ".join(f"near{i}" for i in range(400))
TEXTS = [*ODD_TEXTS, LONG, NEAR, f"{NEAR} more", "Same text"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en" if i % 2 else None, ["s", None, "r"][i % 3]) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(
        f"{path}/documents.parquet")
    return path


def test_encoded_documents(spark, folder):
    library = Tokenizer.from_file(tokenizer(jobs.WORD_TOKENIZER))
    library.no_truncation()
    library.no_padding()
    found = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in jobs.encoded_documents(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found.pop(i) == (len(ids), sha(" ".join(map(str, ids))), sha(decoded))
    assert not found


def test_repeated_passages(spark, folder):
    first, texts = {}, [WORD.findall(t or "") for t in TEXTS]
    for i, words in enumerate(texts):
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.repeated_passages(spark, folder).collect()}
    for i, words in enumerate(texts):
        gone = {p for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for p in range(k, k + 13)}
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert found.pop(i) == (len(words), len(gone), sha(kept))
    assert not found


def fingerprint(text):
    words = WORD.findall(lower(text))
    shingles = Counter(" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))) if words else {}
    hashes = [(xxhash.xxh64_intdigest(s.encode(), 42), n) for s, n in shingles.items()]
    return sum(1 << b for b in range(64) if 2 * sum(n for h, n in hashes if h >> b & 1) > sum(n for _, n in hashes))


def test_near_duplicate_components(spark, folder):
    bits = [fingerprint(t) for t in TEXTS]
    root = list(range(len(bits)))
    for _ in bits:
        root = [min(root[j] for j, b in enumerate(bits) if (a ^ b).bit_count() <= 4) for a in bits]
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in jobs.near_duplicate_components(spark, folder).collect()}
    assert found == {i: (f"{b:016x}", root[i]) for i, b in enumerate(bits)}


def test_pipeline_encodes_one_document_of_each_text(spark, folder):
    library = Tokenizer.from_file(tokenizer(jobs.WORD_TOKENIZER))
    found = corpus_pipeline.run(spark, folder).collect()
    lettered = {lower(t) for t in TEXTS if t and any(c.isalpha() for c in t)}
    kept = {r.doc_id: r for r in found}
    assert {lower(r.text) for r in found} <= lettered
    # Of the three spellings of one text the largest id stays, if the mix takes it at all.
    assert not {4, 5, 6} & set(kept)
    for row in found:
        assert row.text == TEXTS[row.doc_id]
        assert row.ids == library.encode(row.text, add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)
    assert max(Counter(r.doc_id for r in found).values()) <= 3
    assert len(kept) >= len(lettered) // 2
