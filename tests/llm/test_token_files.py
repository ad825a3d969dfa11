"""Token files against the tokenizer library, on documents made up for the test."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from medallion_spark.llm import jobs, token_files

SCHEMA = "doc_id bigint, text string, start string, part string"
TEXTS = {5: None, -3: "", 0: " \n\t ", 9: "plain words, twice: plain words", 7: "don't <|endoftext|> İstanbul ΣΑΣ 12٣  \n é",
         2**40: "word " * 30_000, 8: "日本語のテキスト"}


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 2]


def test_documents_come_back_by_key(spark, tokenizer, tmp_path):
    texts = TEXTS | {i: f"number {i} " * (i % 7) for i in range(100, 20_000)}
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(3)
    token_files.write(docs, tokenizer, str(tmp_path / "out"), 2)
    keys = docs.where("doc_id < 200 or doc_id > 19990").select("doc_id")
    unknown = spark.createDataFrame([(-i,) for i in range(4, 3000)] + [(None,)], "doc_id bigint")
    got = {r.doc_id: r for r in token_files.read(keys.unionAll(keys).unionAll(unknown), str(tmp_path / "out")).collect()}
    assert got.keys() == {r.doc_id for r in keys.collect()}
    library, start = Tokenizer.from_file(tokenizer), 0
    for doc_id in sorted(texts):
        ids = ids_of(library, texts[doc_id])
        if doc_id in got:
            row = got[doc_id]
            assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert sum(p.stat().st_size for p in (tmp_path / "out" / "ids").glob("*.bin")) == 2 * start


def test_rows_without_or_with_repeated_ids(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(None, "first", "", ""), (1, "b", "", ""), (1, "a", "", ""), (2, "c", "", "")], SCHEMA)
    token_files.write(docs, tokenizer, str(tmp_path / "out"), 2)
    library = Tokenizer.from_file(tokenizer)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(docs, str(tmp_path / "out")).collect()}
    one, both = ids_of(library, "first"), ids_of(library, "a") + ids_of(library, "b")
    assert got == {1: (len(one), both), 2: (len(one) + len(both), ids_of(library, "c"))}


def test_no_documents(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    token_files.write(docs, tokenizer, str(tmp_path / "out"), 2)
    assert token_files.read(docs, str(tmp_path / "out")).collect() == []


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal(n):
    keys = np.arange(n) * 977 - 5000
    built = token_files.PerfectHash.build(keys)
    again = token_files.PerfectHash.unpacked(built.sizes, built.packed())
    assert sorted(again.places(keys).tolist()) == list(range(n))


def test_report_of_a_table(spark, tokenizer, tmp_path):
    docs = spark.createDataFrame([(i, t, "", "") for i, t in TEXTS.items()], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    library, start = Tokenizer.from_file(tokenizer), 0
    got = {r.doc_id: tuple(r)[1:] for r in jobs.documents_from_token_files(spark, str(tmp_path)).collect()}
    for doc_id in sorted(TEXTS):
        ids = ids_of(library, TEXTS[doc_id])
        assert got[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_packed_texts_equal_those_of_the_library(tokenizer):
    with open(tokenizer) as spec:
        packer = token_files.TokenPacker(spec.read(), "<u2")
    library, rng = Tokenizer.from_file(tokenizer), random.Random(2)
    parts = ["word", "Word", "é", "ÉTÉ", "ß", "ŉ", "'s", ".", ",", "\n", "\t", " ", "  ", "12", "٣", "<|endoftext|>", "<|", "ªº", "a\u0301", "日",
             "\xa0", "\u2028", "ɏ", "ɐ", "🙂", "\x00", "ing", "straße"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) + rng.choice(["", "", " "]) for _ in range(rng.randrange(9)))
        assert np.frombuffer(packer.pack(text), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_texts_packed_together_share_their_lookups(tokenizer, monkeypatch):
    looked_up = []

    class Packer(token_files.TokenPacker):
        def __missing__(self, chunk):
            looked_up.append(chunk)
            return super().__missing__(chunk)

    with open(tokenizer) as spec:
        packer = Packer(spec.read(), "<u2")
    library, rng = Tokenizer.from_file(tokenizer), random.Random(3)
    assert len(set(packer.pack_all(pa.array(["One word. Two"] * 50)))) == 1
    assert looked_up.count("word.") == 1
    monkeypatch.setattr(token_files, "_SPLIT_BYTES", 1000)
    parts = ["word", "É", "'s", "'", ".", "!!", "&", "<", "|", "_", "\n", "\t", " ", " ", " ", "12", "²", "<|endoftext|>", "á", "日", "\xa0", "\0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    for text, ids in zip(texts, packer.pack_all(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
    assert list(packer.pack_all(pa.array([], pa.string()))) == []
