"""The language stage of the corpus pipeline on small documents made up for the tests."""

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.mark.parametrize("labels", [("en", "de", "fr"), (None, None, None)])
def test_language_stage_drops_only_texts_without_letters(spark, labels):
    texts = ["the house and the garden", "der garten und das haus", "le jardin et la maison"]
    rows = [(i, t, lang, "s") for i, (t, lang) in enumerate(list(zip(texts, labels)) * 5)]
    rows += [(100, "ok", None, "s"), (101, "qx zv", None, "s"), (102, "das the le", None, "s"),
             (103, "12 !?", None, "s"), (104, "", None, "s"), (105, None, None, "s")]
    got = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(r.doc_id for r in got) == [*range(15), 100, 101, 102]
    assert all((r.lang_pred == "und") == (labels[0] is None) for r in got)
