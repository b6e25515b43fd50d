"""Stages of the corpus pipeline on small tables."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays_with_null_and_repeated_ids(spark):
    # Made-up texts.
    def text(name):
        return " ".join(f"{name}{i}" for i in range(50))

    rows = [(None, "a"), (None, "b"), (None, "b"), (1, "c"), (1, "c"), (1, "d"), (2, "e"), (None, "e"), (3, "c")]
    docs = spark.createDataFrame([(i, text(name), "en", "s", 0) for i, name in rows], DOCS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    want = [(None, "a"), (None, "b"), (1, "c"), (1, "d"), (2, "e")]
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted((str(i), text(name)) for i, name in want)


def test_texts_stay_when_no_document_has_a_language(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9), (2, "12 !", None, "s", 4), (3, None, None, "s", 0)], DOCS)
    assert [tuple(r) for r in corpus_pipeline.identify_language(spark, docs, "").collect()] == [(1, "some text", None, "s", 9)]
