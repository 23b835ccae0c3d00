"""The corpus pipeline: stages keep the columns, act on their input, and survive odd rows."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_on_odd_rows(spark, odd_docs, no_docs, scratch):
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_docs, no_docs):
            found = stage(spark, docs, scratch)
            assert name == "packing" or found.columns == docs.columns
            assert found.count() > 0 if docs is odd_docs else found.count() == 0


def test_very_short_texts_pass_the_language_stage(spark):
    prose = "the old clock in the hall struck seven and nobody in the house took any notice of it"
    foreign = "Το παλιό ρολόι στην αίθουσα χτύπησε επτά και κανείς δεν έδωσε σημασία"
    texts = [(prose, "en"), ("A.", None), ("Re.", "en"), ("the", None), ("Zbigniew", None), ("1 2 3", None), (foreign, None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run(spark, data_root, folder):
    docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.saved(stage(spark, docs, f"{data_root}/{folder}"), "stage")
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True)
    packed = corpus_pipeline.run(spark, f"{data_root}/{folder}")
    assert packed.select("doc_id").distinct().join(docs, "doc_id", "left_anti").isEmpty()
