"""Language identification on held-out texts and on texts without a language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedtally.llm import language, queries


def test_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = queries.language_predictions(spark, data_dir).join(known, "doc_id").filter("held_out")
    right, total = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert total > 2000 and right / total > 0.99


def test_masks_return_all_languages_of_an_ngram():
    """Hits of a text, counted one n-gram at a time."""
    grams = [b"abcd", b"bcde", b"cdef"]
    codes = np.array([int.from_bytes(g, "big") for g in grams], np.uint32)
    masks = np.zeros(1 << 12, np.uint8)
    for bit, own in enumerate(([0, 1], [1, 2])):
        for slots in language._slots(codes[own], 12):
            masks[slots] |= 1 << bit
    filters = language.LanguageFilters(["one", "two"], masks, np.zeros(2))
    hits, total = filters.hits(pa.array(["abcdef", None, "ABCD", "zzzz", "a", "abcd bcde"]))
    assert hits.tolist() == [[2, 0, 1, 0, 0, 2], [2, 0, 0, 0, 0, 1]]
    # Each text has a space before and after it. Six n-grams of the last one lie in or across its two words.
    assert total.tolist() == [5, 0, 3, 3, 0, 8]


def test_blocks_do_not_change_hits(monkeypatch):
    texts = pa.array(["the quick brown fox", "", None, "jumps over", "the lazy dog " * 20])
    rng = np.random.default_rng(1)
    filters = language.LanguageFilters(["one", "two"], rng.integers(0, 4, 1 << 10, dtype=np.uint8), np.full(2, 0.1))
    whole = filters.hits(texts)
    monkeypatch.setattr(language, "BLOCK", 7)
    for a, b in zip(filters.hits(texts), whole):
        assert np.allclose(a, b)


def test_more_languages_than_a_mask_has_bits(spark):
    """Each of 150 languages, made up for the test, has words of its own."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(150):
        words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 7)) for _ in range(12)]
        rows += [(2 * i, " ".join(words), f"x-{i}"), (2 * i + 1, " ".join(words[::-1]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = language.fit_language_filters(docs)
    found = docs.select("doc_id", filters.identify(F.col("text"))["lang"].alias("found")).collect()
    assert len(found) == 300 and all(row.found == f"x-{row.doc_id // 2}" for row in found)


def test_odd_rows(odd_docs, no_docs):
    filters = language.fit_language_filters(odd_docs)
    found = {r.text: r.found for r in odd_docs.select("text", filters.identify(F.col("text")).alias("found")).collect()}
    for text, best in found.items():
        assert 0 <= best.score <= 1
        assert best.lang == ("en" if any(c.isalpha() for c in text or "") else "und")
    nothing = language.fit_language_filters(no_docs)
    assert {r[0].lang for r in odd_docs.select(nothing.identify(F.col("text"))).collect()} == {"und"}
