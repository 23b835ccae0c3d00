"""Exact deduplication against grouping in Python."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from feedtally.llm import exact_dedup, queries
from tests.helpers import assert_same_bag, duckdb_rows, spark_rows


def lowered(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_one_row_of_each_text_is_kept(odd_docs, keep):
    groups = collections.defaultdict(list)
    for row in odd_docs.collect():
        groups[lowered(row.text)].append(row.doc_id)
    found = exact_dedup.exact_duplicates(odd_docs, keep=keep).collect()
    assert len(found) == odd_docs.count()
    pick = min if keep == "smallest" else max
    best = {text: pick(i for i in ids if i is not None) for text, ids in groups.items()}
    assert sorted(r.keep_id for r in found if r.kept) == sorted(best.values())
    assert all(r.doc_id == r.keep_id for r in found if r.kept)
    assert collections.Counter(r.group_size for r in found) == collections.Counter(
        len(ids) for ids in groups.values() for _ in ids
    )
    stay = exact_dedup.drop_exact_duplicates(odd_docs, keep=keep)
    assert stay.columns == odd_docs.columns
    assert sorted(r.doc_id for r in stay.collect()) == sorted(best.values())


def test_texts_that_share_a_hash_stay_apart(odd_docs):
    """A one-bit hash makes nearly all texts collide."""

    def weak(text):
        return F.lpad((F.length(text) % 2).cast("string"), 2, "0")

    assert_same_bag(
        spark_rows(exact_dedup.exact_duplicates(odd_docs, digest=weak)), spark_rows(exact_dedup.exact_duplicates(odd_docs))
    )
    assert exact_dedup.drop_exact_duplicates(odd_docs, digest=weak).count() == len(
        {lowered(r.text) for r in odd_docs.collect()}
    )


def test_letters_outside_a_to_z_keep_their_case(spark):
    docs = spark.createDataFrame([(1, "Ärger"), (2, "ärger"), (3, "ÄRGER")], "doc_id long, text string")
    assert {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_empty_table(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == exact_dedup.drop_exact_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_equals_sql(spark, data_root, folder):
    report = queries.exact_duplicates(spark, f"{data_root}/{folder}")
    columns, expected = duckdb_rows(exact_dedup.EXACT_DUPLICATES_SQL, f"{data_root}/{folder}", ["documents"])
    assert report.columns == columns
    assert_same_bag(spark_rows(report), expected)
