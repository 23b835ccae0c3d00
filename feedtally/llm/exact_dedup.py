"""Exact deduplication of texts by 128-bit content hash, checked byte by byte.

Two texts are copies when they are identical after lower-casing A-Z; a null text
counts as the empty text. Rows are grouped by the hash and by the text itself, so
two texts that merely share a hash stay apart. Copies collapse inside each task
before anything is shuffled, so a group that holds a third of all rows moves as one
row per task.

Defined results: the empty table gives an empty table. Where several rows of a group
share the id that stays, exactly one of them is kept. A null id stays only if its
group has no other. Other columns pass through untouched, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.common import ascii_lower, saved


def _keyed(docs: DataFrame, text_col: str, digest: Callable[[Column], Column], *columns: Column) -> DataFrame:
    content = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(*columns, content.alias("content"))
    return keyed.withColumn("content_hash", F.unhex(digest(F.col("content"))))


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row of ``docs`` per distinct text: that with the smallest (or ``largest``) id."""
    pick = F.max_by if keep == "largest" else F.min_by
    absent = F.col(id_col).isNotNull() if keep == "largest" else F.col(id_col).isNull()
    keyed = _keyed(
        docs, text_col, digest, F.struct("*").alias("row"), F.struct(absent, F.col(id_col)).alias("place")
    )
    kept = keyed.groupBy("content_hash", "content").agg(pick("row", "place").alias("row"))
    return kept.select("row.*")


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """What deduplication decides for every row of ``docs``.

    Columns: ``doc_id``, ``keep_id`` (the id that stays), ``group_size``, ``kept`` and
    ``text_sha256`` of the lower-cased text. The texts themselves are moved once, to
    be compared; the verdict goes back to the rows by digest. Two different texts
    that agree in both digests stop the job.
    """
    pick = F.max if keep == "largest" else F.min
    keyed = _keyed(docs, text_col, digest, F.col(id_col).alias("doc_id")).withColumn(
        "text_sha256", F.sha2("content", 256)
    )
    keys = ["content_hash", "text_sha256"]
    texts = keyed.groupBy(*keys, "content").agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = texts.groupBy(*keys).agg(
        F.first("keep_id").alias("keep_id"),
        F.when(F.count(F.lit(1)) == 1, F.sum("group_size"))
        .otherwise(F.raise_error(F.lit("two different texts share both digests")))
        .alias("group_size"),
    )
    # A saved side lets Spark split the join where one group holds very many rows.
    groups = saved(groups, "exact-groups")
    # Rows repeated under one id are counted first, so that one of them can be the kept one.
    rows = keyed.groupBy("doc_id", *keys).agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return (
        rows.join(groups, keys)
        .select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
            "text_sha256",
        )
    )


EXACT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY content)
"""
