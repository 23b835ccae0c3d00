"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.session import checkpoint_root

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A word is a run of characters other than space, tab, LF, VT, FF and CR.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Texts without other letters take Spark's fast path."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and the rows (with any position numbers in them) cannot change later.
    The folder stays, as results may still read from it; retention of the
    checkpoint folder is the cluster's business.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ranked(df: DataFrame, *order: str, name: str = "ranked") -> DataFrame:
    """Add ``rank``, the 0-based place in ``order``, and ``n_rows``, the row count.

    A range-partitioned sort is saved first, then each partition's row count gives
    its offset. Only one row per partition goes through the running sum. Give an
    order without large ties, since equal rows share a partition.
    """
    rows = saved(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
        ),
        name,
    )
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        F.sum("_rows").over(Window.partitionBy()).alias("n_rows"),
    )
    # One row per sorted partition, whatever the size of the data.
    return (
        rows.join(F.broadcast(starts), "_part")
        .withColumn("rank", F.col("_start") + F.col("_row"))
        .drop("_part", "_row", "_start")
    )
