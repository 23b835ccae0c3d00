"""Text and Parquet output layouts.

Writes go through Spark's file committer: tasks write to a temporary folder and
the job commit publishes them, so a failed job leaves no data files, and an
existing output path is an error rather than being overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.text import tab_join


def as_tab_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One ``value`` per row: the columns as text joined by tabs, no header or quoting."""
    return df.select(tab_join(*[F.col(c).cast("string") for c in columns]).alias("value"))


def write_text(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a one-column ``value`` DataFrame as plain text lines."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def laid_out(
    df: DataFrame,
    n_files: int | None,
    cluster_by: Sequence[str],
    sort_by: Sequence[str],
) -> DataFrame:
    """Rows hashed into ``n_files`` partitions by ``cluster_by``, sorted within each.

    All rows with equal ``cluster_by`` values land in one file. With ``n_files``
    left out, the existing partitioning is kept, which after an aggregate on the
    same keys avoids a second shuffle.
    """
    keys: list[Column] = [F.col(c) for c in cluster_by]
    if n_files is not None:
        df = df.repartition(n_files, *keys)
    return df.sortWithinPartitions(*sort_by)


def write_parquet(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write Parquet with the given codec (``none``, ``gzip``, ``snappy``, ``zstd``)."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)
