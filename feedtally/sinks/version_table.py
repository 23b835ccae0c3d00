"""A table that holds the newest version of each keyed row, merged batch by batch.

Laid out as a count table is (see ``count_table``): a merge writes the newest versions of
its own batch as a delta, every so often a new snapshot takes in the deltas before it, and
an append-only log names what counts. Readers compare the versions of the latest snapshot
and the few deltas after it. Which version is newest depends on the rows alone, so merging
a batch again, or cutting the input into other batches, changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.sinks.count_table import (
    COMMIT_SCHEMA,
    COMMITS,
    DEFAULT_COMPACT_EVERY,
    DELTA,
    DELTAS,
    SNAPSHOT,
    SNAPSHOTS,
    Head,
    table_head,
)


def newest_versions(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Of each combination of ``keys`` the row that comes last in ``order``. Versions are compared inside tasks first."""
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct("*"), F.struct(*order)).alias("_newest"))
    return newest.select("_newest.*")


def _versions(spark: SparkSession, head: Head) -> list[DataFrame]:
    return [spark.read.parquet(path) for path in (head.snapshot, *head.deltas) if path]


def merge_versions(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Insert the new keys of ``rows`` and replace the versions that they outdate."""
    head = table_head(spark, table)
    kind, folder = DELTA, DELTAS
    if len(head.deltas) + 1 >= compact_every:
        kind, folder = SNAPSHOT, SNAPSHOTS
        rows = reduce(DataFrame.unionByName, [rows, *_versions(spark, head)])
    target = f"{table}/{folder}/{head.seq + 1:012d}-{uuid.uuid4().hex}"
    newest_versions(rows, keys, order).write.mode("errorifexists").parquet(target)
    commit = spark.createDataFrame([(None, head.seq + 1, target, kind)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table}/{COMMITS}")


def read_version_table(spark: SparkSession, table: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The table after the last merge, or None before the first."""
    head = table_head(spark, table)
    versions = _versions(spark, head)
    if not versions:
        return None
    return newest_versions(reduce(DataFrame.unionByName, versions), keys, order) if head.deltas else versions[0]
