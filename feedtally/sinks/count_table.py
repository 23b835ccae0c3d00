"""A count table kept up to date by merging batches, each applied exactly once.

Layout under the table folder:

- ``snapshots/<seq>-<id>/``: Parquet snapshots, each the whole table (one row
  per key) as of one batch.
- ``deltas/<seq>-<id>/``: Parquet deltas, each the counts of one batch alone.
- ``_commits/``: an append-only Parquet log with one row per applied batch:
  ``batch_id``, ``seq``, ``path`` (its snapshot or delta folder) and ``kind``.

The table is the latest snapshot plus the deltas committed after it. Merging a
batch writes its counts as a delta, whose size follows the batch, not the
table; every ``compact_every``-th batch instead writes a new snapshot that folds
in the deltas since the last one. A long-running stream over a large key space
(a vocabulary) therefore rewrites the whole table only every few batches, and
readers add at most ``compact_every - 1`` deltas to a snapshot.

A batch already in the log is skipped, so re-running a batch after a failure
(or replaying a stream micro-batch after a restart) applies it once. A folder
written by a failed attempt is never committed and never read.

Several pending batches can be merged in one pass (``merge_batches``): their
counts are folded into one new snapshot, and one commit file records each batch
under its own, consecutive sequence number in batch order. Because the merge
only adds, the table equals the one that merging them one by one gives. A
long-lived single writer such as a stream uses ``CountTableWriter``, which reads
the log once and then keeps the table's head itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from feedtally.functions.counting import as_count

COMMITS = "_commits"
SNAPSHOTS = "snapshots"
DELTAS = "deltas"
SNAPSHOT = "snapshot"
DELTA = "delta"
COMMIT_SCHEMA = "batch_id STRING, seq BIGINT, path STRING, kind STRING"
DEFAULT_COMPACT_EVERY = 16


@dataclass(frozen=True)
class Head:
    """Where the table stands: the last sequence number, the base snapshot and the deltas after it."""

    seq: int = 0
    snapshot: str | None = None
    deltas: tuple[str, ...] = ()


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A commit log, or None before the first commit. An unreadable log is an error, not an empty one."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    return read_log(spark, f"{table}/{COMMITS}", COMMIT_SCHEMA)


def is_applied(spark: SparkSession, table: str, batch_id: str) -> bool:
    """Whether batch ``batch_id`` is already merged into the table."""
    log = _commits(spark, table)
    return log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0


def pending_batches(spark: SparkSession, table: str, batch_ids: DataFrame) -> DataFrame:
    """The rows of ``batch_ids`` (a ``batch_id`` column) not yet merged into the table.

    An anti-join against the commit log, so the log is never gathered on the
    driver however many batches it holds.
    """
    log = _commits(spark, table)
    if log is None:
        return batch_ids
    return batch_ids.join(log.select("batch_id"), "batch_id", "left_anti")


def table_head(spark: SparkSession, table: str) -> Head:
    """The table's head from its commit log: one row for the snapshot, the few deltas after it."""
    log = _commits(spark, table)
    if log is None:
        return Head()
    last = log.agg(F.max("seq")).first()[0]
    if last is None:
        return Head()
    base = log.filter(F.col("kind") == SNAPSHOT).orderBy(F.col("seq").desc()).select("seq", "path").first()
    base_seq, base_path = (0, None) if base is None else (int(base["seq"]), base["path"])
    # At most compact_every - 1 rows: the deltas committed since the base snapshot.
    deltas = log.filter((F.col("kind") == DELTA) & (F.col("seq") > base_seq)).orderBy("seq").select("path")
    return Head(int(last), base_path, tuple(row["path"] for row in deltas.collect()))


def _table_rows(spark: SparkSession, head: Head, keys: Sequence[str], count_col: str) -> DataFrame | None:
    """The head's snapshot and deltas as one union of ``keys, count_col`` rows (not yet summed)."""
    parts = [spark.read.parquet(path).select(*keys, count_col) for path in (head.snapshot, *head.deltas) if path]
    if not parts:
        return None
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def _summed(rows: DataFrame, keys: Sequence[str], count_col: str, count_type) -> DataFrame:
    total = F.sum(F.col(count_col).cast("long"))
    return rows.groupBy(*keys).agg(as_count(total, count_type.simpleString()).alias(count_col))


def read_count_table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table after the last applied batch (empty before the first)."""
    head = table_head(spark, table)
    empty = spark.createDataFrame([], schema)
    keys, count_col = empty.columns[:-1], empty.columns[-1]
    rows = _table_rows(spark, head, keys, count_col)
    if rows is None:
        return empty
    if not head.deltas:
        return spark.read.schema(schema).parquet(head.snapshot)
    return _summed(rows, keys, count_col, empty.schema[count_col].dataType)


def _write_merge(
    spark: SparkSession,
    table: str,
    batch_id: str,
    batch_counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    head: Head,
    compact_every: int,
) -> Head:
    """Write the batch as a delta, or as a new snapshot when it is time to compact; return the new head."""
    seq = head.seq + 1
    count_type = batch_counts.schema[count_col].dataType
    batch_rows = batch_counts.select(*keys, count_col)
    if len(head.deltas) + 1 >= compact_every:
        earlier = _table_rows(spark, head, keys, count_col)
        rows = batch_rows if earlier is None else batch_rows.unionByName(earlier)
        kind, folder = SNAPSHOT, SNAPSHOTS
    else:
        rows, kind, folder = batch_rows, DELTA, DELTAS
    target = f"{table}/{folder}/{seq:012d}-{uuid.uuid4().hex}"
    _summed(rows, keys, count_col, count_type).write.mode("errorifexists").parquet(target)
    commit = spark.createDataFrame([(str(batch_id), seq, target, kind)], COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{table}/{COMMITS}")
    if kind == SNAPSHOT:
        return Head(seq, target, ())
    return Head(seq, head.snapshot, (*head.deltas, target))


def merge_counts(
    spark: SparkSession,
    table: str,
    batch_id: str,
    batch_counts: DataFrame,
    keys: Sequence[str],
    count_col: str = "count",
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> bool:
    """Add ``batch_counts`` into the table by key; return False if the batch was applied before.

    New keys are inserted and existing keys get the batch's count added. Counts
    are summed as 64-bit values and stored in the type of ``batch_counts``; a
    total beyond that type fails the merge instead of wrapping.
    """
    if is_applied(spark, table, str(batch_id)):
        return False
    head = table_head(spark, table)
    _write_merge(spark, table, str(batch_id), batch_counts, keys, count_col, head, compact_every)
    return True


class CountTableWriter:
    """The single writer of a count table across many batches, such as a stream's.

    The first batch consults the commit log (it may be a replay of a batch that
    was applied before a restart); after that the writer remembers the table's
    head and the batches it applied itself, so a long-running stream does not
    read the whole, ever-growing log again for every micro-batch. Only one
    writer may feed a table at a time.
    """

    def __init__(
        self, table: str, keys: Sequence[str], count_col: str = "count", compact_every: int = DEFAULT_COMPACT_EVERY
    ) -> None:
        self.table = table
        self.keys = list(keys)
        self.count_col = count_col
        self.compact_every = compact_every
        self._head: Head | None = None
        self._applied: set[str] = set()

    def merge(self, spark: SparkSession, batch_id: str, batch_counts: DataFrame) -> bool:
        """Add one batch unless it was applied before; return whether it was added now."""
        batch_id = str(batch_id)
        if batch_id in self._applied:
            return False
        if self._head is None:
            if is_applied(spark, self.table, batch_id):
                return False
            self._head = table_head(spark, self.table)
        self._head = _write_merge(
            spark, self.table, batch_id, batch_counts, self.keys, self.count_col, self._head, self.compact_every
        )
        self._applied.add(batch_id)
        return True


def merge_batches(
    spark: SparkSession,
    table: str,
    batches: DataFrame,
    keys: Sequence[str],
    batch_col: str = "batch_id",
    count_col: str = "count",
    batch_ids: Sequence[str] | None = None,
) -> list[str]:
    """Add every batch of ``batches`` not yet applied; return the ids applied now, in order.

    ``batches`` holds ``batch_col`` (a string id whose order is the order of
    application), the keys and ``count_col``. Applied batches are dropped by an
    anti-join against the commit log; the rest are summed into the latest
    snapshot by one aggregate and written as one new snapshot. The commit rows,
    one per batch, are then appended as a single file, so after a failure either
    every one of these batches is recorded or none is, and a re-run applies
    exactly the missing ones. ``batches`` is read twice (its ids, then its
    counts), so an expensive one should be checkpointed first. ``batch_ids`` names the
    batches to record where some of them may have no row to count.
    """
    pending = pending_batches(spark, table, batches.withColumnRenamed(batch_col, "batch_id"))
    # One row per pending batch: the number of batches, not the data, bounds it.
    ids = sorted(batch_ids or (row["batch_id"] for row in pending.select("batch_id").distinct().collect()))
    if not ids:
        return []
    head = table_head(spark, table)
    count_type = batches.schema[count_col].dataType
    merged = pending.select(*keys, count_col)
    earlier = _table_rows(spark, head, keys, count_col)
    if earlier is not None:
        merged = merged.unionByName(earlier)
    target = f"{table}/{SNAPSHOTS}/{head.seq + len(ids):012d}-{uuid.uuid4().hex}"
    _summed(merged, keys, count_col, count_type).write.mode("errorifexists").parquet(target)
    order = Window.orderBy("batch_id")
    commits = spark.createDataFrame([(b,) for b in ids], "batch_id STRING").select(
        "batch_id",
        (F.lit(head.seq) + F.row_number().over(order)).cast("long").alias("seq"),
        F.lit(target).alias("path"),
        F.lit(SNAPSHOT).alias("kind"),
    )
    commits.coalesce(1).write.mode("append").parquet(f"{table}/{COMMITS}")
    return ids
