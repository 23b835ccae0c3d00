"""Streaming versions of the feed, count-table, text and donation jobs.

Every job reads a landing folder with a declared schema, processes newly landed
files in micro-batches and keeps its progress in a checkpoint folder, so a
stopped job resumes where it left off. Row-level outputs use the Parquet file
sink, whose own log makes each micro-batch appear exactly once. Count tables and
archives are written from ``foreachBatch`` under a batch commit log, which skips
a micro-batch that was already applied before a restart.

Deliveries are never dropped for lateness: the event day does not drive any
window or watermark, so a report about an old day still counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedtally.functions.counting import row_count
from feedtally.operators import counts, donations, events, words
from feedtally.plans.jobs import OUTCOME, QUARANTINE, ingest_rows
from feedtally.sinks.archive import write_archive, write_archive_counting
from feedtally.sinks.count_table import CountTableWriter, read_count_table, read_log
from feedtally.sources.archive import read_archive
from feedtally.sources.landing import (
    number_located_lines,
    pinned_splits,
    stream_landed_records,
    stream_landed_text,
    stream_landed_text_located,
)

DAILY_COUNT_SCHEMA = "country STRING, date STRING, count INT"
ROWS = "rows"
BATCH = "batch_id"


def lasting_batch_id(batch: DataFrame, batch_id: int) -> str:
    """A micro-batch's name for good: its stream's id and its number.

    Numbers start again at 0 with every new checkpoint folder, so several streams, or
    one started afresh, would repeat them. The stream's id lies in its checkpoint: it
    outlives restarts and is new with a new checkpoint.
    """
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_id:012d}"


def _start(stream_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_event_counts_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    years: Iterable[int] = events.DEFAULT_YEARS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
    count_type: str = "int",
) -> StreamingQuery:
    """Keep the country/day count table of the chosen years current as feed files land."""
    years = tuple(years)
    parsed = events.parse_events(stream_landed_text(spark, landing, max_files_per_trigger, processed_dir))
    kept = parsed.filter(F.col("reason").isNull() & F.col("year").isin(list(years)))
    writer = CountTableWriter(table, ["country", "date"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy("country", "date").agg(row_count(count_type))
        writer.merge(batch.sparkSession, lasting_batch_id(batch, batch_id), batch_counts)

    return _start(kept.select("country", "date").writeStream.foreachBatch(merge), checkpoint, available_now)


def read_daily_counts(spark: SparkSession, table: str, count_type: str = "int") -> DataFrame:
    return read_count_table(spark, table, f"country STRING, date STRING, count {count_type}")


def word_counts_stream(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
    count_type: str = "int",
) -> StreamingQuery:
    """Keep the token count table current as free-text files land."""
    tokens = words.words(stream_landed_text(spark, landing, max_files_per_trigger, processed_dir))
    writer = CountTableWriter(table, ["word"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch_counts = batch.groupBy("word").agg(row_count(count_type))
        writer.merge(batch.sparkSession, lasting_batch_id(batch, batch_id), batch_counts)

    return _start(tokens.writeStream.foreachBatch(merge), checkpoint, available_now)


def read_word_counts(spark: SparkSession, table: str, count_type: str = "int") -> DataFrame:
    return read_count_table(spark, table, f"word STRING, count {count_type}")


def _file_sink(rows: DataFrame, out: str):
    return rows.writeStream.format("parquet").option("path", out).partitionBy(OUTCOME)


def typed_event_ingest_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
) -> StreamingQuery:
    """Append typed events and quarantined lines of newly landed record files to ``out``."""
    parsed = events.parse_events(stream_landed_records(spark, landing, max_files_per_trigger, processed_dir))
    return _start(_file_sink(ingest_rows(parsed), out), checkpoint, available_now)


def typed_event_ingest_text_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
) -> StreamingQuery:
    """Typed ingest from a landing folder of plain text deliveries, line numbers counted.

    A file always lands whole in one micro-batch, so each micro-batch numbers
    its own lines (see ``number_located_lines``). Its rows are written under
    ``batch_id=<stream and number>/outcome=...`` with dynamic partition overwrite: a
    micro-batch replayed after a restart replaces its own output instead of adding to
    it, and other streams may write to the same folder.
    """
    located = stream_landed_text_located(spark, landing, max_files_per_trigger, processed_dir)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        with pinned_splits(batch.sparkSession):
            rows = ingest_rows(events.parse_events(number_located_lines(batch)))
            (
                rows.withColumn(BATCH, F.lit(lasting_batch_id(batch, batch_id)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(BATCH, OUTCOME)
                .parquet(out)
            )

    return _start(located.writeStream.foreachBatch(ingest), checkpoint, available_now)


def event_rejects_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
) -> StreamingQuery:
    """Append the feed lines the strict parser rejects to a quarantine folder."""
    parsed = events.parse_events(stream_landed_records(spark, landing, max_files_per_trigger, processed_dir))
    rejected = events.event_rejects(parsed)
    writer = rejected.writeStream.format("parquet").option("path", out)
    return _start(writer, checkpoint, available_now)


def counts_text_to_parquet_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
) -> StreamingQuery:
    """Append typed count rows of newly landed count-table files, and their rejects, to ``out``."""
    parsed = counts.parse_count_lines(stream_landed_text(spark, landing, max_files_per_trigger, processed_dir))
    valid = F.col("reason").isNull()
    rows = parsed.select(
        "file_name",
        "arrived_at",
        F.when(valid, F.col("country")).alias("country"),
        F.when(valid, F.col("date")).alias("date"),
        F.when(valid, F.col("count")).alias("count"),
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit(ROWS)).otherwise(F.lit(QUARANTINE)).alias(OUTCOME),
    )
    return _start(_file_sink(rows, out), checkpoint, available_now)


def read_outcome(spark: SparkSession, out: str, outcome: str, columns: list[str]) -> DataFrame:
    """Committed rows of one outcome of a streaming file sink folder."""
    return spark.read.parquet(out).filter(F.col(OUTCOME) == outcome).select(*columns)


ARCHIVE_COMMITS = "_commits"
ARCHIVE_COMMIT_SCHEMA = (
    "batch_id STRING, archive STRING, processed BIGINT, errors BIGINT, written BIGINT, level INT, replaces ARRAY<STRING>"
)
# So many archive folders of one level are merged into one of the next.
ARCHIVES_PER_LEVEL = 16


def _archive_commits(spark: SparkSession, root: str) -> DataFrame | None:
    return read_log(spark, f"{root}/{ARCHIVE_COMMITS}", ARCHIVE_COMMIT_SCHEMA)


def _live_archives(log: DataFrame) -> list[tuple[int, str]]:
    """Level and path of the folders that hold all entries now: a few for each level."""
    replaced = log.select(F.explode("replaces").alias("archive"))
    live = log.join(replaced, "archive", "left_anti").select("level", "archive")
    return sorted((row["level"], row["archive"]) for row in live.collect())


def _record(session: SparkSession, root: str, *row) -> None:
    commit = session.createDataFrame([row], ARCHIVE_COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").parquet(f"{root}/{ARCHIVE_COMMITS}")


def _merge_archives(session: SparkSession, root: str, live: list[tuple[int, str]], width: int) -> list[tuple[int, str]]:
    """Merge the folders of every level that has ``width`` of them; return those that are left."""
    level = 0
    while level <= max((own for own, _ in live), default=-1):
        full = [path for own, path in live if own == level]
        if len(full) >= width:
            target = f"{root}/merged-{uuid.uuid4().hex}"
            write_archive(read_archive(session, full), target)
            _record(session, root, None, target, 0, 0, 0, level + 1, full)
            live = [one for one in live if one[0] != level] + [(level + 1, target)]
        level += 1
    return live


def donation_ingest_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processed_dir: str | None = None,
    archives_per_level: int = ARCHIVES_PER_LEVEL,
) -> StreamingQuery:
    """Archive the valid donation lines of newly landed files, one archive folder per micro-batch.

    Each micro-batch writes a block-compressed archive folder and then appends a
    commit row with its processed and error counts; readers only use committed
    folders, and a micro-batch found in the commit log is not written again. Every
    ``archives_per_level`` folders are merged into one, and as many merged ones into a
    larger one, so readers list few folders after any number of micro-batches.

    Only one stream may write to ``root`` at a time: two would disturb each other's commits
    and could both merge the same folder. Give each its own and read them together.
    """
    lines = stream_landed_text(spark, landing, max_files_per_trigger, processed_dir)
    # Only the first micro-batch of a run can be a replay of one committed
    # before a restart; later ones are new, so the log is not read again.
    replay_checked = []
    live: list[tuple[int, str]] = []

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, lasting_batch_id(batch, batch_id)
        if not replay_checked:
            log = _archive_commits(session, root)
            if log is not None and log.filter(F.col("batch_id") == name).limit(1).count():
                return
            replay_checked.append(name)
            live[:] = [] if log is None else _live_archives(log)
        target = f"{root}/batch-{name}-{uuid.uuid4().hex}"
        processed, errors = write_archive_counting(donations.parse_donations(batch), target)
        _record(session, root, name, target, processed, errors, processed - errors, 0, [])
        live[:] = _merge_archives(session, root, [*live, (0, target)], archives_per_level)

    return _start(lines.writeStream.foreachBatch(ingest), checkpoint, available_now)


def read_ingested_donations(spark: SparkSession, root: str) -> DataFrame:
    """Every committed archive entry of a donation ingest folder."""
    log = _archive_commits(spark, root)
    folders = [] if log is None else [path for _, path in _live_archives(log)]
    if not folders:
        return spark.createDataFrame([], "key STRING, donation_id STRING, project_id STRING, donor_city STRING")
    return read_archive(spark, folders)


def donation_ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running processed, errors and written counts over all committed micro-batches."""
    log = _archive_commits(spark, root)
    if log is None:
        return spark.createDataFrame([(0, 0, 0)], "processed BIGINT, errors BIGINT, written BIGINT")
    return log.agg(
        F.coalesce(F.sum("processed"), F.lit(0)).alias("processed"),
        F.coalesce(F.sum("errors"), F.lit(0)).alias("errors"),
        F.coalesce(F.sum("written"), F.lit(0)).alias("written"),
    )
