"""Incremental upserts: daily feed deliveries into a count table, donation exports into a donation table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.counting import as_count, row_count
from feedtally.operators import deliveries, donations, events
from feedtally.session import checkpoint_root
from feedtally.sinks.count_table import (
    COMMIT_SCHEMA,
    COMMITS,
    is_applied,
    merge_batches,
    merge_counts,
    pending_batches,
    read_count_table,
    read_log,
)
from feedtally.sinks.version_table import merge_versions, read_version_table

MICROS_PER_DAY = 86_400_000_000


def arrival_day(arrived_at: Column) -> Column:
    """UTC calendar day of an arrival time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(arrived_at) / MICROS_PER_DAY).cast("int"))


def merge_delivery_day(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    day: dt.date,
    years: Iterable[int] = events.DEFAULT_YEARS,
    count_type: str = "int",
) -> bool:
    """Upsert the daily counts of the deliveries that arrived on ``day`` (UTC).

    The batch id is the ISO day. The range filter on ``arrived_at`` reaches the
    Parquet scan, so only that day's row groups are read. Returns False when the
    day was already applied. Merge a day only once it has ended: whatever arrives on
    it afterwards is not looked for again.
    """
    start = dt.datetime.combine(day, dt.time(), tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    day_lines = lines.filter((F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end)))
    day_counts = events.daily_counts(events.parse_events(day_lines), years, count_type)
    return merge_counts(spark, table, day.isoformat(), day_counts, ["country", "date"])


def merge_deliveries_by_day(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    years: Iterable[int] = events.DEFAULT_YEARS,
    before: dt.date | None = None,
    count_type: str = "int",
) -> list[str]:
    """Catch up on every ended arrival day of ``lines`` in day order; return the days applied now.

    Each UTC arrival day is one batch, identified by its ISO day. Only days earlier than
    ``before`` (by default today, in UTC) are merged, since more can arrive on a day
    until it ends. The arrival times alone tell which days are pending; then only those
    days' lines are read and parsed, once: one aggregate counts the kept events per
    arrival day, country and dashed day, with its partial step in the scan tasks. The
    days are added to the table together, and the commit log records each of them as
    its own batch in day order, so re-running after a failure applies only the days
    still missing. The per-day counts are checkpointed to the shared checkpoint folder,
    because the merge reads them twice.
    """
    before = before or dt.datetime.now(dt.timezone.utc).date()
    checkpoint_root(spark)
    day = F.date_format(arrival_day(F.col("arrived_at")), "yyyy-MM-dd")
    arrived = lines.select(day.alias("batch_id")).filter(F.col("batch_id") < before.isoformat()).distinct()
    # One row per pending day, which the calendar bounds.
    days = sorted(row["batch_id"] for row in pending_batches(spark, table, arrived).collect())
    if not days:
        return []
    start = dt.datetime.fromisoformat(days[0]).replace(tzinfo=dt.timezone.utc)
    end = dt.datetime.fromisoformat(days[-1]).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    # The range reaches the scan; the list of days drops what lies between them.
    in_range = (F.col("arrived_at") >= F.lit(start)) & (F.col("arrived_at") < F.lit(end))
    pending = lines.filter(in_range).filter(day.isin(days))
    kept = events.parse_events(pending).filter(F.col("reason").isNull() & F.col("year").isin(list(years)))
    per_day = kept.groupBy(day.alias("batch_id"), "country", "date").agg(row_count(count_type)).checkpoint(eager=True)
    merge_batches(spark, table, per_day, ["country", "date"], batch_ids=days)
    return days


NEWEST_LINE = ["arrived_at", "file_name", "line_no"]


def merge_donations(spark: SparkSession, lines: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Upsert the donations of newly delivered lines into ``table``, the newest version of each.

    The newest line of a donation id is that with the latest arrival, then the greatest
    file name, then the greatest line number; its empty fields replace older values too.
    Lines that name no donation go to the table ``quarantine``, each once however often
    it is merged.
    """
    named = _merge_named(spark, lines, quarantine)
    merge_versions(spark, table, named, ["donation_id"], NEWEST_LINE)


def read_donations(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest version of each donation merged so far."""
    return read_version_table(spark, table, ["donation_id"], NEWEST_LINE)


def _merge_named(spark: SparkSession, lines: DataFrame, quarantine: str | None) -> DataFrame:
    """The donations of ``lines``; those that name none are merged into ``quarantine``."""
    parsed = donations.parse_donations(lines)
    named = F.col("valid") & (F.col("donation_id") != "")
    if quarantine:
        rejected = parsed.filter(~named).select(*donations.PROVENANCE, "value")
        merge_versions(spark, quarantine, rejected, rejected.columns, donations.PROVENANCE)
    return parsed.filter(named).select(*donations.DONATION_COLUMNS, *donations.PROVENANCE)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame | None:
    """The lines that merges set aside."""
    return read_version_table(spark, quarantine, [*donations.PROVENANCE, "value"], donations.PROVENANCE)


def merge_donation_history(spark: SparkSession, lines: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Add newly delivered lines to the history of each donation, in whatever order deliveries are loaded.

    The table keeps what each donation was at each of its arrivals. Spans are drawn from
    that when it is read: a late delivery can split a span whose later arrivals only
    repeated it, so those have to be known.
    """
    named = _merge_named(spark, lines, quarantine)
    merge_versions(spark, table, named, ["donation_id", "arrived_at"], ["file_name", "line_no"])


def read_donation_history(spark: SparkSession, table: str) -> DataFrame | None:
    """Every version of each donation, from its first arrival to that of the next version."""
    arrivals = read_version_table(spark, table, ["donation_id", "arrived_at"], ["file_name", "line_no"])
    return None if arrivals is None else donations.versions_over_time(arrivals)


COUNTED_DELIVERIES = "deliveries"


def _counted_deliveries(spark: SparkSession, table: str) -> DataFrame | None:
    """What each merged delivery counted: rows of batches whose changes are in the table."""
    written = read_log(spark, f"{table}/{COUNTED_DELIVERIES}", DELIVERY_COUNTS_SCHEMA)
    if written is None:
        return None
    # A batch that failed half-way and ran again was written twice, with the same rows.
    log = read_log(spark, f"{table}/{COMMITS}", COMMIT_SCHEMA)
    return None if log is None else written.join(log.select("batch_id"), "batch_id", "left_semi").drop("batch_id").distinct()


DELIVERY_COUNTS_SCHEMA = "file_name STRING, arrived_at TIMESTAMP, country STRING, date STRING, count BIGINT, batch_id STRING"


def merge_corrected_deliveries(
    spark: SparkSession, lines: DataFrame, table: str, batch_id: str, years: Iterable[int] = events.DEFAULT_YEARS
) -> bool:
    """Update daily event counts with whole deliveries; one that replaces another takes back what that counted.

    Beside the counts, the table keeps what the deliveries of each file counted. A batch's
    changes are the counts of every file's latest delivery in it, less those of the file's
    delivery before, if that was older; a delivery older than what is known changes nothing.
    Both are read only once the batch is in the commit log, so it counts once. Returns False
    if it is there already.
    """
    if is_applied(spark, table, batch_id):
        return False
    checkpoint_root(spark)
    place = ["file_name", "arrived_at"]
    delivered = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    parsed = events.parse_events(deliveries.latest_deliveries(lines))
    valid = parsed.filter(F.col("reason").isNull() & F.col("year").isin(list(years)))
    counted = valid.groupBy(*place, "country", "date").agg(F.count(F.lit(1)).alias("count"))
    # A delivery without anything to count still replaces the one before.
    counts = delivered.join(counted, place, "left").withColumn("count", F.coalesce("count", F.lit(0)))
    earlier = _counted_deliveries(spark, table)
    if earlier is None:
        news, changes = counts, counts
    else:
        known = earlier.groupBy("file_name").agg(F.max("arrived_at").alias("known_at"))
        news = counts.join(known, "file_name", "left").filter("known_at IS NULL OR known_at < arrived_at")
        replaced = news.filter("known_at IS NOT NULL").select("file_name", F.col("known_at").alias("arrived_at")).distinct()
        taken_back = earlier.join(replaced, place, "left_semi").withColumn("count", -F.col("count"))
        news = news.drop("known_at")
        changes = news.unionByName(taken_back)
    changes = (
        changes.filter("country IS NOT NULL")
        .groupBy("country", "date")
        .agg(F.sum("count").alias("count"))
        .filter("count != 0")
        .checkpoint(eager=True)
    )
    news.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(f"{table}/{COUNTED_DELIVERIES}")
    return merge_counts(spark, table, batch_id, changes, ["country", "date"])


def read_corrected_counts(spark: SparkSession, table: str, count_type: str = "int") -> DataFrame:
    """Counts of each country and dashed day that has any."""
    counts = read_count_table(spark, table, "country STRING, date STRING, count BIGINT").filter("count != 0")
    return counts.select("country", "date", as_count(F.col("count"), count_type).alias("count"))
