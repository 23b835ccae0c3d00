"""Reports over the line tables of a data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` (``<name>.parquet``) and returns a DataFrame without running it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.operators import counts, deliveries, donations, events, words
from feedtally.sources.tables import (
    COUNT_LINES,
    DOCUMENTS,
    DONATION_LINES,
    FEED_LINES,
    LINE_COLUMNS,
    TEXT_LINES,
    read_line_table,
    read_table,
    spread_thin_input,
)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return events.parse_events(read_line_table(spark, data_dir, FEED_LINES))


# Count and donation lines are short and are cut into at most four pieces; that
# work does not repay a shuffle, so a thin scan of them is parsed where it is read.


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.parse_count_lines(read_line_table(spark, data_dir, COUNT_LINES, spread=False))


def _donations(spark: SparkSession, data_dir: str) -> DataFrame:
    return donations.parse_donations(read_line_table(spark, data_dir, DONATION_LINES, spread=False))


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_line_table(spark, data_dir, TEXT_LINES)


# Event feed


def daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of 2015 and 2016 per country and dashed day."""
    return events.daily_counts(_feed(spark, data_dir))


def raw_daily_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leniently accepted lines of all years per country and day as written."""
    return events.raw_daily_counts(_feed(spark, data_dir))


def daily_event_counts_one_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient daily counts of lines whose trimmed year text is exactly ``2014``."""
    return events.one_year_daily_counts(_feed(spark, data_dir))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every strictly valid line as (country, dashed day, year), with provenance."""
    return events.typed_events(_feed(spark, data_dir))


def lenient_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with 52 fields as its trimmed country and day, with provenance."""
    return events.lenient_events(_feed(spark, data_dir))


def event_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the lines the strict parser rejects, with the reason."""
    return events.event_rejects(_feed(spark, data_dir))


def lenient_event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject log of the lenient parser: lines with fewer than 52 fields."""
    return events.lenient_rejects(_feed(spark, data_dir))


def event_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with the MD5 of their raw line."""
    return events.event_fingerprints(_feed(spark, data_dir))


def event_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row quality summary of the whole feed."""
    return events.load_summary(_feed(spark, data_dir))


def delivery_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, valid and rejected per delivered feed file."""
    return events.delivery_summary(_feed(spark, data_dir))


def event_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per reason."""
    return events.reject_summary(_feed(spark, data_dir))


def event_counts_by_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events per country and days between event day and publication day."""
    parsed = events.parse_events(read_line_table(spark, data_dir, FEED_LINES), publication=True)
    return events.publication_lag_counts(parsed)


# Deliveries


def delivery_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of any line table delivered more than once, and whether the deliveries agree.

    The audit is all aggregates that combine rows inside the scan tasks, so the
    tables are read as they lie, without first spreading thin scans.
    """
    tables = [
        read_table(spark, data_dir, name).select(F.lit(name).alias("source"), *LINE_COLUMNS)
        for name in deliveries.LINE_TABLES
    ]
    return deliveries.redeliveries(reduce(DataFrame.unionByName, tables))


# Count tables


def count_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of count lines that fail to parse, with the reason."""
    return counts.count_rejects(_counts(spark, data_dir))


def count_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial count tables merged: 64-bit totals and line counts per key."""
    return counts.count_totals(_counts(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every valid count line, without aggregating."""
    return counts.count_rows(_counts(spark, data_dir))


# Free text


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each token in the free-text lines."""
    return words.word_counts(_text(spark, data_dir))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its line and 1-based position."""
    return words.word_occurrences(_text(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = words.DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent tokens of the free text, ranked."""
    return words.top_words(words.word_counts(_text(spark, data_dir)), k)


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of the free text."""
    return words.approx_distinct_words(_text(spark, data_dir))


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies over the document corpus, same tokenizer as the free text."""
    docs = read_table(spark, data_dir, DOCUMENTS).select("doc_id", "text")
    docs = spread_thin_input(docs)
    return words.word_counts(docs, "text")


# Donations


def donation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid donation lines as (donation_id, project_id, donor_city)."""
    return donations.donation_records(_donations(spark, data_dir))


def donation_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donation lines processed and rejected."""
    return donations.donation_load_summary(_donations(spark, data_dir))


def donation_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of donation lines without three fields."""
    return donations.donation_rejects(_donations(spark, data_dir))


def donations_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid donations numbered in donation id order."""
    return donations.donations_by_id(_donations(spark, data_dir), spark)


def donation_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donation ids whose valid lines carry more than one (project, city) version."""
    return donations.donation_id_collisions(_donations(spark, data_dir))


# Checks across tables


def country_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events of each country beside its seven days before, to spot unusual days."""
    return events.country_event_trend(_feed(spark, data_dir))


def count_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries and dates on which the count tables disagree with the feed."""
    fresh = events.all_daily_counts(_feed(spark, data_dir))
    return counts.table_reconciliation(_counts(spark, data_dir), fresh)


def count_table_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose counts disagree between deliveries of one day's table."""
    return counts.table_conflicts(counts.parse_count_lines(read_table(spark, data_dir, "count_loads")))


COUNT_TABLE_RECONCILIATION_SQL = f"""
WITH feed AS (
  SELECT country, date, count(*) AS feed_count FROM ({events.TYPED_EVENTS_SQL}) GROUP BY country, date
), dashed AS (
  SELECT country, count, CASE WHEN regexp_full_match(date, '[0-9]{{8}}')
    THEN substring(date, 1, 4) || '-' || substring(date, 5, 2) || '-' || substring(date, 7, 2) ELSE date END AS date
  FROM ({counts.COUNTS_TEXT_TO_PARQUET_SQL})
), tables AS (
  SELECT country, date, CAST(sum(count) AS BIGINT) AS table_count FROM dashed GROUP BY country, date
)
SELECT country, date, feed_count, table_count FROM feed FULL JOIN tables USING (country, date)
WHERE feed_count IS DISTINCT FROM table_count
"""


def count_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the daily count tables, each country of a day as last loaded."""
    return counts.load_totals(counts.parse_count_lines(read_table(spark, data_dir, "count_loads")))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every field position of every feed delivery holds."""
    return deliveries.field_profile(read_line_table(spark, data_dir, FEED_LINES))


def word_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the free text that are one letter apart, the more frequent one first."""
    return words.spelling_variants(_text(spark, data_dir))
