"""Count tables written as text: ``country``, tab, ``date``, tab, ``count``.

Such tables come from earlier runs and from hand edits, so the same
(country, date) appears in many files as partial counts. A line is valid when it
has 3 fields and its trimmed field 2 is a 32-bit integer; country and date are
the trimmed fields 0 and 1 exactly as written, so ``20150101`` and
``2015-01-01`` stay different keys. Extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.fields import dash_day, parse_int, trim_field, with_fields
from feedtally.operators.sql_text import fields, integer, trimmed

MIN_COUNT_FIELDS = 3
REJECT_FIELDS = "fields"
REJECT_COUNT = "count"
PROVENANCE = ["file_name", "arrived_at", "line_no"]


def parse_count_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Add ``country``, ``date``, ``count`` and ``reason`` (NULL when valid)."""
    split = with_fields(lines, line_col, MIN_COUNT_FIELDS + 1)
    parts = split.select(
        "*",
        (F.size("_fields") >= MIN_COUNT_FIELDS).alias("_enough"),
        trim_field(F.get("_fields", 0)).alias("country"),
        trim_field(F.get("_fields", 1)).alias("date"),
        trim_field(F.get("_fields", 2)).alias("_count_text"),
    ).drop("_fields")
    count = parse_int(F.col("_count_text"))
    reason = F.when(~F.col("_enough"), F.lit(REJECT_FIELDS)).when(
        count.isNull(), F.lit(REJECT_COUNT)
    )
    return parts.select("*", count.alias("count"), reason.alias("reason")).drop(
        "_enough", "_count_text"
    )


def count_rows(parsed: DataFrame) -> DataFrame:
    """One typed row per valid line, repeated keys and repeated lines included."""
    return parsed.filter(F.col("reason").isNull()).select("country", "date", "count")


def count_rejects(parsed: DataFrame) -> DataFrame:
    """Invalid lines, unchanged, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(*PROVENANCE, "reason", "value")


def count_totals(parsed: DataFrame) -> DataFrame:
    """Merge partial counts: per (country, date), the 64-bit total and the line count."""
    return (
        parsed.filter(F.col("reason").isNull())
        .groupBy("country", "date")
        .agg(
            F.sum(F.col("count").cast("long")).alias("total"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def load_totals(parsed: DataFrame) -> DataFrame:
    """Totals per country and date in which a daily table that was loaded again counts once.

    ``parsed`` also has ``table_day``. Of the deliveries that hold a country of one day's
    table, only the latest counts, of those that arrived together the one with the greatest
    file name. Counts are summed up by delivery first, so few rows are compared.
    """
    delivery = F.struct("arrived_at", "file_name")
    lines = parsed.filter(F.col("reason").isNull()).select("table_day", "country", "date", "count", *PROVENANCE)
    per_load = (
        lines.dropDuplicates(["table_day", *PROVENANCE])
        .groupBy("table_day", "country", "date", "file_name", "arrived_at")
        .agg(F.sum(F.col("count").cast("long")).alias("total"))
    )
    latest = F.max(delivery).over(Window.partitionBy("table_day", "country"))
    current = per_load.withColumn("_latest", latest).filter(F.col("_latest") == delivery)
    return current.groupBy("country", "date").agg(F.sum("total").alias("total"))


def table_reconciliation(parsed_counts: DataFrame, event_counts: DataFrame) -> DataFrame:
    """Where the count tables and fresh event counts disagree.

    ``event_counts`` has ``country``, ``date`` (dashed) and ``count``. One row per
    country and date whose two totals differ; a total is NULL where its side has no
    line, and NULL differs from 0. A table's date of eight digits is dashed first.
    """
    date = F.when(F.col("date").rlike(r"\A[0-9]{8}\z"), dash_day(F.col("date"))).otherwise(F.col("date"))
    tables = count_totals(parsed_counts.withColumn("date", date)).select(
        "country", "date", F.col("total").alias("table_count")
    )
    feed = event_counts.select("country", "date", F.col("count").cast("long").alias("feed_count"))
    differing = ~F.col("feed_count").eqNullSafe(F.col("table_count"))
    return feed.join(tables, ["country", "date"], "full").filter(differing).select(
        "country", "date", "feed_count", "table_count"
    )


def table_conflicts(parsed: DataFrame) -> DataFrame:
    """Keys whose totals disagree between deliveries of one day's count table.

    ``parsed`` also has ``table_day``. Capture copies of a line count once. Within a
    delivery a key's partial counts add up. One row per (table_day, country, date) that
    at least two deliveries hold with different totals.
    """
    valid = parsed.filter(F.col("reason").isNull())
    lines = valid.select(*PROVENANCE, "table_day", "country", "date", F.col("count").cast("long").alias("count")).distinct()
    totals = lines.groupBy("file_name", "arrived_at", "table_day", "country", "date").agg(F.sum("count").alias("total"))
    return (
        totals.groupBy("table_day", "country", "date")
        .agg(F.count(F.lit(1)).alias("deliveries"), F.min("total").alias("lowest"), F.max("total").alias("highest"))
        .filter("lowest < highest")
    )


_PARSED_COUNTS_SQL = f"""
WITH split AS (
  SELECT file_name, arrived_at, line_no, value, {fields('value')} AS f FROM count_lines
), parsed AS (
  SELECT *, {trimmed('f[1]')} AS country, {trimmed('f[2]')} AS date,
         {integer(trimmed('f[3]'))} AS count, len(f) AS n
  FROM split
), checked AS (
  SELECT *, CASE WHEN n < 3 THEN 'fields' WHEN count IS NULL THEN 'count' END AS reason
  FROM parsed
)
"""

COUNTS_TEXT_TO_PARQUET_SQL = _PARSED_COUNTS_SQL + """
SELECT country, date, count FROM checked WHERE reason IS NULL
"""

COUNT_LINE_REJECTS_SQL = _PARSED_COUNTS_SQL + """
SELECT file_name, arrived_at, line_no, reason, value FROM checked WHERE reason IS NOT NULL
"""

COUNT_TABLE_TOTALS_SQL = _PARSED_COUNTS_SQL + """
SELECT country, date, sum(CAST(count AS BIGINT)) AS total, count(*) AS lines
FROM checked WHERE reason IS NULL GROUP BY country, date
"""

COUNT_TABLE_CONFLICTS_SQL = _PARSED_COUNTS_SQL.replace(
    "FROM count_lines", "FROM (SELECT DISTINCT ON (file_name, arrived_at, line_no) * FROM count_loads)"
).replace("SELECT file_name,", "SELECT table_day, file_name,", 1) + """
, totals AS (
  SELECT table_day, country, date, file_name, arrived_at, CAST(sum(count) AS BIGINT) AS total
  FROM checked WHERE reason IS NULL GROUP BY ALL
)
SELECT table_day, country, date, count(*) AS deliveries, min(total) AS lowest, max(total) AS highest
FROM totals GROUP BY table_day, country, date HAVING min(total) <> max(total)
"""

COUNT_LOAD_TOTALS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT table_day, file_name, arrived_at, line_no, {fields('value')} AS f FROM count_loads
), valid AS (
  SELECT table_day, file_name, arrived_at, {trimmed('f[1]')} AS country, {trimmed('f[2]')} AS date,
         {integer(trimmed('f[3]'))} AS count
  FROM lines WHERE len(f) >= 3
), current AS (
  SELECT * FROM valid WHERE count IS NOT NULL
  QUALIFY (arrived_at, encode(file_name)) = max((arrived_at, encode(file_name))) OVER (PARTITION BY table_day, country)
)
SELECT country, date, CAST(sum(count) AS BIGINT) AS total FROM current GROUP BY country, date
"""
