"""Event feed parsing, rejects and daily counts.

A feed line is a tab-separated event report. Three positions matter: 1 is the
event day as ``YYYYMMDD``, 3 is the year and 51 is the action country code.

Two parsers read it:

- The **lenient** parser needs 52 fields and takes the trimmed country and the
  trimmed day exactly as written.
- The **strict** parser also needs a day of at least 8 characters and an integer
  year; it writes the day as ``YYYY-MM-DD``. A line that fails gets the reason of
  its first failing check: ``fields``, ``day`` or ``year``.

Country and day are grouping keys; the year is used for filtering only, so lines
of one country and day merge even when their years differ.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.functions.counting import row_count
from feedtally.functions.fields import dash_day, field_at, has_fields, parse_int, trim_field, with_line
from feedtally.operators.sql_text import fields, integer, trimmed

DAY_POS = 1
YEAR_POS = 3
COUNTRY_POS = 51
PUBLICATION_POS = 56
MIN_EVENT_FIELDS = COUNTRY_POS + 1
DEFAULT_YEARS = (2015, 2016)
DEFAULT_ONE_YEAR = "2014"

PROVENANCE = ["file_name", "arrived_at", "line_no"]

REJECT_FIELDS = "fields"
REJECT_DAY = "day"
REJECT_YEAR = "year"


def parse_events(lines: DataFrame, line_col: str = "value", publication: bool = False) -> DataFrame:
    """Add the parsed parts of each feed line, keeping every input column.

    Added columns: ``lenient`` (the line has 52 fields), ``country`` and ``day``
    (trimmed, as written), ``year_text`` (trimmed field 3), ``year`` (its integer
    value or NULL), ``date`` (the dashed day) and ``reason`` (NULL for a line the
    strict parser accepts). Field values are NULL on a line without 52 fields.
    With ``publication``, ``published`` (trimmed field 56, NULL when the line is
    shorter) is added too.

    Only three fields of some sixty are read, so the fields are found by
    searching the line's bytes for tabs instead of splitting it: nothing past
    field 51 (or 56) is scanned, decoded or copied, and the URL tail of a line
    is never touched. The trailing tabs are trimmed once per line.
    """
    line = F.col("_line")
    year_text = trim_field(field_at(line, YEAR_POS))
    # The checks, the fields and the year's value are computed once per line in
    # one generated struct, so predicates pushed below later projections reuse
    # them instead of searching the line again.
    parts = [
        has_fields(line, MIN_EVENT_FIELDS).alias("lenient"),
        trim_field(field_at(line, COUNTRY_POS)).alias("country"),
        trim_field(field_at(line, DAY_POS)).alias("day"),
        year_text.alias("year_text"),
        parse_int(year_text).alias("year"),
    ]
    if publication:
        parts += [
            has_fields(line, PUBLICATION_POS + 1).alias("has_published"),
            trim_field(field_at(line, PUBLICATION_POS)).alias("published"),
        ]
    generated = F.explode(F.array(F.struct(*parts))).alias("_parts")
    split = with_line(lines, line_col).select("*", generated).drop("_line")

    def part(name: str, present: str = "lenient") -> Column:
        return F.when(F.col(f"_parts.{present}"), F.col(f"_parts.{name}")).alias(name)

    columns = [F.col("_parts.lenient").alias("lenient"), part("country"), part("day"), part("year_text"), part("year")]
    if publication:
        columns.append(part("published", "has_published"))
    parsed = split.select(*[c for c in split.columns if c != "_parts"], *columns)
    reason = (
        F.when(~F.col("lenient"), F.lit(REJECT_FIELDS))
        .when(F.length("day") < 8, F.lit(REJECT_DAY))
        .when(F.col("year").isNull(), F.lit(REJECT_YEAR))
    )
    return parsed.select("*", dash_day(F.col("day")).alias("date"), reason.alias("reason"))


def _valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull())


def _in_years(years: Iterable[int]) -> Column:
    return F.col("year").isin(list(years))


def _count_by_day(events: DataFrame, date_col: str, count_type: str = "int") -> DataFrame:
    """One row per (country, date) with the number of events.

    Events are counted as 64-bit values and cast to ``count_type``; the default
    32-bit output fails on a count beyond 32 bits rather than wrapping, and
    ``count_type="bigint"`` keeps the full count. Spark aggregates partially
    before the shuffle, so a hot country such as ``US`` is reduced to one row per
    task and day before it moves.
    """
    return events.groupBy("country", F.col(date_col).alias("date")).agg(row_count(count_type))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Every line the strict parser accepts, in any year."""
    return _valid(parsed).select(*PROVENANCE, "country", "date", "year")


def event_rejects(parsed: DataFrame) -> DataFrame:
    """Lines the strict parser rejects, unchanged, with the first failing check."""
    return parsed.filter(F.col("reason").isNotNull()).select(*PROVENANCE, "reason", "value")


def lenient_events(parsed: DataFrame) -> DataFrame:
    """Every line with 52 fields: trimmed country and the day as written."""
    return parsed.filter("lenient").select(*PROVENANCE, "country", F.col("day").alias("date"))


def lenient_rejects(parsed: DataFrame) -> DataFrame:
    """Lines with fewer than 52 fields, unchanged."""
    return parsed.filter(~F.col("lenient")).select(*PROVENANCE, "value")


def daily_counts(
    parsed: DataFrame, years: Iterable[int] = DEFAULT_YEARS, count_type: str = "int"
) -> DataFrame:
    """Strictly valid events of the given years, counted per country and dashed day."""
    return _count_by_day(_valid(parsed).filter(_in_years(years)), "date", count_type)


def all_daily_counts(parsed: DataFrame) -> DataFrame:
    """Strictly valid events of all years, counted per country and dashed day as 64-bit numbers."""
    return _count_by_day(_valid(parsed), "date", "bigint")


def raw_daily_counts(parsed: DataFrame, count_type: str = "int") -> DataFrame:
    """Leniently accepted lines of all years, counted per country and day as written."""
    return _count_by_day(parsed.filter("lenient"), "day", count_type)


def yearly_counts(parsed: DataFrame) -> DataFrame:
    """Lenient daily counts apart by year text: ``year, country, date, count``."""
    kept = parsed.filter("lenient").groupBy(F.col("year_text").alias("year"), "country", F.col("day").alias("date"))
    return kept.agg(row_count("bigint"))


def one_year_daily_counts(
    parsed: DataFrame, year_text: str = DEFAULT_ONE_YEAR, count_type: str = "int"
) -> DataFrame:
    """Lenient daily counts of lines whose trimmed year text equals ``year_text``.

    The comparison is on text, so ``+2014``, ``02014`` and ``2014.0`` do not match.
    """
    kept = parsed.filter(F.col("lenient") & (F.col("year_text") == F.lit(year_text)))
    return _count_by_day(kept, "day", count_type)


def event_fingerprints(parsed: DataFrame) -> DataFrame:
    """Valid events with the MD5 of the raw line's UTF-8 bytes as lower-case hex."""
    return _valid(parsed).select(
        *PROVENANCE, F.md5(F.col("value")).alias("fingerprint"), "country", "date"
    )


# A dashed day that can name a calendar day: four digits without a leading zero,
# two, two. The calendar itself (month 13, February 30) is checked by the parse.
CALENDAR_DAY_PATTERN = r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}$"


def calendar_day(dashed: Column) -> Column:
    """The date a dashed day names, or NULL when it names none."""
    return F.when(dashed.rlike(CALENDAR_DAY_PATTERN), F.try_to_date(dashed, "yyyy-MM-dd"))


def publication_lag_counts(parsed: DataFrame) -> DataFrame:
    """Valid events of every year per country and days from event day to publication day.

    ``parsed`` comes from ``parse_events(..., publication=True)``. The
    publication day is field 56, read like the event day: trimmed, 8 or more
    characters, first eight dashed. ``lag_days`` is NULL when either day names
    no calendar day or the publication day is missing, so the counts still sum
    to the valid lines. A negative lag is an event reported before it happened.
    The groups are few (countries times lags), and the partial aggregate runs in
    the scan tasks, so even a country holding a large share of the feed moves as
    one row per task and lag.
    """
    published = F.col("published")
    pub_date = F.when(F.length(published) >= 8, calendar_day(dash_day(published)))
    lag = F.datediff(pub_date, calendar_day(F.col("date")))
    return (
        _valid(parsed)
        .groupBy("country", lag.cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


def country_event_trend(parsed: DataFrame) -> DataFrame:
    """Each country's daily events beside those of the seven days before.

    Valid events of all years whose dashed day is a calendar day. Days without events
    have no row and add nothing to ``week_before``. Counting comes first, so the window
    holds one row per day of a country, however many events the country has.
    """
    dashed = F.col("date")
    written = dashed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (dashed >= "0001")
    day = F.when(written, F.try_to_date(dashed, "yyyy-MM-dd"))
    counted = (
        _valid(parsed)
        .select("country", "date", F.unix_date(day).alias("_day"))
        .filter(F.col("_day").isNotNull())
        .groupBy("country", "date", "_day")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    week = Window.partitionBy("country").orderBy("_day").rangeBetween(-7, -1)
    return counted.select(
        "country", "date", "count", F.coalesce(F.sum("count").over(week), F.lit(0)).alias("week_before")
    )


def load_summary(parsed: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """One row: lines, lenient_accepted, valid, rejected and in_years.

    A single pass with one global aggregate; every task contributes a partial row.
    """
    valid = F.col("reason").isNull()
    totals = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("lenient")).alias("lenient_accepted"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & _in_years(years)).alias("in_years"),
    )
    return totals.select(
        "lines",
        "lenient_accepted",
        "valid",
        (F.col("lines") - F.col("valid")).alias("rejected"),
        "in_years",
    )


def delivery_summary(parsed: DataFrame) -> DataFrame:
    """Per delivery (file_name, arrived_at): lines, valid and rejected."""
    per_file = parsed.groupBy("file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
    )
    return per_file.withColumn("rejected", F.col("lines") - F.col("valid"))


def reject_summary(parsed: DataFrame) -> DataFrame:
    """Rejected lines per reason, for the reasons that occur."""
    return (
        parsed.filter(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


EVENT_COUNTS_BY_PUBLICATION_LAG_SQL = f"""
WITH split AS (
  SELECT value, {fields('value')} AS f FROM feed_lines
), parts AS (
  SELECT {trimmed('f[2]')} AS day, {trimmed('f[4]')} AS year_text, {trimmed('f[52]')} AS country,
         {trimmed('f[57]')} AS published, len(f) AS n
  FROM split
), dashed AS (
  SELECT country,
         substring(day, 1, 4) || '-' || substring(day, 5, 2) || '-' || substring(day, 7, 2) AS event_day,
         CASE WHEN length(published) >= 8 THEN
           substring(published, 1, 4) || '-' || substring(published, 5, 2) || '-' || substring(published, 7, 2)
         END AS pub_day
  FROM parts
  WHERE n >= 52 AND length(day) >= 8 AND {integer('year_text')} IS NOT NULL
), dated AS (
  SELECT country,
         CASE WHEN regexp_full_match(event_day, '[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(event_day, '%Y-%m-%d') AS DATE) END AS event_date,
         CASE WHEN regexp_full_match(pub_day, '[1-9][0-9]{{3}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(pub_day, '%Y-%m-%d') AS DATE) END AS pub_date
  FROM dashed
)
SELECT country, CAST(pub_date - event_date AS INTEGER) AS lag_days, count(*) AS events
FROM dated GROUP BY ALL
"""

_PARSED_FEED_SQL = f"""
WITH split AS (
  SELECT file_name, arrived_at, line_no, value, {fields('value')} AS f
  FROM feed_lines
), parts AS (
  SELECT *, len(f) >= 52 AS lenient,
         {trimmed('f[2]')} AS day, {trimmed('f[4]')} AS year_text,
         {trimmed('f[52]')} AS country
  FROM split
), typed AS (
  SELECT *, {integer('year_text')} AS year,
         substring(day, 1, 4) || '-' || substring(day, 5, 2) || '-' || substring(day, 7, 2) AS dashed
  FROM parts
), parsed AS (
  SELECT *, CASE WHEN NOT lenient THEN 'fields' WHEN length(day) < 8 THEN 'day'
                 WHEN year IS NULL THEN 'year' END AS reason
  FROM typed
)
"""

COUNTRY_EVENT_TREND_SQL = _PARSED_FEED_SQL + """
, days AS (
  SELECT country, dashed AS date, CAST(try_strptime(dashed, '%Y-%m-%d') AS DATE) AS day, count(*) AS count
  FROM parsed
  WHERE reason IS NULL AND regexp_full_match(dashed, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dashed >= '0001'
  GROUP BY country, dashed
)
SELECT country, date, count,
       CAST(coalesce((SELECT sum(count) FROM days b WHERE b.country = a.country
                      AND b.day BETWEEN a.day - 7 AND a.day - 1), 0) AS BIGINT) AS week_before
FROM days a WHERE day IS NOT NULL
"""

YEARLY_EVENT_TABLES_SQL = _PARSED_FEED_SQL + """
SELECT year_text AS year, country || chr(9) || day || chr(9) || CAST(count(*) AS VARCHAR) AS value
FROM parsed WHERE lenient GROUP BY year_text, country, day
"""

DAILY_EVENT_COUNTS_SQL = _PARSED_FEED_SQL + """
SELECT country, dashed AS date, CAST(count(*) AS INTEGER) AS count
FROM parsed WHERE reason IS NULL AND year IN (2015, 2016)
GROUP BY country, dashed
"""

DAILY_EVENT_COUNTS_CORRECTED_SQL = DAILY_EVENT_COUNTS_SQL.replace(
    "FROM feed_lines",
    """FROM (SELECT DISTINCT file_name, arrived_at, line_no, value FROM feed_lines
        QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name))""",
    1,
)

RAW_DAILY_EVENT_COUNTS_SQL = _PARSED_FEED_SQL + """
SELECT country, day AS date, CAST(count(*) AS INTEGER) AS count
FROM parsed WHERE lenient
GROUP BY country, day
"""

DAILY_EVENT_COUNTS_ONE_YEAR_SQL = _PARSED_FEED_SQL + """
SELECT country, day AS date, CAST(count(*) AS INTEGER) AS count
FROM parsed WHERE lenient AND year_text = '2014'
GROUP BY country, day
"""

TYPED_EVENTS_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, line_no, country, dashed AS date, year
FROM parsed WHERE reason IS NULL
"""

LENIENT_EVENTS_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, line_no, country, day AS date
FROM parsed WHERE lenient
"""

EVENT_LINE_REJECTS_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, line_no, reason, value
FROM parsed WHERE reason IS NOT NULL
"""

LENIENT_EVENT_REJECTS_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, line_no, value
FROM parsed WHERE NOT lenient
"""

EVENT_FINGERPRINTS_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, line_no, md5(value) AS fingerprint, country, dashed AS date
FROM parsed WHERE reason IS NULL
"""

EVENT_LOAD_SUMMARY_SQL = _PARSED_FEED_SQL + """
SELECT count(*) AS lines,
       count(*) FILTER (WHERE lenient) AS lenient_accepted,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND year IN (2015, 2016)) AS in_years
FROM parsed
"""

DELIVERY_LOAD_SUMMARY_SQL = _PARSED_FEED_SQL + """
SELECT file_name, arrived_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM parsed GROUP BY file_name, arrived_at
"""

EVENT_REJECT_SUMMARY_SQL = _PARSED_FEED_SQL + """
SELECT reason, count(*) AS lines
FROM parsed WHERE reason IS NOT NULL GROUP BY reason
"""
