"""Delivery audits over line tables.

A line table holds one row per line of a delivered file: ``file_name``,
``arrived_at``, ``line_no`` and ``value``. A delivery is one (file_name,
arrived_at) pair; a file delivered again arrives under the same name later.
Rows equal in file_name, arrived_at and line_no are capture copies of one line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.functions.fields import TAB, TRIMMED_CHARS
from feedtally.operators.sql_text import fields, trimmed

FILE_KEY = ["source", "file_name"]


def redeliveries(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether every delivery held the same lines.

    ``lines`` has ``source`` (the table it came from), ``file_name``,
    ``arrived_at``, ``line_no`` and ``value``. One row per (source, file_name)
    with two or more deliveries: ``deliveries``, ``first_arrived_at``,
    ``last_arrived_at``, ``distinct_lines`` (distinct (line_no, value) pairs
    over all its deliveries) and ``identical`` (every delivery held exactly
    those pairs; capture copies do not matter).

    A file with D deliveries and L distinct lines is identical exactly when each
    of the L lines occurs in all D deliveries, that is when the number of
    deliveries holding each line sums to D * L. Lines are compared by line number
    and the MD5 digest of their text, so the shuffles carry 16 bytes per line
    instead of lines that can run to kilobytes; two different lines of one file
    would have to share a digest to be taken as equal. Only the lines of files
    delivered more than once are hashed at all. Every step after that is an
    aggregate that combines rows inside each task before it shuffles, so a file
    delivered many times, or holding a large share of all lines, is never
    gathered into one task.
    """
    per_file = (
        lines.groupBy(*FILE_KEY)
        .agg(
            F.count_distinct("arrived_at").alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .filter(F.col("deliveries") > 1)
    )
    repeated = lines.join(per_file.select(*FILE_KEY), FILE_KEY, "left_semi")
    digest = F.unhex(F.md5(F.col("value")))
    per_line = repeated.groupBy(*FILE_KEY, "line_no", digest.alias("digest")).agg(
        F.count_distinct("arrived_at").alias("present_in")
    )
    per_file_lines = per_line.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("present_in").alias("presence"),
    )
    # Both sides hold one row per file, so the join has no hot key.
    joined = per_file.join(per_file_lines, FILE_KEY)
    identical = F.col("presence") == F.col("deliveries") * F.col("distinct_lines")
    return joined.select(
        *FILE_KEY,
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        "distinct_lines",
        identical.alias("identical"),
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each file's latest delivery, each line number once.

    Earlier deliveries go as a whole, also lines that the latest lacks. Nothing is parsed.
    """
    latest = lines.groupBy("file_name").agg(F.max("arrived_at").alias("arrived_at"))
    kept = lines.join(latest, ["file_name", "arrived_at"], "left_semi")
    return kept.groupBy("file_name", "line_no", "arrived_at").agg(F.any_value("value").alias("value"))


NUMBER_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

_DELIVERY_FIELD = ["file_name", "arrived_at", "position"]
# How each figure of a field comes from single fields and, in the same way, from parts of them.
_FIGURES = {
    "present": ("sum", "long"),
    "filled": ("sum", "long"),
    "numbers": ("sum", "long"),
    "shortest": ("min", "int"),
    "longest": ("max", "int"),
    "lowest": ("min", "string"),
    "highest": ("max", "string"),
}


def _batch_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The field profile of each batch of ``file_name, arrived_at, value`` by itself."""
    for batch in batches:
        lines = pa.table({"file_name": batch.column("file_name"), "arrived_at": batch.column("arrived_at")})
        value = pc.ascii_rtrim(batch.column("value"), characters=TAB)
        # Splitting an empty line would give one empty field.
        some = pc.not_equal(value, "")
        split = pc.split_pattern(value.filter(some), TAB)
        line = pc.list_parent_indices(split).to_numpy()
        first = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
        text = pc.ascii_trim(pc.list_flatten(split), characters=TRIMMED_CHARS)
        filled = pc.not_equal(text, "")
        text = pc.if_else(filled, text, pa.scalar(None, text.type))
        length = pc.utf8_length(text)
        fields = lines.filter(some).take(pa.array(line))
        figures = {
            "position": pa.array((np.arange(len(line)) - first[line]).astype(np.int32)),
            "present": pa.array(np.ones(len(line), np.int64)),
            "filled": filled.cast(pa.int64()),
            "numbers": pc.match_substring_regex(text, NUMBER_PATTERN).fill_null(False).cast(pa.int64()),
            "shortest": length,
            "longest": length,
            "lowest": text,
            "highest": text,
        }
        for name, column in figures.items():
            fields = fields.append_column(name, column)
        summed = fields.group_by(_DELIVERY_FIELD).aggregate([(name, how) for name, (how, _) in _FIGURES.items()])
        parts = summed.select([*_DELIVERY_FIELD, *[f"{name}_{how}" for name, (how, _) in _FIGURES.items()]])
        yield from parts.rename_columns([*_DELIVERY_FIELD, *_FIGURES]).to_batches()


def field_profile(lines: DataFrame) -> DataFrame:
    """What each field position of a delivery holds, to find columns that shifted or broke.

    One row per delivery and position that a line of it has: how many lines have the field
    (``present``), with more than white space in it (``filled``), and with a plain number in
    it (``numbers``); lengths and first and last value of the filled ones.

    Spark finds the first and last of texts by sorting, and a line has dozens of fields.
    Each batch of lines is therefore summed up before, so that tasks sort one row per
    batch, delivery and position instead of every field.
    """
    arrived = lines.schema["arrived_at"].dataType.simpleString()
    columns = ", ".join(f"{name} {kind}" for name, (_, kind) in _FIGURES.items())
    parts = lines.select("file_name", "arrived_at", "value").mapInArrow(
        _batch_profiles, f"file_name string, arrived_at {arrived}, position int, {columns}"
    )
    whole = [getattr(F, how)(name).alias(name) for name, (how, _) in _FIGURES.items()]
    # Dealt first: where deliveries lie mixed, no task sorts all that it has read.
    return parts.repartition(*_DELIVERY_FIELD).groupBy(*_DELIVERY_FIELD).agg(*whole)


FIELD_PROFILE_SQL = f"""
WITH split AS (
  SELECT file_name, arrived_at, {fields('value')} AS f FROM feed_lines WHERE rtrim(value, chr(9)) <> ''
), flat AS (
  SELECT file_name, arrived_at, unnest(generate_series(0, len(f) - 1)) AS position, unnest(f) AS field FROM split
), texts AS (
  SELECT file_name, arrived_at, position, nullif({trimmed('field')}, '') AS text FROM flat
)
SELECT file_name, arrived_at, CAST(position AS INTEGER) AS position, count(*) AS present, count(text) AS filled,
       count(*) FILTER (WHERE regexp_full_match(text, '[+-]?[0-9]+([.][0-9]+)?')) AS numbers,
       CAST(min(length(text)) AS INTEGER) AS shortest, CAST(max(length(text)) AS INTEGER) AS longest,
       decode(min(encode(text))) AS lowest, decode(max(encode(text))) AS highest
FROM texts GROUP BY file_name, arrived_at, position
"""

LATEST_DELIVERIES_SQL = """
SELECT DISTINCT file_name, line_no, arrived_at, value FROM feed_lines
QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY file_name)
"""


# The line tables a data folder holds, audited together by DELIVERY_REDELIVERIES_SQL.
LINE_TABLES = ("feed_lines", "count_lines", "text_lines", "donation_lines")

# DuckDB statement of ``redeliveries`` over the four line tables; it compares the
# deliveries' sorted line lists directly instead of counting.
DELIVERY_REDELIVERIES_SQL = """
WITH lines AS (
  SELECT 'feed_lines' AS source, file_name, arrived_at, line_no, value FROM feed_lines
  UNION ALL SELECT 'count_lines', file_name, arrived_at, line_no, value FROM count_lines
  UNION ALL SELECT 'text_lines', file_name, arrived_at, line_no, value FROM text_lines
  UNION ALL SELECT 'donation_lines', file_name, arrived_at, line_no, value FROM donation_lines
), per_delivery AS (
  SELECT source, file_name, arrived_at,
         list(DISTINCT (line_no, value) ORDER BY (line_no, value)) AS line_set
  FROM lines GROUP BY source, file_name, arrived_at
), all_lines AS (
  SELECT source, file_name, count(DISTINCT (line_no, value)) AS distinct_lines
  FROM lines GROUP BY source, file_name
)
SELECT source, file_name, count(*) AS deliveries,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at,
       any_value(distinct_lines) AS distinct_lines,
       count(DISTINCT line_set) = 1 AS identical
FROM per_delivery JOIN all_lines USING (source, file_name)
GROUP BY source, file_name
HAVING count(*) > 1
"""
