"""Donation exports: positional projection, rejects, ordering and rendering.

A donation line is tab-separated. Fields 0, 1 and 2 are the donation id, the
project id and the donor city, taken exactly as written (no trimming, case and
padding kept). A line needs 3 fields after trailing empty fields are dropped;
comma-separated and empty lines therefore fail, while a header line with three
fields passes like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedtally.functions.fields import with_fields
from feedtally.operators.sql_text import fields
from feedtally.session import checkpoint_root

MIN_DONATION_FIELDS = 3
DONATION_COLUMNS = ["donation_id", "project_id", "donor_city"]
PROVENANCE = ["file_name", "arrived_at", "line_no"]


def parse_donations(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Add ``valid`` and the three donation fields (NULL when the line is short)."""
    split = with_fields(lines, line_col, MIN_DONATION_FIELDS + 1)
    return split.select(
        "*",
        (F.size("_fields") >= MIN_DONATION_FIELDS).alias("valid"),
        *[F.get("_fields", pos).alias(name) for pos, name in enumerate(DONATION_COLUMNS)],
    ).drop("_fields")


def donation_records(parsed: DataFrame) -> DataFrame:
    """One row per valid line; repeated ids and repeated lines stay separate rows."""
    return parsed.filter("valid").select(*DONATION_COLUMNS)


def donation_rejects(parsed: DataFrame) -> DataFrame:
    """Lines that do not have three fields, unchanged."""
    return parsed.filter(~F.col("valid")).select(*PROVENANCE, "value")


def donation_load_summary(parsed: DataFrame) -> DataFrame:
    """One row: ``processed`` counts every line, ``errors`` the invalid ones."""
    return parsed.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("valid")).alias("errors"),
    )


def donation_id_collisions(parsed: DataFrame) -> DataFrame:
    """Donation ids that recur with a different project or city.

    One row per id whose valid lines carry more than one distinct
    (project_id, donor_city) pair: ``lines`` is how many valid lines hold the id
    and ``versions`` how many distinct pairs they carry. Exact repeats of one
    line are one version. Spark aggregates the (id, project, city) triples
    partially before each shuffle, so an id repeated on a large share of the
    lines moves as one row per task and version, never as its raw lines.
    """
    per_id = (
        parsed.filter("valid")
        .groupBy("donation_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("project_id", "donor_city").alias("versions"),
        )
    )
    return per_id.filter(F.col("versions") > 1)


def donations_by_id(parsed: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Valid donations with ``pos``, their 1-based place in donation id order.

    Ids compare as strings, character by character, so ``d10`` precedes ``d2``
    and ``''`` comes first. The work is distributed:

    1. A range-partitioned sort on the id, with the line's provenance and then
       its position in the scan as tie-breaks, so that one very frequent id, or
       one line captured very many times, still spreads over tasks.
    2. The sorted rows are checkpointed to the cluster's checkpoint folder, so the
       partition layout the positions are computed from cannot change when a
       task is re-run.
    3. Each partition's row count (one row per partition) gives its offset; the
       small offset table is broadcast back to number the rows.
    """
    spark = spark or parsed.sparkSession
    checkpoint_root(spark)
    valid = parsed.filter("valid").select(
        *DONATION_COLUMNS, *PROVENANCE, F.monotonically_increasing_id().alias("_scan_pos")
    )
    ordered = (
        valid.orderBy("donation_id", *PROVENANCE, "_scan_pos")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    # The offset table has one row per sorted partition, a bound set by the
    # shuffle partition count and independent of the data volume.
    numbered = ordered.join(F.broadcast(offsets), "_part")
    first_row_id = F.shiftleft(F.col("_part").cast("long"), 33)
    pos = F.col("_offset") + (F.col("_row") - first_row_id) + 1
    return numbered.select(pos.cast("long").alias("pos"), *DONATION_COLUMNS)


def versions_over_time(arrivals: DataFrame) -> DataFrame:
    """Spans in which a donation kept one project and city, from what it was at each of its arrivals."""
    by_arrival = Window.partitionBy("donation_id").orderBy("arrived_at")
    state = F.struct("project_id", "donor_city")
    changed = arrivals.withColumn("_before", F.lag(state).over(by_arrival)).filter(~F.col("_before").eqNullSafe(state))
    return changed.select(
        "donation_id",
        F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(by_arrival).alias("valid_to"),
        "project_id",
        "donor_city",
    )


_PARSED_DONATIONS_SQL = f"""
WITH split AS (
  SELECT file_name, arrived_at, line_no, value, {fields('value')} AS f FROM donation_lines
), parsed AS (
  SELECT *, len(f) >= 3 AS valid, f[1] AS donation_id, f[2] AS project_id, f[3] AS donor_city
  FROM split
)
"""

DONATION_RECORDS_SQL = _PARSED_DONATIONS_SQL + """
SELECT donation_id, project_id, donor_city FROM parsed WHERE valid
"""

DONATION_TABLE_SQL = _PARSED_DONATIONS_SQL + """
SELECT DISTINCT donation_id, project_id, donor_city, arrived_at FROM parsed WHERE valid AND donation_id <> ''
QUALIFY (arrived_at, encode(file_name), line_no)
        = max((arrived_at, encode(file_name), line_no)) OVER (PARTITION BY donation_id)
"""

DONATION_HISTORY_SQL = _PARSED_DONATIONS_SQL + """
, arrivals AS (
  SELECT DISTINCT donation_id, arrived_at, project_id, donor_city FROM parsed WHERE valid AND donation_id <> ''
  QUALIFY (encode(file_name), line_no) = max((encode(file_name), line_no)) OVER (PARTITION BY donation_id, arrived_at)
), changes AS (
  SELECT * FROM arrivals
  QUALIFY (project_id, donor_city) IS DISTINCT FROM
          lag((project_id, donor_city)) OVER (PARTITION BY donation_id ORDER BY arrived_at)
)
SELECT donation_id, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY donation_id ORDER BY arrived_at) AS valid_to, project_id, donor_city
FROM changes
"""

DONATION_LOAD_SUMMARY_SQL = _PARSED_DONATIONS_SQL + """
SELECT count(*) AS processed, count(*) FILTER (WHERE NOT valid) AS errors FROM parsed
"""

DONATION_LINE_REJECTS_SQL = _PARSED_DONATIONS_SQL + """
SELECT file_name, arrived_at, line_no, value FROM parsed WHERE NOT valid
"""

DONATION_ARCHIVE_ROUND_TRIP_SQL = _PARSED_DONATIONS_SQL + """
SELECT donation_id AS key, donation_id, project_id, donor_city FROM parsed WHERE valid
"""

DONATION_ARCHIVE_EXPORT_SQL = _PARSED_DONATIONS_SQL + """
SELECT 'Hello' || chr(9) || donation_id || chr(9) || donation_id || '|project=' || project_id
       || '|city=' || donor_city AS value
FROM parsed WHERE valid
"""

DONATION_ARCHIVE_WRITE_SQL = _PARSED_DONATIONS_SQL + """
SELECT count(*) AS processed, count(*) FILTER (WHERE NOT valid) AS errors,
       count(*) FILTER (WHERE valid) AS written
FROM parsed
"""

DONATION_ID_COLLISIONS_SQL = _PARSED_DONATIONS_SQL + """
SELECT donation_id, count(*) AS lines,
       count(DISTINCT (project_id, donor_city)) AS versions
FROM parsed WHERE valid
GROUP BY donation_id
HAVING count(DISTINCT (project_id, donor_city)) > 1
"""
