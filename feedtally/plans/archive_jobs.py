"""Donation archive jobs: load lines into an archive, and dump an archive as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.text import render_donation, render_dump_line
from feedtally.operators.donations import parse_donations
from feedtally.sinks.archive import write_archive_counting
from feedtally.sinks.files import write_parquet, write_text
from feedtally.sources.archive import archive_compression, read_archive, read_legacy_archive

SUMMARY_SCHEMA = "processed BIGINT, errors BIGINT, written BIGINT"


def archive_donations_job(
    spark: SparkSession, lines: DataFrame, archive_path: str, compression_type: str = "BLOCK"
) -> DataFrame:
    """Archive the valid donation lines of ``lines`` (a ``value`` column); return the load summary.

    ``processed`` counts every line, ``errors`` the lines without three fields
    and ``written`` the archived entries, so written = processed - errors. The
    lines are read once; the counts are taken while the archive is written.
    """
    processed, errors = write_archive_counting(parse_donations(lines), archive_path, compression_type)
    return spark.createDataFrame([(processed, errors, processed - errors)], SUMMARY_SCHEMA)


def archive_dump_lines(archive: DataFrame) -> DataFrame:
    """Readable lines ``Hello``, tab, key, tab, ``id|project=..|city=..`` per entry."""
    rendered = render_donation(F.col("donation_id"), F.col("project_id"), F.col("donor_city"))
    return archive.select(render_dump_line(F.col("key"), rendered).alias("value"))


def export_archive_job(spark: SparkSession, archive_path: str, out_path: str) -> bool:
    """Dump every archive entry as a text line; return whether the archive is block compressed."""
    audit = archive_compression(spark, [archive_path]).first()
    write_text(archive_dump_lines(read_archive(spark, archive_path)), out_path)
    return bool(audit["block_compressed"]) if audit else False


def import_legacy_archive_job(spark: SparkSession, archive_path: str, out_path: str) -> None:
    """Archives of the older record class as a Parquet table of ``key, donation_id, project_id, donor_city``."""
    write_parquet(read_legacy_archive(spark, archive_path), out_path, compression="snappy")
