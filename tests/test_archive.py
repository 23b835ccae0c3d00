"""Donation archives: round trip, dump format, compression audit and refusals."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from feedtally.plans.archive_jobs import archive_donations_job, export_archive_job, import_legacy_archive_job
from feedtally.sinks.archive import hadoop_compression_conf, write_archive
from feedtally.sources.archive import archive_compression, read_archive, read_legacy_archive
from feedtally.sources.sequence_files import read_header
from tests.helpers import assert_same_bag, spark_rows

# Made-up donation export lines, valid and invalid.
DONATION_LINES = [
    "d1\tp1\tOslo", "d2\tp1\t New York ", "d10\t\tRome", "d1\tp2\tLima\textra", "\tp3\tKyiv",
    "d3\tp3\t", "d4,p4,Bern", "", "d1\tp1\tOslo",
]


def _lines(spark):
    return spark.createDataFrame([(v,) for v in DONATION_LINES], "value STRING")


def test_round_trip_and_summary(spark, scratch):
    summary = archive_donations_job(spark, _lines(spark), f"{scratch}/archive")
    assert tuple(summary.first()) == (9, 3, 6)
    back = sorted(tuple(r) for r in read_archive(spark, f"{scratch}/archive").collect())
    assert back == sorted([
        ("d1", "d1", "p1", "Oslo"), ("d2", "d2", "p1", " New York "), ("d10", "d10", "", "Rome"),
        ("d1", "d1", "p2", "Lima"), ("", "", "p3", "Kyiv"), ("d1", "d1", "p1", "Oslo"),
    ])


@pytest.mark.parametrize("kind", ["BLOCK", "RECORD", "NONE"])
def test_long_archives_of_each_kind(spark, scratch, kind):
    rows = [(f"d{i}", "p" * (i % 300), f"city {i}") for i in range(20_000)]
    write_archive(spark.createDataFrame(rows, "donation_id STRING, project_id STRING, donor_city STRING"), f"{scratch}/a", kind)
    assert_same_bag(spark_rows(read_archive(spark, f"{scratch}/a")), [(row[0], *row) for row in rows])


def test_dump_lines(spark, scratch):
    archive_donations_job(spark, _lines(spark), f"{scratch}/archive")
    assert export_archive_job(spark, f"{scratch}/archive", f"{scratch}/dump") is True
    dumped = sorted(r[0] for r in spark.read.text(f"{scratch}/dump").collect())
    assert "Hello\td1\td1|project=p1|city=Oslo" in dumped
    assert "Hello\td10\td10|project=|city=Rome" in dumped
    assert "Hello\t\t|project=p3|city=Kyiv" in dumped
    assert len(dumped) == 6


def test_compression_audit_reads_headers(spark, scratch):
    paths = []
    for kind in ("BLOCK", "RECORD", "NONE"):
        # Folder names deliberately do not say how the archive is compressed.
        path = f"{scratch}/archive-{len(paths)}"
        archive_donations_job(spark, _lines(spark), path, kind)
        paths.append(path)
    got = {r["archive"].rpartition("/")[2]: tuple(r)[1:] for r in archive_compression(spark, paths).collect()}
    assert got == {"archive-0": ("BLOCK", True), "archive-1": ("RECORD", False), "archive-2": ("NONE", False)}


def test_header_parser_rejects_other_files():
    with pytest.raises(ValueError):
        read_header(pa.BufferReader(b"PAR1...."))


def test_refuses_fields_with_tabs(spark, scratch):
    rows = spark.createDataFrame([("d\t1", "p", "c")], "donation_id STRING, project_id STRING, donor_city STRING")
    with pytest.raises((Py4JJavaError, PySparkException)):
        write_archive(rows, f"{scratch}/bad")


def test_archive_paths_for_arrow():
    from feedtally.sources.sequence_files import arrow_uri

    assert arrow_uri("file:/tmp/a/part-00000") == "file:///tmp/a/part-00000"
    assert arrow_uri("file:///tmp/a") == "file:///tmp/a"
    assert arrow_uri("s3a://bucket/archive/part-00000") == "s3://bucket/archive/part-00000"
    assert arrow_uri("hdfs://nn:8020/archive") == "hdfs://nn:8020/archive"


@pytest.mark.parametrize("good, bad", [(2, 2), (0, 8), (0, 0), (3, 0)])
def test_archived_lines_count_once(spark, scratch, good, bad):
    """Bad lines fill the first partitions, which PySpark looks into before it saves."""
    lines = ["bad,line"] * bad + ["d1\tp1\tOslo"] * good
    table = spark.createDataFrame([(v,) for v in lines], "value STRING").coalesce(1) if not lines else (
        spark.sparkContext.parallelize([(v,) for v in lines], 4).toDF("value STRING")
    )
    summary = archive_donations_job(spark, table, f"{scratch}/archive").first()
    assert tuple(summary) == (good + bad, bad, good)


def java_bytes(text: str) -> bytes:
    """A string as Java's data streams write it."""
    units = text.encode("utf-16-be")
    data = b""
    for i in range(0, len(units), 2):
        unit = units[i] << 8 | units[i + 1]
        data += b"\xc0\x80" if unit == 0 else chr(unit).encode("utf-8", "surrogatepass")
    return len(data).to_bytes(2, "big") + data


def write_legacy(spark, entries, path, kind="BLOCK", parts=2):
    """An archive of the older record class, written by Hadoop from raw bytes."""
    raw = [
        (bytearray(text_bytes(key)), bytearray(b"".join(map(java_bytes, fields)))) for key, *fields in entries
    ]
    spark.sparkContext.parallelize(raw, parts).saveAsNewAPIHadoopFile(
        path,
        "org.apache.hadoop.mapreduce.lib.output.SequenceFileAsBinaryOutputFormat",
        keyClass="org.apache.hadoop.io.BytesWritable",
        valueClass="org.apache.hadoop.io.BytesWritable",
        conf=hadoop_compression_conf(kind) | {"mapreduce.output.seqbinaryoutputformat.key.class": "org.apache.hadoop.io.Text"},
    )


def text_bytes(text: str) -> bytes:
    data = text.encode()
    if len(data) < 128:
        return bytes([len(data)]) + data
    size = (len(data).bit_length() + 7) // 8
    return bytes([144 - size]) + len(data).to_bytes(size, "big") + data


# Made-up donations with everything that the record's text form treats in its own way.
LEGACY = [("d1", "p1", "Oslo"), ("", "", ""), ("d\0", "p\U0001f600 x", "M\u00fcnchen \u6f22\ud7ff"), ("d1", "p1", "Oslo"), ("k" * 300, "y" * 65_535, " z ")]


@pytest.mark.parametrize("kind", ["BLOCK", "NONE"])
def test_legacy_archive_becomes_parquet(spark, scratch, kind):
    entries = [(fields[0], *fields) for fields in LEGACY]
    write_legacy(spark, entries, f"{scratch}/old", kind)
    import_legacy_archive_job(spark, f"{scratch}/old", f"{scratch}/table")
    assert_same_bag(spark_rows(spark.read.parquet(f"{scratch}/table")), entries)


@pytest.mark.parametrize("kind", ["BLOCK", "NONE"])
def test_files_larger_than_a_range_are_read_once(spark, scratch, kind):
    """Ranges of any size find every record exactly once, in files of many blocks."""
    draw = random.Random(1)
    entries = [(f"d{i}", f"d{i}", str(draw.getrandbits(4000)), "Rome") for i in range(3000)]
    write_legacy(spark, entries, f"{scratch}/old", kind, parts=1)
    for range_bytes in (37_777, 500_000, 1 << 30):
        assert_same_bag(spark_rows(read_legacy_archive(spark, f"{scratch}/old", range_bytes=range_bytes)), entries)


def test_empty_archive(spark, scratch):
    write_legacy(spark, [], f"{scratch}/old")
    assert read_legacy_archive(spark, f"{scratch}/old").count() == 0
