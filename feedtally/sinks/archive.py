"""Donation archives: Hadoop SequenceFiles of ``Text`` keys and ``Text`` values.

Each valid donation becomes one entry keyed by its donation id. The value holds
donation_id, project_id and donor_city joined by tabs; parsed fields never hold
a tab, so the value splits back into the same three fields. Nothing is sorted
or de-duplicated.

Spark's DataFrame writers have no SequenceFile format, so entries go through the
RDD Hadoop output API, one part file per task, compressed with Hadoop's
``DefaultCodec`` (zlib).
"""

from __future__ import annotations

from pyspark import AccumulatorParam, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.functions.text import tab_join

SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
TEXT_WRITABLE = "org.apache.hadoop.io.Text"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
COMPRESSION_TYPES = ("BLOCK", "RECORD", "NONE")
ARCHIVED_FIELDS = ["donation_id", "project_id", "donor_city"]


def _entry_value() -> Column:
    """Tab-joined fields; a NULL or a tab inside a field fails the job.

    Such a field could not be restored from the joined value, so it is refused
    instead of being archived wrongly.
    """
    unsafe = None
    for name in ARCHIVED_FIELDS:
        bad = F.col(name).isNull() | F.col(name).contains("\t")
        unsafe = bad if unsafe is None else unsafe | bad
    return F.when(
        unsafe, F.raise_error(F.lit("donation fields must be non-null and free of tabs"))
    ).otherwise(tab_join(*ARCHIVED_FIELDS))


def archive_entries(records: DataFrame) -> DataFrame:
    """``key, value`` pairs for ``donation_id, project_id, donor_city`` rows."""
    return records.select(F.col("donation_id").alias("key"), _entry_value().alias("value"))


def hadoop_compression_conf(compression_type: str = "BLOCK", codec: str = DEFAULT_CODEC) -> dict[str, str]:
    """Hadoop output settings for a SequenceFile compression type."""
    kind = compression_type.upper()
    if kind not in COMPRESSION_TYPES:
        raise ValueError(f"compression type must be one of {COMPRESSION_TYPES}")
    conf = {"mapreduce.output.fileoutputformat.compress": "false" if kind == "NONE" else "true"}
    if kind != "NONE":
        conf["mapreduce.output.fileoutputformat.compress.type"] = kind
        conf["mapreduce.output.fileoutputformat.compress.codec"] = codec
    return conf


def write_archive(records: DataFrame, path: str, compression_type: str = "BLOCK") -> None:
    """Write donation rows as a SequenceFile folder; an existing path is an error."""
    pairs = archive_entries(records).rdd.map(tuple)
    pairs.saveAsNewAPIHadoopFile(
        path,
        SEQUENCE_OUTPUT_FORMAT,
        keyClass=TEXT_WRITABLE,
        valueClass=TEXT_WRITABLE,
        conf=hadoop_compression_conf(compression_type),
    )


class _ByPartition(AccumulatorParam):
    """Counts of each partition: a partition that runs again replaces what it said before."""

    def zero(self, value: dict) -> dict:
        return {}

    def addInPlace(self, value1: dict, value2: dict) -> dict:
        value1.update(value2)
        return value1


def _keep_valid_and_count(counts):
    """Partition function: yield the pairs of valid rows, count every row and the invalid ones."""

    def run(rows):
        seen = rejected = 0
        for ok, key, value in rows:
            seen += 1
            if ok:
                yield key, value
            else:
                rejected += 1
        counts.add({TaskContext.get().partitionId(): (seen, rejected)})

    return run


def write_archive_counting(
    parsed: DataFrame, path: str, compression_type: str = "BLOCK", valid_col: str = "valid"
) -> tuple[int, int]:
    """Archive the rows where ``valid_col`` holds and return (lines processed, lines rejected).

    One pass over the input: the counts are taken by accumulators inside the
    tasks that write the archive. PySpark may run the first partitions once more
    to look for a record before it saves, so each partition's counts are kept
    under its number and count once however often it runs.
    Invalid rows cross into Python as a flag only.
    """
    sc = parsed.sparkSession.sparkContext
    counts = sc.accumulator({}, _ByPartition())
    valid = F.col(valid_col)
    rows = parsed.select(
        valid.alias("ok"),
        F.when(valid, F.col("donation_id")).alias("key"),
        F.when(valid, _entry_value()).alias("value"),
    )
    pairs = rows.rdd.mapPartitions(_keep_valid_and_count(counts))
    pairs.saveAsNewAPIHadoopFile(
        path,
        SEQUENCE_OUTPUT_FORMAT,
        keyClass=TEXT_WRITABLE,
        valueClass=TEXT_WRITABLE,
        conf=hadoop_compression_conf(compression_type),
    )
    return sum(seen for seen, _ in counts.value.values()), sum(bad for _, bad in counts.value.values())
