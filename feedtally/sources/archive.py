"""Reading donation archives back, and auditing how they are compressed.

Two kinds of archives are read. Those written by this library hold ``Text`` values, the
fields joined by tabs. Older ones hold a record class of their own: the donation's id,
project and city, each as a two-byte length and so many bytes of Java's modified UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.sinks.archive import ARCHIVED_FIELDS
from feedtally.sources.sequence_files import open_file, read_header, read_sequence_files, text_value


def _text_entries(keys: list[bytes], values: list[bytes]) -> list[list[bytes]]:
    return [list(map(text_value, keys)), list(map(text_value, values))]


def read_archive(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every archive entry as ``key, donation_id, project_id, donor_city``, duplicates kept."""
    entries = read_sequence_files(spark, paths, _text_entries, ["key", "value"])
    fields = F.split("value", "\t", -1)
    return entries.select(
        "key", *[F.get(fields, pos).alias(name) for pos, name in enumerate(ARCHIVED_FIELDS)]
    )


def _java_text(raw: bytes) -> bytes:
    """UTF-8 for Java's form of it: U+0000 in two bytes, and characters above U+FFFF as two surrogates."""
    if b"\xc0\x80" in raw:
        raw = raw.replace(b"\xc0\x80", b"\0")
    if b"\xed" in raw:
        units = raw.decode("utf-8", "surrogatepass").encode("utf-16-le", "surrogatepass")
        raw = units.decode("utf-16-le", "replace").encode()
    return raw


def _record_entries(keys: list[bytes], values: list[bytes]) -> list[list[bytes]]:
    fields: list[list[bytes]] = [[] for _ in ARCHIVED_FIELDS]
    for value in values:
        at = 0
        for field in fields:
            end = at + 2 + int.from_bytes(value[at : at + 2], "big")
            field.append(_java_text(value[at + 2 : end]))
            at = end
    return [list(map(text_value, keys)), *fields]


def read_legacy_archive(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """``read_archive`` for archives whose values are of the older record class, which need not be installed."""
    return read_sequence_files(spark, paths, _record_entries, ["key", *ARCHIVED_FIELDS], **options)


def _file_headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        kinds = []
        for path in pdf["path"]:
            with open_file(path) as file:
                kinds.append(read_header(file).compression)
        yield pd.DataFrame({"path": pdf["path"], "compression": kinds})


def archive_compression(spark: SparkSession, archives: Sequence[str]) -> DataFrame:
    """One row per archive folder: ``archive`` (its path), ``compression`` and ``block_compressed``.

    The answer comes from each part file's header, read on the executors; only
    the first bytes of a file are read. An archive whose part files disagree
    reports ``MIXED``.
    """
    files = spark.read.format("binaryFile").load(list(archives)).select("path")
    kinds = files.mapInPandas(_file_headers, "path STRING, compression STRING")
    per_archive = kinds.groupBy(F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("archive")).agg(
        F.collect_set("compression").alias("kinds")
    )
    compression = F.when(F.size("kinds") == 1, F.get("kinds", 0)).otherwise(F.lit("MIXED"))
    return per_archive.select(
        "archive", compression.alias("compression"), (compression == F.lit("BLOCK")).alias("block_compressed")
    )
