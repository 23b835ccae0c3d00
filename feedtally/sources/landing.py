"""Delivered files in a landing folder.

Deliveries land as one file each under

    <root>/arrived_us=<arrival time, microseconds since the epoch, UTC>/file_name=<name>/<file>

so a file delivered twice lands twice, under two arrival times. The folder names
carry the delivery identity. Two file formats are read:

- **text**: the lines exactly as delivered, plain or compressed.
- **records**: text lines ``<line number><tab><line>`` written by a capture step
  that keeps each line's number, including lines it captured twice. A damaged
  record without a number is taken as a line whose number is unknown.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from feedtally.session import checkpoint_root

# Declared schema of the landed files.
TEXT_LANDING_SCHEMA = "value STRING"

# Spark would work out partition columns from the folder names, and the time it takes for that
# grows with the square of the deliveries. The delivery is taken from each file's path instead.
PLAIN_FOLDERS = {"recursiveFileLookup": "true"}

# Spark lists every delivery's folder in a task of its own, up to 10,000 of them, each with its
# own report to the driver. So many tasks share the folders instead.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
MAX_LISTING_TASKS = 64

# How Spark names the folder of a missing value, and more characters than any folder name has.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
LONGEST_NAME = 1 << 16

# Longer than any file has existed: a stream takes every file it has not yet seen.
ANY_AGE = "36500d"


def decoded(value: Column) -> Column:
    """A text line with each invalid UTF-8 sequence replaced by U+FFFD.

    The text reader hands over a line's bytes as they are; decoding them here
    makes a damaged byte one replacement character, as a UTF-8 decoder would,
    instead of bytes that no string function treats as a character.
    """
    return F.make_valid_utf8(value)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, as ``value``.

    Files named with a leading ``_`` or ``.`` are skipped and ``.gz`` and other
    Hadoop codecs are decompressed by extension. Many small files are packed
    into one read task, up to ``spark.sql.files.maxPartitionBytes``.
    """
    return spark.read.text(path).select(decoded(F.col("value")).alias("value"))


def _unescaped(name: Column) -> Column:
    """A folder's value as it was before it became part of a path.

    Characters that a folder name can't hold are written there as ``%`` and two hex digits,
    and the path, a URI, encodes the name once more. Most names need no decoding.
    """
    parts = F.split(F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), "%")

    def plain(part: Column) -> Column:
        char = F.char(F.conv(F.substring(part, 1, 2), 16, 10).cast("int"))
        rest = F.substring(part, 3, LONGEST_NAME)
        return F.when(part.rlike("^[0-9A-Fa-f]{2}"), F.concat(char, rest)).otherwise(F.concat(F.lit("%"), part))

    escaped = F.array_join(F.transform(F.slice(parts, 2, LONGEST_NAME), plain), "")
    return F.when(name.contains("%"), F.concat(parts[0], escaped)).when(name != NO_VALUE, name)


def _with_folders(files: DataFrame) -> DataFrame:
    """Add ``file_name`` and ``arrived_us`` from the folders in ``_path``; NULL where there are none."""

    def value(level: str) -> Column:
        named = F.substring_index(F.substring_index("_path", level, -1), "/", 1)
        return F.when(F.col("_path").contains(level), named)

    # In two steps, so that each path is searched once.
    found = files.withColumns({"file_name": value("/file_name="), "arrived_us": value("/arrived_us=")})
    arrived = F.when(F.col("arrived_us") != NO_VALUE, F.col("arrived_us")).cast("bigint")
    return found.withColumns({"file_name": _unescaped(F.col("file_name")), "arrived_us": arrived})


def _landed(files: DataFrame) -> DataFrame:
    """Lines of landed files with the delivery that their folders name."""
    return _with_folders(files.select("value", F.col("_metadata.file_path").alias("_path")))


def _with_delivery(landed: DataFrame, *columns: str | Column) -> DataFrame:
    return landed.select(
        "file_name", F.timestamp_micros("arrived_us").alias("arrived_at"), *columns
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.schema(TEXT_LANDING_SCHEMA).options(**PLAIN_FOLDERS)


def read_landed_text(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a text landing folder with their delivery: ``file_name, arrived_at, value``."""
    landed = _landed(_reader(spark).text(root))
    return _with_delivery(landed, decoded(F.col("value")).alias("value"))


# Above this many read splits, the split offsets are joined by a shuffle of every
# line instead of being broadcast. A split row is about 150 bytes (mostly its file
# path), so the broadcast stays near 150 MB; with 128 MB read splits the limit
# covers about 125 TB of text.
MAX_BROADCAST_SPLITS = 1_000_000


def _located(files: DataFrame) -> DataFrame:
    """Landed text lines with their file and the start of their read split."""
    return files.select(
        decoded(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def number_located_lines(located: DataFrame, max_broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """Number the lines of whole text files: ``file_name, arrived_at, line_no, value``.

    ``located`` holds ``value``, ``_path`` and ``_split`` (the start of the
    line's read split) for every line of some files, as read from storage. A large file is read as several splits by
    different tasks, and no task sees all of a file, so the numbers are
    assembled on the cluster:

    1. Every line gets its position in the scan; the lines of one split hold
       consecutive positions.
    2. One small row per split (its line count and first position) is
       aggregated, and a running sum over the splits of each file gives the
       number of lines before the split. That table is checkpointed to the
       shared checkpoint folder, so both passes number from the same layout.
    3. The split table, which also names each file's delivery, is joined back: broadcast while it has at most
       ``max_broadcast_splits`` rows, joined by a shuffle beyond that.

    The input is read twice (the split table, then the lines), never gathered
    into one task per file.
    """
    checkpoint_root(located.sparkSession)
    lines = located.withColumn("_pos", F.monotonically_increasing_id())
    splits = lines.groupBy("_path", "_split").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_split", "_first", "_lines", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before")
    )
    offsets = _with_folders(offsets).checkpoint(eager=True)
    small = offsets.count() <= max_broadcast_splits
    numbered = lines.join(F.broadcast(offsets) if small else offsets, ["_path", "_split"], "left")
    # Both passes must cut the files into the same read splits. A line whose
    # split, task or place does not match the first pass fails the job instead
    # of getting a wrong number (see ``pinned_splits``).
    index = F.col("_pos") - F.col("_first")
    same_layout = (
        F.col("_before").isNotNull()
        & (F.shiftright(F.col("_pos"), 33) == F.shiftright(F.col("_first"), 33))
        & (index >= 0)
        & (index < F.col("_lines"))
    )
    line_no = F.when(same_layout, (F.col("_before") + index + 1).cast("int")).otherwise(
        F.raise_error(F.lit("text files were split differently between the two passes; number them under pinned_splits"))
    )
    return _with_delivery(numbered, line_no.alias("line_no"), "value")


@contextmanager
def pinned_splits(spark: SparkSession) -> Iterator[None]:
    """Keep the cut of text files into read splits fixed for the duration of a block.

    Spark sizes read splits from the total input and the cluster's current
    parallelism, which can grow while a job runs when executors are added.
    Fixing ``spark.sql.files.minPartitionNum`` (to its current value, or the
    current parallelism) makes both passes of ``number_located_lines`` cut every
    file the same way. The setting is restored afterwards.
    """
    key = "spark.sql.files.minPartitionNum"
    previous = spark.conf.get(key, None)
    spark.conf.set(key, previous or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def read_landed_text_numbered(
    spark: SparkSession, root: str, max_broadcast_splits: int = MAX_BROADCAST_SPLITS
) -> DataFrame:
    """Lines of a text landing folder with their 1-based number in their file.

    Returns ``file_name, arrived_at, line_no, value``; see
    ``number_located_lines``. Both of its reads use the file listing taken when
    this function runs; call it, and run its result, under ``pinned_splits``.
    """
    return number_located_lines(_located(_reader(spark).text(root)), max_broadcast_splits)


def read_landed_records(spark: SparkSession, root: str) -> DataFrame:
    """Lines of a record landing folder: ``file_name, arrived_at, line_no, value``."""
    return _records(_landed(_reader(spark).option("lineSep", "\n").text(root)))


def _records(landed: DataFrame) -> DataFrame:
    """Cut ``<line number><tab><line>`` records at their first tab."""
    record = decoded(F.col("value"))
    number = F.regexp_extract(record, r"^([0-9]{1,10})\t", 1)
    numbered = number.try_cast("int").isNotNull()
    return _with_delivery(
        landed,
        number.try_cast("int").alias("line_no"),
        F.when(numbered, F.substring(record, F.length(number) + 2, F.length(record))).otherwise(record).alias("value"),
    )


def _stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None, processed_dir: str | None
) -> DataStreamReader:
    """Reader of newly landed files, whatever their modification time.

    Spark by default skips files more than a week older than the newest one. Here it
    remembers every file it has read instead, one path each on the driver. Where that
    grows too long, ``processed_dir`` moves files there once they are processed; it
    must lie outside the landing folder.

    Files are listed again for every micro-batch, with the session's settings of that time.
    The number of listing tasks therefore stays set, unless the session has its own.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(MAX_LISTING_TASKS))
    reader = spark.readStream.schema(TEXT_LANDING_SCHEMA).options(**PLAIN_FOLDERS).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if processed_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", processed_dir)
    return reader


def stream_landed_text(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, processed_dir: str | None = None
) -> DataFrame:
    """Streaming read of a text landing folder, oldest files first."""
    reader = _stream_reader(spark, max_files_per_trigger, processed_dir)
    return _with_delivery(_landed(reader.text(root)), decoded(F.col("value")).alias("value"))


def stream_landed_text_located(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, processed_dir: str | None = None
) -> DataFrame:
    """Streaming read of a text landing folder, keeping each line's file and read split.

    Each micro-batch holds whole files, so ``number_located_lines`` can number
    a micro-batch's lines.
    """
    return _located(_stream_reader(spark, max_files_per_trigger, processed_dir).text(root))


def stream_landed_records(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None, processed_dir: str | None = None
) -> DataFrame:
    """Streaming read of a record landing folder, oldest files first."""
    reader = _stream_reader(spark, max_files_per_trigger, processed_dir)
    return _records(_landed(reader.option("lineSep", "\n").text(root)))
