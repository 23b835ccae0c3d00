"""Path-to-path batch jobs.

Each job reads text files, transforms them with the operators and writes its
output with one Spark action (two where a reject log is written beside the
result). They run the same on a laptop and on a cluster; years, count types and
file counts are parameters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.functions.text import tab_join, tokens
from feedtally.operators import counts, deliveries, events, words
from feedtally.sinks.files import as_tab_lines, laid_out, write_parquet, write_text
from feedtally.sources.landing import (
    pinned_splits,
    read_landed_records,
    read_landed_text_numbered,
    read_text_lines,
)

DEFAULT_OUTPUT_FILES = 8
PLACES_PER_TASK = 2_000_000

# Outcome folders of an ingest run, written in one job: the typed table and the quarantine.
TYPED = "typed"
QUARANTINE = "quarantine"
OUTCOME = "outcome"


@contextmanager
def session_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_typed_events(spark: SparkSession, feed_path: str) -> DataFrame:
    """Typed events ``country, date, year`` of the feed text files under ``feed_path``.

    Lines the strict parser rejects are skipped silently.
    """
    parsed = events.parse_events(read_text_lines(spark, feed_path))
    return parsed.filter(F.col("reason").isNull()).select("country", "date", "year")


def write_daily_counts_parquet(
    counts_df: DataFrame, out_path: str, n_files: int = DEFAULT_OUTPUT_FILES
) -> None:
    """Daily counts as gzip Parquet: a country's rows in one file, sorted by country, date."""
    layout = laid_out(counts_df, n_files, ["country"], ["country", "date"])
    write_parquet(layout, out_path, compression="gzip")


def daily_event_counts_job(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    years: Iterable[int] = events.DEFAULT_YEARS,
    n_files: int = DEFAULT_OUTPUT_FILES,
    count_type: str = "int",
) -> None:
    """Feed text files in, daily counts of the chosen years out as clustered gzip Parquet.

    Invalid lines are skipped silently. The plan aggregates before it clusters:
    the partial aggregate runs in the scan tasks, the first shuffle moves one row
    per task, country and day, and the second shuffle only places the final rows.
    """
    parsed = events.parse_events(read_text_lines(spark, feed_path))
    write_daily_counts_parquet(events.daily_counts(parsed, years, count_type), out_path, n_files)


def daily_event_counts_small_files_job(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    years: Iterable[int] = events.DEFAULT_YEARS,
    n_files: int = DEFAULT_OUTPUT_FILES,
    open_cost_bytes: int = 64 * 1024,
    max_partition_bytes: int = 256 * 1024 * 1024,
    count_type: str = "int",
) -> None:
    """The daily-count job over many small delivered files, packed into few read tasks.

    Spark charges every file an estimated opening cost when it packs files into
    read tasks; the default of 4 MB makes thousands of small files spread over
    thousands of tasks. A small opening cost and a larger task size pack them
    into about one task per core, or one per ``max_partition_bytes`` of input.
    """
    with session_conf(
        spark,
        {
            "spark.sql.files.openCostInBytes": str(open_cost_bytes),
            "spark.sql.files.maxPartitionBytes": str(max_partition_bytes),
        },
    ):
        daily_event_counts_job(spark, feed_path, out_path, years, n_files, count_type)


def raw_daily_event_counts_text_job(
    spark: SparkSession,
    feed_path: str,
    out_path: str,
    rejects_path: str | None = None,
    n_files: int = DEFAULT_OUTPUT_FILES,
    year: str | None = None,
    count_type: str = "int",
) -> None:
    """Lenient daily counts as tab-separated text, of all years or of lines whose year text is ``year``.

    Each output line is country, tab, day as written, tab, count. Rows are spread
    over ``n_files`` files by (country, date) and sorted within each file. Lines
    with fewer than 52 fields are not counted; with ``rejects_path`` each of them
    is logged there as its error, tab, the line unchanged.

    With a reject log the feed is still read and split once. The parse keeps
    only what the two outputs need (country and day of an accepted line, the
    text of a rejected one) in Spark's columnar cache; the count and the log
    are both written from it. A lost executor's cached blocks are recomputed
    from the input for its partitions alone.
    """
    parsed = events.parse_events(read_text_lines(spark, feed_path))

    def counted(rows: DataFrame) -> DataFrame:
        if year is None:
            return events.raw_daily_counts(rows, count_type)
        return events.one_year_daily_counts(rows, year, count_type)

    if not rejects_path:
        _write_raw_counts(counted(parsed), out_path, n_files)
        return
    lenient = F.col("lenient")
    narrow = parsed.select(
        "lenient",
        F.when(lenient, F.col("country")).alias("country"),
        F.when(lenient, F.col("day")).alias("day"),
        F.when(lenient, F.col("year_text")).alias("year_text"),
        F.when(~lenient, F.col("value")).alias("value"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_raw_counts(counted(narrow), out_path, n_files)
        rejected = narrow.filter(~lenient).select(tab_join(F.lit(events.REJECT_FIELDS), "value").alias("value"))
        write_text(rejected, rejects_path)
    finally:
        narrow.unpersist()


def _write_raw_counts(counted: DataFrame, out_path: str, n_files: int) -> None:
    layout = laid_out(counted, n_files, ["country", "date"], ["country", "date"])
    write_text(as_tab_lines(layout, ["country", "date", "count"]), out_path)


def counts_text_to_parquet_job(
    spark: SparkSession, counts_path: str, out_path: str, with_rejects: bool = False
) -> None:
    """Count-table text files to typed, uncompressed Parquet, one row per valid line.

    A map-only job: no shuffle, every read task writes its own files. With
    ``with_rejects`` the same tasks also keep the invalid lines, with their reason:
    valid rows then lie under ``outcome=typed`` and the others under
    ``outcome=quarantine``. Both appear together or, after a failure, neither.
    """
    parsed = counts.parse_count_lines(read_text_lines(spark, counts_path))
    if not with_rejects:
        write_parquet(counts.count_rows(parsed), out_path, compression="none")
        return
    valid = F.col("reason").isNull()
    rows = parsed.select(
        *[F.when(valid, F.col(name)).alias(name) for name in ("country", "date", "count")],
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias(OUTCOME),
    )
    rows.write.mode("errorifexists").option("compression", "none").partitionBy(OUTCOME).parquet(out_path)


def read_converted_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed rows of a count-table conversion that kept its rejects."""
    return spark.read.parquet(out_path).filter(F.col(OUTCOME) == TYPED).select("country", "date", "count")


def read_count_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """The invalid lines of such a conversion, with their reason."""
    return spark.read.parquet(out_path).filter(F.col(OUTCOME) == QUARANTINE).select("reason", "value")


def raw_counts_to_parquet_chain(
    spark: SparkSession,
    feed_path: str,
    text_path: str,
    out_path: str,
    with_rejects: bool = False,
    n_files: int = DEFAULT_OUTPUT_FILES,
) -> None:
    """Lenient daily counts written as text, then that text converted to typed Parquet."""
    raw_daily_event_counts_text_job(spark, feed_path, text_path, None, n_files)
    counts_text_to_parquet_job(spark, text_path, out_path, with_rejects)


def word_counts_text_job(
    spark: SparkSession, text_path: str, out_path: str, n_files: int | None = None, count_type: str = "int"
) -> None:
    """Token counts of text files, written as ``word``, tab, ``count`` lines.

    Rows are sorted by word in UTF-8 byte order within each file. Without
    ``n_files`` the files follow the aggregate's own hash partitioning by word,
    so the job shuffles once.
    """
    counted = words.word_counts(read_text_lines(spark, text_path), count_type=count_type)
    layout = laid_out(counted, n_files, ["word"], ["word"])
    write_text(as_tab_lines(layout, ["word", "count"]), out_path)


def read_word_counts_text(spark: SparkSession, path: str, count_type: str = "int") -> DataFrame:
    """Read ``word``, tab, ``count`` lines back into typed rows. No token holds a tab."""
    return spark.read.text(path).select(
        F.substring_index("value", "\t", 1).alias("word"),
        F.substring_index("value", "\t", -1).cast(count_type).alias("count"),
    )


def typed_event_ingest_job(
    spark: SparkSession, landing_path: str, out_path: str, landing_format: str = "records"
) -> None:
    """Load a landing folder of feed deliveries into a typed event table and a quarantine.

    ``landing_format`` is ``records`` (each line after its number and a tab)
    or ``text`` (the delivered text files; line numbers are counted on the
    cluster). Every line keeps its delivery and line number. Valid lines go to
    ``<out>/outcome=typed`` as (country, dashed day, year); rejected lines go to
    ``<out>/outcome=quarantine`` with their reason and the line unchanged. Both
    are written by one job, so a failed run publishes neither.
    """
    readers = {"records": read_landed_records, "text": read_landed_text_numbered}
    if landing_format not in readers:
        raise ValueError(f"landing_format must be one of {sorted(readers)}")
    with pinned_splits(spark):
        parsed = events.parse_events(readers[landing_format](spark, landing_path))
        ingest_rows(parsed).write.mode("errorifexists").partitionBy(OUTCOME).parquet(out_path)


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """One row per parsed feed line for the ingest layout, tagged with its ``outcome``.

    Typed rows keep (country, date, year); quarantined rows keep the reason and
    the line. Both keep the line's delivery and number.
    """
    valid = F.col("reason").isNull()
    return parsed.select(
        *events.PROVENANCE,
        F.when(valid, F.col("country")).alias("country"),
        F.when(valid, F.col("date")).alias("date"),
        F.when(valid, F.col("year")).alias("year"),
        "reason",
        F.when(~valid, F.col("value")).alias("value"),
        F.when(valid, F.lit(TYPED)).otherwise(F.lit(QUARANTINE)).alias(OUTCOME),
    )


def read_ingested_events(spark: SparkSession, out_path: str) -> DataFrame:
    """The typed event table of an ingest run."""
    table = spark.read.parquet(out_path)
    return table.filter(F.col(OUTCOME) == TYPED).select(
        *events.PROVENANCE, "country", "date", "year"
    )


def read_ingest_quarantine(spark: SparkSession, out_path: str) -> DataFrame:
    """The quarantine of an ingest run: rejected lines with their reason."""
    table = spark.read.parquet(out_path)
    return table.filter(F.col(OUTCOME) == QUARANTINE).select(*events.PROVENANCE, "reason", "value")


def word_index_job(lines: DataFrame, out_path: str, n_files: int | None = None) -> None:
    """Write the word index of text lines, arranged by word: a look-up reads few files' few row groups.

    The files are ranges of words and text files, so a word that is everywhere spreads over
    several. Without ``n_files`` their number follows the size of the index.
    """
    order, files = ["word", "file_name", "arrived_at"], [] if n_files is None else [n_files]
    index = words.word_index(lines).repartitionByRange(*files, *order)
    index.sortWithinPartitions(*order).write.mode("errorifexists").parquet(out_path)


def place_index_job(lines: DataFrame, out_path: str) -> None:
    """Write every place of every token, arranged by token, to be searched with ``search_phrases``.

    The files are ranges of tokens and lines, so a frequent token spreads over several.
    Tasks sort at most about ``PLACES_PER_TASK`` places each: their number follows the text.
    """
    spark = lines.sparkSession
    n_places = lines.agg(F.sum(F.size(tokens(F.col("value"))).cast("long"))).first()[0] or 0
    n_tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_places // PLACES_PER_TASK + 1)
    numbered = lines.withColumn("line", F.monotonically_increasing_id())
    places = numbered.select("line", *words.PROVENANCE, F.posexplode(tokens(F.col("value"))).alias("_at", "word")).select(
        "word", "line", *words.PROVENANCE, (F.col("_at") + 1).alias("position")
    )
    # Line numbers follow the scan; saving them with the index fixes them.
    with session_conf(spark, {"spark.sql.shuffle.partitions": str(n_tasks)}):
        ranges = places.repartitionByRange("word", "line").sortWithinPartitions("word", "line", "position")
        ranges.write.mode("errorifexists").parquet(out_path)


def search_phrases(spark: SparkSession, index_path: str, phrases: Iterable[str] = words.DEFAULT_PHRASES) -> DataFrame:
    """Where the phrases occur, from a written index; only the parts that hold their tokens are read."""
    return words.find_phrases(spark.read.parquet(index_path), list(phrases))


def feed_compaction_job(lines: DataFrame, out_path: str, file_bytes: int = 512 * 1024 * 1024) -> None:
    """Rewrite feed lines as one Parquet table of each file's latest delivery, in few large files.

    Spark sizes the files by ``file_bytes`` of shuffled data. The write is committed as a
    whole, so a failed run leaves no partial output.
    """
    with session_conf(lines.sparkSession, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(file_bytes)}):
        compacted = deliveries.latest_deliveries(lines).hint("rebalance")
        compacted.sortWithinPartitions("file_name", "line_no").write.mode("errorifexists").parquet(out_path)


# Folder names can't be empty, but a year text can. Nor can they be as long as one can, for
# instance a URL in a shifted line: such a table is named by a digest, and a list tells the text.
YEAR_FOLDER = "year-"
LONG_YEAR_FOLDER = "digest-"
LONGEST_YEAR = 60
LONG_YEARS = "_long_years"


def yearly_event_tables_job(
    spark: SparkSession, feed_path: str, out_path: str, rejects_path: str | None = None, year: str | None = None
) -> None:
    """Lenient daily counts as one plain text table for each year text, or for ``year`` alone.

    Tables lie under ``table=year-<year text>``; their lines are country, tab, day as
    written, tab, count. Lines with fewer than 52 fields go to ``rejects_path``. Where
    both are asked for, the feed is read twice rather than kept in memory.
    """
    parsed = events.parse_events(read_text_lines(spark, feed_path))
    counted = events.yearly_counts(parsed if year is None else parsed.filter(F.col("year_text") == year))
    short = F.octet_length("year") <= LONGEST_YEAR
    digest = F.concat(F.lit(LONG_YEAR_FOLDER), F.sha2("year", 256))
    table = F.when(short, F.concat(F.lit(YEAR_FOLDER), "year")).otherwise(digest).alias("table")
    counted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = counted.select(table, tab_join("country", "date", F.col("count").cast("string")).alias("value"))
        lines.write.mode("errorifexists").partitionBy("table").text(out_path)
        # Readers of the tables skip names that start like this.
        counted.filter(~short).select(digest.alias("table"), "year").distinct().write.parquet(f"{out_path}/{LONG_YEARS}")
    finally:
        counted.unpersist()
    if rejects_path:
        rejected = parsed.filter(~F.col("lenient"))
        write_text(rejected.select(tab_join(F.lit(events.REJECT_FIELDS), "value").alias("value")), rejects_path)


def read_yearly_event_tables(spark: SparkSession, path: str) -> DataFrame:
    """``year`` and ``value`` (the line) of every yearly table."""
    tables = spark.read.schema("value STRING, table STRING").text(path)
    long = spark.read.schema("table STRING, year STRING").parquet(f"{path}/{LONG_YEARS}")
    year = F.coalesce("year", F.substring("table", len(YEAR_FOLDER) + 1, 1 << 30))
    return tables.join(long, "table", "left").select(year.alias("year"), "value")
