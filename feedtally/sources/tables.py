"""Line tables: one row per line of a delivered file.

Each table holds ``file_name``, ``line_no``, ``arrived_at`` and ``value`` (the
line without its terminator). A file delivered twice appears twice, with a later
``arrived_at``; every row counts as a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_LINES = "feed_lines"
COUNT_LINES = "count_lines"
TEXT_LINES = "text_lines"
DONATION_LINES = "donation_lines"
DOCUMENTS = "documents"

LINE_COLUMNS = ["file_name", "arrived_at", "line_no", "value"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_thin_input(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer tasks than the cluster has cores.

    One large file with a single row group (or a single gzip file) is read by
    one task, and every line would then be parsed by that task alone. In that
    case only, the rows are hash-partitioned across the cores by their position
    in the scan before parsing. The position is unique, so even a line captured
    very many times spreads evenly, and it is the same when a task is re-run
    over the same file split, so a retry places every row where the first
    attempt did. A scan that already yields enough tasks, as any large input
    does, is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    positioned = df.withColumn("_scan_pos", F.monotonically_increasing_id())
    return positioned.repartition(cores, "_scan_pos").drop("_scan_pos")


def read_line_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """A line table with its four columns in a fixed order.

    With ``spread`` a thin scan is spread over the cores first (see
    ``spread_thin_input``); that pays when each line takes real work, such as
    searching a feed line's fields or tokenizing prose.
    """
    lines = read_table(spark, data_dir, name).select(*LINE_COLUMNS)
    return spread_thin_input(lines) if spread else lines
