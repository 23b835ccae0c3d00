"""Comparison helpers for tests."""

from __future__ import annotations

import collections
import math

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

LINE_TABLES = ["feed_lines", "count_lines", "text_lines", "donation_lines", "count_loads", "documents"]


def spark_rows(df: DataFrame) -> list[tuple]:
    """Collect rows, with timestamps as epoch microseconds."""
    cols = [
        F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return [tuple(r) for r in df.select(*cols).collect()]


def duckdb_rows(sql: str, data_dir: str, tables=LINE_TABLES) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the tables in ``data_dir``; timestamps as epoch microseconds."""
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    select = ", ".join(
        f'epoch_us("{n}") AS "{n}"' if t.startswith("TIMESTAMP") else f'"{n}"' for n, t in zip(names, types)
    )
    rows = con.sql(f"SELECT {select} FROM ({sql})").fetchall()
    return names, rows


def _norm(value):
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    if isinstance(value, list):
        return tuple(value)
    return value


def assert_same_bag(actual: list[tuple], expected: list[tuple]) -> None:
    a = collections.Counter(tuple(_norm(v) for v in r) for r in actual)
    e = collections.Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
