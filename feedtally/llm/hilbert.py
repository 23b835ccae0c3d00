"""Sharding along a Hilbert curve through several metadata dimensions.

Each dimension is cut at its own quantiles into ``2 ** bits`` steps, the steps are the
coordinates of a cell, and the place of the cell on a Hilbert curve is the sort key.
Neighbours on the curve are neighbours in every dimension, so runs of the sorted rows
cover small boxes, and readers can skip most files on a filter over any dimension.

Defined results: a null lies below every value. Texts of any length compare as a whole, in
byte order. Rows in one cell follow by id and text, so copies of one row or one very
common cell still spread over tasks. The empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedtally.llm.common import ranked, saved

BITS = 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each column of ``cells`` (dimensions x points).

    Works from the highest bit down: a quadrant's set bit flips the axes below it, an
    unset one swaps them, which turns every cell into the frame of its quadrant.
    """
    x = cells.astype(np.int64)
    n_dims = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in range(n_dims):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            if axis:
                x[axis] ^= swap
    for axis in range(1, n_dims):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in range(n_dims):
            index = (index << 1) | ((x[axis] >> bit) & 1)
    return index


def _as_number(docs: DataFrame, name: str, bits: int) -> Column:
    """A column as a number that keeps its order; null lies below every value.

    Texts are counted off against cuts that split the sorted distinct texts evenly.
    """
    value = F.col(name)
    if isinstance(docs.schema[name].dataType, StringType):
        distinct = ranked(docs.select(value.alias("value")).filter("value IS NOT NULL").distinct(), "value", name="text-values")
        step = F.floor(F.col("rank") * (1 << bits) / F.col("n_rows"))
        before = F.floor((F.col("rank") - 1) * (1 << bits) / F.col("n_rows"))
        # At most 2 ** bits texts, however many there are.
        cuts = sorted((row["value"] for row in distinct.filter(step != before).collect()), key=str.encode)
        if cuts:
            value = F.when(value.isNotNull(), F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= value)))
    return F.coalesce(value.try_cast("double"), F.lit(float("-inf")))


def with_hilbert_index(rows: DataFrame, dims: list[str], bits: int = BITS) -> DataFrame:
    """Add ``hilbert_index`` of the numeric columns ``dims``, quantised over all rows."""
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = rows.agg(*[F.percentile_approx(F.col(d), steps).alias(d) for d in dims]).first()
    edges = [np.unique(np.array(cuts[d] or [], dtype=float)) for d in dims]

    @F.pandas_udf("long")
    def index(*columns: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(e, c.to_numpy(float), side="right") for e, c in zip(edges, columns)])
        return pd.Series(hilbert_index(cells, bits))

    return rows.withColumn("hilbert_index", index(*[F.col(d) for d in dims]))


def hilbert_shards(
    docs: DataFrame,
    n_shards: int,
    dims: tuple[str, ...] = ("source", "lang", "n_bytes"),
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = BITS,
) -> DataFrame:
    """Cut all documents, sorted along the curve, into runs whose counts differ by one at most.

    ``dims`` are columns of ``docs``; ``n_bytes`` is the size of the text in UTF-8.
    Columns: ``doc_id``, ``n_bytes``, ``text_crc32`` (both 0 for a null text),
    ``hilbert_index``, ``shard`` and ``slot``, the place in the shard from 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.octet_length(text).cast("long")
    places = [size.cast("double") if d == "n_bytes" else _as_number(docs, d, bits) for d in dims]
    numbers = [f"dim_{i}" for i in range(len(dims))]
    narrow = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            size.alias("n_bytes"),
            F.crc32(text).alias("text_crc32"),
            *[p.alias(n) for p, n in zip(places, numbers)],
        ),
        "hilbert-rows",
    )
    placed = with_hilbert_index(narrow, numbers, bits).drop(*numbers)
    order = ranked(placed, "hilbert_index", "doc_id", "text_crc32", name="hilbert-order")
    shard = F.floor(F.col("rank") * n_shards / F.col("n_rows"))
    return order.withColumn("shard", shard.cast("int")).select(
        "doc_id",
        "n_bytes",
        "text_crc32",
        "hilbert_index",
        "shard",
        (F.col("rank") - F.ceil(F.col("shard") * F.col("n_rows") / n_shards)).alias("slot"),
    )


def write_hilbert_clustered(
    docs: DataFrame, path: str, dims: tuple[str, ...], n_files: int, id_col: str = "doc_id", bits: int = BITS
) -> None:
    """Write whole rows as about ``n_files`` Parquet files, each a run of the curve through ``dims``."""
    numbers = [f"_dim_{i}" for i in range(len(dims))]
    placed = with_hilbert_index(
        docs.select(F.struct("*").alias("row"), *[_as_number(docs, d, bits).alias(n) for d, n in zip(dims, numbers)]),
        numbers,
        bits,
    )
    order = ["hilbert_index", f"row.{id_col}"]
    placed.repartitionByRange(n_files, *order).sortWithinPartitions(*order).select("row.*").write.parquet(path)
