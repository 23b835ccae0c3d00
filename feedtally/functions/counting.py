"""Counts in the type an output declares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Largest value of each integer type that a count column may have.
LARGEST = {"int": (1 << 31) - 1, "bigint": (1 << 63) - 1}


def as_count(total: Column, count_type: str) -> Column:
    """A 64-bit total as ``int`` or ``bigint``; one that does not fit fails the job.

    The limit is checked here and not left to the cast, which wraps silently when
    ``spark.sql.ansi.enabled`` is off.
    """
    largest = LARGEST[count_type]
    too_large = F.raise_error(F.concat(F.lit(f"a count does not fit into {count_type}: "), total.cast("string")))
    return F.when(total <= largest, total).otherwise(too_large).cast(count_type)


def row_count(count_type: str = "int") -> Column:
    """Aggregate: the number of rows, as ``count``."""
    return as_count(F.count(F.lit(1)), count_type).alias("count")
