"""Positional fields of tab-separated lines.

Lines carry no quoting. A line's fields are the pieces between tabs after the
empty fields at its end are dropped, so ``"a\\tb\\t\\t"`` has two fields and a
line whose last non-empty field is early counts as short. Fields are numbered
from 0. Short lines are split into an array (``with_fields``); long lines of
which only a few leading fields matter are searched for them byte by byte
(``with_line``, ``has_fields``, ``field_at``).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TAB = "\t"

# Trimming strips every code point from U+0000 to U+0020 at both ends and nothing
# else, so a no-break space or an ideographic space survives.
TRIMMED_CHARS = "".join(chr(code) for code in range(0x21))


def _decimal_digit_translation() -> tuple[str, str]:
    """Non-ASCII decimal digits of the Basic Multilingual Plane and their ASCII values.

    Integer fields accept decimal digits of any script, one UTF-16 unit each, so
    the table is built from the Unicode category ``Nd`` instead of being listed.
    """
    others = [
        chr(code)
        for code in range(0x80, 0x10000)
        if unicodedata.category(chr(code)) == "Nd"
    ]
    return "".join(others), "".join(str(unicodedata.decimal(ch)) for ch in others)


OTHER_DIGITS, ASCII_DIGITS = _decimal_digit_translation()

# An optional sign followed by ASCII digits, anchored at the very start and end.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def split_fields(line: Column | str, limit: int = -1) -> Column:
    """Split ``line`` at tabs after dropping trailing empty fields.

    With ``limit`` set, at most ``limit`` entries are produced and the last one
    keeps the rest of the line. Callers that only need the first few fields pass
    one more than the highest position they read, so the tail of a long line is
    never cut into pieces; the array size still tells whether the line reaches a
    position below the limit.
    """
    return F.split(F.rtrim(line, F.lit(TAB)), TAB, limit)


def with_fields(df: DataFrame, line_col: str, limit: int, name: str = "_fields") -> DataFrame:
    """Add the split fields of ``line_col`` as column ``name``, computed once per line.

    Without care, Catalyst copies the split into every pushed-down predicate that
    reads a field, so one line would be split several times. Producing the array
    through a one-element ``explode`` makes it a generated column: predicates
    above it read the array, and the split runs once.
    """
    return df.select("*", F.explode(F.array(split_fields(F.col(line_col), limit))).alias(name))


def with_line(df: DataFrame, line_col: str, name: str = "_line") -> DataFrame:
    """Add ``line_col`` without its trailing tabs as column ``name``, computed once per line.

    The trimmed line feeds ``has_fields`` and ``field_at``. Like ``with_fields``
    it is produced through a one-element ``explode``, so Catalyst does not copy
    the trim into every expression and predicate that reads a field.
    """
    return df.select("*", F.explode(F.array(F.rtrim(F.col(line_col), F.lit(TAB)))).alias(name))


def has_fields(line: Column, count: int) -> Column:
    """Whether a line without trailing tabs has at least ``count`` fields (``count`` >= 2).

    True exactly when the line holds ``count - 1`` tabs: the part before the
    ``count - 1``-th tab is then shorter than the line. Only bytes are compared.
    """
    return F.octet_length(F.substring_index(line, TAB, count - 1)) < F.octet_length(line)


def field_at(line: Column, pos: int) -> Column:
    """Field ``pos`` of a line without trailing tabs, found by searching bytes for tabs.

    Only the part of the line up to the field is scanned; nothing is decoded and
    no other field is cut out, so a long tail such as a URL costs nothing. The
    line must have more than ``pos`` fields (see ``has_fields``); on a shorter
    line the result is its last field.
    """
    return F.substring_index(F.substring_index(line, TAB, pos + 1), TAB, -1)


def trim_field(value: Column) -> Column:
    """Strip U+0000 to U+0020 from both ends; NULL stays NULL."""
    return F.btrim(value, F.lit(TRIMMED_CHARS))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer written as an optional sign and decimal digits.

    Digits of other scripts count as their decimal value. Anything else, such as
    ``'3.0'``, ``'1e3'``, ``'0x10'``, ``'1_000'``, inner spaces or a value beyond
    32 bits, gives NULL instead of failing the job.
    """
    ascii_text = F.translate(text, OTHER_DIGITS, ASCII_DIGITS)
    return F.when(ascii_text.rlike(INTEGER_PATTERN), ascii_text.try_cast("int"))


def dash_day(day: Column) -> Column:
    """Write the first eight characters of a ``YYYYMMDD`` day as ``YYYY-MM-DD``.

    The calendar is not checked: ``20151399`` becomes ``2015-13-99`` and a longer
    value such as ``20150101120000`` is cut to its first eight characters.
    """
    return F.concat_ws(
        "-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2)
    )
