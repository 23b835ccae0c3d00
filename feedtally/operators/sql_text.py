"""Shared fragments for the DuckDB statements that state what a query returns.

The statements are kept beside each query as its result SQL; tests run them over
the same tables and compare. They spell the parsing rules out independently of
the Spark expressions.
"""

from __future__ import annotations

from feedtally.functions.fields import ASCII_DIGITS, OTHER_DIGITS


def trimmed(expr: str) -> str:
    """DuckDB expression stripping U+0000 to U+0020 from both ends of ``expr``."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def integer(expr: str) -> str:
    """DuckDB expression parsing ``expr`` as a 32-bit integer, or NULL."""
    ascii_text = f"translate({expr}, '{OTHER_DIGITS}', '{ASCII_DIGITS}')"
    return (
        f"CASE WHEN regexp_full_match({ascii_text}, '[+-]?[0-9]+') "
        f"THEN TRY_CAST({ascii_text} AS INTEGER) END"
    )


def fields(expr: str) -> str:
    """DuckDB list of the tab-separated fields of ``expr``, trailing empties dropped."""
    return f"string_split(rtrim({expr}, chr(9)), chr(9))"
