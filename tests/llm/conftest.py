"""Documents with everything that real tables throw at a corpus operator."""

from __future__ import annotations

import os

import pytest

# The columns after n_chars have names that operators use inside.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row int, content string, class_id string, rank string, size string, copies int, found string"
)

PROSE = "the old clock in the hall struck seven and nobody in the house took any notice of it"


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, letterless, very long, non-Latin, copies."""
    return [
        None,
        "",
        " \t\n ",
        "1 2 3 !!",
        "a",
        PROSE,
        PROSE,
        PROSE.upper(),
        PROSE + " at all",
        "word " * 30_000,
        "x" * 200_000,
        "Ärger über Öl und 漢字 😀\r\nzweite Zeile\n\n",
        "<|endoftext|> is ordinary text here",
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Odd texts with null and repeated ids, null languages and sources, and clashing column names."""
    rows = [
        (i, text, None if i % 4 == 3 else "en", None if i % 5 == 4 else f"s{i % 2}", None, i, "c", "k", "r", "s", 1, None)
        for i, text in enumerate(odd_texts)
    ]
    rows += [rows[5], rows[9], (None, PROSE, "en", "s0", 1, 0, "", "", "", "", 0, "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
