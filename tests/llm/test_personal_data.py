"""Personal data against plain patterns in Python, and what contexts teach."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedtally.llm import personal_data, queries

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(d) for d in re.findall("[0-9]", value)]
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        checked = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(checked) % 10 == 0
    return True


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, match.start(), match.end())
        for kind, pattern in PLAIN.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]


def texts() -> list[str | None]:
    """Texts made up for the test: pieces of numbers and addresses in every order, and long runs of them."""
    draw = random.Random(8)
    pieces = ["a", "ü😀", "7", "12", "255", "300", "4111111111111111", "4111 1111-1111 1111", "+49 (30) 1234567", "+", "@", ".", "-"]
    pieces += [" ", "  ", "(", ")", "x@y.de", "\n", "_", "%", "1.2.3.4", "555 123 4567", "a.b+c@d-e.co.uk"]
    mixed = ["".join(draw.choices(pieces, k=draw.randrange(14))) for _ in range(3000)]
    return [None, "", *long_texts(600), *mixed]


def long_texts(n: int) -> list[str]:
    runs = ["1 2" * n, "x" * n, "9" * n, "a@b.c " * n, "1." * n, "x." * n + "@", "a@b" + ".c" * n]
    return [*runs, "+1" + " " * n, "(" * n]


def test_strict_forms_equal_plain_patterns(spark):
    given = texts()
    docs = spark.createDataFrame([(i, text, 0) for i, text in enumerate(given)], "doc_id long, text string, row int").repartition(4)
    found = {row.doc_id: row for row in personal_data.find_personal_data(docs).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        strict = [tuple(span) for span in found[i].strict]
        assert strict == plain_spans(text), text
        for _, start, end in found[i].learned:
            assert all(end <= a or b <= start for _, a, b in strict), text


def test_very_long_texts_take_linear_time(spark):
    """The plain patterns would take hours on some of these."""
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(long_texts(100_000))], "doc_id long, text string")
    sizes = {row.doc_id: len(row.strict) for row in personal_data.find_personal_data(docs.repartition(4)).collect()}
    assert sizes == {0: 0, 1: 0, 2: 0, 3: 100_000, 4: 25_000, 5: 0, 6: 1, 7: 0, 8: 0}


@pytest.fixture(scope="module")
def letters(spark):
    """Letters made up for the test. Numbers after "call me at" lack their country code in some of them."""
    rows = [(i, f"Please call me at +49 30 {1000000 + i}, thanks.") for i in range(20)]
    rows += [(100, "Please call me at 030 7654321."), (101, "Room 030 7654321 is mine, order 5550001 is not.")]
    rows += [(200 + i, f"Your order {7000000 + i} has left.") for i in range(20)]
    rows += [(300 + i, f"write to user{i}@example.org or so") for i in range(9)] + [(310, "write to müller@büro or so")]
    # Copies of one letter are one witness.
    rows += [(400 + i, "The code 4111 1111 1111 1111 opens it.") for i in range(50)] + [(450, "The code 1234567 opens it.")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_contexts_reveal_identifiers_of_other_forms(letters):
    texts = {row.doc_id: row.text for row in letters.collect()}
    found = {
        (row.doc_id, span.kind, texts[row.doc_id][span.start : span.end])
        for row in personal_data.find_personal_data(letters).collect()
        for span in row.learned
    }
    assert found == {(100, "phone", "030 7654321"), (101, "phone", "030 7654321"), (310, "email", "müller@büro")}


def test_identifiers_spread_over_contexts_round_by_round(spark):
    """A context is trusted once enough of what follows it was learned from another."""
    rows = [(f"+49 30 {i:07}", "phone", "call") for i in range(9)] + [(f"030 {i:07}", None, "call") for i in range(2)]
    rows += [(f"030 {i:07}", None, "ring") for i in range(3)]
    places = spark.createDataFrame(rows, "value string, kind string, before string")
    once, twice = (personal_data.learn_identifiers(places, min_known=1.5, min_share=0.5, rounds=n) for n in (1, 2))
    assert {row.value for row in once.collect()} == {"030 0000000", "030 0000001"}
    assert {row.value for row in twice.collect()} == {"030 0000000", "030 0000001", "030 0000002"}


def test_odd_documents(odd_docs, no_docs):
    assert personal_data.find_personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.find_personal_data(no_docs).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_lists_all_places(spark, data_root, folder):
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    report = queries.personal_data_places(spark, f"{data_root}/{folder}").collect()
    assert len(report) == len(texts)
    for row in report:
        strict = plain_spans(texts[row.doc_id])
        places = [f"{kind}:{start}:{end}" for kind, start, end in strict]
        assert row[1:5] == tuple(sum(kind == k for k, _, _ in strict) for kind in PLAIN)
        assert row.base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(row.spans.split(",")) | {""}
