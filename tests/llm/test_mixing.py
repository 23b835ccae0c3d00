"""Source targets against repeated resharing, and what the rounding must keep."""

from __future__ import annotations

import re

import pytest

from feedtally.llm import mixing


def reshared(sizes: dict[str | None, int], weights=(3, 1, 2), share=1.5, most=2) -> dict[str | None, float]:
    """Share by weight; stop at the limits and share the excess again until none is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    full: set[str | None] = set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[n] for n in full)
        free = sum(weight[n] for n in names if n not in full)
        target = {n: most * sizes[n] if n in full else left * weight[n] / free for n in names}
        over = {n for n in names if n not in full and target[n] >= most * sizes[n]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1, "b": 1000, "c": 50, "d": 7, None: 300},
        {"é": 10, "z": 10, "Z": 500, "a": 0},
    ],
)
def test_targets(spark, sizes):
    sources = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert found == pytest.approx(reshared(sizes))


@pytest.mark.parametrize("bucket", [8, 256])
def test_sources_meet_their_targets(spark, bucket):
    """One source holds most documents, so that its rounding takes several rounds."""
    rows = [(i, "w " * (1 + i * 37 % 90), "big" if i % 10 else f"s{i % 3}") for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture(docs, bucket=bucket).collect()
    assert len(found) == len(rows)
    for source in {r[2] for r in rows}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 90
        due = own[0].target / own[0].source_size
        assert {r.copies for r in own} <= {int(due), int(due) + 1} and max(r.copies for r in own) <= 2
    again = mixing.mixture(docs.repartition(7), bucket=bucket).collect()
    assert sorted((r.doc_id, r.copies) for r in found) == sorted((r.doc_id, r.copies) for r in again)


def test_every_document_has_its_chance(spark):
    """Over many seeds a document is taken as often as its share says."""
    docs = spark.createDataFrame([(i, "w " * (5 + i), f"s{i % 2}") for i in range(12)], "doc_id long, text string, source string")
    taken, runs = dict.fromkeys(range(12), 0), 60
    for seed in range(runs):
        for row in mixing.mixture(docs, total_share=0.8, weights=(1,), seed=seed * 1000).collect():
            taken[row.doc_id] += row.copies
    assert all(0.4 <= n / runs <= 1.2 for n in taken.values())


def test_odd_rows(odd_docs, no_docs):
    found = mixing.mixture(odd_docs).collect()
    words = {r.doc_id: len(re.findall("[^\x20\x09-\x0d]+", r.text or "")) for r in odd_docs.collect()}
    assert len(found) == odd_docs.count()
    assert all(r["size"] == words[r.doc_id] for r in found)
    mixed = mixing.mixed(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.count() == sum(r.copies for r in found)
    assert mixing.mixed(no_docs).count() == mixing.mixture(no_docs).count() == 0
