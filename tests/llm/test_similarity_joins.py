"""Similarity joins and components against brute force over all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedtally.llm import embedding_links, jaccard_join, near_groups
from feedtally.llm.near_groups import connected_components


def brute_force(ids: list[int], linked) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of every id."""
    near = {i: {j for j in ids if j != i and linked(i, j)} for i in ids}
    found = {}
    for i in ids:
        reached, open_ids = {i}, [i]
        while open_ids:
            new = near[open_ids.pop()] - reached
            reached |= new
            open_ids += new
        found[i] = (len(near[i]), min(reached))
    return found


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def near_texts() -> list[str]:
    """Groups of copies with a few words changed, one large, and unrelated texts; made up for the test."""
    rng = random.Random(4)
    texts = []
    for group in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(120)]
        for _ in range(60 if group == 0 else 3):
            words = list(base)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(120)] = "changed"
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("bucket", [1024, 8])
def test_jaccard_join(spark, near_texts, bucket):
    sets = dict(enumerate(map(shingles, near_texts)))
    expected = brute_force(list(sets), lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]))
    docs = spark.createDataFrame(list(enumerate(near_texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_links, r.group_id) for r in jaccard_join.near_duplicates(docs, bucket=bucket).collect()}
    assert found.keys() == expected.keys()
    assert {i: g for i, (_, g) in found.items()} == {i: g for i, (_, g) in expected.items()}
    missed = sum(n for n, _ in expected.values()) - sum(n for n, _ in found.values())
    assert 0 <= missed <= 0.002 * sum(n for n, _ in expected.values())
    groups = jaccard_join.near_duplicates(docs, bucket=bucket, count_links=False).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: g for i, (_, g) in expected.items()}


def test_rows_left_apart_meet_the_rest(spark):
    """Two halves of a path that share no link yet: every pair across meets, with bounded tasks."""
    ids = [i.to_bytes(2, "big") for i in range(90)]
    paths = spark.createDataFrame([(i, 0, 7, 90) for i in ids] + [(i, 1, 8, 60) for i in ids[:60]], "class_id binary, run int, key long, met long")
    links = spark.createDataFrame([(i, ids[0] if n < 60 else i) for n, i in enumerate(ids)], "class_id binary, root binary")
    apart = near_groups.left_apart(paths, links)
    assert {(r.key, r.n_outside) for r in apart.collect()} == {(7, 30)}
    path = near_groups.F.struct("run", "key", "met", "outside", "n_outside").alias("path")
    tasks = {}
    for row in near_groups.outside_blocks(apart.select("class_id", path), 10).collect():
        tasks.setdefault((row.from_block, row.to_block), []).append((row.class_id, row.block))
    met = {
        frozenset((a, b)) for (low, high), rows in tasks.items() for a, at in rows if at == low for b, other in rows if other == high
    }
    assert {frozenset((a, b)) for a in ids[60:] for b in ids} == met
    assert max(map(len, tasks.values())) < 50
    assert sum(map(len, tasks.values())) == 90 * 3 + 30 * 9


def test_near_copies_are_dealt_in_proportion(spark):
    """Twice the near copies on a path are about twice the rows, unless every pair has to meet."""
    def dealt(n: int, every: bool) -> int:
        rows = spark.range(n).selectExpr("cast(cast(id as string) as binary) class_id", f"struct({n}L as met) path")
        return near_groups.in_blocks(rows, 50, every).count()

    assert dealt(4000, False) < 2.2 * dealt(2000, False) < 2.2 * 3.3 * 2000
    assert dealt(4000, True) == 4 * dealt(2000, True)


def test_large_groups_of_near_copies_are_not_split(spark, monkeypatch):
    """Texts made up for the test: near copies hang together after the first step, so no path is split further."""
    written = []

    def saved(df, name):
        kept = near_groups.saved(df, name)
        written.append((name, kept.count() if name == "shared-paths" else None))
        return kept

    monkeypatch.setattr(jaccard_join, "saved", saved)
    words = [f"w{i}" for i in range(200)]
    docs = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(60)], "doc_id long, text string")
    found = jaccard_join.near_duplicates(docs, bucket=8, count_links=False)
    assert {(r.group_id, r.kept == (r.doc_id == 0)) for r in found.collect()} == {(0, True)}
    steps = [rows for name, rows in written if name == "shared-paths"]
    assert len(steps) == 1 and steps[0] <= 60 * 12


def test_hashed_runs_are_the_word_runs(odd_texts):
    data, bounds = jaccard_join.text_bytes(jaccard_join.pa.array(odd_texts))
    runs, ends = jaccard_join.shingles(data, bounds)
    assert [len(set(runs[a:b])) for a, b in zip(ends, ends[1:])] == [len(shingles(t)) for t in odd_texts]


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = jaccard_join.near_duplicates(odd_docs).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    prose = {i for i, t in texts.items() if t and t.lower() == texts[5]}
    assert len(found) == odd_docs.count()
    for row in found:
        if row.doc_id in prose:
            # Three texts, one of them repeated, one under a null id, and one with two words more.
            assert row.group_id == 5 and row.n_links == 5
        elif not shingles(texts[row.doc_id]):
            assert row.n_links == 0 and row.group_id == row.doc_id and row.kept
    stay = jaccard_join.drop_near_duplicates(odd_docs)
    assert stay.columns == odd_docs.columns
    assert {5, 0, 1, 2, 3} <= {r.doc_id for r in stay.collect()}
    assert not {6, 7, 8} & {r.doc_id for r in stay.collect()}
    assert jaccard_join.near_duplicates(no_docs).count() == jaccard_join.drop_near_duplicates(no_docs).count() == 0


@pytest.fixture(scope="module")
def near_vectors() -> dict[int, list[float | None] | None]:
    """Clusters around random directions at all distances near the threshold, and odd vectors."""
    rng = np.random.default_rng(8)
    vectors: dict[int, list[float | None] | None] = {}
    for group in range(12):
        centre = rng.standard_normal(32)
        for spread in rng.uniform(0, 0.6, 50 if group == 0 else 10):
            vectors[len(vectors)] = (rng.uniform(0.1, 9) * (centre + spread * rng.standard_normal(32))).tolist()
    for odd in (vectors[3], vectors[3], None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0]):
        vectors[len(vectors)] = odd
    return vectors


@pytest.mark.parametrize("bucket", [1024, 16])
def test_embedding_links(spark, near_vectors, bucket):
    def usable(v) -> bool:
        return bool(v) and None not in v and all(map(np.isfinite, v)) and any(v)

    def linked(i: int, j: int) -> bool:
        a, b = near_vectors[i], near_vectors[j]
        if not usable(a) or not usable(b) or len(a) != len(b):
            return False
        return np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9

    expected = brute_force(list(near_vectors), linked)
    table = spark.createDataFrame(list(near_vectors.items()), "vec_id long, embedding array<double>").repartition(3)
    found = embedding_links.linked_embeddings(table, bucket=bucket).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_no_embeddings(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_links.linked_embeddings(table).count() == 0


def test_codes_rule_out_no_similar_pair():
    """Pairs at the threshold pass; nearly all unrelated ones do not."""
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    other = rng.standard_normal((300, 64))
    other -= (other * base).sum(axis=1, keepdims=True) * base
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.9 * base + np.sqrt(1 - 0.81) * other
    likely = embedding_links.likely_pairs(*embedding_links.binary_codes(np.concatenate([base, near])), 0.9)
    assert all(likely[i, 300 + i] for i in range(300))
    assert likely[:300, :300].mean() < 0.02


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
