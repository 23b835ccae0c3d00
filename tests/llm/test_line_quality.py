"""The line field: its recursion against enumeration, its scores on held-out labels."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedtally.llm import line_quality, queries
from feedtally.llm.chains import Chains


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 4])
    lean, move = rng.normal(size=8), rng.normal(size=(2, 2))
    chance, moves = line_quality._good_lines(lean, move, Chains(lengths))
    expected, steps, start = [], np.zeros((2, 2)), 0
    for n in lengths:
        own = lean[start : start + n]
        weight = {
            path: np.exp(sum((s - 0.5) * x for s, x in zip(path, own)) + sum(move[a, b] for a, b in zip(path, path[1:])))
            for path in itertools.product((0, 1), repeat=int(n))
        }
        total = sum(weight.values())
        expected += [sum(w for path, w in weight.items() if path[i]) / total for i in range(n)]
        for path, w in weight.items():
            for a, b in zip(path, path[1:]):
                steps[a, b] += w / total
        start += n
    assert chance == pytest.approx(expected) and moves == pytest.approx(steps)


def test_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    found = queries.document_quality(spark, data_dir).join(labels, "doc_id").filter("held_out").toPandas()
    good = found["quality"] == 1
    rank = found["score"].rank()
    area = (rank[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.98 and (found["predicted"] == found["quality"]).mean() > 0.95


def test_line_features():
    data = np.frombuffer(b"Ab 1!\nto to To be\n\nx", np.uint8)
    features, lengths, per_row = line_quality.line_features(data, np.array([0, 6, 6, 20]))
    assert lengths.tolist() == [6, 12, 1, 1] and per_row.tolist() == [1, 0, 3]
    own = features[:, : line_quality.LINE_FEATURES]
    assert own[0, 0] == 0.5 and own[1, 5] == 0.5
    size = line_quality.LINE_FEATURES
    assert not features[[0, 1], size : 2 * size].any() and not features[[0, 3], 2 * size :].any()
    assert (features[2, size : 2 * size] == own[1]).all() and (features[2, 2 * size :] == own[3]).all()


def test_odd_rows(spark, odd_docs, odd_texts, no_docs):
    labelled = odd_docs.withColumn("quality", F.when(F.col("doc_id") > 3, F.col("doc_id") % 2))
    for field in (line_quality.fit_line_field(labelled), line_quality.fit_line_field(no_docs.withColumn("quality", F.lit(1)))):
        scores = [r[0] for r in odd_docs.select(field.score(F.col("text"))).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert field.scores(pa.array([None, ""])).tolist() == [field.empty_score] * 2


def test_lines_gathered_for_fitting_are_bounded(spark, monkeypatch):
    """However many lines the labelled texts have, fitting sees no more than it is told to."""
    seen = []
    chains = line_quality.Chains
    monkeypatch.setattr(line_quality, "Chains", lambda lengths: seen.append(int(lengths.sum())) or chains(lengths))
    rows = [(i, ("ALL CAPS $$$\n" if i % 2 else "a calm line of prose\n") * (1 + i % 40), i % 2 ^ 1) for i in range(300)]
    rows.append((300, "SHOUT\n" * 5_000, 0))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    field = line_quality.fit_line_field(labelled, max_lines=1_000)
    assert 800 < seen[0] <= 1_000
    good, bad = field.scores(line_quality.pa.array(["a calm line of prose\n", "ALL CAPS $$$\n"]))
    assert good > 0.5 > bad
