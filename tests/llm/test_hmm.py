"""The language model against enumeration of all state paths, and on held-out texts."""

from __future__ import annotations

import collections
import itertools
import math
import zlib

import numpy as np
import pytest

from feedtally.llm import hmm, queries


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split() + [hmm.END]


@pytest.fixture(scope="module")
def trained(odd_docs):
    return hmm.train_hmm(odd_docs, states=2, iterations=2, min_share=0.2)


def test_scores_equal_enumeration(spark, odd_docs, trained):
    """Every path of states, for short texts with frequent, rare and unseen words."""
    counts = collections.Counter(w for r in odd_docs.collect() for w in words(r.text))
    own = {b"word", hmm.END}
    assert counts[b"word"] >= 0.2 * sum(counts.values())
    tails = collections.defaultdict(lambda: 0.5)
    for word, n in counts.items():
        if word not in own:
            tails[zlib.crc32(word[-3:]) % hmm.N_TAILS] += n + 0.5
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)

    texts = [None, "word", "the WORD unseen clock", "a a a", "x\x1cy \x0b z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for row in hmm.score_texts(docs, trained).collect():
        tokens = words(texts[row.doc_id])
        chance = 0.0
        for path in itertools.product(range(2), repeat=len(tokens)):
            weight = trained.first[path[0]]
            for a, b in zip(path, path[1:]):
                weight *= trained.move[a, b]
            for state, token in zip(path, tokens):
                weight *= trained.emit[trained.classes[token], state]
                if token not in own:
                    weight *= (counts[token] + 0.5) / tails[zlib.crc32(token[-3:]) % hmm.N_TAILS]
            chance += weight
        assert row.score == pytest.approx(math.log10(chance), rel=1e-5)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / total) for t in tokens))
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(counts[t] > 0 for t in tokens))


def test_parameters_are_distributions(trained):
    assert trained.first.sum() == pytest.approx(1)
    assert trained.move.sum(axis=1) == pytest.approx(np.ones(2))
    assert trained.emit.sum(axis=0) == pytest.approx(np.ones(2))


def test_states_help_on_held_out_texts(spark, data_root):
    found = queries.text_likelihoods(spark, f"{data_root}/sf0.01").filter("held_out").toPandas()
    assert len(found) > 100
    assert found["score"].sum() > 0.95 * found["base_score"].sum()
    assert (found["score"] > found["base_score"]).mean() > 0.9


def test_without_training_texts(odd_docs, no_docs):
    found = hmm.score_texts(odd_docs, hmm.train_hmm(no_docs)).collect()
    assert len(found) == odd_docs.count()
    assert all(r.n_known == 0 and math.isfinite(r.score) and abs(r.base_score) < 1e-6 for r in found)
