"""Packed sequences give every document back, and windows keep the sources' shares."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedtally.llm import packing


@pytest.fixture(scope="module")
def reference():
    """The same vocabulary as read by another library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("lane_tokens", [2_000, 1 << 22])
def test_round_trip(odd_docs, vocabulary, reference, lane_tokens):
    pieces = packing.pack(odd_docs, vocabulary, length=64, window_sequences=4, lane_tokens=lane_tokens).toPandas()
    given = odd_docs.collect()
    expected = sorted(reference(r.text) + [packing.END_TOKEN] for r in given if r.doc_id not in (5, 9))
    found = []
    for doc_id, own in pieces[~pieces["doc_id"].isin([5, 9])].sort_values("start").groupby("doc_id", dropna=False):
        assert (own["start"] == own["length"].cumsum() - own["length"]).all()
        found.append(np.frombuffer(b"".join(own["ids"]), "<u4").tolist())
        assert set(own["doc_tokens"]) == {len(found[-1])}
    assert sorted(found) == expected
    # Repeated rows are packed one by one.
    for doc_id in (5, 9):
        own = pieces[pieces["doc_id"] == doc_id]
        assert own["length"].sum() == 2 * own["doc_tokens"].iloc[0]

    ordered = pieces.sort_values(["sequence_id", "offset"])
    within = ordered.groupby("sequence_id")["length"]
    assert (ordered["offset"] == within.cumsum() - ordered["length"]).all()
    sizes = within.sum()
    assert all(n == 64 or n & (n - 1) == 0 for n in sizes)


def test_windows_keep_shares():
    queues = np.array([90_000, 9_000, 900, 99, 1])
    given = packing.window_shares(queues, np.zeros(5), 1000)
    assert (given.sum(axis=0) == queues).all() and (given >= 0).all()
    assert (given.sum(axis=1) == 1000).all()
    due = np.arange(1, 101)[:, None] * 1000 * queues / queues.sum()
    assert np.abs(np.cumsum(given, axis=0) - due).max() <= 2


def test_empty_table(no_docs, vocabulary):
    assert packing.pack(no_docs, vocabulary).count() == 0


def test_ids_of_odd_texts(vocabulary, reference):
    """Long white space of every kind, before words, at ends and beside special tokens."""
    encoding = packing.load_encoding(vocabulary)
    spaces = [" " * 1_000_000, "\n" * 1_500, " \t" * 800, "\u3000" * 1_200, " " * 999, "\x1f" * 1_100, "\x85 " * 700]
    texts = ["a <|endoftext|> b", "<|endoftext|>", "", " "]
    texts += [before + space + after for space in spaces for before in ("", "a", "<|endoftext|>") for after in ("", "b", "<|endoftext|>", "!")]
    for text in texts:
        assert packing.encode(encoding, text).tolist() == reference(text), text[:20]
