"""Document quality from a linear-chain conditional random field over lines.

Every line of a text is good or bad. The field weighs what a line looks like (capitals,
symbols, digits, repeated words, length), what the lines before and after it look like,
and whether neighbouring lines agree. Forward-backward recursion gives each line's
chance of being good, and a document's score is their mean, weighted by length.

The weights are fitted on documents labelled as a whole, all of whose lines take the
label: a bounded sample of about ``max_rows`` labelled rows with no more than ``max_lines``
lines in all. Every text is then scored as a whole.

Defined results: a text without any character, null or empty, has no lines; it scores
what such texts among the labelled ones suggest, 0 if there are none. Rows without a
label are not learned from. Without any labelled row every line scores 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.arrow_text import row_blocks, text_bytes
from feedtally.llm.chains import Chains

MAX_ROWS = 5_000
MAX_LINES = 500_000
STEPS = 500
LEARNING_RATE = 0.1
SHRINKAGE = 1e-4

LINE_FEATURES = 8
UPPER, LOWER, DIGIT, SPACE, STOP, SYMBOL = range(6)

#: Kind of each byte; bytes of letters outside A-Z count as lower case.
_KIND = np.full(256, SYMBOL, np.uint8)
_KIND[65:91] = UPPER
_KIND[97:123] = LOWER
_KIND[128:] = LOWER
_KIND[48:58] = DIGIT
_KIND[[9, 10, 11, 12, 13, 32]] = SPACE
_KIND[[ord(c) for c in ".,;:'\"()-"]] = STOP


def _line_starts(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines start (a line holds its line feed), and how many each row has."""
    fresh = np.zeros(len(data) + 1, bool)
    fresh[1:] = data == 10
    fresh[bounds] = True
    starts = np.flatnonzero(fresh[:-1])
    return starts, np.diff(np.searchsorted(starts, bounds))


def _repeated_words(data: np.ndarray, kind: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each line's words that look like the word before: same length, same bytes in sum."""
    inside = np.concatenate(([False], kind != SPACE, [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    first, last = edges[::2], edges[1::2]
    if not len(first):
        return np.zeros(len(starts))
    sums = np.add.reduceat(data | 0x20, first, dtype=np.int64)
    lengths = last - first
    line = np.searchsorted(starts, first, side="right") - 1
    same = np.zeros(len(first), bool)
    # Each sum runs up to the next word's start, so the spaces between count alike.
    same[1:] = (lengths[1:] == lengths[:-1]) & (sums[1:] == sums[:-1]) & (line[1:] == line[:-1])
    words = np.bincount(line, minlength=len(starts))
    return np.bincount(line, weights=same, minlength=len(starts)) / np.maximum(words, 1)


def line_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, their lengths in bytes, and the number of lines in each row."""
    starts, per_row = _line_starts(data, bounds)
    if not len(starts):
        return np.zeros((0, 3 * LINE_FEATURES)), np.zeros(0), per_row
    lengths = np.diff(np.append(starts, len(data)))
    kind = _KIND[data]
    share = [np.add.reduceat(kind == k, starts, dtype=np.int64) / lengths for k in (UPPER, LOWER, DIGIT, SPACE, STOP, SYMBOL)]
    letters = np.maximum(share[UPPER] + share[LOWER], 1e-9)
    own = np.stack(
        [
            share[UPPER] / letters,
            share[DIGIT],
            share[SPACE],
            share[STOP],
            np.minimum(share[SYMBOL] * 5, 1),
            _repeated_words(data, kind, starts),
            np.log1p(lengths) / 10,
            np.ones(len(starts)),
        ],
        axis=1,
    )
    ends = np.cumsum(per_row)[per_row > 0]
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[np.concatenate(([0], ends[:-1]))] = 0
    after[ends - 1] = 0
    return np.concatenate([own, before, after], axis=1), lengths, per_row


@dataclass
class LineField:
    """Fitted weights: of features for a good line, and of the move from line to line."""

    weights: np.ndarray
    move: np.ndarray
    empty_score: float

    def scores(self, column: pa.Array) -> np.ndarray:
        data, bounds = text_bytes(column)
        scores = np.full(len(column), self.empty_score)
        for first, last in row_blocks(bounds):
            part = data[bounds[first] : bounds[last]]
            features, lengths, per_row = line_features(part, bounds[first : last + 1] - bounds[first])
            if not len(lengths):
                continue
            filled = np.flatnonzero(per_row)
            good = _good_lines(features @ self.weights, self.move, Chains(per_row[filled]))[0]
            row = np.repeat(filled, per_row[filled])
            scores[first + filled] = (np.bincount(row, good * lengths) / np.maximum(np.bincount(row, lengths), 1))[filled]
        return np.clip(scores, 0, 1)

    def score(self, text: Column) -> Column:
        """Chance from 0 to 1 that a text is good."""

        @F.arrow_udf("double")
        def quality(column: pa.Array) -> pa.Array:
            return pa.array(self.scores(column))

        return quality(text)


def _good_lines(lean: np.ndarray, move: np.ndarray, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each line is good, and the expected moves between bad and good lines."""
    lean = np.clip(lean, -30, 30)
    weights = chains.by_step(np.stack([np.exp(-lean / 2), np.exp(lean / 2)], axis=1))
    step = np.exp(move)
    ahead, scales = chains.forward(weights, np.ones(2), step)
    posterior, moves = chains.backward(weights, step, ahead, scales)
    return posterior[chains.place, 1], moves


def fit_line_field(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_rows: int = MAX_ROWS,
    max_lines: int = MAX_LINES,
) -> LineField:
    """Fit the field on about ``max_rows`` labelled rows, picked by a hash of their id.

    Rows are taken in the order of that hash until they have ``max_lines`` lines, which
    bounds what is gathered for fitting; a single text of more lines is passed over.

    Gradient ascent on the likelihood of the labels: observed minus expected features.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")
    ).filter("label is not null")
    share = max_rows / max(rows.count(), 1)
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)

    # About ``max_rows`` rows of two numbers pass through the running sum.
    n_lines = 1 + F.regexp_count(F.coalesce("text", F.lit("")), F.lit("\n"))
    sizes = rows.filter(place < share).select(place.alias("place"), n_lines.alias("lines")).filter(F.col("lines") <= max_lines)
    so_far = F.sum("lines").over(Window.orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = sizes.select("place", so_far.alias("so_far")).filter(F.col("so_far") <= max_lines).agg(F.max("place")).first()[0]
    picked = (place < share) & (place <= F.lit(-1.0 if last is None else last)) & (n_lines <= max_lines)

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        data, bounds = text_bytes(column)
        found, _, per_row = line_features(data, bounds)
        ends = np.concatenate(([0], np.cumsum(per_row))) * 3 * LINE_FEATURES
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel(), pa.float32()))

    sample = rows.filter(picked).select("label", features("text").alias("lines")).toPandas()
    per_row = np.array([len(lines) // (3 * LINE_FEATURES) for lines in sample["lines"]], dtype=np.int64)
    labels = sample["label"].to_numpy(float)
    empty = labels[per_row == 0]
    weights, move = np.zeros(3 * LINE_FEATURES), np.zeros((2, 2))
    field = LineField(weights, move, float(empty.sum() / (len(empty) + 1)))
    if not per_row.any():
        return field
    lines = np.concatenate(list(sample["lines"])).reshape(-1, 3 * LINE_FEATURES).astype(float)
    label = np.repeat(labels, per_row)
    kept = per_row[per_row > 0]
    chains = Chains(kept)
    good = labels[per_row > 0] == 1
    seen = np.diag([np.sum(kept[~good] - 1), np.sum(kept[good] - 1)]).astype(float)
    momentum, spread = np.zeros(weights.size + 4), np.zeros(weights.size + 4)
    for step in range(1, STEPS + 1):
        chance, moves = _good_lines(lines @ weights, move, chains)
        slope = np.concatenate([lines.T @ (label - chance), (seen - moves).ravel()]) / len(lines)
        slope -= SHRINKAGE * np.concatenate([weights, move.ravel()])
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        change = LEARNING_RATE * (momentum / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights += change[: weights.size]
        move += change[weights.size :].reshape(2, 2)
    return field
