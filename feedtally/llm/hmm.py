"""Scoring texts with a hidden Markov language model.

Latent states emit words and follow each other. Baum-Welch trains them: every task runs
the forward-backward recursion over its documents, the expected counts are summed across
the cluster, and the sums give the next parameters. A text's likelihood comes from the
scaled forward recursion over all its words and the end token, without approximation.

So that the trained tables stay small however many words a corpus has, states emit word
classes. A word that makes up at least ``min_share`` of the training tokens (at most
``1 / min_share`` words can), and that was seen ``MIN_COUNT`` times, is a class of its own. Rarer words share ``N_TAILS`` classes
by their last three bytes, and a word's chance within its class follows its count in the
whole training corpus, half a count being left for unseen words. Those counts stay
distributed: rare words are joined to them.

Words are runs of characters other than ASCII white space, with A-Z lower-cased.

Defined results: a null text is empty and consists of the end token. Without training
documents all words are unseen. Rows repeated under one id are scored one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.chains import Chains
from feedtally.llm.common import saved

STATES = 8
ITERATIONS = 4
MIN_SHARE = 1e-6
MIN_COUNT = 20
#: How many occurrences of a class, spread over the states as all words are, are added
#: to those that training saw.
SPREAD_COUNT = 1.0
N_TAILS = 4096
TAIL_BYTES = 3

#: Stands for the end of a text; no word holds a line feed.
END = b"\n"
#: Words counted in memory before they are passed on, and tokens worked on at a time.
COUNTED_WORDS = 300_000
CHUNK_TOKENS = 500_000


def _words(text: bytes | None) -> list[bytes]:
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    return (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def counted() -> pa.RecordBatch:
        found = [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(found, ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(_words(text))
            counts[END] += 1
            if len(counts) > COUNTED_WORDS:
                yield counted()
    yield counted()


class WordClasses(dict):
    """Class of every word: frequent words and the end have their own, others go by their last bytes."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + crc32(word[-TAIL_BYTES:]) % N_TAILS


@dataclass
class HiddenMarkovModel:
    """Trained parameters: chances of the first state, of moves, and of classes in each state."""

    classes: WordClasses
    #: Log10 of what a token's class adds apart from the states: counts of frequent words
    #: for the baseline, and the size of each shared class.
    frequent_counts: np.ndarray
    tail_sizes: np.ndarray
    first: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    n_tokens: int
    n_words: int
    counts: DataFrame


def _class_ids(classes: WordClasses, words: list[bytes]) -> np.ndarray:
    ids = np.fromiter(map(classes.get, words, repeat(-1)), np.int32, len(words))
    shared = np.flatnonzero(ids < 0)
    own, tail = len(classes), slice(-TAIL_BYTES, None)
    ids[shared] = [own + crc32(words[i][tail]) % N_TAILS for i in shared.tolist()]
    return np.append(ids, np.int32(classes[END]))


def _classify(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The classes of every text's words, as 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = shared.value
        for batch in batches:
            ids = [_class_ids(classes, _words(text)).tobytes() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    return run


def _chunks(sequences: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Sequences of similar length together: their numbers, lengths and joined elements."""
    lengths = np.array([len(s) for s in sequences])
    order = np.argsort(-lengths, kind="stable")
    group = np.cumsum(lengths[order]) // CHUNK_TOKENS
    for members in np.split(order, np.flatnonzero(np.diff(group)) + 1):
        if len(members):
            yield members, lengths[members], np.concatenate([sequences[i] for i in members])


def _expect(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Expected counts of one task: a row for each class, then for moves and first states."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, move, emit = shared.value
        states = len(first)
        sums = np.zeros((len(emit) + states + 1, states))
        for batch in batches:
            texts = [np.frombuffer(ids, np.int32) for ids in batch.column(0).to_pylist()]
            for _, lengths, ids in _chunks(texts):
                chains = Chains(lengths)
                ids = chains.by_step(ids)
                weights = emit[ids]
                ahead, scales = chains.forward(weights, first, move)
                posterior, moves = chains.backward(weights, move, ahead, scales)
                for state in range(states):
                    sums[: len(emit), state] += np.bincount(ids, posterior[:, state], minlength=len(emit))
                sums[len(emit) : -1] += moves
                sums[-1] += posterior[: len(lengths)].sum(axis=0)
        seen = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen, pa.int32()), *[pa.array(sums[seen, s]) for s in range(states)]],
            ["row", *[f"s{s}" for s in range(states)]],
        )

    return run


def train_hmm(
    docs: DataFrame,
    text_col: str = "text",
    states: int = STATES,
    iterations: int = ITERATIONS,
    min_share: float = MIN_SHARE,
    seed: int = 5,
) -> HiddenMarkovModel:
    """Count all words of ``docs`` and train the states on all of its texts."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).cast("binary").alias("text"))
    counts = saved(
        texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    totals = counts.agg(F.sum("n").alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    n_tokens, n_words = totals["tokens"] or 0, totals["words"]
    frequent = (F.col("n") >= max(MIN_COUNT, min_share * n_tokens)) | (F.col("word") == F.lit(END))
    own = counts.filter(frequent).orderBy("word").toPandas()
    classes = WordClasses({bytes(word): i for i, word in enumerate(own["word"])})
    own_counts = own["n"].to_numpy(float)
    if END not in classes:
        classes[END] = len(classes)
        own_counts = np.append(own_counts, 0.0)
    rare = counts.filter(~frequent)
    tail = F.crc32(F.substring("word", -TAIL_BYTES, TAIL_BYTES))
    tails = rare.groupBy((tail % N_TAILS).cast("int").alias("tail")).agg(
        (F.sum("n") + F.count(F.lit(1)) * 0.5).alias("size")
    ).toPandas()
    tail_sizes = np.full(N_TAILS, 0.5)
    tail_sizes[tails["tail"].to_numpy(int)] += tails["size"].to_numpy(float)

    sizes = np.concatenate([own_counts + 0.5, tail_sizes])
    usual = (sizes / sizes.sum())[:, None]
    # States start as uneven copies of the corpus; training pulls them apart.
    emit = usual * np.random.default_rng(seed).uniform(0.5, 1.5, (len(sizes), states))
    emit /= emit.sum(axis=0)
    first, move = np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
    # Words are looked up once; all passes read their classes.
    class_texts = saved(texts.mapInArrow(_classify(spark.sparkContext.broadcast(classes)), "ids binary"), "class-texts")
    for _ in range(iterations if n_tokens else 0):
        shared = spark.sparkContext.broadcast((first.astype(np.float32), move.astype(np.float32), emit.astype(np.float32)))
        columns = [f"s{s}" for s in range(states)]
        expected = class_texts.mapInArrow(_expect(shared), f"row int, {', '.join(f'{c} double' for c in columns)}")
        summed = expected.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
        sums = np.zeros((len(emit) + states + 1, states))
        sums[summed["row"].to_numpy()] = summed[columns].to_numpy()
        shared.unpersist()
        seen = sums[: len(emit)]
        spread = seen + SPREAD_COUNT * seen.sum(axis=0) / seen.sum()
        emit = usual * spread / spread.sum(axis=1, keepdims=True)
        emit /= emit.sum(axis=0)
        move = sums[len(emit) : -1] + 1 / states
        move /= move.sum(axis=1, keepdims=True)
        first = sums[-1] + 1 / states
        first /= first.sum()
    return HiddenMarkovModel(
        classes, np.log10(own_counts + 0.5), np.log10(tail_sizes), first, move, emit, n_tokens, n_words, rare
    )


def _score(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Score ``row, doc_id, text`` but for the counts of rare words, which are passed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, first, move, emit, frequent_counts, tail_sizes = shared.value
        known_end = frequent_counts[classes[END]] > np.log10(0.5)
        adds = np.concatenate([frequent_counts, np.zeros(N_TAILS)])
        takes = np.concatenate([np.zeros(len(frequent_counts)), tail_sizes])
        for batch in batches:
            ids, rare = [], []
            for text in batch.column("text").to_pylist():
                words = _words(text)
                ids.append(_class_ids(classes, words))
                rare.append(b" ".join([words[i] for i in np.flatnonzero(ids[-1] >= len(classes)).tolist()]))
            scores, base, known = np.zeros(len(ids)), np.zeros(len(ids)), np.zeros(len(ids), np.int64)
            for members, lengths, found in _chunks(ids):
                chains = Chains(lengths)
                _, scales = chains.forward(emit[chains.by_step(found)], first, move)
                scores[members] = chains.log_totals(scales) / np.log(10) - np.bincount(chains.sequence, takes[found])
                base[members] = np.bincount(chains.sequence, adds[found])
                known[members] = np.bincount(chains.sequence, found < len(classes)) - (not known_end)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(known),
                    pa.array(base),
                    pa.array(scores),
                    pa.array(rare, pa.binary()),
                ],
                ["row", "doc_id", "n_tokens", "own_known", "own_base", "own_score", "rare"],
            )

    return run


def score_texts(docs: DataFrame, model: HiddenMarkovModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 likelihood of every text.

    Columns: ``doc_id``, ``n_tokens`` (with the end), ``n_known`` (seen in training),
    ``base_score`` (tokens drawn one by one by their counts) and ``score`` (the model).
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (
            model.classes,
            model.first.astype(np.float32),
            model.move.astype(np.float32),
            model.emit.astype(np.float32),
            model.frequent_counts,
            model.tail_sizes,
        )
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    scored = saved(
        rows.mapInArrow(
            _score(shared),
            f"row long, doc_id {id_type}, n_tokens long, own_known long, own_base double, own_score double, rare binary",
        ),
        "scored-texts",
    )
    rare_words = scored.filter(F.length("rare") > 0).select(
        "row", F.explode(F.split(F.col("rare").cast("string"), " ")).alias("word")
    )
    counts = model.counts.select(F.col("word").cast("string").alias("word"), "n")
    rest = (
        rare_words.join(counts, "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_base"), F.count("n").alias("rare_known"))
    )
    rare_base = F.coalesce("rare_base", F.lit(0.0))
    spread = float(np.log10(model.n_tokens + 0.5 * (model.n_words + 1)))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("own_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("own_base") + rare_base - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("own_score") + rare_base).alias("score"),
    )
