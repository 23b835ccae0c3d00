"""Packing documents into training sequences whose sources stay in proportion.

Documents queue up by source. A window of several sequences is filled by deficit
round-robin: every source earns credit in proportion to its target share, gives as many
tokens as it has credit for, and carries what is left to the next window. Documents are
cut where a window or sequence ends, so every sequence is full; the few tokens left at
the end go into sequences whose lengths are powers of two and need no padding.

The work is split into lanes of about ``lane_tokens`` tokens. A lane takes the same part
of every source's queue, found from running token totals, and starts with the fraction
of a token that earlier lanes owe each source. So a lane looks like the whole corpus, one
very large source is spread over all lanes, and no task holds more than a lane.

Defined results: a null text is empty; an empty document is its end token alone. Rows
repeated under one id are packed one by one. A null source is a source of its own. The
empty table gives an empty table.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.common import saved

SEQUENCE = 1024
WINDOW_SEQUENCES = 64
LANE_TOKENS = 1 << 22
END_TOKEN = 0
#: What a text may hold as one token, whose id follows those of the vocabulary.
TEXT_END = "<|endoftext|>"
#: The pattern below fails on white space much longer than this, so that is encoded by itself.
LONG_SPACE = regex.compile(r"\p{White_Space}{1000,}")

#: How byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary in a file of ``base64(token) rank`` lines; loaded once by each process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Ids of a whole text.

    The split pattern takes a run of white space but for its last character, which stays
    with what follows, as one piece, and all of it where a text or a part of it ends. Long runs are cut out and encoded as that.
    """
    ids, start = [], 0
    for space in LONG_SPACE.finditer(text):
        ends = space.end() == len(text) or text.startswith(TEXT_END, space.end())
        end = space.end() - (not ends)
        ids.append(encoding.encode_to_numpy(text[start : space.start()], allowed_special="all"))
        ids.append(np.array(encoding._encode_single_piece(text[space.start() : end]), np.uint32))
        start = end
    ids.append(encoding.encode_to_numpy(text[start:], allowed_special="all"))
    return ids[0] if len(ids) == 1 else np.concatenate(ids)


def _id_type(encoding: tiktoken.Encoding) -> np.dtype:
    """Ids are kept in as few bytes as the vocabulary needs."""
    return np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")


def _tokenize(path: str):
    """Encode ``doc_id, source, text`` and place each document in its source's queue within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = load_encoding(path), TaskContext.get().partitionId()
        dtype = _id_type(encoding)
        end = np.array([END_TOKEN], dtype).tobytes()
        queued: dict[str | None, int] = {}
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                ids, starts, sizes = [], [], []
                for source, text in zip(batch.column("source").to_pylist(), batch.column("text").to_pylist()):
                    ids.append(encode(encoding, text or "").astype(dtype).tobytes() + end)
                    sizes.append(len(ids[-1]) // dtype.itemsize)
                    starts.append(queued.get(source, 0))
                    queued[source] = starts[-1] + sizes[-1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("source"),
                        pa.array([part] * len(ids), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "source", "part", "place", "doc_tokens", "ids"],
                )

    return run


def window_shares(queues: np.ndarray, owed: np.ndarray, window: int) -> np.ndarray:
    """Tokens that each queue (column) gives to each window (row), by deficit round-robin.

    A queue's target is its share of all tokens; ``owed`` is the credit it starts with.
    """
    total, credit, left = int(queues.sum()), owed.astype(float), queues.copy()
    share = queues / max(total, 1)
    given = np.zeros((-(-total // window), len(queues)), np.int64)
    for row in given:
        room = min(window, int(left.sum()))
        credit += room * share
        row[:] = np.clip(np.floor(credit), 0, left)
        while (missing := room - int(row.sum())) != 0:
            # Rounding: those with most credit left give one more, those with least one less.
            able = np.flatnonzero(row < left) if missing > 0 else np.flatnonzero(row > 0)
            ranked = able[np.argsort(-np.sign(missing) * (credit - row)[able], kind="stable")]
            row[ranked[: abs(missing)]] += np.sign(missing)
        credit -= row
        left -= row
    return given


def _sequence_starts(total: int, length: int) -> np.ndarray:
    """Where sequences start: full ones, then falling powers of two for the rest; ends with ``total``."""
    starts = list(range(0, total - total % length + 1, length))
    for power in range(length.bit_length(), -1, -1):
        if total % length >> power & 1:
            starts.append(starts[-1] + (1 << power))
    return np.array(starts)


def _pack_lane(dtype: np.dtype, length: int, window: int):
    """Lay one lane's documents into sequences; a row for each piece."""

    def run(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("source", "ascending"), ("place", "ascending")])
        sizes = lane["n"].to_numpy()
        source = lane["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        queues = np.bincount(source, weights=sizes).astype(np.int64)
        first_row = np.searchsorted(source, np.arange(len(queues)))
        given = window_shares(queues, lane["owed"].to_numpy()[first_row], window)

        # All queues stand one after the other on one axis; cut it at documents and at windows.
        documents = np.concatenate(([0], np.cumsum(sizes)))
        queue_starts = np.cumsum(queues) - queues
        cells = (queue_starts + np.cumsum(given, axis=0) - given).T.ravel()
        laid = (np.arange(len(given))[:, None] * window + np.cumsum(given, axis=1) - given).T.ravel()
        cuts = np.union1d(documents, cells)
        begin, size = cuts[:-1], np.diff(cuts)
        cell = np.searchsorted(cells, begin, side="right") - 1
        place = laid[cell] + begin - cells[cell]

        # Cut once more where sequences end.
        sequences = _sequence_starts(int(documents[-1]), length)
        first = np.searchsorted(sequences, place, side="right") - 1
        spans = np.searchsorted(sequences, place + size - 1, side="right") - first
        piece = np.repeat(np.arange(len(begin)), spans)
        sequence = first[piece] + np.arange(len(piece)) - np.repeat(np.cumsum(spans) - spans, spans)
        start = np.maximum(place[piece], sequences[sequence])
        stop = np.minimum(place[piece] + size[piece], sequences[sequence + 1])
        at = begin[piece] + start - place[piece]
        row = np.searchsorted(documents, at, side="right") - 1

        tokens = np.frombuffer(b"".join(lane["ids"].to_pylist()), dtype).astype("<u4")
        ids = [tokens[a:b].tobytes() for a, b in zip(at.tolist(), (at + stop - start).tolist())]
        rows = lane.select(["doc_id", "source", "doc_tokens"]).take(pa.array(row))
        lane_id = lane["lane"][0].as_py()
        for name, values in (
            ("start", lane["start"].to_numpy()[row] + at - documents[row]),
            ("length", stop - start),
            ("sequence_id", (lane_id << 32) + sequence),
            ("offset", start - sequences[sequence]),
        ):
            rows = rows.append_column(name, pa.array(values, pa.int64()))
        return rows.append_column("ids", pa.array(ids, pa.binary()))

    return run


def pack(
    docs: DataFrame,
    vocabulary_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    length: int = SEQUENCE,
    window_sequences: int = WINDOW_SEQUENCES,
    lane_tokens: int = LANE_TOKENS,
) -> DataFrame:
    """Pieces of documents, placed in sequences of ``length`` tokens (a power of two).

    Columns: ``doc_id``, ``source``, ``doc_tokens`` (of the whole document, with its end
    token), ``start`` (tokens of the document before this piece), ``length``,
    ``sequence_id``, ``offset`` in the sequence, and ``ids``, the piece's token ids as
    little-endian 32-bit integers. ``vocabulary_path`` is a file of token ranks that every
    executor has.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).alias("text")
    )
    id_type = rows.schema["doc_id"].dataType.simpleString()
    encoded = saved(
        rows.mapInArrow(
            _tokenize(vocabulary_path),
            f"doc_id {id_type}, source string, part int, place long, doc_tokens long, ids binary",
        ),
        "packing-tokens",
    )
    by_source = Window.partitionBy("source")
    before = by_source.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    queues = saved(
        encoded.groupBy("source", "part")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .select(
            F.col("source").alias("of"),
            F.col("part").alias("in_part"),
            F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("ahead"),
            F.sum("tokens").over(by_source).alias("queue"),
            "tokens",
        ),
        "packing-queues",
    )
    lanes = max(1, -(-(queues.agg(F.sum("tokens")).first()[0] or 0) // lane_tokens))

    # Lane k takes the tokens from floor(k * queue / lanes) on; decimals hold the products.
    def lane_of(position: str) -> str:
        return f"((cast({position} + 1 as decimal(20, 0)) * {lanes} - 1) div queue)"

    def lane_start(lane: str) -> str:
        return f"((cast({lane} as decimal(20, 0)) * queue) div {lanes})"

    dtype = _id_type(load_encoding(vocabulary_path))
    width = dtype.itemsize
    placed = (
        encoded.join(queues, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in_part")))
        .withColumn("place", F.col("place") + F.col("ahead"))
        .select(
            "*", F.explode(F.expr(f"sequence({lane_of('place')}, {lane_of('place + doc_tokens - 1')})")).alias("lane")
        )
        .withColumn("start", F.greatest(F.lit(0), F.expr(lane_start("lane")) - F.col("place")))
        .withColumn("stop", F.least(F.col("doc_tokens"), F.expr(lane_start("lane + 1")) - F.col("place")))
        .select(
            "lane",
            "doc_id",
            "source",
            "place",
            "doc_tokens",
            F.col("start").cast("long").alias("start"),
            (F.col("stop") - F.col("start")).alias("n"),
            F.expr(f"cast((cast(lane as decimal(20, 0)) * queue) % {lanes} as double) / {lanes}").alias("owed"),
            F.expr(f"substring(ids, int(start * {width} + 1), int((stop - start) * {width}))").alias("ids"),
        )
    )
    return placed.groupBy("lane").applyInArrow(
        _pack_lane(dtype, length, length * window_sequences),
        f"doc_id {id_type}, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary",
    )
