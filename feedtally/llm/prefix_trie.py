"""The tree of openings that conversations share.

A node stands for a distinct sequence of first turns, the root for no turn at all. Its
members are the conversations that start with it.

Conversations are sorted by their turns, so the members of every node lie side by side.
Each conversation notes how many turns it shares with the one before it (its LCP). The
members of any opening reach as far to either side as that number does not fall below the
opening's length. Both ends are found on their own, by binary search in a sparse table of
range minima, for all openings at once and without walking a stack. Sums and minima over
the members' range then give all figures of a node.

The sorted conversations are cut into blocks of some thousand, each worked on by itself. Of
every block, two numbers are shared with all tasks: how far its inside and its end hang
together. A second sparse table over these tells in which block a node starts that reaches
in from the left. Its parts, one from each block that it touches, are added up afterwards.
There are at most ``MAX_BLOCKS`` blocks, so these numbers stay small.

Turns are told apart by 128 bits of a SHA-256 digest of role and text. One conversation,
as 16 bytes for each turn, has to fit in memory, whatever the length of its texts.

Defined results: a null role or text is empty. Turns stand in order of their number, null
first; those with one number in an order that depends only on what they say. Rows without
a ``conv_id`` belong to no conversation and are left out. Conversations that say the same are members
of the same nodes. The empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.common import WORD_PATTERN, ranked, saved

#: Conversations in a block; more where there would be too many blocks.
BLOCK_ROWS = 1024
MAX_BLOCKS = 1 << 20
#: Of the SHA-256 digest of a turn.
HEX_DIGITS = 32
TURN_BYTES = HEX_DIGITS // 2

#: Nodes passed on together.
BATCH_ROWS = 50_000
NODE_COLUMNS = {
    "home": pa.int64(),
    "block": pa.int64(),
    "depth": pa.int64(),
    "conv_id": pa.int64(),
    "parent_conv_id": pa.int64(),
    "parent_home": pa.int64(),
    "n_convs": pa.int64(),
    "n_children": pa.int64(),
    "n_leaves": pa.int64(),
    "saved_tokens": pa.int64(),
    "ends": pa.binary(),
}
_BLOCK_ARRAYS = ("conv_ids", "lengths", "shared", "words")
_NODE_SCHEMA = ", ".join(f"{name} {'binary' if name == 'ends' else 'long'}" for name in NODE_COLUMNS)


class RangeMinima:
    """A sparse table: the minimum of every run of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(self.levels[-1]) > (width := 1 << (len(self.levels) - 1)):
            below = self.levels[-1]
            self.levels.append(np.minimum(below[:-width], below[width:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minimum of the values from ``first`` to ``last``, both included."""
        found = np.empty(len(first), self.levels[0].dtype)
        level = np.frexp(last - first + 1)[1] - 1
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            values = self.levels[k]
            found[at] = np.minimum(values[first[at]], values[last[at] - (1 << k) + 1])
        return found

    def leftmost(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far left of ``start`` (included) no value is below ``least``; ``start + 1`` if it is itself."""
        edge = start + 1
        for k in range(len(self.levels) - 1, -1, -1):
            first = edge - (1 << k)
            edge = np.where((first >= 0) & (self.levels[k][np.maximum(first, 0)] >= least), first, edge)
        return edge

    def rightmost(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far right of ``start`` (included) no value is below ``least``; ``start - 1`` if it is itself."""
        edge = start - 1
        for k in range(len(self.levels) - 1, -1, -1):
            values = self.levels[k]
            fits = edge + 1 < len(values)
            edge = np.where(fits & (values[np.minimum(edge + 1, len(values) - 1)] >= least), edge + (1 << k), edge)
        return edge


def _shared_turns(paths: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Turns of each path, and how many it shares with the next one."""
    raw = [np.frombuffer(path, np.uint64).reshape(-1, 2) for path in paths.to_pylist()]
    lengths = np.array([len(turns) for turns in raw], np.int64)
    shared = np.zeros(max(len(raw) - 1, 0), np.int64)
    for i, (one, other) in enumerate(zip(raw, raw[1:])):
        n = min(len(one), len(other))
        same = (one[:n] == other[:n]).all(axis=1)
        shared[i] = n if same.all() else same.argmin()
    return lengths, shared


def _join_block(rows: pa.Table) -> pa.Table:
    """A block's conversations as one row. The first one of the next block comes along, to see what it shares."""
    rows = rows.combine_chunks().sort_by("rank")
    lengths, shared = _shared_turns(rows.column("path"))
    own = int((rows.column("home").to_numpy() == rows.column("block")[0].as_py()).sum())
    end = int(shared[own - 1]) if own < len(lengths) else -1
    inside = shared[: own - 1]
    words = rows.column("words").slice(0, own).combine_chunks().flatten()
    return pa.table(
        {
            "block": rows.column("block").slice(0, 1),
            "inside": pa.array([int(inside.min()) if len(inside) else 1 << 40]),
            "end": pa.array([end]),
            "conv_ids": pa.array([rows.column("conv_id").slice(0, own).to_numpy()]),
            "lengths": pa.array([lengths[:own]]),
            "shared": pa.array([np.append(inside, end)]),
            "words": pa.array([words.to_numpy()], pa.list_(pa.int64())),
        }
    )


class _Block:
    """Nodes of one block of sorted conversations.

    ``lcp[i]`` is what row ``i`` shares with the row before it, which for the first row lies
    in the block before, and ``lcp[n]`` what the last row shares with the next block.
    """

    def __init__(self, before: int, conv_ids: np.ndarray, lengths: np.ndarray, shared: np.ndarray, words: np.ndarray):
        self.conv_ids, self.lengths, self.n = conv_ids, lengths, len(lengths)
        self.lcp = np.concatenate(([before], shared))
        self.reach = RangeMinima(self.lcp)
        self.smallest = RangeMinima(conv_ids)
        self.words = np.concatenate(([0], np.cumsum(words)))
        self.starts = np.cumsum(lengths) - lengths
        shared_words = self.first_words(np.arange(self.n), np.maximum(self.lcp[:-1], 0))
        self.shared_words = np.concatenate(([0], np.cumsum(shared_words)))
        self.leaves = np.concatenate(([0], np.cumsum(self.lcp[1:] < lengths)))
        self.by_length = self._places(lengths)
        self.by_lcp = self._places(self.lcp)

    def first_words(self, row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Words in the first ``turns`` turns of ``row``."""
        return self.words[self.starts[row] + turns] - self.words[self.starts[row]]

    def _places(self, values: np.ndarray) -> np.ndarray:
        return np.sort((values + 1) * (self.n + 2) + np.arange(len(values)))

    def _count(self, places: np.ndarray, value: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs from place ``first`` to ``last``."""
        base = (value + 1) * (self.n + 2)
        return np.searchsorted(places, base + last, "right") - np.searchsorted(places, base + first, "left")

    def extent(self, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that start with the first ``depth`` turns of ``row``; -1 and ``n``: beyond the block."""
        return self.reach.leftmost(row, depth) - 1, self.reach.rightmost(row + 1, depth)

    def whole_nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First row, last row and depth of each node that lies within the block."""
        branch = np.arange(1, self.n)
        first, last = self.extent(branch, self.lcp[branch])
        inside = np.flatnonzero((first >= 0) & (last < self.n))
        _, once = np.unique(first[inside] * (self.n + 1) + last[inside], return_index=True)
        once = inside[once]
        alone = np.flatnonzero(self.lengths > np.maximum(self.lcp[:-1], self.lcp[1:]))
        first, last = np.concatenate((first[once], alone)), np.concatenate((last[once], alone))
        deepest = np.concatenate((self.lcp[branch[once]], self.lengths[alone]))
        # Turns that no member lacks make a chain of nodes with the same members.
        above = np.maximum(self.lcp[first], self.lcp[last + 1])
        chain = deepest - above
        place = np.repeat(np.arange(len(chain)), chain)
        depth = np.arange(len(place)) - np.repeat(np.cumsum(chain) - chain, chain) + above[place] + 1
        return first[place], last[place], depth

    def cut_nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First row (-1: it starts in an earlier block), last row and depth of each node that leaves the block."""
        left, right = np.arange(self.lcp[0] + 1), np.arange(self.lcp[-1] + 1)
        from_left = self.extent(np.zeros_like(left), left)
        from_right = self.extent(np.full_like(right, self.n - 1), right)
        new = from_right[0] >= 0
        return (
            np.concatenate((from_left[0], from_right[0][new])),
            np.concatenate((from_left[1], from_right[1][new])),
            np.concatenate((left, right[new])),
        )

    def figures(self, first: np.ndarray, last: np.ndarray, depth: np.ndarray) -> dict[str, np.ndarray]:
        """What the rows of this block add to their nodes."""
        begun = (first < 0).astype(np.int64)
        first, last = np.maximum(first, 0), np.minimum(last, self.n - 1)
        n_convs = last - first + 1
        ended = self._count(self.by_length, depth, first, last)
        # Every member but the first is worth what it shares with the one before, less the turns above the node.
        others = n_convs - 1 + begun
        above = self.first_words(first, np.maximum(depth - 1, 0))
        kept = self.shared_words[last + 1] - self.shared_words[first + 1 - begun] - others * above
        return {
            "depth": depth,
            "conv_id": self.smallest.minimum(first, last),
            "n_convs": n_convs,
            "n_children": self._count(self.by_lcp, depth, first + 1 - begun, last) - ended,
            "n_leaves": self.leaves[last + 1] - self.leaves[first],
            "saved_tokens": kept,
            "ended": ended,
            "first": first,
        }

    def ended_ids(self, found: dict[str, np.ndarray]) -> Iterator[bytes | None]:
        """Ids of the members that end at each node. They come first among its members, the smallest leading."""
        for first, ended in zip(found["first"].tolist(), found["ended"].tolist()):
            yield ",".join(map(str, self.conv_ids[first : first + ended].tolist())).encode() if ended else None


def _nodes(found: dict[str, np.ndarray], number: int, ends: list[bytes | None], **places) -> Iterator[pa.RecordBatch]:
    """Rows of ``NODE_COLUMNS``. ``places`` are pairs of values and where they hold; what is left out is null."""
    n = len(found["depth"])
    columns = {"block": pa.array(np.full(n, number)), "ends": pa.array(ends, pa.binary())}
    columns |= {name: pa.array(values) for name, values in found.items() if name in NODE_COLUMNS}
    columns |= {name: pa.array(values, mask=~holds) for name, (values, holds) in places.items()}
    rows = pa.table([columns.get(name, pa.nulls(n, kind)) for name, kind in NODE_COLUMNS.items()], list(NODE_COLUMNS))
    yield from rows.to_batches(BATCH_ROWS)


def _find_nodes(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Nodes of every block; those with a ``home`` are parts of nodes that reach over several blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_ends, hangs = shared.value
        blocks = RangeMinima(hangs)

        def home(number: int, first: np.ndarray, depth: np.ndarray) -> np.ndarray:
            """The block in which a node starts that has ``first`` as its first row in this one."""
            return np.where(first < 0, blocks.leftmost(np.full(len(depth), number - 1), depth) - 1, number)

        for batch in batches:
            for i, number in enumerate(batch.column("block").to_pylist()):
                arrays = [batch.column(name).slice(i, 1).flatten().to_numpy() for name in _BLOCK_ARRAYS]
                block = _Block(int(block_ends[number - 1]) if number else -1, *arrays)

                first, last, depth = block.whole_nodes()
                found = block.figures(first, last, depth)
                found["n_children"] += 1
                parent_first, parent_last = block.extent(first, depth - 1)
                cut = (parent_first < 0) | (parent_last >= block.n)
                parent = block.smallest.minimum(np.maximum(parent_first, 0), np.minimum(parent_last, block.n - 1))
                digests = [hashlib.sha256(ids).digest() if ids else None for ids in block.ended_ids(found)]
                yield from _nodes(
                    found,
                    number,
                    digests,
                    parent_conv_id=(parent, ~cut),
                    parent_home=(home(number, parent_first, depth - 1), cut & (depth > 0)),
                )

                first, last, depth = block.cut_nodes()
                found = block.figures(first, last, depth)
                parent_first, _ = block.extent(found["first"], depth - 1)
                yield from _nodes(
                    found,
                    number,
                    list(block.ended_ids(found)),
                    home=(home(number, first, depth), depth >= 0),
                    # Only the part with a node's first member sees where its parent starts.
                    parent_home=(home(number, parent_first, depth - 1), (first >= 0) & (depth > 0)),
                )

    return run


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the parts of each node, which follow one another in the order of their blocks."""
    done: list[dict] = []
    node, ids = None, None

    def finished() -> pa.RecordBatch:
        columns = [pa.array([row[name] for row in done], kind) for name, kind in NODE_COLUMNS.items()]
        done.clear()
        return pa.RecordBatch.from_arrays(columns, list(NODE_COLUMNS))

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or (part["home"], part["depth"]) != (node["home"], node["depth"]):
                node, ids = part, None
                node["n_children"] += 1
                done.append(node)
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[name] += part[name]
            if part["ends"] is not None:
                if ids is None:
                    ids = hashlib.sha256(part["ends"])
                else:
                    ids.update(b"," + part["ends"])
                node["ends"] = ids.digest()
            if len(done) > BATCH_ROWS:
                done.pop()
                yield finished()
                done.append(node)
    if done:
        yield finished()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of ``turns`` (``conv_id long, turn, role, text``).

    ``conversations`` (``conv_id``) may name some without any turn. Columns: ``conv_id``, the
    smallest member; ``depth``; ``parent_conv_id``, the parent's; ``n_convs`` members;
    ``n_children``; ``n_leaves`` and ``saved_tokens`` of the node and all below it: nodes
    without a child, and words that need no second reading if each node is read once;
    ``ends_sha256`` of the ids of those members that end here, ascending, joined by commas.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    said = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            "turn",
            F.substring(F.sha2(said, 256), 1, HEX_DIGITS).alias("said"),
            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("words"),
        ).alias("turn"),
    )
    if conversations is not None:
        named = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(named, allowMissingColumns=True)
    # Null turns, of conversations that are only named, are not collected.
    paths = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id",
        F.unhex(F.array_join(F.transform("turns", lambda t: t["said"]), "")).alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"),
    )
    placed = ranked(paths, "path", "conv_id", name="conversation-paths")
    size = F.greatest(F.lit(BLOCK_ROWS), F.ceil(F.col("n_rows") / MAX_BLOCKS))
    own = F.floor(F.col("rank") / size)
    # The first conversation of a block is also seen by the block before it.
    seen_by = F.when((F.col("rank") % size == 0) & (own > 0), F.array(own, own - 1)).otherwise(F.array(own))
    dealt = placed.select("rank", "conv_id", "path", "words", own.alias("home"), F.explode(seen_by).alias("block"))
    blocks = saved(
        dealt.groupBy("block").applyInArrow(
            _join_block,
            "block long, inside long, end long, " + ", ".join(f"{name} array<long>" for name in _BLOCK_ARRAYS),
        ),
        "conversation-blocks",
    )
    # One row for each block: at most MAX_BLOCKS.
    edges = blocks.select("block", "inside", "end").orderBy("block").toPandas()
    ends = edges["end"].to_numpy()
    hangs = np.minimum(edges["inside"].to_numpy(), np.concatenate(([-1], ends[:-1]))[: len(ends)])
    parts = saved(blocks.mapInArrow(_find_nodes(spark.sparkContext.broadcast((ends, hangs))), _NODE_SCHEMA), "trie-nodes")
    cut = saved(
        parts.filter("home IS NOT NULL")
        .repartition("home", "depth")
        .sortWithinPartitions("home", "depth", "block")
        .mapInArrow(_add_parts, _NODE_SCHEMA),
        "cut-trie-nodes",
    )
    parents = cut.select(
        F.col("home").alias("parent_home"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("cut_parent")
    )
    return (
        parts.filter("home IS NULL")
        .unionByName(cut)
        .join(parents, ["parent_home", "depth"], "left")
        .select(
            "conv_id",
            "depth",
            F.coalesce("parent_conv_id", "cut_parent").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce(F.lower(F.hex("ends")), F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
