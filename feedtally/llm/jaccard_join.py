"""Near-duplicate texts by a chosen-path join on word 5-grams.

A text is the set of its runs of five words. Sets are split recursively: at every step a
path samples one of the set's min-hash tokens, and sets go on together only if they share
it. Two sets of similarity ``s`` stay together with chance ``s`` at each step, unlike ones
part at once. Once a bucket is small, all its pairs are compared exactly, and whole runs
are repeated with other samples until a pair at the threshold is missed with a chance of
no more than ``1 - recall``. Buckets that are still large after the first steps are split
further on several sampled tokens at once, which keeps that chance.

Texts with the same set are one class and are compared once. A bucket that further steps
do not split is compared in blocks, block against block, so no task holds more than two
blocks and no pair is left out. Tasks return one row for each class with its number of
links, not its pairs. A pair that meets in several runs counts in the first.

Defined results: words are lower-cased (A-Z) and parted by ASCII white space. A text of
fewer than five words has a single run, itself. Texts without words, null ones too, link
with nothing. Rows repeated under one id are copies of each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.arrow_text import row_blocks, text_bytes
from feedtally.llm.common import saved
from feedtally.llm.near_groups import LINK_SCHEMA, class_links, first_half, groups_of_rows, in_blocks, left_apart, outside_blocks

WORDS = 5
THRESHOLD = 0.8
RECALL = 0.99999
TOKENS = 64
FIRST_STEPS = 2
FURTHER_STEPS = 2
BRANCHES = 3
BUCKET = 1024

_random = np.random.default_rng(20240)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)
_STEP = _random.integers(1, 1 << 63, WORDS, dtype=np.uint64) | np.uint64(1)
_MIN_HASH = _random.integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the word runs of every row, repeats included, and their bounds."""
    inside = ~_WHITE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    opens[starts] = inside[starts]
    first = np.flatnonzero(opens)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    at = np.arange(len(data))
    place = at - np.maximum.accumulate(np.where(opens, at, 0))
    letters = _BYTE[_LOWER[data]] * _PLACE[place & 4095]
    letters[~inside] = 0
    words = _mixed(np.add.reduceat(letters, first))
    word_bounds = np.searchsorted(first, bounds)
    n_words = np.diff(word_bounds)
    n_runs = np.where(n_words > 0, np.maximum(n_words - WORDS + 1, 1), 0)
    run_bounds = np.concatenate(([0], np.cumsum(n_runs)))
    start = np.repeat(word_bounds[:-1] - run_bounds[:-1], n_runs) + np.arange(run_bounds[-1])
    stop = np.repeat(word_bounds[1:], n_runs)
    runs = np.zeros(len(start), np.uint64)
    for step in range(WORDS):
        at = start + step
        runs += np.where(at < stop, words[np.minimum(at, len(words) - 1)], np.uint64(step)) * _STEP[step]
    return _mixed(runs), run_bounds


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``doc_id, text``: a digest of the set, its min-hash tokens and its members."""
    for batch in batches:
        data, bounds = text_bytes(batch.column("text"))
        for first, last in row_blocks(bounds):
            part = data[bounds[first] : bounds[last]]
            runs, ends = shingles(part, bounds[first : last + 1] - bounds[first])
            filled = np.flatnonzero(np.diff(ends))
            tokens = np.zeros((last - first, TOKENS), np.uint32)
            if len(filled):
                for i, factor in enumerate(_MIN_HASH):
                    tokens[filled, i] = np.minimum.reduceat((runs * factor) >> np.uint64(32), ends[filled])
            members = [np.unique(runs[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array([hashlib.md5(m.tobytes()).digest() if len(m) else None for m in members], pa.binary()),
                    pa.FixedSizeListArray.from_arrays(pa.array(tokens.view(np.int32).ravel()), TOKENS).cast(pa.list_(pa.int32())),
                    # With 32 bits, a run passes for one of another set with a chance of that set's size in 4 billion.
                    pa.array([(m >> np.uint64(32)).astype("<u4").tobytes() for m in members], pa.binary()),
                ],
                ["doc_id", "class_id", "tokens", "members"],
            )


def _next_key(key: Column, tokens: Column) -> Column:
    """One step of a path: the sampled token depends on the path so far."""
    return F.xxhash64(key, F.get(tokens, F.pmod(key, F.lit(TOKENS)).cast("int")))


def _compare(threshold: float, n_paths: int):
    """Exact similarity of all pairs in one bucket or between two of its blocks."""

    def run(bucket: pa.Table) -> pa.Table:
        sizes = np.array([len(m) // 4 for m in bucket["members"].to_pylist()])
        members = np.frombuffer(b"".join(bucket["members"].to_pylist()), "<u4")
        owner = np.repeat(np.arange(len(sizes)), sizes)
        _, token, count = np.unique(members, return_inverse=True, return_counts=True)
        # Only what two sets have in common adds to an intersection.
        common = count > 1
        column = np.cumsum(common)[token] - 1
        shared = common[token]
        owner, column = owner[shared], column[shared]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        both = np.zeros((len(sizes), len(sizes)), np.float32)
        width = 4096
        for start in range(0, int(common.sum()), width):
            a, b = np.searchsorted(column, [start, start + width])
            has = np.zeros((len(sizes), width), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            both += has @ has.T
        similar = both.astype(float) / (sizes[:, None] + sizes[None, :] - both) >= threshold
        left, right = first_half(bucket, similar)

        # A pair counts on the first path that both took; paths not taken differ from row to row.
        keys = np.repeat(-1 - np.arange(len(sizes))[:, None], n_paths, axis=1)
        taken = bucket["taken"].combine_chunks()
        keys[np.repeat(np.arange(len(sizes)), taken.value_lengths()), taken.flatten().field("run")] = taken.flatten().field("key")
        new = np.ones(len(left), bool)
        for earlier in range(bucket["run"][0].as_py()):
            new &= keys[left, earlier] != keys[right, earlier]
        return class_links(bucket, left, right, new)

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    bucket: int = BUCKET,
    count_links: bool = True,
) -> DataFrame:
    """Every document with its near-duplicate group.

    Columns: ``doc_id``; ``n_links``, the other documents at least ``threshold`` similar;
    ``group_id``, the smallest id reachable over links; ``kept``, true for one document
    of each group, that with the smallest id.

    Counting links takes a comparison of all pairs in a bucket. With ``count_links`` off
    there is no ``n_links``, the groups are the same, and texts already known to hang
    together are neither compared again nor split further: a large group of near copies
    then costs in proportion to its size.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sets = saved(
        rows.mapInArrow(_sets, f"doc_id {id_type}, class_id binary, tokens array<int>, members binary").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "word-sets",
    )
    classes = saved(
        sets.filter("class_id is not null")
        .groupBy("class_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("row").alias("row"),
            F.min_by("tokens", "row").alias("tokens"),
        ),
        "set-classes",
    )
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**FIRST_STEPS))

    key = F.xxhash64(F.col("run"), F.lit(threshold))
    for _ in range(FIRST_STEPS):
        key = _next_key(key, F.col("tokens"))

    def with_sets(paths: DataFrame) -> DataFrame:
        """One row for each path of a class, with the class's set and all its paths."""
        path = F.struct(*[name for name in paths.columns if name != "class_id"])
        return (
            classes.select("class_id", "copies", "row")
            .join(paths.groupBy("class_id").agg(F.collect_list(path).alias("paths")), "class_id")
            .join(sets.select("row", "members"), "row")
            .select("*", F.explode("paths").alias("path"))
            .select(
                "class_id",
                "copies",
                "members",
                "path",
                F.transform("paths", lambda p: F.struct(p["run"].alias("run"), p["key"].alias("key"))).alias("taken"),
            )
        )

    def links_among(dealt: DataFrame) -> DataFrame:
        return (
            dealt.select("*", F.col("path.run").alias("run"), F.col("path.key").alias("key"))
            .drop("path")
            .groupBy("key", "from_block", "to_block")
            .applyInArrow(_compare(threshold, runs * BRANCHES**FURTHER_STEPS), LINK_SCHEMA)
        )

    branches = F.sequence(F.lit(0), F.lit(BRANCHES - 1))
    open_paths = classes.select("class_id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")).select(
        "class_id", (F.col("run") * BRANCHES**FURTHER_STEPS).alias("run"), key.alias("key")
    )
    settled = links = None
    for step in range(FURTHER_STEPS + 1):
        last = step == FURTHER_STEPS
        # Saved, so that Spark can split the join where very many sets share a path.
        met = saved(open_paths.groupBy("key").agg(F.count(F.lit(1)).alias("met")).filter("met > 1"), "met-paths")
        shared = saved(open_paths.join(met, "key"), "shared-paths")
        large = shared.filter(F.col("met") > bucket)
        if count_links:
            small = shared if last else shared.filter(F.col("met") <= bucket)
            settled = small if settled is None else settled.unionByName(small)
        else:
            found = links_among(in_blocks(with_sets(shared), bucket, every=False))
            links = found if links is None else links.unionByName(found)
        if (count_links and last) or large.isEmpty():
            break
        if not count_links:
            # Paths whose rows all hang together are done. On others, few rows outside the
            # largest group meet all rows now; with many outside, the path is split further.
            links = saved(links, "links-so-far")
            apart = left_apart(large, links)
            few = apart if last else apart.filter(F.col("n_outside") <= bucket)
            if not few.isEmpty():
                links = links.unionByName(links_among(outside_blocks(with_sets(few), bucket)))
            large = apart.filter(F.col("n_outside") > bucket)
            if last or large.isEmpty():
                break
        open_paths = (
            large.join(classes.select("class_id", "tokens"), "class_id")
            .select("class_id", "tokens", "run", "key", F.explode(branches).alias("branch"))
            .select(
                "class_id",
                (F.col("run") + F.col("branch") * BRANCHES ** (FURTHER_STEPS - 1 - step)).alias("run"),
                _next_key(F.xxhash64("key", "branch"), F.col("tokens")).alias("key"),
            )
        )
    if count_links:
        # All at once: a pair that met before must not count again.
        links = links_among(in_blocks(with_sets(settled), bucket))

    rows = sets.withColumnRenamed("doc_id", "id")
    found = groups_of_rows(rows, classes, links).withColumnRenamed("id", "doc_id")
    return found if count_links else found.drop("n_links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """The rows of ``docs`` without those that a group does not keep. Rows that share an id stay or go together."""
    verdicts = near_duplicates(docs, id_col, text_col, count_links=False, **how)
    dropped = verdicts.groupBy("doc_id").agg(F.bool_or("kept").alias("stays")).filter(~F.col("stays"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return rows.join(dropped, F.col("id") == F.col("doc_id"), "left_anti").select("row.*")
