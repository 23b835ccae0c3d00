"""Near-duplicate embeddings from randomly rotated binary codes.

Every vector is rotated at random and coded in a byte for each dimension, stored with a
correction factor: how much of the vector the signs of its code explain. Signs of one code
and coordinates of the other give an unbiased estimate of their cosine, with a known
spread. Only vectors in pairs whose estimate could still reach the threshold, at
``CONFIDENCE`` standard deviations, are fetched whole and compared exactly in double
precision; for all others the codes decide.

Candidates come from the codes too: vectors that agree in a whole group of bits share a
bucket, and there are enough groups for a pair at the threshold to be missed with a
chance of no more than ``1 - recall``. Groups get longer as the table grows, so buckets
stay small. Equal vectors are one class and compared once; a bucket that holds very many
near copies is compared in blocks.

Defined results: vectors that are null, empty, all zero, or hold a null or a non-finite
component link with nothing, and neither do vectors of different length with each other.
Rows repeated under one id are copies of each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.llm.common import saved
from feedtally.llm.near_groups import LINK_SCHEMA, class_links, first_half, groups_of_rows, in_blocks

THRESHOLD = 0.9
RECALL = 0.9999
CONFIDENCE = 5.0
BUCKET = 1024
LEAST_BITS = 6
CANDIDATE_COLUMNS = ["class_id", "group", "key", "from_block", "to_block", "block"]


@lru_cache(maxsize=16)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, the same on every machine."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``id, embedding``: the vector as doubles and a digest of it, both null if it can't link."""
    for batch in batches:
        vectors, digests = [], []
        for values in batch.column("embedding").to_pylist():
            vector = np.array(values or [], dtype=float)
            usable = vector.size and np.isfinite(vector).all() and vector.any()
            # Adding zero turns -0.0 into 0.0.
            vectors.append((vector + 0.0).tobytes() if usable else None)
            digests.append(hashlib.md5(vectors[-1]).digest() if usable else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(digests, pa.binary()), pa.array(vectors, pa.binary())], ["id", "class_id", "vector"]
        )


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of unit vectors (rows) and their factors.

    The signs of a code are the vector's binary code; their sizes, in steps, are the coarse
    coordinates that other vectors' signs are held against. The factors are the length of a
    step and the part of the vector that its signs explain.
    """
    rotated = unit @ rotation(unit.shape[1], 0)
    step = np.abs(rotated).max(axis=1) / 127
    codes = np.clip(np.rint(rotated / step[:, None]), -127, 127)
    codes = np.where(codes == 0, np.where(rotated > 0, 1, -1), codes).astype(np.int8)
    explained = np.abs(rotated).sum(axis=1) / math.sqrt(unit.shape[1])
    return codes, np.stack([step, explained], axis=1).astype(np.float32)


def likely_pairs(codes: np.ndarray, factors: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of vectors could reach ``threshold``, going by their codes."""
    size = codes.shape[1]
    step, explained = factors[:, 0], np.maximum(factors[:, 1], 1e-6)
    signs = np.where(codes > 0, np.float32(1), np.float32(-1)) / np.float32(math.sqrt(size))
    estimate = (signs @ (codes * step[:, None]).T) / explained[:, None]
    rest = np.sqrt(np.maximum(1 - explained**2, 0)) / explained
    spread = rest * math.sqrt((1 - threshold**2) / max(size - 1, 1))
    # Rounding moves a coordinate by up to a step; with few dimensions that counts in full.
    rounding = min(math.sqrt(size), CONFIDENCE) * step[None, :] / explained[:, None]
    return estimate >= threshold - CONFIDENCE * spread[:, None] - rounding - 1e-4


def _codes(bits: int, groups: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``class_id, copies, vector``: its bucket in each group of bits, those bits, its code and factors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = batch.column("vector").to_pylist()
            sizes = np.array([len(r) // 8 for r in raw], np.int64)
            keys = np.zeros((len(raw), groups), np.int64)
            signs, codes, factors = [b""] * len(raw), [b""] * len(raw), [b""] * len(raw)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size).tolist()
                vectors = np.frombuffer(b"".join(raw[i] for i in rows)).reshape(-1, size)
                turns = range(1, 1 + -(-bits * groups // size))
                above = np.concatenate([vectors @ rotation(size, i) > 0 for i in turns], axis=1)[:, : bits * groups]
                keys[rows] = above.reshape(-1, groups, bits) @ (1 << np.arange(bits)) + (size << 40)
                coded = binary_codes(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
                for i, *found in zip(rows, np.packbits(above, axis=1), *coded):
                    signs[i], codes[i], factors[i] = (values.tobytes() for values in found)
            listed = pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), groups).cast(pa.list_(pa.int64()))
            binaries = [pa.array(column, pa.binary()) for column in (signs, codes, factors)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, listed, *binaries], [*batch.schema.names, "keys", "signs", "code", "factors"]
            )

    return run


def _stacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def _first_met(bucket: pa.Table, left: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """Which pairs share no earlier bucket than this one."""
    signs = np.unpackbits(_stacked(bucket["signs"], np.uint8), axis=1)
    new = np.ones(len(left), bool)
    for earlier in range(bucket["group"][0].as_py()):
        key = signs[:, earlier * bits : (earlier + 1) * bits] @ (1 << np.arange(bits))
        new &= key[left] != key[right]
    return new


def _candidates(threshold: float, bits: int) -> Callable[[pa.Table], pa.Table]:
    """The rows of a bucket, or of two of its blocks, that have a likely partner met here first."""

    def run(bucket: pa.Table) -> pa.Table:
        likely = likely_pairs(_stacked(bucket["code"], np.int8), _stacked(bucket["factors"], np.float32), threshold)
        left, right = first_half(bucket, likely)
        new = _first_met(bucket, left, right, bits)
        return bucket.select(CANDIDATE_COLUMNS).take(pa.array(np.union1d(left[new], right[new])))

    return run


def _compare(threshold: float, bits: int) -> Callable[[pa.Table], pa.Table]:
    """Links among the candidates of one bucket or between two of its blocks."""

    def run(bucket: pa.Table) -> pa.Table:
        vectors = _stacked(bucket["vector"], np.float64)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        left, right = first_half(bucket, unit @ unit.T >= threshold - 1e-9)
        exact = np.concatenate(
            [np.einsum("ij,ij->i", unit[left[i : i + 65536]], unit[right[i : i + 65536]]) for i in range(0, len(left), 65536)]
            or [np.zeros(0)]
        )
        left, right = left[exact >= threshold], right[exact >= threshold]
        return class_links(bucket, left, right, _first_met(bucket, left, right, bits))

    return run


def linked_embeddings(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    bucket: int = BUCKET,
) -> DataFrame:
    """Every vector with its links.

    Columns: ``vec_id``; ``n_links``, the other vectors with a cosine of at least
    ``threshold``; ``component_id``, the smallest id reachable over links; ``kept``, true
    for one vector of each component.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    id_type = given.schema["id"].dataType.simpleString()
    rows = saved(
        given.mapInArrow(_vectors, f"id {id_type}, class_id binary, vector binary").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "vectors",
    )
    classes = saved(
        rows.filter("class_id is not null")
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min_by("vector", "row").alias("vector")),
        "vector-classes",
    )
    bits = max(LEAST_BITS, math.ceil(math.log2(max(classes.count(), 1) / bucket)))
    same_side = 1 - math.acos(threshold) / math.pi
    groups = math.ceil(math.log(1 - recall) / math.log(1 - same_side**bits))
    coded = saved(
        classes.mapInArrow(
            _codes(bits, groups),
            "class_id binary, copies long, vector binary, keys array<long>, signs binary, code binary, factors binary",
        ),
        "vector-codes",
    )
    paths = coded.select("class_id", F.posexplode("keys").alias("group", "key"))
    met = saved(paths.groupBy("group", "key").agg(F.count(F.lit(1)).alias("met")).filter("met > 1"), "vector-buckets")
    placed = (
        coded.select("class_id", "signs", "code", "factors", F.posexplode("keys").alias("group", "key"))
        .join(met, ["group", "key"])
        .withColumn("path", F.struct("met"))
    )
    task = ["group", "key", "from_block", "to_block"]
    # Codes go to every bucket, whole vectors only where they have a likely partner.
    candidates = (
        in_blocks(placed, bucket)
        .drop("path", "met")
        .groupBy(*task)
        .applyInArrow(_candidates(threshold, bits), "class_id binary, group int, key long, from_block int, to_block int, block int")
    )
    links = (
        candidates.join(coded.select("class_id", "copies", "vector", "signs"), "class_id")
        .groupBy(*task)
        .applyInArrow(_compare(threshold, bits), LINK_SCHEMA)
    )
    found = groups_of_rows(rows, classes, links)
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("group_id").alias("component_id"), "kept")
