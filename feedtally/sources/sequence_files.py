"""Reading Hadoop SequenceFiles in Arrow batches, whatever class their values are of.

Hadoop's own readers need the value class of an archive to be installed. Here the bytes of
keys and values are read as they lie in the file, and a function given by the caller takes
them apart. Files are cut into ranges of about ``RANGE_BYTES``, read by tasks of their own:
SequenceFiles repeat a marker, and a range holds what follows the markers in it. A task
keeps one compressed block in memory (Hadoop writes about a megabyte to each).
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE_MAGIC = b"SEQ"
SYNC_BYTES = 16
#: Stands before a marker, where the length of a record would.
ESCAPE = b"\xff\xff\xff\xff"
RANGE_BYTES = 64 * 1024 * 1024
SEARCH_BYTES = 1024 * 1024
#: Records that are not in blocks are passed on in groups of this many.
GROUP_RECORDS = 10_000
ZLIB_CODECS = ("DefaultCodec", "GzipCodec", "DeflateCodec")

#: Raw keys and raw values of some records, as lists of columns to return.
Decoder = Callable[[list[bytes], list[bytes]], list[list[bytes]]]

# Hadoop's names for object-store schemes, and the names the Arrow file systems use.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_uri(path: str) -> str:
    """A path as Spark lists it, written the way Arrow's file systems accept it.

    Spark lists local files as ``file:/...``; Arrow wants ``file:///...``. Hadoop's
    S3 connectors use ``s3a://`` (or ``s3n://``) where Arrow uses ``s3://``.
    """
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:") :]
    scheme, sep, rest = path.partition("://")
    if sep and scheme in ARROW_SCHEMES:
        return f"{ARROW_SCHEMES[scheme]}://{rest}"
    return path


def open_file(path: str) -> pa.NativeFile:
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(arrow_uri(path))
    return filesystem.open_input_file(inner)


def read_vlong(data: bytes, pos: int) -> tuple[int, int]:
    """Hadoop's variable-length integer at ``pos``: (value, next position)."""
    first = data[pos] - 256 if data[pos] > 127 else data[pos]
    if first >= -112:
        return first, pos + 1
    size = (-119 - first) if first < -120 else (-111 - first)
    value = int.from_bytes(data[pos + 1 : pos + size], "big")
    negative = first < -120
    return (~value if negative else value), pos + size


def _next_vlong(file: pa.NativeFile) -> int:
    start = file.read(1)
    more = 0 if start[0] < 128 or start[0] >= 144 else 136 - start[0] if start[0] < 136 else 144 - start[0]
    return read_vlong(start + file.read(more), 0)[0]


@dataclass
class Header:
    """What a SequenceFile says about itself before its first record."""

    key_class: str
    value_class: str
    compression: str
    codec: str | None
    sync: bytes


def read_header(file: pa.NativeFile) -> Header:
    """Read the header and stop at the first record."""
    start = file.read(4)
    if start[:3] != SEQUENCE_MAGIC:
        raise ValueError("not a SequenceFile")
    if start[3] < 6:
        raise ValueError(f"SequenceFile version {start[3]} is not supported")

    def text() -> str:
        return file.read(_next_vlong(file)).decode()

    names = text(), text()
    compressed, in_blocks = file.read(2)
    codec = text() if compressed else None
    for _ in range(2 * int.from_bytes(file.read(4), "big")):
        text()
    return Header(*names, "BLOCK" if in_blocks else "RECORD" if compressed else "NONE", codec, file.read(SYNC_BYTES))


def _unpacked(data: bytes, codec: str | None) -> bytes:
    if codec is None:
        return data
    if codec.rpartition(".")[2] not in ZLIB_CODECS:
        raise ValueError(f"archives compressed with {codec} are not supported")
    return zlib.decompress(data, wbits=47)


def _lengths(data: bytes, n: int) -> list[int]:
    small = np.frombuffer(data, np.int8)
    if len(small) == n and (not n or small.min() >= 0):
        return small.tolist()
    found, pos = [], 0
    for _ in range(n):
        length, pos = read_vlong(data, pos)
        found.append(length)
    return found


def _cut(data: bytes, lengths: list[int]) -> list[bytes]:
    ends = np.cumsum(lengths).tolist()
    return [data[end - length : end] for end, length in zip(ends, lengths)]


def _next_marker(file: pa.NativeFile, start: int, end: int, sync: bytes) -> int | None:
    """Position of the first marker that starts from ``start`` on and before ``end``."""
    marker = ESCAPE + sync
    while start < end:
        file.seek(start)
        found = file.read(SEARCH_BYTES + len(marker) - 1)
        at = found.find(marker)
        if at >= 0:
            return start + at if start + at < end else None
        start += SEARCH_BYTES
    return None


def _records(file: pa.NativeFile, start: int, end: int) -> Iterator[tuple[list[bytes], list[bytes]]]:
    """Raw keys and values of the records whose last marker lies in the range."""
    header = read_header(file)
    first, size = file.tell(), file.size()
    # Records before the first marker belong to the range in which the file starts.
    pos = first if start == 0 else _next_marker(file, max(start, first), end, header.sync)
    if pos is None:
        return
    file.seek(pos)
    keys, values = [], []
    while (pos := file.tell()) < size:
        length = file.read(4)
        if length == ESCAPE:
            if pos >= end:
                break
            if file.read(SYNC_BYTES) != header.sync:
                raise ValueError(f"damaged SequenceFile: no marker at byte {pos}")
            if header.compression == "BLOCK":
                n = _next_vlong(file)
                parts = [_unpacked(file.read(_next_vlong(file)), header.codec) for _ in range(4)]
                yield _cut(parts[1], _lengths(parts[0], n)), _cut(parts[3], _lengths(parts[2], n))
            continue
        key_length = int.from_bytes(file.read(4), "big")
        keys.append(file.read(key_length))
        values.append(_unpacked(file.read(int.from_bytes(length, "big") - key_length), header.codec))
        if len(keys) == GROUP_RECORDS:
            yield keys, values
            keys, values = [], []
    if keys:
        yield keys, values


def text_value(raw: bytes) -> bytes:
    """UTF-8 bytes of a serialized ``Text``."""
    return raw[read_vlong(raw, 0)[1] :]


def read_sequence_files(
    spark: SparkSession, paths: str | Sequence[str], decode: Decoder, columns: Sequence[str], range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """One row per record of the files under ``paths``, repeated ones included.

    ``decode`` turns raw keys and values into one list of UTF-8 bytes for each of ``columns``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                with open_file(part["path"]) as file:
                    for keys, values in _records(file, part["start"], part["start"] + range_bytes):
                        found = [pa.array(column, pa.binary()) for column in decode(keys, values)]
                        yield pa.RecordBatch.from_arrays(found, list(columns))

    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths))
    starts = F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(range_bytes))
    ranges = files.select("path", F.explode(starts).alias("start"))
    # A task for each range, as far as there are cores for several rounds.
    tasks = max(1, min(ranges.count(), 64 * spark.sparkContext.defaultParallelism))
    raw = ranges.repartition(tasks).mapInArrow(read, ", ".join(f"{name} binary" for name in columns))
    return raw.select(*[F.col(name).cast("string").alias(name) for name in columns])
