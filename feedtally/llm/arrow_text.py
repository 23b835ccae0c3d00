"""Texts of an Arrow batch as one array of UTF-8 bytes, for vectorised reading."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes worked on at a time, so that scratch arrays stay small however long a text is.
BLOCK = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``column`` and the bounds of its rows (one more than rows; null: empty)."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    whole = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = whole.buffers()
    bounds = np.frombuffer(offsets, np.int64)[whole.offset : whole.offset + len(whole) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def row_blocks(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``4 * BLOCK`` bytes of text, a longer text alone."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 4 * BLOCK, side="right")) - 1)
        yield first, last
        first = last
