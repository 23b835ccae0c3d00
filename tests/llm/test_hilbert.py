"""The curve visits neighbours one after the other; shards are equal runs of it."""

from __future__ import annotations

import collections
import zlib

import numpy as np
import pytest

from feedtally.llm import hilbert


@pytest.mark.parametrize("n_dims, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_moves_one_step_at_a_time(n_dims, bits):
    cells = np.array(np.meshgrid(*[range(1 << bits)] * n_dims)).reshape(n_dims, -1)
    index = hilbert.hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(index)))
    assert (np.abs(np.diff(cells[:, np.argsort(index)], axis=1)).sum(axis=0) == 1).all()


def test_shards(odd_docs, no_docs):
    found = hilbert.hilbert_shards(odd_docs, n_shards=5).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id]) and r.n_bytes == len(texts[r.doc_id]) for r in found)
    slots = collections.defaultdict(list)
    for row in found:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(5))
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert hilbert.hilbert_shards(no_docs, n_shards=5).count() == 0


def test_files_cover_small_boxes(spark, scratch):
    """With 16 files over two dimensions, a range of one dimension misses most files."""
    rows = [(i, i * 7919 % 1000, i * 104729 % 997) for i in range(4000)]
    hilbert.write_hilbert_clustered(
        spark.createDataFrame(rows, "doc_id long, a long, b long"), f"{scratch}/out", ("a", "b"), 16
    )
    written = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(tuple, written.collect())) == rows
    for name in ("a", "b"):
        ranges = written.groupBy("_metadata.file_name").agg({name: "min"}).join(
            written.groupBy("_metadata.file_name").agg({name: "max"}), "file_name"
        )
        hit = ranges.filter(f"`min({name})` <= 520 and `max({name})` >= 480").count()
        assert hit <= 10


def test_texts_with_one_beginning_get_cells_of_their_own(spark):
    rows = [(i, None, f"commoncrawl-{'x' * 300}-{2010 + i % 12}" if i % 13 else None) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    cells = collections.defaultdict(set)
    source = dict((row[0], row[2]) for row in rows)
    for row in hilbert.hilbert_shards(docs, n_shards=4, dims=("source",)).collect():
        cells[source[row.doc_id]].add(row.hilbert_index)
    assert all(len(cell) == 1 for cell in cells.values()) and len(set.union(*cells.values())) == 13
    in_order = sorted(cells, key=lambda name: min(cells[name]))
    assert in_order == [None, *sorted(name for name in cells if name)]
