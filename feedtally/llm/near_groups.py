"""What joins on similarity share: comparing buckets in blocks, and groups of linked rows.

Rows with the same content are one class, known by a digest. Only one row of a class is
compared; its links count for all copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest connected node, for rows ``a, b`` of linked nodes.

    Every round each node takes the smallest label among its neighbours and then its
    label's own label, so that distances halve. Labels are saved after each round; the
    driver only learns how many changed. Nodes without a link do not appear.
    """
    both = saved(
        links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "component-links"
    )
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select(
            "node", F.least("node", "near").alias("component")
        ),
        "component-labels",
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("mid")
        )
        further = labels.select(F.col("node").alias("mid"), F.col("component").alias("far"))
        moved = saved(
            hooked.join(further, "mid", "left").select("node", "old", F.coalesce("far", "mid").alias("component")),
            "component-labels",
        )
        labels = moved.select("node", "component")
        if moved.filter("component != old").isEmpty():
            return labels


def in_blocks(paths: DataFrame, bucket: int, every: bool = True) -> DataFrame:
    """Deal the rows of each ``path.key`` to tasks of at most about two blocks of ``bucket`` rows.

    ``path.met`` is how many rows share the key. Each row has its ``block`` and goes to
    one task for every other block, so each pair of rows meets exactly once. Unless
    ``every`` is set, blocks meet only themselves and the first one, so the rows dealt
    stay in proportion to those given; :func:`left_apart` then finds who still has to meet.
    """
    blocks = paths.withColumn("blocks", F.ceil(F.col("path.met") / bucket).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    )
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    if not every:
        others = F.when(F.col("block") == 0, others).otherwise(F.array(F.lit(0), F.col("block")))
    return (
        blocks.select("*", F.explode(others).alias("other"))
        .withColumn("from_block", F.least("block", "other"))
        .withColumn("to_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def left_apart(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of ``class_id, run, key, met`` on paths where not all hang together over ``links`` yet.

    Added are ``outside``, false for the largest group on a path, whose rows need not meet
    each other, and ``n_outside``, how many rows are not in it.
    """
    groups = connected_components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    placed = saved(
        paths.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
            "component", F.coalesce("component", "class_id")
        ),
        "grouped-paths",
    )
    largest = (
        placed.groupBy("key", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key")
        .agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n"))
        .select("key", F.col("largest.component").alias("main"), (F.col("n") - F.col("largest.n")).alias("n_outside"))
        .filter("n_outside > 0")
    )
    apart = placed.join(saved(largest, "split-paths"), "key").withColumn("outside", F.col("component") != F.col("main"))
    return saved(apart.drop("component", "main"), "rows-apart")


def outside_blocks(paths: DataFrame, bucket: int) -> DataFrame:
    """Deal the rows of :func:`left_apart` (in ``path``) so that those outside meet every row of their path.

    Blocks of rows outside have numbers below zero.
    """

    def block_of(rows: Column) -> tuple[Column, Column]:
        blocks = F.ceil(rows / bucket).cast("int")
        return F.pmod(F.xxhash64("class_id"), blocks).cast("int"), F.sequence(F.lit(0), blocks - 1)

    block, blocks = block_of(F.col("path.met"))
    own, outside = block_of(F.col("path.n_outside"))

    def task(low: Column, high: Column, at: Column) -> Column:
        return F.struct((-1 - low).alias("from_block"), high.alias("to_block"), at.alias("block"))

    tasks = F.concat(
        F.transform(outside, lambda other: task(other, block, block)),
        F.when(F.col("path.outside"), F.transform(blocks, lambda other: task(own, other, -1 - own))).otherwise(F.array()),
    )
    return paths.select("*", F.inline(tasks))


def first_half(bucket: pa.Table, similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similar pairs of a task's rows, each once; in a task for two blocks only those across."""
    similar = np.triu(similar, 1)
    if bucket["from_block"][0].as_py() != bucket["to_block"][0].as_py():
        block = bucket["block"].to_numpy()
        similar &= block[:, None] != block[None, :]
    return np.nonzero(similar)


def class_links(bucket: pa.Table, left: np.ndarray, right: np.ndarray, new: np.ndarray) -> pa.Table:
    """One row for each linked class of a task: its links, and the first class it hangs together with.

    ``left`` and ``right`` are the linked pairs, ``new`` tells which of them no other task counts.
    """
    n, copies = bucket.num_rows, bucket["copies"].to_numpy()
    links = np.bincount(left[new], copies[right[new]], n) + np.bincount(right[new], copies[left[new]], n)
    root, before = np.arange(n), None
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, left, root[right])
        np.minimum.at(root, right, root[left])
    linked, ids = np.union1d(left, right), bucket["class_id"]
    return pa.table(
        {
            "class_id": ids.take(pa.array(linked)),
            "root": ids.take(pa.array(root[linked])),
            "links": links[linked].astype(np.int64),
        }
    )


LINK_SCHEMA = "class_id binary, root binary, links long"


def groups_of_rows(rows: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame:
    """``id``, ``n_links``, ``group_id`` and ``kept`` for every row.

    ``rows`` has ``id``, ``row`` (unique) and ``class_id``, null where a row links with
    nothing; ``classes`` has the ``copies`` of each class; ``compared`` has the tasks'
    :func:`class_links`. The row with a group's smallest id is kept.
    """
    found = saved(compared.groupBy("class_id", "root").agg(F.sum("links").alias("links")), "class-links")
    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    verdicts = saved(
        classes.select("class_id", "copies")
        .join(links, "class_id", "left")
        .join(groups.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "class_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component"),
        ),
        "class-groups",
    )
    placed = rows.select("id", "row", "class_id").join(verdicts, "class_id", "left")
    firsts = saved(
        placed.filter("component is not null")
        .groupBy("component")
        .agg(F.min("id").alias("group_id"), F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("first")),
        "group-ids",
    )
    alone = F.col("component").isNull()
    return placed.join(firsts, "component", "left").select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(alone, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
    )
