"""Mixing sources to target weights by pivotal dependent rounding.

Each source has a target number of words. A document of a source with target ``t``
and size ``s`` should appear ``t / s`` times: that many whole copies, and a fraction
that has to be rounded. Rounding documents one by one would miss the target by
chance. Here two documents meet at a time and words move from one to the other, in a
direction drawn so that each keeps its expected share, until one of them is in or out
as a whole. The words of the two together never change, so a source misses its target
by less than one document.

The meetings form a tree: documents are dealt by a hash of their id into buckets of
about ``BUCKET`` rows, each bucket leaves one undecided document, and those are dealt
again, until one is left for each source. No task ever holds more than a bucket, and
one very large source only has more buckets. Draws are hashes of ids, so reruns agree.

Defined results: a null text has no words; documents without words are taken as often
as whole copies are due. Rows repeated under one id of one source share one decision.
A null source is a source of its own. The empty table gives an empty table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtally.llm.common import WORD_PATTERN, saved

BUCKET = 256
TOTAL_SHARE = 1.5
WEIGHTS = (3, 1, 2)
MAX_COPIES = 2


def source_targets(
    sources: DataFrame,
    total_share: float = TOTAL_SHARE,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. A target stops at ``max_copies`` times its source's
    size and the excess goes to the others by weight: all sources below their limit get
    the same number of words per weight, found in one pass over the sources sorted by
    the level at which each meets its limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sources.select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_copies)).alias("limit"),
        (F.sum("source_size").over(everything) * total_share).alias("total"),
    ).withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("full_at", "source")
    lower = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(lower), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = weighted.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
    shared_level = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return levelled.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(shared_level * F.col("weight"))
    ).drop("weight", "limit", "total", "full_at", "level", "full")


def _meet(state: Column, other: Column, seed: int) -> Column:
    """Move words between the undecided document of ``state`` and ``other`` until one is decided."""
    held = state["held"]
    to_held = F.least(held["size"] - held["words"], other["words"])
    to_other = F.least(other["size"] - other["words"], held["words"])
    draw = F.xxhash64(held["doc_id"], other["doc_id"], F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53)
    # Each gains with a chance in proportion to what the other would gain: nobody's expectation moves.
    held_gains = (draw * (to_held + to_other) < to_other) | (held["words"] >= held["size"])
    gainer = F.when(held_gains, held).otherwise(other)
    loser = F.when(held_gains, other).otherwise(held)
    room = gainer["size"] - gainer["words"]
    filled = room <= loser["words"]

    def document(who: Column, words: Column) -> Column:
        return F.struct(who["size"].alias("size"), who["doc_id"].alias("doc_id"), words.alias("words"))

    decided = F.struct(
        F.when(filled, gainer["doc_id"]).otherwise(loser["doc_id"]).alias("doc_id"), filled.alias("taken")
    )
    still = F.when(filled, document(loser, loser["words"] - room)).otherwise(
        document(gainer, gainer["words"] + loser["words"])
    )
    return F.struct(still.alias("held"), F.concat(state["decided"], F.array(decided)).alias("decided"))


def _rounded(open_docs: DataFrame, largest: int, seed: int, bucket: int) -> DataFrame:
    """Decide every row of ``source, n_docs, doc_id, size, words`` (0 < words < size): in or out."""
    decisions = None
    rounds = 1 + max(0, math.ceil(math.log(max(largest, 1), bucket)) - 1)
    left = F.col("n_docs")
    for turn in range(rounds):
        # The last round gathers a source's few remaining documents.
        buckets = F.ceil(left / bucket) if turn + 1 < rounds else F.lit(1)
        dealt = open_docs.groupBy(
            "source", "n_docs", F.pmod(F.xxhash64("doc_id", F.lit(seed + turn)), buckets).alias("bucket")
        ).agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "words")), asc=False).alias("docs"))
        start = F.struct(
            F.get("docs", F.lit(0)).alias("held"),
            F.array().cast(f"array<struct<doc_id:{dict(open_docs.dtypes)['doc_id']},taken:boolean>>").alias("decided"),
        )
        met = F.aggregate(
            F.slice("docs", F.lit(2), F.size("docs")), start, lambda state, doc: _meet(state, doc, seed + turn)
        )
        folded = saved(dealt.select("source", "n_docs", met.alias("met")), "mixing-round")
        done = folded.select("source", F.explode("met.decided").alias("one")).select("source", "one.*")
        decisions = done if decisions is None else decisions.unionByName(done)
        open_docs = folded.select("source", "n_docs", "met.held.*")
        left = F.ceil(left / bucket)
    nearest = F.col("words") * 2 >= F.col("size")
    return decisions.unionByName(open_docs.select("source", "doc_id", nearest.alias("taken")))


def mixture(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    total_share: float = TOTAL_SHARE,
    weights: tuple[float, ...] = WEIGHTS,
    max_copies: float = MAX_COPIES,
    seed: int = 17,
    bucket: int = BUCKET,
) -> DataFrame:
    """How often each row of ``docs`` is taken.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words
    its source should give) and ``copies``. The texts are read once, for their sizes.
    """
    sized = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        ),
        "mixing-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    sources = saved(source_targets(totals, total_share, weights, max_copies), "mixing-sources")
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = sources.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        "n_docs",
        F.floor(due).cast("int").alias("whole"),
        (due - F.floor(due)).alias("part"),
    )
    same_source = F.col("source").eqNullSafe(F.col("of"))
    units = sized.groupBy("source", "doc_id").agg(F.sum("size").cast("double").alias("size"))
    open_docs = (
        units.join(planned, same_source)
        .filter((F.col("size") > 0) & (F.col("part") > 0))
        .select("source", "n_docs", "doc_id", "size", (F.col("size") * F.col("part")).alias("words"))
    )
    largest = sources.agg(F.max("n_docs")).first()[0] or 1
    extra = _rounded(open_docs, largest, seed, bucket).select(
        F.col("source").alias("in_source"), F.col("doc_id").alias("id"), "taken"
    )
    decided = F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("in_source"))
    return (
        sized.join(planned, same_source)
        .join(extra, decided, "left")
        .select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.col("whole") + F.coalesce(F.col("taken"), F.lit(False)).cast("int")).alias("copies"),
        )
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **how) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mixture` takes it."""
    taken = (
        mixture(docs, id_col, text_col, source_col, **how)
        .filter("copies > 0")
        .groupBy("doc_id", "source")
        .agg(F.max("copies").alias("copies"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("of"))
    same = F.col("id").eqNullSafe(F.col("doc_id")) & F.col("of").eqNullSafe(F.col("source"))
    copied = rows.join(taken, same).select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copied.select("row.*")
