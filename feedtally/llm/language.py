"""Language identification with bit-sliced Bloom filters of byte 4-grams.

One table of bitmasks holds a Bloom filter for every language side by side: bit ``l`` of
a slot belongs to language ``l``. Looking an n-gram up in a few slots and and-ing them
gives all languages that hold it at once. Every further 64 languages have a table of their
own with the same slots, so any number of languages fits. A text's hits are counted for
each language and corrected for the filter's false positives; the language with most hits
wins. A text counts as if a space stood before and after it, so that its first and last
words count like those between them.

A language's filter holds the n-grams that make up at least ``min_share`` of its sample
and are not far more usual in another language, so it has at most ``1 / min_share``
entries whatever the size of the corpus. The filters are fitted on a bounded sample of
labelled rows (``max_rows`` for each language); every text is then read as a whole.

Defined results: a null text or one without a letter is ``und`` with score 0. A text with
letters but no known n-gram gets the most frequent language, with score 0. Without
labelled rows everything is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtally.llm.arrow_text import BLOCK, text_bytes

UNDETERMINED = "und"
GRAM = 4
MAX_ROWS = 5_000
MIN_SHARE = 2e-5
RIVAL_SHARE = 0.25
#: Languages whose bits fit into one mask.
MASK_BITS = 64

#: Odd multipliers of the filter's hash functions.
HASHES = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)

#: What each byte counts as: a-z and the bytes of other letters as they are, the rest as a space.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _spaced_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``column`` and the bounds of its rows, with a space before and after each text."""
    space, nothing = (pa.scalar(x, pa.large_binary()) for x in (b" ", b""))
    texts = pc.fill_null(column.cast(pa.large_binary()), b"")
    return text_bytes(pc.binary_join_element_wise(space, texts, space, nothing))


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of ``(first position, n-gram of each position, whether it counts)``.

    An n-gram counts if it holds no two spaces in a row. Between two texts there are always two.
    """
    for start in range(0, len(data) - GRAM + 1, BLOCK):
        stop = min(start + BLOCK, len(data) - GRAM + 1)
        letters = _LETTERS[data[start : stop + GRAM - 1]]
        n = stop - start
        grams = np.zeros(n, np.uint32)
        for i in range(GRAM):
            grams = (grams << np.uint32(8)) | letters[i : i + n]
        space = letters == 32
        gaps = space[1:] & space[:-1]
        usable = ~(gaps[:n] | gaps[1 : n + 1] | gaps[2 : n + 2])
        yield start, grams, usable


def _slots(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(grams * np.uint32(h)) >> np.uint32(32 - bits) for h in HASHES]


@dataclass
class LanguageFilters:
    """Bit-sliced filters; ``languages`` in the order of their bits, most frequent first.

    ``masks`` is one table of slots, or a row of slots for every ``MASK_BITS`` languages.
    """

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray

    def hits(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """For each text, its corrected hits by language, and its number of n-grams."""
        data, bounds = _spaced_bytes(column)
        found = np.zeros((len(self.languages), len(column)))
        total = np.zeros(len(column))
        tables = np.atleast_2d(self.masks)
        one = tables.dtype.type(1)
        bits = int(np.log2(tables.shape[1]))
        for start, grams, usable in _grams(data):
            places = _slots(grams, bits)
            first = np.searchsorted(bounds, start, side="right") - 1
            last = np.searchsorted(bounds, start + len(grams), side="left")
            cuts = np.clip(bounds[first : last + 1] - start, 0, len(grams))

            def per_row(flags: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[cuts])

            total[first:last] += per_row(usable)
            for table, begin in zip(tables, range(0, len(self.languages), MASK_BITS)):
                mask = tables.dtype.type(0) - usable.astype(tables.dtype)
                for slots in places:
                    mask &= table[slots]
                for bit, hits in enumerate(found[begin : begin + MASK_BITS]):
                    hits[first:last] += per_row((mask >> tables.dtype.type(bit)) & one)
        chance = self.false_positives[:, None]
        return np.maximum(0, (found - total * chance) / (1 - chance)), total

    def identify(self, text: Column) -> Column:
        """``lang``, ``score`` and ``n_grams`` of a text: the score is the share of its n-grams that the language holds.

        Without a language there is nothing to compare, and ``n_grams`` is 0.
        """
        nothing = [F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_grams")]
        if not self.languages:
            return F.struct(*nothing)

        @F.arrow_udf("struct<lang: string, score: double, n_grams: long>")
        def best(column: pa.Array) -> pa.Array:
            hits, total = self.hits(column)
            names = pa.array(self.languages).take(pa.array(hits.argmax(axis=0)))
            scores = hits.max(axis=0) / np.maximum(total, 1)
            return pa.StructArray.from_arrays(
                [names, pa.array(np.clip(scores, 0, 1)), pa.array(total.astype(np.int64))], ["lang", "score", "n_grams"]
            )

        found = best(text)
        has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
        return F.when(has_letter, found).otherwise(F.struct(*nothing))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the n-grams of each language in ``lang, text`` batches."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for lang in set(langs):
            data, _ = _spaced_bytes(batch.column("text").filter(pa.array(langs == lang)))
            for _, grams, usable in _grams(data):
                found, counts = np.unique(grams[usable], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int64()), pa.array(counts, pa.int64())],
                    ["lang", "gram", "n"],
                )


def fit_language_filters(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_rows: int = MAX_ROWS,
    min_share: float = MIN_SHARE,
) -> LanguageFilters:
    """Filters from the rows of ``labelled`` whose language is not null.

    About ``max_rows`` rows of each language are read, picked by a hash of their id.
    """
    rows = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).filter("lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(sizes, key=lambda lang: (-sizes[lang], lang))
    if not languages:
        return LanguageFilters([], np.zeros(2, np.uint8), np.zeros(0))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in languages for x in (lang, max_rows / sizes[lang])]), F.col("lang"))
    sample = rows.filter(place < share).select("lang", "text")
    counted = sample.mapInArrow(_gram_counts, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counted.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    grams: pd.DataFrame = usual.filter(F.col("share") >= min_share).select("lang", "gram", "share").toPandas()
    rival = grams.groupby("gram")["share"].transform("max")
    grams = grams[grams["share"] >= RIVAL_SHARE * rival]

    most = int(grams.groupby("lang").size().max()) if len(grams) else 1
    bits = max(10, int(np.ceil(np.log2(16 * most))))
    width = next(t for t, n in ((np.uint8, 8), (np.uint16, 16), (np.uint32, 32), (np.uint64, MASK_BITS)) if min(len(languages), MASK_BITS) <= n)
    masks = np.zeros((-(-len(languages) // MASK_BITS), 1 << bits), width)
    chance = np.zeros(len(languages))
    own_grams = {lang: found.to_numpy(np.uint32) for lang, found in grams.groupby("lang")["gram"]}
    for place, lang in enumerate(languages):
        table, bit = divmod(place, MASK_BITS)
        own = np.zeros(1 << bits, bool)
        for slots in _slots(own_grams.get(lang, np.zeros(0, np.uint32)), bits):
            own[slots] = True
        masks[table] |= own.astype(width) << width(bit)
        chance[place] = own.mean() ** len(HASHES)
    return LanguageFilters(languages, masks, chance)
