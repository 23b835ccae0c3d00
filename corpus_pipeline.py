"""Turns the documents table into packed training sequences, one stage at a time.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last
return documents with the columns they came with. Each result is written to the shared
checkpoint folder as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import exact_dedup, jaccard_join, language, mixing, packing
from feedtally.llm.common import saved
from feedtally.sources.tables import read_table

#: A text of which no known language holds this share of its n-grams is not prose.
MIN_LANGUAGE_SCORE = 0.2
#: Texts with fewer n-grams are too short to judge: a few rare words or a name decide their score.
MIN_JUDGED_GRAMS = 20


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a letter, or in none of the languages that ``lang`` names, go.

    Documents with letters but too few to judge stay. Without any labelled document there
    is nothing to go by, and all with a letter stay.
    """
    filters = language.fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    rows = docs.select(F.struct("*").alias("row"), filters.identify(F.col("text")).alias("found"))
    known = (F.col("found.score") >= MIN_LANGUAGE_SCORE) | (F.col("found.n_grams") < MIN_JUDGED_GRAMS)
    return rows.filter((F.col("found.lang") != language.UNDETERMINED) & known).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id stays."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, the one with the smallest id stays."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out until every source gives its target share of words."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of all documents with their token ids, placed in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language id", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
