"""Corpus reports over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtally.llm import embedding_links, exact_dedup, hilbert, hmm, html_text, jaccard_join, language, line_quality, mixing, packing, personal_data
from feedtally.sources.tables import read_table


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _part_of(parts: int) -> Column:
    """A stable number from 0 to ``parts - 1`` for each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = _part_of(4) == 2
    filters = language.fit_language_filters(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), filters.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 likelihood of every document under a model trained on four fifths of them."""
    docs = _documents(spark, data_dir)
    held_out = _part_of(5) == 1
    model = hmm.train_hmm(docs.filter(~held_out))
    return hmm.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    text = html_text.extract_main_text(F.col("html"))
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", text.alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = _part_of(3) == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    field = line_quality.fit_line_field(docs.filter(~held_out).select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), field.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies among all documents; of each group the row with the largest id stays."""
    return exact_dedup.exact_duplicates(_documents(spark, data_dir), keep="largest")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document gives to a mix of the sources, 150% of the corpus in all."""
    taken = mixing.mixture(_documents(spark, data_dir))
    return taken.select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of at least 0.9, and what hangs together over such links."""
    return embedding_links.linked_embeddings(read_table(spark, data_dir, "embeddings"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word runs."""
    return jaccard_join.near_duplicates(_documents(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names on every machine.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack(_documents(spark, data_dir), vocabulary)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight equal runs of a Hilbert curve through source, language and size."""
    shards = hilbert.hilbert_shards(_documents(spark, data_dir), n_shards=8)
    return shards.select(
        "doc_id",
        (F.col("n_bytes") + 1).alias("size"),
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "hilbert_index",
    )


def personal_data_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data. Counts and the digest cover places of strict form, ``spans`` all."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))

    def listed(places: Column) -> Column:
        return F.array_join(F.transform(places, lambda p: F.concat_ws(":", p["kind"], p["start"], p["end"])), ",")

    def of_kind(places: Column, kind: str) -> Column:
        return F.filter(places, lambda p: p["kind"] == kind)

    everything = F.concat("strict", "learned")
    by_place = [F.array_sort(of_kind(everything, kind)) for kind in personal_data.KINDS]
    return found.select(
        "doc_id",
        *[F.size(of_kind(F.col("strict"), kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
        listed(F.concat(*by_place)).alias("spans"),
    )
