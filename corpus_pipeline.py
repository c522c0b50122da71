"""From raw documents to packed training sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.common import store
from panelrank.llm.decontaminate import find_benchmark_items
from panelrank.llm.exact_dedup import drop_exact_copies
from panelrank.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from panelrank.llm.packing import pack
from panelrank.llm.queries import held_out, read
from panelrank.llm.simhash import near_duplicates
from panelrank.llm.tokens import token_lengths


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without a letter."""
    model = fit_language_model(docs.where(~held_out()))
    found = identify_languages(docs.select(F.struct("*").alias("doc"), "text"), model, keep="doc")
    # Without any labelled text to learn from, letters alone decide.
    known = F.col("lang_pred") != UNKNOWN if model.languages else F.col("doc.text").rlike(r"\p{L}")
    return found.where(known).select("doc.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of identical texts."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies; different texts under one id stay together."""
    staying = near_duplicates(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("staying_id"))
    return docs.join(staying.hint("merge"), F.col("doc_id").eqNullSafe(F.col("staying_id")), "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    found = find_benchmark_items(docs.select(F.struct("*").alias("doc"), "text"), read(spark, sf_dir, "benchmark"), keep="doc")
    return found.where(F.size("hits") == 0).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay what is left out in training sequences."""
    return pack(token_lengths(docs))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each stage reads the table the one before it wrote."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
