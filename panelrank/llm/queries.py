"""Jobs of (spark, folder) that run each text operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.llm.chat_format import format_conversations, formatted_summary, text_part
from panelrank.llm.chat_repair import repair_conversations, repair_summary
from panelrank.llm.decontaminate import find_benchmark_items
from panelrank.llm.exact_dedup import exact_duplicates
from panelrank.llm.language_id import fit_language_model, identify_languages
from panelrank.llm.license_scan import scan_licenses
from panelrank.llm.packing import pack
from panelrank.llm.phrases import collocations
from panelrank.llm.secret_scan import find_secrets, secrets_summary
from panelrank.llm.simhash import near_duplicates
from panelrank.llm.token_histogram import length_histogram
from panelrank.llm.tokens import token_lengths
from panelrank.llm.toxicity import fit_toxicity_model, score_toxicity


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(id_col: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a document is kept from training classifiers, so that they can be judged on it."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % folds == fold


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    docs = read(spark, folder, "documents")
    model = fit_language_model(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of identical texts and whether it is the one that stays."""
    return exact_duplicates(read(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named or quoted in every document."""
    return scan_licenses(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, as counts and places, so that the values aren't spread further."""
    return secrets_summary(find_secrets(read(spark, folder, "documents")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Every conversation of (conv_id, turn, role, text) rows, formatted for training and read back."""
    return formatted_summary(format_conversations(turns.withColumn("parts", text_part(F.col("text")))))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 512 to 8192 tokens."""
    return pack(token_lengths(read(spark, folder, "documents")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates(read(spark, folder, "documents"))


def document_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens the documents hold, and would hold under any context limit."""
    return length_histogram(token_lengths(read(spark, folder, "documents")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, item_id, ...) for every benchmark item that a document holds."""
    found = find_benchmark_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.inline("hits"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with every one of ``conversations`` and how it is repaired, given the turns that are left.

    A conversation without turns has no faults, no edits and an empty text.
    """
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    found = repair_summary(repair_conversations(turns))
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in found.columns[1:-2]]
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"),
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learned from the labels of those that aren't held out."""
    docs, unseen = read(spark, folder, "documents"), held_out(folds=5, fold=0)
    model = fit_toxicity_model(docs.where(~unseen), read(spark, folder, "labels"))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", unseen.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")
