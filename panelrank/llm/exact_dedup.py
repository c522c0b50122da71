"""Exact duplicates: group by a 128-bit content hash and compare the bytes inside every group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import ascii_lower, store

#: Copies of one text that are compared with one shipped copy of the text to keep.
COPIES_PER_TASK_KEY = 2000


def md5_128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash: Callable[[Column], Column] = md5_128
) -> DataFrame:
    """One row per row of ``docs``: (id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; NULL counts as the empty text. The row with
    the largest id of each group stays. Rows of equal text and equal id can't be told apart and get
    the same flags; a NULL id stays only where its whole group has none. Other columns are ignored.

    Only (id, hash) rows are grouped, with map-side sums, so a text held by a third of all rows costs no
    more than others. Then every member of a group of two or more is compared with the text that stays;
    large groups are split over many join keys. Should two texts share a hash, their
    groups are formed again by the text itself.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    read = docs.select(F.col(id_col).alias("id"), text.alias("body"))
    digests = store(
        read.select("id", content_hash(F.col("body")).alias("hash"), F.sha2("body", 256).alias("text_sha256")),
        "text-digests",
    )
    groups = digests.groupBy("hash").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    members = digests.join(groups, "hash")

    repeated = members.where("group_size > 1").select("id", "hash", "keep_id", "group_size").distinct().alias("m")
    slices = F.ceil(F.col("group_size") / COPIES_PER_TASK_KEY).cast("int")
    copies = store(
        repeated.join(read.alias("r"), F.col("m.id").eqNullSafe(F.col("r.id"))).select(
            "m.id", "hash", "keep_id", "body", slices.alias("slices")
        ).where(content_hash(F.col("body")) == F.col("hash")),
        "text-copies",
    )
    staying = (
        copies.where(F.col("id").eqNullSafe(F.col("keep_id")))
        .dropDuplicates(["hash"])
        .select("hash", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("body").alias("kept_body"))
    )
    collided = (
        copies.withColumn("slice", F.pmod(F.xxhash64("id"), F.col("slices")).cast("int"))
        .join(staying, ["hash", "slice"])
        .where("body != kept_body")
        .select("hash")
        .distinct()
    )
    collided = store(collided, "hash-collisions")
    if not collided.isEmpty():
        by_text = copies.join(collided, "hash", "left_semi").select("id", "hash", F.sha2("body", 256).alias("text_sha256"), "body")
        exact = by_text.groupBy("hash", "text_sha256", "body").agg(
            F.max("id").alias("true_keep"), F.count(F.lit(1)).alias("true_size")
        ).drop("body")
        members = (
            members.join(exact, ["hash", "text_sha256"], "left")
            .withColumn("keep_id", F.when(F.col("true_size").isNull(), F.col("keep_id")).otherwise(F.col("true_keep")))
            .withColumn("group_size", F.coalesce("true_size", "group_size"))
        )
    return members.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every group of equal texts, with all columns; see :func:`exact_duplicates`.

    Rows that repeat both id and text are copies too, so one of them stays.
    """
    digest = F.sha2(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), 256)
    copies = (
        exact_duplicates(docs, id_col, text_col)
        .where("group_size > 1")
        .select(F.col(id_col).alias("id"), F.col("text_sha256").alias("sha"), "kept")
        .distinct()
    )
    read = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("doc_key"), digest.alias("doc_sha"))
    judged = read.join(copies, (F.col("doc_sha") == F.col("sha")) & F.col("doc_key").eqNullSafe(F.col("id")), "left")
    staying = judged.where("kept").dropDuplicates(["sha"])
    return judged.where("kept is null").union(staying).select("doc.*")
