"""An exact histogram of token counts that answers every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Lengths whose sums one window task adds up; blocks of lengths are then added to each other.
LENGTHS_PER_BLOCK = 512


def length_histogram(lengths: DataFrame, length_col: str = "n_tokens") -> DataFrame:
    """One row per distinct token count, with sums over this length and all longer ones.

    Columns: n_tokens, n_docs, docs_at_least, tokens_at_least, docs_share_upto (share of documents of this
    length or shorter, so the q-quantile is the first row that reaches q), and truncated_tokens (tokens
    that remain when every text is cut at this length). NULL lengths are left out; an empty table gives no
    rows. For a limit between two lengths see :func:`truncated_total`.
    """
    counts = (
        lengths.select(F.col(length_col).cast("long").alias("n_tokens"))
        .where("n_tokens is not null")
        .groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("n_docs"))
        .withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    )
    tokens = F.col("n_docs") * F.col("n_tokens")
    longer_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = (
        counts.groupBy("block")
        .agg(F.sum("n_docs").alias("d"), F.sum(tokens).alias("t"))
        .select(
            "block",
            F.coalesce(F.sum("d").over(longer_blocks), F.lit(0)).alias("docs_above"),
            F.coalesce(F.sum("t").over(longer_blocks), F.lit(0)).alias("tokens_above"),
            F.sum("d").over(everything).alias("all_docs"),
            F.sum("t").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    sums = counts.join(blocks, "block").select(
        "n_tokens",
        "n_docs",
        (F.sum("n_docs").over(longer) + F.col("docs_above")).alias("docs_at_least"),
        (F.sum(tokens).over(longer) + F.col("tokens_above")).alias("tokens_at_least"),
        "all_docs",
        "all_tokens",
    )
    return sums.select(
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs")) / F.col("all_docs")).alias("docs_share_upto"),
        (F.col("all_tokens") - F.col("tokens_at_least") + F.col("docs_at_least") * F.col("n_tokens")).alias("truncated_tokens"),
    )


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain when every text is cut at ``limit`` tokens, from the histogram alone."""
    row = histogram.agg(F.sum(F.col("n_docs") * F.least(F.col("n_tokens"), F.lit(limit)))).first()
    return row[0] or 0
