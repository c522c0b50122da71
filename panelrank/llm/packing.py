"""Best-fit packing of texts into training sequences of several permitted lengths."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import store_observed

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: What one more sequence costs beside its length, in tokens.
SEQUENCE_COST = 32
#: Pieces are packed in independent groups of about this size, so one task holds a bounded number of them.
TOKENS_PER_GROUP = 4_000_000
PIECES_PER_GROUP = 100_000


def best_fit(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> tuple[list[int], list[int]]:
    """(bin of every piece, capacity of every bin) for pieces no longer than the largest capacity.

    Longest first, a piece goes to the open bin with the least room that still takes it. Where none does,
    the bin opened is the one that costs least per token, judged by what the pieces still to come could
    fill it with. At the end every bin shrinks to the smallest capacity that holds its contents.
    """
    capacities = sorted(capacities)
    sizes, counts = (a.tolist() for a in np.unique(np.asarray(lengths, np.int64), return_counts=True))

    def cost_per_token(capacity: int, first: int) -> float:
        room, longest = capacity - first, first
        while room and longest:
            k = bisect_right(sizes, min(room, longest)) - 1
            if k < 0:
                break
            room -= sizes[k] * min(counts[k], room // sizes[k])
            longest = sizes[k] - 1
        return (capacity + SEQUENCE_COST) / (capacity - room)

    opened: dict[int, int] = {}
    bins = [0] * len(lengths)
    rooms: list[tuple[int, int]] = []
    filled, capacity = [], []
    for i in np.argsort(-np.asarray(lengths, np.int64), kind="stable").tolist():
        n = int(lengths[i])
        k = bisect_left(rooms, (n, -1))
        if k < len(rooms):
            room, b = rooms.pop(k)
        else:
            if n not in opened:
                opened[n] = min(capacities[bisect_left(capacities, n) :], key=lambda c: cost_per_token(c, n))
            room, b = opened[n], len(filled)
            filled.append(0)
        bins[i] = b
        filled[b] += n
        if room > n:
            insort(rooms, (room - n, b))
    capacity = [capacities[bisect_left(capacities, f)] for f in filled]
    return bins, capacity


def pack(lengths: DataFrame, id_col: str = "doc_id", length_col: str = "n_tokens", capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """One row per piece of text: where it lies in its text and in its training sequence.

    Columns: id, piece, first_token, n_tokens, sequence_id, position, capacity. Every text ends with one
    separator token, so an empty text (or a NULL length) takes one token. A text longer than the largest
    capacity is cut into pieces that fill it; nothing is dropped. Repeated ids are packed row by row.
    """
    longest = max(capacities)
    total = F.coalesce(F.col(length_col), F.lit(0)).cast("long") + 1
    pieces, seen = store_observed(
        lengths.select(
            F.col(id_col).alias("id"), total.alias("total"), F.explode(F.sequence(F.lit(0), F.floor((total - 1) / longest))).alias("piece")
        ).select(
            "id",
            "piece",
            (F.col("piece") * longest).alias("first_token"),
            F.least(F.lit(longest), F.col("total") - F.col("piece") * longest).alias("n_tokens"),
        ),
        "pieces",
        tokens=F.sum("n_tokens"),
        pieces=F.count(F.lit(1)),
    )
    groups = 1 + max((seen["tokens"] or 0) // TOKENS_PER_GROUP, seen["pieces"] // PIECES_PER_GROUP)
    # The stored table gives every row the same number however often it is read.
    numbered = pieces.withColumn("part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n_tokens", "id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        bins, capacity = best_fit(rows["n_tokens"].to_numpy(), capacities)
        rows["sequence_id"] = np.array(bins, np.int64) + rows["part"].astype("int64") * 2**32
        rows["position"] = rows.groupby("sequence_id")["n_tokens"].cumsum() - rows["n_tokens"]
        rows["capacity"] = np.array(capacity, np.int64)[bins]
        return rows.drop(columns="part")

    id_type = pieces.schema["id"].dataType.simpleString()
    packed = numbered.groupBy("part").applyInPandas(
        fill,
        f"id {id_type}, piece long, first_token long, n_tokens long, sequence_id long, position long, capacity long",
    )
    return packed.withColumnRenamed("id", id_col)
