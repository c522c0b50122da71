"""Near duplicates by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.llm.common import store
from panelrank.llm.components import connected_components

BITS = 64
#: Shingles whose hashes are counted at once, which bounds the memory a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as an unsigned integer.

    A-Z is lower-cased and words are split at ASCII white space. A text of fewer words than a shingle is
    one shingle; a text without words has the fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - width + 1].tolist()
    ends = ends[width - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + SHINGLES_AT_ONCE], ends[k : k + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fp) per row of ``docs``; ``fp`` is the fingerprint as a signed 64-bit integer."""
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["id", "fp"])

    return read.mapInArrow(each, f"id {read.schema['id'].dataType.simpleString()}, fp long")


def close_fingerprints(prints: DataFrame, max_distance: int = 3, segments: int = 2) -> DataFrame:
    """Pairs (a, b) of the distinct ``fp`` values in ``prints`` that differ in ``max_distance`` bits or fewer.

    The bits are cut into ``segments``; one segment of a close pair differs in at most
    ``max_distance // segments`` bits. Every fingerprint is filed under each of its segments, and looks up
    all values in the small Hamming ball around each. Of two values that differ, only the one with a
    zero in the lowest differing bit does so, which halves the lookups and loses no pair.
    """
    width = BITS // segments
    if width * segments != BITS:
        raise ValueError("segments must divide 64")
    radius = max_distance // segments
    balls = [sum(1 << i for i in on) for r in range(radius + 1) for on in combinations(range(width), r)]
    balls = [m - (1 << 64) if m >= 1 << 63 else m for m in balls]
    cut = F.array(*[
        F.struct(F.lit(k).alias("segment"), F.shiftrightunsigned("fp", k * width).bitwiseAND(F.lit((1 << width) - 1 if width < 64 else -1)).alias("key"))
        for k in range(segments)
    ])
    filed = prints.select("fp").distinct().select("fp", F.inline(cut))
    mask = F.col("mask")
    lookups = (
        filed.select("fp", "segment", "key", F.explode(F.array(*[F.lit(m).cast("long") for m in balls])).alias("mask"))
        .where((mask == 0) | (F.col("key").bitwiseAND(mask).bitwiseAND(-mask) == 0))
        .select(F.col("fp").alias("a"), "segment", F.col("key").bitwiseXOR(mask).alias("key"))
    )
    met = lookups.join(filed.withColumnRenamed("fp", "b").hint("merge"), ["segment", "key"]).where("a != b")
    near = met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
    return near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per row of ``docs``: (id, fingerprint as 16 hex digits, component_id).

    ``component_id`` is the smallest id that can be reached over links of ``max_distance`` bits or fewer.
    NULL and empty texts have the fingerprint zero and link like any other. Ids are kept as they are: a
    NULL id gets its component's smallest id, and repeated rows repeat in the result.

    Equal fingerprints are merged before any lookup, so thousands of copies of a text count as one.
    No join is a broadcast, so the driver's memory doesn't grow with the documents.
    """
    prints = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct, max_distance)).withColumnRenamed("node", "fp")
    placed = distinct.join(roots.hint("merge"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = placed.join(named.hint("merge"), "root").select("fp", "component_id")
    return prints.join(components.hint("merge"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
