"""Phrases whose words keep together: collocations of up to four words, per language.

Every phrase of a text gets a Rabin-Karp fingerprint, read off prefix polynomials: one over the bytes gives the words'
fingerprints, one over these gives the phrases'. A phrase can only be frequent if the shorter phrases inside it are, so
phrases are counted by length, and a bitmap of the frequent ones of one length decides which longer ones are counted
next. Only phrases that are frequent by fingerprint are read as text: each group points to its first occurrence, the
others are compared with it word by word, and the texts are counted again. Colliding fingerprints never change a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.llm.common import store

LONGEST = 4
UNKNOWN = "und"
#: The bitmap of frequent fingerprints has 2^26 bits (8 MB) for any input. When it fills up, more phrases are
#: counted than need be; the result stays the same.
MAP_BITS = 26
#: Fingerprints are counted in 2^10 ranges, each by one task at a time.
RANGE_BITS = 10
#: Texts are read in stretches of about this many characters, cut where a piece ends.
STRETCH = 1 << 21

BREAK = re.compile("[.,;:!?\n-\r]")
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD = ~_IS_BREAK
_IN_WORD[list(b" \t")] = False
#: A random number for every byte.
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the base and of its inverse, modulo 2^64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        both.append(np.multiply.accumulate(factors))
    return both[0], both[1]


def fingerprints(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp fingerprints of ``values[start:end]`` for all pairs, from one prefix polynomial."""
    up, down = _powers(1 << max(16, len(values).bit_length()))
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


def stretches(texts: list[str | None], size: int = STRETCH) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about ``size`` characters: the place of every text and the texts.

    A longer text is cut where a piece ends, so that no phrase is lost; memory is bounded by the longest piece.
    """
    owners, parts, length = [], [], 0
    for i, text in enumerate(texts):
        text, at = text or "", 0
        while at < len(text):
            found = BREAK.search(text, at + size) if len(text) - at > size else None
            end = found.end() if found else len(text)
            owners.append(i)
            parts.append(text[at:end])
            length += end - at
            at = end
            if length >= size:
                yield owners, parts
                owners, parts, length = [], [], 0
    if parts:
        yield owners, parts


class Words:
    """The words of several texts in order, with what is needed to fingerprint and read phrases."""

    def __init__(self, texts: list[str], groups: np.ndarray, print_bits: int = 64):
        """``groups`` holds a random number for each text; phrases of different groups have different fingerprints."""
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(encoded), np.uint8)
        edged = np.zeros(len(data) + 2, bool)
        edged[1:-1] = inside = _IN_WORD[data]
        edges = np.flatnonzero(edged[1:] != edged[:-1])
        starts = edges[::2]
        self.offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(edges[1::2] - starts, out=self.offsets[1:])
        self.letters = _LOWER[data[inside]]
        breaks = np.flatnonzero(_IS_BREAK[data])
        self.piece = np.searchsorted(breaks, starts)
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in encoded]), starts, side="right")
        self.group = groups[self.text]
        self.prints = fingerprints(_BYTES[self.letters], self.offsets[:-1], self.offsets[1:])
        self.print_bits = print_bits

    def __len__(self) -> int:
        return len(self.piece)

    def phrases(self, length: int, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of all phrases of ``length`` words whose parts of one word less are ``frequent``."""
        at = np.arange(max(0, len(self) - length + 1))
        at = at[self.piece[at] == self.piece[at + length - 1]]
        if length > 1:
            shorter = is_marked(frequent, self._keys(np.arange(len(self) - length + 2), length - 1)) if len(at) else at
            at = at[shorter[at] & shorter[at + 1]]
        return at, self._keys(at, length)

    def _keys(self, at: np.ndarray, length: int) -> np.ndarray:
        keys = (fingerprints(self.prints, at, at + length) + self.group[at] + np.uint64(length)) * _MIX
        keys = (keys ^ (keys >> np.uint64(32))) * _MIX
        return keys & ~np.uint64((1 << 64 - self.print_bits) - 1)

    def strings(self) -> pa.Array:
        """All words as an Arrow array."""
        return pa.StringArray.from_buffers(len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.letters))


def is_marked(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    places = keys >> np.uint64(64 - MAP_BITS)
    return (bitmap[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def _counted_by_range(halves: np.ndarray, at_least: int) -> pa.RecordBatch:
    """The upper halves of keys, counted: one row per range of them, with the halves and their counts side by side."""
    keys, n = np.unique(halves, return_counts=True)
    bounds = np.searchsorted(keys, np.arange((1 << RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(32 - RANGE_BITS)).astype(np.int32)
    few = np.minimum(n, at_least).astype(np.uint16)
    columns = [
        pa.array(np.arange(1 << RANGE_BITS, dtype=np.int32)),
        pa.BinaryArray.from_buffers(pa.binary(), 1 << RANGE_BITS, [None, pa.py_buffer(bounds * np.int32(4)), pa.py_buffer(keys)]),
        pa.BinaryArray.from_buffers(pa.binary(), 1 << RANGE_BITS, [None, pa.py_buffer(bounds * np.int32(2)), pa.py_buffer(few)]),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["range", "keys", "counts"])


def _mark(counted: DataFrame, at_least: int, bitmap: np.ndarray) -> None:
    """Set the bits of all keys counted ``at_least`` times.

    Only the upper half of each key is counted, which at worst sets a bit too many. So a range has a fixed number of
    counters (16 MB), however many rows it gets, and 8 MB of bits reach the driver.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns]))
        for number, same_range in groupby(rows, key=lambda row: row[0]):
            counters, marks = np.zeros(1 << 32 - RANGE_BITS, np.int32), np.zeros(1 << MAP_BITS - RANGE_BITS, bool)
            for _, keys, counts in same_range:
                found = np.frombuffer(keys, np.uint32) & np.uint32(len(counters) - 1)
                # A key occurs once in a row; what is frequent already needs no further counting.
                counters[found] = now = np.minimum(counters[found] + np.frombuffer(counts, np.uint16), at_least)
                marks[found[now == at_least] >> np.uint32(32 - MAP_BITS)] = True
            bits = np.packbits(marks, bitorder="little").tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits], pa.binary())], names=["range", "bits"])

    sorted_ranges = counted.repartition("range").sortWithinPartitions("range")
    size = len(bitmap) >> RANGE_BITS
    for row in sorted_ranges.mapInArrow(add_up, "range int, bits binary").collect():
        bitmap[row.range * size : (row.range + 1) * size] |= np.frombuffer(row.bits, np.uint64)


@cache
def _group_number(name: str) -> int:
    return int.from_bytes(blake2b(name.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


def frequent_phrases(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", longest: int = LONGEST, at_least: int = 30, print_bits: int = 64
) -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``longest`` words that occurs ``at_least`` times in its group.

    ``phrase`` is in lower case (A-Z only) with its words joined by single spaces; NULL stands for all words
    of the group. Phrases don't cross the marks ``.,;:!?`` or line ends. Rows without a group count as ``und``, NULL
    texts as empty. Fewer ``print_bits`` make fingerprints collide, which costs time only.
    ``at_least`` is at most 65,535.
    """
    read = docs.select(F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN)).alias("lang"))
    bitmap = np.zeros(1 << MAP_BITS - 6, np.uint64)

    def words_of(batch: pa.RecordBatch) -> Iterator[tuple[Words, list[str]]]:
        texts, names = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for owners, parts in stretches(texts):
            groups = [names[i] for i in owners]
            yield Words(parts, np.array([_group_number(g) for g in groups], np.uint64), print_bits), groups

    def counted(length: int):
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for words, _ in words_of(batch):
                    yield _counted_by_range((words.phrases(length, bitmap)[1] >> np.uint64(32)).astype(np.uint32), at_least)

        return count

    for length in range(1, longest):
        _mark(read.mapInArrow(counted(length), "range int, keys binary, counts binary"), at_least, bitmap)

    def as_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, groups in words_of(batch):
                yield from _texts(words, pa.array(groups, pa.string()), bitmap, longest)

    return (
        read.mapInArrow(as_text, "lang string, phrase string, n long")
        .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        .where((F.col("n") >= at_least) | F.col("phrase").isNull())
    )


def _texts(words: Words, groups: pa.Array, bitmap: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Rows (lang, phrase, n) of the phrases that are frequent by fingerprint, and of all words together."""
    names = ["lang", "phrase", "n"]
    sizes = pc.value_counts(groups.take(pa.array(words.text)))
    yield pa.RecordBatch.from_arrays([sizes.field("values"), pa.nulls(len(sizes), pa.string()), sizes.field("counts")], names=names)
    strings = words.strings()
    codes = strings.dictionary_encode().indices.to_numpy()
    for length in range(1, longest + 1):
        at, keys = words.phrases(length, bitmap)
        if length < longest:
            marked = is_marked(bitmap, keys)
            at, keys = at[marked], keys[marked]
        _, pointer, owner, n = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        pointer = at[pointer]
        leader = pointer[owner]
        same = words.group[at] == words.group[leader]
        for i in range(length):
            same &= codes[at + i] == codes[leader + i]
        if not same.all():
            # Another phrase under the same fingerprint: it is counted on its own.
            n = np.concatenate([np.bincount(owner[same], minlength=len(n)), np.ones((~same).sum(), np.int64)])
            pointer = np.concatenate([pointer, at[~same]])
        phrase = [strings.take(pa.array(pointer + i)) for i in range(length)]
        text = pc.binary_join_element_wise(*phrase, " ")
        yield pa.RecordBatch.from_arrays([groups.take(pa.array(words.text[pointer])), text, pa.array(n, pa.int64())], names=names)


def _part(first: str, size: str):
    return F.expr(f"array_join(slice(words, {first}, {size}), ' ')")


def collocations(
    docs: DataFrame, text_col: str = "text", group_col: str = "lang", at_least: int = 30, inside_percent: int = 80, best: int = 2000
) -> DataFrame:
    """The ``best`` phrases of two to four words per language: (lang, rank, phrase, a, l, r, n, score).

    A phrase that occurs ``a`` times is cut in two parts, which occur ``l`` and ``r`` times; its score is
    ``2000000 * a / (l + r)``, rounded down, for the cut where it is lowest (the first of equal ones). It reaches a million if the
    parts never occur apart. Phrases that mostly (``inside_percent``) stand inside one longer phrase are left out.
    ``n`` is the number of words of the language. An empty table, or one without frequent phrases, gives no rows.
    """
    counts = store(frequent_phrases(docs, text_col, group_col, LONGEST, at_least), "phrase-counts")
    totals = counts.where("phrase is null").select("lang", F.col("n").alias("total"))
    counts = counts.where("phrase is not null")
    found = counts.withColumn("words", F.split("phrase", " ")).where("size(words) > 1")

    # All counts are far below 2^60, so these products fit a long.
    longer = (
        found.where("size(words) > 2")
        .withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
        .withColumn("first", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
        .groupBy("lang", _part("first", "size").alias("phrase")).agg(F.max("n").alias("longer"))
    )
    free = found.join(longer, ["lang", "phrase"], "left").where(F.expr(f"longer is null or longer * 100 < n * {inside_percent}"))

    cuts = free.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _part("1", "k").alias("left"), _part("k + 1", "size(words)").alias("right")
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("cast(2000000 * cast(a as decimal(30, 0)) div (cast(l as decimal(30, 0)) + r) as long)")
    scored = (
        cuts.withColumn("score", score)
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
