"""Finding benchmark items in training texts with a BM25 index and block-max WAND.

The benchmark is the indexed side and every passage of every training text is a query. BM25 weights are
divided by the score an item gives itself, so one threshold fits all items: a passage must hold at
least that share of an item's weight. What the index returns is then checked word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

WORD = re.compile(r"[^\W_]+")
K1, B = 1.2, 0.75
ITEMS_PER_BLOCK = 16
#: Items in one index, which bounds what a task holds; a larger benchmark is searched index by index.
ITEMS_PER_INDEX = 20_000
#: Half-passages scored at once, which bounds the memory a very long text takes.
HALVES_AT_ONCE = 512


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """All runs of ``width`` words; a shorter list is one run."""
    return set(zip(*[words[i:] for i in range(min(width, len(words)))]))


def _shared(wanted: set, found: set) -> float:
    return len(wanted & found) / len(wanted) if wanted else 1.0


class ItemIndex:
    """An inverted index of benchmark items of similar length.

    ``slack`` of every item's weight, in its commonest words, is left out of the postings and granted to
    every passage instead. No passage that reaches the threshold can be missed that way, and words that
    occur everywhere cost nothing.
    """

    def __init__(self, items: list[tuple[int, list[str], list[str]]], threshold: float, slack: float = 0.3):
        self.items = sorted(items, key=lambda item: item[1:])
        self.threshold, self.needed = threshold, threshold - slack
        counts = [Counter(question + answer) for _, question, answer in self.items]
        sizes = [sum(c.values()) for c in counts]
        self.half = max(8, math.ceil(1.25 * max(sizes)))
        holders = Counter(word for c in counts for word in c)
        mean = sum(sizes) / len(sizes)
        self.weights, block_max = [], defaultdict(dict)
        for i, (count, size) in enumerate(zip(counts, sizes)):
            raw = {
                w: math.log(1 + (len(counts) - holders[w] + 0.5) / (holders[w] + 0.5)) * n * (K1 + 1) / (n + K1 * (1 - B + B * size / mean))
                for w, n in count.items()
            }
            total = sum(raw.values())
            weights = {w: x / total for w, x in sorted(raw.items(), key=lambda wx: wx[1])}
            self.weights.append(weights)
            light, block = 0.0, i // ITEMS_PER_BLOCK
            for w, x in weights.items():
                light += x
                if light > slack:
                    block_max[w][block] = max(x, block_max[w].get(block, 0.0))
        self.blocks = (len(counts) - 1) // ITEMS_PER_BLOCK + 1
        self.terms = {w: k for k, w in enumerate(block_max)}
        self.sizes = np.array([len(p) for p in block_max.values()])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.block = np.array([b for p in block_max.values() for b in p])
        self.most = np.array([x for p in block_max.values() for x in p.values()])

    def _promising(self, terms: np.ndarray) -> Iterator[tuple[int, int]]:
        """(half-passage, block) where this half and the next one could together reach the threshold."""
        places = np.flatnonzero(terms >= 0)
        halves = places // self.half
        step = HALVES_AT_ONCE
        for low in range(0, len(terms) // self.half + 1, step):
            a, b = np.searchsorted(halves, (low, low + step + 1))
            if a == b:
                continue
            pairs = np.unique((halves[a:b] - low) * len(self.terms) + terms[places[a:b]])
            half, term = np.divmod(pairs, len(self.terms))
            size = self.sizes[term]
            posting = np.repeat(self.starts[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
            cell = np.repeat(half, size) * self.blocks + self.block[posting]
            bound = np.bincount(cell, self.most[posting], (step + 2) * self.blocks).reshape(-1, self.blocks)
            for h, block in np.argwhere(bound[:step] + bound[1 : step + 1] >= self.needed - 1e-9):
                yield low + int(h), int(block)

    def search(self, words: list[str], width: int, overlap: float) -> dict[int, tuple[float, float, float]]:
        """Items found in ``words``: position -> (BM25 share, question overlap, answer overlap)."""
        get = self.terms.get
        terms = np.array([get(w, -1) for w in words], np.int64)
        found: dict[int, tuple[float, float, float]] = {}
        for half, block in self._promising(terms):
            start = half * self.half
            passage = set(words[start : start + 2 * self.half])
            near = None
            for i in range(block * ITEMS_PER_BLOCK, min((block + 1) * ITEMS_PER_BLOCK, len(self.items))):
                score = sum(x for w, x in self.weights[i].items() if w in passage)
                if score < self.threshold:
                    continue
                if near is None:
                    near = shingles(words[max(0, start - self.half) : start + 3 * self.half], width)
                    sizes = {width}
                _, question, answer = self.items[i]
                shares = []
                for part in (question, answer):
                    run = min(width, len(part))
                    if run and run not in sizes:
                        near |= shingles(words[max(0, start - self.half) : start + 3 * self.half], run)
                        sizes.add(run)
                    shares.append(_shared(shingles(part, width), near))
                if min(shares) >= overlap:
                    found[i] = max(found.get(i, (0.0, 0.0, 0.0)), (score, *shares))
        return found


def _indexes(rows: list, threshold: float) -> list[ItemIndex]:
    """One index per class of item length, so that short items are not sought in long passages."""
    classes = defaultdict(list)
    for k, row in enumerate(rows):
        question, answer = words_of(row.question), words_of(row.answer)
        if question or answer:
            classes[int(math.log(len(question) + len(answer), 8))].append((k, question, answer))
    return [ItemIndex(items, threshold) for items in classes.values()]


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    keep: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    threshold: float = 0.6,
    shingle_words: int = 5,
    overlap: float = 0.8,
) -> DataFrame:
    """(``keep``, hits) per row of ``docs``; ``hits`` lists the benchmark items that its text holds.

    A hit is (item_id, score, question_overlap, answer_overlap): the item's BM25 share in the best passage,
    and the shares of its question's and answer's word runs found there. Both overlaps must
    reach ``overlap``; without an answer column the item text holds both. Texts and items are compared
    as lower-case words, whole texts, passage by passage. NULL or wordless texts and items match nothing.
    Items with repeated ids are searched one by one.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None)
    wanted = items.select(
        F.col(item_id).alias("id"), F.col(question_col).cast("string").alias("question"), answer.cast("string").alias("answer")
    )
    parts = max(1, math.ceil(wanted.count() / ITEMS_PER_INDEX))
    hit = StructType([
        StructField(item_id, wanted.schema["id"].dataType),
        StructField("score", DoubleType()),
        StructField("question_overlap", DoubleType()),
        StructField("answer_overlap", DoubleType()),
    ])
    found = docs.select(
        F.col(keep).alias("kept"), F.col(text_col).alias("text"), F.array().cast(ArrayType(hit)).alias("hits")
    )
    for part in range(parts):
        rows = wanted.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part).collect()
        found = _search_all(found, _indexes(rows, threshold), [r.id for r in rows], item_id, shingle_words, overlap)
    return found.select(F.col("kept").alias(keep), "hits")


def _search_all(
    docs: DataFrame, indexes: list[ItemIndex], ids: list, item_id: str, shingle_words: int, overlap: float
) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = []
            for text, before in zip(batch.column(1), batch.column(2).to_pylist()):
                words = words_of(text.as_py())
                for index in indexes:
                    for i, (score, question, answer) in sorted(index.search(words, shingle_words, overlap).items()):
                        before.append({
                            item_id: ids[index.items[i][0]],
                            "score": score,
                            "question_overlap": question,
                            "answer_overlap": answer,
                        })
                hits.append(before)
            column = pa.array(hits, batch.schema.field(2).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), column], names=["kept", "text", "hits"])

    return docs.mapInArrow(each, docs.schema)
