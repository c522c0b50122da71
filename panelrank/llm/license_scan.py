"""License mentions and license texts by diagonal voting.

Every run of k words in a text is joined to the places where the same run stands in a license template.
Runs that belong to one copy of the template all have the same offset between the two places, the
diagonal, so a diagonal's votes say how much of the template stands there. An added or dropped word moves the
rest of the copy to a neighbouring diagonal; those are merged. A copy then counts by the distinct places of the
template that it holds, so that one line of a license, however often it is repeated, is no copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelrank.llm.common import store
from panelrank.llm.license_texts import NAMES, NOTICES, PASSAGES

#: A word, in UTF-8: ASCII digits and letters (lower-cased before) and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Words in a run, for short names (found exactly) and for passages (found with changes).
NAME_RUN, PASSAGE_RUN = 2, 5
#: Words that may be added to or dropped from a copy of a passage in all, and the share of the passage's runs that it must
#: hold. Within so few diagonals the runs stand in the passage's order and take up about its length.
SHIFTED_WORDS = 30
PASSAGE_SHARE = 0.5


def words_of(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


class Runs:
    """Numbers every run of ``width`` words from a vocabulary, so that equal runs have equal numbers."""

    def __init__(self, width: int, vocabulary: set[bytes]):
        self.width = width
        self.codes = {w: i for i, w in enumerate(sorted(vocabulary), 1)}

    def find(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(first word, number) of the runs in ``words``; a run with any other word can't match and is left out."""
        get = self.codes.get
        codes = np.array([get(w, 0) for w in words], np.int64)
        count = max(0, len(words) - self.width + 1)
        number, known = np.full(count, self.width, np.int64), np.ones(count, bool)
        for k in range(self.width):
            part = codes[k : k + count]
            number = number * (len(self.codes) + 1) + part
            known &= part > 0
        first = np.flatnonzero(known)
        return first, number[first]


def _templates() -> tuple[list[tuple], list[Runs]]:
    """(template, label, named, exact, runs, place, run) of every word run of every template, and their vocabularies."""
    texts = [(t, label, True, NAME_RUN) for t, label in NAMES]
    texts += [(t, label, False, NAME_RUN) for t, label in NOTICES]
    texts += [(t, label, False, PASSAGE_RUN) for t, label in PASSAGES]
    numbering = [
        Runs(width, {w for t, *_, k in texts if k == width for w in words_of(t)}) for width in (NAME_RUN, PASSAGE_RUN)
    ]
    rows = []
    for template, (text, label, named, width) in enumerate(texts):
        places, runs = next(n for n in numbering if n.width == width).find(words_of(text))
        rows += [(template, label, named, width == NAME_RUN, len(runs), p, r) for p, r in zip(places.tolist(), runs.tolist())]
    return rows, numbering


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, n_words, n_base, first_word, last_word, base_labels, labels, score).

    ``n_base`` counts the places of the three plain license names, ``first_word`` and ``last_word`` are the
    first and last of them (in words from 0, else NULL), and ``base_labels`` their labels. ``labels`` adds those
    of other notices and of license texts. ``score`` is the largest share of a template that was found, 0
    without any. NULL is the empty text.
    """
    rows, numbering = _templates()

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, runs, ends = [], [], [], [0]
            for text in batch.column(2):
                words = words_of(text.as_py())
                counts.append(len(words))
                for first, number in (n.find(words) for n in numbering):
                    places.append(first)
                    runs.append(number)
                ends.append(ends[-1] + len(places[-1]) + len(places[-2]))
            found = pa.StructArray.from_arrays(
                [pa.array(np.concatenate(places)), pa.array(np.concatenate(runs))], names=["word", "run"]
            ) if places else pa.array([], pa.struct([("word", pa.int64()), ("run", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)],
                names=["row", "id", "n_words", "found"],
            )

    read = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = read.schema["id"].dataType.simpleString()
    texts = store(
        read.mapInArrow(find_runs, f"row long, id {id_type}, n_words long, found array<struct<word:long,run:long>>"), "text-runs"
    )
    templates = docs.sparkSession.createDataFrame(
        rows, "template int, label string, named boolean, exact boolean, runs int, place long, run long"
    )
    # The templates are constants of this library, so their few hundred rows are safe to broadcast.
    votes = texts.select("row", F.inline("found")).join(F.broadcast(templates), "run")
    # A diagonal meets every place of a template once, so these lists are no longer than the template.
    diagonals = votes.groupBy("row", "template", "label", "named", "exact", "runs", (F.col("word") - F.col("place")).alias("diagonal")).agg(
        F.collect_list("place").alias("places"), F.min("word").alias("first")
    )
    # Of notices that begin at one word ("cc by", "cc by nc") only the longest is meant.
    names = (
        diagonals.where(F.col("exact") & (F.size("places") == F.col("runs")))
        .groupBy("row", "first")
        .agg(F.max_by(F.struct("label", "named"), "runs").alias("name"))
        .select("row", "name.label", "name.named", "first", F.lit(1.0).alias("share"))
    )
    nearby = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, SHIFTED_WORDS)
    passages = (
        diagonals.where(~F.col("exact"))
        .withColumn("held", F.size(F.array_distinct(F.flatten(F.collect_list("places").over(nearby)))))
        .select("row", "label", "named", "first", (F.col("held") / F.col("runs")).alias("share"))
        .where(F.col("share") >= PASSAGE_SHARE)
    )
    copies = names.unionByName(passages)
    named = F.when(F.col("named"), F.col("first"))
    found = copies.groupBy("row").agg(
        F.count(named).alias("n_base"),
        F.min(named).alias("first_word"),
        F.max(named).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("named"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("share").alias("score"),
    )
    return texts.join(found, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
