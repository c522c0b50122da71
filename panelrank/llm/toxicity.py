"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

This is multiple-instance learning. A document is a bag of sentences. Each sentence gets a probability of being
offensive from the letters of its words, and a document is toxic unless all of its sentences are harmless (noisy-or).
Only documents are labelled; the gradient of their labels finds the sentences to blame.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelrank.llm.common import store

#: Letter sequences of these lengths are the features of a sentence, hashed to 2^20 numbers.
SHORTEST, LONGEST = 4, 6
FEATURE_BITS = 20
SENTENCE_ENDS = ".!?\n\r…。！？"
#: Texts are scored in parts of about this many characters, cut after a sentence or a word.
PART = 1 << 20
CUT = re.compile(rf"[{SENTENCE_ENDS}\s]")
#: A sentence of more than twice this many characters is cut between words, so that it can't drown an insult.
LONG_SENTENCE = 500
LETTER, END, SPACE = 1, 2, 3
#: Log-odds of a sentence in which nothing speaks for or against an insult.
BACKGROUND = -4.0


@cache
def _kinds() -> np.ndarray:
    """What every code point is: a letter, the end of a sentence, white space or something else (0)."""
    kinds = np.fromiter((SPACE if chr(i).isspace() else chr(i).isalpha() for i in range(0x110000)), np.uint8, 0x110000)
    kinds[[ord(c) for c in SENTENCE_ENDS]] = END
    return kinds


def _lower(text: str) -> str:
    """Lower case with as many characters as before."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


def read_sentences(text: str) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray, np.ndarray]]]:
    """Where the sentences of a text (not an empty one) start, and its letter sequences by length.

    Each length comes with the hashed sequences ending at every character from that length on, and with which of them
    count: they lie within a word, or begin just before it.
    """
    codes = np.frombuffer(("\n" + _lower(text)).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[codes]
    starts = np.flatnonzero(kinds[:-1] == END)
    sizes = np.diff(starts, append=len(codes))
    if sizes.max() > 2 * LONG_SENTENCE:
        gaps = np.flatnonzero(kinds[:-1] == SPACE)
        gaps = gaps[np.diff(gaps // LONG_SENTENCE, prepend=0) > 0]
        gaps = gaps[sizes[np.searchsorted(starts, gaps) - 1] > 2 * LONG_SENTENCE]
        starts = np.union1d(starts, gaps)
    codes = codes * (kinds == LETTER)
    places = np.arange(len(codes), dtype=np.int32)
    run = places - np.maximum.accumulate(np.where(kinds == LETTER, 0, places))

    def sequences() -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        grams = codes
        for n in range(2, min(LONGEST, len(codes)) + 1):
            grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
            if n >= SHORTEST:
                yield n, (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS), run[n - 1 :] >= n - 1

    return starts, sequences()


def sentence_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """All features of ``text``, repeats included, and the number of the sentence each stands in."""
    starts, sequences = read_sentences(text)
    features, owners = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for n, grams, counts in sequences:
        at = np.flatnonzero(counts)
        features.append(grams[at])
        owners.append(np.searchsorted(starts, at + n - 1) - 1)
    return np.concatenate(features), np.concatenate(owners)


@dataclass
class ToxicityModel:
    """The weight of every feature in the log-odds of its sentence."""

    weights: np.ndarray

    def sentences(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where each sentence of ``text`` starts, and its log-odds of being offensive."""
        starts, odds, at = [], [], 0
        while at < len(text):
            found = CUT.search(text, at + PART) if len(text) - at > PART else None
            end = found.end() if found else len(text)
            first, sequences = read_sentences(text[at:end])
            total = np.zeros(end - at + 1)
            for n, grams, counts in sequences:
                total[n - 1 :] += self.weights[grams] * counts
            starts.append(first + at)
            odds.append(np.add.reduceat(total, first + 1))
            at = end
        return (np.concatenate(starts), np.concatenate(odds) + BACKGROUND) if starts else (np.zeros(0, int), np.zeros(0))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The probability that ``text`` is toxic, and if it is at least a half, the sentences to blame.

        These are the ones that are more likely offensive than not, or else the likeliest one.
        """
        if not text:
            return 0.0, []
        starts, odds = self.sentences(text)
        score = float(-np.expm1(-np.logaddexp(0, odds).mean() - _evidence(odds).sum()))
        if score < 0.5:
            return score, []
        blamed = np.flatnonzero(odds >= min(0.0, odds.max()))
        ends = np.append(starts[1:], len(text))
        chances = 1 / (1 + np.exp(-odds[blamed]))
        return score, [{"start": s, "end": e, "score": c} for s, e, c in zip(starts[blamed].tolist(), ends[blamed].tolist(), chances.tolist())]


def _evidence(odds: np.ndarray) -> np.ndarray:
    """What each sentence adds to the negative logarithm of a document's chance to be harmless.

    The background chance isn't in it, so that a long harmless text doesn't add up to a toxic one.
    """
    return np.maximum(0, np.logaddexp(0, odds) - np.logaddexp(0, BACKGROUND))


def fit_bags(used: np.ndarray, features: np.ndarray, sentence: np.ndarray, document: np.ndarray, toxic: np.ndarray, steps: int = 200, ridge: float = 1e-4) -> ToxicityModel:
    """Fit weights of the ``used`` features to document labels by gradient descent on the likelihood of the noisy-or.

    ``used[features[i]]`` stands in sentence ``sentence[i]``, and sentence ``s`` belongs to document ``document[s]``.
    """
    theta = np.zeros(len(used))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        odds = np.bincount(sentence, theta[features], len(document)) + BACKGROUND
        harmless = -np.logaddexp(0, BACKGROUND) - np.bincount(document, _evidence(odds), len(toxic))
        by_document = np.where(toxic > 0, np.exp(harmless) / np.expm1(harmless), 1.0) / max(1, len(toxic))
        by_sentence = np.where(odds >= BACKGROUND, by_document[document] / (1 + np.exp(-odds)), 0)
        slope = np.bincount(features, by_sentence[sentence], len(used)) + ridge * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[used] = theta
    return ToxicityModel(weights)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_per_label: int = 1500,
    longest_text: int = 20_000,
) -> ToxicityModel:
    """Learn from a bounded sample of the documents that ``labels`` (id, 0 or 1) names.

    The sample holds at most ``sample_per_label`` different texts of each label, of up to ``longest_text`` characters:
    in longer ones it is hard to tell which sentence is meant. Texts labelled both ways count as toxic; rows without
    id, text or label teach nothing. Without any toxic text, nothing is toxic.
    """
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash"))
    short = read.where(F.char_length("text").between(1, longest_text))
    marks = labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("toxic")).where("toxic is not null")
    known = short.select("id", "hash").join(marks, "id").groupBy("hash").agg(F.max("toxic").alias("toxic"))
    first = [known.where(F.col("toxic") == label).orderBy("hash").limit(sample_per_label) for label in (0, 1)]

    # At most two samples of hashes are broadcast.
    chosen = short.join(F.broadcast(first[0].union(first[1])), "hash").groupBy("hash", "toxic").agg(F.first("text").alias("text"))
    sample = store(chosen, "labelled-texts")
    used = _telling_features(sample)

    def selected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, toxic, text in zip(*[c.to_pylist() for c in batch.columns]):
                found, owners = sentence_features(text)
                place = np.minimum(np.searchsorted(used, found), max(0, len(used) - 1))
                kept = used[place] == found if len(used) else np.zeros(len(found), bool)
                rows.append((key, toxic, len(read_sentences(text)[0]), place[kept].astype(np.int32).tobytes(), owners[kept].astype(np.int32).tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, names=["hash", "toxic", "sentences", "features", "owners"])

    # The features of the sampled texts reach the driver, where the few thousand weights are fitted.
    bags = sorted(sample.select("hash", "toxic", "text").mapInArrow(selected, "hash long, toxic int, sentences int, features binary, owners binary").collect())
    sizes = np.array([r.sentences for r in bags], int)
    shifts = np.cumsum(sizes) - sizes
    return fit_bags(
        used,
        np.concatenate([np.frombuffer(r.features, np.int32) for r in bags] or [np.zeros(0, int)]),
        np.concatenate([np.frombuffer(r.owners, np.int32) + s for r, s in zip(bags, shifts)] or [np.zeros(0, int)]),
        np.repeat(np.arange(len(bags)), sizes),
        np.array([r.toxic for r in bags], float),
    )


def _telling_features(sample: DataFrame) -> np.ndarray:
    """The features that can give a text away: they stand in three texts or more, and mostly in toxic ones."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.unique(sentence_features(text)[0])
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(np.full(len(found), toxic, np.int32))], names=["feature", "toxic"])

    share = sample.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    counts = sample.select("toxic", "text").mapInArrow(each, "feature int, toxic int").groupBy("feature").agg(F.count(F.lit(1)).alias("seen"), F.sum("toxic").alias("bad"))
    telling = counts.where((F.col("seen") >= 3) & ((F.col("bad") + 0.5 * share) / (F.col("seen") + 0.5) > (1 + share) / 2))
    return np.sort(telling.select("feature").toArrow()["feature"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``keep``, score, sentences) per row of ``docs``, from its whole text alone.

    ``score`` is the probability that the document is toxic. ``sentences`` holds start, end and score of the offensive
    ones (characters, end exclusive) if it is at least a half. NULL and empty texts score 0. ``keep`` is the column to carry along.
    """
    read = docs.select(F.col(keep).alias("kept"), F.col(text_col).alias("text"))
    span = StructType().add("start", "long").add("end", "long").add("score", "double")
    schema = StructType([read.schema["kept"]]).add("score", "double").add("sentences", ArrayType(span))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], spans)],
                names=["kept", "score", "sentences"],
            )

    return read.mapInArrow(each, schema).withColumnRenamed("kept", keep)
