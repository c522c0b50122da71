"""Language identification with string kernels.

Two texts are alike when they share many character n-grams: the blended-spectrum presence kernel counts the
n-grams (of one to four characters) that occur in both. Kernel ridge regression, one language against
the rest, is fitted on Nystrom landmarks, a small set of labelled texts that stand for all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNKNOWN = "und"
#: n-grams are hashed to this many features (a power of two).
FEATURE_BITS = 13
LONGEST_GRAM = 4
#: Texts are compared in stretches of this many characters, so that a long text doesn't contain every n-gram.
STRETCH = 4096
STRETCHES_AT_ONCE = 256


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Lower-case code points of ``text``; every run of other characters becomes one zero."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_is_letter()[codes], codes, 0).astype(np.uint32)
    if not codes.any():
        return codes[:0]
    repeated = np.zeros(len(codes), bool)
    repeated[1:] = (codes[1:] == 0) & (codes[:-1] == 0)
    return codes[~repeated]


def gram_features(codes: np.ndarray) -> np.ndarray:
    """Feature numbers of all n-grams in ``codes``, repeats included."""
    found, grams = [], np.zeros(len(codes) + 1, np.uint32)
    for n in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :] + np.uint32(n)
        found.append((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(found)


def stretches(codes: np.ndarray) -> list[np.ndarray]:
    """``codes`` in pieces of equal length, about :data:`STRETCH` characters each."""
    return np.array_split(codes, max(1, round(len(codes) / STRETCH)))


@dataclass
class LanguageModel:
    """Languages and the weight of every n-gram feature for each of them."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each whole text with a score of 0 to 1; ``und`` and 0 where there is no letter."""
        pieces, owner = [], []
        for i, text in enumerate(texts):
            codes = letters(text)
            if len(codes):
                cut = stretches(codes)
                pieces += cut
                owner += [i] * len(cut)
        totals = np.zeros((len(texts), len(self.languages)))
        lengths = np.zeros(len(texts))
        for k in range(0, len(pieces), STRETCHES_AT_ONCE):
            some, rows = pieces[k : k + STRETCHES_AT_ONCE], owner[k : k + STRETCHES_AT_ONCE]
            present = np.zeros((len(some), 1 << FEATURE_BITS), np.float32)
            for row, codes in enumerate(some):
                present[row, gram_features(codes)] = 1
            scores = present @ self.weights / np.sqrt(present.sum(axis=1, keepdims=True))
            size = np.array([len(codes) for codes in some], float)
            np.add.at(totals, rows, scores * size[:, None])
            np.add.at(lengths, rows, size)
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        totals /= np.maximum(lengths, 1)[:, None]
        best = totals.argmax(axis=1)
        sure = np.clip((1 + totals.max(axis=1)) / 2, 0, 1)
        known = lengths > 0
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, sure, 0).tolist()


def _ridge(present: np.ndarray, labels: np.ndarray, languages: list[str], landmarks: int, ridge: float) -> np.ndarray:
    """Feature weights of the one-versus-rest kernel ridge regression on the first ``landmarks`` rows."""
    unit = present / np.sqrt(present.sum(axis=1, keepdims=True))
    marks = unit[:landmarks]
    to_marks, between = unit @ marks.T, marks @ marks.T
    targets = np.where(labels[:, None] == np.array(languages)[None, :], 1.0, -1.0)
    system = to_marks.T @ to_marks + ridge * len(unit) * between + 1e-6 * np.eye(len(marks))
    return (marks.T @ np.linalg.solve(system, to_marks.T @ targets)).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_per_language: int = 400,
    sample_rows: int = 8000,
    landmarks: int = 400,
    ridge: float = 1e-4,
) -> LanguageModel:
    """Fit on a bounded sample of the labelled rows of ``docs``.

    The sample holds at most ``sample_per_language`` distinct texts per label and ``sample_rows`` in all,
    picked by the hash of the text, and one stretch of each. Rows without a label or a letter teach
    nothing; without any labelled row the model answers ``und``.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(label_col).cast("string").alias("label")).where(
        "text is not null and label is not null"
    ).withColumn("hash", F.xxhash64("text"))
    by_hash = Window.partitionBy("label").orderBy("hash")
    chosen = (
        labelled.select("label", "hash")
        .distinct()
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= sample_per_language)
        .orderBy("place", "label")
        .limit(sample_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text, label, digest, place in zip(*[c.to_pylist() for c in batch.columns]):
                codes = letters(text)
                if len(codes) and (label, digest) not in seen:
                    seen.add((label, digest))
                    cut = stretches(codes)
                    present = np.zeros(1 << FEATURE_BITS, np.uint8)
                    present[gram_features(cut[digest % len(cut)])] = 1
                    rows.append({"place": place, "label": label, "present": np.packbits(present).tobytes()})
            yield pa.RecordBatch.from_pylist(
                rows, pa.schema([("place", pa.int32()), ("label", pa.string()), ("present", pa.binary())])
            )

    # The chosen keys are at most sample_rows, which bounds the broadcast and what the driver receives.
    sample = (
        labelled.join(F.broadcast(chosen), ["label", "hash"])
        .select("text", "label", "hash", "place")
        .mapInArrow(features, "place int, label string, present binary")
        .distinct()
        .collect()
    )
    sample.sort()
    languages = sorted({r.label for r in sample})
    if not sample:
        return LanguageModel([], np.zeros((1 << FEATURE_BITS, 0), np.float32))
    present = np.array([np.unpackbits(np.frombuffer(r.present, np.uint8)) for r in sample], np.float32)
    labels = np.array([r.label for r in sample])
    return LanguageModel(languages, _ridge(present, labels, languages, landmarks, ridge))


def identify_languages(docs: DataFrame, model: LanguageModel, keep: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``keep``, lang_pred, score) per row of ``docs``, from its whole text alone.

    ``keep`` is the column to carry along; pack several into a struct. NULL texts and texts without a
    letter get ``und`` and the score 0.
    """
    read = docs.select(F.col(keep).alias("kept"), F.col(text_col).alias("text"))
    schema = StructType([read.schema["kept"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, scores = model.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["kept", "lang_pred", "score"],
            )

    return read.mapInArrow(each, schema).withColumnRenamed("kept", keep)
