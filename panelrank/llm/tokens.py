"""Token counts of texts under a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Words whose counts a worker remembers; it starts afresh when they are more.
REMEMBERED_WORDS = 400_000


class TokenCounter:
    """Counts the tokens of a text; equal to encoding it, and faster where words come back.

    The file is read once, on the driver, and travels with the tasks, so executors need no copy.
    """

    def __init__(self, ranks_path: str | None = None):
        with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as f:
            self.ranks_file = f.read()
        self.encode = None

    def __getstate__(self):
        return {"ranks_file": self.ranks_file, "encode": None}

    def _load(self) -> None:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, self.ranks_file.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> int:
        if not text:
            return 0
        if self.encode is None:
            self._load()
        # A single space before a word always opens a new token; runs of spaces don't split that way.
        first, *rest = text.split(" ")
        if "" in rest:
            return len(self.encode(text))
        known = self.known
        try:
            return len(self.encode(first)) + sum(map(known.__getitem__, rest))
        except KeyError:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            for word in rest:
                if word not in known:
                    known[word] = len(self.encode(" " + word))
            return len(self.encode(first)) + sum(map(known.__getitem__, rest))


def token_lengths(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", count: TokenCounter | None = None
) -> DataFrame:
    """(id, n_tokens) per row of ``docs``, over whole texts; NULL and empty texts have no tokens."""
    count = count or TokenCounter()
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([count(t.as_py()) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["id", "n_tokens"])

    return read.mapInArrow(each, f"id {read.schema['id'].dataType.simpleString()}, n_tokens long").withColumnRenamed("id", id_col)
