"""Token counts equal the tokenizer's, histograms equal plain sums, packed pieces rebuild every text."""

from __future__ import annotations

import base64
import os
from collections import Counter, defaultdict

import pytest
import tiktoken

from panelrank.llm.packing import CAPACITIES, best_fit, pack
from panelrank.llm.token_histogram import length_histogram, truncated_total
from panelrank.llm.tokens import DEFAULT_RANKS, SPLIT_PATTERN, TokenCounter, token_lengths
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text

LENGTHS = "doc_id long, n_tokens long, piece string"


@pytest.fixture(scope="module")
def encoding():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_counts_equal_the_tokenizer(encoding, odd_texts):
    count = TokenCounter()
    spaced = ["a  b", " a", "a ", "a \n b", "a\n b", "a\n\n  b 12 don't", "x  y", " ", "it 's", "a\t b"]
    for text in [*odd_texts, *spaced, made_up_text(3, 500)]:
        assert count(text) == len(encoding.encode_ordinary(text or "")), repr(text)[:80]


def test_lengths_of_a_whole_table(spark, encoding):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    found = token_lengths(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.n_tokens for r in found} == {i: len(encoding.encode_ordinary(t or "")) for i, t in texts.items()}


def test_histogram_answers_every_limit(spark):
    lengths = [0, 0, 3, 3, 3, 7, 511, 512, 513, 5000, 5000]
    table = length_histogram(spark.createDataFrame([(i, n, "x") for i, n in enumerate([*lengths, None])], LENGTHS)).cache()
    rows = {r.n_tokens: r for r in table.collect()}
    assert {n: r.n_docs for n, r in rows.items()} == Counter(lengths)
    for n, r in rows.items():
        longer = [x for x in lengths if x >= n]
        assert (r.docs_at_least, r.tokens_at_least) == (len(longer), sum(longer))
        assert r.truncated_tokens == sum(min(x, n) for x in lengths)
        assert r.docs_share_upto == pytest.approx(sum(x <= n for x in lengths) / len(lengths))
    assert truncated_total(table, 600) == sum(min(x, 600) for x in lengths)


def test_best_fit_fills_and_shrinks_bins():
    bins, capacity = best_fit([8192, 6000, 2192, 300, 200, 12])
    assert bins[1] == bins[2] and capacity[bins[1]] == 8192
    assert bins[3] == bins[4] == bins[5] and capacity[bins[3]] == 512


def test_packed_pieces_rebuild_every_text(spark):
    lengths = [(i, (i * i * 37) % 3000, "x") for i in range(800)] + [(-1, 50_000, "x"), (-2, None, "x"), (-3, 0, "x"), (None, 5, "x"), (7, 9, "x"), (7, 9, "x")]
    rows = pack(spark.createDataFrame(lengths, LENGTHS)).collect()
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        covered[r.doc_id].append((r.first_token, r.n_tokens))
        sequences[r.sequence_id, r.capacity].append((r.position, r.n_tokens))
    wanted = defaultdict(int)
    for i, n, _ in lengths:
        wanted[i] += (n or 0) + 1
    assert {i: sum(n for _, n in c) for i, c in covered.items()} == wanted
    assert sorted(covered[-1]) == [(8192 * k, min(8192, 50_001 - 8192 * k)) for k in range(7)]
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), pieces in sequences.items():
        end = 0
        for position, n in sorted(pieces):
            assert position == end
            end += n
        assert capacity == min(c for c in CAPACITIES if c >= end)
    assert sum(n for c in covered.values() for _, n in c) >= 0.97 * sum(c for _, c in sequences)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], LENGTHS)
    assert length_histogram(empty).count() == 0 and pack(empty).count() == 0 and truncated_total(length_histogram(empty), 9) == 0
