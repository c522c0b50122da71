"""Benchmark items are found like a full comparison finds them, and the pipeline's stages do what they say."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from panelrank.llm.decontaminate import find_benchmark_items, shingles, words_of
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text, made_up_words

DOCS = "doc_id long, text string, lang string, hits string, doc string"


def found_pairs(found):
    return {(r.doc_id, h.item_id) for r in found.collect() for h in r.hits}


def test_equal_to_comparing_every_pair(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    wanted = {r.item_id: shingles(words_of(r.text), 5) for r in items.collect()}
    expected = set()
    for r in docs.collect():
        runs = shingles(words_of(r.text), 5)
        expected |= {(r.doc_id, i) for i, w in wanted.items() if w and len(w & runs) >= 0.8 * len(w)}
    assert expected and found_pairs(find_benchmark_items(docs, items)) == expected


def test_questions_and_answers_must_both_be_there(spark):
    question, answer, other = made_up_text(11, 30), made_up_text(12, 12), made_up_words(13, 500)
    changed = question.split()
    changed[0] = "changed"
    texts = [f"{question} {answer}", question, f"{' '.join(other)} {' '.join(changed)}. {answer.upper()}! {' '.join(other)}", " ".join(other), None, ""]
    docs = spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS)
    items = spark.createDataFrame([(1, question, answer), (2, None, None), (3, "", "")], "item_id long, text string, answer string")
    assert found_pairs(find_benchmark_items(docs, items, answer_col="answer")) == {(0, 1), (2, 1)}
    assert found_pairs(find_benchmark_items(docs, items.limit(0))) == set()
    assert find_benchmark_items(docs.limit(0), items).count() == 0


def test_stages(spark, tmp_path):
    """Each stage drops exactly what it is for, and keeps all columns."""
    leak, near, clean = made_up_text(21, 40), made_up_words(22, 600), [made_up_text(s, 150) for s in range(30, 50)]
    texts = {
        1: clean[0], 2: clean[0].upper(), 3: "123 !!", 4: None, 5: f"{clean[1]} {leak} {clean[2]}",
        6: " ".join(near), 7: " ".join([*near[:300], "changed", *near[301:]]), **{100 + i: t for i, t in enumerate(clean[3:])},
    }
    docs = spark.createDataFrame([(i, t, "x" if i > 100 else None, "h", "d") for i, t in texts.items()] + [(1, texts[1], None, "h", "d")], DOCS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = docs
    for (_, stage), gone in zip(corpus_pipeline.STAGES, ([3, 4], [1, 1], [7], [5])):
        before, left = Counter(r.doc_id for r in left.collect()), stage(spark, left, str(tmp_path)).cache()
        assert left.columns == docs.columns
        assert before - Counter(r.doc_id for r in left.collect()) == Counter(gone)
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == {2, 6, *range(100, 100 + len(clean) - 3)}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0
