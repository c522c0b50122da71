"""Toxicity is learned from document labels: it holds on unseen texts and names the right sentence.

The texts, the harsh words and the labels are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from panelrank.llm.queries import document_toxicity
from panelrank.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity, sentence_features
from tests.conftest import data_dir
from tests.llm.conftest import made_up_text

HARSH = ["grumblewort", "snarlbag", "Snarlbags", "GRUMBLEWORTS"]


def text_of(i: int, toxic: bool) -> tuple[str, str]:
    """A text, and its harsh sentence if it is toxic."""
    r = random.Random(i)
    sentences = [made_up_text(100 * i + k, r.randint(3, 12)).capitalize() for k in range(r.randint(2, 30))]
    place = r.randrange(len(sentences))
    if toxic:
        sentences[place] += " " + r.choice(HARSH) + " na"
    return ". ".join(sentences) + ".", sentences[place]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text_of(i, i % 4 == 0)[0], int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t, _ in rows] + [(None, "a", "x", "x"), (401, None, "x", "x")], "doc_id long, text string, hash string, toxic string")
    labels = spark.createDataFrame([(i, y, "x") for i, _, y in rows] + [(None, 1, "x"), (401, 1, "x"), (402, None, "x")], "doc_id long, toxic int, text string")
    return fit_toxicity_model(docs, labels)


def test_unseen_texts_and_their_sentences(spark, model):
    expected = {i: text_of(i, i % 3 == 0) for i in range(1000, 1200)}
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in expected.items()], "doc_id long, text string, score string")
    rows = score_toxicity(docs, model).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.97
    named = [[expected[r.doc_id][0][s.start : s.end].strip() for s in r.sentences] == [expected[r.doc_id][1] + "."] for r in rows if r.doc_id % 3 == 0]
    assert len(rows) == 200 and np.mean(named) > 0.9


def test_odd_texts_score_between_0_and_1(spark, model, odd_texts):
    long = made_up_text(9, 20_000)
    docs = spark.createDataFrame([(t,) for t in [*odd_texts, long, long + " grumblewort."]], "text string")
    scores = {r.text: r.score for r in score_toxicity(docs, model, keep="text").collect()}
    assert scores[None] == scores[""] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert scores[long] < 0.5 < scores[long + " grumblewort."]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, None)]):
        model = fit_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert score_toxicity(docs, model).first().score < 0.5
    assert score_toxicity(docs.limit(0), ToxicityModel(np.zeros(1 << 20, np.float32))).count() == 0


def test_features_stay_within_words():
    features, owners = sentence_features("Abcd ef. abcd!")
    # In both sentences: "abcd", and "abc" and "abcd" with the gap before them.
    assert sorted(owners.tolist()) == [0, 0, 0, 1, 1, 1] and len(set(features.tolist())) == 3


def test_held_out_documents_of_the_whole_table(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert len(toxic) > 50 and np.mean([(t > c) + 0.5 * (t == c) for t in toxic for c in clean]) > 0.95
    assert np.mean([t >= 0.5 for t in toxic]) > 0.85 and np.mean([c < 0.5 for c in clean]) > 0.99
