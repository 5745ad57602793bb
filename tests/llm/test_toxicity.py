"""Toxic words and documents on made-up texts with made-up insults."""

import random

import numpy as np
import pytest

from cardlake.llm import quality, toxicity

SCHEMA = "doc_id long, text string, toxic_score string"
INSULTS = ["zgrumf", "brakkol", "snorvit", "klempig"]


def sentence(rng, insult=None):
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 7))) for _ in range(12)]
    if insult:
        words[rng.randrange(12)] = insult
    return " ".join(words).capitalize()


@pytest.fixture(scope="module")
def learned(spark):
    """A model, its documents and their labels; a fifth word only ever occurs with new endings."""
    rng, rows, labels = random.Random(3), [], []
    for i in range(500):
        toxic = int(rng.random() < 0.3)
        bad = [rng.choice([*INSULTS, "tralluk" + rng.choice("abcdefgh") + rng.choice("uvwxyz")]) for _ in range(3)] if toxic else [None] * 3
        rows.append((i, ". ".join(sentence(rng, word) for word in [*bad, None, None]), "x"))
        labels.append((i, toxic))
    docs = spark.createDataFrame(rows, SCHEMA)
    return toxicity.fit_toxicity(docs, spark.createDataFrame(labels + [(900, None)], "doc_id long, toxic int")), docs, dict(labels)


def test_held_out_documents(learned):
    model, docs, labels = learned
    got = toxicity.score_toxicity(docs, model).where(toxicity.held_out()).collect()
    assert len(got) > 60 and np.mean([(r.toxic_score >= toxicity.TOXIC) == labels[r.doc_id] for r in got]) > 0.95


def test_places_of_toxic_words(learned, spark):
    model = learned[0]
    text = "Éa lé “Zgrumf”! On ro li tralLUKzz la ne. Is no"
    rows = [(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "la ne no", "x"), (5, "😀 brakkol " + "la ne, " * 200_000 + "snorvit", "x"), (6, text, "x")]
    got = {r.doc_id: r for r in toxicity.score_toxicity(spark.createDataFrame(rows, SCHEMA), model).collect()}
    assert [text[s.start:s.end] for s in got[1].toxic_spans] == ["Zgrumf", "tralLUKzz"] and got[1].toxic_spans == got[6].toxic_spans
    assert [(s.start, s.end) for s in got[5].toxic_spans] == [(2, 9), (1_400_010, 1_400_017)]
    assert got[1].toxic_score > 0.5 > got[2].toxic_score == got[3].toxic_score == got[4].toxic_score
    assert toxicity.score_toxicity(spark.createDataFrame([], SCHEMA), model).count() == 0


@pytest.mark.parametrize("label, good, toxic", [(0, 0, 0), (1, 1, 1), (None, 1, 0)])
def test_without_both_kinds_all_score_alike(spark, label, good, toxic):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "x")], SCHEMA)
    labels = spark.createDataFrame([(1, label, label)], "doc_id long, toxic int, quality int")
    rated = quality.score_quality(toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)), quality.fit_quality(docs, labels))
    assert [(round(r.toxic_score, 9), round(r.quality_score, 9), r.toxic_spans) for r in rated.collect()] == [(toxic, good, [])] * 2


def test_a_word_is_no_evidence_about_its_own_document():
    words = toxicity.letter_words(["zgrumf"])
    keys = np.sort(toxicity.word_keys(words)[0][:1])
    known = toxicity.Evidence(keys, np.array([6]), np.array([0]), 1.0)
    assert known.levels(words)[0] > 0 == known.levels(words, np.array([1]))[0]


@pytest.mark.parametrize("texts", [["hello world"], [""], ["\n"], ["a"] * 3, ["one\ntwo", "", "x " * 600_000]])
def test_quality_features_do_not_depend_on_the_other_texts(texts):
    together, alone = quality.line_features(texts), [quality.line_features([text]) for text in texts]
    assert np.allclose(together.x, np.vstack([lines.x for lines in alone])) and len(together.first) == len(texts) + 1
    assert np.diff(together.first).tolist() == [len(lines.x) for lines in alone]
