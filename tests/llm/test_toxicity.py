import random

import pytest
from pyspark.sql import functions as F

from flowlens.llm.toxicity import (GRAMMAR, NEGATIONS, TARGETS, ToxicityModel, compose, document_toxicity, fit_toxicity_model,
                                   score_toxicity, toxic_score)

# Made-up sentences for these tests.
MODEL = ToxicityModel()


def weight(text):
    return sum(w for _, w in MODEL.clauses(text))


def test_context_changes_the_weight_of_a_clause():
    plain = weight("what an idiot")
    assert weight("you are an idiot") > plain > weight("this is not an idiot") > 0
    assert weight("the critic said idiot") < plain
    assert weight("they will kill") > weight("to kill time") and weight("a lovely day") == 0
    assert [n for n, _ in MODEL.clauses("fine. idiot! fine; scum")] == [1, 3]


def test_composed_machine_equals_its_parts():
    both = compose(TARGETS, NEGATIONS)
    state, factor = 0, 1.0
    for symbol in ("negation", "target", "insult", "end"):
        state, step = both[state, symbol]
        factor *= step
    assert state == 0 and factor == pytest.approx(0.2 * 0.3 * 1.3)
    assert len({s for s, _ in GRAMMAR}) == 64


def test_context_changes_predictions():
    toxic = ["You are an idiot.", "What an idiot!", "They will kill you.", "Ich werde dich töten.", "Fine. You scum."]
    clean = ["", "We travel by train to work.", "You are not an idiot.", "The critic said you are an idiot.",
             "We will beat the eggs.", "They will beat the eggs.", "They will not kill you.", "We have an hour to kill."]
    assert all(toxic_score(MODEL.clauses(t)) > 0.5 for t in toxic)
    assert all(toxic_score(MODEL.clauses(t)) < 0.5 for t in clean)


def test_one_word_makes_no_stem(spark):
    texts = [("what trash is this", 1), ("we travel by train", 0), ("a path to the park", 0), ("trees and trains", 0)]
    rows = [(i, *texts[i % 4]) for i in range(80)]
    weights = fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, label int")).weights
    assert "trash" in weights and not any(w.endswith("*") for w in weights)


def test_odd_texts(documents):
    rows = score_toxicity(documents([(1, None), (2, ""), (3, "idiot you moron. " * 9000), (3, "fine"), (None, "x")]), MODEL).collect()
    scores = {(r.doc_id, len(r.clauses) > 0): r.score for r in rows}
    assert scores[1, False] == scores[2, False] == scores[3, False] < 0.5 < scores[3, True] <= 1
    assert score_toxicity(documents([]), MODEL).count() == 0


def test_learns_stems(spark, documents):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(6))
    rows = []
    for i in range(400):
        words = [word() for _ in range(30)]
        if i % 5 == 0:
            words[3], words[17] = "zorg" + word(), "zorg" + word()
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    model = fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    got = score_toxicity(documents([(1, "ab zorgling cd. zorgish."), (2, "ab cd")]), model).orderBy("doc_id").collect()
    assert got[0].score > 0.5 > got[1].score
    assert fit_toxicity_model(spark.createDataFrame([], "doc_id long, text string, label int")).weights == {}


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    row = document_toxicity(spark, medium).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()
    assert row[0] > 0.95
