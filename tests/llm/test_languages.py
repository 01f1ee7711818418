import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.languages import best_paths, document_languages, fit_language_model, identify_languages, sample_languages

# Invented sample sentences.
ENGLISH = "the weather is nice and they should walk with their friends through the old town this morning"
GERMAN = "das wetter ist schön und sie sollten mit ihren freunden heute durch die alte stadt gehen"
RUSSIAN = "погода хорошая и они должны гулять с друзьями по старому городу этим утром"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (RUSSIAN, "ru"), (None, "en"), ("x", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_paths_are_optimal():
    draw = np.random.default_rng(2)
    texts = [draw.normal(size=(n, 3)) for n in (0, 1, 5, 6, 6)]
    value = lambda s, p: sum(s[i, k] for i, k in enumerate(p)) - 0.7 * sum(a != b for a, b in zip(p, p[1:]))
    for scores, path in zip(texts, best_paths(texts, 0.7)):
        best = max(value(scores, p) for p in itertools.product(range(3), repeat=len(scores)))
        assert value(scores, path) == pytest.approx(best)


def test_spans_of_mixed_text(documents, model):
    texts = [f"{ENGLISH}. {GERMAN}!", f"{RUSSIAN} the {RUSSIAN}", None, "", "½ ② 12 -- 3", GERMAN * 500]
    rows = identify_languages(documents(enumerate(texts)), model).orderBy("doc_id").collect()
    assert [(s.lang, s.first_word) for s in rows[0].spans] == [("en", 0), ("de", len(ENGLISH.split()))]
    assert [r.lang for r in rows[1:]] == ["ru", "und", "und", "und", "de"]
    assert [r.score for r in rows[2:5]] == [0, 0, 0] and rows[1].score < 1


def test_rare_languages_are_sampled_whole(spark):
    rows = [(f"text {i}", "en" if i % 100 else "is") for i in range(4000)] + [(None, "en"), ("x", None)]
    found = {r.lang: r["count"] for r in sample_languages(spark.createDataFrame(rows, "text string, lang string"), 200)
             .groupBy("lang").count().collect()}
    assert found["is"] == 40 and 140 < found["en"] < 260


def test_without_labels_or_rows(spark, documents):
    model = fit_language_model(spark.createDataFrame([], "text string, lang string"))
    assert identify_languages(documents([(1, "some words")]), model).first().lang == "und"
    assert identify_languages(documents([]), model).count() == 0


def test_held_out_accuracy(spark, medium):
    truth = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "lang")
    row = document_languages(spark, medium).where("held_out").join(truth, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert row[0] > 0.97
