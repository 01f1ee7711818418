import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.line_quality import document_quality, fit_line_model, keep_good_documents, marginals

# Made-up texts for these tests.
GOOD = "The harbour was quiet in the morning.\nBoats came in with the tide, and people bought fish.\nLater it rained."
BAD = "BUY NOW!! $$$ CHEAP!! %%% SALE!!\nclick click click click click ### ||| $$$\n$$$ WIN!! WIN!! ***"


@pytest.fixture(scope="module")
def model():
    return fit_line_model([GOOD, BAD, GOOD + "\nBye.", "A plain start of the page.\n" + BAD] * 10, np.array([1, 0, 1, 0] * 10))


def test_marginals_match_enumeration():
    draw = np.random.default_rng(3)
    rows, scores, links = np.array([0, 1, 1, 1, 3, 3]), draw.normal(size=6), draw.normal(size=(2, 2))
    got, pairs = marginals(scores, rows, links)
    want_pairs = np.zeros((2, 2))
    for row in (0, 1, 3):
        own = scores[rows == row]
        paths = list(itertools.product((0, 1), repeat=len(own)))
        w = np.exp([sum(own * np.array(p)) + sum(links[a, b] for a, b in zip(p, p[1:])) for p in paths])
        assert got[rows == row] == pytest.approx((w / w.sum()) @ np.array(paths))
        for p, v in zip(paths, w / w.sum()):
            for a, b in zip(p, p[1:]):
                want_pairs[a, b] += v
    assert pairs == pytest.approx(want_pairs)


def test_only_rejected_documents_go(documents, model):
    docs = documents([(1, GOOD), (2, BAD), (3, None), (4, ""), (5, GOOD * 3000), (5, GOOD * 3000), (None, GOOD)])
    out = keep_good_documents(docs, model)
    assert out.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text == GOOD) for r in out.collect()) == [(0, True), (1, True), (5, False), (5, False)]
    assert keep_good_documents(documents([]), model).count() == 0


def test_held_out_accuracy(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    row = document_quality(spark, medium).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()
    assert row[0] > 0.95
