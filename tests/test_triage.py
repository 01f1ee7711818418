import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.plans import explanations, lab_flows, triage


def test_confusion_means_equal_those_of_single_attributions(spark, small):
    actual = lab_flows.group_attack_families(spark, small).dropna(subset=["class_id"]).select("row_id", F.col("class_id").alias("actual"))
    want = explanations.tree_shap(spark, small).join(actual, "row_id").groupBy(
        "actual", F.col("class_id").alias("predicted"), "feature").agg(
        F.count("*"), F.avg("value"), F.avg("attribution"), F.avg(F.abs("attribution")))
    want = {tuple(r[:3]): tuple(r[3:]) for r in want.collect()}
    got = {tuple(r[:3]): tuple(r[3:]) for r in triage.explain_confusions(spark, small).collect()}
    assert set(got) == set(want)
    for key, values in got.items():
        assert values == pytest.approx(want[key], abs=1e-12)


def test_alert_groups_equal_those_of_single_attributions(spark, small):
    scores = {r.row_id: r for r in explanations.predict_with_forest(spark, small).where("prediction != 0").collect()}
    found, names = {}, lab_flows.top15(spark, small)
    for r in explanations.tree_shap(spark, small).where("class_id != 0").collect():
        found.setdefault(r.row_id, {})[r.feature] = round(r.attribution, 9)
    groups = {}
    for row_id, own in found.items():
        phi = np.array([own[n] for n in names])
        top = sorted(i for i in sorted(range(len(names)), key=lambda i: (-phi[i], i))[:3] if phi[i] > 0)
        score = scores[row_id]
        key = (score.prediction, *[names[i] for i in top], *[None] * (3 - len(top)))
        groups.setdefault(key, []).append((-round(score.probability[score.prediction], 9), row_id))
    got = {tuple(r[:4]): (r.alerts, r.example_row_id) for r in triage.triage_attack_alerts(spark, small).collect()}
    assert got == {key: (len(rows), min(rows)[1]) for key, rows in groups.items()}
