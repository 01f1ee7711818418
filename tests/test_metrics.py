from pyspark.sql import functions as F

from flowlens.operators import metrics


def _worked(spark):
    # rows A=[5,0,1], B=[2,0,1], C=[0,0,3] of a confusion matrix; class B is never predicted
    pairs = [(0, 0, 5), (0, 2, 1), (1, 0, 2), (1, 2, 1), (2, 2, 3)]
    rows, rid = [], 0
    for a, p, n in pairs:
        for _ in range(n):
            probs = [0.0, 0.0, 0.0]
            probs[p] = 1.0
            rows.append(("d", rid, rid, probs, a, p))
            rid += 1
    return spark.createDataFrame(rows, "detector string, row_id long, verdict_id long, probability array<double>, actual int, predicted int")


def test_confusion_and_outcomes_worked_case(spark):
    eff = _worked(spark)
    conf = metrics.confusion(eff)
    assert conf.count() == 9
    out = {r["class_id"]: (r["tp"], r["fp"], r["fn"], r["tn"]) for r in metrics.outcomes(conf).collect()}
    assert out == {0: (5, 2, 1, 4), 1: (0, 0, 3, 9), 2: (3, 2, 0, 7)}
    prec = {r["class_id"]: r["precision"] for r in metrics.class_metrics(metrics.outcomes(conf)).collect()}
    assert abs(prec[0] - 5 / 7) < 1e-12 and prec[1] is None and abs(prec[2] - 3 / 5) < 1e-12


def test_pooled_worked_case(spark):
    eff = _worked(spark)
    row = metrics.pooled(metrics.outcomes(metrics.confusion(eff)), eff).first()
    assert abs(row["accuracy"] - 7 / 9) < 1e-12
    assert abs(row["precision"] - 2 / 3) < 1e-12 and abs(row["recall"] - 2 / 3) < 1e-12
    assert abs(row["f1"] - 2 / 3) < 1e-12
    assert abs(row["balanced_accuracy"] - 0.75) < 1e-12 and abs(row["mcc"] - 0.5) < 1e-12


def test_report_weighted_recall_is_accuracy(spark):
    rep = {(r["row"], r["class_id"]): r for r in metrics.report(metrics.outcomes(metrics.confusion(_worked(spark)))).collect()}
    assert abs(rep[("weighted avg", None)]["recall"] - rep[("accuracy", None)]["recall"]) < 1e-12


def test_roc_area_worked_case(spark):
    # y = 1, 0, 1, 0 with scores 0.9, 0.5, 0.5, 0.1 for class 1 of a two-class detector
    rows = [("d", 0, 0, [0.1, 0.9], 1, 1), ("d", 1, 1, [0.5, 0.5], 0, 0), ("d", 2, 2, [0.5, 0.5], 1, 0),
            ("d", 3, 3, [0.9, 0.1], 0, 0)]
    eff = spark.createDataFrame(rows, "detector string, row_id long, verdict_id long, probability array<double>, actual int, predicted int")
    areas = {r["class_id"]: r["auc"] for r in metrics.roc_areas(metrics.roc_points(metrics.score_counts(eff, 2))).collect()}
    assert abs(areas[1] - 0.875) < 1e-12
    pts = metrics.roc_points(metrics.score_counts(eff, 2)).where(F.col("class_id") == 1).orderBy("threshold").first()
    assert pts["fpr"] == 1.0 and pts["tpr"] == 1.0


def test_argmax_first(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0],), ([0.0, 1.0, 1.0],)], "p array<double>")
    assert [r[0] for r in df.select(metrics.argmax_first(F.col("p"))).collect()] == [0, 1]
