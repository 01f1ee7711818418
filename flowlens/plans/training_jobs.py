"""Training jobs on the prepared lab flows, and the whole lab-capture benchmark.

Every fit reads the prepared table stored by ``write_prepared_splits`` (train and test split,
label_id, scaled top15 vector), caches the training rows once, saves what it fits under the job
folder and returns the scored test rows.
"""

from __future__ import annotations

import json
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.batches import map_batches, spread
from flowlens.functions.hashing import uniform
from flowlens.models import boosting, margins, networks
from flowlens.models import training as tr
from flowlens.models.neighbours import knn_scores
from flowlens.operators import features as feat
from flowlens.operators import metrics, sampling
from flowlens.operators.clean import scale_by_max
from flowlens.plans import lab_flows
from flowlens.session import job_dir
from flowlens.sources import cic
from flowlens.sources.tables import flow_feature_names, label_map, read_table

CLASSES = 7  # lab families


def _splits(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    prepared = lab_flows.write_prepared_splits(spark, root, out_dir)
    train = spread(prepared.where(F.col("split") == "train").select("row_id", "label_id", "features")).cache()
    test = spread(prepared.where(F.col("split") == "test").select("row_id", "label_id", "features")).cache()
    return train, test


def _write_json(spark: SparkSession, path: str, obj) -> None:
    spark.createDataFrame([(json.dumps(obj),)], "value string").write.mode("errorifexists").text(path)


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """100-tree forest of depth 10 on the prepared train split; scored test rows."""
    out = job_dir(spark, "fit_random_forest")
    train, test = _splits(spark, root, out)
    model = tr.fit_forest(train, CLASSES, trees=100, depth=10)
    model.write().save(f"{out}/model")
    return tr.score_forest(model, test, CLASSES)


def fit_weighted_forest(spark: SparkSession, root: str) -> DataFrame:
    """200-tree class-balanced forest (depth 15, at least 5 rows per leaf)."""
    out = job_dir(spark, "fit_weighted_forest")
    train, test = _splits(spark, root, out)
    weights = sampling.class_weights(train, "label_id").select("label_id", "weight")
    model = tr.fit_forest(train.join(F.broadcast(weights), "label_id"), CLASSES, trees=200, depth=15,
                          min_instances=5, weighted=True)
    model.write().save(f"{out}/model")
    return tr.score_forest(model, test, CLASSES)


def fit_adaboost(spark: SparkSession, root: str, rounds: int = 50, rate: float = 0.5) -> DataFrame:
    """SAMME boosted stumps; each round's weighted error and weight are stored with the ensemble."""
    out = job_dir(spark, "fit_adaboost")
    train, test = _splits(spark, root, out)
    model = boosting.fit_stumps(train, CLASSES, len(lab_flows.top15(spark, root)), rounds, rate)
    spark.createDataFrame([(int(m), float(e), float(a)) for m, e, a in model.history], "round int, weighted_error double, alpha double").write.parquet(f"{out}/rounds")
    _write_json(spark, f"{out}/ensemble", model.to_dict())
    return tr.score_numpy(model, test)


def fit_boosted_trees(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees for all classes together: 100 rounds, rate 0.1, at most 31 leaves."""
    out = job_dir(spark, "fit_boosted_trees")
    train, test = _splits(spark, root, out)
    model = boosting.fit_boosted(train, CLASSES, len(lab_flows.top15(spark, root)))
    _write_json(spark, f"{out}/ensemble", model.to_dict())
    return tr.score_numpy(model, test)


def knn_classify(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Majority vote of the k nearest training flows (exact Euclidean distance)."""
    out = job_dir(spark, "knn_classify")
    train, test = _splits(spark, root, out)
    return knn_scores(train, test, CLASSES, k)


def fit_linear_svm(spark: SparkSession, root: str) -> DataFrame:
    """One hinge-loss linear classifier per family; per-class margins of test rows."""
    out = job_dir(spark, "fit_linear_svm")
    train, test = _splits(spark, root, out)
    model = margins.fit_margins(train, CLASSES)
    _write_json(spark, f"{out}/model", model.to_dict())
    return margins.score_margins(model, test)


def fit_rbf_svm(spark: SparkSession, root: str) -> DataFrame:
    """Random Fourier features (100, gamma 1), then per-class hinge loss for 20 iterations."""
    out = job_dir(spark, "fit_rbf_svm")
    train, test = _splits(spark, root, out)
    model = rbf_svm(train, len(lab_flows.top15(spark, root)), CLASSES)
    _write_json(spark, f"{out}/model", model.to_dict())
    return margins.score_margins(model, test)


def rbf_svm(train: DataFrame, dim: int, classes: int, folds: int = 0) -> margins.MarginModel:
    """Hinge-loss classifiers on 100 random features; with ``folds``, calibrated on left-out rows."""
    if folds:
        train = train.withColumn("fold", F.floor(uniform("row_id", "calibration", 0) * folds).cast("int"))
    feature_map = margins.FourierFeatures(*feat.rff_parameters(dim, 100, 1.0, 0))
    return margins.fit_margins(train, classes, iterations=20, feature_map=feature_map, folds=folds)


def calibrate_margins(spark: SparkSession, root: str) -> DataFrame:
    """Class probabilities from the random-feature SVM's margins by out-of-fold sigmoid fits."""
    out = job_dir(spark, "calibrate_margins")
    train, test = _splits(spark, root, out)
    model = rbf_svm(train, len(lab_flows.top15(spark, root)), CLASSES, folds=3)
    _write_json(spark, f"{out}/model", model.to_dict())
    return tr.score_numpy(model, test)


# Hidden layer widths follow from the number of inputs d.
NETWORK_PRESETS = {
    "lab_dnn": {"hidden": lambda d: [d + 1, d + 1], "activation": "linear", "dropout": 0.0, "epochs": 5, "batch": 1024, "rate": 1e-2},
    "sensor_dnn": {"hidden": lambda d: [d + 1], "activation": "relu", "dropout": 0.1, "epochs": 5, "batch": 1024, "rate": 1e-2},
    "mlp": {"hidden": lambda d: [100], "activation": "relu", "dropout": 0.0, "epochs": 200, "batch": 200, "rate": 1e-3},
    "framework_dnn": {"hidden": lambda d: [128, 64], "activation": "relu", "dropout": 0.0, "epochs": 50, "batch": 32, "rate": 1e-3},
}


def train_network(train: DataFrame, test: DataFrame | None, dim: int, preset: str, classes: int = CLASSES):
    """Train a preset on all of ``train``; returns the network and the figures of every epoch."""
    cfg = NETWORK_PRESETS[preset]
    return networks.fit_network(train, test, [dim, *cfg["hidden"](dim), classes], cfg["activation"], cfg["dropout"],
                                cfg["epochs"], cfg["batch"], cfg["rate"])


def save_network(spark: SparkSession, path: str, net: networks.Network) -> None:
    _write_json(spark, path, [[w.tolist(), b.tolist()] for w, b in net.params])


def fit_dense_network(spark: SparkSession, root: str) -> DataFrame:
    """Two linear hidden layers of 16 and a softmax output, Adam for 5 epochs, batches of 1024,
    with the loss on training and held-out rows recorded for each epoch."""
    out = job_dir(spark, "fit_dense_network")
    train, test = _splits(spark, root, out)
    roles = sampling.validation_holdout(train.select("row_id")).select("row_id", "role")
    fit_rows, held = (train.join(roles.where(F.col("role") == role), "row_id").drop("role") for role in ("fit", "validation"))
    net, history = train_network(fit_rows, held, len(lab_flows.top15(spark, root)), "lab_dnn")
    spark.createDataFrame([h[:3] for h in history], "epoch int, train_loss double, validation_loss double").write.parquet(f"{out}/losses")
    save_network(spark, f"{out}/weights", net)
    return tr.score_numpy(net, test)


def fit_per_class(spark: SparkSession, root: str) -> DataFrame:
    """One binary 100-tree forest per family; stacked positive-class scores (not normalised)."""
    out = job_dir(spark, "fit_per_class")
    train, test = _splits(spark, root, out)
    models = tr.fit_per_class_forests(train, CLASSES)
    for c, m in enumerate(models):
        if m is not None:
            m.write().save(f"{out}/class_{c}")
    return tr.stacked_scores(models, test)


# ---------------------------------------------------------------- whole benchmarks

def detection_report(scored: DataFrame, names: dict[int, str], classes: int = CLASSES) -> DataFrame:
    """Per-class and pooled detection metrics of scored test rows (row_id, label_id,
    probability, prediction), with one-vs-rest ROC areas; the pooled row has null class_id."""
    eff = scored.select(F.lit("model").alias("detector"), "row_id", F.col("label_id").alias("actual"),
                        "prediction", "probability").withColumnRenamed("prediction", "predicted").cache()
    outc = metrics.outcomes(metrics.confusion(eff)).cache()
    per = metrics.class_metrics(outc)
    areas = metrics.roc_areas(metrics.roc_points(metrics.score_counts(eff, classes)))
    per_class = outc.join(per, ["detector", "class_id"]).join(areas, ["detector", "class_id"], "left")
    lookup = F.create_map(*[x for c, n in sorted(names.items()) for x in (F.lit(c), F.lit(n))])
    cols = ["tp", "fp", "fn", "tn", "accuracy", "precision", "recall", "f1", "balanced_accuracy", "mcc", "auc"]
    rows = per_class.select(F.col("class_id").cast("int"), F.element_at(lookup, F.col("class_id")).alias("family"),
                            *cols)
    pooled = metrics.pooled(outc, eff)
    sums = outc.groupBy("detector").agg(*[F.sum(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")])
    mean_auc = per_class.groupBy("detector").agg(F.avg("auc").alias("auc"))
    pooled_row = sums.join(pooled, "detector").join(mean_auc, "detector").select(
        F.lit(None).cast("int").alias("class_id"), F.lit(None).cast("string").alias("family"), *cols)
    return rows.unionByName(pooled_row)


def all_feature_splits(spark: SparkSession, root: str, out: str) -> tuple[DataFrame, DataFrame, list[str]]:
    """Cached train and test rows with all scaled features, and the features' names.

    Rows without a label are set aside, copies collapse to one row, and 70% are for training. What
    is set aside and the prepared rows are stored under ``out``.
    """
    flows = read_table(spark, root, "cic_flows")
    kept, quarantined = cic.ingest_flows(flows, label_map(spark, root, "cicids"))
    quarantined.write.parquet(f"{out}/set_aside")
    features = flow_feature_names(flows)
    known = kept.where(F.col("class_id").isNotNull())
    scaled = scale_by_max(known, features, fit_on=kept)
    dedup = lab_flows.collapse_copies(scaled, [*features, "family"], ["class_id"])
    prepared = sampling.bernoulli_split(dedup, p=0.7, seed=42).select(
        "row_id", "split", F.col("class_id").alias("label_id"), F.array(*features).alias("features"))
    prepared.write.partitionBy("split").parquet(f"{out}/prepared")
    stored = spark.read.parquet(f"{out}/prepared")
    train, test = (spread(stored.where(F.col("split") == part).select("row_id", "label_id", "features")).cache()
                   for part in ("train", "test"))
    return train, test, features


def cic_forest_benchmark(spark: SparkSession, root: str, trees: int = 100, depth: int = 10) -> DataFrame:
    """Whole lab job: set aside unlabeled rows, group families, scale all features by their
    maximum, collapse duplicates, split 70/30, train a forest and report detection metrics."""
    out = job_dir(spark, "cic_forest_benchmark")
    families = label_map(spark, root, "cicids").select("class_id", "family").distinct()
    names = {r["class_id"]: r["family"] for r in families.collect()}
    train, test, _ = all_feature_splits(spark, root, out)
    started = time.time()
    model = tr.fit_forest(train, CLASSES, trees=trees, depth=depth)
    fit_seconds = time.time() - started
    model.write().save(f"{out}/model")
    started = time.time()
    scored = tr.score_forest(model, test, CLASSES).cache()
    scored.count()
    predict_seconds = time.time() - started
    spark.createDataFrame([(fit_seconds, predict_seconds)], "fit_seconds double, predict_seconds double").write.parquet(
        f"{out}/timings")
    return detection_report(scored, names)


def cross_validate(spark: SparkSession, root: str, folds: int = 10, repeats: int = 3) -> DataFrame:
    """Accuracy of boosted trees (as in ``fit_boosted_trees``) on each fold of each repeat of the
    class-balanced folds, trained on the other folds of that repeat; all prepared rows are used.
    The models of all folds grow together, so each tree level is one pass over the rows."""
    out = job_dir(spark, "cross_validate")
    prepared = lab_flows.write_prepared_splits(spark, root, out).select("row_id", "label_id", "features")
    assigned = sampling.stratified_folds(prepared.select("row_id", F.col("label_id").alias("class_id")),
                                         folds=folds, repeats=repeats)
    held = assigned.groupBy("row_id").agg(
        F.sort_array(F.collect_list((F.col("repeat") * folds + F.col("fold")).cast("int"))).alias("held"))
    prepared.join(held, "row_id").write.parquet(f"{out}/folds")
    rows = spread(spark.read.parquet(f"{out}/folds")).cache()
    models = boosting.fit_boosted_folds(rows, CLASSES, len(lab_flows.top15(spark, root)), folds * repeats)

    def score_held(batch):
        held, labels = batch["held"].astype(int), batch["label_id"]
        hit = np.zeros(held.shape, bool)
        for fit in np.unique(held):
            row, place = np.nonzero(held == fit)
            hit[row, place] = models[fit].predict(batch["features"][row]).argmax(axis=1) == labels[row]
        return {"fit": held.ravel(), "hit": hit.ravel()}

    scored = map_batches(rows, score_held, "fit int, hit boolean", columns=["label_id", "held", "features"])
    table = scored.groupBy("fit").agg(F.count(F.lit(1)).alias("test_rows"),
                                      F.avg(F.col("hit").cast("double")).alias("accuracy"))
    table.select(F.floor(F.col("fit") / folds).cast("int").alias("repeat"), (F.col("fit") % folds).alias("fold"),
                 "test_rows", "accuracy").write.parquet(f"{out}/accuracy")
    rows.unpersist()
    return spark.read.parquet(f"{out}/accuracy")
