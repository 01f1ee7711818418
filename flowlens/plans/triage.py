"""What drives the stand-in forest's verdicts: attributions per confusion, and alerts grouped by reason.

Flows are scored and explained in one pass. A task sends on only sums per pair of actual and predicted
class, or one narrow row per alert, so no attribution table is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.explain.trees import PathShap
from flowlens.functions.batches import map_batches, spread
from flowlens.models import standins
from flowlens.operators.clean import attach_families, repair_label, scaled_vector
from flowlens.plans import lab_flows
from flowlens.session import broadcast_if_small
from flowlens.sources.tables import label_map, read_table

BENIGN = 0
# Attributions and confidences are compared to so many decimals, below which they are noise.
DECIMALS = 9


def _explained(spark: SparkSession, root: str):
    """Flows with their actual class (-1 if unknown) and scaled features, and the forest to explain."""
    names = lab_flows.top15(spark, root)
    flows = read_table(spark, root, "cic_flows").select("row_id", "capture", *names, repair_label(F.col("label")).alias("label"))
    x = scaled_vector(attach_families(flows, label_map(spark, root, "cicids")), names, fit_on=flows).select(
        "row_id", "capture", F.coalesce("class_id", F.lit(-1)).alias("actual"), "features")
    return names, spread(x), standins.load_forest(spark, root, names)


def confusion_attributions(x: DataFrame, forest, names: Sequence[str]) -> DataFrame:
    """Mean value and attribution of every feature per pair of actual and predicted class.

    ``x`` has actual (class id) and features. Attributions explain the predicted class. Returns
    actual, predicted, feature, rows, mean_value, mean_attribution and mean_abs_attribution; repeated
    rows count each time and an empty table gives no rows.
    """
    explainer, d = PathShap(forest), len(names)

    def kernel(batch):
        predicted = np.argmax(forest.predict(batch["features"]), axis=1)
        phi = explainer.values(batch["features"])[np.arange(len(predicted)), :, predicted]
        pairs, own = np.unique(np.column_stack([batch["actual"], predicted]), axis=0, return_inverse=True)
        sums = np.zeros((3, len(pairs), d))
        for total, part in zip(sums, (batch["features"], phi, np.abs(phi))):
            np.add.at(total, own.reshape(-1), part)
        return {"actual": np.repeat(pairs[:, 0], d), "predicted": np.repeat(pairs[:, 1], d),
                "feature": np.tile(np.array(names, dtype=object), len(pairs)), "rows": np.repeat(np.bincount(own.reshape(-1)), d),
                "value": sums[0].reshape(-1), "attribution": sums[1].reshape(-1), "size": sums[2].reshape(-1)}

    parts = map_batches(x, kernel, "actual int, predicted int, feature string, rows long, value double, attribution double, "
                        "size double", columns=["actual", "features"])
    mean = lambda c: F.sum(c) / F.sum("rows")
    return parts.groupBy("actual", "predicted", "feature").agg(
        F.sum("rows").alias("rows"), mean("value").alias("mean_value"), mean("attribution").alias("mean_attribution"),
        mean("size").alias("mean_abs_attribution"))


def explained_alerts(x: DataFrame, forest, names: Sequence[str], reasons: int = 3) -> DataFrame:
    """One row per flow that the forest judges an attack, with the features that speak most for it.

    ``x`` has row_id, capture, actual and features. Returns row_id, capture, actual, class_id (the
    prediction), confidence and reason_1, reason_2, ...: the features with the largest positive
    attributions, in the order of ``names`` whatever their size, and null where there are fewer.
    """
    explainer, labels = PathShap(forest), np.array([*names, None], dtype=object)

    def kernel(batch):
        probability = forest.predict(batch["features"])
        alerts = np.flatnonzero(np.argmax(probability, axis=1) != BENIGN)
        found, at = np.argmax(probability[alerts], axis=1), np.arange(len(alerts))
        phi = np.round(explainer.values(batch["features"][alerts])[at, :, found], DECIMALS)
        top = np.argsort(-phi, axis=1, kind="stable")[:, :reasons]
        top = np.sort(np.where(np.take_along_axis(phi, top, 1) > 0, top, len(names)), axis=1)
        return {"row_id": batch["row_id"][alerts], "capture": batch["capture"][alerts], "actual": batch["actual"][alerts],
                "class_id": found, "confidence": probability[alerts, found],
                **{f"reason_{i + 1}": labels[top[:, i]] for i in range(reasons)}}

    columns = "".join(f", reason_{i + 1} string" for i in range(reasons))
    return map_batches(x, kernel, f"row_id long, capture string, actual int, class_id int, confidence double{columns}",
                       columns=["row_id", "capture", "actual", "features"])


def explain_confusions(spark: SparkSession, root: str) -> DataFrame:
    """What drove the forest's right and wrong predictions, per pair of actual and predicted attack family."""
    names, x, forest = _explained(spark, root)
    return confusion_attributions(x.where("actual >= 0"), forest, names)


def triage_attack_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts grouped by predicted family and reasons, so that analysts review groups instead of alerts.

    A group's example is its most confident alert, the one with the smallest row_id among equals.
    """
    names, x, forest = _explained(spark, root)
    keys = ["class_id", "reason_1", "reason_2", "reason_3"]
    best = F.max(F.struct(F.round("confidence", DECIMALS), (-F.col("row_id")).alias("id")))
    groups = explained_alerts(x, forest, names).groupBy(*keys).agg(
        F.count("*").alias("alerts"), F.count_if(F.col("actual") == BENIGN).alias("false_alarms"),
        F.size(F.collect_set("capture")).cast("long").alias("captures"), F.avg("confidence").alias("mean_confidence"),
        (-best["id"]).alias("example_row_id"))
    families = broadcast_if_small(label_map(spark, root, "cicids").select(F.col("class_id").cast("int"), "family").distinct())
    return groups.join(families, "class_id", "left").select(
        *keys, "family", "alerts", "false_alarms", "captures", "mean_confidence", "example_row_id")
