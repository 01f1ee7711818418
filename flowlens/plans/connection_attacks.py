"""Naming the attack class of connection records with one detector per class."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.models import training as tr
from flowlens.plans import kdd
from flowlens.session import job_dir
from flowlens.sources.tables import collect_small, label_map


def name_connection_attacks(spark: SparkSession, root: str, trees: int = 100, depth: int = 10) -> DataFrame:
    """Train a forest per class against the rest, and score every valid test record with all of them.

    Test records have exactly the training columns: an indicator that only training knows is 0, and a
    value that only the test file holds has no column. Records whose label is outside the taxonomy
    are scored too. The detectors are saved with their column order.
    """
    out = job_dir(spark, "name_connection_attacks")
    families = {r.class_id: r.family for r in collect_small(label_map(spark, root, "nslkdd").select("class_id", "family").distinct())}
    classes = max(families) + 1
    rows = kdd.prepared_features(spark, root, unnamed=True).select(
        F.col("line_id").alias("row_id"), F.col("class_id").alias("label_id"), "split", "features").cache()
    train, test = (rows.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    models = tr.fit_per_class_forests(train.dropna(), classes, trees, depth)
    for c, model in enumerate(models):
        if model is not None:
            model.write().save(f"{out}/class_{c}")
    columns = [(json.dumps(kdd.feature_names(spark, root)),)]
    spark.createDataFrame(columns, "value string").write.text(f"{out}/columns")
    names = F.array(*[F.lit(families.get(c)) for c in range(classes)])
    scored = tr.stacked_scores(models, test)
    scores = [F.col("scores")[c].alias(families[c].lower()) for c in sorted(families)]
    return scored.select(F.col("row_id").alias("line_id"), F.get(names, F.col("label_id")).alias("actual_class"),
                         F.get(names, F.col("prediction")).alias("predicted_class"), *scores)
