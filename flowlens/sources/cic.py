"""Lab capture flows: ingest, family grouping, model inputs and the stored prepared splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.operators.clean import attach_families, finite_or_null, repair_label, scaled_vector
from flowlens.sources.tables import flow_feature_names


def group_families(flows: DataFrame, labels: DataFrame) -> DataFrame:
    """row_id, repaired label, family and class_id for every flow (null labels stay null)."""
    repaired = flows.select("row_id", repair_label(F.col("label")).alias("label"))
    return attach_families(repaired, labels)


def ingest_flows(flows: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean a capture table: non-finite features become null and labels are repaired.

    Returns (kept, quarantined): rows with a null label are set aside, never dropped silently.
    """
    features = flow_feature_names(flows)
    cleaned = flows.select(
        "row_id", "capture",
        *[finite_or_null(F.col(c)).alias(c) for c in features],
        repair_label(F.col("label")).alias("label"))
    kept = attach_families(cleaned.where(F.col("label").isNotNull()), labels)
    quarantined = flows.where(F.col("label").isNull()).select(
        "row_id", "capture", F.lit("null label").alias("reason"))
    return kept, quarantined


def model_inputs(flows: DataFrame, features: Sequence[str], fit_on: DataFrame | None = None,
                 name: str = "features") -> DataFrame:
    """row_id and the scaled model input vector x (each feature divided by abs of its maximum over
    ``fit_on``, default the whole table; missing values and zero-maximum columns give 0)."""
    return scaled_vector(flows.select("row_id", *features), features,
                         fit_on=(fit_on if fit_on is not None else flows).select(*features),
                         name=name).select("row_id", name)


def prepared_rows(flows: DataFrame, labels: DataFrame, features: Sequence[str],
                  p_train: float = 0.7, seed: int = 42) -> DataFrame:
    """Prepared table: row_id, split, repaired label, label_id and the scaled vector x.

    Rows are the ingested flows with a known class; scaling is fitted on the whole capture table.
    """
    from flowlens.operators.sampling import bernoulli_split

    kept, _ = ingest_flows(flows, labels)
    x = model_inputs(flows, features)
    rows = (kept.where(F.col("class_id").isNotNull())
            .select("row_id", "label", F.col("class_id").alias("label_id"))
            .join(x, "row_id"))
    return bernoulli_split(rows, p=p_train, seed=seed).select("row_id", "split", "label", "label_id", "features")


def write_splits(prepared: DataFrame, path: str) -> None:
    """Store prepared rows as Parquet partitioned by split."""
    prepared.write.mode("errorifexists").partitionBy("split").parquet(path)


def read_splits(spark, path: str) -> DataFrame:
    """Reload prepared rows written by :func:`write_splits` (split as a string column)."""
    df = spark.read.option("basePath", path).parquet(path)
    return df.select("row_id", F.col("split").cast("string"), "label", F.col("label_id").cast("int"), "features")
