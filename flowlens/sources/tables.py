"""Reading the input tables: flow captures, connection lines, detector verdicts and small dimensions.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Small dimension tables (label map,
feature presets, stand-in models) are de-duplicated on their keys on read, since a delivery may
repeat rows, and their row counts are checked before anything is collected from them.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Upper bound on rows of a dimension table that may be collected to the Spark driver.
MAX_DIMENSION_ROWS = 100_000

# A model is sent whole to every task, so it must fit there beside the task's rows.
MAX_MODEL_BYTES = 512 << 20


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def collect_small(df: DataFrame, max_rows: int = MAX_DIMENSION_ROWS) -> list:
    """Collect a dimension table after checking that it is small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"dimension table has more than {max_rows} rows; refusing to collect it")
    return rows


def collect_model(parts: DataFrame) -> pa.Table:
    """Collect the parts of one model (tree nodes, weights) after checking their size in memory."""
    array = next((f.name for f in parts.schema.fields if isinstance(f.dataType, ArrayType)), None)
    values = F.lit(len(parts.columns)) + (F.size(array) if array else 0)
    size = 8 * (parts.agg(F.sum(values)).first()[0] or 0)
    if size > MAX_MODEL_BYTES:
        raise ValueError(f"the model takes {size} bytes; at most {MAX_MODEL_BYTES} can be sent to every task")
    return parts.toArrow()


def label_map(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Raw label → (family, class_id) for one dataset (cicids, simargl or nslkdd)."""
    return (read_table(spark, root, "label_map")
            .where(F.col("dataset") == dataset)
            .dropDuplicates(["dataset", "raw_label"])
            .select("raw_label", "family", "class_id"))


def preset_features(spark: SparkSession, root: str, dataset: str, preset: str) -> list[str]:
    """Feature names of a named preset in rank order."""
    rows = collect_small(read_table(spark, root, "feature_presets")
                         .where((F.col("dataset") == dataset) & (F.col("preset") == preset))
                         .dropDuplicates(["dataset", "preset", "rank"])
                         .select("rank", "feature"))
    return [r["feature"] for r in sorted(rows, key=lambda r: r["rank"])]


def flow_feature_names(flows: DataFrame) -> list[str]:
    """The numeric features of a lab capture table, in file order (every double column)."""
    return [f.name for f in flows.schema.fields if isinstance(f.dataType, DoubleType)]


def class_names(spark: SparkSession, root: str, dataset: str) -> dict[int, str]:
    """class_id → family name for one dataset."""
    rows = collect_small(label_map(spark, root, dataset).select("class_id", "family").distinct())
    return {r["class_id"]: r["family"] for r in rows}
