"""Small table operations used between preparation steps: picking columns by type, aligning a
table to a training layout, decoding class ids, pivoting per-class scores, unions and row joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from flowlens.session import broadcast_if_small


def select_by_type(df: DataFrame, kind: str) -> list[str]:
    """Names of the 'numeric' or 'categorical' (text) columns, in table order."""
    wanted = NumericType if kind == "numeric" else StringType
    return [f.name for f in df.schema.fields if isinstance(f.dataType, wanted)]


def align_schema(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns, then ``columns`` in the given (training) order; a column the table lacks,
    such as an indicator of a category never seen here, is added as 0."""
    present = set(df.columns)
    return df.select(*keep, *[F.col(c) if c in present else F.lit(0.0).alias(c) for c in columns])


def decode_labels(df: DataFrame, dictionary: DataFrame, code: str = "prediction", name: str = "predicted_label",
                  dict_code: str = "class_id", dict_name: str = "family") -> DataFrame:
    """Class ids back to names through one model's dictionary (a small, size-checked lookup)."""
    lookup = dictionary.select(F.col(dict_code).alias("_code"), F.col(dict_name).alias(name)).dropDuplicates(["_code"])
    return df.join(broadcast_if_small(lookup), F.col(code) == F.col("_code"), "left").drop("_code")


def merge_class_scores(scores: DataFrame, classes: Sequence[int], value: str = "score") -> DataFrame:
    """One row per feature with one column per class (long (feature, class_id, value) input)."""
    return scores.groupBy("feature").pivot("class_id", list(classes)).agg(F.first(value))


def union_captures(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from a capture are null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def attach_columns(df: DataFrame, other: DataFrame, key: str = "row_id") -> DataFrame:
    """Left join of derived columns on the row key (never by position)."""
    return df.join(other, key, "left")
