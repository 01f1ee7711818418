"""Cleaning, label repair, family grouping and column scaling of flow tables.

All functions are column expressions or one aggregate pass; fitted statistics are a single row
collected to the Spark driver and applied as literals, so nothing row-sized leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.session import broadcast_if_small

# Leading/trailing white space, and the separator run after "Web Attack" (anything that is
# neither a letter nor a digit: spaces, dashes, U+FFFD, U+0096, en dash).
_OUTER_SPACE = r"^\s+|\s+$"
_WEB_ATTACK_SEPARATOR = r"^Web Attack[^\p{L}\p{N}]+"


def repair_label(label: Column) -> Column:
    """Trim a raw label and normalise a corrupted web-attack separator to ' - '."""
    trimmed = F.regexp_replace(label, _OUTER_SPACE, "")
    return F.when(trimmed.startswith("Web Attack"),
                  F.regexp_replace(trimmed, _WEB_ATTACK_SEPARATOR, "Web Attack - ")).otherwise(trimmed)


def label_repairs(flows: DataFrame, label: str = "label") -> DataFrame:
    """One row per distinct non-null raw label: its repaired spelling and row count."""
    counts = (flows.where(F.col(label).isNotNull())
              .groupBy(F.col(label).alias("raw_label"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("raw_label", repair_label(F.col("raw_label")).alias("repaired"), "rows")


def attach_families(df: DataFrame, labels: DataFrame, label: str = "label") -> DataFrame:
    """Add ``family`` and ``class_id`` by exact lookup of the (already repaired) label.

    Labels absent from the map pass through as their own family with a null class_id; a null
    label gives null family and class_id.
    """
    lookup = labels.select(F.col("raw_label").alias("_raw"), F.col("family").alias("_family"),
                           F.col("class_id").alias("_class_id"))
    joined = df.join(broadcast_if_small(lookup), F.col(label) == F.col("_raw"), "left")
    return (joined.withColumn("family", F.coalesce(F.col("_family"), F.col(label)))
            .withColumn("class_id", F.col("_class_id").cast("int"))
            .drop("_raw", "_family", "_class_id"))


def finite_or_null(c: Column) -> Column:
    """NaN and ±Infinity become NULL (the only missing value downstream)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def max_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Largest finite value of each column, in one aggregate pass."""
    row = df.agg(*[F.max(finite_or_null(F.col(c).cast("double"))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def scale_by_max_expr(c: Column, maximum: float | None) -> Column:
    """x / abs(max(x)); missing values, and every value of a column whose maximum is 0, become 0."""
    clean = finite_or_null(c.cast("double"))
    if maximum is None or maximum == 0:
        return F.when(clean.isNull(), F.lit(0.0)).otherwise(F.lit(0.0))
    return F.coalesce(clean / F.lit(abs(float(maximum))), F.lit(0.0))


def scale_by_max(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Replace each column by its scaled value, fitted on ``fit_on`` (default: ``df`` itself)."""
    stats = max_stats(fit_on if fit_on is not None else df, cols)
    return df.withColumns({c: scale_by_max_expr(F.col(c), stats[c]) for c in cols})


def scaled_vector(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None,
                  name: str = "features") -> DataFrame:
    """Pack the scaled columns into one ``array<double>`` column, in the given order."""
    stats = max_stats(fit_on if fit_on is not None else df, cols)
    return df.withColumn(name, F.array(*[scale_by_max_expr(F.col(c), stats[c]) for c in cols]))


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Fill missing feature values; labels are never filled."""
    return df.na.fill(value, subset=list(cols))


def population_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standardize_expr(c: Column, mean: float | None, std: float | None) -> Column:
    """(x − mean) / std, or 0 where the deviation is 0 or undefined."""
    if mean is None or std is None or std == 0:
        return F.lit(0.0)
    return (c.cast("double") - F.lit(float(mean))) / F.lit(float(std))


def min_max_expr(c: Column, lo: float | None, hi: float | None) -> Column:
    """(x − min) / (max − min); a constant column maps to 0."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0.0)
    return (c.cast("double") - F.lit(float(lo))) / F.lit(float(hi - lo))
