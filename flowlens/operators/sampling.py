"""Shuffling, sampling, splitting, folds and class balancing, all reproducible from row keys.

Every random choice is a hash draw of the row key (see ``flowlens.functions.hashing``), so results
do not depend on partitioning, and adding rows never moves existing ones. Exact-count operations
(exact sample sizes, exact splits, positional slices, folds) use the bucketed ranking helper, so no
window ever runs over a whole table or a whole dominant class in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import uniform, uniform_from
from flowlens.functions.ranking import positions
from flowlens.session import broadcast_if_small
from flowlens.sources.tables import collect_small


def shuffle_positions(df: DataFrame, seed: int = 0, key: str = "row_id", purpose: str = "shuffle",
                      name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based rank of the draw u(key, purpose, seed), ties by key."""
    drawn = df.withColumn("_u", uniform(key, purpose, seed))
    return positions(drawn, "_u", key, name=name).drop("_u")


def sample_exact(df: DataFrame, fraction: float, seed: int = 0, key: str = "row_id",
                 purpose: str = "sample", by: list[str] | None = None) -> DataFrame:
    """Rows with the smallest draws: floor(fraction·n + 0.5) of them, per ``by`` group if given."""
    by = by or []
    drawn = df.withColumn("_u", uniform(key, purpose, seed))
    ranked = positions(drawn, "_u", key, by=by, name="_pos")
    if by:
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        ranked = ranked.join(broadcast_if_small(sizes), on=by, how="inner")
    else:
        ranked = ranked.withColumn("_n", F.lit(df.count()))
    keep = F.col("_pos") <= F.floor(F.lit(fraction) * F.col("_n") + F.lit(0.5))
    return ranked.where(keep).select(*df.columns)


def bernoulli_split(df: DataFrame, p: float = 0.7, seed: int = 42, key: str = "row_id",
                    purpose: str = "split") -> DataFrame:
    """Add ``split``: 'train' when u(key, purpose, seed) ≤ p, else 'test'."""
    return df.withColumn("split", F.when(uniform(key, purpose, seed) <= F.lit(p), F.lit("train"))
                         .otherwise(F.lit("test")))


def exact_split(df: DataFrame, p: float = 0.8, seed: int = 0, key: str = "row_id",
                purpose: str = "exact_split") -> DataFrame:
    """Add ``split``: exactly floor(p·n) rows with the smallest draws are 'train'."""
    n = df.count()
    drawn = df.withColumn("_u", uniform(key, purpose, seed))
    ranked = positions(drawn, "_u", key, name="_pos")
    return (ranked.withColumn("split", F.when(F.col("_pos") <= F.lit(math.floor(p * n)), F.lit("train"))
                              .otherwise(F.lit("test"))).drop("_u", "_pos"))


def validation_holdout(train: DataFrame, holdout: float = 0.2, seed: int = 0, key: str = "row_id") -> DataFrame:
    """Add ``role``: the last ``holdout`` share of rows in shuffled order become 'validation'."""
    m = train.count()
    fit_rows = math.floor((1.0 - holdout) * m)
    ranked = shuffle_positions(train, seed=seed, key=key, name="_pos")
    return ranked.withColumn("role", F.when(F.col("_pos") <= F.lit(fit_rows), F.lit("fit"))
                             .otherwise(F.lit("validation"))).drop("_pos")


def slice_positions(ranked: DataFrame, start: int, end: int, position: str = "position") -> DataFrame:
    """Rows whose 0-based position lies in [start, end)."""
    return ranked.where((F.col(position) > F.lit(start)) & (F.col(position) <= F.lit(end)))


def background_sample(df: DataFrame, size: int = 20, seed: int = 0, key: str = "row_id",
                      purpose: str = "background") -> DataFrame:
    """The ``size`` rows with the smallest draws (a top-k, so no full sort is needed)."""
    return (df.withColumn("_u", uniform(key, purpose, seed))
            .orderBy(F.col("_u"), F.col(key)).limit(size).drop("_u"))


def class_weights(df: DataFrame, label: str = "class_id") -> DataFrame:
    """Balanced weight n / (K · n_class) for every class present."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = Window.partitionBy()
    return counts.select(
        F.col(label), F.col("rows"),
        (F.sum("rows").over(totals) / (F.count(F.lit(1)).over(totals) * F.col("rows"))).alias("weight"))


def stratified_folds(df: DataFrame, folds: int = 10, repeats: int = 3, seed: int = 0,
                     label: str = "class_id", key: str = "row_id") -> DataFrame:
    """Per repeat and class, rows in draw order get fold i mod ``folds`` (0-based position i)."""
    exploded = df.select(key, label, F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("repeat"))
    drawn = exploded.withColumn("_u", uniform_from(key, F.concat(F.lit("fold:"), F.col("repeat")), seed))
    ranked = positions(drawn, "_u", key, by=["repeat", label], name="_pos")
    return ranked.select(F.col("repeat").cast("int"), key, F.col(label),
                         ((F.col("_pos") - 1) % folds).cast("int").alias("fold"))


def _extra_copies(df: DataFrame, extra: dict, sizes: dict, label: str, key: str, seed: int,
                  purpose: str) -> DataFrame:
    """Draw ``extra[c]`` rows with replacement from class c; copy_no numbers them 1, 2, … per class."""
    spark = df.sparkSession
    ranked = positions(df.withColumn("_u", uniform(key, f"{purpose}:order", seed)), "_u", key,
                       by=[label], name="_pos").select(label, key, "_pos")
    plans = [spark.range(1, k + 1).select(F.lit(c).cast(df.schema[label].dataType).alias(label),
                                          F.col("id").alias("copy_no"), F.lit(sizes[c]).alias("_n"))
             for c, k in sorted(extra.items()) if k > 0]
    if not plans:
        return spark.createDataFrame([], f"source_row_id long, copy_no long, {label} int")
    draws = plans[0]
    for p in plans[1:]:
        draws = draws.unionByName(p)
    pick = F.floor(uniform_from(F.col("copy_no"), F.concat(F.lit(f"{purpose}:"), F.col(label)), seed)
                   * F.col("_n")) + 1
    draws = draws.withColumn("_pos", pick.cast("long"))
    copies = draws.join(ranked, on=[label, "_pos"], how="inner")
    return copies.select(F.col(key).alias("source_row_id"), F.col("copy_no"), F.col(label))


def _originals(df: DataFrame, label: str, key: str) -> DataFrame:
    return df.select(F.col(key).alias("source_row_id"), F.lit(0).cast("long").alias("copy_no"), F.col(label))


def oversample_minority(df: DataFrame, label: str = "class_id", key: str = "row_id", seed: int = 0) -> DataFrame:
    """Top up the single smallest class (ties: smaller label) to the largest class's size."""
    rows = df.where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in collect_small(rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")))}
    if not sizes:
        return _originals(rows, label, key)
    largest = max(sizes.values())
    smallest = min(sizes, key=lambda c: (sizes[c], c))
    extra = {smallest: largest - sizes[smallest]}
    return _originals(rows, label, key).unionByName(
        _extra_copies(rows, extra, sizes, label, key, seed, "oversample"))


def balance_classes(df: DataFrame, label: str = "class_id", key: str = "row_id", seed: int = 0) -> DataFrame:
    """Level every class to the largest class's size by drawing copies within the class."""
    rows = df.where(F.col(label).isNotNull())
    sizes = {r[label]: r["n"] for r in collect_small(rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")))}
    if not sizes:
        return _originals(rows, label, key)
    largest = max(sizes.values())
    extra = {c: largest - n for c, n in sizes.items()}
    return _originals(rows, label, key).unionByName(
        _extra_copies(rows, extra, sizes, label, key, seed, "balance"))


def factorize_first_seen(df: DataFrame, value: str, order: str, key: str = "row_id") -> DataFrame:
    """Codes 0..K−1 by first appearance in (``order``, ``key``) order; ``first_row_id`` is that row.

    One partial aggregate per value finds its first row, so only K rows are ranked.
    """
    firsts = (df.where(F.col(value).isNotNull())
              .groupBy(value).agg(F.min(F.struct(F.col(order), F.col(key))).alias("_first")))
    ordered = Window.orderBy(F.col("_first"))
    return firsts.select(F.col(value), (F.row_number().over(ordered) - 1).cast("int").alias("code"),
                         F.col("_first")[key].alias("first_row_id"))
