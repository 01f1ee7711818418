"""Labelled documents to learn from, and a small logistic model for two classes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources.tables import read_table


def remainder(column: str, parts: int) -> Column:
    """crc32 of the column's text modulo ``parts``, the rule by which rows are held out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """All of ``rows``, or about ``size`` of them chosen by a hash of ``key`` when there are more."""
    total = rows.count()
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * size / total))


def labelled_documents(spark: SparkSession, root: str, label: str, size: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of about ``size`` labelled documents at most, none held out."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col(label).alias("label")).dropna()
    labels = bounded_sample(labels.where(remainder("doc_id", 5) != 0), "doc_id", size)
    return read_table(spark, root, "documents").select("doc_id", "text").join(labels, "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights (bias last) of a logistic model by Newton steps; ``ridge`` holds all but the bias down."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, hold = np.zeros(x.shape[1]), np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = logistic(x, weights)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (y - p) - hold @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probabilities; ``x`` may lack the constant column."""
    z = x @ weights if x.shape[1] == len(weights) else x @ weights[:-1] + weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))
