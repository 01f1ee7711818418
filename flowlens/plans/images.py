"""Turning flows into small feature images: features with similar distance ranks land in nearby
cells of a grid, so image models and image explainers can be applied to tabular flows.

Every pass over rows is a Spark job (variance ranking, min-max bounds, pairwise distances, the final
projection); only the d×d rank matrix reaches the Spark driver, where the layout is fitted.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators import features as feat
from flowlens.operators.clean import min_max_expr
from flowlens.sources.tables import flow_feature_names, read_table


def _ranks(values: np.ndarray) -> np.ndarray:
    """Min ranks (1 = smallest) of a 1-D array, equal values sharing the lowest rank."""
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values))
    prev, prev_rank = None, 0
    for pos, i in enumerate(order):
        if prev is None or values[i] != prev:
            prev_rank, prev = pos + 1, values[i]
        ranks[i] = prev_rank
    return ranks


def fit_layout(feature_ranks: np.ndarray, shape: tuple[int, int], max_steps: int = 10_000, patience: int = 300,
               squared: bool = False) -> np.ndarray:
    """Cell of each feature minimising Σ over pairs of |feature rank − cell distance rank|
    (or its square). Each step takes the feature left alone longest and applies its best improving
    swap; stops after ``max_steps`` or ``patience`` steps without improvement."""
    d = feature_ranks.shape[0]
    cells = np.array(list(itertools.product(range(shape[0]), range(shape[1]))), dtype=float)
    pairs = np.array(list(itertools.combinations(range(len(cells)), 2)))
    cell_dist = np.sqrt(((cells[pairs[:, 0]] - cells[pairs[:, 1]]) ** 2).sum(axis=1))
    cell_rank = np.zeros((len(cells), len(cells)))
    r = _ranks(cell_dist)
    cell_rank[pairs[:, 0], pairs[:, 1]] = r
    cell_rank[pairs[:, 1], pairs[:, 0]] = r
    iu = np.triu_indices(d, 1)

    def cost(assign):
        gap = feature_ranks[iu] - cell_rank[assign[iu[0]], assign[iu[1]]]
        return float((gap ** 2).sum() if squared else np.abs(gap).sum())

    assign = np.arange(d)
    best = cost(assign)
    last_moved = np.zeros(d)
    stale = 0
    for step in range(1, max_steps + 1):
        i = int(np.argmin(last_moved))
        trial_best, partner = best, None
        for j in range(d):
            if j == i:
                continue
            trial = assign.copy()
            trial[i], trial[j] = trial[j], trial[i]
            c = cost(trial)
            if c < trial_best - 1e-12:
                trial_best, partner = c, j
        last_moved[i] = step
        if partner is None:
            stale += 1
            if stale >= patience:
                break
            continue
        assign[i], assign[partner] = assign[partner], assign[i]
        last_moved[partner] = step
        best, stale = trial_best, 0
    return assign


def flows_to_feature_images(spark: SparkSession, root: str, k: int = 16, shape: tuple[int, int] = (4, 4)) -> DataFrame:
    """row_id and a 4×4 grid of the flow's 16 highest-variance features (min-max scaled), laid out
    so that features at similar Euclidean distance ranks sit in cells at similar distance ranks."""
    flows = read_table(spark, root, "cic_flows")
    chosen = [name for _, name, _ in feat.top_variance(flows, flow_feature_names(flows), k)]
    scaled = feat.min_max_scaled(flows.select("row_id", *chosen), chosen)
    distances = feat.pair_distances(scaled, chosen)
    index = {n: i for i, n in enumerate(chosen)}
    rank_values = _ranks(np.array([dist for _, _, dist in distances]))
    ranks = np.zeros((len(chosen), len(chosen)))
    for (a, b, _), r in zip(distances, rank_values):
        ranks[index[a], index[b]] = ranks[index[b], index[a]] = r
    assign = fit_layout(ranks, shape)
    cell_feature = {int(cell): chosen[f] for f, cell in enumerate(assign)}
    grid = [F.array(*[F.col(cell_feature[r * shape[1] + c]) if (r * shape[1] + c) in cell_feature else F.lit(0.0)
                      for c in range(shape[1])]) for r in range(shape[0])]
    bounds = flows.agg(*[x for c in chosen for x in (F.min(feat.zero_filled(c)).alias(f"lo_{c}"),
                                                     F.max(feat.zero_filled(c)).alias(f"hi_{c}"))]).first()
    scaled_rows = flows.select("row_id", *[min_max_expr(feat.zero_filled(c), bounds[f"lo_{c}"], bounds[f"hi_{c}"]).alias(c)
                                           for c in chosen])
    return scaled_rows.select("row_id", F.array(*grid).alias("image"))
