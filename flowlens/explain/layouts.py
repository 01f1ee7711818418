"""Tables of single explanations, laid out where the attributions are computed.

Each function takes the attributions of a block of rows (n, features) and returns the finished columns,
so the features of one row never travel through a shuffle to meet again.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WATERFALL = "row_id long, step int, feature string, attribution double, start double, end double"
FORCE = "row_id long, feature string, direction string, position int, attribution double, start double, end double"
CLIPPED = "row_id long, feature string, clipped double"
COLLAPSED = "row_id long, feature string, mean_abs double, mean_signed double"


def _largest_first(phi: np.ndarray) -> np.ndarray:
    return np.argsort(-np.abs(phi), axis=1, kind="stable")


def waterfall(ids: np.ndarray, phi: np.ndarray, base: np.ndarray, names: Sequence[str], shown: int = 9) -> dict:
    """Steps from the base value to the score: the ``shown`` largest attributions, then the rest as one."""
    order, labels = _largest_first(phi), np.array(names, dtype=object)
    phi, feature = np.take_along_axis(phi, order, 1), labels[order]
    if phi.shape[1] > shown:
        phi = np.column_stack([phi[:, :shown], phi[:, shown:].sum(axis=1)])
        feature = np.column_stack([feature[:, :shown], np.full(len(phi), "other features", dtype=object)])
    n, steps = phi.shape
    end = base[:, None] + np.cumsum(phi, axis=1)
    return {"row_id": np.repeat(ids, steps), "step": np.tile(np.arange(1, steps + 1), n), "feature": feature.reshape(-1),
            "attribution": phi.reshape(-1), "start": (end - phi).reshape(-1), "end": end.reshape(-1)}


def force(ids: np.ndarray, phi: np.ndarray, base: np.ndarray, names: Sequence[str]) -> dict:
    """Forces up and down, each direction chained from the base value, the largest first; zeros are left out."""
    order, labels = _largest_first(phi), np.array(names, dtype=object)
    phi = np.take_along_axis(phi, order, 1)
    up = phi > 0
    position = np.where(up, np.cumsum(up, axis=1), np.cumsum(phi < 0, axis=1))
    end = base[:, None] + np.where(up, np.cumsum(np.where(up, phi, 0), axis=1), np.cumsum(np.where(up, 0, phi), axis=1))
    row, column = np.nonzero(phi)
    own, end = phi[row, column], end[row, column]
    return {"row_id": ids[row], "feature": labels[order[row, column]], "direction": np.where(own > 0, "up", "down").astype(object),
            "position": position[row, column], "attribution": own, "start": end - own, "end": end}


def clipped(ids: np.ndarray, phi: np.ndarray, names: Sequence[str], low: float = 0.5, high: float = 99.5) -> dict:
    """Absolute attributions clipped at the row's own percentiles, between which values are interpolated."""
    sizes = np.abs(phi)
    bounds = np.percentile(sizes, [low, high], axis=1)[:, :, None]
    return {"row_id": np.repeat(ids, phi.shape[1]), "feature": np.tile(np.array(names, dtype=object), len(phi)),
            "clipped": np.clip(sizes, *bounds).reshape(-1)}


def collapsed(ids: np.ndarray, phi: np.ndarray, names: Sequence[str]) -> dict:
    """Absolute and signed means over the classes; ``phi`` is (n, features, classes)."""
    return {"row_id": np.repeat(ids, phi.shape[1]), "feature": np.tile(np.array(names, dtype=object), len(phi)),
            "mean_abs": np.abs(phi).mean(axis=2).reshape(-1), "mean_signed": phi.mean(axis=2).reshape(-1)}
