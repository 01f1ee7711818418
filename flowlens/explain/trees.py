"""Exact Shapley values of tree ensembles, vectorised over rows.

Path-dependent values (TreeSHAP): for a feature set S, a tree's expectation follows x at splits
on features in S and weights both children by cover elsewhere. Each leaf then contributes
v · ∏_{j∈P} (j∈S ? o_j : z_j) over the unique features P on its path, where o_j says whether x
satisfies every split on j along the path and z_j is the cover share that follows the path at
those splits. If every feature joins S with probability t, the leaf's expected contribution is the
product of f_j(t) = z_j + t·(o_j − z_j), and a feature's Shapley value is the integral over t of
(o_i − z_i) · ∏_{j≠i} f_j(t). That integrand is a polynomial of degree |P| − 1, so Gauss–Legendre
quadrature with ⌈|P|/2⌉ points gives it exactly, at a cost that grows with the square of the path.

Interventional values against reference rows b: the hybrid point (x on S, b elsewhere) reaches a
leaf iff every path feature's chosen value satisfies its interval. With A the features only x
satisfies and M those only b satisfies (and none that neither does), the leaf's game is
v · [A ⊆ S] · [S ∩ M = ∅], whose Shapley values are v·(|A|−1)!|M|!/(|A|+|M|)! on A and
−v·|A|!(|M|−1)!/(|A|+|M|)! on M.
"""

from __future__ import annotations

from math import factorial

import numpy as np

from flowlens.models.standins import Leaf, TreeEnsemble


# Most (leaf, row) pairs evaluated at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 17


class _Paths:
    """All leaves whose paths test ``p`` features, with what their factors are at the quadrature points."""

    def __init__(self, leaves: list[Leaf]):
        self.features = np.array([leaf.features for leaf in leaves], np.int64)
        self.lower, self.upper = np.array([leaf.lower for leaf in leaves]), np.array([leaf.upper for leaf in leaves])
        self.value = np.array([leaf.value for leaf in leaves])
        share = np.array([leaf.zero_fraction for leaf in leaves])[:, None, :]
        points, weights = np.polynomial.legendre.leggauss((self.features.shape[1] + 1) // 2)
        t, weights = (points[:, None] + 1) / 2, weights / 2
        # Leaves × points × features: f_j where x satisfies the splits on j, and where it doesn't.
        self.inside, self.outside = share + t * (1 - share), share * (1 - t)
        # (o_i − z_i) / f_i with the point's weight; outside it is −1 / (1 − t) for every feature.
        self.gain, self.loss = (1 - share) / self.inside * weights[:, None], -weights / (1 - t[:, 0])

    def part(self, chosen: slice) -> _Paths:
        out = object.__new__(_Paths)
        for name, array in vars(self).items():
            setattr(out, name, array if name == "loss" else array[chosen])
        return out

    def add_to(self, phi: np.ndarray, x: np.ndarray) -> None:
        """Add these leaves' values to ``phi`` (features × classes × rows); ``x`` is features × rows."""
        at = x[self.features]
        inside = (at > self.lower[:, :, None]) & (at <= self.upper[:, :, None])
        product = np.ones((len(at), len(self.loss), x.shape[1]))
        for j in range(at.shape[1]):
            product *= np.where(inside[:, None, j], self.inside[:, :, j, None], self.outside[:, :, j, None])
        gain = self.gain.transpose(0, 2, 1) @ product
        loss = (self.loss[:, None] * product).sum(axis=1)
        change = np.where(inside, gain, loss[:, None])
        for feature in np.unique(self.features):
            leaf, place = np.nonzero(self.features == feature)
            phi[feature] += self.value[leaf].T @ change[leaf, place]


class PathShap:
    """Path-dependent TreeSHAP for every class at once."""

    def __init__(self, forest: TreeEnsemble):
        self.shape, self.n_trees = (forest.n_features, forest.n_classes), forest.n_trees
        by_length: dict[int, list[Leaf]] = {}
        for leaf in forest.leaves:
            by_length.setdefault(len(leaf.features), []).append(leaf)
        self.paths = [_Paths(leaves) for p, leaves in sorted(by_length.items()) if p]
        self.base = sum(leaf.value * np.prod(leaf.zero_fraction) for leaf in forest.leaves) / forest.n_trees

    def values(self, x: np.ndarray) -> np.ndarray:
        """Attributions (n, d, K)."""
        phi = np.zeros((*self.shape, len(x)))
        for start in range(0, len(x), 256):
            rows = slice(start, start + 256)
            columns = np.ascontiguousarray(x[rows].T)
            step = PAIRS_AT_ONCE // columns.shape[1]
            for paths in self.paths:
                for first in range(0, len(paths.features), step):
                    paths.part(slice(first, first + step)).add_to(phi[:, :, rows], columns)
        return phi.transpose(2, 0, 1) / self.n_trees


def _path_games(x_in: np.ndarray, b_in: np.ndarray) -> np.ndarray:
    """Shapley values (k, p), summed over references, of a leaf of value 1 whose p splits are
    satisfied as in each row of ``x_in`` (k, p) and, by the references, as in ``b_in`` (m, p)."""
    fact = np.array([float(factorial(k)) for k in range(b_in.shape[1] + 1)])
    x_in = x_in[:, None]
    only_x, only_b = x_in & ~b_in, ~x_in & b_in
    a, m = only_x.sum(axis=2), only_b.sum(axis=2)
    weight = (x_in | b_in).all(axis=2) / fact[a + m]
    gain, loss = weight * fact[np.maximum(a - 1, 0)] * fact[m], weight * fact[a] * fact[np.maximum(m - 1, 0)]
    return (only_x * gain[..., None] - only_b * loss[..., None]).sum(axis=1)


def interventional_values(forest: TreeEnsemble, x: np.ndarray, references: np.ndarray,
                          cls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact Shapley values of v(S) = mean over references b of F_c(x on S, b elsewhere).

    Returns (attributions (n, d), base (n,)) for each row's class ``cls``. A leaf's game depends only
    on which of its splits a row satisfies, so it is solved once for each such pattern.
    """
    columns, phi = np.ascontiguousarray(x.T), np.zeros(x.shape[::-1])
    for leaf in forest.leaves:
        p = len(leaf.features)
        if p == 0:
            continue
        pattern = np.zeros(len(x), np.int64)
        for j, (feature, lower, upper) in enumerate(zip(leaf.features, leaf.lower, leaf.upper)):
            pattern |= ((columns[feature] > lower) & (columns[feature] <= upper)).astype(np.int64) << j
        if 1 << p <= len(x):
            patterns = np.arange(1 << p)
        else:
            patterns, pattern = np.unique(pattern, return_inverse=True)
        b_in = (references[:, leaf.features] > leaf.lower) & (references[:, leaf.features] <= leaf.upper)
        games, value = _path_games((patterns[:, None] >> np.arange(p) & 1).astype(bool), b_in), leaf.value[cls]
        for feature, game in zip(leaf.features, games.T):
            phi[feature] += game[pattern] * value
    base = forest.predict(np.asarray(references)).mean(axis=0)[cls]
    return phi.T / (forest.n_trees * len(references)), base
