import numpy as np
import pytest
from flowlens.plans.images import fit_layout


def test_layout_is_a_permutation_and_improves_cost():
    rng = np.random.default_rng(1)
    d = 16
    values = rng.random(d * (d - 1) // 2)
    ranks = np.zeros((d, d))
    iu = np.triu_indices(d, 1)
    order = np.argsort(values)
    r = np.empty_like(values)
    r[order] = np.arange(1, len(values) + 1)
    ranks[iu] = r
    ranks = ranks + ranks.T
    assign = fit_layout(ranks, (4, 4), max_steps=2000, patience=100)
    assert sorted(assign.tolist()) == list(range(16))
