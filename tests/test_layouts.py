import numpy as np
import pytest

from flowlens.explain import layouts

NAMES = [f"f{i}" for i in range(15)]
DRAW = np.random.default_rng(3)
PHI = np.round(DRAW.normal(size=(40, 15)), 1)  # rounded, so that sizes tie and some are 0
BASE, IDS = DRAW.normal(size=40), np.arange(40) + 100


def rows_of(columns, row_id):
    at = np.flatnonzero(columns["row_id"] == row_id)
    return [dict(zip(columns, values)) for values in zip(*[np.asarray(c)[at] for c in columns.values()])]


def test_waterfall_chains_to_the_score():
    got = layouts.waterfall(IDS, PHI, BASE, NAMES)
    for row_id, phi, base in zip(IDS, PHI, BASE):
        steps = rows_of(got, row_id)
        order = sorted(range(15), key=lambda i: (-abs(phi[i]), i))
        assert [s["feature"] for s in steps] == [NAMES[i] for i in order[:9]] + ["other features"]
        assert steps[0]["start"] == pytest.approx(base) and steps[-1]["end"] == pytest.approx(base + phi.sum())
        assert all(a["end"] == pytest.approx(b["start"]) for a, b in zip(steps, steps[1:]))
    assert len(layouts.waterfall(IDS, PHI[:, :4], BASE, NAMES[:4])["step"]) == 160


def test_forces_chain_in_both_directions():
    got = layouts.force(IDS, PHI, BASE, NAMES)
    assert len(got["row_id"]) == (PHI != 0).sum()
    for row_id, phi, base in zip(IDS, PHI, BASE):
        for direction, sign in (("up", 1), ("down", -1)):
            own = [r for r in rows_of(got, row_id) if r["direction"] == direction]
            order = sorted((i for i in range(15) if phi[i] * sign > 0), key=lambda i: (-abs(phi[i]), i))
            own.sort(key=lambda r: r["position"])
            assert [r["feature"] for r in own] == [NAMES[i] for i in order]
            assert [r["position"] for r in own] == list(range(1, len(own) + 1))
            at = base
            for r in own:
                assert r["start"] == pytest.approx(at)
                at = r["end"]
            assert at == pytest.approx(base + phi[phi * sign > 0].sum())


def test_clipping_changes_only_the_extremes():
    got = layouts.clipped(IDS, PHI, NAMES)["clipped"].reshape(PHI.shape)
    for phi, own in zip(np.abs(PHI), got):
        ordered = np.sort(phi)
        low, high = ordered[0] + 0.07 * (ordered[1] - ordered[0]), ordered[-2] + 0.93 * (ordered[-1] - ordered[-2])
        assert own == pytest.approx(np.clip(phi, low, high))


def test_class_means():
    phi = DRAW.normal(size=(40, 15, 7))
    got = layouts.collapsed(IDS, phi, NAMES)
    assert got["mean_abs"][16] == pytest.approx(np.abs(phi[1, 1]).mean()) and got["mean_signed"][16] == pytest.approx(phi[1, 1].mean())
