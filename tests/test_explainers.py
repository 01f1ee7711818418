import itertools
from math import factorial

import numpy as np
import pytest

from flowlens.explain import gradients as grad
from flowlens.explain import trees
from flowlens.explain.trees import PathShap, interventional_values
from flowlens.models.standins import DenseNet, TreeEnsemble


def _random_forest(d=5, trees=3, depth=4, classes=3, seed=1):
    rng = np.random.default_rng(seed)

    def tree():
        feat, thr, lft, rgt, cov, val = [], [], [], [], [], []

        def build(level, cover):
            i = len(feat)
            feat.append(-1); thr.append(0.0); lft.append(0); rgt.append(0); cov.append(cover); val.append(None)
            if level == depth or rng.random() < 0.2:
                v = rng.random(classes)
                val[i] = v / v.sum()
                return i
            feat[i] = int(rng.integers(d)); thr[i] = float(rng.random())
            share = cover * rng.uniform(0.2, 0.8)
            a, b = build(level + 1, share), build(level + 1, cover - share)
            lft[i], rgt[i] = a, b
            val[i] = (val[a] * cov[a] + val[b] * cov[b]) / cover
            return i

        build(0, 100.0)
        return [np.array(feat), np.array(thr), np.array(lft), np.array(rgt), np.array(cov), np.array(val)]

    parts = [tree() for _ in range(trees)]
    forest = TreeEnsemble(*[[p[k] for p in parts] for k in range(6)], n_features=d, n_classes=classes)
    forest.build_leaves()
    return forest


def _shapley(game, d):
    phi = np.zeros(d)
    for i in range(d):
        others = [j for j in range(d) if j != i]
        for k in range(d):
            for s in itertools.combinations(others, k):
                w = factorial(k) * factorial(d - k - 1) / factorial(d)
                phi[i] += w * (game(set(s) | {i}) - game(set(s)))
    return phi


@pytest.mark.parametrize("d, depth", [(5, 4), (9, 12)])
def test_path_shap_equals_brute_force(d, depth):
    forest = _random_forest(d, depth=depth, trees=3 if depth == 4 else 1)
    x = np.random.default_rng(2).random((4 if depth == 4 else 1, d))

    def expectation(t, row, s, node=0):
        f = forest.feature[t][node]
        if f < 0:
            return forest.value[t][node]
        left, right = forest.left[t][node], forest.right[t][node]
        if f in s:
            return expectation(t, row, s, left if row[f] <= forest.threshold[t][node] else right)
        return (forest.cover[t][left] * expectation(t, row, s, left)
                + forest.cover[t][right] * expectation(t, row, s, right)) / forest.cover[t][node]

    explainer = PathShap(forest)
    phi = explainer.values(x)
    for r in range(len(x)):
        for c in range(3):
            game = lambda s: sum(expectation(t, x[r], s)[c] for t in range(forest.n_trees)) / forest.n_trees
            assert np.allclose(phi[r, :, c], _shapley(game, d), atol=1e-12)
        assert np.allclose(phi[r].sum(axis=0) + explainer.base, forest.predict(x[r:r + 1])[0], atol=1e-12)


def test_stump_worked_case():
    stump = TreeEnsemble([np.array([0, -1, -1])], [np.array([0.5, 0, 0])], [np.array([1, 0, 0])],
                         [np.array([2, 0, 0])], [np.array([10.0, 6.0, 4.0])],
                         [np.array([[0.44], [0.2], [0.8]])], n_features=1, n_classes=1)
    stump.build_leaves()
    explainer = PathShap(stump)
    assert abs(explainer.base[0] - 0.44) < 1e-12
    assert abs(explainer.values(np.array([[1.0]]))[0, 0, 0] - 0.36) < 1e-12


def test_interventional_equals_brute_force():
    forest, d = _random_forest(seed=3), 5
    rng = np.random.default_rng(4)
    x, refs, cls = rng.random((3, d)), rng.random((4, d)), np.array([0, 1, 2])
    phi, base = interventional_values(forest, x, refs, cls)
    for r in range(len(x)):
        def game(s, row=x[r]):
            hybrid = np.where([j in s for j in range(d)], row[None, :], refs)
            return forest.predict(hybrid).mean(axis=0)[cls[r]]
        assert np.allclose(phi[r], _shapley(game, d), atol=1e-12)
        assert abs(base[r] - game(set())) < 1e-12


def test_leaf_games_are_solved_per_pattern_not_per_row(monkeypatch):
    forest, rng = _random_forest(seed=3), np.random.default_rng(4)
    x, refs, cls = rng.random((500, 5)), rng.random((20, 5)), rng.integers(0, 3, 500)
    solved, solve = [], trees._path_games
    monkeypatch.setattr(trees, "_path_games", lambda x_in, b_in: solved.append(x_in.shape) or solve(x_in, b_in))
    phi, _ = interventional_values(forest, x, refs, cls)
    assert all(patterns <= 2 ** p for patterns, p in solved)
    few = np.vstack([interventional_values(forest, x[i:i + 1], refs, cls[i:i + 1])[0] for i in range(20)])
    assert np.allclose(phi[:20], few, atol=1e-14)


def _net(seed=0):
    rng = np.random.default_rng(seed)
    return DenseNet([rng.normal(size=(6, 4)), rng.normal(size=(5, 6)), rng.normal(size=(3, 5))],
                    [rng.normal(size=6), rng.normal(size=5), rng.normal(size=3)], ["relu", "relu", "softmax"])


def test_network_keeps_each_units_values_together():
    net, x = _net(), np.random.default_rng(5).random((6, 4))
    pre, probs = net.forward(x)
    assert all(z.flags.f_contiguous for z in [*pre, probs, net.gradient(x, np.zeros(6, int))])


@pytest.mark.parametrize("layers", [1, 3])
def test_masked_scores_equal_predictions_of_masked_rows(layers):
    net, rng = _net(), np.random.default_rng(7)
    if layers == 1:
        net = DenseNet([rng.normal(size=(3, 4))], [rng.normal(size=3)], ["softmax"])
    x, masks, baseline, cls = rng.random((5, 4)), rng.integers(0, 2, (9, 4)), rng.random(4), np.array([0, 1, 2, 0, 1])
    for origin in (None, baseline):
        want = [net.predict(np.where(masks == 1, row, 0.0 if origin is None else origin))[:, c] for row, c in zip(x, cls)]
        assert np.allclose(net.masked_scores(x, cls, masks, origin), want, atol=1e-14)


def test_noise_methods_share_their_gradients(monkeypatch):
    net, rng, probes = _net(), np.random.default_rng(8), []
    x, cls, ids = rng.random((3, 4)), np.array([0, 1, 2]), np.arange(3)
    alone = {name: method(net, x, cls, ids) for name, method in grad.NOISE_METHODS.items()}
    exact = DenseNet.gradient
    monkeypatch.setattr(DenseNet, "gradient", lambda self, rows, c: probes.append(len(rows)) or exact(self, rows, c))
    together = grad.noise_attributions(net, x, cls, ids)
    assert sum(probes) == 3 * 1000
    assert all(np.allclose(together[name], alone[name], rtol=1e-12) for name in alone)


def test_gradient_matches_finite_differences():
    net = _net()
    x = np.random.default_rng(5).random((6, 4))
    cls = grad.predicted(net, x)
    g = net.gradient(x, cls)
    eps = 1e-6
    for i in range(4):
        step = np.zeros(4)
        step[i] = eps
        num = (net.predict(x + step)[np.arange(6), cls] - net.predict(x - step)[np.arange(6), cls]) / (2 * eps)
        assert np.allclose(g[:, i], num, atol=1e-6)


def test_deeplift_sums_to_logit_difference():
    net = _net(1)
    rng = np.random.default_rng(6)
    x, refs = rng.random((5, 4)), rng.random((3, 4))
    cls = grad.predicted(net, x)
    attr, base = grad.deep_lift(net, x, cls, refs)
    logits = net.forward(x)[0][-1][np.arange(5), cls]
    assert np.allclose(base + attr.sum(axis=1), logits, atol=1e-9)


def test_guided_and_deconv_without_hidden_layer_equal_gradient():
    lin = DenseNet([np.array([[2.0, -3.0], [0.0, 0.0]])], [np.array([1.0, 0.0])], ["softmax"])
    x = np.array([[1.0, 2.0]])
    cls = np.array([0])
    g = lin.gradient(x, cls)
    assert np.allclose(grad.guided_backprop(lin, x, cls), g) and np.allclose(grad.deconvnet(lin, x, cls), g)
    assert np.allclose(grad.saliency(lin, x, cls), np.abs(g))


def test_integrated_gradients_completeness():
    net = _net(2)
    x = np.random.default_rng(7).random((4, 4))
    cls = grad.predicted(net, x)
    ig = grad.integrated_gradients(net, x, cls, steps=400)
    diff = net.predict(x)[np.arange(4), cls] - net.predict(np.zeros_like(x))[np.arange(4), cls]
    assert np.allclose(ig.sum(axis=1), diff, atol=1e-3)
