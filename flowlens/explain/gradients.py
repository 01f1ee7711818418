"""Attributions of a dense network's class score, computed per batch of rows.

All methods explain the softmax probability f_c of each row's predicted class c at x (DeepLIFT
explains the class logit z_c). Gradients are exact backward passes; ReLU derivatives at 0 are 0.
Noise for the sampled methods is drawn from a generator seeded by (seed, row_id), so every row's
result is reproducible and independent of batching.
"""

from __future__ import annotations

import numpy as np

from flowlens.functions.batches import dot
from flowlens.models.standins import DenseNet


def predicted(net: DenseNet, x: np.ndarray) -> np.ndarray:
    return np.argmax(net.predict(x), axis=1)


def saliency(net: DenseNet, x: np.ndarray, cls: np.ndarray) -> np.ndarray:
    return np.abs(net.gradient(x, cls))


def gradient_input(net: DenseNet, x: np.ndarray, cls: np.ndarray) -> np.ndarray:
    return x * net.gradient(x, cls)


def guided_backprop(net: DenseNet, x: np.ndarray, cls: np.ndarray) -> np.ndarray:
    return net.gradient(x, cls, rule="guided")


def deconvnet(net: DenseNet, x: np.ndarray, cls: np.ndarray) -> np.ndarray:
    return net.gradient(x, cls, rule="deconv")


def occlusion(net: DenseNet, x: np.ndarray, cls: np.ndarray) -> np.ndarray:
    """f_c(x) − f_c(x with one feature set to 0), one feature at a time."""
    rows = np.arange(x.shape[0])
    full = net.predict(x)[rows, cls]
    out = np.zeros_like(x)
    for i in range(x.shape[1]):
        masked = x.copy()
        masked[:, i] = 0.0
        out[:, i] = full - net.predict(masked)[rows, cls]
    return out


def integrated_gradients(net: DenseNet, x: np.ndarray, cls: np.ndarray, steps: int = 50) -> np.ndarray:
    """x times the trapezoid mean of the gradient on the line from 0 to x (steps + 1 points)."""
    total = np.zeros_like(x)
    for k in range(steps + 1):
        weight = 0.5 if k in (0, steps) else 1.0
        total += weight * net.gradient(x * (k / steps), cls)
    return x * total / steps


NOISE = 0.2             # standard deviation
NOISY_VALUES = 30_000   # these and the layers' values stay in a core's cache


def _noisy_moment(net: DenseNet, x: np.ndarray, cls: np.ndarray, row_ids: np.ndarray, samples: int,
                  noise: float, seed: int, moment) -> np.ndarray:
    """``moment`` over the last axis of ``samples`` gradients at x + ε of every row. Each row draws from its
    own seed; rows are taken in blocks that hold at most NOISY_VALUES numbers at once."""
    n, d = x.shape
    out, block = [np.empty((0, d))], max(1, NOISY_VALUES // (samples * max(d, 1)))
    for start in range(0, n, block):
        rows = slice(start, start + block)
        noisy = np.stack([np.random.default_rng([seed, int(r) & 0x7FFFFFFFFFFFFFFF]).standard_normal((samples, d))
                          for r in row_ids[rows]])
        noisy *= noise
        noisy += x[rows, None, :]
        gradient = net.gradient(noisy.reshape(-1, d), np.repeat(cls[rows], samples))
        out.append(moment(gradient.T.reshape(d, -1, samples)).T)
    return np.concatenate(out[n > 0:])


# What each method makes of its gradients, and of how many. Gradients are heavy-tailed, so their
# variance needs many more draws than their mean.
MOMENTS = {
    "smooth_grad": (50, lambda g: g.mean(axis=-1)),
    "var_grad": (1000, lambda g: g.var(axis=-1)),
    "square_grad": (200, lambda g: (g ** 2).mean(axis=-1)),
}


def _noise_method(name: str):
    draws, moment = MOMENTS[name]

    def attributions(net: DenseNet, x: np.ndarray, cls: np.ndarray, row_ids: np.ndarray, samples: int = draws,
                     noise: float = NOISE, seed: int = 0) -> np.ndarray:
        return _noisy_moment(net, x, cls, row_ids, samples, noise, seed, moment)

    return attributions


smooth_grad, var_grad, square_grad = map(_noise_method, MOMENTS)


def noise_attributions(net: DenseNet, x: np.ndarray, cls: np.ndarray, row_ids: np.ndarray) -> dict[str, np.ndarray]:
    """The attributions of all noise methods. A row's draws begin alike in each of them, so the gradients
    of the longest series serve them all."""
    def moments(g: np.ndarray) -> np.ndarray:
        return np.stack([moment(g[..., :draws]) for draws, moment in MOMENTS.values()], axis=1)

    found = _noisy_moment(net, x, cls, row_ids, max(draws for draws, _ in MOMENTS.values()), NOISE, 0, moments)
    return {name: found[:, i] for i, name in enumerate(MOMENTS)}


def deep_lift(net: DenseNet, x: np.ndarray, cls: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """DeepLIFT rescale rule for the logit z_c, averaged over reference rows.

    Each ReLU unit's multiplier is (relu(z_x) − relu(z_b)) / (z_x − z_b), or its gradient where
    z_x = z_b; linear layers pass multipliers through their weights. Returns (attributions, base)
    with base = mean z_c(b), so base + Σ attributions = z_c(x).
    """
    n, d = x.shape
    rows = np.arange(n)
    pre_x, _ = net.forward(x)
    attr = np.zeros((n, d))
    base = np.zeros(n)
    for b in references:
        pre_b, _ = net.forward(b[None, :])
        delta = np.zeros((n, net.weights[-1].shape[0]))
        delta[rows, cls] = 1.0
        for layer in range(len(net.weights) - 1, -1, -1):
            signal = dot(delta, net.weights[layer])
            if layer == 0:
                break
            if net.activations[layer - 1] == "relu":
                zx, zb = pre_x[layer - 1], pre_b[layer - 1]
                diff = zx - zb
                same = np.abs(diff) == 0
                mult = np.where(same, (zx > 0).astype(float),
                                (np.maximum(zx, 0) - np.maximum(zb, 0)) / np.where(same, 1.0, diff))
                signal = signal * mult
            delta = signal
        attr += (x - b[None, :]) * signal
        base += pre_b[-1][0, cls]
    m = len(references)
    return attr / m, base / m


GRADIENT_METHODS = {
    "saliency": saliency,
    "gradient_input": gradient_input,
    "integrated_gradients": integrated_gradients,
    "guided_backprop": guided_backprop,
    "deconvnet": deconvnet,
    "occlusion": occlusion,
}
NOISE_METHODS = {"smooth_grad": smooth_grad, "var_grad": var_grad, "square_grad": square_grad}
