"""Fixed stand-in models read from tables: a tree ensemble (``forest_nodes``) and a dense ReLU
network (``network_weights``), held as small NumPy arrays.

A model's size doesn't depend on the number of flows. Its table is checked by size, collected once on the
Spark driver and shipped inside task closures. Rows are never collected: scoring and explaining
run per Arrow batch inside Spark tasks (see ``flowlens.functions.batches``).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.batches import dot
from flowlens.sources.tables import collect_model, read_table


@dataclass
class Leaf:
    """A root-to-leaf path: unique features on it with the interval x must fall in, the share of
    training cover that follows the path at splits on that feature, and the leaf's value vector."""
    tree: int
    value: np.ndarray
    features: list[int]
    lower: np.ndarray
    upper: np.ndarray
    zero_fraction: np.ndarray


@dataclass
class TreeEnsemble:
    """Trees as flat arrays; a row goes left when x[feature] ≤ threshold. Output is the mean of
    the trees' leaf value vectors."""
    feature: list[np.ndarray]
    threshold: list[np.ndarray]
    left: list[np.ndarray]
    right: list[np.ndarray]
    cover: list[np.ndarray]
    value: list[np.ndarray]
    n_features: int
    n_classes: int
    leaves: list[Leaf] = field(default_factory=list)

    @property
    def n_trees(self) -> int:
        return len(self.feature)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Class probabilities (n, K) as the element-wise mean over trees."""
        out = np.zeros((x.shape[0], self.n_classes))
        rows = np.arange(x.shape[0])
        for t in range(self.n_trees):
            feat, thr, lft, rgt = self.feature[t], self.threshold[t], self.left[t], self.right[t]
            node = np.zeros(x.shape[0], dtype=np.int64)
            while True:
                f = feat[node]
                inner = f >= 0
                if not inner.any():
                    break
                go_left = x[rows, np.where(inner, f, 0)] <= thr[node]
                node = np.where(inner, np.where(go_left, lft[node], rgt[node]), node)
            out += self.value[t][node]
        return out / self.n_trees

    def build_leaves(self) -> None:
        """Enumerate root-to-leaf paths with merged per-feature intervals and cover shares."""
        self.leaves = []
        for t in range(self.n_trees):
            stack = [(0, {})]
            while stack:
                node, conds = stack.pop()
                f = self.feature[t][node]
                if f < 0:
                    feats = sorted(conds)
                    self.leaves.append(Leaf(
                        tree=t, value=self.value[t][node], features=feats,
                        lower=np.array([conds[j][0] for j in feats]), upper=np.array([conds[j][1] for j in feats]),
                        zero_fraction=np.array([conds[j][2] for j in feats])))
                    continue
                thr = self.threshold[t][node]
                for child, is_left in ((self.left[t][node], True), (self.right[t][node], False)):
                    lo, hi, z = conds.get(f, (-np.inf, np.inf, 1.0))
                    share = self.cover[t][child] / self.cover[t][node] if self.cover[t][node] > 0 else 0.0
                    nxt = dict(conds)
                    nxt[f] = (lo, min(hi, thr), z * share) if is_left else (max(lo, thr), hi, z * share)
                    stack.append((child, nxt))


def _ensemble(nodes: pa.Table, n_features: int) -> TreeEnsemble:
    """A forest from a table of nodes: tree, node, feature (index), threshold, left, right, cover and value.

    A split needs a known feature, a threshold and both children. Any other node ends its path with
    its own value, which at a split is the mean of its children by cover.
    """
    columns = {name: nodes[name].to_numpy() for name in ("tree", "node", "left", "right", "cover")}
    feature = nodes["feature"].fill_null(-1).to_numpy()
    threshold = nodes["threshold"].cast(pa.float64()).fill_null(np.nan).to_numpy()
    value = np.array(nodes["value"].to_pylist(), float)
    arrays = {k: [] for k in ("feature", "threshold", "left", "right", "cover", "value")}
    order = np.lexsort((columns["node"], columns["tree"]))
    for rows in np.split(order, np.flatnonzero(np.diff(columns["tree"][order])) + 1):
        at = columns["node"][rows].astype(np.int64)
        size = int(at.max()) + 1
        present = np.zeros(size + 1, bool)      # the last place stands for all missing nodes
        present[at] = True
        children = [np.nan_to_num(columns[side][rows].astype(float), nan=-1).astype(np.int64) for side in ("left", "right")]
        children = [np.where((c < 0) | (c >= size), size, c) for c in children]
        split = (feature[rows] >= 0) & ~np.isnan(threshold[rows]) & present[children[0]] & present[children[1]]
        filled = [np.where(split, feature[rows], -1).astype(np.int64), np.where(split, threshold[rows], 0.0),
                  *(np.where(split, c, 0) for c in children), columns["cover"][rows].astype(float), value[rows]]
        for name, values in zip(arrays, filled):
            out = np.zeros((size, *values.shape[1:]), values.dtype) - (name == "feature")
            out[at] = values
            arrays[name].append(out)
    forest = TreeEnsemble(**arrays, n_features=n_features, n_classes=value.shape[1])
    forest.build_leaves()
    return forest


def load_forest(spark: SparkSession, root: str, features: Sequence[str], model: str = "forest_ref") -> TreeEnsemble:
    """Read one model of ``forest_nodes`` into a :class:`TreeEnsemble` over ``features``."""
    index = F.array_position(F.array(*map(F.lit, features)), F.col("feature"))
    nodes = (read_table(spark, root, "forest_nodes").where(F.col("model") == model)
             .dropDuplicates(["model", "tree_id", "node_id"])
             .select(F.col("tree_id").alias("tree"), F.col("node_id").alias("node"), (index - 1).alias("feature"),
                     "threshold", F.col("left_child").alias("left"), F.col("right_child").alias("right"), "cover", "value"))
    return _ensemble(collect_model(nodes), len(features))


def load_saved_forest(spark: SparkSession, path: str, n_features: int) -> TreeEnsemble:
    """Read a forest that ``flowlens.models.forests`` saved under ``path``.

    A node's cover is the training weight that reached it, and its value the classes' shares of it.
    """
    return _ensemble(collect_model(spark.read.parquet(path)), n_features)


@dataclass
class DenseNet:
    """Fully connected network: ``weights[l]`` is (units, inputs), ``biases[l]`` is (units,);
    ``activations[l]`` is 'relu', 'linear' or 'softmax' (the last layer).

    Layers have few units and many rows, so each unit's values lie side by side in memory."""
    weights: list[np.ndarray]
    biases: list[np.ndarray]
    activations: list[str]

    def in_single_precision(self) -> DenseNet:
        """The same network, computing with half the bytes: for sums over many random probes, whose own
        spread is far above the rounding."""
        return DenseNet(*([part.astype(np.float32) for part in parts] for parts in (self.weights, self.biases)), self.activations)

    def forward(self, x: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Pre-activations of every layer and the output probabilities."""
        pre, h = [], x.astype(self.weights[0].dtype, copy=False)
        for w, b, act in zip(self.weights, self.biases, self.activations):
            z = dot(w, h.T).T
            z += b
            pre.append(z)
            if act == "relu":
                h = np.maximum(z, 0.0)
            elif act == "softmax":
                h = z - z.max(axis=1, keepdims=True)
                np.exp(h, out=h)
                h /= h.sum(axis=1, keepdims=True)
            else:
                h = z
        return pre, h

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(x)[1]

    def masked_scores(self, x: np.ndarray, cls: np.ndarray, masks: np.ndarray, baseline: np.ndarray | None = None) -> np.ndarray:
        """Probability of each row's class (rows × masks) where a mask's ones keep the row's values and
        its zeros take those of ``baseline`` (default all zero).

        Masks are shared, so a row only scales the first layer's weights. Biases are carried along as one
        constant per unit, since max(z + b, 0) = max(z, -b) + b, and one row's values at a time stay in a
        core's cache.
        """
        kind = self.weights[0].dtype
        shared, values = np.ascontiguousarray(masks.T, kind), x.astype(kind)
        constant = np.zeros(x.shape[1], kind) if baseline is None else baseline.astype(kind)
        values -= constant
        steps = []
        for w, b, activation in zip(self.weights[:-1], self.biases, self.activations):
            constant = w @ constant + b
            steps.append((w, -constant[:, None] if activation == "relu" else None, np.empty((len(w), len(masks)), kind)))
        last, bias = self.weights[-1], self.weights[-1] @ constant + self.biases[-1]
        others = {c: np.arange(len(last)) != c for c in np.unique(cls)}
        leads = {c: (last[rest] - last[c], (bias[rest] - bias[c])[:, None], np.empty((len(last) - 1, len(masks)), kind))
                 for c, rest in others.items()}
        scores = np.empty((len(x), len(masks)), kind)
        with np.errstate(over="ignore"):        # a class far behind another has the score 0
            for out, own, c in zip(scores, values, cls):
                h, scale = shared, own
                for w, floor, z in steps:
                    h, scale = np.dot(w * scale, h, out=z), 1
                    if floor is not None:
                        np.maximum(h, floor, out=h)
                w, ahead, z = leads[c]
                np.dot(w * scale, h, out=z)
                z += ahead
                np.exp(z, out=z)
                np.sum(z, axis=0, out=out)
                out += 1
                np.divide(1, out, out=out)
        return scores

    def backward(self, pre: list[np.ndarray], probs: np.ndarray, cls: np.ndarray, rule: str = "gradient",
                 output: str = "probability") -> np.ndarray:
        """Signal reaching the inputs from class ``cls`` of each row.

        ``output`` 'probability' starts from ∂softmax_c/∂z (exact derivative), 'logit' from e_c.
        ``rule``: 'gradient' gates ReLUs by z > 0 (derivative at 0 taken as 0); 'guided' also
        drops negative signal; 'deconv' keeps positive signal whatever the pre-activation.
        """
        rows = np.arange(probs.shape[0])
        own = 1.0 if output == "logit" else probs[rows, cls]
        delta = np.zeros_like(probs) if output == "logit" else probs * -own[:, None]
        delta[rows, cls] += own
        for layer in range(len(self.weights) - 1, -1, -1):
            signal = dot(self.weights[layer].T, delta.T).T
            if layer == 0:
                return signal
            below = self.activations[layer - 1]
            if below == "relu":
                z = pre[layer - 1]
                if rule == "gradient":
                    signal *= z > 0
                elif rule == "guided":
                    signal = signal * (z > 0) * (signal > 0)
                elif rule == "deconv":
                    signal = np.maximum(signal, 0.0)
            delta = signal
        return delta

    def gradient(self, x: np.ndarray, cls: np.ndarray, rule: str = "gradient") -> np.ndarray:
        pre, probs = self.forward(x)
        return self.backward(pre, probs, cls, rule)


def load_network(spark: SparkSession, root: str, net: str = "net_ref") -> DenseNet:
    """Read one network of ``network_weights``; source −1 is the bias."""
    rows = collect_model(read_table(spark, root, "network_weights").where(F.col("net") == net)
                         .dropDuplicates(["net", "layer", "unit", "source"])).to_pylist()
    layers = sorted({r["layer"] for r in rows})
    weights, biases, acts = [], [], []
    for layer in layers:
        lr = [r for r in rows if r["layer"] == layer]
        units = max(r["unit"] for r in lr) + 1
        inputs = max(r["source"] for r in lr) + 1
        w, b = np.zeros((units, inputs)), np.zeros(units)
        for r in lr:
            if r["source"] < 0:
                b[r["unit"]] = r["weight"]
            else:
                w[r["unit"], r["source"]] = r["weight"]
        weights.append(w)
        biases.append(b)
        acts.append(lr[0]["activation"])
    return DenseNet(weights, biases, acts)


def score_rows(x: DataFrame, model, vector: str = "features") -> DataFrame:
    """row_id, class probabilities and predicted class (first largest) for every row."""
    from flowlens.functions.batches import map_batches

    def kernel(batch):
        probs = model.predict(batch[vector])
        return {"row_id": batch["row_id"], "probability": probs,
                "prediction": np.argmax(probs, axis=1).astype(np.int32)}

    return map_batches(x, kernel, "row_id long, probability array<double>, prediction int",
                       columns=["row_id", vector])
