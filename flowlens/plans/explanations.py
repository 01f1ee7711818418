"""Explanation jobs over every lab flow for the two stand-in models.

The forest (``forest_nodes``) and network (``network_weights``) explain each flow's predicted
class on the scaled top15 input vector x. Attribution tables are long: one row per
(row_id, feature). Jobs that only need per-method means pre-aggregate inside each batch
(sums and counts), so only a handful of rows per task reach the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.explain import gradients as grad
from flowlens.explain import layouts, quality, summaries
from flowlens.explain.surrogates import BinnedLime, CoalitionShap, MaskLime
from flowlens.explain.trees import PathShap, interventional_values
from flowlens.functions.batches import map_batches, spread
from flowlens.models import standins
from flowlens.plans import lab_flows
from flowlens.session import job_dir
from flowlens.sources.tables import collect_small

ATTR = "row_id long, feature string, class_id int, value double, attribution double"
ATTR_BASE = ATTR + ", base_value double"


def _context(spark: SparkSession, root: str):
    names = lab_flows.top15(spark, root)
    return names, spread(lab_flows.model_inputs(spark, root))


def _long(names, row_ids, cls, x, attr, base=None) -> dict:
    n, d = x.shape
    out = {"row_id": np.repeat(row_ids, d), "feature": pa.array(names).take(pa.array(np.tile(np.arange(d), n))),
           "class_id": np.repeat(cls, d).astype(np.int32), "value": x.reshape(-1), "attribution": attr.reshape(-1)}
    if base is not None:
        out["base_value"] = np.repeat(base, d)
    return out


def _background(spark: SparkSession, root: str) -> np.ndarray:
    rows = collect_small(lab_flows.background_sample(spark, root), max_rows=10_000)
    return np.array([r["features"] for r in sorted(rows, key=lambda r: r["row_id"])])


# ---------------------------------------------------------------- scoring

def predict_with_forest(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in forest class probabilities and predicted class of every flow."""
    names, x = _context(spark, root)
    return standins.score_rows(x, standins.load_forest(spark, root, names))


def predict_with_network(spark: SparkSession, root: str) -> DataFrame:
    """Stand-in network softmax probabilities and predicted class of every flow."""
    _, x = _context(spark, root)
    return standins.score_rows(x, standins.load_network(spark, root))


# ---------------------------------------------------------------- forest Shapley values

def forest_attributions(spark: SparkSession, root: str, method: str = "tree_shap") -> DataFrame:
    """Shapley attributions of the forest's predicted-class probability for every flow.

    ``tree_shap``: path-dependent; ``baseline_shap``: against the all-zero row; ``kernel_shap``:
    against the 20-row background sample (exact values of the background game).
    """
    names, x = _context(spark, root)
    forest = standins.load_forest(spark, root, names)
    refs = _background(spark, root) if method == "kernel_shap" else np.zeros((1, len(names)))
    explainer = PathShap(forest) if method == "tree_shap" else None

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = np.argmax(forest.predict(xb), axis=1)
        if explainer is not None:
            phi = explainer.values(xb)[np.arange(len(ids)), :, cls]
            base = explainer.base[cls]
        else:
            phi, base = interventional_values(forest, xb, refs, cls)
        return _long(names, ids, cls, xb, phi, base)

    return map_batches(x, kernel, ATTR_BASE, columns=["row_id", "features"])


def tree_shap(spark: SparkSession, root: str) -> DataFrame:
    """Exact path-dependent tree Shapley values of every flow's predicted class."""
    return forest_attributions(spark, root, "tree_shap")


def kernel_shap(spark: SparkSession, root: str) -> DataFrame:
    """Shapley values against a 20-row background sample of every flow's predicted class."""
    return forest_attributions(spark, root, "kernel_shap")


def baseline_shap(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley values against the all-zero baseline of every flow's predicted class."""
    return forest_attributions(spark, root, "baseline_shap")


def tree_shap_all_classes(spark: SparkSession, root: str) -> DataFrame:
    """Path-dependent tree Shapley values of every flow for all seven classes."""
    names, x = _context(spark, root)
    forest = standins.load_forest(spark, root, names)
    explainer = PathShap(forest)
    k = forest.n_classes

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        phi = explainer.values(xb)
        n, d = xb.shape
        return {"row_id": np.repeat(ids, d * k), "feature": np.tile(np.repeat(np.array(names, dtype=object), k), n),
                "class_id": np.tile(np.arange(k, dtype=np.int32), n * d), "value": np.repeat(xb.reshape(-1), k),
                "attribution": phi.reshape(-1), "base_value": np.tile(explainer.base, n * d)}

    return map_batches(x, kernel, ATTR_BASE, columns=["row_id", "features"])


# ---------------------------------------------------------------- network attributions

def network_attributions(spark: SparkSession, root: str, method: str) -> DataFrame:
    """Attributions of the network's predicted-class probability by one gradient-family method."""
    names, x = _context(spark, root)
    net = standins.load_network(spark, root)

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = grad.predicted(net, xb)
        if method in grad.NOISE_METHODS:
            attr = grad.NOISE_METHODS[method](net, xb, cls, ids)
        else:
            attr = grad.GRADIENT_METHODS[method](net, xb, cls)
        return _long(names, ids, cls, xb, attr)

    return map_batches(x, kernel, ATTR, columns=["row_id", "features"])


def occlusion(spark, root):
    """Score drop when each feature alone is set to zero."""
    return network_attributions(spark, root, "occlusion")


def saliency(spark, root):
    """Absolute gradient of the predicted-class probability."""
    return network_attributions(spark, root, "saliency")


def gradient_input(spark, root):
    """Gradient times input."""
    return network_attributions(spark, root, "gradient_input")


def integrated_gradients(spark, root):
    """Integrated gradients from the zero baseline, 50 steps."""
    return network_attributions(spark, root, "integrated_gradients")


def guided_backprop(spark, root):
    """Guided backpropagation: signal kept where positive at active ReLU units."""
    return network_attributions(spark, root, "guided_backprop")


def deconvnet(spark, root):
    """Deconvolution rule: signal kept where positive at every ReLU unit."""
    return network_attributions(spark, root, "deconvnet")


def smooth_grad(spark, root):
    """Gradient averaged under Gaussian input noise (50 draws, stddev 0.2)."""
    return network_attributions(spark, root, "smooth_grad")


def var_grad(spark, root):
    """Variance of the gradient under Gaussian input noise."""
    return network_attributions(spark, root, "var_grad")


def square_grad(spark, root):
    """Mean squared gradient under Gaussian input noise."""
    return network_attributions(spark, root, "square_grad")


def deep_shap(spark: SparkSession, root: str) -> DataFrame:
    """DeepLIFT rescale attributions of the predicted-class logit, averaged over the background."""
    names, x = _context(spark, root)
    net = standins.load_network(spark, root)
    refs = _background(spark, root)

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = grad.predicted(net, xb)
        attr, base = grad.deep_lift(net, xb, cls, refs)
        return _long(names, ids, cls, xb, attr, base)

    return map_batches(x, kernel, ATTR_BASE, columns=["row_id", "features"])


def lime_masking(spark: SparkSession, root: str) -> DataFrame:
    """Ridge surrogate weights on random keep-or-zero masks of the network's predicted class."""
    names, x = _context(spark, root)
    net = standins.load_network(spark, root)
    lime = MaskLime(len(names))

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = grad.predicted(net, xb)
        return _long(names, ids, cls, xb, lime.of_network(net, xb, cls))

    return map_batches(x, kernel, ATTR, columns=["row_id", "features"])


def network_kernel_shap(spark: SparkSession, root: str) -> DataFrame:
    """Kernel SHAP of the network against the zero baseline with a shared coalition sample."""
    names, x = _context(spark, root)
    net = standins.load_network(spark, root)
    shap = CoalitionShap(len(names))
    zero = np.zeros(len(names))

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = grad.predicted(net, xb)
        phi, base = shap.of_network(net, xb, cls, zero)
        return _long(names, ids, cls, xb, phi, base)

    return map_batches(x, kernel, ATTR_BASE, columns=["row_id", "features"])


# ---------------------------------------------------------------- tabular LIME on the forest

def _binned_lime(spark: SparkSession, root: str, names: list[str]) -> BinnedLime:
    stats = collect_small(lab_flows.bin_statistics(spark, root))
    d = len(names)
    index = {n: i for i, n in enumerate(names)}
    edges = np.zeros((d, 3))
    freq, mean, std = np.zeros((d, 4)), np.zeros((d, 4)), np.zeros((d, 4))
    lo, hi = np.zeros((d, 4)), np.zeros((d, 4))
    for r in stats:
        j, b = index[r["feature"]], r["bin"]
        if r["upper"] is not None:
            edges[j, b] = r["upper"]
        freq[j, b] = r["rows"]
        mean[j, b] = r["mean"] or 0.0
        std[j, b] = r["stddev"] or 0.0
        lo[j, b] = r["vmin"] if r["vmin"] is not None else 0.0
        hi[j, b] = r["vmax"] if r["vmax"] is not None else 0.0
    return BinnedLime(edges, freq, mean, std, lo, hi)


def _condition(name: str, b: int, edges: np.ndarray) -> str:
    q = [f"{v:.6g}" for v in edges]
    return [f"{name} <= {q[0]}", f"{q[0]} < {name} <= {q[1]}", f"{q[1]} < {name} <= {q[2]}", f"{name} > {q[2]}"][b]


# Tasks that the flows of one bin pattern are dealt out to.
PATTERN_PARTS = 8
TASKS_PER_CORE = 4

LIME_SCHEMA = ("row_id long, class_id int, class_rank int, rank int, feature string, condition string, "
               "weight double, intercept double, local_prediction double, model_score double")


def lime_explanations(spark: SparkSession, root: str, top_labels: int = 1, k: int = 5,
                      rows: DataFrame | None = None) -> DataFrame:
    """Tabular LIME rules for the ``top_labels`` likeliest forest classes of every flow, or of those in
    ``rows`` (row_id).

    Rows are grouped by their bin pattern (which bin each feature falls in); the weighted normal
    equations of the shared samples are built where a pattern's rows meet, then each row adds its
    own sample and solves a small ridge system. Of a row, only its pattern and the scores to explain
    move there.
    """
    names, x = _context(spark, root)
    x = x if rows is None else x.join(rows, "row_id", "left_semi")
    forest = standins.load_forest(spark, root, names)
    lime = _binned_lime(spark, root, names)
    sample_scores = forest.predict(lime.sample_values)
    d = len(names)
    conditions = [_condition(name, b, lime.edges[j]) for j, name in enumerate(names) for b in range(4)]

    place, ranks = 4 ** np.arange(d), range(min(top_labels, forest.n_classes))

    def patterns_kernel(batch):
        probs = forest.predict(batch["features"])
        likeliest = np.argsort(-probs, axis=1, kind="stable")
        scored = {"row_id": batch["row_id"], "pattern": lime.bins_of(batch["features"]) @ place}
        for rank in ranks:
            scored |= {f"class_{rank}": likeliest[:, rank], f"score_{rank}": probs[np.arange(len(probs)), likeliest[:, rank]]}
        return scored

    # Flows of one pattern meet in few batches, each of which builds the pattern's equations itself. Many
    # flows share the commonest patterns, so these are dealt out to several tasks.
    with_pattern = map_batches(x, patterns_kernel, ", ".join(
        ["row_id long, pattern long", *[f"class_{rank} int, score_{rank} double" for rank in ranks]]), columns=["row_id", "features"])
    tasks = max(x.rdd.getNumPartitions(), TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    dealt = with_pattern.repartition(tasks, "pattern", F.pmod(F.hash("row_id"), F.lit(PATTERN_PARTS))).sortWithinPartitions("pattern")

    def solve_kernel(batch):
        n = len(batch["row_id"])
        patterns, of = np.unique(batch["pattern"], return_inverse=True)
        patterns = patterns[:, None] // place % 4
        a, b = (np.array(part)[of] for part in zip(*[lime.normal_equations(p, sample_scores) for p in patterns]))
        bins, at = patterns[of], np.arange(n)
        found = []
        for rank in ranks:
            cls, score = batch[f"class_{rank}"], batch[f"score_{rank}"]
            features, weights, intercept, local = lime.explain(a, b[at, :, cls], score, k)
            wide, kept = lambda v: np.repeat(v, features.shape[1]), features.reshape(-1)
            found.append({
                "row_id": wide(batch["row_id"]), "class_id": wide(cls), "class_rank": np.full(len(kept), rank + 1),
                "rank": np.tile(np.arange(1, features.shape[1] + 1), n), "feature": kept,
                "condition": 4 * kept + np.take_along_axis(bins, features, 1).reshape(-1),
                "weight": weights.reshape(-1), "intercept": wide(intercept), "local_prediction": wide(local),
                "model_score": wide(score)})
        table = {c: np.concatenate([part[c] for part in found]) for c in found[0]}
        return table | {c: pa.array(texts).take(pa.array(table[c])) for c, texts in (("feature", names), ("condition", conditions))}

    return map_batches(dealt, solve_kernel, LIME_SCHEMA)


def lime_tabular(spark: SparkSession, root: str) -> DataFrame:
    """The five strongest local-surrogate features of every flow's predicted forest class."""
    return lime_explanations(spark, root, top_labels=1, k=5)


def lime_rules(spark: SparkSession, root: str) -> DataFrame:
    """The five strongest (condition, weight) rules for the three likeliest classes of every flow."""
    rules = lime_explanations(spark, root, top_labels=3, k=5)
    return rules.select("row_id", "class_id", "class_rank", "rank", "condition", "weight")


# ---------------------------------------------------------------- summaries

def global_importance(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by mean absolute tree Shapley value, with a softmax weight."""
    return summaries.global_importance(tree_shap(spark, root), lab_flows.top15(spark, root))


def beeswarm_table(spark: SparkSession, root: str, class_id: int = 3, bins: int = 10) -> DataFrame:
    """Binned attribution against feature value for one class (default Dos/Ddos) over all flows.

    Tasks send on one row per feature and bin, not one per flow.
    """
    names, x = _context(spark, root)
    explainer, d = PathShap(standins.load_forest(spark, root, names)), len(names)
    column = lambda i: F.element_at("features", i + 1)
    limits = x.agg(*[f(column(i)) for f in (F.min, F.max) for i in range(d)]).first()
    low, high = np.array([v or 0.0 for v in limits]).reshape(2, d)

    def kernel(batch):
        xb, phi = batch["features"], explainer.values(batch["features"])[:, :, class_id]
        width = np.where(high > low, high - low, 1.0)
        place = np.minimum(np.floor(bins * (xb - low) / width), bins - 1).astype(int) + bins * np.arange(d)
        place, phi = place.reshape(-1), phi.reshape(-1)
        least, most = np.full(d * bins, np.inf), np.full(d * bins, -np.inf)
        np.minimum.at(least, place, phi)
        np.maximum.at(most, place, phi)
        rows = np.bincount(place, minlength=d * bins)
        own = np.flatnonzero(rows)
        return {"feature": np.array(names, dtype=object)[own // bins], "bin": own % bins + 1, "rows": rows[own],
                "total": np.bincount(place, phi, d * bins)[own], "size": np.bincount(place, np.abs(phi), d * bins)[own],
                "least": least[own], "most": most[own]}

    return summaries.beeswarm(map_batches(x, kernel, "feature string, bin int, rows long, total double, size double, "
                                          "least double, most double", columns=["row_id", "features"]), names)


def _laid_out(spark: SparkSession, root: str, schema: str, layout, rows: DataFrame | None = None) -> DataFrame:
    """Explain the predicted class of every flow, or of those in ``rows`` (row_id), and lay the results out.

    ``layout(ids, phi, base, names)`` gets a block's attributions and base values.
    """
    names, x = _context(spark, root)
    forest = standins.load_forest(spark, root, names)
    explainer = PathShap(forest)

    def kernel(batch):
        at, cls = np.arange(len(batch["row_id"])), np.argmax(forest.predict(batch["features"]), axis=1)
        return layout(batch["row_id"], explainer.values(batch["features"])[at, :, cls], explainer.base[cls], names)

    chosen = x if rows is None else x.join(rows, "row_id", "left_semi")
    return map_batches(chosen, kernel, schema, columns=["row_id", "features"])


def collapse_classes(spark: SparkSession, root: str) -> DataFrame:
    """Absolute and signed mean over the seven classes per flow and feature."""
    names, x = _context(spark, root)
    explainer = PathShap(standins.load_forest(spark, root, names))
    return map_batches(x, lambda batch: layouts.collapsed(batch["row_id"], explainer.values(batch["features"]), names),
                       layouts.COLLAPSED, columns=["row_id", "features"])


def waterfall_table(spark: SparkSession, root: str, rows: DataFrame | None = None) -> DataFrame:
    """Waterfall steps from base value to predicted score: nine features, the rest merged."""
    return _laid_out(spark, root, layouts.WATERFALL, layouts.waterfall, rows)


def force_table(spark: SparkSession, root: str) -> DataFrame:
    """Forces pushing each flow's score up and down from the base value."""
    return _laid_out(spark, root, layouts.FORCE, layouts.force)


def clip_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Absolute attributions clipped at each flow's 0.5th and 99.5th percentiles."""
    return _laid_out(spark, root, layouts.CLIPPED, lambda ids, phi, base, names: layouts.clipped(ids, phi, names))


def forest_global_explanation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Mean absolute tree Shapley value per class and feature over every flow; the per-row
    attribution table is written first and the summary is read from it."""
    path = f"{out_dir or job_dir(spark, 'forest_global_explanation')}/attributions"
    tree_shap_all_classes(spark, root).write.mode("errorifexists").parquet(path)
    return summaries.class_importance(spark.read.parquet(path), lab_flows.top15(spark, root))


def _model_importance(spark: SparkSession, root: str) -> DataFrame:
    forest = tree_shap(spark, root).withColumn("model", F.lit("forest_ref"))
    net = integrated_gradients(spark, root).withColumn("model", F.lit("net_ref"))
    return summaries.model_importance(forest.unionByName(net, allowMissingColumns=True),
                                      lab_flows.top15(spark, root))


def top_features_per_model(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each stand-in model's k most important features by mean absolute attribution."""
    return _model_importance(spark, root).where(F.col("rank") <= k)


def common_features(spark: SparkSession, root: str, k: int = 5, min_models: int = 2) -> DataFrame:
    """Features in the top-k lists of at least ``min_models`` models."""
    top = top_features_per_model(spark, root, k)
    return (top.groupBy("feature").agg(F.countDistinct("model").cast("int").alias("models"),
                                       F.min("rank").cast("int").alias("best_rank"))
            .where(F.col("models") >= min_models))


NETWORK_DETERMINISTIC = ["occlusion", "saliency", "gradient_input", "integrated_gradients", "guided_backprop",
                         "deconvnet"]
NETWORK_ALL = NETWORK_DETERMINISTIC + ["smooth_grad", "var_grad", "square_grad", "lime_masking", "kernel_shap"]


def _method_means(spark: SparkSession, root: str, methods: list[str]) -> DataFrame:
    """Per (method, feature): sums of signed and absolute attributions over all flows, summed
    inside each batch first."""
    names, x = _context(spark, root)
    net = standins.load_network(spark, root)
    masks = MaskLime(len(names))
    coal = CoalitionShap(len(names))
    zero = np.zeros(len(names))

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = grad.predicted(net, xb)
        noisy = grad.noise_attributions(net, xb, cls, ids) if any(m in grad.NOISE_METHODS for m in methods) else {}
        out = {"method": [], "feature": [], "total": [], "total_abs": [], "rows": []}
        for m in methods:
            if m in noisy:
                a = noisy[m]
            elif m == "lime_masking":
                a = masks.of_network(net, xb, cls)
            elif m == "kernel_shap":
                a = coal.of_network(net, xb, cls, zero)[0]
            else:
                a = grad.GRADIENT_METHODS[m](net, xb, cls)
            out["method"] += [m] * len(names)
            out["feature"] += names
            out["total"] += list(a.sum(axis=0))
            out["total_abs"] += list(np.abs(a).sum(axis=0))
            out["rows"] += [len(ids)] * len(names)
        return {k: np.array(v, dtype=object if k in ("method", "feature") else None) for k, v in out.items()}

    sums = map_batches(x, kernel, "method string, feature string, total double, total_abs double, rows long",
                       columns=["row_id", "features"])
    return sums.groupBy("method", "feature").agg(
        (F.sum("total") / F.sum("rows")).alias("mean_attribution"),
        (F.sum("total_abs") / F.sum("rows")).alias("mean_abs_attribution"))


def mean_impact_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Mean signed attribution per feature for each deterministic network method, ranked."""
    means = _method_means(spark, root, NETWORK_DETERMINISTIC)
    return summaries.rank_by_abs(means, lab_flows.top15(spark, root)).select(
        "method", "feature", "mean_attribution", "rank")


def compare_attribution_methods(spark: SparkSession, root: str) -> DataFrame:
    """Eleven network attribution methods side by side: mean signed and absolute impact per
    feature over every flow, ranked within each method."""
    means = _method_means(spark, root, NETWORK_ALL)
    return summaries.rank_by_abs(means, lab_flows.top15(spark, root)).select(
        "method", "feature", "mean_attribution", "mean_abs_attribution", "rank")


# ---------------------------------------------------------------- explanation quality

def _forest_explainers(spark: SparkSession, root: str, names, forest):
    path = PathShap(forest)
    refs = _background(spark, root)
    zero = np.zeros((1, len(names)))
    return {
        "tree_shap": lambda xb, cls, ids: path.values(xb)[np.arange(len(cls)), :, cls],
        "baseline_shap": lambda xb, cls, ids: interventional_values(forest, xb, zero, cls)[0],
        "kernel_shap": lambda xb, cls, ids: interventional_values(forest, xb, refs, cls)[0],
    }


def _network_explainers(net, sampled):
    """Network explainers by name; those that score many random masks do it with ``sampled``."""
    out = {m: (lambda f: (lambda xb, cls, ids: f(net, xb, cls)))(grad.GRADIENT_METHODS[m]) for m in NETWORK_DETERMINISTIC}
    masks = MaskLime(net.weights[0].shape[1])
    out["lime_masking"] = lambda xb, cls, ids: masks.of_network(sampled, xb, cls)
    return out


QUALITY_SCHEMA = "model string, method string, rows long, deletion double, insertion double, mu_fidelity double, fidelity_rows long, stability double"


def _quality(spark: SparkSession, root: str, model: str, methods: list[str] | None = None,
             measures=("deletion", "insertion", "mu_fidelity", "stability")) -> DataFrame:
    names, x = _context(spark, root)
    if model == "forest_ref":
        scorer = standins.load_forest(spark, root, names)
        explainers = disturbed = _forest_explainers(spark, root, names, scorer)
    else:
        scorer = standins.load_network(spark, root)
        explainers = _network_explainers(scorer, scorer)
        # Disturbed copies are explained far more often, and lie further apart than single precision rounds.
        disturbed = _network_explainers(scorer, scorer.in_single_precision())
    chosen = {m: explainers[m] for m in (methods or explainers)}

    def kernel(batch):
        xb, ids = batch["features"], batch["row_id"]
        cls = np.argmax(scorer.predict(xb), axis=1)
        rows = {c: [] for c in ("model", "method", "rows", "deletion", "insertion", "mu_fidelity", "fidelity_rows",
                                "stability")}
        dropped = quality.subset_drops(scorer.predict, xb, cls, ids) if "mu_fidelity" in measures else None
        for m, explain in chosen.items():
            attr = explain(xb, cls, ids)
            sums = quality.batch_scores(scorer.predict, xb, cls, ids, attr, disturbed[m], measures, dropped)
            rows["model"].append(model)
            rows["method"].append(m)
            rows["rows"].append(len(ids))
            for key in ("deletion", "insertion", "mu_fidelity", "fidelity_rows", "stability"):
                rows[key].append(sums[key])
        return {k: np.array(v, dtype=object if k in ("model", "method") else None) for k, v in rows.items()}

    parts = map_batches(x, kernel, QUALITY_SCHEMA, columns=["row_id", "features"])
    return parts.groupBy("model", "method").agg(
        F.sum("rows").alias("rows"), (F.sum("deletion") / F.sum("rows")).alias("deletion"),
        (F.sum("insertion") / F.sum("rows")).alias("insertion"),
        F.try_divide(F.sum("mu_fidelity"), F.sum("fidelity_rows")).alias("mu_fidelity"),
        (F.sum("stability") / F.sum("rows")).alias("stability"))


def deletion_score(spark: SparkSession, root: str) -> DataFrame:
    """Area under the predicted-class probability as top features are zeroed (lower is better)."""
    q = _quality(spark, root, "forest_ref", ["tree_shap", "baseline_shap"], ("deletion",))
    return q.select("method", F.col("rows").cast("long"), F.col("deletion").alias("score"))


def insertion_score(spark: SparkSession, root: str) -> DataFrame:
    """Area under the probability as top features are restored onto zeros (higher is better)."""
    q = _quality(spark, root, "forest_ref", ["tree_shap", "baseline_shap"], ("insertion",))
    return q.select("method", F.col("rows").cast("long"), F.col("insertion").alias("score"))


def mu_fidelity(spark: SparkSession, root: str) -> DataFrame:
    """Mean per-flow correlation between score drops of random feature subsets and the summed
    attributions of those subsets (higher is better)."""
    q = _quality(spark, root, "forest_ref", None, ("mu_fidelity",))
    return q.select("method", F.col("rows").cast("long"), F.col("mu_fidelity").alias("score"))


def average_stability(spark: SparkSession, root: str) -> DataFrame:
    """Mean L2 distance between explanations of a flow and of slightly perturbed copies
    (network explainers; lower is better)."""
    q = _quality(spark, root, "net_ref", None, ("stability",))
    return q.select("method", F.col("rows").cast("long"), F.col("stability").alias("score"))


def explanation_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Deletion, insertion, fidelity and stability of every explainer of both stand-in models."""
    return _quality(spark, root, "forest_ref").unionByName(_quality(spark, root, "net_ref"))


def local_explanation_report(spark: SparkSession, root: str, position: int = 1) -> DataFrame:
    """One flow (by default the first in shuffled order): its Shapley waterfall steps and the
    strongest surrogate rules of its three likeliest classes, as one table."""
    chosen = lab_flows.shuffle_rows(spark, root).where(F.col("position") == position).select("row_id")
    steps = waterfall_table(spark, root, chosen)
    rules = lime_explanations(spark, root, top_labels=3, k=5, rows=chosen)
    shap_rows = steps.select("row_id", F.lit("waterfall").alias("section"), F.lit(None).cast("int").alias("class_id"),
                             F.col("step").alias("position"), "feature", F.lit(None).cast("string").alias("condition"),
                             F.col("attribution").alias("value"), "start", "end")
    lime_rows = rules.select("row_id", F.lit("lime").alias("section"), "class_id",
                             ((F.col("class_rank") - 1) * 100 + F.col("rank")).cast("int").alias("position"),
                             "feature", "condition", F.col("weight").alias("value"),
                             F.lit(None).cast("double").alias("start"), F.lit(None).cast("double").alias("end"))
    return shap_rows.unionByName(lime_rows)

