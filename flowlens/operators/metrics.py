"""Detection metrics from scored flows: effective verdicts, confusion matrices, one-vs-rest
outcomes, per-class and pooled figures, classification reports, ROC curves and areas, log loss.

Row-sized inputs are reduced by partial aggregates (counts per detector, class and score) before
anything is ordered; the only ordered pass (ROC running sums) runs inside score ranges, so no
window spans a whole detector's verdicts in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.ranking import ordered_ranges
from flowlens.session import broadcast_if_small

CLIP = 1e-15


def argmax_first(scores: Column) -> Column:
    """0-based index of the first largest entry (an all-zero vector gives 0)."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def latest_deliveries(verdicts: DataFrame, keys=("detector", "row_id")) -> DataFrame:
    """Per key, the delivery with the latest scored_at, ties to the larger verdict_id, plus the
    number of deliveries. A partial max over a struct, so a hot key costs one combined row."""
    agg = verdicts.groupBy(*keys).agg(
        F.max(F.struct("scored_at", "verdict_id", "probability")).alias("_latest"),
        F.count(F.lit(1)).alias("deliveries"))
    return agg.select(*keys, F.col("_latest.verdict_id").alias("verdict_id"),
                      F.col("_latest.scored_at").alias("scored_at"),
                      F.col("_latest.probability").alias("probability"), "deliveries")


def effective_verdicts(verdicts: DataFrame, flow_classes: DataFrame) -> DataFrame:
    """Latest verdict per (detector, row_id) with a score vector and a flow of known class:
    detector, row_id, verdict_id, probability, actual and predicted class."""
    latest = latest_deliveries(verdicts).where(F.col("probability").isNotNull())
    known = flow_classes.where(F.col("class_id").isNotNull()).select("row_id", F.col("class_id").alias("actual"))
    return (latest.join(known, "row_id")
            .select("detector", "row_id", "verdict_id", "probability", F.col("actual").cast("int"),
                    argmax_first(F.col("probability")).alias("predicted")))


def confusion(eff: DataFrame) -> DataFrame:
    """Square zero-filled (detector, actual, predicted, n) over each detector's sorted class set."""
    counts = eff.groupBy("detector", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    classes = counts.groupBy("detector").agg(
        F.array_sort(F.array_union(F.collect_set("actual"), F.collect_set("predicted"))).alias("_cls"))
    grid = (classes.select("detector", F.explode("_cls").alias("actual"), "_cls")
            .select("detector", "actual", F.explode("_cls").alias("predicted")))
    return (grid.join(counts, ["detector", "actual", "predicted"], "left")
            .select("detector", F.col("actual").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def outcomes(conf: DataFrame) -> DataFrame:
    """tp, fp, fn, tn per detector and class of its class set."""
    total = conf.groupBy("detector").agg(F.sum("n").alias("_all"))
    diag = conf.where(F.col("actual") == F.col("predicted")).select(
        "detector", F.col("actual").alias("class_id"), F.col("n").alias("tp"))
    col_sum = conf.groupBy("detector", F.col("predicted").alias("class_id")).agg(F.sum("n").alias("_pred"))
    row_sum = conf.groupBy("detector", F.col("actual").alias("class_id")).agg(F.sum("n").alias("_act"))
    joined = diag.join(col_sum, ["detector", "class_id"]).join(row_sum, ["detector", "class_id"]).join(total, "detector")
    return joined.select(
        "detector", F.col("class_id").cast("int"), F.col("tp").cast("long"),
        (F.col("_pred") - F.col("tp")).cast("long").alias("fp"),
        (F.col("_act") - F.col("tp")).cast("long").alias("fn"),
        (F.col("_all") - F.col("_pred") - F.col("_act") + F.col("tp")).cast("long").alias("tn"))


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def rate_metrics(tp: Column, fp: Column, fn: Column, tn: Column, eps: float = 0.0) -> dict[str, Column]:
    """accuracy, precision, recall, f1, balanced accuracy and MCC; undefined → NULL."""
    tp, fp, fn, tn = (c.cast("double") for c in (tp, fp, fn, tn))
    e = F.lit(float(eps))
    n = tp + fp + fn + tn
    precision = F.try_divide(tp, tp + fp + e)
    recall = F.try_divide(tp, tp + fn + e)
    specificity = F.try_divide(tn, tn + fp + e)
    denom = (tp + fp + e) * (tp + fn + e) * (tn + fp + e) * (tn + fn + e)
    return {
        "accuracy": F.try_divide(tp + tn, n),
        "precision": precision,
        "recall": recall,
        "f1": F.try_divide(F.lit(2.0) * precision * recall, precision + recall),
        "balanced_accuracy": (recall + specificity) / F.lit(2.0),
        "mcc": F.when(denom > 0, (tp * tn - fp * fn) / F.sqrt(denom)),
    }


def class_metrics(outc: DataFrame, eps: float = 0.0) -> DataFrame:
    """Per detector and class: accuracy, precision, recall, f1, balanced accuracy, mcc."""
    m = rate_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"), eps)
    return outc.select("detector", "class_id", *[v.alias(k) for k, v in m.items()])


def pooled(outc: DataFrame, eff: DataFrame, eps: float = 0.0) -> DataFrame:
    """Figures on one-vs-rest counts summed over classes, with the plain accuracy beside them."""
    sums = outc.groupBy("detector").agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")])
    m = rate_metrics(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"), eps)
    plain = eff.groupBy("detector").agg(
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("plain_accuracy"))
    return sums.select("detector", *[v.alias(k) for k, v in m.items()]).join(plain, "detector")


def report(outc: DataFrame) -> DataFrame:
    """Classification report rows: per class, 'accuracy', 'macro avg' and 'weighted avg'."""
    p = F.coalesce(F.try_divide(_d("tp"), _d("tp") + _d("fp")), F.lit(0.0))
    r = F.coalesce(F.try_divide(_d("tp"), _d("tp") + _d("fn")), F.lit(0.0))
    per = outc.select("detector", "class_id", p.alias("precision"), r.alias("recall"),
                      (F.col("tp") + F.col("fn")).alias("support"),
                      (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("_n"), "tp")
    per = per.withColumn("f1", F.coalesce(F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"),
                                                       F.col("precision") + F.col("recall")), F.lit(0.0)))
    totals = per.groupBy("detector").agg(
        F.first("_n").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"), F.sum("support").alias("ws"))
    null_id = F.lit(None).cast("int")
    acc = F.col("correct") / F.col("n")
    summary = totals.select("detector", F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("row"), (F.col("wp") / F.col("ws")).alias("precision"),
                 (F.col("wr") / F.col("ws")).alias("recall"), (F.col("wf") / F.col("ws")).alias("f1")),
    )).alias("s"), "n").select("detector", "s.row", null_id.alias("class_id"), "s.precision", "s.recall", "s.f1",
                               F.col("n").cast("long").alias("support"))
    classes = per.select("detector", F.lit("class").alias("row"), F.col("class_id").cast("int"), "precision",
                         "recall", "f1", F.col("support").cast("long"))
    return classes.unionByName(summary)


def score_counts(eff: DataFrame, classes: int) -> DataFrame:
    """Positives and negatives per (detector, class, distinct score): the ROC input, combined map-side."""
    per_class = eff.select("detector", "actual", F.posexplode(
        F.slice(F.col("probability"), 1, classes)).alias("class_id", "score"))
    return per_class.groupBy("detector", "class_id", "score").agg(
        F.sum((F.col("actual") == F.col("class_id")).cast("long")).alias("pos"),
        F.sum((F.col("actual") != F.col("class_id")).cast("long")).alias("neg"))


def running_desc(df: DataFrame, by: list[str], order: str, values: list[str]) -> DataFrame:
    """Running sums of ``values`` in descending ``order`` within ``by``.

    Rows are summed up within ranges of equal size, and each range starts from the sum of those before.
    """
    ranged = ordered_ranges(df, by, order)
    sums = ranged.groupBy(*by, "_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_range", *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}")
                                           for v in values])
    inner = Window.partitionBy(*by, "_range").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(broadcast_if_small(offsets), [*by, "_range"]).select(
        *df.columns, *[(F.col(f"_o_{v}") + F.sum(v).over(inner)).alias(f"cum_{v}") for v in values])


def roc_points(counts: DataFrame) -> DataFrame:
    """fpr and tpr at every distinct score threshold (score ≥ threshold counts as positive)."""
    totals = counts.groupBy("detector", "class_id").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    cum = running_desc(counts, ["detector", "class_id"], "score", ["pos", "neg"])
    return cum.join(totals, ["detector", "class_id"]).select(
        "detector", F.col("class_id").cast("int"), F.col("score").alias("threshold"),
        F.try_divide(_d("cum_neg"), _d("N")).alias("fpr"), F.try_divide(_d("cum_pos"), _d("P")).alias("tpr"),
        "pos", "neg", "cum_neg", "P", "N")


def roc_areas(points: DataFrame) -> DataFrame:
    """Area per (detector, class): P(random positive outscores random negative), ties half."""
    term = _d("pos") * (_d("N") - _d("cum_neg") + F.lit(0.5) * _d("neg"))
    sums = points.groupBy("detector", "class_id").agg(
        F.sum(term).alias("_s"), F.first("P").alias("_P"), F.first("N").alias("_N"))
    return sums.select("detector", "class_id", F.when((F.col("_P") > 0) & (F.col("_N") > 0),
                                                      F.col("_s") / (_d("_P") * _d("_N"))).alias("auc"))


def with_macro(per_class: DataFrame, value: str) -> DataFrame:
    """Append one row per detector with null class_id holding the mean of the non-null values."""
    macro = per_class.groupBy("detector").agg(F.avg(value).alias(value)).select(
        "detector", F.lit(None).cast("int").alias("class_id"), value)
    return per_class.select("detector", F.col("class_id").cast("int"), value).unionByName(macro)


def log_loss(eff: DataFrame) -> DataFrame:
    """Mean −ln of the actual class's score, clipped to [1e-15, 1 − 1e-15]."""
    p = F.coalesce(F.element_at(F.col("probability"), F.col("actual") + 1), F.lit(0.0))
    clipped = F.least(F.greatest(p, F.lit(CLIP)), F.lit(1.0 - CLIP))
    return eff.groupBy("detector").agg(F.count(F.lit(1)).alias("verdicts"), F.avg(-F.log(clipped)).alias("log_loss"))
