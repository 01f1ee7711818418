"""Jobs over the lab capture table (``cic_flows``): cleaning, families, sampling, splitting,
balancing, de-duplication and feature statistics.

Each job takes a session and the folder holding the input tables and returns a DataFrame.
Jobs that must store a table write it under a fresh folder in the shared checkpoint folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.hashing import uniform
from flowlens.operators import clean, features as feat, sampling
from flowlens.session import job_dir
from flowlens.sources import cic
from flowlens.sources.tables import flow_feature_names, label_map, preset_features, read_table

CLASS_COUNT = 7  # lab families: BENIGN, Bot, Brute Force, Dos/Ddos, Infiltration, PortScan, Web Attack


def _flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cic_flows")


def _families(spark: SparkSession, root: str) -> DataFrame:
    return cic.group_families(_flows(spark, root), label_map(spark, root, "cicids"))


def _known_families(spark: SparkSession, root: str) -> DataFrame:
    return _families(spark, root).where(F.col("class_id").isNotNull())


def top15(spark: SparkSession, root: str) -> list[str]:
    return preset_features(spark, root, "cicids", "top15")


def model_inputs(spark: SparkSession, root: str) -> DataFrame:
    """row_id and the scaled top15 vector x of every flow (scaled over the whole table)."""
    return cic.model_inputs(_flows(spark, root), top15(spark, root))


# ---------------------------------------------------------------- labels and families

def repair_attack_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each raw label spelling with its repaired form and row count."""
    return clean.label_repairs(_flows(spark, root))


def group_attack_families(spark: SparkSession, root: str) -> DataFrame:
    """row_id, attack family and class id of every flow."""
    return _families(spark, root).select("row_id", "family", "class_id")


def select_feature_preset(spark: SparkSession, root: str, preset: str = "top15") -> DataFrame:
    """row_id and the preset's features in rank order, values as stored ('all' keeps every feature)."""
    flows = _flows(spark, root)
    cols = flow_feature_names(flows) if preset == "all" else preset_features(spark, root, "cicids", preset)
    return flows.select("row_id", *cols)


def binarize_labels(spark: SparkSession, root: str) -> DataFrame:
    """row_id and a 0/1 indicator vector over the seven family class ids."""
    ind = F.transform(F.sequence(F.lit(0), F.lit(CLASS_COUNT - 1)),
                      lambda i: F.when(i == F.col("class_id"), 1).otherwise(0))
    return _known_families(spark, root).select("row_id", ind.alias("indicators"))


def factorize_labels(spark: SparkSession, root: str) -> DataFrame:
    """Family codes in order of first appearance in the shuffled flows."""
    fam = _families(spark, root).withColumn("_u", uniform("row_id", "shuffle", 0))
    return sampling.factorize_first_seen(fam, "family", "_u").select("family", "code", "first_row_id")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced class weights n / (K · n_class) of the families."""
    return sampling.class_weights(_known_families(spark, root)).select(
        F.col("class_id").cast("int"), "rows", "weight")


# ---------------------------------------------------------------- order, samples and splits

def shuffle_rows(spark: SparkSession, root: str) -> DataFrame:
    """row_id and its reproducible random position 1..n."""
    return sampling.shuffle_positions(_flows(spark, root).select("row_id"))


def slice_rows(spark: SparkSession, root: str, start: int = 0, end: int = 500) -> DataFrame:
    """Rows at 0-based positions [start, end) of the shuffled order."""
    return sampling.slice_positions(shuffle_rows(spark, root), start, end)


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Exactly round(fraction·n) random rows without replacement."""
    rows = _flows(spark, root).select("row_id", "capture", "label")
    return sampling.sample_exact(rows, fraction, seed=seed, purpose="sample")


def sample_per_capture(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """The same rounded random share of every capture file."""
    rows = _flows(spark, root).select("row_id", "capture", "label")
    return sampling.sample_exact(rows, fraction, seed=seed, purpose="capture_sample", by=["capture"])


def bernoulli_split(spark: SparkSession, root: str, p: float = 0.7, seed: int = 42) -> DataFrame:
    """Train/test by an independent draw per row (train when the draw ≤ p)."""
    return sampling.bernoulli_split(_flows(spark, root).select("row_id"), p=p, seed=seed)


def exact_split(spark: SparkSession, root: str, p: float = 0.8, seed: int = 0) -> DataFrame:
    """Exactly floor(p·n) random rows in train, the rest in test."""
    return sampling.exact_split(_flows(spark, root).select("row_id"), p=p, seed=seed)


def validation_holdout(spark: SparkSession, root: str, holdout: float = 0.2) -> DataFrame:
    """The last share of the train rows, in shuffled order, become validation rows."""
    train = bernoulli_split(spark, root).where(F.col("split") == "train").select("row_id")
    return sampling.validation_holdout(train, holdout=holdout).select("row_id", "role")


def background_sample(spark: SparkSession, root: str, size: int = 20, seed: int = 0) -> DataFrame:
    """A small reproducible background set with model input vectors, for Shapley explainers."""
    picked = sampling.background_sample(_flows(spark, root).select("row_id"), size=size, seed=seed)
    return picked.join(model_inputs(spark, root), "row_id").select("row_id", "features")


def stratified_folds(spark: SparkSession, root: str, folds: int = 10, repeats: int = 3) -> DataFrame:
    """Class-balanced fold of every row for each repeat."""
    return sampling.stratified_folds(_known_families(spark, root).select("row_id", "class_id"),
                                     folds=folds, repeats=repeats)


def oversample_minority(spark: SparkSession, root: str) -> DataFrame:
    """Every row once plus drawn copies topping the smallest family up to the largest."""
    return sampling.oversample_minority(_known_families(spark, root).select("row_id", "class_id"))


def balance_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every row once plus drawn copies levelling all families to the largest."""
    return sampling.balance_classes(_known_families(spark, root).select("row_id", "class_id"))


# ---------------------------------------------------------------- ingest, de-duplication, storage

def ingest_cic_captures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned flows (non-finite features null, labels repaired, families attached); rows with a
    null label are written to a quarantine table, not returned."""
    kept, quarantined = cic.ingest_flows(_flows(spark, root), label_map(spark, root, "cicids"))
    out_dir = out_dir or job_dir(spark, "ingest_cic_captures")
    quarantined.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return kept


def _ingested(spark: SparkSession, root: str) -> DataFrame:
    kept, _ = cic.ingest_flows(_flows(spark, root), label_map(spark, root, "cicids"))
    return kept


def collapse_copies(df: DataFrame, cols: list[str], carry: list[str], key: str = "row_id") -> DataFrame:
    """One row per group of rows equal in ``cols`` (nulls equal): smallest key and group size.

    min/count aggregate map-side first, so a group holding a third of all rows costs no more than
    any other group.
    """
    return df.groupBy(*cols).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("copies"),
                                 *[F.first(c).alias(c) for c in carry])


def vector_digest(df: DataFrame, features: list[str]) -> Column:
    """SHA-256 of a row's feature values, equal for equal vectors (nulls equal, and zeros of either sign).

    Rows are grouped by it in a twentieth of the room that the values themselves take."""
    kinds = dict(df.dtypes)
    texts = [(F.col(c) + F.lit(0.0) if kinds[c] == "double" else F.col(c)).cast("string") for c in features]
    return F.unhex(F.sha2(F.concat_ws(",", *[F.coalesce(text, F.lit("")) for text in texts]), 256))


def drop_duplicate_flows(spark: SparkSession, root: str) -> DataFrame:
    """Kept row_id per group of identical feature vectors and label, with the group size."""
    kept = _ingested(spark, root)
    features = flow_feature_names(_flows(spark, root))
    vectors = kept.select("row_id", "label", "family", "class_id", vector_digest(kept, features).alias("vector"))
    groups = collapse_copies(vectors, ["vector", "label"], ["family", "class_id"])
    return groups.select("row_id", "label", "family", F.col("class_id").cast("int"), "copies")


def class_distribution_by_stage(spark: SparkSession, root: str) -> DataFrame:
    """Rows per family as loaded, after de-duplication and after balancing."""
    raw = _known_families(spark, root)
    dedup = drop_duplicate_flows(spark, root).where(F.col("class_id").isNotNull())
    balanced = sampling.balance_classes(dedup.select("row_id", "class_id"))
    names = raw.groupBy("class_id").agg(F.first("family").alias("family"))

    def counted(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("class_id").agg(F.count(F.lit(1)).alias("rows")).withColumn("stage", F.lit(stage))

    stages = counted(raw, "raw").unionByName(counted(dedup, "deduplicated")).unionByName(counted(balanced, "balanced"))
    return stages.join(names, "class_id").select("stage", F.col("class_id").cast("int"), "family", "rows")


def write_prepared_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store prepared flows partitioned by split and return the rows read back."""
    prepared = cic.prepared_rows(_flows(spark, root), label_map(spark, root, "cicids"), top15(spark, root))
    path = f"{out_dir or job_dir(spark, 'write_prepared_splits')}/prepared"
    cic.write_splits(prepared, path)
    return cic.read_splits(spark, path)


# ---------------------------------------------------------------- feature statistics

def top_variance_features(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """The k features with the largest population variance (missing values as 0)."""
    flows = _flows(spark, root)
    rows = feat.top_variance(flows, flow_feature_names(flows), k)
    return spark.createDataFrame(rows, "rank int, feature string, variance double")


def feature_distances(spark: SparkSession, root: str, k: int = 16) -> DataFrame:
    """Ranked Euclidean distances between every pair of the k highest-variance features after
    min-max scaling."""
    flows = _flows(spark, root)
    chosen = [name for _, name, _ in feat.top_variance(flows, flow_feature_names(flows), k)]
    pairs = feat.pair_distances(feat.min_max_scaled(flows, chosen), chosen)
    order = sorted(range(len(pairs)), key=lambda i: pairs[i][2])
    ranks, prev, prev_rank = [0] * len(pairs), None, 0
    for pos, i in enumerate(order):
        if prev is None or pairs[i][2] != prev:
            prev_rank = pos + 1
            prev = pairs[i][2]
        ranks[i] = prev_rank
    rows = [(a, b, d, r) for (a, b, d), r in zip(pairs, ranks)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, distance double, rank int")


def bin_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Quartile bins of each model input feature over the training flows, with bounds, size,
    mean, population stddev and the smallest and largest value inside each bin."""
    names = top15(spark, root)
    train = bernoulli_split(spark, root).where(F.col("split") == "train").select("row_id")
    x = model_inputs(spark, root).join(train, "row_id")
    long = x.select(F.posexplode("features").alias("i", "v")).select(
        F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("feature"), "v")
    bounds = feat.quartile_bounds(long)
    binned = long.join(F.broadcast(bounds), "feature").withColumn(
        "bin", F.when(F.col("v") <= F.col("q1"), 0).when(F.col("v") <= F.col("q2"), 1)
        .when(F.col("v") <= F.col("q3"), 2).otherwise(3))
    stats = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("rows"), F.avg("v").alias("mean"),
                                                 F.stddev_pop("v").alias("stddev"), F.min("v").alias("vmin"),
                                                 F.max("v").alias("vmax"))
    grid = bounds.select("feature", "q1", "q2", "q3", F.explode(F.sequence(F.lit(0), F.lit(3))).alias("bin"))
    lower = F.element_at(F.array(F.lit(None).cast("double"), F.col("q1"), F.col("q2"), F.col("q3")), F.col("bin") + 1)
    upper = F.element_at(F.array(F.col("q1"), F.col("q2"), F.col("q3"), F.lit(None).cast("double")), F.col("bin") + 1)
    return (grid.join(stats, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"), "mean", "stddev", "vmin", "vmax"))


def quartile_bins(spark: SparkSession, root: str) -> DataFrame:
    """Quartile bins of each model input feature over the training flows: bounds, size, mean, stddev."""
    return bin_statistics(spark, root).select("feature", "bin", "lower", "upper", "rows", "mean", "stddev")


def random_fourier_features(spark: SparkSession, root: str, components: int = 100, gamma: float = 1.0,
                            seed: int = 0) -> DataFrame:
    """row_id and 100 random cosine features of the model input vector (RBF kernel, gamma 1)."""
    x = model_inputs(spark, root)
    weights, offsets = feat.rff_parameters(len(top15(spark, root)), components, gamma, seed)
    return feat.rff_transform(x, weights, offsets, "features", "rff", keep=["row_id"])


def rff_matrix(dim: int, components: int = 100, gamma: float = 1.0, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    return feat.rff_parameters(dim, components, gamma, seed)


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
# Each statement states, over the input tables registered as views, what the job of the same
# name returns; tests compare the jobs with them.

def _draw_sql(key: str, purpose: str, seed: int) -> str:
    return (f"(('0x' || substr(md5(CAST({key} AS VARCHAR) || ':{purpose}:{seed}'), 1, 13))::BIGINT"
            f" / 4503599627370496.0)")


REPAIRED_LABEL_SQL = (
    "CASE WHEN starts_with(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), 'Web Attack') "
    "THEN regexp_replace(regexp_replace(label, '^\\s+|\\s+$', '', 'g'), '^Web Attack[^\\pL\\pN]+', 'Web Attack - ') "
    "ELSE regexp_replace(label, '^\\s+|\\s+$', '', 'g') END")

LABEL_REPAIRS_SQL = f"""
SELECT label AS raw_label, {REPAIRED_LABEL_SQL} AS repaired, count(*) AS rows
FROM cic_flows WHERE label IS NOT NULL GROUP BY label
"""

ATTACK_FAMILIES_SQL = f"""
WITH lm AS (SELECT DISTINCT raw_label, family, class_id FROM label_map WHERE dataset = 'cicids'),
r AS (SELECT row_id, {REPAIRED_LABEL_SQL} AS label FROM cic_flows)
SELECT r.row_id, coalesce(lm.family, r.label) AS family, lm.class_id
FROM r LEFT JOIN lm ON lm.raw_label = r.label
"""

CLASS_WEIGHTS_SQL = f"""
WITH f AS ({ATTACK_FAMILIES_SQL}), c AS (SELECT class_id, count(*) AS rows FROM f WHERE class_id IS NOT NULL GROUP BY 1)
SELECT class_id, rows, (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight FROM c
"""

SHUFFLE_POSITIONS_SQL = f"""
SELECT row_id, row_number() OVER (ORDER BY {_draw_sql('row_id', 'shuffle', 0)}, row_id) AS position FROM cic_flows
"""

SLICE_ROWS_SQL = f"""
SELECT row_id, position FROM ({SHUFFLE_POSITIONS_SQL}) WHERE position - 1 >= 0 AND position - 1 < 500
"""

BERNOULLI_SPLIT_SQL = f"""
SELECT row_id, CASE WHEN {_draw_sql('row_id', 'split', 42)} <= 0.7 THEN 'train' ELSE 'test' END AS split FROM cic_flows
"""

EXACT_SPLIT_SQL = f"""
WITH r AS (SELECT row_id, row_number() OVER (ORDER BY {_draw_sql('row_id', 'exact_split', 0)}, row_id) AS p,
                  count(*) OVER () AS n FROM cic_flows)
SELECT row_id, CASE WHEN p <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM r
"""

SAMPLE_FRACTION_SQL = f"""
WITH r AS (SELECT row_id, capture, label, row_number() OVER (ORDER BY {_draw_sql('row_id', 'sample', 0)}, row_id) AS p,
                  count(*) OVER () AS n FROM cic_flows)
SELECT row_id, capture, label FROM r WHERE p <= floor(0.2 * n + 0.5)
"""

SAMPLE_PER_CAPTURE_SQL = f"""
WITH r AS (SELECT row_id, capture, label,
                  row_number() OVER (PARTITION BY capture ORDER BY {_draw_sql('row_id', 'capture_sample', 0)}, row_id) AS p,
                  count(*) OVER (PARTITION BY capture) AS n FROM cic_flows)
SELECT row_id, capture, label FROM r WHERE p <= floor(0.1 * n + 0.5)
"""

VALIDATION_HOLDOUT_SQL = f"""
WITH t AS (SELECT row_id FROM ({BERNOULLI_SPLIT_SQL}) WHERE split = 'train'),
r AS (SELECT row_id, row_number() OVER (ORDER BY {_draw_sql('row_id', 'shuffle', 0)}, row_id) AS p,
             count(*) OVER () AS m FROM t)
SELECT row_id, CASE WHEN p <= floor(0.8 * m) THEN 'fit' ELSE 'validation' END AS role FROM r
"""

STRATIFIED_FOLDS_SQL = f"""
WITH f AS (SELECT row_id, class_id FROM ({ATTACK_FAMILIES_SQL}) WHERE class_id IS NOT NULL),
x AS (SELECT f.*, r.repeat FROM f CROSS JOIN (SELECT unnest([0, 1, 2]) AS repeat) r)
SELECT repeat, row_id, class_id,
       (row_number() OVER (PARTITION BY repeat, class_id
            ORDER BY (('0x' || substr(md5(CAST(row_id AS VARCHAR) || ':fold:' || repeat || ':0'), 1, 13))::BIGINT), row_id) - 1) % 10 AS fold
FROM x
"""

FACTORIZE_SQL = f"""
WITH f AS (SELECT row_id, family, {_draw_sql('row_id', 'shuffle', 0)} AS u FROM ({ATTACK_FAMILIES_SQL}) WHERE family IS NOT NULL),
firsts AS (SELECT family, arg_min(row_id, (u, row_id)) AS first_row_id, min((u, row_id)) AS k FROM f GROUP BY family)
SELECT family, (row_number() OVER (ORDER BY k) - 1) AS code, first_row_id FROM firsts
"""
