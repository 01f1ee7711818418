"""Jobs over the connection-record file pair (``kdd_lines``): parsing, profiling, category
encoding, taxonomy mapping, standardisation, ANOVA feature ranking and the prepared splits.

Encoders and scalers are fitted on the train file only and applied to both files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.operators import clean, features as feat, sampling
from flowlens.session import broadcast_if_small, job_dir
from flowlens.sources import kdd
from flowlens.sources.tables import collect_small, label_map, read_table

INDICATOR_PREFIX = {"protocol_type": "Protocol_type_", "service": "service_", "flag": "flag_"}


def _records(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records, read from a stored table so that later steps don't parse again."""
    return parse_kdd_lines(spark, root)


def parse_kdd_lines(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed records of valid lines, written partitioned by file (invalid lines to a quarantine
    table with their reason); returns the records read back."""
    records, quarantine = kdd.parse_lines(read_table(spark, root, "kdd_lines"))
    out_dir = out_dir or job_dir(spark, "parse_kdd_lines")
    records.write.mode("errorifexists").partitionBy("file").parquet(f"{out_dir}/records")
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    back = spark.read.parquet(f"{out_dir}/records")
    return back.select(*[F.col(c).cast("string") if c == "file" else F.col(c) for c in kdd.record_columns()])


def split_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Valid rows, parsed columns and quarantined lines per file."""
    out = job_dir(spark, "split_sizes")
    records, quarantine = parse_kdd_lines(spark, root, out), spark.read.parquet(f"{out}/quarantine")
    ok = records.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    bad = quarantine.groupBy("file").agg(F.count(F.lit(1)).alias("quarantined"))
    return ok.join(bad, "file", "full").select(
        "file", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.lit(len(kdd.FIELDS)).cast("int").alias("columns"),
        F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"))


def category_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct values of each text column per file (a null counts as one more)."""
    recs = _records(spark, root)
    long = recs.select("file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in kdd.TEXT_FIELDS])).alias("s"))
    return long.groupBy("file", F.col("s.column_name").alias("column_name")).agg(
        (F.countDistinct("s.value") + F.max(F.col("s.value").isNull().cast("int"))).cast("long").alias("distinct"))


def top_categories(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent services per file, ties by value."""
    counts = _records(spark, root).groupBy("file", "service").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("file").orderBy(F.col("rows").desc(), F.col("service"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "file", "rank", "service", "rows")


def vocabulary(records: DataFrame) -> DataFrame:
    """Train-file indicator vocabulary: column, value, indicator name and position."""
    train = records.where(F.col("file") == kdd.TRAIN_FILE)
    parts = [train.select(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(i).alias("_c")).distinct()
             for i, c in enumerate(kdd.CATEGORY_FIELDS)]
    vocab = parts[0].unionByName(parts[1]).unionByName(parts[2])
    prefix = F.element_at(F.create_map(*[x for c, p in INDICATOR_PREFIX.items() for x in (F.lit(c), F.lit(p))]),
                          F.col("column_name"))
    w = Window.orderBy("_c", "value")
    return vocab.select("column_name", "value", F.concat(prefix, F.col("value")).alias("indicator"),
                        (F.row_number().over(w) - 1).cast("int").alias("position"))


def category_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct train values of protocol, service and flag with indicator names."""
    return vocabulary(_records(spark, root))


def kdd_category_difference(spark: SparkSession, root: str) -> DataFrame:
    """Category values present in only one of the train and test files."""
    recs = _records(spark, root)
    long = recs.select("file", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in kdd.CATEGORY_FIELDS])).alias("s"))
    seen = long.groupBy(F.col("s.column_name").alias("column_name"), F.col("s.value").alias("value")).agg(
        F.collect_set("file").alias("files"))
    return seen.where(F.size("files") == 1).select(
        "column_name", "value",
        F.when(F.col("files")[0] == kdd.TRAIN_FILE, F.lit("train_only")).otherwise(F.lit("test_only")).alias("side"))


def label_encode(spark: SparkSession, root: str) -> DataFrame:
    """Integer codes of protocol, service and flag in sorted order of train values (unseen → null)."""
    recs = _records(spark, root)
    vocab = vocabulary(recs)
    out = recs.select("line_id", *kdd.CATEGORY_FIELDS)
    for c in kdd.CATEGORY_FIELDS:
        codes = vocab.where(F.col("column_name") == c).select(
            F.col("value").alias(c), (F.row_number().over(Window.orderBy("value")) - 1).cast("int").alias(f"{c}_code"))
        out = out.join(broadcast_if_small(codes), c, "left")
    return out.select("line_id", "protocol_type_code", "service_code", "flag_code")


def _indicator_array(vocab_rows: list) -> F.Column:
    return F.array(*[F.struct(F.lit(r["column_name"]).alias("column_name"), F.lit(r["value"]).alias("value"),
                              F.lit(r["indicator"]).alias("indicator"), F.lit(r["position"]).alias("position"))
                     for r in sorted(vocab_rows, key=lambda r: r["position"])])


def _category_of(column_name: F.Column) -> F.Column:
    expr = None
    for c in kdd.CATEGORY_FIELDS:
        expr = (F.when(column_name == c, F.col(c)) if expr is None else expr.when(column_name == c, F.col(c)))
    return expr


def one_hot_kdd_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per (record, train indicator): value 1 when the record's category matches."""
    recs = _records(spark, root)
    vocab_rows = collect_small(vocabulary(recs))
    exploded = recs.select("line_id", *kdd.CATEGORY_FIELDS, F.explode(_indicator_array(vocab_rows)).alias("v"))
    return exploded.select(
        "line_id", F.col("v.indicator").alias("indicator"), F.col("v.position").alias("position"),
        F.coalesce((_category_of(F.col("v.column_name")) == F.col("v.value")).cast("int"), F.lit(0)).alias("value"))


def map_kdd_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The five-class taxonomy (Normal, DoS, Probe, R2L, U2R) of every record's attack name."""
    recs = _records(spark, root)
    tax = label_map(spark, root, "nslkdd").select(F.col("raw_label").alias("label"), F.col("family").alias("class_name"),
                                                  F.col("class_id").cast("int"))
    return recs.select("line_id", "file", "label").join(broadcast_if_small(tax), "label", "left").select(
        "line_id", "file", "label", "class_id", "class_name")


def standardized(records: DataFrame) -> DataFrame:
    """line_id, file and the 38 numeric fields standardised with train mean and population std."""
    stats = clean.population_stats(records.where(F.col("file") == kdd.TRAIN_FILE), kdd.NUMERIC_FIELDS)
    return records.select("line_id", "file", *[clean.standardize_expr(F.col(c), *stats[c]).alias(c)
                                               for c in kdd.NUMERIC_FIELDS])


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric fields of both files standardised with the train file's statistics."""
    return standardized(_records(spark, root))


def _train_classes(spark: SparkSession, root: str) -> DataFrame:
    recs = _records(spark, root).where(F.col("file") == kdd.TRAIN_FILE)
    tax = label_map(spark, root, "nslkdd").select(F.col("raw_label").alias("label"), F.col("class_id").cast("int"))
    return recs.join(broadcast_if_small(tax), "label", "inner")


def anova_f_scores(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest ANOVA F of each numeric field for each of the five classes (train file)."""
    classes = {r["class_id"] for r in collect_small(label_map(spark, root, "nslkdd").select("class_id").distinct())}
    rows = feat.one_vs_rest_f(_train_classes(spark, root), kdd.NUMERIC_FIELDS, classes=classes)
    return spark.createDataFrame(rows, "class_id int, feature string, f_score double")


def k_best(scores: DataFrame, k: int = 15) -> DataFrame:
    totals = scores.groupBy("feature").agg(F.coalesce(F.sum("f_score"), F.lit(0.0)).alias("total_f"))
    w = Window.orderBy(F.col("total_f").desc(), F.col("feature"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "rank", "feature", "total_f")


def select_k_best_features(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """The k fields with the largest ANOVA F summed over classes."""
    return k_best(anova_f_scores(spark, root), k)


def feature_names(spark: SparkSession, root: str) -> list[str]:
    """The columns of the feature vector of ``prepared_features``, in order."""
    rows = sorted(collect_small(vocabulary(_records(spark, root))), key=lambda r: r["position"])
    return [*kdd.NUMERIC_FIELDS, *(f"{r['column_name']}_{r['value']}" for r in rows)]


def prepared_features(spark: SparkSession, root: str, unnamed: bool = False) -> DataFrame:
    """line_id, split (train/test), class_id and the feature vector: 38 standardised fields then
    the train-vocabulary indicators. Lines with a label outside the taxonomy are left out, or have
    a null class_id if ``unnamed``."""
    recs = _records(spark, root)
    vocab_rows = collect_small(vocabulary(recs))
    std = standardized(recs)
    indicators = [(F.col(r["column_name"]) == F.lit(r["value"])).cast("double")
                  for r in sorted(vocab_rows, key=lambda r: r["position"])]
    tax = label_map(spark, root, "nslkdd").select(F.col("raw_label").alias("label"), F.col("class_id").cast("int"))
    base = recs.select("line_id", "label", *kdd.CATEGORY_FIELDS).join(std, "line_id")
    labelled = base.join(broadcast_if_small(tax), "label", "left" if unnamed else "inner")
    split = F.when(F.col("file") == kdd.TRAIN_FILE, F.lit("train")).otherwise(F.lit("test"))
    return labelled.select(
        "line_id", split.alias("split"), "class_id",
        F.array(*[F.col(c) for c in kdd.NUMERIC_FIELDS], *[F.coalesce(i, F.lit(0.0)) for i in indicators]).alias("features"))


def kdd_prepare_splits(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Framework preparation: parse, encode, map taxonomy, standardise, oversample the train
    minority class and store the splits partitioned by split; returns the stored rows."""
    prepared = prepared_features(spark, root)
    train = prepared.where(F.col("split") == "train")
    drawn = sampling.oversample_minority(train.select(F.col("line_id").alias("row_id"), "class_id"))
    train_rows = drawn.join(train.select(F.col("line_id").alias("source_row_id"), "features"), "source_row_id").select(
        F.lit("train").alias("split"), F.col("source_row_id").alias("line_id"), "copy_no", "class_id", "features")
    test_rows = prepared.where(F.col("split") == "test").select(
        "split", "line_id", F.lit(0).cast("long").alias("copy_no"), "class_id", "features")
    path = f"{out_dir or job_dir(spark, 'kdd_prepare_splits')}/prepared"
    train_rows.unionByName(test_rows).write.mode("errorifexists").partitionBy("split").parquet(path)
    back = spark.read.parquet(path)
    return back.select(F.col("split").cast("string"), "line_id", "copy_no", "class_id", "features")
