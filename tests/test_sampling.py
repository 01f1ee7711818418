import math

from pyspark.sql import functions as F

from flowlens.operators import sampling


def _rows(spark, sizes):
    data = []
    rid = 0
    for cls, n in sizes.items():
        for _ in range(n):
            data.append((rid, cls))
            rid += 1
    return spark.createDataFrame(data, "row_id long, class_id int")


def test_exact_split_and_sample_counts(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "row_id")
    split = sampling.exact_split(df, p=0.8).groupBy("split").count().collect()
    counts = {r["split"]: r["count"] for r in split}
    assert counts["train"] == math.floor(0.8 * 1003) and counts["test"] == 1003 - math.floor(0.8 * 1003)
    assert sampling.sample_exact(df, 0.2).count() == math.floor(0.2 * 1003 + 0.5)
    bigger = {r["row_id"] for r in sampling.sample_exact(df, 0.3).collect()}
    assert {r["row_id"] for r in sampling.sample_exact(df, 0.2).collect()} <= bigger


def test_bernoulli_split_depends_on_key_only(spark):
    df = spark.range(0, 300).withColumnRenamed("id", "row_id")
    a = {r["row_id"]: r["split"] for r in sampling.bernoulli_split(df).collect()}
    b = {r["row_id"]: r["split"] for r in sampling.bernoulli_split(df.where("row_id < 150").repartition(5)).collect()}
    assert all(a[k] == v for k, v in b.items())


def test_oversample_and_balance_worked_case(spark):
    df = _rows(spark, {0: 6, 1: 3, 2: 1})
    over = sampling.oversample_minority(df).groupBy("class_id").count().collect()
    assert {r["class_id"]: r["count"] for r in over} == {0: 6, 1: 3, 2: 6}
    bal = sampling.balance_classes(df)
    assert {r["class_id"]: r["count"] for r in bal.groupBy("class_id").count().collect()} == {0: 6, 1: 6, 2: 6}
    src = {r["row_id"]: r["class_id"] for r in df.collect()}
    for r in bal.collect():
        assert src[r["source_row_id"]] == r["class_id"]
    assert bal.where((F.col("class_id") == 0) & (F.col("copy_no") > 0)).count() == 0


def test_folds_are_balanced(spark):
    df = _rows(spark, {0: 57, 1: 13, 2: 4})
    folds = sampling.stratified_folds(df, folds=10, repeats=3)
    sizes = folds.groupBy("repeat", "class_id", "fold").count().groupBy("repeat", "class_id").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r["spread"] <= 1 for r in sizes)
    assert folds.groupBy("repeat").count().collect()[0]["count"] == 74


def test_factorize_first_seen(spark):
    df = spark.createDataFrame([(1, "b", 0.1), (2, "a", 0.2), (3, "b", 0.3), (4, "c", 0.4)],
                               "row_id long, family string, u double")
    got = {r["family"]: r["code"] for r in sampling.factorize_first_seen(df, "family", "u").collect()}
    assert got == {"b": 0, "a": 1, "c": 2}


def test_class_weights_sum(spark):
    df = _rows(spark, {0: 6, 1: 3, 2: 1})
    rows = sampling.class_weights(df).collect()
    assert abs(sum(r["rows"] * r["weight"] for r in rows) - 10) < 1e-9
