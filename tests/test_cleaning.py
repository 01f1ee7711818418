from pyspark.sql import functions as F

from flowlens.operators.clean import repair_label, scale_by_max, standardize_expr, population_stats
from flowlens.plans import lab_flows


def test_label_repair(spark):
    # made-up labels with corrupted separators and stray spaces
    raw = ["Web Attack � XSS", "Web Attack \x96 Brute Force", "Web Attack – Sql Injection",
           " BENIGN", "BENIGN ", "Web Attack - XSS", "DoS Hulk"]
    df = spark.createDataFrame([(r,) for r in raw], "label string")
    got = [r[0] for r in df.select(repair_label(F.col("label"))).collect()]
    assert got == ["Web Attack - XSS", "Web Attack - Brute Force", "Web Attack - Sql Injection", "BENIGN", "BENIGN",
                   "Web Attack - XSS", "DoS Hulk"]
    again = df.select(repair_label(F.col("label")).alias("label")).select(repair_label(F.col("label"))).collect()
    assert [r[0] for r in again] == got


def test_scale_by_max_worked_cases(spark):
    df = spark.createDataFrame([(-4.0, 0.0, float("inf")), (2.0, 0.0, float("nan")), (None, 0.0, 1.0)],
                               "a double, b double, c double")
    rows = scale_by_max(df, ["a", "b", "c"]).collect()
    assert [r["a"] for r in rows] == [-2.0, 1.0, 0.0]
    assert [r["b"] for r in rows] == [0.0, 0.0, 0.0]
    assert [r["c"] for r in rows] == [0.0, 0.0, 1.0]


def test_standardize_worked_case(spark):
    df = spark.createDataFrame([(-4.0, 3.0), (2.0, 3.0)], "a double, b double")
    stats = population_stats(df, ["a", "b"])
    rows = df.select(standardize_expr(F.col("a"), *stats["a"]).alias("a"),
                     standardize_expr(F.col("b"), *stats["b"]).alias("b")).collect()
    assert [r["a"] for r in rows] == [-1.0, 1.0] and [r["b"] for r in rows] == [0.0, 0.0]


def test_vector_digest_tells_vectors_apart(spark):
    rows = [(0.0, 5.0, 1), (-0.0, 5.0, 1), (None, 5.0, 1), (5.0, None, 1), (0.1, 5.0, 1), (0.1 + 2e-17, 5.0, 1), (0.1, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c long")
    digests = [bytes(r[0]) for r in df.select(lab_flows.vector_digest(df, ["a", "b", "c"])).collect()]
    same = [[i for i, other in enumerate(digests) if other == d] for d in digests]
    assert same == [[0, 1], [0, 1], [2], [3], [4], [5], [6]]


def test_duplicates_are_grouped_without_their_values(spark, small):
    plan = lab_flows.drop_duplicate_flows(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "flow_duration" not in plan.split("Aggregate [")[1].split("]")[0]
