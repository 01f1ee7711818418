from pyspark.sql import functions as F

from flowlens.functions.hashing import uniform, uniform_value
from flowlens.functions.ranking import ordered_ranges, positions
from flowlens.operators.metrics import running_desc


def test_draw_matches_python_and_worked_value(spark):
    row = spark.range(7, 8).select(uniform("id", "split", 42).alias("u")).first()
    assert row["u"] == uniform_value(7, "split", 42)
    assert abs(row["u"] - 0.3896062632564019) < 1e-15


def test_positions_are_dense_and_partition_independent(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "row_id").withColumn("u", uniform("row_id", "t", 1))
    # tiny buckets force several offsets per group, including the hot group g = 0
    df = df.withColumn("g", F.when(F.col("row_id") % 3 == 0, 1).otherwise(0))
    got = positions(df.repartition(7), "u", "row_id", by=["g"], rows_per_bucket=13).collect()
    expected = {}
    for g in (0, 1):
        members = sorted((r["u"], r["row_id"]) for r in df.where(F.col("g") == g).collect())
        expected.update({rid: i + 1 for i, (_, rid) in enumerate(members)})
    assert {r["row_id"]: r["position"] for r in got} == expected


def test_ranges_stay_even_for_crowded_values(spark):
    # nearly all values lie close to 0, a few spread up to 1, and one group holds most rows
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, "b").otherwise("a").alias("g"),
                                    F.pow(F.col("id") / 20_000, 12).alias("v"), F.lit(1).alias("n"))
    sizes = [r["count"] for r in ordered_ranges(df, ["g"], "v").groupBy("_range").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.5 * min(sizes)
    got = running_desc(df, ["g"], "v", ["n"]).collect()
    for group in "ab":
        sums = [r["cum_n"] for r in sorted((r for r in got if r["g"] == group), key=lambda r: -r["v"])]
        assert sums == list(range(1, len(sums) + 1))
