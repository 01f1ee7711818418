from pyspark.sql import functions as F

from flowlens.plans import kdd
from flowlens.plans.connection_attacks import name_connection_attacks


def test_every_test_record_is_named(spark, small):
    named = name_connection_attacks(spark, small, trees=5, depth=5).cache()
    actual = kdd.map_kdd_taxonomy(spark, small)
    tests = kdd.parse_kdd_lines(spark, small).where("file = 'kdd_test.csv'")
    assert named.count() == tests.count() == named.join(tests, "line_id").count()
    assert named.columns == ["line_id", "actual_class", "predicted_class", "normal", "dos", "probe", "r2l", "u2r"]
    rows = named.collect()
    assert all(0 <= score <= 1 for r in rows for score in r[3:])
    known = [r for r in rows if r.actual_class]
    shares = named.dropna(subset=["actual_class"]).groupBy("actual_class").count().agg(F.max("count")).first()[0]
    assert sum(r.actual_class == r.predicted_class for r in known) > shares
    assert {r.actual_class for r in known} <= {r.class_name for r in actual.select("class_name").distinct().collect()}
