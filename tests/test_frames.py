from flowlens.operators import frames


def test_frame_helpers(spark):
    df = spark.createDataFrame([(1, "tcp", 2.0, 3), (2, "udp", 4.0, 0)], "row_id long, protocol string, rate double, prediction int")
    assert frames.select_by_type(df, "categorical") == ["protocol"]
    assert frames.select_by_type(df, "numeric") == ["row_id", "rate", "prediction"]
    aligned = frames.align_schema(df, ["rate", "service_ftp"], keep=["row_id"])
    assert aligned.columns == ["row_id", "rate", "service_ftp"] and aligned.first()["service_ftp"] == 0.0
    names = spark.createDataFrame([(3, "Dos/Ddos"), (0, "BENIGN")], "class_id int, family string")
    decoded = {r["row_id"]: r["predicted_label"] for r in frames.decode_labels(df, names).collect()}
    assert decoded == {1: "Dos/Ddos", 2: "BENIGN"}
    scores = spark.createDataFrame([("a", 0, 1.0), ("a", 1, 2.0), ("b", 1, 3.0)], "feature string, class_id int, score double")
    wide = {r["feature"]: (r["0"], r["1"]) for r in frames.merge_class_scores(scores, [0, 1]).collect()}
    assert wide == {"a": (1.0, 2.0), "b": (None, 3.0)}
    both = frames.union_captures([df.select("row_id", "rate"), df.select("row_id", "protocol")])
    assert both.count() == 4 and set(both.columns) == {"row_id", "rate", "protocol"}
    extra = spark.createDataFrame([(2, 9.0)], "row_id long, weight double")
    joined = {r["row_id"]: r["weight"] for r in frames.attach_columns(df, extra).collect()}
    assert joined == {1: None, 2: 9.0}
