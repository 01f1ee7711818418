from flowlens.sources import kdd

GOOD = ("0,tcp,http,SF,181,5450,0,0,0,0,0,1,0,0,0,0,0,0,0,0,0,0,8,8,0.00,0.00,0.00,0.00,1.00,0.00,0.00,"
        "9,9,1.00,0.00,0.11,0.00,0.00,0.00,0.00,0.00,normal,21")


def test_parse_quirks(spark):
    # made-up connection lines covering each malformation the parser must handle
    lines = [
        (1, "kdd_train.csv", 1, GOOD),
        (2, "kdd_train.csv", 2, GOOD + "\r"),
        (3, "kdd_train.csv", 3, GOOD.replace(",tcp,http,", ", tcp, http, ") + "  "),
        (4, "kdd_train.csv", 4, ""),
        (5, "kdd_train.csv", 5, GOOD[:60]),
        (6, "kdd_train.csv", 6, GOOD.replace("181", "x181")),
        (7, "kdd_test.csv", 1, GOOD.rsplit(",", 1)[0]),
        (8, "kdd_test.csv", 2, GOOD + "," + GOOD),
        (9, "kdd_test.csv", 3, GOOD.replace(",5450,", ",54.5,")),
    ]
    df = spark.createDataFrame(lines, "line_id long, file string, line_no long, line string")
    records, quarantine = kdd.parse_lines(df)
    ok = {r["line_id"]: r for r in records.collect()}
    assert set(ok) == {1, 2, 3, 7}
    assert ok[3]["protocol_type"] == "tcp" and ok[3]["difficulty"] == 21
    assert ok[7]["difficulty"] is None and ok[1]["src_bytes"] == 181 and ok[1]["same_srv_rate"] == 1.0
    reasons = {r["line_id"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {4: "empty line", 5: "field count", 6: "unparsable number", 8: "field count",
                       9: "unparsable number"}
