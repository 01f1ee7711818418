import datetime
import os
import tempfile

from pyspark.sql import functions as F

from flowlens.operators import upsert
from flowlens.plans import lab_flows


def _deliveries(spark):
    t = datetime.datetime(2026, 5, 1, 12, 0)
    # made-up detector deliveries: re-sends, a re-score, a tie on scored_at and an unscored delivery
    rows = [
        (1, "a", 10, t, [0.9, 0.1]), (2, "a", 10, t + datetime.timedelta(hours=1), [0.2, 0.8]),
        (3, "a", 11, t, [0.5, 0.5]), (4, "a", 11, t, [0.4, 0.6]), (5, "b", 10, t, None),
        (6, "b", 10, t - datetime.timedelta(days=1), [1.0, 0.0]), (7, "b", 12, t, [0.0, 1.0]),
    ]
    return spark.createDataFrame(rows, "verdict_id long, detector string, row_id long, scored_at timestamp, probability array<double>")


def _table(spark, batches):
    folder = tempfile.mkdtemp(prefix="flowlens-upsert-")
    for b in batches:
        upsert.merge_verdicts(spark, b, folder)
    return folder, sorted(tuple(r) for r in upsert.read_current(spark, folder).collect())


def test_merge_is_order_free_and_idempotent(spark):
    all_rows = _deliveries(spark)
    first = all_rows.where("verdict_id <= 3")
    rest = all_rows.where("verdict_id > 3")
    _, at_once = _table(spark, [all_rows])
    _, forward = _table(spark, [first, rest])
    folder, backward = _table(spark, [rest, first])
    assert at_once == forward == backward
    version = upsert.current_version(spark, folder)
    assert upsert.merge_verdicts(spark, all_rows, folder) == version
    by_key = {(r[0], r[1]): r for r in at_once}
    assert by_key[("a", 10)][2] == 2 and by_key[("a", 10)][5] == 2
    assert by_key[("a", 11)][2] == 4
    assert by_key[("b", 10)][2] == 5 and by_key[("b", 10)][4] is None


def test_duplicate_flows_conserve_rows_and_are_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    groups = lab_flows.drop_duplicate_flows(spark, root)
    ingested = lab_flows.ingest_cic_captures(spark, root)
    assert groups.agg(F.sum("copies")).first()[0] == ingested.count()
    kept = ingested.join(groups.select("row_id"), "row_id")
    again = lab_flows.collapse_copies(kept, [c for c in kept.columns if c not in ("row_id", "capture", "family", "class_id")],
                                      ["family", "class_id"])
    assert again.where("copies > 1").count() == 0 and again.count() == groups.count()
