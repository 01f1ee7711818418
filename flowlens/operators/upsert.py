"""Upsert of detector deliveries into a current-verdict table kept as Parquet snapshots.

Layout under the table folder:

* ``current/version=<n>``: the full current table after commit n;
* ``ledger/version=<n>``: verdict ids applied by commit n, so a repeated delivery is never
  counted twice and re-merging the same input leaves the table unchanged;
* ``log``: one row per committed version; readers use the largest logged version, so a commit
  interrupted before its log row is invisible and is simply rewritten on retry.

Merging is associative and commutative (latest delivery by (scored_at, verdict_id), delivery
counts summed), so batches may arrive in any number and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.metrics import latest_deliveries

KEYS = ["detector", "row_id"]
SCHEMA = "detector string, row_id long, verdict_id long, scored_at timestamp, probability array<double>, deliveries long"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def current_version(spark: SparkSession, table_dir: str) -> int:
    """Largest committed version, 0 for an empty table."""
    if not _exists(spark, f"{table_dir}/log"):
        return 0
    row = spark.read.parquet(f"{table_dir}/log").agg(F.max("version").alias("v")).first()
    return int(row["v"] or 0)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-verdict table (empty before the first commit)."""
    version = current_version(spark, table_dir)
    if version == 0:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.parquet(f"{table_dir}/current/version={version}")


def merge_verdicts(spark: SparkSession, batch: DataFrame, table_dir: str) -> int:
    """Merge one batch of deliveries; returns the version now current (unchanged if nothing new)."""
    version = current_version(spark, table_dir)
    fresh = batch.select("verdict_id", "detector", "row_id", "scored_at", "probability").dropDuplicates(["verdict_id"])
    if version > 0:
        applied = spark.read.parquet(f"{table_dir}/ledger").where(F.col("version") <= version).select("verdict_id")
        fresh = fresh.join(applied, "verdict_id", "left_anti")
    fresh = fresh.cache()
    try:
        if fresh.limit(1).count() == 0:
            return version
        incoming = latest_deliveries(fresh, KEYS)
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        combined = read_current(spark, table_dir).select(*columns).unionByName(incoming.select(*columns))
        merged = combined.groupBy(*KEYS).agg(
            F.max(F.struct("scored_at", "verdict_id", "probability")).alias("_l"),
            F.sum("deliveries").alias("deliveries"))
        merged = merged.select(*KEYS, "_l.verdict_id", "_l.scored_at", "_l.probability",
                               F.col("deliveries").cast("long"))
        nxt = version + 1
        merged.write.mode("overwrite").parquet(f"{table_dir}/current/version={nxt}")
        fresh.select("verdict_id").write.mode("overwrite").parquet(f"{table_dir}/ledger/version={nxt}")
        spark.createDataFrame([(nxt,)], "version int").write.mode("append").parquet(f"{table_dir}/log")
        return nxt
    finally:
        fresh.unpersist()
