"""Structured Streaming jobs over arriving captures and detector deliveries.

Each job reads Parquet files as they land in a source folder, keeps its progress and operator
state in a checkpoint folder, and writes micro-batches with ``foreachBatch``. Every batch's output
goes to its own ``batch_id`` partition with dynamic overwrite, so a batch replayed after a failure
replaces its earlier attempt instead of adding to it; together with the checkpoint this gives
exactly-once results across stops and restarts.

* :func:`ingest_sensor_stream` appends new sensor records of the traffic captures, dropping
  re-sent records even when the original arrived in an earlier batch (anti-join against the
  already written partitions of the same captures) and quarantining records without an alert.
* :func:`hourly_detection_counts` counts alarms per detector, hour and predicted class with a
  two-day watermark, updating hours as late deliveries arrive.
* :func:`alert_window_counts` counts sensor flows and bytes per five-minute window of flow start
  and alert, dropping re-sent records within a two-hour watermark.
* :func:`attack_alerts` scores flows with a forest as they arrive and stores one alert per attack.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowlens.functions.batches import map_batches
from flowlens.operators.clean import scale_by_max_expr
from flowlens.operators.metrics import argmax_first
from flowlens.plans.sensor import normalise_records
from flowlens.session import broadcast_if_small


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _write_batch(df: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def ingest_sensor_stream(spark: SparkSession, source: str, schema, captures: DataFrame, labels: DataFrame,
                         table_dir: str, checkpoint: str) -> StreamingQuery:
    """Start (or resume) the sensor ingest; runs until the files present now are processed."""
    lookup = labels.select(F.col("raw_label").alias("alert"), F.col("class_id").cast("int"))
    columns = [f.name for f in schema.fields]

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = normalise_records(batch.join(broadcast_if_small(captures), "capture", "left_semi")).distinct()
        labelled = rows.where(F.col("alert").isNotNull())
        if _exists(spark, f"{table_dir}/records"):
            seen_captures = [r["capture"] for r in labelled.select("capture").distinct().collect()]
            earlier = (spark.read.parquet(f"{table_dir}/records")
                       .where(F.col("capture").isin(*seen_captures) & (F.col("batch_id") < batch_id))
                       .select(*columns))
            labelled = labelled.join(earlier, [labelled[c].eqNullSafe(earlier[c]) for c in columns], "left_anti")
        kept = labelled.join(broadcast_if_small(lookup), "alert", "left").select(*columns, "class_id")
        _write_batch(kept, f"{table_dir}/records", batch_id, ["capture"])
        _write_batch(rows.where(F.col("alert").isNull()), f"{table_dir}/quarantine", batch_id, [])

    stream = spark.readStream.schema(schema).parquet(source)
    return (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_ingested(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{table_dir}/records").select(
        *[F.col(c).cast("string") if c == "capture" else F.col(c) for c in columns], "class_id")


def _latest_updates(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """Final value per key: the row written by the latest batch that updated it."""
    updates = spark.read.parquet(path)
    latest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select(*keys, *values))


def hourly_detection_counts(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                            lateness: str = "2 days") -> StreamingQuery:
    """Alarm counts per (detector, hour, predicted class), updated as deliveries arrive; a verdict_id
    that arrives again within the watermark counts once."""
    stream = (spark.readStream.schema(schema).parquet(source).where(F.col("probability").isNotNull())
              .withWatermark("scored_at", lateness).dropDuplicatesWithinWatermark(["verdict_id"]))
    counts = (stream
              .groupBy("detector", F.window("scored_at", "1 hour").alias("w"),
                       argmax_first(F.col("probability")).alias("predicted"))
              .agg(F.count(F.lit(1)).alias("verdicts"))
              .select("detector", F.col("w.start").alias("hour"), "predicted", "verdicts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id, [])

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_hourly_counts(spark: SparkSession, sink: str) -> DataFrame:
    return _latest_updates(spark, sink, ["detector", "hour", "predicted"], ["verdicts"])


def alert_window_counts(spark: SparkSession, source: str, schema, sink: str, checkpoint: str,
                        lateness: str = "2 hours") -> StreamingQuery:
    """Flows and bytes per (five-minute window of flow start, alert), re-sent records dropped."""
    columns = [f.name for f in schema.fields]
    stream = spark.readStream.schema(schema).parquet(source).withColumn(
        "started", F.timestamp_seconds("first_switched"))
    distinct = stream.withWatermark("started", lateness).dropDuplicates([*columns, "started"])
    counts = (distinct.groupBy(F.window("started", "5 minutes").alias("w"), "alert")
              .agg(F.count(F.lit(1)).alias("flows"), F.sum("in_bytes").alias("in_bytes"),
                   F.sum("out_bytes").alias("out_bytes"))
              .select(F.col("w.start").alias("window_start"), "alert", "flows", "in_bytes", "out_bytes"))

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id, [])

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_alert_windows(spark: SparkSession, sink: str) -> DataFrame:
    return _latest_updates(spark, sink, ["window_start", "alert"], ["flows", "in_bytes", "out_bytes"])


def attack_alerts(spark: SparkSession, source: str, schema, maxima: dict[str, float | None], forest, families: DataFrame,
                  sink: str, checkpoint: str) -> StreamingQuery:
    """Start (or resume) scoring flows as they arrive; every flow not judged benign (class 0) raises an alert.

    ``maxima`` holds the forest's features in order with the maxima they are scaled by, and
    ``families`` names class ids (class_id, family). Scores depend on the flow alone, so neither
    arrival order nor batch boundaries change the alerts.
    """
    def kernel(batch):
        probability = forest.predict(batch["features"])
        found = np.argmax(probability, axis=1)
        alerts = np.flatnonzero(found)
        return {"row_id": batch["row_id"][alerts], "capture": batch["capture"][alerts], "class_id": found[alerts],
                "confidence": probability[alerts, found[alerts]]}

    flows = spark.readStream.schema(schema).parquet(source).select(
        "row_id", "capture", F.array(*[scale_by_max_expr(F.col(c), top) for c, top in maxima.items()]).alias("features"))
    alerts = map_batches(flows, kernel, "row_id long, capture string, class_id int, confidence double")
    named = alerts.join(broadcast_if_small(families), "class_id", "left")

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, sink, batch_id, [])

    return named.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_attack_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts so far; a flow delivered in two files has one alert."""
    return spark.read.parquet(sink).select("row_id", "capture", "class_id", "family", "confidence").dropDuplicates(["row_id"])
