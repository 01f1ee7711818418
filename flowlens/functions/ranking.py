"""Global and per-group positions without a single-task window.

A window ordered over a whole table (or over one dominant class) runs in one task. Here the order
key is a draw in [0, 1), so rows are first cut into equal-width buckets of that key. Each bucket is
counted, the counts become offsets through a window over the small count table, and
``row_number`` runs inside each bucket only. Bucket sizes stay near ``rows_per_bucket`` even when
one group holds a third of all rows, because the draw is uniform within every group.

Other keys, such as scores that crowd near 0, are cut into ranges by a sample of their values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.session import broadcast_if_small, cut_lineage

DEFAULT_ROWS_PER_BUCKET = 1 << 20


def positions(df: DataFrame, order: str, tie: str, by: Sequence[str] = (), name: str = "position",
              rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add ``name``: the 1-based rank of each row by (``order``, ``tie``) within the ``by`` groups.

    ``order`` must hold values in [0, 1), such as a hash draw; ``tie`` breaks equal draws.
    """
    by = list(by)
    total = df.count()
    buckets = max(1, math.ceil(total / rows_per_bucket))
    bucketed = df.withColumn(
        "_bucket", F.least(F.floor(F.col(order) * buckets), F.lit(buckets - 1)).cast("int"))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*by, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = bucketed.join(broadcast_if_small(offsets), on=[*by, "_bucket"], how="inner")
    within = Window.partitionBy(*by, "_bucket").orderBy(F.col(order), F.col(tie))
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long")).drop(
        "_bucket", "_offset")


def ordered_ranges(df: DataFrame, by: Sequence[str], order: str, name: str = "_range") -> DataFrame:
    """Add ``name``: the number of the row's range in the order of ``by`` and then descending ``order``.

    Ranges hold about equally many rows however the values are spread; equal keys share a range. The
    result is stored, since the cuts come from a sample and must not change between two passes.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *by, F.col(order).desc())
    return cut_lineage(ranged.withColumn(name, F.spark_partition_id()))
