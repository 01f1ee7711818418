"""Connected components of a table of links, in rounds that each cost two grouped shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node: columns node and component (its smallest node).

    ``links`` has columns a and b of one type; direction and repeats don't matter. Each round hangs
    the larger neighbours of every node below its smallest neighbour, then the smaller ones, which
    turns components into stars; it ends when a round changes nothing. Only two checksums reach the
    Spark driver.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(edges.select("v", "v").distinct()))
        before = state
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        edges = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = (edges.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
                 .where("u != v").distinct())
        edges = cut_lineage(edges)
