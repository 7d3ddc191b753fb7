"""Connected components of a large edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglake.llm.work import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two long columns; the result has ``node`` and ``component``. Each pass
    links every node's larger neighbours, then its smaller ones, to the smallest node in
    sight, so that components shrink to stars. Passes end when the edges no longer change;
    only that comparison's two numbers reach the driver. Minima are combined before each
    shuffle, so a node with very many edges does not gather them in one task.
    """
    a, b = edges.columns
    now = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where("u != v").distinct(), "edges")
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return now.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        seen = mark
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        wide = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = wide.groupBy("u").agg(F.min("v").alias("m"))
        now = saved(wide.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                    .unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
