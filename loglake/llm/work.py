"""Helpers shared by the operators: tables, and results kept in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from loglake.session import new_work_dir, ship_package


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder every executor can reach and read it back.

    This cuts the lineage without depending on any executor's disk, and Spark then knows
    the table's real size, so it broadcasts it in a join only below its own threshold.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_python(spark: SparkSession) -> SparkSession:
    """Make this package importable in Python workers."""
    ship_package(spark)
    return spark


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def numbered(df: DataFrame, order: list[Column], into: str) -> DataFrame:
    """Number the rows from 0 in the given order without gathering them in one task.

    Rows are sorted in ranges; only the ranges' row counts are added up in one place.
    """
    ranges = saved(df.repartitionByRange(partitions(df.sparkSession), *order)
                   .withColumn(f"{into}_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy(f"{into}_range").rowsBetween(Window.unboundedPreceding, -1)
    first = (ranges.groupBy(f"{into}_range").agg(F.count("*").alias("n"))
             .select(f"{into}_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{into}_first")))
    place = F.row_number().over(Window.partitionBy(f"{into}_range").orderBy(*order)) - 1
    return ranges.withColumn(into, place.cast("long")).join(F.broadcast(first), f"{into}_range").withColumn(
        into, F.col(into) + F.col(f"{into}_first")).drop(f"{into}_range", f"{into}_first")
