"""Parquet table sinks.

Jobs write with dynamic partition overwrite: rerunning a run replaces exactly the
partitions it wrote before (idempotent), and other partitions are untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite), files sized per folder."""
    from loglake.sinks.landing import write_sized_partitions

    write_sized_partitions(df, path, partition_by)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
