"""Tables whose partitions are replaced together, in one step, on any file system.

Every write puts its partitions into a folder of its own below ``data``.  A small table below
``versions`` then says which write holds each partition's current copy.  Readers take the newest
finished version, so they see all replaced partitions or none, and no data is moved or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.sinks.files import _fs, has_committed_data

RUN = "written_by"


def _versions(path: str) -> list[int]:
    """Numbers of all versions that were begun, in order."""
    from pyarrow import fs as pafs

    fs, local = _fs(f"{path}/versions")
    found = fs.get_file_info(pafs.FileSelector(local, allow_not_found=True))
    return sorted(int(f.base_name) for f in found if f.base_name.isdigit())


def _current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest finished version: one row per partition with the write that holds it."""
    for number in reversed(_versions(path)):
        if has_committed_data(f"{path}/versions/{number}"):
            return spark.read.parquet(f"{path}/versions/{number}")
    return None


def replace_partitions(df: DataFrame, path: str, keys: list[str]) -> None:
    """Write ``df`` and make it the current copy of every partition (``keys``) that it holds.

    Two writers that publish at the same moment would choose the same version number; the second one
    fails then and can be run again.
    """
    spark = df.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    df.write.partitionBy(*keys).parquet(f"{path}/data/{RUN}={run}")
    written = spark.read.schema(df.schema).parquet(f"{path}/data/{RUN}={run}").select(*keys).distinct()
    current, begun = _current(spark, path), _versions(path)
    version = written.withColumn(RUN, F.lit(run))
    if current is not None:
        version = version.unionByName(current.join(written, keys, "left_anti"))
    number = begun[-1] + 1 if begun else 0
    version.coalesce(1).write.mode("error").parquet(f"{path}/versions/{number}")


def read_current(spark: SparkSession, path: str, schema: T.StructType, keys: list[str],
                 file_column: str | None = None) -> DataFrame:
    """The current copy of every partition; ``file_column`` adds the path of each row's file."""
    current = _current(spark, path)
    if current is None:
        raise FileNotFoundError(f"{path} has no finished version")
    data = spark.read.schema(T.StructType([*schema.fields, T.StructField(RUN, T.StringType())])).parquet(f"{path}/data")
    extra = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    rows = data.select(*schema.names, RUN, *extra)
    return rows.join(current, [*keys, RUN], "left_semi").drop(RUN)
