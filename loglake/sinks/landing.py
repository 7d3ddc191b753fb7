"""Landing decoded rows in hourly lake tables and failures in error tables.

Lake tables are Parquet partitioned by table, local day and local hour (plus
optional columns such as the user bucket), written with dynamic partition
overwrite so a rerun replaces exactly what it wrote.  Each folder gets files in
proportion to its rows, so a hot hour is split over several writers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.timefn import local_path
from loglake.settings import DEFAULT_TZ
from loglake.sinks.files import shuffle_tasks, write_folders


def write_sized_partitions(df: DataFrame, path: str, parts: list[str],
                           max_rows_per_file: int = 2_000_000, mode: str = "overwrite") -> None:
    """Partitioned Parquet write; overwriting replaces only partitions that are written again.

    Rows are dealt to tasks in ranges of folders: a folder with many rows is written by several
    tasks, and small folders share one and stay one file each.
    """
    (df.repartitionByRange(shuffle_tasks(df), *parts, F.xxhash64(*df.columns))
     .write.mode(mode).option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_rows_per_file)
     .partitionBy(*parts).parquet(path))


def hourly_dir_of(table: Column, event_ms: Column, tz: str = DEFAULT_TZ) -> Column:
    return F.concat(table, F.lit("/hourly/"), local_path(event_ms, tz))


def write_errors(failed: DataFrame, path: str) -> None:
    """Failed messages with their envelope, raw payload and reason."""
    failed.write.mode("overwrite").parquet(path)


def in_hourly_folders(rows: DataFrame, tz: str = DEFAULT_TZ, table: str = "table_name",
                      event_ms: str = "event_ms", subfolder: Column | None = None) -> DataFrame:
    """Rows with the folder where they land: ``dir`` is ``<table>/hourly/yyyy/MM/dd/HH[/<subfolder>]``.

    Hours are local, and dots in table names become underscores.
    """
    folder = hourly_dir_of(F.translate(F.col(table), ".", "_"), F.col(event_ms), tz)
    return rows.withColumn("dir", folder if subfolder is None else F.concat(folder, F.lit("/"), subfolder))


def land_hourly_folders(rows: DataFrame, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Land rows as Parquet files in their hourly folders below ``root`` and return them read back with ``dir``."""
    return write_folders(in_hourly_folders(rows, tz), root, "parquet")
