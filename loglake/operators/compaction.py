"""Compaction of hourly records into daily copies: keys, deduplication and file sizing.

Deduplication is an aggregation (``max_by`` over a struct of the whole row),
not a window: each map task keeps one survivor per key, so a key holding a third
of all rows is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.settings import COMPACTION_BYTES_PER_FILE, COMPACTION_DEFAULT_MAX_FILES
from loglake.sources.tables import stored


def key_column(name: str) -> Column:
    """A key column, dotted names reaching into nested structs; a null parent gives null."""
    parts = name.split(".")
    col = F.col(parts[0])
    for p in parts[1:]:
        col = col.getField(p)
    return col


def key_columns(key: tuple[str, ...] | list[str]) -> list[Column]:
    return [key_column(k).alias(f"_k{i}") for i, k in enumerate(key)]


def survivor_order() -> Column:
    """Survivor ordering: highest log_offset (null lowest), then highest file_path."""
    return F.struct(F.col("log_offset"), F.col("file_path"))


def dedup_by_key(rows: DataFrame, key: tuple[str, ...] | list[str], group: list[str],
                 order: Column | None = None) -> DataFrame:
    """Keep one full row per key within each ``group`` (e.g. table and day).

    Rows with a null key part are all kept.  Among rows sharing a key, the
    survivor has the highest ``order``.
    """
    order = order if order is not None else survivor_order()
    cols = rows.columns
    keyed = rows.select("*", *key_columns(key))
    knames = [f"_k{i}" for i in range(len(key))]
    full = F.lit(True)
    for k in knames:
        full = full & F.col(k).isNotNull()
    with_key = keyed.where(full)
    without_key = keyed.where(~full).select(*cols)
    kept = (with_key.groupBy(*group, *knames)
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
            .select("_row.*"))
    return kept.unionByName(without_key)


def dedup_stats(rows: DataFrame, key: tuple[str, ...] | list[str], group: list[str]) -> DataFrame:
    """Per group: rows with a full key, keys seen more than once, rows removed by deduplication."""
    keyed = rows.select(*group, *key_columns(key))
    knames = [f"_k{i}" for i in range(len(key))]
    full = F.lit(True)
    for k in knames:
        full = full & F.col(k).isNotNull()
    per_key = keyed.where(full).groupBy(*group, *knames).agg(F.count("*").alias("_n"))
    return per_key.groupBy(*group).agg(
        F.sum("_n").alias("keyed_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicated_keys"),
        F.sum(F.col("_n") - 1).alias("removed_rows"),
    )


def output_file_count(input_bytes: Column, cap: Column) -> Column:
    """Files for a compacted day: min(bytes div 1.5 GiB + 1, cap)."""
    by_size = F.floor(input_bytes / F.lit(COMPACTION_BYTES_PER_FILE)).cast("long") + 1
    return F.least(by_size, F.coalesce(cap, F.lit(COMPACTION_DEFAULT_MAX_FILES)).cast("long")).cast("int")


def deal_to_files(rows: DataFrame, files: DataFrame, group: list[str]) -> DataFrame:
    """Deal each group's rows evenly to as many tasks as it is to have files.

    ``files`` holds a count per group (column ``files``); a group without one gets one file.
    Tasks are numbered through all groups, so each writes one file of one group.
    """
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    planned = rows.select(*group).distinct().join(files, group, "left").select(
        *group, F.coalesce("files", F.lit(1)).alias("_files"))
    planned = stored(planned.withColumn("_first", F.coalesce(F.sum("_files").over(before), F.lit(0))), "planned-files")
    tasks = planned.agg(F.sum("_files")).first()[0] or 1
    task = F.col("_first") + F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
    return (rows.join(planned, group, "left").repartitionById(tasks, F.coalesce(task, F.lit(0)).cast("int"))
            .select(*rows.columns))
