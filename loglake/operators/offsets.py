"""Offset bookkeeping: partition bounds, stored checkpoints, read ranges and new checkpoints.

All of these work on one row per partition (or per run and partition), so they
are small next to the log.  Joins with the log are left to adaptive execution,
which broadcasts the per-partition side once its measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.sources.tables import PARTITION_KEY, stored


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per (topic, partition_id): earliest offset, latest offset (highest + 1) and message count.

    ``messages`` must already be distinct per offset.
    """
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("log_offset").alias("earliest_offset"),
        (F.max("log_offset") + 1).alias("latest_offset"),
        F.count("*").alias("message_count"),
    )


def stored_offsets_by_run(checkpoints: DataFrame) -> DataFrame:
    """Per run and partition, the stored offset: the highest next_offset written in that run."""
    return checkpoints.groupBy("run_id", *PARTITION_KEY).agg(F.max("next_offset").alias("stored_offset"))


def last_run_offsets(checkpoints: DataFrame) -> DataFrame:
    """The stored offset of each partition in the latest run only.

    Taking the maximum over all history would undo a backward reset, so only the
    highest run_id counts.  The run id is a scalar subquery, evaluated by Spark.
    """
    last_run = checkpoints.select(F.max("run_id")).scalar()
    return (checkpoints.where(F.col("run_id") == last_run)
            .groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("stored_offset")))


def in_bounds_start(stored: Column, earliest: Column, latest: Column) -> Column:
    """The stored offset when earliest <= stored <= latest, else the earliest offset."""
    return F.when(stored.between(earliest, latest), stored).otherwise(earliest)


def reset_reason(stored: Column, earliest: Column, latest: Column) -> Column:
    return (F.when(stored.isNull(), F.lit("missing"))
            .when(stored < earliest, F.lit("below"))
            .when(stored > latest, F.lit("above"))
            .otherwise(F.lit("kept")))


def with_stored(bounds: DataFrame, stored: DataFrame, how: str = "left") -> DataFrame:
    return bounds.join(stored, PARTITION_KEY, how)


def resume_filter(messages: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Messages at or after the partition's stored offset; all messages where none is stored."""
    joined = messages.join(stored(checkpoints, "stored offsets"), PARTITION_KEY, "left")
    return (joined.where(F.col("stored_offset").isNull() | (F.col("log_offset") >= F.col("stored_offset")))
            .drop("stored_offset"))


def range_filter(messages: DataFrame, ranges: DataFrame, start: str = "start_offset",
                 end: str = "end_offset") -> DataFrame:
    """Messages with start <= log_offset < end of their partition's range (inner join)."""
    small = stored(ranges.select(*PARTITION_KEY, start, end), "read ranges")
    joined = messages.join(small, PARTITION_KEY, "inner")
    return joined.where((F.col("log_offset") >= F.col(start)) & (F.col("log_offset") < F.col(end)))


def plan_ranges(bounds: DataFrame, stored: DataFrame, move_to_latest: Column | None = None,
                row_cap: Column | None = None) -> DataFrame:
    """Read range of each partition for one run.

    Order of rules: stored offset (or earliest), skip-to-latest, range reset, then
    the per-partition row cap.  ``move_to_latest`` and ``row_cap`` are columns
    available on ``bounds`` (for example joined from the topic settings).
    """
    df = with_stored(bounds, stored)
    e, l, s = F.col("earliest_offset"), F.col("latest_offset"), F.col("stored_offset")
    start = F.coalesce(s, e)
    if move_to_latest is not None:
        start = F.when(F.coalesce(move_to_latest, F.lit(False)), l).otherwise(start)
    start = F.when(start.between(e, l), start).otherwise(e)
    end = l
    if row_cap is not None:
        end = F.when(row_cap > 0, F.least(l, start + row_cap)).otherwise(l)
    return df.withColumn("start_offset", start).withColumn("end_offset", end)


def advance(read_ranges: DataFrame, stored: DataFrame, consumed: DataFrame | None = None) -> DataFrame:
    """Offsets to store after a run.

    ``read_ranges`` holds (topic, partition_id, end_offset) of the partitions read;
    when ``consumed`` (topic, partition_id, next_offset) is given it wins, so a run
    that stopped early stores what it really consumed.  Partitions not read carry
    their stored offset forward.
    """
    read = read_ranges.select(*PARTITION_KEY, F.col("end_offset").alias("read_end"))
    if consumed is not None:
        read = read.join(consumed, PARTITION_KEY, "left").select(
            *PARTITION_KEY, F.coalesce("next_offset", "read_end").alias("read_end"))
    merged = read.join(stored, PARTITION_KEY, "full_outer")
    return merged.select(
        *PARTITION_KEY,
        F.coalesce("read_end", "stored_offset").alias("next_offset"),
        F.col("read_end").isNotNull().alias("advanced"),
    )
