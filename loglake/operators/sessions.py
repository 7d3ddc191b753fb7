"""Sessions: runs of a key's events without a long break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.settings import MS_PER_DAY


def _runs(rows: DataFrame, keys: list[str], counts: list[str], gap_ms: int) -> DataFrame:
    """Join rows (``start_ms``, ``end_ms``, counts) of the same keys that lie at most ``gap_ms`` apart."""
    order = Window.partitionBy(*keys).orderBy("start_ms", "end_ms")
    breaks = F.coalesce(F.col("start_ms") - F.lag("end_ms").over(order) > gap_ms, F.lit(False))
    numbered = rows.withColumn("_break", breaks.cast("int")).withColumn("_run", F.sum("_break").over(order))
    return numbered.groupBy(*keys, "_run").agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"),
        *[F.sum(c).alias(c) for c in counts]).drop("_run")


def sessions(events: DataFrame, key: str, counts: dict[str, Column], gap_ms: int) -> DataFrame:
    """Sessions of each ``key``: a new one starts more than ``gap_ms`` after the event before.

    ``events`` has the key and ``event_ms``; ``counts`` names sums over a session's events.  Runs are
    built within a UTC day first and then joined across days, so a task holds at most a day of one key's events
    and the join sees only few rows, however active a key is.
    """
    # Events of the same instant are one row, summed before the shuffle.
    moments = events.groupBy(key, "event_ms").agg(*[F.sum(c).alias(name) for name, c in counts.items()])
    day = F.floor(F.col("event_ms") / MS_PER_DAY)
    rows = moments.select(key, day.alias("_day"), F.col("event_ms").alias("start_ms"),
                          F.col("event_ms").alias("end_ms"), *counts)
    names = list(counts)
    return _runs(_runs(rows, [key, "_day"], names, gap_ms).drop("_day"), [key], names, gap_ms)
