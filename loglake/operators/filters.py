"""Topic selection, integrity checks and the time limits of one run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglake.functions.checksum import checksum_ok
from loglake.sources.tables import PARTITION_KEY, stored


def _full_match(patterns: list[str]) -> str:
    return "^(?:" + "|".join(f"(?:{p})" for p in patterns) + ")$"


def topic_allowed(topic: Column, allow: list[str], deny: list[str]) -> Column:
    """Allow and deny lists of full-match regular expressions (case matters).

    An empty allow list admits every topic; a deny match always wins.
    """
    allowed = topic.rlike(_full_match(allow)) if allow else F.lit(True)
    denied = topic.rlike(_full_match(deny)) if deny else F.lit(False)
    return F.coalesce(allowed & ~denied, F.lit(False))


def hidden_path(path: Column) -> Column:
    """True when some path component starts with '.' or '_' (markers, temporary and staging entries)."""
    return path.rlike(r"/[._]")


def with_checksum_ok(df: DataFrame) -> DataFrame:
    return df.withColumn("checksum_ok", checksum_ok(F.col("key"), F.col("value"), F.col("checksum")))


def stale_cutoff(now_ms: int, max_days: int) -> int:
    return now_ms - max_days * 86_400_000


def is_stale(event_ms: Column, now_ms: int, max_days: int) -> Column:
    """Events strictly older than now minus ``max_days`` days are stale."""
    return event_ms < F.lit(stale_cutoff(now_ms, max_days))


def horizon_cut(events: DataFrame, horizon_ms: int) -> DataFrame:
    """Per partition, the first event's offset (t0) and the cut: the first later event
    whose time exceeds t0 + horizon.

    ``events`` has topic, partition_id, log_offset and event_ms.  The cut is an
    offset prefix; it is computed with two aggregations and a join, never by
    ordering a whole partition in one task.
    """
    first = events.groupBy(*PARTITION_KEY).agg(
        F.min_by(F.struct("log_offset", "event_ms"), "log_offset").alias("_first"))
    first = stored(first.select(*PARTITION_KEY, F.col("_first.log_offset").alias("t0_offset"),
                                                 F.col("_first.event_ms").alias("t0_ms")), "first events")
    late = (events.join(first, PARTITION_KEY)
            .where((F.col("log_offset") > F.col("t0_offset"))
                   & (F.col("event_ms") > F.col("t0_ms") + F.lit(horizon_ms)))
            .groupBy(*PARTITION_KEY).agg(F.min("log_offset").alias("cut_offset")))
    return first.join(late, PARTITION_KEY, "left")


def first_per_partition(df: DataFrame, n: int, rank_col: str = "error_rank") -> DataFrame:
    """The first ``n`` rows of each partition in offset order, ranked from 1.

    A top-n filter per window partition keeps only n rows per task group.
    """
    w = Window.partitionBy(*PARTITION_KEY).orderBy("log_offset")
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)
