"""Repeated horizon-limited runs over a partition, computed chunk by chunk.

A run starts at an offset s; its first event sets t0, and the run stops after
the first later event whose time exceeds t0 + horizon (the cut).  The next run
starts after the cut.  The chain is sequential within a partition, so the events
are split into offset chunks of bounded width: each iteration processes the next
chunk of every partition at once, carrying only the state of the run in progress
(its threshold, or a fresh start), the cuts so far and the last cut.  No group
ever holds more than one chunk of one partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.session import new_work_dir
from loglake.sinks.landing import write_sized_partitions
from loglake.sources.tables import PARTITION_KEY, stored

STATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition_id", T.IntegerType()),
    T.StructField("in_run", T.BooleanType()), T.StructField("threshold", T.LongType()),
    T.StructField("cuts", T.LongType()), T.StructField("last_cut_offset", T.LongType()),
])


def first_above(times: np.ndarray, start: int, threshold: int) -> int | None:
    """Position of the first time above the threshold, searched in growing blocks from ``start``."""
    block = 64
    while start < len(times):
        over = times[start:start + block] > threshold
        if over.any():
            return start + int(np.argmax(over))
        start, block = start + block, 2 * block
    return None


def advance_runs(offsets: np.ndarray, times: np.ndarray, in_run: bool, threshold: int | None,
                 horizon_ms: int) -> tuple[bool, int | None, int, int | None]:
    """Walk the runs through one chunk of events sorted by offset.

    Returns (in_run, threshold, cuts in this chunk, last cut offset in this chunk).
    A run costs a scan up to its cut and no further.
    """
    i, n, cuts, last = 0, len(offsets), 0, None
    while i < n:
        if not in_run:
            threshold = int(times[i]) + horizon_ms
            in_run = True
            i += 1
            continue
        cut = first_above(times, i, threshold)
        if cut is None:
            break
        cuts += 1
        last = int(offsets[cut])
        in_run = False
        threshold = None
        i = cut + 1
    return in_run, threshold, cuts, last


def _step(horizon_ms: int):
    def fn(events: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        if state.empty:
            return pd.DataFrame(columns=[f.name for f in STATE_SCHEMA.fields])
        st = state.iloc[0]
        if events.empty:
            return state
        ev = events.sort_values("log_offset")
        thr = None if pd.isna(st["threshold"]) else int(st["threshold"])
        in_run, thr, cuts, last = advance_runs(ev["log_offset"].to_numpy(), ev["event_ms"].to_numpy(),
                                               bool(st["in_run"]), thr, horizon_ms)
        prev_last = None if pd.isna(st["last_cut_offset"]) else int(st["last_cut_offset"])
        return pd.DataFrame([{
            "topic": st["topic"], "partition_id": int(st["partition_id"]), "in_run": in_run,
            "threshold": thr, "cuts": int(st["cuts"]) + cuts,
            "last_cut_offset": last if last is not None else prev_last,
        }])

    return fn


def horizon_runs(events: DataFrame, partitions: DataFrame, horizon_ms: int,
                 chunk_offsets: int = 4_000_000, work_dir: str | None = None) -> DataFrame:
    """Final run state per partition: (topic, partition_id, in_run, threshold, cuts, last_cut_offset).

    ``events`` has topic, partition_id, log_offset and event_ms (one row per
    event); ``partitions`` lists the partitions to report.  Events are stored in
    ``work_dir`` by the iteration that needs them, so each one reads its own chunks
    only, and the state is stored after every iteration.
    """
    from loglake.session import ship_package

    spark = events.sparkSession
    ship_package(spark)
    work = work_dir or new_work_dir(spark, "horizon")
    chunk = F.floor(F.col("log_offset") / F.lit(chunk_offsets)).cast("long")
    chunked = events.select(*PARTITION_KEY, "log_offset", "event_ms", chunk.alias("chunk"))
    turn = F.row_number().over(Window.partitionBy(*PARTITION_KEY).orderBy("chunk")) - 1
    turns = stored(chunked.select(*PARTITION_KEY, "chunk").distinct().withColumn("turn", turn), "horizon-turns")
    write_sized_partitions(chunked.join(turns, [*PARTITION_KEY, "chunk"]).drop("chunk"), f"{work}/events", ["turn"])
    rounds = (turns.agg(F.max("turn")).first()[0] or 0) + 1
    by_turn = spark.read.schema("topic string, partition_id int, log_offset long, event_ms long, turn int").parquet(f"{work}/events")
    state = partitions.select(*PARTITION_KEY, F.lit(False).alias("in_run"), F.lit(None).cast("long").alias("threshold"),
                              F.lit(0).cast("long").alias("cuts"), F.lit(None).cast("long").alias("last_cut_offset"))
    state.write.mode("overwrite").parquet(f"{work}/state-0")
    for i in range(rounds):
        state = spark.read.parquet(f"{work}/state-{i}")
        this = by_turn.where(F.col("turn") == i)
        stepped = (this.select(*PARTITION_KEY, "log_offset", "event_ms").groupBy(*PARTITION_KEY)
                   .cogroup(state.groupBy(*PARTITION_KEY)).applyInPandas(_step(horizon_ms), STATE_SCHEMA))
        stepped.write.mode("overwrite").parquet(f"{work}/state-{i + 1}")
    return spark.read.parquet(f"{work}/state-{rounds}")
