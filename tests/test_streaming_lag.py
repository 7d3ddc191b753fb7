"""The lag report follows its plan, also when the load stops in the middle of a step."""

import os

import pyarrow.parquet as pq
import pytest

from loglake.streaming import lag


def _expected(path, steps=8):
    offsets = {}
    for m in pq.read_table(path, columns=["topic", "partition_id", "log_offset"]).to_pylist():
        offsets.setdefault((m["topic"], m["partition_id"]), set()).add(m["log_offset"])
    out = []
    for (topic, part), found in offsets.items():
        first, latest = min(found), max(found) + 1
        start = first
        for step in range(steps):
            end = first + (latest - first) * (step + 1) // steps
            out.append((step, topic, part, end, sum(start <= o < end for o in found), latest - end,
                        sum(o >= end for o in found)))
            start = end
    return sorted(out)


def test_lag_after_each_step(spark, sf001):
    got = sorted(tuple(r) for r in lag.streaming_lag(spark, sf001).collect())
    assert got == _expected(os.path.join(sf001, "log_messages.parquet"))


def test_a_stop_repeats_no_step(spark, tmp_root):
    rows = [("t", 0, o) for o in (5, 6, 6, 9, 30)] + [("t", 1, 7)] + [("u", 0, o) for o in range(40)]
    os.makedirs(f"{tmp_root}/tables")
    path = f"{tmp_root}/tables/log_messages.parquet"
    spark.createDataFrame(rows, "topic string, partition_id int, log_offset long").toPandas().to_parquet(path)
    load = lag.SteppedLoad(spark, f"{tmp_root}/tables", f"{tmp_root}/state")
    write = load.state.write

    def fails_at_offsets(df, name, step, parts=None):
        if name == "offsets" and step == 3:
            raise RuntimeError("stopped between the messages and the offsets of a step")
        write(df, name, step, parts)

    load.state.write = fails_at_offsets
    with pytest.raises(Exception):
        load.run(restarts=0)
    again = lag.SteppedLoad(spark, f"{tmp_root}/tables", f"{tmp_root}/state")
    assert sorted(tuple(r) for r in again.run(restarts=0).collect()) == _expected(path)
    assert again.state.read("messages").count() == 45  # 46 rows, one repeated


def test_empty_log(spark, tmp_root):
    os.makedirs(f"{tmp_root}/tables")
    spark.createDataFrame([], "topic string, partition_id int, log_offset long").toPandas().astype(
        {"topic": "str", "partition_id": "int32", "log_offset": "int64"}).to_parquet(f"{tmp_root}/tables/log_messages.parquet")
    assert lag.streaming_lag(spark, f"{tmp_root}/tables").count() == 0
