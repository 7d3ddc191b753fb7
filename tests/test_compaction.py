"""Deduplication: survivors, null keys, a hot key, statistics, and file sizing."""

import os

from pyspark.sql import functions as F

from loglake.operators import compaction
from loglake.plans import compaction_jobs

SCHEMA = "table_name string, day string, file_path string, log_offset long, k string, v string"


def test_survivor_and_null_keys(spark):
    rows = [("a", "d1", "f1", 5, "x", "old"), ("a", "d1", "f2", 9, "x", "new"), ("a", "d1", "f3", None, "x", "nul"),
            ("a", "d1", "f1", 1, None, "keep1"), ("a", "d1", "f1", 1, None, "keep1"),
            ("a", "d2", "f9", 1, "x", "otherday"), ("a", "d1", "f4", 9, "y", "p"), ("a", "d1", "f5", 9, "y", "q")]
    df = spark.createDataFrame(rows, SCHEMA)
    out = sorted((r.day, r.k or "", r.v) for r in compaction.dedup_by_key(df, ["k"], ["table_name", "day"]).collect())
    assert out == sorted([("d1", "x", "new"), ("d1", "", "keep1"), ("d1", "", "keep1"),
                          ("d2", "x", "otherday"), ("d1", "y", "q")])


def test_hot_key_reduces_to_one(spark):
    df = spark.range(0, 50000).select(F.lit("a").alias("table_name"), F.lit("d").alias("day"),
                                      F.concat(F.lit("f"), (F.col("id") % 7).cast("string")).alias("file_path"),
                                      F.col("id").alias("log_offset"), F.lit("hot").alias("k"), F.lit("v").alias("v"))
    out = compaction.dedup_by_key(df, ["k"], ["table_name", "day"]).collect()
    assert len(out) == 1 and out[0].log_offset == 49999


def test_nested_key_null_parent(spark):
    df = spark.createDataFrame([("a", "d", "f", 1, None), ("a", "d", "f", 2, ("g",)), ("a", "d", "f", 3, ("g",)),
                                ("a", "d", "f", 4, (None,))],
                               "table_name string, day string, file_path string, log_offset long, header struct<guid:string>")
    out = sorted(r.log_offset for r in compaction.dedup_by_key(df, ["header.guid"], ["table_name", "day"]).collect())
    assert out == [1, 3, 4]


def test_stats(spark):
    df = spark.createDataFrame([("a", "d", "f", 1, "x", ""), ("a", "d", "f", 2, "x", ""), ("a", "d", "f", 3, "x", ""),
                                ("a", "d", "f", 4, "y", ""), ("a", "d", "f", 5, None, "")], SCHEMA)
    r = compaction.dedup_stats(df, ["k"], ["table_name", "day"]).first()
    assert (r.keyed_rows, r.duplicated_keys, r.removed_rows) == (4, 1, 2)


def test_file_count_rule(spark):
    df = spark.createDataFrame([(0, None), (1610612736, None), (1610612735, 24), (10**13, 8)], "b long, cap int")
    got = [r.n for r in df.select(compaction.output_file_count(F.col("b"), F.col("cap")).alias("n")).collect()]
    assert got == [1, 2, 1, 8]


def test_each_day_gets_its_planned_files(spark, tmp_root):
    rows = spark.range(4000).select(F.lit("a").alias("t"), F.when(F.col("id") < 3000, "d1").otherwise("d2").alias("day"), "id")
    files = spark.createDataFrame([("a", "d1", 8)], "t string, day string, files int")
    path = os.path.join(tmp_root, "days")
    compaction.deal_to_files(rows, files, ["t", "day"]).write.partitionBy("t", "day").parquet(path)
    count = {d: len([f for f in os.listdir(f"{path}/t=a/day={d}") if f.startswith("part-")]) for d in ("d1", "d2")}
    assert count == {"d1": 8, "d2": 1} and spark.read.parquet(path).count() == 4000


def test_runs_on_one_target_give_the_same_rows(spark, sf001, tmp_root):
    for job in (compaction_jobs.recompact_late_data, compaction_jobs.compact_daily):
        out = os.path.join(tmp_root, job.__name__)
        runs = [sorted(job(spark, sf001, out=out).collect(), key=repr) for _ in range(4)]
        assert runs[0] and all(run == runs[0] for run in runs)
