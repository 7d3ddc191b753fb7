"""Read ranges and stored offsets: rule order, the row cap law and carrying offsets forward."""

from pyspark.sql import functions as F

from loglake.operators import offsets


def _bounds(spark):
    # Made-up partitions: (topic, partition, earliest, latest, messages).
    return spark.createDataFrame([
        ("t", 0, 10, 20, 10), ("t", 1, 10, 20, 10), ("t", 2, 10, 20, 10), ("t", 3, 10, 20, 10),
        ("u", 0, 0, 5, 5)], "topic string, partition_id int, earliest_offset long, latest_offset long, message_count long")


def test_rule_order(spark):
    stored = spark.createDataFrame([("t", 1, 15), ("t", 2, 3), ("t", 3, 25), ("u", 0, 5)],
                                   "topic string, partition_id int, stored_offset long")
    bounds = _bounds(spark).withColumn("_move", F.col("topic") == "u").withColumn("_cap", F.lit(4).cast("long"))
    got = {(r.topic, r.partition_id): (r.start_offset, r.end_offset) for r in offsets.plan_ranges(
        bounds, stored, F.col("_move"), F.col("_cap")).collect()}
    assert got[("t", 0)] == (10, 14)
    assert got[("t", 1)] == (15, 19)
    assert got[("t", 2)] == (10, 14)
    assert got[("t", 3)] == (10, 14)
    assert got[("u", 0)] == (5, 5)


def test_capped_runs_add_up_to_one_run(spark):
    msgs = spark.createDataFrame([("t", 0, o) for o in range(3, 40) if o % 7], "topic string, partition_id int, log_offset long")
    bounds = offsets.partition_bounds(msgs)
    empty = spark.createDataFrame([], "topic string, partition_id int, stored_offset long")
    full = offsets.range_filter(msgs, offsets.plan_ranges(bounds, empty)).select("log_offset").collect()
    read, stored = [], empty
    for _ in range(20):
        ranges = offsets.plan_ranges(bounds, stored, row_cap=F.lit(6).cast("long"))
        read += offsets.range_filter(msgs, ranges).select("log_offset").collect()
        stored = ranges.select("topic", "partition_id", F.col("end_offset").alias("stored_offset"))
    assert sorted(read) == sorted(full)


def test_advance_carries_forward(spark):
    read = spark.createDataFrame([("t", 0, 20)], "topic string, partition_id int, end_offset long")
    stored = spark.createDataFrame([("t", 0, 12), ("t", 9, 7)], "topic string, partition_id int, stored_offset long")
    got = {(r.topic, r.partition_id): (r.next_offset, r.advanced) for r in offsets.advance(read, stored).collect()}
    assert got == {("t", 0): (20, True), ("t", 9): (7, False)}


def test_last_run_only(spark):
    cp = spark.createDataFrame([(1, "t", 0, 50), (2, "t", 0, 30), (2, "t", 0, 31), (1, "t", 1, 9)],
                               "run_id long, topic string, partition_id int, next_offset long")
    got = {(r.topic, r.partition_id): r.stored_offset for r in offsets.last_run_offsets(cp).collect()}
    assert got == {("t", 0): 31}
