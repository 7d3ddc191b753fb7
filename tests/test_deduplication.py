"""Repeated log rows count once, and no task gathers payloads ahead of the shuffle."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loglake.sinks import files
from loglake.sinks.landing import write_sized_partitions
from loglake.sources.tables import distinct_messages, distinct_with_values, stored_by_topic

ROWS = sorted((topic, k % 3, k // 3, f"text {k}") for k in range(30) for topic in ("page_views", "bids"))
COLUMNS = "topic string, partition_id int, log_offset long, text string"


@pytest.mark.parametrize("distinct", [distinct_messages, lambda log: distinct_with_values(log, ["text"], [])])
def test_payloads_are_aggregated_only_after_the_shuffle(spark, distinct):
    found = distinct(spark.createDataFrame(ROWS + ROWS[:7], COLUMNS))
    assert sorted(map(tuple, found.collect())) == ROWS
    _, _, before_shuffle = found._jdf.queryExecution().sparkPlan().toString().rpartition("Exchange")
    assert before_shuffle and "Aggregate" not in before_shuffle


def test_messages_stored_by_topic_are_read_by_topic(spark):
    kept = stored_by_topic(spark.createDataFrame(ROWS, COLUMNS), "test messages")
    assert sorted(map(tuple, kept.collect())) == ROWS
    files = kept.where("topic = 'bids'").select(F.input_file_name()).distinct().collect()
    assert files and all("/topic=bids/" in f for f, in files)


@pytest.fixture
def large_log(spark, tmp_root, monkeypatch):
    """A log of 40 times the input meant for one task, in a folder whose name needs escaping."""
    path = f"{tmp_root}/large log"
    spark.createDataFrame(ROWS, COLUMNS).coalesce(1).write.parquet(path)
    log = spark.read.parquet(path)
    size = sum(f.stat().st_size for f in Path(path).glob("*.parquet"))
    monkeypatch.setattr(files, "TASK_BYTES", -(-size // 40))
    return log


def test_a_large_log_is_deduplicated_by_more_tasks(spark, large_log):
    found = distinct_messages(large_log.union(large_log))
    assert sorted(map(tuple, found.collect())) == ROWS
    assert found.rdd.getNumPartitions() in (39, 40)


def test_large_tables_are_written_by_more_tasks(spark, large_log, tmp_root):
    write_sized_partitions(large_log, f"{tmp_root}/by-topic", ["topic"])
    written = spark.read.parquet(f"{tmp_root}/by-topic")
    assert sorted(map(tuple, written.select(large_log.columns).collect())) == ROWS
    assert len({Path(f).name[:10] for f in written.inputFiles()}) > 30


def test_record_files_of_large_tables_are_written_by_more_tasks(spark, large_log, tmp_root):
    out = f"{tmp_root}/pairs"
    files.write_record_files(large_log.selectExpr("topic dir", "log_offset key", "text value"), out, "sequence")
    pairs = files.read_sequence_folders(spark, out)
    assert sorted(map(tuple, pairs.collect())) == sorted((topic, offset, text) for topic, _, offset, text in ROWS)
    assert len({f.name[:10] for f in Path(out).rglob("part-*.seq")}) > 30
