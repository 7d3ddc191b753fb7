"""Partitions that are replaced together."""

import os

import pytest

from loglake.sinks import versions

SCHEMA = "day string, n int"


def _rows(spark, path, schema):
    return sorted(tuple(r) for r in versions.read_current(spark, path, schema, ["day"]).collect())


def test_new_copies_replace_only_their_days(spark, tmp_root):
    first = spark.createDataFrame([("d1", 1), ("d1", 1), ("d2", 2)], SCHEMA)
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, tmp_root, first.schema, ["day"])
    versions.replace_partitions(first, tmp_root, ["day"])
    assert _rows(spark, tmp_root, first.schema) == [("d1", 1), ("d1", 1), ("d2", 2)]
    versions.replace_partitions(spark.createDataFrame([("d2", 5), ("d3", 3)], SCHEMA), tmp_root, ["day"])
    assert _rows(spark, tmp_root, first.schema) == [("d1", 1), ("d1", 1), ("d2", 5), ("d3", 3)]
    versions.replace_partitions(spark.createDataFrame([], SCHEMA), tmp_root, ["day"])
    assert _rows(spark, tmp_root, first.schema) == [("d1", 1), ("d1", 1), ("d2", 5), ("d3", 3)]


def test_a_version_that_was_not_finished_is_passed_over(spark, tmp_root):
    df = spark.createDataFrame([("d1", 1)], SCHEMA)
    versions.replace_partitions(df, tmp_root, ["day"])
    os.makedirs(os.path.join(tmp_root, "versions", "1", "_temporary"))  # what a stopped writer leaves
    assert _rows(spark, tmp_root, df.schema) == [("d1", 1)]
    versions.replace_partitions(spark.createDataFrame([("d1", 7)], SCHEMA), tmp_root, ["day"])
    assert _rows(spark, tmp_root, df.schema) == [("d1", 7)]
