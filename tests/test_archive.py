"""Archived text files hold every value byte for byte."""

import os
import zlib

import pyarrow.parquet as pq
import pytest
from loglake.sinks import archive


def _totals(values):
    data = b"".join(v + b"\n" for v in values)
    return data.count(b"\n"), len(data), sum(zlib.crc32(line) for line in data.split(b"\n")[:-1])


def test_any_bytes_survive(spark, tmp_root):
    # Values made up for the test: byte-order mark, invalid UTF-8, line breaks of all kinds, nothing, very long.
    values = [b"\xef\xbb\xbfmarked", b"\xff\xfe\x00", b"a\nb\r\nc\r", b"", b"x" * 3_000_000, None]
    rows = [("a b/c:d", p, o, v) for p in (0, 1) for o, v in enumerate(values)]
    rows += [("007", 0, 5_000_000_000, b"\xef\xbb\xbf")] + rows[:3]
    log = spark.createDataFrame(rows, "topic string, partition_id int, log_offset long, value binary")
    archive.archive_values(log, f"{tmp_root}/out", offsets_per_file=2)
    got = {(r.topic, r.partition_id): tuple(r)[2:] for r in archive.archive_totals(spark, f"{tmp_root}/out").collect()}
    whole = _totals(values[:-1])
    assert got == {("a b/c:d", 0): whole, ("a b/c:d", 1): whole, ("007", 0): _totals([b"\xef\xbb\xbf"])}


def test_no_values(spark, tmp_root):
    log = spark.createDataFrame([("t", 0, 1, None)], "topic string, partition_id int, log_offset long, value binary")
    archive.archive_values(log, f"{tmp_root}/out")
    assert archive.archive_totals(spark, f"{tmp_root}/out").count() == 0


def test_lines_across_pieces_and_damaged_files():
    data = b"one\n\ntwo and more\n"
    for size in (1, 2, 5, 100):
        assert archive.line_totals(data[i:i + size] for i in range(0, len(data), size)) == _totals([b"one", b"", b"two and more"])
    import io
    packed = zlib.compress(data * 1000)
    assert b"".join(archive.inflate(io.BytesIO(packed))) == data * 1000
    with pytest.raises(ValueError):
        list(archive.inflate(io.BytesIO(packed[:-9])))
