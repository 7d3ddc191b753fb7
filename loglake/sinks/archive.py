"""Byte-exact text archives of log messages, checked from the compressed files.

Spark writes the files (deflate, one newline after every value).  The check doesn't read them with
Spark's text source, which drops a byte-order mark at the start of a file: tasks decompress each file
in pieces and take the checksum of every line, so neither a long line nor a large file fills memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.session import ship_package
from loglake.sinks.files import _fs
from loglake.sources.tables import PARTITION_KEY

OFFSETS_PER_FILE = 1_000_000
PIECE_BYTES = 1 << 20
TOTALS = "topic string, partition_id int, lines long, bytes long, crc_sum long"


def archive_values(log: DataFrame, out: str, offsets_per_file: int = OFFSETS_PER_FILE) -> None:
    """Write the value of every distinct message that has one, with a newline, below ``out``.

    Files are kept apart by topic and partition and hold a stretch of offsets each, so a partition
    with most of the messages is written by many tasks.  The stretch is also what removes repeated
    rows: one shuffle serves both.
    """
    stretch = F.floor(F.col("log_offset") / offsets_per_file).alias("stretch")
    rows = (log.where(F.col("value").isNotNull()).select(*PARTITION_KEY, stretch, "log_offset", "value")
            .repartition(*PARTITION_KEY, "stretch"))
    (rows.distinct().select(*PARTITION_KEY, F.col("value").cast("string").alias("value"))
     .write.partitionBy(*PARTITION_KEY).option("compression", "deflate").option("lineSep", "\n").text(out))


def line_totals(pieces: Iterator[bytes]) -> tuple[int, int, int]:
    """Newlines, bytes and the sum of all lines' CRC-32 in a file that comes in pieces."""
    lines = size = total = running = 0
    for piece in pieces:
        size += len(piece)
        *ended, rest = piece.split(b"\n")
        for line in ended:
            total += zlib.crc32(line, running)
            running = 0
        lines += len(ended)
        running = zlib.crc32(rest, running)
    return lines, size, total


def inflate(stream) -> Iterator[bytes]:
    """The content of a deflate-compressed file, at most ``PIECE_BYTES`` at a time.

    A file that ends early is an error, as is anything after its end.
    """
    codec = zlib.decompressobj()
    while block := stream.read(PIECE_BYTES):
        while block:
            yield codec.decompress(block, PIECE_BYTES)
            block = codec.unconsumed_tail
    yield codec.flush()
    if not codec.eof or codec.unused_data:
        raise ValueError("the archive file is damaged")


def archive_totals(spark: SparkSession, out: str) -> DataFrame:
    """Lines, bytes and sum of the lines' checksums of every archived topic and partition."""
    ship_package(spark)
    fs, top = _fs(out)
    if all(entry.base_name.startswith(("_", ".")) for entry in fs.get_file_info(pafs.FileSelector(top))):
        return spark.createDataFrame([], TOTALS)  # no message had a value
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.deflate")
             .schema("path string, modificationTime timestamp, length long, content binary, topic string, partition_id int")
             .load(out).select(*PARTITION_KEY, "path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                fs, path = _fs(file.pop("path"))
                with fs.open_input_stream(path, compression=None) as stream:
                    lines, size, total = line_totals(inflate(stream))
                yield pa.RecordBatch.from_pylist([{**file, "lines": lines, "bytes": size, "crc_sum": total}])

    found = files.mapInArrow(run, TOTALS.replace("int", "long"))
    return found.groupBy("topic", F.col("partition_id").cast("int").alias("partition_id")).agg(*[F.sum(c).alias(c) for c in ("lines", "bytes", "crc_sum")])
