"""Reading the log from a Kafka cluster with Spark's Kafka connector.

The connector (``spark-sql-kafka``) must be on the classpath.  A batch read takes
per-partition start and end offsets, which come straight from a read-range table
(``operators.offsets.plan_ranges``); the columns are renamed to the log layout
used everywhere else, so every operator runs unchanged on Kafka input.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.sources.tables import collect_control

# Upper bound on partitions in one offsets option.
MAX_RANGE_PARTITIONS = 1_000_000


def offsets_option(rows, column: str) -> str:
    """The connector's JSON offsets option, {"topic": {"partition": offset}}, from range rows."""
    out: dict[str, dict[str, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[str(r["partition_id"])] = int(r[column])
    return json.dumps(out, sort_keys=True)


def as_log(raw: DataFrame) -> DataFrame:
    """Kafka source columns in the log layout (no stored checksum)."""
    return raw.select("topic", F.col("partition").alias("partition_id"), F.col("offset").alias("log_offset"),
                      "key", "value", F.lit(None).cast("long").alias("checksum"))


def read_ranges(spark: SparkSession, bootstrap_servers: str, ranges: DataFrame) -> DataFrame:
    """Batch read of exactly [start_offset, end_offset) of every partition in ``ranges``."""
    rows = collect_control(ranges.select("topic", "partition_id", "start_offset", "end_offset"),
                           "read ranges", MAX_RANGE_PARTITIONS)
    rows = [r for r in rows if r["end_offset"] > r["start_offset"]]
    if not rows:
        raise ValueError("no partition has anything to read")
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("assign", json.dumps({t: sorted({r["partition_id"] for r in rows if r["topic"] == t})
                                         for t in sorted({r["topic"] for r in rows})}))
           .option("startingOffsets", offsets_option(rows, "start_offset"))
           .option("endingOffsets", offsets_option(rows, "end_offset")).load())
    return as_log(raw)
