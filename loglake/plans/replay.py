"""Replay of messages that a load set aside, once the loader's configuration has changed.

Nothing is deleted.  A replay first stores every open error with its new outcome, then lands what now
decodes, then writes the next edition of the error table, whose commit ends the replay.  One that
stopped before that is finished from its stored outcomes, and lands only what is missing.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.plans import ingest
from loglake.session import new_work_dir
from loglake.settings import DEFAULT_TZ, SNAPSHOT_NOW_MS
from loglake.sinks.files import has_committed_data
from loglake.sinks.landing import write_sized_partitions
from loglake.sources.registry import registry_from_rows
from loglake.sources.tables import MESSAGE_KEY, control_table

ERRORS = "topic string, partition_id int, log_offset long, reason string, value binary, checksum long, run_id long"


class Replays:
    """The replays of one loader's state folder."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark, self.layout = spark, ingest.LakeLayout(state_dir)

    def _edition(self, number: int) -> str:
        return self.layout.path(f"open-errors/edition={number}")

    def outcomes(self, number: int) -> str:
        return self.layout.path(f"replays/replay={number}")

    def done(self) -> int:
        """How many replays have ended."""
        count = 0
        while has_committed_data(self._edition(count + 1)):
            count += 1
        return count

    def open_errors(self) -> DataFrame:
        """Messages that are still set aside: what the last replay left, and the failures of runs after it."""
        errors = self.spark.read.schema(ERRORS).parquet(self.layout.errors)
        last = self.done()
        if not last:
            return errors
        replayed = [self.outcomes(number + 1) for number in range(last)]
        covered = self.spark.read.schema("run_id long").parquet(*replayed).agg(F.max("run_id")).first()[0] or 0
        return self.spark.read.schema(ERRORS).parquet(self._edition(last)).unionByName(errors.where(F.col("run_id") > covered))

    def run(self, config: ingest.LoaderConfig, stop_before_end: bool = False) -> DataFrame:
        """Replay all open errors under ``config``; returns each one's first and final reason.

        Messages with a wrong checksum stay as they are.  ``stop_before_end`` ends the replay after
        its landing, as a crash there would.
        """
        number = self.done() + 1
        path = self.outcomes(number)
        if not has_committed_data(path):
            self._decide(config).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
        outcomes = self.spark.read.parquet(path)
        decoded = outcomes.withColumn("reason", F.col("final_reason"))
        self._land(ingest.lake_rows(decoded, config.tz), self.layout.lake, number, ["table_name"])
        for topic, schema in config.typed_topics().items():
            self._land(ingest.typed_rows(decoded, topic, schema, config.tz), self.layout.typed(topic), number, [])
        if not stop_before_end:
            left = outcomes.where(F.col("final_reason").isNotNull()).withColumn("reason", F.col("final_reason"))
            (left.select(*MESSAGE_KEY, "reason", "value", "checksum", "run_id").distinct()
             .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self._edition(number)))
        return outcomes.select(*MESSAGE_KEY, "first_reason", "final_reason").distinct()

    def _decide(self, config: ingest.LoaderConfig) -> DataFrame:
        """Open errors with their new outcome, in the batch layout; one row per table a message goes to."""
        errors = self.open_errors()
        sound = F.col("reason") != "checksum"
        # The error table has no keys.  The load has checked these messages, so the value's own checksum serves.
        again = errors.where(sound).select(*MESSAGE_KEY, F.lit(None).cast("binary").alias("key"), "value",
                                           F.crc32(F.coalesce("value", F.lit(b""))).alias("checksum"))
        decoded = ingest.decode_messages(again, config).drop("value", "checksum").withColumnRenamed("reason", "final_reason")
        first = errors.withColumnRenamed("reason", "first_reason")
        kept = F.when(F.col("first_reason") == "checksum", F.col("first_reason")).otherwise(F.col("final_reason"))
        return first.join(decoded, MESSAGE_KEY, "left").withColumn("final_reason", kept)

    def _land(self, rows: DataFrame, path: str, number: int, parts: list[str]) -> None:
        """Add rows that no replay has added yet; a replay's own run ids are below 0."""
        rows = rows.withColumn("run_id", F.lit(-number).cast("long"))
        key = [*MESSAGE_KEY, *parts]
        if has_committed_data(path):
            before = self.spark.read.schema(rows.schema).parquet(path).where(F.col("run_id") < 0)
            rows = rows.join(before.select(*key).distinct(), key, "left_anti")
        write_sized_partitions(rows, path, ["run_id", *parts, "day", "hour"], mode="append")


def replay_dead_letters(spark: SparkSession, root: str, state_dir: str | None = None, known_before_ms: int = 1709769600000,
                        now_ms: int = SNAPSHOT_NOW_MS, tz: str = DEFAULT_TZ) -> DataFrame:
    """Load the framed-Avro topics knowing only schemas registered before a time, then replay the failures knowing all."""
    state_dir = state_dir or new_work_dir(spark, "replay")
    config = ingest.all_topics(spark, root, "avro", now_ms, tz)
    config = replace(config, settings={t: config.settings[t] for t in config.readable_topics()})
    old = [r for r in control_table(spark, root, "schema_versions") if r["registered_ms"] < known_before_ms]
    ingest.run_load(spark, ingest.topic_log(spark, root, config, "log_messages"), replace(config, registry=registry_from_rows(old)), state_dir)
    return Replays(spark, state_dir).run(config)
