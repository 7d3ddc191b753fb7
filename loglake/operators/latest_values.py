"""A stored table of latest values, kept up to date from successive exports of a change log.

Every merge writes a new version: first the keys of the messages it took, then the merged table, whose
commit makes the version count.  A merge that stops before that leaves the last version in force, and
the next one overwrites what it left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.sinks.files import has_committed_data

MESSAGE = ["partition_id", "log_offset"]
ORDER = ["changed_at", *MESSAGE]


class LatestValues:
    """Per ``keys``, the value of the latest change, its time and the number of changes so far.

    Of changes with equal times the one with the higher partition and then the higher offset wins.
    """

    def __init__(self, spark: SparkSession, base: str, keys: list[str]):
        self.spark, self.base, self.keys = spark, base.rstrip("/"), keys

    def _path(self, name: str, version: int) -> str:
        return f"{self.base}/{name}/version={version}"

    def version(self) -> int:
        """The number of the last whole version, 0 if there is none."""
        found = 0
        while has_committed_data(self._path("values", found + 1)):
            found += 1
        return found

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self._path("values", self.version()))

    def merge(self, changes: DataFrame) -> None:
        """Merge changes (keys, ``value``, ``changed_at`` and the message's place) into the stored table.

        Messages that an earlier merge took don't count again.  Of their keys only those within the
        offsets of the new changes are read.
        """
        last = self.version()
        new = changes.dropDuplicates(MESSAGE)
        if last:
            low, high = changes.agg(F.min("log_offset"), F.max("log_offset")).first()
            taken = (self.spark.read.parquet(*[self._path("messages", v + 1) for v in range(last)])
                     .where(F.col("log_offset").between(F.lit(low), F.lit(high))))
            new = new.join(taken, MESSAGE, "left_anti")
        place = self._path("messages", last + 1)
        new.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(place)
        new = self.spark.read.schema(new.schema).parquet(place).withColumn("changes", F.lit(1).cast("long"))
        rows = self.read().unionByName(new.select(*self.keys, "value", *ORDER, "changes")) if last else new
        latest = F.max(F.struct(*ORDER, "value"))
        merged = rows.groupBy(*self.keys).agg(latest.alias("_latest"), F.sum("changes").alias("changes"))
        (merged.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in ["value", *ORDER]], "changes")
         .write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(self._path("values", last + 1)))
