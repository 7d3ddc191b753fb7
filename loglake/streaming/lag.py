"""A streaming load in planned steps that reports its lag after every micro-batch.

The log streams into a table kept apart by step (Spark's file sink makes that exactly-once).  A second
stream takes the plan, one step a micro-batch: it stores the step's messages, then the offsets, then
the lag rows, each under the step's number.  A step that is repeated after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglake.session import new_work_dir
from loglake.sources.tables import PARTITION_KEY, distinct_messages, read_log
from loglake.streaming.loader import BatchState, log_stream, run_available_now

LAG_COLUMNS = ("batch_id int, topic string, partition_id int, stored_offset long, rows_read long, lag long, "
               "rows_behind long")


def partition_ends(log: DataFrame) -> DataFrame:
    """Every partition's lowest offset and the offset after its highest."""
    return log.groupBy(*PARTITION_KEY).agg(F.min("log_offset").alias("first_offset"),
                                           (F.max("log_offset") + 1).alias("latest_offset"))


def with_step(messages: DataFrame, ends: DataFrame, steps: int) -> DataFrame:
    """Messages with the number of the step that reads them; step b ends before
    ``first + (latest - first) * (b + 1) div steps``.  Messages that came after the ends were taken stay out."""
    step = F.expr(f"int(((log_offset - first_offset + 1) * {steps} - 1) div (latest_offset - first_offset))")
    return (messages.join(ends, PARTITION_KEY).where(F.col("log_offset") < F.col("latest_offset"))
            .select(*messages.columns, step.alias("step")))


def plan_steps(ends: DataFrame, messages: DataFrame, steps: int) -> DataFrame:
    """One row per step and partition: the offset to store after it, and the messages left by then."""
    counts = (messages.select("step", *PARTITION_KEY, "log_offset").distinct()
              .groupBy("step", *PARTITION_KEY).agg(F.count("*").alias("_rows")))
    later = Window.partitionBy(*PARTITION_KEY).orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    return (ends.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
            .join(counts, ["step", *PARTITION_KEY], "left")
            .select("step", *PARTITION_KEY, "latest_offset",
                    F.expr(f"first_offset + (latest_offset - first_offset) * (step + 1) div {steps}").alias("stored_offset"),
                    F.coalesce(F.sum("_rows").over(later), F.lit(0)).alias("rows_behind")))


class SteppedLoad:
    """A load of the whole log in ``steps`` micro-batches, with all its state below ``base``."""

    def __init__(self, spark: SparkSession, root: str, base: str, steps: int = 8):
        self.spark, self.root, self.steps = spark, root, steps
        self.state = BatchState(spark, base)

    def _once(self, name: str, df: DataFrame, *parts: str) -> DataFrame:
        """``df`` as it was stored at first; a restart goes on with that."""
        if not self.state.has(name):
            df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*parts).parquet(self.state.path(name))
        return self.spark.read.schema(df.schema).parquet(self.state.path(name)).select(df.columns)

    def receive(self) -> DataFrame:
        """Stream the log into the table of received messages; returns the stored plan."""
        ends = self._once("ends", partition_ends(read_log(self.spark, self.root, [])))
        arriving = with_step(log_stream(self.spark, self.root), ends, self.steps)
        (arriving.writeStream.format("parquet").partitionBy("step").option("path", self.state.path("received"))
         .option("checkpointLocation", self.state.path("receive-checkpoint")).trigger(availableNow=True).start()
         .awaitTermination())
        self.received = self.spark.read.schema(arriving.schema).parquet(self.state.path("received"))
        # One task writes the plan's files in the order of their steps, which is the order they stream in.
        return self._once("plan", plan_steps(ends, self.received, self.steps).coalesce(1), "step")

    def load(self, plan: DataFrame, _: int) -> None:
        """One micro-batch: the messages of the plan's step, the offsets reached, and the lag after it."""
        step = plan.agg(F.max("step")).first()[0]
        if step is None:
            return
        messages = distinct_messages(self.received.where(F.col("step") == step).drop("step"))
        self.state.write(messages, "messages", step)
        self.state.write(plan.select(*PARTITION_KEY, "stored_offset"), "offsets", step)
        landed = self.state.read("messages", "batch_id int, topic string, partition_id int").where(F.col("batch_id") == step)
        read = landed.groupBy(*PARTITION_KEY).agg(F.count("*").alias("rows_read"))
        lag = plan.join(read, PARTITION_KEY, "left").select(
            *PARTITION_KEY, "stored_offset", F.coalesce("rows_read", F.lit(0)).alias("rows_read"),
            (F.col("latest_offset") - F.col("stored_offset")).alias("lag"), "rows_behind")
        self.state.write(lag, "lag", step)

    def run(self, restarts: int = 1) -> DataFrame:
        """Load what is not loaded yet and return the lag rows of all micro-batches."""
        plan = self.receive()
        stream = (self.spark.readStream.schema(plan.schema).option("maxFilesPerTrigger", 1)
                  .parquet(self.state.path("plan")))
        run_available_now(stream, self.state, self.load, restarts)
        return self.state.read("lag", LAG_COLUMNS)


def streaming_lag(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """How far every partition's stored offset trails the end of the log after each of eight micro-batches."""
    return SteppedLoad(spark, root, state_dir or new_work_dir(spark, "stream-lag")).run()
