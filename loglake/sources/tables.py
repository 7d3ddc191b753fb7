"""Table readers.

A lake root holds one Parquet table per name (``<root>/<name>.parquet``).  The
message log is the only large input; the settings tables are small control data
that may be collected to the Spark driver after a size check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.session import new_work_dir
from loglake.settings import MAX_CONTROL_ROWS

# Identity of a message in the log.
MESSAGE_KEY = ["topic", "partition_id", "log_offset"]
PARTITION_KEY = ["topic", "partition_id"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def distinct_messages(log: DataFrame) -> DataFrame:
    """One row per (topic, partition_id, log_offset).

    The export can repeat a row, and a repeat is an exact copy, so any of them will do.
    Project, or better decode, first so the shuffle moves only what the query needs.
    """
    return by_message(log).dropDuplicates(MESSAGE_KEY)


def by_message(rows: DataFrame) -> DataFrame:
    """Rows dealt out by message, before they are deduplicated.

    Repeats are rare, so an aggregate ahead of the shuffle would drop hardly a row and hold every
    payload of a scan task in memory.  Dealt out first, a task holds one shuffle partition's rows,
    and a larger log has more partitions, not larger ones.
    """
    from loglake.sinks.files import shuffle_tasks

    tasks = shuffle_tasks(rows)
    if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(tasks, *MESSAGE_KEY)
    return rows.repartition(*MESSAGE_KEY)  # without a number, Spark may merge small partitions


def distinct_with_values(df: DataFrame, keep: list[str], values: list[str]) -> DataFrame:
    """One row per message with the columns ``keep`` and ``values``.

    Repeats are exact copies, so ``max`` returns their common value.  Filtering on a
    value after this aggregate cannot be pushed below it, so a per-row decode feeding
    the values runs once per row instead of once in a filter and again in a projection.
    Payloads are values too, not grouping keys: Spark then sorts the rows, which takes
    less memory than a hash table of payloads.
    """
    columns = [c for c in dict.fromkeys(keep + values) if c not in MESSAGE_KEY]
    return by_message(df).groupBy(*MESSAGE_KEY).agg(*[F.max(c).alias(c) for c in columns])


def read_log(spark: SparkSession, root: str, columns: list[str] | None = None,
             topics: list[str] | None = None) -> DataFrame:
    """Log rows as exported (repeats included), optionally only some columns and topics.

    Per-row decoding can run on these rows before ``distinct_messages``: repeats
    are exact copies, so they decode to equal results.
    """
    log = read_table(spark, root, "log_messages")
    if topics is not None:
        log = log.where(F.col("topic").isin(list(topics)))
    if columns is not None:
        wanted = MESSAGE_KEY + [c for c in columns if c not in MESSAGE_KEY]
        log = log.select(*wanted)
    return log


def read_messages(spark: SparkSession, root: str, columns: list[str] | None = None,
                  topics: list[str] | None = None) -> DataFrame:
    """Distinct messages of the log, optionally only some columns and topics.

    The topic filter and the column list reach the Parquet scan (pushed filter and
    pruned read schema) before the deduplicating shuffle.
    """
    return distinct_messages(read_log(spark, root, columns, topics))


_CONTROL_CACHE: dict = {}


def control_table(spark: SparkSession, root: str, name: str, what: str | None = None,
                  limit: int = MAX_CONTROL_ROWS) -> list:
    """Rows of a small settings table, collected once per application and file version.

    The cache key includes the file's size and modification time, so a changed
    table is read again.
    """
    from loglake.sinks.files import _fs

    path = table_path(root, name)
    fs, local = _fs(path)
    info = fs.get_file_info(local)
    key = (spark.sparkContext.applicationId, path, info.size, info.mtime_ns)
    if key not in _CONTROL_CACHE:
        _CONTROL_CACHE[key] = collect_control(read_table(spark, root, name), what or name, limit)
    return _CONTROL_CACHE[key]


def collect_control(df: DataFrame, what: str, limit: int = MAX_CONTROL_ROWS) -> list:
    """Collect a small control table to the driver, refusing one that has grown too large."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not control data")
    return rows


def stored(df: DataFrame, what: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    What follows reads the result instead of working it out again, and no executor's loss costs
    more than a read.  Spark also knows the table's size then: it broadcasts a small one (offset
    bounds, days, file counts) in a join, and nothing is collected or limited.
    """
    path = new_work_dir(df.sparkSession, what.replace(" ", "-"))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by_topic(messages: DataFrame, what: str) -> DataFrame:
    """``stored`` with a folder for each topic, so that a decoder reads its own topics' messages only."""
    path = new_work_dir(messages.sparkSession, what.replace(" ", "-"))
    messages.write.partitionBy("topic").parquet(path)
    return messages.sparkSession.read.schema(messages.schema).parquet(path).select(messages.columns)


@dataclass(frozen=True)
class TopicSetting:
    topic: str
    decoder: str
    timestamp_field: str | None
    timestamp_format: str | None
    max_rows_per_partition: int | None
    move_to_latest: bool
    collapse_audit: bool

    @property
    def row_cap(self) -> int | None:
        """The per-partition offset cap of one run, or None for no cap (-1 or null)."""
        cap = self.max_rows_per_partition
        return cap if cap is not None and cap > 0 else None


def topic_settings(spark: SparkSession, root: str) -> dict[str, TopicSetting]:
    rows = control_table(spark, root, "topic_settings")
    return {
        r["topic"]: TopicSetting(
            r["topic"], r["decoder"], r["timestamp_field"], r["timestamp_format"],
            r["max_rows_per_partition"], bool(r["move_to_latest"]), bool(r["collapse_audit"]),
        )
        for r in rows
    }


def topics_with_decoder(settings: dict[str, TopicSetting], decoder: str) -> list[str]:
    return sorted(t for t, s in settings.items() if s.decoder == decoder)


def topic_patterns(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """(whitelist, blacklist) regular expressions."""
    rows = control_table(spark, root, "topic_patterns")
    allow = [r["pattern"] for r in rows if r["list_name"] == "whitelist"]
    deny = [r["pattern"] for r in rows if r["list_name"] == "blacklist"]
    return allow, deny


@dataclass(frozen=True)
class TablePolicy:
    table_name: str
    retention_days: int | None
    dedup_key: tuple[str, ...] | None
    max_files: int | None


def table_policies(spark: SparkSession, root: str) -> dict[str, TablePolicy]:
    rows = control_table(spark, root, "table_policies")
    return {
        r["table_name"]: TablePolicy(
            r["table_name"], r["retention_days"],
            tuple(r["dedup_key"]) if r["dedup_key"] is not None else None, r["max_files"],
        )
        for r in rows
    }
