"""Jobs over the JSON topics: decoding, event times, failures, time limits and hourly layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.checksum import checksum_ok
from loglake.functions.jsonfn import is_json_object, positive_integer_time
from loglake.functions.textfn import utf8_text
from loglake.functions.timefn import local_floor_ms, local_path
from loglake.operators import decode, filters
from loglake.session import new_work_dir
from loglake.settings import DEFAULT_TZ, MS_PER_HOUR, SNAPSHOT_NOW_MS
from loglake.sinks.landing import land_hourly_folders, write_errors
from loglake.sources.tables import (MESSAGE_KEY, PARTITION_KEY, distinct_messages, distinct_with_values,
                                    read_log, stored, topic_settings, topics_with_decoder)

PAGE_VIEWS = "page_views"


def lake_table_name(topic):
    """Lake table of a topic: dots become underscores."""
    return F.translate(topic, ".", "_")


def hourly_dir(table, event_ms, tz: str = DEFAULT_TZ):
    """``<table>/hourly/yyyy/MM/dd/HH`` of the local hour of ``event_ms``."""
    return F.concat(table, F.lit("/hourly/"), local_path(event_ms, tz))


def json_messages(spark: SparkSession, root: str, topics: list[str] | None = None,
                  now_ms: int = SNAPSHOT_NOW_MS, columns: list[str] | None = None,
                  landed_only: bool | None = None) -> DataFrame:
    """Distinct messages of JSON topics with their failure reason (null when they land)
    and their event time from the topic settings.

    Rows are decoded as exported and deduplicated afterwards on the message key
    and the requested ``columns`` only (default: reason, event_ms, text), so the
    deduplicating shuffle never carries more than the query needs.  The reason
    travels as an integer code through the aggregate and the landed/failed filter
    is applied after it, so each row is decoded exactly once.
    ``landed_only`` keeps only landed (True) or only failed (False) messages.
    """
    settings = topic_settings(spark, root)
    json_topics = topics if topics is not None else topics_with_decoder(settings, "json")
    rows = read_log(spark, root, ["key", "value", "checksum"], json_topics)
    dec = decode.json_failure_reason(rows, {t: settings[t] for t in json_topics if t in settings}, now_ms)
    cols = columns if columns is not None else ["reason", "event_ms", "text"]
    payload = [c for c in cols if c not in ("reason", "event_ms")]
    coded = dec.select(*MESSAGE_KEY, *payload, decode.reason_code(F.col("reason")).alias("_code"), "event_ms")
    merged = distinct_with_values(coded, payload, ["_code", "event_ms"])
    if landed_only is True:
        merged = merged.where(F.col("_code") == 0)
    elif landed_only is False:
        merged = merged.where(F.col("_code") > 0)
    out = merged.withColumn("reason", decode.reason_of(F.col("_code")))
    return out.select(*MESSAGE_KEY, *cols)


def landed(spark: SparkSession, root: str, topics: list[str] | None = None,
           now_ms: int = SNAPSHOT_NOW_MS, columns: list[str] | None = None) -> DataFrame:
    """JSON messages that land: valid checksum, one JSON object and a usable time."""
    return json_messages(spark, root, topics, now_ms, columns or ["event_ms", "text"], landed_only=True)


def page_view_events(spark: SparkSession, root: str, topics=(PAGE_VIEWS,), scales=None) -> DataFrame:
    """Events: JSON-object messages with an integer top-level timestamp above 0.

    ``scales`` maps a topic to the factor that turns its timestamp into
    milliseconds (1000 for topics that count seconds).
    """
    scales = scales or {}
    rows = read_log(spark, root, ["value"], list(topics))
    text = utf8_text(F.col("value"))
    ms = None
    for t in topics:
        branch = positive_integer_time(text, "timestamp", scales.get(t, 1))
        ms = F.when(F.col("topic") == t, branch) if ms is None else ms.when(F.col("topic") == t, branch)
    events = rows.select(*MESSAGE_KEY, F.when(is_json_object(text), ms).alias("event_ms"))
    return distinct_with_values(events, [], ["event_ms"]).where(F.col("event_ms").isNotNull())


# ---------------------------------------------------------------- jobs

def hourly_event_counts(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                        now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Landed page-view events per partition and local hour, with the highest offset.

    Reads from an empty checkpoint, so every message of the topic counts.
    """
    rows = landed(spark, root, [PAGE_VIEWS], now_ms, ["event_ms"])
    bucketed = rows.withColumn("bucket_ms", local_floor_ms(F.col("event_ms"), tz))
    counts = bucketed.groupBy("partition_id", "bucket_ms").agg(
        F.count("*").alias("events"), F.max("log_offset").alias("max_offset"))
    return counts.select(
        "partition_id", "bucket_ms",
        hourly_dir(F.lit(PAGE_VIEWS), F.col("bucket_ms"), tz).alias("path"),
        "events", "max_offset")


def output_manifest(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                    now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Rows and next offset of each output unit (topic, partition, local hour) of landed page views."""
    rows = landed(spark, root, [PAGE_VIEWS], now_ms, ["event_ms"]).withColumn(
        "bucket_ms", local_floor_ms(F.col("event_ms"), tz))
    return rows.groupBy("topic", "partition_id", "bucket_ms").agg(
        F.count("*").alias("row_count"), (F.max("log_offset") + 1).alias("next_offset"))


def decode_json(spark: SparkSession, root: str) -> DataFrame:
    """Per JSON-topic message: whether the payload is one JSON object, and its text if so."""
    settings = topic_settings(spark, root)
    rows = read_log(spark, root, ["value"], topics_with_decoder(settings, "json"))
    return distinct_messages(decode.decode_json(rows).select("topic", "partition_id", "log_offset", "ok", "record"))


def json_event_time(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Event time of each JSON-object message from its topic's field and format."""
    settings = topic_settings(spark, root)
    topics = topics_with_decoder(settings, "json")
    rows = decode.with_text(read_log(spark, root, ["value"], topics))
    timed = decode.with_json_time(rows, {t: settings[t] for t in topics}, now_ms).withColumn(
        "_object", is_json_object(F.col("text")))
    merged = distinct_with_values(timed.select(*MESSAGE_KEY, "_object", "event_ms", "used_now", "time_error"), [],
                                  ["_object", "event_ms", "used_now", "time_error"])
    return merged.where(F.col("_object")).select("topic", "partition_id", "log_offset", "event_ms", "used_now",
                                                 "time_error")


def dead_letter(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS,
                error_table: str | None = None) -> DataFrame:
    """JSON-topic messages that fail their checksum or decoding, with envelope, payload and reason.

    They are written to a separate error table (``error_table``, by default a new
    folder below the shared folder) and read back; landed messages continue to
    the lake through ``landed``.
    """
    path = error_table or new_work_dir(spark, "dead-letter")
    failed = json_messages(spark, root, None, now_ms, ["reason", "value", "checksum"], landed_only=False)
    write_errors(failed, path)
    return spark.read.parquet(path)


def error_sample(spark: SparkSession, root: str, n: int = 10, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """The first ``n`` decode failures of each partition in offset order."""
    failed = json_messages(spark, root, None, now_ms, ["reason"], landed_only=False)
    return filters.first_per_partition(failed, n, "error_rank").withColumn(
        "error_rank", F.col("error_rank").cast("int"))


def error_rate_by_reason(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Per JSON topic and failure reason: failures and their share of the topic's messages."""
    from pyspark.sql import Window

    msgs = json_messages(spark, root, None, now_ms, ["reason"])
    # One scan: count per (topic, reason), then the topic total over that small result.
    counts = msgs.groupBy("topic", "reason").agg(F.count("*").alias("failures"))
    total = F.sum("failures").over(Window.partitionBy("topic"))
    return (counts.withColumn("share", F.col("failures") / total).where(F.col("reason").isNotNull())
            .select("topic", "reason", "failures", "share"))


def drop_stale_events(spark: SparkSession, root: str, max_days: int = 3,
                      now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Per page-view partition: events kept and events dropped as older than ``max_days``.

    Stale events still count as consumed for the stored offset.
    """
    events = page_view_events(spark, root)
    stale = filters.is_stale(F.col("event_ms"), now_ms, max_days)
    return events.groupBy(*PARTITION_KEY).agg(
        F.count_if(~stale).alias("kept"), F.count_if(stale).alias("stale"))


def pull_horizon(spark: SparkSession, root: str, horizon_ms: int = MS_PER_HOUR) -> DataFrame:
    """Per page-view partition: where a run with a one-hour horizon stops, rows read and deferred."""
    msgs = distinct_messages(read_log(spark, root, [], [PAGE_VIEWS]))
    events = stored(page_view_events(spark, root), "page-view-events")
    cut = stored(filters.horizon_cut(events, horizon_ms), "horizon cuts")
    joined = msgs.join(cut, PARTITION_KEY, "inner")
    read = F.col("cut_offset").isNull() | (F.col("log_offset") <= F.col("cut_offset"))
    return joined.groupBy(*PARTITION_KEY, "t0_offset", "cut_offset").agg(
        F.count_if(read).alias("rows_read"), F.count_if(~read).alias("rows_deferred"))


def local_time_bucket(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Page-view events with the UTC start of their local clock hour."""
    events = page_view_events(spark, root)
    return events.select("partition_id", "log_offset", "event_ms",
                         local_floor_ms(F.col("event_ms"), tz).alias("bucket_ms"))


def partition_path(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Hourly lake folder of each page-view and search event."""
    events = page_view_events(spark, root, (PAGE_VIEWS, "search.queries"), {"search.queries": 1000})
    return events.select("topic", "partition_id", "log_offset", "event_ms",
                         hourly_dir(lake_table_name(F.col("topic")), F.col("event_ms"), tz).alias("path"))


def ingest_json_topics(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                       now_ms: int = SNAPSHOT_NOW_MS, out_dir: str | None = None) -> DataFrame:
    """Load every message of the JSON topics from the start of the log.

    Landed records go to ``<out_dir>/lake/<table>/hourly/yyyy/MM/dd/HH``, failures with
    their reason to an error table (``<out_dir>/errors``).  Returns the landed
    records read back, with their event time and hourly folder.
    """
    out_dir = out_dir or new_work_dir(spark, "json-topics")
    msgs = stored(json_messages(spark, root, None, now_ms, ["reason", "event_ms", "value", "checksum"]), "json-messages")
    good = msgs.where(F.col("reason").isNull()).select(
        lake_table_name(F.col("topic")).alias("table_name"), "topic", "partition_id", "log_offset", "event_ms",
        utf8_text(F.col("value")).alias("record"))
    landed_rows = land_hourly_folders(good, f"{out_dir}/lake", tz)
    write_errors(msgs.where(F.col("reason").isNotNull()).select(
        "topic", "partition_id", "log_offset", "reason", "value", "checksum"), f"{out_dir}/errors")
    return landed_rows.select("topic", "partition_id", "log_offset", "event_ms", "dir", "record")


def verify_checksum(spark: SparkSession, root: str) -> DataFrame:
    """Whether each message's stored CRC-32 matches its key and payload."""
    rows = read_log(spark, root, ["key", "value", "checksum"])
    return distinct_messages(rows.select("topic", "partition_id", "log_offset",
                                         checksum_ok(F.col("key"), F.col("value"), F.col("checksum")).alias("checksum_ok")))


def horizon_catch_up(spark: SparkSession, root: str, horizon_ms: int = MS_PER_HOUR,
                     chunk_offsets: int = 4_000_000) -> DataFrame:
    """Runs each page-view partition needs under a one-hour horizon until every message is read.

    A run with no cut reads to the end and is the last, as is a run that starts
    where no event remains; ``last_cut_offset`` is the final cut (null if none).
    """
    from loglake.operators.horizon import horizon_runs

    msgs = distinct_messages(read_log(spark, root, [], [PAGE_VIEWS]))
    last = msgs.groupBy(*PARTITION_KEY).agg(F.max("log_offset").alias("_last_offset"))
    state = horizon_runs(page_view_events(spark, root), last.select(*PARTITION_KEY), horizon_ms, chunk_offsets)
    tail = F.col("in_run") | F.col("last_cut_offset").isNull() | (F.col("_last_offset") > F.col("last_cut_offset"))
    return state.join(last, PARTITION_KEY).select(
        "topic", "partition_id", (F.col("cuts") + F.when(tail, 1).otherwise(0)).cast("long").alias("runs"),
        "last_cut_offset")
