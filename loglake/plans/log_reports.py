"""Jobs over the message log and the stored offsets: read ranges, lag, integrity and key reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from loglake.operators import filters, offsets
from loglake.session import new_work_dir
from loglake.settings import SNAPSHOT_NOW_MS
from loglake.sources.registry import schema_versions_frame
from loglake.sources.tables import (PARTITION_KEY, distinct_messages, read_log, read_messages, read_table,
                                    stored, topic_patterns, topic_settings)


def _bounds(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    return offsets.partition_bounds(read_messages(spark, root, [], topics))


def _stored(spark: SparkSession, root: str) -> DataFrame:
    return offsets.last_run_offsets(read_table(spark, root, "offset_checkpoints"))


def _settings_frame(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_settings")


def resume_from_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Messages not yet read according to the last run's stored offsets (no range reset)."""
    msgs = read_messages(spark, root, [])
    return offsets.resume_filter(msgs, _stored(spark, root)).select("topic", "partition_id", "log_offset")


def log_range_scan(spark: SparkSession, root: str, begin_run: int = 5, end_run: int = 6) -> DataFrame:
    """Messages of each partition between the offsets stored by two runs, payload unchanged."""
    by_run = offsets.stored_offsets_by_run(read_table(spark, root, "offset_checkpoints"))
    begin = by_run.where(F.col("run_id") == begin_run).select(*PARTITION_KEY, F.col("stored_offset").alias("start_offset"))
    end = by_run.where(F.col("run_id") == end_run).select(*PARTITION_KEY, F.col("stored_offset").alias("end_offset"))
    ranges = begin.join(end, PARTITION_KEY)
    log = read_log(spark, root, ["key", "value", "checksum"])
    return distinct_messages(offsets.range_filter(log, ranges).select(
        "topic", "partition_id", "log_offset", "key", "value", "checksum"))


def partition_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Consumer lag report: bounds, message count, stored offset, start and backlog of every known partition."""
    meta = read_table(spark, root, "partition_meta").select(*PARTITION_KEY).distinct()
    df = meta.join(_bounds(spark, root), PARTITION_KEY, "left").join(_stored(spark, root), PARTITION_KEY, "left")
    start = offsets.in_bounds_start(F.col("stored_offset"), F.col("earliest_offset"), F.col("latest_offset"))
    return df.select(
        "topic", "partition_id", "earliest_offset", "latest_offset",
        F.coalesce(F.col("message_count"), F.lit(0)).alias("message_count"),
        "stored_offset", start.alias("start_offset"),
        (F.col("latest_offset") - start).alias("backlog"))


def reset_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Per partition with messages: the stored offset, the start after the range reset, and why."""
    df = _bounds(spark, root).join(_stored(spark, root), PARTITION_KEY, "left")
    e, l, s = F.col("earliest_offset"), F.col("latest_offset"), F.col("stored_offset")
    reason = offsets.reset_reason(s, e, l)
    return df.select("topic", "partition_id", "stored_offset",
                     F.when(reason == "kept", s).otherwise(e).alias("start_offset"), reason.alias("reason"))


def skip_to_latest(spark: SparkSession, root: str) -> DataFrame:
    """For topics set to move to the latest offset: the skipped backlog per partition."""
    settings = topic_settings(spark, root)
    topics = sorted(t for t, s in settings.items() if s.move_to_latest)
    msgs = read_messages(spark, root, [], topics)
    bounds = offsets.partition_bounds(msgs).join(_stored(spark, root), PARTITION_KEY, "left")
    bounds = bounds.withColumn("previous_start", offsets.in_bounds_start(
        F.col("stored_offset"), F.col("earliest_offset"), F.col("latest_offset")))
    starts = stored(bounds.select(*PARTITION_KEY, "previous_start"), "previous starts")
    skipped = (msgs.join(starts, PARTITION_KEY)
               .where(F.col("log_offset") >= F.col("previous_start"))
               .groupBy(*PARTITION_KEY).agg(F.count("*").alias("skipped_messages")))
    return bounds.join(skipped, PARTITION_KEY, "left").select(
        "topic", "partition_id", "previous_start", F.col("latest_offset").alias("start_offset"),
        F.coalesce(F.col("skipped_messages"), F.lit(0)).alias("skipped_messages"))


def _capped_ranges(spark: SparkSession, root: str):
    settings = topic_settings(spark, root)
    caps = {t: s.row_cap for t, s in settings.items() if s.row_cap}
    msgs = read_messages(spark, root, [], sorted(caps))
    cap = None
    for t, c in sorted(caps.items()):
        cap = F.when(F.col("topic") == t, F.lit(c)) if cap is None else cap.when(F.col("topic") == t, F.lit(c))
    bounds = offsets.partition_bounds(msgs).withColumn("row_cap", cap.cast("long"))
    ranges = offsets.plan_ranges(bounds, _stored(spark, root), row_cap=F.col("row_cap"))
    return msgs, stored(ranges, "capped read ranges")


def cap_rows_per_partition(spark: SparkSession, root: str) -> DataFrame:
    """Read range of each partition of capped topics, bounded by the per-partition cap."""
    msgs, ranges = _capped_ranges(spark, root)
    in_range = offsets.range_filter(msgs, ranges).groupBy(*PARTITION_KEY).agg(F.count("*").alias("rows_in_range"))
    return ranges.join(in_range, PARTITION_KEY, "left").select(
        "topic", "partition_id", "start_offset", "end_offset",
        F.coalesce(F.col("rows_in_range"), F.lit(0)).alias("rows_in_range"))


def capped_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Runs a capped partition needs to reach the end of the log, and the messages they read.

    Each run reads [s, min(latest, s + cap)); the number of runs is
    ceil((latest - start) / cap), so it is computed in closed form per partition.
    """
    msgs, ranges = _capped_ranges(spark, root)
    remaining = F.col("latest_offset") - F.col("start_offset")
    runs = F.when(remaining <= 0, F.lit(0)).otherwise(
        F.floor((remaining + F.col("row_cap") - 1) / F.col("row_cap")))
    read = (msgs.join(ranges.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY)
            .where(F.col("log_offset") >= F.col("start_offset"))
            .groupBy(*PARTITION_KEY).agg(F.count("*").alias("messages_read")))
    return ranges.join(read, PARTITION_KEY, "left").select(
        "topic", "partition_id", runs.cast("long").alias("runs"),
        F.col("latest_offset").alias("final_offset"),
        F.coalesce(F.col("messages_read"), F.lit(0)).alias("messages_read"))


def advance_checkpoint(spark: SparkSession, root: str, offsets_table: str | None = None,
                       now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Offsets to store after a run that read every healthy partition to its end.

    Partitions not read carry their stored offset forward.  Stale and failed
    messages count as consumed.  The offsets are appended as the next run
    (highest stored run_id + 1) to ``offsets_table`` (by default a new folder below
    the shared folder); call this only after the run's data is written.  Returns
    the stored run read back.
    """
    meta = read_table(spark, root, "partition_meta").select(*PARTITION_KEY, "error_code").dropDuplicates(PARTITION_KEY)
    healthy = _bounds(spark, root).join(meta, PARTITION_KEY, "inner").where(F.col("error_code") == 0)
    read = healthy.select(*PARTITION_KEY, F.col("latest_offset").alias("end_offset"))
    checkpoints = read_table(spark, root, "offset_checkpoints")
    next_run = (checkpoints.agg(F.max("run_id")).first()[0] or 0) + 1
    new = offsets.advance(read, _stored(spark, root)).select(
        F.lit(next_run).cast("long").alias("run_id"), *PARTITION_KEY, "next_offset", "advanced",
        F.lit(now_ms).cast("long").alias("written_ms"))
    path = offsets_table or new_work_dir(spark, "offsets")
    new.write.mode("append").parquet(path)
    stored = spark.read.parquet(path).where(F.col("run_id") == next_run)
    return stored.select("topic", "partition_id", "next_offset", "advanced")


def consumer_lag_by_run(spark: SparkSession, root: str) -> DataFrame:
    """For every stored run and topic: partitions stored and how far they trail the log's end."""
    stored = offsets.stored_offsets_by_run(read_table(spark, root, "offset_checkpoints"))
    bounds = _bounds(spark, root).select(*PARTITION_KEY, "latest_offset")
    joined = stored.join(bounds, PARTITION_KEY, "left")
    lag = F.when(F.col("latest_offset").isNotNull(),
                 F.greatest(F.lit(0), F.col("latest_offset") - F.col("stored_offset")))
    return joined.groupBy("run_id", "topic").agg(
        F.count("*").alias("partitions"), F.coalesce(F.sum(lag), F.lit(0)).cast("long").alias("lag"))


def checkpoint_regressions(spark: SparkSession, root: str) -> DataFrame:
    """Partitions whose stored offset went backwards from one run to the next run that stored it.

    The window is over one partition's runs (a handful of rows per partition).
    """
    stored = offsets.stored_offsets_by_run(read_table(spark, root, "offset_checkpoints"))
    w = Window.partitionBy(*PARTITION_KEY).orderBy("run_id")
    prev = stored.select(
        *PARTITION_KEY, "run_id", F.col("stored_offset").alias("next_offset"),
        F.lag("run_id").over(w).alias("previous_run_id"),
        F.lag("stored_offset").over(w).alias("previous_offset"))
    return prev.where(F.col("next_offset") < F.col("previous_offset")).select(
        "topic", "partition_id", "run_id", "previous_run_id", "previous_offset", "next_offset")


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, payload bytes, null payloads, checksum failures and distinct keys."""
    log = filters.with_checksum_ok(read_log(spark, root, ["key", "value", "checksum"]))
    msgs = distinct_messages(log.select(  # payloads are measured before the shuffle
        "topic", "partition_id", "log_offset", "key", F.octet_length("value").alias("size"), "checksum_ok"))
    return msgs.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("payload_bytes"),
        F.count_if(F.col("size").isNull()).alias("null_values"),
        F.count_if(~F.col("checksum_ok")).alias("checksum_failures"),
        F.count_distinct("key").alias("distinct_keys"))


def duplicate_rate_by_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: exact repeated export rows, and retried messages (same key and payload
    as an earlier offset of the partition).

    Messages travel as SHA-256 digests of key and payload, so no shuffle carries a payload.
    """
    log = read_table(spark, root, "log_messages")
    raw = log.groupBy("topic").agg(F.count("*").alias("_rows"))
    digests = distinct_messages(log.select(
        "topic", "partition_id", "log_offset", F.sha2("key", 256).alias("_key"), F.sha2("value", 256).alias("_value")))
    groups = digests.groupBy("topic", "partition_id", "_key", "_value").agg(F.count("*").alias("_n"))
    per_topic = groups.groupBy("topic").agg(F.sum("_n").alias("messages"), F.sum(F.col("_n") - 1).alias("retried"))
    return per_topic.join(raw, "topic").select(
        "topic", "messages", (F.col("_rows") - F.col("messages")).alias("repeated_rows"),
        F.col("retried").cast("long").alias("retried"),
        (F.col("retried") / F.col("messages")).alias("retried_share"))


def top_message_keys(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` most frequent keys of each topic (ties by key bytes ascending).

    Counting is a hash aggregate (a hot key is combined map-side); the ranking
    window keeps only ``n`` rows per topic before its shuffle.
    """
    msgs = read_messages(spark, root, ["key"]).where(F.col("key").isNotNull())
    counts = msgs.groupBy("topic", "key").agg(F.count("*").alias("messages"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), F.col("key").asc())
    return counts.withColumn("key_rank", F.row_number().over(w)).where(F.col("key_rank") <= n).withColumn(
        "key_rank", F.col("key_rank").cast("int"))


def partition_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: partitions with messages, messages, largest partition and its ratio to the mean."""
    per_part = read_messages(spark, root, []).groupBy(*PARTITION_KEY).agg(F.count("*").alias("_n"))
    agg = per_part.groupBy("topic").agg(
        F.count("*").alias("partitions"), F.sum("_n").alias("messages"),
        F.max("_n").alias("max_partition_messages"))
    mean = F.col("messages") / F.col("partitions")
    return agg.select("topic", "partitions", "messages", "max_partition_messages",
                      mean.alias("mean_partition_messages"),
                      (F.col("max_partition_messages") / mean).alias("skew"))


def approx_distinct_members(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null keys per partition (about 1% error)."""
    log = read_log(spark, root, ["key"])  # repeated rows do not change the estimate
    return log.groupBy(*PARTITION_KEY).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys_estimate"))


def topic_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether the allow and deny lists admit each topic of the log."""
    allow, deny = topic_patterns(spark, root)
    topics = read_table(spark, root, "log_messages").select("topic").distinct()
    return topics.select("topic", filters.topic_allowed(F.col("topic"), allow, deny).alias("allowed"))


def decodable_topics(spark: SparkSession, root: str) -> DataFrame:
    """Whether each partition can be read this run, with the first reason it cannot."""
    meta = read_table(spark, root, "partition_meta")
    settings = _settings_frame(spark, root).select("topic", "decoder")
    schemas = schema_versions_frame(spark, root).select("topic").distinct().withColumn("_has_schema", F.lit(True))
    df = meta.join(settings, "topic", "left").join(schemas, "topic", "left")
    reason = (F.when(F.col("decoder").isNull(), F.lit("no_settings"))
              .when(F.col("decoder").isin("avro", "avro_json") & F.col("_has_schema").isNull(), F.lit("no_schema"))
              .when(F.col("error_code") != 0, F.lit("partition_error"))
              .otherwise(F.lit("ok")))
    return df.select("topic", "partition_id", (reason == "ok").alias("readable"), reason.alias("reason"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# Each statement restates one report over the raw tables, as an independent check.

_MSGS = "msgs AS (SELECT DISTINCT topic, partition_id, log_offset FROM log_messages)"
_BOUNDS = ("bounds AS (SELECT topic, partition_id, min(log_offset) AS e, max(log_offset) + 1 AS l, "
           "count(*) AS n FROM msgs GROUP BY topic, partition_id)")
_STORED = ("stored AS (SELECT topic, partition_id, max(next_offset) AS s FROM offset_checkpoints "
           "WHERE run_id = (SELECT max(run_id) FROM offset_checkpoints) GROUP BY topic, partition_id)")

PARTITION_BOUNDS_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED},
meta AS (SELECT DISTINCT topic, partition_id FROM partition_meta),
j AS (SELECT m.topic, m.partition_id, b.e, b.l, b.n, st.s,
             CASE WHEN st.s BETWEEN b.e AND b.l THEN st.s ELSE b.e END AS start
      FROM meta m LEFT JOIN bounds b USING (topic, partition_id) LEFT JOIN stored st USING (topic, partition_id))
SELECT topic, partition_id, e AS earliest_offset, l AS latest_offset, coalesce(n, 0) AS message_count,
       s AS stored_offset, start AS start_offset, l - start AS backlog
FROM j
"""

RESET_OUT_OF_RANGE_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED}
SELECT b.topic, b.partition_id, st.s AS stored_offset,
       CASE WHEN st.s IS NULL OR st.s < b.e OR st.s > b.l THEN b.e ELSE st.s END AS start_offset,
       CASE WHEN st.s IS NULL THEN 'missing' WHEN st.s < b.e THEN 'below' WHEN st.s > b.l THEN 'above'
            ELSE 'kept' END AS reason
FROM bounds b LEFT JOIN stored st USING (topic, partition_id)
"""

SKIP_TO_LATEST_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED},
p AS (SELECT b.topic, b.partition_id, b.l,
             CASE WHEN st.s BETWEEN b.e AND b.l THEN st.s ELSE b.e END AS prev
      FROM bounds b LEFT JOIN stored st USING (topic, partition_id)
      WHERE b.topic IN (SELECT topic FROM topic_settings WHERE move_to_latest))
SELECT p.topic, p.partition_id, p.prev AS previous_start, p.l AS start_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = p.topic AND m.partition_id = p.partition_id
          AND m.log_offset >= p.prev) AS skipped_messages
FROM p
"""

CAP_ROWS_PER_PARTITION_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED},
p AS (SELECT b.topic, b.partition_id, b.l, ts.max_rows_per_partition AS cap,
             CASE WHEN st.s BETWEEN b.e AND b.l THEN st.s ELSE b.e END AS start
      FROM bounds b JOIN topic_settings ts USING (topic) LEFT JOIN stored st USING (topic, partition_id)
      WHERE ts.max_rows_per_partition > 0)
SELECT p.topic, p.partition_id, p.start AS start_offset, least(p.l, p.start + p.cap) AS end_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = p.topic AND m.partition_id = p.partition_id
          AND m.log_offset >= p.start AND m.log_offset < least(p.l, p.start + p.cap)) AS rows_in_range
FROM p
"""

CAPPED_CATCH_UP_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED},
p AS (SELECT b.topic, b.partition_id, b.l, ts.max_rows_per_partition AS cap,
             CASE WHEN st.s BETWEEN b.e AND b.l THEN st.s ELSE b.e END AS start
      FROM bounds b JOIN topic_settings ts USING (topic) LEFT JOIN stored st USING (topic, partition_id)
      WHERE ts.max_rows_per_partition > 0)
SELECT p.topic, p.partition_id, CAST(ceil((p.l - p.start) / p.cap) AS BIGINT) AS runs, p.l AS final_offset,
       (SELECT count(*) FROM msgs m WHERE m.topic = p.topic AND m.partition_id = p.partition_id
          AND m.log_offset >= p.start) AS messages_read
FROM p
"""

ADVANCE_CHECKPOINT_SQL = f"""
WITH {_MSGS}, {_BOUNDS}, {_STORED},
rd AS (SELECT b.topic, b.partition_id, b.l FROM bounds b
       JOIN (SELECT DISTINCT topic, partition_id, error_code FROM partition_meta) pm USING (topic, partition_id)
       WHERE pm.error_code = 0)
SELECT coalesce(rd.topic, st.topic) AS topic, coalesce(rd.partition_id, st.partition_id) AS partition_id,
       coalesce(rd.l, st.s) AS next_offset, rd.l IS NOT NULL AS advanced
FROM rd FULL OUTER JOIN stored st ON rd.topic = st.topic AND rd.partition_id = st.partition_id
"""

CONSUMER_LAG_BY_RUN_SQL = f"""
WITH {_MSGS}, {_BOUNDS},
s AS (SELECT run_id, topic, partition_id, max(next_offset) AS s FROM offset_checkpoints GROUP BY ALL)
SELECT s.run_id, s.topic, count(*) AS partitions,
       CAST(coalesce(sum(CASE WHEN b.l IS NOT NULL THEN greatest(0, b.l - s.s) END), 0) AS BIGINT) AS lag
FROM s LEFT JOIN bounds b USING (topic, partition_id)
GROUP BY s.run_id, s.topic
"""

CHECKPOINT_REGRESSIONS_SQL = """
WITH s AS (SELECT run_id, topic, partition_id, max(next_offset) AS s FROM offset_checkpoints GROUP BY ALL),
w AS (SELECT *, lag(run_id) OVER (PARTITION BY topic, partition_id ORDER BY run_id) AS pr,
             lag(s) OVER (PARTITION BY topic, partition_id ORDER BY run_id) AS ps FROM s)
SELECT topic, partition_id, run_id, pr AS previous_run_id, ps AS previous_offset, s AS next_offset
FROM w WHERE s < ps
"""

RESUME_FROM_CHECKPOINT_SQL = f"""
WITH {_MSGS}, {_STORED}
SELECT m.topic, m.partition_id, m.log_offset
FROM msgs m LEFT JOIN stored st USING (topic, partition_id)
WHERE st.s IS NULL OR m.log_offset >= st.s
"""

LOG_RANGE_SCAN_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition_id, log_offset, key, value, checksum FROM log_messages),
s AS (SELECT run_id, topic, partition_id, max(next_offset) AS s FROM offset_checkpoints GROUP BY ALL),
r AS (SELECT a.topic, a.partition_id, a.s AS b, z.s AS e FROM s a JOIN s z USING (topic, partition_id)
      WHERE a.run_id = 5 AND z.run_id = 6)
SELECT m.topic, m.partition_id, m.log_offset, m.key, m.value, m.checksum
FROM msgs m JOIN r USING (topic, partition_id) WHERE m.log_offset >= r.b AND m.log_offset < r.e
"""

PARTITION_SKEW_REPORT_SQL = f"""
WITH {_MSGS}, p AS (SELECT topic, partition_id, count(*) AS n FROM msgs GROUP BY ALL)
SELECT topic, count(*) AS partitions, sum(n) AS messages, max(n) AS max_partition_messages,
       sum(n) / count(*) AS mean_partition_messages, max(n) / (sum(n) / count(*)) AS skew
FROM p GROUP BY topic
"""

TOP_MESSAGE_KEYS_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition_id, log_offset, key FROM log_messages),
c AS (SELECT topic, key, count(*) AS messages FROM msgs WHERE key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS key_rank FROM c)
SELECT topic, key, messages, CAST(key_rank AS INTEGER) AS key_rank FROM r WHERE key_rank <= 10
"""

DUPLICATE_RATE_BY_TOPIC_SQL = """
WITH msgs AS (SELECT DISTINCT topic, partition_id, log_offset, key, value FROM log_messages),
raw AS (SELECT topic, count(*) AS n FROM log_messages GROUP BY topic),
g AS (SELECT topic, count(*) AS n FROM msgs GROUP BY topic, partition_id, key, value)
SELECT g.topic, sum(g.n) AS messages, raw.n - sum(g.n) AS repeated_rows, CAST(sum(g.n - 1) AS BIGINT) AS retried,
       sum(g.n - 1) / sum(g.n) AS retried_share
FROM g JOIN raw USING (topic) GROUP BY g.topic, raw.n
"""

TOPIC_FILTER_SQL = """
WITH t AS (SELECT DISTINCT topic FROM log_messages),
w AS (SELECT pattern FROM topic_patterns WHERE list_name = 'whitelist'),
b AS (SELECT pattern FROM topic_patterns WHERE list_name = 'blacklist')
SELECT t.topic,
       ((SELECT count(*) FROM w) = 0 OR EXISTS (SELECT 1 FROM w WHERE regexp_full_match(t.topic, w.pattern)))
       AND NOT EXISTS (SELECT 1 FROM b WHERE regexp_full_match(t.topic, b.pattern)) AS allowed
FROM t
"""

DECODABLE_TOPICS_SQL = """
SELECT pm.topic, pm.partition_id, r.reason = 'ok' AS readable, r.reason
FROM partition_meta pm
LEFT JOIN topic_settings ts USING (topic),
LATERAL (SELECT CASE WHEN ts.decoder IS NULL THEN 'no_settings'
                     WHEN ts.decoder IN ('avro', 'avro_json')
                          AND NOT EXISTS (SELECT 1 FROM schema_versions sv WHERE sv.topic = pm.topic) THEN 'no_schema'
                     WHEN pm.error_code <> 0 THEN 'partition_error' ELSE 'ok' END AS reason) r
"""
