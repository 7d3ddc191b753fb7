"""Jobs over the partial audit counts written by ingest tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators import audit
from loglake.sinks.tables import append_table, read_back
from loglake.session import new_work_dir
from loglake.sources.tables import read_table


def _partials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "audit_partials")


def audit_collapse_source(spark: SparkSession, root: str) -> DataFrame:
    """Audit counts re-keyed to the literal server and service for topics that collapse their source."""
    settings = read_table(spark, root, "topic_settings").select("topic", "collapse_audit")
    partials = _partials(spark, root).join(settings, "topic", "left")
    collapsed = audit.collapse_source(partials, F.coalesce(F.col("collapse_audit"), F.lit(False)))
    return collapsed.groupBy(*audit.AUDIT_KEY).agg(F.sum("event_count").alias("event_count"))


def audit_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: merged counts and errors, earliest and latest times, windows covered."""
    partials = _partials(spark, root)
    return partials.groupBy("topic").agg(*audit.merged_aggregates(),
                                         F.count_distinct("window_start_ms").alias("windows"))


def audit_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One merged count per topic, source and ten-minute window.

    The merged counts are kept as files (``<out_dir>/counts``) and one monitoring
    record per count is appended to the monitoring log (``<out_dir>/monitoring_log``);
    the result is the kept counts read back.
    """
    out_dir = out_dir or new_work_dir(spark, "audit-report")
    merged = audit.merge_partials(_partials(spark, root), audit.AUDIT_KEY)
    report = merged.select(*audit.AUDIT_KEY,
                           (F.col("window_start_ms") + F.lit(audit.window_ms())).alias("window_end_ms"),
                           "event_count", "error_count", "first_ms", "last_ms")
    report.write.mode("overwrite").parquet(f"{out_dir}/counts")
    kept = read_back(spark, f"{out_dir}/counts")
    append_table(audit.monitoring_messages(kept.drop("window_end_ms")).select(
        "topic", "server", "service", "window_start_ms", "window_end_ms", "granularity_minutes", "event_count",
        "payload"), f"{out_dir}/monitoring_log")
    return kept


def audit_publish(spark: SparkSession, root: str, monitoring_log: str | None = None) -> DataFrame:
    """Publish one monitoring record per merged count: append to the monitoring log and read it back.

    ``monitoring_log`` is the log table's folder; by default a new folder below
    the shared ``spark.checkpoint.dir``.
    """
    merged = _partials(spark, root).groupBy(*audit.AUDIT_KEY).agg(F.sum("event_count").alias("event_count"))
    messages = audit.monitoring_messages(merged).select(
        "topic", "server", "service", "window_start_ms", "window_end_ms", "granularity_minutes",
        "event_count", "payload")
    target = monitoring_log or new_work_dir(spark, "monitoring-log")
    append_table(messages, target)
    return read_back(spark, target)


def audit_window_anomalies(spark: SparkSession, root: str, threshold: float = 3.0) -> DataFrame:
    """Ten-minute windows whose merged count lies more than ``threshold`` deviations from the topic's mean."""
    counts = _partials(spark, root).groupBy("topic", "window_start_ms").agg(F.sum("event_count").alias("event_count"))
    return audit.window_anomalies(counts, threshold).select(
        "topic", "window_start_ms", "event_count", "z_score", "flagged")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

AUDIT_COLLAPSE_SOURCE_SQL = """
SELECT a.topic, CASE WHEN coalesce(s.collapse_audit, false) THEN 'server' ELSE a.server END AS server,
       CASE WHEN coalesce(s.collapse_audit, false) THEN 'service' ELSE a.service END AS service,
       a.window_start_ms, CAST(sum(a.event_count) AS BIGINT) AS event_count
FROM audit_partials a LEFT JOIN topic_settings s USING (topic)
GROUP BY 1, 2, 3, 4
"""

AUDIT_MERGE_SQL = """
SELECT topic, CAST(sum(event_count) AS BIGINT) AS event_count,
       CAST(sum(coalesce(error_count, 0)) AS BIGINT) AS error_count,
       min(first_ms) FILTER (WHERE first_ms <> 0) AS first_ms, max(last_ms) AS last_ms,
       count(DISTINCT window_start_ms) AS windows
FROM audit_partials GROUP BY topic
"""

AUDIT_REPORT_SQL = """
SELECT topic, server, service, window_start_ms, window_start_ms + 600000 AS window_end_ms,
       CAST(sum(event_count) AS BIGINT) AS event_count, CAST(sum(coalesce(error_count, 0)) AS BIGINT) AS error_count,
       min(first_ms) FILTER (WHERE first_ms <> 0) AS first_ms, max(last_ms) AS last_ms
FROM audit_partials GROUP BY topic, server, service, window_start_ms
"""

AUDIT_WINDOW_ANOMALIES_SQL = """
WITH c AS (SELECT topic, window_start_ms, CAST(sum(event_count) AS BIGINT) AS event_count
           FROM audit_partials GROUP BY ALL),
s AS (SELECT topic, avg(event_count) AS m, stddev_pop(event_count) AS sd FROM c GROUP BY topic),
z AS (SELECT c.*, CASE WHEN s.sd <> 0 THEN (c.event_count - s.m) / s.sd END AS z_score FROM c JOIN s USING (topic))
SELECT topic, window_start_ms, event_count, z_score, coalesce(abs(z_score) > 3, false) AS flagged FROM z
"""
