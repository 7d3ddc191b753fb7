"""Compaction jobs: hourly records into deduplicated daily copies, late-data merges and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.operators import compaction
from loglake.operators.filters import hidden_path
from loglake.operators.lake import day_of_path
from loglake.plans.lake_reports import lake_data_files, size_output_files
from loglake.plans.maintenance import sweeper_plan
from loglake.session import new_work_dir
from loglake.sinks.versions import read_current, replace_partitions
from loglake.settings import DEFAULT_TZ, SNAPSHOT_NOW_MS
from loglake.sources.tables import read_table, stored, table_policies

RECORD_COLUMNS = ["partition_id", "log_offset", "event_ms", "member_id", "action", "channel", "detail"]


def _rows(spark: SparkSession, root: str, tier: str) -> DataFrame:
    return read_table(spark, root, f"{tier}_rows").withColumn("day", day_of_path("file_path"))


def _flat(df: DataFrame, with_path: bool) -> DataFrame:
    cols = ["table_name", "day"] + (["file_path"] if with_path else [])
    return df.select(*cols, "partition_id", "log_offset", "event_ms", "member_id",
                     F.col("header").getField("guid").alias("header_guid"), "action", "channel", "detail")


def small_file_scan(spark: SparkSession, root: str, table: str = "member_updates") -> DataFrame:
    """Every record of one table's hourly files as one table, skipping hidden and temporary entries."""
    prefix = f"/lake/{table}/hourly/"
    rows = read_table(spark, root, "hourly_rows")
    rows = rows.where(F.col("file_path").startswith(prefix)
                      & ~hidden_path(F.substring(F.col("file_path"), len(prefix), 1 << 30)))
    return rows.select("file_path", "partition_id", "log_offset", "event_ms", "member_id", "action", "channel",
                       "detail", F.col("header").getField("guid").alias("header_guid"))


def _dedup(spark: SparkSession, root: str, table: str) -> DataFrame:
    key = table_policies(spark, root)[table].dedup_key
    rows = _rows(spark, root, "hourly").where(F.col("table_name") == table)
    return compaction.dedup_by_key(rows, key, ["table_name", "day"])


def dedup_by_key(spark: SparkSession, root: str, table: str = "page_views") -> DataFrame:
    """One row per key of the table's configured key within each day; rows with a null key part all stay."""
    return _flat(_dedup(spark, root, table), True)


def dedup_nested_key(spark: SparkSession, root: str, table: str = "member_updates") -> DataFrame:
    """Member updates deduplicated on the nested header guid within each day."""
    return _flat(_dedup(spark, root, table), True)


def dedup_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per table and day: rows with a full key, keys seen more than once, rows deduplication removes."""
    policies = table_policies(spark, root)
    rows = _rows(spark, root, "hourly")
    out = None
    for table, pol in sorted(policies.items()):
        if not pol.dedup_key:
            continue
        stats = compaction.dedup_stats(rows.where(F.col("table_name") == table), pol.dedup_key,
                                       ["table_name", "day"])
        out = stats if out is None else out.unionByName(stats)
    return out


def _publish_days(spark: SparkSession, root: str, rows: DataFrame, out: str, tz: str, files: DataFrame | None = None) -> DataFrame:
    """Write each (table, day) of ``rows`` in its planned number of files and read all daily copies back.

    All days become current in one step, so a reader sees the old or the new copy of each, never a
    part of one, and never a day missing.
    """
    files = (size_output_files(spark, root, tz) if files is None else files).select("table_name", "day", "files")
    replace_partitions(compaction.deal_to_files(rows, files, ["table_name", "day"]), f"{out}/daily", ["table_name", "day"])
    return read_current(spark, f"{out}/daily", rows.schema, ["table_name", "day"], "_written_file")


def _merged_days(spark: SparkSession, root: str, days: DataFrame, tz: str) -> DataFrame:
    """Daily and hourly records of ``days`` (table_name, day) together, none twice.

    Records that name their source message stay once per message.  Others cannot be told apart,
    so hourly ones count only from files newer than the daily copy, or if there is none.
    """
    files = lake_data_files(spark, root, tz)
    copies = files.where(F.col("tier") == "daily").groupBy("table_name", "day").agg(F.max("mtime_ms").alias("_daily_ms"))
    days = stored(days.distinct().join(copies, ["table_name", "day"], "left"), "days-to-merge")
    daily = _rows(spark, root, "daily").join(days.drop("_daily_ms"), ["table_name", "day"])
    hourly = _rows(spark, root, "hourly").join(days, ["table_name", "day"])
    named = F.col("partition_id").isNotNull() & F.col("log_offset").isNotNull()
    once = compaction.dedup_by_key(
        daily.unionByName(hourly.drop("_daily_ms")).where(named), ("partition_id", "log_offset"), ["table_name"],
        order=F.struct(F.col("file_path")))
    times = files.select(F.col("path").alias("file_path"), "mtime_ms").dropDuplicates(["file_path"])
    newer = hourly.where(~named).join(times, "file_path", "left").where(
        F.col("_daily_ms").isNull() | (F.col("mtime_ms") > F.col("_daily_ms"))).drop("_daily_ms", "mtime_ms")
    return once.unionByName(daily.where(~named)).unionByName(newer)


def compact_daily(spark: SparkSession, root: str, out: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Rewrite each day of hourly records as a few daily files, every row kept; read back."""
    out = out or new_work_dir(spark, "daily")
    return _publish_days(spark, root, _flat(_rows(spark, root, "hourly"), False), out, tz).drop("_written_file")


def recompact_late_data(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, out: str | None = None) -> DataFrame:
    """Merge late hourly records into the existing daily copy of days whose hourly files are
    newer than the copy, without doubling rows.  Returns the merged copy read back."""
    files = lake_data_files(spark, root, tz)
    newest = files.groupBy("table_name", "day").pivot("tier", ["daily", "hourly"]).agg(F.max("mtime_ms"))
    late = newest.where(F.col("hourly") > F.col("daily")).select("table_name", "day")
    out = out or new_work_dir(spark, "recompact")
    merged = _flat(_merged_days(spark, root, late, tz), False)
    return _publish_days(spark, root, merged, out, tz).drop("_written_file")


def daily_compaction(spark: SparkSession, root: str, out: str | None = None, tz: str = DEFAULT_TZ,
                     now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Rebuild each stale day of each lake table as deduplicated daily files.

    Days and file counts come from the stored plan (``sweeper_plan``); a day's hourly records are
    merged with the existing daily copy, deduplicated on the table's key, and published together.
    Returns one row per rebuilt day with its input and output rows and files.
    """
    out = out or new_work_dir(spark, "compaction")
    plan = sweeper_plan(spark, root, tz, now_ms)
    merged = stored(_merged_days(spark, root, plan.select("table_name", "day"), tz), "merged-days")
    keys = {table: policy.dedup_key for table, policy in table_policies(spark, root).items() if policy.dedup_key}
    result = merged.where(~F.col("table_name").isin(*keys))
    for table, key in sorted(keys.items()):
        result = result.unionByName(compaction.dedup_by_key(
            merged.where(F.col("table_name") == table), key, ["table_name", "day"]))
    written = _publish_days(spark, root, result, out, tz, plan)
    rows_in = merged.groupBy("table_name", "day").agg(F.count("*").alias("rows_in"))
    rows_out = written.groupBy("table_name", "day").agg(
        F.count("*").alias("rows_out"), F.count_distinct("_written_file").alias("files"))
    return rows_in.join(rows_out, ["table_name", "day"], "left")


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_ROWS_WITH_DAY = """
h AS (SELECT *, make_date(CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 1) AS INT),
                          CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 2) AS INT),
                          CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 3) AS INT))
             AS day
      FROM hourly_rows)"""

_FLAT = ("table_name, day, file_path, partition_id, log_offset, event_ms, member_id, header.guid AS header_guid, "
         "action, channel, detail")

SMALL_FILE_SCAN_SQL = """
SELECT file_path, partition_id, log_offset, event_ms, member_id, action, channel, detail, header.guid AS header_guid
FROM hourly_rows
WHERE starts_with(file_path, '/lake/member_updates/hourly/')
  AND NOT regexp_matches(substr(file_path, length('/lake/member_updates/hourly/')), '/[._]')
"""

DEDUP_BY_KEY_SQL = f"""
WITH {_ROWS_WITH_DAY},
t AS (SELECT * FROM h WHERE table_name = 'page_views'),
k AS (SELECT *, row_number() OVER (PARTITION BY table_name, day, member_id, event_ms
                                   ORDER BY log_offset DESC NULLS LAST, file_path DESC) AS rn
      FROM t WHERE member_id IS NOT NULL AND event_ms IS NOT NULL)
SELECT {_FLAT} FROM k WHERE rn = 1
UNION ALL
SELECT {_FLAT} FROM t WHERE member_id IS NULL OR event_ms IS NULL
"""

DEDUP_NESTED_KEY_SQL = f"""
WITH {_ROWS_WITH_DAY},
t AS (SELECT * FROM h WHERE table_name = 'member_updates'),
k AS (SELECT *, row_number() OVER (PARTITION BY table_name, day, header.guid
                                   ORDER BY log_offset DESC NULLS LAST, file_path DESC) AS rn
      FROM t WHERE header.guid IS NOT NULL)
SELECT {_FLAT} FROM k WHERE rn = 1
UNION ALL
SELECT {_FLAT} FROM t WHERE header.guid IS NULL
"""

DEDUP_STATS_SQL = f"""
WITH {_ROWS_WITH_DAY},
k AS (SELECT table_name, day, count(*) AS n FROM h
      WHERE table_name = 'page_views' AND member_id IS NOT NULL AND event_ms IS NOT NULL
      GROUP BY table_name, day, member_id, event_ms
      UNION ALL
      SELECT table_name, day, count(*) AS n FROM h
      WHERE table_name = 'member_updates' AND header.guid IS NOT NULL
      GROUP BY table_name, day, header.guid)
SELECT table_name, day, sum(n) AS keyed_rows, count(*) FILTER (WHERE n > 1) AS duplicated_keys,
       sum(n - 1) AS removed_rows
FROM k GROUP BY table_name, day
"""

COMPACT_DAILY_SQL = f"""
WITH {_ROWS_WITH_DAY}
SELECT table_name, day, partition_id, log_offset, event_ms, member_id, header.guid AS header_guid, action, channel,
       detail
FROM h
"""

RECOMPACT_LATE_DATA_SQL = r"""
WITH files AS (
  SELECT path, mtime_ms, regexp_extract(path, '^/lake/([^/]+)/(hourly|daily)/', 1) AS table_name,
         regexp_extract(path, '^/lake/([^/]+)/(hourly|daily)/', 2) AS tier,
         make_date(CAST(regexp_extract(path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 1) AS INT),
                   CAST(regexp_extract(path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 2) AS INT),
                   CAST(regexp_extract(path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 3) AS INT)) AS day
  FROM lake_files
  WHERE path LIKE '/lake/%' AND NOT regexp_matches(substr(path, 6), '/[._]')
    AND regexp_matches(path, '^/lake/[^/]+/(hourly/[0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}|daily/[0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]+$')),
nd AS (SELECT table_name, day, max(mtime_ms) AS daily_ms FROM files WHERE tier = 'daily' GROUP BY ALL),
late AS (SELECT DISTINCT f.table_name, f.day, nd.daily_ms FROM files f JOIN nd USING (table_name, day)
         WHERE f.tier = 'hourly' AND f.mtime_ms > nd.daily_ms),
withday AS (
  SELECT 'daily' AS src, r.*, make_date(
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 1) AS INT),
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 2) AS INT),
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 3) AS INT)) AS day
  FROM daily_rows r
  UNION ALL
  SELECT 'hourly', r.*, make_date(
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 1) AS INT),
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 2) AS INT),
      CAST(regexp_extract(file_path, '/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})', 3) AS INT))
  FROM hourly_rows r),
inlate AS (SELECT w.*, l.daily_ms, fm.mtime_ms AS file_ms FROM withday w JOIN late l USING (table_name, day)
           LEFT JOIN (SELECT path, mtime_ms FROM lake_files) fm ON fm.path = w.file_path),
keyed AS (SELECT *, row_number() OVER (PARTITION BY table_name, partition_id, log_offset ORDER BY file_path DESC) AS rn
          FROM inlate WHERE partition_id IS NOT NULL AND log_offset IS NOT NULL)
SELECT table_name, day, partition_id, log_offset, event_ms, member_id, header.guid AS header_guid, action, channel, detail
FROM keyed WHERE rn = 1
UNION ALL
SELECT table_name, day, partition_id, log_offset, event_ms, member_id, header.guid, action, channel, detail
FROM inlate WHERE (partition_id IS NULL OR log_offset IS NULL) AND (src = 'daily' OR file_ms > daily_ms)
"""
