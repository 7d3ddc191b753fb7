"""Jobs over the lake's file listing: freshness, file sizing, retention classes and storage reports.

The listing is read as a table and parsed with column expressions, so a listing
of billions of files is handled like any other table.  Deletion is a separate,
explicit step (``loglake.sinks.files.delete_owned``) that only ever removes files
this library wrote itself in the same run; the jobs here classify and report.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.timefn import local_date_of, local_midnight_ms
from loglake.operators.compaction import output_file_count
from loglake.operators.lake import data_files, tier_days
from loglake.sinks.files import delete_owned
from loglake.settings import (COMPACTION_WINDOW_DAYS, DEFAULT_TZ, HOURLY_LOOKBACK_DAYS,
                              HOURLY_RETENTION_DAYS, MS_PER_DAY, MS_PER_HOUR, SMALL_FILE_BYTES,
                              SNAPSHOT_NOW_MS)
from loglake.sources.registry import schema_versions_frame
from loglake.session import new_work_dir
from loglake.sources.tables import collect_control, read_table

LAKE_ROOT = "/lake"


def lake_data_files(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                    lake_root: str = LAKE_ROOT) -> DataFrame:
    return data_files(read_table(spark, root, "lake_files"), tz, lake_root)


def _age(day_col: str, today: _dt.date):
    return F.datediff(F.lit(today), F.col(day_col))


def stale_partitions(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                     window_days: int = COMPACTION_WINDOW_DAYS) -> DataFrame:
    """Days within the window ending today whose daily copy is missing or older than the hourly data."""
    today = local_date_of(now_ms, tz)
    days = tier_days(lake_data_files(spark, root, tz)).where(F.col("hourly_files").isNotNull())
    age = _age("day", today)
    days = days.where((age >= 0) & (age <= window_days - 1))
    status = (F.when(F.col("daily_ms").isNull(), F.lit("missing"))
              .when(F.col("daily_ms") < F.col("newest_hourly_ms"), F.lit("outdated")))
    return days.select("table_name", "day", "hourly_files", "newest_hourly_ms", "daily_ms",
                       status.alias("status")).where(F.col("status").isNotNull())


def size_output_files(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Files each compacted day gets: min(hourly bytes div 1.5 GiB + 1, the table's cap or 24)."""
    hourly = lake_data_files(spark, root, tz).where(F.col("tier") == "hourly")
    per_day = hourly.groupBy("table_name", "day").agg(F.sum("length").alias("input_bytes"))
    caps = read_table(spark, root, "table_policies").select("table_name", F.col("max_files").alias("_cap"))
    return per_day.join(caps, "table_name", "left").select(
        "table_name", "day", "input_bytes", output_file_count(F.col("input_bytes"), F.col("_cap")).alias("files"))


def _retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention days per table: its own value, else the global row '*'."""
    pol = read_table(spark, root, "table_policies")
    glob = pol.where(F.col("table_name") == "*").select(F.col("retention_days").alias("_global"))
    return pol.select("table_name", "retention_days"), glob.select(F.max("_global")).scalar()


def expire_hourly(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                  retention_days: int = HOURLY_RETENTION_DAYS,
                  lookback_days: int = HOURLY_LOOKBACK_DAYS, dry_run: bool = True) -> DataFrame:
    """Hourly days past retention: deletable only when a current daily copy exists, else blocked.

    With ``dry_run`` false the files of deletable days are removed (see ``hourly_cleanup``).
    """
    if not dry_run:
        hourly_cleanup(spark, root, tz, now_ms, retention_days, lookback_days, dry_run=False)
    today = local_date_of(now_ms, tz)
    days = tier_days(lake_data_files(spark, root, tz)).where(F.col("hourly_files").isNotNull())
    age = _age("day", today)
    days = days.where((age > retention_days) & (age <= lookback_days))
    status = (F.when(F.col("daily_ms").isNull(), F.lit("blocked_missing"))
              .when(F.col("daily_ms") < F.col("newest_hourly_ms"), F.lit("blocked_outdated"))
              .otherwise(F.lit("deletable")))
    return days.select("table_name", "day", "hourly_files", "hourly_bytes", status.alias("status"))


def hourly_cleanup(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                   retention_days: int = HOURLY_RETENTION_DAYS,
                   lookback_days: int = HOURLY_LOOKBACK_DAYS, dry_run: bool = True) -> DataFrame:
    """Per hourly file of a candidate day: 'deleted' when the day is deletable, else 'blocked'.

    Blocked days are kept.  With ``dry_run`` false the 'deleted' files are removed
    through ``delete_owned`` (files this library wrote in the same run only); the
    returned rows are the same either way.
    """
    classes = expire_hourly(spark, root, tz, now_ms, retention_days, lookback_days).select(
        "table_name", "day", "status")
    files = lake_data_files(spark, root, tz).where(F.col("tier") == "hourly").select("table_name", "day", "path")
    plan = files.join(classes, ["table_name", "day"]).select(
        "table_name", "day", "path",
        F.when(F.col("status") == "deletable", F.lit("deleted")).otherwise(F.lit("blocked")).alias("status"))
    if not dry_run:
        delete_owned(spark, plan.where(F.col("status") == "deleted").select("path"), dry_run=False).count()
    return plan


def expire_daily(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                 dry_run: bool = True) -> DataFrame:
    """Each daily partition: its retention (own or global) and whether it has expired.

    With ``dry_run`` false expired days are removed and emptied folders pruned
    (see ``daily_cleanup``).
    """
    if not dry_run:
        daily_cleanup(spark, root, tz, now_ms, dry_run=False)
    pol, global_days = _retention(spark, root)
    days = lake_data_files(spark, root, tz).where(F.col("tier") == "daily").select("table_name", "day").distinct()
    df = days.join(pol, "table_name", "left").withColumn(
        "retention_days", F.coalesce(F.col("retention_days"), global_days).cast("int"))
    midnight = local_midnight_ms(F.col("day"), tz)
    expired = F.coalesce((F.col("retention_days") != -1)
                         & (midnight < F.lit(now_ms) - F.col("retention_days").cast("long") * MS_PER_DAY),
                         F.lit(False))
    return df.select("table_name", "day", "retention_days", expired.alias("expired"))


def daily_cleanup(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                  dry_run: bool = True) -> DataFrame:
    """Daily files of expired days.

    With ``dry_run`` false they are removed through ``delete_owned`` (files this
    library wrote in the same run only), which also prunes the folders it empties;
    the returned rows are the same either way.
    """
    expired = expire_daily(spark, root, tz, now_ms).where(F.col("expired")).select("table_name", "day")
    files = lake_data_files(spark, root, tz).where(F.col("tier") == "daily").select("table_name", "day", "path")
    plan = files.join(expired, ["table_name", "day"]).select("table_name", "day", "path")
    if not dry_run:
        delete_owned(spark, plan.select("path"), dry_run=False).count()
    return plan


def late_arrival_report(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per table and day: hourly files written more than a day after their hour ended, and their bytes."""
    hourly = lake_data_files(spark, root, tz).where(F.col("tier") == "hourly")
    late = F.col("mtime_ms") > F.col("hour_start_ms") + F.lit(MS_PER_HOUR + MS_PER_DAY)
    return hourly.groupBy("table_name", "day").agg(
        F.count("*").alias("hourly_files"), F.count_if(late).alias("late_files"),
        F.coalesce(F.sum(F.when(late, F.col("length"))), F.lit(0)).cast("long").alias("late_bytes"))


def storage_by_table_tier(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Files, bytes and days held by each table in each tier."""
    files = lake_data_files(spark, root, tz)
    return files.groupBy("table_name", "tier").agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"),
        F.count_distinct("day").alias("days"), F.min("day").alias("oldest_day"), F.max("day").alias("newest_day"))


def small_file_report(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                      threshold: int = SMALL_FILE_BYTES) -> DataFrame:
    """Folders holding files under the threshold, with counts and bytes, to target compaction."""
    files = lake_data_files(spark, root, tz).withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]+$", 1))
    small = F.col("length") < F.lit(threshold)
    agg = files.groupBy("table_name", "tier", "folder").agg(
        F.count("*").alias("files"), F.count_if(small).alias("small_files"), F.sum("length").alias("bytes"))
    return agg.where(F.col("small_files") > 0)


def data_freshness(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Per table: the newest hourly folder with data and the minutes it trails now."""
    hourly = lake_data_files(spark, root, tz).where(F.col("tier") == "hourly")
    newest = hourly.groupBy("table_name").agg(F.max("hour_start_ms").alias("newest_hour_ms"))
    lag = F.floor((F.lit(now_ms) - F.col("newest_hour_ms") - F.lit(MS_PER_HOUR)) / F.lit(60_000)).cast("long")
    return newest.withColumn("lag_minutes", lag)


def approx_delay_quantiles(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of how long after its hour each hourly file was written."""
    hourly = lake_data_files(spark, root, tz).where(F.col("tier") == "hourly")
    delay = F.col("mtime_ms") - (F.col("hour_start_ms") + F.lit(MS_PER_HOUR))
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99], accuracy)
    agg = hourly.groupBy("table_name").agg(F.count("*").alias("files"), q.alias("_q"))
    return agg.select("table_name", "files", *[F.col("_q")[i].cast("double").alias(n)
                                                for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])])


def compact_schema_evolution(spark: SparkSession, root: str, tz: str = DEFAULT_TZ,
                             out: str | None = None) -> DataFrame:
    """Reader schema for compacting each table: the writer schema of its newest hourly file,
    and how many hourly files were written with another schema.

    The table's hourly records are then read under that schema (Avro resolution:
    missing fields take their defaults) and written as the daily copy with it,
    partitioned by day below ``<out>/<table>/daily``.
    """
    report = _schema_report(spark, root, tz)
    out = out or new_work_dir(spark, "schema-compaction")
    from loglake.sources.registry import load_registry

    registry = load_registry(spark, root)
    by_id = {sid: js for (_, sid), js in registry.by_id.items()}
    for r in collect_control(report, "tables with writer schemas"):
        if r["reader_schema_id"] in by_id:
            write_under_schema(spark, root, r["table_name"], by_id[r["reader_schema_id"]], f"{out}/{r['table_name']}/daily")
    return report


def write_under_schema(spark: SparkSession, root: str, table: str, schema_json: str, path: str) -> None:
    """Write a table's hourly records as its daily copy, conformed to an Avro record schema.

    Columns map to fields by the lake's naming (memberId -> member_id, timestamp
    -> event_ms); a field with no column takes its default; the Spark schema is
    derived from the Avro one.
    """
    from loglake.functions import avro_codec as avro
    from loglake.operators.lake import day_of_path

    names = {"memberId": "member_id", "timestamp": "event_ms"}
    schema = avro.parse_schema(schema_json)
    st = avro.spark_type(schema)
    rows = read_table(spark, root, "hourly_rows").where(F.col("table_name") == table).withColumn(
        "day", day_of_path("file_path"))
    cols = []
    for f, fs in zip(schema["fields"], st.fields):
        col = names.get(f["name"], f["name"])
        if col in rows.columns:
            cols.append(F.col(col).cast(fs.dataType).alias(f["name"]))
        else:
            cols.append(avro.default_column(f).alias(f["name"]))
    rows.select(*cols, "day").to(st.add("day", "date")).write.mode("overwrite").partitionBy("day").parquet(path)


def _schema_report(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """The reader-schema report of ``compact_schema_evolution``."""
    hourly = (lake_data_files(spark, root, tz)
              .where((F.col("tier") == "hourly") & F.col("writer_schema_id").isNotNull()))
    newest = hourly.groupBy("table_name").agg(
        F.max_by(F.struct("path", "writer_schema_id"), F.struct("mtime_ms", "path")).alias("_n"))
    newest = newest.select("table_name", F.col("_n.path").alias("newest_path"),
                           F.col("_n.writer_schema_id").alias("reader_schema_id"))
    versions = schema_versions_frame(spark, root).groupBy("schema_id").agg(F.max("version").alias("reader_version"))
    others = (hourly.join(newest.select("table_name", "reader_schema_id"), "table_name")
              .groupBy("table_name").agg(F.count_if(F.col("writer_schema_id") != F.col("reader_schema_id"))
                                         .alias("other_schema_files")))
    return (newest.join(versions, newest.reader_schema_id == versions.schema_id, "left").drop("schema_id")
            .join(others, "table_name", "left")
            .select("table_name", "newest_path", "reader_schema_id", F.col("reader_version").cast("int"),
                    "other_schema_files"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)
# The listing parsed into data files, restated for each report as an independent check.

_FILES = r"""
files AS (
  SELECT path, length, mtime_ms, writer_schema_id, x['t'] AS table_name, x['tier'] AS tier,
         make_date(CAST(x['y'] AS INT), CAST(x['m'] AS INT), CAST(x['d'] AS INT)) AS day,
         CASE WHEN x['h'] <> '' THEN CAST(x['h'] AS INT) END AS hour,
         CASE WHEN x['h'] <> '' THEN epoch_ms(timezone('America/Los_Angeles',
              make_timestamp(CAST(x['y'] AS BIGINT), CAST(x['m'] AS BIGINT), CAST(x['d'] AS BIGINT),
                             CAST(x['h'] AS BIGINT), 0, 0))) END AS hour_start_ms
  FROM (SELECT *, regexp_extract(path,
          '^/lake/([^/]+)/(hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/([0-9]{2}))?/([^/]+)$',
          ['t', 'tier', 'y', 'm', 'd', 'h', 'name']) AS x
        FROM lake_files WHERE path LIKE '/lake/%' AND NOT regexp_matches(substr(path, 6), '/[._]'))
  WHERE x['tier'] <> '' AND ((x['tier'] = 'hourly' AND x['h'] <> '') OR (x['tier'] = 'daily' AND x['h'] = '')))"""

_DAYS = """
hd AS (SELECT table_name, day, count(*) AS hourly_files, sum(length) AS hourly_bytes, max(mtime_ms) AS newest_hourly_ms
       FROM files WHERE tier = 'hourly' GROUP BY ALL),
dd AS (SELECT table_name, day, max(mtime_ms) AS daily_ms FROM files WHERE tier = 'daily' GROUP BY ALL)"""

STALE_PARTITIONS_SQL = f"""
WITH {_FILES}, {_DAYS},
s AS (SELECT hd.*, dd.daily_ms, CASE WHEN dd.daily_ms IS NULL THEN 'missing'
                                    WHEN dd.daily_ms < hd.newest_hourly_ms THEN 'outdated' END AS status
      FROM hd LEFT JOIN dd USING (table_name, day)
      WHERE date_diff('day', hd.day, DATE '2024-03-13') BETWEEN 0 AND 14)
SELECT table_name, day, hourly_files, newest_hourly_ms, daily_ms, status FROM s WHERE status IS NOT NULL
"""

SIZE_OUTPUT_FILES_SQL = f"""
WITH {_FILES}
SELECT f.table_name, f.day, sum(f.length) AS input_bytes,
       CAST(least(sum(f.length) // 1610612736 + 1, coalesce(any_value(p.max_files), 24)) AS INTEGER) AS files
FROM files f LEFT JOIN table_policies p ON p.table_name = f.table_name
WHERE f.tier = 'hourly' GROUP BY f.table_name, f.day
"""

EXPIRE_HOURLY_SQL = f"""
WITH {_FILES}, {_DAYS}
SELECT hd.table_name, hd.day, hd.hourly_files, hd.hourly_bytes,
       CASE WHEN dd.daily_ms IS NULL THEN 'blocked_missing'
            WHEN dd.daily_ms < hd.newest_hourly_ms THEN 'blocked_outdated' ELSE 'deletable' END AS status
FROM hd LEFT JOIN dd USING (table_name, day)
WHERE date_diff('day', hd.day, DATE '2024-03-13') > 14 AND date_diff('day', hd.day, DATE '2024-03-13') <= 30
"""

HOURLY_CLEANUP_SQL = f"""
WITH {_FILES}, {_DAYS},
c AS (SELECT hd.table_name, hd.day, dd.daily_ms IS NOT NULL AND dd.daily_ms >= hd.newest_hourly_ms AS ok
      FROM hd LEFT JOIN dd USING (table_name, day)
      WHERE date_diff('day', hd.day, DATE '2024-03-13') > 14 AND date_diff('day', hd.day, DATE '2024-03-13') <= 30)
SELECT f.table_name, f.day, f.path, CASE WHEN c.ok THEN 'deleted' ELSE 'blocked' END AS status
FROM files f JOIN c USING (table_name, day) WHERE f.tier = 'hourly'
"""

EXPIRE_DAILY_SQL = f"""
WITH {_FILES},
d AS (SELECT DISTINCT table_name, day FROM files WHERE tier = 'daily'),
g AS (SELECT max(retention_days) AS r FROM table_policies WHERE table_name = '*'),
r AS (SELECT d.table_name, d.day, CAST(coalesce(p.retention_days, (SELECT r FROM g)) AS INTEGER) AS retention_days
      FROM d LEFT JOIN table_policies p ON p.table_name = d.table_name)
SELECT table_name, day, retention_days,
       coalesce(retention_days <> -1 AND epoch_ms(timezone('America/Los_Angeles', CAST(day AS TIMESTAMP)))
                < 1710374400000 - CAST(retention_days AS BIGINT) * 86400000, false) AS expired
FROM r
"""

DAILY_CLEANUP_SQL = f"""
WITH {_FILES},
g AS (SELECT max(retention_days) AS r FROM table_policies WHERE table_name = '*'),
r AS (SELECT f.table_name, f.day, f.path, coalesce(p.retention_days, (SELECT r FROM g)) AS days
      FROM files f LEFT JOIN table_policies p ON p.table_name = f.table_name WHERE f.tier = 'daily')
SELECT table_name, day, path FROM r
WHERE days <> -1 AND epoch_ms(timezone('America/Los_Angeles', CAST(day AS TIMESTAMP)))
      < 1710374400000 - CAST(days AS BIGINT) * 86400000
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_FILES}
SELECT table_name, day, count(*) AS hourly_files,
       count(*) FILTER (WHERE mtime_ms > hour_start_ms + 3600000 + 86400000) AS late_files,
       CAST(coalesce(sum(length) FILTER (WHERE mtime_ms > hour_start_ms + 3600000 + 86400000), 0) AS BIGINT) AS late_bytes
FROM files WHERE tier = 'hourly' GROUP BY ALL
"""

STORAGE_BY_TABLE_TIER_SQL = f"""
WITH {_FILES}
SELECT table_name, tier, count(*) AS files, sum(length) AS bytes, count(DISTINCT day) AS days,
       min(day) AS oldest_day, max(day) AS newest_day
FROM files GROUP BY ALL
"""

SMALL_FILE_REPORT_SQL = f"""
WITH {_FILES},
g AS (SELECT table_name, tier, regexp_extract(path, '^(.*)/[^/]+$', 1) AS folder, count(*) AS files,
             count(*) FILTER (WHERE length < 134217728) AS small_files, sum(length) AS bytes
      FROM files GROUP BY ALL)
SELECT * FROM g WHERE small_files > 0
"""

DATA_FRESHNESS_SQL = f"""
WITH {_FILES}
SELECT table_name, max(hour_start_ms) AS newest_hour_ms,
       CAST(floor((1710374400000 - max(hour_start_ms) - 3600000) / 60000) AS BIGINT) AS lag_minutes
FROM files WHERE tier = 'hourly' GROUP BY table_name
"""

COMPACT_SCHEMA_EVOLUTION_SQL = f"""
WITH {_FILES},
h AS (SELECT * FROM files WHERE tier = 'hourly' AND writer_schema_id IS NOT NULL),
n AS (SELECT table_name, arg_max(path, (mtime_ms, path)) AS newest_path,
             arg_max(writer_schema_id, (mtime_ms, path)) AS reader_schema_id FROM h GROUP BY table_name)
SELECT n.table_name, n.newest_path, n.reader_schema_id,
       CAST((SELECT max(version) FROM schema_versions s WHERE s.schema_id = n.reader_schema_id) AS INTEGER)
         AS reader_version,
       (SELECT count(*) FROM h WHERE h.table_name = n.table_name AND h.writer_schema_id <> n.reader_schema_id)
         AS other_schema_files
FROM n
"""
