"""Looking after the lake: compaction plans, nightly upkeep, and reports that read each day once.

Upkeep works on the lake's state: per table and day, when its hourly and its daily files were last
written. Each night reads the state that the night before left and writes its own, so any later
process can go on from there. It decides and records; files themselves are removed by
``loglake.sinks.files.delete_owned``, which only touches what the same run wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from loglake.functions.timefn import local_date_of
from loglake.operators.compaction import output_file_count
from loglake.operators.lake import day_of_path, tier_days
from loglake.plans.lake_reports import LAKE_ROOT, lake_data_files
from loglake.session import new_work_dir
from loglake.settings import COMPACTION_WINDOW_DAYS, DEFAULT_TZ, HOURLY_LOOKBACK_DAYS, MS_PER_DAY, SNAPSHOT_NOW_MS
from loglake.sources.tables import read_table, stored


def sweeper_plan(spark: SparkSession, root: str, tz: str = DEFAULT_TZ, now_ms: int = SNAPSHOT_NOW_MS,
                 window_days: int = COMPACTION_WINDOW_DAYS, out: str | None = None) -> DataFrame:
    """Compaction work as a stored table: per stale day its input folders, output folder and file count.

    A day is stale if its daily copy is missing or older than its hourly files. An existing copy
    is an input too, and the day is then reprocessed. ``daily_compaction`` works this table off.
    """
    files = lake_data_files(spark, root, tz)
    age = F.datediff(F.lit(local_date_of(now_ms, tz)), "day")
    days = tier_days(files).where((F.col("hourly_files") > 0) & age.between(0, window_days - 1)
                                  & (F.col("daily_ms").isNull() | (F.col("daily_ms") < F.col("newest_hourly_ms"))))
    daily_bytes = files.where(F.col("tier") == "daily").groupBy("table_name", "day").agg(F.sum("length").alias("daily_bytes"))
    caps = read_table(spark, root, "table_policies").select("table_name", F.col("max_files").alias("cap"))
    reprocess = F.col("daily_ms").isNotNull()
    hourly, daily = (F.concat(F.lit(f"{LAKE_ROOT}/"), "table_name", F.lit(f"/{tier}/"), F.date_format("day", "yyyy/MM/dd"))
                     for tier in ("hourly", "daily"))
    size = (F.col("hourly_bytes") + F.coalesce("daily_bytes", F.lit(0))).cast("long")
    plan = days.join(daily_bytes, ["table_name", "day"], "left").join(caps, "table_name", "left").select(
        "table_name", "day", F.when(reprocess, F.array(hourly, daily)).otherwise(F.array(hourly)).alias("input_paths"),
        daily.alias("dest_path"), size.alias("input_bytes"), output_file_count(size, F.col("cap")).alias("files"),
        reprocess.alias("reprocess"))
    out = out or new_work_dir(spark, "compaction-plan")
    plan.write.parquet(out)
    return spark.read.schema(plan.schema).parquet(out)


def maintain_night(state: DataFrame, policies: DataFrame, today: dt.date, now_ms: int,
                   window_days: int = COMPACTION_WINDOW_DAYS, lookback_days: int = HOURLY_LOOKBACK_DAYS) -> DataFrame:
    """One night's upkeep of each table and day: what is done, and the state it leaves.

    ``state`` has ``table_name``, ``day``, ``hourly_ms`` and ``daily_ms`` (null: no files). In this
    order, a stale day within the window is compacted; hourly files behind the window go if a
    current daily copy exists and are blocked otherwise; daily files past their table's retention go.
    """
    own = policies.select("table_name", F.col("retention_days").alias("own_days"))
    common = policies.where(F.col("table_name") == "*").select(F.max("retention_days")).scalar()
    age = F.datediff(F.lit(today), "day")
    hourly, daily = F.col("hourly_ms"), F.col("daily_ms")
    stale = daily.isNull() | (daily < hourly)
    behind = hourly.isNotNull() & age.between(window_days, lookback_days)
    keep = F.coalesce("own_days", common)
    return (state.join(own, "table_name", "left")
            .withColumn("compacted", hourly.isNotNull() & age.between(0, window_days - 1) & stale)
            .withColumn("hourly_deleted", behind & ~stale).withColumn("hourly_blocked", behind & stale)
            .withColumn("daily_ms", F.when(F.col("compacted"), F.lit(now_ms)).otherwise(daily).cast("long"))
            .withColumn("hourly_ms", F.when(~F.col("hourly_deleted"), hourly))
            .withColumn("daily_expired", F.coalesce(daily.isNotNull() & (keep != -1) & (age >= keep), F.lit(False)))
            .withColumn("daily_ms", F.when(~F.col("daily_expired"), daily)).drop("own_days"))


ACTIONS = ["compacted", "hourly_deleted", "hourly_blocked", "daily_expired"]


def nightly_maintenance(spark: SparkSession, root: str, nights: int = 7, tz: str = DEFAULT_TZ,
                        now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Upkeep of the lake on successive nights: days compacted, deleted, blocked and expired per table."""
    state = stored(tier_days(lake_data_files(spark, root, tz)).select(
        "table_name", "day", F.col("newest_hourly_ms").alias("hourly_ms"), "daily_ms"), "lake-state")
    policies, today, report = read_table(spark, root, "table_policies"), local_date_of(now_ms, tz), None
    for night in range(nights):
        done = stored(maintain_night(state, policies, today + dt.timedelta(days=night), now_ms + night * MS_PER_DAY), "lake-state")
        counts = done.groupBy("table_name").agg(*[F.count_if(a).alias(a) for a in ACTIONS]).select(
            F.lit(night).alias("night"), "table_name", *ACTIONS)
        report = counts if report is None else report.unionByName(counts)
        state = done.select("table_name", "day", "hourly_ms", "daily_ms")
    return report


def lake_member_activity(spark: SparkSession, root: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Records and active members per table, day and action, each day read from one tier.

    That is the daily copy if it exists and is not older than the hourly files, else the hourly
    files. Records that name their source message count once per message.
    """
    days = tier_days(lake_data_files(spark, root, tz))
    daily = F.col("daily_ms").isNotNull() & (F.col("newest_hourly_ms").isNull() | (F.col("daily_ms") >= F.col("newest_hourly_ms")))
    chosen = stored(days.select("table_name", "day", F.when(daily, "daily").otherwise("hourly").alias("chosen")), "chosen-tiers")
    tiers = []
    for tier in ("daily", "hourly"):
        rows = read_table(spark, root, f"{tier}_rows").select(
            F.regexp_extract("file_path", f"^{LAKE_ROOT}/([^/]+)/", 1).alias("table_name"), day_of_path("file_path").alias("day"),
            "action", "partition_id", "log_offset", "member_id", F.lit(tier).alias("tier"))
        tiers.append(rows)
    rows = tiers[0].unionByName(tiers[1]).join(chosen, ["table_name", "day"], "left").where(
        F.col("tier") == F.coalesce("chosen", F.lit("hourly")))
    named = F.col("partition_id").isNotNull() & F.col("log_offset").isNotNull()
    return rows.groupBy("table_name", "day", "action").agg(
        F.max("tier").alias("tier"),
        (F.count_distinct(F.when(named, F.struct("partition_id", "log_offset"))) + F.count_if(~named)).alias("records"),
        F.count_distinct("member_id").alias("members")).select("table_name", "day", "action", "tier", "records", "members")
