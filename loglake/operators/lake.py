"""The lake's file listing as a table: which table, tier, day and hour each data file holds.

Data files live at ``/<root>/<table>/hourly/yyyy/MM/dd/HH/<file>`` and
``/<root>/<table>/daily/yyyy/MM/dd/<file>`` in local time.  Markers, checksums,
temporary, staging and history entries start with '.' or '_' somewhere below
the root and are not data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglake.functions.timefn import local_hour_start_ms
from loglake.operators.filters import hidden_path

_DATA_PATH = r"^/([^/]+)/(hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/([0-9]{2}))?/[^/]+\z"


def data_files(listing: DataFrame, tz: str, root: str = "/lake") -> DataFrame:
    """Parse a file listing (path, length, mtime_ms, ...) into data files with
    table_name, tier, day (local DATE), hour (hourly only) and hour_start_ms.

    Only paths under ``root`` whose components below it do not start with '.' or
    '_' count, the table's folder stands right below ``root`` and the date must exist; hourly files need an hour folder and daily files must not have one.
    """
    prefix = root.rstrip("/")
    p = F.col("path")
    below = F.substring(p, len(prefix) + 1, 1 << 30)
    parsed = listing.where(p.startswith(prefix + "/") & ~hidden_path(below))

    def ex(i: int):
        return F.regexp_extract(below, _DATA_PATH, i)

    parsed = parsed.select(
        "*",
        ex(1).alias("table_name"), ex(2).alias("tier"),
        ex(3).alias("_y"), ex(4).alias("_m"), ex(5).alias("_d"), ex(6).alias("_h"),
    ).where((F.col("tier") != "") & (F.col("_h") < "24"))
    parsed = parsed.withColumn("_day", F.try_to_date(F.concat_ws("-", "_y", "_m", "_d"), "yyyy-MM-dd")).where("_day IS NOT NULL")
    parsed = parsed.where(((F.col("tier") == "hourly") & (F.col("_h") != ""))
                          | ((F.col("tier") == "daily") & (F.col("_h") == "")))
    y, m, d = F.col("_y").cast("int"), F.col("_m").cast("int"), F.col("_d").cast("int")
    h = F.when(F.col("_h") != "", F.col("_h").cast("int"))
    out = parsed.select(
        *[c for c in listing.columns],
        "table_name", "tier",
        F.col("_day").alias("day"),
        h.alias("hour"),
        F.when(h.isNotNull(), local_hour_start_ms(y, m, d, h, tz)).alias("hour_start_ms"),
    )
    return out


def day_of_path(path_col: str = "file_path"):
    """The DATE in a lake path (yyyy/MM/dd after the tier folder)."""
    p = F.col(path_col)
    rx = r"/(?:hourly|daily)/([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/|$)"
    return F.make_date(F.regexp_extract(p, rx, 1).cast("int"), F.regexp_extract(p, rx, 2).cast("int"),
                       F.regexp_extract(p, rx, 3).cast("int"))


def tier_days(files: DataFrame) -> DataFrame:
    """Per table and day: hourly files, bytes and newest mtime; daily files and newest mtime."""
    hourly = (files.where(F.col("tier") == "hourly").groupBy("table_name", "day").agg(
        F.count("*").alias("hourly_files"), F.sum("length").alias("hourly_bytes"),
        F.max("mtime_ms").alias("newest_hourly_ms")))
    daily = (files.where(F.col("tier") == "daily").groupBy("table_name", "day").agg(
        F.count("*").alias("daily_files"), F.max("mtime_ms").alias("daily_ms")))
    return hourly.join(daily, ["table_name", "day"], "full_outer")
