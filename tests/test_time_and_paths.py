"""Local time buckets and lake folders, including the spring gap and the repeated autumn hour."""

from pyspark.sql import functions as F

from loglake.functions.timefn import local_floor_ms, local_path, spark_datetime_pattern
from loglake.plans.json_topics import hourly_dir, lake_table_name

CASES = [
    # input ms, zone, minutes, bucket ms, local path
    (1704067200000, "America/Los_Angeles", 60, 1704067200000, "2023/12/31/16"),
    (1704067200000, "America/Los_Angeles", 1440, 1704009600000, "2023/12/31/00"),
    (1704067200000, "Asia/Kolkata", 60, 1704065400000, "2024/01/01/05"),
    (1710066600000, "America/Los_Angeles", 60, 1710064800000, "2024/03/10/03"),
    (1730622600000, "America/Los_Angeles", 60, 1730620800000, "2024/11/03/01"),
    (1730626200000, "America/Los_Angeles", 60, 1730620800000, "2024/11/03/01"),
]


def test_local_floor_and_path(spark):
    for ms, tz, minutes, bucket, path in CASES:
        row = spark.range(1).select(
            local_floor_ms(F.lit(ms), tz, minutes).alias("b"),
            local_path(local_floor_ms(F.lit(ms), tz, minutes), tz).alias("p")).first()
        assert row.b == bucket, (ms, tz, minutes)
        assert row.p == path, (ms, tz, minutes)


def test_results_do_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = spark.range(1).select(local_floor_ms(F.lit(1710066600000), "America/Los_Angeles").alias("b")).first()
        assert row.b == 1710064800000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_partition_path_cleans_dots(spark):
    row = spark.range(1).select(
        hourly_dir(lake_table_name(F.lit("topic.name")), F.lit(1361656800000)).alias("a"),
        hourly_dir(lake_table_name(F.lit("topic-name")), F.lit(1361656800000)).alias("b")).first()
    assert row.a == "topic_name/hourly/2013/02/23/14"
    assert row.b == "topic-name/hourly/2013/02/23/14"


def test_bracket_pattern_is_quoted():
    assert spark_datetime_pattern("[dd/MMM/yyyy:HH:mm:ss Z]") == "'['dd/MMM/yyyy:HH:mm:ss Z']'"
    assert spark_datetime_pattern("YYYY-MM-dd") == "yyyy-MM-dd"
