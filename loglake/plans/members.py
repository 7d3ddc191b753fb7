"""Jobs about members: sessions of their activity and tables of their current profile."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglake.functions.checksum import checksum_ok
from loglake.functions.jsonfn import is_json_object, json_integer_field, time_field_text
from loglake.functions.textfn import utf8_text
from loglake.functions.timefn import local_wall_clock
from loglake.operators.avro import decode_avro_json
from loglake.operators.latest_values import LatestValues
from loglake.operators.sessions import sessions
from loglake.session import new_work_dir
from loglake.settings import DEFAULT_TZ, MS_PER_MINUTE
from loglake.sinks.landing import write_sized_partitions
from loglake.sources.tables import read_log, read_table

# Topics of member activity, with the factor that turns their timestamps into milliseconds.
ACTIVITY = {"page_views": 1, "search.queries": 1000}
SESSION_GAP_MS = 30 * MS_PER_MINUTE

PROFILE_CHANGE = json.dumps({"type": "record", "name": "ProfileChange", "fields": [
    {"name": "memberId", "type": "long"},
    {"name": "field", "type": "string"},
    {"name": "newValue", "type": ["null", "string"]},
    {"name": "changedAt", "type": "long"},
    {"name": "source", "type": ["null", "string"], "default": None},
]})


def activity_events(log: DataFrame) -> DataFrame:
    """Events with a member and a time above 0; a message that was exported or sent again counts once.

    Messages are the same if their keys and values are: these travel as a digest.
    """
    text = utf8_text(F.col("value"))
    raw = time_field_text(text, "timestamp")
    scale = F.lit(1)
    for topic, factor in ACTIVITY.items():
        scale = F.when(F.col("topic") == topic, F.lit(factor)).otherwise(scale)
    ms = F.try_multiply(F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("long")), scale.cast("long"))
    events = log.where(F.col("topic").isin(list(ACTIVITY))).select(
        "topic", "key", F.unhex(F.sha2("value", 256)).alias("digest"),
        F.when(is_json_object(text), json_integer_field(text, "memberId")).alias("member_id"), ms.alias("event_ms"))
    return events.where(F.col("member_id").isNotNull() & (F.col("event_ms") > 0)).distinct().drop("key", "digest")


def member_sessions(spark: SparkSession, root: str, out: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions of page views and searches, stored by the local day of their start.

    A break of more than 30 minutes ends a session.
    """
    out = out or new_work_dir(spark, "sessions")
    topic = F.col("topic")
    found = sessions(activity_events(read_log(spark, root, ["key", "value"])), "member_id",
                     {"views": (topic == "page_views").cast("long"), "searches": (topic == "search.queries").cast("long")},
                     SESSION_GAP_MS)
    day = F.to_date(local_wall_clock(F.col("start_ms"), tz))
    write_sized_partitions(found.withColumn("day", day), out, ["day"])
    return spark.read.schema(found.schema).parquet(out).select("member_id", "start_ms", "end_ms", "views", "searches")


def profile_changes(log: DataFrame) -> DataFrame:
    """Whole profile changes of a log: member, field, new value, time and the message's place."""
    sound = log.where((F.col("topic") == "profile_changes") & checksum_ok(F.col("key"), F.col("value"), F.col("checksum")))
    change = F.col("record")
    return decode_avro_json(sound, PROFILE_CHANGE).where("ok").select(
        change.memberId.alias("member_id"), change.field.alias("field"), change.newValue.alias("value"),
        change.changedAt.alias("changed_at"), "partition_id", "log_offset")


def member_profiles(spark: SparkSession, root: str, state_dir: str | None = None,
                    exports: tuple[str, ...] = ("log_messages", "log_messages_later")) -> DataFrame:
    """Every member's current profile, built from the first export and brought up to date by each later one."""
    profiles = LatestValues(spark, state_dir or new_work_dir(spark, "profiles"), ["member_id", "field"])
    for export in exports:
        profiles.merge(profile_changes(read_table(spark, root, export)))
    return profiles.read().select("member_id", "field", "value", "changed_at", "changes")
