"""Jobs over the Avro topics: framed binary decoding, schema evolution, JSON-encoded records,
encoding, schema-version reports and audit counts of decoded events."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglake.functions.checksum import checksum_ok
from loglake.functions.textfn import integer_or_null, split_tabs
from loglake.operators import audit
from loglake.operators import avro as avro_ops
from loglake.session import new_work_dir
from loglake.settings import DEFAULT_TZ, SNAPSHOT_NOW_MS, UNKNOWN_SERVER, UNKNOWN_SERVICE
from loglake.sinks.landing import land_hourly_folders, write_errors
from loglake.sources.registry import load_registry, schema_versions_frame
from loglake.sources.tables import read_messages, read_table, stored, topic_settings, topics_with_decoder

MEMBER_UPDATES = "member_updates"
PROFILE_CHANGES = "profile_changes"

# Avro field of the member-update record -> lake column holding it.
MEMBER_UPDATE_FIELDS = {
    "header": "header", "memberId": "member_id", "timestamp": "event_ms",
    "action": "action", "channel": "channel", "detail": "detail",
}


def _field_or_null(record_type, name: str, cast: str | None = None):
    col = F.col("record").getField(name) if name in record_type.fieldNames() else F.lit(None)
    return col.cast(cast) if cast else col


def decoded_topic(spark: SparkSession, root: str, topic: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct messages of one framed-Avro topic, decoded and resolved to its latest schema."""
    registry = load_registry(spark, root)
    msgs = read_messages(spark, root, ["value"] + (extra or []), [topic])
    return avro_ops.decode_framed(msgs, registry, topic)


def with_event_attributes(decoded: DataFrame, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Time, server and service of decoded events: the header's, else the timestamp field, else defaults."""
    rtype = decoded.schema["record"].dataType
    header = _field_or_null(rtype, "header")
    kind = rtype["header"].dataType if "header" in rtype.fieldNames() else None
    if not isinstance(kind, T.StructType) or not {"time", "server", "service"} <= set(kind.fieldNames()):
        header = F.lit(None).cast("struct<time:bigint,server:string,service:string>")  # not an event header
    has_header = header.isNotNull()
    ts = _field_or_null(rtype, "timestamp").try_cast("long") if rtype.fieldNames() and isinstance(
        rtype["timestamp"].dataType if "timestamp" in rtype.fieldNames() else None, T.NumericType) else F.lit(None).cast("long")
    event_ms = F.when(has_header, header.getField("time")).when(ts.isNotNull(), ts).otherwise(
        F.lit(now_ms).cast("long"))
    return decoded.select(
        "*", event_ms.alias("event_ms"),
        F.when(has_header, header.getField("server")).otherwise(F.lit(UNKNOWN_SERVER)).alias("server"),
        F.when(has_header, header.getField("service")).otherwise(F.lit(UNKNOWN_SERVICE)).alias("service"))


def member_update_events(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    decoded = decoded_topic(spark, root, MEMBER_UPDATES).where(F.col("avro_status") == avro_ops.STATUS_OK)
    return with_event_attributes(decoded, now_ms)


def decode_avro_framed(spark: SparkSession, root: str) -> DataFrame:
    """Status of every framed-Avro message (magic byte, schema id, body) and its member and action."""
    settings = topic_settings(spark, root)
    registry = load_registry(spark, root)
    frames = [avro_ops.decode_framed(read_messages(spark, root, ["value"], [topic]), registry, topic)
              for topic in topics_with_decoder(settings, "avro")]
    out = []
    for df in frames:
        rtype = df.schema["record"].dataType
        out.append(df.select(
            "topic", "partition_id", "log_offset", "schema_id", F.col("avro_status").alias("status"),
            _field_or_null(rtype, "memberId", "long").alias("member_id"),
            _field_or_null(rtype, "action", "string").alias("action")))
    return avro_ops.union_all(out)


def evolve_to_latest_schema(spark: SparkSession, root: str) -> DataFrame:
    """Member updates of every writer version read as the topic's latest schema."""
    decoded = decoded_topic(spark, root, MEMBER_UPDATES).where(F.col("avro_status") == avro_ops.STATUS_OK)
    r = F.col("record")
    return decoded.select(
        "partition_id", "log_offset", F.col("schema_id").alias("writer_schema_id"),
        r.memberId.alias("member_id"), r.timestamp.alias("ts"), r.action.alias("action"),
        r.channel.alias("channel"), r.detail.alias("detail"),
        r.header.time.alias("header_time"), r.header.server.alias("header_server"),
        r.header.service.alias("header_service"), r.header.guid.alias("header_guid"))


def header_attributes(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Each decoded member update's event time, server and service."""
    return member_update_events(spark, root, now_ms).select(
        "partition_id", "log_offset", "event_ms", "server", "service")


def decode_avro_json(spark: SparkSession, root: str) -> DataFrame:
    """Profile changes decoded from Avro's JSON encoding with the topic's latest schema."""
    registry = load_registry(spark, root)
    _, schema_json = registry.latest_for(PROFILE_CHANGES)
    msgs = read_messages(spark, root, ["value"], [PROFILE_CHANGES])
    dec = avro_ops.decode_avro_json(msgs, schema_json)
    r = F.col("record")
    return dec.select("partition_id", "log_offset", "ok", r.memberId.alias("member_id"), r.field.alias("field"),
                      r.newValue.alias("new_value"), r.changedAt.alias("changed_at"), r.source.alias("source"))


def encode_avro_framed(spark: SparkSession, root: str) -> DataFrame:
    """Landed member updates encoded as framed Avro under the topic's latest registered schema."""
    registry = load_registry(spark, root)
    schema_id, schema_json = registry.latest_for(MEMBER_UPDATES)
    rows = read_table(spark, root, "hourly_rows").where(F.col("table_name") == MEMBER_UPDATES).select(
        "file_path", "partition_id", "log_offset", "header", "member_id", "event_ms", "action", "channel", "detail")
    enc = avro_ops.encode_framed(rows, schema_id, schema_json, MEMBER_UPDATE_FIELDS)
    return enc.select("file_path", "partition_id", "log_offset", "frame")


def schema_version_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Writer schema, its version and the topic's latest schema of each framed message."""
    settings = topic_settings(spark, root)
    msgs = read_messages(spark, root, ["value"], topics_with_decoder(settings, "avro"))
    msgs = msgs.where(F.octet_length("value") >= 5)
    tagged = avro_ops.tag_schema_versions(msgs, schema_versions_frame(spark, root))
    return tagged.select("topic", "partition_id", "log_offset", "schema_id", "known", "writer_version",
                         "latest_schema_id")


def schema_version_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per framed-Avro topic and writer schema id: messages, registered version and whether it is known."""
    settings = topic_settings(spark, root)
    msgs = read_messages(spark, root, ["value"], topics_with_decoder(settings, "avro"))
    tagged = avro_ops.tag_schema_versions(avro_ops.framed_only(msgs), schema_versions_frame(spark, root))
    return tagged.groupBy("topic", "schema_id").agg(
        F.count("*").alias("messages"), F.first("writer_version", ignorenulls=True).alias("version")).withColumn(
        "known", F.col("version").isNotNull())


def ingest_avro_topics(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS,
                       out_dir: str | None = None, tz: str = DEFAULT_TZ) -> DataFrame:
    """Load framed-Avro messages: valid checksum, writer schema registered for the topic, decodable
    body, resolved to the topic's latest schema, with event time and source.

    Landed records go to ``<out_dir>/lake/<table>/hourly/yyyy/MM/dd/HH``, messages that fail
    to an error table (``<out_dir>/errors``) with their status as the reason.
    Returns the landed records read back.
    """
    settings = topic_settings(spark, root)
    registry = load_registry(spark, root)
    out_dir = out_dir or new_work_dir(spark, "avro-topics")
    decoded = []
    for topic in topics_with_decoder(settings, "avro"):
        if registry.latest_for(topic) is None:
            continue
        msgs = read_messages(spark, root, ["key", "value", "checksum"], [topic])
        dec = avro_ops.decode_framed(msgs, registry, topic)
        dec = with_event_attributes(dec, now_ms)
        reason = F.when(~checksum_ok(F.col("key"), F.col("value"), F.col("checksum")), F.lit("checksum")).when(
            F.col("avro_status") != avro_ops.STATUS_OK, F.col("avro_status"))
        rtype = dec.schema["record"].dataType
        decoded.append(dec.select(
            "topic", "partition_id", "log_offset", "schema_id", "event_ms", "server", "service",
            _field_or_null(rtype, "memberId", "long").alias("member_id"),
            _field_or_null(rtype, "action", "string").alias("action"),
            _field_or_null(rtype, "channel", "string").alias("channel"),
            _field_or_null(rtype, "detail", "string").alias("detail"),
            reason.alias("reason"), "value", "checksum"))
    batch = stored(avro_ops.union_all(decoded), "avro-messages")
    landed = land_hourly_folders(batch.where(F.col("reason").isNull()).drop("reason", "value", "checksum")
                                 .withColumn("table_name", F.col("topic")), f"{out_dir}/lake", tz)
    write_errors(batch.where(F.col("reason").isNotNull()).select(
        "topic", "partition_id", "log_offset", "reason", "value", "checksum"), f"{out_dir}/errors")
    return landed.select(
        "topic", "partition_id", "log_offset", "schema_id", "event_ms", "server", "service", "member_id", "action",
        "channel", "detail")


BID_TOPIC = "bid_requests_avro"
BID_SCHEMA_ID = 401
BID_SCHEMA = json.dumps({"type": "record", "name": "Bid", "fields": [
    {"name": "request", "type": "bytes"},
    {"name": "exchange", "type": {"type": "enum", "name": "Exchange", "symbols": ["xa", "xb", "openbid", "dealhub", "other"]}},
    {"name": "site", "type": "string"},
    {"name": "bucket", "type": ["long", "string"]},
    {"name": "price", "type": ["null", "float"]},
    {"name": "time", "type": ["long", "string"]},
    {"name": "extras", "type": {"type": "array", "items": "string"}},
    {"name": "origin", "type": {"type": "map", "values": "long"}}]})


def bids_to_avro(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Republish tab-separated bids as framed Avro messages of a new topic, and load these as a typed table.

    Values that are null, not UTF-8 or too short go to ``<out_dir>/errors``. Returns the table
    ``<out_dir>/lake/bid_requests_avro`` read back, with each bid's frame.
    """
    out_dir = out_dir or new_work_dir(spark, "bids-avro")
    messages = read_messages(spark, root, ["value", "checksum"], ["bid_requests"])
    text = F.col("value").cast("string")
    fits = F.coalesce(F.is_valid_utf8(text) & (F.size(split_tabs(text)) >= 6), F.lit(False))
    write_errors(messages.where(~fits).select("topic", "partition_id", "log_offset", F.lit("not_a_bid").alias("reason"),
                                              "value", "checksum"), f"{out_dir}/errors")
    f = F.col("fields")
    symbols = json.loads(BID_SCHEMA)["fields"][1]["type"]["symbols"]

    def long_or_text(value):
        number = integer_or_null(value)
        return F.struct(number.alias("member0"), F.when(number.isNull(), value).alias("member1"))
    bids = messages.where(fits).select(
        F.lit(BID_TOPIC).alias("topic"), "partition_id", "log_offset", split_tabs(text).alias("fields")).select(
        "topic", "partition_id", "log_offset", f[0].cast("binary").alias("request"),
        F.when(f[1].isin(symbols), f[1]).otherwise("other").alias("exchange"), f[2].alias("site"), long_or_text(f[3]).alias("bucket"),
        F.when(f[4].rlike(r"^[0-9]{1,9}(\.[0-9]{1,9})?\z"), f[4].try_cast("float")).alias("price"), long_or_text(f[5]).alias("time"),
        F.slice(f, 7, F.greatest(F.size(f), F.lit(1))).alias("extras"),
        F.create_map(F.lit("partition"), F.col("partition_id").cast("long"), F.lit("offset"), "log_offset").alias("origin"))
    names = [x["name"] for x in json.loads(BID_SCHEMA)["fields"]]
    frames = stored(avro_ops.encode_framed(bids, BID_SCHEMA_ID, BID_SCHEMA, {n: n for n in names})
                    .select("topic", "partition_id", "log_offset", "frame"), "bid-frames")

    registry = load_registry(spark, root).registered(BID_TOPIC, BID_SCHEMA_ID, BID_SCHEMA)
    loaded = avro_ops.decode_framed(frames, registry, BID_TOPIC, "frame").where(F.col("avro_status") == avro_ops.STATUS_OK)
    table = loaded.select("partition_id", "log_offset", "frame", "record.*")
    table.write.parquet(f"{out_dir}/lake/{BID_TOPIC}")
    return spark.read.schema(table.schema).parquet(f"{out_dir}/lake/{BID_TOPIC}").select(
        "partition_id", "log_offset", "frame", "exchange", "site", F.col("bucket.member0").alias("bucket"),
        F.col("price").cast("double").alias("price"), F.col("time.member0").alias("time"), "extras")


def audit_counts(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Decoded member updates per topic, server, service and ten-minute window."""
    return audit.audit_counts(member_update_events(spark, root, now_ms))


def audit_reconciliation(spark: SparkSession, root: str, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Published audit counts against events found in the log, per ten-minute window."""
    partials = read_table(spark, root, "audit_partials").where(F.col("topic") == MEMBER_UPDATES)
    published = partials.groupBy("window_start_ms").agg(F.sum("event_count").alias("audit_count"))
    observed = (audit.audit_counts(member_update_events(spark, root, now_ms))
                .groupBy("window_start_ms").agg(F.sum("event_count").alias("observed_count")))
    both = published.join(observed, "window_start_ms", "full_outer")
    a = F.coalesce(F.col("audit_count"), F.lit(0)).cast("long")
    o = F.coalesce(F.col("observed_count"), F.lit(0)).cast("long")
    return both.select("window_start_ms", a.alias("audit_count"), o.alias("observed_count"),
                       (a - o).alias("difference"))



# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

_FRAMES = """
m AS (SELECT DISTINCT topic, partition_id, log_offset, value FROM log_messages
      WHERE topic IN (SELECT topic FROM topic_settings WHERE decoder = 'avro')),
f AS (SELECT *, CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) AS u FROM m WHERE octet_length(value) >= 5),
g AS (SELECT *, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS schema_id FROM f)"""

SCHEMA_VERSION_LOOKUP_SQL = f"""
WITH {_FRAMES},
lt AS (SELECT topic, arg_max(schema_id, version) AS latest_schema_id FROM schema_versions GROUP BY topic)
SELECT g.topic, g.partition_id, g.log_offset, g.schema_id, sv.version IS NOT NULL AS known,
       sv.version AS writer_version, lt.latest_schema_id
FROM g LEFT JOIN schema_versions sv ON sv.topic = g.topic AND sv.schema_id = g.schema_id
LEFT JOIN lt ON lt.topic = g.topic
"""

SCHEMA_VERSION_MIX_SQL = f"""
WITH {_FRAMES}
SELECT g.topic, g.schema_id, count(*) AS messages, any_value(sv.version) AS version,
       any_value(sv.version) IS NOT NULL AS known
FROM g LEFT JOIN schema_versions sv ON sv.topic = g.topic AND sv.schema_id = g.schema_id
WHERE substr(hex(g.value), 1, 2) = '00'
GROUP BY g.topic, g.schema_id
"""
