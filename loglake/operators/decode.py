"""Payload decoders for JSON and tab-separated topics, and the failure reasons of JSON topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions.checksum import checksum_ok
from loglake.functions.jsonfn import is_json_object, is_object_with_keys, json_event_time_by_topic
from loglake.functions.textfn import INTEGER_ANY, field, integer_or_null, split_tabs, utf8_text
from loglake.settings import AD_LOG_FIELDS, SNAPSHOT_NOW_MS
from loglake.sources.tables import TopicSetting


def with_text(df: DataFrame, value: str = "value", out: str = "text") -> DataFrame:
    """Add the value as UTF-8 text (invalid sequences become U+FFFD)."""
    return df.withColumn(out, utf8_text(F.col(value)))


def decode_json(df: DataFrame) -> DataFrame:
    """Keep a JSON payload's text when it is one JSON object; anything else is not ok.

    Adds ``ok`` and ``record`` (the text unchanged when ok, else null).
    """
    text = utf8_text(F.col("value"))
    ok = is_json_object(text)
    return df.withColumn("ok", ok).withColumn("record", F.when(ok, text))



def with_json_time(df: DataFrame, settings: dict[str, TopicSetting], now_ms: int = SNAPSHOT_NOW_MS,
                   text: str = "text") -> DataFrame:
    """Add ``event_ms``, ``used_now`` and ``time_error`` from each topic's time field and format.

    The object's keys are parsed once into a column; the time expression has the
    same size for any number of topics (see ``json_event_time_by_topic``).
    """
    t = F.col(text)
    drop_keys = "_keys" not in df.columns
    if drop_keys:
        df = df.withColumn("_keys", F.json_object_keys(t))
    configs = {name: (s.timestamp_field, s.timestamp_format) for name, s in settings.items()}
    parts = json_event_time_by_topic(t, F.col("_keys"), F.col("topic"), configs, now_ms)
    out = df.select("*", parts.event_ms.alias("event_ms"), parts.used_now.alias("used_now"),
                    parts.time_error.alias("time_error"))
    return out.drop("_keys") if drop_keys else out


def json_failure_reason(df: DataFrame, settings: dict[str, TopicSetting],
                        now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Decode JSON-topic messages and name the first failure: checksum, null_value,
    not_object or time_error.  Passing messages get a null reason.

    Adds ``text``, ``is_object``, ``event_ms``, ``used_now``, ``time_error`` and ``reason``.
    """
    df = with_text(df).withColumn("_keys", F.json_object_keys(F.col("text")))
    df = df.withColumn("is_object", is_object_with_keys(F.col("text"), F.col("_keys")))
    df = with_json_time(df, settings, now_ms).drop("_keys")
    reason = (F.when(~checksum_ok(F.col("key"), F.col("value"), F.col("checksum")), F.lit("checksum"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_object"))
              .when(F.col("time_error"), F.lit("time_error")))
    return df.withColumn("reason", reason)


def decode_tsv(df: DataFrame) -> DataFrame:
    """Split tab-separated payloads and derive time, category and bucket from fixed positions.

    ok needs at least 6 fields with integer fields 3 and 5 (from 0).  Then
    event_ms = field 5, category = 'topic_' + field5 % 10 (truncated remainder) and
    bucket = abs(field 3) % 64.
    """
    line = utf8_text(F.col("value"))
    fields = split_tabs(line)
    n = F.when(line.isNotNull(), F.size(fields))
    f3 = integer_or_null(field(fields, 3), INTEGER_ANY)
    f5 = integer_or_null(field(fields, 5), INTEGER_ANY)
    ok = F.coalesce((n >= 6) & f3.isNotNull() & f5.isNotNull(), F.lit(False))
    return df.select(
        "*",
        ok.alias("ok"),
        n.cast("int").alias("field_count"),
        F.when(ok, f5).alias("event_ms"),
        F.when(ok, F.concat(F.lit("topic_"), (f5 % 10).cast("string"))).alias("category"),
        F.when(ok, (F.abs(f3) % 64).cast("int")).alias("bucket"),
        line.alias("line"),
    )


def decode_ad_log(df: DataFrame) -> DataFrame:
    """Parse ad-log lines into their twelve named text fields by position.

    Fields are kept exactly (no trimming); positions past the end are null.
    """
    fields = split_tabs(utf8_text(F.col("value")))
    return df.select(
        "*",
        F.size(fields).cast("int").alias("field_count"),
        *[field(fields, i).alias(name) for i, name in enumerate(AD_LOG_FIELDS)],
    )


# Failure reasons of JSON topics, in the order they are checked.
JSON_REASONS = ["checksum", "null_value", "not_object", "time_error"]


def reason_code(reason: Column, reasons: list[str] = JSON_REASONS) -> Column:
    """0 for a landed message, else 1 + the reason's position (a fixed-width aggregation value)."""
    code = F.when(reason.isNull(), F.lit(0))
    for i, r in enumerate(reasons):
        code = code.when(reason == r, F.lit(i + 1))
    return code


def reason_of(code: Column, reasons: list[str] = JSON_REASONS) -> Column:
    out = F.lit(None).cast("string")
    for i, r in enumerate(reasons):
        out = F.when(code == i + 1, F.lit(r)).otherwise(out)
    return out
