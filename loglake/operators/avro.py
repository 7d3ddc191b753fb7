"""Avro payloads: framed binary messages, JSON-encoded records and schema-version lookups.

Binary bodies are decoded in Arrow batches, JSON-encoded records with Spark's own JSON functions.
Version lookups are joins with the registry table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglake.functions import avro_codec as avro
from loglake.functions.jsonfn import is_json_object
from loglake.functions.framing import frame_magic_ok, frame_schema_id
from loglake.session import ship_package
from loglake.sources.registry import SchemaRegistry

STATUS_OK = "ok"


def decode_framed(df: DataFrame, registry: SchemaRegistry, topic: str, value: str = "value") -> DataFrame:
    """Decode framed Avro messages of one topic and resolve them to its latest schema.

    Adds ``schema_id`` (when at least 5 bytes exist), ``avro_status`` (null_value,
    bad_magic, unknown_schema, bad_schema when a registered schema cannot be read, bad_body,
    unresolvable when the body decodes but its schema cannot be read as the latest one, or ok)
    and ``record`` (a struct in the latest schema, null unless ok).  Only ids registered for the
    topic are known; a topic without a schema of its own still gets its frames checked.
    """
    ship_package(df.sparkSession)
    latest = registry.latest_for(topic)
    writers = {number: text for (owner, number), text in registry.by_id.items() if owner == topic and latest}
    try:
        target = avro.parse_schema(latest[1]) if latest else None
    except avro.AvroError:
        target = None
    # A generator's columns are worked out once, also when a later filter asks for the status.
    return df.select("*", F.inline(F.array(avro.decode_frames(F.col(value), writers, target))))


def encode_framed(df: DataFrame, schema_id: int, schema_json: str, fields: dict[str, str],
                  out: str = "frame") -> DataFrame:
    """Encode rows as framed Avro messages: byte 0, the 4-byte big-endian id, the binary body.

    ``fields`` maps each Avro field name to the column holding it (struct columns
    become records); fields without a column take their default.  A row that does
    not fit the schema gets a null frame.
    """
    ship_package(df.sparkSession)
    schema = avro.parse_schema(schema_json)
    values = [(F.col(fields[f["name"]]) if f["name"] in fields else avro.default_column(f)).alias(f["name"]) for f in schema["fields"]]
    return df.withColumn(out, avro.encode(schema, F.struct(*values), bytes(1) + int(schema_id).to_bytes(4, "big", signed=True)))


# ---------------------------------------------------------------- JSON-encoded Avro

def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _json_field_check(parent: Column, name: str, schema: dict):
    """(valid, value) columns for one field of a JSON-encoded Avro record held in a variant."""
    path = f"$['{name}']" if not name.replace("_", "").isalnum() else f"$.{name}"
    sub = F.try_variant_get(parent, path, "variant")
    return _value_check(sub, schema)


_KIND = {"long": "BIGINT", "int": "BIGINT", "string": "STRING", "boolean": "BOOLEAN"}
_SPARK = {"long": "bigint", "int": "int", "string": "string", "boolean": "boolean"}


def _value_check(sub: Column, schema: dict):
    t = schema["type"]
    missing = sub.isNull()
    is_null = F.coalesce(F.is_variant_null(sub), F.lit(False))
    kind = _variant_kind(sub)
    if t == "null":
        return is_null, F.lit(None)
    if t in ("long", "int", "string", "boolean"):
        valid = ~missing & (kind == F.lit(_KIND[t]))
        if t == "int":
            num = F.try_variant_get(sub, "$", "bigint")
            valid = valid & num.between(-2**31, 2**31 - 1)
        return F.coalesce(valid, F.lit(False)), F.try_variant_get(sub, "$", _SPARK[t])
    if t == "union" and len(avro.members(schema)) == 1:
        b = avro.without_null(schema)
        bname = b.get("name", b["type"])
        inner = F.try_variant_get(sub, f"$['{bname}']", "variant")
        inner_ok, inner_val = _value_check(inner, b)
        if b["type"] in _KIND:
            one_key = _variant_kind(sub) == F.lit(f"OBJECT<{bname}: {_KIND[b['type']]}>")
        else:
            one_key = F.size(F.json_object_keys(F.to_json(sub))) == 1
        valid = is_null | (~missing & ~is_null & one_key & inner_ok)
        return F.coalesce(valid, F.lit(False)), F.when(~is_null, inner_val)
    if t == "record":
        checks = [_json_field_check(sub, f["name"], f["type"]) for f in schema["fields"]]
        valid = (~missing & _variant_kind(sub).startswith("OBJECT<"))
        for (ok, _), f in zip(checks, schema["fields"]):
            field_missing = F.try_variant_get(sub, f"$.{f['name']}", "variant").isNull()
            allowed_missing = F.lit("default" in f) & field_missing
            valid = valid & (ok | allowed_missing)
        value = F.struct(*[val.alias(f["name"]) for (_, val), f in zip(checks, schema["fields"])])
        return F.coalesce(valid, F.lit(False)), value
    raise avro.AvroError(f"type {t} is not decoded from JSON")


def decode_avro_json(df: DataFrame, schema_json: str, value: str = "value") -> DataFrame:
    """Decode Avro's JSON encoding of a record with the given schema, JVM-side.

    Adds ``ok`` and ``record``.  Unions must be null or ``{"type": value}``; a
    field with a default may be absent; unknown extra keys are ignored.  Records
    that break the schema get ok false and a null record.
    """
    schema = avro.parse_schema(schema_json)
    text = F.make_valid_utf8(F.col(value).cast("string"))
    # The parser stops at the end of the first value; text behind it is checked for.
    parsed = F.when(is_json_object(text), F.try_parse_json(text))
    with_v = df.withColumn("_v", parsed)
    ok, rec = _value_check(F.col("_v"), schema)
    return with_v.withColumn("ok", ok).withColumn("record", F.when(ok, rec)).drop("_v")


# ---------------------------------------------------------------- version lookups

def tag_schema_versions(framed: DataFrame, versions: DataFrame) -> DataFrame:
    """Tag framed messages with schema_id, known, writer_version and latest_schema_id.

    ``versions`` is the registry table; only ids registered for the message's
    own topic count.
    """
    latest = versions.groupBy("topic").agg(F.max_by("schema_id", "version").alias("latest_schema_id"))
    writer = versions.select("topic", "schema_id", F.col("version").alias("writer_version"))
    tagged = framed.withColumn("schema_id", frame_schema_id(F.col("value")))
    return (tagged.join(writer, ["topic", "schema_id"], "left")
            .join(latest, ["topic"], "left")
            .withColumn("known", F.col("writer_version").isNotNull()))


def framed_only(df: DataFrame) -> DataFrame:
    """Messages that start with a whole frame header."""
    return df.where(frame_magic_ok(F.col("value")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
