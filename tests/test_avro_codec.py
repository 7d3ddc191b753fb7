"""Avro's binary encoding: every type against Java's library, broken payloads, other versions' schemas, bids."""

import json
import os
import re
import struct

import pyarrow.parquet as pq
import pytest
from loglake.operators import avro as avro_ops
from loglake.plans import avro_topics
from loglake.sources.registry import SchemaRegistry

PARCEL = json.dumps({"type": "record", "name": "Parcel", "namespace": "shop", "fields": [
    {"name": "grams", "type": "int"}, {"name": "fragile", "type": "boolean"},
    {"name": "sender", "type": ["null", {"type": "record", "name": "Person", "fields": [
        {"name": "name", "type": "string"}, {"name": "phone", "type": ["long", "null"]}]}]},
    {"name": "receiver", "type": ["null", "Person"]}, {"name": "size", "type": {"type": "array", "items": "float"}},
    {"name": "tags", "type": {"type": "map", "values": ["null", "double"]}}, {"name": "seal", "type": "bytes"},
    {"name": "state", "type": {"type": "enum", "name": "State", "symbols": ["NEW", "SENT"]}},
    {"name": "code", "type": {"type": "fixed", "name": "Code", "size": 3}},
    {"name": "worth", "type": ["null", "long", "string", "Person"]}]})
PARCELS = [
    (-1, True, ("é" * 200, 2**63 - 1), None, [0.5, -1.25], [("a", 1e300), ("b", None)], b"\x00\xff", "SENT", b"abc", (7, None, None)),
    (2**31 - 1, False, None, ("", None), [], [], b"", "NEW", b"\x00\x00\x00", (None, "x", None)),
    (-2**31, False, ("a", -2**63), ("b", 0), [1.0] * 100, [("", 0.0)], b"x", "NEW", b"xyz", (None, None, ("c", 1))),
    (0, False, None, None, [], [], b"", "NEW", b"   ", None)]


def _registry(*schemas):
    out = SchemaRegistry()
    for number, text in enumerate(schemas, 1):
        out = out.registered("parcels", number, text)
    return out


def _decoded(spark, registry, frames):
    rows = spark.createDataFrame([(k, f) for k, f in enumerate(frames)], "k int, value binary")
    return [(r.schema_id, r.avro_status, r.record) for r in avro_ops.decode_framed(rows, registry, "parcels").orderBy("k").collect()]


def test_other_versions_and_unreadable_schemas(spark):
    def record(*fields):
        return json.dumps({"type": "record", "name": "R", "fields": list(fields)})
    old = record({"name": "a", "type": "int"}, {"name": "gone", "type": {"type": "array", "items": "string"}})
    unfit = record({"name": "a", "type": "string"})
    new = record({"name": "a", "type": "double"}, {"name": "b", "type": ["string", "long"], "default": "none"})
    frames = [b"\x00\x00\x00\x00\x01\x06\x02\x02x\x00", b"\x00\x00\x00\x00\x02\x02x", b"\x00\x00\x00\x00\x03\x00"]
    found = _decoded(spark, _registry(old, unfit, '{"type": "strange"}', new), frames)
    assert [s for _, s, _ in found] == ["ok", "unresolvable", "bad_schema"]
    assert found[0][2].a == 3.0 and found[0][2].b.member0 == "none"
    assert [s for _, s, _ in _decoded(spark, _registry(old, "no schema"), frames[:1])] == ["bad_schema"]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bids_as_typed_avro(spark, data_root, name):
    root, expected = os.path.join(data_root, name), {}

    def number(n):
        n, out = (n << 1) ^ (n >> 63), b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])

    def text(b):
        return number(len(b)) + b
    for m in pq.read_table(os.path.join(root, "log_messages.parquet")).to_pylist():
        if m["topic"] != "bid_requests" or m["value"] is None:
            continue
        try:
            fields = m["value"].decode().split("\t")
        except UnicodeDecodeError:
            continue
        if len(fields) < 6:
            continue
        symbols = ["xa", "xb", "openbid", "dealhub", "other"]
        exchange = fields[1] if fields[1] in symbols else "other"
        longs = [int(v) if re.fullmatch("-?[0-9]{1,18}", v) else None for v in (fields[3], fields[5])]
        codes = [b"\x00" + number(n) if n is not None else b"\x02" + text(v.encode()) for n, v in zip(longs, (fields[3], fields[5]))]
        price = struct.pack("<f", float(fields[4])) if re.fullmatch(r"[0-9]{1,9}(\.[0-9]{1,9})?", fields[4]) else None
        extras = b"".join(text(v.encode()) for v in fields[6:])
        frame = (b"\x00\x00\x00\x01\x91" + text(fields[0].encode()) + number(symbols.index(exchange)) + text(fields[2].encode()) + codes[0]
                 + (b"\x02" + price if price else b"\x00") + codes[1] + (number(len(fields) - 6) + extras if extras else b"") + b"\x00"
                 + number(2) + text(b"partition") + number(m["partition_id"]) + text(b"offset") + number(m["log_offset"]) + b"\x00")
        expected[m["partition_id"], m["log_offset"]] = (frame, exchange, fields[2], longs[0], struct.unpack("<f", price)[0] if price else None,
                                                        longs[1], fields[6:])
    found = {tuple(r)[:2]: (bytes(r.frame), *tuple(r)[3:]) for r in avro_topics.bids_to_avro(spark, root).collect()}
    assert expected and found == expected
