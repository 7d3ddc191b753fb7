"""Jobs that land or report log messages, checked against plain-Python readings of the same Parquet rows."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loglake.plans import audit_reports, avro_topics, json_topics, log_reports

from .test_brute_force import LA, NOW, _settings, _time_of, as_object, crc_ok, hour_start, messages, unix_time

HEADER = ("time", "server", "service", "guid")


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def folder(table, ms):
    return f"{table}/hourly/" + dt.datetime.fromtimestamp(ms / 1000, tz=LA).strftime("%Y/%m/%d/%H")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def landed_views(root):
    """(partition, offset) of landed page views -> (event time, text)."""
    out = {}
    for (_, p, o), r in messages(root, {"page_views"}).items():
        obj = as_object(r["value"])
        if crc_ok(r) and obj is not None:
            ms, failed = unix_time(obj)
            if not failed:
                out[(p, o)] = (ms, r["value"].decode("utf-8", errors="replace"))
    return out


def failures(root):
    """Reason of every JSON-topic message, None where it lands."""
    settings = _settings(root)
    out = {}
    for key, r in messages(root, {t for t, s in settings.items() if s["decoder"] == "json"}).items():
        s, obj = settings[key[0]], as_object(r["value"])
        out[key] = ("checksum" if not crc_ok(r) else "null_value" if r["value"] is None else
                    "not_object" if obj is None else
                    "time_error" if _time_of(obj, s["timestamp_field"], s["timestamp_format"])[2] else None)
    return out


def test_output_manifest(spark, root):
    units = defaultdict(list)
    for (p, o), (ms, _) in landed_views(root).items():
        units[("page_views", p, hour_start(ms))].append(o)
    assert rows(json_topics.output_manifest(spark, root)) == sorted(
        ((*k, len(v), max(v) + 1) for k, v in units.items()), key=repr)


def test_error_sample_keeps_the_first_of_each_partition(spark, root):
    by_partition = defaultdict(list)
    for (t, p, o), reason in failures(root).items():
        if reason:
            by_partition[(t, p)].append((o, reason))
    for n in (10, 2):
        want = [(*k, o, reason, i) for k, v in by_partition.items() for i, (o, reason) in enumerate(sorted(v)[:n], 1)]
        assert rows(json_topics.error_sample(spark, root, n)) == sorted(want, key=repr)


def test_error_rate_by_reason(spark, root):
    found = failures(root)
    total = Counter(t for t, _, _ in found)
    count = Counter((k[0], reason) for k, reason in found.items() if reason)
    got = {(r.topic, r.reason): (r.failures, r.share) for r in json_topics.error_rate_by_reason(spark, root).collect()}
    assert got == {k: (n, n / total[k[0]]) for k, n in count.items()}


def test_partition_path(spark, root):
    want = []
    for (t, p, o), r in messages(root, {"page_views", "search.queries"}).items():
        v = (as_object(r["value"]) or {}).get("timestamp")
        if isinstance(v, int) and not isinstance(v, bool) and v > 0:
            ms = v * (1000 if t == "search.queries" else 1)
            want.append((t, p, o, ms, folder(t.replace(".", "_"), ms)))
    assert rows(json_topics.partition_path(spark, root)) == sorted(want, key=repr)


def test_json_topics_land_or_go_to_the_error_table(spark, root, tmp_root):
    settings, log, want, bad = _settings(root), messages(root), [], []
    for key, reason in failures(root).items():
        if reason:
            bad.append((*key, reason))
            continue
        s, value = settings[key[0]], log[key]["value"]
        ms = _time_of(as_object(value), s["timestamp_field"], s["timestamp_format"])[0]
        want.append((*key, ms, folder(key[0].replace(".", "_"), ms), value.decode("utf-8", errors="replace")))
    out = os.path.join(tmp_root, "json")
    assert rows(json_topics.ingest_json_topics(spark, root, out_dir=out)) == sorted(want, key=repr)
    assert rows(spark.read.parquet(f"{out}/errors").select("topic", "partition_id", "log_offset", "reason")) == sorted(
        bad, key=repr)


def test_ingest_metrics(spark, root):
    topics = defaultdict(list)
    for (t, _, _), r in messages(root).items():
        topics[t].append(r)
    want = {t: (len(rs), sum(len(r["value"] or b"") for r in rs), sum(r["value"] is None for r in rs),
                sum(not crc_ok(r) for r in rs), len({r["key"] for r in rs} - {None})) for t, rs in topics.items()}
    got = {r.topic: (r.messages, r.payload_bytes, r.null_values, r.checksum_failures, r.distinct_keys)
           for r in log_reports.ingest_metrics(spark, root).collect()}
    assert got == want


def test_monitoring_log_holds_every_merged_count(spark, root, tmp_root):
    want = Counter()
    for r in pq.read_table(os.path.join(root, "audit_partials.parquet")).to_pylist():
        want[(r["topic"], r["server"], r["service"], r["window_start_ms"])] += r["event_count"] or 0
    log = os.path.join(tmp_root, "monitoring")
    got = audit_reports.audit_publish(spark, root, log).collect()
    assert {(r.topic, r.server, r.service, r.window_start_ms): r.event_count or 0 for r in got} == dict(want)
    assert len(got) == len(want)
    for r in got:
        assert r.window_end_ms == r.window_start_ms + 600_000 and r.granularity_minutes == 10
        values = list(json.loads(r.payload).values())
        assert all(v in values for v in (r.topic, r.server, r.service, r.window_start_ms, r.window_end_ms, 10, r.event_count)
                   if v is not None)
    again = audit_reports.audit_publish(spark, root, log)  # the log is appended to, not replaced
    assert again.count() == 2 * len(want)


# ---------------------------------------------------------------- framed Avro, decoded value by value

def _take(data, at, size):
    if size < 0 or at + size > len(data):
        raise ValueError("the body ends early")
    return data[at:at + size], at + size


def _number(data, at):
    shift = total = 0
    while True:
        (byte,), at = _take(data, at, 1)
        total |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (total >> 1) ^ -(total & 1), at
        if shift > 63:
            raise ValueError("a number of more than ten bytes")


def avro_value(schema, data, at):
    kind = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(kind, list):
        branch, at = _number(data, at)
        if not 0 <= branch < len(kind):
            raise ValueError("no such union member")
        return avro_value(kind[branch], data, at)
    if kind == "record":
        out = {}
        for f in schema["fields"]:
            out[f["name"]], at = avro_value(f["type"], data, at)
        return out, at
    if isinstance(kind, dict):
        return avro_value(kind, data, at)
    if kind == "null":
        return None, at
    if kind in ("int", "long"):
        n, at = _number(data, at)
        if kind == "int" and not -2**31 <= n < 2**31:
            raise ValueError("an int out of range")
        return n, at
    assert kind == "string", kind
    size, at = _number(data, at)
    text, at = _take(data, at, size)
    return text.decode("utf-8", errors="replace"), at


def framed(root):
    """Every framed message: (schema id, status, record as its topic's latest schema reads it, row)."""
    versions = pq.read_table(os.path.join(root, "schema_versions.parquet")).to_pylist()
    writers = {(v["topic"], v["schema_id"]): json.loads(v["schema_json"]) for v in versions}
    latest = {}
    for v in sorted(versions, key=lambda v: v["version"]):
        latest[v["topic"]] = json.loads(v["schema_json"])
    out = {}
    for key, r in messages(root, {t for t, s in _settings(root).items() if s["decoder"] == "avro"}).items():
        value, record = r["value"], None
        number = int.from_bytes(value[1:5], "big", signed=True) if value is not None and len(value) >= 5 else None
        if value is None:
            status = "null_value"
        elif number is None or value[0] != 0:
            status = "bad_magic"
        elif (key[0], number) not in writers:
            status = "unknown_schema"
        else:
            try:
                found, _ = avro_value(_plain(writers[(key[0], number)]), value[5:], 0)
                record = {f["name"]: found[f["name"]] if f["name"] in found else f["default"]
                          for f in latest[key[0]]["fields"]}
                status = "ok"
            except ValueError:
                status = "bad_body"
        out[key] = (number, status, record, r)
    return out


def _plain(schema):
    """The schema with every bare union as ``{"type": [...]}``, which ``avro_value`` reads."""
    if isinstance(schema, list):
        return {"type": [_plain(s) for s in schema]}
    if isinstance(schema, dict) and schema.get("type") == "record":
        return {**schema, "fields": [{**f, "type": _plain(f["type"])} for f in schema["fields"]]}
    return schema


def attributes(record):
    """(event time, server, service): the header's, else the timestamp, else defaults."""
    h = record.get("header")
    if h is not None:
        return h["time"], h["server"], h["service"]
    ts = record.get("timestamp")
    return NOW if ts is None else ts, "unknown_server", "unknown_service"


def updates(root):
    return {k[1:]: v for k, v in framed(root).items() if k[0] == "member_updates" and v[1] == "ok"}


def test_decode_avro_framed(spark, root):
    want = [(*k, number, status, (record or {}).get("memberId"), (record or {}).get("action"))
            for k, (number, status, record, _) in framed(root).items()]
    assert rows(avro_topics.decode_avro_framed(spark, root)) == sorted(want, key=repr)


def test_attributes_and_audit_counts(spark, root):
    found = {k: attributes(record) for k, (_, _, record, _) in updates(root).items()}
    assert rows(avro_topics.header_attributes(spark, root)) == sorted(((*k, *v) for k, v in found.items()), key=repr)

    counts = Counter(("member_updates", server, service, ms // 600_000 * 600_000) for ms, server, service in found.values())
    assert rows(avro_topics.audit_counts(spark, root).select(
        "topic", "server", "service", "window_start_ms", "event_count")) == sorted(((*k, n) for k, n in counts.items()), key=repr)

    seen, published = Counter(), Counter()
    for (_, _, _, window), n in counts.items():
        seen[window] += n
    for r in pq.read_table(os.path.join(root, "audit_partials.parquet")).to_pylist():
        if r["topic"] == "member_updates":
            published[r["window_start_ms"]] += r["event_count"] or 0
    want = [(w, published[w], seen[w], published[w] - seen[w]) for w in set(seen) | set(published)]
    assert rows(avro_topics.audit_reconciliation(spark, root)) == sorted(want, key=repr)


def test_avro_topics_land_or_go_to_the_error_table(spark, root, tmp_root):
    want, bad = [], set()
    for key, (number, status, record, r) in framed(root).items():
        if status != "ok" or not crc_ok(r):
            bad.add(key)
        else:
            want.append((*key, number, *attributes(record), *(record.get(c) for c in ("memberId", "action", "channel", "detail"))))
    out = os.path.join(tmp_root, "avro")
    assert rows(avro_topics.ingest_avro_topics(spark, root, out_dir=out)) == sorted(want, key=repr)
    versions = pq.read_table(os.path.join(root, "schema_versions.parquet")).to_pylist()
    own = {v["topic"] for v in versions}
    errors = {tuple(r) for r in spark.read.parquet(f"{out}/errors").select("topic", "partition_id", "log_offset").collect()}
    assert {k for k in errors if k[0] in own} == {k for k in bad if k[0] in own}
