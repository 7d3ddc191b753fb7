"""Queries without reference SQL, checked against plain-Python versions over the same Parquet rows."""

import datetime as dt
import json
import os
import zlib
from collections import Counter
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from loglake.plans import json_topics

NOW = 1710374400000
LA = ZoneInfo("America/Los_Angeles")


def messages(root, topics=None):
    rows = pq.read_table(os.path.join(root, "log_messages.parquet")).to_pylist()
    out = {}
    for r in rows:
        if topics is None or r["topic"] in topics:
            out[(r["topic"], r["partition_id"], r["log_offset"])] = r
    return out


def crc_ok(r):
    k, v = r["key"] or b"", r["value"] or b""
    return r["checksum"] in (zlib.crc32(k + v), zlib.crc32(v))


def as_object(value):
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def unix_time(obj, field="timestamp", scale=1):
    """(event_ms, error) for unix formats: integers or digit strings; missing or 0 gives now."""
    if field not in obj:
        return NOW, False
    v = obj[field]
    if isinstance(v, bool) or v is None:
        return None, True
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and v.lstrip("-").isdigit() and v.isascii():
        n = int(v)
    else:
        return None, True
    if not -2**63 <= n * scale < 2**63:
        return None, True
    return (NOW, False) if n == 0 else (n * scale, False)


def hour_start(ms):
    local = dt.datetime.fromtimestamp(ms / 1000, tz=LA).replace(minute=0, second=0, microsecond=0)
    return int(local.timestamp() * 1000)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def test_verify_checksum(spark, root):
    want = {k: crc_ok(r) for k, r in messages(root).items()}
    got = {(r.topic, r.partition_id, r.log_offset): r.checksum_ok
           for r in json_topics.verify_checksum(spark, root).collect()}
    assert got == want


def test_decode_json_objects(spark, root):
    json_topics_set = {"page_views", "search.queries", "access-log", "_heartbeats", "legacy.pings"}
    want = {k: as_object(r["value"]) is not None for k, r in messages(root, json_topics_set).items()}
    got = {(r.topic, r.partition_id, r.log_offset): r.ok for r in json_topics.decode_json(spark, root).collect()}
    assert got == want


def test_hourly_event_counts(spark, root):
    counts, top = Counter(), {}
    for (t, p, o), r in messages(root, {"page_views"}).items():
        obj = as_object(r["value"])
        if not crc_ok(r) or obj is None:
            continue
        ms, err = unix_time(obj)
        if err:
            continue
        key = (p, hour_start(ms))
        counts[key] += 1
        top[key] = max(top.get(key, -1), o)
    got = {(r.partition_id, r.bucket_ms): (r.events, r.max_offset)
           for r in json_topics.hourly_event_counts(spark, root).collect()}
    assert got == {k: (n, top[k]) for k, n in counts.items()}


def _events(root):
    out = {}
    for (t, p, o), r in messages(root, {"page_views"}).items():
        obj = as_object(r["value"])
        v = obj.get("timestamp") if obj is not None else None
        if isinstance(v, int) and not isinstance(v, bool) and 0 < v < 2**63:
            out[(p, o)] = v
    return out


def test_drop_stale_events(spark, root):
    cutoff = NOW - 3 * 86_400_000
    want = Counter()
    for (p, o), ms in _events(root).items():
        want[(p, "stale" if ms < cutoff else "kept")] += 1
    got = Counter()
    for r in json_topics.drop_stale_events(spark, root).collect():
        got[(r.partition_id, "kept")] += r.kept
        got[(r.partition_id, "stale")] += r.stale
    assert +got == +want


def test_local_time_bucket(spark, root):
    want = {k: (ms, hour_start(ms)) for k, ms in _events(root).items()}
    got = {(r.partition_id, r.log_offset): (r.event_ms, r.bucket_ms)
           for r in json_topics.local_time_bucket(spark, root).collect()}
    assert got == want


def test_pull_horizon(spark, root):
    events = _events(root)
    msgs = messages(root, {"page_views"})
    want = {}
    for p in sorted({p for p, _ in events}):
        evs = sorted((o, ms) for (q, o), ms in events.items() if q == p)
        t0_off, t0 = evs[0]
        cut = next((o for o, ms in evs[1:] if ms > t0 + 3_600_000), None)
        offs = [o for (_, q, o) in msgs if q == p]
        read = sum(1 for o in offs if cut is None or o <= cut)
        want[p] = (t0_off, cut, read, len(offs) - read)
    got = {r.partition_id: (r.t0_offset, r.cut_offset, r.rows_read, r.rows_deferred)
           for r in json_topics.pull_horizon(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("chunk", [4_000_000, 50])
def test_horizon_catch_up(spark, root, chunk):
    events = _events(root)
    msgs = messages(root, {"page_views"})
    want = {}
    for p in sorted({q for (_, q, _) in msgs}):
        offs = sorted(o for (_, q, o) in msgs if q == p)
        evs = sorted((o, ms) for (q, o), ms in events.items() if q == p)
        runs, last_cut, s = 0, None, offs[0]
        while any(o >= s for o in offs):
            runs += 1
            rest = [(o, ms) for o, ms in evs if o >= s]
            if not rest:
                break
            t0 = rest[0][1]
            cut = next((o for o, ms in rest[1:] if ms > t0 + 3_600_000), None)
            if cut is None:
                break
            last_cut, s = cut, cut + 1
        want[p] = (runs, last_cut)
    got = {r.partition_id: (r.runs, r.last_cut_offset)
           for r in json_topics.horizon_catch_up(spark, root, chunk_offsets=chunk).collect()}
    assert got == want


def test_approx_distinct_members_within_five_percent(spark, root):
    exact = {}
    for (t, p, o), r in messages(root).items():
        exact.setdefault((t, p), set())
        if r["key"] is not None:
            exact[(t, p)].add(r["key"])
    got = {(r.topic, r.partition_id): r.distinct_keys_estimate
           for r in json_topics_log_reports().approx_distinct_members(spark, root).collect()}
    assert set(got) == set(exact)
    for k, keys in exact.items():
        n = len(keys)
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def json_topics_log_reports():
    from loglake.plans import log_reports

    return log_reports


def test_approx_delay_quantiles_within_five_percent(spark, root):
    import math
    import re

    rx = re.compile(r"^/lake/([^/]+)/hourly/(\d{4})/(\d{2})/(\d{2})/(\d{2})/[^/]+$")
    delays = {}
    for r in pq.read_table(os.path.join(root, "lake_files.parquet")).to_pylist():
        m = rx.match(r["path"])
        if not m or re.search(r"/[._]", r["path"][len("/lake"):]):
            continue
        t, y, mo, d, h = m.groups()
        start = int(dt.datetime(int(y), int(mo), int(d), int(h), tzinfo=LA).timestamp() * 1000)
        delays.setdefault(t, []).append(r["mtime_ms"] - (start + 3_600_000))
    from loglake.plans import lake_reports

    got = {r.table_name: r for r in lake_reports.approx_delay_quantiles(spark, root).collect()}
    assert set(got) == set(delays)
    for t, ds in delays.items():
        ds.sort()
        assert got[t].files == len(ds)
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            exact = ds[max(0, math.ceil(q * len(ds)) - 1)]
            assert abs(getattr(got[t], col) - exact) <= 0.05 * abs(exact) + 1e-9, (t, q)


def _settings(root):
    return {r["topic"]: r for r in pq.read_table(os.path.join(root, "topic_settings.parquet")).to_pylist()}


def _time_of(obj, field, fmt):
    """(event_ms, used_now, time_error) by the topic's field and format."""
    field = field or "timestamp"
    scale = {"unix": 1, "unix_milliseconds": 1, "unix_seconds": 1000}
    if fmt in scale:
        ms, err = unix_time(obj, field, scale[fmt])
        return (None, False, True) if err else (ms, ms == NOW and (field not in obj or obj[field] in (0, "0")), False)
    if field not in obj:
        return NOW, True, False
    v = obj[field]
    if v is None:
        return None, False, True
    try:
        text = v if isinstance(v, str) else None
        when = dt.datetime.strptime(text.strip("[]"), "%d/%b/%Y:%H:%M:%S %z") if text and text[:1] == "[" \
            and text[-1:] == "]" else None
    except ValueError:
        when = None
    if when is None:
        return NOW, True, False
    return int(when.timestamp() * 1000), False, False


def test_json_event_time(spark, root):
    settings = _settings(root)
    topics = {t for t, s in settings.items() if s["decoder"] == "json"}
    want = {}
    for (t, p, o), r in messages(root, topics).items():
        obj = as_object(r["value"])
        if obj is None:
            continue
        want[(t, p, o)] = _time_of(obj, settings[t]["timestamp_field"], settings[t]["timestamp_format"])
    got = {(r.topic, r.partition_id, r.log_offset): (r.event_ms, r.used_now, r.time_error)
           for r in json_topics.json_event_time(spark, root).collect()}
    assert got == want


def test_dead_letter_reasons(spark, root):
    settings = _settings(root)
    topics = {t for t, s in settings.items() if s["decoder"] == "json"}
    want = {}
    for (t, p, o), r in messages(root, topics).items():
        obj = as_object(r["value"])
        if not crc_ok(r):
            reason = "checksum"
        elif r["value"] is None:
            reason = "null_value"
        elif obj is None:
            reason = "not_object"
        elif _time_of(obj, settings[t]["timestamp_field"], settings[t]["timestamp_format"])[2]:
            reason = "time_error"
        else:
            continue
        want[(t, p, o)] = reason
    got = {(r.topic, r.partition_id, r.log_offset): r.reason for r in json_topics.dead_letter(spark, root).collect()}
    assert got == want


def test_decode_avro_json(spark, root):
    from loglake.plans import avro_topics

    def valid(v):
        obj = as_object(v)
        if obj is None:
            return None
        ints = all(isinstance(obj.get(k), int) and not isinstance(obj.get(k), bool) for k in ("memberId", "changedAt"))
        if not ints or not isinstance(obj.get("field"), str):
            return None
        out = {}
        for k in ("newValue", "source"):
            x = obj.get(k)
            if x is None:
                out[k] = None
            elif isinstance(x, dict) and list(x) == ["string"] and isinstance(x["string"], str):
                out[k] = x["string"]
            else:
                return None
        return (obj["memberId"], obj["field"], out["newValue"], obj["changedAt"], out["source"])

    want = {(p, o): valid(r["value"]) for (t, p, o), r in messages(root, {"profile_changes"}).items()}
    got = {(r.partition_id, r.log_offset): ((r.member_id, r.field, r.new_value, r.changed_at, r.source) if r.ok else None)
           for r in avro_topics.decode_avro_json(spark, root).collect()}
    assert got == want


def test_encoded_frames_decode_with_java(spark, root):
    import json as _json

    from loglake.plans import avro_topics

    versions = pq.read_table(os.path.join(root, "schema_versions.parquet")).to_pylist()
    latest = max((v for v in versions if v["topic"] == "member_updates"), key=lambda v: v["version"])
    jvm = spark.sparkContext._jvm
    schema = jvm.org.apache.avro.Schema.Parser().parse(latest["schema_json"])
    reader = jvm.org.apache.avro.generic.GenericDatumReader(schema)
    rows = [r for r in pq.read_table(os.path.join(root, "hourly_rows.parquet")).to_pylist()
            if r["table_name"] == "member_updates"]
    frames = avro_topics.encode_avro_framed(spark, root).collect()
    assert len(frames) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault((r["file_path"], r["partition_id"], r["log_offset"]), []).append(r)
    for f in frames:
        src = by_key[(f.file_path, f.partition_id, f.log_offset)]
        h = [r["header"] for r in src]
        encodable = [r for r in src if r["member_id"] is not None and r["channel"] is not None
                     and (r["header"] is None or all(v is not None for v in r["header"].values()))]
        if f.frame is None:
            assert len(encodable) < len(src) or not encodable
            continue
        assert f.frame[:5] == b"\x00" + latest["schema_id"].to_bytes(4, "big")
        dec = jvm.org.apache.avro.io.DecoderFactory.get().binaryDecoder(bytearray(f.frame[5:]), None)
        rec = _json.loads(reader.read(None, dec).toString())
        assert any(rec["memberId"] == r["member_id"] and rec["timestamp"] == r["event_ms"] and rec["action"] == r["action"]
                   and rec["channel"] == r["channel"] and rec["detail"] == r["detail"] for r in encodable), (f, h)
