"""Sessions and profiles of members against plain-Python versions."""

import json
import os
import random
import zlib

import pyarrow.parquet as pq
import pytest

from loglake.operators import latest_values, sessions
from loglake.plans import members
from pyspark.sql import functions as F

LONG = range(-2**63, 2**63)


def _object(value):
    """The JSON object in a message's value, or None."""
    try:
        found = json.loads((value or b"").decode("utf-8", "replace"), parse_constant=lambda _: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return None
    return found if isinstance(found, dict) else None


def _log(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _split(times, gap):
    runs = []
    for t in sorted(times):
        if runs and t[0] - runs[-1][-1][0] <= gap:
            runs[-1].append(t)
        else:
            runs.append([t])
    return runs


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_sessions_of_the_log(spark, data_root, table):
    root = os.path.join(data_root, table)
    events = set()
    for m in _log(root, "log_messages"):
        found = _object(m["value"]) if m["topic"] in members.ACTIVITY else None
        if found and type(found.get("memberId")) is int and found["memberId"] in LONG:
            time = found.get("timestamp")
            if isinstance(time, str) and time.isascii() and time.isdigit():
                time = int(time)
            if type(time) is int and time > 0:
                events.add((m["topic"], m["key"], m["value"], found["memberId"], time * members.ACTIVITY[m["topic"]]))
    by_member = {}
    for topic, _, _, member, ms in events:
        by_member.setdefault(member, []).append((ms, topic))
    want = sorted((member, run[0][0], run[-1][0], sum(t == "page_views" for _, t in run), sum(t != "page_views" for _, t in run))
                  for member, times in by_member.items() for run in _split(times, 1_800_000))
    assert want and sorted(tuple(r) for r in members.member_sessions(spark, root).collect()) == want


def test_sessions_across_midnight_and_at_the_limit(spark):
    day, gap = 86_400_000, 100
    times = [day - 50, day, day, day + 100, day + 201, *range(3 * day - 5000, 3 * day + 5000, 90), 9 * day]
    random.Random(1).shuffle(times)
    rows = spark.createDataFrame([(7, t) for t in times], "who long, event_ms long")
    got = sorted(tuple(r) for r in sessions.sessions(rows, "who", {"n": F.lit(1)}, gap).collect())
    assert got == [(7, run[0][0], run[-1][0], len(run)) for run in _split([(t,) for t in times], gap)]


def _is_change(m, found):
    key, value = m["key"] or b"", m["value"] or b""
    text = lambda v: v is None or (isinstance(v, dict) and list(v) == ["string"] and isinstance(v["string"], str))
    return (m["checksum"] in (zlib.crc32(key + value), zlib.crc32(value)) and found is not None
            and all(type(found.get(k)) is int and found[k] in LONG for k in ("memberId", "changedAt"))
            and isinstance(found.get("field"), str) and "newValue" in found and text(found["newValue"]) and text(found.get("source")))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_profiles_of_two_exports(spark, data_root, tmp_root, table):
    root = os.path.join(data_root, table)
    messages = {(m["partition_id"], m["log_offset"]): m for name in ("log_messages", "log_messages_later")
                for m in _log(root, name) if m["topic"] == "profile_changes"}
    latest = {}
    for place, m in messages.items():
        found = _object(m["value"])
        if _is_change(m, found):
            value = found["newValue"] and found["newValue"]["string"]
            latest.setdefault((found["memberId"], found["field"]), []).append((found["changedAt"], place, value))
    want = {key: (max(c, key=lambda x: x[:2])[2], max(c)[0] if len(c) == 1 else max(x[0] for x in c), len(c)) for key, c in latest.items()}
    got = members.member_profiles(spark, root, f"{tmp_root}/a", ("log_messages", "log_messages_later", "log_messages_later"))
    rows = got.collect()
    assert len(rows) == len(want) > 0
    assert {(r.member_id, r.field): tuple(r)[2:] for r in rows} == want


def test_a_merge_that_stops_changes_nothing(spark, tmp_root, monkeypatch):
    schema = "k string, value string, changed_at long, partition_id int, log_offset long"
    table = latest_values.LatestValues(spark, f"{tmp_root}/t", ["k"])
    table.merge(spark.createDataFrame([("a", "old", 5, 0, 1), ("b", None, 5, 0, 2)], schema))
    more = spark.createDataFrame([("a", "tie", 5, 1, 0), ("a", "old", 5, 0, 1), ("b", "older", 4, 0, 3)], schema)
    with monkeypatch.context() as m:
        m.setattr(table, "read", lambda: 1 / 0)  # after the keys are stored, before the values are
        with pytest.raises(ZeroDivisionError):
            table.merge(more)
    assert table.version() == 1
    table.merge(more)
    table.merge(more.where("false"))
    assert sorted((r.k, r.value, r.changes) for r in table.read().collect()) == [("a", "tie", 2), ("b", None, 2)]
