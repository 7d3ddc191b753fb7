"""Maintenance jobs and rule-table routing against plain-Python versions over the same rows."""

import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from loglake.operators.rule_routing import route_by_rules
from loglake.plans import compaction_jobs, maintenance

NOW, DAY = 1710374400000, 86_400_000
PATH = re.compile(r"/lake/([^/]+)/(hourly|daily)/(\d{4})/(\d\d)/(\d\d)(?:/(\d\d))?/[^/]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    return os.path.join(data_root, request.param)


def table(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def lake_days(root):
    """(table, day) -> tier -> [bytes, newest time]"""
    days = defaultdict(dict)
    for f in table(root, "lake_files"):
        m = PATH.fullmatch(f["path"])
        if m and not any(c[0] in "._" for c in f["path"].split("/")[2:]) and (m[2] == "hourly") == (m[6] is not None):
            size, newest = days[m[1], dt.date(int(m[3]), int(m[4]), int(m[5]))].get(m[2], (0, 0))
            days[m[1], dt.date(int(m[3]), int(m[4]), int(m[5]))][m[2]] = (size + f["length"], max(newest, f["mtime_ms"]))
    return days


def test_sweeper_plan(spark, root):
    caps, today, expected = {p["table_name"]: p["max_files"] for p in table(root, "table_policies")}, dt.date(2024, 3, 13), {}
    for (name, day), tiers in lake_days(root).items():
        if "hourly" in tiers and 0 <= (today - day).days <= 14 and ("daily" not in tiers or tiers["daily"][1] < tiers["hourly"][1]):
            folders = [f"/lake/{name}/{t}/{day:%Y/%m/%d}" for t in ("hourly", "daily")]
            size = sum(s for s, _ in tiers.values())
            expected[name, day] = (folders[:len(tiers)], folders[1], size, min(size // (3 << 29) + 1, caps.get(name) or 24), "daily" in tiers)
    found = {(r.table_name, r.day): tuple(r)[2:] for r in maintenance.sweeper_plan(spark, root).collect()}
    assert expected and found == expected


def test_nights_follow_on_each_other(spark, root):
    keep = {p["table_name"]: p["retention_days"] for p in table(root, "table_policies")}
    state = {k: {t: newest for t, (_, newest) in tiers.items()} for k, tiers in lake_days(root).items()}
    expected = {}
    for night in range(7):
        today, now = dt.date(2024, 3, 13) + dt.timedelta(night), NOW + night * DAY
        for name in {n for n, _ in state}:
            expected[night, name] = [0, 0, 0, 0]
        for (name, day), tiers in state.items():
            age, counts = (today - day).days, expected[night, name]
            stale = tiers.get("daily", -1) < tiers.get("hourly", -1)
            if "hourly" in tiers and 0 <= age <= 14 and stale:
                counts[0] += 1
                tiers["daily"] = now
            elif "hourly" in tiers and 15 <= age <= 30:
                counts[2 if stale else 1] += 1
                if not stale:
                    del tiers["hourly"]
            days = keep.get(name) if keep.get(name) is not None else keep["*"]
            if "daily" in tiers and days != -1 and age >= days:
                counts[3] += 1
                del tiers["daily"]
    found = {(r.night, r.table_name): list(r)[2:] for r in maintenance.nightly_maintenance(spark, root).collect()}
    assert found == expected


def test_member_activity_reads_each_day_once(spark, root):
    days, groups = lake_days(root), defaultdict(lambda: [None, set(), 0, set()])
    for tier in ("daily", "hourly"):
        for r in table(root, f"{tier}_rows"):
            m = PATH.fullmatch(r["file_path"])
            key = m[1], dt.date(int(m[3]), int(m[4]), int(m[5]))
            tiers = days.get(key, {})
            chosen = "daily" if "daily" in tiers and tiers["daily"][1] >= tiers.get("hourly", (0, 0))[1] else "hourly"
            if tier == chosen:
                g = groups[*key, r["action"]]
                g[0] = tier
                if r["partition_id"] is None or r["log_offset"] is None:
                    g[2] += 1
                else:
                    g[1].add((r["partition_id"], r["log_offset"]))
                if r["member_id"] is not None:
                    g[3].add(r["member_id"])
    expected = {k: (tier, len(named) + other, len(members)) for k, (tier, named, other, members) in groups.items()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in maintenance.lake_member_activity(spark, root).collect()}
    assert expected and found == expected


def test_compaction_works_off_the_plan(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    planned = {(r.table_name, r.day): r.files for r in maintenance.sweeper_plan(spark, root).collect()}
    rebuilt = compaction_jobs.daily_compaction(spark, root).collect()
    assert rebuilt and all(r.files <= planned[r.table_name, r.day] for r in rebuilt)


def _integer(text):
    return int(text) if text is not None and re.fullmatch(r"-?[0-9]{1,18}", text) else None


def _plain_routes(fields, rules):
    def state(r):
        f = fields.get(r["check_field"])
        return {None: True, "missing": f is None, "empty": f == "", "filled": bool(f), "not_integer": _integer(f) is None}[r["check_kind"]]
    first = {}
    for r in sorted(rules, key=lambda r: r["rule_id"]):
        if state(r) and (r["match_values"] is None or fields.get(r["match_field"]) in r["match_values"]):
            first.setdefault(r["rule_set"], r)
    chosen = sorted(([first[0]] if 0 in first else first.values()), key=lambda r: r["rule_id"])
    out = []
    for r in chosen:
        time, user = _integer(fields.get(r["time_field"])), _integer(fields.get(r["user_field"]))
        if time is None or (r["user_field"] is not None and user is None):
            time = _integer(fields.get(chosen[0]["time_field"]))
            time = NOW if time is None else time
            return [(chosen[0]["rule_id"], "Errors", time - time % DAY, 0)]
        out.append((r["rule_id"], r["table_name"], time - time % DAY if r["time_grain"] == "daily" else time, abs(user or 0) % 64))
    return out


def test_a_new_topic_needs_only_rules(spark):
    # Made-up orders of a topic that no code knows.
    rules = [(7, "orders", 1, 0, ["web"], None, None, "Web", 1, "hourly", 2), (9, "orders", 2, None, None, 3, "missing", "Short", 1, "daily", None)]
    schema = ("rule_id int, topic string, rule_set int, match_field int, match_values array<string>, check_field int, check_kind string, "
              "table_name string, time_field int, time_grain string, user_field int")
    messages = [("orders", 0, k, v) for k, v in enumerate([b"web\t86400001\t-65", b" web \t1\t2\tx", b"shop\t86400001", b"web\t5\tx", b"other\t1\t2\t3"])]
    found = route_by_rules(spark.createDataFrame(messages, "topic string, partition_id int, log_offset long, value binary"),
                           spark.createDataFrame(rules, schema))
    assert sorted(tuple(r)[2:] for r in found.collect()) == [
        (0, 7, "Web", 86400001, 1), (0, 9, "Short", 86400000, 0), (1, 7, "Web", 1, 2), (2, 9, "Short", 86400000, 0), (3, 7, "Errors", 0, 0)]
