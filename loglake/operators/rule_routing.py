"""Routing of tab-separated messages by rules that are rows of a table.

A rule applies to one topic. It may ask for values of one field and for the state of another.
Rules stand in sets: of each set the first rule that holds is chosen, and a choice in set 0 makes
all other sets void. A topic's rules travel to its messages as one array, so a message is matched
where it is read, and a new rule or topic is just a new row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from loglake.functions.textfn import integer_or_null, once, split_tabs, utf8_text
from loglake.settings import MS_PER_DAY, SNAPSHOT_NOW_MS

RULE_COLUMNS = ["rule_id", "rule_set", "match_field", "match_values", "check_field", "check_kind", "table_name",
                "time_field", "time_grain", "user_field"]
ALWAYS_FIRST = 0
REJECTED = "Errors"


def _holds(rule: Column, fields: Column) -> Column:
    """Whether a message's fields meet both conditions of a rule; a condition left out is met."""
    checked = F.get(fields, rule.check_field)
    state = (F.when(rule.check_kind == "missing", checked.isNull())
             .when(rule.check_kind == "empty", checked == "")
             .when(rule.check_kind == "filled", checked != "")
             .when(rule.check_kind == "not_integer", integer_or_null(checked).isNull()))
    matched = rule.match_values.isNull() | F.array_contains(rule.match_values, F.get(fields, rule.match_field))
    return F.coalesce(matched, F.lit(False)) & F.coalesce(rule.check_kind.isNull() | state, F.lit(False))


def _chosen(matching: Column) -> Column:
    """The first rule of each set, or only that of set 0 if it has one."""
    first = F.filter(matching, lambda r: ~F.exists(matching, lambda q: (q.rule_set == r.rule_set) & (q.rule_id < r.rule_id)))
    return F.filter(first, lambda r: (r.rule_set == ALWAYS_FIRST) | ~F.exists(matching, lambda q: q.rule_set == ALWAYS_FIRST))


def _utc_day(ms: Column) -> Column:
    return ms - F.pmod(ms, F.lit(MS_PER_DAY))


def _routes(chosen: Column, fields: Column, buckets: int, now_ms: int) -> Column:
    """A route per chosen rule, or one to the rejected messages if a time or user is not an integer."""
    def time(r: Column) -> Column:
        return integer_or_null(F.get(fields, r.time_field))

    def user(r: Column) -> Column:
        return integer_or_null(F.get(fields, r.user_field))

    def route(rule_id: Column, table: Column, ms: Column, bucket: Column) -> Column:
        return F.struct(rule_id.alias("rule_id"), table.alias("table_name"), ms.cast("long").alias("route_ms"),
                        bucket.cast("int").alias("bucket"))

    unfit = F.exists(chosen, lambda r: time(r).isNull() | (r.user_field.isNotNull() & user(r).isNull()))
    first = F.slice(chosen, 1, 1)
    return F.when(unfit, F.transform(first, lambda r: route(
        r.rule_id, F.lit(REJECTED), _utc_day(F.coalesce(time(r), F.lit(now_ms))), F.lit(0)))).otherwise(
        F.transform(chosen, lambda r: route(
            r.rule_id, r.table_name, F.when(r.time_grain == "daily", _utc_day(time(r))).otherwise(time(r)),
            F.coalesce(F.abs(user(r)) % buckets, F.lit(0)))))


def route_by_rules(messages: DataFrame, rules: DataFrame, buckets: int = 64, now_ms: int = SNAPSHOT_NOW_MS) -> DataFrame:
    """Routes of tab-separated messages: ``rule_id``, ``table_name``, ``route_ms`` and ``bucket``.

    ``messages`` has topic, partition_id, log_offset and value (not null); topics without rules
    give no rows. Fields lose surrounding spaces. A message that meets no rule gives no row.
    """
    by_topic = rules.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct(*RULE_COLUMNS))).alias("rules"))
    fields = F.transform(split_tabs(utf8_text(F.col("value"))), lambda f: F.trim(f))
    routes = once(fields, lambda f: once(F.filter("rules", lambda r: _holds(r, f)), lambda matching: once(
        _chosen(matching), lambda chosen: _routes(chosen, f, buckets, now_ms))))
    return messages.join(by_topic, "topic").select("topic", "partition_id", "log_offset", F.inline(routes))
