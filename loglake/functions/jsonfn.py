"""JSON payload checks and event-time extraction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglake.functions.textfn import INTEGER_ANY
from loglake.functions.timefn import spark_datetime_pattern

# Formats that read the time field as an integer; the factor turns it into milliseconds.
UNIX_FORMATS = {"unix": 1, "unix_milliseconds": 1, "unix_seconds": 1000}

# Default time field and pattern of a JSON topic without settings.
DEFAULT_TIME_FIELD = "timestamp"
DEFAULT_TIME_FORMAT = "[dd/MMM/yyyy:HH:mm:ss Z]"


def is_json_object(text: Column) -> Column:
    """True when the text is exactly one JSON object, white space around it allowed."""
    return is_object_with_keys(text, F.json_object_keys(text))


def is_object_with_keys(text: Column, keys: Column) -> Column:
    """``is_json_object`` given ``keys = json_object_keys(text)`` computed once.

    The keys are null for arrays, scalars and text that does not parse, but a parser stops at
    the end of the first value. So the text must also be the only element of an array, which
    rules out a second value, and the only value of an object, which rules out stray braces.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})
    inside = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.coalesce(keys.isNotNull() & (F.size(alone) == 1) & F.get(alone, F.lit(0)).isNotNull() & (F.size(inside) == 1),
                      F.lit(False))


def _path(field: str) -> str:
    return f"$.{field}" if field.replace("_", "").isalnum() else f"$['{field}']"


def time_field_text(text: Column, field: str | None) -> Column:
    """The raw text of a top-level field (strings unquoted), null when missing or JSON null."""
    return F.get_json_object(text, _path(field or DEFAULT_TIME_FIELD))


def has_top_level_field(text: Column, field: str) -> Column:
    """True when the object has the key at top level (even if its value is JSON null)."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), F.lit(field)), F.lit(False))


def json_integer_field(text: Column, field: str) -> Column:
    """The top-level field when it is a JSON integer token that fits a long, else null.

    Digit strings, decimals and overflowing numbers give null.
    """
    return F.from_json(text, f"`{field}` bigint").getField(field)


@dataclass(frozen=True)
class TimeParts:
    """Event time of a JSON record: ``event_ms`` is null exactly when ``time_error`` is true."""

    event_ms: Column
    used_now: Column
    time_error: Column


def json_event_time(text: Column, field: str | None, fmt: str | None, now_ms: int,
                    keys: Column | None = None, raw: Column | None = None) -> TimeParts:
    """Event time from a top-level field read with a format, falling back to ``now_ms``.

    Unix formats read an integer or a digit string (seconds are scaled to
    milliseconds); other formats are date patterns that parse a string.  A missing
    field, the value 0 or a string that does not fit the pattern falls back to now.
    A JSON null, or a non-integer under a unix format, is an error.
    """
    field = field or DEFAULT_TIME_FIELD
    fmt = fmt or DEFAULT_TIME_FORMAT
    if keys is None:
        present = has_top_level_field(text, field)
    else:
        present = F.coalesce(F.array_contains(keys, F.lit(field)), F.lit(False))
    if raw is None:
        raw = time_field_text(text, field)
    now = F.lit(now_ms).cast("long")
    if fmt in UNIX_FORMATS:
        number = F.when(raw.rlike(INTEGER_ANY), raw.try_cast("long"))
        scaled = F.try_multiply(number, F.lit(UNIX_FORMATS[fmt]).cast("long"))
        error = present & scaled.isNull()
        fallback = ~present | (number == 0)
        value = scaled
    else:
        parsed = F.unix_millis(F.try_to_timestamp(raw, F.lit(spark_datetime_pattern(fmt))))
        error = present & raw.isNull()
        fallback = ~present | parsed.isNull() | (parsed == 0)
        value = parsed
    used_now = ~error & fallback
    event_ms = F.when(error, F.lit(None).cast("long")).when(fallback, now).otherwise(value)
    return TimeParts(event_ms=event_ms, used_now=used_now, time_error=error)


def positive_integer_time(text: Column, field: str = DEFAULT_TIME_FIELD, scale: int = 1) -> Column:
    """Milliseconds from a JSON-integer time field above 0 (scaled), else null."""
    v = json_integer_field(text, field)
    return F.when(v > 0, F.try_multiply(v, F.lit(scale).cast("long")))


def _lookup(topic: Column, values: dict[str, object], default=None) -> Column:
    """A per-topic literal (a small CASE over the topic column)."""
    expr = None
    for t, v in sorted(values.items()):
        expr = F.when(topic == t, F.lit(v)) if expr is None else expr.when(topic == t, F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def json_event_time_by_topic(text: Column, keys: Column, topic: Column, configs: dict[str, tuple[str, str]],
                             now_ms: int) -> TimeParts:
    """``json_event_time`` for many topics at once; ``configs`` maps topic -> (field, format).

    The expression stays the same size however many topics there are: the raw
    field text is extracted once per distinct field name, and each topic only
    contributes literals (its field name, its unix scale, its date pattern).
    """
    norm = {t: (f or DEFAULT_TIME_FIELD, fmt or DEFAULT_TIME_FORMAT) for t, (f, fmt) in configs.items()}
    by_field: dict[str, list[str]] = {}
    for t, (f, _) in norm.items():
        by_field.setdefault(f, []).append(t)
    raw = None
    for f, ts in sorted(by_field.items()):
        branch = F.get_json_object(text, _path(f))
        raw = F.when(topic.isin(ts), branch) if raw is None else raw.when(topic.isin(ts), branch)
    raw = raw if raw is not None else F.lit(None).cast("string")
    field_name = _lookup(topic, {t: f for t, (f, _) in norm.items()})
    present = F.coalesce(F.array_contains(keys, field_name), F.lit(False))
    unix_topics = [t for t, (_, fmt) in norm.items() if fmt in UNIX_FORMATS]
    is_unix = topic.isin(unix_topics) if unix_topics else F.lit(False)
    scale = _lookup(topic, {t: UNIX_FORMATS[fmt] for t, (_, fmt) in norm.items() if fmt in UNIX_FORMATS}, 1)
    number = F.when(raw.rlike(INTEGER_ANY), raw.try_cast("long"))
    scaled = F.try_multiply(number, scale.cast("long"))
    by_pattern: dict[str, list[str]] = {}
    for t, (_, fmt) in norm.items():
        if fmt not in UNIX_FORMATS:
            by_pattern.setdefault(fmt, []).append(t)
    parsed = None
    for fmt, ts in sorted(by_pattern.items()):
        branch = F.unix_millis(F.try_to_timestamp(raw, F.lit(spark_datetime_pattern(fmt))))
        parsed = F.when(topic.isin(ts), branch) if parsed is None else parsed.when(topic.isin(ts), branch)
    parsed = parsed if parsed is not None else F.lit(None).cast("long")
    error = present & F.when(is_unix, scaled.isNull()).otherwise(raw.isNull())
    fallback = ~present | F.when(is_unix, number == 0).otherwise(parsed.isNull() | (parsed == 0))
    value = F.when(is_unix, scaled).otherwise(parsed)
    now = F.lit(now_ms).cast("long")
    event_ms = F.when(error, F.lit(None).cast("long")).when(fallback, now).otherwise(value)
    return TimeParts(event_ms=event_ms, used_now=~error & fallback, time_error=error)
