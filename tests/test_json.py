"""JSON payload checks and event times."""

from pyspark.sql import functions as F

from loglake.functions.jsonfn import is_json_object, json_event_time

NOW = 1710374400000


def _times(spark, rows, field, fmt):
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    parts = json_event_time(F.col("t"), field, fmt, NOW)
    return [(r.event_ms, r.used_now, r.time_error) for r in df.select(
        parts.event_ms.alias("event_ms"), parts.used_now.alias("used_now"),
        parts.time_error.alias("time_error")).collect()]


def test_millisecond_and_second_vectors(spark):
    assert _times(spark, ['{"sent": 1709550001007, "pages": 3}'], "sent",
                  "unix_milliseconds") == [(1709550001007, False, False)]
    assert _times(spark, ['{"sent": 1709550001, "pages": 3}'], "sent",
                  "unix_seconds") == [(1709550001000, False, False)]


def test_unix_fallbacks_and_errors(spark):
    rows = ['{"a": 1}', '{"timestamp": 0}', '{"timestamp": "1709426847419"}', '{"timestamp": null}',
            '{"timestamp": "n/a"}', '{"timestamp": 1.5}', '{"x": {"timestamp": 5}}']
    assert _times(spark, rows, "timestamp", "unix") == [
        (NOW, True, False), (NOW, True, False), (1709426847419, False, False), (None, False, True),
        (None, False, True), (None, False, True), (NOW, True, False)]


def test_date_pattern(spark):
    rows = ['{"request_time": "[05/Mar/2024:13:45:12 -0800]"}', '{"request_time": "[32/Mar/2024:13:45:12 -0800]"}',
            '{"request_time": null}', '{"request_time": 12}']
    out = _times(spark, rows, "request_time", "[dd/MMM/yyyy:HH:mm:ss Z]")
    assert out[0] == (1709675112000, False, False)
    assert out[1] == (NOW, True, False)
    assert out[2] == (None, False, True)
    assert out[3] == (NOW, True, False)


def test_json_object_check(spark):
    rows = [('{"a": 1}', True), ('  {"a": 1}\n', True), ('[1]', False), ('null', False), ('"s"', False),
            ('12', False), ('{"a": 1', False), ('{"a": 1} tail', False), ('', False), (None, False),
            ('{"q": "São Paulo \U0001F642"}', True)]
    df = spark.createDataFrame(rows, "t string, want boolean")
    for r in df.select(is_json_object(F.col("t")).alias("got"), "want").collect():
        assert r.got == r.want


def test_text_around_an_object_is_refused(spark):
    bad = ['{"a":1}{"b":2}', '{"a":1} x}', "{'a':1}", '{"a":1},{"b":2}', '{"a":1},"b":{}', '{"a":1}}', "[]", "", "null"]
    good = ['{"a":1}', ' {"a":{"b":[1,{}]}}\n', "{}", '{"a":"}{"}']
    df = spark.createDataFrame([(t, t in good) for t in bad + good], "t string, want boolean")
    assert df.where(is_json_object(F.col("t")) != F.col("want")).collect() == []


def test_integer_with_a_line_break_is_refused(spark):
    from loglake.functions.textfn import INTEGER_ANY, integer_or_null

    df = spark.createDataFrame([("123\n",), ("-12",), ("1 ",)], "t string")
    for pattern in (INTEGER_ANY, r"^-?[0-9]{1,18}\z"):
        assert [r[0] for r in df.select(integer_or_null(F.col("t"), pattern)).collect()] == [None, -12, None]
