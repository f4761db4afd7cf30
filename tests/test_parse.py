"""Parsing messages: JSON decoding, the three time formats and the reject reasons."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pingreport.config import ReportConfig
from pingreport.functions.lines import parse_late_line
from pingreport.functions.timestamps import _rolled_ts, epoch_millis_ts, lenient_ts, strict_ts
from pingreport.operators.parse import parse_pings

from helpers import messages_df

LENIENT_CASES = [
    ("2018-01-01 10:11:22", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-1-1 1:2:3", datetime(2018, 1, 1, 1, 2, 3)),
    ("2018-02-30 10:11:22", datetime(2018, 3, 2, 10, 11, 22)),
    ("2018-13-01 25:00:00", datetime(2019, 1, 2, 1, 0, 0)),
    ("2018-01-01 10:11:22.987", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-01-01 10:11:22xyz", datetime(2018, 1, 1, 10, 11, 22)),
    (" 2018-01-01 10:11:22", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-01-01 10:11:22+08:00", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-01-01 10:11:60", datetime(2018, 1, 1, 10, 12, 0)),
    ("2018-00-00 00:00:00", datetime(2017, 11, 30, 0, 0, 0)),
    ("1970-01-01 00:00:00", datetime(1970, 1, 1)),
    ("1969-12-31 23:59:59", datetime(1969, 12, 31, 23, 59, 59)),
    ("2018-01-01 10:11:00000000022", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-01-01 10:11:1234567890", datetime(2018, 1, 1, 10, 11) + timedelta(seconds=1234567890)),
    ("2018-01-0000000001 10:11:22", datetime(2018, 1, 1, 10, 11, 22)),
    ("2018-01-01 00:3000000000:00", datetime(2018, 1, 1) + timedelta(minutes=3000000000)),
    ("2018-01-01T10:11:22", None),
    ("2018-01-01", None),
    ("", None),
    ("1514801482000", None),
    ("9999-999999999-999999999 999999999:999999999:999999999", None),
    (None, None),
]


def _eval(spark, fn, cases):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i INT, dt STRING")
    got = {r["i"]: r["ts"] for r in df.select("i", fn(F.col("dt")).alias("ts")).collect()}
    return [got[i] for i in range(len(cases))]


def test_lenient_time(spark):
    assert _eval(spark, lenient_ts, LENIENT_CASES) == [c[1] for c in LENIENT_CASES]


def test_strict_time_only_exact_layout(spark):
    strict = [
        ("2018-01-01 10:11:22", datetime(2018, 1, 1, 10, 11, 22)),
        ("2018-1-1 1:2:3", None),
        ("2018-02-30 10:11:22", None),
        ("2018-01-01 10:11:60", None),
        ("2018-01-01 24:00:00", None),
        (" 2018-01-01 10:11:22", None),
        ("2018-01-01 10:11:22.5", None),
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
        ("1514801482000", None),
    ]
    assert _eval(spark, strict_ts, strict) == [c[1] for c in strict]


def test_strict_agrees_with_lenient_where_set(spark):
    df = spark.createDataFrame([(c[0],) for c in LENIENT_CASES], "dt STRING")
    rows = df.select(strict_ts(F.col("dt")).alias("s"), lenient_ts(F.col("dt")).alias("l")).collect()
    assert all(r["s"] == r["l"] for r in rows if r["s"] is not None)


def test_epoch_millis_time(spark):
    cases = [
        ("1514801482000", datetime(2018, 1, 1, 10, 11, 22)),
        ("1514801482123", datetime(2018, 1, 1, 10, 11, 22, 123000)),
        ("-1000", datetime(1969, 12, 31, 23, 59, 59)),
        ("0", datetime(1970, 1, 1)),
        ("2018-01-01 10:11:22", None),
        ("12x", None),
        ("99999999999999999999", None),
    ]
    assert _eval(spark, epoch_millis_ts, cases) == [c[1] for c in cases]


# Messages as devices send them; made up for the test.
MESSAGE_CASES = [
    ('{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a"}', None, "1", "a"),
    ('{"dt":"2018-01-01 10:11:22","sim":14829569842,"lonlat":"a","extra":1}', None, "14829569842", "a"),
    ("{'dt':'2018-01-01 10:11:22','sim':'1','lonlat':'a'}", None, "1", "a"),
    ('{dt:"2018-01-01 10:11:22",sim:"1",lonlat:"a"}', None, "1", "a"),
    ('{"dt":"2018-01-01 10:11:22","sim":"1","sim":"2","lonlat":"a"}', None, "2", "a"),
    ('  {"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a\\u002cb"}\n', None, "1", "a,b"),
    ('{"dt":"2018-01-01 10:11:22","sim":" 1","lonlat":"a"}', None, " 1", "a"),
    ('{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a"', "bad_json", None, None),
    ("null", "bad_json", None, None),
    ('[{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a"}]', "bad_json", None, None),
    ('{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a"} {"x":1}', "bad_json", None, None),
    ("", "bad_json", None, None),
    (None, "bad_json", None, None),
    ('{"DT":"2018-01-01 10:11:22","sim":"1","lonlat":"a"}', "missing_time", "1", "a"),
    ('{"dt":null,"sim":"1","lonlat":"a"}', "missing_time", "1", "a"),
    ('{"dt":"2018-01-01T10:11:22","sim":"1","lonlat":"a"}', "bad_time", "1", "a"),
    ('{"dt":"1514801482000","sim":"1","lonlat":"a"}', "bad_time", "1", "a"),
    ('{"dt":"1970-01-01 00:00:00","sim":"1","lonlat":"a"}', "epoch_zero", "1", "a"),
    ('{"dt":"2018-01-01 10:11:22","lonlat":"a"}', "missing_key", None, "a"),
    ('{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":null}', "missing_key", "1", None),
]


def test_messages_and_reasons(spark):
    parsed = parse_pings(messages_df(spark, [c[0] for c in MESSAGE_CASES])).orderBy("seq").collect()
    assert len(parsed) == len(MESSAGE_CASES)
    for row, (value, reason, sim, lonlat) in zip(parsed, MESSAGE_CASES):
        assert (row["reason"], row["sim"], row["lonlat"]) == (reason, sim, lonlat), value


def test_epoch_format_recovers_epoch_text(spark):
    values = ['{"dt":"1514801482000","sim":"1","lonlat":"a"}', '{"dt":"2018-01-01 10:11:22","sim":"1","lonlat":"a"}']
    rows = parse_pings(messages_df(spark, values), ReportConfig(time_format="epoch_millis")).orderBy("seq").collect()
    assert [r["reason"] for r in rows] == [None, "bad_time"]
    assert rows[0]["ts"] == datetime(2018, 1, 1, 10, 11, 22)


def test_parse_plan_has_no_python_and_one_json_parse(spark):
    from pingreport.operators.parse import valid_pings

    df = valid_pings(parse_pings(messages_df(spark, [c[0] for c in MESSAGE_CASES])))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("from_json") == 1


@pytest.mark.parametrize("fmt", ["lenient", "strict", "epoch_millis"])
def test_no_row_dropped(spark, fmt):
    df = messages_df(spark, [c[0] for c in MESSAGE_CASES])
    assert parse_pings(df, ReportConfig(time_format=fmt)).count() == len(MESSAGE_CASES)


@pytest.mark.parametrize("text", ['{"dt": "2018-01-01 10:11:22", "sim": "1", "lonlat": "2"}%s' % rest for rest in ("] junk }", '] [{"x":1}', ', {"x":1}', " {}")])
def test_text_after_the_object_is_rejected(spark, text):
    assert [r.reason for r in parse_pings(spark.createDataFrame([(text,)], "value string")).collect()] == ["bad_json"]


def test_epoch_text_allows_nothing_else_and_late_lines_any_digits(spark):
    assert _eval(spark, epoch_millis_ts, [("1000\n",), ("0000000000000000001000",), ("1000",)]) == [None, None, datetime(1970, 1, 1, 0, 0, 1)]
    assert _eval(spark, lambda v: parse_late_line(F.concat(v, F.lit("\ta\tb")))["ts"], [("0000000000000000001000",)]) == [datetime(1970, 1, 1, 0, 0, 1)]


def test_times_past_the_last_year_are_unreadable(spark):
    text = '{"dt": "9999-13-01 00:00:00", "sim": "1", "lonlat": "2"}'
    assert [r.reason for r in parse_pings(spark.createDataFrame([(text,)], "value string")).collect()] == ["bad_time"]


def test_plain_times_are_read_by_a_cast_as_field_by_field(spark):
    """Texts in the strict layout, some of them no real time: both ways agree, and the long way is a lambda of its own."""
    texts = [f"{y}-{md} {t}" for y in ("0000", "0001", "1582", "1969", "2024", "2026", "9999") for md in ("02-29", "10-10", "12-31", "00-00", "13-40") for t in ("00:00:00", "23:59:59", "24:00:00", "12:60:61", "99:99:99")]
    df = spark.createDataFrame([(t,) for t in texts], "dt string")
    rows = df.select("dt", lenient_ts(F.col("dt")).cast("string").alias("a"), _rolled_ts(F.col("dt")).cast("string").alias("b")).collect()
    assert [r for r in rows if r.a != r.b] == []
    assert "lambda" in df.select(lenient_ts(F.col("dt")))._jdf.queryExecution().toString()
