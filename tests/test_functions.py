"""Column functions: timestamps, calendar fields in any session zone, lines, money, prefixes."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwright.functions.calendar import (
    month_bounds, parse_feed_timestamp, parse_text_timestamp, utc_date, utc_month, utc_text, zone_month,
)
from cartwright.functions.lines import join_fields, split_fields
from cartwright.functions.money import money_sum, money_text
from cartwright.functions.text import prefix
from tests.rows import utc


def test_feed_timestamp_layouts(spark):
    texts = ["2014-03-01 00:00:00.0", "2014-03-01 05:06:07", "2014-03-01T05:06:07Z", "1393632000000",
             "2014-03-01 00:00:00.123456", "", None, "0000-00-00 00:00:00", "2014-02-30 00:00:00",
             "garbage", "2014-03-01T05:06:07", " 2014-03-01 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_micros(parse_feed_timestamp("t"))).collect()]
    expected = [utc("2014-03-01 00:00:00"), utc("2014-03-01 05:06:07"), utc("2014-03-01 05:06:07"),
                utc("2014-03-01 00:00:00"), utc("2014-03-01 00:00:00.123456"), None, None, None, None,
                None, None, None]
    assert got == [None if e is None else int(e.timestamp() * 1_000_000) for e in expected]


def test_text_timestamp_ignores_epoch_digits(spark):
    df = spark.createDataFrame([("1393632000000",), ("2014-03-01 00:00:00.0",)], "t string")
    assert [r[0] is None for r in df.select(parse_text_timestamp("t")).collect()] == [True, False]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_calendar_fields_do_not_depend_on_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(utc("2014-03-01 00:00:00"),), (utc("2014-03-31 23:59:59"),)], "ts timestamp")
        rows = df.select(utc_date("ts"), utc_month("ts"), utc_text("ts"), zone_month("ts", "America/New_York"),
                         zone_month("ts", "GMT")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [
        (date(2014, 3, 1), "2014-03", "2014-03-01 00:00:00", 2, 3),
        (date(2014, 3, 31), "2014-03", "2014-03-31 23:59:59", 3, 3),
    ]


def test_month_bounds_roll_over_the_year():
    assert month_bounds("2013-12") == (utc("2013-12-01 00:00:00"), utc("2014-01-01 00:00:00"))


def test_lines_keep_null_slots_and_split_back(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, "b", None)], "x int, y string, z string")
    lines = df.select(join_fields("|", ["x", "y", "z"], "").alias("value"))
    assert [r[0] for r in lines.collect()] == ["1||a", "|b|"]
    back = lines.select(*split_fields("value", "|", 3)).collect()
    assert [tuple(r) for r in back] == [("1", None, "a"), (None, "b", None)]


def test_money_is_exact_and_printed_with_two_decimals(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,), (12345678.9,)], "v double")
    total = df.agg(money_sum("v").alias("s")).select("s", money_text("s")).first()
    assert total[0] == Decimal("12345679.20") and total[1] == "12345679.20"
    assert spark.createDataFrame([(900.0,)], "v double").select(money_text("v")).first()[0] == "900.00"


def test_prefix_counts_characters_and_keeps_spaces(spark):
    df = spark.createDataFrame([("Ñúñez",), (" Mary",), ("Al",), (None,)], "s string")
    assert [r[0] for r in df.select(prefix("s", 3)).collect()] == ["Ñúñ", " Ma", "Al", None]
