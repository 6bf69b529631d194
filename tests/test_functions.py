"""Column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    NULL_PART,
    abs_or_zero,
    clamp_non_negative,
    day_name,
    day_of_week,
    first_token,
    is_weekday,
    iso_week,
    key_text,
    month_name,
    month_text,
    parse_date,
    quarter_label,
    split_codes,
    surrogate_key,
    utc_date,
    week_start,
)


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_first_token_keeps_spaces(spark):
    rows = one_col(spark, ["name/other", "Name / Sub", "/x", "plain", None]).select(
        first_token(F.lower("v"), "/")
    ).collect()
    assert [r[0] for r in rows] == ["name", "name ", "", "plain", None]


def test_clamp_and_abs(spark):
    df = spark.createDataFrame([(5, -2.5), (-3, None), (None, 4.0), (0, -0.0)], "q bigint, a double")
    rows = df.select(clamp_non_negative("q"), abs_or_zero("a")).collect()
    assert [tuple(r) for r in rows] == [(5, 2.5), (0, 0.0), (0, 4.0), (0, 0.0)]


def test_parse_date_two_digit_years(spark):
    rows = one_col(spark, ["04-30-22", "12-31-99", "01-01-00", None]).select(parse_date("v")).collect()
    assert [r[0] for r in rows] == [dt.date(2022, 4, 30), dt.date(2099, 12, 31), dt.date(2000, 1, 1), None]


def test_parse_date_strict_and_lenient(spark):
    bad = one_col(spark, ["13-45-22"])
    assert bad.select(parse_date("v", lenient=True)).first()[0] is None
    with pytest.raises(Exception):
        bad.select(parse_date("v")).collect()


def test_calendar_attributes(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 1, 1),), (dt.date(2024, 12, 30),), (dt.date(2023, 1, 1),), (dt.date(2022, 5, 1),), (None,)],
        "d date",
    )
    rows = df.select(
        iso_week("d"), day_of_week("d"), day_name("d"), month_name("d"), is_weekday("d"), quarter_label("d")
    ).collect()
    assert tuple(rows[0]) == (52, 6, "Saturday", "January", False, "Q1")
    assert rows[1][0] == 1
    assert rows[2][0] == 52
    assert tuple(rows[3])[1:5] == (0, "Sunday", "May", False)
    assert tuple(rows[4]) == (None, None, None, None, True, "Q4")


def test_week_start_and_month(spark):
    df = spark.createDataFrame([(dt.date(2024, 6, 2),), (dt.date(2024, 6, 3),), (dt.date(2024, 6, 9),)], "d date")
    rows = df.select(week_start("d"), month_text("d")).collect()
    assert [r[0] for r in rows] == [dt.date(2024, 5, 27), dt.date(2024, 6, 3), dt.date(2024, 6, 3)]
    assert rows[0][1] == "2024-06"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 4, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 4, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 4, 30), "A-1", "SET389-S", "morvani", "velkora", 400081, "pending", None, False)],
        "d date, o string, s string, c string, st string, p bigint, os string, cs string, x boolean",
    )
    row = df.select(
        surrogate_key("d"), surrogate_key("o", "s"), surrogate_key("c", "st", "p"), surrogate_key("os", "cs", "x")
    ).first()
    assert row[0] == md5("2022-04-30") == "5f3e592d2eb0a72b4b86a7b3735461b1"
    assert row[1] == md5("A-1-SET389-S")
    assert row[2] == md5("morvani-velkora-400081")
    assert row[3] == md5(f"pending-{NULL_PART}-false")


def test_key_text_collides_on_separator(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c")], "x string, y string")
    texts = {r[0] for r in df.select(key_text("x", "y")).collect()}
    assert texts == {"a-b-c"}


def test_split_codes(spark):
    df = one_col(spark, ["P1, P2 ,P1,,  ", "Big Code X,P2", None, ""])
    rows = [r[0] for r in df.select(split_codes("v")).collect()]
    assert rows == [["P1", "P2"], ["Big Code X", "P2"], [], []]
