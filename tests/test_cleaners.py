"""Edge cases of the column cleaners, in strict and lenient modes."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql.types import DoubleType, LongType

from turfline.functions import cleaners as c
from turfline.plans.clean import number_rule


def values(spark, *items, type_name="string"):
    return spark.createDataFrame([(v,) for v in items], f"v {type_name}")


def one(df, expr):
    return [r[0] for r in df.select(expr.alias("x")).collect()]


def test_sentinel_and_numbers(spark):
    df = values(spark, "--", "-2", " 12 ", None)
    assert one(df, number_rule("v", LongType())) == [0, -2, 12, None]
    assert one(df, number_rule("v", LongType(), null_is_zero=True)) == [0, -2, 12, 0]
    assert one(df, number_rule("v", LongType(), missing=None)) == [None, -2, 12, None]


@pytest.mark.parametrize("bad", ["", "1.0", "abc"])
def test_malformed_numbers_fail_unless_lenient(spark, bad):
    df = values(spark, bad)
    with pytest.raises(Exception):
        df.select(number_rule("v", LongType())).collect()
    assert one(df, number_rule("v", LongType(), strict=False)) == [None]


def test_doubles_markers_and_commas(spark):
    df = values(spark, "--", "2.5", None)
    assert one(df, number_rule("v", DoubleType(), null_is_zero=True)) == [0.0, 2.5, 0.0]
    df = values(spark, "80T", "4,123", "--")
    assert one(df, number_rule("v", LongType(), strip_t=True, strip_commas=True)) == [80, 4123, 0]


def test_experience(spark):
    df = values(spark, "1st season", "3 Seasons", "12th season", "Rookie", None, "st x")
    assert one(df, c.normalize_experience("v")) == [
        "1 Season(s)", "3 Season(s)", "1 Season(s)", "R Season(s)", None, "  Season(s)"]
    assert one(df, c.normalize_experience("v", full_number=True))[:3] == [
        "1 Season(s)", "3 Season(s)", "12 Season(s)"]


def test_year_range(spark):
    df = values(spark, "1998 - 2005", None)
    start, end = c.split_year_range("v")
    assert df.select(start, end).collect() == [(1998, 2005), (None, None)]
    for bad in ("1998", "1998-2005"):
        start, end = c.split_year_range("v")
        with pytest.raises(Exception):
            values(spark, bad).select(start, end).collect()
        start, end = c.split_year_range("v", strict=False)
        assert values(spark, bad).select(start, end).collect()[0][1] is None


def test_us_dates(spark):
    df = values(spark, "1/5/1980", "1/5/80", "1//1980", "6//1961", None)
    assert one(df, c.parse_us_date("v")) == [dt.date(1980, 1, 5), None, None, None, None]
    with pytest.raises(Exception):
        values(spark, "1980").select(c.parse_us_date("v")).collect()
    assert one(values(spark, "1980"), c.parse_us_date("v", strict=False)) == [None]


def test_game_dates(spark):
    df = spark.createDataFrame([(2012, "12/23"), (2015, "01/03"), (None, "01/03"),
                                (2015, None)], "y bigint, d string")
    assert one(df, c.compose_date("y", "d")) == [
        dt.date(2012, 12, 23), dt.date(2015, 1, 3), None, None]
    assert one(df, c.compose_date("y", "d", rollover_months=2))[:2] == [
        dt.date(2012, 12, 23), dt.date(2016, 1, 3)]
    bad = spark.createDataFrame([(2015, "02/29")], "y bigint, d string")
    with pytest.raises(Exception):
        bad.select(c.compose_date("y", "d")).collect()


def test_locations(spark):
    df = values(spark, "Austin, TX", "A, B, C", None)
    city, state = c.split_location("v")
    assert df.select(city, state).collect() == [("Austin", " TX"), ("A", " B"), (None, None)]
    city, state = c.split_location("v", trim=True)
    assert df.select(city, state).collect()[0] == ("Austin", "TX")
    city, state = c.split_location("v")
    with pytest.raises(Exception):
        values(spark, "London").select(city, state).collect()


def test_standardize_and_round(spark):
    df = values(spark, "9/2/1966", "1966-09-02", None)
    assert one(df, c.standardize_date("v")) == [dt.date(1966, 9, 2), None, None]
    nums = spark.createDataFrame([(2.345,), (2.3449,), (1.0,)], "x double")
    assert nums.agg(c.rounded_avg("x")).collect()[0][0] == round((2.345 + 2.3449 + 1.0) / 3, 2)
    halves = spark.createDataFrame([(0.125,), (0.125,)], "x double")
    assert halves.agg(c.rounded_avg("x")).collect()[0][0] == 0.13
    negative = spark.createDataFrame([(-0.125,)], "x double")
    assert negative.agg(c.rounded_avg("x")).collect()[0][0] == -0.13
