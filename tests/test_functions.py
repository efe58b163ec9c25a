import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_date, sunday_week, year_week_label
from orderstar.functions.numeric import exact_mean_half_up, round2_half_even
from orderstar.functions.swilk import chi2_sf, shapiro_wilk
from orderstar.functions.text import pad_postal, trim_ws


def test_trim_removes_unicode_white_space_and_is_idempotent(spark):
    df = spark.createDataFrame([(" \t a b \n ",), ("   ",), (None,)], "v string")
    once = df.select(trim_ws("v").alias("v"))
    twice = once.select(trim_ws("v").alias("v"))
    assert [r.v for r in once.collect()] == ["a b", "", None]
    assert once.collect() == twice.collect()


def test_pad_postal_never_shortens(spark):
    df = spark.createDataFrame([("7203",), ("123456",), (None,), ("",), (" 501 ",)], "v string")
    got = [r.v for r in df.select(pad_postal("v").alias("v")).collect()]
    assert got == ["07203", "123456", None, "00000", "00501"]


def test_round_scales_the_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (0.545,), (1.015,), (2.675,), (None,)], "x double")
    got = [r.x for r in df.select(round2_half_even("x").alias("x")).collect()]
    assert got == [0.12, 0.55, 1.01, 2.68, None]


def test_parse_date_formats_and_failure(spark):
    df = spark.createDataFrame([("2015-07-01",), ("1/7/2015",), (" 12/31/2016 ",), ("",), (None,)],
                               "d string")
    got = [r.d for r in df.select(parse_date("d").alias("d")).collect()]
    assert got == [dt.date(2015, 7, 1), dt.date(2015, 1, 7), dt.date(2016, 12, 31), None, None]
    bad = spark.createDataFrame([("x",)], "d string")
    with pytest.raises(Exception, match="unparseable date in column d"):
        bad.select(parse_date("d")).collect()


def test_sunday_weeks(spark):
    days = ["2015-01-01", "2015-01-03", "2015-01-04", "2015-12-31", "2017-01-01", "2017-12-31"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    assert [r.w for r in df.select(sunday_week("d").alias("w")).collect()] == [0, 0, 1, 52, 1, 53]
    label = spark.range(1).select(year_week_label(F.lit(2015), F.lit(3)).alias("l")).first().l
    assert label == "2015-W03"


def test_exact_mean_rounds_half_up(spark):
    df = spark.createDataFrame([("a", 0.01), ("a", 0.02), ("b", 0.40), ("b", 0.60), ("c", None)],
                               "g string, x double")
    got = {r.g: r.m for r in df.groupBy("g").agg(exact_mean_half_up("x").alias("m")).collect()}
    assert str(got["a"]) == "0.02" and str(got["b"]) == "0.50" and got["c"] is None


def test_shapiro_wilk_known_sample():
    w, p = shapiro_wilk([148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236])
    assert w == pytest.approx(0.7888, abs=5e-4)
    assert p == pytest.approx(0.0067, abs=5e-4)
    assert shapiro_wilk([1, 2]) == (None, None)
    assert shapiro_wilk([3, 3, 3, 3]) == (None, None)


def test_chi_square_tail():
    assert chi2_sf(6.330435, 2) == pytest.approx(0.042205, abs=1e-6)
    assert chi2_sf(0.0, 3) == 1.0
