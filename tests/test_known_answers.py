"""Reports, statistics and the profit model on small frames with answers worked out by hand."""

import hashlib
import math

import pytest
from pyspark.sql import functions as F
from orderstar.operators import reports as R
from orderstar.operators import stats as S
from orderstar.plans.incremental import additions_report
from orderstar.sources.csv_files import read_delimited, write_many


def test_several_tables_are_written_under_their_names(spark, tmp_path):
    frames = {n: spark.createDataFrame([(n, None), ("", "x")], "city string, region string")
              for n in ("one", "two")}
    paths = write_many(frames, str(tmp_path))
    assert [p.rsplit("/", 1)[-1] for p in paths] == ["one.csv", "two.csv"]
    for (name, frame), path in zip(frames.items(), paths):
        back = read_delimited(spark, path, frame.schema, sep=",")
        assert sorted(map(str, back.collect())) == sorted(map(str, frame.collect())), name


def test_returns_repeat_a_line_and_a_missing_manager_drops_it(spark):
    staged = spark.createDataFrame([(1, 10, "East", 5.0, 1.0), (2, 11, "East", 6.0, 2.0),
                                    (3, 10, "North", 7.0, 3.0), (4, None, "East", 8.0, 4.0)],
                                   "row_id long, order_id long, region string, sales double, profit double")
    returns = spark.createDataFrame([(10, "Returned"), (10, "Returned"), (None, "Returned")],
                                    "order_id long, status string")
    managers = spark.createDataFrame([("East", "M. One")], "region string, manager string")
    got = sorted((r.row_id, r.status, r.manager)
                 for r in R.orders_with_returns_managers(staged, returns, managers).collect())
    assert got == [(1, "Returned", "M. One"), (1, "Returned", "M. One"), (2, None, "M. One"),
                   (4, None, "M. One")]


def test_preview_takes_the_smallest_row_ids(spark):
    star = spark.range(9, 0, -1).select(F.col("id").alias("row_id"), *[
        F.lit("x").alias(c) for c in ["customer_name", "product_name", "product_category", "city",
                                      "state_or_province", "order_date", "manager_name", "sales",
                                      "profit", "is_returned"]])
    assert [r.row_id for r in R.star_preview(star).collect()] == [1, 2, 3, 4, 5]


def test_correlation_extremes_are_signed_and_break_ties_by_name(spark):
    pairs = spark.createDataFrame(
        [("a", "b", 0.5), ("a", "c", 0.5), ("a", "d", -0.9), ("b", "c", None), ("b", "d", 0.1)],
        "column_1 string, column_2 string, correlation double")
    got = [(r.extreme, r.column_1 + r.column_2) for r in S.correlation_extremes(pairs, 2).collect()]
    assert got == [("highest", "ab"), ("highest", "ac"), ("lowest", "ad"), ("lowest", "bd")]


def test_error_bands_are_one_sample_deviation_wide(spark):
    rows = spark.createDataFrame([("r", 1.0), ("r", 3.0), ("s", 4.0)], "region string, sales double")
    got = {r.region: r for r in S.mean_error_bands(rows).collect()}
    assert got["r"].mean_sales == 2.0 and got["r"].band_low == pytest.approx(2 - math.sqrt(2))
    assert got["r"].band_high == pytest.approx(2 + math.sqrt(2))
    assert got["s"].band_low is None and got["s"].band_high is None


def test_the_cohort_holds_original_first_half_lines_only(spark):
    rows = [(1, 1), (2, 6), (3, 7), (26389, 3), (26390, 3)]
    lines = spark.createDataFrame(rows, "row_id long, month_number int").withColumn(
        "region", F.lit("East")).withColumn("sales", F.col("row_id").cast("decimal(10,2)"))
    cohort = S.cohort_lines(lines)
    assert sorted(r.row_id for r in cohort.collect()) == [1, 2, 26389]
    result = S.regional_sales_tests(cohort).first()
    assert (result.lines, result.sample_n, float(result.median_sales)) == (3, 3, 2.0)


def test_refresh_report_names_each_added_row(spark):
    place = ["Land", "East", "State", "City", "01234"]
    rows = {"dim_customers": ([(7, "Ann")], "customer_id long, customer_name string"),
            "dim_product": ([("Pen", 0.4), ("Ink", None)], "product_name string, product_base_margin double"),
            "dim_geography": ([tuple(place)], "country string, region string, state_or_province string, "
                                              "city string, postal_code string"),
            "dim_calendar": ([(20160701,)], "date_id int")}
    got = additions_report({t: spark.createDataFrame(*r) for t, r in rows.items()}).collect()
    assert {tuple(r) for r in got} == {
        ("customer", "7", "Ann"), ("product", "Pen", "0.40"), ("product", "Ink", None),
        ("geography", "|".join(place), None), ("calendar", "20160701", None)}
