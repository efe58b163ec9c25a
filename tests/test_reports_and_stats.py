import math

import pytest
from pyspark.sql import functions as F

from orderstar.operators import reports as R
from orderstar.operators import stats as S
from orderstar.operators import timeseries as TS
from orderstar.operators.keys import global_positions


def test_rank_ties_share_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 5.0)],
                               "product_sub_category string, sales double")
    got = {r.product_sub_category: r.sales_rank for r in R.rank_subcategories(df).collect()}
    assert got == {"a": 1, "b": 1, "c": 3}


def test_cumulative_grid_carries_idle_categories(spark):
    daily = spark.createDataFrame([("2015-01-01", "A", 5), ("2015-01-03", "B", 7)],
                                  "d string, state_or_province string, s int").select(
        F.to_date("d").alias("order_date"), "state_or_province",
        F.col("s").cast("decimal(20,2)").alias("sales"))
    got = {(str(r.order_date), r.state_or_province): float(r.cumulative_sales)
           for r in TS.cumulative_state_sales(daily).collect()}
    assert got == {("2015-01-01", "A"): 5.0, ("2015-01-01", "B"): 0.0,
                   ("2015-01-03", "A"): 5.0, ("2015-01-03", "B"): 7.0}


def test_correlation_pairs_use_complete_rows_and_null_constants(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, None, 3.0), (3.0, 5.0, 3.0), (4.0, 4.0, 3.0)],
                               "a double, b double, k double")
    got = {(r.column_1, r.column_2): r.correlation
           for r in S.correlation_pairs(df, ["a", "b", "k"]).collect()}
    assert got[("a", "b")] == pytest.approx(0.7857, abs=1e-4)
    assert got[("a", "k")] is None and got[("b", "k")] is None


def test_kruskal_wallis_known_answer(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 2.0), ("B", 2.0), ("B", 3.0), ("B", 4.0),
            ("C", 4.0), ("C", 5.0), ("C", 6.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = S.kruskal_wallis(df, "g", "v", buckets=3).first()
    assert r.h == pytest.approx(6.330435, abs=1e-6)
    assert r.p_value == pytest.approx(0.042205, abs=1e-6)
    assert r.df == 2 and r.significant is True


def test_kruskal_wallis_all_equal_gives_null(spark):
    df = spark.createDataFrame([("A", 1.0), ("B", 1.0)], "g string, v double")
    r = S.kruskal_wallis(df, "g", "v").first()
    assert r.h is None and r.p_value is None


def test_histogram_bins_and_degenerate_range(spark):
    # ln(1 + sales) is binned, so feed sales whose logs are 0, 1, 2, 3 and 1, 1
    vals = [("r", math.e ** k - 1) for k in (0, 1, 2, 3)] + [("s", math.e - 1)] * 2
    df = spark.createDataFrame(vals, "region string, sales double")
    got = S.histogram_by_group(df, "region", "sales", bins=3).orderBy("region", "bin").collect()
    assert [r.lines for r in got if r.region == "r"] == [1, 1, 2]
    s = [r for r in got if r.region == "s"]
    assert [r.lines for r in s] == [0, 2, 0]
    assert s[0].bin_low == pytest.approx(0.5) and s[-1].bin_high == pytest.approx(1.5)


def test_box_summary(spark):
    df = spark.createDataFrame([("r", float(v)) for v in list(range(1, 9)) + [100]],
                               "region string, sales double")
    r = S.box_summary_by_group(df).first()
    assert (r.q1, r.median, r.q3) == (3.0, 5.0, 7.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 8.0, 1)


def test_normality_runs_per_group(spark):
    vals = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    df = spark.createDataFrame([("r", float(v)) for v in vals] + [("tiny", 1.0)],
                               "region string, x double")
    got = {r.region: r for r in S.normality_by_group(df, "region").collect()}
    assert got["r"].w == pytest.approx(0.7888, abs=5e-4) and got["r"].is_normal is False
    assert got["tiny"].w is None and got["tiny"].n == 1


def test_sample_per_group_is_bounded_and_repeatable(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"),
                                  F.when(F.col("id") < 900, "hot").otherwise("cold").alias("region"))
    a = S.sample_per_group(df, "region", "row_id", n=50)
    counts = {r.region: r["count"] for r in a.groupBy("region").count().collect()}
    assert counts == {"hot": 50, "cold": 50}
    b = S.sample_per_group(df.repartition(7), "region", "row_id", n=50)
    assert sorted(r.row_id for r in a.collect()) == sorted(r.row_id for r in b.collect())


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("k"))
    pos = global_positions(df, ["k"], "p")
    rows = pos.collect()
    assert sorted(r.p for r in rows) == list(range(1, 5001))
    assert all(r.p == r.k + 1 for r in rows)


def test_exact_quantiles_match_percentile(spark):
    from orderstar.operators.quantiles import exact_quantiles
    rows = [(g, float((i * 37) % 301)) for i, g in enumerate("abc" * 3000)]
    rows += [("single", 5.0), ("pair", 1.0), ("pair", 2.0), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.25, 0.5, 0.75, 0.0, 1.0, 0.37]
    want = {r.g: (r.n, list(r.q)) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", probs).alias("q")).collect()}
    got = {r.g: (r.n, [r[f"q{j}"] for j in range(len(probs))])
           for r in exact_quantiles(df, "v", probs, "g", buckets=5).collect()}
    assert got == want


def test_monthly_averages_take_large_lines_above_the_mean(spark):
    from orderstar.operators.reports import large_lines, monthly_large_line_averages
    rows = [(11, 100.0, 10.0, 0.5, 1, "January"), (12, 80.0, 20.0, 0.7, 1, "January"),
            (10, 90.0, 99.0, 0.9, 1, "January"), (20, 5.0, 99.0, 0.9, 2, "February")]
    frame = spark.createDataFrame(rows, "quantity int, sales double, profit double, "
                                  "product_base_margin double, month_number int, month_name string")
    got = monthly_large_line_averages(large_lines(frame)).collect()
    assert [(r.month_number, round(r.avg_product_base_margin, 6), r.avg_profit, r.avg_sales)
            for r in got] == [(1, 0.6, 15.0, 90.0)]
