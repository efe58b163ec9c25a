"""The sales reports on a few order lines, with answers worked out by hand, ties included."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderstar.operators import reports as R
from orderstar.operators import timeseries as TS

# Made-up order lines: row, order, customer, region, state, manager, sub-category, priority, date,
# sales, profit, returned
LINES = [
    (1, 10, "Ann", "East", "Ohio", "M. One", "Chairs", "High", "2013-01-05", 10.00, 4.00, True),
    (2, 10, "Ann", "East", "Ohio", "M. One", "Tables", "High", "2013-01-05", 20.50, -1.00, False),
    (3, 11, "Bob", "East", "Maine", "M. One", "Chairs", "Low", "2013-01-06", 30.50, 2.00, True),
    (4, 12, "Cid", "East", "Maine", "M. One", "Paper", "Low", "2013-01-06", 5.00, 1.00, True),
    (5, 13, "Dot", "East", "Ohio", "M. One", "Paper", None, "2013-01-13", 5.00, 0.50, None),
    (6, 14, "Ann", "West", "Utah", "M. Two", "Tables", "High", "2013-01-13", 50.00, 6.50, True),
    (7, None, "Eve", "West", "Utah", "M. Two", "Paper", "Low", "2013-01-13", 0.99, 0.00, True),
]
COLUMNS = ("row_id long, order_id long, customer_name string, region string, state_or_province string, "
           "manager_name string, product_sub_category string, order_priority string, order_date string, "
           "sales double, profit double, is_returned boolean")


@pytest.fixture(scope="module")
def star(spark):
    return spark.createDataFrame(LINES, COLUMNS).withColumns({
        "order_date": F.col("order_date").cast("date"), "sales": F.col("sales").cast("decimal(10,2)"),
        "profit": F.col("profit").cast("decimal(10,2)"), "discount": F.lit("0.05").cast("decimal(5,2)"),
        "shipping_cost": (F.col("row_id") * 2).cast("decimal(10,2)"), "year": F.lit(2013),
        "week_number": F.when(F.col("order_date") == "2013-01-05", 0).when(
            F.col("order_date") == "2013-01-06", 1).otherwise(2)}).checkpoint()


def rows(frame):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in frame.collect()]


def test_top_customers(star):
    # Ann and Bob tie in the East, as do Cid and Dot: names decide
    assert rows(R.top_customers_in_region(star, "East", 3)) == [
        ("Ann", 30.5, 3.0, 1), ("Bob", 30.5, 2.0, 1), ("Cid", 5.0, 1.0, 1)]
    assert rows(R.top_customers(star, 4)) == [("Ann", 80.5), ("Bob", 30.5), ("Cid", 5.0), ("Dot", 5.0)]


def test_subcategories_and_returns(star):
    # two orders each; a line without an order id adds sales but no order
    assert rows(R.top_subcategories_by_orders(star, 2)) == [("Chairs", 2, 40.5, 6.0), ("Paper", 2, 10.99, 1.5)]
    # two returned lines each
    assert rows(R.most_returned_subcategory(star)) == [("Chairs", 2)]


def test_managers_and_regions(star):
    # 4 - 1 + 2 + 1 + 0.5 = 6.5 and 6.5 + 0 = 6.5: they share the first rank
    assert sorted(rows(R.rank_managers(star))) == [("M. One", 6.5, 1), ("M. Two", 6.5, 1)]
    assert sorted(rows(R.region_line_counts(star))) == [("East", 5), ("West", 2)]
    # 71 / 5 = 14.2; 50.99 / 2 = 25.495, half up
    assert sorted(rows(R.region_mean_sales(star))) == [("East", 14.2), ("West", 25.5)]


def test_customer_summary_keeps_namesakes_apart(star):
    staged = star.select((F.col("row_id") % 2).alias("customer_id"), "customer_name", "profit", "sales", "discount")
    got = sorted(rows(R.customer_summary(staged)), key=str)
    assert [r for r in got if r[1] == "Ann"] == [(0, "Ann", 5.5, 70.5, 0.1), (1, "Ann", 4.0, 10.0, 0.05)]


def test_summary_by_dimension_leaves_nulls_out(star):
    got = sorted(rows(R.summary_by_dimension(star, ["order_priority", "region"])))
    assert got == [("order_priority", "High", 0.05, 6.0, 9.5, 80.5), ("order_priority", "Low", 0.05, 9.33, 3.0, 36.49),
                   ("region", "East", 0.05, 6.0, 6.5, 71.0), ("region", "West", 0.05, 13.0, 6.5, 50.99)]


def test_daily_and_weekly_totals(star):
    five, six, later = date(2013, 1, 5), date(2013, 1, 6), date(2013, 1, 13)
    daily = TS.daily_state_sales(star)
    assert sorted(rows(daily)) == [(five, "Ohio", 30.5), (six, "Maine", 35.5), (later, "Ohio", 5.0), (later, "Utah", 50.99)]
    assert sorted(rows(TS.pivot_zero_filled(daily, "order_date", "state_or_province", "sales"))) == [
        (five, 0.0, 30.5, 0.0), (six, 35.5, 0.0, 0.0), (later, 0.0, 5.0, 50.99)]
    weekly = [(r[1], r[3], r[4]) for r in rows(TS.weekly_priority_profit(star))]
    assert sorted(weekly, key=str) == [(0, "High", 3.0), (1, "Low", 3.0), (2, "High", 6.5), (2, "Low", 0.0), (2, None, 0.5)]


def test_leaderboards_break_ties_by_name(star):
    board = rows(TS.state_leaderboard(TS.cumulative_state_sales(TS.daily_state_sales(star)), 2))
    # on the last day: Utah 50.99, Maine and Ohio 35.5 each
    assert [r for r in sorted(board) if r[0] == date(2013, 1, 13)] == [
        (date(2013, 1, 13), 1, "Utah", 50.99), (date(2013, 1, 13), 2, "Maine", 35.5)]
    standings = sorted(rows(TS.priority_standings(TS.cumulative_priority_profit(TS.weekly_priority_profit(star)))))
    # smallest first: 0 and 3, then 3 and 3, then 9.5 and 3
    assert [r[1:] for r in standings] == [(1, "Low", 0.0), (2, "High", 3.0), (1, "High", 3.0), (2, "Low", 3.0),
                                          (1, "Low", 3.0), (2, "High", 9.5)]
