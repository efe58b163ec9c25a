"""Retention, baskets, corrections and compaction on small cases worked out by hand."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators.customers import customer_retention, products_bought_together
from orderstar.plans.fact_upkeep import compact_fact, last_corrections
from orderstar.sources.warehouse import Warehouse


def test_retention_lists_every_month_of_a_cohort(spark):
    lines = spark.createDataFrame(
        [(1, "2013-01-05"), (1, "2013-01-20"), (1, "2013-03-01"), (2, "2013-01-31"), (3, "2013-03-09"),
         (None, "2013-04-01")], "customer_id long, order_date string").withColumn(
        "order_date", F.col("order_date").cast("date"))
    got = sorted(map(tuple, customer_retention(lines).collect()))
    jan, feb, mar = (date(2013, m, 1) for m in (1, 2, 3))
    assert got == [(jan, jan, 2, 2, 1.0), (jan, feb, 2, 0, 0.0), (jan, mar, 2, 1, 0.5), (mar, mar, 1, 1, 1.0)]


def test_lift_of_products_in_one_order(spark):
    lines = spark.createDataFrame(
        [(1, "A"), (1, "B"), (1, "B"), (2, "B"), (2, "A"), (3, "A"), (4, "C"), (None, "A"), (None, "C")],
        "order_id long, product_name string")
    [row] = products_bought_together(lines).collect()
    assert tuple(row)[:5] == ("A", "B", 3, 2, 2) and row.lift == pytest.approx(4 / 3)


def test_the_last_matching_line_corrects(spark):
    columns = ("line_number long, row_id long, order_id long, customer_id long, product_name string, sales double, "
               "profit double, discount double, unit_price double, shipping_cost double, ")

    def line(n, row, order, product, sales, *more):
        return (n, row, order, 5, product, sales, None, 0.1, 1.0, 1.0, 3, *more)

    regional = spark.createDataFrame([
        line(1, 1, 10, "P", 5.0, 1), line(2, 1, 10, " P ", 6.0, 1), line(3, 1, 11, "P", 7.0, 1),  # 11: other order
        line(1, 2, 20, "P", 5.0, 2), line(9, 3, 30, "P", 1.0, 2)], columns + "quantity_ordered_new long, file_rank int")
    increments = spark.createDataFrame([
        line(1, 2, 20, "P", 8.004, "b"), line(1, 3, 30, "P", 2.0, "a"), line(2, 3, 30, "P", 3.0, "b"),
        line(3, 3, 30, "P", 4.0, "b")], columns + "quantity long, file_name string")
    ids = spark.createDataFrame([(1,), (2,)], "row_id long")
    # line 3 was rejected in the initial load and in file a, and entered from file b
    rejected = spark.createDataFrame([("a", 3, "x")], schemas.INCREMENT_REJECTS)
    loaded = ids.union(spark.createDataFrame([(3,)], "row_id long"))
    got = {r.row_id: str(r.sales) for r in last_corrections(regional, increments, ids, loaded, rejected).collect()}
    assert got == {1: "6.00", 2: "8.00", 3: "4.00"}


def test_compaction_leaves_one_small_file_per_year(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    one = [F.lit(1).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE["fact_orders"].fields
           if f.name not in ("row_id", "order_date_id")]
    for year in (2013, 2014, 2013):  # as small loads leave them
        wh.append("fact_orders", spark.range(3).select(
            F.col("id").alias("row_id"), F.lit(year * 10000 + 101).alias("order_date_id"), *one))
    old = wh.read("fact_orders")
    assert len(old.inputFiles()) == 3
    got = sorted((r.order_year, r.lines, str(r.total_sales), r.files) for r in compact_fact(wh).collect())
    assert got == [(2013, 6, "6.00", 1), (2014, 3, "3.00", 1)]
    assert old.count() == 9  # the old files stay readable
    wh.append("fact_orders", old.limit(1))
    assert wh.count("fact_orders") == 10
