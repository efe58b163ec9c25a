"""Sales, profit and returns reports over star rows.

Every report is a grouped aggregate (partial aggregation before the shuffle)
followed, for top-k reports, by an ordered limit that Spark runs as a
``TakeOrderedAndProject``: each task keeps its own k best rows, so no step
sorts the whole input. Sort keys always end with the group key, so ties
resolve the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.numeric import exact_mean_half_up

SUMMARY_DIMENSIONS = ["order_priority", "segment_name", "product_category",
                      "product_sub_category", "state_or_province"]


def _sum2(col: str, name: str):
    return F.round(F.sum(F.col(col).cast("decimal(10,2)")), 2).cast("decimal(20,2)").alias(name)


def top_customers_in_region(star: DataFrame, region: str = "East", k: int = 3) -> DataFrame:
    """The k customer names with the highest sales in one region (namesakes merge)."""
    return (star.where(F.col("region") == region)
            .groupBy("customer_name")
            .agg(_sum2("sales", "total_sales"), _sum2("profit", "total_profit"),
                 F.countDistinct("order_id").alias("number_of_orders"))
            .orderBy(F.desc("total_sales"), F.asc("customer_name"))
            .limit(k))


def top_subcategories_by_orders(star: DataFrame, k: int = 3) -> DataFrame:
    return (star.groupBy("product_sub_category")
            .agg(F.countDistinct("order_id").alias("number_of_orders"),
                 _sum2("sales", "total_sales"), _sum2("profit", "total_profit"))
            .orderBy(F.desc("number_of_orders"), F.asc("product_sub_category"))
            .limit(k))


def large_lines(star: DataFrame, min_quantity: int = 10) -> DataFrame:
    """Lines of more than ``min_quantity`` units with sales above the mean of all lines.

    The mean is a one-row aggregate joined to every line (a broadcast of one row).
    ``sales * n > total`` compares exactly, with no rounded mean in between.
    """
    totals = star.agg(F.sum(F.col("sales").cast("decimal(20,2)")).alias("_total"),
                      F.count("sales").alias("_n"))
    above = F.col("sales").cast("decimal(20,2)") * F.col("_n").cast("decimal(20,0)") > F.col("_total")
    return (star.where(F.col("quantity") > min_quantity)
            .join(F.broadcast(totals), above, "left_semi"))


def above_average_sales(star: DataFrame, min_quantity: int = 10) -> DataFrame:
    return large_lines(star, min_quantity).select("row_id", "quantity", "sales")


def monthly_large_line_averages(lines: DataFrame) -> DataFrame:
    """Per calendar month, pooling years: mean margin, profit and sales of the lines."""
    return (lines.groupBy("month_number", "month_name")
            .agg(F.avg(F.col("product_base_margin").cast("double")).alias("avg_product_base_margin"),
                 F.avg(F.col("profit").cast("double")).alias("avg_profit"),
                 F.avg(F.col("sales").cast("double")).alias("avg_sales"))
            .orderBy("month_number"))


def most_returned_subcategory(star: DataFrame) -> DataFrame:
    return (star.where(F.col("is_returned"))
            .groupBy("product_sub_category").agg(F.count(F.lit(1)).alias("number_of_returns"))
            .orderBy(F.desc("number_of_returns"), F.asc("product_sub_category"))
            .limit(1))


def rank_by_total(star: DataFrame, group: str, measure: str, total_name: str,
                  rank_name: str) -> DataFrame:
    """Total per group and its rank (ties share, gaps follow).

    The rank window has no partition: it runs over one row per group, after
    aggregation, so its input is bounded by the number of groups.
    """
    totals = star.groupBy(group).agg(_sum2(measure, total_name))
    w = Window.orderBy(F.desc(total_name))
    return totals.withColumn(rank_name, F.rank().over(w).cast("int"))


def rank_subcategories(star: DataFrame, k: int = 5) -> DataFrame:
    ranked = rank_by_total(star, "product_sub_category", "sales", "total_sales", "sales_rank")
    return ranked.orderBy("sales_rank", "product_sub_category").limit(k)


def rank_managers(star: DataFrame) -> DataFrame:
    return rank_by_total(star, "manager_name", "profit", "total_profit", "profit_rank")


def top_customers(star: DataFrame, k: int = 10) -> DataFrame:
    return (star.groupBy("customer_name").agg(_sum2("sales", "total_sales"))
            .orderBy(F.desc("total_sales"), F.asc("customer_name")).limit(k))


def summary_by_dimension(star: DataFrame, dimensions=SUMMARY_DIMENSIONS) -> DataFrame:
    """Mean discount, mean shipping cost, total profit and sales per value of each column.

    All columns are summarised in one pass: every line is expanded into one
    (dimension, value) row per column before a single grouped aggregate, so the
    star rows are scanned once instead of once per column.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions]))
    expanded = star.select(pairs.alias("p"), "discount", "shipping_cost", "profit", "sales")
    return (expanded.select("p.*", "discount", "shipping_cost", "profit", "sales")
            .where(F.col("value").isNotNull())
            .groupBy("dimension", "value")
            .agg(exact_mean_half_up("discount").alias("avg_discount"),
                 exact_mean_half_up("shipping_cost").alias("avg_shipping_cost"),
                 _sum2("profit", "total_profit"), _sum2("sales", "total_sales")))


def customer_summary(staged: DataFrame) -> DataFrame:
    """Rounded sums of profit, sales and discount rates per customer id and name."""
    return (staged.groupBy("customer_id", "customer_name")
            .agg(_sum2("profit", "total_profit"), _sum2("sales", "total_sales"),
                 _sum2("discount", "total_discount")))


def orders_with_returns_managers(staged: DataFrame, returns: DataFrame,
                                 managers: DataFrame) -> DataFrame:
    """Each staged line with every matching returns row (or none) and its region's manager."""
    r = returns.select(F.col("order_id").alias("_r_order"), "status")
    m = managers.select(F.col("region").alias("_m_region"), "manager")
    return (staged.join(r, staged["order_id"] == r["_r_order"], "left")
            .join(m, F.col("region") == m["_m_region"], "inner")
            .select("row_id", "order_id", "region", "sales", "profit", "status", "manager"))


def region_line_counts(star: DataFrame) -> DataFrame:
    return star.groupBy("region").agg(F.count(F.lit(1)).alias("lines"))


def region_mean_sales(star: DataFrame) -> DataFrame:
    return star.groupBy("region").agg(exact_mean_half_up("sales").alias("mean_sales"))


def high_water_marks(fact: DataFrame) -> DataFrame:
    return fact.agg(F.coalesce(F.max("row_id"), F.lit(0)).cast("long").alias("max_row_id"),
                    F.coalesce(F.max("order_id"), F.lit(0)).cast("long").alias("max_order_id"))


def star_preview(star: DataFrame, n: int = 5) -> DataFrame:
    return (star.select("row_id", "customer_name", "product_name", "product_category", "city",
                        "state_or_province", "order_date", "manager_name", "sales", "profit",
                        "is_returned")
            .orderBy("row_id").limit(n))
