"""How customers come back, and what they buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def customer_retention(lines: DataFrame) -> DataFrame:
    """How many customers of each first month order again, month by month.

    ``lines`` has ``customer_id`` and ``order_date``. A customer's cohort is the month of the
    earliest order. Every cohort has a row for each month from its own to the latest of all.
    """
    month = F.trunc("order_date", "month")
    # One row per customer; a customer has at most as many months as the calendar.
    customers = (lines.where("customer_id is not null and order_date is not null").groupBy("customer_id")
                 .agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months")))
    active = (customers.select("cohort_month", F.explode("months").alias("order_month"))
              .groupBy("cohort_month", "order_month").agg(F.count("*").alias("active")).checkpoint())
    cohorts = active.where("cohort_month = order_month").select(
        "cohort_month", F.col("active").alias("cohort_size"))
    last = F.lit(active.agg(F.max("order_month")).first()[0]).cast("date")
    grid = cohorts.select("cohort_month", "cohort_size", F.explode(F.sequence(
        "cohort_month", last, F.expr("interval 1 month"))).alias("order_month"))
    return grid.join(active, ["cohort_month", "order_month"], "left").select(
        "cohort_month", "order_month", "cohort_size", F.coalesce("active", F.lit(0)).alias("active_customers"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Every two products that share an order, with how many orders hold them.

    ``lines`` has ``order_id`` and ``product_name``; lines without either don't count. ``lift`` is
    how many times more often the two meet than if customers chose them independently.
    """
    # Stored, so that Spark can split a very large order in the join below.
    baskets = lines.select("order_id", "product_name").dropna().distinct().checkpoint()
    orders = lines.select(F.countDistinct("order_id")).first()[0]
    holding = baskets.groupBy("product_name").agg(F.count("*").alias("orders"))
    first, second = (baskets.withColumnRenamed("product_name", f"product_{n}") for n in (1, 2))
    pairs = (first.join(second, "order_id").where("product_1 < product_2")
             .groupBy("product_1", "product_2").agg(F.count("*").alias("orders_together")))
    for n in (1, 2):
        pairs = pairs.join(holding.toDF(f"product_{n}", f"orders_{n}"), f"product_{n}")
    return pairs.select(
        "product_1", "product_2", "orders_1", "orders_2", "orders_together",
        (F.col("orders_together") * orders / (F.col("orders_1") * F.col("orders_2"))).alias("lift"))
