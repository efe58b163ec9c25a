"""Dimension rows derived from well-formed staged lines.

Each builder returns natural values only; surrogate keys are assigned by
:mod:`orderstar.operators.keys` when rows are inserted. All "first" rules use
the lowest row id, through ``min_by`` aggregates that combine map-side, so a
customer or product holding a large share of the lines does not load one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import date_key, month_name, sunday_week
from orderstar.functions.numeric import half_up_cents
from orderstar.functions.text import trim_ws

PLACE_COLUMNS = ["country", "region", "state_or_province", "city", "postal_code"]
PRODUCT_COLUMNS = ["product_name", "product_category", "product_sub_category",
                   "product_container"]


def calendar_rows(dates: DataFrame, date_col: str = "full_date") -> DataFrame:
    """Calendar attributes of each distinct date."""
    d = F.col(date_col)
    return (dates.select(d.alias("full_date")).where(F.col("full_date").isNotNull()).distinct()
            .select(date_key("full_date").alias("date_id"), "full_date",
                    F.year("full_date").cast("int").alias("year"),
                    F.quarter("full_date").cast("int").alias("quarter"),
                    F.month("full_date").cast("int").alias("month_number"),
                    month_name("full_date").alias("month_name"),
                    sunday_week("full_date").alias("week_number")))


def line_dates(lines: DataFrame) -> DataFrame:
    """Every order and ship date of the lines, as one ``full_date`` column."""
    return lines.select(F.explode(F.array("order_date", "ship_date")).alias("full_date"))


def customer_rows(lines: DataFrame, order: str | Column = "row_id") -> DataFrame:
    """One row per customer id with the name on its first line in ``order``."""
    return (lines.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min_by("customer_name", order).alias("customer_name")))


def _margin_milli(col: str = "product_base_margin"):
    # Margins are 2-place values, or 3-place when a median was filled in; thousandths are exact.
    return (F.col(col).cast("decimal(20,3)") * 1000).cast("decimal(38,0)")


def product_rows(lines: DataFrame) -> DataFrame:
    """One row per product name: the (category, sub-category, container) group holding
    the name's lowest row id, with that group's mean margin rounded half up to 2 places."""
    groups = (lines.groupBy(*PRODUCT_COLUMNS)
              .agg(F.sum(_margin_milli()).alias("_milli"),
                   F.count("product_base_margin").alias("_n"),
                   F.min("row_id").alias("_first_row")))
    margin = F.when(F.col("_n") > 0, (half_up_cents(F.col("_milli"), F.col("_n") * 10)
                                      .cast("decimal(20,0)") / 100).cast("decimal(5,2)"))
    groups = groups.withColumn("product_base_margin", margin)
    best = F.min_by(F.struct("product_category", "product_sub_category", "product_container",
                             "product_base_margin"), "_first_row")
    return (groups.groupBy("product_name").agg(best.alias("p"))
            .select("product_name", "p.*"))


def first_line_products(lines: DataFrame, order: str | Column = "row_id") -> DataFrame:
    """One row per product name taken whole from its first line in ``order`` (margin as is)."""
    best = F.min_by(F.struct("product_category", "product_sub_category", "product_container",
                             F.col("product_base_margin").cast("decimal(5,2)")
                             .alias("product_base_margin")), order)
    return lines.groupBy("product_name").agg(best.alias("p")).select("product_name", "p.*")


def place_rows(lines: DataFrame) -> DataFrame:
    return lines.select(*PLACE_COLUMNS).distinct()


def value_rows(lines: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    out = lines.select(F.col(column).alias(alias or column)).where(
        F.col(alias or column).isNotNull()).distinct()
    return out


def manager_rows(managers: DataFrame) -> DataFrame:
    return value_rows(managers.select(trim_ws("manager").alias("manager_name")), "manager_name")


def region_manager_names(managers: DataFrame) -> DataFrame:
    """(region as stored, trimmed manager name) pairs of the manager list."""
    return (managers.where(F.col("region").isNotNull())
            .select(F.col("region").alias("_mgr_region"),
                    trim_ws("manager").alias("manager_name")).distinct())
