"""Period-by-category series: daily and weekly totals, zero-filled pivots, running totals.

A running total for every category on every period needs the full
period x category grid. It is built by pivoting (one row per period, one
column per category, missing cells 0), accumulating each column with a window
over periods, and unpivoting again. The windows' input has one row per
period, which is bounded by the calendar (a few hundred weeks or a few
thousand days), and the pivot values are collected up front from the distinct
categories, which are bounded too; no cross join or per-row Python is used.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import year_week_label

MONEY_SUM = "decimal(20,2)"


def daily_state_sales(star: DataFrame) -> DataFrame:
    return (star.groupBy("order_date", "state_or_province")
            .agg(F.sum(F.col("sales").cast("decimal(10,2)")).cast(MONEY_SUM).alias("sales")))


def weekly_priority_profit(star: DataFrame) -> DataFrame:
    return (star.groupBy("year", "week_number", "order_priority")
            .agg(F.sum(F.col("profit").cast("decimal(10,2)")).cast(MONEY_SUM).alias("profit"))
            .select("year", "week_number",
                    year_week_label("year", "week_number").alias("year_week"),
                    "order_priority", "profit"))


def column_label(value: str) -> str:
    """'Not Specified' -> 'not_specified': a safe lower-case column name."""
    return re.sub(r"[^0-9a-z]+", "_", value.strip().lower()).strip("_") or "blank"


def pivot_zero_filled(series: DataFrame, index: str, category: str, value: str,
                      categories: list[str] | None = None, labels: dict | None = None) -> DataFrame:
    """One row per index value, one column per category holding the summed value, 0 where none.

    ``categories`` fixes the columns (others are dropped); otherwise the distinct
    non-null categories are read first, in ascending order.
    """
    if categories is None:
        series = series.checkpoint()  # small sums, read for the columns and again for the cells
        categories = [r[0] for r in series.select(category).where(F.col(category).isNotNull())
                      .distinct().orderBy(category).collect()]
    labels = labels or {c: c for c in categories}
    dtype = series.schema[value].dataType.simpleString()
    # an index value whose every category is unlisted still gets its row of zeros
    wide = series.groupBy(index).pivot(category, categories).agg(F.sum(value))
    return wide.select(index, *[F.coalesce(F.col(f"`{c}`"), F.lit(0).cast(dtype))
                                .cast(dtype).alias(labels[c]) for c in categories])


def running_totals(wide: DataFrame, order_col: str, columns: list[str]) -> DataFrame:
    """Cumulative sum of each column over ``order_col`` (one row per period)."""
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return wide.select(order_col, *[F.sum(F.col(f"`{c}`")).over(w).alias(c) for c in columns])


def unpivot(wide: DataFrame, index: str, columns: list[str], names: dict, key: str,
            value: str) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(names[c]).alias(key), F.col(f"`{c}`").alias(value))
                                for c in columns]))
    return wide.select(index, pairs.alias("p")).select(index, "p.*")


def cumulative_grid(series: DataFrame, period: str, category: str, value: str,
                    out_value: str) -> DataFrame:
    """Running total per category on every period, categories idle in a period carrying forward."""
    series = series.checkpoint()  # small sums, read for the categories and again for the grid
    cats = [r[0] for r in series.select(category).where(F.col(category).isNotNull())
            .distinct().orderBy(category).collect()]
    slots = {c: f"c{i}" for i, c in enumerate(cats)}
    wide = pivot_zero_filled(series, period, category, value, cats, slots)
    cum = running_totals(wide, period, list(slots.values()))
    dtype = series.schema[value].dataType.simpleString()
    names = {v: k for k, v in slots.items()}
    out = unpivot(cum, period, list(slots.values()), names, category, out_value)
    return out.withColumn(out_value, F.col(out_value).cast(dtype))


def cumulative_state_sales(daily: DataFrame) -> DataFrame:
    return cumulative_grid(daily, "order_date", "state_or_province", "sales", "cumulative_sales")


def cumulative_priority_profit(weekly: DataFrame) -> DataFrame:
    series = weekly.groupBy("year_week", "order_priority").agg(
        F.sum("profit").cast(MONEY_SUM).alias("profit"))
    return cumulative_grid(series, "year_week", "order_priority", "profit", "cumulative_profit")


def top_per_period(cumulative: DataFrame, period: str, category: str, value: str, k: int | None,
                   descending: bool = True) -> DataFrame:
    """Position 1.. per period by value (descending or ascending), ties by category."""
    order = [F.desc(value) if descending else F.asc(value), F.asc(category)]
    w = Window.partitionBy(period).orderBy(*order)
    ranked = cumulative.withColumn("position", F.row_number().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("position") <= k)
    return ranked.select(period, "position", category, value)


def state_leaderboard(cumulative: DataFrame, k: int = 10) -> DataFrame:
    return top_per_period(cumulative, "order_date", "state_or_province", "cumulative_sales", k)


def priority_standings(cumulative: DataFrame) -> DataFrame:
    return top_per_period(cumulative, "year_week", "order_priority", "cumulative_profit", None,
                          descending=False)
