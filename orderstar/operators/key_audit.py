"""The keys that the warehouse's tables declare, and how many stored rows break each.

File storage enforces no key, so a damaged or half-restored warehouse can hold
repeated surrogate keys or fact lines that point nowhere. The audit counts each key
value once per key before it looks anything up: a customer with a third of all lines
is one counted value by the time it leaves its tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar import schemas

# The first column of a table is its primary key.
PRIMARY_KEYS = {t: schemas.WAREHOUSE[t].fieldNames()[0]
                for t in ["fact_orders", *schemas.DIMENSION_TABLES]}

UNIQUE_KEYS = {
    "dim_customers": "customer_id", "dim_product": "product_name",
    "dim_segment": "segment_name", "dim_shipmode": "ship_mode",
    "dim_orderpriority": "order_priority",
}

# Column of the fact -> the dimension whose primary key it holds.
FOREIGN_KEYS = {
    "customer_id": "dim_customers", "product_id": "dim_product",
    "geography_id": "dim_geography", "order_date_id": "dim_calendar",
    "ship_date_id": "dim_calendar", "segment_id": "dim_segment",
    "orderpriority_id": "dim_orderpriority", "manager_id": "dim_manager",
    "shipmode_id": "dim_shipmode",
}


def declared_keys() -> list[tuple[str, str, str]]:
    """(constraint name, table, column) of every declared key."""
    keys = [("primary_key", t, c) for t, c in PRIMARY_KEYS.items()]
    keys += [("unique", t, c) for t, c in UNIQUE_KEYS.items()]
    keys += [("foreign_key", "fact_orders", c) for c in FOREIGN_KEYS]
    return [(f"{kind}:{table}.{column}", table, column) for kind, table, column in keys]


def audit_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(constraint_name, rows_checked, violations) for every declared key.

    ``tables`` maps the names of the fact and the dimensions to their rows. A row breaks a
    primary or unique key if its value is null or shared, and a foreign key if its value is
    null or absent from the dimension. A key of an empty table has checked 0 rows.
    """
    keys = declared_keys()

    def values(table: str) -> DataFrame:
        # all keys of a table in one scan of it
        return tables[table].select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("constraint_name"), F.col(column).cast("string").alias("value"))
            for name, of, column in keys if of == table])))

    counts = (reduce(DataFrame.unionByName, map(values, PRIMARY_KEYS))
              .groupBy("constraint_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    targets = reduce(DataFrame.unionByName, [
        tables[dimension].select(
            F.lit(f"foreign_key:fact_orders.{column}").alias("constraint_name"),
            F.col(PRIMARY_KEYS[dimension]).cast("string").alias("value"))
        for column, dimension in FOREIGN_KEYS.items()])
    found = targets.distinct().withColumn("found", F.lit(True))
    broken = F.col("value").isNull() | F.when(
        F.col("constraint_name").startswith("foreign_key:"), F.col("found").isNull()
    ).otherwise(F.col("rows") > 1)
    totals = (counts.join(found, ["constraint_name", "value"], "left")
              .groupBy("constraint_name")
              .agg(F.sum("rows").alias("rows_checked"),
                   F.sum(F.when(broken, F.col("rows")).otherwise(0)).alias("violations")))
    names = tables["fact_orders"].sparkSession.createDataFrame(
        [(name,) for name, _, _ in keys], "constraint_name string")
    return names.join(totals, "constraint_name", "left").fillna(0, ["rows_checked", "violations"])
