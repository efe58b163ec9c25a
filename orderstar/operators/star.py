"""Star joins: resolving staged lines to fact rows, and spelling fact rows out again.

Fact rows point at dimensions through surrogate keys. :func:`star_view` joins
only the dimensions that provide the requested columns (the joins are
lossless, because every key was resolved on the way in), and derives the
order-date calendar attributes from the date id instead of joining the
calendar, since they are a pure function of the date. Spark picks broadcast or
sort-merge per join from table statistics; adaptive execution re-plans at run
time and splits skewed join partitions (one customer may hold a large share of
the lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.functions.dates import date_key, month_name, sunday_week
from orderstar.operators.dimensions import PLACE_COLUMNS, region_manager_names

FACT_MEASURES = ["order_id", "sales", "profit", "quantity", "discount", "unit_price",
                 "shipping_cost", "is_returned"]


def fact_measures(lines: DataFrame) -> list:
    """Staged measures as the fact stores them: exact 2-place decimals, whole quantity."""
    return [
        F.col("order_id").cast("long").alias("order_id"),
        F.col("sales").cast(schemas.MONEY).alias("sales"),
        F.col("profit").cast(schemas.MONEY).alias("profit"),
        F.round(F.col("quantity").cast("decimal(20,3)"), 0).cast("int").alias("quantity"),
        F.col("discount").cast(schemas.RATE).alias("discount"),
        F.col("unit_price").cast(schemas.MONEY).alias("unit_price"),
        F.col("shipping_cost").cast(schemas.MONEY).alias("shipping_cost"),
        F.col("is_returned").cast("boolean").alias("is_returned"),
    ]


def resolve_lines(lines: DataFrame, dims: dict[str, DataFrame], managers: DataFrame) -> DataFrame:
    """Staged lines as fact rows with surrogate keys, and their customer spelled out.

    Lines without a match drop out of the inner joins. Customers are by far the largest dimension,
    so they are joined last: a row that moves for them has keys in place of all other texts. The
    column ``dim_customers`` keeps what that join found, for :func:`star_view`.
    ``dims`` maps dimension table names to stored dimension DataFrames.
    """
    x = lines
    for table, key, columns in (
            ("dim_product", "product_key", ["product_name"]), ("dim_geography", "geography_id", PLACE_COLUMNS),
            ("dim_segment", "segment_id", ["segment_name"]),
            ("dim_orderpriority", "orderpriority_id", ["order_priority"]),
            ("dim_shipmode", "shipmode_id", ["ship_mode"])):
        keys = dims[table].select(*[F.col(c).alias(f"_{c}") for c in [key, *columns]])
        x = x.join(keys, [F.col(c) == F.col(f"_{c}") for c in columns])
    mgr = region_manager_names(managers).join(dims["dim_manager"], "manager_name")
    # A short list, whatever Spark's estimate for it: matched by region, every line would move and
    # be sorted in as many groups as there are regions.
    x = x.join(F.broadcast(mgr), x["region"] == mgr["_mgr_region"])
    customers = dims["dim_customers"].select("customer_key", F.struct(
        "customer_id", "customer_name").alias("dim_customers"), F.col("customer_id").alias("_customer_id"))
    x = x.join(customers, F.col("customer_id") == F.col("_customer_id"))
    return x.select(
        F.col("row_id").cast("long").alias("row_id"), F.col("customer_key").alias("customer_id"),
        F.col("_product_key").alias("product_id"), F.col("_geography_id").alias("geography_id"),
        date_key("order_date").alias("order_date_id"), date_key("ship_date").alias("ship_date_id"),
        F.col("_segment_id").alias("segment_id"), F.col("_orderpriority_id").alias("orderpriority_id"),
        "manager_id", F.col("_shipmode_id").alias("shipmode_id"), *fact_measures(x), "dim_customers")


def date_from_key(col: str):
    k = F.col(col)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


# Dimension -> (fact key, dimension key, columns it provides as name -> dimension column)
_DIM_SPEC = {
    "dim_customers": ("customer_id", "customer_key",
                      {"customer_id": "customer_id", "customer_name": "customer_name"}),
    "dim_segment": ("segment_id", "segment_id", {"segment_name": "segment_name"}),
    "dim_product": ("product_id", "product_key",
                    {c: c for c in ["product_name", "product_category", "product_sub_category",
                                    "product_container", "product_base_margin"]}),
    "dim_geography": ("geography_id", "geography_id", {c: c for c in PLACE_COLUMNS}),
    "dim_manager": ("manager_id", "manager_id", {"manager_name": "manager_name"}),
    "dim_shipmode": ("shipmode_id", "shipmode_id", {"ship_mode": "ship_mode"}),
    "dim_orderpriority": ("orderpriority_id", "orderpriority_id",
                          {"order_priority": "order_priority"}),
}

STAR_COLUMNS = [
    "row_id", "order_id", "customer_id", "customer_name", "segment_name", "product_name",
    "product_category", "product_sub_category", "product_container", "product_base_margin",
    "country", "region", "state_or_province", "city", "postal_code", "manager_name",
    "ship_mode", "order_priority", "order_date", "ship_date", "year", "quarter",
    "month_number", "month_name", "week_number", "sales", "profit", "quantity", "discount",
    "unit_price", "shipping_cost", "is_returned",
]
_CALENDAR = {
    "order_date": lambda: date_from_key("order_date_id"),
    "ship_date": lambda: date_from_key("ship_date_id"),
    "year": lambda: F.year(date_from_key("order_date_id")).cast("int"),
    "quarter": lambda: F.quarter(date_from_key("order_date_id")).cast("int"),
    "month_number": lambda: F.month(date_from_key("order_date_id")).cast("int"),
    "month_name": lambda: month_name(date_from_key("order_date_id")),
    "week_number": lambda: sunday_week(date_from_key("order_date_id")),
}


def star_view(fact: DataFrame, dims: dict[str, DataFrame], columns=None) -> DataFrame:
    """Fact rows with the requested star columns (all of :data:`STAR_COLUMNS` by default).

    A dimension whose values the rows already have, in a column of its name, isn't joined again.
    """
    columns = list(columns or STAR_COLUMNS)
    x = fact.select(*[F.col(c).alias(f"_f_{c}") for c in fact.columns])
    provided = {}
    for dim, (fkey, dkey, cols) in _DIM_SPEC.items():
        wanted = [c for c in columns if c in cols]
        if not wanted:
            continue
        if dim in fact.columns:
            provided.update({c: F.col(f"_f_{dim}.{cols[c]}") for c in wanted})
            continue
        d = dims[dim].select(F.col(dkey).alias(f"_k_{dim}"),
                             *[F.col(cols[c]).alias(f"_d_{c}") for c in wanted])
        x = x.join(d, x[f"_f_{fkey}"] == d[f"_k_{dim}"])
        for c in wanted:
            provided[c] = F.col(f"_d_{c}")
    out = []
    for c in columns:
        if c in provided:
            out.append(provided[c].alias(c))
        elif c in _CALENDAR:
            out.append(_CALENDAR[c]().alias(c))
        else:
            out.append(F.col(f"_f_{c}").alias(c))
    # calendar helpers read the fact's date ids under their original names
    x = x.withColumnsRenamed({"_f_order_date_id": "order_date_id",
                              "_f_ship_date_id": "ship_date_id"})
    return x.select(*out)
