"""Declared schemas of every layer: raw regional lines, increments, staging, warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, I = T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType()
DATE, TS, BOOL = T.DateType(), T.TimestampType(), T.BooleanType()
MONEY = T.DecimalType(10, 2)
RATE = T.DecimalType(5, 2)


def _struct(fields, nullable=True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable if not isinstance(nullable, set)
                                       else n in nullable) for n, t in fields])


# One line of a regional order file, as it arrives (snake_case names).
REGIONAL_FIELDS = [
    ("row_id", L), ("order_priority", S), ("discount", D), ("unit_price", D),
    ("shipping_cost", D), ("customer_id", L), ("customer_name", S), ("ship_mode", S),
    ("customer_segment", S), ("product_category", S), ("product_sub_category", S),
    ("product_container", S), ("product_name", S), ("product_base_margin", D),
    ("country", S), ("region", S), ("state_or_province", S), ("city", S),
    ("postal_code", S), ("order_date", S), ("ship_date", S), ("profit", D),
    ("quantity_ordered_new", L), ("sales", D), ("order_id", L), ("line_number", L),
]
REGIONAL = _struct(REGIONAL_FIELDS)

# One line of an incremental order file (its own column order and two other names).
INCREMENT_FIELDS = [
    ("row_id", L), ("order_id", L), ("order_date", S), ("ship_date", S), ("ship_mode", S),
    ("customer_id", L), ("customer_name", S), ("segment", S), ("country", S), ("city", S),
    ("state_or_province", S), ("postal_code", S), ("region", S), ("product_name", S),
    ("product_category", S), ("product_sub_category", S), ("product_container", S),
    ("product_base_margin", D), ("sales", D), ("quantity", L), ("discount", D),
    ("profit", D), ("unit_price", D), ("shipping_cost", D), ("order_priority", S),
    ("is_returned", I), ("file_name", S), ("line_number", L),
]
INCREMENT = _struct(INCREMENT_FIELDS)

RETURNS = _struct([("order_id", L), ("status", S)])
MANAGERS = _struct([("region", S), ("manager", S)])

# Columns every incremental line must carry to be conformed to staging.
INCREMENT_REQUIRED = [n for n, _ in INCREMENT_FIELDS if n not in ("file_name", "line_number")]

# Staged order lines (the output of cleaning), in staging order.
STAGING_FIELDS = [
    ("row_id", L), ("order_priority", S), ("discount", D), ("unit_price", D),
    ("shipping_cost", D), ("customer_id", L), ("customer_name", S), ("ship_mode", S),
    ("segment_name", S), ("product_category", S), ("product_sub_category", S),
    ("product_container", S), ("product_name", S), ("product_base_margin", D),
    ("country", S), ("region", S), ("state_or_province", S), ("city", S),
    ("postal_code", S), ("order_date", DATE), ("ship_date", DATE), ("profit", D),
    ("quantity", D), ("sales", D), ("order_id", L), ("shipping_days", D), ("is_returned", BOOL),
]
STAGING = _struct(STAGING_FIELDS)
STAGING_COLUMNS = [n for n, _ in STAGING_FIELDS]

# Numeric staged columns that are identifiers and are never imputed.
ID_COLUMNS = ("row_id", "customer_id", "order_id")

# Warehouse tables. Nullable columns are listed per table; all others are required.
WAREHOUSE_FIELDS = {
    "dim_calendar": [("date_id", I), ("full_date", DATE), ("year", I), ("quarter", I),
                     ("month_number", I), ("month_name", S), ("week_number", I)],
    "dim_customers": [("customer_key", L), ("customer_id", L), ("customer_name", S)],
    "dim_product": [("product_key", L), ("product_name", S), ("product_category", S),
                    ("product_sub_category", S), ("product_container", S),
                    ("product_base_margin", RATE)],
    "dim_geography": [("geography_id", L), ("country", S), ("region", S),
                      ("state_or_province", S), ("city", S), ("postal_code", S)],
    "dim_segment": [("segment_id", L), ("segment_name", S)],
    "dim_shipmode": [("shipmode_id", L), ("ship_mode", S)],
    "dim_orderpriority": [("orderpriority_id", L), ("order_priority", S)],
    "dim_manager": [("manager_id", L), ("manager_name", S)],
    "fact_orders": [("row_id", L), ("customer_id", L), ("product_id", L), ("geography_id", L),
                    ("order_date_id", I), ("ship_date_id", I), ("segment_id", L),
                    ("orderpriority_id", L), ("manager_id", L), ("shipmode_id", L),
                    ("order_id", L), ("sales", MONEY), ("profit", MONEY), ("quantity", I),
                    ("discount", RATE), ("unit_price", MONEY), ("shipping_cost", MONEY),
                    ("is_returned", BOOL)],
    "loaded_files": [("id", L), ("file_name", S), ("loaded_at", TS)],
}
WAREHOUSE_NULLABLE = {
    "dim_product": {"product_base_margin"},
    "fact_orders": {"order_id", "sales", "profit", "quantity", "discount", "unit_price",
                    "shipping_cost", "is_returned"},
    "loaded_files": {"file_name", "loaded_at"},
}
WAREHOUSE = {name: _struct(fields, WAREHOUSE_NULLABLE.get(name, set()))
             for name, fields in WAREHOUSE_FIELDS.items()}

# Order of table creation; dimensions come before the fact that points at them.
WAREHOUSE_TABLES = list(WAREHOUSE_FIELDS)
DIMENSION_TABLES = [t for t in WAREHOUSE_TABLES if t.startswith("dim_")]

# Side tables the loads keep next to the warehouse.
LOADED_IDS = _struct([("row_id", L), ("id_folder", L)])
REJECTS = _struct([("row_id", L), ("reason", S)])
INCREMENT_REJECTS = _struct([("file_name", S), ("row_id", L), ("reason", S)])
LOAD_AUDIT = _struct([("file_name", S), ("lines", L), ("repeats_removed", L),
                      ("skipped_existing", L), ("rejected", L), ("inserted", L)])
# Staged lines of the batch in hand, with the outcome decided for each line before any
# warehouse write (insert, reject or skip), so a retried load repeats the same decisions.
STAGED_BATCH = _struct([("file_name", S)] + [(n, t) for n, t in STAGING_FIELDS]
                       + [("outcome", S), ("reason", S)])

# The dimension text columns have declared length limits (in characters).
LENGTH_LIMITS = [
    ("customer_name", 100), ("product_name", 200), ("product_category", 100),
    ("product_sub_category", 100), ("product_container", 50), ("country", 100),
    ("region", 50), ("state_or_province", 100), ("city", 100), ("postal_code", 5),
    ("segment_name", 50), ("ship_mode", 50), ("order_priority", 50),
]
# Columns a staged line must carry to enter the warehouse, in check order.
REQUIRED_COLUMNS = [
    "row_id", "customer_id", "customer_name", "product_name", "product_category",
    "product_sub_category", "product_container", "country", "region", "state_or_province",
    "city", "postal_code", "segment_name", "ship_mode", "order_priority", "order_date",
    "ship_date",
]
