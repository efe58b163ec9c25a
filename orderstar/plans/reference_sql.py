"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states directly.

Each constant reads the raw tables as views named after them and returns the
same rows and columns as the query of the same name; the test suite compares
the two. They document the rules in a second, independent form.
"""

# Unicode White_Space characters as DuckDB text (same set as functions.text).
_WS = ("chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)"
       "||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)"
       "||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)"
       "||chr(8287)||chr(12288)")

_REGIONAL_COLUMNS = (
    "row_id, order_priority, discount, unit_price, shipping_cost, customer_id, customer_name, "
    "ship_mode, customer_segment, product_category, product_sub_category, product_container, "
    "product_name, product_base_margin, country, region, state_or_province, city, postal_code, "
    "order_date, ship_date, profit, quantity_ordered_new, sales, order_id")

_TEXT_COLUMNS = [
    "order_priority", "customer_name", "ship_mode", "customer_segment", "product_category",
    "product_sub_category", "product_container", "product_name", "country", "region",
    "state_or_province", "city", "postal_code", "order_date", "ship_date"]

_UNION = " UNION ALL ".join(
    f"SELECT CAST({rank} AS INTEGER) AS file_rank, line_number, {_REGIONAL_COLUMNS} FROM {table}"
    for rank, table in enumerate(["east_orders", "west_orders", "south_orders", "central_orders"], 1))

UNION_REGIONS_SQL = _UNION


def _trim(col: str) -> str:
    return f"trim({col}, {_WS})"


def _date(col: str) -> str:
    t = _trim(col)
    return (f"CAST(coalesce(try_strptime({t}, '%Y-%m-%d'), try_strptime({t}, '%m/%d/%Y')) AS DATE)")


TRIM_STRINGS_SQL = (
    "SELECT file_rank, line_number, "
    + ", ".join(f"{_trim(c)} AS {c}" for c in _TEXT_COLUMNS)
    + f" FROM ({_UNION}) u")

PAD_POSTAL_CODE_SQL = (
    f"SELECT file_rank, line_number, lpad({_trim('postal_code')}, "
    f"CAST(greatest(length({_trim('postal_code')}), 5) AS INTEGER), '0') AS postal_code "
    f"FROM ({_UNION}) u")

ROUND_MEASURES_SQL = (
    "SELECT file_rank, line_number, "
    + ", ".join(f"round_even({c} * 100.0, 0) / 100.0 AS {c}" for c in
                ["discount", "unit_price", "shipping_cost", "product_base_margin", "profit",
                 "sales"])
    + f" FROM ({_UNION}) u")

DEDUP_KEEP_FIRST_SQL = (
    "SELECT row_id, file_rank, line_number FROM ("
    "SELECT row_id, file_rank, line_number, row_number() OVER "
    f"(PARTITION BY row_id ORDER BY file_rank, line_number) AS rn FROM ({_UNION}) u) d "
    "WHERE rn = 1")

PARSE_DATES_SQL = (
    f"SELECT file_rank, line_number, {_date('order_date')} AS order_date, "
    f"{_date('ship_date')} AS ship_date FROM ({_UNION}) u")

SHIPPING_DAYS_SQL = (
    f"SELECT file_rank, line_number, CAST(date_diff('day', {_date('order_date')}, "
    f"{_date('ship_date')}) AS INTEGER) AS shipping_days FROM ({_UNION}) u")

FLAG_RETURNED_SQL = (
    "SELECT file_rank, line_number, coalesce(order_id IN (SELECT order_id FROM order_returns), "
    f"false) AS is_returned FROM ({_UNION}) u")

CONFORM_BATCH_COLUMNS_SQL = (
    "SELECT file_name, line_number, row_id, order_priority, discount, unit_price, shipping_cost, "
    "customer_id, customer_name, ship_mode, segment AS segment_name, product_category, "
    "product_sub_category, product_container, product_name, product_base_margin, country, "
    "region, state_or_province, city, postal_code, order_date, ship_date, profit, quantity, "
    "sales, order_id, CASE WHEN is_returned = 1 THEN true WHEN is_returned = 0 THEN false END "
    "AS is_returned FROM order_batches")

PENDING_FILES_SQL = (
    "SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS position "
    "FROM (SELECT DISTINCT file_name FROM order_batches WHERE file_name IS NOT NULL) f")

BY_QUERY = {
    "union_regions": UNION_REGIONS_SQL,
    "trim_strings": TRIM_STRINGS_SQL,
    "pad_postal_code": PAD_POSTAL_CODE_SQL,
    "round_measures": ROUND_MEASURES_SQL,
    "dedup_keep_first": DEDUP_KEEP_FIRST_SQL,
    "parse_dates": PARSE_DATES_SQL,
    "shipping_days": SHIPPING_DAYS_SQL,
    "flag_returned": FLAG_RETURNED_SQL,
    "conform_batch_columns": CONFORM_BATCH_COLUMNS_SQL,
    "pending_files": PENDING_FILES_SQL,
}


# -- cleaned lines, the warehouse rules and the wide star table --------------------------------
_MEDIAN_COLUMNS = ["discount", "unit_price", "shipping_cost", "product_base_margin", "profit",
                   "quantity", "sales", "shipping_days"]
_STAGING_COLUMNS = [
    "row_id", "order_priority", "discount", "unit_price", "shipping_cost", "customer_id",
    "customer_name", "ship_mode", "segment_name", "product_category", "product_sub_category",
    "product_container", "product_name", "product_base_margin", "country", "region",
    "state_or_province", "city", "postal_code", "order_date", "ship_date", "profit", "quantity",
    "sales", "order_id", "shipping_days", "is_returned"]


def _r2(col: str) -> str:
    return f"round_even({col} * 100.0, 0) / 100.0"


_BEFORE_FILL = (
    "SELECT row_id, "
    f"{_trim('order_priority')} AS order_priority, {_r2('discount')} AS discount, "
    f"{_r2('unit_price')} AS unit_price, {_r2('shipping_cost')} AS shipping_cost, customer_id, "
    f"{_trim('customer_name')} AS customer_name, {_trim('ship_mode')} AS ship_mode, "
    f"{_trim('customer_segment')} AS segment_name, {_trim('product_category')} AS product_category, "
    f"{_trim('product_sub_category')} AS product_sub_category, "
    f"{_trim('product_container')} AS product_container, {_trim('product_name')} AS product_name, "
    f"{_r2('product_base_margin')} AS product_base_margin, {_trim('country')} AS country, "
    f"{_trim('region')} AS region, {_trim('state_or_province')} AS state_or_province, "
    f"{_trim('city')} AS city, lpad({_trim('postal_code')}, "
    f"CAST(greatest(length({_trim('postal_code')}), 5) AS INTEGER), '0') AS postal_code, "
    f"{_date('order_date')} AS order_date, {_date('ship_date')} AS ship_date, "
    f"{_r2('profit')} AS profit, CAST(quantity_ordered_new AS DOUBLE) AS quantity, "
    f"{_r2('sales')} AS sales, order_id, "
    f"CAST(date_diff('day', {_date('order_date')}, {_date('ship_date')}) AS DOUBLE) AS shipping_days, "
    "coalesce(order_id IN (SELECT order_id FROM order_returns), false) AS is_returned "
    f"FROM ({DEDUP_KEEP_FIRST_SQL.replace('SELECT row_id, file_rank, line_number FROM (', 'SELECT * FROM (', 1).replace('SELECT row_id, file_rank, line_number, row_number()', 'SELECT *, row_number()', 1)}) d")

CLEAN_ORDERS_SQL = (
    f"WITH b AS ({_BEFORE_FILL}) SELECT "
    + ", ".join(f"coalesce({c}, (SELECT median({c}) FROM b)) AS {c}" if c in _MEDIAN_COLUMNS
                else c for c in _STAGING_COLUMNS)
    + " FROM b")

_LIMITS = [("customer_name", 100), ("product_name", 200), ("product_category", 100),
           ("product_sub_category", 100), ("product_container", 50), ("country", 100),
           ("region", 50), ("state_or_province", 100), ("city", 100), ("postal_code", 5),
           ("segment_name", 50), ("ship_mode", 50), ("order_priority", 50)]
_REQUIRED = ["row_id", "customer_id", "customer_name", "product_name", "product_category",
             "product_sub_category", "product_container", "country", "region",
             "state_or_province", "city", "postal_code", "segment_name", "ship_mode",
             "order_priority", "order_date", "ship_date"]
_WELL_FORMED = " AND ".join([f"{c} IS NOT NULL" for c in _REQUIRED]
                            + [f"length({c}) <= {n}" for c, n in _LIMITS])
_HAS_MANAGER = "region IN (SELECT region FROM region_managers WHERE region IS NOT NULL)"

_STAR_CTES = (
    f"WITH s AS ({CLEAN_ORDERS_SQL}), "
    f"w AS (SELECT * FROM s WHERE {_WELL_FORMED}), "
    "cust AS (SELECT customer_id, arg_min(customer_name, row_id) AS customer_name FROM w "
    "GROUP BY customer_id), "
    "pg AS (SELECT product_name, product_category, product_sub_category, product_container, "
    "sum(CAST(round(product_base_margin * 1000) AS BIGINT)) AS milli, "
    "count(product_base_margin) AS n, min(row_id) AS first_row FROM w GROUP BY ALL), "
    "prod AS (SELECT product_name, arg_min(product_category, first_row) AS product_category, "
    "arg_min(product_sub_category, first_row) AS product_sub_category, "
    "arg_min(product_container, first_row) AS product_container, "
    "arg_min(CASE WHEN n > 0 THEN CAST(((2 * milli + 10 * n) // (20 * n)) AS DECIMAL(18,0)) "
    "/ 100 END, first_row) AS margin FROM pg GROUP BY product_name), "
    f"mgr AS (SELECT region AS m_region, {_trim('manager')} AS manager_name FROM region_managers), "
    f"f AS (SELECT * FROM w WHERE {_HAS_MANAGER}) ")

STAR_WIDE_SQL = (
    _STAR_CTES
    + "SELECT f.row_id, f.order_id, f.customer_id, cust.customer_name, f.segment_name, "
    "f.product_name, prod.product_category, prod.product_sub_category, prod.product_container, "
    "CAST(prod.margin AS DECIMAL(5,2)) AS product_base_margin, f.country, f.region, "
    "f.state_or_province, f.city, f.postal_code, mgr.manager_name, f.ship_mode, f.order_priority, "
    "f.order_date, f.ship_date, CAST(year(f.order_date) AS INTEGER) AS year, "
    "CAST(quarter(f.order_date) AS INTEGER) AS quarter, "
    "CAST(month(f.order_date) AS INTEGER) AS month_number, strftime(f.order_date, '%B') AS month_name, "
    "CAST(strftime(f.order_date, '%U') AS INTEGER) AS week_number, "
    "CAST(f.sales AS DECIMAL(10,2)) AS sales, CAST(f.profit AS DECIMAL(10,2)) AS profit, "
    "CAST(round(CAST(f.quantity AS DECIMAL(18,3)), 0) AS INTEGER) AS quantity, "
    "CAST(f.discount AS DECIMAL(5,2)) AS discount, CAST(f.unit_price AS DECIMAL(10,2)) AS unit_price, "
    "CAST(f.shipping_cost AS DECIMAL(10,2)) AS shipping_cost, f.is_returned "
    "FROM f JOIN cust USING (customer_id) JOIN prod USING (product_name) "
    "JOIN mgr ON f.region = mgr.m_region")

LOAD_REJECTS_SQL = (
    f"WITH s AS ({CLEAN_ORDERS_SQL}), r AS (SELECT row_id, "
    + "coalesce(" + ", ".join(
        [f"CASE WHEN {c} IS NULL THEN 'not_null:{c}' END" for c in _REQUIRED]
        + [f"CASE WHEN length({c}) > {n} THEN 'length:{c}' END" for c, n in _LIMITS]
        + [f"CASE WHEN region IS NOT NULL AND NOT ({_HAS_MANAGER}) THEN 'manager:region' END"])
    + ") AS reason FROM s) SELECT row_id, reason FROM r WHERE reason IS NOT NULL")

_STAR = f"({STAR_WIDE_SQL})"

TOP_CUSTOMERS_IN_REGION_SQL = (
    "SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales, "
    "CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit, "
    "CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders "
    f"FROM {_STAR} x WHERE region = 'East' GROUP BY customer_name "
    "ORDER BY total_sales DESC, customer_name LIMIT 3")

TOP_SUBCATEGORIES_BY_ORDERS_SQL = (
    "SELECT product_sub_category, CAST(count(DISTINCT order_id) AS BIGINT) AS number_of_orders, "
    "CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales, CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit "
    f"FROM {_STAR} x GROUP BY product_sub_category "
    "ORDER BY number_of_orders DESC, product_sub_category LIMIT 3")

RANK_MANAGERS_SQL = (
    "SELECT manager_name, total_profit, CAST(rank() OVER (ORDER BY total_profit DESC) AS INTEGER) "
    "AS profit_rank FROM (SELECT manager_name, CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit "
    f"FROM {_STAR} x GROUP BY manager_name) t")

RANK_SUBCATEGORIES_SQL = (
    "SELECT product_sub_category, total_sales, sales_rank FROM (SELECT product_sub_category, "
    "total_sales, CAST(rank() OVER (ORDER BY total_sales DESC) AS INTEGER) AS sales_rank FROM ("
    "SELECT product_sub_category, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales "
    f"FROM {_STAR} x GROUP BY product_sub_category) t) r "
    "ORDER BY sales_rank, product_sub_category LIMIT 5")

MOST_RETURNED_SUBCATEGORY_SQL = (
    "SELECT product_sub_category, CAST(count(*) AS BIGINT) AS number_of_returns "
    f"FROM {_STAR} x WHERE is_returned GROUP BY product_sub_category "
    "ORDER BY number_of_returns DESC, product_sub_category LIMIT 1")

TOP_CUSTOMERS_SQL = (
    "SELECT customer_name, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales "
    f"FROM {_STAR} x GROUP BY customer_name ORDER BY total_sales DESC, customer_name LIMIT 10")

REGION_LINE_COUNTS_SQL = (
    f"SELECT region, CAST(count(*) AS BIGINT) AS lines FROM {_STAR} x GROUP BY region")

DAILY_STATE_SALES_SQL = (
    "SELECT order_date, state_or_province, CAST(sum(sales) AS DECIMAL(20,2)) AS sales "
    f"FROM {_STAR} x GROUP BY order_date, state_or_province")

WEEKLY_PRIORITY_PROFIT_SQL = (
    "SELECT year, week_number, printf('%d-W%02d', year, week_number) AS year_week, "
    "order_priority, CAST(sum(profit) AS DECIMAL(20,2)) AS profit "
    f"FROM {_STAR} x GROUP BY year, week_number, order_priority")

ABOVE_AVERAGE_SALES_SQL = (
    f"WITH x AS (SELECT * FROM {_STAR} y) SELECT row_id, quantity, sales FROM x "
    "WHERE quantity > 10 AND sales * (SELECT count(sales) FROM x) > (SELECT sum(sales) FROM x)")

CUSTOMER_SUMMARY_SQL = (
    "SELECT customer_id, customer_name, "
    "CAST(sum(CAST(profit AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_profit, "
    "CAST(sum(CAST(sales AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_sales, "
    "CAST(sum(CAST(discount AS DECIMAL(10,2))) AS DECIMAL(20,2)) AS total_discount "
    f"FROM ({CLEAN_ORDERS_SQL}) s GROUP BY customer_id, customer_name")

BY_QUERY.update({
    "clean_orders": CLEAN_ORDERS_SQL,
    "load_rejects": LOAD_REJECTS_SQL,
    "star_wide": STAR_WIDE_SQL,
    "top_customers_in_region": TOP_CUSTOMERS_IN_REGION_SQL,
    "top_subcategories_by_orders": TOP_SUBCATEGORIES_BY_ORDERS_SQL,
    "rank_managers": RANK_MANAGERS_SQL,
    "rank_subcategories": RANK_SUBCATEGORIES_SQL,
    "most_returned_subcategory": MOST_RETURNED_SUBCATEGORY_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "region_line_counts": REGION_LINE_COUNTS_SQL,
    "daily_state_sales": DAILY_STATE_SALES_SQL,
    "weekly_priority_profit": WEEKLY_PRIORITY_PROFIT_SQL,
    "above_average_sales": ABOVE_AVERAGE_SALES_SQL,
    "customer_summary": CUSTOMER_SUMMARY_SQL,
})


def _half_up_mean(col: str) -> str:
    """Exact mean of a 2-place column rounded half up, by integer arithmetic on cents."""
    cents = f"CAST(round(CAST({col} AS DECIMAL(18,2)) * 100) AS HUGEINT)"
    return (f"CAST(CAST(sign(sum({cents})) * ((2 * abs(sum({cents})) + count({col})) "
            f"// (2 * count({col}))) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2))")


DIM_CALENDAR_SQL = (
    _STAR_CTES
    + ", d AS (SELECT DISTINCT order_date AS full_date FROM w UNION "
    "SELECT DISTINCT ship_date FROM w) "
    "SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_id, full_date, "
    "CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter, "
    "CAST(month(full_date) AS INTEGER) AS month_number, strftime(full_date, '%B') AS month_name, "
    "CAST(strftime(full_date, '%U') AS INTEGER) AS week_number FROM d")

TABLE_ROW_COUNTS_SQL = (
    _STAR_CTES
    + "SELECT 'dim_calendar' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM "
    "(SELECT order_date FROM w UNION SELECT ship_date FROM w) "
    "UNION ALL SELECT 'dim_customers', count(*) FROM cust "
    "UNION ALL SELECT 'dim_product', count(*) FROM prod "
    "UNION ALL SELECT 'dim_geography', count(*) FROM (SELECT DISTINCT country, region, "
    "state_or_province, city, postal_code FROM w) "
    f"UNION ALL SELECT 'dim_manager', count(DISTINCT {_trim('manager')}) FROM region_managers "
    "UNION ALL SELECT 'dim_segment', count(DISTINCT segment_name) FROM w "
    "UNION ALL SELECT 'dim_shipmode', count(DISTINCT ship_mode) FROM w "
    "UNION ALL SELECT 'dim_orderpriority', count(DISTINCT order_priority) FROM w "
    "UNION ALL SELECT 'fact_orders', count(*) FROM f")

HIGH_WATER_MARKS_SQL = (
    _STAR_CTES + "SELECT CAST(coalesce(max(row_id), 0) AS BIGINT) AS max_row_id, "
    "CAST(coalesce(max(order_id), 0) AS BIGINT) AS max_order_id FROM f")

REGION_MEAN_SALES_SQL = (
    f"SELECT region, {_half_up_mean('sales')} AS mean_sales FROM {_STAR} x GROUP BY region")

REGION_SALES_DESCRIBE_SQL = (
    f"SELECT region, CAST(count(sales) AS BIGINT) AS lines, {_half_up_mean('sales')} AS mean_sales, "
    "CAST(round(CAST(median(CAST(round(sales * 100) AS BIGINT)) AS DECIMAL(20,1)) / 100, 2) "
    "AS DECIMAL(16,2)) AS median_sales, "
    "round(stddev_samp(CAST(sales AS DOUBLE)), 2) AS std_sales "
    f"FROM {_STAR} x GROUP BY region")

SUMMARY_BY_DIMENSION_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, "
    f"{_half_up_mean('discount')} AS avg_discount, {_half_up_mean('shipping_cost')} AS avg_shipping_cost, "
    "CAST(sum(profit) AS DECIMAL(20,2)) AS total_profit, CAST(sum(sales) AS DECIMAL(20,2)) AS total_sales "
    f"FROM {_STAR} x WHERE {d} IS NOT NULL GROUP BY {d}"
    for d in ["order_priority", "segment_name", "product_category", "product_sub_category",
              "state_or_province"])

_DAILY = f"({DAILY_STATE_SALES_SQL})"
CUMULATIVE_STATE_SALES_SQL = (
    f"WITH d AS (SELECT * FROM {_DAILY} q), "
    "g AS (SELECT dt.order_date, st.state_or_province FROM (SELECT DISTINCT order_date FROM d) dt, "
    "(SELECT DISTINCT state_or_province FROM d) st) "
    "SELECT g.order_date, g.state_or_province, CAST(sum(coalesce(d.sales, 0)) OVER "
    "(PARTITION BY g.state_or_province ORDER BY g.order_date) AS DECIMAL(20,2)) AS cumulative_sales "
    "FROM g LEFT JOIN d ON g.order_date = d.order_date AND g.state_or_province = d.state_or_province")

STATE_LEADERBOARD_SQL = (
    "SELECT order_date, position, state_or_province, cumulative_sales FROM ("
    "SELECT order_date, CAST(row_number() OVER (PARTITION BY order_date ORDER BY cumulative_sales "
    "DESC, state_or_province) AS INTEGER) AS position, state_or_province, cumulative_sales "
    f"FROM ({CUMULATIVE_STATE_SALES_SQL}) c) r WHERE position <= 10")

_WEEKLY = f"({WEEKLY_PRIORITY_PROFIT_SQL})"
CUMULATIVE_PRIORITY_PROFIT_SQL = (
    f"WITH d AS (SELECT year_week, order_priority, sum(profit) AS profit FROM {_WEEKLY} q "
    "GROUP BY year_week, order_priority), "
    "g AS (SELECT w.year_week, p.order_priority FROM (SELECT DISTINCT year_week FROM d) w, "
    "(SELECT DISTINCT order_priority FROM d) p) "
    "SELECT g.year_week, g.order_priority, CAST(sum(coalesce(d.profit, 0)) OVER "
    "(PARTITION BY g.order_priority ORDER BY g.year_week) AS DECIMAL(20,2)) AS cumulative_profit "
    "FROM g LEFT JOIN d ON g.year_week = d.year_week AND g.order_priority = d.order_priority")

PRIORITY_STANDINGS_SQL = (
    "SELECT year_week, CAST(row_number() OVER (PARTITION BY year_week ORDER BY cumulative_profit, "
    "order_priority) AS INTEGER) AS position, order_priority, cumulative_profit "
    f"FROM ({CUMULATIVE_PRIORITY_PROFIT_SQL}) c")

WEEKLY_PRIORITY_PROFIT_PIVOT_SQL = (
    "SELECT year_week, "
    + ", ".join(f"CAST(coalesce(sum(profit) FILTER (WHERE order_priority = '{v}'), 0) "
                f"AS DECIMAL(20,2)) AS {c}"
                for v, c in [("Critical", "critical"), ("High", "high"), ("Low", "low"),
                             ("Medium", "medium"), ("Not Specified", "not_specified")])
    + f" FROM {_WEEKLY} q GROUP BY year_week")

BY_QUERY.update({
    "dim_calendar": DIM_CALENDAR_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "high_water_marks": HIGH_WATER_MARKS_SQL,
    "region_mean_sales": REGION_MEAN_SALES_SQL,
    "region_sales_describe": REGION_SALES_DESCRIBE_SQL,
    "summary_by_dimension": SUMMARY_BY_DIMENSION_SQL,
    "cumulative_state_sales": CUMULATIVE_STATE_SALES_SQL,
    "state_leaderboard": STATE_LEADERBOARD_SQL,
    "cumulative_priority_profit": CUMULATIVE_PRIORITY_PROFIT_SQL,
    "priority_standings": PRIORITY_STANDINGS_SQL,
    "weekly_priority_profit_pivot": WEEKLY_PRIORITY_PROFIT_PIVOT_SQL,
})
