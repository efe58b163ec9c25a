"""One callable per named query: ``fn(spark, source_dir) -> DataFrame``.

``source_dir`` holds the raw tables (regional order tables, returns, managers
and the incremental order feed) as Parquet. Queries over the warehouse read
the stored star schema: the initial load runs once per input folder into a
warehouse below the session's ``spark.checkpoint.dir`` and later queries read
its tables. Loads that change the warehouse (incremental runs, the stream) run
on an extension of it, so every query sees the state it is defined on.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators import cleaning as C
from orderstar.operators import constraints as K
from orderstar.operators import customers as CU
from orderstar.operators import reports as R
from orderstar.operators import stats as S
from orderstar.operators import timeseries as TS
from orderstar.operators.corrections import ignored_corrections as differing_lines
from orderstar.operators.key_audit import PRIMARY_KEYS, audit_keys
from orderstar.operators.star import STAR_COLUMNS
from orderstar.plans import incremental as INC
from orderstar.plans import fact_upkeep
from orderstar.plans.cleaning_job import clean_regional, rows_before_fill
from orderstar.plans.initial_load import DONE_MARKER, run_initial_load
from orderstar.plans.spelling import load_keyed_file
from orderstar.session import work_folder
from orderstar.sources import buckets, tables
from orderstar.sources.warehouse import Warehouse

log = logging.getLogger("orderstar")
DATABASE = "orderstar"


# -- warehouses --------------------------------------------------------------------------
def initial_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after the initial load of ``source_dir`` (built on first use)."""
    root = work_folder(spark, source_dir, "warehouse")
    wh = Warehouse(spark, root)
    if not wh.exists(DONE_MARKER):
        run_initial_load(spark, source_dir, root,
                         export_dir=work_folder(spark, source_dir, "exports"))
    return wh


def scenario_warehouse(spark: SparkSession, source_dir: str, name: str, prepare,
                       base: Warehouse | None = None) -> Warehouse:
    """An extension of ``base``, or of the initial warehouse, on which ``prepare(wh)`` has run once."""
    root = work_folder(spark, source_dir, f"scenario_{name}")
    wh = (base or initial_warehouse(spark, source_dir)).extended_at(root)
    if not wh.exists("_scenario_done"):
        prepare(wh)
        wh.replace("_scenario_done", spark.createDataFrame([(1,)], "done int"))
    return wh


def star(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """Wide star rows (all columns or the ones named), read from the stored wide table."""
    wh = initial_warehouse(spark, source_dir)
    return wh.read("star_wide").select(*(columns or STAR_COLUMNS))


def staged_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = initial_warehouse(spark, source_dir)
    return wh.read("staging").select(*schemas.STAGING_COLUMNS)


def _inputs(spark, source_dir):
    return (tables.read_increments(spark, source_dir), tables.read_returns(spark, source_dir),
            tables.read_managers(spark, source_dir))


# -- cleaning steps over the regional lines ---------------------------------------------------
def union_regions(spark, source_dir):
    return tables.union_regions(spark, source_dir)


def trim_strings(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    text = C.string_columns(lines)
    return C.trim_strings(lines, text).select("file_rank", "line_number", *text)


def pad_postal_code(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    return C.pad_postal_code(lines).select("file_rank", "line_number", "postal_code")


def round_measures(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    return C.round_measures(lines).select("file_rank", "line_number", *C.ROUNDED_MEASURES)


def dedup_keep_first(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    seen = Observation()
    kept = C.dedup_keep_first(lines.observe(seen, F.count(F.lit(1)).alias("lines"))).select(
        "row_id", "file_rank", "line_number").checkpoint()
    log.info("dedup_keep_first removed %d repeated lines", seen.get["lines"] - kept.count())
    return kept


def parse_dates(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    return C.parse_dates(lines).select("file_rank", "line_number", "order_date", "ship_date")


def shipping_days(spark, source_dir):
    lines = C.parse_dates(tables.union_regions(spark, source_dir))
    return C.shipping_days(lines).select("file_rank", "line_number",
                                         F.col("shipping_days").cast("int"))


def flag_returned(spark, source_dir):
    lines = tables.union_regions(spark, source_dir)
    flagged = C.flag_returned(lines, tables.read_returns(spark, source_dir))
    return flagged.select("file_rank", "line_number", "is_returned")


def null_profile(spark, source_dir):
    return C.null_profile(rows_before_fill(spark, source_dir).drop("file_name"))


def _fill_report(spark, source_dir, exact: bool):
    rows = clean_regional(spark, source_dir, exact_median=exact).fill.report_rows()
    return spark.createDataFrame(rows, "column_name string, fill_value double, filled long")


def impute_median(spark, source_dir):
    return _fill_report(spark, source_dir, True)


def approx_impute_median(spark, source_dir):
    return _fill_report(spark, source_dir, False)


def clean_orders(spark, source_dir):
    return staged_lines(spark, source_dir)


def conform_batch_columns(spark, source_dir):
    return C.conform_batch_columns(tables.read_increments(spark, source_dir))


# -- the warehouse ------------------------------------------------------------------------
def check_constraints(spark, source_dir):
    return K.check_constraints(staged_lines(spark, source_dir),
                               tables.read_managers(spark, source_dir))


def initial_load(spark, source_dir):
    return initial_warehouse(spark, source_dir).read("fact_orders")


def bucketed_fact(spark, source_dir, n_buckets: int = 64):
    """The fact stored in buckets by row id, so a check of row ids opens only their buckets."""
    folder = work_folder(spark, source_dir, f"fact_in_{n_buckets}_buckets")
    table = f"fact_by_row_id_{folder.split('/')[-2]}_{n_buckets}"
    # a folder for each run: rows of an earlier run stay readable
    return buckets.store_in_buckets(initial_load(spark, source_dir), table,
                                    f"{folder}/{uuid.uuid4().hex}", "row_id", n_buckets)


def load_rejects(spark, source_dir):
    return initial_warehouse(spark, source_dir).read("load_rejects")


def _dim(name):
    def query(spark, source_dir):
        return initial_warehouse(spark, source_dir).read(name)
    query.__name__ = name
    query.__doc__ = f"The stored {name} table after the initial load."
    return query


dim_calendar = _dim("dim_calendar")
dim_customers = _dim("dim_customers")
dim_product = _dim("dim_product")
dim_geography = _dim("dim_geography")
dim_segment = _dim("dim_segment")
dim_shipmode = _dim("dim_shipmode")
dim_orderpriority = _dim("dim_orderpriority")
dim_manager = _dim("dim_manager")


def table_row_counts(spark, source_dir):
    wh = initial_warehouse(spark, source_dir)
    names = ["dim_calendar", "dim_customers", "dim_product", "dim_geography", "dim_manager",
             "dim_segment", "dim_shipmode", "dim_orderpriority", "fact_orders"]
    parts = [wh.read(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def high_water_marks(spark, source_dir):
    return R.high_water_marks(initial_warehouse(spark, source_dir).read("fact_orders"))


def create_warehouse(spark, source_dir, database: str = DATABASE):
    """Create absent tables (and the database) and list every declared column."""
    Warehouse(spark, initial_warehouse(spark, source_dir).root, database).create()
    rows = []
    for table in schemas.WAREHOUSE_TABLES:
        stored = [c for c in spark.catalog.listColumns(f"{database}.{table}") if not c.isPartition]
        rows += [(table, n, c.name, c.dataType.replace("bigint", "long"), c.nullable)
                 for n, c in enumerate(stored, start=1)]
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "nullable boolean")


# -- reports ------------------------------------------------------------------------------
def star_wide(spark, source_dir):
    return star(spark, source_dir)


def star_wide_by_year(spark, source_dir, years: list[int] | None = None):
    """The stored wide table, which is partitioned by order year; ``years`` opens only theirs."""
    rows = star(spark, source_dir)
    return rows if years is None else rows.where(F.col("year").isin(years))


def star_preview(spark, source_dir):
    return R.star_preview(star(spark, source_dir, [
        "row_id", "customer_name", "product_name", "product_category", "city",
        "state_or_province", "order_date", "manager_name", "sales", "profit", "is_returned"]))


def orders_with_returns_managers(spark, source_dir):
    return R.orders_with_returns_managers(staged_lines(spark, source_dir),
                                          tables.read_returns(spark, source_dir),
                                          tables.read_managers(spark, source_dir))


def customer_summary(spark, source_dir):
    return R.customer_summary(staged_lines(spark, source_dir))


def top_customers_in_region(spark, source_dir, region: str = "East", k: int = 3):
    rows = star(spark, source_dir, ["region", "customer_name", "sales", "profit", "order_id"])
    return R.top_customers_in_region(rows, region, k)


def top_subcategories_by_orders(spark, source_dir):
    rows = star(spark, source_dir, ["product_sub_category", "order_id", "sales", "profit"])
    return R.top_subcategories_by_orders(rows)


def above_average_sales(spark, source_dir):
    return R.above_average_sales(star(spark, source_dir, ["row_id", "quantity", "sales"]))


def monthly_large_line_averages(spark, source_dir):
    rows = star(spark, source_dir, ["quantity", "sales", "profit", "product_base_margin",
                                    "month_number", "month_name"])
    return R.monthly_large_line_averages(R.large_lines(rows))


def most_returned_subcategory(spark, source_dir):
    return R.most_returned_subcategory(star(spark, source_dir,
                                            ["product_sub_category", "is_returned"]))


def rank_subcategories(spark, source_dir):
    return R.rank_subcategories(star(spark, source_dir, ["product_sub_category", "sales"]))


def rank_managers(spark, source_dir):
    return R.rank_managers(star(spark, source_dir, ["manager_name", "profit"]))


def top_customers(spark, source_dir):
    return R.top_customers(star(spark, source_dir, ["customer_name", "sales"]))


def summary_by_dimension(spark, source_dir):
    return R.summary_by_dimension(star(spark, source_dir, R.SUMMARY_DIMENSIONS + [
        "discount", "shipping_cost", "profit", "sales"]))


def daily_state_sales(spark, source_dir):
    return TS.daily_state_sales(star(spark, source_dir, ["order_date", "state_or_province", "sales"]))


def weekly_priority_profit(spark, source_dir):
    return TS.weekly_priority_profit(star(spark, source_dir,
                                          ["year", "week_number", "order_priority", "profit"]))


def daily_state_sales_pivot(spark, source_dir):
    """One row per order date, one column per state (lower-case label), 0 where no sale."""
    daily = daily_state_sales(spark, source_dir)
    states = [r[0] for r in daily.select("state_or_province").distinct()
              .orderBy("state_or_province").collect()]
    return TS.pivot_zero_filled(daily, "order_date", "state_or_province", "sales", states,
                                {s: TS.column_label(s) for s in states})


PRIORITY_COLUMNS = {"Critical": "critical", "High": "high", "Low": "low", "Medium": "medium",
                    "Not Specified": "not_specified"}


def weekly_priority_profit_pivot(spark, source_dir):
    weekly = weekly_priority_profit(spark, source_dir)
    series = weekly.groupBy("year_week", "order_priority").agg(
        F.sum("profit").cast("decimal(20,2)").alias("profit"))
    return TS.pivot_zero_filled(series, "year_week", "order_priority", "profit",
                                list(PRIORITY_COLUMNS), PRIORITY_COLUMNS)


def cumulative_state_sales(spark, source_dir):
    return TS.cumulative_state_sales(daily_state_sales(spark, source_dir))


def cumulative_priority_profit(spark, source_dir):
    return TS.cumulative_priority_profit(weekly_priority_profit(spark, source_dir))


def state_leaderboard(spark, source_dir):
    return TS.state_leaderboard(cumulative_state_sales(spark, source_dir))


def priority_standings(spark, source_dir):
    return TS.priority_standings(cumulative_priority_profit(spark, source_dir))


# -- statistics ---------------------------------------------------------------------------
def region_line_counts(spark, source_dir):
    return R.region_line_counts(star(spark, source_dir, ["region"]))


def region_mean_sales(spark, source_dir):
    return R.region_mean_sales(star(spark, source_dir, ["region", "sales"]))


def region_sales_describe(spark, source_dir):
    return S.describe_by_group(star(spark, source_dir, ["region", "sales"]))


def correlation_pairs(spark, source_dir):
    return S.correlation_pairs(star(spark, source_dir, S.CORRELATION_COLUMNS))


def correlation_extremes(spark, source_dir):
    return S.correlation_extremes(correlation_pairs(spark, source_dir))


def sample_per_region(spark, source_dir, n: int = 500, seed: int = 42):
    rows = star(spark, source_dir, ["region", "row_id", "sales"])
    return S.sample_per_group(rows, "region", "row_id", n, seed).select("region", "row_id", "sales")


def normality_by_region(spark, source_dir):
    return S.normality_by_region(star(spark, source_dir, ["region", "row_id", "sales"]))


def kruskal_wallis_region(spark, source_dir):
    return S.kruskal_wallis(star(spark, source_dir, ["region", "sales"]), "region", "sales")


def histogram_by_region(spark, source_dir):
    return S.histogram_by_group(star(spark, source_dir, ["region", "sales"]))


def box_summary_by_region(spark, source_dir):
    return S.box_summary_by_group(star(spark, source_dir, ["region", "sales"]))


def mean_error_bands(spark, source_dir):
    return S.mean_error_bands(star(spark, source_dir, ["region", "sales"]))


def approx_region_quartiles(spark, source_dir):
    return S.approx_quartiles(star(spark, source_dir, ["region", "sales"]))


def regional_sales_tests(spark, source_dir):
    return S.regional_sales_tests(star(spark, source_dir, ["region", "row_id", "sales"]))


def cohort_region_comparison(spark, source_dir, max_row_id: int = 26389, months=(1, 6)):
    rows = star(spark, source_dir, ["region", "row_id", "sales", "month_number"])
    return S.regional_sales_tests(S.cohort_lines(rows, max_row_id, months))


def _model_dir(spark, source_dir):
    return work_folder(spark, source_dir, "profit_model")


# -- incremental loads --------------------------------------------------------------------
def pending_files(spark, source_dir):
    wh = initial_warehouse(spark, source_dir)
    return INC.pending_files(wh, tables.read_increments(spark, source_dir))


def refresh_dimensions(spark, source_dir):
    """Rows the next pending file would add to the dimensions of the initial warehouse."""
    wh = initial_warehouse(spark, source_dir)
    batches, returns, managers = _inputs(spark, source_dir)
    name = INC.next_pending(wh, batches)
    if name is None:
        return spark.createDataFrame([], "dimension string, natural_key string, value string")
    staged = INC.clean_files(batches.where(F.col("file_name") == name), returns)
    return INC.additions_report(INC.dimension_additions(wh, INC.well_formed_lines(staged)))


def _one_file(spark, source_dir):
    batches, returns, managers = _inputs(spark, source_dir)
    return scenario_warehouse(spark, source_dir, "one_file",
                              lambda wh: INC.incremental_load(spark, wh, batches, returns, managers))


def incremental_load(spark, source_dir):
    """Fact rows appended by one incremental run on the initial warehouse."""
    return _one_file(spark, source_dir).added("fact_orders")


def _caught_up(spark, source_dir):
    batches, returns, managers = _inputs(spark, source_dir)
    return scenario_warehouse(spark, source_dir, "catch_up",
                              lambda wh: INC.catch_up(spark, wh, batches, returns, managers))


def incremental_catchup(spark, source_dir):
    return _caught_up(spark, source_dir).read("fact_orders")


def load_ledger(spark, source_dir):
    return _caught_up(spark, source_dir).read("loaded_files")


def increment_rejects(spark, source_dir):
    return _caught_up(spark, source_dir).read_or_empty("increment_rejects")


def increment_rejects_by_reason(spark, source_dir):
    """Rejected incremental lines counted per file and reason after the catch-up."""
    from orderstar.operators.constraints import reason_counts
    wh = _caught_up(spark, source_dir)
    return reason_counts(wh.read_or_empty("increment_rejects"), wh.read("loaded_files"))


def load_audit(spark, source_dir):
    return _caught_up(spark, source_dir).read_or_empty("load_audit")


def load_counter_orders(spark, source_dir):
    """Star rows of the hand-keyed counter orders, matched without regard to case and accents."""
    lines = tables.read_table(spark, source_dir, "counter_orders").withColumn(
        "file_name", F.lit("counter_orders"))
    returns, managers = _inputs(spark, source_dir)[1:]
    wh = scenario_warehouse(spark, source_dir, "counter_orders", lambda wh: load_keyed_file(
        spark, wh, "counter_orders", lines, returns, managers))
    return wh.added("star_wide").select(*STAR_COLUMNS)


def audit_warehouse(spark, source_dir):
    """How many stored rows break each declared key after the catch-up."""
    wh = _caught_up(spark, source_dir)
    return audit_keys({table: wh.read(table) for table in PRIMARY_KEYS})


def ignored_corrections(spark, source_dir):
    """Regional and incremental lines with other amounts than the version that the fact kept."""
    regions = F.array(*[F.lit(t.removesuffix("_orders").title()) for t in tables.REGIONAL_TABLES])
    columns = ["source", "line_number", "row_id", "sales", "profit"]
    regional = tables.union_regions(spark, source_dir).withColumn(
        "source", F.element_at(regions, F.col("file_rank")))
    increments = tables.read_increments(spark, source_dir).withColumnRenamed("file_name", "source")
    return differing_lines(regional.select(*columns).unionByName(increments.select(*columns)),
                           incremental_catchup(spark, source_dir))


def compact_fact(spark, source_dir, file_size: str = fact_upkeep.FILE_SIZE):
    """The fact after the catch-up, rewritten by order year: lines, sales and files of each year."""
    wh = scenario_warehouse(spark, source_dir, "compacted", lambda wh: None, _caught_up(spark, source_dir))
    return fact_upkeep.compact_fact(wh, file_size)


def apply_corrections(spark, source_dir):
    """All fact rows after later versions of their lines have replaced the amounts."""
    caught_up = _caught_up(spark, source_dir)

    def correct(wh):
        fact_upkeep.apply_corrections(wh, fact_upkeep.last_corrections(
            tables.union_regions(spark, source_dir), tables.read_increments(spark, source_dir),
            initial_load(spark, source_dir), wh.read("fact_orders"), caught_up.read_or_empty("increment_rejects")))

    wh = scenario_warehouse(spark, source_dir, "corrected", correct, caught_up)
    return wh.read("fact_orders").select("row_id", *fact_upkeep.CORRECTED)


def customer_retention(spark, source_dir):
    """Returning customers by month of their first order, over all loaded lines."""
    return CU.customer_retention(_caught_up(spark, source_dir).read("star_wide"))


def products_bought_together(spark, source_dir):
    return CU.products_bought_together(star(spark, source_dir, ["order_id", "product_name"]))


# -- reports job and derived batches --------------------------------------------------------
def eda_report(spark, source_dir, output_dir: str | None = None):
    from orderstar.plans.eda import run_eda_report
    out = output_dir or work_folder(spark, source_dir, "eda_reports")
    return run_eda_report(spark, star(spark, source_dir), out)


def derive_order_batches(spark, source_dir, output_dir: str | None = None):
    from orderstar.plans.derive_batches import run_derive_batches
    wh = initial_warehouse(spark, source_dir)
    out = output_dir or work_folder(spark, source_dir, f"derived_batches_{uuid.uuid4().hex}")
    return run_derive_batches(spark, wh, tables.read_managers(spark, source_dir), out)


__all__ = [n for n in dir() if not n.startswith("_") and n not in {
    "annotations", "logging", "DataFrame", "SparkSession", "F"}]
