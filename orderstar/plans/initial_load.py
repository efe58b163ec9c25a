"""Initial load: regional order tables -> staging, eight dimensions, fact and rejects.

Order of writes: warehouse tables (created when absent), staging, the CSV
exports, the dimensions, then the fact and the rejects. Each dimension and the
fact are written with insert-if-absent, so running the job again leaves the
same tables, and a retry after a failure at any step completes the load.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.operators import constraints as K
from orderstar.operators import dimensions as Dm
from orderstar.operators.keys import assign_surrogate_keys
from orderstar.operators.star import resolve_lines, star_view
from orderstar.plans.cleaning_job import CleanResult, clean_regional
from orderstar.session import setting
from orderstar.sources import csv_files, tables
from orderstar.sources.warehouse import Warehouse, id_folder

DONE_MARKER = "_initial_load_done"
LOOKUP_ROWS = 200_000  # a dimension of at most so many rows is sent to every task

# Dimension table -> (surrogate key column, natural key columns)
DIM_KEYS = {
    "dim_calendar": (None, ["date_id"]),
    "dim_customers": ("customer_key", ["customer_id"]),
    "dim_product": ("product_key", ["product_name"]),
    "dim_geography": ("geography_id", Dm.PLACE_COLUMNS),
    "dim_segment": ("segment_id", ["segment_name"]),
    "dim_shipmode": ("shipmode_id", ["ship_mode"]),
    "dim_orderpriority": ("orderpriority_id", ["order_priority"]),
    "dim_manager": ("manager_id", ["manager_name"]),
}


@dataclass
class LoadResult:
    warehouse: Warehouse
    clean: CleanResult | None = None
    inserted: dict = field(default_factory=dict)
    row_counts: dict = field(default_factory=dict)


def insert_dimension(wh: Warehouse, table: str, rows: DataFrame, count: bool = False) -> int | None:
    """Insert natural rows absent from a dimension, numbering new keys after the stored maximum.

    New rows are checkpointed while keys are assigned, so a retried task cannot
    renumber them; stored keys never change.
    """
    key, natural = DIM_KEYS[table]
    stored_rows, start = wh.stats(table, key)
    if stored_rows:
        stored = wh.read(table)
        rows = rows.join(stored.select(*natural),
                         [rows[c].eqNullSafe(stored[c]) for c in natural], "left_anti")
    if key is not None:
        rows = assign_surrogate_keys(rows, key, None, start)
    wh.append(table, rows)
    return wh.count(table) - stored_rows if count else None


def insert_dimensions(wh: Warehouse, rows_by_table: dict[str, DataFrame], parallel: int = 8,
                      count: bool = False) -> dict:
    """Insert into several dimensions; independent tables run as concurrent Spark jobs."""
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {t: pool.submit(insert_dimension, wh, t, r, count)
                   for t, r in rows_by_table.items()}
        return {t: f.result() for t, f in futures.items()}


def dimension_rows(well_formed: DataFrame, managers: DataFrame) -> dict[str, DataFrame]:
    """Natural rows of every dimension, from well-formed staged lines and the manager list."""
    return {
        "dim_calendar": Dm.calendar_rows(Dm.line_dates(well_formed)),
        "dim_customers": Dm.customer_rows(well_formed),
        "dim_product": Dm.product_rows(well_formed),
        "dim_geography": Dm.place_rows(well_formed),
        "dim_segment": Dm.value_rows(well_formed, "segment_name"),
        "dim_shipmode": Dm.value_rows(well_formed, "ship_mode"),
        "dim_orderpriority": Dm.value_rows(well_formed, "order_priority"),
        "dim_manager": Dm.manager_rows(managers),
    }


def read_dimensions(wh: Warehouse) -> dict[str, DataFrame]:
    return {t: wh.read(t) for t in schemas.DIMENSION_TABLES}


def append_lines(wh: Warehouse, lines: DataFrame, managers: DataFrame, check: bool = True) -> None:
    """Add staged lines to the fact, to the wide table ``star_wide`` and to the loaded ids.

    Reports read the wide table instead of joining the fact to the dimensions each time. Rows are
    brought into order by year while they still have keys for texts; the texts of the wide table
    are filled in where the rows lie. Lines already stored are left out, unless ``check`` is false
    because the caller knows that there are none. The ids come last, so a failure before them
    leaves the whole step to be repeated.
    """
    dims = read_dimensions(wh)
    small = {t for t in dims if t != "dim_customers" and dims[t].count() <= LOOKUP_ROWS}
    dims = {t: F.broadcast(d) if t in small else d for t, d in dims.items()}
    rows = wh.materialize("resolved_lines", resolve_lines(lines, dims, managers), like="fact_orders")
    wh.insert_if_absent("fact_orders", rows, ["row_id"], count=False, check=check, arranged=True)
    # A join with a large dimension moves the rows again.
    in_place = {"dim_product", "dim_geography"} <= small
    # With their texts, rows are many times as large as stored: small pieces are sorted in memory.
    with setting(wh.spark, "spark.sql.files.maxPartitionBytes", "16m"):
        wh.insert_if_absent("star_wide", star_view(rows, dims), ["row_id"], count=False, check=check,
                            arranged=in_place)
    ids = rows.select("row_id").withColumn("id_folder", id_folder())
    wh.insert_if_absent("loaded_ids", ids, ["row_id"], count=False, check=check)


def run_initial_load(spark: SparkSession, source_dir: str, root: str,
                     export_dir: str | None = None, database: str | None = None) -> LoadResult:
    wh = Warehouse(spark, root, database)
    wh.create()
    result = LoadResult(wh)

    managers = tables.read_managers(spark, source_dir)
    clean = clean_regional(spark, source_dir, work=wh)
    result.clean = clean
    # every rule is checked once, here; later steps filter on the stored outcome and reason
    checked = K.with_violations(clean.staged, managers)
    wh.replace("staging", checked.withColumns({
        "reason": K.first_reason(),
        "outcome": F.when(F.size("violations") == 0, "insert").otherwise("reject")}))
    staged = wh.read("staging")

    def export():
        csv_files.write_csv(staged.drop("file_name", "outcome", "reason"),
                            f"{export_dir}/orders_clean", compression="gzip")
        csv_files.write_csv(tables.read_returns(spark, source_dir), f"{export_dir}/returns")
        csv_files.write_csv(managers, f"{export_dir}/managers")

    # the exports read only staging and the raw lists: they run beside the dimension inserts
    exporter = ThreadPoolExecutor(max_workers=1)
    exported = exporter.submit(export) if export_dir else None

    well_formed = staged.where(F.col("reason").isNull() | (F.col("reason") == K.MANAGER_RULE))
    result.inserted.update(insert_dimensions(wh, dimension_rows(well_formed, managers)))

    before = wh.count("fact_orders")
    append_lines(wh, staged.where("outcome = 'insert'"), managers)
    result.inserted["fact_orders"] = wh.count("fact_orders") - before
    rejects = staged.where("outcome = 'reject'").select("row_id", "reason")
    result.inserted["load_rejects"] = wh.insert_if_absent("load_rejects", rejects, ["row_id"])
    if exported is not None:
        exported.result()
    exporter.shutdown()

    wh.create_table("loaded_files", schemas.WAREHOUSE["loaded_files"])
    wh.register()
    result.row_counts = table_row_counts(wh)
    wh.replace(DONE_MARKER, spark.createDataFrame([(1,)], "done int"))
    return result


def table_row_counts(wh: Warehouse) -> dict[str, int]:
    names = ["dim_calendar", "dim_customers", "dim_product", "dim_geography", "dim_manager",
             "dim_segment", "dim_shipmode", "dim_orderpriority", "fact_orders"]
    return {n: wh.count(n) for n in names}
