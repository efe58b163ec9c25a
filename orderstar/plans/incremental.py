"""Incremental loads: pending order files, into the warehouse of the initial load.

A run (:func:`load_files`) takes one file or many in a single pass:

1. stages the files' cleaned lines, each with its outcome decided against the
   warehouse as it stands before the run: ``skip`` (row id already in the
   fact, or inserted from an earlier file), ``insert``, or ``reject`` with the first
   broken rule. No rule depends on what other files bring, so many files in one run
   give the same tables as one run each, in file-name order;
2. adds the customers, places, products and dates the files bring;
3. appends the ``insert`` lines to the fact and the ``reject`` lines to the
   rejects, both insert-if-absent;
4. records per-file counts, then the files in the ledger, then empties staging.

A failure at any step is repaired by running again: the staged decisions are
reused, every write skips what is already stored, and a file counts as loaded
only once its ledger row exists. Segments, priorities, ship modes and managers
are never added by increments; lines with new values are rejected.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar import schemas
from orderstar.functions.dates import ISO_DATE
from orderstar.operators import cleaning as C
from orderstar.operators import constraints as K
from orderstar.operators import dimensions as Dm
from orderstar.plans.initial_load import append_lines, insert_dimensions, read_dimensions
from orderstar.sources.warehouse import Warehouse


@dataclass
class FileLoad:
    file_name: str
    lines: int
    repeats_removed: int
    skipped_existing: int
    rejected: int
    inserted: int


def pending_files(wh: Warehouse, batches: DataFrame) -> DataFrame:
    """(file_name, position) of files not in the ledger, in ascending name order.

    The window runs over one row per pending file name, a bounded list.
    """
    names = batches.select("file_name").where(F.col("file_name").isNotNull()).distinct()
    if wh.exists("loaded_files"):
        ledger = wh.read("loaded_files").select(F.col("file_name").alias("_loaded"))
        names = names.join(ledger, names["file_name"] == ledger["_loaded"], "left_anti")
    return names.withColumn("position", F.row_number().over(Window.orderBy("file_name")).cast("int"))


def next_pending(wh: Warehouse, batches: DataFrame) -> str | None:
    row = pending_files(wh, batches).where(F.col("position") == 1).first()
    return row["file_name"] if row else None


def clean_files(lines: DataFrame, returns: DataFrame, work: Warehouse | None = None,
                name: str = "increment_before_fill") -> DataFrame:
    """Clean the lines of one or more increment files, each file on its own.

    Within a file, repeats keep the lowest line number; dates are ISO only; the
    line's own return flag wins over the returns list; numeric gaps take the
    file's own medians. Cleaning needs nothing from the warehouse.
    """
    conformed = C.conform_batch_columns(lines)
    cleaned = C.clean_lines(conformed, returns, order=("line_number",), date_formats=(ISO_DATE,),
                            keep_flag=True, key=("file_name", "row_id"))
    before = C.to_staging_layout(cleaned, extra=["file_name"])
    before = (work.materialize(name, before) if work is not None
              else before.checkpoint(eager=True))
    return C.fill_group_medians(before, "file_name")


def decide_outcomes(wh: Warehouse, staged: DataFrame, managers: DataFrame) -> DataFrame:
    """Add ``outcome`` and ``reason`` to staged lines, judged against the stored warehouse."""
    loaded = wh.loaded_ids(staged).select(F.col("row_id").alias("_loaded_id"), F.lit(True).alias("_loaded"))
    x = staged.join(loaded, staged["row_id"] == loaded["_loaded_id"], "left").drop("_loaded_id")
    x, unknown = K.unknown_value_rules(x, read_dimensions(wh))
    x = K.with_violations(x, managers, extra_rules=unknown)
    # of the files with a valid line of a row id, the first one inserts it
    valid = F.size("violations") == 0
    first = x.where(valid).groupBy(F.col("row_id").alias("_valid_id")).agg(
        F.min("file_name").alias("_first_file"))
    x = x.join(first, x["row_id"] == first["_valid_id"], "left")
    outcome = (F.when(F.col("_loaded").isNotNull() | (F.col("_first_file") < F.col("file_name")),
                      F.lit("skip"))
               .when(valid, F.lit("insert")).otherwise(F.lit("reject")))
    x = x.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "reject", K.first_reason()))
    return x.select(*[f.name for f in schemas.STAGED_BATCH.fields])


def stage_files(wh: Warehouse, names: list[str], lines: DataFrame, returns: DataFrame,
                managers: DataFrame, cleaned: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Staged lines of the files with their outcomes, and whether an earlier try staged them.

    If an earlier try staged only some of the files, the result has these alone. ``cleaned``
    may hold the lines already cleaned.
    """
    def stored():
        return wh.read("staging").where(F.col("file_name").isin(names))
    if wh.exists("staging") and not stored().isEmpty():
        return stored(), True
    staged = clean_files(lines, returns, work=wh) if cleaned is None else cleaned
    # An unfinished write of staging doesn't count as a table.
    wh.replace("staging", decide_outcomes(wh, staged, managers))
    return stored(), False


def dimension_additions(wh: Warehouse, well_formed: DataFrame) -> dict[str, DataFrame]:
    """Customer, place, product and date rows of the lines that the warehouse lacks.

    A new customer takes the name of its lowest-row-id line in the first file that has it,
    and a new product that line's attributes and margin (no averaging).
    """
    first = F.struct("file_name", "row_id")
    candidates = {
        "dim_customers": (Dm.customer_rows(well_formed, first), ["customer_id"]),
        "dim_geography": (Dm.place_rows(well_formed), Dm.PLACE_COLUMNS),
        "dim_product": (Dm.first_line_products(well_formed, first), ["product_name"]),
        "dim_calendar": (Dm.calendar_rows(Dm.line_dates(well_formed)), ["date_id"]),
    }
    out = {}
    for table, (rows, natural) in candidates.items():
        stored = wh.read_or_empty(table).select(*natural)
        out[table] = rows.join(stored, [rows[c].eqNullSafe(stored[c]) for c in natural], "left_anti")
    return out


def additions_report(additions: dict[str, DataFrame]) -> DataFrame:
    """(dimension, natural_key, value) for the rows a refresh adds."""
    cust = additions["dim_customers"].select(
        F.lit("customer").alias("dimension"), F.col("customer_id").cast("string").alias("natural_key"),
        F.col("customer_name").alias("value"))
    prod = additions["dim_product"].select(
        F.lit("product").alias("dimension"), F.col("product_name").alias("natural_key"),
        F.col("product_base_margin").cast("decimal(5,2)").cast("string").alias("value"))
    geo = additions["dim_geography"].select(
        F.lit("geography").alias("dimension"),
        F.concat_ws("|", *[F.col(c) for c in Dm.PLACE_COLUMNS]).alias("natural_key"),
        F.lit(None).cast("string").alias("value"))
    cal = additions["dim_calendar"].select(
        F.lit("calendar").alias("dimension"), F.col("date_id").cast("string").alias("natural_key"),
        F.lit(None).cast("string").alias("value"))
    return cust.unionByName(prod).unionByName(geo).unionByName(cal)


def well_formed_lines(staged: DataFrame) -> DataFrame:
    shape = K.shape_rules()
    return staged.where(F.size(K.broken_list(shape)) == 0)


def load_files(spark: SparkSession, wh: Warehouse, names: list[str], lines: DataFrame,
               returns: DataFrame, managers: DataFrame,
               cleaned: DataFrame | None = None) -> list[FileLoad]:
    """Load the named files, whose lines ``lines`` holds, in one pass.

    After a failed run only the files that it staged are finished; the others stay pending.
    """
    # ``staged`` is a scan of the stored staging table: each reader below rescans only
    # the columns it needs instead of holding the files' lines in executor storage
    staged, resumed = stage_files(wh, names, lines, returns, managers, cleaned)

    insert_dimensions(wh, dimension_additions(wh, well_formed_lines(staged)))

    to_insert = staged.where(F.col("outcome") == "insert").drop("file_name", "outcome", "reason")
    rejects = staged.where(F.col("outcome") == "reject").select("file_name", "row_id", "reason")

    def append_fact():
        # A first try decided "insert" against the fact as stored, so none of these
        # row ids can be there yet; only a resumed try must look the keys up again.
        append_lines(wh, to_insert, managers, check=resumed)

    def append_rejects():
        wh.insert_if_absent("increment_rejects", rejects, ["file_name", "row_id"], count=False)

    def audit_counts():
        kept = staged.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("kept"),
            *[F.count_if(F.col("outcome") == o).alias(o) for o in ("skip", "reject", "insert")])
        counts = (lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
                  .join(kept, "file_name").orderBy("file_name"))
        # one row per file
        return [FileLoad(r["file_name"], r["lines"], r["lines"] - r["kept"], r["skip"], r["reject"],
                         r["insert"]) for r in counts.collect()]

    # the fact, the rejects and the counts are independent: run them as concurrent jobs
    with ThreadPoolExecutor(max_workers=3) as pool:
        jobs = [pool.submit(append_fact), pool.submit(append_rejects), pool.submit(audit_counts)]
        loads = [j.result() for j in jobs][2]
    audit = spark.createDataFrame([astuple(load) for load in loads], schemas.LOAD_AUDIT)
    wh.insert_if_absent("load_audit", audit, ["file_name"], count=False)

    record_loaded(spark, wh, [load.file_name for load in loads])
    wh.truncate("staging")
    return loads


def record_loaded(spark: SparkSession, wh: Warehouse, names: list[str]) -> None:
    """Append the files to the ledger with the next ids and the current time (once per file)."""
    wh.create_table("loaded_files", schemas.WAREHOUSE["loaded_files"])
    ledger = wh.read("loaded_files")
    known = {r["file_name"] for r in ledger.where(F.col("file_name").isin(names)).collect()}
    last = ledger.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = [(last + n, name) for n, name in enumerate([n for n in names if n not in known], 1)]
    if new:
        wh.append("loaded_files", spark.createDataFrame(new, "id long, file_name string")
                  .withColumn("loaded_at", F.current_timestamp()))


def incremental_load(spark: SparkSession, wh: Warehouse, batches: DataFrame, returns: DataFrame,
                     managers: DataFrame) -> FileLoad | None:
    """Load the smallest pending file name; None when nothing is pending."""
    loads = catch_up(spark, wh, batches, returns, managers, max_files=1)
    return loads[0] if loads else None


def catch_up(spark: SparkSession, wh: Warehouse, batches: DataFrame, returns: DataFrame,
             managers: DataFrame, max_files: int | None = None) -> list[FileLoad]:
    """Load every pending file (or the first ``max_files``); the loads come in file-name order.

    All go in one pass, after those that a failed run left staged.
    """
    # one row per pending file: the list is bounded by the number of files in the feed
    names = [r["file_name"] for r in pending_files(wh, batches).orderBy("position").collect()]
    names = names if max_files is None else names[:max_files]
    loads: list[FileLoad] = []
    while names:
        lines = batches.where(F.col("file_name").isin(names))
        loads += load_files(spark, wh, names, lines, returns, managers)
        done = {load.file_name for load in loads}
        names = [name for name in names if name not in done]
    return sorted(loads, key=lambda load: load.file_name)
