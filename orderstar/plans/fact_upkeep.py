"""Jobs that rewrite the stored fact: into few files, or with corrected amounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import cleaning as C
from orderstar.operators.star import fact_measures
from orderstar.sources.warehouse import Warehouse

CORRECTED = ["sales", "profit", "quantity", "discount", "unit_price", "shipping_cost"]
FILE_SIZE = "128m"


def compact_fact(wh: Warehouse, file_size: str = FILE_SIZE) -> DataFrame:
    """Rewrite the fact by order year into files of about ``file_size``; a row for each year.

    The old files stay the table's until the new ones are complete.
    """
    spark, setting = wh.spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, file_size)
    try:
        wh.replace("fact_orders", wh.read("fact_orders"))
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)
    lines = wh.read("fact_orders").select(
        F.floor(F.col("order_date_id") / 10000).cast("int").alias("order_year"), "sales",
        F.input_file_name().alias("file"))
    return lines.groupBy("order_year").agg(
        F.count("*").alias("lines"), F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("total_sales"),
        F.countDistinct("file").alias("files"))


def last_corrections(regional: DataFrame, increments: DataFrame, first_loaded: DataFrame,
                     loaded: DataFrame, rejected: DataFrame) -> DataFrame:
    """``row_id`` and the amounts of the last correction of each loaded line, typed as the fact's.

    A correction is a line that comes after the one that was loaded and has the same row id, order,
    customer and product. ``regional`` and ``increments`` hold all lines as they arrived;
    ``first_loaded`` has the row ids of the initial load, ``loaded`` those of the whole fact, and
    ``rejected`` the file names and row ids of incremental lines that could not enter.
    """
    def placed(lines: DataFrame, rank, file) -> DataFrame:
        cleaned = C.round_measures(C.trim_strings(lines, ["product_name"]))
        place = F.struct(rank.alias("rank"), file.alias("file"), F.col("line_number").cast("long").alias("line"))
        return cleaned.withColumn("is_returned", F.lit(None).cast("boolean")).select(
            place.alias("place"), "row_id", "customer_id", "product_name", *fact_measures(cleaned.withColumn(
                "is_returned", F.lit(None).cast("boolean"))))

    lines = placed(C.rename_regional(regional), F.col("file_rank"), F.lit("")).unionByName(
        placed(increments, F.lit(9), F.col("file_name")))
    # A line can only be corrected by another with its row id: few lines have one.
    repeated = C.repeated_hashes(lines, ["row_id"])
    lines, first_loaded, loaded = [C.split_by_hashes(rows, ["row_id"], repeated)[0] for rows in (
        lines, first_loaded.select("row_id"), loaded.select("row_id"))]
    early = first_loaded.withColumn("early", F.lit(True))
    refused = rejected.select("row_id", F.col("file_name").alias("_file"), F.lit(True).alias("refused"))
    lines = lines.join(loaded, "row_id", "left_semi").join(early, "row_id", "left")
    lines = lines.join(refused, (lines["row_id"] == refused["row_id"]) & (
        F.col("place.file") == F.col("_file")), "left").drop(refused["row_id"]).checkpoint()
    same = ["order_id", "customer_id", "product_name"]
    could_load = F.when(F.col("early"), F.col("place.rank") < 9).otherwise(
        (F.col("place.rank") == 9) & F.col("refused").isNull())
    origin = lines.where(could_load).groupBy("row_id").agg(
        F.min_by(F.struct("place", *same), "place").alias("origin"))
    later = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"origin.{c}") for c in same],
                   F.col("place") > F.col("origin.place"))
    return lines.join(origin, "row_id").where(later).groupBy("row_id").agg(
        F.max_by(F.struct(*CORRECTED), "place").alias("last")).select("row_id", "last.*")


def apply_corrections(wh: Warehouse, corrections: DataFrame) -> None:
    """Replace the amounts of the fact, and of the wide table, by those of ``corrections``.

    A null amount leaves the stored one. Rows without a correction stay as they are, and in place:
    they are written again without a shuffle.
    """
    new = corrections.select("row_id", *[F.col(c).alias(f"new_{c}") for c in CORRECTED]).checkpoint()
    hashes = new.select(F.xxhash64("row_id").alias("_hash"))
    for table in ("fact_orders", "star_wide"):
        rows = wh.read(table)
        corrected, others = C.split_by_hashes(rows, ["row_id"], hashes)
        wh.replace(table, others.unionByName(corrected.join(new, "row_id", "left").select(*[
            F.coalesce(f"new_{c}", c).alias(c) if c in CORRECTED else F.col(c) for c in rows.columns])),
            arranged=True)
