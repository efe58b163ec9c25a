"""Matching of hand-keyed text against the warehouse, whatever its case and accents.

Two texts match when the root Unicode collation finds no primary difference between
them. The lines of a file take over the stored spelling of what they match before they
load, so the load itself stays as it is, with exact lookups. Only distinct values are matched,
never line against line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import constraints as K
from orderstar.operators.dimensions import PLACE_COLUMNS
from orderstar.plans.incremental import FileLoad, clean_files, load_files
from orderstar.sources.warehouse import Warehouse

COLLATION = "UNICODE_CI_AI"

# Dimension -> the text columns that are looked up in it, as one value.
LOOKED_UP = {
    "dim_product": ["product_name"], "dim_geography": PLACE_COLUMNS,
    "dim_segment": ["segment_name"], "dim_orderpriority": ["order_priority"],
    "dim_shipmode": ["ship_mode"],
}
# Dimensions to which a file may add values.
GROWING = ("dim_product", "dim_geography")


def closest_spelling(values: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` and ``spelling``, a struct of them as stored, for each value that has a match.

    An exactly equal stored value wins, else the first by code point.
    """
    kept = stored.select(F.struct(*columns).alias("kept")).distinct()
    same = [F.collate(F.col(c), COLLATION) == F.collate(F.col(f"kept.{c}"), COLLATION)
            for c in columns]
    value = F.struct(*columns)
    return (values.select(*columns).distinct().join(kept, same)
            .groupBy(*columns)
            .agg(F.min(F.struct((value != F.col("kept")).alias("differs"), "kept")).alias("best"))
            .select(*columns, F.col("best.kept").alias("spelling")))


def first_spelling(lines: DataFrame, columns: list[str]) -> DataFrame:
    """One spelling of each group of matching values: that of the line with the lowest row id."""
    keys = [F.collate(F.col(c), COLLATION).alias(f"_{c}") for c in columns]
    return (lines.groupBy(*keys).agg(F.min_by(F.struct(*columns), "row_id").alias("first"))
            .select("first.*"))


def take_stored_spelling(lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Cleaned lines with every looked-up text spelled as the dimensions spell it.

    New products and places are spelled as on their well-formed line with the lowest row id.
    Lines that aren't well formed as keyed stay as they are, and so are still rejected.
    """
    well_formed = F.size(K.broken_list(K.shape_rules())) == 0
    lines = lines.withColumn("_well_formed", well_formed).checkpoint()
    for table, columns in LOOKED_UP.items():
        candidates = lines.where("_well_formed").select("row_id", *columns)
        spellings = closest_spelling(candidates, wh.read(table), columns)
        if table in GROWING:
            new = candidates.join(spellings, columns, "left_anti")
            spellings = spellings.unionByName(
                closest_spelling(new, first_spelling(new, columns), columns))
        respelled = lines.join(spellings, columns, "left")
        lines = respelled.select(*[
            F.when(F.col("_well_formed"), F.coalesce(F.col(f"spelling.{c}"), F.col(c)))
            .otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in lines.columns])
    return lines.drop("_well_formed")


def managers_by_spelling(lines: DataFrame, managers: DataFrame) -> DataFrame:
    """The manager list with each region spelled as the lines spell it."""
    regions = closest_spelling(lines.where("region IS NOT NULL"), managers, ["region"])
    return (regions.select(F.col("region").alias("_keyed"), F.col("spelling.region").alias("region"))
            .join(managers, "region").select(F.col("_keyed").alias("region"), "manager"))


def load_keyed_file(spark: SparkSession, wh: Warehouse, file_name: str, lines: DataFrame,
                    returns: DataFrame, managers: DataFrame) -> FileLoad:
    """Load one file as any incremental file, but match its texts without case and accents."""
    cleaned = take_stored_spelling(clean_files(lines, returns, work=wh), wh).checkpoint()
    return load_files(spark, wh, [file_name], lines, returns, managers_by_spelling(cleaned, managers),
                      cleaned)[0]
