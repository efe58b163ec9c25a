"""Readers of the raw input tables, each with a declared schema.

Parquet binds columns by name, so a declared schema both documents the layout
and prunes the scan to exactly the columns named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar import schemas

# Regional order tables in file rank order: East, West, South, Central.
REGIONAL_TABLES = ("east_orders", "west_orders", "south_orders", "central_orders")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str, schema=None,
               required=None) -> DataFrame:
    """The table with the declared ``schema``.

    A column that is ``required`` (by default, every declared one) but not in the stored table
    stops the job with its name; read with a schema alone, it would be null throughout.
    """
    stored = spark.read.parquet(table_path(source_dir, name))
    if schema is None:
        return stored
    missing = [c for c in required or schema.fieldNames() if c not in stored.columns]
    if missing:
        raise ValueError(f"table {name} lacks required column(s): {', '.join(missing)}")
    return spark.read.schema(schema).parquet(table_path(source_dir, name))


def read_regional(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_table(spark, source_dir, table, schemas.REGIONAL)


def read_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_returns", schemas.RETURNS)


def read_managers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "region_managers", schemas.MANAGERS)


def read_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "order_batches", schemas.INCREMENT,
                      schemas.INCREMENT_REQUIRED)


def union_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """All regional lines by column name, with file_rank 1..4 (East, West, South, Central)."""
    parts = [read_regional(spark, source_dir, t).withColumn("file_rank", F.lit(rank).cast("int"))
             for rank, t in enumerate(REGIONAL_TABLES, start=1)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    cols = ["file_rank", "line_number"] + [n for n, _ in schemas.REGIONAL_FIELDS
                                           if n != "line_number"]
    return out.select(*cols)
