"""Tables stored in buckets by a key, so that a lookup of keys reads only their buckets.

Spark keeps the layout of a bucketed table in its catalog. :func:`open_buckets` declares
it again in a session whose catalog does not outlive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def store_in_buckets(rows: DataFrame, table: str, path: str, key: str, buckets: int = 64,
                     append: bool = False) -> DataFrame:
    """Write ``rows`` as ``table``, kept at ``path`` in ``buckets`` buckets by ``key``.

    An earlier version of the table is replaced, or added to with ``append``, which must
    name the same number of buckets. The rows are shuffled as the buckets
    are cut, so that each bucket gets one file per write.
    """
    (rows.repartition(buckets, key).write.format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).mode("append" if append else "overwrite")
     .saveAsTable(table))
    return rows.sparkSession.table(table)


def open_buckets(spark: SparkSession, table: str, path: str, schema, key: str,
                 buckets: int = 64) -> DataFrame:
    """The stored table, declared in this session's catalog if it isn't there yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet "
              f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def rows_of_keys(table: DataFrame, key: str, keys: list) -> DataFrame:
    """The rows with one of the given keys; Spark opens only the buckets that can hold them."""
    return table.where(F.col(key).isin(keys))
