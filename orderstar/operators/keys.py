"""Global positions without funnelling rows through one partition.

A plain ``row_number()`` over an unpartitioned window moves every row to a
single task. Instead rows are range-partitioned and sorted on the ordering
columns, each partition is counted, the few partition counts are accumulated
into offsets, and a row's position is its partition offset plus its position
inside the partition (recovered from ``monotonically_increasing_id``). The
tagged rows are checkpointed first, so the count job and the numbering job see
the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, order_cols: list[str | Column] | None, name: str = "position",
                     start: int = 0, num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... in ``order_cols`` order.

    The order must be total (unique on the ordering columns) for positions to be
    deterministic; the plan then has one range shuffle. With ``order_cols`` None the
    rows keep their partitioning and positions are unique and dense but in no
    stated order, which saves the range sampling and the shuffle.
    """
    spark = df.sparkSession
    if order_cols:
        cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    else:
        ordered = df
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: a bounded table, safe to broadcast and to order globally.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.lit(start).cast("long") + F.col("_off") + within + 1)
            .drop("_pid", "_mid", "_off"))


def assign_surrogate_keys(rows: DataFrame, key_col: str, natural_key: list[str] | None = None,
                          start: int = 0) -> DataFrame:
    """Surrogate keys start+1, start+2, ...; key column first.

    Keys follow natural-key order when ``natural_key`` is given, otherwise no
    stated order. Either way they are unique, dense and fixed once stored.
    """
    keyed = global_positions(rows, natural_key, key_col, start)
    return keyed.select(key_col, *[c for c in rows.columns if c != key_col])
