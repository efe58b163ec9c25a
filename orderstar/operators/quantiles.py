"""Exact quantiles without gathering a column's values in one task.

Spark's ``percentile`` is exact, but its final merge keeps one count per
distinct value in a single task. Here the work stays distributed:

1. count each distinct value per group (partial aggregation before the shuffle);
2. range-partition the (group, value) counts, so each partition holds a run of
   consecutive values; the partition id is the bucket, and the counts are
   totalled per group and bucket (a small table);
3. turn the bucket totals into rank offsets, and find the bucket that holds
   each wanted rank;
4. only inside those buckets, a running count over the sorted distinct values
   finds the value at each wanted rank.

The quantile at p is linear between the values at ranks floor(p(n-1)) and
ceil(p(n-1)) counted from 0, as ``percentile`` and NumPy's default define it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: str, probs: list[float], group: str | None = None,
                    buckets: int | None = None) -> DataFrame:
    """One row per group: ``group`` (if given), ``n`` and ``q0``, ``q1``, ... for ``probs``.

    Null values are ignored; groups without values are absent.
    """
    g = F.col(group) if group else F.lit(0)
    data = df.select(g.alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    counts = data.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c"))
    n_buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # checkpointed: the bucket of each value must stay fixed for all later steps
    tagged = (counts.repartitionByRange(n_buckets, "_g", "_v")
              .withColumn("_k", F.spark_partition_id()).checkpoint(eager=True))

    per_bucket = tagged.groupBy("_g", "_k").agg(F.sum("_c").alias("_bt"))
    by_bucket = Window.partitionBy("_g").orderBy("_k").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("_g", "_k", "_bt", F.coalesce(F.sum("_bt").over(by_bucket),
                                                             F.lit(0)).alias("_off"))
    sizes = per_bucket.groupBy("_g").agg(F.sum("_bt").alias("n"))

    wanted = sizes.select("_g", "n", F.posexplode(F.array(*[F.lit(float(p)) for p in probs]))
                          .alias("_j", "_p"))
    wanted = wanted.withColumn("_pos", F.col("_p") * (F.col("n") - 1))
    ranks = wanted.select("_g", "_j", "_pos", F.explode(F.array(
        F.struct(F.lit("lo").alias("_side"), F.floor("_pos").cast("long").alias("_r")),
        F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").cast("long").alias("_r")))).alias("s")
    ).select("_g", "_j", "_pos", "s.*")
    # ranks x bucket offsets: both sides are small (groups x probabilities, groups x buckets)
    located = ranks.join(F.broadcast(offsets), "_g").where(
        (F.col("_r") >= F.col("_off")) & (F.col("_r") < F.col("_off") + F.col("_bt")))

    needed = located.select("_g", "_k").distinct()
    within = Window.partitionBy("_g", "_k").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    inside = (tagged.join(F.broadcast(needed), ["_g", "_k"], "left_semi")
              .withColumn("_below", F.coalesce(F.sum("_c").over(within), F.lit(0))))
    hits = (located.join(inside, ["_g", "_k"])
            .where((F.col("_r") >= F.col("_off") + F.col("_below"))
                   & (F.col("_r") < F.col("_off") + F.col("_below") + F.col("_c")))
            .select("_g", "_j", "_pos", "_side", "_v"))
    paired = hits.groupBy("_g", "_j", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"))
    quant = paired.select("_g", "_j", (F.col("_lo") + (F.col("_pos") - F.floor("_pos"))
                                       * (F.col("_hi") - F.col("_lo"))).alias("_q"))
    wide = quant.groupBy("_g").pivot("_j", list(range(len(probs)))).agg(F.first("_q"))
    out = sizes.join(wide, "_g").select(
        *([F.col("_g").alias(group)] if group else []), "n",
        *[F.col(f"`{j}`").alias(f"q{j}") for j in range(len(probs))])
    return out

