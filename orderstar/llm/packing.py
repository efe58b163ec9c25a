"""Pack texts into batches of a fixed token budget with as little padding as possible.

All texts of a bucket are padded to the bucket's length. The bucket lengths are the best
possible ones for the histogram of all text lengths, found by dynamic programming. Inside
a bucket, texts fill batches of as many padded texts as the token budget holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

EXACT_LENGTHS = 512  # shorter lengths have a step of the histogram each
ROWS_PER_SHARE = 50_000  # texts of a bucket that are put into batches together

# A token: a run of letters and digits, or any other visible character.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"


def token_count(text: str | Column) -> Column:
    """Tokens in a text by ``TOKEN_PATTERN``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN_PATTERN)), F.lit(0)).cast("long")


def length_step(length: Column) -> Column:
    """The length rounded up to a step of the histogram, at most 1 in 256 above it.

    So a histogram has few steps, however long the longest text is.
    """
    width = F.greatest(F.lit(0), F.ceil(F.log2(F.greatest(length, F.lit(1)) / EXACT_LENGTHS)))
    size = F.pow(F.lit(2.0), width)
    return F.greatest(F.lit(1), F.ceil(length / size) * size).cast("long")


def best_bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``lengths`` such that rounding up pads least."""
    n = len(lengths)
    if not n:
        return []
    rows = np.r_[0, np.cumsum(counts, dtype=np.float64)]
    # padded[j]: least tokens, padding included, of the first j steps with the buckets so far
    padded = np.r_[0.0, rows[1:] * lengths]
    chosen = [np.zeros(n + 1, np.int64)]
    for _ in range(min(buckets, n) - 1):
        last, best = np.zeros(n + 1, np.int64), np.zeros(n + 1)
        for j in range(1, n + 1):
            total = padded[:j] + (rows[j] - rows[:j]) * lengths[j - 1]
            last[j] = total.argmin()
            best[j] = total[last[j]]
        padded = best
        chosen.append(last)
    ends, j = [], n
    while j:
        ends.append(int(lengths[j - 1]))
        j = int(chosen.pop()[j]) if chosen else 0
    return ends[::-1]


def pack(texts: DataFrame, key: str, length: str, budget: int = 8192, buckets: int = 16
         ) -> DataFrame:
    """One row per row of ``texts``: key, length, ``padded_length``, ``batch_id``, ``place``.

    A batch holds texts of one bucket whose padded lengths add up to ``budget`` at most; a
    text beyond the budget has a batch of its own. ``place`` counts from 0 within a batch.
    Null lengths count as 0. The result depends on keys and lengths only, not on how the
    rows are spread: a large bucket is dealt by the hash of the key into shares of about
    ``ROWS_PER_SHARE`` rows, each with at most one batch that is not full.
    """
    sized = texts.select(F.col(key).alias("key"), F.greatest(
        F.lit(0), F.coalesce(F.col(length), F.lit(0))).cast("long").alias("length")).withColumn(
        "step", length_step(F.col("length"))).checkpoint()
    histogram = sized.groupBy("step").count().orderBy("step").toPandas()  # a few thousand rows
    ends = best_bucket_lengths(histogram["step"].to_numpy(), histogram["count"].to_numpy(), buckets)
    if not ends:
        ends = [1]
    bucket = np.searchsorted(ends, histogram["step"])
    shares = np.ceil(np.bincount(bucket, histogram["count"], len(ends)) / ROWS_PER_SHARE)
    number = F.size(F.filter(F.lit(ends), lambda end: end < F.col("step")))
    placed = (sized.withColumn("bucket", number)
              .withColumn("padded_length", F.element_at(F.lit(ends), F.col("bucket") + 1))
              .withColumn("share", F.pmod(F.xxhash64("key", "length"), F.element_at(
                  F.lit([max(1, int(s)) for s in shares]), F.col("bucket") + 1)))
              .withColumn("at", F.row_number().over(
                  Window.partitionBy("bucket", "share").orderBy("length", "key")) - 1))
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.col("padded_length"))).cast("long")
    return placed.select(
        F.col("key").alias(key), F.col("length").alias(length),
        F.col("padded_length").cast("long"),
        (F.shiftleft(F.col("bucket").cast("long"), 52) + F.shiftleft(F.col("share").cast("long"), 20)
         + F.floor(F.col("at") / room)).alias("batch_id"),
        (F.col("at") % room).cast("int").alias("place"))
