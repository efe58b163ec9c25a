"""Small helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.session import checkpoint_root

BLOCK_BYTES = 2 << 20  # of text that one numpy step handles at once

BROADCAST_ROWS = 2_000_000  # of a few numbers each; larger tables are joined by a shuffle


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``limit`` characters; null is empty.

    A longer text forms a list of its own, so every text stays whole.
    """
    block, size = [], 0
    for value in texts:
        text = value.as_py() or ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def hash_remainder(column: str, divisor: int) -> Column:
    """crc32 of the value written as text, modulo ``divisor``: a fixed, seedless fold."""
    return F.crc32(F.col(column).cast("string")) % divisor


def small_side(frame: DataFrame, size: Column | None = None) -> DataFrame:
    """The frame, to be broadcast in a join if a count shows that it is small.

    ``size`` counts for more than a row where rows hold arrays. The frame is computed for the
    count and again for the join, so it should be checkpointed or cheap.
    """
    rows = frame.agg(F.sum(F.lit(1) if size is None else size)).first()[0] or 0
    return F.broadcast(frame) if rows <= BROADCAST_ROWS else frame


# Free the shuffle files behind a table once it is written, and hand rows to Python in small batches.
_FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
           "spark.sql.execution.arrow.maxBytesPerBatch": "16m"}


def _write_frugally(frame: DataFrame, path: str) -> DataFrame:
    spark = frame.sparkSession
    before = {key: spark.conf.get(key, None) for key in _FRUGAL}
    for key, value in _FRUGAL.items():
        spark.conf.set(key, value)
    try:
        frame.write.option("compression", "zstd").parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.parquet(path)


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written below the checkpoint folder as Parquet and read again.

    Like ``checkpoint``, but compressed, and a reader opens only the columns that it needs. The
    shuffle files behind it are freed at once, so this should be the frame's only use.
    """
    return _write_frugally(frame, f"{checkpoint_root(frame.sparkSession)}/{name}-{uuid.uuid4().hex}")


@contextmanager
def stored_for_now(frame: DataFrame, name: str) -> Iterator[DataFrame]:
    """``stored``, but the files are deleted on leaving the ``with`` block."""
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    try:
        yield _write_frugally(frame, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def least_count(counts: DataFrame, most: int) -> int:
    """The smallest ``count`` that ``most`` rows at most reach."""
    # There are at most as many different counts as the square root of twice their sum.
    sizes = counts.groupBy("count").agg(F.count("*").alias("rows")).toPandas().sort_values(
        "count", ascending=False)
    if sizes.empty:
        return 1
    fits = sizes["rows"].cumsum() <= most
    return int(sizes["count"][fits].min()) if fits.any() else int(sizes["count"].max()) + 1
