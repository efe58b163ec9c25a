"""Exact search for the highest inner products, by selection on score histograms.

Every query is scored against every vector, block by block. A first pass counts the scores
in wide steps and finds the step that holds the query's k-th best score. Each further pass
divides that step, until it is a single value. A last pass keeps what lies above the value,
and of its ties the smallest keys. Only counts and the results leave a task, never scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderstar.llm.texts import small_side

STEPS = 256  # of a histogram
BLOCK_ROWS = 2048  # vectors, and at most about as many queries / 4, that meet in one product
HELD_QUERIES = 20_000  # histograms that a task adds up before it writes them


def _blocks(size: int):
    """Pack rows of ``key`` and ``vector`` into blocks, with missing components as 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                matrix = _matrix(part.column("vector").to_pylist(), size)
                yield pa.RecordBatch.from_pydict({
                    "keys": [part.column("key").to_numpy().astype(np.int64).tobytes()],
                    "matrix": [matrix.tobytes()]})

    return pack


def _matrix(vectors: list[list[float]], size: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), size))
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix


def _scores(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """Keys, queries, their states and the scores of each pair of blocks; own keys score -inf."""
    for row in batch.to_pylist():
        keys = np.frombuffer(row["keys"], np.int64)
        queries = np.array([q["key"] for q in row["queries"]], np.int64)
        states = np.array([[q["low"], q["need"]] for q in row["queries"]], np.int64)
        scores = _matrix([q["vector"] for q in row["queries"]], size) @ np.frombuffer(
            row["matrix"]).reshape(len(keys), size).T
        scores[queries[:, None] == keys] = -np.inf
        yield keys, queries, states, scores


def _histograms(size: int, width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"key": pa.array(list(held), pa.int64()), "counts": pa.array(
                [c.tolist() for c in held.values()], pa.list_(pa.int64()))})

        for batch in batches:
            for _, queries, states, scores in _scores(batch, size):
                step = np.floor((scores - states[:, :1]) / width)
                inside = (step >= 0) & (step < STEPS)
                at = np.nonzero(inside)[0] * STEPS + step[inside].astype(np.int64)
                counts = np.bincount(at, minlength=len(queries) * STEPS).reshape(-1, STEPS)
                for query, own in zip(queries.tolist(), counts):
                    held[query] = held[query] + own if query in held else own
            if len(held) > HELD_QUERIES:
                yield written()
                held.clear()
        if held:
            yield written()

    return count


def _winners(size: int):
    """Scores above the k-th value, and the smallest keys that reach it, of each block."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, queries, states, scores in _scores(batch, size):
                row, column = np.nonzero(scores >= states[:, :1])
                score = scores[row, column].astype(np.int64)
                tie = score == states[row, 0]
                order = np.lexsort((keys[column], tie, row))
                row, column, score, tie = (x[order] for x in (row, column, score, tie))
                group = row * 2 + tie
                place = np.arange(len(row)) - np.searchsorted(group, group)
                kept = ~tie | (place < states[row, 1])
                yield pa.RecordBatch.from_pydict({"query": queries[row[kept]],
                                                  "key": keys[column[kept]], "score": score[kept]})

    return select


def top_scores(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``rank`` (from 1), ``key`` and ``score`` of each query's ``k`` best vectors.

    Both tables have a unique whole-number ``key`` and ``vector``, an array of whole numbers as
    doubles; a shorter vector counts as filled up with zeros. The score is the inner product,
    exact as long as sums of products stay below 2^53. A vector is never compared with the
    query of the same key. Ties go to the smaller key. Rows with a null key or vector, or a
    null or non-finite component, take no part. Fewer vectors than ``k`` give fewer rows.
    """
    def usable(frame: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        return frame.select(F.col("key").cast("long").alias("key"), F.col("vector").cast(
            "array<double>").alias("vector")).where(F.col("key").isNotNull() & finite)

    vectors, queries = usable(vectors), usable(queries)
    size, largest, rows = vectors.union(queries).agg(
        F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count("*")).first()
    size, bound = size or 0, int((size or 0) * (largest or 0) ** 2) + 1
    blocks = vectors.mapInArrow(_blocks(size), "keys binary, matrix binary").checkpoint()
    groups = max(1, -(-queries.count() * 4 // BLOCK_ROWS))
    state = queries.select("key", "vector", F.lit(-bound).cast("long").alias("low"),
                           F.lit(k).cast("long").alias("need"),
                           F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group")).checkpoint()

    def pairs(state: DataFrame) -> DataFrame:
        """Each block of vectors beside each group of queries."""
        packed = state.groupBy("group").agg(F.collect_list(F.struct(
            "key", "low", "need", "vector")).alias("queries"))
        grouped = small_side(packed, F.size("queries") * max(1, size // 4))
        return (blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
                .join(grouped, "group").select("keys", "matrix", "queries"))

    width = 1
    while width * STEPS < 2 * bound:
        width *= STEPS
    while width:
        counts = (pairs(state).mapInArrow(_histograms(size, width), "key long, counts array<long>")
                  .groupBy("key").agg(*[F.sum(F.get("counts", F.lit(n))).alias(f"c{n}")
                                        for n in range(STEPS)]))
        # From the top step down: how many scores lie above each step.
        steps = F.array(*[F.col(f"c{n}") for n in reversed(range(STEPS))])
        counted = counts.select("key", steps.alias("steps"))
        located = state.join(counted, "key", "left").withColumn("found", F.aggregate(
            F.coalesce("steps", F.array()), F.struct(
                F.lit(0).cast("long").alias("above"), F.lit(0).alias("step"), F.lit(False).alias("done")),
            lambda x, n: F.when(x["done"] | (x["above"] + n >= F.col("need")), F.struct(
                x["above"].alias("above"), x["step"].alias("step"), F.lit(True).alias("done"))).otherwise(
                F.struct((x["above"] + n).alias("above"), (x["step"] + 1).alias("step"),
                         F.lit(False).alias("done")))))
        # With fewer scores than asked for, every step is passed and all scores are kept.
        step = F.when(F.col("found.done"), STEPS - 1 - F.col("found.step")).otherwise(0)
        above = F.when(F.col("found.done"), F.col("found.above")).otherwise(0)
        state = located.select("key", "vector", (F.col("low") + step * width).alias("low"),
                               (F.col("need") - above).alias("need"), "group").checkpoint()
        width //= STEPS
    best = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    return (pairs(state).mapInArrow(_winners(size), "query long, key long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query", "rank", "key", "score"))
