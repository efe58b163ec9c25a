"""Whiten vectors: rotate and stretch them so that their components are uncorrelated.

The covariances come from variances alone. For every dimension, and for the sum of every two
dimensions, the squares of the centred values are added up; half of what the variance of a sum
exceeds the two single variances by is their covariance. Vectors are first rounded down to a
grid, so all of this is whole numbers and exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 4096  # vectors that one numpy step handles at once
LARGEST = 2.0 ** 44  # steps of the grid; 38 digits hold the sums of the squares
LONG = float(2 ** 63)


@dataclass
class Whitening:
    """How to whiten a vector of grid steps: subtract the mean, then multiply by ``axes``."""

    rows: int
    middle: np.ndarray  # whole numbers near the means
    rest: np.ndarray  # rows * (mean - middle), whole numbers too
    axes: np.ndarray  # one column for each component; nan where the data don't vary
    explained: np.ndarray  # share of the total variance

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.middle - self.rest / self.rows) @ self.axes


def on_grid(vector: Column, steps: int) -> Column:
    """The vector's components in whole steps of 1 / ``steps``, rounded down.

    Null if the vector or a component is null, not finite, or ``LARGEST`` steps or more.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * steps) < LARGEST))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps)))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled up with 0."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), size), np.int64)
    matrix[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _summed(vectors: DataFrame, size: int, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``terms`` over blocks of all vectors; each task adds up its own blocks."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = terms(_matrix(batch.column("vector").slice(at, BLOCK_ROWS), size))
                total = part if total is None else total + part
        if total is not None:
            values = pa.array(total, pa.float64()) if kind == "double" else pa.array(map(str, total), pa.string())
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": values})

    sums = (vectors.select("vector").mapInArrow(add_up, "place long, value " + (
        "double" if kind == "double" else "string"))
            .groupBy("place").agg(F.sum(F.col("value").cast(kind)).alias("value")).orderBy("place"))
    return np.array([row.value if kind == "double" else int(row.value) for row in sums.collect()],
                    float if kind == "double" else object)


def _exact(values: np.ndarray, largest_sum: float) -> np.ndarray:
    """The values as integers without a limit if sums of their squares may exceed a long."""
    return values if largest_sum < LONG / 2 else values.astype(object)


def fit_whitening(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Learn from all rows of ``vector``, arrays of at most ``size`` whole numbers.

    Two passes over the vectors: one for the means, one for the variances. What reaches the
    driver depends on ``size`` alone.
    """
    def first_sums(steps: np.ndarray) -> np.ndarray:
        steps = _exact(steps, float(np.abs(steps).max()) * len(steps))
        return np.r_[len(steps), steps.sum(axis=0)].astype(object)

    rows, *sums = _summed(vectors, size, first_sums, "decimal(38,0)") if size else [0]
    if not rows:
        return Whitening(0, np.zeros(size), np.zeros(size), np.zeros((size, 0)), np.zeros(0))
    middle = np.array([total // rows for total in sums], np.int64)

    def squares(steps: np.ndarray) -> np.ndarray:
        centred = steps - middle
        centred = _exact(centred, (2.0 * np.abs(centred).max()) ** 2 * len(steps))
        of_sums = [((centred[:, i:i + 1] + centred[:, i + 1:]) ** 2).sum(axis=0) for i in range(size)]
        return np.concatenate([(centred ** 2).sum(axis=0), *of_sums]).astype(object)

    squared = _summed(vectors, size, squares, "decimal(38,0)")
    rest = np.array([total - rows * int(at) for total, at in zip(sums, middle)], object)
    first, second = np.triu_indices(size, 1)
    # ``middle`` may be off the mean by less than 1; these are the exact variances by rows ** 2.
    single = rows * squared[:size] - rest ** 2
    double = rows * squared[size:] - (rest[first] + rest[second]) ** 2
    covariance = np.diag((single / rows ** 2).astype(float))
    covariance[first, second] = covariance[second, first] = (
        (double - single[first] - single[second]) / (2 * rows ** 2)).astype(float)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions[:, ::-1]
    total = float(sum(single) / rows ** 2)
    real = variances > max(variances.max(), 0) * size * np.finfo(float).eps
    kept = min(components, size)
    with np.errstate(invalid="ignore", divide="ignore"):
        axes = directions / np.where(real, np.sqrt(np.abs(variances)), np.nan)
        explained = np.where(real, variances, 0) / (total or np.nan)
    return Whitening(int(rows), middle, rest.astype(float), axes[:, :kept], explained[:kept])


def identity_error(vectors: DataFrame, size: int, whitening: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened vectors misses the identity.

    None where no component varies.
    """
    varying = ~np.isnan(whitening.axes).any(axis=0)
    count = int(varying.sum())
    if not count:
        return None

    def products(steps: np.ndarray) -> np.ndarray:
        white = whitening.apply(steps)[:, varying]
        return (white.T @ white).ravel()

    covariance = _summed(vectors, size, products, "double").reshape(count, count) / whitening.rows
    return float(np.abs(covariance - np.eye(count)).max())


def whiten(vectors: DataFrame, steps: int = 64, components: int = 32) -> DataFrame:
    """A row for each vector and component: the vector's ``key``, ``component`` and so on.

    ``vectors`` has ``key`` and ``vector``. Components are unit eigenvectors of the covariance of
    all vectors on the grid of ``steps``, numbered from 1 by falling variance. ``rows`` is the
    number of vectors that count, ``whitened`` the vector's value, ``explained`` the component's
    share of all variance. ``deviation`` is the squared distance from the mean in grid steps, by
    ``rows`` squared; it is exact, and null where a long can't hold it. ``identity_error`` is the
    same in all rows and measured over all vectors.

    Vectors that are null, or hold a null, infinite or huge component (see ``on_grid``), are left
    out. Shorter vectors are filled up with 0. Repeated rows count each. Where vectors vary in
    fewer directions than ``components``, ``whitened`` is null for the others. Without vectors
    the result is empty.
    """
    placed = vectors.select("key", on_grid(F.col("vector"), steps).alias("vector")).where("vector is not null")
    size = placed.agg(F.max(F.size("vector"))).first()[0] or 0
    fitted = fit_whitening(placed, size, components)
    error = identity_error(placed, size, fitted)
    middle, rest, rows = fitted.middle, fitted.rest, fitted.rows

    @F.arrow_udf("deviation long, whitened array<double>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            distance, white = [np.empty(0, np.int64)], [np.empty(0)]
            missing = [np.empty(0, bool)]
            for at in range(0, len(batch), BLOCK_ROWS):
                block = _matrix(batch.slice(at, BLOCK_ROWS), size)
                centred = block - middle
                # Longs wrap around, so the sum is right wherever it fits at all.
                exact = (rows * centred - rest.astype(np.int64)) ** 2
                distance.append(exact.sum(axis=1))
                missing.append(((rows * centred.astype(float) - rest) ** 2).sum(axis=1) >= LONG * (1 - 1e-9))
                white.append(fitted.apply(block).ravel())
            values = np.concatenate(white)
            count = fitted.axes.shape[1]
            yield pa.StructArray.from_arrays([
                pa.array(np.concatenate(distance), mask=np.concatenate(missing)),
                pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * count, pa.int32()),
                                         pa.array(values, mask=np.isnan(values)))], ["deviation", "whitened"])

    shares = F.array(*[F.lit(None if np.isnan(x) else float(x)).cast("double") for x in fitted.explained])
    return (placed.select("key", apply("vector").alias("found"))
            .select("key", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
            .select("key", (F.col("at") + 1).alias("component"), F.lit(rows).cast("long").alias("rows"),
                    "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))
