"""A quality score for texts, learned from labels.

A text is described by a few statistics of its characters, words and lines. Random Fourier
features of these approximate a Gaussian kernel, and ridge regression on them gives a raw
score. Each task sums its share of the normal equations, so only sums travel. Isotonic
regression on rows kept back from the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELLED_ROWS = 30_000  # at most about so many labelled texts are learned from
FOURIER_FEATURES = 256
KERNEL_WIDTH = 3.0  # in standard deviations of the statistics
RIDGE = 1e-3  # per labelled text
CALIBRATION_SHARE = 5  # one labelled text in so many calibrates the scores
SCORE_STEPS = 500  # raw scores are calibrated in steps of 1 / SCORE_STEPS

STATISTICS = ("log words", "letters", "capitals", "digits", "white space", "marks", "other bytes",
              "word length", "distinct words", "words repeated at once", "commonest word",
              "repeated lines", "words that end in a mark", "words that are marks")

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
_MARK = (_BYTES > 32) & (_BYTES < 127) & ~_LETTER & ~_DIGIT
_KINDS = np.column_stack([_LETTER, _CAPITAL, _DIGIT, _SPACE, _MARK, _BYTES >= 128]).astype(float)


def text_statistics(text: str | None) -> list[float]:
    """The values named by ``STATISTICS``; shares, but for the first and the word length.

    A null or empty text has zeros throughout.
    """
    words = (text or "").split()
    if not words:
        return [0.0] * len(STATISTICS)
    data = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(data, minlength=256) @ _KINDS / len(data)
    letters = max(kinds[0], 1e-9)
    count, lines = Counter(words), text.split("\n")
    marked = sum(not word[-1].isalnum() for word in words)
    bare = sum(not word[0].isalnum() for word in words)
    return [np.log1p(len(words)), kinds[0], min(1.0, kinds[1] / letters), *kinds[2:].tolist(),
            np.log1p(len(text) / len(words)), len(count) / len(words) ** 0.9,
            sum(map(eq, words, words[1:])) / len(words), max(count.values()) / len(words),
            1 - len(set(lines)) / len(lines), marked / len(words), bare / len(words)]


@dataclass
class QualityModel:
    """What scoring needs: scaling, random frequencies, ridge weights and calibration steps."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray  # probability by step of the raw score

    def features(self, statistics: np.ndarray) -> np.ndarray:
        scaled = np.clip((statistics - self.mean) / self.deviation, -10, 10)
        waves = np.cos(scaled @ self.frequencies + self.phases)
        return np.column_stack([np.ones(len(waves)), waves * np.sqrt(2 / len(self.phases))])

    def steps(self, statistics: np.ndarray) -> np.ndarray:
        raw = np.clip(self.features(statistics) @ self.weights, 0, 1)
        return np.rint(raw * SCORE_STEPS).astype(np.int64)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return self.calibrated[self.steps(statistics)]


def isotonic(positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to positives / totals; steps without rows are interpolated."""
    filled = np.flatnonzero(totals)
    blocks: list[list[float]] = []  # positives, total, steps
    for step in filled:
        blocks.append([positives[step], totals[step], 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    shares = np.repeat([p / t for p, t, _ in blocks], [int(n) for *_, n in blocks])
    return np.interp(np.arange(len(totals)), filled, shares)


def _statistics_of(frame: DataFrame) -> DataFrame:
    """Columns ``label`` and ``part`` with the statistics of ``text``, as an array."""

    @F.arrow_udf("array<double>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_statistics(text.as_py()) for text in texts],
                           pa.list_(pa.float64()))

    return frame.select("label", "part", statistics("text").alias("statistics"))


def _summed(frame: DataFrame, task, length: int) -> np.ndarray:
    """The sum over all rows of ``task(statistics, labels)``, an array of ``length`` numbers.

    Every task adds up its own rows; a second, small stage adds up the tasks' sums, so the
    driver gets a handful of arrays whatever the number of tasks.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            if batch.num_rows:
                total += task(np.array(batch.column("statistics").to_pylist()),
                              batch.column("label").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for batch in batches:
            for sums in batch.column("sums"):
                total += np.frombuffer(sums.as_py())
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    sums = (frame.select("statistics", "label").mapInArrow(partial, "sums binary")
            .repartition(4).mapInArrow(combined, "sums binary").collect())
    return sum((np.frombuffer(row.sums) for row in sums), np.zeros(length))


def learn_quality(texts: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", rows: int = LABELLED_ROWS, seed: int = 7) -> QualityModel:
    """Fit the score to ``labels`` (``key``, ``label`` 0 or 1) of ``texts`` (``key``, ``text``).

    Rows whose label is null take no part. Of more than ``rows`` labelled keys, about so many
    are drawn by the hash of the key. Without any label every score is 0.5.
    """
    usable = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")
                           ).where(F.col("key").isNotNull() & F.col("label").isNotNull())
    share = min(1.0, rows / max(1, usable.count()))
    drawn = usable.where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < share * (1 << 30)).withColumn(
        "part", F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(CALIBRATION_SHARE)))
    # The drawn keys are bounded by ``rows``: a few hundred kB.
    labelled = _statistics_of(texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
                              .join(F.broadcast(drawn), "key")).checkpoint()
    width = len(STATISTICS)
    random = np.random.default_rng(seed)
    frequencies = random.normal(size=(width, FOURIER_FEATURES)) / KERNEL_WIDTH
    phases = random.uniform(0, 2 * np.pi, FOURIER_FEATURES)
    moments = _summed(labelled, lambda x, _: np.r_[len(x), x.sum(0), (x * x).sum(0)], 1 + 2 * width)
    count = max(1.0, moments[0])
    mean = moments[1:1 + width] / count
    spread = np.sqrt(np.maximum(moments[1 + width:] / count - mean ** 2, 0))
    size = 1 + FOURIER_FEATURES
    model = QualityModel(mean, np.where(spread > 1e-6, spread, 1), frequencies, phases,
                         np.zeros(size), np.full(SCORE_STEPS + 1, 0.5))
    if not moments[0]:
        return model

    def normal_equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.r_[(z.T @ z).ravel(), z.T @ y]

    fitted = labelled.where("part > 0")
    sums = _summed(fitted, normal_equations, size * size + size)
    products = sums[:size * size].reshape(size, size)
    penalty = RIDGE * max(1.0, products[0, 0]) * np.eye(size)
    penalty[0, 0] = 1e-9  # the intercept is free
    model.weights = np.linalg.solve(products + penalty, sums[size * size:])

    def by_step(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        steps = model.steps(x)
        return np.r_[np.bincount(steps, y, SCORE_STEPS + 1),
                     np.bincount(steps, minlength=SCORE_STEPS + 1)]

    kept_back = _summed(labelled.where("part = 0"), by_step, 2 * (SCORE_STEPS + 1))
    positives, totals = kept_back.reshape(2, -1)
    if totals.any():
        model.calibrated = isotonic(positives, totals)
    else:  # too few labels to keep any back
        model.calibrated = np.linspace(0, 1, SCORE_STEPS + 1)
    return model


def score_quality(texts: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, replacing a column of that name.

    Null and empty texts get the score of a text without words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            statistics = np.array([text_statistics(value.as_py()) for value in values])
            yield pa.array(shared.value.probabilities(statistics.reshape(-1, len(STATISTICS))))

    return texts.withColumn("score", score(F.col(text)))
