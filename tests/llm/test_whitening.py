"""Whitened vectors against exact fractions and against numpy's own covariance."""

from fractions import Fraction

import numpy as np
import pytest

from orderstar.llm.whitening import whiten

SCHEMA = "key long, vector array<double>"


def by_key(rows, name):
    found = {}
    for row in sorted(rows, key=lambda r: r.component):
        found.setdefault(row.key, []).append(row[name])
    return found


@pytest.mark.parametrize("scale", [1.0, 1e9])  # the latter needs more than longs
def test_matches_plain_arithmetic(spark, scale):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(300, 6)) @ draw.normal(size=(6, 6)) + 50) * scale
    vectors[::3] = vectors[0]  # one vector many times
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(vectors)], SCHEMA)
    rows = whiten(frame.repartition(5), components=4).collect()
    assert len(rows) == 1200 and {r.rows for r in rows} == {300}
    grid = [[int(np.floor(64 * x)) for x in v] for v in vectors]
    sums = [sum(column) for column in zip(*grid)]
    distances = {n: sum((300 * x - s) ** 2 for x, s in zip(v, sums)) for n, v in enumerate(grid)}
    assert all(r.deviation == (distances[r.key] if distances[r.key] < 2 ** 63 else None) for r in rows)
    centred = np.array([[float(x - Fraction(s, 300)) for x, s in zip(v, sums)] for v in grid])
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    wanted = (centred @ axes[:, ::-1] / np.sqrt(variances[::-1]))[:, :4]
    got = np.array([by_key(rows, "whitened")[n] for n in range(300)])
    signs = np.sign((got * wanted).sum(axis=0))
    assert np.allclose(got, wanted * signs, atol=1e-6)
    assert by_key(rows, "explained")[0] == pytest.approx((variances[::-1] / variances.sum())[:4].tolist(), rel=1e-6)
    assert max(r.identity_error for r in rows) < 1e-6


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [3.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]),
            (5, [float("inf"), 1.0]), (6, [1e300, 0.0]), (7, [])]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.key or 0, r.component) for r in got) == [(0, 1), (0, 2), (1, 1), (1, 1), (1, 2), (1, 2), (7, 1), (7, 2)]
    # the vectors (1, 2) twice, (3, 0) and (0, 0)
    assert {r.key: r.deviation / 64 ** 2 for r in got} == {1: (4 - 5) ** 2 + (8 - 4) ** 2, None: 49 + 16, 7: 25 + 16}
    alike = whiten(spark.createDataFrame(rows[:2], SCHEMA)).collect()
    assert len(alike) == 4 and all(r.whitened is None and r.deviation == 0 for r in alike)
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
