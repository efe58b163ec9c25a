"""Exact top-k search against all scores sorted in plain Python."""

import numpy as np
import pytest

from orderstar.llm import top_scores as module
from orderstar.llm.top_scores import top_scores

SCHEMA = "key long, vector array<double>"


def brute_force(vectors, queries, k):
    rows = []
    for query, wanted in queries.items():
        scores = sorted((-sum(a * b for a, b in zip(wanted, vector)), key)
                        for key, vector in vectors.items() if key != query)[:k]
        rows += [(query, n + 1, key, -score) for n, (score, key) in enumerate(scores)]
    return sorted(rows)


@pytest.mark.parametrize("rows, spread", [(400, 100), (3, 9), (700, 1)])
def test_matches_brute_force(spark, monkeypatch, rows, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(rows)
    vectors = {n: draw.integers(-spread, spread + 1, 8).astype(float).tolist() for n in range(rows)}
    vectors |= {n: [float(spread)] * 8 for n in range(0, rows, 3)}  # one vector many times
    queries = {n: v for n, v in vectors.items() if n % 20 == 0}
    got = top_scores(spark.createDataFrame(list(vectors.items()), SCHEMA),
                     spark.createDataFrame(list(queries.items()), SCHEMA), 5).collect()
    assert sorted(map(tuple, got)) == brute_force(vectors, queries, 5)


def test_odd_rows(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]),
            (6, [3.0]), (None, [1.0, 1.0]), (7, []), (8, [0.0, 5.0])]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = sorted(map(tuple, top_scores(frame, frame.where("key < 3"), 9).collect()))
    assert got == [(1, 1, 8, 10), (1, 2, 6, 3), (1, 3, 7, 0)]
    assert top_scores(frame.limit(0), frame, 3).count() == 0
    assert top_scores(frame, frame.limit(0), 3).count() == 0
