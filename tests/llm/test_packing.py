"""Packing: the best bucket lengths by brute force, full batches and odd lengths."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from orderstar.llm.packing import best_bucket_lengths, length_step, pack, token_count


def test_bucket_lengths_are_the_best_possible():
    draw = np.random.default_rng(2)
    for _ in range(20):
        lengths = np.sort(draw.choice(200, 9, replace=False)) + 1
        counts = draw.integers(1, 50, 9)

        def padding(ends):
            return sum(c * (min(e for e in ends if e >= n) - n) for n, c in zip(lengths, counts))

        for buckets in (1, 3, 12):
            ends = best_bucket_lengths(lengths, counts, buckets)
            assert len(ends) <= buckets and ends[-1] == lengths[-1]
            best = min(padding([*some, lengths[-1]])
                       for some in combinations(lengths[:-1], min(buckets, 9) - 1))
            assert padding(ends) == best
    assert best_bucket_lengths(np.array([]), np.array([]), 4) == []


def test_steps_are_close_above_the_length(spark):
    rows = spark.range(1, 3_000_000, 997).withColumn("step", length_step(F.col("id")))
    low, high = rows.agg(F.min(F.col("step") - F.col("id")),
                         F.max((F.col("step") - F.col("id")) / F.col("id"))).first()
    assert low >= 0 and high <= 1 / 256


def test_batches_hold_the_budget_and_every_row(spark):
    draw = np.random.default_rng(4)
    rows = [(n, int(size)) for n, size in enumerate(draw.lognormal(4, 1.2, 3000))]
    rows += [(5, 12), (5, 12), (None, 7), (7, None), (8, 0), (9, 500_000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, step long"), "doc_id", "step",
                  budget=2048, buckets=6).collect()
    assert sorted((r.doc_id or 0, r.step) for r in packed) == sorted((k or 0, n or 0) for k, n in rows)
    batches = defaultdict(list)
    for r in packed:
        assert r.padded_length >= r.step
        batches[r.batch_id].append(r)
    open_batches = 0
    for batch in batches.values():
        room = max(1, 2048 // batch[0].padded_length)
        assert len({r.padded_length for r in batch}) == 1 and len(batch) <= room
        assert sorted(r.place for r in batch) == list(range(len(batch)))
        open_batches += len(batch) < room
    assert open_batches <= 6


def test_tokens_and_empty_table(spark):
    texts = spark.createDataFrame([(None,), ("",), ("It's 2 o'clock!",)], "text string")
    assert [r[0] for r in texts.select(token_count("text")).collect()] == [0, 0, 8]
    assert pack(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0
