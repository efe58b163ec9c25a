"""The quality score: held-out accuracy, calibration and odd texts."""

import os

import numpy as np
from pyspark.sql import functions as F

from orderstar.llm.quality import isotonic, learn_quality, score_quality
from orderstar.llm.queries import document_quality


def test_isotonic_pools_what_falls():
    got = isotonic(np.array([0, 3, 0, 1, 0, 4.0]), np.array([4, 4, 0, 4, 0, 4.0]))
    assert np.allclose(got, [0, 0.5, 0.5, 0.5, 0.75, 1])


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = document_quality(spark, folder).where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int")),
        F.avg("predicted"), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97 and 0 < right[1] < 1 and 0 <= right[2] <= right[3] <= 1


def test_odd_rows(spark):
    texts = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "A plain line of words.", "x"), (4, "!! " * 50_000, "x"),
         (5, "A plain line of words.", None), (None, "no key", "x")],
        "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, 1), (4, 0), (5, None), (9, 1), (None, 1)],
                                   "doc_id long, quality int")
    got = score_quality(texts, learn_quality(texts, labels)).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    unlearned = score_quality(texts, learn_quality(texts, labels.limit(0))).collect()
    assert {r.score for r in unlearned} == {0.5}
    assert score_quality(texts.limit(0), learn_quality(texts, labels)).count() == 0
