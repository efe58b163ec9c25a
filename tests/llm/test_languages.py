"""Language identification: exact code lengths, held-out accuracy and odd texts."""

import os
import random
from collections import Counter, defaultdict
from math import log2

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm.languages import ORDER, START, identify_languages, learn_languages
from orderstar.llm.queries import document_languages


def code_length(training: list[bytes], text: bytes) -> float:
    """The model's definition, byte by byte."""
    follow = defaultdict(Counter)
    joined = START + START.join(training) + START
    for at in range(ORDER, len(joined)):
        for order in range(ORDER + 1):
            follow[joined[at - order:at]][joined[at]] += 1
    bits, whole = 0.0, START + text
    for at in range(ORDER, len(whole)):
        for order in range(ORDER, -1, -1):
            seen = follow.get(whole[at - order:at])
            if not seen:
                continue
            total = sum(seen.values()) + len(seen)
            if whole[at] in seen:
                bits -= log2(seen[whole[at]] / total)
                break
            bits -= log2(len(seen) / total)
        else:
            bits += 8
    return bits


def test_code_lengths_match_the_definition(spark):
    training = {"a": ["the cat sat on the mat", "that hat"], "b": ["der hund und die katze"]}
    rows = [(text, name) for name, texts in training.items() for text in texts]
    models = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = ["the hut", "", "und zwar das öl", "x", "the cat sat on the mat"]
    got = models.code_lengths([t.encode() for t in texts])
    want = [[code_length([t.encode() for t in training[name]], text.encode())
             for name in models.languages] for text in texts]
    assert np.allclose(got, want, atol=1e-3)


def test_odd_texts(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "123 !!", "en"), (4, "the cat " * 40_000, "en"),
            (5, "le chat est la", "fr"), (6, "le chat est la", "fr"), (7, "the", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn(
        "score", F.lit("a column of this name"))
    got = {r.doc_id: r for r in identify_languages(frame, learn_languages(frame)).collect()}
    assert [got[n].lang_pred for n in range(1, 8)] == ["und", "und", "und", "en", "fr", "fr", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = identify_languages(frame, learn_languages(frame.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}
    assert identify_languages(frame.limit(0), learn_languages(frame)).count() == 0


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right = document_languages(spark, folder).where("held_out").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_long_texts_and_copies_give_their_share(spark):
    draw = random.Random(4)

    def text(letters, words):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(words))

    rows = [(text("abcde", 60_000), "long"), *[(text("fghij", 900), "copied")] * 80,
            *[(text("klmno", 200), "short") for _ in range(300)]]
    models = learn_languages(spark.createDataFrame(rows, "text string, lang string"), characters=30_000)
    bits = models.code_lengths([text(letters, 20).encode() for letters in ("fghij", "abcde", "klmno")])
    assert [models.languages[n] for n in bits.argmin(axis=1)] == ["copied", "long", "short"]
    assert bits.min(axis=1).max() < 120 * 4
