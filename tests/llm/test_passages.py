"""Repeated passages: brute force over short lines, planted copies, and odd texts."""

import random

import pytest

from pyspark.sql import functions as F

from orderstar.llm.passages import repeated_passages, without_passages

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "r", "s", "l", "")]


@pytest.fixture
def prose():
    """Made-up prose without repeats: words drawn at random."""
    draw = random.Random(3)
    return lambda n: " ".join(draw.choice(WORDS) + draw.choice(WORDS) + draw.choice(["", ",", ".", "\n"])
                              for _ in range(n))


def test_planted_passages_go_and_the_first_copy_stays(spark, prose):
    passage = [prose(60) for _ in range(5)]
    rows = [(n, f"{prose(40)} {passage[n % 5]} {prose(30)}", "x") for n in range(60)]
    rows += [(n, prose(80), "clean") for n in range(60, 90)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = repeated_passages(frame).collect()
    assert {r.doc_id for r in found} == set(range(5, 60))
    assert all(r.first_key == r.doc_id % 5 for r in found)
    text = {n: t for n, t, _ in rows}
    for r in found:
        assert text[r.doc_id][r.start:r.end] in passage[r.doc_id % 5]
    assert sum(r.words for r in found) > 0.7 * 60 * 55
    left = {r.doc_id: r for r in without_passages(frame, repeated_passages(frame)).collect()}
    assert len(left) == 90 and left[3].text == text[3] and left[70].text == text[70]
    for n in range(5, 60):
        cut = "".join(sorted({text[n][r.start:r.end] for r in found if r.doc_id == n}))
        assert len(left[n].text) == len(text[n]) - len(cut) and left[n].start == "x"


def test_no_passage_of_fifty_words_is_missed(spark, prose):
    passages = [prose(50) for _ in range(400)]
    rows = [(n, f"{prose(25)} {passages[n % 400]} {prose(25)}") for n in range(800)]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} == set(range(400, 800))


def test_odd_rows(spark, prose):
    long = prose(30_000)
    block = prose(40)
    rows = [(1, None), (2, ""), (3, long), (4, long), (4, long), (None, long), (5, f"{block}\n{block}"),
            (6, "?! ..."), (7, "short line"), (8, "short line")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_passages(frame)
    assert {(r.doc_id, r.first_key) for r in found.collect()} == {(4, 3), (5, 5)}
    left = sorted((r.doc_id or 0, len(r.text or "")) for r in without_passages(frame, found).collect())
    assert len(left) == len(rows)
    assert [size < 40 for key, size in left if key == 4] == [True, True]
    assert repeated_passages(frame.limit(0)).count() == 0
    assert without_passages(frame.limit(0), found).count() == 0


def test_rows_of_the_commonest_line_can_be_split(spark):
    """The join that finds repeats splits the rows of one line once they are many."""
    line = "the same eight words stand in every text "
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit(line), F.lit("\n"), F.col("id").cast("string"), F.lit("\n"), F.lit(line * 8)).alias("text"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = repeated_passages(docs.repartition(16))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in settings:
            spark.conf.unset(name)
