"""The mix of sources against its targets, and the order in which it takes them."""

import random

import pytest

from orderstar.llm.mixing import mix_sources

DOCUMENTS = "key long, source string, words long"


def shared_out(words, weights):
    """Each source's target, raised by small steps of weight until all words are given."""
    total, low, high = sum(words.values()), 0.0, 1e9
    for _ in range(200):
        share = (low + high) / 2
        given = sum(min(3 * words[s], weights[s] * share) for s in words)
        low, high = (share, high) if given < total else (low, share)
    return {s: min(3 * words[s], weights[s] * low) for s in words}


@pytest.mark.parametrize("seed", [1, 2])
def test_follows_the_targets_throughout(spark, seed):
    draw = random.Random(seed)
    # half of the rows are of one source, and one source is far smaller than its target
    rows = [(n, draw.choice(["a", "a", "a", "b", "c", None]), draw.randrange(60)) for n in range(600)]
    rows += [(n, "tiny", 7) for n in range(600, 603)]
    weights = {"a": 1.0, "b": 2.0, "c": 1.0, None: 0.5, "tiny": 5.0}
    size = {s: sum(r[2] for r in rows if r[1] == s) for s in weights}
    mix = mix_sources(spark.createDataFrame(rows, DOCUMENTS).repartition(5), spark.createDataFrame(
        list(weights.items()), "source string, weight double"), seed).collect()
    assert {r.key for r in mix} == {r[0] for r in rows}
    targets = shared_out(size, weights)
    assert all(r.target == pytest.approx(targets[r.source]) and r.source_words == size[r.source] for r in mix)
    mix = sorted((r for r in mix if r.taken), key=lambda r: r.mix_start)
    served, at, whole = dict.fromkeys(weights, 0), 0, {r[0]: r[2] for r in rows}
    for r in mix:
        assert r.mix_start == at and r.taken <= whole[r.key]
        at, served[r.source] = at + r.taken, served[r.source] + r.taken
        # at every point each source has had its share, but for the documents being laid down
        assert all(abs(served[s] - targets[s] * at / sum(size.values())) < 5 * 60 for s in weights)
    assert at == sum(size.values())
    assert all(abs(served[s] - targets[s]) <= len(weights) for s in weights)
    assert served["tiny"] == 3 * 21
    taken = {k: [r.taken for r in mix if r.key == k] for k in whole}
    assert all(len(parts) <= 3 for parts in taken.values())


def test_odd_rows(spark):
    weights = spark.createDataFrame([("a", 1.0), (None, 1.0)], "source string, weight double")
    rows = [(None, "a", 5), (1, "a", None), (2, None, 3), (2, None, 3), (3, "a", 0)]
    mix = mix_sources(spark.createDataFrame(rows, DOCUMENTS), weights).collect()
    assert sum(r.taken for r in mix) == 11 and len({r.row for r in mix}) == 5
    assert all(r.taken == 0 for r in mix if r.key in (1, 3))
    none = spark.createDataFrame([], DOCUMENTS)
    assert mix_sources(none, weights).count() == 0
    silent = mix_sources(spark.createDataFrame([(1, "a", 0)], DOCUMENTS), weights).collect()
    assert [(r.key, r.taken) for r in silent] == [(1, 0)]
