"""The language model: exact single-word scores, sub-unit probabilities, and odd texts."""

import random
import re
from collections import Counter
from math import isclose, log10

import numpy as np
import pytest

from orderstar.llm import language_model as module
from orderstar.llm.language_model import learn_language_model, score_texts


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "END"]


def check(spark, training, texts):
    model = learn_language_model(spark.createDataFrame([(t,) for t in training], "text string"))
    counts = Counter(w for t in training for w in words(t))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    rows = [(n, text, "old") for n, text in enumerate(texts)]
    scored = score_texts(spark.createDataFrame(rows, "doc_id long, text string, score string"), model)
    got = {r.doc_id: r for r in scored.collect()}
    assert len(got) == len(texts)
    for n, text in enumerate(texts):
        found = words(text)
        assert got[n].n_tokens == len(found) and got[n].n_known == sum(w in counts for w in found)
        want = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in found)
        assert isclose(got[n].base_score, want, rel_tol=1e-9) and got[n].score < 0
    return model, got


@pytest.mark.parametrize("common", [1 << 19, 6])
def test_scores_match_their_definition(spark, monkeypatch, common):
    monkeypatch.setattr(module, "COMMON_WORDS", common)
    draw = random.Random(2)
    phrase = "the old mill by the river stood still "
    training = [phrase * draw.randint(1, 3) + " ".join(draw.choices("abcdefgh", k=9)) for _ in range(90)]
    texts = [phrase, "still stood river the by mill old the", None, "", " \t\n", "É é x\x0bThe THE", "new words"]
    _, got = check(spark, [*training, None, ""], [*texts, "a b " * 30_000])
    assert got[0].score > got[1].score or common == 6


def test_probabilities_after_a_word_add_up_to_one_at_most(spark):
    draw = np.random.default_rng(3)
    names = [f"w{n}" for n in range(40)]
    training = [" ".join(draw.choice(names, 30, p=np.arange(1, 41) / 820)) for _ in range(200)]
    model, _ = check(spark, training, ["w1"])
    texts = [f"w39 {name}" for name in names] + ["w39"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = model.common.find(module.tokens(["w39"])[0][:1])[0]
    after = np.arange(len(model.common.keys) - 1)
    held = model.pairs.counts((np.int64(before) << 20) | after)
    single = (model.common_counts[:-1] + 1) / (model.tokens + model.distinct + 1)
    together = np.where(held > 0, (held - module.DISCOUNT) / model.common_counts[before], 0)
    assert 0.95 < (together + model.left_over[before] * single).sum() < 1.02
    assert score_texts(frame, model).count() == 41


def test_pairs_seen_once_count(spark):
    _, got = check(spark, ["red fox", "blue owl", "old elk"], ["red fox", "red owl"])
    assert got[0].base_score == got[1].base_score and got[0].score > got[1].score + 0.3


def test_scores_do_not_depend_on_what_fits_the_arrays(spark, monkeypatch):
    draw = random.Random(5)
    names = [f"w{n}" for n in range(60)]
    training = [" ".join(draw.choices(names, range(1, 61), k=25)) for _ in range(60)]
    texts = [*training[:20], "w1 w2 unseen w59 w59", ""]
    monkeypatch.setattr(module, "PROBES", 20)  # hardly any pair seems present by chance
    monkeypatch.setattr(module, "BITS_PER_ENTRY", 60)
    _, whole = check(spark, training, texts)
    monkeypatch.setattr(module, "PART_ENTRIES", 100)
    monkeypatch.setattr(module, "PART_QUESTIONS", 20)
    for limit, value in (("FILTER_ENTRIES", 300), ("COMMON_WORDS", 8)):
        monkeypatch.setattr(module, limit, value)
        _, split = check(spark, training, texts)
        assert all(isclose(split[n].score, whole[n].score, rel_tol=1e-9) for n in whole)


def test_nothing_learned_and_empty_table(spark):
    _, got = check(spark, ["x"], ["y", None])
    empty = spark.createDataFrame([], "text string")
    model = learn_language_model(empty)
    assert score_texts(empty, model).count() == 0
    row = score_texts(spark.createDataFrame([("a b",)], "text string"), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)
