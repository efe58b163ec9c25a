"""Near copies against all pairs compared in plain Python, and odd texts."""

import random
import re

from orderstar.llm import near_copies as module
from orderstar.llm.components import connected_components
from orderstar.llm.near_copies import near_copies

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "mar", "nes", "pol") for b in (
    "n", "ra", "so", "ti", "ve", "zum", "kel", "", "da")]


def shingles(text):
    words = re.findall(r"\w+", (text or "").lower())
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def made_up_texts(seed, count):
    """Base texts, copies with some words changed, and texts that share one long line."""
    draw = random.Random(seed)
    line, texts = " ".join(draw.choices(WORDS, k=30)), []
    for n in range(count):
        words = draw.choices(WORDS, k=draw.randint(30, 120))
        texts.append(" ".join(words))
        for _ in range(draw.choice([0, 0, 1, 4])):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = draw.choice(WORDS)
            texts.append(" ".join(copy).capitalize() + ".")
        if n % 3 == 0:
            texts.append(line + " " + " ".join(draw.choices(WORDS, k=40)))
    return texts


def brute_force(texts):
    sets = {n: shingles(t) for n, t in enumerate(texts)}
    first = {}
    for n, text in enumerate(texts):
        first.setdefault(" ".join(re.findall(r"\w+", text.lower())), n)
    chosen = sorted(first.values())
    return {(a, b) for a in chosen for b in chosen
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}


def check(spark, texts):
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_copies(frame).collect()}
    links = brute_force(texts)
    assert len(got) == len(texts) and links
    for n, row in got.items():
        assert row.links == sum(row.class_id in link for link in links)
    for a, b in links:
        assert got[a].group_id == got[b].group_id <= min(a, b)
    together = {n for n, r in got.items() if r.group_id != n or r.links}
    copies = {n for n, r in got.items() if r.class_id != n}
    assert together <= copies | {x for link in links for x in link} | {r.class_id for r in got.values()}


def test_links_match_brute_force(spark):
    check(spark, made_up_texts(1, 150))


def test_splitting_large_buckets_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(module, "SPLIT_ROWS", 12)
    monkeypatch.setattr(module, "PART_ROWS", 4)
    check(spark, made_up_texts(2, 60))


def test_odd_rows(spark):
    long = " ".join(random.Random(6).choices(WORDS, k=60_000))
    rows = [(1, None), (2, ""), (3, "?!"), (4, "One two"), (5, "one, TWO"), (6, long), (7, long + " end"),
            (7, long + " end"), (None, "one two"), (8, "one two three")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as links")
    got = sorted((r.doc_id, r.class_id, r.links, r.group_id) for r in near_copies(frame).collect())
    assert got == [(1, 1, 0, 1), (2, 2, 0, 2), (3, 3, 0, 3), (4, 4, 0, 4), (5, 4, 0, 4), (6, 6, 1, 6),
                   (7, 7, 1, 6), (7, 7, 1, 6), (8, 8, 0, 8)]
    assert near_copies(frame.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(1, 60)] + [(100, 200), (200, 100), (300, 300)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in got} == {**dict.fromkeys(range(1, 61), 1), 100: 100, 200: 100}
