"""Fingerprints: estimates against exact similarity, the edited text, and odd rows."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from orderstar.llm.fingerprints import fingerprint, likeness
from orderstar.llm.queries import fingerprinted_documents


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[n:n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def similarity(one, other):
    one, other = shingles(one), shingles(other)
    return len(one & other) / len(one | other) if one | other else 1.0


def test_documents_match_their_definition(spark, tmp_path):
    draw = random.Random(8)
    words = [a + b for a in "bdfgklmn" for b in ("an", "é", "ust", "o", "ir")]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 1, 4, 20, 300]))) for _ in range(80)]
    texts[7], texts[20], texts[21] = None, "Same words here, twice over.", "same WORDS here twice over"
    rows = [(3 * n, text, 1) for n, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, next_key int").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprinted_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    errors = []
    for n, text in enumerate(texts):
        text, following, row = text or "", texts[(n + 1) % len(texts)] or "", got[3 * n]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [row.near_edited - similarity(text, edited), row.near_next - similarity(text, following)]
    assert max(map(abs, errors)) < 0.2 and abs(sum(errors) / len(errors)) < 0.02
    assert got[60].fingerprint == got[63].fingerprint and got[60].near_next == 1


def test_very_long_and_wordless_texts(spark):
    rows = [("word " * 100_000,), ("word word word word word",), (None,), ("?!",), ("",)]
    marks = [r[0] for r in spark.createDataFrame(rows, "text string").select(
        fingerprint(F.col("text"))).collect()]
    assert marks[0] == marks[1] and len(marks[0]) == 256 and marks[2:] == [""] * 3
    assert spark.range(1).select(likeness(F.lit(marks[0]), F.lit(""))).first()[0] == 0
