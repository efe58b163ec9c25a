"""Removal of passages that repeat across texts, by hashing their lines.

Long lines are cut into short ones: of every ``LINE_WORDS`` words in a row, a line ends at the
one with the smallest hash, taken with the word before it. So a passage has the same short
lines wherever it stands, but for ``LINE_WORDS`` words at most at either end, and no passage
of ``PASSAGE_WORDS`` plus twice ``LINE_WORDS`` words is missed. The lines' digests, which
ignore case and marks, are grouped over all texts. The first text in rank order keeps a line.
In the others, neighbouring repeated lines form a passage, and passages of enough words are
removed. Positions always refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderstar.llm.texts import small_side, stored, text_blocks
from orderstar.llm.words import hashed_words, mixed, sequence_hashes

PASSAGE_WORDS = 20  # fewest words of repeated lines in a row that are removed
LINE_WORDS = 15  # most words of a short line, about twice as many as it has on average

_LINES = pa.schema([("key", pa.int64()), ("twin", pa.int64()), ("number", pa.int32()),
                    ("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()),
                    ("digest", pa.int64()), ("inner", pa.bool_())])


def _line_ends(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether a word has the smallest hash of some ``LINE_WORDS`` words in a row of its text.

    The word before it is hashed too, lest a frequent word ends a line wherever it stands. Of
    equal hashes the last one counts.
    """
    before = np.r_[np.uint64(0), hashes[:-1]][:len(hashes)]
    before[np.flatnonzero(np.diff(text, prepend=-1))] = 0
    hashes = mixed(mixed(before) + hashes)
    smallest, width = np.arange(len(hashes)), 1  # of the ``width`` words from each one on
    while width < LINE_WORDS:
        ahead = min(width, LINE_WORDS - width)
        here, there = smallest[:-ahead], smallest[ahead:]
        smallest = np.where(hashes[there] <= hashes[here], there, here)
        width += ahead
    ends = np.zeros(len(hashes), bool)
    ends[smallest[text[:len(smallest)] == text[LINE_WORDS - 1:]]] = True
    return ends


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per short line; ``inner`` marks those that the text has further up."""
    for batch in batches:
        done = 0
        keys, twins = (batch.column(name).to_numpy() for name in ("key", "twin"))
        for texts in text_blocks(batch.column("text")):
            words = hashed_words(texts)
            ends_line = _line_ends(words.hashes, words.text)
            new = np.r_[True, ends_line[:-1] | (np.diff(words.line) > 0)][:len(words.hashes)]
            first = np.flatnonzero(new)
            digest = sequence_hashes(words.hashes, first).view(np.int64)
            text = words.text[first]
            order = np.lexsort((first, digest, text))
            inner = np.zeros(len(first), bool)
            inner[order[1:]] = ((np.diff(digest[order]) == 0) & (np.diff(text[order]) == 0))
            last = np.r_[first[1:], len(words.hashes)][:len(first)] - 1
            number = np.arange(len(first)) - np.searchsorted(text, text)
            yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(
                (keys[done + text], twins[done + text], number, words.start[first], words.end[last],
                 last - first + 1, digest, inner), _LINES)], schema=_LINES)
            done += len(texts)


def repeated_passages(texts: DataFrame, key: str = "doc_id", text: str = "text",
                      words: int = PASSAGE_WORDS) -> DataFrame:
    """The passages that an earlier text, or an earlier part of the same one, already has.

    One row per passage: ``key``, ``twin`` (a hash of its text), ``start`` and ``end`` in
    characters of the original text, the end excluded, ``words``, and ``first_key``, the
    earliest text with one of its lines. Texts rank by key; those that share a key keep what
    they have in common. Rows with a null key or text have no passages.
    """
    lines = (texts.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("twin"),
                          F.col(text).alias("text")).where("key is not null and text is not null")
             .mapInArrow(_lines, "key long, twin long, number int, start int, end int, words int, "
                                 "digest long, inner boolean"))
    # Partial aggregation leaves one row per task of even the commonest line. The result is stored,
    # because Spark can split the commonest line's rows in the join only if no side is aggregated there.
    first = stored(lines.groupBy("digest").agg(F.min("key").alias("first_key"), F.max("key").alias("last"),
                                         F.max("inner").alias("twice"))
             .where("first_key < last or twice").select("digest", "first_key"), "repeated-lines")
    repeated = lines.join(first, "digest").where("inner or key > first_key").dropDuplicates(
        ["key", "twin", "number"])
    in_text = Window.partitionBy("key", "twin").orderBy("number")
    passages = (repeated.withColumn("run", F.col("number") - F.row_number().over(in_text))
                .groupBy("key", "twin", "run")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                     F.sum("words").cast("int").alias("words"),
                     F.min("first_key").alias("first_key")))
    return passages.where(F.col("words") >= words).select(
        F.col("key").alias(key), "twin", "start", "end", "words", "first_key")


def without_passages(texts: DataFrame, passages: DataFrame, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The texts with their ``repeated_passages`` cut out; other columns stay as they are.

    Every row of ``texts`` stays, even when nothing of its text is left.
    """
    cuts = passages.groupBy(F.col(key).alias("key"), "twin").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("cuts")).checkpoint()
    # Between two cuts, from the end of one to the start of the next, the text is kept.
    whole = F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))
    rest = F.struct(F.length("text").alias("start"), F.length("text").alias("end"))
    bounds = F.arrays_zip(F.concat(F.array(whole), "cuts").alias("a"), F.concat("cuts", F.array(rest)).alias("b"))
    kept = F.transform(bounds, lambda x: F.substring(
        F.col("text"), x["a"]["end"] + 1, x["b"]["start"] - x["a"]["end"]))
    # The other columns travel in a struct, so that no name of theirs clashes.
    rows = texts.select(F.struct("*").alias("row"), F.col(text).alias("text"), F.col(key).alias("key"),
                        F.xxhash64(text).alias("twin"))
    joined = rows.join(small_side(cuts, F.size("cuts")), ["key", "twin"], "left")
    cut = F.when(F.col("cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, ""))
    return joined.select(*[cut.alias(c) if c == text else F.col("row").getField(c).alias(c)
                           for c in texts.columns])
