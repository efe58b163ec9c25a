"""Document fingerprints by one-permutation MinHash, in DataFrame functions only.

Every run of ``SHINGLE_WORDS`` words is hashed once, and the hash picks its bin. A bin keeps
its smallest hash. An empty bin borrows from the first filled one in an order of its own,
drawn at random beforehand; this is optimal densification. The fingerprint holds the low
eight bits of each bin as hexadecimal text. Two different sets agree in one bin of 256 by
chance, which ``likeness`` corrects.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.texts import small_side
from orderstar.operators.keys import global_positions

SHINGLE_WORDS = 5
BINS = 128
CHANCE = 1 / 256  # that two different values have the same low eight bits

# For each bin, the order in which it looks for a filled one; it comes first itself.
_LOOKS = [[b, *random.Random(b).sample([x for x in range(BINS) if x != b], BINS - 1)]
          for b in range(BINS)]


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; empty when the text is null or has no word.

    Words are runs of letters and digits; case doesn't matter. A text of fewer words than a
    shingle is one shingle.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")

    def of_words(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
        hashes = F.transform(starts, lambda n: F.xxhash64(F.slice(words, n, SHINGLE_WORDS)))
        return _let(F.sort_array(hashes), of_hashes)

    def of_hashes(hashes: Column) -> Column:
        # The top bits number the bin, so sorting brings the smallest hash of a bin first.
        def bin_of(value: Column) -> Column:
            return F.shiftrightunsigned(value, 64 - (BINS - 1).bit_length()).cast("int")

        first = F.filter(hashes, lambda value, n: (n == 0) | (
            bin_of(value) != bin_of(F.get(hashes, n - 1))))
        return _let(F.map_from_arrays(F.transform(first, bin_of), first), of_bins)

    def of_bins(bins: Column) -> Column:
        filled = F.transform(F.lit(list(range(BINS))), lambda b: F.try_element_at(bins, b))
        return _let(filled, lambda values: F.array_join(F.transform(values, lambda value, b: F.lpad(
            F.hex(F.coalesce(value, borrowed(values, b)).bitwiseAND(F.lit(255))), 2, "0")), ""))

    def borrowed(values: Column, b: Column) -> Column:
        looks = F.get(F.lit(_LOOKS), b)
        return F.get(values, F.get(F.filter(looks, lambda x: F.get(values, x).isNotNull()), F.lit(0)))

    return F.coalesce(_let(words, lambda w: F.when(F.size(w) > 0, of_words(w))), F.lit(""))


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def likeness(one: Column, other: Column) -> Column:
    """The estimated Jaccard similarity of two texts, from 0 to 1, by their fingerprints.

    Texts without a word are alike, and unlike all others.
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.substring(
        one, 2 * b + 1, F.lit(2)) == F.substring(other, 2 * b + 1, F.lit(2))))
    return (F.when((one == "") | (other == ""), (one == other).cast("double"))
            .otherwise(F.greatest(F.lit(0.0), (equal / BINS - CHANCE) / (1 - CHANCE))))


def with_next_text(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``text``, ``next_key`` and ``next_start`` of the rows with a key.

    ``next_start`` is the start of the text with the next larger key, after the last the
    first: a quarter as many characters as ``text`` has, or all. Null texts are empty. Of
    several texts with the next key, the first in text order is used.
    """
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")
                        ).where("key is not null")
    keys = global_positions(rows.groupBy("key").agg(F.max(F.length("text")).alias("size")),
                            ["key"]).checkpoint()
    following = keys.select(F.when(F.col("position") == 1, keys.count()).otherwise(
        F.col("position") - 1).alias("position"), F.col("key").alias("next_key"))
    asked = keys.join(following, "position").select(
        "key", "next_key", F.floor(F.col("size") / 4).cast("int").alias("size")).checkpoint()
    starts = (rows.select(F.col("key").alias("next_key"), "text").join(small_side(asked), "next_key")
              .groupBy("key", "next_key")
              .agg(F.min(F.expr("substring(text, 1, size)")).alias("next_start")))
    return rows.join(starts, "key")
