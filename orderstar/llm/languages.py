"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, counted once and then
frozen. A byte costs -log2 of its probability in the longest context that the language
has seen, plus the escapes from longer ones (method C: the escape weight is the number of
distinct successors). The language with the shortest code length for the whole text wins.

Because the statistics are frozen, the cost of a byte depends only on the few bytes before
it. All costs are worked out once per distinct string of bytes, and scoring is a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.texts import text_blocks
from orderstar.llm.words import KeyPositions

ORDER = 3  # longest context, in bytes
LEARNED_CHARACTERS = 12_000_000  # of training text, shared equally by the languages
PIECE_CHARACTERS = 1000  # of a text, drawn together
UNDETERMINED = "und"
START = b"\n" * ORDER  # stands before every text


def byte_strings(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts and of the ``START`` after each: it and the bytes before it."""
    joined = np.frombuffer(START + START.join(texts) + START, np.uint8).astype(np.int64)
    keys = joined[ORDER:].copy()
    for back in range(1, ORDER + 1):
        keys |= joined[ORDER - back:len(joined) - back] << 8 * back
    return keys


@dataclass
class LanguageModels:
    """Code lengths in bits, by context length: one row per byte string, one column per language."""

    languages: list[str]
    strings: list[KeyPositions]  # context and next byte
    costs: list[np.ndarray]
    escapes: list[np.ndarray]  # by context length - 1: leaving the string when it is a context
    typical: np.ndarray | None = None  # bits that a byte of each language's own texts costs

    @classmethod
    def from_counts(cls, languages: list[str], language: np.ndarray, string: np.ndarray,
                    count: np.ndarray) -> LanguageModels:
        """Freeze counts of byte strings of ``ORDER`` + 1 bytes, given per language."""
        strings, costs, escapes = [], [], []
        for order in range(ORDER + 1):
            keys, row = np.unique(string & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            counts = np.zeros((len(keys), len(languages)))
            np.add.at(counts, (row, language), count)
            contexts, context = np.unique(keys >> 8, return_inverse=True)
            total, distinct = (np.zeros((len(contexts), len(languages))) for _ in range(2))
            np.add.at(total, context, counts)
            np.add.at(distinct, context, counts > 0)
            seen = total > 0
            leave = np.where(seen, -np.log2(np.where(seen, distinct, 1)
                                            / np.where(seen, total + distinct, 1)), 0)
            if order:
                shorter = costs[-1][strings[-1].find(keys & ((1 << 8 * order) - 1))]
                escape = np.zeros((len(strings[-1].keys), len(languages)), np.float32)
                escape[strings[-1].find(contexts)] = leave
                escapes.append(escape)
            else:
                # Bytes that no language has seen follow the last row: an escape to 1 in 256.
                shorter, escapes_0 = 8.0, leave + 8.0
            known = -np.log2(np.maximum(counts, 1) / np.maximum(total + distinct, 1)[context])
            cost = np.where(counts > 0, known, leave[context] + shorter)
            last = escapes_0 if not order else np.zeros((1, len(languages)))
            strings.append(KeyPositions(keys))
            costs.append(np.vstack([cost, last]).astype(np.float32))
        typical = (counts * cost).sum(axis=0) / np.maximum(counts.sum(axis=0), 1)
        return cls(languages, strings, costs, escapes, typical)

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each text takes in each language."""
        keys = byte_strings(texts)
        at = self.strings[ORDER].find(keys)
        bits = self.costs[ORDER][at]
        missing = np.flatnonzero(at == len(self.costs[ORDER]) - 1)
        for order in range(ORDER - 1, -1, -1):
            if not len(missing):
                break
            left = keys[missing] >> 8 & ((1 << 8 * (order + 1)) - 1)
            bits[missing] += self.escapes[order][self.strings[order].find(left)]
            at = self.strings[order].find(keys[missing] & ((1 << 8 * (order + 1)) - 1))
            bits[missing] += self.costs[order][at]
            missing = missing[at == len(self.costs[order]) - 1]
        ends = np.cumsum([len(text) + ORDER for text in texts])
        bounds = np.column_stack([np.r_[0, ends[:-1]], ends - ORDER]).ravel()
        sums = np.add.reduceat(bits, bounds, axis=0, dtype=np.float64)[::2]
        sums[bounds[::2] == bounds[1::2]] = 0  # of an empty text
        return sums


def _count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("language").to_pylist())
        texts = np.array(batch.column("text").to_pylist(), object)
        for language in np.unique(languages):
            string, count = np.unique(
                byte_strings([text.encode() for text in texts[languages == language]]),
                return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "language": [str(language)] * len(string), "string": string, "count": count})


def _drawn_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of each text that ``drawn`` numbers, or the whole text where it is null."""
    for batch in batches:
        for language, text, drawn in zip(*(batch.column(n) for n in ("language", "text", "drawn"))):
            value, numbers = text.as_py(), drawn.as_py()
            pieces = [value] if numbers is None else [
                value[n * PIECE_CHARACTERS:(n + 1) * PIECE_CHARACTERS] for n in numbers]
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([language.as_py()] * len(pieces), pa.string()),
                "text": pa.array(pieces, pa.string())})


def learn_languages(texts: DataFrame, text: str = "text", language: str = "lang",
                    characters: int = LEARNED_CHARACTERS) -> LanguageModels:
    """Count the byte contexts of each language in labelled texts.

    Rows without a text or a language take no part. The languages share ``characters``
    equally; of a language with more text, pieces of texts are drawn by a hash of text and
    place, so that a few long texts give their share too. Copies of a text count once. So the
    counts, which the driver freezes, are bounded whatever the size of the table.
    """
    labelled = (texts.select(F.col(text).alias("text"), F.col(language).alias("language"))
                .where((F.length("text") > 0) & F.col("language").isNotNull())
                .withColumn("twin", F.xxhash64("text")))
    sizes = {r.language: r.size for r in labelled.groupBy("language", "twin").agg(
        F.max(F.length("text")).alias("size")).groupBy("language").agg(
        F.sum("size").alias("size")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], [], [], [])
    share = F.create_map(*[F.lit(x) for name in languages for x in (
        name, min(1.0, characters / len(languages) / sizes[name]))])
    part = share[F.col("language")]
    pieces = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE_CHARACTERS).cast("int"))
    numbers = F.when(part < 1, F.filter(pieces, lambda number: F.pmod(
        F.xxhash64("twin", number), F.lit(1 << 30)) < part * float(1 << 30)))
    drawn = (labelled.select("language", "text", numbers.alias("drawn"))
             .where(F.col("drawn").isNull() | (F.size("drawn") > 0))
             .mapInArrow(_drawn_pieces, "language string, text string").distinct())
    counts = (drawn.mapInArrow(_count_strings, "language string, string long, count long")
              .groupBy("language", "string").agg(F.sum("count").alias("count")).toArrow())
    number = {name: n for n, name in enumerate(languages)}
    return LanguageModels.from_counts(
        languages, np.array([number[x] for x in counts["language"].to_pylist()], np.int64),
        counts["string"].to_numpy(), counts["count"].to_numpy())


def identify_languages(texts: DataFrame, models: LanguageModels, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``excess``, replacing columns of those names.

    ``score`` is the probability of the language given the whole text, all languages being
    equally likely beforehand; equal code lengths go to the first name. A text that is null
    or has no letter is ``und`` with score 0, and so is every text if nothing was learned.

    ``score`` compares the learned languages alone. ``excess`` tells whether the text is in one of
    them at all: how many times as many bits its bytes cost as those that the language was learned
    from. It is null where the language is ``und``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(models)
    has_letter = regex.compile(r"\p{L}").search

    @F.arrow_udf("lang_pred string, score double, excess double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            names, scores, excess = [], [], []
            for block in text_blocks(batch, 1 << 20):
                if not known.languages:
                    names += [UNDETERMINED] * len(block)
                    scores += [0.0] * len(block)
                    excess += [None] * len(block)
                    continue
                encoded = [value.encode() for value in block]
                bits = known.code_lengths(encoded)
                best = bits.argmin(axis=1)
                odds = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                usual = known.typical[best] * [len(value) or 1 for value in encoded]
                ratio = bits.min(axis=1) / np.maximum(usual, 1e-9)
                for value, winner, total, times in zip(block, best.tolist(), odds.tolist(), ratio.tolist()):
                    found = has_letter(value)
                    names.append(known.languages[winner] if found else UNDETERMINED)
                    scores.append(1 / total if found else 0.0)
                    excess.append(times if found else None)
            yield pa.StructArray.from_arrays([
                pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(excess, pa.float64())],
                ["lang_pred", "score", "excess"])

    return (texts.withColumn("lang_pred", identify(F.col(text)))
            .withColumns({"score": F.col("lang_pred.score"), "excess": F.col("lang_pred.excess"),
                          "lang_pred": F.col("lang_pred.lang_pred")}))
