"""A language model of word pairs whose counts lie in a log-frequency Bloom filter.

Single words are counted exactly. Counts of word pairs are rounded down to powers of
``LEVEL``, and a pair of level n enters the filter as (pair, 1) to (pair, n). A scorer asks
for one level after the other until the filter says no. Pairs are discounted, and what that
frees is shared out by single-word probability, so a text's probability is smoothed.

The commonest words, and a filter with their commonest pairs, have a fixed largest size and
travel to every task. The other pairs of common words lie in as many further parts of the filter
as they need; these stay where they are stored, and questions are sent to them. Rarer words, and
the pairs that have one, are few of all words in a text; they are stored as rows and joined. A
filter takes an absent pair for a present one in 1 of 200 cases, in every part alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.texts import least_count, stored, stored_for_now, text_blocks
from orderstar.llm.words import KeyPositions, mixed, sequence_hashes

COMMON_WORDS = 1 << 19  # at most so many words travel to every task
FILTER_ENTRIES = 12_000_000  # of the filter that travels, at most
PART_ENTRIES = 1_000_000  # of each part of the filter that stays where it is, about
PART_QUESTIONS = 4_000_000  # that one task puts to a part, about
BITS_PER_ENTRY = 12
PROBES = 5  # bits per entry that are set: 1 in 200 absent entries seems present
SHARDS = 64  # parts of the filter that travels
LEVEL = 1.5
DISCOUNT = 0.75

_ID_BITS = 20  # of a common word's number; the hashes of words are larger
END = np.int64(1 << _ID_BITS)  # the end of a text, which is also what comes before its start

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = mixed(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32,
                        np.arange(256)) + 1)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed tokens of all texts, and where each text's tokens end.

    Tokens are the runs of bytes without ASCII white space, A to Z in lower case, and ``END``.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    inside = ~_SPACE[data]
    starts = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0) == 1)
    lengths = np.flatnonzero(np.diff(inside.astype(np.int8), prepend=0) == -1) - starts
    hashes = sequence_hashes(_LOWER[data[inside]], np.cumsum(lengths) - lengths)
    ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in encoded]))
    words = (hashes >> np.uint64(2)).astype(np.int64) + END + 1
    return np.insert(words, ends, END), ends + np.arange(1, len(texts) + 1)


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    """The number of the shard that has each pair of common words."""
    return ((pairs >> _ID_BITS) + pairs) % shards


def _shard_column(pair: Column, shards: int) -> Column:
    """``_shard`` of a column."""
    return (F.shiftright(pair, _ID_BITS) + pair) % shards


@dataclass
class PairFilter:
    """The log-frequency Bloom filter, or a shard of it; all bits of a pair lie in one shard."""

    bits: np.ndarray  # of bytes, one row per shard
    least: float  # count of level 1

    def _hashes(self, pairs: np.ndarray, level: int) -> np.ndarray:
        return mixed(pairs.astype(np.uint64) * np.uint64(1024) + np.uint64(level))

    def _places(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        """The bit that each hash sets for a probe: both its halves choose it."""
        step = hashes >> np.uint64(32) | np.uint64(1)
        return ((hashes + np.uint64(probe) * step) & np.uint64(self.bits.shape[1] * 8 - 1)).astype(np.int64)

    def add(self, pairs: np.ndarray, levels: np.ndarray) -> None:
        """Enter pairs of the only shard that this part of the filter has."""
        for level in range(1, int(levels.max(initial=0)) + 1):
            pairs, levels = pairs[levels >= level], levels[levels >= level]
            hashes = self._hashes(pairs, level)
            for probe in range(PROBES):
                place = self._places(hashes, probe)
                np.bitwise_or.at(self.bits[0], place >> 3, (1 << (place & 7)).astype(np.uint8))

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """The least count of each pair's level; 0 for a pair that is not in the filter."""
        levels = np.zeros(len(pairs), np.int64)
        present, shard, level = np.arange(len(pairs)), _shard(pairs, len(self.bits)), 1
        while len(present):
            hashes = self._hashes(pairs[present], level)
            for probe in range(PROBES):
                place = self._places(hashes, probe)
                held = self.bits[shard[present], place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
                present, hashes = present[held], hashes[held]
            levels[present] = level
            level += 1
        return np.where(levels > 0, self.least * LEVEL ** (levels - 1), 0)


@dataclass
class LanguageModel:
    """The arrays have the common words, ``pairs`` their commonest pairs, ``parts`` their others.

    ``parts`` has ``shards`` rows at most, with the ``bits`` of each ``shard``. ``others`` has a row
    per ``key``, of a rarer word or of a pair that has one. A word adds ``base``, the logarithm
    of its count and one, to both scores of a text; a pair has 0. Either also adds ``more`` to
    the smoothed score.
    """

    others: DataFrame
    tokens: int
    distinct: int
    common: KeyPositions
    common_counts: np.ndarray
    left_over: np.ndarray  # share of the probability after a word that single words get
    pairs: PairFilter
    parts: DataFrame
    shards: int


def _lowest_level(pairs: DataFrame) -> int:
    """The lowest level from which on the pairs fit the filter."""
    sizes = {row.level: row["count"] for row in pairs.groupBy("level").count().collect()}
    rows = np.array([sizes.get(level, 0) for level in range(max(sizes, default=0) + 2)])
    entries = rows[::-1].cumsum().cumsum()[::-1]  # a pair has one for each level it reaches
    return 1 + int(np.argmax(entries[1:] <= FILTER_ENTRIES))


def _shard_bytes(entries: float) -> int:
    return 1 << max(3, int(np.ceil(np.log2(max(1, entries) * BITS_PER_ENTRY / 8))))


def _filter_shards(pairs: DataFrame, shards: int, entries: float) -> DataFrame:
    """The ``bits`` of each ``shard`` with pairs in it, of the columns ``pair`` and ``level``.

    A shard has the size for so many ``entries``.
    """
    size = _shard_bytes(entries)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = -1, PairFilter(np.zeros((1, size), np.uint8), 1.0)

        def built() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"shard": [number], "bits": [part.bits.tobytes()]})

        for batch in batches:
            pair, level, shard = (batch.column(n).to_numpy() for n in ("pair", "level", "shard"))
            for at in np.unique(shard).tolist():  # ascending, as the rows are
                if at != number:
                    if number >= 0:
                        yield built()
                    number, part.bits[:] = at, 0
                part.add(pair[shard == at], level[shard == at])
        if number >= 0:
            yield built()

    shard = _shard_column(F.col("pair"), shards)
    return (pairs.withColumn("shard", shard).repartition(shards, "shard").sortWithinPartitions("shard")
            .mapInArrow(build, "shard long, bits binary"))


def _with_word_before(known: KeyPositions, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By token: the token before it, and itself; common words by number, others by hash."""
    words = np.r_[END, words]  # every text but the first follows the END of another
    number = known.find(words)
    ids = np.where(number == len(known.keys) - 1, words, number)
    return ids[:-1], ids[1:]


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A key of each pair; that of two common words is both numbers side by side."""
    return before << _ID_BITS ^ before >> 64 - _ID_BITS ^ word


def _pair_key() -> Column:
    """``_pair_keys`` of the columns ``before`` and ``word``."""
    return F.shiftleft("before", _ID_BITS).bitwiseXOR(
        F.shiftright("before", 64 - _ID_BITS)).bitwiseXOR(F.col("word"))


def learn_language_model(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count words and word pairs of all texts; a null text is an empty one."""
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), 3 << 20):
                token, count = np.unique(tokens(block)[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"token": token, "count": count})

    counts = stored(texts.mapInArrow(count_tokens, "token long, count long").groupBy("token").agg(
        F.sum("count").alias("count")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    head = counts.where(F.col("count") >= least_count(counts, COMMON_WORDS)).toArrow()
    common = KeyPositions(head["token"].to_numpy())
    common_counts = np.append(head["count"].to_numpy(), 0)
    shared = spark.sparkContext.broadcast(common)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text"), 3 << 20):
                before, word = _with_word_before(shared.value, tokens(block)[0])
                _, first, count = np.unique(_pair_keys(before, word), return_index=True,
                                            return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"before": before[first], "word": word[first], "count": count})

    pairs = (texts.mapInArrow(count_pairs, "before long, word long, count long")
             .groupBy("before", "word").agg(F.sum("count").alias("count")))
    # There are nearly as many pairs as words of text, so they are deleted once they are filed.
    with stored_for_now(pairs, "word-pairs") as pairs:
        return _filed(pairs, total, distinct, common, common_counts)


def _filed(pairs: DataFrame, total: int, distinct: int, common: KeyPositions,
           common_counts: np.ndarray) -> LanguageModel:
    """The model of all counted pairs: ``before``, ``word`` and ``count``."""
    level = (1 + F.floor(F.log("count") / F.log(F.lit(LEVEL)) + 1e-9)).cast("int")
    held = F.pow(F.lit(LEVEL), F.col("level") - 1) - DISCOUNT
    pairs = pairs.withColumn("level", level)
    # Every occurrence of a word comes before one other, so the pairs also have its count.
    words = stored(pairs.groupBy("before").agg(F.sum("count").alias("count"), F.sum(held).alias("mass")).select(
        F.col("before").alias("id"), "count", (1 - F.col("mass") / F.col("count")).alias("left_over")),
        "words-before")
    both_common = F.greatest("before", "word") < int(END)
    lowest = _lowest_level(pairs.where(both_common))
    common_pairs = pairs.where(both_common).select(_pair_key().alias("pair"), "level")
    in_parts = common_pairs.where(F.col("level") < lowest)
    shards = 1 + int(in_parts.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]) // PART_ENTRIES
    parts = stored(_filter_shards(in_parts, shards, PART_ENTRIES), "pair-filter")
    frequent = common_pairs.where(F.col("level") >= lowest).withColumn("level", F.col("level") - (lowest - 1))
    entries = frequent.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0]
    bits = np.zeros((SHARDS, _shard_bytes(entries / SHARDS)), np.uint8)
    for row in stored(_filter_shards(frequent, SHARDS, entries / SHARDS), "frequent-pairs").toLocalIterator():
        bits[row.shard] = np.frombuffer(row.bits, np.uint8)
    numbered = words.where(F.col("id") < int(END)).toArrow()
    left_over = np.ones(len(common_counts))
    left_over[numbered["id"].to_numpy()] = numbered["left_over"].to_numpy()

    size = float(total + distinct + 1)
    before = words.select(F.col("id").alias("before"),
                          (F.col("count") * F.col("left_over")).alias("of_before"))
    word = words.select(F.col("id").alias("word"), (size / (F.col("count") + 1)).alias("of_word"))
    # A text's score has the share left over and the single word's probability for every pair.
    # What a pair adds to their logarithms makes it the logarithm of the smoothed probability.
    others = words.where(F.col("id") >= int(END)).select(
        F.bitwise_not("id").alias("key"), F.log10(F.col("count") + 1).alias("base"),
        F.log10("left_over").alias("more")
    ).union(pairs.where(~both_common).join(before, "before").join(word, "word").select(
        _pair_key(), F.lit(0.0), F.log10(1 + held * F.col("of_word") / F.col("of_before"))))
    return LanguageModel(stored(others, "rare-words"), total, distinct, common, common_counts, left_over,
                         PairFilter(bits, LEVEL ** (lowest - 1)), parts, shards)


def _answers(questions: DataFrame, model: LanguageModel) -> DataFrame:
    """What the pairs asked for add to the smoothed score of text ``id``, one row for each task.

    ``questions`` has an ``id`` and a ``pair`` of common words that isn't in the filter that travels.
    """
    spark = questions.sparkSession
    copies = 1 + questions.count() // (PART_QUESTIONS * model.shards)
    size = float(model.tokens + model.distinct + 1)
    factors = spark.sparkContext.broadcast((
        model.common_counts * model.left_over, size / (model.common_counts + 1)))

    def answer(asked: pa.Table, part: pa.Table) -> pa.Table:
        text, more = np.empty(0, np.int64), np.empty(0)
        if asked.num_rows and part.num_rows:
            pairs = asked["pair"].to_numpy()
            bits = np.frombuffer(part["bits"][0].as_py(), np.uint8)[None]
            held = PairFilter(bits, 1.0).counts(pairs)
            of_before, of_word = factors.value
            seen = held > 0
            before, word = pairs[seen] >> _ID_BITS, pairs[seen] & ((1 << _ID_BITS) - 1)
            added = np.log10(1 + (held[seen] - DISCOUNT) * of_word[word] / of_before[before])
            text, place = np.unique(asked["id"].to_numpy()[seen], return_inverse=True)
            more = np.bincount(place, added, len(text))
        return pa.table({"id": text, "more": more})

    asked = questions.withColumn(
        "part", _shard_column(F.col("pair"), model.shards) * copies + F.pmod(F.col("id"), F.lit(copies)))
    parts = model.parts.select("bits", F.explode(F.sequence(
        F.col("shard") * copies, F.col("shard") * copies + copies - 1)).alias("part"))
    return asked.groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(
        answer, "id long, more double")


def score_texts(texts: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``n_tokens``, ``n_known``, ``base_score`` and ``score`` beside the columns of ``texts``.

    The text itself is left out, and columns of those names are replaced. ``n_known`` counts
    the tokens that the model has seen, the end of the text among them. Both scores are log10
    probabilities of the whole text: ``base_score`` by single words with one added to every
    count, ``score`` by the model. A null text is an empty one.
    """
    shared = texts.sparkSession.sparkContext.broadcast(
        (model.common, model.common_counts, model.left_over, model.pairs))
    size = float(model.tokens + model.distinct + 1)

    @F.arrow_udf("n_tokens long, n_known long, base double, score double, others array<long>, "
                 "asked array<long>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        common, counts, left_over, pairs = shared.value
        for batch in batches:
            results: list[list[np.ndarray]] = [[np.empty(0, kind)] for kind in (
                np.int64, np.int64, np.float64, np.float64, np.int64, np.int64, np.int64, np.int64)]
            for block in text_blocks(batch):
                words, ends = tokens(block)
                starts = np.r_[0, ends[:-1]]
                before, word = _with_word_before(common, words)
                rare = word >= END  # their counts join later
                at, at_before = (np.minimum(ids, len(counts) - 1) for ids in (word, before))
                single = (counts[at] + 1) / size
                both_common = ~rare & (before < END)
                pair = _pair_keys(before, word)
                held = np.zeros(len(words))
                held[both_common] = pairs.counts(pair[both_common])
                together = np.where(held > 0, (held - DISCOUNT) / np.maximum(counts[at_before], 1), 0)
                smoothed = np.minimum(together + left_over[at_before] * single, 1)
                joined = ~both_common
                # Pairs that are not in this filter can be in its parts elsewhere.
                asked = both_common & (held == 0) & (pairs.least > 1)
                place = np.r_[np.flatnonzero(joined), np.flatnonzero(rare)]
                order = np.argsort(place, kind="stable")
                for result, values in zip(results, (
                        ends - starts, np.add.reduceat(~rare, starts, dtype=np.int64),
                        np.add.reduceat(np.log10(single), starts),
                        np.add.reduceat(np.log10(smoothed), starts),
                        np.add.reduceat(joined.astype(np.int64) + rare, starts),
                        np.r_[pair[joined], ~word[rare]][order],
                        np.add.reduceat(asked.astype(np.int64), starts), pair[asked])):
                    result.append(values)
            *sums, joined_sizes, joined_keys, asked_sizes, asked_pairs = map(np.concatenate, results)
            lists = [pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), keys)
                     for sizes, keys in ((joined_sizes, joined_keys), (asked_sizes, asked_pairs))]
            yield pa.StructArray.from_arrays([*map(pa.array, sums), *lists],
                                             ["n_tokens", "n_known", "base", "score", "others", "asked"])

    kept = [c for c in texts.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    row = [F.struct(*kept).alias("row")] if kept else []  # Parquet has no empty structs
    scored = stored(texts.select(*row, score(F.col(text)).alias("s")).withColumn(
        "id", F.monotonically_increasing_id()), "scored-texts")
    none = F.lit(0)
    rarer = scored.select("id", F.explode("s.others").alias("key")).join(model.others, "key").select(
        "id", "base", F.col("base") + F.col("more"))
    asked = _answers(scored.select("id", F.explode("s.asked").alias("pair")), model)
    others = rarer.union(asked.select("id", F.lit(0.0), "more")).toDF("id", "base", "smoothed").groupBy("id").agg(
        F.sum("base").alias("base"), F.count_if(F.col("base") > 0).alias("known"),
        F.sum("smoothed").alias("smoothed"))
    return scored.join(others, "id", "left").select(
        *(["row.*"] if kept else []), "s.n_tokens", (F.col("s.n_known") + F.coalesce("known", none)).alias("n_known"),
        (F.col("s.base") + F.coalesce("base", none)).alias("base_score"),
        (F.col("s.score") + F.coalesce("smoothed", none)).alias("score"))
