"""Align the tokens that two tokenizers cut the same text into.

One tokenizer is byte-level (A), the other a piece model with byte fallback (B). Both cut a
space and the text into tokens without gaps. So the token of the other side that covers the
start of a token is the last one that starts no later, which a merge by position finds for all
texts of a batch at once. Two tokens overlap if one of them covers the start of the other.
Where tokens of both sides end together, the text falls into groups.

Neither tokenizer joins a space to what stands before it. So the texts are cut into words before
each run of spaces, and every different word of a batch is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderstar.llm.byte_pairs import SPLIT_PATTERN, byte_characters
from orderstar.llm.texts import least_count, stored, text_blocks
from orderstar.llm.words import KeyPositions

BLOCK_TEXT = 1 << 19  # characters of text that are aligned together
BLOCK_LINKS = 1 << 19  # that are looked up together
LONG_WORD = 50_000  # characters; the faster encoder fails on far longer runs of white space
HELD_PAIRS = 4_000_000  # of the most frequent token pairs travel to every task; others are joined

ALIGNED = ("key long, n_a long, n_b long, n_groups long, groups string, "
           "linked_a array<int>, linked_b array<int>")


class ByteLevel:
    """A byte-level vocabulary in a tokenizers file; special tokens in a text are plain text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        value = {c: b for b, c in enumerate(byte_characters())}
        special = {t.content for t in self.whole.get_added_tokens_decoder().values()}
        ranks = {bytes(map(value.__getitem__, token)): number
                 for token, number in self.whole.get_vocab().items() if token not in special}
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token
        self.widths = np.array([*map(len, self.bytes)])
        self.fast = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.fast.encode_ordinary(text)

    def encode_word(self, word: str) -> list[int]:
        return self.whole.encode(word, add_special_tokens=False).ids


class PieceModel:
    """A piece model, which puts a space before what it encodes."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(n) for n in range(self.model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach across a space")
        self.space = self.model.piece_to_id("▁")
        self.bytes = [bytes.fromhex(piece[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", piece)
                      else piece.replace("▁", " ").encode() for piece in pieces]
        self.widths = np.array([*map(len, self.bytes)])

    def encode(self, text: str) -> list[int]:
        """The pieces of a text that starts with a space."""
        return self.model.encode(text[1:]) or [self.space]

    encode_word = encode


@lru_cache(maxsize=1)
def _models(byte_level: str, piece_model: str) -> tuple[ByteLevel, PieceModel]:
    return ByteLevel(byte_level), PieceModel(piece_model)


@dataclass
class Words:
    """The different words of a batch as one side encodes them."""

    ids: np.ndarray
    start: np.ndarray  # of each word's tokens in ``ids``
    size: np.ndarray
    spelt: np.ndarray  # whether the tokens have the word's own bytes

    @classmethod
    def encode(cls, side: ByteLevel | PieceModel, words: pa.StringArray) -> Words:
        lengths = pc.binary_length(words).to_numpy()
        # Words that are not blank or very long are encoded as one text.
        joined = ~(pc.utf8_is_space(words).to_numpy(zero_copy_only=False) | (lengths >= LONG_WORD))
        text = "".join(words.filter(pa.array(joined)).to_pylist())
        ids = np.array(side.encode(text) if text else [], np.int32)
        if b"".join(map(side.bytes.__getitem__, ids.tolist())) != text.encode():
            joined[:], ids = False, ids[:0]
        size, spelt = np.zeros(len(words), np.int64), np.ones(len(words), bool)
        ends = np.searchsorted(np.cumsum(side.widths[ids]), np.cumsum(lengths[joined])) + 1
        size[joined] = np.diff(ends, prepend=0)
        parts = [ids]
        for at in np.flatnonzero(~joined).tolist():
            word = words[at].as_py()
            own = side.encode_word(word)
            size[at], spelt[at] = len(own), b"".join(map(side.bytes.__getitem__, own)) == word.encode()
            parts.append(np.array(own, np.int32))
        order = np.r_[np.flatnonzero(joined), np.flatnonzero(~joined)]
        start = np.zeros(len(words), np.int64)
        start[order] = np.cumsum(size[order]) - size[order]
        return cls(np.concatenate(parts), start, size, spelt)


@dataclass
class Tokens:
    """The tokens of one side, text by text; ``start`` is the byte of the batch they start at."""

    ids: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of_texts(cls, encoded: Words, words: np.ndarray, text: np.ndarray, widths: np.ndarray) -> Tokens:
        """``words`` has the number of each word in the order of the texts, ``text`` its text."""
        counts = encoded.size[words]
        shift = encoded.start[words] - (np.cumsum(counts) - counts)
        ids = encoded.ids[np.arange(counts.sum()) + np.repeat(shift, counts)]
        return cls(ids, np.repeat(text, counts), np.cumsum(widths[ids]) - widths[ids])


def _covering(tokens: Tokens, others: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """For each token the other side's token that covers its start, and where that one starts.

    No two texts of a batch share a position, so a match never leaves its text.
    """
    found = pd.merge_asof(pd.DataFrame({"at": tokens.start}), pd.DataFrame(
        {"at": others.start, "start": others.start, "other": np.arange(len(others.ids))}), on="at")
    return found["other"].to_numpy(), found["start"].to_numpy()


def _group_texts(a: Tokens, b: Tokens, group_a: np.ndarray, group_b: np.ndarray, texts: int,
                 numbers: np.ndarray) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for each text: the token ids of both sides, group by group."""
    ends = np.empty(len(a.ids) + len(b.ids), object)
    per_group_a, per_group_b = np.bincount(group_a), np.bincount(group_b)
    before_a = np.cumsum(per_group_b) - per_group_b  # tokens of the other side that come first
    before_b = np.cumsum(per_group_a)
    last_a, last_b = (np.r_[group[1:] != group[:-1], True] for group in (group_a, group_b))
    ends[np.arange(len(a.ids)) + before_a[group_a]] = numbers[np.where(last_a, 1, 0), a.ids]
    ends[np.arange(len(b.ids)) + before_b[group_b]] = numbers[np.where(last_b, 2, 0), b.ids]
    edges = np.cumsum(np.bincount(a.text, minlength=texts) + np.bincount(b.text, minlength=texts))
    return ["".join(ends[start:end].tolist())[:-1] for start, end in zip(np.r_[0, edges[:-1]], edges)]


def align_tokens(texts: DataFrame, byte_level: str, piece_model: str) -> DataFrame:
    """``key`` and the alignment of every text (``ALIGNED``); other columns are left out.

    ``groups`` lists the token ids of both sides group by group: ``a1,a2|b1;a3|b2,b3``. The
    arrays hold the ids of each two tokens that overlap. Texts that are null or empty, and those
    that either side can't spell byte by byte, have no tokens. Each repeated row is aligned.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = _models(byte_level, piece_model)
        most = max(len(side_a.bytes), len(side_b.bytes))
        numbers = np.array([[f"{n}{end}" for n in range(most)] for end in ",|;"], object)
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column("text"), BLOCK_TEXT):
                cut = [re.findall(" *[^ ]+| +$", f" {text}") if text else [] for text in block]
                found = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
                words, distinct = found.indices.to_numpy(), found.dictionary
                text = np.repeat(np.arange(len(block)), [*map(len, cut)])
                in_a, in_b = Words.encode(side_a, distinct), Words.encode(side_b, distinct)
                spelt = in_a.spelt & in_b.spelt
                whole = np.bincount(text[~spelt[words]], minlength=len(block)) == 0
                words, text = words[whole[text]], text[whole[text]]
                a = Tokens.of_texts(in_a, words, text, side_a.widths)
                b = Tokens.of_texts(in_b, words, text, side_b.widths)
                of_a, start_of_a = _covering(a, b)
                of_b, start_of_b = _covering(b, a)
                # Tokens that start together overlap in both directions; they also begin a group.
                first_a, first_b = a.start == start_of_a, b.start == start_of_b
                linked_a = np.r_[a.ids, a.ids[of_b[~first_b]]]
                linked_b = np.r_[b.ids[of_a], b.ids[~first_b]]
                order = np.argsort(np.r_[a.text, b.text[~first_b]], kind="stable")
                counts = [np.bincount(side.text, minlength=len(block)) for side in (a, b)]
                groups = np.bincount(a.text[first_a], minlength=len(block))
                edges = pa.array(np.r_[0, np.cumsum(sum(counts) - groups)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column("key").slice(done, len(block)), *map(pa.array, (*counts, groups)),
                    pa.array(_group_texts(a, b, np.cumsum(first_a) - 1, np.cumsum(first_b) - 1,
                                          len(block), numbers), pa.string()),
                    *(pa.ListArray.from_arrays(edges, pa.array(ids[order], pa.int32()))
                      for ids in (linked_a, linked_b))],
                    ["key", "n_a", "n_b", "n_groups", "groups", "linked_a", "linked_b"])
                done += len(block)

    return texts.select(F.col("key").cast("long").alias("key"), "text").mapInArrow(align, ALIGNED)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of its two arrays.

    The count of an id pair is the number of links that hold it in all texts. ``n_best`` is the
    number of a text's links whose count is the highest that their B id has, ``count_sum`` the
    sum of their counts. ``aligned`` is read several times, so it should be stored. Only the
    ``HELD_PAIRS`` most frequent pairs travel to the tasks; links of others are joined.
    """
    pair = F.shiftleft(F.col("link.linked_a").cast("long"), 32) + F.col("link.linked_b")
    counts = (aligned.select(F.explode(F.arrays_zip("linked_a", "linked_b")).alias("link"))
              .groupBy(pair.alias("pair")).count())
    b = F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)).alias("b")
    counts = counts.select("pair", "count", b).checkpoint()
    # a row for each B id
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = counts.join(F.broadcast(highest), "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")).checkpoint()
    least = least_count(counts, HELD_PAIRS)
    head = counts.where(F.col("count") >= least).toArrow()
    held = aligned.sparkSession.sparkContext.broadcast((
        KeyPositions(head["pair"].to_numpy()), np.append(head["count"].to_numpy(), 0),
        np.append(head["best"].to_numpy(), False)))

    @F.arrow_udf("n_best long, count_sum long, others array<long>")
    def look_up(linked: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, count, best = held.value
        for ids_a, ids_b in linked:
            links = ids_a.value_lengths().to_numpy(zero_copy_only=False)
            # Rows that have about ``BLOCK_LINKS`` links together are looked up at once.
            part = np.cumsum(links) // BLOCK_LINKS
            found = [(np.empty(0, np.int64),) * 4]
            for at in np.unique(part, return_index=True)[1].tolist():
                rows = int((part == part[at]).sum())
                text = np.repeat(np.arange(rows), links[at:at + rows])
                pairs = (ids_a.slice(at, rows).flatten().to_numpy().astype(np.int64) << 32) + ids_b.slice(
                    at, rows).flatten().to_numpy()
                place = known.find(pairs)
                other = place == len(count) - 1
                found.append((np.bincount(text[best[place]], minlength=rows),
                              np.bincount(text, count[place], rows).astype(np.int64),
                              np.bincount(text[other], minlength=rows), pairs[other]))
            n_best, total, sizes, pairs = map(np.concatenate, zip(*found))
            yield pa.StructArray.from_arrays([pa.array(n_best), pa.array(total), pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pairs)], ["n_best", "count_sum", "others"])

    kept = [c for c in aligned.columns if c not in ("linked_a", "linked_b")]
    found = stored(aligned.select(
        F.struct(*kept, F.size("linked_a").cast("long").alias("n_links")).alias("row"),
        look_up("linked_a", "linked_b").alias("held")).withColumn(
        "id", F.monotonically_increasing_id()), "counted-links")
    others = (found.select("id", F.explode("held.others").alias("pair")).join(
        counts.where(F.col("count") < least), "pair").groupBy("id").agg(
        F.count_if("best").alias("best"), F.sum("count").alias("count")))
    return found.join(others, "id", "left").select(
        "row.*", (F.col("held.n_best") + F.coalesce("best", F.lit(0))).alias("n_best"),
        (F.col("held.count_sum") + F.coalesce("count", F.lit(0))).alias("count_sum"))
