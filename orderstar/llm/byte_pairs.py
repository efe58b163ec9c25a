"""Byte-pair encoding and decoding of text columns with a published vocabulary.

A text is cut into words by the vocabulary's split pattern. The distinct words of a
block of texts are encoded together: their symbols lie in one flat array, every pair of
neighbours is looked up by binary search among the sorted pair keys of the merge list,
and each round joins the lowest-ranked pair of every word at once. Words without a
merge left leave the array, so a very long word costs only its own rounds.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orderstar.llm.texts import text_blocks

# The split pattern of byte-level vocabularies, as published with them.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
KNOWN_PIECES = 120_000  # encoded pieces that a task keeps for reuse
NO_MERGE = np.iinfo(np.int32).max


def byte_characters() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 bytes stand for themselves, the others for the code points from
    256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(other)) for b in range(256)]


@dataclass
class Vocabulary:
    """Merges and token bytes of a byte-level vocabulary, as arrays."""

    byte_ids: np.ndarray  # token of each single byte
    pair_keys: np.ndarray  # left * size + right, ascending
    pair_ranks: np.ndarray
    pair_tokens: np.ndarray  # the token that the pair becomes
    token_bytes: list[bytes]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        size = max([*ids.values(), *special.values()]) + 1
        characters = byte_characters()
        value = {c: b for b, c in enumerate(characters)}
        token_bytes = [b""] * size
        for token, number in ids.items():
            token_bytes[number] = bytes(map(value.__getitem__, token))
        for token, number in special.items():
            token_bytes[number] = token.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        return cls(np.array([ids[c] for c in characters], np.int64), keys[order],
                   order.astype(np.int32), np.array([ids[a + b] for a, b in merges])[order],
                   token_bytes, special)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged token of each pair; ``NO_MERGE`` where the pair never merges."""
        keys = left * len(self.token_bytes) + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return (np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE),
                self.pair_tokens[at])

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each non-empty word as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = np.full(len(symbols), NO_MERGE, np.int32)  # of the pair that starts here
        becomes = np.zeros(len(symbols), np.int64)

        def look_up(at: np.ndarray) -> None:
            ranks[at] = NO_MERGE
            at = at[at + 1 < len(symbols)]
            at = at[owner[at] == owner[at + 1]]
            ranks[at], becomes[at] = self.ranks_of(symbols[at], symbols[at + 1])

        look_up(np.arange(len(symbols)))
        done_owner, done_symbols = [], []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts),
                               np.diff(np.r_[starts, len(symbols)]))
            ended = lowest == NO_MERGE
            if ended.any():
                done_owner.append(owner[ended])
                done_symbols.append(symbols[ended])
                open_ = ~ended
                owner, symbols, ranks, becomes, lowest = (
                    x[open_] for x in (owner, symbols, ranks, becomes, lowest))
                if not len(symbols):
                    break
            joined = np.flatnonzero(ranks == lowest)
            # In a run such as "aaaa" pairs overlap: every second one counts.
            run = np.maximum.accumulate(np.where(np.r_[True, np.diff(joined) != 1],
                                                 np.arange(len(joined)), 0))
            joined = joined[(np.arange(len(joined)) - run) % 2 == 0]
            symbols[joined] = becomes[joined]
            stays = np.ones(len(symbols), bool)
            stays[joined + 1] = False
            place = np.cumsum(stays) - 1
            owner, symbols, ranks, becomes = (x[stays] for x in (owner, symbols, ranks, becomes))
            changed = place[joined]
            near = np.zeros(len(symbols), bool)
            near[changed] = near[np.maximum(changed - 1, 0)] = True
            look_up(np.flatnonzero(near))
        owner, symbols = np.concatenate(done_owner), np.concatenate(done_symbols)
        packed = symbols[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


def _encoder(vocabulary: Vocabulary):
    """A function from a list of texts to their packed tokens; it remembers pieces.

    No word of the split pattern reaches over a space that has a visible character on
    either side. So a text is cut at its spaces, and each distinct piece is split into
    words and encoded once. Texts with a space inside other white space, or with special
    tokens, are split whole.
    """
    find = regex.compile(SPLIT_PATTERN).findall
    inner_space = re.compile(r"\s \s|\s $").search
    special = vocabulary.special
    cut = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True)))
                        + ")") if special else None
    known: dict = {}  # a piece stands for itself after a space, a 1-tuple for the text in it

    def pieces_of(text: str) -> list:
        if any(token in text for token in special):
            return [(part,) for part in cut.split(text)]
        if inner_space(text):
            return [(text,)]
        first, *others = text.split(" ")
        return [(first,), *others]

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > KNOWN_PIECES:
            known.clear()
        split = [pieces_of(text) for text in texts]
        new = list(set().union(*split).difference(known, [(token,) for token in special]))
        words = [find(piece[0] if isinstance(piece, tuple) else " " + piece) for piece in new]
        distinct = list(set().union(*words))
        ids = dict(zip(distinct, vocabulary.encode_words([word.encode() for word in distinct])))
        known.update(zip(new, [b"".join(map(ids.__getitem__, found)) for found in words]))
        known.update({(token,): np.array([n], "<u4").tobytes() for token, n in special.items()})
        packed = [b"".join(map(known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if isinstance(piece, tuple):
                del known[piece]
        return packed

    return encode


def token_codec(spark: SparkSession, vocabulary_path: str | None = None):
    """Two column functions: text to packed tokens, and packed tokens to text.

    Packed tokens are little-endian unsigned 32-bit integers in a binary column, the
    layout of token files. Special tokens written out in a text become their own token,
    none are added, and nothing is cut or padded. A null or empty text has no tokens;
    null tokens decode to the empty text. Tokens that are not valid UTF-8 together decode
    with replacement characters. ``vocabulary_path`` may name the file or, through
    TOKENIZER_DIR, default to the byte-level vocabulary there.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    shared = spark.sparkContext.broadcast(Vocabulary.load(path))  # one vocabulary: a few MB

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode_texts = _encoder(shared.value)
        for texts in batches:
            yield pa.array([ids for block in text_blocks(texts) for ids in encode_texts(block)],
                           pa.binary())

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.token_bytes.__getitem__
        for packed in batches:
            yield pa.array([b"".join(map(token, np.frombuffer(ids.as_py() or b"", "<u4").tolist()))
                            .decode("utf-8", "replace") for ids in packed], pa.string())

    return encode, decode


def encode_and_decode(texts, text: str = "text", vocabulary_path: str | None = None):
    """Add ``token_ids`` (packed) and ``decoded_text`` to the rows of ``texts``.

    Columns of those names are replaced; all others stay. An empty table gives an empty
    one.
    """
    encode, decode = token_codec(texts.sparkSession, vocabulary_path)
    encoded: Column = encode(F.col(text))
    return (texts.withColumn("token_ids", encoded)
            .withColumn("decoded_text", decode(F.col("token_ids"))))
