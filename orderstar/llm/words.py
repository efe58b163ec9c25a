"""Hashes of the words of many texts at once, as arrays.

A word is a run of letters and digits; case doesn't matter.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits


def mixed(values: np.ndarray) -> np.ndarray:
    """The values spread over 64 bits (the finaliser of splitmix64)."""
    x = values.astype(np.uint64) * _ODD
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: whether it belongs to a word, and a hash of its lower case."""
    points = [chr(n) for n in range(0x110000)]
    lower = [ord(c.lower()) if len(c.lower()) == 1 else n for n, c in enumerate(points)]
    return np.array([c.isalnum() for c in points]), mixed(np.array(lower) + 1)


class Words(NamedTuple):
    """One entry per word, text by text; ``text`` numbers the texts, ``line`` all their lines."""

    hashes: np.ndarray
    text: np.ndarray
    line: np.ndarray
    start: np.ndarray  # in characters from the start of its text
    end: np.ndarray


def sequence_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each run of ``values`` that begins at ``starts``; the order counts."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.r_[starts, len(values)])
    place = np.arange(len(values)) - np.repeat(starts, lengths)
    weights = np.multiply.accumulate(np.full(lengths.max(), _ODD))
    return mixed(np.add.reduceat(values * weights[place], starts))


def hashed_words(texts: list[str]) -> Words:
    in_word, character = _characters()
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "replace"), np.uint32)
    inside = in_word[points]
    edges = np.diff(inside.astype(np.int8), prepend=0)
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    lengths = end - start
    hashes = sequence_hashes(character[points[inside]], np.cumsum(lengths) - lengths)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text = np.searchsorted(text_starts, start, "right") - 1
    line = np.searchsorted(np.flatnonzero(points == 10), start)
    return Words(hashes, text, line, start - text_starts[text], end - text_starts[text])


class KeyPositions:
    """Positions of known keys, distinct and not negative, by hashing with linear probing."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, -1)
        self.bits = max(4, int(np.ceil(np.log2(len(keys) + 1))) + 2)
        self.slots = np.full(1 << self.bits, len(keys), np.int32)  # free slots point at -1
        waiting, slot = np.arange(len(keys), dtype=np.int32), self._first_slot(keys)
        while len(waiting):
            free = self.slots[slot] == len(keys)
            self.slots[slot[free]] = waiting[free]
            lost = self.slots[slot] != waiting
            waiting, slot = waiting[lost], (slot[lost] + 1) & (len(self.slots) - 1)

    def _first_slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)  # golden ratio
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or the number of known keys where it is unknown."""
        slot = self._first_slot(keys)
        at = self.slots[slot]
        known = self.keys[at]
        other = np.flatnonzero((known != keys) & (known >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) & (len(self.slots) - 1)
            at[other] = self.slots[slot[other]]
            known = self.keys[at[other]]
            other = other[(known != keys[other]) & (known >= 0)]
        return at
