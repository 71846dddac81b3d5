"""Texts as sets of hashed word shingles.

Words are the runs of bytes between white space (space, tab, line feed,
vertical tab, form feed, carriage return), with A to Z in lower case. A text's
set holds every run of ``words`` consecutive words once; a text with fewer
words, but at least one, has its whole sequence as the only element. Elements
are 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from markbook.llm.columns import byte_view, mixed

_LONG_WORD = 48
_STEP = np.uint64(0x100000001B3)


def word_hashes(column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text in a row, and where each text's
    words begin (with the end of the last one)."""
    data, offsets = byte_view(column)
    upper = (data >= 65) & (data <= 90)
    data = data + (upper * np.uint8(32))
    word = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    before, after = np.r_[False, word[:-1]], np.r_[word[1:], False]
    begins = np.flatnonzero(word & (~before | cut[:-1]))
    lengths = np.flatnonzero(word & (~after | cut[1:])) + 1 - begins
    hashes = lengths.astype(np.uint64) + np.uint64(0xCBF29CE484222325)
    left = np.flatnonzero(lengths <= _LONG_WORD)
    for i in range(_LONG_WORD):
        left = left[lengths[left] > i]
        if not len(left):
            break
        hashes[left] = (hashes[left] ^ data[begins[left] + i]) * _STEP
    for i in np.flatnonzero(lengths > _LONG_WORD):
        hashes[i] = xxhash.xxh3_64_intdigest(data[begins[i]:begins[i] + lengths[i]].tobytes())
    return mixed(hashes), np.searchsorted(begins, offsets)


@dataclass(frozen=True)
class ShingleSets:
    """``values[begins[i]:begins[i + 1]]``: the elements of text i, ascending."""

    values: np.ndarray
    begins: np.ndarray

    @staticmethod
    def of(column: pa.LargeStringArray, words: int) -> ShingleSets:
        hashes, begins = word_hashes(column)
        sets = []
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for i in range(words):
            runs = mixed(runs + hashes[i:i + len(runs)])
        for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if end - start >= words:
                own = np.sort(runs[start:end - words + 1])
                sets.append(own[np.r_[True, own[1:] != own[:-1]]])
            else:
                whole = xxhash.xxh3_64_intdigest(hashes[start:end].tobytes())
                sets.append(np.array([whole] if end > start else [], np.uint64))
        sizes = [len(s) for s in sets]
        return ShingleSets(np.concatenate(sets) if sets else np.empty(0, np.uint64), np.r_[0, np.cumsum(sizes)].astype(np.int64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.begins)

    def __getitem__(self, i: int) -> np.ndarray:
        return self.values[self.begins[i]:self.begins[i + 1]]


def common(left: np.ndarray, right: np.ndarray) -> tuple[int, int]:
    """How many elements both sets have, and how many there are in all."""
    both = np.concatenate([left, right])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared, len(both) - shared
