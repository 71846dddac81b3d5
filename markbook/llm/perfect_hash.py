"""A minimal perfect hash: n known keys to the numbers 0 to n-1.

Each level is a bit array with room for about twice the keys that are left. A
key that is alone at its place sets the bit there and is settled; the others
go on to the next level. A key's number is how many bits are set before its
own, over all levels. Keys that were not in the set get any number or none, so
callers compare a stored fingerprint.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from markbook.llm.columns import mixed


def _places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    spread = mixed(high + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64))
    return (mixed(spread ^ low) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """``bits``: the levels one after another, ``sizes`` long."""

    sizes: tuple[int, ...]
    bits: np.ndarray
    _numbers: np.ndarray

    @staticmethod
    def build(high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """From distinct 128-bit keys, given as two unsigned 64-bit halves."""
        sizes, levels = [], []
        while len(high):
            size = 2 * len(high) + 1
            at = _places(high, low, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = ~alone[at]
            high, low = high[left], low[left]
        return PerfectHash.of(tuple(sizes), np.concatenate(levels) if levels else np.empty(0, bool))

    @staticmethod
    def of(sizes: tuple[int, ...], bits: np.ndarray) -> PerfectHash:
        return PerfectHash(sizes, bits, np.cumsum(bits, dtype=np.int64) - 1)

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for keys that surely were not in the set."""
        out = np.full(len(high), -1, np.int64)
        left, start = np.arange(len(high)), 0
        for level, size in enumerate(self.sizes):
            at = start + _places(high[left], low[left], level, size)
            settled = self.bits[at]
            out[left[settled]] = self._numbers[at[settled]]
            left, start = left[~settled], start + size
        return out
