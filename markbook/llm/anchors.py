"""Texts cut at anchors, so that equal passages meet in the same place.

Every window of ``WIDTH`` bytes has an anchor: the lowest hash of the runs of
``GRAM`` bytes within it. Equal windows have equal anchors wherever they stand.
Neighbouring windows mostly share theirs, so a text of n bytes has about n/18
stretches of windows with one anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from markbook.llm.columns import byte_view

WIDTH, GRAM = 50, 16
#: Windows in a stretch at most.
LONGEST = 64


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as a number."""
    return np.ndarray((max(0, len(data) - 7),), np.uint64, np.ascontiguousarray(data), strides=(1,))


@dataclass(frozen=True)
class Stretches:
    """``row``, ``start`` (within the text), ``windows`` and ``anchor`` of each
    stretch, in the order of the texts."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    @staticmethod
    def of(column: pa.LargeStringArray) -> Stretches:
        data, offsets = byte_view(column)
        if len(data) < WIDTH:
            return Stretches(*(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64)))
        words = _words(data)
        least = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xC2B2AE3D27D4EB4F)
        least ^= least >> np.uint64(29)
        least *= np.uint64(0xBF58476D1CE4E5B9)
        least ^= least >> np.uint64(32)
        width, grams = 1, WIDTH - GRAM + 1
        while width < grams:  # minima over 2, 4, 8, ... places
            step = min(width, grams - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        row = np.repeat(np.arange(len(column)), np.diff(offsets))[:len(least)]
        inside = np.arange(len(least)) + WIDTH <= offsets[row + 1]
        new = np.r_[True, (least[1:] != least[:-1]) | (row[1:] != row[:-1])]
        first = np.flatnonzero(new)
        new |= (np.arange(len(least)) - np.repeat(first, np.diff(np.r_[first, len(least)]))) % LONGEST == 0
        first = np.flatnonzero(new)
        windows = np.add.reduceat(inside, first, dtype=np.int64)
        first, windows = first[windows > 0], windows[windows > 0]
        return Stretches(row[first], first - offsets[row[first]], windows, least[first])
