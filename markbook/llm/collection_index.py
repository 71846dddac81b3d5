"""Sorted suffixes of many short strings, with their common prefixes.

The index is built column by column: each round takes one more symbol of every
string, from the last to the first, into the collection's Burrows-Wheeler
transform. A stable sort of the transform by symbol is at once the order of all
suffixes that are one symbol longer, and what neighbours have in common follows
from the least common prefix between their places before. No string is ever
compared with another.

A symbol is ``SYMBOL`` bytes, and a string takes part once from each of its
first ``SYMBOL`` places on. So there is a suffix for every byte, after a fifth
of the rounds that single bytes would take.
"""

from __future__ import annotations

import numpy as np

SYMBOL = 5

_END = 0xFF  # stands between strings; never part of UTF-8


def _least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The smallest value from each place ``first`` to ``last``, both included."""
    level = np.frexp((last - first + 1).astype(np.float32))[1] - 1
    size, table, width = len(values), [values], 1
    for _ in range(int(level.max(initial=0))):
        longer = table[-1].copy()
        np.minimum(longer[:-width], table[-1][width:], out=longer[:-width])
        table.append(longer)
        width *= 2
    flat, start = np.concatenate(table), level * size
    return np.minimum(flat[start + first], flat[start + last + 1 - (1 << level)])


def equal_windows(strings: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``strings`` (UTF-8 strings one after another, each from
    one of ``begins`` to the next) where a window of ``width`` bytes begins
    that ends within its string, and for each the number of its class: equal
    windows have equal numbers. ``width`` is a multiple of ``SYMBOL``."""
    lengths = np.diff(begins)
    text = np.full(len(strings) + len(begins), _END, np.uint8)
    shift = np.repeat(np.arange(1, len(begins)), lengths)  # a string comes after as many ends
    text[np.arange(len(strings)) + shift] = strings
    ends = np.flatnonzero(text == _END)
    left = ends[np.searchsorted(ends, np.arange(len(text)))] - np.arange(len(text))  # bytes to the next end
    whole = np.flatnonzero(left >= SYMBOL)
    values = np.zeros(len(whole), np.uint64)
    for i in range(SYMBOL):
        values = values << np.uint64(8) | text[whole + i]
    codes = np.unique(values, return_inverse=True)[1] + 1
    # the symbol that ends where a suffix begins
    before = np.zeros(len(text), np.uint16 if codes.max(initial=0) < 1 << 16 else np.int32)
    before[whole + SYMBOL] = codes

    empty = np.flatnonzero(left[1:] < SYMBOL) + 1
    order, common, most = empty, np.zeros(len(empty), np.uint8), width // SYMBOL
    while True:
        transform = before[order]
        live = np.flatnonzero(transform)
        moved = live[np.argsort(transform[live], kind="stable")]
        if len(moved) + len(empty) == len(order):
            break
        longer = np.zeros(len(moved) + len(empty), np.uint8)
        symbol = transform[moved]
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        if len(same):
            least = _least_between(common, moved[same - 1] + 1, moved[same])
            longer[len(empty) + same] = np.minimum(least, most - 1) + 1
        order, common = np.concatenate([empty, order[moved] - SYMBOL]), longer
    groups = np.cumsum(common < most)
    full = left[order] >= width
    places, groups = order[full], groups[full]
    return places - np.searchsorted(ends, places), groups
