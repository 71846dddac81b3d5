"""Token ids in a wavelet matrix file.

The ids are stored as one plane of bits for each binary digit, highest first.
After each digit the ids are reordered, those with a 0 before those with a 1,
each in their former order, and the next plane follows the new order. With
counts of the ones before each block, any id can be read, any id's occurrences
counted up to a place, and its k-th occurrence found, from a block of each
plane and without unpacking the rest.

A file holds many documents: the planes' blocks, compressed one by one, then
tables of the blocks and of the documents' ids and sizes, then a footer in JSON
and, in the last 12 bytes, its size and the format's name.
"""

from __future__ import annotations

import json
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"wvm1"
#: Bits in a block of a plane.
BLOCK = 1 << 18


def _split(ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of zeros and of ones. Selecting by place is several times
    faster than by mask when both are mixed."""
    return np.flatnonzero(~ones), np.flatnonzero(ones)


def write(out: BinaryIO | pa.NativeFile, ids: np.ndarray, documents: np.ndarray, sizes: np.ndarray, digits: int) -> None:
    """Write the ``ids`` (below 2**``digits``) of the documents one after
    another; ``sizes`` says how many each has."""
    pack, at, zeros, tables = zstandard.ZstdCompressor(level=1), 0, [], []
    for digit in range(digits - 1, -1, -1):
        ones = (ids >> ids.dtype.type(digit) & ids.dtype.type(1)).astype(bool)
        plane, before, table = np.packbits(ones), 0, []
        for start in range(0, len(plane), BLOCK // 8):
            block = plane[start:start + BLOCK // 8]
            data = pack.compress(block.tobytes())
            out.write(data)
            table.append((at, len(data), before))
            at, before = at + len(data), before + int(np.bitwise_count(block).sum())
        tables.append(table)
        ids = np.concatenate([ids[places] for places in _split(ones)])
        zeros.append(len(ids) - before)
    footer = {"ids": len(ids), "digits": digits, "zeros": zeros, "documents": len(documents)}
    for name, table in (("blocks", np.array(tables, "<i8")), ("document_ids", documents.astype("<i8")),
                        ("document_sizes", sizes.astype("<i8"))):
        data = pack.compress(table.tobytes())
        out.write(data)
        footer[name] = (at, len(data))
        at += len(data)
    footer = json.dumps(footer).encode()
    out.write(footer + len(footer).to_bytes(8, "little") + MAGIC)


class WaveletFile:
    """Reads a file that is open for random access."""

    def __init__(self, file: pa.NativeFile):
        self.file, end = file, file.size()
        tail = file.read_at(12, end - 12)
        if tail[8:] != MAGIC:
            raise ValueError("not a wavelet matrix file")
        size = int.from_bytes(tail[:8], "little")
        footer = json.loads(file.read_at(size, end - 12 - size))
        self.length, self.digits, self.zeros = footer["ids"], footer["digits"], footer["zeros"]
        self.blocks = self._table(footer["blocks"]).reshape(self.digits, -1, 3)
        self.documents, self.sizes = self._table(footer["document_ids"]), self._table(footer["document_sizes"])
        self._block = lru_cache(maxsize=4 * self.digits)(self._read_block)

    def _table(self, place: list[int]) -> np.ndarray:
        return np.frombuffer(zstandard.decompress(self.file.read_at(place[1], place[0])), "<i8")

    def _read_block(self, level: int, block: int) -> np.ndarray:
        at, size, _ = self.blocks[level, block].tolist()
        return np.frombuffer(zstandard.decompress(self.file.read_at(size, at)), np.uint8)

    def _ones(self, level: int, end: int) -> int:
        """Ones before place ``end`` of a plane."""
        if end >= self.length:
            return self.length - self.zeros[level]
        block, inside = divmod(end, BLOCK)
        data = self._block(level, block)
        count = int(np.bitwise_count(data[:inside // 8]).sum()) + int(self.blocks[level, block, 2])
        return count + (int(data[inside // 8]) >> (8 - inside % 8)).bit_count()

    def __getitem__(self, place: int) -> int:
        if not 0 <= place < self.length:
            raise IndexError(place)
        value = 0
        for level in range(self.digits):
            before = self._ones(level, place)
            one = self._ones(level, place + 1) - before
            value = value * 2 + one
            place = self.zeros[level] + before if one else place - before
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences before ``end`` lie after the last plane."""
        start = 0
        for level in range(self.digits):
            if token >> (self.digits - 1 - level) & 1:
                start, end = (self.zeros[level] + self._ones(level, x) for x in (start, end))
            else:
                start, end = (x - self._ones(level, x) for x in (start, end))
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of a token, before place ``end`` if given."""
        if token >> self.digits:
            return 0
        start, stop = self._range(token, self.length if end is None else end)
        return stop - start

    def find(self, token: int, k: int) -> int:
        """The place of the token's occurrence number ``k``, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        place = self._range(token, self.length)[0] + k
        for level in range(self.digits - 1, -1, -1):
            one = token >> (self.digits - 1 - level) & 1
            wanted = place - self.zeros[level] if one else place
            low, high = 0, self.length - 1  # the last place with that many of the digit before it
            while low < high:
                middle = (low + high + 1) // 2
                before = self._ones(level, middle)
                low, high = (middle, high) if (before if one else middle - before) <= wanted else (low, middle - 1)
            place = low
        return place

    def all(self) -> np.ndarray:
        """All ids, unpacked plane by plane from the last to the first."""
        ids = np.zeros(self.length, np.uint16 if self.digits <= 16 else np.uint32)
        for level in range(self.digits - 1, -1, -1):
            packed = [self._read_block(level, b) for b in range(self.blocks.shape[1])]
            ones = np.unpackbits(np.concatenate(packed), count=self.length).view(bool) if packed else np.empty(0, bool)
            former = np.empty_like(ids)
            for places, part in zip(_split(ones), (ids[:self.zeros[level]], ids[self.zeros[level]:])):
                former[places] = part
            ids = former | (ones.astype(ids.dtype) << ids.dtype.type(self.digits - 1 - level))
        return ids
