"""Fingerprints of texts from prefix polynomial hashes.

The hash of every prefix of a text is kept, modulo a prime and for two bases.
From these arrays the hash of any span follows in constant time, so spans of
any texts can be compared without reading them, and the longest common
extension of two places is found by binary search.

A fingerprint holds the length and hash of the whole text, and a sample of the
hashes of its spans of ``SPAN`` code points: the lowest ones, so that
equal spans are sampled alike wherever they stand. How alike two fingerprints
are estimates the part of the texts' spans that both have. An edit of a short text
leaves few long spans as they were, so texts of less than ``SHORT_TEXT`` code
points have a sample of spans of ``SHORT_SPAN`` too, by which they are compared
with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.columns import texts
from markbook.llm.order import in_blocks

SPAN, SAMPLE = 24, 64
SHORT_SPAN, SHORT_TEXT = 4, 400
PRIME = (1 << 31) - 1
BASES = (1_000_003, 715_827_883)

_BLOCK = 1 << 10


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime 2**31 - 1, for unsigned numbers below 2**62."""
    p, bits = np.uint64(PRIME), np.uint64(31)
    high = x >> bits
    x = (x & p) + high
    np.right_shift(x, bits, out=high)
    x &= p
    x += high
    return np.minimum(x, x - p)  # x - p wraps around to a large number below p


def _powers(base: int) -> np.ndarray:
    out = [1]
    for _ in range(_BLOCK):
        out.append(out[-1] * base % PRIME)
    return np.array(out, np.uint64)


_POWERS = [_powers(b) for b in BASES]
_INVERSES = [_powers(pow(b, -1, PRIME)) for b in BASES]


class PrefixHashes:
    """Hashes of all prefixes of a text; ``prefix[k][i]`` is that of its first
    i code points for base k."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(points)
        rows = -(-len(points) // _BLOCK) or 1
        padded = np.zeros(rows * _BLOCK, np.uint64)
        padded[:len(points)] = points
        blocks = padded.reshape(rows, _BLOCK)
        self.prefix = []
        for base, powers, inverses in zip(BASES, _POWERS, _INVERSES):
            # within a block: sum of point[k] * base**(i - k), from running sums of point[k] / base**k
            sums = _reduced(np.cumsum(_reduced(blocks * inverses[:-1]), axis=1))
            inner = _reduced(sums * powers[:-1])
            carry, carries, whole = 0, [], int(powers[-1])
            for end in inner[:, -1].tolist():
                carries.append(carry)
                carry = (carry * whole + end) % PRIME
            inner = _reduced(inner + _reduced(np.array(carries, np.uint64)[:, None] * powers[1:]))
            self.prefix.append(np.r_[np.uint64(0), inner.reshape(-1)[:len(points)]])

    def span(self, start: int, end: int) -> tuple[int, int]:
        """The hash of the code points from ``start`` to before ``end``."""
        return tuple((int(h[end]) - int(h[start]) * pow(b, end - start, PRIME)) % PRIME
                     for h, b in zip(self.prefix, BASES))

    def spans(self, length: int) -> np.ndarray:
        """The hashes of all spans of ``length`` code points, for one base."""
        h, shift = self.prefix[0], np.uint64(pow(BASES[0], length, PRIME))
        return _reduced(h[length:] + np.uint64(PRIME) - _reduced(h[:len(h) - length] * shift))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many code points from ``start`` on equal those of ``other``
        from ``other_start`` on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def sample(self, length: int) -> str:
        """The lowest hashes of the spans of ``length`` code points, or that of a
        shorter text, in hexadecimal digits."""
        order = self.spans(length) if self.length > length else np.array(
            [self.span(0, self.length)[0]] if self.length else [], np.uint64)
        order = order.astype(np.uint32) * np.uint32(0x9E3779B1)  # one to one, and spread evenly
        few = np.unique(np.partition(order, 4 * SAMPLE)[:4 * SAMPLE] if len(order) > 4 * SAMPLE else order)
        if len(few) < SAMPLE:  # many repeated spans
            few = np.unique(order)
        return few[:SAMPLE].astype(">u4").tobytes().hex()

    def fingerprint(self) -> str:
        """Length, hash and samples in hexadecimal digits."""
        one, two = self.span(0, self.length)
        samples = [self.sample(n) for n in ((SPAN, SHORT_SPAN) if self.length < SHORT_TEXT else (SPAN,))]
        return ".".join([f"{self.length:x}", f"{one:08x}{two:08x}", *samples])


def likeness(left: str, right: str) -> float:
    """About the part of the spans of two texts that both have, from their
    fingerprints: 1 for equal texts, about a half when half of each is new.
    Different texts that share no span of ``SHORT_SPAN`` code points have 0."""
    if left == right:
        return 1.0
    samples = list(zip(left.split(".")[2:], right.split(".")[2:]))
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in samples[-1])  # the shortest spans that both have
    if not len(a) or not len(b):
        return 0.0
    lowest = np.unique(np.concatenate([a, b]))[:SAMPLE]
    shared = np.isin(lowest, a).astype(int) @ np.isin(lowest, b) / len(lowest)
    return float(2 * shared / (1 + shared))


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "unchanged"]
    last: tuple | None = None  # (id, text, hashes, fingerprint) of the row before, which waits for its next one
    for batch in batches:
        rows: list[tuple] = []
        for borrowed, i, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), texts(batch.column(3))):
            text = text.as_py()
            hashes = PrefixHashes(text)
            print_ = hashes.fingerprint()
            if last:
                own, before, before_hashes, before_print = last
                half = len(before) // 2
                edited = before[:len(before) - half] + text[:half]
                edited_hashes = PrefixHashes(edited)
                edited_print = edited_hashes.fingerprint()
                rows.append((own, len(before), hashlib.sha256(edited.encode()).hexdigest(), before_print, edited_print,
                             likeness(before_print, edited_print), likeness(before_print, print_),
                             before_hashes.common_extension(0, edited_hashes, 0)))
            last = None if borrowed else (i, text, hashes, print_)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) if n != "id" else pa.array(c, batch.column(2).type)
                                              for n, c in zip(names, zip(*rows))], names=names)


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited one, in which the first
    half of the next row's text, by ascending id, stands for its second half.

    One row for each row: its id, ``n_chars`` (code points), ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, how alike the fingerprint is to
    the edited text's (``near_edited``) and the next text's (``near_next``),
    and ``unchanged``, how far text and edited text agree from the start.

    A null text counts as an empty one. The next of the last row is the first;
    a single row follows itself. Rows with equal ids follow in the order of
    their texts, null ids come first.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    return in_blocks(rows, "id", "text", with_next=True).mapInArrow(
        _edits, f"id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                "near_edited double, near_next double, unchanged long").withColumnRenamed("id", id_column)
