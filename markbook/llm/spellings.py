"""Words grouped with their misspellings.

Two words are near if they differ by one inserted, deleted or replaced letter. A
word's form is the near word that is most frequent, if it is frequent enough to
be what was meant; forms may have forms, and the last is the word's root.

Near words are found in an index of bit sets: for each position and letter, the
words that have the letter there. A query walks through its letters and keeps
two sets, the words that agree so far and those that agree but for one error,
which a few operations on whole machine words bring up to date. For a letter
more or less, the second set looks one position ahead.

A single error leaves one half of the shorter word intact. So words meet in
groups that share the first or the last half, and no others are compared. A
group of very many words asks in several tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.llm.columns import slices, texts
from markbook.llm.stages import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Distinct words that a task counts before it passes them on.
HELD_WORDS = 500_000
#: Words of a group that ask in one task, at most.
ASKING = 50_000
#: Rows that one task takes, about, if no group has more.
TASK_ROWS = 60_000
#: Machine words in a set of answers to several queries at once.
_ANSWERS = 1 << 18

_FOUND = "word string, n_near long, near_n long, near_word string"


def word_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Distinct runs of letters in the texts, A to Z in lower case, as ``word``
    with their number ``n``. Null texts have none."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            column = texts(batch.column(0))
            for start, end in slices(column):
                for text in column[start:end].to_pylist():
                    counts.update(LETTERS.findall(text.encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield _pairs(counts)
                    counts.clear()
        yield _pairs(counts)

    found = documents.select(text_column).mapInArrow(counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _pairs(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


class LetterSets:
    """Bit sets of equally long words, given as rows of code points."""

    def __init__(self, codes: np.ndarray):
        self.count = len(codes)
        self.letters, self.sets = [], []
        for column in codes.T:
            letters, which = np.unique(column, return_inverse=True)
            bits = np.zeros((len(letters) + 1, -(-self.count // 64) * 64), np.uint8)
            bits[which, np.arange(self.count)] = 1
            self.letters.append(letters)
            self.sets.append(np.packbits(bits, axis=1, bitorder="little").view(np.uint64))

    def having(self, place: int, letters: np.ndarray) -> np.ndarray:
        """For each letter, the words that have it at ``place``."""
        known = self.letters[place]
        at = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return self.sets[place][np.where(known[at] == letters, at, len(known))]

    def near(self, asked: np.ndarray, longer: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row asked, word) with exactly one error: another letter, or one
        letter more in the index's words if they are ``longer``."""
        if not self.count or not len(asked):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        width = self.sets[0].shape[1]
        rows, found, step = [], [], max(1, _ANSWERS // width)
        for start in range(0, len(asked), step):
            part = asked[start:start + step]
            exact = np.full((len(part), width), ~np.uint64(0))
            once = exact.copy() if longer else np.zeros_like(exact)
            for place, letters in enumerate(part.T):
                here = self.having(place, letters)
                if longer:
                    exact &= here
                    once = once & self.having(place + 1, letters) | exact
                else:
                    once = once & here | exact & ~here
                    exact &= here
            row, at = np.nonzero(once)
            bits = np.unpackbits(once[row, at][:, None].view(np.uint8), axis=1, bitorder="little")
            one, bit = np.nonzero(bits)
            word = at[one] * 64 + bit
            real = word < self.count
            rows.append(row[one][real] + start)
            found.append(word[real])
        return np.concatenate(rows), np.concatenate(found)


def _near_words(table: pa.Table) -> pa.Table:
    """Per word of a task's groups: how many near words it found, and the best."""
    names = table["word"].to_pylist()
    n, size = table["n"].to_numpy(), table["size"].to_numpy()
    group, first = table["group"].to_numpy(), table["first"].to_numpy()
    ends = table["ends"].to_numpy(zero_copy_only=False)
    longer, asks = (table[c].to_numpy(zero_copy_only=False) for c in ("longer", "asks"))
    order = sorted(range(len(names)), key=lambda i: (-n[i], names[i]))
    rank = np.empty(len(names), np.int64)
    rank[order] = np.arange(len(names))
    near, best = np.zeros(len(names), np.int64), np.full(len(names), len(names))

    def codes(rows: np.ndarray, length: int) -> np.ndarray:
        return np.array([names[i] for i in rows], f"U{length}").view(np.uint32).reshape(len(rows), length)

    for length in np.unique(size):
        of_size = size == length
        asking = np.flatnonzero(of_size & asks)
        if not len(asking):
            continue
        asked = codes(asking, length)
        for more in (False, True):
            indexed = np.flatnonzero(of_size & (longer == more))
            if len(indexed) <= (not more):
                continue
            row, word = LetterSets(codes(indexed, length + more)).near(asked, more)
            row, word = asking[row], indexed[word]
            # words that share both halves' groups count where the first halves meet
            own = (group[row] == group[word]) & (~ends[row] | (first[row] != first[word]))
            for to, other in ((row[own], word[own]), (word[own], row[own]))[:1 + more]:
                near += np.bincount(to, minlength=len(near))
                np.minimum.at(best, to, rank[other])
    at = np.flatnonzero(near)
    top = np.array(order, np.int64)[best[at]]
    return pa.table({"word": pa.array([names[i] for i in at], pa.string()), "n_near": near[at],
                     "near_n": n[top], "near_word": pa.array([names[i] for i in top], pa.string())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Per ``word`` of ``vocabulary`` (distinct, with its number ``n``) that has
    near words: ``n_near``, and the most frequent of them, ``near_word``, with
    its ``near_n``; of equally frequent ones the first in code-point order."""
    word, roles = F.col("word"), []
    for more in (0, 1):  # as one of the shorter words, and as one with a letter more
        size = F.char_length(word) - more
        half = F.floor(size / 2).cast("int")
        first = F.xxhash64(size, F.substring(word, F.lit(1), half))
        last = F.xxhash64(size, F.lit("ends"), F.substring(word, half + 1 + more, size - half))
        for ends, group in ((False, first), (True, last)):
            roles.append(F.struct(size.alias("size"), group.alias("group"), first.alias("first"),
                                  F.lit(ends).alias("ends"), F.lit(bool(more)).alias("longer")))
    rows = vocabulary.select("word", "n", F.explode(F.array(*roles)).alias("role")).select("word", "n", "role.*")
    sizes = rows.where(~F.col("longer")).groupBy("group").agg(F.count(F.lit(1)).alias("words"))
    large = sizes.where(F.col("words") > ASKING).select("group", F.ceil(F.col("words") / ASKING).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("word"), parts)
    dealt = (rows.join(large, "group", "left")
                 .withColumns({"own": own, "part": F.explode(F.sequence(F.lit(0), (parts - 1).cast("int")))})
                 .withColumn("asks", ~F.col("longer") & (F.col("own") == F.col("part")))
                 .withColumn("group", F.when(F.col("parts").isNull(), F.col("group")).otherwise(F.xxhash64("group", "part"))))
    tasks = 4 * vocabulary.count() // TASK_ROWS + 1
    found = (dealt.select("word", "n", "size", "group", "first", "ends", "longer", "asks",
                          F.pmod("group", F.lit(tasks)).alias("task"))
                  .groupBy("task").applyInArrow(_near_words, _FOUND))
    best = F.min(F.struct((-F.col("near_n")).alias("near_n"), F.col("near_word")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
                 .select("word", "n_near", (-F.col("best.near_n")).alias("near_n"), "best.near_word"))


def _last(links: DataFrame) -> DataFrame:
    """Per ``word`` that has a ``form``: the ``root`` that forms lead to. Each
    round doubles the steps taken; as forms are ever more frequent, few are."""
    roots = links.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(onward, "root", "left"), "word-roots")
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(documents: DataFrame, text_column: str = "text", min_chars: int = 5, min_count: int = 3,
                      times: float = 2) -> DataFrame:
    """The distinct words of all texts with their number ``n``, their near words'
    number ``n_near``, ``form`` with its ``form_n``, and ``root``.

    Words count with at least ``min_chars`` code points and ``min_count``
    occurrences, repeated rows' included. The form is the near word of largest
    ``n``, if that is at least ``times`` the word's own (above 1); else it is
    null, and the root is the word itself."""
    often = (F.char_length("word") >= min_chars) & (F.col("n") >= min_count)
    vocabulary = stored(word_counts(documents, text_column).where(often), "vocabulary")
    near = near_words(vocabulary)
    meant = F.col("near_n") >= times * F.col("n")
    formed = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(meant, F.col("near_word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(meant, F.col("near_n")).alias("form_n")),
        "word-forms")
    roots = _last(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
