"""Token ids of many texts, with each distinct word encoded once.

Tokenizers that never join text across a space between two words encode a text
word by word, each with the space before it. Encoding the distinct words of
many texts and putting their ids together is then much faster than encoding
the texts, with the same result. Texts in which white space meets a space, or
stands at an end, are encoded whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from markbook.llm.columns import byte_view, slices

#: Bytes of text whose distinct words are looked up together.
TOGETHER = 6 << 20
#: Words whose ids are remembered, the first ones seen; frequent words are among them.
REMEMBERED = 450_000
#: Words that are encoded as one text.
JOINED = 200
#: Texts that are encoded at once, as tokenizers describe each token at length.
AT_ONCE = 64

_BLANK = r"[\s\x0b\x{85}\p{Z}]"
_IRREGULAR = rf"^ | $|{_BLANK} | {_BLANK}"


class WordEncoder:
    """``encode`` gives the ids of each of a list of texts; ``opens[i]`` tells
    whether token i starts with a space. ``space`` goes before every word but a
    text's first, unless the tokenizer puts one before any text itself."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], opens: np.ndarray, space: str = " "):
        self.encode, self.opens, self.space = encode, opens, space
        self.known: dict[str, bytes] = {}

    def batches(self, column: pa.LargeStringArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Row ranges (from, to) with the ids of their texts in a row, and
        where each text's begin (with the end of the last one)."""
        for start, end in slices(column, TOGETHER):
            yield start, end, *self._encoded(column.slice(start, end - start))

    def _encoded(self, column: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        whole = pc.match_substring_regex(column, _IRREGULAR)
        split = pc.split_pattern(pc.if_else(whole, "", column), " ")
        begins = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
        coded = split.flatten().dictionary_encode()
        codes = coded.indices.to_numpy().astype(np.int64)
        words = coded.dictionary.to_pylist()
        # a text's first word has no space before it, and irregular texts are one word
        firsts = pc.if_else(whole, column, coded.dictionary.take(pa.array(codes[begins[:-1]]))).to_pylist()
        codes[begins[:-1]] = len(words) + np.arange(len(firsts))
        ids = self._looked_up(words) + [x.tobytes() for x in self._ids(firsts)]
        found, ends = byte_view(pa.array(ids, pa.large_binary()).take(pa.array(codes)))
        return found.view(np.int32), ends[begins] // 4

    def _ids(self, batch: list[str]) -> Iterator[np.ndarray]:
        for i in range(0, len(batch), AT_ONCE):
            yield from (np.array(x, np.int32) for x in self.encode(batch[i:i + AT_ONCE]))

    def _looked_up(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self._words([words[i] for i in missing])):
            found[i] = ids
            if len(self.known) < REMEMBERED:
                self.known[words[i]] = ids
        return found

    def _words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of each word after a space: of many words joined, cut where
        a token starts with a space."""
        groups = [words[i:i + JOINED] for i in range(0, len(words), JOINED)]
        for group, ids in zip(groups, self._ids([self.space + " ".join(g) for g in groups])):
            cuts = np.flatnonzero(self.opens[ids])
            if len(cuts) == len(group) and cuts[0] == 0:
                data, ends = ids.tobytes(), (4 * np.r_[cuts, len(ids)]).tolist()
                yield from (data[a:b] for a, b in zip(ends, ends[1:]))
            else:  # the tokenizer's words aren't those between spaces, as with an empty one
                yield from (x.tobytes() for x in self._ids([self.space + w for w in group]))
