"""Encoding and decoding with SentencePiece models on the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and settings are read
directly, and the same pipeline is put together from the tokenizers library's
parts: normaliser, the metaspace marker for spaces, a unigram model with its
scores or a BPE model whose merges follow from them, and single bytes for
characters that have no piece. Batches are encoded on several threads.

Everything encoded is also encoded by the sentencepiece library and compared, and
decoding is tried in the same place. With distinct words encoded once, both cost
little. Texts for which either fails are marked.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from markbook.llm.columns import texts
from markbook.llm.word_encoding import WordEncoder

MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a protocol buffer message's fields."""

    def number(at: int) -> tuple[int, int]:
        value = shift = 0
        while data[at] > 127:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
        return value | data[at] << shift, at + 1

    at = 0
    while at < len(data):
        key, at = number(at)
        if key & 7 == 0:
            value, at = number(at)
        else:
            size, at = {1: (8, at), 5: (4, at)}.get(key & 7) or number(at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """What a model file says, with its defaults."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True

    @staticmethod
    def read(data: bytes) -> PieceModel:
        pieces, trainer, normalizer = [], {}, {}
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
            elif number == 3:
                normalizer = dict(_fields(value))
        return PieceModel(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)), normalizer.get(2, b""),
                          bool(normalizer.get(3, 1)), bool(normalizer.get(4, 1)))

    @property
    def word_by_word(self) -> bool:
        """Whether a space always starts a new piece and texts stay as they are."""
        return not (self.charsmap or self.remove_extra_whitespaces
                    or any(MARK in piece.lstrip(MARK) for piece, _, _ in self.pieces))

    def tokenizer(self) -> Tokenizer:
        unknown = next((i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN), None)
        if self.kind == UNIGRAM:
            # only normal pieces may match text
            least = min(score for _, score, _ in self.pieces) - 1e6
            model = models.Unigram([(p, s if kind in (NORMAL, USER_DEFINED) else least) for p, s, kind in self.pieces],
                                   unk_id=unknown, byte_fallback=self.byte_fallback)
        elif self.kind == BPE:
            ids = {piece: i for i, (piece, _, _) in enumerate(self.pieces)}
            # the pair whose union has the highest score is joined first
            merges = sorted((-score, len(piece) - cut, piece[:cut], piece[cut:]) for piece, score, kind in self.pieces
                            if kind == NORMAL for cut in range(1, len(piece)) if piece[:cut] in ids and piece[cut:] in ids)
            model = models.BPE(ids, [(left, right) for _, _, left, right in merges], fuse_unk=True,
                               unk_token=None if unknown is None else self.pieces[unknown][0],
                               byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"models of type {self.kind} are not supported")
        made = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        if self.add_dummy_prefix:
            steps.append(normalizers.Prepend(MARK))
        made.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        made.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
                                          *([decoders.Strip(" ", 1, 0)] if self.add_dummy_prefix else [])])
        own = [piece for piece, _, kind in self.pieces if kind == USER_DEFINED]
        if own:
            made.add_tokens(own)
        return made


class PieceCodec:
    """Encodes and decodes texts with the model in ``data``, the bytes of a
    model file. Of the texts and groups of words that were encoded,
    ``differing`` counts those for which the two libraries gave different ids,
    ``inexact`` those that decoding doesn't give back."""

    def __init__(self, data: bytes, threads: int = 1):
        from sentencepiece import SentencePieceProcessor

        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "true" if threads > 1 else "false")
        self.model, self.threads = PieceModel.read(data), threads
        self.differing = self.inexact = 0
        self.tokenizer, self.other = self.model.tokenizer(), SentencePieceProcessor(model_proto=data)
        opens = np.array([piece.startswith(MARK) for piece, _, _ in self.model.pieces])
        self.words = WordEncoder(self.encode, opens, "" if self.model.add_dummy_prefix else " ")

    def encode(self, batch: list[str]) -> list[list[int]]:
        ids = [e.ids for e in self.tokenizer.encode_batch(batch, add_special_tokens=False)]
        expected = self.other.encode(batch, num_threads=self.threads)
        self.differing += sum(a != b for a, b in zip(ids, expected))
        self.inexact += sum(a != b for a, b in zip(self.decode(ids), batch))
        return ids

    def encoded(self, column: pa.LargeStringArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Row ranges (from, to), their ids in a row and where each text's begin."""
        if self.model.word_by_word:
            yield from self.words.batches(column)
        else:
            ids = self.encode(column.to_pylist())
            flat = np.array([x for own in ids for x in own], np.int32)
            yield 0, len(column), flat, np.r_[0, np.cumsum([len(own) for own in ids])].astype(np.int64)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.tokenizer.decode_batch(ids, skip_special_tokens=False)


@lru_cache(maxsize=1)
def _codec(data: bytes, threads: int) -> PieceCodec:
    """Kept by a worker from task to task, with the words that it knows."""
    return PieceCodec(data, threads)


def with_pieces(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``documents`` with the columns ``piece_ids``, ``n_pieces``, ``exact``
    (whether decoding the ids gives the text back) and ``agrees`` (whether the
    sentencepiece library gives the same ids); columns that are called so are
    replaced. Null and empty texts have no ids, are exact and agree."""
    with open(model_file, "rb") as file:
        data = file.read()
    kept = documents.drop("piece_ids", "n_pieces", "exact", "agrees")
    schema = kept.select("*", F.array(F.lit(0)).alias("piece_ids"), F.lit(0).cast("long").alias("n_pieces"),
                         F.lit(True).alias("exact"), F.lit(True).alias("agrees")).schema
    at = kept.columns.index(text_column)
    threads = int(documents.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(data, threads)
        for batch in batches:
            column = texts(batch.column(at))
            for start, end, ids, begins in codec.encoded(column):
                exact = agrees = [True] * (end - start)
                if codec.inexact or codec.differing:  # some word was, here or before; now each text tells
                    cuts, own = begins.tolist(), column.slice(start, end - start).to_pylist()
                    found = [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])]
                    exact = [a == b for a, b in zip(codec.decode(found), own)]
                    agrees = [a == b for a, b in zip(codec.other.encode(own, num_threads=threads), found)]
                lists = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, end - start).columns, lists, pa.array(np.diff(begins)), pa.array(exact),
                     pa.array(agrees)],
                    names=[*batch.schema.names, "piece_ids", "n_pieces", "exact", "agrees"])

    return kept.mapInArrow(encoded, schema)
