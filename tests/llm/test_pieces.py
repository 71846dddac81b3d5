"""The tokenizers pipeline against the sentencepiece library."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from markbook.llm.jobs import tokenizer_file
from markbook.llm.pieces import BYTE, CONTROL, UNKNOWN, PieceCodec, with_pieces

MODEL = "piece_bpe_32k.model"
TEXTS = ["", "plain words here", "  two  spaces ", "tab\tline\n\nfeed", "É日本 😀 ﬁ", "<s> <0x0A> </s>", "5,000.25", "a\x00b",
         " lead", "trail "]


def test_same_ids_and_exact_round_trip():
    with open(tokenizer_file(MODEL), "rb") as file:
        codec = PieceCodec(file.read())
    ids = codec.encode(TEXTS)
    assert codec.differing == 0 and codec.inexact == 0
    assert codec.decode(ids) == TEXTS


def field(number: int, value: int | bytes | float) -> bytes:
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    if isinstance(value, int):
        return bytes([number << 3 & 127 | (128 if number > 15 else 0), *([number >> 4] if number > 15 else []), value])
    return bytes([number << 3 | 2]) + bytes([len(value) & 127 | 128, len(value) >> 7]) + value


@pytest.mark.parametrize("squeeze", [0, 1])
def test_unigram_models(squeeze):
    # a small model made up for the test: letters, some words, all bytes
    rng = random.Random(2)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0.0, BYTE) for i in range(256)]
    words = ["▁", "▁the", "▁cat", "at", "c", "th", "he", "▁c", "t", "e", "a", "h", "ca", "▁a", "▁at", "s", "cats"]
    pieces += [(w, -2.0 - rng.random() * 5, 1) for w in words]
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    data += field(2, field(3, 1) + field(35, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, squeeze) + field(5, 1))
    codec = PieceCodec(data)
    texts = [" ".join(rng.choice(["the", "cats", "hat", "é", "at", "", "that"]) for _ in range(9)) for _ in range(60)]
    assert codec.encode(texts) == SentencePieceProcessor(model_proto=data).encode(texts)
    assert codec.differing == 0


def test_table(corpus):
    texts = [None, *TEXTS, "long word " * 60_000, "▁marker"]
    docs = corpus(texts).withColumn("exact", F.lit("mine")).withColumn("pieces", F.lit(1))
    got = {r["doc_id"]: r for r in with_pieces(docs, tokenizer_file(MODEL)).collect()}
    other = SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    assert all(got[i]["piece_ids"] == other.encode(t or "") and got[i]["n_pieces"] == len(got[i]["piece_ids"])
               for i, t in enumerate(texts))
    assert all(r["agrees"] for r in got.values())
    # the marker itself stands for a space
    assert [i for i in got if not got[i]["exact"]] == [len(texts) - 1]
    assert with_pieces(docs.where("false"), tokenizer_file(MODEL)).count() == 0


def test_differences_between_the_libraries_are_counted():
    class Other:
        def encode(self, batch, num_threads=1):
            return [[7] if "odd" in text else ids for text, ids in zip(batch, real.encode(batch))]

    with open(tokenizer_file(MODEL), "rb") as file:
        codec = PieceCodec(file.read())
    real, codec.other = codec.other, Other()
    assert codec.encode(["an odd text", "another"]) == real.encode(["an odd text", "another"]) and codec.differing == 1
