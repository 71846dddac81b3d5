"""Token ids in wavelet matrix files: exact round trips."""

import random
import subprocess
import sys
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm import wavelet
from markbook.llm.columns import texts
from markbook.llm.jobs import tokenizer_file
from markbook.llm.token_files import TokenFiles
from markbook.llm.word_encoding import AT_ONCE, WordEncoder


@pytest.mark.parametrize("n, digits", [(0, 3), (1, 1), (700_000, 16), (1000, 20)])
def test_access_count_and_find_match_the_array(n, digits):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 2**digits - 1).astype(np.uint32 if digits > 16 else np.uint16)
    out = pa.BufferOutputStream()
    wavelet.write(out, ids, np.array([5, -1]), np.array([n, 0]), digits)
    file = wavelet.WaveletFile(pa.BufferReader(out.getvalue()))
    assert (file.all() == ids).all() and file.documents.tolist() == [5, -1] and file.sizes.tolist() == [n, 0]
    for place in {0, n // 2, n - 1} if n else ():
        token, places = int(ids[place]), np.flatnonzero(ids == ids[place])
        assert file[place] == token and file.count(token) == len(places)
        assert file.count(token, place) == (places < place).sum()
        assert [file.find(token, k) for k in (0, len(places) - 1)] == [places[0], places[-1]]
    assert file.count(2**digits) == 0
    with pytest.raises(IndexError):
        file[n]


def test_files_hold_what_the_tokenizer_gives(corpus):
    rng = random.Random(4)
    words = ["Über", "it's", "5,000", "x.", "<|endoftext|>", "a\tb", "日本", "\n", "😀"]
    rows = [(i * 3, " ".join(rng.choice(words) for _ in range(rng.randrange(60)))) for i in range(150)]
    rows += [(1, None), (2, ""), (4, "  two  spaces \n\n here "), (5, "a  b"), (7, "very long " * 40_000),
             (None, "no id"), (10, "a <|endoftext|> b"), (11, "x<|endoftext|>y <|endoftext|>"), (8, "same id"), (8, "same id, later")]
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    docs = corpus(rows).withColumn("block", F.lit("mine")).withColumn("id", F.lit("mine"))
    got = TokenFiles.write(docs, tokenizer_file("byte_bpe_50k.json")).documents()
    assert sorted(map(tuple, got.collect()), key=lambda r: r[1]) == want
    assert TokenFiles.write(docs.where("false"), tokenizer_file("byte_bpe_50k.json")).documents().count() == 0


def test_encoding_starts_no_threads():
    script = """if True:
        import os, sys
        import pyarrow as pa
        from markbook.llm.columns import texts
        from markbook.llm.token_files import _encoder
        encoder = _encoder(open(sys.argv[1]).read())
        before = len(os.listdir("/proc/self/task"))
        list(encoder.batches(texts(pa.array(["some words", "and more"] * 500))))
        print(len(os.listdir("/proc/self/task")) - before)"""
    done = subprocess.run([sys.executable, "-c", script, tokenizer_file("byte_bpe_50k.json")],
                          capture_output=True, text=True, check=True)
    assert done.stdout.split()[-1] == "0"


def test_few_texts_are_encoded_at_once():
    sizes = []

    def encode(batch: list[str]) -> list[list[int]]:
        sizes.append(len(batch))
        return [[0] * len(text.split()) for text in batch]

    column = texts(pa.array([f"first word{i}" for i in range(1000)]))
    (_, end, ids, begins), = WordEncoder(encode, np.array([True])).batches(column)
    assert end == 1000 and len(ids) == 2000 and begins.tolist() == list(range(0, 2001, 2))
    assert max(sizes) <= AT_ONCE
