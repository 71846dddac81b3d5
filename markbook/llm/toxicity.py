"""Toxicity scores from bags of subword embeddings.

A word is the bag of its character n-grams, each with a small embedding. The
embeddings of a passage are averaged and feed a linear softmax; embeddings and
softmax are trained jointly. Misspelled or inflected insults that no training
text holds still share most n-grams with those that were seen. The longest n-grams
are nearly whole words, which matters where few labelled texts are toxic.

A few insults in a long text would vanish in the average over all its words,
so a text is cut into passages of a few words and scored by its worst one.
Training weights the passages of a text by how toxic they look so far: nearly
an average at first, nearly the worst passage at the end.

Fitting uses a bounded sample of labelled texts and runs in numpy, in one task.
Scoring is linear, so a fitted model is one number for each n-gram
bucket; tasks score whole texts with it, batch by batch.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.columns import mixed, slices, texts

#: Labelled texts of each class that a model is fitted on at most.
SAMPLE_PER_CLASS = 2000
#: Words whose n-grams are worked out at the same time.
WORDS_AT_ONCE = 5000
#: A text with at least this score counts as toxic.
THRESHOLD = 0.7

_NOT_WORD = r"[^\p{L}\p{N}]+"
_EDGE = "\x01"


@dataclass(frozen=True)
class ToxicityModel:
    """``weights[b]`` is what an n-gram of bucket b adds; passages are
    averages over the n-grams of ``passage`` words, plus ``bias``."""

    weights: np.ndarray
    bias: float
    passage: int
    grams: tuple[int, ...]

    def scores(self, column: pa.Array) -> np.ndarray:
        """The score of each text, 0 to 1. Texts without letters or digits
        (null and empty ones too) score 0."""
        column = texts(column)
        out = np.zeros(len(column))
        for start, end in slices(column):
            bag = _Bag.of(column.slice(start, end - start), self.passage)
            buckets, begins = _subwords(bag.vocabulary, self.grams, len(self.weights))
            word_sum = np.add.reduceat(self.weights[buckets], begins[:-1]) if len(buckets) else np.empty(0)
            if len(bag.words):
                logit = bag.passage_mean(word_sum, np.diff(begins)) + self.bias
                text = bag.text_of_passage
                worst = np.maximum.reduceat(logit, np.flatnonzero(np.diff(text, prepend=-1)))
                out[start + np.unique(text)] = 1 / (1 + np.exp(-worst))
        return out


@dataclass
class _Bag:
    """Texts as word numbers, cut into passages."""

    vocabulary: list[str]
    words: np.ndarray
    passage_begins: np.ndarray
    text_of_passage: np.ndarray

    @staticmethod
    def of(column: pa.Array, passage: int) -> _Bag:
        split = pc.split_pattern_regex(pc.utf8_lower(column), _NOT_WORD)
        rows = np.repeat(np.arange(len(split)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
        flat = split.flatten()
        keep = pc.not_equal(flat, "")
        rows, coded = rows[keep.to_numpy(zero_copy_only=False)], flat.filter(keep).dictionary_encode()
        begin = np.flatnonzero(np.diff(rows, prepend=-1))
        place = np.arange(len(rows)) - np.repeat(begin, np.diff(np.r_[begin, len(rows)]))
        begins = np.flatnonzero(place % passage == 0)
        return _Bag(coded.dictionary.to_pylist(), coded.indices.to_numpy(), begins, rows[begins])

    def passage_mean(self, word_sum: np.ndarray, word_grams: np.ndarray) -> np.ndarray:
        total = np.add.reduceat(word_sum[self.words], self.passage_begins)
        return total / np.add.reduceat(word_grams[self.words], self.passage_begins)


def _subwords(words: list[str], grams: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of each word, its edges marked, word after word;
    and where each word's begin (with the end of the last one)."""
    if not words:
        return np.empty(0, np.int64), np.zeros(1, np.int64)
    # some words at a time, as working arrays are many times larger than what is found
    found, counts = zip(*(_some_subwords(words[i:i + WORDS_AT_ONCE], grams, buckets)
                          for i in range(0, len(words), WORDS_AT_ONCE)))
    return np.concatenate(found), np.r_[0, np.cumsum(np.concatenate(counts))]


def _some_subwords(words: list[str], grams: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, word after word, and how many each word has."""
    points = np.frombuffer((_EDGE + _EDGE.join(words) + _EDGE).encode("utf-32-le"), np.uint32)
    edges = np.flatnonzero(points == ord(_EDGE))
    word_at = np.cumsum(points == ord(_EDGE)) - 1
    found, owner, rolling = [], [], np.zeros(len(points), np.uint64)
    for n in range(1, min(max(grams), len(points)) + 1):
        # the hash of the n-gram that ends at each place, from that of the one before
        rolling[n - 1:] = mixed(rolling[n - 1:] * np.uint64(31) + points[:len(points) - n + 1] + np.uint64(n))
        if n in grams:
            first = np.arange(len(points) - n + 1)
            inside = edges[np.minimum(word_at[first] + 1, len(edges) - 1)] >= first + n - 1
            inside &= first < edges[-1]
            found.append((rolling[first[inside] + n - 1] % np.uint64(buckets)).astype(np.int32))
            owner.append(word_at[first[inside]].astype(np.int32))
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(found)[order], np.bincount(owners, minlength=len(words))


def fit(column: pa.Array, toxic: np.ndarray, *, buckets: int = 1 << 17, dimensions: int = 8,
        grams: tuple[int, ...] = tuple(range(3, 11)), passage: int = 3, rounds: int = 40,
        rate: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax jointly on whole texts labelled 0 or 1.

    Without texts of both classes the model gives every text a score under a
    half.
    """
    bag = _Bag.of(texts(column), passage)
    index, begins = _subwords(bag.vocabulary, grams, buckets)
    toxic = np.asarray(toxic, dtype=float)
    if not len(bag.words) or len(np.unique(toxic)) < 2:
        return ToxicityModel(np.zeros(buckets), -1.0, passage, grams)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (buckets, dimensions))
    # the difference of the softmax's two rows; only it matters for two classes
    layer, bias = rng.normal(0, 0.5, dimensions), -1.0
    counts = np.diff(begins)
    spans_of_words = [(a, min(a + WORDS_AT_ONCE, len(counts))) for a in range(0, len(counts), WORDS_AT_ONCE)]
    text_begins = np.flatnonzero(np.diff(bag.text_of_passage, prepend=-1))
    text_sizes = np.diff(np.r_[text_begins, len(bag.text_of_passage)])
    truth = toxic[bag.text_of_passage[text_begins]]
    weight = np.where(truth == 1, 0.5 / max(truth.sum(), 1), 0.5 / max((1 - truth).sum(), 1))
    passage_grams = np.add.reduceat(counts[bag.words], bag.passage_begins)
    passage_ends = np.r_[bag.passage_begins[1:], len(bag.words)]
    state = [np.zeros_like(embed), np.zeros(dimensions), 0.0]
    for step in range(rounds):
        gram_weight, word_sum = embed @ layer, np.empty(len(counts))
        for a, b in spans_of_words:
            word_sum[a:b] = np.add.reduceat(gram_weight[index[begins[a]:begins[b]]], begins[a:b] - begins[a])
        logit = bag.passage_mean(word_sum, counts) + bias
        top = np.maximum.reduceat(logit, text_begins)
        focus = np.exp((logit - np.repeat(top, text_sizes)) * (0.5 + 8 * step / rounds))
        focus /= np.repeat(np.add.reduceat(focus, text_begins), text_sizes)
        text_logit = np.add.reduceat(focus * logit, text_begins)
        slope = np.repeat(weight * (1 / (1 + np.exp(-text_logit)) - truth), text_sizes) * focus
        # only passages that matter send a gradient back to their n-grams
        used = np.flatnonzero(np.abs(slope) > 1e-3 * np.abs(slope).max())
        spans = passage_ends[used] - bag.passage_begins[used]
        at = np.repeat(bag.passage_begins[used] - np.r_[0, np.cumsum(spans)[:-1]], spans) + np.arange(spans.sum())
        by_word = np.bincount(bag.words[at], np.repeat(slope[used] / passage_grams[used], spans), len(counts))
        by_gram = np.zeros(buckets)
        for a, b in spans_of_words:
            np.add.at(by_gram, index[begins[a]:begins[b]], np.repeat(by_word[a:b], counts[a:b]))
        grads = [by_gram[:, None] * layer, by_gram @ embed, slope.sum()]
        params = [embed, layer, bias]
        for i, g in enumerate(grads):  # Adagrad
            state[i] = state[i] + g * g
            params[i] = params[i] - rate * g / (np.sqrt(state[i]) + 1e-12)
        embed, layer, bias = params
    return ToxicityModel(embed @ layer, float(bias), passage, grams)


def labelled_sample(documents: DataFrame, labels: DataFrame, eligible: Column,
                    per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Whole texts with their ``toxic`` label: for each class the ``per_class``
    rows of ``labels`` that come first by a hash of their id, of those that
    ``eligible`` admits. Null labels are left out."""
    known = labels.where(eligible & F.col("doc_id").isNotNull()).select("doc_id", "toxic").distinct()
    chosen = None
    for label in (0, 1):
        rows = (known.where(F.col("toxic") == label)
                     .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class))
        chosen = rows if chosen is None else chosen.unionAll(rows)
    # at most two times per_class ids: small enough to send to every task
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit_on(sample: DataFrame, **options) -> ToxicityModel:
    """A model fitted on the rows (text, toxic) of a bounded sample, in one task."""

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        # the order of rows must not matter
        rows = rows.take(np.argsort(pc.binary_length(pc.fill_null(rows["text"], "")).to_numpy(), kind="stable"))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(rows["text"], rows["toxic"].to_numpy(), **options))])],
                                         names=["model"])

    typed = sample.select("text", F.col("toxic").cast("int").alias("toxic")).repartition(1)
    row = typed.mapInArrow(fitted, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(pa.array([], pa.string()), np.empty(0), **options)


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                  score: str = "score") -> DataFrame:
    """``documents`` with the column ``score`` after all others. Rows keep
    their place and number; a column that is already called so is replaced."""
    kept = documents.drop(score)
    schema = kept.select("*", F.lit(0.0).alias(score)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(model.scores(batch.column(batch.schema.get_field_index(text))))
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, score])

    return kept.mapInArrow(scored, schema)
