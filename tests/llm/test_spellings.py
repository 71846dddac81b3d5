"""Near words, forms and roots against a plain comparison of all words."""

import random
from collections import Counter

import pytest

from markbook.llm import spellings
from markbook.llm.spellings import spelling_variants, word_counts


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(occurrences: list[str], min_chars: int = 5, min_count: int = 3) -> dict:
    n = {w: k for w, k in Counter(occurrences).items() if len(w) >= min_chars and k >= min_count}
    form, count = {}, {}
    for w in n:
        others = [v for v in n if near(w, v)]
        count[w] = len(others)
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], count[w], n[form[w]] if form[w] else None)
    return out


def result(corpus, occurrences: list[str]) -> dict:
    texts = [None, "", *(" ".join(occurrences[i::5]) for i in range(5))]
    return {r["word"]: tuple(r)[1:] for r in spelling_variants(corpus(texts)).collect()}


@pytest.mark.parametrize("asking", [spellings.ASKING, 7])
def test_matches_a_comparison_of_all_words(corpus, monkeypatch, asking):
    monkeypatch.setattr(spellings, "ASKING", asking)
    rng = random.Random(3)
    occurrences = []
    for _ in range(250):  # few letters, so that many words are near and some fit in several ways
        word = "".join(rng.choices("aabé", k=rng.randint(4, 8)))
        occurrences += [word] * rng.choice([1, 3, 3, 4, 7, 15, 40])
    assert result(corpus, occurrences) == by_hand(occurrences)


def test_forms_lead_to_roots(corpus):
    chain = ["stone", "stonee", "stoneee", "stoneeee", "stoneeeee", "stoneeeeee"]
    occurrences = [w for k, w in enumerate(chain) for _ in range(3 * 2 ** (len(chain) - k))]
    got = result(corpus, occurrences + ["a" * 5_000] * 3 + ["a" * 5_001] * 6)
    assert {w: got[w][1] for w in chain} == dict.fromkeys(chain, "stone")
    assert got["a" * 5_000] == ("a" * 5_001, "a" * 5_001, 3, 1, 6)
    assert got["stone"][0] is None


def test_words_are_runs_of_letters(corpus):
    docs = corpus(["Élan ÉLAN naïve-x2y", None, "", "12 _ X"])
    assert {tuple(r) for r in word_counts(docs).collect()} == {("Élan", 2), ("naïve", 1), ("x", 2), ("y", 1)}
    assert spelling_variants(docs).count() == 0
