"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from cardwatch.llm import spelling_variants as variants
from tests.llm.rows import documents, frame, rows_of

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(A_TO_Z)))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, rows = {}, {}
    for word, n in counts.items():
        others = [w for w in counts if near(w, word)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
        rows[word] = (n, len(others), counts[best] if form[word] else None)
    result = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result.append((word, form[word], root, *rows[word]))
    return sorted(result)


def misspelt() -> list[tuple[int, str | None]]:
    """Texts with made-up typing errors of a few words, some of them errors of errors."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéÀ×", k=rng.randint(6, 9))) for _ in range(12)] + ["Z" * 300]
    texts = []
    for word in words:
        for times in (800, 130, 20, 5):
            texts.append(" ".join([word] * times))
            at = rng.randrange(len(word))
            word = rng.choice([word[:at] + word[at + 1 :], word[:at] + "x" + word[at:], word[:at] + "y" + word[at + 1 :]])
    texts += ["ABCDEFÉ1abcdefÉ " * 5, "日本abcdef" * 5, None, ""]
    return documents() + [(500 + i, t) for i, t in enumerate(texts)]


def test_variants_equal_all_words_compared(spark, monkeypatch):
    rows = misspelt()
    want = expected([t for _, t in rows])
    assert any(r[1] != r[2] for r in want if r[1]) and sum(r[1] is not None for r in want) > 20
    assert rows_of(variants.spelling_variants(frame(spark, rows))) == want
    # many small cells and leaves, dealt out by a tree that has seen few of the words
    monkeypatch.setattr(variants, "SAMPLED_WORDS", 30)
    monkeypatch.setattr(variants, "WORDS_PER_CELL", 8)
    assert len([leaf for tree in variants._cells(variants.word_counts(frame(spark, rows))).values() for leaf in tree.leaves()]) > 10
    assert rows_of(variants.spelling_variants(frame(spark, rows))) == want


def test_repeated_rows_count_again_and_empty_tables(spark):
    (row,) = variants.spelling_variants(frame(spark, [(1, "Letters letters LETTERS")] * 2)).collect()
    assert tuple(row) == ("letters", None, "letters", 6, 0, None)
    assert variants.spelling_variants(frame(spark, [])).count() == 0
    assert variants.spelling_variants(frame(spark, [(1, None)])).count() == 0


def test_search_in_small_and_large_leaves_agrees(monkeypatch):
    rng = np.random.default_rng(2)
    words = np.unique(rng.integers(97, 101, (3_000, 6)).astype(np.uint8), axis=0)
    asked = np.unique(words[:, :5], axis=0)
    found = []
    for leaf, queries in ((1, 7), (10_000, 100_000)):
        monkeypatch.setattr(variants, "LEAF_WORDS", leaf)
        monkeypatch.setattr(variants, "WORDS_AT_ONCE", queries)
        found.append([sorted(zip(*map(np.ndarray.tolist, variants.near_pairs(a, words)), strict=True)) for a in (words[:300], asked)])
    assert found[0] == found[1]
    texts = [bytes(w).decode() for w in words]
    for row, pairs in ((words[0], found[0][0]), (asked[0], found[0][1])):
        assert [j for i, j in pairs if i == 0] == [j for j, w in enumerate(texts) if near(bytes(row).decode(), w)]
