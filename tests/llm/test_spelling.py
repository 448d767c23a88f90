"""Spelling variants against comparisons of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import spelling
from tallyforge.llm.spelling import letter_counts, letters_of, one_edit, spelling_variants, within

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word, alphabet):
    for k in range(len(word) + 1):
        for c in alphabet:
            yield word[:k] + c + word[k:]
            yield word[:k] + c + word[k + 1 :]
        yield word[:k] + word[k + 1 :]


def grouped(texts, least_length=6, least_count=5, times=5):
    """The same table, by looking up every possible edit of every word."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(LOWER)) if len(w) >= least_length)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    alphabet = {c for w in counts for c in w}
    form, rows = {}, {}
    for word, n in counts.items():
        near = {e for e in edits(word, alphabet) if e in counts and e != word}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        if best and counts[best] >= times * n:
            form[word] = best
        rows[word] = (n, len(near), counts[form[word]] if word in form else None)
    out = []
    for word, (n, n_near, form_n) in rows.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, n_near, form_n))
    return sorted(out)


def misspelt_words(seed, size):
    """Made-up words in chains of misspellings, each rarer than the one before."""
    rng = random.Random(seed)
    letters = "abcdeéÀÿ÷"
    texts = []
    for _ in range(size):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(5, 9)))
        for n in (150, 30, 6, 1):
            texts += [word.upper() if rng.random() < 0.1 and word.isascii() else word] * n
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", rng.choice(letters), word[at] + rng.choice(letters)]) + word[at + 1 :]
    return texts


@pytest.mark.parametrize("tree_words", [1 << 15, 20])
def test_equals_all_edits(make_documents, monkeypatch, tree_words):
    monkeypatch.setattr(spelling, "TREE_WORDS", tree_words)
    texts = misspelt_words(3, 60)
    texts = [" ".join(texts[k::40]) for k in range(40)] + [None, "", "日本語 x" * 9, "abcdeé" * 4000]
    table = make_documents([(k % 5 or None, t, None) for k, t in enumerate(texts)])
    assert sorted(map(tuple, spelling_variants(table).collect())) == grouped(texts)


def test_empty_table(make_documents):
    assert spelling_variants(make_documents([])).collect() == []


def test_boxes_lose_no_pair():
    rng = random.Random(1)
    words = ["".join(rng.choice("etaoinshrd") for _ in range(8)) for _ in range(3000)]
    counts = letter_counts(letters_of(words))
    found = {(int(a), int(b)) for x, y in within(counts, counts[:200], 2) for a, b in zip(x, y)}
    a, b = np.nonzero(np.bitwise_count(counts[:, None] ^ counts[None, :200]) <= 2)
    assert found == set(zip(a.tolist(), b.tolist()))


@pytest.mark.parametrize("one, other, near", [("banana", "banana", False), ("banana", "bahana", True), ("banana", "bananas", True), ("banana", "abanana", True), ("banana", "bannana", True), ("banana", "nabanan", False), ("banana", "bnaana", False)])
def test_one_edit(one, other, near):
    assert one_edit(letters_of([one]), letters_of([other])).tolist() == [near]
