from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyforge.llm import language_model
from tallyforge.llm.words import WORD_PATTERN


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(WORD_PATTERN, lower), None]


@pytest.mark.parametrize("share", [2.0**-17, 0.02])
def test_base_equals_plain_counting_and_model_is_better(make_documents, odd_rows, monkeypatch, share):
    monkeypatch.setattr(language_model, "WORD_SHARE", share)
    rng = random.Random(4)
    syllables = ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.choice([1, 1, 2, 3, 4])))
    # Words of each of these two made-up languages follow each other only.
    lexicons = [[word() + end for _ in range(60)] for end in "xz"]
    rows = [*odd_rows, *((1000 + k, " ".join(rng.choices(lexicons[k % 2], k=80)), None) for k in range(60))]
    texts = make_documents(rows).withColumn("training", F.col("doc_id") % 3 != 0)
    got = {r.id: r for r in language_model.scores(texts).collect()}
    counts = Counter(t for i, text, _ in rows if i % 3 for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, text, _ in rows:
        words, r = tokens(text), got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held_out = [got[i] for i, _, _ in rows if i >= 1000 and i % 3 == 0]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


@pytest.mark.parametrize("word_share, pair_share", [(2.0**-17, 2.0**-22), (2.0**-17, 2), (0.02, 0.001), (2, 2)])
def test_every_pair_counts_however_rare_it_is(make_documents, odd_rows, monkeypatch, word_share, pair_share):
    monkeypatch.setattr(language_model, "WORD_SHARE", word_share)
    monkeypatch.setattr(language_model, "PAIR_SHARE", pair_share)
    rows = [*odd_rows, *((200 + k, f"rare{k % 9} couple{k % 9} of words{k % 5}", None) for k in range(40))]
    texts = make_documents(rows).withColumn("training", F.col("doc_id") % 3 != 0)
    model = language_model.learn(texts.select("doc_id", F.lower("text"), "training"))[0]
    pairs, words = Counter(), Counter()
    for i, text, _ in rows:
        if i % 3:
            pairs.update(zip([None, *tokens(text)], tokens(text)))
            words.update(tokens(text))

    def probability(before, word):
        follows = model.follows[min(int(math.log2(words[before] + 1)), 23)] if words[before] else 0
        return follows * pairs[before, word] / max(words[before], 1) + (1 - follows) * model.alone(words[word])

    assert model.follows[2] > 0.1
    got = {r.id: r.score for r in language_model.scores(texts).collect()}
    for i, text, _ in rows:
        expected = sum(math.log10(probability(*pair)) for pair in zip([None, *tokens(text)], tokens(text)))
        assert math.isclose(got[i], expected, rel_tol=1e-9)


def test_no_rows_and_no_training_rows(make_documents):
    rows = make_documents([(1, "a b", None), (None, None, None)])
    assert language_model.scores(rows.limit(0).withColumn("training", F.lit(True))).collect() == []
    got = {r.id: r.n_tokens for r in language_model.scores(rows.withColumn("training", F.lit(False))).collect()}
    assert got == {1: 3, None: 1}


def test_pairs_of_frequent_words_are_short_rows_with_the_counts_of_both_words():
    rng = np.random.default_rng(8)
    words = rng.integers(1, 2**63, 1000, np.uint64)
    frequent = language_model.Frequent.of(np.sort(words), rng.integers(1, 10**6, 1000))
    codes = frequent.codes(rng.choice(words, 50_000))
    before, after = codes[:-1], codes[1:]
    keys = frequent.pairs(before, after)
    assert len(language_model.pack(keys)) < 4 * len(keys)
    none = np.zeros(len(keys), np.int64)
    context, word = frequent.with_ranked(keys, none, none)
    assert (context == frequent.counts[before.astype(int) - 1]).all() and (word == frequent.counts[after.astype(int) - 1]).all()
    rare = frequent.pairs(np.array([5, 2**40], np.uint64), np.array([2**41, 7], np.uint64))
    assert (rare >= language_model.HASHED).all() and (frequent.with_ranked(rare, none[:2] + 3, none[:2] + 4)[1] == 4).all()
