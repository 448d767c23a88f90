"""Ranked search against scores that are worked out for every pair."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tallyforge.llm import jobs
from tallyforge.llm.search import Best, Tree, best_documents, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(documents, queries, k=10):
    """Sorted rows of query id, rank, document id and score, pair by pair."""
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in documents]
    holding = Counter(term for _, bag in bags for term in bag)
    n, terms = sum(1 for _, bag in bags if bag), sum(sum(bag.values()) for _, bag in bags)
    out = []
    for query, text in queries:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * sum(bag.values()) * n // max(terms, 1)
            score = 0
            for term in TERM.findall((text or "").translate(LOWER)):
                if tf := bag[term]:
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * holding[term] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(query, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def answers(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_equals_scores_of_every_pair(make_documents, odd_rows, spark):
    queries = [(1, "the Word end, end of 日本語"), (2, None), (3, "..."), (4, "ÜNÏ cödé; one"), (None, "one word"), (4, "a b"), (5, "nowhere"), (6, "the " * 500)]
    documents = [(i, t) for i, t, _ in odd_rows] + [(None, "one two"), (8, "ONE"), (8, "one")]
    table = make_documents([(i, t, None) for i, t in documents])
    assert answers(best_documents(table, spark.createDataFrame(queries, "item_id bigint, text string"))) == ranked(documents, queries)


@pytest.mark.parametrize("documents, queries", [([], [(1, "one")]), ([(1, "one")], []), ([(1, None)], [(1, "one")])])
def test_empty_tables(make_documents, spark, documents, queries):
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    assert answers(best_documents(make_documents([(i, t, None) for i, t in documents]), asked)) == []


def test_benchmark_items_find_their_documents(spark, sf001):
    rows = lambda name, key: [(r[key], r["text"]) for r in spark.read.parquet(f"{sf001}/{name}.parquet").collect()]
    assert answers(jobs.benchmark_lookalikes(spark, sf001)) == ranked(rows("documents", "doc_id"), rows("benchmark", "item_id"))


def test_trees_find_the_best_pairs_and_skip_others():
    rng = np.random.default_rng(5)
    queries = rng.integers(0, 3, (300, 40)).astype(float)
    documents = rng.integers(0, 9, (2000, 40)).astype(float) * (rng.random((2000, 40)) < 0.2)
    best, ids = Best(len(queries), 3), np.arange(len(documents))
    for low in range(0, len(documents), 250):
        search(Tree(queries), Tree(documents[low : low + 250]), ids[low : low + 250], best)
    scores = queries @ documents.T
    order = np.array([np.lexsort((ids, -row))[:3] for row in scores])
    assert (best.ids == order).all()
