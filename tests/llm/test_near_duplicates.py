from __future__ import annotations

import random
import re

import numpy as np

from tallyforge.llm.near_duplicates import near_duplicate_groups, signature
from tallyforge.llm.words import WORD_PATTERN


def shingles(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(WORD_PATTERN, text)
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    group = {i: {i} for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                merged = group[a] | group[b]
                for x in merged:
                    group[x] = merged
    return {i: (i, len(sets[i]), min(group[i]), min(group[i]) == i) for i in sets}


def test_equals_brute_force(make_documents, odd_rows):
    rng = random.Random(5)
    vocabulary = [f"Word{k}" for k in range(400)]
    rows = [(i, t, None) for i, t, _ in odd_rows]
    for family in range(6):
        text = [rng.choice(vocabulary) for _ in range(rng.choice([12, 60, 200]))]
        for copy in range(25):
            # Copies of copies: the ends of a chain have little in common.
            text = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in text]
            rows.append((1000 + 100 * family + 7 * copy % 100, " ".join(text), None))
    for size in (2, 5):
        want = brute_force(rows, size, 80)
        got = near_duplicate_groups(make_documents(rows), size).collect()
        assert {r.id: tuple(r) for r in got} == want and len(got) == len(rows)
    assert len({w[2] for w in want.values()}) < len(rows) - 50


def test_rows_without_id_repeated_ids_and_no_rows(make_documents):
    text = " ".join("abcdefgh")
    rows = [(None, text, None), (None, None, None), (5, text, None), (5, text, None), (9, text, None), (7, "", None)]
    got = sorted(near_duplicate_groups(make_documents(rows)).collect(), key=str)
    want = [(5, 4, 5, True), (5, 4, 5, True), (7, 0, 7, True), (9, 4, 5, False)]
    assert sorted(tuple(r) for r in got if r.id is not None) == want
    assert all(r.kept and r.component_id is None for r in got if r.id is None)
    assert near_duplicate_groups(make_documents(rows).limit(0)).collect() == []


def test_signature_estimates_similarity():
    rng = np.random.RandomState(2)
    one = rng.randint(0, 2**63, 3000).astype(np.uint64)
    other = np.concatenate([one[:2000], rng.randint(0, 2**63, 1000).astype(np.uint64)])
    assert abs((signature(one, 512) == signature(other, 512)).mean() - 0.5) < 0.1
