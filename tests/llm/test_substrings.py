from __future__ import annotations

import re

from tallyforge.llm.substrings import without_repeated_passages
from tallyforge.llm.words import WORD_PATTERN


def brute_force(rows, size):
    """Kept words and removal intervals by comparing every window with every document."""
    words = [(i, re.findall(WORD_PATTERN, t or "")) for i, t, *_ in rows]
    least = {}
    for i, w in words:
        for k in range(len(w) - size + 1):
            key = tuple(w[k : k + size])
            least[key] = min(least.get(key, i), i)
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - size + 1) if least[tuple(w[k : k + size])] < i for j in range(size)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def test_equals_brute_force(make_documents, odd_rows):
    for size in (3, 13):
        rows = without_repeated_passages(make_documents(odd_rows), size).collect()
        got = sorted((r.id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in rows)
        assert got == brute_force(odd_rows, size)
        assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:]))


def test_rows_without_id_repeated_ids_and_no_rows(make_documents):
    text = " ".join("abcdef")
    rows = [(None, text, None), (5, text, None), (5, text, None), (9, text, None)]
    got = {(r.id, r.kept_text) for r in without_repeated_passages(make_documents(rows), 3).collect()}
    assert got == {(None, ""), (5, text), (9, "")}
    assert without_repeated_passages(make_documents(rows).limit(0), 3).collect() == []
