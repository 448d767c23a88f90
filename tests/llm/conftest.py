"""Small document tables that the tests build."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_documents(spark):
    """A function from (id, text, source) rows to a documents table."""

    def make(rows, partitions=3):
        full = [(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows]
        return spark.createDataFrame(full, DOCUMENTS).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty, blank, very long, repeated, with every kind of space and wide characters."""
    rng = random.Random(7)
    vocabulary = ["the", "of", "Ünï", "cödé", "x" * 300, "word", "日本語", "a", "b", " ", "end."]
    spaces = [" ", "\n", "\t", "  ", "\r\n", "\x0b", "\x0c"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice(spaces) for _ in range(n))
    shared = text(40)
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, shared), (5, text(9) + shared), (6, shared + text(30)), (7, text(5000)), (8, "one")]
    rows += [(10 + k, text(rng.randrange(60))) for k in range(40)] + [(100, shared), (101, shared), (102, shared[: len(shared) // 2])]
    return [(i, t, [None, "s1", "s2", "S3"][i % 4]) for i, t in rows]
