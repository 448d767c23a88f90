from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

from tallyforge.llm.words import WORD_PATTERN, Words, deal, pack, rolling, slices, unpack


def test_words_equal_the_pattern(odd_rows):
    texts = [t for _, t, _ in odd_rows] + ["x" * 1000 + "y", "x" * 1000 + "z", "tail"]
    want = [[w.encode() for w in re.findall(WORD_PATTERN, t or "")] for t in texts]
    got, hashes = [], {}
    for size in (1, 50, 1 << 20):
        got = []
        for _, part in slices(pa.array(texts), size):
            words = Words.of(part)
            found = [part.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
            got += [found[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
            for word, h in zip(found, words.hashes()):
                assert hashes.setdefault(word, h) == h
        assert got == want
    assert len(set(hashes.values())) == len(hashes)


def test_sliced_columns(odd_rows):
    column = pa.array(["skipped", "a b", None, "c"])[1:]
    assert [[part[k] for k in range(part.rows)] for _, part in slices(column)] == [[b"a b", b"", b"c"]]


def test_packing_round_trip():
    for values in (np.arange(1000), np.zeros(0, np.int64), np.array([True, False]), np.array([2**64 - 1], np.uint64)):
        assert (unpack(pack(values), values.dtype) == values).all()
    hashes = np.random.RandomState(1).randint(0, 2**63, 999).astype(np.uint64) * np.uint64(2)
    rows = list(deal(hashes, 7, h=hashes))
    assert sorted(np.concatenate([unpack(r["h"], "u8") for r in rows])) == sorted(hashes)
    assert len(rows) == 7


def test_rolling_stays_inside_texts():
    hashes = np.array([5, 6, 7, 5, 6, 7], np.uint64)
    keys, at = rolling(hashes, np.array([0, 0, 0, 1, 1, 1]), 2)
    assert at.tolist() == [0, 1, 3, 4] and keys[0] == keys[2] and keys[0] != keys[1]
