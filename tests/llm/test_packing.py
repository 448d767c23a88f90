"""Packed sequences: every token in its place, no gaps, and hardly a sequence too many."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallyforge.llm import jobs
from tallyforge.llm.packing import END_OF_TEXT, packed, plan_slots


@pytest.fixture(scope="module")
def tokens():
    """Tokens of a text and its end, by another library."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_TEXT]


def check_places(rows, capacity):
    """Sequences are filled without gaps; returns their number."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [16, 1024])
def test_pieces_hold_all_tokens(make_documents, odd_rows, tokens, capacity):
    texts = [(i, t) for i, t, _ in odd_rows] + [(None, "no id"), (8, "one"), (8, "same id <|endoftext|> it's  \n\n fine")]
    rows = packed(make_documents([(i, t, None) for i, t in texts]), jobs.rank_file(), capacity).collect()
    check_places(rows, capacity)
    found, want = Counter(), Counter()
    for r in rows:
        assert len(r.ids) == 4 * r.length
        assert r.length == capacity or r.piece == 0
        found[r.id, r.piece, r.start, bytes(r.ids)] += 1
    for i, text in texts:
        ids = tokens(text)
        first = len(ids) % capacity or capacity
        starts = [0, *range(first, len(ids), capacity)]
        for piece, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
            want[i, piece, a, np.array(ids[a:b], "<u4").tobytes()] += 1
    assert found == want


def test_empty_table(make_documents):
    assert packed(make_documents([]), jobs.rank_file()).collect() == []


def best_fit_one_by_one(lengths, capacity):
    """Sequences that best fit opens when it places each piece on its own."""
    room = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room.remove(min(fitting))
        room.append((min(fitting) if fitting else capacity) - length)
    return len(room)


@pytest.mark.parametrize("seed", range(8))
def test_plan_is_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 60), rng.randint(1, 9), 7]) for _ in range(700)]
    counts = Counter(lengths)
    slots = plan_slots(counts, 60)
    places = [(length, s + k // each, begin + k % each * length) for length, a, b, s, each, begin in slots for k in range(b - a)]
    assert Counter(length for length, _, _ in places) == counts
    used = defaultdict(list)
    for length, sequence, offset in places:
        used[sequence].append((offset, offset + length))
    for spans in used.values():
        spans.sort()
        assert spans[0][0] == 0 and spans[-1][1] <= 60
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
    assert len(used) == best_fit_one_by_one(lengths, 60)


def test_registered_columns(spark, sf001, tokens):
    rows = jobs.packed_sequences(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    sequences = check_places(rows, 1024)
    total = sum(r.length for r in rows)
    assert sequences <= 1.01 * total / 1024 + 1
    by_document = defaultdict(list)
    for r in rows:
        by_document[r.doc_id].append(r)
    assert by_document.keys() == texts.keys()
    for doc_id in list(texts)[::7]:
        ids = np.array(tokens(texts[doc_id]), "<u4")
        for r in by_document[doc_id]:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
