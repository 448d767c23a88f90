"""Byte-level BPE: texts to token ids and back.

Most words are short and come again, so their ids are kept. A new short piece is merged pair
by pair. That takes time with the square of the length, so a long piece goes through a
finite-state transducer, which is made deterministic as texts need it.

A sequence of tokens is the encoding of its bytes exactly if each two neighbours stay
apart when merged alone. So the encoder can read bytes from left to right: it follows
every way to cut what it has read into such tokens, and emits a token as soon as all
ways agree on it. A set of ways, without what they agree on, is a state; states and
their transitions are made when a text first reaches them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of a text that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Where a text can be cut first: no piece goes on over a space that a visible character follows.
WORD_START = r" (?=\S)"
# Sizes at which a worker forgets states, and words and pieces that it has not met again lately.
MAX_STATES = 150_000
MAX_WORDS = 400_000
# Characters up to which words and pieces are kept, and bytes up to which pieces are merged pair by pair.
SHORT = 48
DECODED_AT_ONCE = 4096


def rank_lines(path: str) -> bytes:
    """A rank file as it is, to send to tasks, which need not see the file."""
    with open(path, "rb") as lines:
        return lines.read()


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ids of a rank file: a line for each token, in base 64, then its id."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@contextmanager
def _no_cycle_search() -> Iterator[None]:
    """States refer to each other by number, so looking for cycles among them would only take time."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


class Transducer:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.beginnings = {token[:k] for token in ranks for k in range(1, len(token))}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.halves: dict[bytes, tuple[bytes, bytes]] = {}
        self._forget()

    def _forget(self) -> None:
        self.numbers = {(((), b"", b""),): 0}
        self.states = [(((), b"", b""),)]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.last: list[tuple[int, ...]] = [()]

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts that merge last into a token: neighbours of least rank merge first, and the first ones of those."""
        if (known := self.halves.get(token)) is None:
            parts = [token[k : k + 1] for k in range(len(token))]
            while len(parts) > 2:
                k = min(range(len(parts) - 1), key=lambda k: self.ranks.get(parts[k] + parts[k + 1], len(self.ranks)))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            known = self.halves[token] = parts[0], parts[1]
        return known

    def _never_merge(self, one: bytes, other: bytes) -> bool:
        """Do two tokens stay apart when their bytes are merged together?

        Undoes their merges, the latest first. The parts at the border would have merged if
        their rank comes before that of the merge that is undone.
        """
        ranks, limit = self.ranks, len(self.ranks)
        while ranks.get(one + other, limit) >= limit:
            left, right = (ranks[t] if len(t) > 1 else -1 for t in (one, other))
            if left > right:
                limit, one = left, self._halves(one)[1]
            elif right >= 0:
                # Of equal merges the left one comes first.
                limit, other = right + 1, self._halves(other)[0]
            else:
                return True
        return False

    def _stay_apart(self, one: bytes, other: bytes) -> bool:
        known = self.apart.get((one, other))
        if known is None:
            if len(self.apart) >= 4 * MAX_STATES:
                self.apart.clear()
            known = self.apart[one, other] = self._never_merge(one, other)
        return known

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state, and the tokens that all ways to read on have in common."""
        ways = []
        for pending, before, begun in self.states[state]:
            begun += bytes([byte])
            if begun in self.beginnings:
                ways.append((pending, before, begun))
            if begun in self.ranks and (not before or self._stay_apart(before, begun)):
                ways.append(((*pending, self.ranks[begun]), begun, b""))
        agreed = ()
        if all(pending for pending, _, _ in ways):
            agreed = tuple(os.path.commonprefix([pending for pending, _, _ in ways]))
            ways = [(pending[len(agreed) :], before, begun) for pending, before, begun in ways]
        ways = tuple(ways)
        number = self.numbers.setdefault(ways, len(self.states))
        if number == len(self.states):
            self.states.append(ways)
            self.last.append(next((pending for pending, _, begun in ways if not begun), ()))
        self.steps[256 * state + byte] = found = number, agreed
        return found

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if len(self.states) > MAX_STATES:
            self._forget()
        state, out = 0, []
        for byte in piece:
            state, tokens = self.steps.get(256 * state + byte) or self._step(state, byte)
            if tokens:
                out += tokens
        return (*out, *self.last[state])


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece, merging the neighbours of least rank until none can merge."""
    if (whole := ranks.get(piece)) is not None:
        return [whole]
    never, rank = len(ranks) + 256, ranks.get
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[k : k + 2], never) for k in range(len(piece) - 1)]
    while pairs and (least := min(pairs)) < never:
        k = pairs.index(least)
        del cuts[k + 1], pairs[k]
        if k:
            pairs[k - 1] = rank(piece[cuts[k - 1] : cuts[k + 1]], never)
        if k < len(pairs):
            pairs[k] = rank(piece[cuts[k] : cuts[k + 2]], never)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


class Recent(dict):
    """What a function gives for short texts, except for those not asked for lately."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function, self.earlier = function, {}

    def __missing__(self, text: str) -> bytes:
        if len(text) > SHORT:
            return self.function(text)
        found = self.earlier.get(text)
        if found is None:
            found = self.function(text)
        if len(self) >= MAX_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[text] = found
        return found


class Codec:
    """Texts to token ids and back. Ids of words and pieces are kept as the bytes of 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.split_pieces = regex.compile(SPLIT_PATTERN).findall
        self.split_words = regex.compile(WORD_START).split
        self.other_space = re.compile(r" (?!\S)").search
        self.pieces, self.words = Recent(self._piece), Recent(self._word)

    def _piece(self, piece: str) -> bytes:
        data = piece.encode()
        ids = merged(data, self.transducer.ranks) if len(data) <= SHORT else self.transducer.encode(data)
        return np.array(ids, np.int32).tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and a word; its first piece, without what follows it, is a word too."""
        first, *others = self.split_pieces(f" {word}")
        return self.words[first[1:]] + b"".join(map(self.pieces.__getitem__, others)) if others else self._piece(first)

    def encode(self, text: str) -> np.ndarray:
        first, *words = self.split_words(text) if self.other_space(text) else text.split(" ")
        begin = b"".join(map(self.pieces.__getitem__, self.split_pieces(first)))
        return np.frombuffer(begin + b"".join(map(self.words.__getitem__, words)), np.int32)

    def decode(self, ids: Sequence[int]) -> Iterator[str]:
        """The text in parts; a character whose bytes lie in several tokens comes with the last of them."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = self.transducer.tokens
        for k in range(0, len(ids), DECODED_AT_ONCE):
            yield characters.decode(b"".join([tokens[i] for i in ids[k : k + DECODED_AT_ONCE]]))
        yield characters.decode(b"", True)


@lru_cache(2)
def _codec(ranks: bytes) -> Codec:
    return Codec(read_ranks(ranks))


def encoded(text: Column, rank_file: str) -> Column:
    """Token ids of a whole text, without special tokens; none for a null or empty text."""
    ranks = rank_lines(rank_file)

    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        with _no_cycle_search():
            ids = [codec.encode(t.as_py() or "") for t in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def decoded(ids: Column, rank_file: str) -> Column:
    """The text of token ids; bytes that form no character become U+FFFD. Null ids give an empty text."""
    ranks = rank_lines(rank_file)

    def run(lists: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        values = lists.values.to_numpy(zero_copy_only=False) if len(lists) else []
        bounds = lists.offsets.to_numpy() if len(lists) else [0]
        texts = ("".join(codec.decode(values[a:b].tolist())) for a, b in zip(bounds[:-1], bounds[1:]))
        return pa.array(texts, pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(text: Column, rank_file: str) -> Column:
    """``ids`` of a whole text and ``decoded``, the text read back from them, in one call.

    Spark would run a call of :func:`encoded` again for each call of :func:`decoded` on it.
    """
    ranks = rank_lines(rank_file)

    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks)
        with _no_cycle_search():
            ids = [codec.encode(t.as_py() or "") for t in texts]
        back = pa.array(("".join(codec.decode(i.tolist())) for i in ids), pa.string())
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32())), back], ["ids", "decoded"])

    return F.arrow_udf(run, "struct<ids: array<int>, decoded: string>")(text)
