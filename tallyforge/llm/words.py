"""Words of whole text columns as numpy arrays, with no Python object for each word.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Texts are UTF-8, so such runs never cut a character.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20
# Words longer than this are hashed one by one.
LONG_WORD = 256

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_TOO = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits, one to one."""
    values = (values ^ (values >> _HALF)) * _ODD_TOO
    values = (values ^ (values >> _HALF)) * _ODD_TOO
    return values ^ (values >> _HALF)


@dataclass(frozen=True)
class Texts:
    """The bytes of some consecutive rows of a text column; a null text is empty."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> Texts:
        """With A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)

    def __getitem__(self, row: int) -> bytes:
        return self.data[self.offsets[row] : self.offsets[row + 1]].tobytes()


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    """The column in slices of whole texts, each with its first row; a longer text has a slice of its own."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield row, Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass(frozen=True)
class Words:
    """Where each word lies, which row it belongs to, and where each row's words begin."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: Texts, between: np.ndarray = SPACE) -> Words:
        """Longest runs of bytes other than those ``between`` words."""
        inside = ~between[texts.data]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        # A text that ends in a word does not continue in the next text.
        edges = texts.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(inside))]
        begins[edges] = inside[edges]
        closes[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        first = np.searchsorted(starts, texts.offsets)
        return cls(texts, starts, ends, np.repeat(np.arange(texts.rows), np.diff(first)), first)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes; different words of up to eight bytes never collide."""
        padded = np.concatenate([self.texts.data, np.zeros(8, np.uint8)])
        eight = np.ndarray((len(padded) - 7,), "<u8", buffer=padded, strides=(1,))
        length = self.ends - self.starts
        out = (eight[self.starts] & _KEEP[np.minimum(length, 8)]) * _ODD
        out ^= out >> _HALF
        rest, done = np.flatnonzero(length > 8), 8
        while len(rest) and done < LONG_WORD:
            left = length[rest] - done
            step = (out[rest] ^ (eight[self.starts[rest] + done] & _KEEP[np.minimum(left, 8)])) * _ODD
            out[rest] = (step ^ (step >> _HALF)) + _ODD
            rest, done = rest[left > 8], done + 8
        for i in rest:
            word = self.texts.data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out)


def rolling(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of ``size`` words of one text, and the index of each run's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:count].copy()
    for k in range(1, size):
        total *= _ODD
        total += hashes[k : k + count]
    at = np.flatnonzero(owner[:count] == owner[size - 1 :])
    return total[at], at


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed byte planes, so that equal high bytes cost next to nothing."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if len(values) else values
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes, dtype) -> np.ndarray:
    size, dtype = int.from_bytes(packed[:8], "little"), np.dtype(dtype)
    if not size:
        return np.zeros(0, dtype)
    raw = pa.decompress(packed[8:], size * dtype.itemsize, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(dtype.itemsize, size).T).view(dtype)[:, 0]


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of a thousand rows, as several copies of a batch are in memory at once."""
    most = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(most, str(min(int(spark.conf.get(most)), 1000)))


def bucket_count(spark: SparkSession) -> int:
    """Buckets for dealt rows: a few for each shuffle partition, the setting that follows the data's size."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal(hashes: np.ndarray, buckets: int, **columns: np.ndarray) -> Iterator[dict]:
    """Rows of packed columns, one for each range of hashes that occurs."""
    bucket = ((hashes >> _HALF) * np.uint64(buckets)) >> _HALF
    order = np.argsort(bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32), kind="stable")
    found, at = np.unique(bucket[order], return_index=True)
    for k, (low, high) in zip(found, zip(at, [*at[1:], len(order)])):
        yield {"bucket": int(k), **{name: pack(v[order[low:high]]) for name, v in columns.items()}}


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
