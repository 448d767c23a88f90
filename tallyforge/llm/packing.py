"""Packing of tokenized documents into sequences of a fixed length, best fit first.

Only the histogram of piece lengths is planned: it has as many entries as a sequence has
tokens, whatever the collection's size. Going from long pieces to short ones, each goes to
the sequence with the least room that still holds it. Pieces of one length are alike, so a
plan is a short list of slot runs, and the n-th piece of a length takes its n-th slot.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyforge.llm.byte_bpe import SPLIT_PATTERN, rank_lines, read_ranks
from tallyforge.llm.words import runs
from tallyforge.sources.scratch import stored

END_OF_TEXT = 2
PIECES = "id bigint, piece int, start bigint, length bigint, ids binary, part int, place bigint"
# Text characters whose tokens are held at once.
SLICE_CHARS = 1 << 20
# Entries of the table of places that may go to every task.
MOST_BROADCAST = 1 << 19


def plan_slots(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Runs of slots for so many pieces of each length, by best fit, the longest pieces first.

    A run is ``length, first, last, sequence, each, offset``: the pieces ``first`` up to (not
    including) ``last`` of that length go to consecutive sequences from ``sequence`` on,
    ``each`` to a sequence, beginning at ``offset``.
    """
    slots, opened = [], 0
    # Sequences by the room they have left, as ranges: the first one and how many.
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        done, count = 0, counts[length]
        while done < count:
            free = next((r for r in range(length, capacity) if room[r]), capacity)
            each = free // length
            wanted = -(-(count - done) // each)
            if free == capacity:
                first, found = opened, wanted
                opened += wanted
            else:
                first, found = room[free].pop()
            if found > wanted:
                room[free].append((first + wanted, found - wanted))
            taken = min(count - done, found * each)
            slots.append((length, done, done + taken, first, each, capacity - free))
            whole, rest = divmod(taken, each)
            if whole:
                room[free - each * length].append((first, whole))
            if rest:
                room[free - rest * length].append((first + whole, 1))
            done += taken
    return slots


@lru_cache(2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(ranks), special_tokens={})


def _numbered(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """The how-manieth of its length each piece is, counting on from ``seen``, which is brought up to date."""
    order = np.argsort(lengths, kind="stable")
    at = runs(lengths[order])
    size = np.diff(np.append(at, len(order)))
    out = np.empty(len(lengths), np.int64)
    out[order] = np.arange(len(order)) - np.repeat(at, size) + seen[lengths[order]]
    seen[lengths[order][at]] += size
    return out


def _cut(ranks: bytes, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = _encoding(ranks), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            row = 0
            while row < batch.num_rows:
                first, held, tokens = row, 0, []
                while row < batch.num_rows and held < SLICE_CHARS:
                    text = batch.column(1)[row].as_py() or ""
                    tokens += [encoding.encode_to_numpy(text), np.array([END_OF_TEXT], np.uint32)]
                    held, row = held + len(text), row + 1
                totals = np.array([len(t) for t in tokens]).reshape(-1, 2).sum(axis=1)
                # A text's first piece is what the full ones after it leave over.
                pieces = -(-totals // capacity)
                owner = np.repeat(np.arange(len(totals)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                ends = totals[owner] - (pieces[owner] - number - 1) * capacity
                starts = np.where(number > 0, ends - capacity, 0)
                lengths = ends - starts
                bounds = 4 * np.concatenate([[0], np.cumsum(lengths)])
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(owner), [None, pa.py_buffer(bounds), pa.py_buffer(np.concatenate(tokens).astype("<u4"))])
                names = batch.column(0).slice(first, row - first).take(pa.array(owner))
                columns = [names, number.astype(np.int32), starts, lengths, ids.cast(pa.binary()), np.full(len(owner), part, np.int32), _numbered(lengths, seen)]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], [f.split()[0] for f in PIECES.split(", ")])

    return run


def packed(documents: DataFrame, rank_file: str, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents as pieces with their places in sequences of at most ``capacity`` tokens.

    A document is the tokens of its whole text and an end-of-text token. Only a longer one
    is cut, into full pieces after a first one that may be shorter. Returns ``id, piece,
    start, length, ids, sequence_id, offset``; ``ids`` are the piece's tokens as little-endian
    unsigned 32-bit numbers. A null text is empty, so its document is the end token alone.
    Rows with the same id, or without one, are packed one by one. Other columns are ignored.
    """
    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    pieces = stored(rows.mapInArrow(_cut(rank_lines(rank_file), capacity), PIECES), "pieces", compression="zstd")

    # Each task has numbered its own pieces, so their ranks need only what earlier tasks have.
    sizes = stored(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    if sizes.count() <= MOST_BROADCAST:
        before = F.broadcast(before)

    run = "length bigint, first bigint, last bigint, sequence bigint, each bigint, begin bigint"
    slots = documents.sparkSession.createDataFrame(plan_slots(counts, capacity), run).withColumnRenamed("length", "slot_length")
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    # The plan has a few runs for each length.
    placed = ranked.join(F.broadcast(slots), F.expr("length = slot_length and rank >= first and rank < last"))
    sequence = F.expr("sequence + (rank - first) div each")
    offset = F.expr("begin + (rank - first) % each * length")
    return placed.select("id", "piece", "start", "length", "ids", sequence.alias("sequence_id"), offset.alias("offset"))
