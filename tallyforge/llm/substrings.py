"""Removal of passages that an earlier document already has.

Every window of consecutive words gets a Rabin-Karp hash. Hashes are counted across the
whole collection in ranges of the hash, so each range fits a task whatever the data's
size, and a window that many documents share counts once for each slice of a task.
Windows found in a document with a smaller id merge into the longest removal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import Words, bucket_count, deal, mix, rolling, runs, slices, unpack
from tallyforge.sources.scratch import stored

NO_ID = 2**63 - 1
RESULT = "struct<n_words bigint, removed array<struct<start: int, end: int>>, kept_text string>"


def _later(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by key, and for each place in it: is its id above the key's smallest; and the places that hold that smallest."""
    order = np.lexsort((ids, keys))
    at = runs(keys[order])
    least = np.repeat(ids[order][at], np.diff([*at, len(order)])) if len(at) else ids
    return order, ids[order] > least, at


def _windows(size: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1)):
                words = Words.of(texts)
                keys, at = rolling(words.hashes(), words.owner, size)
                owners = ids[row + words.owner[at]]
                order, later, at = _later(keys, owners)
                # Only the smallest id of each window has to meet other slices.
                kept = np.concatenate([order[at], order[later]])
                known = np.arange(len(kept)) >= len(at)
                rows = deal(keys[kept], buckets, keys=keys[kept], ids=owners[kept], known=known)
                if rows := list(rows):
                    yield pa.RecordBatch.from_pylist(rows)

    return run


def _columns(rows: pa.Table, **kinds: str) -> Iterator[np.ndarray]:
    return (np.concatenate([unpack(x.as_py(), kind) for x in rows[name]]) for name, kind in kinds.items())


def _repeated(buckets: int):
    def run(rows: pa.Table) -> pa.Table:
        keys, ids, known = _columns(rows, keys="u8", ids="i8", known="?")
        order, later, _ = _later(keys[~known], ids[~known])
        keys = np.concatenate([keys[~known][order][later], keys[known]])
        ids = np.concatenate([ids[~known][order][later], ids[known]])
        answers = list(deal(mix(ids.view(np.uint64)), buckets, keys=keys, ids=ids))
        return pa.Table.from_pylist(answers, pa.schema([("bucket", pa.int64()), ("keys", pa.binary()), ("ids", pa.binary())]))

    return run


def _by_document(rows: pa.Table) -> pa.Table:
    """The repeated windows of each document, as one value."""
    keys, ids = _columns(rows, keys="u8", ids="i8")
    order = np.argsort(ids, kind="stable")
    at = runs(ids[order])
    ends = [*at[1:], len(order)]
    windows = pa.array([keys[order[a:b]].tobytes() for a, b in zip(at, ends)], pa.large_binary())
    return pa.table({"id": ids[order][at], "windows": windows.cast(pa.binary())})


def _cut(size: int):
    def run(texts: pa.Array, found: pa.Array) -> pa.Array:
        n_words, intervals, kept_texts = [], [], []
        for row, part in slices(texts):
            words = Words.of(part)
            keys, at = rolling(words.hashes(), words.owner, size)
            own = np.searchsorted(at, words.first)
            for k in range(part.rows):
                low, high = words.first[k], words.first[k + 1]
                n_words.append(high - low)
                windows = found[row + k].as_py()
                if windows is None:
                    intervals.append([])
                    kept_texts.append(b" ".join(part[k].split()))
                    continue
                repeated = np.isin(keys[own[k] : own[k + 1]], np.frombuffer(windows, np.uint64))
                begin = at[own[k] : own[k + 1]][repeated] - low
                change = np.zeros(high - low + 1, np.int64)
                np.add.at(change, begin, 1)
                np.add.at(change, begin + size, -1)
                removed = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
                intervals.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept = [w for w, gone in zip(part[k].split(), removed.tolist()) if not gone]
                kept_texts.append(b" ".join(kept))
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(intervals, pa.list_(span)), pa.array(kept_texts, pa.binary()).cast(pa.string())],
            ["n_words", "removed", "kept_text"],
        )

    return run


def without_repeated_passages(documents: DataFrame, window: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the words of windows that also start in a document with a smaller id.

    Returns ``id, n_words, removed, kept_text``: one row for each row of ``documents``;
    ``removed`` lists intervals of word numbers (from 0, end exclusive) and ``kept_text``
    joins the other words by one space. Windows are judged on the input. A null text has
    no words. A row without an id comes after all others, and rows with the same id keep
    what they share. Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    buckets = bucket_count(spark)
    packed = "bucket bigint, keys binary, ids binary"
    dealt = rows.mapInArrow(_windows(window, buckets), f"{packed}, known binary")
    answers = dealt.groupBy("bucket").applyInArrow(_repeated(buckets // 4), packed)
    found = stored(answers.groupBy("bucket").applyInArrow(_by_document, "id bigint, windows binary"), "repeated-windows")
    cut = F.arrow_udf(_cut(window), RESULT)
    out = rows.join(found, "id", "left").select("id", cut("text", "windows").alias("r"))
    return out.select(F.nullif("id", F.lit(NO_ID)).alias("id"), "r.n_words", "r.removed", "r.kept_text")
