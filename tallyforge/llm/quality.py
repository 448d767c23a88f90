"""Quality rules and a verdict for every document.

The verdict is a likelihood ratio: hashed runs of four bytes are counted in trusted texts
and in the whole raw collection, and a document's score is the mean, over its own runs, of
the logarithm of how much likelier each is in trusted texts. Junk that trusted texts lack
scores far below zero whatever the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import SPACE, Texts, Words, mix, rolling, runs, slices

GRAM_BITS = 16
# Each byte takes some forty bytes while its runs are counted.
SLICE_BYTES = 1 << 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Documents below this mean log ratio are rejected.
LEAST_SCORE = -0.5
# Trusted documents that the likelihoods use at most, chosen by a hash of their id.
MAX_TRUSTED = 20_000
# Added to the count in trusted texts and to the one expected there, so that rare runs say little.
SMOOTHING = 1.0
RULES = "struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, score double>"


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of four bytes inside each text, and how many each text has."""
    counts = np.maximum(np.diff(texts.offsets) - 3, 0)
    data = texts.data.astype(np.uint32)
    codes = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    codes = (codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - GRAM_BITS)
    inside = np.ones(len(codes), bool)
    for back in range(1, 4):
        cut = texts.offsets[1:-1] - back
        inside[cut[(cut >= 0) & (cut < len(codes))]] = False
    return codes[inside], counts


def row_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive stretches of values."""
    total = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, trusted = np.zeros((2, 1 << GRAM_BITS), np.int64)
    for batch in batches:
        marks = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
        for row, texts in slices(batch.column(0), SLICE_BYTES):
            codes, counts = grams(texts)
            raw += np.bincount(codes, minlength=len(raw))
            trusted += np.bincount(codes[np.repeat(marks[row : row + texts.rows], counts)], minlength=len(raw))
    at = np.flatnonzero(raw)
    yield pa.RecordBatch.from_pydict({"gram": at, "raw": raw[at], "trusted": trusted[at]})


def learn_ratios(texts: DataFrame) -> np.ndarray:
    """Log ratio of each hashed run from all rows of ``text, trusted``; the table's size is fixed."""
    counted = texts.mapInArrow(_count, "gram bigint, raw bigint, trusted bigint")
    sums = counted.groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas()
    raw, trusted = np.zeros((2, 1 << GRAM_BITS))
    raw[sums["gram"]], trusted[sums["gram"]] = sums["raw"], sums["trusted"]
    expected = raw * (trusted.sum() / max(raw.sum(), 1))
    return np.log((trusted + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)


def learn_from_labels(documents: DataFrame, labels: DataFrame, most: int = MAX_TRUSTED) -> np.ndarray:
    """Ratios from all ``documents``, trusting those whose ``labels.quality`` is 1 (a bounded number)."""
    trusted = labels.where("quality = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most)
    trusted = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")))
    rows = documents.select("doc_id", "text").join(trusted, F.col("doc_id") == F.col("trusted_id"), "left")
    return learn_ratios(rows.select("text", F.col("trusted_id").isNotNull().alias("trusted")))


def _repeated_lines(words: Words) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    texts = words.texts
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - np.isin(ends - 1, breaks)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owner = np.searchsorted(texts.offsets, starts, side="right") - 1
    lines = Words(texts, starts, ends, owner, words.first)
    keys = lines.hashes() ^ mix(owner.astype(np.uint64) + np.uint64(1))
    _, at = np.unique(keys, return_index=True)
    return np.bincount(owner, minlength=texts.rows) - np.bincount(owner[at], minlength=texts.rows)


def _repeated_words(words: Words) -> np.ndarray:
    """For each text, its words in runs of three words that it has twice or more."""
    keys, at = rolling(words.hashes(), words.owner, 3)
    keys ^= mix(words.owner[at].astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    first = runs(keys[order])
    size = np.diff(np.append(first, len(order)))
    twice = at[order[np.repeat(size > 1, size)]]
    covered = np.zeros(len(words.owner), bool)
    for k in range(3):
        covered[twice + k] = True
    return np.bincount(words.owner[covered], minlength=words.texts.rows)


def _measure(ratios: np.ndarray):
    def run(column: pa.Array) -> pa.Array:
        out = [np.zeros((6, 0))]
        for _, texts in slices(column, SLICE_BYTES):
            words, sizes = Words.of(texts), np.diff(texts.offsets)
            characters = ((texts.data & 0xC0) != 0x80) & ~SPACE[texts.data]
            codes, counts = grams(texts)
            score = row_sums(ratios[codes].astype(np.float64), counts) / np.maximum(counts, 1)
            numbers = [words.counts, row_sums(characters, sizes), row_sums(SYMBOLS[texts.data], sizes)]
            out.append(np.array([*numbers, _repeated_lines(words), _repeated_words(words), score]))
        *numbers, score = np.concatenate(out, axis=1)
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
        return pa.StructArray.from_arrays([*(pa.array(n.astype(np.int64)) for n in numbers), pa.array(score)], names)

    return run


def measured(text: Column, ratios: np.ndarray) -> Column:
    """Counts behind the rules and the likelihood score of a whole text; a null text has no words and score 0."""
    return F.arrow_udf(_measure(ratios), RULES)(text)


def with_verdict(documents: DataFrame, ratios: np.ndarray, text_column: str = "text") -> DataFrame:
    """``document`` (the row as it is) and ``quality``: the measures, ``base_failed`` and ``kept``.

    A document fails the base rules with under 50 words, or if more than half of its words
    lie in repeated runs of three. Others are kept if their score is high enough.
    """
    rows = documents.select(F.struct("*").alias("document"), measured(F.col(text_column), ratios).alias("quality"))
    failed = F.expr("quality.n_words < 50 or 100 * quality.n_repeat_words > 50 * quality.n_words")
    kept = ~failed & (F.col("quality.score") >= LEAST_SCORE)
    return rows.withColumn("quality", F.col("quality").withField("base_failed", failed).withField("kept", kept))
