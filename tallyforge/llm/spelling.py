"""Spelling variants of words: k-d trees over letter counts find words that are one edit apart.

One edit changes a word's letter counts by two at most (one letter gone, another come), so
near words lie close together in the space of letter counts. Counts are written in unary, a
bit for each of the first two of a letter, which makes distance a count of differing bits
and a box of points two masks. Words of one length lie in a tree; a word looks in the trees
of its own and the neighbouring lengths, and boxes too far away are left out. What is close
enough is then compared letter by letter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.sources.scratch import stored

# All letters of the pattern are single bytes in Latin-1.
LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tree with more words is divided by the presence of letters, so that each task holds about as many.
TREE_WORDS = 1 << 15
LEAF_WORDS = 64
COMPARED_AT_ONCE = 1 << 22
NEAR = "word string, near string, near_n bigint"


def word_counts(documents: DataFrame, least_length: int, least_count: int, text_column: str = "text") -> DataFrame:
    """How often each word occurs, A-Z in lower case, if it is long and frequent enough: ``word, n``."""
    words = F.regexp_extract_all(F.translate(F.col(text_column), UPPER, LOWER), F.lit(LETTERS), F.lit(0))
    found = documents.select(F.explode(words).alias("word")).where(F.char_length("word") >= least_length)
    return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def letters_of(words: list[str]) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts up to two, in unary; letters that share a place only bring words closer."""
    once = twice = np.zeros(len(letters), np.uint64)
    for column in letters.T:
        bit = np.uint64(1) << (column % np.uint8(32)).astype(np.uint64)
        once, twice = once | bit, twice | (once & bit)
    return once | twice << np.uint64(32)


def within(points: np.ndarray, asking: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all points and asking points that differ in at most so many bits.

    The points are halved by the count that divides them best, down to small leaves. Only
    those that are near enough to a half's box go on with it.
    """
    branches = [(np.arange(len(points)), np.arange(len(asking)))]
    while branches:
        here, there = branches.pop()
        own, others = points[here], asking[there]
        every, some = np.bitwise_and.reduce(own), np.bitwise_or.reduce(own)
        there = there[np.bitwise_count((every & ~others) | (others & ~some)) <= most]
        if not len(there):
            continue
        if len(here) <= LEAF_WORDS or every == some:
            step = max(COMPARED_AT_ONCE // len(here), 1)
            for low in range(0, len(there), step):
                a, b = np.nonzero(np.bitwise_count(own[:, None] ^ asking[there[low : low + step]]) <= most)
                yield here[a], there[low + b]
            continue
        sample = own[:: len(own) // 1024 + 1]
        shares = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0)
        # A count that is the same throughout the sample can still differ outside it.
        divides = np.array([bool((every ^ some) >> np.uint64(k) & np.uint64(1)) for k in range(64)])
        bit = np.uint64(np.argmin(np.where(divides, np.abs(shares - 0.5), 1)))
        has = (own >> bit & np.uint64(1)).astype(bool)
        branches += [(here[has], there), (here[~has], there)]


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For rows of letters: is one letter replaced, or one inserted if the second word is longer?"""
    size = shorter.shape[1]
    if longer.shape[1] == size:
        return (shorter != longer).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(shorter == longer[:, :size], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= size


def _letter_counts(words: pa.Array) -> pa.Array:
    words = np.array(words.to_pylist(), object)
    length, out = np.array([len(w) for w in words]), np.zeros(len(words), np.uint64)
    for size in np.unique(length):
        out[length == size] = letter_counts(letters_of(words[length == size].tolist()))
    return pa.array(out.view(np.int64))


def _near(rows: pa.Table) -> pa.Table:
    """Pairs between a tree's words and those that look in it, each in both directions."""
    words, n, asks, length = (rows[c].to_pylist() if c == "word" else rows[c].to_numpy() for c in ("word", "n", "asks", "length"))
    out: list[tuple[list, list, np.ndarray]] = [([], [], np.zeros(0, np.int64))]
    held = np.flatnonzero(~asks)
    for size in np.unique(length[asks]) if len(held) else ():
        asking = np.flatnonzero(asks & (length == size))
        longer, shorter = letters_of([words[k] for k in held]), letters_of([words[k] for k in asking])
        for a, b in within(letter_counts(longer), letter_counts(shorter), 2 if longer.shape[1] == size else 1):
            sure = one_edit(shorter[b], longer[a])
            one, other = held[a[sure]], asking[b[sure]]
            # Words of one length find each other from both sides.
            for x, y in ((one, other), (other, one))[: 1 if longer.shape[1] == size else 2]:
                out.append(([words[k] for k in x], [words[k] for k in y], n[y]))
    one, other, sizes = zip(*out)
    flat = lambda lists: pa.array([w for words in lists for w in words], pa.string())
    return pa.table({"word": flat(one), "near": flat(other), "near_n": np.concatenate(sizes)})


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``word, n`` that are one inserted, deleted or replaced letter apart: ``word, near, near_n``."""
    marked = stored(words.select("word", "n", F.char_length("word").alias("length"), F.arrow_udf(_letter_counts, "bigint")("word").alias("counts")), "letter-counts")
    shares = marked.agg(F.count("*").alias("all"), *(F.avg(F.getbit("counts", F.lit(k))).alias(str(k)) for k in range(32))).first()
    # Letters that about half of the words have divide large trees into cells.
    depth = max(0, math.ceil(math.log2(max(shares["all"], 1) / TREE_WORDS)))
    by = sorted(range(32), key=lambda k: abs((shares[str(k)] or 0) - 0.5))[:depth]
    cell = sum((F.getbit("counts", F.lit(k)).cast("int") * (1 << i) for i, k in enumerate(by)), F.lit(0))

    flips = [0, *(1 << i for i in range(depth))]
    twice = [*flips, *(a | b for a in flips[1:] for b in flips[1:] if a < b)]
    marked = marked.withColumn("cell", cell)
    held = marked.select("word", "n", "length", F.col("length").alias("tree"), "cell", F.lit(False).alias("asks"))
    looks = [
        marked.withColumn("flip", F.explode(F.array(*map(F.lit, reach)))).select(
            "word", "n", "length", (F.col("length") + step).alias("tree"), F.col("cell").bitwiseXOR(F.col("flip")).alias("cell"), F.lit(True).alias("asks")
        )
        for step, reach in ((0, twice), (1, flips))
    ]
    rows = held.union(looks[0]).union(looks[1])
    return rows.groupBy("tree", "cell").applyInArrow(_near, NEAR)


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5, text_column: str = "text") -> DataFrame:
    """Frequent words with the more usual word that each is probably a misspelling of.

    Words are runs of Latin letters with A-Z in lower case, of at least ``least_length``
    letters and ``least_count`` occurrences. A word's ``form`` is the most frequent word one
    edit away (of equal ones the first in code-point order) if that is at least ``times`` as
    frequent. ``root`` is where following forms ends, the word itself if it has none. Returns
    ``word, form, root, n, n_near, form_n``. Null texts have no words; rows count one by one,
    whatever their ids. Other columns are ignored.
    """
    words = stored(word_counts(documents, least_length, least_count, text_column), "word-counts")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.col("best.near_n") >= times * F.col("n")
    form, form_n = (F.when(usual, F.col(f"best.{c}")) for c in ("near", "near_n"))
    found = words.join(near, "word", "left").select("word", form.alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form_n.alias("form_n"))
    found = stored(found, "forms")

    # A form is several times as frequent, so chains are short; each step doubles what is followed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
