"""Toxicity of documents from averaged subword embeddings.

A text is the bag of all runs of three to five bytes inside its words, word ends included.
Each run's hash has a vector; their average goes through a linear softmax. Vectors and
softmax are trained together, so a misspelt insult is near its known spellings by the runs
they share. A trained model is linear in the bag, so scoring needs one number for each run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import SPACE, Texts, slices

SUBWORD_BITS = 17
# Each byte takes some hundred bytes while its runs are hashed.
SLICE_BYTES = 1 << 20
LENGTHS = (3, 4, 5)
DIMENSIONS = 8
# Subwords in fewer training texts than this say nothing, which keeps the model from learning single texts by heart.
LEAST_TEXTS = 10
# Labelled documents of each class that training uses at most, chosen by a hash of their id.
MAX_EXAMPLES = 2000


def subwords(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, hashed runs of bytes with white space at their ends only, and their counts by text."""
    lower = texts.lower().data
    space = SPACE[lower]
    data = np.where(space, 32, lower).astype(np.uint64)
    for length in LENGTHS:
        size = max(len(data) - length + 1, 0)
        codes, inside = np.zeros(size, np.uint64), np.ones(size, bool)
        for k in range(length):
            codes |= data[k : k + size] << np.uint64(8 * k)
            if 0 < k < length - 1:
                inside &= ~space[k : k + size]
            if k:
                cut = texts.offsets[1:-1] - k
                inside[cut[(cut >= 0) & (cut < size)]] = False
        at = np.flatnonzero(inside)
        hashed = (codes[at] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SUBWORD_BITS)
        yield hashed, np.diff(np.searchsorted(at, texts.offsets))


@dataclass(frozen=True)
class ToxicityModel:
    """What each subword adds to the log odds of the toxic class, and the log odds of an empty text."""

    weights: np.ndarray
    bias: float


def train(texts: list[str], labels: list[int], passes: int = 8, rate: float = 0.3, seed: int = 11) -> ToxicityModel:
    """Fit vectors and softmax with AdaGrad, one text at a time.

    With labels of one class only, or none, every text gets that class's share of the
    labels, smoothed by one label of each class.
    """
    toxic = sum(labels)
    prior = float(np.log((toxic + 1) / (len(labels) - toxic + 1)))
    if toxic in (0, len(labels)):
        return ToxicityModel(np.zeros(1 << SUBWORD_BITS, np.float32), prior)
    bags, total = [], np.zeros(1 << SUBWORD_BITS)
    for _, part in slices(pa.array(texts, pa.string()), 1):
        ids, counts = np.unique(np.concatenate([h for h, _ in subwords(part)]), return_counts=True)
        bags.append((ids.astype(np.int64), counts / max(counts.sum(), 1)))
        total[ids] += 1
    useful = total >= LEAST_TEXTS
    bags = [(ids[useful[ids]], share[useful[ids]].astype(np.float32)) for ids, share in bags]
    rng = np.random.RandomState(seed)
    vectors = (rng.rand(1 << SUBWORD_BITS, DIMENSIONS).astype(np.float32) - 0.5) / DIMENSIONS
    softmax, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    seen = np.full(len(vectors), 1e-8, np.float32), np.full_like(softmax, 1e-8), np.full_like(bias, 1e-8)
    for _ in range(passes):
        for k in rng.permutation(len(bags)):
            ids, share = bags[k]
            mean = share @ vectors[ids]
            odds = np.exp((z := mean @ softmax + bias) - z.max())
            error = odds / odds.sum() - (np.arange(2) == labels[k])
            to_mean, to_softmax = softmax @ error, np.outer(mean, error)
            seen[0][ids] += share**2 * (to_mean @ to_mean)
            vectors[ids] -= (rate * share / np.sqrt(seen[0][ids]))[:, None] * to_mean
            for value, total, slope in ((softmax, seen[1], to_softmax), (bias, seen[2], error)):
                total += slope**2
                value -= rate * slope / np.sqrt(total)
    return ToxicityModel((useful * (vectors @ (softmax[:, 1] - softmax[:, 0]))).astype(np.float32), float(bias[1] - bias[0]))


def learn_from_labels(documents: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES) -> ToxicityModel:
    """Train on the documents that ``labels.toxic`` marks with 0 or 1, at most ``most`` of each class."""
    marked = labels.select("doc_id", "toxic").dropna().distinct()
    chosen = [marked.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(most) for kind in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "toxic"])
    return train(rows["text"].fillna("").tolist(), rows["toxic"].tolist())


def _score(model: ToxicityModel):
    def run(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, texts in slices(column, SLICE_BYTES):
            total, count = np.zeros(texts.rows), np.zeros(texts.rows)
            for hashed, counts in subwords(texts):
                sums = np.concatenate([[0], np.cumsum(model.weights[hashed], dtype=np.float64)])
                ends = np.cumsum(counts)
                total += sums[ends] - sums[ends - counts]
                count += counts
            out.append(1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + model.bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return run


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a whole text is toxic; null and empty texts get the model's probability without evidence."""
    return F.arrow_udf(_score(model), "double")(text)
