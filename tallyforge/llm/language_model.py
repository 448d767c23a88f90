"""Log probabilities of texts by deleted interpolation.

A word's probability mixes three estimates: how often it follows the word before it, how
often it occurs at all, and one over the number of known words. How frequent the word before
is decides the mixture. Expectation-maximisation learns the mixtures on the training counts
themselves, each event being deleted from the counts that predict it.

Every pair of words has its exact counts, however rare it is. Frequent pairs come to every
task as a table whose size their least relative frequency limits, so no common pair piles up
in one task. A pair of frequent words is written as their ranks, and their counts are looked up. All other pairs meet their counts in ranges of hashes, so the counts in use grow
with the collection and no task holds them all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import Words, bucket_count, deal, mix, pack, runs, slices, unpack
from tallyforge.sources.scratch import stored

# Least share of all words that a table entry needs: at most 2**20 words and 2**22 pairs.
WORD_SHARE, PAIR_SHARE = 2.0**-20, 2.0**-22
FREQUENCY_BUCKETS = 24
PASSES = 50
END = np.uint64(0)
# Keys of pairs with a rare word: hashes of 47 bits and a mark. They are looked up in one range only, and low zeros take no room.
SPREAD, PAIR_BITS, HASHED = np.uint64(0x9E3779B97F4A7C15), np.uint64(0x7FFFFFFFFFFF0000), np.uint64(1 << 63)
HALF = np.uint64(32)
# Kinds of dealt rows: sums of texts, and pairs that end in a frequent or in a rare word.
SUM, PAIR, PAIR_TO_RARE = 0, 1, 2
SUMS = ("n_tokens", "n_known", "base", "score")
COUNTED = "bucket bigint, keys binary, seen binary, counts binary"
TOTALS = "keys binary, seen binary, counts binary, all_seen bigint, sizes binary, types binary"
PAIRS = "bucket bigint, before binary, after binary, seen binary, counts binary"
PAIR_TOTALS = "kind bigint, bucket bigint, keys binary, often binary, counts binary, context binary, word binary"
HALF_COUNTED = f"{PAIR_TOTALS}, after binary"
SUMMED = "bucket bigint, ids binary, " + ", ".join(f"{name} binary" for name in SUMS)
DEALT = f"kind bigint, events binary, {SUMMED}"
# Ratios of estimates are told apart in steps of a fifth of a doubling.
RATIO_STEPS, NO_PAIR = 5, -256


def _totals(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    at = runs(keys[order])
    return [keys[order][at], *(np.add.reduceat(c[order], at) if len(at) else c for c in counts)]


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands among the known ones, which are in order; -1 if it is not there."""
    if not len(known):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    return np.where(known[at] == keys, at, -1)


def _mixture(estimates: np.ndarray, events: np.ndarray) -> np.ndarray:
    """Weights, by expectation-maximisation, of estimates (one column each) for events that occur so often."""
    weights = np.full(estimates.shape[1], 1 / estimates.shape[1])
    for _ in range(PASSES if events.sum() else 0):
        shares = weights * estimates
        weights = (shares * (events / np.maximum(shares.sum(axis=1), 1e-300))[:, None]).sum(axis=0) / events.sum()
    return weights


@dataclass(frozen=True)
class Frequent:
    """Words that are frequent in all texts: their hashes, their ranks from 1, and by rank their counts in those for training.

    A word's code is its rank, which packs well, or the hash of a rare word.
    """

    keys: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> Frequent:
        order = np.argsort(-counts)
        ranks = np.empty(len(keys), np.uint64)
        ranks[order] = np.arange(1, len(keys) + 1)
        return cls(keys, ranks, counts[order])

    def codes(self, words: np.ndarray) -> np.ndarray:
        at = _places(self.keys, words)
        out = words.copy()
        out[at >= 0] = self.ranks[at[at >= 0]]
        return out

    def rare(self, codes: np.ndarray) -> np.ndarray:
        return (codes == END) | (codes > len(self.keys))

    def deal_by(self, codes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """What to deal pairs by: one of their words if it is rare, so that all its pairs meet, else the pair."""
        return mix(np.where(self.rare(codes), codes, pairs))

    def pairs(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Keys of pairs: both ranks, which pack well, or a hash if one of the words is rare."""
        keys, rare = (before << HALF) | after, self.rare(before) | self.rare(after)
        keys[rare] = (mix(before[rare] * SPREAD + after[rare]) & PAIR_BITS) | HASHED
        return keys

    def with_ranked(self, keys: np.ndarray, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The counts of both words of each pair, those of two frequent words from the table, as their rows leave them out."""
        ranked = keys < HASHED
        both = keys[ranked]
        context, word = context.copy(), word.copy()
        context[ranked] = self.counts[(both >> HALF).astype(np.int64) - 1]
        word[ranked] = self.counts[(both & np.uint64(0xFFFFFFFF)).astype(np.int64) - 1]
        return context, word

    def count(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each pair's word occurs, from the table or as the sum of its pairs, which are all here."""
        rare, out = self.rare(codes), np.zeros(len(codes), np.int64)
        out[~rare] = self.counts[codes[~rare].astype(np.int64) - 1]
        _, own = np.unique(codes[rare], return_inverse=True)
        out[rare] = np.bincount(own, counts[rare])[own]
        return out


@dataclass(frozen=True)
class Model:
    """``counted``: weight of a word's own frequency against the uniform estimate; ``follows``: weight of the pair estimate by bucket."""

    tokens: int
    types: int
    counted: float
    follows: np.ndarray

    def base(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.tokens + self.types + 1))

    def alone(self, counts: np.ndarray) -> np.ndarray:
        return self.counted * counts / max(self.tokens, 1) + (1 - self.counted) / (self.types + 1)

    def sums(self, pairs: np.ndarray, context: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
        """What a word adds to each of a text's sums, by the counts of its pair, the word before and itself."""
        follows = np.where(context > 0, self.follows[_bucket(context)], 0)
        score = np.log10(follows * pairs / np.maximum(context, 1) + (1 - follows) * self.alone(words))
        return [np.ones(len(words)), (words > 0).astype(np.float64), self.base(words), score]


def _bucket(counts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(counts + 1).astype(np.int64), FREQUENCY_BUCKETS - 1)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words and an end after each text's last one: their hashes and their rows."""
    last = words.first[1:]
    return np.insert(words.hashes(), last, END), np.insert(words.owner, last, np.arange(len(last)))


def _before(codes: np.ndarray) -> np.ndarray:
    """The code before each one; a text begins after the end of another, and the first after that of the last."""
    return np.roll(codes, 1)


def _rows(schema: str, rows: Iterable[dict], **same) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(", "))]
    return pa.RecordBatch.from_pylist([same | row for row in rows], pa.schema(fields))


def _unpacked(rows: pa.Table, **kinds: str) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in rows[name].to_pylist() if x is not None)]) for name, kind in kinds.items()]


def _tally(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, dict]:
    """A place of each different key, and how often it occurs in all texts and in those for training."""
    order = np.argsort(keys)
    at = runs(keys[order])
    return order[at], {"seen": np.diff(at, append=len(keys)), "counts": np.add.reduceat(training[order].astype(np.int64), at)}


def _count_words(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(2).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1)):
                tokens, owner = _tokens(Words.of(texts))
                at, counts = _tally(tokens, training[row + owner])
                yield _rows(COUNTED, deal(mix(tokens[at]), buckets, keys=tokens[at], **counts))

    return run


def _add_up(rows: pa.Table) -> pa.Table:
    """Totals of one range of words, and how many words have each count."""
    keys, seen, counts = _totals(*_unpacked(rows, keys="u8", seen="i8", counts="i8"))
    sizes, types = np.unique(counts[counts > 0], return_counts=True)
    packed = {"keys": keys, "seen": seen, "counts": counts, "sizes": sizes, "types": types}
    return pa.Table.from_batches([_rows(TOTALS, [{k: pack(v) for k, v in packed.items()}], all_seen=int(seen.sum()))])


def _collected(rows: DataFrame, by: str, least: float, **kinds: str) -> list[np.ndarray]:
    """Columns of all keys whose value ``by`` is large enough, in the order of the keys."""
    schema = ", ".join(f"{name} binary" for name in kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                often = unpack(row[by], "i8") >= least
                yield _rows(schema, [{name: pack(unpack(row[name], kind)[often]) for name, kind in kinds.items()}])

    found = rows.mapInArrow(run, schema).collect()
    columns = [np.concatenate([np.zeros(0, kind), *(unpack(bytes(r[name]), kind) for r in found)]) for name, kind in kinds.items()]
    order = np.argsort(columns[0])
    return [c[order] for c in columns]


def _count_pairs(shared, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(2).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1)):
                tokens, owner = _tokens(Words.of(texts))
                after = shared.value.codes(tokens)
                before = _before(after)
                keys = shared.value.pairs(before, after)
                at, counts = _tally(keys, training[row + owner])
                by = shared.value.deal_by(before[at], keys[at])
                yield _rows(PAIRS, deal(by, buckets, before=before[at], after=after[at], **counts))

    return run


def _count_context(shared, often: float, buckets: int):
    """Totals of pairs and of the words before.

    Pairs that end in a frequent word are done, as its count is at hand. The others are dealt
    out again by that word. Only a mark is left of how often a pair is seen.
    """

    def run(rows: pa.Table) -> pa.Table:
        frequent = shared.value
        before, after, seen, counts = _unpacked(rows, before="u8", after="u8", seen="i8", counts="i8")
        keys = frequent.pairs(before, after)
        order = np.argsort(keys, kind="stable")
        at = order[runs(keys[order])]
        keys, seen, counts = _totals(keys, seen, counts)
        before, after = before[at], after[at]
        hashed = keys >= HASHED
        found = {"keys": keys, "often": (seen >= often).astype(np.int64), "counts": counts, "context": frequent.count(before, counts) * hashed}
        rare = frequent.rare(after)
        done = {name: pack(v[~rare]) for name, v in found.items()} | {"word": pack(frequent.count(after[~rare], counts[~rare]) * hashed[~rare])}
        rest = deal(mix(after[rare]), buckets, after=after[rare], **{name: v[rare] for name, v in found.items()})
        done, rest = {"kind": PAIR, "bucket": rows["bucket"][0].as_py(), **done}, ({"kind": PAIR_TO_RARE, **row} for row in rest)
        return pa.Table.from_batches([_rows(HALF_COUNTED, [done, *rest])])

    return run


def _count_after(shared):
    """The counts of rare words, all pairs that end in each being here."""

    def run(rows: pa.Table) -> pa.Table:
        after, *found = _unpacked(rows, after="u8", keys="u8", often="i8", counts="i8", context="i8")
        packed = dict(zip(("keys", "often", "counts", "context"), found)) | {"word": shared.value.count(after, found[2])}
        same = {name: rows[name][0].as_py() for name in ("kind", "bucket")}
        return pa.Table.from_batches([_rows(PAIR_TOTALS, [{k: pack(v) for k, v in packed.items()}], **same)])

    return run


def _rare_buckets(buckets: int) -> int:
    """Ranges for pairs that end in a rare word: fewer, as they are dealt from range to range."""
    return max(buckets // 4, 1)


def learn(texts: DataFrame) -> tuple[Model, Frequent, DataFrame]:
    """Count all words and pairs of words of ``id, text, training`` and fit the mixtures.

    Returns the model, the frequent words, and the counts of all pairs, with a mark for
    frequent ones. Pairs that occur only outside the training texts have a count of 0.
    """
    spark = texts.sparkSession
    buckets = bucket_count(spark)
    words = stored(texts.mapInArrow(_count_words(buckets), COUNTED).groupBy("bucket").applyInArrow(_add_up, TOTALS), "word-counts")

    found = words.select("all_seen", "sizes", "types").collect()
    sizes, types = _totals(*(np.concatenate([np.zeros(0, "i8"), *(unpack(bytes(r[c]), "i8") for r in found)]) for c in ("sizes", "types")))
    tokens, n_types, seen = int((sizes * types).sum()), int(types.sum()), sum(r.all_seen for r in found)
    # A word that occurs n times is predicted n times from n - 1 others.
    deleted = np.stack([(sizes - 1) / max(tokens - 1, 1), np.full(len(sizes), 1 / (n_types + 1))], axis=1)
    model = Model(tokens, n_types, float(_mixture(deleted, sizes * types)[0]), np.zeros(FREQUENCY_BUCKETS))

    frequent = Frequent.of(*_collected(words, "seen", WORD_SHARE * seen, keys="u8", counts="i8"))
    shared = spark.sparkContext.broadcast(frequent)
    pairs = texts.mapInArrow(_count_pairs(shared, buckets), PAIRS).groupBy("bucket")
    half = stored(pairs.applyInArrow(_count_context(shared, PAIR_SHARE * seen, _rare_buckets(buckets)), HALF_COUNTED), "pairs")
    rest = half.where(F.col("kind") == PAIR_TO_RARE).groupBy("bucket").applyInArrow(_count_after(shared), PAIR_TOTALS)
    pairs = half.where(F.col("kind") == PAIR).drop("after").union(stored(rest, "pairs-to-rare-words"))
    return replace(model, follows=_pair_weights(pairs, model, shared)), frequent, pairs


def _pair_weights(pairs: DataFrame, model: Model, shared) -> np.ndarray:
    """Weight of the pair estimate after words of each frequency bucket.

    Events are summed up by bucket and by the ratio of the two estimates, on a logarithmic
    scale, which is all that their mixture depends on.
    """
    rows = pairs.mapInArrow(_pair_events(model, shared), "bucket bigint, ratio bigint, events bigint")
    rows = rows.groupBy("bucket", "ratio").agg(F.sum("events").alias("events")).toPandas()
    out = np.zeros(FREQUENCY_BUCKETS)
    for bucket, own in rows.groupby("bucket"):
        ratio = np.where(own["ratio"] == NO_PAIR, 0, 2.0 ** (own["ratio"] / RATIO_STEPS))
        out[bucket] = _mixture(np.stack([ratio, np.ones(len(own))], axis=1), own["events"].to_numpy())[0]
    return out


def _pair_events(model: Model, shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        events = np.zeros((FREQUENCY_BUCKETS, 2 * -NO_PAIR), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                counts, context, word = (unpack(row[name], "i8") for name in ("counts", "context", "word"))
                context, word = shared.value.with_ranked(unpack(row["keys"], "u8"), context, word)
                ratio = np.full(len(counts), NO_PAIR)
                some = counts > 1
                share = (counts[some] - 1) / (context[some] - 1)
                ratio[some] = np.clip(np.round(RATIO_STEPS * np.log2(share / model.alone(word[some] - 1))), NO_PAIR + 1, -NO_PAIR - 1)
                cell = _bucket(context) * events.shape[1] + ratio - NO_PAIR
                events += np.bincount(cell, counts, events.size).astype(np.int64).reshape(events.shape)
        bucket, ratio = np.nonzero(events)
        yield pa.RecordBatch.from_pydict({"bucket": bucket, "ratio": ratio + NO_PAIR, "events": events[bucket, ratio]})

    return run


def _score_frequent(shared, buckets: int):
    """Sums over each text's frequent pairs, and its other pairs dealt out to where their counts are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, known, table = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in slices(batch.column(1)):
                tokens, owner = _tokens(Words.of(texts))
                codes = frequent.codes(tokens)
                before = _before(codes)
                pairs = frequent.pairs(before, codes)
                at = _places(known, pairs)
                rare = at < 0
                sums = [np.bincount(owner[~rare], v[at[~rare]], texts.rows) for v in table]
                own = ids[row : row + texts.rows]
                # Texts are summed up in fewer, larger groups than words are counted in.
                yield _rows(DEALT, deal(mix(own.view(np.uint64)), buckets // 4, ids=own, **dict(zip(SUMS, sums))), kind=SUM)
                # The others go where their counts are, by the rule that their counts went by.
                to_rare = frequent.rare(codes)
                for kind, own_buckets, here in ((PAIR, buckets, rare & ~to_rare), (PAIR_TO_RARE, _rare_buckets(buckets), rare & to_rare)):
                    by = mix(codes[here]) if kind == PAIR_TO_RARE else frequent.deal_by(before[here], pairs[here])
                    yield _rows(DEALT, deal(by, own_buckets, events=pairs[here], ids=own[owner[here]]), kind=kind)

    return run


def _score_rare(model: Model, shared, buckets: int):
    """Score all rare pairs of one range by their counts; sums of frequent pairs pass through."""

    def run(rows: pa.Table) -> pa.Table:
        if rows["kind"][0].as_py() == SUM:
            return rows.select(["bucket", "ids", *SUMS])
        keys, counts, context, word = _unpacked(rows, keys="u8", counts="i8", context="i8", word="i8")
        events, ids = _unpacked(rows, events="u8", ids="i8")
        context, word = shared.value[0].with_ranked(keys, context, word)
        by_key, order = np.argsort(keys), np.argsort(ids, kind="stable")
        at = by_key[np.searchsorted(keys[by_key], events[order])] if len(events) else np.zeros(0, np.int64)
        found, *sums = _totals(ids[order], *(v[at] for v in model.sums(counts, context, word)))
        return pa.Table.from_batches([_rows(SUMMED, deal(mix(found.view(np.uint64)), buckets // 4, ids=found, **dict(zip(SUMS, sums))))])

    return run


def _by_text(rows: pa.Table) -> pa.Table:
    ids, *sums = _totals(*_unpacked(rows, ids="i8", **dict.fromkeys(SUMS, "f8")))
    return pa.table({"id": ids, **dict(zip(SUMS, sums))})


def scores(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", training_column: str = "training") -> DataFrame:
    """Score all texts by a model of those marked for training.

    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``: a text's tokens are
    its words, A-Z in lower case, and one end. ``base_score`` sums the logarithms (base 10)
    of add-one word frequencies, ``score`` those of the interpolated model. A null text has
    only an end. Rows with the same id are scored together, rows without an id too.
    """
    spark = texts.sparkSession
    lower = F.translate(F.col(text_column), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    none = -(2**63)
    key = F.coalesce(F.col(id_column).cast("bigint"), F.lit(none))
    rows = texts.select(key.alias("id"), lower.alias("text"), F.coalesce(F.col(training_column), F.lit(False)).alias("training"))
    model, frequent, pairs = learn(rows)
    known, counts, *words = _collected(pairs, "often", 1, keys="u8", counts="i8", context="i8", word="i8")
    sums = model.sums(counts, *frequent.with_ranked(known, *words))
    shared, buckets = spark.sparkContext.broadcast((frequent, known, sums)), bucket_count(spark)
    dealt = rows.mapInArrow(_score_frequent(shared, buckets), DEALT)
    dealt = dealt.unionByName(pairs.drop("often"), allowMissingColumns=True)
    dealt = dealt.groupBy("kind", "bucket").applyInArrow(_score_rare(model, shared, buckets), SUMMED)
    found = dealt.groupBy("bucket").applyInArrow(_by_text, "id bigint, " + ", ".join(f"{name} double" for name in SUMS))
    return found.select(
        F.nullif("id", F.lit(none)).alias("id"),
        F.col("n_tokens").cast("bigint"),
        F.round("n_known").cast("bigint").alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
