"""Groups of near-duplicate documents by circulant MinHash.

A document is the set of its distinct word shingles. One permutation places the shingles
on a circle, a second one ranks the places, and shifting that ranking by one place at a
time gives every coordinate of the signature: the ranks that one shingle meets over all
shifts lie side by side. Bands of coordinates bring similar sets into common bands, and
the exact Jaccard similarity of the full sets confirms each link.

No group is expanded into all its pairs. Equal sets are one set from the start. Members
of a band are first compared with one of them, then with another one, and only those that
still stand apart from their band's largest component are compared with all its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyforge.llm.words import Words, bucket_count, mix, rolling, runs, slices
from tallyforge.operators.components import connected_components
from tallyforge.sources.scratch import stored

PLACE_BITS = 20
# Sets need little at a time, and other workers share the memory.
SLICE_BYTES = 1 << 20
BLOCK_SETS = 1024
MATRIX_COLUMNS = 4096
_BASE = np.uint64(0x2545F4914F6CDD1D)


@lru_cache(2)
def _shifted_ranks(coordinates: int) -> np.ndarray:
    """For each place of the circle, its rank under each shift."""
    ranks = np.random.RandomState(20).permutation(1 << PLACE_BITS).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[: coordinates - 1]]), coordinates)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """The least rank of a non-empty set's shingles under each shift."""
    ranks = _shifted_ranks(coordinates)
    places = mix(shingles + _BASE) >> np.uint64(64 - PLACE_BITS)
    parts = [ranks[places[k : k + 4096]].min(axis=0) for k in range(0, len(places), 4096)]
    return np.min(parts, axis=0)


def band_keys(coordinates: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each band, which also tells the bands apart."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in coordinates.reshape(bands, -1).T.astype(np.uint64):
        keys = mix(keys * _BASE + column)
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than a shingle count as one."""
    for _, part in slices(texts, SLICE_BYTES):
        words = Words.of(part.lower())
        hashes = words.hashes()
        keys, at = rolling(hashes, words.owner, size)
        own = np.searchsorted(at, words.first)
        for k, count in enumerate(words.counts):
            if 0 < count < size:
                short = hashes[words.first[k] : words.first[k + 1]]
                yield rolling(short, np.zeros(count), count)[0] + np.uint64(count)
            else:
                yield np.unique(keys[own[k] : own[k + 1]])


def _signatures(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(band_keys(signature(shingles, bands * rows), bands) if len(shingles) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "bands"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in shingle_sets(batch.column(1), size)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "shingles"])

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(end), F.col("shingles").alias(f"set_{end}")), end)
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _with_one(placed: DataFrame, order: Column, percent: int) -> DataFrame:
    """Pairs of each set in a band of several groups with the band's first set in the given order."""
    one = F.min_by(F.struct("least", "size", "group"), order)
    bands = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), one.alias("other"))
    bands = stored(bands.where("low < high").select("key", "other"), "open-bands")
    pairs = placed.join(bands, "key").where("group != other.group")
    pairs = pairs.where(f"100 * least(size, other.size) >= {percent} * greatest(size, other.size)")
    return pairs.select(F.greatest("least", "other.least").alias("a"), F.least("least", "other.least").alias("b")).distinct()


def _links_in_blocks(percent: int):
    """Links between the asking sets of each block and its other sets, by products of 0/1 matrices."""

    def run(rows: pa.Table) -> pa.Table:
        blocks, ids, groups, asks = (rows[c].to_numpy() for c in ("block", "id", "group", "asks"))
        shingles = rows["shingles"].combine_chunks()
        values, ends = shingles.values.to_numpy(), shingles.offsets.to_numpy()
        order = np.argsort(blocks, kind="stable")
        links = []
        for block in np.split(order, runs(blocks[order])[1:]):
            sizes = ends[block + 1] - ends[block]
            held = np.concatenate([values[ends[k] : ends[k + 1]] for k in block])
            _, column, count = np.unique(held, return_inverse=True, return_counts=True)
            row, column = np.repeat(np.arange(len(block)), sizes)[count[column] > 1], (np.cumsum(count > 1) - 1)[column[count[column] > 1]]
            asking = asks[block]
            common = np.zeros((asking.sum(), (~asking).sum()), np.float32)
            for low in range(0, int((count > 1).sum()), MATRIX_COLUMNS):
                part = (column >= low) & (column < low + MATRIX_COLUMNS)
                matrix = np.zeros((len(block), MATRIX_COLUMNS), np.float32)
                matrix[row[part], column[part] - low] = 1
                common += matrix[asking] @ matrix[~asking].T
            either = sizes[asking][:, None] + sizes[~asking][None, :] - common
            apart = groups[block][asking][:, None] != groups[block][~asking][None, :]
            a, b = np.nonzero((100 * common >= percent * either) & apart)
            links.append(np.stack([ids[block][asking][a], ids[block][~asking][b]]))
        a, b = np.concatenate(links, axis=1)
        return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return run


def _rest(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of sets outside their band's largest group with any set of the band's other groups.

    The sets of a band lie in blocks of a bounded size, and the asking ones visit each block.
    """
    sizes = placed.groupBy("key", "group").agg(F.count("*").alias("n"))
    bands = sizes.groupBy("key").agg(F.count("*").alias("groups"), F.sum("n").alias("n"), F.max_by("group", F.struct("n", "group")).alias("main"))
    # A band of two sets has had its only pair compared.
    bands = stored(bands.where("groups > 1 and n > 2").selectExpr("key", "main", f"cast(ceil(n / {BLOCK_SETS}) as int) as blocks"), "open-bands")
    placed = placed.join(bands, "key").select("key", F.col("least").alias("id"), "group", "main", "blocks")
    answering = placed.select("key", "id", "group", F.pmod(F.xxhash64("id"), "blocks").alias("part"), F.lit(False).alias("asks"))
    asking = placed.where("group != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = answering.union(asking.select("key", "id", "group", F.col("part").cast("bigint"), F.lit(True).alias("asks")))
    rows = rows.select(F.xxhash64("key", "part").alias("block"), "id", "group", "asks").join(sets, "id")
    rows = rows.withColumn("bucket", F.pmod("block", F.lit(bucket_count(sets.sparkSession))))
    return rows.groupBy("bucket").applyInArrow(_links_in_blocks(percent), "a bigint, b bigint").distinct()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 32,
    rows: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Near-duplicate group of every document: ``id, n_shingles, component_id, kept``.

    Documents are linked when ``100 * |A and B| >= percent * |A or B|`` for their shingle
    sets; ``component_id`` is the smallest id reachable over links and ``kept`` marks the
    documents whose own id that is. Two sets at the limit of 80 % share at least one of 32
    bands of five coordinates in all but 3 of a million cases.

    One row comes back for each row of ``documents``. Null texts and texts without words
    have empty sets and are linked with nothing. A row without an id stands for itself, is
    kept and has no component. Rows with the same id are each judged by their own text.
    Other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    schema = "id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    signed = stored(texts.mapInArrow(_signatures(shingle_words, bands, rows), schema), "signatures")

    # Equal sets become one set, named by its least id.
    classes = signed.where("id is not null and n_shingles > 0").groupBy("digest")
    classes = classes.agg(F.min("id").alias("least"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    classes = stored(classes, "sets-by-digest")
    keys = classes.select("least", "size", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared-bands")
    members = stored(keys.join(shared, "key"), "bands")
    wanted = members.select(F.col("least").alias("id")).distinct()
    sets = texts.join(wanted, "id", "left_semi").mapInArrow(_sets(shingle_words), "id bigint, shingles array<bigint>")
    sets = stored(sets, "sets")

    groups = members.select(F.col("least").alias("node"), F.col("least").alias("component")).limit(0)
    near = None
    for order in (F.col("least"), F.xxhash64("least", "key"), None):
        placed = members.join(groups.withColumnRenamed("node", "least"), "least", "left")
        placed = placed.withColumn("group", F.coalesce("component", "least")).drop("component")
        found = _rest(placed, sets, percent) if order is None else _confirmed(_with_one(placed, order, percent), sets, percent)
        found = stored(found, "links-between-sets")
        near = found if near is None else near.union(found)
        if not found.isEmpty():
            groups = stored(connected_components(near), "groups")

    out = signed.join(classes.select("digest", "least"), "digest", "left")
    out = out.join(groups.withColumnRenamed("node", "least"), "least", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "least", "id"))
    return out.select("id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
