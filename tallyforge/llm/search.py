"""The best documents for each query of a set, by exact dual-tree search.

Queries and documents are vectors over the queries' terms, and a document's score for a
query is their product. Both kinds lie in trees whose nodes hold the largest value of each
coordinate below them, so the product of two nodes is a bound for all pairs below them. A
pair of nodes is left out when its bound is under the weakest k-th score of the node's
queries, which rules out whole batches of pairs at once and never a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyforge.llm.words import Texts, Words, slices
from tallyforge.sources.scratch import stored

# All bytes below 128 but letters and digits end a term.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
FAN = 16
# A block of queries is searched in one pass; both numbers bound what each task holds.
BLOCK_QUERIES, BLOCK_TERMS = 2048, 1 << 16
DOCUMENTS_AT_ONCE, MATRIX_CELLS = 256, 1 << 21
NO_ID = 2**63 - 1
VECTORS = "id bigint, n bigint, terms array<int>, counts array<int>"
FOUND = "query bigint, id bigint, score bigint"


def _terms(texts: Texts) -> tuple[np.ndarray, Words]:
    """A hash of each term, A-Z in lower case."""
    terms = Words.of(texts.lower(), BETWEEN_TERMS)
    return terms.hashes(), terms


@dataclass(frozen=True)
class Block:
    """Queries by their numbers, the hashes of all their terms in order, and how often each query has each term."""

    numbers: np.ndarray
    vocabulary: np.ndarray
    entries: tuple[np.ndarray, np.ndarray, np.ndarray]

    @classmethod
    def of(cls, queries: list[tuple[int, str | None, object]]) -> Block:
        hashes, rows = [], []
        for row, part in slices(pa.array([text for _, text, _ in queries], pa.string())):
            own, terms = _terms(part)
            hashes.append(own)
            rows.append(row + terms.owner)
        vocabulary, column = np.unique(np.concatenate(hashes), return_inverse=True)
        cells, counts = np.unique(np.concatenate(rows) * len(vocabulary) + column, return_counts=True)
        return cls(np.array([number for number, *_ in queries]), vocabulary, (*np.divmod(cells, max(len(vocabulary), 1)), counts))


def _blocks(queries: Iterable[Row]) -> Iterator[list[tuple[int, str | None, object]]]:
    """Queries as number, text and id, in blocks; a very long query has a block of its own."""
    block, size = [], 0
    for number, row in enumerate(queries):
        terms = len(row.text or "") // 2
        if block and (len(block) == BLOCK_QUERIES or size + terms > BLOCK_TERMS):
            yield block
            block, size = [], 0
        block.append((number, row.text, row.query_id))
        size += terms
    if block:
        yield block


def _vectors(vocabulary: np.ndarray):
    """Each document's number of terms, and how often it has those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(1), 1 << 20):
                hashes, terms = _terms(texts)
                at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
                known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
                cells, counts = np.unique(terms.owner[known] * len(vocabulary) + at[known], return_counts=True)
                owner, term = np.divmod(cells, max(len(vocabulary), 1))
                offsets = pa.array(np.searchsorted(owner, np.arange(texts.rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (term, counts)]
                columns = [batch.column(0).slice(row, texts.rows), pa.array(terms.counts, pa.int64()), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    return run


class Tree:
    """Vectors in nodes of 16, those in nodes of 16 and so on; a node holds the maxima of its coordinates."""

    def __init__(self, vectors: np.ndarray):
        self.levels = [vectors]
        while len(self.levels[-1]) > 1:
            self.climb()

    def climb(self) -> None:
        low = self.levels[-1]
        self.levels.append(np.maximum.reduceat(low, np.arange(0, len(low), FAN)))


class Best:
    """The k best documents of each query so far: highest scores first, then smallest ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.zeros((queries, k), np.int64)
        self.ids = np.full((queries, k), NO_ID)

    def weakest(self, level: int, node: int) -> int:
        """The least k-th score of the queries below a node."""
        size = FAN**level
        return self.scores[node * size : (node + 1) * size, -1].min()

    def offer(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Scores of documents for consecutive queries."""
        last, last_id = (x[first : first + len(scores), -1:] for x in (self.scores, self.ids))
        better = (scores > last) | ((scores == last) & (scores > 0) & (ids < last_id))
        for row in np.flatnonzero(better.any(axis=1)):
            query, own = first + row, better[row]
            all_scores = np.concatenate([self.scores[query], scores[row, own].astype(np.int64)])
            all_ids = np.concatenate([self.ids[query], ids[own]])
            order = np.lexsort((all_ids, -all_scores))[: self.scores.shape[1]]
            self.scores[query], self.ids[query] = all_scores[order], all_ids[order]


def search(queries: Tree, documents: Tree, ids: np.ndarray, best: Best) -> None:
    """Bring the best documents up to date with those of another tree."""
    while len(queries.levels) != len(documents.levels) or len(queries.levels) < 2:
        min(queries, documents, key=lambda tree: len(tree.levels)).climb()
    pairs = [(len(queries.levels) - 1, 0, 0, math.inf)]
    while pairs:
        level, query, document, bound = pairs.pop()
        if bound < best.weakest(level, query):
            continue
        level, query, document = level - 1, query * FAN, document * FAN
        products = queries.levels[level][query : query + FAN] @ documents.levels[level][document : document + FAN].T
        if level == 0:
            best.offer(query, ids[document : document + FAN], products)
            continue
        # The most promising pair comes last and so is next.
        for cell in np.argsort(products, axis=None):
            i, j = divmod(int(cell), products.shape[1])
            if products[i, j] > 0:
                pairs.append((level, query + i, document + j, products[i, j]))


def _by_strongest(vectors: np.ndarray) -> np.ndarray:
    """An order that brings vectors with the same strongest coordinate together."""
    return np.argsort(vectors.argmax(axis=1), kind="stable") if vectors.shape[1] else np.arange(len(vectors))


def _search(block: Block, weights: np.ndarray, documents: int, terms: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, (row, column, count) = len(weights), block.entries
        # Sums of whole numbers are exact in floating point up to 2**53; a term adds less than 10**6 for each unit of weight.
        longest = np.bincount(row, count).max() if len(row) else 0
        kind = np.float64 if longest * weights.max(initial=0) * 10**6 < 2**53 else np.int64
        queries = np.zeros((len(block.numbers), width), kind)
        queries[row, column] = count
        order = _by_strongest(queries * weights)
        tree, best = Tree(queries[order]), Best(len(order), k)
        at_once = int(np.clip(MATRIX_CELLS // max(width, 1), 1, DOCUMENTS_AT_ONCE))
        for batch in batches:
            for low in range(0, batch.num_rows, at_once):
                part = batch.slice(low, at_once)
                own, n = (part.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
                term, times = (part.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (2, 3))
                size = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
                length = np.repeat(25 + 75 * n * documents // max(terms, 1), size)
                vectors = np.zeros((len(own), width), kind)
                vectors[np.repeat(np.arange(len(own)), size), term] = weights[term] * (10**9 * times // (1000 * times + 8 * length))
                near = _by_strongest(vectors)
                search(tree, Tree(vectors[near]), own[near], best)
        query, place = np.nonzero(best.scores)
        columns = {"query": block.numbers[order][query], "id": best.ids[query, place], "score": best.scores[query, place]}
        yield pa.RecordBatch.from_pydict({name: pa.array(v, pa.int64()) for name, v in columns.items()})

    return run


def _answers(documents: DataFrame, block: Block, k: int) -> DataFrame:
    """The best documents of each task's share, for one block of queries."""
    vectors = stored(documents.mapInArrow(_vectors(block.vocabulary), VECTORS), "term-vectors")
    size = vectors.where("n > 0").agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(block.vocabulary))
    # At most as many rows as the block has terms.
    for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect():
        holding[r.term] = r.n
    weights = np.array([math.floor(1000 * math.log((2 * size.documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    found = vectors.where("size(terms) > 0").mapInArrow(_search(block, weights, size.documents, size.terms, k), FOUND)
    return stored(found, "answers")


def best_documents(
    documents: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id"
) -> DataFrame:
    """The ``k`` documents that score highest for each row of ``queries`` (an id and ``text``): ``query_id, rank, id, score``.

    Terms are runs of letters and digits, all characters beyond ASCII included, with A-Z in
    lower case. A term weighs more the fewer documents hold it, and repeats in a document
    count less and less, the longer the document the less. Scores are whole numbers and
    must be above 0; of equal ones the smallest id comes first, and a row without an id last.

    Documents and queries without terms, or null, are never found and find nothing. Queries
    with the same id, or without one, are answered one by one, as are documents. Queries come
    to the driver in blocks of a bounded size, with a pass over the documents for each.
    """
    rows = documents.select(F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("query_id"), F.col("text"))
    names = StructType([StructField("query", LongType()), asked.schema["query_id"]])
    answers = [documents.sparkSession.createDataFrame([], StructType([*names, StructField("id", LongType()), StructField("score", LongType())]))]
    for block in _blocks(asked.toLocalIterator()):
        ids = F.broadcast(documents.sparkSession.createDataFrame([(number, name) for number, _, name in block], names))
        answers.append(_answers(rows, Block.of(block), k).join(ids, "query").select("query", "query_id", "id", "score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, answers).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score")
