"""Ranked lexical search: the documents that score highest for each query, exactly.

A document's score is the inner product of two sparse vectors of whole numbers, the
weights of the query's terms and the document's saturated term counts.  Document
vectors are put into ball trees.  The best score that a ball allows follows from its
centroid and its radius, both the radius of the whole ball and that along each term, as a
query has few terms.  Subtrees are opened best first, and one that can't reach a query's
best scores so far is never opened.  Bounds are rounded up; scores use integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.pieces import gather
from loglens.llm.tables import map_slices, read, store
from loglens.llm.text_arrays import Texts

#: What each byte counts as: letters A-Z as small ones, ASCII characters that are no letter or digit as blanks.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
TERM_BYTES[65:91] += 32

#: Terms and queries of one block, documents of one tree and of one leaf.
BLOCK_TERMS = 20_000
BLOCK_QUERIES = 1000
TREE_ROWS = 4096
LEAF_ROWS = 64


def term_texts(column: pa.Array) -> Texts:
    """The texts of a column with their terms as words."""
    t = Texts(column)
    t.raw = TERM_BYTES[t.raw]
    return t


class Queries:
    """A block of queries: ids, distinct terms, and which query has which terms."""

    def __init__(self, rows: list[tuple[int, str]]):
        t = term_texts(pa.array([text for _, text in rows], pa.string()))
        number, self.terms = t.word_numbers
        self.ids, own = np.unique(np.array([i for i, _ in rows], np.int64), return_inverse=True)
        self.query, self.term = np.unique(np.c_[own[t.words[2]], number].reshape(-1, 2), axis=0).T

    def weights(self, documents: int, holders: dict[int, int]) -> np.ndarray:
        """A row of term weights for each query; ``holders`` counts the documents with a term."""
        weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(self.terms))], np.int64)
        rows = np.zeros((len(self.ids), len(self.terms)), np.int64)
        rows[self.query, self.term] = weight[self.term]
        return rows


def query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[Queries]:
    """All queries in order of their ids, a bounded block at a time."""
    block, size = [], 0
    for i, value in queries.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(F.col(key).cast("long"), text).orderBy(key).toLocalIterator():
        if block and block[-1][0] != i and (size > BLOCK_TERMS or len(block) >= BLOCK_QUERIES):
            yield Queries(block)
            block, size = [], 0
        block.append((i, value))
        size += value.count(" ") + 1
    if block:
        yield Queries(block)


def count_terms(docs: DataFrame, terms: pa.Array, text: str, key: str) -> DataFrame:
    """Rows (id, n, terms, counts): all terms of each document that has some, and how often it holds each of ``terms``."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            t = term_texts(batch.column("text"))
            number, distinct = t.word_numbers
            known = pc.fill_null(pc.index_in(distinct, terms.cast(distinct.type)), -1).to_numpy(zero_copy_only=False).astype(np.int64)[number]
            cell, counts = np.unique((t.words[2] * len(terms) + known)[known >= 0], return_counts=True)
            n = t.n_words()
            offsets = np.r_[0, np.cumsum(np.bincount(cell // max(1, len(terms)), minlength=t.n))]
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int32())) for x in (cell % max(1, len(terms)), counts)]
            return pa.RecordBatch.from_pydict({"id": batch.column("id"), "n": pa.array(n, pa.int64()), "terms": lists[0], "counts": lists[1]}).filter(pa.array(n > 0))
        return step
    named = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return map_slices(named, make, "id long, n long, terms array<int>, counts array<int>")


def holders(counted: DataFrame) -> dict[int, int]:
    """How many documents hold each term of a block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, documents = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_pydict({"term": pa.array(term, pa.int32()), "documents": pa.array(documents, pa.int64())})
    found = counted.select("terms").mapInArrow(run, "term int, documents long").groupBy("term").agg(F.sum("documents"))
    return dict(map(tuple, found.toLocalIterator()))


class BallTree:
    """Sparse vectors in nested balls: row i has ``lengths[i]`` entries of ``terms`` and ``values``, at least one."""

    def __init__(self, lengths: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int):
        self.lengths, self.starts, self.terms, self.values, self.size = lengths, np.cumsum(lengths) - lengths, terms, values, size
        self.squares = np.add.reduceat(values.astype(np.float64) ** 2, self.starts)
        self.centres, self.radii, self.reaches, self.children, self.leaves = [], [], {}, {}, {}
        self.grow(np.arange(len(lengths)))
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)
        # centroid and radius along a term add up to the largest value there
        self.reaches = np.array([self.reaches[node] for node in range(len(self.radii))])

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = self.lengths[rows]
        return np.cumsum(lengths) - lengths, gather(self.terms, self.starts[rows], lengths), gather(self.values, self.starts[rows], lengths)

    def grow(self, rows: np.ndarray) -> int:
        """Add the ball around ``rows`` and those inside it; returns its number."""
        node = len(self.centres)
        cuts, terms, values = self.entries(rows)

        def apart(point: np.ndarray) -> np.ndarray:
            """Squared distances of the rows from a point."""
            return self.squares[rows] - 2 * np.add.reduceat(values * point[terms], cuts) + point @ point
        centre = np.bincount(terms, values, self.size) / len(rows)
        far = apart(centre)
        # differences of large squares lose digits, so the radius is rounded up
        slack = 1e-12 * (self.squares[rows].max() + centre @ centre)
        self.centres.append(centre)
        self.radii.append(math.sqrt(max(far.max(), 0) + slack))
        if len(rows) <= LEAF_ROWS or far.max() <= slack:
            self.leaves[node], self.reaches[node] = (rows, cuts, terms, values), np.zeros(self.size)
            np.maximum.at(self.reaches[node], terms, values.astype(np.float64))
            return node
        ends = []
        for _ in range(2):  # two rows far apart draw the others to their side
            _, t, v = self.entries(rows[[far.argmax()]])
            far = apart(np.bincount(t, v, self.size))
            ends.append(far)
        order = np.argsort(ends[0] - ends[1], kind="stable")
        self.children[node] = left, right = [self.grow(rows[part]) for part in np.array_split(order, 2)]
        self.reaches[node] = np.maximum(self.reaches[left], self.reaches[right])
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a row of each ball can score for each query, rounded up."""
        queries = queries.astype(np.float64)
        ball = queries @ self.centres.T + np.linalg.norm(queries, axis=1)[:, None] * self.radii
        return np.minimum(ball, queries @ self.reaches.T) * (1 + 1e-9)

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Bring the heap ``best`` of (score, -id) up to date with the rows of this tree; returns the number of rows scored."""
        queue, scored = [(-bounds[0], 0)], 0
        while queue:
            bound, node = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else 1
            if -bound < least:
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            rows, cuts, terms, values = self.leaves[node]
            scores = np.add.reduceat(query[terms] * values, cuts)
            scored += len(rows)
            good = np.flatnonzero(scores >= least)
            for found in zip(scores[good].tolist(), (-ids[rows[good]]).tolist()):
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return scored


def saturated(counts: np.ndarray, n: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """A term's part in the score of a document with ``n`` terms: it grows with its count up to a limit, more slowly in long documents."""
    return 1_000_000_000 * counts // (1000 * counts + 8 * (10 + 90 * n * documents // terms))


def best_of_partition(weights: np.ndarray, query_ids: np.ndarray, documents: int, terms: int, k: int):
    """The function that finds the ``k`` best documents of a partition for every query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in query_ids]
        for batch in batches:
            for part in (batch.slice(i, TREE_ROWS) for i in range(0, batch.num_rows, TREE_ROWS)):
                ids, n = part.column("id").to_numpy(), part.column("n").to_numpy()
                lengths = part.column("terms").value_lengths().to_numpy().astype(np.int64)
                own, counts = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                tree = BallTree(lengths, own, saturated(counts, np.repeat(n, lengths), documents, terms), weights.shape[1])
                for query, bounds, found in zip(weights, tree.bounds(weights), best):
                    tree.search(query, bounds, ids, found, k)
        rows = [(i, -doc, score) for i, found in zip(query_ids.tolist(), best) for score, doc in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], ["item_id", "doc_id", "score"])
    return run


def search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", query_key: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """Rows (item_id, rank, doc_id, score): the ``k`` documents that score highest for each query, if above 0.

    Terms are runs of letters and digits, and of any characters beyond ASCII, without
    regard to the case of A-Z.  Equal scores go to the smaller id.  Rows of ``queries``
    with one id are one query.  Texts that are null or have no terms, and rows without
    an id, take no part; documents that repeat an id are ranked one by one.
    """
    results = []
    for block in query_blocks(queries, query_key, query_text):
        if not len(block.terms):
            continue
        counted = store(count_terms(docs, block.terms, text, key), "term_counts")
        documents, terms = counted.agg(F.count("*"), F.sum("n")).first()
        run = best_of_partition(block.weights(documents, holders(counted)), block.ids, documents, terms, k)
        results.append(counted.where(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long"))
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, base: str) -> DataFrame:
    """The 10 documents closest to each benchmark item, such as those that quote it."""
    return search(read(spark, base, "documents"), read(spark, base, "benchmark"))
