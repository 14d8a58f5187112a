"""Nearest vectors by blocks: small-integer products bound the distances, floats settle them.

Vectors are packed into blocks.  Every block of queries meets every block of
candidates in a task of its own kind of work: the product of 8-bit codes gives all
distances of the tile with a bound on their error.  Only pairs that could still be
among the nearest are measured on the original vectors, and heaps merge what the
tiles found.  The result is exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.tables import read, store

BLOCK = "block long, size int, ids array<long>, vectors binary"
#: Pairs measured at once on the original vectors.
AT_ONCE = 1 << 16


def usable(vector: Column) -> Column:
    """Vectors that have a distance and a direction: no null or non-finite component, and one that is not zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~broken & F.exists(vector, lambda x: x != 0)


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of up to ``rows`` vectors of one length; ``vectors`` has the columns id and vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, lists = batch.column("id").to_numpy(zero_copy_only=False), batch.column("vector")
            sizes, flat = lists.value_lengths().to_numpy(zero_copy_only=False), lists.flatten().to_numpy(zero_copy_only=False).astype("<f8")
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                for part in np.array_split(same, -(-len(same) // rows)):
                    block = flat[starts[part][:, None] + np.arange(size)]
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([number], pa.int64()), "size": pa.array([size], pa.int32()),
                        "ids": pa.array([ids[part]], pa.list_(pa.int64())), "vectors": pa.array([block.tobytes()], pa.binary())})
                    number += 1
    return vectors.mapInArrow(run, BLOCK)


class Codes:
    """Vectors as 8-bit codes times a scale each, and how far each vector is from its code."""

    def __init__(self, vectors: np.ndarray):
        scale = np.abs(vectors).max(1, keepdims=True) / 127
        self.codes, self.scale = np.rint(vectors / scale).astype(np.int8), scale[:, 0]
        near = self.codes * scale
        self.error, self.square = np.linalg.norm(vectors - near, axis=1), (near * near).sum(1)


def tile(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest candidates of every query: query rows, candidate rows and distances, by distance and id."""
    q, c = Codes(queries), Codes(candidates)
    # sums of products of 8-bit codes are whole numbers that 64-bit floats hold exactly
    product = q.codes.astype(np.float64) @ c.codes.astype(np.float64).T
    square = q.square[:, None] + c.square - 2 * product * q.scale[:, None] * c.scale
    distance = np.sqrt(np.maximum(square, 0))
    # rounding of the squares may add a little to the quantisation errors
    error = q.error[:, None] + c.error + 1e-7 * np.sqrt(q.square[:, None] + c.square)
    most = np.partition(distance + error, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    row, col = np.nonzero(distance - error <= most[:, None])
    exact = np.concatenate([np.sqrt(((queries[row[i:i + AT_ONCE]] - candidates[col[i:i + AT_ONCE]]) ** 2).sum(1))
                            for i in range(0, len(row), AT_ONCE)])
    order = np.lexsort((ids[col], exact, row))
    row, col, exact = row[order], col[order], exact[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], col[place < k], exact[place < k]


def search(vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
           block_rows: int = 2048) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` selects, by Euclidean distance.

    Returns query_id, rank, vec_id and score; ties go to the smaller id, and a query
    with fewer candidates gets them all.  Vectors with a null, a non-finite or only
    zero components take no part, and vectors of different lengths do not meet.
    Rows count one by one: a repeated row is a neighbour at distance 0, and a
    repeated query is answered each time.
    """
    good = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull())
    columns = [F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")]
    candidates = store(pack(good.select(*columns), block_rows), "vector_blocks")
    queries = store(pack(good.where(is_query).select(*columns), block_rows // 4), "query_blocks")
    # Every block of queries meets every block of candidates where the candidates are read.  A join on the length
    # would bring all vectors of one length to one task, so ``measure`` compares lengths.
    pairs = candidates.select("size", "ids", "vectors").crossJoin(queries.select(
        F.col("size").alias("query_size"), F.col("block").alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if pair["size"] != pair["query_size"]:
                    continue
                ids, query_ids = np.array(pair["ids"]), np.array(pair["query_ids"])
                a, b = (np.frombuffer(pair[x], "<f8").reshape(-1, pair["size"]) for x in ("query_vectors", "vectors"))
                row, col, score = tile(a, b, ids, k + 1)  # one more, as a query meets itself
                yield pa.RecordBatch.from_pydict({
                    "query": pa.array((pair["query_block"] << 12) + row), "query_id": pa.array(query_ids[row]),
                    "vec_id": pa.array(ids[col]), "score": pa.array(score)})

    def merge(found: pa.Table) -> pa.Table:
        own = found["query_id"][0].as_py()
        best = heapq.nsmallest(k + 1, zip(found["score"].to_pylist(), found["vec_id"].to_pylist()))
        if (0.0, own) in best:
            best.remove((0.0, own))
        best = best[:k]
        return pa.table({"query_id": pa.array([own] * len(best), pa.int64()), "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in best], pa.int64()), "score": pa.array([s for s, _ in best], pa.float64())})

    found = pairs.mapInArrow(measure, "query long, query_id long, vec_id long, score double")
    return found.groupBy("query").applyInArrow(merge, "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The 10 nearest embeddings of every embedding whose id is divisible by 100."""
    return search(read(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)
