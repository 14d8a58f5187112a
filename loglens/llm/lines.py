"""Lines that many documents share, found through levelled sorted runs of line hashes.

Each batch of documents is matched with the runs and adds one of its own: the hashes that
none of them holds, with the number of documents that hold each and the largest of their
ids.  Hashes seen before, usually few, are kept apart and added up at the end.  When a
level has enough runs, they become one run of the next level, so a hash is rewritten
only a few times however many batches come.  Documents then join the shared hashes and
lose the lines that others keep.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from loglens.llm.tables import map_slices, read, store

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of a line without outer white space and capitals A-Z; None for a line that is too short to count."""
    key = line.strip(BLANKS).lower()
    if len(key) < MIN_CHARS or not key.isascii() and len(key.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(key)


class LineRuns:
    """Sorted runs of line hashes in the shared folder, by level; every hash is in one run only.

    ``known`` holds what later batches brought of hashes that a run had already.
    """

    def __init__(self, merge_at: int = 4):
        self.merge_at, self.levels, self.known = merge_at, [[]], []

    def all(self) -> DataFrame | None:
        """The rows (key, documents, last) of all runs."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionByName, runs) if runs else None

    def add(self, lines: DataFrame) -> None:
        """Store the batch's own run, of hashes that no run holds; ``lines`` has a row (key, doc_id) for each document and distinct line."""
        own, held = lines.groupBy("key").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last")), self.all()
        if held is None:
            return self.put(store(own.sortWithinPartitions("key"), "line_runs"))
        marked = own.join(held.select("key", F.lit(True).alias("held")).hint("merge"), "key", "left")
        batch = store(marked.withColumn("held", F.col("held").isNotNull()), "line_runs")
        self.known.append(batch.where("held").drop("held"))
        self.put(batch.where("not held").drop("held"))

    def put(self, run: DataFrame, level: int = 0) -> None:
        """Take in a stored run; a level that is full becomes one run of the next."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.merge_at:
            full, self.levels[level] = self.levels[level], []
            self.put(store(reduce(DataFrame.unionByName, full).repartition("key").sortWithinPartitions("key"), "line_runs"), level + 1)

    def shared(self, least: int = MIN_DOCUMENTS) -> DataFrame:
        """Hashes that at least ``least`` documents hold, with the largest id among them."""
        found = self.all()
        if self.known:
            later = reduce(DataFrame.unionByName, self.known).groupBy("key").agg(F.sum("documents").alias("more"), F.max("last").alias("later"))
            found = found.join(later, "key", "left").select(
                "key", (F.col("documents") + F.coalesce("more", F.lit(0))).alias("documents"), F.greatest("last", "later").alias("last"))
        return found.where(F.col("documents") >= least)


def line_keys(docs: DataFrame, text: str, key: str, batches: int) -> DataFrame:
    """One row (batch, key, doc_id) for every document and distinct line that counts, also if rows of a document repeat."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [sorted({k for line in (value or b"").split(b"\n") if (k := line_key(line))})
                     for value in batch.column(text).cast(pa.binary()).to_pylist()]
            ids = pa.array([i for i, keys in enumerate(found) for _ in keys], pa.int64())
            return pa.RecordBatch.from_pydict({"key": pa.array([k for keys in found for k in keys], pa.binary()), "doc_id": batch.column(key).take(ids)})
        return step
    keys = map_slices(docs.select(key, text).where(F.col(key).isNotNull()), make, f"key binary, doc_id {docs.schema[key].dataType.simpleString()}", text)
    return keys.distinct().withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int"))


def drop_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", batches: int = 4, counts: bool = False) -> DataFrame:
    """``docs`` without the lines that at least three documents share, except in the largest id that holds them.

    Lines count as equal without outer white space and capitals A-Z; those under 20
    characters always stay.  Other columns stay as they are.  A null text stays null,
    and a row without an id keeps its lines.  ``counts`` adds ``n_lines`` (before)
    and ``n_dropped``.
    """
    lines = store(line_keys(docs, text, key, batches), "line_keys")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch))
    losing = lines.join(runs.shared(), "key").where(F.col("doc_id") != F.col("last")).groupBy("doc_id").agg(F.collect_list("key").alias("_lost_lines"))
    # the lost lines are the small side: hashing them spares sorting the texts
    joined = docs.join(losing.withColumnRenamed("doc_id", "_lost_from").hint("shuffle_hash"), F.col(key) == F.col("_lost_from"), "left").drop("_lost_from")

    def make():
        def cut(value: bytes | None, lost: list[bytes] | None) -> tuple[bytes | None, int, int]:
            if not lost:
                return value, 1 + (value or b"").count(b"\n"), 0
            lines, gone = value.split(b"\n"), set(lost)
            kept = [line for line in lines if line_key(line) not in gone]
            return b"\n".join(kept), len(lines), len(lines) - len(kept)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column(text)
            done = [cut(v, lost) for v, lost in zip(texts.cast(pa.binary()).to_pylist(), batch.column("_lost_lines").to_pylist())]
            new = {text: pa.array([x for x, _, _ in done], pa.binary()).cast(texts.type)}
            if counts:
                new |= {"n_lines": pa.array([n for _, n, _ in done], pa.int64()), "n_dropped": pa.array([n for _, _, n in done], pa.int64())}
            return pa.RecordBatch.from_pydict({c: new.get(c, batch.column(c) if c in batch.schema.names else None) for c in schema.names})
        return step
    extra = [StructField(c, LongType()) for c in ("n_lines", "n_dropped")] if counts else []
    schema = StructType([*(f for f in docs.schema if f.name not in {e.name for e in extra}), *extra])
    return map_slices(joined, make, schema, text)


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines that every document had and lost, and the digest of what it keeps; a null text is one empty line."""
    docs = drop_shared_lines(read(spark, base, "documents").select("doc_id", "text"), counts=True)
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
