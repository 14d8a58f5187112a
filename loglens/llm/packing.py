"""Packing documents into training sequences of a fixed number of tokens.

Pieces are packed in many partitions at once, each by best-fit decreasing.  A
lower bound from dual feasible functions certifies the number of sequences of a
partition.  What a partition could not prove to be tight goes back into a pool:
partitions exchange those documents and pack them again.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm import bpe
from loglens.llm.tables import map_slices, read, store

CAPACITY = 2048

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of all documents: one each, or several full ones behind a shorter first piece.

    Every document ends with ``end_id``; a null text holds nothing else.
    """
    def make():
        encoder = bpe.load(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, ids = encoder.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            ids, lengths = np.insert(ids, ends, end_id).astype("<u4"), lengths + 1
            counts = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            stop = lengths[doc] - (counts[doc] - 1 - piece) * capacity
            start = np.maximum(stop - capacity, 0)
            raw, first = ids.tobytes(), (np.cumsum(lengths) - lengths)[doc]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start), "length": pa.array(stop - start),
                "ids_crc32": pa.array([crc32(raw[a:b]) for a, b in zip((4 * (first + start)).tolist(), (4 * (first + stop)).tolist())], pa.int64()),
            })
        return step
    return map_slices(docs.select("doc_id", "text"), make, PIECE)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length: longest first, into the fullest sequence with room."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: dict[int, list[int]] = {}
    rooms, n = 0, 0  # bit r of rooms: some sequence has exactly r tokens left
    for i, size in zip((order := np.argsort(-lengths, kind="stable")).tolist(), lengths[order].tolist()):
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, n = capacity, n, n + 1
        sequence[i], offset[i] = number, capacity - room
        if left := room - size:
            by_room.setdefault(left, []).append(number)
            rooms |= 1 << left
    return sequence, offset


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing can go below.

    For each t up to half the capacity: pieces longer than capacity - t count as
    full, those shorter than t as nothing, the others as they are.  Such weights
    never exceed the capacity in one sequence.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    tokens = count * np.arange(capacity + 1)
    longer, below = np.cumsum(count[::-1])[::-1], np.cumsum(tokens)  # count of >= s, tokens of <= s
    t = np.arange(1, capacity // 2 + 1)
    weights = longer[capacity - t + 1] * capacity + below[capacity - t] - below[t - 1]
    return int(-(-max(weights.max(initial=0), below[-1]) // capacity))


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_partition: int = 50_000, rounds: int = 6) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens in the column ``length``.

    ``pieces`` has to be cheap to read again, such as a stored table.  Partitions
    hold about ``per_partition`` pieces.  After each round, sequences with room leave
    the partitions whose number is not certified, and the emptiest sequence leaves
    every partition; their documents are dealt out anew.  It ends after ``rounds``
    or when an exchange saves no sequence, whose result is then dropped.  Columns of ``pieces``
    named ``sequence_id`` or ``offset`` are replaced, all others kept.
    """
    def pack_partition(part: pa.Table) -> pa.Table:
        lengths = part["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        filled = np.bincount(sequence, lengths).astype(np.int64)
        room = filled < capacity
        if len(filled) <= least_sequences(lengths, capacity):
            room &= np.arange(len(filled)) == filled.argmin()
        return (part.append_column("_number", pa.array(sequence)).append_column("offset", pa.array(offset))
                .append_column("_leaves", pa.array(room[sequence])))

    pieces = pieces.drop("sequence_id", "offset")
    kept, columns = pieces.columns, [*pieces.columns, "sequence_id", "offset"]
    full = F.col("length") == capacity
    done = pieces.where(full).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    pool, used = pieces.where(~full), None
    for turn in range(rounds):
        count = pool.count()
        if not count:
            break
        parts = -(-count // per_partition)
        deal = F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(parts))
        dealt = pool.select(*kept, deal.alias("_part"))
        schema = StructType([*dealt.schema]).add("_number", "long").add("offset", "long").add("_leaves", "boolean")
        packed = dealt.groupBy("_part").applyInArrow(pack_partition, schema)
        # turn, partition and number make the id
        number = (F.lit(turn) * F.lit(1 << 56) + F.col("_part") * F.lit(1 << 24) + F.col("_number")).cast("long")
        packed = store(packed.withColumn("sequence_id", number).select(*columns, "_leaves"), "packing")
        starts = packed.where("offset = 0")
        now, leaving = starts.agg(F.count("*"), F.count_if("_leaves")).first()
        if used is not None and now >= used:
            return done.unionByName(pool.select(*columns))
        done = done.unionByName(packed.where("not _leaves").select(*columns))
        pool, used = packed.where("_leaves"), leaving
        if leaving < 2:
            break
    return done.unionByName(pool.select(*columns)) if used is not None else done


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Tokenize all documents and pack their pieces into as few sequences of 2048 tokens as found."""
    return pack(store(cut_documents(read(spark, base, "documents")), "pieces"))
