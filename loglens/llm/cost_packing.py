"""Packing documents into sequences whose attention costs are alike and that have no padding.

The cost of a piece of n tokens is estimated as n plus n squared over ``LINEAR``: the
layers' work on each token, and attention between all tokens of a document.  The longest
documents go first, each into the cheapest sequence with room for it.  A document that
no sequence can take whole is cut, and fills the cheapest sequences that have room.

The number of sequences follows from the tokens: full ones, and for the rest one of each
power of two that adds up to it, which needs no padding either.  Every slice of the
table is packed where it is read, so texts are neither shuffled nor tokenized twice.
"""

from __future__ import annotations

import heapq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from loglens.llm import token_files
from loglens.llm.tables import map_slices, read

CAPACITY = 4096

#: Tokens of a document at which attention costs as much as all other work.
LINEAR = 8192

PLACED = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def cost(tokens: int) -> float:
    """Work on a piece of so many tokens, in units of one token without attention."""
    return tokens + tokens * tokens / LINEAR


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes of sequences that hold ``tokens`` without padding: full ones and different powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def place(lengths: list[int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill all sequences of ``sequence_sizes`` exactly.

    Documents longer than a sequence first give up whole sequences from their start.
    """
    sizes, pieces, queue = sequence_sizes(sum(lengths), capacity), [], []
    whole = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, whole, 0))
            whole += 1
        if n % capacity:
            queue.append((-(n % capacity), doc))
    spent = [0.0] * len(sizes)
    used = [0] * len(sizes)
    open_now = [(0.0, s) for s in range(whole, len(sizes))]
    waiting: dict[int, list[int]] = {}  # sequences by room, until documents are small enough
    heapq.heapify(open_now)

    def put(doc: int, start: int, length: int, sequence: int) -> None:
        pieces.append((doc, start, length, sequence, used[sequence]))
        used[sequence] += length
        spent[sequence] += cost(length)

    left, last = [], capacity
    for size, doc in sorted(queue):
        size, start = -size, lengths[doc] + size
        for room in range(last, size - 1, -1):
            for s in waiting.pop(room, ()):
                heapq.heappush(open_now, (spent[s], s))
        last = size
        while open_now:
            s = heapq.heappop(open_now)[1]
            room = sizes[s] - used[s]
            if room >= size:
                put(doc, start, size, s)
                if room > size:
                    waiting.setdefault(room - size, []).append(s) if room - size < size else heapq.heappush(open_now, (spent[s], s))
                break
            waiting.setdefault(room, []).append(s)
        else:
            left.append((doc, start, size))
    roomy = [(spent[s], s) for s in range(whole, len(sizes)) if used[s] < sizes[s]]
    heapq.heapify(roomy)
    for doc, start, size in left:
        while size:
            s = heapq.heappop(roomy)[1]
            part = min(size, sizes[s] - used[s])
            put(doc, start, part, s)
            start, size = start + part, size - part
            if used[s] < sizes[s]:
                heapq.heappush(roomy, (spent[s], s))
    return pieces


def pack(docs: DataFrame, text: str = "text", key: str = "doc_id", capacity: int = CAPACITY, end_id: int = 2,
         tokenizer: str | None = None) -> DataFrame:
    """One row for every piece of every document: its place there, its checksum and its place in a sequence.

    Every document ends with ``end_id``; a null or empty text holds nothing else.  Rows
    count one by one, also if they repeat or have no id.  Other columns do not matter.
    """
    def make():
        words, number = token_files.load(tokenizer), [TaskContext.get().partitionId() << 32]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, ids = words.encode(batch.column(text))
            raw = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4").tobytes()
            lengths = lengths + 1
            doc, start, length, sequence, offset = np.array(place(lengths.tolist(), capacity), np.int64).T
            first = 4 * ((np.cumsum(lengths) - lengths)[doc] + start)
            placed = pa.RecordBatch.from_pydict({
                key: batch.column(key).take(pa.array(doc)), "start": start, "length": length,
                "ids_crc32": pa.array([crc32(raw[a:b]) for a, b in zip(first.tolist(), (first + 4 * length).tolist())], pa.int64()),
                "doc_tokens": lengths[doc], "sequence_id": number[0] + sequence, "offset": offset})
            number[0] += int(sequence.max()) + 1
            return placed
        return step
    return map_slices(docs.select(key, text), make, f"{key} {docs.schema[key].dataType.simpleString()}, {PLACED}", text)


def balanced_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents as pieces in sequences of 4096 tokens with balanced attention costs."""
    return pack(read(spark, base, "documents"))
