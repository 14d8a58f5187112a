"""How document filters overlap: what each removes in every order in which they can run.

Four filters look at one text.  The fifth drops texts that an earlier document has
already, and these are found with radix tries.  Each task puts its texts into a
compressed trie, whose ends hold the smallest id, so copies within a task are known at
once.  Only the first holder of a text travels on: ranges of texts, cut at prefixes that
get longer where many texts begin alike, go to one trie each.  Every document ends up as
a mask of the filters that it fails, and all orders follow from the counts of masks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.tables import map_slices, read, store
from loglens.llm.text_arrays import Texts

CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|"))

#: Bytes of text in one range, and in a task's trie before it starts anew.
RANGE_BYTES = 32 << 20
#: Code points of the shortest prefix; each further one is twice as long.
PREFIX = 16


def short(t: Texts) -> np.ndarray:
    """Under 100 words."""
    return t.n_words() < 100


def monotonous(t: Texts) -> np.ndarray:
    """Under 80 different words in every 100."""
    size = len(t.word_numbers[1]) + 1
    distinct = np.bincount(pd.unique(t.words[2] * size + t.word_numbers[0]) // size, minlength=t.n)
    return 100 * distinct < 80 * t.n_words()


def capital(t: Texts) -> np.ndarray:
    """More than a tenth of all characters are capitals A-Z."""
    return 100 * t.per_text(CAPITALS[t.raw]) > 10 * t.per_text(t.first_bytes)


def symbolic(t: Texts) -> np.ndarray:
    """Holds a symbol of listings and markup."""
    return t.per_text(SYMBOLS[t.raw]) > 0


#: Filters on one text by letter; texts that an earlier document has are filter ``COPY``.
FILTERS: dict[str, Callable[[Texts], np.ndarray]] = {"A": short, "B": monotonous, "C": capital, "D": symbolic}
COPY = "E"


class Trie:
    """A compressed trie of whole texts; a node is its edges by first byte, and the smallest id of the text that ends there."""

    def __init__(self):
        self.root, self.size = [{}, None], 0

    def insert(self, text: bytes, key: int) -> list:
        """The node where ``text`` ends, now with ``key`` if that is smaller."""
        node, at, end = self.root, 0, len(text)
        while at < end:
            edge = node[0].get(text[at])
            if edge is None:
                leaf = [{}, None]
                node[0][text[at]] = (text[at:], leaf)
                self.size += end - at
                node = leaf
                break
            label, child = edge
            if not text.startswith(label, at):
                same = common_prefix(label, text[at:at + len(label)])
                child = [{label[same]: (label[same:], child)}, None]
                node[0][text[at]] = (label[:same], child)
                label = label[:same]
            node, at = child, at + len(label)
        if node[1] is None or key < node[1]:
            node[1] = key
        return node


def common_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common beginning."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def judge(docs: DataFrame, text: str, key: str, part: str) -> DataFrame:
    """Rows (id, part, mask, text, size, starts): filters that each document fails by itself, as bits.

    The text is null where the task has met it under a smaller id; then the bit for
    copies is set.  ``starts`` are hashes of its prefixes, each twice as long as the last.
    """
    def make():
        trie = [Trie()]

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            t = Texts(batch.column("text"))
            mask = sum(fails(t).astype(np.int32) << bit for bit, fails in enumerate(FILTERS.values()))
            if trie[0].size > RANGE_BYTES:
                trie[0] = Trie()
            raw, cuts, ids = t.raw.tobytes(), t.offsets.tolist(), batch.column("id").to_pylist()
            texts = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
            ends = [None if i is None else trie[0].insert(x, i) for x, i in zip(texts, ids)]
            copy = np.array([end is not None and end[1] < i for end, i in zip(ends, ids)], bool)
            moves = [end is not None and not again for end, again in zip(ends, copy.tolist())]
            starts = [[xxhash.xxh3_64_intdigest(x[:PREFIX << k]) >> 1 for k in range(1 + max(0, (len(x) - 1) // PREFIX).bit_length())] if go else None
                      for x, go in zip(texts, moves)]
            return pa.RecordBatch.from_pydict({
                "id": batch.column("id"), "part": batch.column("part"), "mask": pa.array(mask | copy.astype(np.int32) << len(FILTERS), pa.int32()),
                "text": pa.array([x if go else None for x, go in zip(texts, moves)], pa.binary()),
                "size": pa.array(np.diff(t.offsets), pa.int64()), "starts": pa.array(starts, pa.list_(pa.int64()))})
        return step
    named = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col(text).alias("text"))
    return map_slices(named, make, "id long, part string, mask int, text binary, size long, starts array<long>")


def by_ranges(texts: DataFrame) -> DataFrame:
    """``texts`` with equal texts in one partition, each a range of texts of about ``RANGE_BYTES``.

    A text's range is named by the shortest of its prefixes under which few enough
    bytes lie.  At most ``4 * ranges`` prefixes of one length are too full, which
    bounds what is broadcast.
    """
    total = texts.agg(F.sum("size")).first()[0] or 0
    ranges = max(1 + total // RANGE_BYTES, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    whole = F.element_at("starts", -1)
    full = store(texts.select("size", whole.alias("whole"), F.posexplode("starts").alias("level", "start")).groupBy("level", "start")
                 .agg(F.sum("size").alias("size"), (F.min("whole") != F.max("whole")).alias("several"))
                 .where(F.col("several") & (F.col("size") * 4 * ranges > total)).select("level", "start"), "full_prefixes")
    deepest = full.agg(F.max("level")).first()[0]
    prefix = F.substring("text", 1, PREFIX)
    for level in range(0 if deepest is None else deepest + 1):
        here = full.where(F.col("level") == level).select(F.col("start").alias(f"full_{level}"))
        texts = texts.join(F.broadcast(here), F.get("starts", F.lit(level)) == F.col(f"full_{level}"), "left")
        prefix = F.when(F.col(f"full_{level}").isNull(), prefix).otherwise(F.substring("text", 1, PREFIX << level + 1))
    return texts.select("id", "part", "mask", "text", prefix.alias("prefix")).repartitionByRange(ranges, "prefix").drop("prefix")


def mark_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put all texts of a range into one trie, then set the bit for copies where an end holds a smaller id."""
    trie, seen = Trie(), []
    for batch in batches:
        ids = batch.column("id").to_pylist()
        seen.append((batch.select(["id", "part", "mask"]), ids, [trie.insert(x, i) for x, i in zip(batch.column("text").to_pylist(), ids)]))
    for rows, ids, ends in seen:
        copy = np.array([end[1] < i for end, i in zip(ends, ids)], np.int32)
        mask = rows.column("mask").to_numpy() | copy << len(FILTERS)
        yield rows.set_column(2, "mask", pa.array(mask, pa.int32()))


def failures(docs: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """Rows (id, part, mask): the filters that every document fails, as bits in the order of their letters.

    A null text counts as empty and a null part as the empty string.  A row without an
    id is no copy and makes none; rows that repeat an id are no copies of each other.
    """
    judged = store(judge(docs, text, key, part), "judged_documents")
    first = by_ranges(judged.where("text is not null")).mapInArrow(mark_copies, "id long, part string, mask int")
    return judged.where("text is null").select("id", "part", "mask").unionByName(first)


def order_effects(counts: pd.DataFrame) -> pd.DataFrame:
    """One row for each order of the filters and step in it, from the counts (part, mask, good, toxic, documents) of one part."""
    letters, mask, n = [*FILTERS, COPY], counts["mask"].to_numpy(), counts["documents"].to_numpy()
    good, toxic = n * counts["good"].to_numpy(), n * counts["toxic"].to_numpy()
    rows = []
    for order in permutations(range(len(letters))):
        before = 0
        for step, bit in enumerate(order, 1):
            fails, gone = mask >> bit & 1 == 1, mask & before != 0
            now, before = fails & ~gone, before | 1 << bit
            rows.append(("".join(letters[b] for b in order), step, letters[bit], n[mask & before == 0].sum(), n[now].sum(), n[fails & gone].sum(),
                         n[mask == 1 << bit].sum(), good[now].sum(), toxic[now].sum()))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "letter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = out.groupby("letter")["removed"].transform("sum")
    return out.drop(columns="letter").assign(part=counts["part"].iloc[0])


def audit(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", part: str = "lang") -> DataFrame:
    """What every filter removes, by part, order of the filters and step.

    ``kept`` documents are left after the step, ``removed`` ones go in it, ``redundant``
    ones fail its filter but were gone already, ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are removed documents with the label quality or
    toxic 1, in any of their rows of ``labels`` (columns doc_id, quality, toxic).
    ``shapley`` is what the filter removes over all orders together.  An empty table gives no rows.
    """
    known = (labels.groupBy(F.col("doc_id").cast("long").alias("id"))
             .agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic")))
    counts = (failures(docs, text, key, part).join(known, "id", "left")
              .groupBy("part", "mask", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")).agg(F.count("*").alias("documents")))
    columns = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"
    return counts.groupBy("part").applyInPandas(order_effects, columns)


def document_filters(spark: SparkSession, base: str) -> DataFrame:
    """The audit of the five filters on all documents, by language."""
    return audit(read(spark, base, "documents"), read(spark, base, "labels"))
