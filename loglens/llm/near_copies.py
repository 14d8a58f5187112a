"""Near copies of documents by ordered minimum hashing and banded alignment.

Texts with equal words are one text from the start.  Every other text gets a number
of keys.  A key names the two smallest of its five-word runs under one hash function,
in the order in which they stand in the text; runs that repeat are told apart by
their occurrence.  Texts that share a key are compared with the first text that has it, and
an alignment of their words within a band decides.  Linked texts form classes.  Texts
of different classes that share a key are then compared with each other, unless counts of
their words already tell that too many differ.  The two texts of each pair of classes whose
counts are nearest go first, as one link joins whole classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.tables import map_slices, read, store
from loglens.llm.text_arrays import Texts

WORDS_PER_RUN = 5
SIMILARITY = 0.8
#: Of pairs of 100 words with a fifth of them replaced, so many keys find 99 %.
KEYS = 170
#: Bins in which the words of a text are counted, and texts of one key that are compared at once.
BINS = 256
BLOCK = 2000
#: Finer bins, where only odd and even counts are told apart.
FINE_BINS = 4096
#: Words above which a text is first compared by shared pairs of words, and by up to ``FEW_EDITS`` edits.
LONG_TEXT = 1500
FEW_EDITS = 40
LAST = np.uint64(2**64 - 1)
#: Low bits of a hash that hold the place of its run.
ROW_BITS = np.uint64(30)
ROW = np.uint64(2**30 - 1)
RUNS_AT_ONCE = 1 << 15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose bits all depend on each other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ordered_keys(t: Texts, n_keys: int = KEYS) -> np.ndarray:
    """Keys of every text, a row each; texts without words get zeros."""
    number, distinct = t.word_numbers
    counts = t.n_words()
    keys = np.zeros((t.n, n_keys), np.int64)
    full = np.flatnonzero(counts)
    if not len(full):
        return keys
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[number]
    text = t.words[2]
    run = np.zeros(len(word), np.uint64)
    ends = np.cumsum(counts)[text]
    for k in range(WORDS_PER_RUN):  # a run is cut off where its text ends
        at = np.arange(k, len(word) + k)
        run = mixed(run + np.where(at < ends, word[np.minimum(at, len(word) - 1)], np.uint64(k)))
    whole = np.maximum(counts - WORDS_PER_RUN + 1, 1)[text]
    place = np.arange(len(word)) - (np.cumsum(counts) - counts)[text]
    text, run, place = text[place < whole], run[place < whole], place[place < whole]
    # occurrences of equal runs in a text count from 0
    order = np.lexsort((run, text))
    fresh = np.r_[True, (run[order][1:] != run[order][:-1]) | (text[order][1:] != text[order][:-1])]
    first = np.maximum.accumulate(np.where(fresh, np.arange(len(run)), 0))
    run[order] += np.uint64(0x9E3779B97F4A7C15) * (np.arange(len(run)) - first).astype(np.uint64)
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    ends = np.r_[starts[1:], len(run)]
    factors = mixed(np.arange(1, n_keys + 1, dtype=np.uint64)) | np.uint64(1)
    done = 0
    while done < len(starts):  # a few texts at a time, so that their runs stay in the processor's cache
        upto = max(done + 1, int(np.searchsorted(ends, starts[done] + RUNS_AT_ONCE, "right")))
        own, offset = run[starts[done]:ends[upto - 1]], starts[done:upto] - starts[done]
        high, rows, value = own << ROW_BITS, np.arange(len(own), dtype=np.uint64), np.empty_like(own)
        least = np.empty((2, n_keys, upto - done), np.uint64)
        for k, factor in enumerate(factors):
            np.multiply(high, factor, out=value)
            value |= rows
            np.minimum.reduceat(value, offset, out=least[0, k])
            value[least[0, k] & ROW] = LAST
            np.minimum.reduceat(value, offset, out=least[1, k])
        a, b = (least & ROW).astype(np.int64)
        b = np.where(ends[done:upto] - starts[done:upto] == 1, a, b)
        keys[text[starts[done:upto]]] = mixed(mixed(own[np.minimum(a, b)] + factors[:, None]) ^ own[np.maximum(a, b)]).view(np.int64).T
        done = upto
    return keys


def word_counts(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Words of every text by bins of their hash, and which of many finer bins hold an odd number of them; a row each.

    Counts end at 255.  In the finer bins, occurrences of a word in a text are told apart.
    """
    number, distinct = t.word_numbers
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))
    cell, times = np.unique(t.words[2] * len(distinct) + number, return_counts=True)
    text, word = (np.repeat(x, times) for x in np.divmod(cell, max(1, len(distinct))))
    nth = np.arange(len(word)) - np.repeat(np.cumsum(times) - times, times)
    bins, fine = hashes[word].astype(np.int64) % BINS, (mixed(hashes[word] + nth.astype(np.uint64)) % np.uint64(FINE_BINS)).astype(np.int64)
    counts, odd = np.empty((t.n, BINS), np.uint8), np.empty((t.n, FINE_BINS // 8), np.uint8)
    for start in range(0, t.n, BINS):  # a few texts at a time, as most fine bins are empty
        rows = min(BINS, t.n - start)
        own = slice(*np.searchsorted(text, (start, start + rows)))
        held = lambda kind, size: np.bincount((text[own] - start) * size + kind[own], minlength=rows * size).reshape(rows, size)
        counts[start:start + rows] = np.minimum(held(bins, BINS), 255)
        odd[start:start + rows] = np.packbits(held(fine, FINE_BINS) % 2 == 1, axis=1)
    return counts, odd


def similar(a: list, b: list, least: float = SIMILARITY) -> bool:
    """Whether the edits that turn ``a`` into ``b`` are at most ``1 - least`` of the longer one."""
    limit = int((1 - least) * max(len(a), len(b)) + 1e-9)
    if abs(len(a) - len(b)) > limit:
        return False
    codes, distinct = pd.factorize(np.array([*a, *b], object))
    x, y = sorted((codes[:len(a)], codes[len(a):]), key=len)
    common = np.minimum(np.bincount(x, minlength=len(distinct)), np.bincount(y, minlength=len(distinct))).sum()
    if len(y) - common > limit:
        return False
    if len(y) > LONG_TEXT and (anchored_edits(x, y, limit) <= limit or aligned(x, y, min(limit, FEW_EDITS))):
        return True
    return aligned_by_bits(x, y, limit)


def anchored_edits(x: np.ndarray, y: np.ndarray, limit: int) -> int:
    """A number of edits that surely turns ``x`` into ``y``.

    Word pairs that each text has once, within ``limit`` places of each other, hold
    the texts together; whatever lies between them is replaced.
    """
    size = max(x.max(initial=0), y.max(initial=0)) + 1
    once = []
    for words in (x, y):
        pairs, first, count = np.unique(words[:-1] * size + words[1:], return_index=True, return_counts=True)
        once.append((pairs[count == 1], first[count == 1]))
    _, i, j = np.intersect1d(once[0][0], once[1][0], assume_unique=True, return_indices=True)
    i, j = once[0][1][i], once[1][1][j]
    order = np.argsort(i)
    order = order[np.abs(i[order] - j[order]) <= limit]
    i, j = i[order], j[order]
    kept = (j == np.maximum.accumulate(j)) & (j == np.minimum.accumulate(j[::-1])[::-1])
    if not kept.any():
        return len(y)
    i, j = np.unique(np.concatenate([np.c_[i, j][kept], np.c_[i, j][kept] + 1]), axis=0).T
    rising = np.r_[True, (np.diff(i) > 0) & (np.diff(j) > 0)]
    i, j = np.r_[-1, i[rising], len(x)], np.r_[-1, j[rising], len(y)]
    if (np.diff(j) < 1).any():
        return len(y)
    return int(np.maximum(np.diff(i), np.diff(j)).sum() - len(i) + 1)


def aligned(x: np.ndarray, y: np.ndarray, limit: int) -> bool:
    """Whether at most ``limit`` edits turn ``x`` into ``y``, by the furthest points that each number of edits reaches."""
    stops: dict[int, list[int]] = {}

    def slide(diagonal: int, at: int) -> int:
        if diagonal not in stops:
            low, high = max(0, -diagonal), min(len(x), len(y) - diagonal)
            stops[diagonal] = [*(low + np.flatnonzero(x[low:high] != y[low + diagonal:high + diagonal])).tolist(), high]
        own = stops[diagonal]
        return own[min(bisect_left(own, at), len(own) - 1)]
    goal, reached = len(y) - len(x), {0: slide(0, 0)}
    for edits in range(limit + 1):
        if reached.get(goal, -1) >= len(x):
            return True
        further = {}
        # a diagonal too far from the end can't come back in time
        spare = limit - edits - 1
        for d in range(max(-edits - 1, goal - spare, -len(x)), min(edits + 1, goal + spare, len(y)) + 1):
            at = max(reached.get(d, -2) + 1, reached.get(d - 1, -2), reached.get(d + 1, -2) + 1)
            if at >= max(0, -d):
                further[d] = slide(d, min(at, len(x), len(y) - d))
        reached = further
    return False


def aligned_by_bits(x: np.ndarray, y: np.ndarray, limit: int) -> bool:
    """As ``aligned``, one word of ``y`` at a time for all places of ``x``.

    Costs of neighbouring cells differ by at most one, so two whole numbers hold a
    column: a bit for every step up, and one for every step down.  Only words at most
    ``limit`` places apart count as equal, as no better path leaves that band.
    """
    if not len(x):
        return len(y) <= limit
    places: dict[int, int] = {}
    for i, word in enumerate(x.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, end, band = (1 << len(x)) - 1, 1 << len(x) - 1, (1 << 2 * limit + 1) - 1
    up, down, cost = every, 0, len(x)
    for j, word in enumerate(y.tolist()):
        same = places.get(word, 0) & (band << j - limit if j > limit else band >> limit - j)
        vertical = same | down
        level = (((same & up) + up) ^ up) | same
        right, left = down | ~(level | up) & every, up & level
        cost += (right & end > 0) - (left & end > 0)
        if cost - (len(y) - j - 1) > limit:  # each further word saves one at most
            return False
        right, left = right << 1 | 1, left << 1
        up, down = (left | ~(vertical | right)) & every, right & vertical
    return cost <= limit


def components(links: DataFrame) -> DataFrame:
    """Classes of linked ids: rows (id, class) for every id in ``links`` (columns a and b).

    Each round maps every id to a neighbour, or itself, that a fresh hash puts first, and
    links what remains.  That shrinks any graph by a constant share a round, chains
    and stars alike.  The class is its smallest id.
    """
    edges, labels, turn = store(links.select("a", "b").where("a != b").distinct(), "links"), None, 0
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("id"))
        nearest = both.groupBy("a").agg(F.min(rank("b")).alias("best"))
        onto = store(nearest.select(F.col("a").alias("id"), F.least("best", rank("a"))["id"].alias("class")), "classes")
        labels = onto if labels is None else store(
            labels.join(onto.select(F.col("id").alias("class"), F.col("class").alias("next")), "class", "left")
            .select("id", F.coalesce("next", "class").alias("class")), "classes")
        ends = edges.join(onto.select(F.col("id").alias("a"), F.col("class").alias("x")), "a").join(onto.select(F.col("id").alias("b"), F.col("class").alias("y")), "b")
        edges = store(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
        turn += 1
    if labels is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("class")).limit(0)
    return labels.join(labels.groupBy("class").agg(F.min("id").alias("smallest")), "class").select("id", F.col("smallest").alias("class"))


def sketch(docs: DataFrame, text: str, key: str) -> DataFrame:
    """Rows (id, words, n_words, counts, odd, keys): a digest of the words of each text, their counts by bins, and its keys; without words it has none."""
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            t = Texts(batch.column(text))
            starts, ends, owner = t.words
            n_words, keys = t.n_words(), ordered_keys(t)
            counts, odd = ([row.tobytes() for row in rows] for rows in word_counts(t))
            spaced = np.where(t.inside, t.raw, 32).astype(np.uint8).tobytes()
            cuts = t.offsets.tolist()
            digests = [xxhash.xxh3_128_digest(b" ".join(spaced[a:b].split())) for a, b in zip(cuts, cuts[1:])]
            offsets = np.r_[0, np.cumsum(np.where(n_words, KEYS, 0))]
            return pa.RecordBatch.from_pydict({
                "id": batch.column(key), "words": pa.array(digests, pa.binary()), "n_words": pa.array(n_words, pa.int32()),
                "counts": pa.array(counts, pa.binary()), "odd": pa.array(odd, pa.binary()),
                "keys": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys[n_words > 0].ravel()))})
        return step
    return map_slices(docs.select(F.col(key).cast("long").alias(key), text).where(F.col(key).isNotNull()), make, "id long, words binary, n_words int, counts binary, odd binary, keys array<long>", text)


def confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts align; ``texts`` has the columns id and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [similar(x.as_py().split(), y.as_py().split()) for x, y in zip(batch.column("x").cast(pa.binary()), batch.column("y").cast(pa.binary()))]
            yield batch.filter(pa.array(good, pa.bool_())).select(["a", "b"])
    with_texts = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("x")), "a")
                  .join(texts.select(F.col("id").alias("b"), F.col("text").alias("y")), "b"))
    return with_texts.select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


PAIR = "a long, b long, apart long, x long, y long"


def possible_pairs(group: pa.Table, nearest: bool) -> pa.Table:
    """Pairs (a, b) of texts in two blocks, of the classes x and y, whose counts of words allow that they are similar.

    ``apart`` is the difference of their counts; ``nearest`` keeps the nearest pair of each two classes only.
    """
    ids, kind, size, block = (group.column(c).to_numpy() for c in ("id", "class", "n_words", "block"))
    counts = np.frombuffer(b"".join(group.column("counts").to_pylist()), np.uint8).reshape(-1, BINS)
    odd = np.frombuffer(b"".join(group.column("odd").to_pylist()), np.uint64).reshape(len(ids), -1)
    order = np.argsort(size, kind="stable")
    ids, kind, size, block, counts, odd = (x[order] for x in (ids, kind, size, block, counts, odd))
    across, found = block.min() != block.max(), [np.empty((0, 5), np.int64)]
    stops = np.searchsorted(size * SIMILARITY, size + 1e-6, "right")
    for i, stop in enumerate(stops.tolist()):
        other = i + 1 + np.flatnonzero((kind[i + 1:stop] != kind[i]) & (not across or block[i + 1:stop] != block[i]))
        if len(other):  # each fine bin with an odd count in one text only holds a word that the other lacks
            other = other[np.bitwise_count(odd[other] ^ odd[i]).sum(1, dtype=np.int64) + size[other] - size[i] <= 2 * (1 - SIMILARITY) * size[other] + 1e-6]
        if len(other):
            apart = (np.maximum(counts[other], counts[i]) - np.minimum(counts[other], counts[i])).sum(1, dtype=np.int64)
            possible = apart + size[other] - size[i] <= 2 * (1 - SIMILARITY) * size[other] + 1e-6
            other, apart = other[possible], apart[possible]
            if nearest:
                order = np.argsort(apart, kind="stable")
                order = order[np.unique(kind[other[order]], return_index=True)[1]]
                other, apart = other[order], apart[order]
            found.append(np.c_[np.minimum(ids[other], ids[i]), np.maximum(ids[other], ids[i]), apart,
                               np.minimum(kind[other], kind[i]), np.maximum(kind[other], kind[i])])
    found = np.concatenate(found)
    if nearest:
        found = found[np.argsort(found[:, 2], kind="stable")]
        found = found[np.unique(found[:, 3:], axis=0, return_index=True)[1]]
    return pa.table(dict(zip(("a", "b", "apart", "x", "y"), map(pa.array, found.T))))


def remaining_pairs(shared: DataFrame, sketches: DataFrame, linked: DataFrame, nearest: bool) -> DataFrame:
    """Pairs (a, b) of texts that share a key, are in different classes so far and may be similar.

    The texts of a key are dealt into blocks, and each two blocks are compared in a task of their own.
    ``nearest`` gives one pair for each two classes.
    """
    named = shared.select("key", "id", "n_words").join(linked, "id", "left").withColumn("class", F.coalesce("class", "id"))
    hashes = [F.bit_xor(F.xxhash64("id", F.lit(n))).alias(f"set_{n}") for n in (0, 1)]
    mixed_keys = (named.groupBy("key").agg(F.count("*").alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"), *hashes).where("low < high")
                  .groupBy("texts", "low", "high", "set_0", "set_1").agg(F.min("key").alias("key")))  # keys of the same texts give the same pairs
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    dealt = (named.join(mixed_keys.select("key", blocks.alias("blocks")), "key").withColumn("block", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
             .join(sketches.select("id", "counts", "odd"), "id").withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))))
    pairs = (dealt.select("key", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "class", "n_words", "block", "counts", "odd")
            .groupBy("key", "x", "y").applyInArrow(lambda group: possible_pairs(group, nearest), PAIR))
    if nearest:
        return pairs.groupBy("x", "y").agg(F.min_by(F.struct("a", "b"), F.struct("apart", "a", "b")).alias("pair")).select("pair.*")
    return pairs.select("a", "b").distinct()


def classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Rows (id, class) of all documents that belong to a class of two or more; the class is its smallest id.

    Two texts are linked if at most a fifth of their words have to be edited to turn
    one into the other.  Texts without words, null ones too, are copies of each other.  A row
    without an id has no class; rows that repeat an id count as one document.
    """
    def aligned_pairs(pairs: DataFrame) -> DataFrame:
        named = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        texts = store(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).join(named.hint("shuffle_hash"), "id").dropDuplicates(["id"]), "texts")
        return store(confirm(pairs, texts), "links")
    sketches = store(sketch(docs, text, key), "sketches")
    # copies of a text are represented by its smallest id from here on
    originals = store(sketches.groupBy("words").agg(F.min("id").alias("original"), F.count("*").alias("copies")), "originals")
    keys = (sketches.join(originals.select(F.col("original").alias("id")), "id").dropDuplicates(["id"]).select("id", "n_words", F.posexplode("keys").alias("n", "key"))
            .select("id", "n_words", F.xxhash64("n", "key").alias("key")))
    same = Window.partitionBy("key")
    shared = store(keys.withColumns({"first": F.min(F.struct("id", "n_words")).over(same), "texts": F.count("*").over(same)}).where("texts > 1"), "shared_keys")
    close = F.least("n_words", "first.n_words") >= SIMILARITY * F.greatest("n_words", "first.n_words")
    holders = store(shared.where(F.col("id") != F.col("first.id")).where(close).groupBy(F.col("first.id").alias("a"), F.col("id").alias("b"))
                    .agg(F.count("*").alias("keys")), "holders")
    # most texts are settled by the holder that shares most keys with them, and only the others meet the rest
    pairs = store(holders.groupBy("b").agg(F.max_by("a", F.struct("keys", -F.col("a"))).alias("a")).select("a", "b"), "candidates")
    links = aligned_pairs(pairs)
    others = store(holders.select("a", "b").join(links.select("b"), "b", "left_anti").select("a", "b").exceptAll(pairs), "candidates")
    links, pairs = links.union(aligned_pairs(others)), pairs.union(others)
    for nearest in (True, False):
        more = store(remaining_pairs(shared, sketches, components(links), nearest).join(pairs, ["a", "b"], "left_anti"), "candidates")
        links, pairs = links.union(aligned_pairs(more)), pairs.union(more)
    linked = components(links)
    copies = sketches.select("id", "words").join(originals.where("copies > 1"), "words").select("id", "original")
    whole = copies.join(linked.withColumnRenamed("id", "original"), "original", "left").select("id", F.coalesce("class", "original").alias("class"))
    return whole.union(linked.join(copies, "id", "left_anti").select("id", "class")).distinct()


def keep_first(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each class, that with the smallest id; documents without a class stay."""
    others = classes(docs, text, key).where("id != class").select(F.col("id").alias("_copy"))
    return docs.join(others.hint("shuffle_hash"), F.col(key) == F.col("_copy"), "left_anti")


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near copies that every document belongs to; alone, it is its own class."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    found = classes(docs)
    return docs.select("doc_id").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"))
