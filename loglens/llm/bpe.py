"""Byte-level BPE encoding and decoding of text columns by proposing and verifying.

For every distinct word a greedy longest match proposes tokens.  A proposal is
right exactly when no merge would have joined bytes across any of its token
borders, and that depends on the two neighbours alone; so all adjacent pairs of
many words are tested at once with array operations.  Only words with a failing
pair are merged step by step.

Null texts count as empty and give no tokens.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from loglens.llm.pieces import UNSAFE_CUT, PieceTable, gather, string_column
from loglens.llm.tables import map_slices, read

DEFAULT_FILE = "byte_bpe_50k.json"

#: How byte-level tokenizers split text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

NEVER = 1 << 40

#: Bytes of a word above which it is merged by itself.
LONG_WORD = 64


def in_order(words: list[np.ndarray], tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and tokens found in several rounds, sorted by word; each word keeps its order."""
    word = np.concatenate([*words, np.empty(0, np.int64)])
    order = np.argsort(word, kind="stable")
    return word[order], np.concatenate([*tokens, np.empty(0, np.int64)])[order]


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    code points from 256 on, in order.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder for one vocabulary file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = max([*vocab.values(), *special.values()]) + 1
        self.token_bytes = [b""] * self.size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in special.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.array([vocab[c] for c in letters], np.int64)

        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.rank_of = {(a, b): (r, m) for r, (a, b, m) in enumerate(zip(left.tolist(), right.tolist(), made.tolist()))}
        order = np.argsort(left * self.size + right, kind="stable")
        self.pair_keys, self.pair_ranks = (left * self.size + right)[order], order
        self.made_at, self.left, self.right = (np.full(self.size, -1, np.int64) for _ in range(3))
        self.made_at[made], self.left[made], self.right[made] = np.arange(len(made)), left, right

        # a token may be proposed if merging its own bytes gives it back
        whole = dict.fromkeys(self.byte_ids.tolist(), True)
        kept = self.compatible(left, right, 2 * np.arange(len(made)))
        for a, b, m, ok in zip(left.tolist(), right.tolist(), made.tolist(), kept.tolist()):
            whole[m] = ok and whole[a] and whole[b]
        self.plant({self.token_bytes[i]: i for i, ok in whole.items() if ok})
        self.merged = made

        lengths = np.array([len(b) for b in self.token_bytes], np.int64)
        self.text_lengths, self.text_starts = lengths, np.cumsum(lengths) - lengths
        self.text_bytes = np.frombuffer(b"".join(self.token_bytes), np.uint8)

        self.special = special
        names = "|".join(map(re.escape, sorted(special, key=len, reverse=True)))
        self.special_split = re.compile(f"({names})") if names else None
        self.unsafe = UNSAFE_CUT + "".join("|" + re.escape(t) for t in special)
        self.pieces = PieceTable(self.encode_pieces)

    def plant(self, tokens: dict[bytes, int]) -> None:
        """The tree of token prefixes: sorted keys ``256 * node + byte``; edge e leads to node e + 1."""
        prefixes = sorted({t[:n] for t in tokens for n in range(1, len(t) + 1)}, key=lambda p: (len(p), p))
        node = {b"": 0} | {p: n for n, p in enumerate(prefixes, 1)}
        # in order of length and then of text the keys are sorted already
        self.edges = np.array([256 * node[p[:-1]] + p[-1] for p in prefixes], np.int64)
        self.node_token = np.array([-1, *(tokens.get(p, -1) for p in prefixes)], np.int64)

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge that joins each pair of tokens, NEVER if there is none."""
        keys = a * self.size + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` stay apart when their joined bytes are merged.

        Merges are undone from the latest to the earliest on both sides of the
        border.  The two pieces that touch it at some moment would have been joined
        if their merge came before the one just undone.  Moments count double, so
        that of two equal merges the one further left comes first.
        """
        ok = np.ones(len(a), bool)
        rows = np.arange(len(a))
        until = np.full(len(a), 2 * NEVER) if until is None else until
        while len(rows):
            joined = 2 * self.pair_rank(a, b) < until
            ok[rows[joined]] = False
            on_left = self.made_at[a] > self.made_at[b]
            latest = np.maximum(self.made_at[a], self.made_at[b])
            go = ~joined & (latest >= 0)
            a, b = np.where(on_left, self.right[a], a)[go], np.where(on_left, b, self.left[b])[go]
            until, rows = (2 * latest + ~on_left)[go], rows[go]
        return ok

    def propose(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedy longest matches of many words: word numbers and token ids, in order.

        All words walk down the tree of token prefixes together, a byte a step.  A
        word that can go no further takes the last token it passed and starts again
        behind it.
        """
        word, end = np.arange(len(lengths)), np.cumsum(lengths)
        at = end - lengths
        node, token, stop = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64), at.copy()
        words, tokens = [], []
        while len(word):
            key = 256 * node + raw[np.minimum(at, len(raw) - 1)]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = (at < end) & (self.edges[edge] == key)
            node, at = np.where(on, edge + 1, 0), at + on
            longer = on & (self.node_token[node] >= 0)
            token, stop = np.where(longer, self.node_token[node], token), np.where(longer, at, stop)
            words.append(word[~on])
            tokens.append(token[~on])
            at = np.where(on, at, stop)
            go = on | (at < end)
            if not go.all():
                word, end, at, node, token, stop = (x[go] for x in (word, end, at, node, token, stop))
        return in_order(words, tokens)

    def merge(self, word: bytes) -> list[int]:
        """Exact merging: always the earliest merge, the leftmost of equal ones."""
        ids, n = self.byte_ids[list(word)].tolist(), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.rank_of
        queue = [(r[0], i) for i in range(n - 1) if (r := ranks.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i] if ids[i] >= 0 else n
            if j >= n or (r := ranks.get((ids[i], ids[j]))) is None or r[0] != rank:
                continue
            ids[i], ids[j], after[i] = r[1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                if r := ranks.get((ids[i], ids[after[i]])):
                    heapq.heappush(queue, (r[0], i))
            if before[i] >= 0 and (r := ranks.get((ids[before[i]], ids[i]))):
                heapq.heappush(queue, (r[0], before[i]))
        return [i for i in ids if i >= 0]

    def merge_all(self, raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of many words: word numbers and token ids, in order.

        Each round joins, in every word, the pair whose merge comes first, at all its
        places.  A merge that uses the new token always comes later, so this equals
        joining one pair at a time.
        """
        ids, word = self.byte_ids[raw], np.repeat(np.arange(len(lengths)), lengths)
        rank = np.full(len(ids), NEVER)
        self.rerank(rank, ids, word, np.arange(len(ids)))
        words, tokens = [], []
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            first = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            go = first < NEVER
            if not go.all():
                words.append(word[~go])
                tokens.append(ids[~go])
                ids, word, rank, first = ids[go], word[go], rank[go], first[go]
            at = np.flatnonzero(rank == first)
            if not len(at):
                break
            # equal neighbours overlap (aaa): take every other pair, from the left
            runs = np.flatnonzero(np.r_[True, np.diff(at) > 1])
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.r_[runs, len(at)]))) % 2 == 0]
            ids[at] = self.merged[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, word, rank, at = ids[keep], word[keep], rank[keep], at - np.arange(len(at))
            self.rerank(rank, ids, word, np.concatenate([at, at[at > 0] - 1]))
        return in_order(words, tokens)

    def rerank(self, rank: np.ndarray, ids: np.ndarray, word: np.ndarray, at: np.ndarray) -> None:
        """Set the ranks of the pairs that start at ``at``; the last token of a word has none."""
        rank[at] = NEVER
        at = at[at + 1 < len(ids)]
        at = at[word[at] == word[at + 1]]
        rank[at] = self.pair_rank(ids[at], ids[at + 1])

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each word and the ids of all: proposed, verified together, merged where the check fails."""
        coded = [w.encode("utf-8", "replace") for w in words]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        raw = np.frombuffer(b"".join(coded), np.uint8)
        word, ids = self.propose(raw, sizes)
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(ids[inside] * self.size + ids[inside + 1], return_inverse=True)
        fits = self.compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.zeros(len(words), bool)
        failed[word[inside[~fits]]] = True
        if failed.any():
            # rounds over arrays cost the square of a word's length, so long words are merged one by one
            alone = np.flatnonzero(failed & (sizes > LONG_WORD))
            many = np.flatnonzero(failed & (sizes <= LONG_WORD))
            row, more = self.merge_all(gather(raw, (np.cumsum(sizes) - sizes)[many], sizes[many]), sizes[many])
            singles = [self.merge(coded[i]) for i in alone.tolist()]
            kept = ~failed[word]
            word, ids = in_order([word[kept], many[row], np.repeat(alone, [len(x) for x in singles])],
                                 [ids[kept], more, np.array([i for x in singles for i in x], np.int64)])
        return np.bincount(word, minlength=len(words)), ids

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words`` for pieces of text of any number of words, without special tokens."""
        lists = [[p] if p.isalpha() or p[:1] == " " and p[1:].isalpha() else WORDS.findall(p) for p in pieces]
        counts = np.fromiter(map(len, lists), np.int64, len(lists))
        if not counts.any():
            return counts, np.empty(0, np.int64)
        lengths, ids = self.encode_words([w for x in lists for w in x])
        return np.bincount(np.repeat(np.arange(len(lists)), counts), lengths, len(lists)).astype(np.int64), ids

    def encode_unsafe(self, text: str) -> list[int]:
        """Ids of one whole text that may hold special tokens or runs of white space."""
        out: list[int] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                out.append(self.special[part])
            elif part:
                out += self.encode_pieces([part])[1].tolist()
        return out

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts in a row."""
        column = string_column(column)
        unsafe = pc.match_substring_regex(column, self.unsafe)
        rows = np.flatnonzero(unsafe.to_numpy(zero_copy_only=False))
        plain = pc.if_else(unsafe, "", column) if len(rows) else column
        marked = pc.replace_substring(pc.replace_substring(plain, " ", "\0 "), "\n", "\0\n\0")
        marked = pc.replace_substring_regex(marked, r"(\pL)([.,])", "\\1\0\\2")
        lengths, ids = self.pieces.encode(pc.split_pattern(marked, "\0"))
        if not len(rows):
            return lengths, ids
        starts = np.cumsum(lengths) - lengths
        more = [self.encode_unsafe(column[r].as_py()) for r in rows.tolist()]
        lengths[rows] = [len(x) for x in more]
        starts[rows] = len(ids) + np.cumsum(lengths[rows]) - lengths[rows]
        ids = np.concatenate([ids, np.array([i for x in more for i in x], np.int32)])
        return lengths, gather(ids, starts, lengths)

    def decode(self, lengths: np.ndarray, ids: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ids; bytes that are no UTF-8 become U+FFFD."""
        sizes = self.text_lengths[ids]
        raw = gather(self.text_bytes, self.text_starts[ids], sizes).tobytes()
        cuts = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:])]


@functools.lru_cache(maxsize=2)
def _load(path: str) -> ByteBpe:
    return ByteBpe(path)


def load(path: str | None = None) -> ByteBpe:
    """The encoder of a vocabulary file, kept by each Python process.

    Without a path it is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def encode(docs: DataFrame, text: str = "text", into: str = "token_ids", tokenizer: str | None = None) -> DataFrame:
    """Add the token ids of ``text`` as an array column (replacing a column of that name)."""
    def make():
        bpe = load(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, ids = bpe.encode(batch.column(text))
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
            kept = {n: batch.column(n) for n in batch.schema.names if n != into}
            return pa.RecordBatch.from_pydict(kept | {into: pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))})
        return step
    schema = StructType([*docs.drop(into).schema, StructField(into, ArrayType(IntegerType()))])
    return map_slices(docs, make, schema, text)


def decode(docs: DataFrame, ids: str = "token_ids", into: str = "decoded", tokenizer: str | None = None) -> DataFrame:
    """Add the text of an array column of token ids (null: empty)."""
    def make():
        bpe = load(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch.column(ids)
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = bpe.decode(lengths, lists.flatten().to_numpy(zero_copy_only=False))
            kept = {n: batch.column(n) for n in batch.schema.names if n != into}
            return pa.RecordBatch.from_pydict(kept | {into: pa.array(texts, pa.string())})
        return step
    return map_slices(docs, make, docs.drop(into).schema.add(into, "string"), ids)


def round_trip_digests(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document, decode the ids again, and return counts and digests of both.

    One row per document: ``n_tokens``, the SHA-256 of its ids as little-endian
    32-bit integers, and the SHA-256 of the decoded text.
    """
    from hashlib import sha256

    def make():
        bpe = load()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, ids = bpe.encode(batch.column("text"))
            texts = bpe.decode(lengths, ids)
            raw, cuts = ids.astype("<u4").tobytes(), [0, *(4 * np.cumsum(lengths)).tolist()]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(lengths, pa.int64()),
                "ids_sha256": [sha256(raw[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])],
                "decoded_sha256": [sha256(t.encode()).hexdigest() for t in texts],
            })
        return step
    docs = read(spark, base, "documents").select("doc_id", "text")
    return map_slices(docs, make, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
