"""Token ids of documents as ORC files, written in document order.

ORC stores integer arrays run-length encoded in stripes, with row indexes and
Bloom filters on the document id.  A reader takes stripes in parallel, and a
lookup of few documents skips the stripes and row groups that cannot hold them.
"""

from __future__ import annotations

import functools
import os
import re
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.bpe import byte_letters
from loglens.llm.pieces import PieceTable, string_column
from loglens.llm.tables import map_slices, read
from loglens.session import run_dir

DEFAULT_FILE = "word_bpe_49k.json"

#: Bytes of text that go into one file.
FILE_BYTES = 32 << 20

#: Words whose normal form is their lower-case form.
PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


class WordBpe:
    """A tokenizer file whose tokens never hold white space, applied once per distinct word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = dict(enumerate(byte_letters()))
        self.table = PieceTable(self.encode_pieces, limit=300_000)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each piece and the ids of all; the library does every piece that is no plain word."""
        plain, merge = PLAIN_WORD.fullmatch, self.tokenizer.model.tokenize

        def ids_of(piece: str) -> list[int] | None:
            if piece.isascii() and piece.isalpha():  # the bytes of these letters stand for themselves
                return [t.id for t in merge(piece.lower())]
            return [t.id for t in merge(piece.lower().encode().decode("latin-1").translate(self.letters))] if plain(piece) else None
        found = list(map(ids_of, pieces))
        rest = [i for i, ids in enumerate(found) if ids is None]
        for i, e in zip(rest, self.tokenizer.encode_batch([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return lengths, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text (null: none), and the ids of all texts in a row."""
        column = string_column(column)
        # capitals count as small letters, but not in a text that may name a special token
        spaced = pc.replace_substring(pc.if_else(pc.match_substring(column, "<|"), column, pc.ascii_lower(column)), "\n", " ")
        cut = pc.replace_substring_regex(spaced, r"([A-Za-zÀ-ÖØ-öø-ÿ])([!#$%&)*,.:;?]+) ", r"\1 \2 ")
        return self.table.encode(pc.split_pattern(cut, " "))


@functools.lru_cache(maxsize=2)
def _load(path: str) -> WordBpe:
    return WordBpe(path)


def load(path: str | None = None) -> WordBpe:
    """The tokenizer of a file, kept by each Python process; by default that in the folder TOKENIZER_DIR."""
    return _load(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


def write(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None, files: int | None = None,
          stripe_mb: int = 32) -> None:
    """Write ``doc_id``, ``n_tokens`` and ``token_ids`` of all documents as ORC files in ascending order of ``doc_id``.

    Every document ends with ``end_id``; null texts hold nothing else.  Documents
    without an id come first.  Texts, not ids, are dealt out by range, so each text
    is tokenized once.  Without ``files``, their number follows the bytes of all texts.
    """
    def make():
        words = load(tokenizer)

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lengths, ids = words.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            offsets = np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(lengths + 1, pa.int64()),
                "token_ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.insert(ids, ends, end_id), pa.int32())),
            })
        return step
    docs = docs.select("doc_id", "text")
    files = files or 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // FILE_BYTES
    ordered = docs.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    (map_slices(ordered, make, f"doc_id {id_type}, n_tokens long, token_ids array<int>", slice_bytes=2 << 20).write
        .option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000")
        .option("orc.stripe.size", str(stripe_mb << 20)).orc(path))


def summarize(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and CRC-32 of each document in token files, as read back from them.

    ``start`` counts the ids of all earlier documents: those before it in its file,
    by a window over the file's documents, and those of earlier files, by a window
    over one row per file.
    """
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = batch.column("token_ids")
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            raw = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            cuts = [0, *(4 * np.cumsum(lengths)).tolist()]
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "file": batch.column("file"), "n_tokens": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array([crc32(raw[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64()),
            })
        return step
    tokens = spark.read.orc(path).select("doc_id", "token_ids", F.col("_metadata.file_name").alias("file"))
    id_type = tokens.schema["doc_id"].dataType.simpleString()
    docs = map_slices(tokens, make, f"doc_id {id_type}, file string, n_tokens long, ids_crc32 long", "token_ids")
    before = Window.partitionBy("file").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("in_file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    # Spark names part files by their number, which follows the ranges of ids
    files = spark.read.orc(path).select("n_tokens", F.col("_metadata.file_name").alias("file")).groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return docs.join(files, "file").select(
        "doc_id", (F.col("before") + F.col("in_file")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read(spark: SparkSession, base: str) -> DataFrame:
    """Write the tokens of all documents to new ORC files and report each document from the files."""
    path = run_dir(spark, "token_files")
    write(read(spark, base, "documents"), path)
    return summarize(spark, path)
