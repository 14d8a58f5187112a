"""Words and lines of a whole text column as arrays.

A slice of a column is one run of UTF-8 bytes.  Its words and lines are found
with array operations over those bytes, and Arrow numbers the distinct ones, so
equal numbers mean equal text exactly.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from loglens.llm.pieces import string_column

#: White space that separates words: blank, and tab to carriage return.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def number_distinct(raw: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The number of each string among the distinct ones, and those; the strings lie in ``raw`` without gaps."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    strings = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(raw))])
    coded = strings.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), coded.dictionary


class Texts:
    """The texts of one slice of a column; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = string_column(column)
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
        data = column.buffers()[2] if len(column) else None
        self.raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.n = len(column)

    def per_text(self, hits: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked in ``hits``."""
        return self.between(hits, self.offsets[:-1], self.offsets[1:])

    @staticmethod
    def between(hits: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(hits, dtype=np.int64)])
        return total[end] - total[start]

    @cached_property
    def inside(self) -> np.ndarray:
        """Marks the bytes of words."""
        return ~SPACE[self.raw]

    @cached_property
    def first_bytes(self) -> np.ndarray:
        """Marks the first byte of every code point."""
        return (self.raw & 0xC0) != 0x80

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the number of its text."""
        fresh = np.zeros(len(self.raw) + 1, bool)
        fresh[self.offsets] = True  # a word ends with its text
        gap = np.concatenate([[True], ~self.inside, [True]])
        starts = np.flatnonzero(self.inside & (gap[:-2] | fresh[:-1]))
        ends = np.flatnonzero(self.inside & (gap[2:] | fresh[1:])) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, "right") - 1

    @cached_property
    def word_numbers(self) -> tuple[np.ndarray, pa.Array]:
        """The number of each word among the distinct words, and those as binary strings."""
        starts, ends, _ = self.words
        return number_distinct(self.raw[self.inside], ends - starts)

    @cached_property
    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every line, and the number of its text; an empty text has one empty line."""
        breaks = np.flatnonzero(self.raw == 10)
        first, last = self.offsets[:-1], self.offsets[1:]
        before, after = np.searchsorted(breaks, first), np.searchsorted(breaks, last)
        return np.insert(breaks + 1, before, first), np.insert(breaks, after, last), np.repeat(np.arange(self.n), after - before + 1)

    def n_words(self) -> np.ndarray:
        return np.bincount(self.words[2], minlength=self.n)

    def repeated_lines(self) -> np.ndarray:
        """Lines of each text that hold a word and equal an earlier line of it."""
        starts, ends, text = self.lines
        line, _ = number_distinct(self.raw[self.raw != 10], ends - starts)
        worded = self.between(self.inside, starts, ends) > 0
        text, line = text[worded], line[worded]
        distinct = pd.unique(text * (line.max(initial=0) + 1) + line)
        return np.bincount(text, minlength=self.n) - np.bincount(distinct // (line.max(initial=0) + 1), minlength=self.n)

    def repeated_words(self, window: int = 5) -> np.ndarray:
        """Words of each text that lie in a run of ``window`` words found twice or more in it."""
        text, (word, distinct) = self.words[2], self.word_numbers
        places = len(word) - window + 1
        if places < 1:
            return np.zeros(self.n, np.int64)
        run = text[:places]
        for k in range(window):  # texts and words so far, numbered anew after each step
            run = pd.factorize(run * max(1, len(distinct)) + word[k:places + k])[0]
        whole = text[:places] == text[window - 1:]
        twice = whole & (np.bincount(run[whole], minlength=run.max() + 1)[run] > 1)
        change = np.zeros(len(word) + 1, np.int64)
        change[:places] += twice
        change[window:] -= twice
        return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=self.n)
