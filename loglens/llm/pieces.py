"""Token ids of whole text columns through a table of distinct text pieces.

Natural text repeats its words, so a column is cut into pieces at places where
no token can cross, the pieces are dictionary-encoded by Arrow, and only pieces
not seen before reach the tokenizer.  The ids of all texts are then gathered
with array operations.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space that touches a blank or line feed, where a cut could split a run; also the mark of a cut itself.
UNSAFE_CUT = (r" (?:[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]|$)|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]\n"
              r"|\n[\t\r\f\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|\x00")


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[start:start + length]`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def string_column(column: pa.Array) -> pa.Array:
    """The column with nulls as empty strings."""
    return pc.fill_null(column.cast(pa.string()), "")


class PieceTable:
    """Ids of text pieces, computed once per distinct piece.

    ``encode_new`` gets a list of pieces and returns the number of ids of each and
    the ids of all in a row.  The table forgets everything when it would pass
    ``limit`` pieces, which bounds its memory and changes no result.
    """

    def __init__(self, encode_new: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode_new, self.limit = encode_new, limit
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def rows(self, pieces: list[str]) -> np.ndarray:
        """Row numbers of ``pieces`` in ``starts`` and ``lengths``."""
        new = [p for p in pieces if p not in self.number]
        if new and len(self.number) + len(new) > self.limit:
            self.clear()
            new = pieces
        if new:
            lengths, ids = self.encode_new(new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        return np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces))

    def encode(self, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each list of pieces, and the ids of all lists in a row."""
        words = lists.flatten().dictionary_encode()
        rows = self.rows(words.dictionary.to_numpy(zero_copy_only=False).tolist())[words.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[rows]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        cuts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return np.diff(ends[cuts]), gather(self.ids, self.starts[rows], lengths)
