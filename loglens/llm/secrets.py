"""Secrets in texts: known forms, and random-looking tokens found by a battery of tests.

Known forms are assignments to names such as ``password``, access keys and long
hexadecimal runs.  Other long tokens are tested for randomness.  The smallest
encoding that holds all characters of a token gives the alphabet; the token has to
fit that alphabet in frequency (chi-squared), in runs and in serial correlation.
Among those that fit, false discoveries are held down text by text: ordinary words
and names rarely change between capitals, small letters and digits, and the longer a
token is, the less often they do so by chance.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from loglens.llm.pieces import string_column
from loglens.llm.tables import map_slices, read
from loglens.llm.text_arrays import Texts

NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ASSIGN = re.compile(NAMED + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
MIN_VALUE, MIN_ACCESS, MIN_HEX, MIN_TOKEN = 12, 18, 16, 20

DIGITS, SMALL, CAPITALS = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets of encodings, the smallest first.
ENCODINGS = [DIGITS, DIGITS + SMALL[:6], DIGITS + CAPITALS[:6], SMALL, CAPITALS, CAPITALS + "234567", DIGITS + SMALL,
             DIGITS + CAPITALS, SMALL + CAPITALS, DIGITS + SMALL + CAPITALS, CAPITALS + SMALL + DIGITS + "+/", CAPITALS + SMALL + DIGITS + "-_"]
KINDS = ("assign", "access", "hex", "random")

#: A token fits its alphabet unless a test gives less than this chance to a random one.
FIT = 0.01
#: How often neighbours in ordinary names change between capitals, small letters and digits.
ORDINARY_CHANGES = 0.12
FALSE_DISCOVERIES = 0.001


def characters(names: str) -> np.ndarray:
    return np.isin(np.arange(256), list(names.encode()))


HEX_BYTES, ACCESS_BYTES = characters(DIGITS + SMALL[:6]), characters(DIGITS + CAPITALS)
TOKEN_BYTES = characters(DIGITS + SMALL + CAPITALS + "+/_-")


def runs(t: Texts, member: np.ndarray, least: int) -> Iterator[tuple[int, int, str]]:
    """Text, start in code points and characters of every unbroken run of ``member`` bytes, all of them ASCII."""
    on = member[t.raw]
    fresh = np.zeros(len(on) + 1, bool)
    fresh[t.offsets] = True
    off = np.concatenate([[True], ~on, [True]])
    starts = np.flatnonzero(on & (off[:-2] | fresh[:-1]))
    ends = np.flatnonzero(on & (off[2:] | fresh[1:])) + 1
    long = ends - starts >= least
    starts, ends = starts[long], ends[long]
    text = np.searchsorted(t.offsets, starts, "right") - 1
    places = t.between(t.first_bytes, t.offsets[text], starts)
    for i, place, a, b in zip(text.tolist(), places.tolist(), starts.tolist(), ends.tolist()):
        yield i, place, t.raw[a:b].tobytes().decode()


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def fit(token: str) -> float:
    """The least chance that a random token of the same encoding has in the three tests, times three."""
    alphabet = next((a for a in ENCODINGS if set(token) <= set(a)), "".join(sorted(set(token))))
    n, size = len(token), len(alphabet)
    if size < 2:
        return 0.0
    chi = size / n * sum(c * c for c in Counter(token).values()) - n
    free = size - 1
    z = ((max(chi, 0) / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))
    uniform = 0.5 * math.erfc(z / math.sqrt(2))
    place = np.array([alphabet.index(c) for c in token], float)
    high = place >= size / 2
    ups, downs = int(high.sum()), int((~high).sum())
    if not ups or not downs:
        return 0.0
    mean = 1 + 2 * ups * downs / n
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    in_runs = two_sided((1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    place -= place.mean()
    serial = two_sided(float(place[1:] @ place[:-1] / (place @ place)) * math.sqrt(n))
    return 3 * min(uniform, in_runs, serial)


def ordinary(token: str) -> float:
    """A bound on the chance that an ordinary name of this length changes as often between kinds of characters."""
    kinds = [c.isdigit() + 2 * c.isupper() for c in token if c.isalnum()]
    n = len(kinds) - 1
    share = sum(a != b for a, b in zip(kinds, kinds[1:])) / max(n, 1)
    if share <= ORDINARY_CHANGES:
        return 1.0
    rest = (1 - share) * math.log((1 - share) / (1 - ORDINARY_CHANGES)) if share < 1 else 0.0
    return math.exp(-n * (share * math.log(share / ORDINARY_CHANGES) + rest))


def discoveries(tokens: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """The tokens of one text that look random, at a bounded share of false ones (Benjamini and Hochberg).

    Only tokens that fit their alphabet count, so that names and paths around a secret do not hide it.
    """
    chances = sorted((ordinary(token), start, token) for start, token in tokens if fit(token) >= FIT)
    passed = [k for k, (p, _, _) in enumerate(chances, 1) if p * len(chances) <= k * FALSE_DISCOVERIES]
    return [(start, token) for _, start, token in chances[:max(passed, default=0)]]


def find(column: pa.Array) -> list[list[tuple[int, int, int]]]:
    """For each text its secrets as (start, number of the kind, end) in code points, in order.

    A random-looking token counts only if no known form touches it.
    """
    column = string_column(column)
    t, found = Texts(column), [[] for _ in range(len(column))]
    for i in np.flatnonzero(pc.match_substring_regex(column, "(?i)" + NAMED).to_numpy(zero_copy_only=False)).tolist():
        found[i] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(column[i].as_py()) if len(m[2]) >= MIN_VALUE]
    for i, start, run in runs(t, ACCESS_BYTES, MIN_ACCESS):
        at = run.find("AKIA")
        if at >= 0 and len(run) - at >= MIN_ACCESS:
            found[i].append((start + at, 1, start + len(run)))
    for i, start, run in runs(t, HEX_BYTES, MIN_HEX):
        found[i].append((start, 2, start + len(run)))
    tokens: dict[int, list[tuple[int, str]]] = {}
    for i, start, run in runs(t, TOKEN_BYTES, MIN_TOKEN):
        tokens.setdefault(i, []).append((start, run))
    for i, own in tokens.items():
        known = [(a, b) for a, _, b in found[i]]
        found[i] += [(start, 3, start + len(run)) for start, run in discoveries(own)
                     if not any(a < start + len(run) and start < b for a, b in known)]
    return [sorted(spans) for spans in found]


def redact(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """All rows of ``docs`` with the secrets in ``text`` replaced by ``mark``; a null text stays null.

    Spans that overlap are replaced together.
    """
    def clean(value: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, _, end in spans:
            if start >= done:
                parts += [value[done:start], mark]
            done = max(done, end)
        return "".join(parts) + value[done:]

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = batch.column(text)
            found = find(column)
            if not any(found):
                return batch
            texts = [clean(v.as_py(), spans) if spans else v.as_py() for v, spans in zip(column, found)]
            return batch.set_column(batch.schema.get_field_index(text), text, pa.array(texts, column.type))
        return step
    return map_slices(docs, make, docs.schema, text)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans as ``kind:start:end``.

    Places are code points, the end exclusive.  A null text counts as empty.
    """
    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = find(batch.column("text"))
            listed = [[(kind, f"{KINDS[kind]}:{start}:{end}") for start, kind, end in spans] for spans in found]
            count = lambda kind: pa.array([sum(k == kind for k, _ in x) for x in listed], pa.int64())
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_assign": count(0), "n_access": count(1), "n_hex": count(2),
                "base_sha256": pa.array([sha256(",".join(s for k, s in x if k < 3).encode()).hexdigest() for x in listed], pa.string()),
                "spans": pa.array([",".join(s for _, s in x) for x in listed], pa.string()),
            })
        return step
    return map_slices(read(spark, base, "documents").select("doc_id", "text"), make,
                      "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
