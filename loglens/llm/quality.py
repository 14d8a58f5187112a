"""Quality rules as a cascade that stops at the first rejection.

A document is kept if no rule rejects it, whatever the order of the rules.  Each
task first times every rule on a sample of its own rows and counts what it
rejects there; the rule with the most rejections per second goes first, and
later rules see only the documents that are left.
"""

from __future__ import annotations

from collections.abc import Callable
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loglens.llm.tables import map_slices, read
from loglens.llm.text_arrays import Texts

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), list(range(65, 91)))
LOWER = np.isin(np.arange(256), list(range(97, 123)))

#: Rows of each task on which the rules are timed.  The number changes speed, never a verdict.
SAMPLE_ROWS = 200

Rule = Callable[[Texts], np.ndarray]


def few_words(t: Texts) -> np.ndarray:
    return t.n_words() < MIN_WORDS


def repeats_itself(t: Texts) -> np.ndarray:
    """More than a fifth of the words lie in repeated runs of five."""
    return 100 * t.repeated_words() > MAX_REPEATED_PERCENT * t.n_words()


def many_symbols(t: Texts) -> np.ndarray:
    """More than one symbol for every four words, as in listings and markup."""
    return 4 * t.per_text(SYMBOLS[t.raw]) > t.n_words()


def shouts(t: Texts) -> np.ndarray:
    """Of the letters a-z, more are capitals than not."""
    return t.per_text(UPPER[t.raw]) > t.per_text(LOWER[t.raw])


def repeats_lines(t: Texts) -> np.ndarray:
    """Three or more lines, and over a third of all, equal an earlier line."""
    repeated, lines = t.repeated_lines(), np.bincount(t.lines[2], minlength=t.n)
    return (repeated >= 3) & (3 * repeated > lines)


def stutters(t: Texts) -> np.ndarray:
    """More than a fifth of the words equal the word before them."""
    text, word = t.words[2], t.word_numbers[0]
    again = (word[1:] == word[:-1]) & (text[1:] == text[:-1])
    return 5 * np.bincount(text[1:][again], minlength=t.n) > t.n_words()


BASE_RULES: tuple[Rule, ...] = (few_words, repeats_itself)
STYLE_RULES: tuple[Rule, ...] = (many_symbols, shouts, repeats_lines, stutters)


def cascade_order(column: pa.Array, rules: tuple[Rule, ...], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample of ``column``, the best first."""
    chosen = np.random.default_rng(0).permutation(len(column))[:rows]
    sample, worth = column.take(pa.array(chosen)), {}
    for rule in rules:
        began = perf_counter()
        rejected = int(rule(Texts(sample)).sum())
        # half a rejection: a rule that found nothing here still differs by its cost
        worth[rule] = (rejected + 0.5) / (perf_counter() - began + 1e-9)
    return sorted(rules, key=worth.get, reverse=True)


def passes(column: pa.Array, rules: list[Rule]) -> np.ndarray:
    """Whether each text passes all rules; a rule sees only what the earlier ones kept."""
    left = np.arange(len(column))
    for rule in rules:
        if not len(left):
            break
        left = left[~rule(Texts(column.take(pa.array(left))))]
    kept = np.zeros(len(column), bool)
    kept[left] = True
    return kept


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns.

    A null text counts as empty and is rejected for having too few words.  Repeated
    rows get the same verdict.
    """
    def make():
        order: list[Rule] = []

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = batch.column(text)
            order[:] = order or cascade_order(column, rules)
            return batch.filter(pa.array(passes(column, order)))
        return step
    return map_slices(docs, make, docs.schema, text)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` states the two base rules (at least 10 words, at most a fifth of
    them in repeated runs of five); ``kept`` also asks the rules on style.  A null
    text counts as empty.
    """
    def make():
        order: list[Rule] = []

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = batch.column("text")
            order[:] = order or cascade_order(column, STYLE_RULES)
            t = Texts(column)
            n_words, repeated = t.n_words(), t.repeated_words()
            failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
            kept = ~failed
            kept[kept] = passes(column.filter(pa.array(kept)), order)
            return pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_words": pa.array(n_words, pa.int64()),
                "word_chars": pa.array(t.per_text(t.inside & t.first_bytes)), "n_symbols": pa.array(t.per_text(SYMBOLS[t.raw])),
                "n_dup_lines": pa.array(t.repeated_lines(), pa.int64()), "n_repeat_words": pa.array(repeated, pa.int64()),
                "base_failed": pa.array(failed), "kept": pa.array(kept),
            })
        return step
    return map_slices(read(spark, base, "documents").select("doc_id", "text"), make,
                      "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                      "base_failed boolean, kept boolean")
