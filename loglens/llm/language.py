"""Language of texts, word by word.

Letter sequences give each word a score in every language, after the script of the
word has ruled languages out.  The best labelling of all words of a text, with a
penalty for each change of language, splits mixed texts into spans (Viterbi); the
language with most letters names the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.pieces import string_column
from loglens.llm.tables import map_slices, read
from loglens.llm.text_arrays import Texts

#: First and last code point of blocks of letters, by script (Unicode).
SCRIPTS = [
    (0x41, 0x24F, "latin"), (0x250, 0x2AF, "latin"), (0x370, 0x3FF, "greek"), (0x400, 0x52F, "cyrillic"), (0x530, 0x58F, "armenian"),
    (0x590, 0x5FF, "hebrew"), (0x600, 0x77F, "arabic"), (0x900, 0x97F, "devanagari"), (0x980, 0x9FF, "bengali"),
    (0xA00, 0xA7F, "gurmukhi"), (0xA80, 0xAFF, "gujarati"), (0xB80, 0xBFF, "tamil"), (0xC00, 0xC7F, "telugu"),
    (0xC80, 0xCFF, "kannada"), (0xD00, 0xD7F, "malayalam"), (0xD80, 0xDFF, "sinhala"), (0xE00, 0xE7F, "thai"),
    (0xE80, 0xEFF, "lao"), (0x1000, 0x109F, "myanmar"), (0x10A0, 0x10FF, "georgian"), (0x1100, 0x11FF, "hangul"),
    (0x1200, 0x139F, "ethiopic"), (0x1780, 0x17FF, "khmer"), (0x1E00, 0x1EFF, "latin"), (0x1F00, 0x1FFF, "greek"),
    (0x3040, 0x30FF, "kana"), (0x3400, 0x9FFF, "han"), (0xAC00, 0xD7AF, "hangul"), (0x20000, 0x3FFFF, "han"),
]
SCRIPT_NAMES = sorted({name for *_, name in SCRIPTS})
SCRIPT_ENDS = np.array([x for a, b, _ in SCRIPTS for x in (a, b + 1)])
#: The number of the script between two ends, and one more number for no letters.
SCRIPT_AT = np.array([len(SCRIPT_NAMES), *(n for *_, name in SCRIPTS for n in (SCRIPT_NAMES.index(name), len(SCRIPT_NAMES)))])

ORDERS, BUCKETS = 4, 1 << 16
#: Cost of a change of language, in the logarithm of a chance.
SWITCH = 12.0
#: A language is out for words in a script that fewer of its letters belong to.
SCRIPT_SHARE = 0.01
OUT = -50.0
UNKNOWN = "und"
#: Labelled documents of each language that the model learns from, at most.
SAMPLE_PER_LANGUAGE = 3000


class Letters:
    """Letter sequences of distinct words: ``grams`` are (word, feature); ``scripts`` counts letters by word and script."""

    def __init__(self, distinct: pa.Array):
        n = len(distinct)
        text = " " + "".join(f"{w} " for w in distinct.cast(pa.large_string()).to_pylist())
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
        gap = points == 32  # words hold no blanks
        word = np.maximum(np.cumsum(gap) - 1, 0)
        script = SCRIPT_AT[np.searchsorted(SCRIPT_ENDS, points, "right")]
        # ASCII signs between the letter ranges, and digits, are no letters
        script[(points < 128) & ~(((points >= 65) & (points <= 90)) | ((points >= 97) & (points <= 122)))] = len(SCRIPT_NAMES)
        shape = (n, len(SCRIPT_NAMES) + 1)
        self.scripts = np.bincount(word[~gap] * shape[1] + script[~gap], minlength=n * shape[1]).reshape(shape)
        self.letters = self.scripts[:, :-1].sum(1)
        owners, features, code = [], [], np.zeros(len(points), np.uint64)
        inner = np.concatenate([[0], np.cumsum(gap)])
        for order in range(1, ORDERS + 1):
            places = len(points) - order + 1
            if places < 1:
                break
            code = code[:places] * np.uint64(0x9E3779B97F4A7C15) + points[order - 1:].astype(np.uint64) + np.uint64(1)
            # a blank may open or close a sequence, never stand inside
            at = np.arange(places)
            blanks = inner[at + order - 1] - inner[np.minimum(at + 1, len(inner) - 1)] if order > 1 else gap[:places]
            good = (blanks <= 0) & ~(gap[:places] & gap[order - 1:] if order > 1 else gap[:places])
            owners.append(word[:places][good])
            mixed = (code ^ (code >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            features.append((order - 1) * BUCKETS + (mixed[good] >> np.uint64(48)).astype(np.int64))
        self.owner, self.feature = np.concatenate(owners), np.concatenate(features)
        self.n = n


class Model:
    """Scores of letter sequences and the scripts of each language."""

    def __init__(self, counts: pa.Table):
        self.languages = sorted(set(counts["lang"].to_pylist()))
        table = np.zeros((len(self.languages), ORDERS * BUCKETS + len(SCRIPT_NAMES)))
        row = pc.index_in(counts["lang"].combine_chunks(), pa.array(self.languages, pa.string())).to_numpy(zero_copy_only=False)
        table[row, counts["feature"].to_numpy()] = counts["n"].to_numpy()
        grams = table[:, :ORDERS * BUCKETS].reshape(-1, ORDERS, BUCKETS) + 0.5
        self.weights = np.log(grams / grams.sum(2, keepdims=True)).reshape(len(self.languages), -1).T.astype(np.float32) / ORDERS
        scripts = table[:, ORDERS * BUCKETS:]
        self.uses = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(1, keepdims=True), 1)

    def scores(self, words: Letters) -> np.ndarray:
        """A score of every word in every language; 0 for words without letters."""
        order = np.argsort(words.owner, kind="stable")
        owner, feature = words.owner[order], words.feature[order]
        out = np.zeros((words.n, len(self.languages)), np.float32)
        starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.empty(0, int)
        if len(starts):
            out[owner[starts]] = np.add.reduceat(self.weights[feature], starts, axis=0)
        fits = self.uses[:, words.scripts[:, :-1].argmax(1)].T
        out[~fits & fits.any(1, keepdims=True)] += OUT
        out[words.letters == 0] = 0
        return out


def label_words(scores: np.ndarray, text: np.ndarray, n: int, switch: float = SWITCH) -> np.ndarray:
    """The language of every word: the labelling of each text with the best sum of scores less ``switch`` per change.

    One language is best for a whole text if no other gains more than a change costs
    on any run of its words.  That test covers all texts at once; the rest take the
    steps of Viterbi together, word by word.
    """
    counts = np.bincount(text, minlength=n)
    first = np.cumsum(counts) - counts
    total = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)])
    best = (total[first + counts] - total[first]).argmax(1)
    label = best[text]
    if not len(scores):
        return label
    own, mixed = scores[np.arange(len(scores)), label], np.zeros(n, bool)
    for other in range(scores.shape[1]):
        gain = np.cumsum(scores[:, other] - own, dtype=np.float64)
        before = gain - (scores[:, other] - own)
        apart = text * (1 + gain.max() - gain.min() + np.abs(before).max())  # so that a running minimum starts anew with each text
        mixed[text[gain - apart - np.minimum.accumulate(before - apart) > switch]] = True
    texts = np.flatnonzero(mixed)
    texts = texts[np.argsort(-counts[texts], kind="stable")]
    if not len(texts):
        return label
    start, length = first[texts], counts[texts]
    active = np.searchsorted(-length, -np.arange(length[0]), "left")
    value = np.zeros((len(texts), scores.shape[1]))
    changed, leader = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    for step, k in enumerate(active.tolist()):
        at, now = start[:k] + step, value[:k]
        lead = now.argmax(1)
        other = now[np.arange(k), lead, None] - switch
        changed[at], leader[at] = other > now, lead
        value[:k] = np.maximum(now, other) + scores[at]
    here = value.argmax(1)
    for step in range(length[0] - 1, -1, -1):
        k = active[step]
        at, now = start[:k] + step, here[:k]
        label[at] = now
        here[:k] = np.where(changed[at, now], leader[at], now)
    return label


def learn(docs: DataFrame, text: str = "text", lang: str = "lang", per_language: int = SAMPLE_PER_LANGUAGE, key: str = "doc_id") -> Model | None:
    """A model from up to about ``per_language`` labelled documents of each language, chosen by a hash of ``key``.

    Rows without a language or text are left out; if none is left, there is no model.  The sample bounds what reaches
    Spark's driver: counts of letter sequences, not texts.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key"))
    sizes = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) * F.col("count").cast("double") < F.lit(per_language << 30)
    sample = labelled.join(F.broadcast(sizes), "lang").where(draw).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                t = Texts(pc.utf8_lower(string_column(batch.filter(pc.equal(batch.column("lang"), name)).column("text"))))
                number, distinct = t.word_numbers
                if not len(distinct):
                    continue
                words, often = Letters(distinct), np.bincount(number)
                grams = np.bincount(words.feature, often[words.owner], ORDERS * BUCKETS)
                n = np.concatenate([grams, often @ words.scripts[:, :-1]]).astype(np.int64)
                feature = np.flatnonzero(n)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(feature), pa.string()), "feature": pa.array(feature, pa.int32()), "n": pa.array(n[feature])})
    counts = sample.mapInArrow(count, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counts.toArrow()
    return Model(table) if table.num_rows else None


def detect(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_spans`` to ``docs`` (replacing columns of those names).

    The score is the share of letters in spans of the predicted language.  A span has
    its first and last word, counted from 0, and its language.  A null text, or one
    without a letter, is ``und`` with score 0 and no spans, and so is every text without a model.
    """
    new = ("lang_pred", "score", "lang_spans")
    added = StructType.fromDDL("lang_pred string, score double, lang_spans array<struct<first:int,last:int,lang:string>>")
    if model is None:
        unknown = (F.lit(UNKNOWN), F.lit(0.0), F.array().cast(added["lang_spans"].dataType))
        return docs.drop(*new).withColumns(dict(zip(new, unknown)))
    names = pa.array([*model.languages, UNKNOWN], pa.string())

    def make():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            column = string_column(batch.column(text))
            t = Texts(pc.utf8_lower(column))
            number, distinct = t.word_numbers
            owner, words = t.words[2], Letters(distinct)
            label = label_words(model.scores(words)[number], owner, t.n)
            size = len(model.languages)
            letters = np.bincount(owner * size + label, words.letters[number], t.n * size).reshape(t.n, size)
            written = pc.match_substring_regex(column, r"\pL").to_numpy(zero_copy_only=False)
            # letters of scripts outside the table have no count; such texts take the language of their words
            unsure = written & (letters.sum(1) == 0)
            letters[unsure] = np.bincount(owner * size + label, minlength=t.n * size).reshape(t.n, size)[unsure]
            best, total = letters.argmax(1), letters.sum(1)
            starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (label[1:] != label[:-1])] & written[owner]) if len(owner) else np.empty(0, int)
            counts = np.bincount(owner, minlength=t.n)
            first = np.cumsum(counts) - counts
            spans = np.bincount(owner[starts], minlength=t.n)
            end = np.where(np.r_[owner[starts][1:] == owner[starts][:-1], False], np.r_[starts[1:], 0], (first + counts)[owner[starts]]) if len(starts) else starts
            struct = pa.StructArray.from_arrays([pa.array(starts - first[owner[starts]], pa.int32()), pa.array(end - first[owner[starts]] - 1, pa.int32()),
                                                 names.take(pa.array(label[starts]))], ["first", "last", "lang"])
            kept = {c: batch.column(c) for c in batch.schema.names if c not in new}
            return pa.RecordBatch.from_pydict(kept | {
                "lang_pred": names.take(pa.array(np.where(written, best, size))),
                "score": pa.array(np.where(written, letters.max(1) / np.maximum(total, 1), 0.0)),
                "lang_spans": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(spans)], pa.int32()), struct)})
        return step
    schema = StructType([*docs.drop(*new).schema, *added])
    # every letter sequence of a slice has a row of scores, so slices are small
    return map_slices(docs, make, schema, text, slice_bytes=2 << 20)


def held_out(key: Column) -> Column:
    """A fifth of the rows, by a checksum of their key, that no model learns from."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, from a model that has not seen the held-out fifth."""
    docs = read(spark, base, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return detect(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
