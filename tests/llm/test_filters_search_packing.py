"""Filter audit, ranked search and cost-balanced packing against plain versions, on rows made up for the test."""

import math
import os
import random
import re
from collections import Counter
from itertools import permutations
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from loglens.llm import cost_packing, filter_audit, language, ranked_search

TEXTS = [None, "", " \t", "one", "One one", "#x y", "Ünï cödé 中文", "ABC DEF", "the cat", "THE cat, the dog!"]


def documents(n, seed):
    """Rows (doc_id, text, lang, id, mask) with copies, near copies and odd texts; the last two columns are in no one's way."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Big", "$5", "naïve"]
    texts = list(TEXTS)
    while len(texts) < n:
        old = r.choice(texts) or ""
        texts.append(r.choice([old, old + " more", " ".join(r.choices(words, k=r.choice([5, 120, 300])))]))
    r.shuffle(texts)
    return [(i * 3, t, r.choice(["en", "de", None]), "x", "y") for i, t in enumerate(texts)]


COLUMNS = "doc_id long, text string, lang string, id string, mask string"


def failed(rows):
    seen, out = set(), []
    for _, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen}
        seen.add(text)
        out.append({k for k, v in fails.items() if v})
    return out


def test_filter_audit(spark):
    rows = documents(300, 1)
    labels = [(i, k % 2, k % 3 % 2) for k, (i, *_) in enumerate(rows) if k % 4] + [(rows[1][0], 0, 0), (None, 1, 1)]
    got = filter_audit.audit(spark.createDataFrame(rows, COLUMNS).repartition(5), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(x.part, x.filter_order, x.step): tuple(x)[3:] for x in got.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley").collect()}
    good, toxic = ({i for i, *x in labels if x[c] == 1} for c in (0, 1))
    docs = [(lang or "", i, f) for (i, _, lang, *_), f in zip(sorted(rows), failed(rows))]
    exp, shares = {}, Counter()
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [d for d in docs if d[0] == part], []
            for step, letter in enumerate(order, 1):
                now, again = [d for d in left if letter in d[2]], sum(letter in d[2] for d in gone)
                left, gone = [d for d in left if letter not in d[2]], gone + now
                shares[part, letter] += len(now)
                exp[part, order, step] = (len(left), len(now), again, sum(d[0] == part and d[2] == {letter} for d in docs),
                                          sum(d[1] in good for d in now), sum(d[1] in toxic for d in now))
    assert got == {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in exp.items()}


def test_copies_by_ranges_of_texts(spark, monkeypatch):
    """Long common beginnings, so that ranges need longer prefixes; small tries, so that copies travel."""
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 2000)
    r = random.Random(2)
    rows = [(i, "x" * 200 + r.choice("ab") * r.randint(1, 40), None, None, None) for i in range(400)] + [(None, "x", None, None, None)] * 2
    got = {x["id"]: x["mask"] >> 4 & 1 for x in filter_audit.failures(spark.createDataFrame(rows, COLUMNS).repartition(4)).collect()}
    seen = set()
    for i, text, *_ in rows[:400]:
        assert got[i] == (text in seen)
        seen.add(text)
    assert got[None] == 0


def test_trie_holds_smallest_ids():
    trie, r, least = filter_audit.Trie(), random.Random(3), {}
    for _ in range(3000):
        text, key = bytes(r.choices(b"ab", k=r.randint(0, 9))), r.randint(0, 10**6)
        least[text] = min(key, least.get(text, key))
        assert trie.insert(text, key)[1] == least[text]


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE_ROWS", 100)
    monkeypatch.setattr(ranked_search, "LEAF_ROWS", 8)
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 3)
    rows = documents(500, 4)
    queries = [(i, text) for i, text in enumerate(["the CAT", "w1 w2 w3 w3 Big", "naïve w5", "", None, "absent", "5", "w7 " * 50])] + [(0, "dog"), (None, "w1")]
    found = ranked_search.search(spark.createDataFrame(rows, COLUMNS).repartition(3), spark.createDataFrame(queries, "item_id long, text string"))
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    held = {i: Counter(terms(text)) for i, text, *_ in rows if terms(text)}
    total, holders = sum(c.total() for c in held.values()), Counter(t for c in held.values() for t in c)
    exp = []
    for item in {i for i, _ in queries if i is not None}:
        scores = []
        for doc, c in held.items():
            m = 10 + 90 * c.total() * len(held) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                                for t in {t for i, text in queries if i == item for t in terms(text)} if c[t]), doc))
        exp += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:10], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(exp)


@pytest.mark.parametrize("operator", [lambda d: ranked_search.search(d, d.selectExpr("doc_id AS item_id", "text")), cost_packing.pack,
                                      lambda d: filter_audit.audit(d, d.selectExpr("doc_id", "1 AS quality", "0 AS toxic"))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], COLUMNS)).collect() == []


def test_without_labelled_texts_every_language_is_unknown(spark):
    for rows in ([], [(1, "some text", None, None, None), (2, None, "en", None, None)]):
        docs = spark.createDataFrame(rows, COLUMNS)
        assert [(r.lang_pred, r.score, r.lang_spans) for r in language.detect(docs, language.learn(docs)).collect()] == [("und", 0.0, [])] * len(rows)


def test_packed_sequences_are_full(spark):
    rows = documents(400, 5) + [(9000, "long word " * 9000, None, None, None), (9001, None, None, None, None)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4") for i, text, *_ in rows}
    got = cost_packing.pack(spark.createDataFrame(rows, COLUMNS).repartition(2)).toPandas()
    for doc, pieces in got.sort_values("start").groupby("doc_id"):
        assert list(pieces.start) == [0, *pieces.length.cumsum()[:-1]] and pieces.length.sum() == len(ids[doc]) == pieces.doc_tokens.iloc[0]
        assert [crc32(ids[doc][a:a + n]) for a, n in zip(pieces.start, pieces.length)] == list(pieces.ids_crc32)
    assert set(got.doc_id) == set(ids)
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        size = pieces.length.sum()
        assert list(pieces.offset) == [0, *pieces.length.cumsum()[:-1]] and (size == 4096 or size < 4096 and size & size - 1 == 0)


def test_costs_of_sequences_are_alike():
    r = random.Random(6)
    lengths = [min(4000, int(r.lognormvariate(6, 1.2)) + 1) for _ in range(4000)]
    costs = Counter()
    for _, _, length, sequence, _ in cost_packing.place(lengths):
        costs[sequence] += cost_packing.cost(length)
    full = np.array([costs[s] for s in range(sum(lengths) // 4096)])
    in_order, costs = Counter(), Counter()
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        in_order[start // 4096] += cost_packing.cost(length)
    assert full.std() < 0.5 * np.array(list(in_order.values())[:-1]).std()
