"""Classes of near copies against all pairs, on documents made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest

from loglens.llm import near_copies
from loglens.llm.text_arrays import Texts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for k, y in enumerate(b, 1):
            new.append(min(new[-1] + 1, row[k] + 1, row[k - 1] + (x != y)))
        row = new
    return row[-1]


def edited(words, n, r, vocabulary):
    out = list(words)
    for _ in range(n):
        i, how = r.randrange(len(out) + 1), r.random()
        if how < 0.6 and out:
            out[i % len(out)] = r.choice(vocabulary)
        elif how < 0.8:
            out.insert(i, r.choice(vocabulary))
        elif out:
            out.pop(i % len(out))
    return out


@pytest.mark.parametrize("vocabulary", ["abcdefgh", [f"w{i}" for i in range(300)]])
def test_alignment_equals_edit_distance(vocabulary):
    r = random.Random(3)
    for _ in range(400):
        a = r.choices(vocabulary, k=r.randint(0, 60))
        b = edited(a, r.randint(0, 15), r, vocabulary)
        distance = edits(a, b)
        assert near_copies.similar(a, b) == (distance <= int(0.2 * max(len(a), len(b)) + 1e-9))
        x, y = (np.array([hash(w) % 2**31 for w in words], np.int64) for words in sorted((a, b), key=len))
        for limit in (len(y) - len(x), len(y) - len(x) + 4):
            assert near_copies.aligned(x, y, limit) == near_copies.aligned_by_bits(x, y, limit) == (distance <= limit)


def test_classes(spark):
    r = random.Random(4)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage = r.choices(vocabulary, k=60)
    groups = [[r.choices(vocabulary, k=r.randint(120, 400)) + passage] for _ in range(40)]
    for group in groups[:20]:
        group += [edited(group[0], len(group[0]) // 40, r, vocabulary) for _ in range(r.randint(1, 6))]
        group += [group[0]] * r.randint(0, 3)
    numbered = [(g, words) for g, group in enumerate(groups) for words in group]
    r.shuffle(numbered)
    rows = [(i, " ".join(words), "x", "y") for i, (_, words) in enumerate(numbered)]
    odd = [(900, None, "x", "y"), (901, "", "x", "y"), (902, " \n", "x", "y"), (903, "one", "x", "y"), (904, " one\n", "x", "y"), (None, "one", "x", "y")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, id string, class string")
    first = {}
    for i, (g, _) in enumerate(numbered):
        first.setdefault(g, i)
    expected = {i: first[g] for i, (g, _) in enumerate(numbered) if len(groups[g]) > 1} | {900: 900, 901: 900, 902: 900, 903: 903, 904: 903}
    assert {x["id"]: x["class"] for x in near_copies.classes(docs).collect()} == expected
    kept = near_copies.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted(-1 if x.doc_id is None else x.doc_id for x in kept.collect()) == sorted([*first.values(), 900, 903, -1])
    assert near_copies.classes(docs.limit(0)).collect() == []


@pytest.mark.parametrize("replaced, recall", [(10, 0.999), (15, 0.995), (20, 0.98)])
def test_keys_find_pairs_up_to_the_accepted_edits(replaced, recall):
    r = random.Random(5)
    vocabulary, pairs = [f"w{i}" for i in range(5000)], []
    for _ in range(1000):
        a = r.choices(vocabulary, k=100)
        b = list(a)
        for i in r.sample(range(100), replaced):
            b[i] = r.choice(vocabulary)
        pairs.append((" ".join(a), " ".join(b)))
    x, y = (near_copies.ordered_keys(Texts(pa.array(texts))) for texts in zip(*pairs))
    assert (x == y).any(axis=1).mean() >= recall


def test_a_common_passage_hides_no_copies(spark):
    r = random.Random(6)
    vocabulary = [f"w{i}" for i in range(2000)]
    passage, rows = r.choices(vocabulary, k=70), []
    for i in range(40):
        own = r.choices(vocabulary, k=30)
        copy = [r.choice(vocabulary) if k % 2 else word for k, word in enumerate(own)]
        rows += [(i, " ".join(passage + own)), (100 + i, " ".join(passage + copy))]
    got = {x["id"]: x["class"] for x in near_copies.classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i + more: i for i in range(40) for more in (0, 100)}


def test_counts_rule_out_texts_that_share_only_a_passage(spark):
    r = random.Random(7)
    vocabulary = [f"w{i}" for i in range(500)]
    passage, texts = r.choices(vocabulary, k=560), []
    for _ in range(20):
        whole = passage + r.choices(vocabulary, k=240)
        texts += [whole, edited(whole, 150, r, vocabulary)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    group = near_copies.sketch(docs, "text", "doc_id").selectExpr("*", "id AS class", "0 AS block").toArrow()
    found = near_copies.possible_pairs(group, False)
    pairs = set(zip(found["a"].to_pylist(), found["b"].to_pylist()))
    similar = {(a, b) for a in range(40) for b in range(a + 1, 40) if near_copies.similar(texts[a], texts[b])}
    assert len(similar) >= 20 and similar <= pairs
    assert len(pairs) < 0.25 * 40 * 39 / 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(139, 7), (200, 201), (201, 200), (300, 300)]
    got = {x["id"]: x["class"] for x in near_copies.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in [*range(51), *range(100, 140)]} | {200: 200, 201: 200}
