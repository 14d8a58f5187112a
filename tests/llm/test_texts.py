"""Quality measures, secrets and shared lines against plain Python versions, on texts made up for the test."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from loglens.llm import lines, quality, secrets
from loglens.llm.text_arrays import Texts

SCHEMA = "doc_id long, text string, n_lines long, batch string"


def random_texts(parts, n, longest=30, seed=1):
    r = random.Random(seed)
    return [None, "", "\n", " "] + ["".join(r.choice(parts) for _ in range(r.randint(0, longest))) for _ in range(n)]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    rows = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(rows) - len(set(rows)), len(covered)


def test_measures():
    texts = random_texts(["a ", "b ", "c\n", "é ", "\n", "\t", "a b a b a b ", "x y z x y z\n", "#", "  ", "中"], 3000)
    t = Texts(pa.array(texts, pa.string()))
    got = zip(t.n_words().tolist(), t.per_text(t.inside & t.first_bytes).tolist(), t.repeated_lines().tolist(), t.repeated_words().tolist())
    assert list(got) == [plain_measures(x) for x in texts]


def test_verdicts_do_not_depend_on_the_order_of_rules():
    column = pa.array(random_texts(["some words ", "MORE ", "and # ", "so so so ", "line\n", "other plain words here "], 500, 40), pa.string())
    rules = quality.BASE_RULES + quality.STYLE_RULES
    verdict = quality.passes(column, list(rules))
    assert 0 < verdict.sum() < len(column)
    assert (verdict == quality.passes(column, list(rules[::-1]))).all()
    assert set(quality.cascade_order(column, rules)) == set(rules)


def test_good_documents_keep_all_their_columns(spark):
    good = "Plain words that say one thing after another without any need to repeat it."
    docs = spark.createDataFrame([(1, good, 7, "x"), (1, good, 7, "x"), (2, None, None, None), (3, "", 0, ""), (4, "Buy $$$ now! " * 30, 1, "y")], SCHEMA)
    assert [tuple(r) for r in quality.keep_good(docs).collect()] == [(1, good, 7, "x")] * 2
    assert quality.keep_good(docs.limit(0)).collect() == []


def plain_secrets(text):
    text, out = text or "", []
    for m in re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        out += [(m.start(), 0, m.end())] * (len(m[2]) >= 12)
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def test_known_forms_of_secrets():
    # pieces of invented credentials
    texts = random_texts(["token", "toKen", "ſecret", "SECRET", "api_key", " ", "=", ":", '"', "'", "é", "AKIA", "ABCDEFGH12345678", "0123456789abcdef",
                          "deadbeef", "xyz.abc/def+g=", "\n", "q" * 12, "A1"], 5000, 14)
    got = [[s for s in spans if s[1] < 3] for spans in secrets.find(pa.array(texts, pa.string()))]
    assert got == [plain_secrets(x) for x in texts]


@pytest.mark.parametrize("alphabet, least", [("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.9), ("0123456789ABCDEF", 0.8)])
def test_random_tokens_are_told_from_names(alphabet, least):
    r = random.Random(2)
    tokens = ["".join(r.choices(alphabet, k=40)) for _ in range(300)]  # invented keys
    assert sum(bool(secrets.discoveries([(0, t)])) for t in tokens) >= least * 300
    names = ["_".join(r.choices(["user", "Account", "manager", "list", "Index", "value", "2024"], k=7)) for _ in range(300)]
    assert sum(bool(secrets.discoveries([(0, n)])) for n in names) <= 6


@pytest.mark.parametrize("alphabet, length", [("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 20), ("0123456789ABCDEF", 32)])
def test_ordinary_long_tokens_do_not_hide_a_secret(alphabet, length):
    r = random.Random(5)
    words = ["user", "account", "manager", "list", "index", "value", "2024", "src", "main", "config"]
    names = [(100 * i, r.choice("/_-").join(r.choices(words, k=7))) for i in range(1, 1000)] + [(200000, "-" * 60)]
    tokens = [(0, "".join(r.choices(alphabet, k=length))) for _ in range(30)]  # invented keys
    alone = sum(token in secrets.discoveries([token]) for token in tokens)
    assert alone >= 24
    assert sum(token in secrets.discoveries([token, *names]) for token in tokens) == alone


def test_secrets_are_replaced(spark):
    # an invented password and hexadecimal key
    docs = spark.createDataFrame([(1, 'é password = "abcdefghijkl1" and 0123456789abcdef01 end', 1, "x"), (2, None, 2, "y"), (3, "plain", 3, None)], SCHEMA)
    assert [r.text for r in secrets.redact(docs).orderBy("doc_id").collect()] == ['é [SECRET]" and [SECRET] end', None, "plain"]


def test_shared_lines_stay_in_the_last_document(spark):
    shared, pair, short = "This very line is in many documents", "only two documents hold this line", "short line"
    texts = {1: f"{shared}\nown line one\n {shared.upper()}\t", 2: f"{pair}\n{shared}\n{short}", 3: f"{pair}\n{short}", 4: f"{shared}\n{short}\n{shared}", 5: None, 6: ""}
    docs = spark.createDataFrame([(i, t, 99, "x") for i, t in texts.items()], SCHEMA)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.batch) for r in lines.drop_shared_lines(docs, counts=True).collect()}
    assert got == {1: ("own line one", 3, 2, "x"), 2: (f"{pair}\n{short}", 3, 1, "x"), 3: (texts[3], 2, 0, "x"), 4: (texts[4], 3, 0, "x"), 5: (None, 1, 0, "x"), 6: ("", 1, 0, "x")}
    assert {r.n_lines for r in lines.drop_shared_lines(docs).collect()} == {99}
    assert lines.drop_shared_lines(docs.limit(0)).collect() == []


def test_a_repeated_document_counts_once(spark):
    shared, twice = "This line stands in three documents", "This line stands in two documents, one of them repeated"
    docs = spark.createDataFrame([(1, f"{shared}\n{twice}", 0, "x")] * 3 + [(2, f"{shared}\n{twice}", 0, "x"), (3, shared, 0, "x")], SCHEMA)
    got = sorted((r.doc_id, r.text) for r in lines.drop_shared_lines(docs).collect())
    assert got == [(1, twice)] * 3 + [(2, twice), (3, shared)]


def test_runs_merge_by_level(spark):
    runs = lines.LineRuns(merge_at=2)
    for i in range(5):
        runs.add(spark.createDataFrame([(bytearray(b"a"), i), (bytearray([i]), i)], "key binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert [(bytes(r.key), r.documents, r["last"]) for r in runs.shared().collect()] == [(b"a", 5, 4)]
