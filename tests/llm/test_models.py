"""Tokens, packing, nearest vectors, languages, chat samples and the pipeline."""

import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loglens.llm import bpe, chat, language, nearest, packing, token_files

ODD = [None, "", " ", "  a  b ", "\n\n x\r\n", "naïve 中文 🙂 <|endoftext|> done", "a　b\x85c", "x" * 3000, "THE the The's 123½", "\x00 \t"]


@pytest.mark.parametrize("module, file", [(bpe, "byte_bpe_50k.json"), (token_files, "word_bpe_49k.json")])
def test_ids_equal_the_tokenizers_library(sf01, module, file):
    texts = ODD + pd.read_parquet(f"{sf01}/documents.parquet").text.tolist()[:300]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    lengths, ids = module.load().encode(pa.array(texts, pa.string()))
    ends = np.cumsum(lengths)
    assert [ids[e - n:e].tolist() for e, n in zip(ends, lengths)] == [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoding_and_decoding_columns(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    assert all(r.decoded == (r.text or "") for r in bpe.decode(bpe.encode(docs)).collect())


def test_token_files_hold_documents_in_order(spark, tmp_path):
    docs = spark.createDataFrame([(i * 7 % 50, t) for i, t in enumerate(ODD * 5)], "doc_id long, text string")
    token_files.write(docs, str(tmp_path / "ids"), files=4)
    got = token_files.summarize(spark, str(tmp_path / "ids")).orderBy("doc_id").toPandas()
    assert len(got) == 50 and list(got.start) == [0, *got.n_tokens.cumsum()[:-1]]


def test_packing_fills_every_sequence_once(spark):
    r = random.Random(1)
    rows = [(i, 0, 0, r.choice([100, 60, r.randint(1, 100)]), 0) for i in range(3000)]
    pieces = spark.createDataFrame(rows, packing.PIECE).selectExpr("*", "'x' AS part", "doc_id AS number", "'y' AS leaves", "'old' AS offset")
    got = packing.pack(pieces, capacity=100, per_partition=500).toPandas()
    assert sorted(got.doc_id) == list(range(3000)) and (got.number == got.doc_id).all() and set(got.part + got.leaves) == {"xy"}
    for _, own in got.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 100
    least = packing.least_sequences(np.array([x[3] for x in rows]), 100)
    assert got.sequence_id.nunique() <= 1.01 * least


def test_nearest_vectors_equal_a_full_search(spark):
    r = np.random.default_rng(1)
    vectors = np.concatenate([r.normal(size=(300, 8)), np.repeat(r.normal(size=(1, 8)), 60, 0), r.normal(size=(40, 8)) * 1e6]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [0.0] * 8), (1020, [float("nan")] * 8), (1030, [1.0, None] * 4), (1040, [float("inf")] * 8), (1050, [1.0, 2.0]), (0, vectors[0].tolist())]
    got = nearest.search(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=5, block_rows=64)
    every, ids = np.concatenate([vectors, vectors[:1]]).astype(float), np.array([*range(len(vectors)), 0])
    expected = Counter()
    for q in np.flatnonzero(ids % 10 == 0):
        distance = np.sqrt(((every - every[q]) ** 2).sum(1))
        near = [j for j in np.lexsort((ids, distance)) if j != q][:5]
        expected.update((ids[q], n, ids[j], distance[j]) for n, j in enumerate(near, 1))
    assert Counter(map(tuple, got.collect())) == expected


def test_query_blocks_are_not_copied_for_the_join(spark):
    rows = [(i, [float(i), 1.0]) for i in range(40)]
    found = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=2)
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        again = nearest.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=2)
        assert sorted(again.collect()) == sorted(found.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def best_labelling(scores, switch):
    value, back = scores[0].astype(float), []
    for s in scores[1:]:
        back.append([i if value[i] >= value.max() - switch else int(value.argmax()) for i in range(len(value))])
        value = np.maximum(value, value.max() - switch) + s
    path = [int(value.argmax())]
    for choice in reversed(back):
        path.append(choice[path[-1]])
    return path[::-1]


def test_labels_are_the_best_ones():
    r = np.random.default_rng(2)
    sizes = r.integers(0, 30, 200)
    text = np.repeat(np.arange(200), sizes)
    scores = (r.normal(size=(len(text), 3)) + 2 * np.eye(3)[np.arange(len(text)) // 7 % 3]).astype(np.float32)
    got = language.label_words(scores, text, 200, switch=4.0)
    total = lambda s, path: s[np.arange(len(s)), path].sum() - 4 * (np.diff(path) != 0).sum()
    for i in np.flatnonzero(sizes):
        own = scores[text == i]
        assert total(own, got[text == i]) == pytest.approx(total(own, np.array(best_labelling(own, 4.0))), abs=1e-3)


def test_languages_of_unseen_and_mixed_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    got = language.detect(docs.where(language.held_out(F.col("doc_id"))), model).toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97
    halves = {r.lang: " ".join(r.text.split()[:60]) for r in docs.where("length(text) > 1000").dropDuplicates(["lang"]).collect()}
    mixed = [(1, f"{halves['en']} {halves['de']} {halves['de']}"), (2, None), (3, "12 + 3"), (4, "中")]
    got = {r.doc_id: r for r in language.detect(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()}
    assert [s.lang for s in got[1].lang_spans] == ["en", "de"] and got[1].lang_pred == "de"
    assert (got[2].lang_pred, got[2].score, got[3].lang_pred) == ("und", 0.0, "und") and got[4].lang_pred in model.languages


def test_chat_windows_are_reversible_and_mask_each_target_once(spark):
    r = random.Random(1)  # turns made up for the test, full of marks
    parts = ["a", "<|", "<\\|", "<", "\\", "|", "<|im_end|>\n", "<|im_start|>", "\n", "é"]
    rows = [(c, t, "system" if t == 0 and c % 2 else r.choice(["user", "assistant"]), " ".join(r.choices(parts, k=r.randint(0, 30)))) for c in range(60) for t in range(1 + c % 9)]
    rows.append((99, None, None, None))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    written = chat.windows(turns, budget=150, history_tokens=80)
    read = written.select("conv_id", "window", "n_repeated", chat.read_turns(F.col("text")).alias("turns"),
                          F.transform("loss_spans", lambda s: chat.unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"]))).alias("loss")).toPandas()
    assert read.window.max() > 1 and read.n_repeated.max() == 3
    for c, own in read.sort_values("window").groupby("conv_id"):
        said = [(x[2] or "", x[3] or "") for x in rows if x[0] == c]
        assert [t for turns, n in zip(own.turns, own.n_repeated) for t in list(turns)[n:]] == [f"{a}\n{b}" for a, b in said]
        assert [t for loss in own.loss for t in loss] == [b for a, b in said if a == "assistant"]


def test_pipeline_on_small_and_empty_tables(spark, tmp_path):
    r = random.Random(5)
    vocabulary = ["".join(r.choices("abcdefghijklmnop", k=r.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(r.choices(vocabulary, k=80)) for _ in range(30)]
    rows = [(i, t, "en", "s", 0, "extra") for i, t in enumerate(texts + texts[:5] + [None, "", "few words"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length string")
    docs.write.parquet(str(tmp_path / "some/documents.parquet"))
    docs.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path / "some")).toPandas()
    assert sorted(got.doc_id) == list(range(30))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).collect() == []
