"""The stored log view, and queries that read it or keep tables of their own, against pandas."""

import hashlib

import numpy as np
import pandas as pd

from helpers import assert_frames_match, log_view_pd, naive_utc
from loglens.plans import catalog as C
from loglens.plans import jobs, log_view
from test_sessions_series import enriched_pd

CRITICAL = ["Error", "Fail", "Critical", "Fatal"]


def scan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)


def test_filters_reach_the_files(spark, sf01, capsys):
    assert "In(log_level" in scan_of(C.filter_global(spark, sf01), capsys)
    assert "GreaterThanOrEqual(timestamp" in scan_of(C.metric_log_filter(spark, sf01), capsys)


def test_view_follows_new_files(spark, sf01, tmp_path):
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet")
    path = str(tmp_path / "log_rows.parquet")
    rows.limit(50).write.parquet(path)
    first = log_view.stored(spark, str(tmp_path))
    assert first.count() == first.select("message_id").distinct().count() > 0
    rows.write.mode("append").parquet(path)
    assert log_view.stored(spark, str(tmp_path)).count() == rows.select("message_id").distinct().count()
    assert log_view.refresh(spark, str(tmp_path)).count() == rows.select("message_id").distinct().count()


def test_parts_of_a_large_batch_follow_its_size(spark, sf01, tmp_path, monkeypatch):
    monkeypatch.setattr(log_view, "TASK_BYTES", 500_000)
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet")
    rows.write.parquet(str(tmp_path / "log_rows.parquet"))
    view = log_view.stored(spark, str(tmp_path))
    assert len(view.inputFiles()) > max(4, rows.count() * log_view.ROW_BYTES // 500_000 - 1)
    assert view.count() == rows.select("message_id").distinct().count()


def test_parts_grow_before_rows_are_sorted_to_deal_them_out(spark, sf01):
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet")
    parts = [log_view.build(rows, size << 30).rdd.getNumPartitions() for size in (5, 50, 100)]
    assert parts == [80, 200, 320]


def test_a_later_application_adds_only_new_files(spark, sf01, tmp_path):
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet")
    base, ids = str(tmp_path), lambda df: sorted(r[0] for r in df.select("message_id").collect())
    days = [rows.where(f"day(received_at) % 3 = {d}") for d in range(3)]
    days[0].coalesce(1).write.parquet(f"{base}/log_rows.parquet")
    first = log_view.stored(spark, base)
    files = set(first.inputFiles())
    log_view._current.clear()  # what a new application starts with
    again = log_view.stored(spark, base)
    assert set(again.inputFiles()) == files and ids(again) == ids(days[0].distinct())
    # a new file that repeats rows of an old one
    days[1].union(days[0].limit(100)).coalesce(1).write.mode("append").parquet(f"{base}/log_rows.parquet")
    more = log_view.stored(spark, base)
    assert files < set(more.inputFiles()) and ids(more) == ids(days[0].union(days[1]).distinct())
    # files that are gone: the view starts anew
    days[2].write.mode("overwrite").parquet(f"{base}/log_rows.parquet")
    assert ids(log_view.stored(spark, base)) == ids(days[2].distinct())


def test_a_batch_that_stopped_midway_comes_again(spark, sf01, tmp_path):
    from pyspark.sql import functions as F
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet").withColumn("file", F.lit("a"))
    parts, root = rows.randomSplit([0.5, 0.5], seed=1), str(tmp_path)
    for number, part in [(0, parts[0]), (0, parts[0]), (1, parts[1]), (1, parts[1])]:
        log_view.add_rows(part, number, root)
    assert log_view.read_rows(spark, root).count() == rows.select("message_id").distinct().count()
    assert log_view.arrivals(spark, root).agg(F.sum("rows"), F.sum("added")).first() == (rows.count(), rows.select("message_id").distinct().count())


def test_alert_table(spark, base):
    got = C.alert_table_row(spark, base).toPandas().set_index("message_id").body
    e = enriched_pd(base)
    assert len(got) == len(e)
    for r in e.head(500).itertuples():
        message = r.message or ""
        shown = message if len(message) <= 300 else message[:300] + "..."
        assert got[r.message_id].startswith("| Campo | Valor |\n|---|---|\n| **Timestamp** | ")
        assert got[r.message_id].endswith(f"| **Level** | {r.log_level} |\n| **Container** | {r.container_name or 'N/A'} |\n| **Message** | {shown} |\n")


def test_vitals_trend(spark, base):
    rum = C.rum_metrics(spark, base).toPandas()
    rum = rum[(rum.type == "vital") & rum.timestamp.notna()]
    rum = rum[rum.timestamp >= rum.timestamp.max() - pd.Timedelta(days=7)]
    exp = rum.groupby([rum.timestamp.dt.date, "name"]).value.agg(["count", "mean", "median", lambda v: np.percentile(v, 75)])
    got = C.rum_vitals_trend(spark, base).toPandas().set_index(["day", "name"]).sort_index()
    assert list(got.index) == list(exp.index)
    assert np.allclose(got.to_numpy(float), exp.to_numpy(float))


def test_trace_hops(spark, base):
    traces = C.trace_id_extract(spark, base).toPandas().set_index("message_id").trace_id
    e = enriched_pd(base).reset_index(drop=True)
    e["trace"] = e.message_id.map(traces).str.replace("-", "").str.lower()
    e = e[e.trace.notna() & e.timestamp.notna() & e.source.notna()].sort_values(["trace", "timestamp", "message_id"])
    before = e.groupby("trace")[["source", "timestamp"]].shift()
    hop = before.source.notna() & (before.source != e.source)
    h = pd.DataFrame({"from_source": before.source, "to_source": e.source, "trace": e.trace, "bad": e.log_level.isin(CRITICAL),
                      "gap": (e.timestamp - before.timestamp) / pd.Timedelta(milliseconds=1)})[hop]
    got = C.trace_hops(spark, base).toPandas().set_index(["from_source", "to_source"]).sort_index()
    exp = h.groupby(["from_source", "to_source"]).agg(hops=("gap", "size"), traces=("trace", "nunique"), avg_gap_ms=("gap", "mean"),
                                                      p95_gap_ms=("gap", lambda v: np.percentile(v, 95)), error_hops=("bad", "sum"))
    assert list(got.index) == list(exp.index)
    assert np.allclose(got.to_numpy(float), exp.to_numpy(float))


def test_reconciliation_after_ingestion(spark, base, tmp_path):
    stored = spark.read.parquet(f"{base}/stored_logs.parquet")
    got = C.store_reconciliation(spark, base).toPandas()
    assert got.stored.sum() == stored.select("log_hash").distinct().count() and got.missing.sum() > 0
    assert (got.exported == got.in_both + got.missing).all() and (got.stored == got.in_both + got.extra).all()
    jobs.store_ingest(spark, base, root=str(tmp_path))
    from loglens.operators.store import reconcile
    after = reconcile(spark.read.parquet(f"{base}/log_rows.parquet"), jobs.LogStore(spark, str(tmp_path), stored).logs()).toPandas()
    assert after.missing.sum() == 0 and after.exported.sum() == got.exported.sum()


def test_whole_records(spark, base):
    from loglens.operators.extract import whole_records
    lines = spark.read.parquet(f"{base}/collector_lines.parquet")
    got = C.multiline_log_records(spark, base).toPandas()
    assert got.lines.sum() == lines.count()
    # small blocks carry starts across many of them
    again = whole_records(lines, block=3).toPandas()
    key = ["file_path", "first_line"]
    pd.testing.assert_frame_equal(got.sort_values(key, ignore_index=True), again.sort_values(key, ignore_index=True))
    # made-up lines of one file
    text = ["  at start", "2026-03-01 10:00:00,123 - ERROR - [svc] - broken - duration=5ms", "  at a.b(C)", "", "2026-03-01 10:00:01,000 - INFO - [svc] - fine"]
    some = spark.createDataFrame([("f", 10 * i, t) for i, t in enumerate(text)], "file_path string, line_no long, line string")
    assert [(r.first_line, r.lines, r.level, r.duration_ms, r.message) for r in whole_records(some, block=20).orderBy("first_line").collect()] == [
        (0, 1, "unknown", None, "  at start"), (10, 3, "ERROR", 5, "broken\n  at a.b(C)\n"), (40, 1, "INFO", None, "fine")]


def test_deleting_a_definition_deletes_its_samples(spark, base, tmp_path):
    got = jobs.metric_definition_delete(spark, base, out=str(tmp_path)).toPandas()
    defs, values = (pd.read_parquet(f"{base}/{t}.parquet") for t in ("metric_defs", "metric_values"))
    left = defs[defs.name != "cpu_percent"]
    assert len(got) == values.metric_id.isin(left.metric_id).sum() < len(values)
    assert spark.read.parquet(f"{tmp_path}/metric_defs.parquet").count() == len(left)


def test_cache_update(spark, base, tmp_path):
    got = jobs.analysis_cache_update(spark, base, out=str(tmp_path / "one")).toPandas().set_index("msg_hash")
    old = pd.read_parquet(f"{base}/analysis_cache.parquet")
    e = enriched_pd(base)
    errors = {hashlib.md5(m.encode()).hexdigest() for m in e[e.log_level.isin(CRITICAL)].message.dropna()}
    assert set(got.index) == errors | set(old.msg_hash) and got.index.is_unique
    often = e.message.value_counts()
    assert (got[got.original_message.isin(often[often > 1].index)].feedback_score == 1).all()
    assert (got.loc[list(errors)].ai_response == "Analysis: " + got.loc[list(errors)].original_message).all()
    assert jobs.analysis_cache_update(spark, base, out=str(tmp_path / "none"), clear=True).count() == 0


def test_rollup_takes_days_again(spark, base, tmp_path):
    e = C.enriched(spark, base)
    whole = naive_utc(jobs.hourly_log_rollup(spark, base, out=str(tmp_path / "whole")).toPandas())
    assert whole["rows"].sum() == len(log_view_pd(base))
    days = [r.day for r in e.selectExpr("to_date(received_at) AS day").distinct().collect()]
    early = e.where(e.received_at < str(sorted(days)[len(days) // 2]))
    path = str(tmp_path / "parts")
    for part in (early, e.join(early.select("message_id"), "message_id", "left_anti"), early):
        jobs.add_to_rollup(part, path)
    parts = naive_utc(jobs.read_rollup(spark, path).toPandas())
    jobs.add_to_rollup(early, str(tmp_path / "early"))
    following = naive_utc(jobs.hourly_log_rollup(spark, base, out=str(tmp_path / "early")).toPandas())
    key = ["hour_start", "source", "log_level", "category"]
    for df in (whole, parts, following):
        df["key"] = df[key].astype(str).agg("|".join, axis=1)
    for df in (parts, following):
        assert_frames_match(whole, df, "key", ["rows", "latencies", "latency_sum_ms", "latency_max_ms"])
