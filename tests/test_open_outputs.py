"""Queries whose output shape is chosen here: checked against Python versions, planted data or invariants."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import reference_impl as ref
from helpers import assert_frames_match
from loglens.operators import extract as XT
from loglens.operators import signatures as G
from loglens.operators import timeseries as TS
from loglens.plans import catalog as C
from loglens.plans import jobs
from loglens.sources.tables import LOG_ROW_SCHEMA
from test_sessions_series import enriched_pd

def logged(spark, rows):
    """Enriched log rows made up for the test: (second, source, level, message)."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"{i:06d}", start + dt.timedelta(seconds=s), *rest) for i, (s, *rest) in enumerate(rows)],
                                 "message_id string, timestamp timestamp, source string, log_level string, message string")


def test_stack_paths_of_each_format(spark):
    # tracebacks made up for the test
    python = 'Traceback (most recent call last):\n  File "/app/main.py", line 3, in run\n  File "C:\\lib\\db.py", line 9, in read\nKeyError: 1'
    java = "exception: Boom\n\tat a.b.Inner.call(Inner.java:3)\n\tat a.Outer.run(Outer.java:9)"
    net = "Error: Boom\n   at Shop.Cart.Add(Item item) in Cart.cs:line 4"
    long = "Error " + "x" * 200
    rows = [(0, "s", "Error", python), (1, "s", "Error", java), (2, "s", "Warning", java.replace("\n", "\\n")), (3, "s", "Error", net),
            (4, None, "Error", long + " 12 a"), (5, None, "Error", long + " 7 b"), (6, "s", "Info", python), (7, "s", "Error", None), (8, "s", "Error", " ")]
    got = {r.message_id: (r.stack_trace, r.depth) for r in XT.stack_paths(logged(spark, rows)).collect()}
    assert got == {
        "000000": ("main.py:run;db.py:read", 2), "000001": ("a.Outer.run;a.b.Inner.call", 2), "000002": ("a.Outer.run;a.b.Inner.call", 2),
        "000003": ("Shop.Cart.Add", 1), "000004": (f"Unknown;{long} <NUM> a", 2), "000005": (f"Unknown;{long} <NUM> b", 2)}


def test_stack_trace_metrics_count_every_error_and_warning(spark, base):
    e = enriched_pd(base)
    e = e[e.log_level.isin(list(ref.CRITICAL) + ["Warning"]) & (e.message.fillna("").str.strip(" ") != "")]
    got = C.stack_trace_metrics(spark, base).toPandas()
    assert got["count"].sum() == len(e) and got.stack_trace.is_unique
    top = C.top_stacks(spark, base).toPandas()
    assert list(top["count"]) == sorted(got["count"], reverse=True)[:len(top)]


def synthetic_logs(spark, path, per_minute):
    """Log rows made up for the test: a given number of rows in each minute."""
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"{i:06d}{j:03d}", start + dt.timedelta(minutes=i, seconds=j % 60), "svc", "tick")
            for i, n in enumerate(per_minute) for j in range(int(n))]
    df = spark.createDataFrame(rows, "message_id string, timestamp timestamp, source string, message string")
    for f in LOG_ROW_SCHEMA.fields:
        if f.name not in df.columns:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df.select(*[f.name for f in LOG_ROW_SCHEMA.fields]).write.parquet(f"{path}/log_rows.parquet")


def test_holt_winters_held_out_accuracy(spark, tmp_path):
    minutes = np.arange(8 * 60)
    truth = 20 + 0.01 * minutes + 8 * np.sin(2 * np.pi * minutes / 60)
    train, held = truth[:7 * 60], truth[7 * 60:]
    synthetic_logs(spark, str(tmp_path), np.round(train))
    got = C.forecast_holt_winters(spark, str(tmp_path)).toPandas()
    fc = got[got.kind == "forecast"].sort_values("bucket_start").value.to_numpy()
    assert len(fc) == 60
    naive = np.abs(held - train[-1]).mean()
    err = np.abs(held - fc).mean()
    assert err < 1.5 and err < naive / 2
    hist = got[got.kind == "history"]
    assert len(hist) == len(train)


def test_rca_evidence_shows_a_planted_incident(spark):
    # an incident made up for the test: timeouts start in the last hour, one error is as frequent as before
    tail = "y" * 600
    rows = [(60 * i, "web", "Error", f"Error: disk {i} slow") for i in range(121)]
    rows += [(7200 - 10 * i, f"db{i % 3}", "Error", f"timeout Error after {i} ms {tail}a") for i in range(150)]
    rows += [(7100, "db0", "Error", f"timeout Error after 5 ms {tail}b"), (7150, "web", "Info", "fine"), (100, "web", "Info", "fine")]
    got = G.rca_evidence(logged(spark, rows)).orderBy("rank").toPandas()
    assert list(got["count"]) == [150, 60, 1] and list(got.count_before) == [0, 60, 0] and list(got.sources) == [3, 1, 1]
    assert got.example_message[0] == f"timeout Error after 149 ms {tail}a"
    assert set(got.window_rows) == {212} and set(got.window_errors) == {211}


def test_rca_evidence_of_the_tables(spark, base):
    got = C.rca_evidence(spark, base).toPandas()
    assert 1 <= len(got) <= 10 and (got["count"].sum() <= got.window_errors).all()


def test_volume_anomalies_with_a_row_from_1970(spark):
    # volumes made up for the test: a burst after steady minutes, and one stray time
    rows = [(60 * i + j, "s", "Info", "m") for i in range(90) for j in range(30 if i == 80 else 2 + i % 2)]
    view = logged(spark, rows)
    stray = view.limit(1).withColumn("timestamp", F.timestamp_seconds(F.lit(0)))
    plain, odd = (TS.volume_anomalies(v).toPandas() for v in (view, view.unionByName(stray)))
    assert len(plain) == 1 and plain["count"][0] == 30
    assert set(plain.bucket_start) <= set(odd.bucket_start)


def test_store_sections_round_trip(spark, base, tmp_path):
    got = jobs.store_sections_export(spark, base, out=str(tmp_path / "sections")).toPandas()
    assert set(got.section) == {"collected_logs", "metric_definitions", "metric_values", "rum_events", "ai_cache"}
    assert got.round_trip_equal.all()
    assert (got.rows_written == got.rows_read).all()
