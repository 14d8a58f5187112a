"""Streams that follow files and points: text logs, the live view, hourly request summaries."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from loglens.plans import catalog as C
from loglens.plans import request_history as H
from loglens.sources import tables as T
from loglens.streaming.live import LiveView, stream_live_filter
from loglens.streaming.log_files import follow_log_files


def test_lines_of_new_files_arrive_once(spark, tmp_path):
    """Made-up logs; a part that arrives later goes on with the line numbers of its log."""
    folder, root = tmp_path / "logs", str(tmp_path / "out")
    line = "2026-03-01 10:00:00,123 - ERROR - [svc] - no. {} - duration=5ms"
    seen = []
    for part, logs in enumerate([{"/var/a+b c.log": 3, "/var/x.log": 2}, {"/var/a+b c.log": 2}, {}]):
        for log, n in logs.items():
            first = sum(s[0] == log for s in seen)
            rows = [(line.format(first + i), log) for i in range(n)]
            spark.createDataFrame(rows, "value string, log string").coalesce(1).write.partitionBy("log").mode("append").text(str(folder))
            seen += [(log, first + i + 1, f"no. {first + i}") for i in range(n)]
        got = follow_log_files(spark, str(folder), root)
        assert sorted(map(tuple, got.select("file_path", "line_no", "message").collect())) == sorted(seen), part
        assert got.where("level = 'ERROR' AND duration_ms = 5 AND event_time IS NOT NULL").count() == len(seen)


def test_live_view_shows_the_newest_minutes(spark, base, tmp_path):
    everything = C.tsdb_pivot(T.in_file_order(spark.read.parquet(f"{base}/tsdb_points.parquet"))).toPandas()
    recent = everything[everything.point_time >= everything.point_time.max() - pd.Timedelta(minutes=5)]
    exp = recent[recent.level.isin(["ERROR", "WARNING"]) & recent.message.fillna("").str.contains("(?i)timeout|fail")]
    got = stream_live_filter(spark, base, str(tmp_path)).toPandas()
    assert sorted(map(str, got.itertuples(index=False))) == sorted(map(str, exp[got.columns].itertuples(index=False)))


def test_live_view_drops_old_points_and_keeps_first_values(spark, tmp_path):
    """Made-up points in three files, read by a view that keeps running."""
    from loglens.streaming.jobs import TSDB_SCHEMA
    base, view = str(tmp_path / "tables"), LiveView(spark, str(tmp_path / "tables"), str(tmp_path / "out"))
    at = lambda minute: pd.Timestamp("2026-03-01 10:00") + pd.Timedelta(minutes=minute)
    for n, (minute, text) in enumerate([(0, "timeout one"), (3, "timeout two"), (3, "timeout again"), (7, "timeout three")]):
        rows = [(at(minute).to_pydatetime(), "log_entry", "ERROR", "svc", None, "message", text, None)] * 2
        spark.createDataFrame(rows, TSDB_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/tsdb_points.parquet")
        if n == 0:
            view.start(processingTime="1 second")
        view.query.processAllAvailable()
        assert view.state().count() <= 2
    assert [r.message for r in view.rows().collect()] == ["timeout three", "timeout two"]
    view.stop()
    assert not view.query.isActive


def test_latencies_of_periods(spark, base, tmp_path):
    root = str(tmp_path / "hours")
    lines = spark.read.parquet(f"{base}/access_lines.parquet")
    H.add_hours(lines.where("hour(logged_at) % 3 = 0"), root)
    for _ in range(2):  # hours that are stored are not read again
        got = H.request_latency_history(spark, base, root).toPandas()
    r = C.request_log_parse(spark, base).toPandas()
    r["endpoint"] = r.path.str.split("?").str[0].str.replace("[0-9]+", "<NUM>", regex=True)
    for grain, unit in (("hour", "h"), ("day", "D"), ("month", "M")):
        start = r.logged_at.dt.to_period("M").dt.start_time if unit == "M" else r.logged_at.dt.floor(unit)
        groups = r.groupby([start.rename("period_start"), "method", "endpoint"])
        own = got[got.grain == grain].set_index(["period_start", "method", "endpoint"]).sort_index()
        exp = groups.agg(requests=("status", "size"), server_errors=("status", lambda s: s.between(500, 599).sum()), max_ms=("duration_ms", "max"))
        assert np.array_equal(own[exp.columns].to_numpy(float), exp.to_numpy(float)) and list(own.index) == list(exp.index)
        for key, durations in groups.duration_ms:
            ranked, n = np.sort(durations.to_numpy()), len(durations)
            for q in (50, 95, 99):
                low, high = np.searchsorted(ranked, own.loc[key, f"p{q}_ms"], "left") + 1, np.searchsorted(ranked, own.loc[key, f"p{q}_ms"], "right")
                assert low <= high and low - 0.01 * n - 1 <= q / 100 * n <= high + 0.01 * n + 1


def test_numbers_of_alerts_and_payloads(spark):
    from loglens.operators import enrich as E
    rows = spark.createDataFrame([(0.0005,), (12345678.25,), (93.5,), (float("nan"),), (float("inf"),), (1e-9,), (-2.5e10,)], "cpu_valor double")
    shown = [r[0] for r in rows.select(E.alert_value(rows, "cpu_valor")).collect()]
    assert shown == ["0.0005", "12345678.25", "93.5", "N/A", "Infinity", "0.000000001", "-25000000000.0"]
    full = rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (("source", "string"), ("message", "string"), ("timestamp", "timestamp"), ("received_at", "timestamp"), ("level", "int"))])
    assert [("_cpu_valor" in r[0]) for r in full.select(E.gelf_payload(full)).collect()] == [True, True, True, False, False, True, True]
