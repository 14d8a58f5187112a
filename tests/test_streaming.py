"""Streaming jobs against their batch twins, and restarts from a checkpoint."""

import numpy as np
import pandas as pd

from helpers import assert_frames_match
from loglens.plans import catalog as C
from loglens.plans import jobs
from loglens.streaming import jobs as S
from loglens.streaming import watchdog


def test_stream_volume_matches_batch_and_restarts(spark, sf01, tmp_path):
    root = str(tmp_path / "vol")
    got = S.stream_volume(spark, sf01, root).toPandas()
    v = C.view(spark, sf01).filter("timestamp is not null").selectExpr(
        "source", "date_trunc('minute', timestamp) AS window_start").groupBy("source", "window_start").count()
    assert_frames_match(v.toPandas(), got, ["source", "window_start"], ["count"])
    again = S.stream_volume(spark, sf01, root).toPandas()
    assert_frames_match(got, again, ["source", "window_start"], ["count"])


def test_stream_sessions_are_closed_batch_sessions(spark, sf01, tmp_path):
    got = S.stream_sessions(spark, sf01, str(tmp_path / "s")).toPandas()
    batch = C.incident_sessions(spark, sf01).toPandas()
    wm = pd.Timestamp(C.view(spark, sf01).agg({"timestamp": "max"}).collect()[0][0]) - pd.Timedelta(minutes=10)
    closed = batch[batch.session_end <= wm]
    assert_frames_match(closed, got, ["source", "session_start"], ["session_end", "errors"])


def test_stream_rates_and_quantiles(spark, sf01, tmp_path):
    req = C.request_log_parse(spark, sf01).toPandas()
    req["window_start"] = req.logged_at.dt.floor("min")
    exp = req.groupby(["window_start", "status"]).size().rename("requests").reset_index()
    got = S.stream_rate_by_status(spark, sf01, str(tmp_path / "r")).toPandas()
    assert_frames_match(exp, got, ["window_start", "status"], ["requests"])
    assert ((got.rate - got.requests / 60).abs() < 1e-12).all()
    q = S.stream_latency_quantiles(spark, sf01, str(tmp_path / "q")).toPandas()
    assert q.requests.sum() == 5 * len(req)
    times, durations = req.logged_at.to_numpy(), req.duration_ms.to_numpy()
    for w in q.nlargest(20, "requests").itertuples():
        own = np.sort(durations[(times >= np.datetime64(w.window_start)) & (times < np.datetime64(w.window_end))])
        assert len(own) == w.requests
        for share, value in ((0.95, w.p95_ms), (0.99, w.p99_ms)):
            low, high = np.searchsorted(own, value, "left") + 1, np.searchsorted(own, value, "right")
            assert low <= high and low - 1 <= share * len(own) * 1.01 and high + 1 >= share * len(own) * 0.99


def test_stream_ingest_equals_batch_ingest(spark, sf01, tmp_path):
    streamed = S.stream_ingest_dedup(spark, sf01, str(tmp_path / "i")).toPandas()
    batch = jobs.store_ingest(spark, sf01, root=str(tmp_path / "b")).toPandas()
    assert set(streamed.log_hash) == set(batch.log_hash)
    assert streamed.log_hash.is_unique
    stored = set(pd.read_parquet(f"{sf01}/stored_logs.parquet").log_hash)
    assert not stored & set(streamed.log_hash)


def test_stream_alert_sink_matches_cooldown(spark, sf01, tmp_path):
    got = S.stream_alert_sink(spark, sf01, str(tmp_path / "a")).toPandas()
    batch = C.alert_cooldown(spark, sf01).toPandas()
    assert_frames_match(batch.assign(x=1), got.assign(x=1), ["source", "alert_time", "message_id"], ["x"])
    assert (got.title == "Watchdog: " + got.source).all()


def test_stream_watchdog_matches_batch_and_restarts(spark, base, tmp_path):
    root = str(tmp_path / "w")
    got = watchdog.watchdog_alerts(spark, base, root).toPandas()
    batch = C.watchdog_alerts(spark, base).toPandas()
    assert_frames_match(batch, got, "opened_at", ["resolved_at", "rows", "alert_message_id", "alert_source"])
    again = watchdog.watchdog_alerts(spark, base, root).toPandas()
    assert_frames_match(got, again, "opened_at", ["resolved_at", "rows", "alert_message_id", "alert_source"])


def test_stream_infra_health_matches_batch_and_restarts(spark, base, tmp_path):
    root = str(tmp_path / "h")
    got = S.infra_health_alerts(spark, base, root).toPandas()
    batch = C.infra_health_alerts(spark, base).toPandas()
    key = ["kind", "event_time", "message_id"]
    assert_frames_match(batch, got, key, ["event", "value"])
    again = S.infra_health_alerts(spark, base, root).toPandas()
    assert_frames_match(got, again, key, ["event", "value"])


def test_stream_zscore_matches_pandas(spark, base, tmp_path):
    import numpy as np
    v = C.view(spark, base).filter("timestamp is not null").selectExpr(
        "source", "date_trunc('minute', timestamp) AS m").groupBy("source", "m").count().toPandas()
    rows = []
    for src, g in v.groupby(v.source.fillna("\\0"), dropna=False):
        s = g.set_index("m")["count"].sort_index()
        s = s.reindex(pd.date_range(s.index.min(), s.index.max(), freq="min"), fill_value=0).astype(float)
        mean, sd = s.rolling(60, min_periods=1).mean(), s.rolling(60, min_periods=1).std()
        z = (s - mean) / sd
        z[(sd == 0) | sd.isna()] = np.nan
        for m, val in z[z > 3].items():
            rows.append((None if src == "\\0" else src, m, int(s[m]), val))
    exp = pd.DataFrame(rows, columns=["source", "window_start", "count", "z"])
    got = S.stream_zscore(spark, base, str(tmp_path / "z")).toPandas()
    exp["source"] = exp.source.fillna("<none>")
    got["source"] = got.source.fillna("<none>")
    assert_frames_match(exp, got, ["source", "window_start"], ["count", "z"], rtol=1e-7)


def test_streams_read_a_folder_of_part_files(spark, sf01, tmp_path):
    base = tmp_path / "tables"
    for name in ("log_rows", "access_lines", "category_rules"):
        spark.read.parquet(f"{sf01}/{name}.parquet").repartition(4).write.parquet(f"{base}/{name}.parquet")
    total = lambda path, n: S.stream_volume(spark, path, root=str(tmp_path / n)).agg({"count": "sum"}).first()[0]
    assert total(str(base), "folder") == total(sf01, "file")
    requests = lambda path, n: {tuple(r) for r in S.stream_rate_by_endpoint(spark, path, root=str(tmp_path / n)).collect()}
    assert requests(str(base), "folder_rates") == requests(sf01, "file_rates")
