"""Sessions, cooldowns and volume series against sequential Python versions."""

import numpy as np
import pandas as pd

import reference_impl as ref
from helpers import assert_frames_match, log_view_pd
from loglens.plans import catalog as C

US = 1_000_000


def enriched_pd(base):
    e = ref.enrich(log_view_pd(base), base).reset_index(drop=True)
    e["t"] = to_us(e.timestamp)
    return e


def to_us(ts):
    epoch = pd.Timestamp("1970-01-01", tz="UTC")
    return [None if pd.isna(x) else (x - epoch) // pd.Timedelta(microseconds=1) for x in ts]


def error_rows(e, need_source=True):
    m = e.log_level.isin(list(ref.CRITICAL)) & e.timestamp.notna()
    if need_source:
        m &= e.source.notna()
    return e[m]


def test_incident_sessions(spark, base):
    e = error_rows(enriched_pd(base))
    rows = []
    for src, g in e.groupby("source"):
        for s, last, n in ref.sessions([int(x) for x in g.t], 600 * US):
            rows.append((src, s, last + 600 * US, n))
    exp = pd.DataFrame(rows, columns=["source", "s", "end", "errors"])
    got = C.incident_sessions(spark, base).toPandas()
    got["s"] = got.session_start.astype("datetime64[us]").astype("int64")
    got["end"] = got.session_end.astype("datetime64[us]").astype("int64")
    assert_frames_match(exp, got, ["source", "s"], ["end", "errors"])


def test_watchdog_alerts(spark, base):
    e = error_rows(enriched_pd(base), need_source=False).sort_values(["t", "message_id"])
    rows, cur = [], None
    for t, mid, src in zip(e.t, e.message_id, e.source):
        t = int(t)
        if cur and t - cur[1] <= 600 * US:
            cur = [cur[0], t, cur[2] + 1, mid, src]
        else:
            if cur:
                rows.append(cur)
            cur = [t, t, 1, mid, src]
    if cur:
        rows.append(cur)
    exp = pd.DataFrame([(r[0], r[1] + 600 * US, r[2], r[3], r[4]) for r in rows],
                       columns=["o", "r", "rows", "alert_message_id", "alert_source"])
    got = C.watchdog_alerts(spark, base).toPandas()
    got["o"] = got.opened_at.astype("datetime64[us]").astype("int64")
    got["r"] = got.resolved_at.astype("datetime64[us]").astype("int64")
    assert_frames_match(exp, got, "o", ["r", "rows", "alert_message_id", "alert_source"])


def test_alert_cooldown(spark, base):
    e = error_rows(enriched_pd(base))
    rows = []
    for src, g in e.groupby("source"):
        g = g.sort_values(["t", "message_id"])
        last, skipped = None, 0
        for t, mid in zip(g.t, g.message_id):
            t = int(t)
            if last is None or t - last >= 3600 * US:
                rows.append((src, t, mid, skipped))
                last, skipped = t, 0
            else:
                skipped += 1
    exp = pd.DataFrame(rows, columns=["source", "t", "message_id", "suppressed"])
    got = C.alert_cooldown(spark, base).toPandas()
    got["t"] = got.alert_time.astype("datetime64[us]").astype("int64")
    assert_frames_match(exp, got, ["source", "t", "message_id"], ["suppressed"])


def test_infra_health_alerts(spark, base):
    import re
    v = log_view_pd(base).reset_index(drop=True)
    v = v[v.message.fillna("").str.contains("METRIC") & v.timestamp.notna()].copy()
    v["t"] = to_us(v.timestamp)
    rows = []
    for kind, col, pat in [("cpu", "cpu_valor", r"CPU: (\d+(?:\.\d+)?)"), ("mem", "mem_valor", r"Memory: (\d+(?:\.\d+)?)")]:
        vals = []
        for t, mid, c, m in zip(v.t, v.message_id, v[col], v.message):
            if c is not None and not pd.isna(c):
                x = float(c)
            else:
                a = re.search(pat, m or "")
                x = float(a.group(1)) if a else None
            if x is not None:
                vals.append((int(t), mid, x))
        in_alert, last = False, None
        for t, mid, x in sorted(vals):
            if x > 90:
                if not in_alert or t - last >= 3600 * US:
                    rows.append((kind, "alert", t, x, mid))
                    last = t
                in_alert = True
            elif in_alert:
                rows.append((kind, "recovered", t, x, mid))
                in_alert = False
    exp = pd.DataFrame(rows, columns=["kind", "event", "t", "value", "message_id"])
    got = C.infra_health_alerts(spark, base).toPandas()
    got["t"] = got.event_time.astype("datetime64[us]").astype("int64")
    assert_frames_match(exp, got, ["kind", "t", "message_id"], ["event", "value"])


def minute_series(base):
    v = log_view_pd(base)
    ts = v.timestamp.dropna().dt.floor("min")
    counts = ts.value_counts().sort_index()
    full = pd.date_range(counts.index.min(), counts.index.max(), freq="min")
    return counts.reindex(full, fill_value=0)


def test_volume_anomalies(spark, base):
    s = minute_series(base).astype(float)
    mean = s.rolling(60, min_periods=1).mean()
    sd = s.rolling(60, min_periods=1).std()
    z = (s - mean) / sd
    z[(sd == 0) | sd.isna()] = np.nan
    hit = z[z > 3]
    exp = pd.DataFrame({"bucket_start": hit.index.tz_localize(None) if hit.index.tz else hit.index,
                        "count": s[hit.index].astype(int).values, "z": hit.values})
    assert_frames_match(exp, C.volume_anomalies(spark, base).toPandas(), "bucket_start", ["count", "z"], rtol=1e-7)


def test_volume_timeline_and_decimate(spark, base):
    v = log_view_pd(base)
    ts = v.timestamp.dropna()
    span = (ts.max() - ts.min()).total_seconds()
    step = 60 if span < 3600 else 300 if span < 86400 else 3600
    b = pd.Series([x // 1_000_000 // step * step for x in to_us(ts)], index=ts.index)
    counts = b.value_counts().sort_index()
    full = range(int(counts.index.min()), int(counts.index.max()) + 1, step)
    series = counts.reindex(full, fill_value=0)
    exp = pd.DataFrame({"bucket_start": pd.to_datetime(list(series.index), unit="s"), "count": series.values})
    got = C.volume_timeline(spark, base).toPandas()
    assert_frames_match(exp, got, "bucket_start", ["count"])
    n = len(exp)
    k = n // 500 if n > 500 else 1
    dec = exp.iloc[[i for i in range(n) if i % k == 0]]
    assert_frames_match(dec, C.timeline_decimate(spark, base).toPandas(), "bucket_start", ["count"])


def test_activity_heatmap(spark, base):
    ts = log_view_pd(base).timestamp.dropna()
    short = (ts.max() - ts.min()).total_seconds() <= 86400
    if short:
        exp = ts.groupby([ts.dt.hour, ts.dt.minute]).size()
        exp.index.names = ["hour", "minute"]
    else:
        exp = ts.groupby([ts.dt.date, ts.dt.hour]).size()
        exp.index.names = ["day", "hour"]
    exp = exp.rename("count").reset_index()
    got = C.activity_heatmap(spark, base).toPandas()
    key = ["hour", "minute"] if short else ["day", "hour"]
    assert_frames_match(exp, got, key, ["count"])


def test_forecast_linear(spark, base):
    ts = log_view_pd(base).timestamp.dropna()
    span = (ts.max() - ts.min()).total_seconds()
    step = 1 if span < 60 else 10 if span < 300 else 60
    b = pd.Series([x // 1_000_000 // step * step for x in to_us(ts)], index=ts.index)
    counts = b.value_counts().sort_index()
    full = np.arange(int(counts.index.min()), int(counts.index.max()) + 1, step)
    y = counts.reindex(full, fill_value=0).values.astype(float)
    slope, icept = np.polyfit(full - full[0], y, 1)
    got = C.forecast_linear(spark, base).toPandas()
    hist = got[got.kind == "history"].sort_values("bucket_start")
    fc = got[got.kind == "forecast"].sort_values("bucket_start")
    assert np.allclose(hist.value.values, y)
    fut = full[-1] + step * np.arange(1, 61)
    assert np.allclose(fc.value.values, np.maximum(0, icept + slope * (fut - full[0])), rtol=1e-6, atol=1e-6)
    trend = "rising" if slope > 0.05 else "falling" if slope < -0.05 else "stable"
    assert set(got.trend) == {trend}
    k = C.forecast_kpis(spark, base).toPandas().iloc[0]
    assert abs(k.last_history - y[-1]) < 1e-9 and k.slope_warning == (abs(slope) > 0.1)


def test_periodicity_finds_planted_period(spark, tmp_path):
    """Log rows made up for the test: bursts every 30 minutes over two days."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    start = pd.Timestamp("2026-03-01", tz="UTC")
    times, ids = [], []
    for minute in range(2 * 24 * 60):
        n = 1 + (6 if minute % 30 == 0 else 0)
        for j in range(n):
            times.append(start + pd.Timedelta(minutes=minute, seconds=j))
            ids.append(f"{minute:06d}{j:02d}")
    from loglens.sources.tables import LOG_ROW_SCHEMA
    df = spark.createDataFrame(pd.DataFrame({"message_id": ids, "timestamp": times}).assign(
        source="svc", message="tick"))
    for f in LOG_ROW_SCHEMA.fields:
        if f.name not in df.columns:
            from pyspark.sql import functions as F
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df.select(*[f.name for f in LOG_ROW_SCHEMA.fields]).write.parquet(str(tmp_path / "log_rows.parquet"))
    got = C.periodicity(spark, str(tmp_path)).toPandas().sort_values("strength", ascending=False)
    assert len(got) >= 1
    assert abs(got.period_min.iloc[0] - 30.0) < 0.5
    assert pa and pq


def test_cooldown_chain_on_dense_made_up_times(spark):
    """Candidate times made up for the test: dense, evenly spaced and with bursts."""
    from loglens.operators.cooldown import cooldown_alerts
    import random
    rnd = random.Random(7)
    times = sorted(set([i * 600_000_000 for i in range(200)] + [rnd.randrange(0, 200 * 600_000_000) for _ in range(500)]))
    sparse = sorted(set(rnd.randrange(0, 400 * 3_600_000_000) for _ in range(60)))
    rows = [("k", t, f"id{t}", 1 + (t % 3 == 0)) for t in times] + [("s", t, f"s{t}", 1) for t in sparse]
    df = spark.createDataFrame(rows, "source string, t long, message_id string, _n long")
    got = cooldown_alerts(df, "source", 3_600_000_000).orderBy("source", "t").collect()
    exp = []
    for key in ("k", "s"):
        last, skipped = None, 0
        for _, t, mid, n in (r for r in rows if r[0] == key):
            if last is None or t - last >= 3_600_000_000:
                exp.append((key, t, skipped))
                last, skipped = t, n - 1
            else:
                skipped += n
    assert [(r.source, r.t, r.suppressed) for r in got] == exp
