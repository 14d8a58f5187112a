"""Range joins, positions, trace lookups, dependencies and latency statistics."""

import re

import numpy as np
import pandas as pd

import reference_impl as ref
from helpers import assert_frames_match, log_view_pd
from loglens.plans import catalog as C
from test_sessions_series import enriched_pd, error_rows


def test_context_logs(spark, base):
    e = enriched_pd(base)
    rows = e[e.timestamp.notna() & e.source.notna()]
    by_src = {s: g for s, g in rows.groupby("source")}
    out = []
    for _, ev in error_rows(e).iterrows():
        g = by_src[ev.source]
        d = (g.t.astype("int64") - ev.t)
        hit = g[d.abs() <= 300 * 1_000_000]
        for mid, dd in zip(hit.message_id, d[hit.index]):
            out.append((ev.message_id, mid, dd / 1e6))
    exp = pd.DataFrame(out, columns=["event_message_id", "message_id", "offset_s"])
    assert_frames_match(exp, C.context_logs(spark, base).toPandas(), ["event_message_id", "message_id"], ["offset_s"])


def test_context_nearest(spark, base):
    e = enriched_pd(base)
    rows = e[e.timestamp.notna() & e.source.notna()].sort_values(["source", "t", "message_id"])
    out = []
    for src, g in rows.groupby("source"):
        ids = list(g.message_id)
        pos = {m: i for i, m in enumerate(ids)}
        for mid, lv in zip(g.message_id, g.log_level):
            if lv in ref.CRITICAL:
                p = pos[mid]
                for q in range(max(0, p - 25), min(len(ids), p + 25)):
                    out.append((mid, ids[q], q - p))
    exp = pd.DataFrame(out, columns=["event_message_id", "message_id", "relative"])
    assert_frames_match(exp, C.context_nearest(spark, base).toPandas(), ["event_message_id", "message_id"],
                        ["relative"])


def test_explorer_prepare_rank(spark, base):
    e = enriched_pd(base)
    pri = {"Fail": 0, "Error": 1, "Warning": 2, "Info": 3, "Debug": 4}
    e["priority"] = [pri.get(x, 5) for x in e.log_level]
    e["neg_t"] = [None if t is None else -t for t in e.t]
    e = e.sort_values(["priority", "neg_t", "message_id"], na_position="last")
    e["rank"] = np.arange(1, len(e) + 1)
    got = C.explorer_prepare(spark, base).toPandas()
    assert_frames_match(e[["message_id", "priority", "rank"]], got, "message_id", ["priority", "rank"])
    row = got.set_index("message_id").loc[e.message_id.iloc[0]]
    assert "_" in row.log_id


def test_explorer_page(spark, base):
    e = enriched_pd(base)
    e["has_trace"] = [bool(ref.UUID.search(m or "") or re.search(r"(?i)TraceId[:=]\s*[a-f0-9]{32}", m or ""))
                      for m in e.message]
    e["is_error"] = e.log_level.isin(list(ref.CRITICAL))
    e["neg_t"] = [None if t is None else -t for t in e.t]
    e = e.sort_values(["has_trace", "is_error", "neg_t", "message_id"], ascending=[False, False, True, True],
                      na_position="last")
    e["position"] = np.arange(1, len(e) + 1)
    exp = e.iloc[100:150][["message_id", "position"]]
    assert_frames_match(exp, C.explorer_page(spark, base).toPandas(), "message_id", ["position"])


def test_pattern_priority_sort(spark, base):
    pats = C.log_patterns(spark, base).toPandas()
    pats["preferred"] = [bool({"edge-gw-01", "checkout-api"} & set(s)) for s in pats.sources]
    pats = pats.sort_values(["preferred", "last_seen", "signature"], ascending=[False, False, True])
    pats["rank"] = np.arange(1, len(pats) + 1)
    assert_frames_match(pats, C.pattern_priority_sort(spark, base).toPandas(), "signature", ["preferred", "rank"])


def norm_tid(m):
    if m is None:
        return None
    a = ref.UUID.search(m)
    t = a.group(0) if a else None
    if t is None:
        b = re.search(r"(?i)TraceId[:=]\s*([a-f0-9]{32})", m)
        t = b.group(1) if b else None
    return None if t is None else t.lower().replace("-", "")


def test_trace_summary_top_and_lookup(spark, base):
    e = enriched_pd(base)
    e["tid"] = [norm_tid(m) for m in e.message]
    tr = e[e.tid.notna()]
    g = tr.groupby("tid")
    exp = pd.DataFrame({"events": g.size(), "services": g.source.nunique(),
                        "errors": g.log_level.agg(lambda s: s.isin(list(ref.CRITICAL)).sum())}).reset_index()
    got = C.trace_summary(spark, base).toPandas().rename(columns={"trace_id": "tid"})
    assert_frames_match(exp, got, "tid", ["events", "services", "errors"])
    top = exp.sort_values(["events", "tid"], ascending=[False, True]).head(15)
    got_top = C.top_traces(spark, base).toPandas().rename(columns={"trace_id": "tid"})
    assert_frames_match(top, got_top, "tid", ["events"])
    out = []
    for i in top.tid:
        for mid, t, m in zip(e.message_id, e.tid, e.message):
            if t == i or (m is not None and i in m.lower().replace("-", "")):
                out.append((i, mid))
    exp_l = pd.DataFrame(out, columns=["trace_id", "message_id"]).assign(x=1)
    assert_frames_match(exp_l, C.trace_lookup(spark, base).toPandas().assign(x=1), ["trace_id", "message_id"], ["x"])


def test_service_dependencies(spark, base):
    v = log_view_pd(base)
    v = v[v.source.notna()]
    names = sorted(set(s for s in v.source if len(s) > 3))
    canon = {}
    for n in names:
        canon.setdefault(n.lower(), n)
    pat = re.compile("|".join(re.escape(n) for n in sorted(names, key=lambda s: (-len(s), s))), re.I)
    counts = {}
    for src, m in zip(v.source, v.message):
        targets = [canon[a.group(0).lower()] for a in pat.finditer(m or "")]
        targets += [a.group(0) for a in ref.IPV4.finditer(m or "")]
        targets += [a.group(1) for a in re.finditer(r"https?://([\w\-.]+)(?::\d+)?", m or "")]
        for t in targets:
            if t != src:
                counts[(src, t)] = counts.get((src, t), 0) + 1
    exp = pd.DataFrame([(s, t, c) for (s, t), c in counts.items()], columns=["source", "target", "count"])
    got = C.service_dependencies(spark, base).toPandas()
    assert_frames_match(exp, got, ["source", "target"], ["count"])
    w = C.dependency_edges_weighted(spark, base).toPandas()
    mx = exp["count"].max()
    exp_w = exp[exp["count"] >= 2].assign(weight=lambda d: 1 + 4 * d["count"] / mx)
    assert_frames_match(exp_w, w, ["source", "target"], ["count", "weight"])


def test_latency_statistics(spark, base):
    v = log_view_pd(base).reset_index(drop=True)
    v["lat"] = [ref.latency(m) for m in v.message]
    lat = v[v.lat.notna()]
    s = C.latency_summary(spark, base).toPandas().iloc[0]
    x = lat.lat.to_numpy(dtype=float)
    assert s["count"] == len(x)
    for name, q in [("p50", 50), ("p90", 90), ("p95", 95), ("p99", 99)]:
        assert np.isclose(s[name], np.percentile(x, q))
    assert np.isclose(s["std"], np.std(x, ddof=1))
    slow = lat[lat.lat > 1000]
    exp = slow.groupby("source", dropna=False).lat.agg(["count", "mean", "max", lambda a: np.percentile(a, 95)])
    exp.columns = ["slow_count", "avg_latency", "max_latency", "p95_latency"]
    got = C.bottlenecks(spark, base).toPandas()
    assert_frames_match(exp.reset_index(), got, "source", ["slow_count", "avg_latency", "max_latency", "p95_latency"])
    hist = C.latency_histogram(spark, base).toPandas()
    assert hist["count"].sum() == len(x) and hist.bin.between(1, 30).all()


def test_hourly_latency_percentiles_rank_bound(spark, base):
    v = log_view_pd(base).reset_index(drop=True)
    v["lat"] = [ref.latency(m) for m in v.message]
    v = v[v.lat.notna() & v.timestamp.notna() & v.source.notna()].copy()
    v["hour"] = v.timestamp.dt.floor("h").dt.tz_localize(None)
    got = C.hourly_latency_percentiles(spark, base).toPandas()
    got["hour"] = got.hour_start.astype("datetime64[us]")
    groups = {k: np.sort(g.lat.to_numpy()) for k, g in v.groupby(["source", "hour"])}
    assert len(got) == len(groups)
    for _, r in got.iterrows():
        vals = groups[(r.source, r.hour)]
        n = len(vals)
        assert r.n == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for q, col in [(0.5, "p50"), (0.95, "p95"), (0.99, "p99")]:
            lo = np.searchsorted(vals, r[col], side="left") + 1
            hi = np.searchsorted(vals, r[col], side="right")
            assert hi >= lo, f"{col} is not a value of the group"
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
