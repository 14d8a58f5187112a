"""Projections, filters and KPI queries against pandas versions."""

import hashlib
import json
import math
import re

import numpy as np
import pandas as pd

import reference_impl as ref
from helpers import assert_frames_match, log_view_pd
from loglens.plans import catalog as C
from test_sessions_series import enriched_pd


def test_parse_json_and_json_level_category(spark, base):
    v = log_view_pd(base)
    rules = ref.load_rules(base)
    rows, lc = [], []
    for mid, m in zip(v.message_id, v.message):
        obj = None
        if m is not None:
            try:
                obj = json.loads(m.strip())
            except ValueError:
                obj = None
        if isinstance(obj, dict):
            def txt(k):
                x = obj.get(k)
                if x is None:
                    return None
                return x if isinstance(x, str) else json.dumps(x)
            rows.append((mid, True, txt("LogLevel"), txt("Message"), txt("Category"), None))
            lvl_f, msg_f, cat_f = txt("LogLevel"), txt("Message") or "", txt("Category") or ""
            text = msg_f.lower()
        else:
            rows.append((mid, False, None, None, None, m))
            lvl_f, msg_f, cat_f, text = None, "", "", (m or "").lower()
        lvl = lvl_f if lvl_f else next((lab for k, lab in [("info", "Info"), ("fail", "Fail"), ("error", "Error"),
                                                            ("debug", "Debug"), ("warning", "Warning")] if k in text),
                                       "Não identificado")
        ctext = (msg_f + " " + cat_f).lower()
        cat = next((n for n, lv, kw in rules if lvl.lower() in lv or any(k in ctext for k in kw)), "Não categorizado")
        lc.append((mid, lvl, cat))
    exp = pd.DataFrame(rows, columns=["message_id", "is_json", "log_level_field", "message_field",
                                      "category_field", "message_text"])
    assert_frames_match(exp, C.parse_json_message(spark, base).toPandas(), "message_id",
                        ["is_json", "log_level_field", "message_field", "category_field", "message_text"])
    exp2 = pd.DataFrame(lc, columns=["message_id", "json_level", "json_category"])
    assert_frames_match(exp2, C.json_row_level_category(spark, base).toPandas(), "message_id",
                        ["json_level", "json_category"])


FIELDS = ["command", "container_id", "container_name", "created", "gl2_processing_error", "image_id",
          "image_name", "level", "LogLevel", "message", "source", "tag", "RequestPath", "cpu_valor", "mem_valor"]


def test_format_alert_row(spark, base):
    v = log_view_pd(base)
    bodies = []
    for _, r in v.iterrows():
        parts = []
        for f in FIELDS:
            x = r[f]
            if x is None or (isinstance(x, float) and math.isnan(x)):
                val = "N/A"
            else:
                val = (str(int(x)) if f == "level" else str(x)).strip() or "N/A"
            parts.append(f"**{f}:** {val}")
        bodies.append((r.message_id, "\n\n".join(parts)))
    exp = pd.DataFrame(bodies, columns=["message_id", "body"])
    assert_frames_match(exp, C.format_alert_row(spark, base).toPandas(), "message_id", ["body"])


def test_gelf_payload(spark, base):
    v = log_view_pd(base)
    got = C.gelf_payload(spark, base).toPandas().set_index("message_id")
    for _, r in v.head(300).iterrows():
        p = json.loads(got.loc[r.message_id, "payload"])
        assert p["version"] == "1.1"
        assert p["host"] == (r.source if r.source is not None else "Unknown")
        assert p["short_message"] == (r.message if r.message is not None else "")
        ts = r["timestamp"] if not pd.isna(r["timestamp"]) else r["received_at"]
        assert abs(p["timestamp"] - ts.timestamp()) < 1e-6
        if not pd.isna(r.level):
            assert p["level"] == int(r.level)
        if r.container_name is not None:
            assert p["_container_name"] == r.container_name


def fmt_ts(t):
    if pd.isna(t):
        return "NaT"
    s = t.strftime("%Y-%m-%d %H:%M:%S")
    return s + f".{t.microsecond:06d}" if t.microsecond else s


def test_store_ingest_hashes(spark, base, tmp_path):
    from loglens.plans import jobs
    rows = pd.read_parquet(f"{base}/log_rows.parquet")
    stored = set(pd.read_parquet(f"{base}/stored_logs.parquet").log_hash)
    exp = {}
    for t, s, m in zip(rows.timestamp, rows.source, rows.message):
        tt, ss, mm = fmt_ts(t), s if s is not None else "nan", m if m is not None else "nan"
        h = hashlib.md5((tt + ss + mm).encode("utf-8")).hexdigest()
        if h not in stored:
            exp[h] = (tt, ss, mm)
    root = str(tmp_path / "store")
    got = jobs.store_ingest(spark, base, root=root).toPandas()
    assert set(got.log_hash) == set(exp)
    for h, tt, ss, mm in zip(got.log_hash, got.timestamp, got.source, got.message):
        assert exp[h] == (tt, ss, mm)
    store = jobs.LogStore(spark, root, spark.read.parquet(f"{base}/stored_logs.parquet"))
    assert store.ingest(spark.read.parquet(f"{base}/log_rows.parquet")).count() == 0
    stored = lambda: sorted(r.log_hash for r in jobs.LogStore(spark, root).appended().select("log_hash").collect())
    values = spark.read.parquet(f"{root}/metric_values").count()
    assert jobs.store_ingest(spark, base, root=root).count() == 0
    assert stored() == sorted(exp) and spark.read.parquet(f"{root}/metric_values").count() == values


def test_a_replayed_batch_keeps_its_rows(spark, sf01, tmp_path):
    from loglens.plans import jobs
    rows = spark.read.parquet(f"{sf01}/log_rows.parquet").limit(300)
    store = jobs.LogStore(spark, str(tmp_path / "store"))
    first = store.ingest(rows, batch="1").count()
    assert first > 0 and store.ingest(rows, batch="1").count() == first == store.logs().count()
    assert store.ingest(rows, batch="2").count() == 0 and store.logs().count() == first


def test_file_integrity(spark, base):
    lines = pd.read_parquet(f"{base}/collector_lines.parquet").sort_values(["file_path", "line_no"])
    exp = lines.groupby("file_path").apply(
        lambda g: pd.Series({"lines": len(g), "sha256": hashlib.sha256(
            "".join(x + "\n" for x in g.line).encode("utf-8")).hexdigest()}), include_groups=False).reset_index()
    assert_frames_match(exp, C.file_integrity(spark, base).toPandas(), "file_path", ["lines", "sha256"])


def test_filters(spark, base):
    e = enriched_pd(base)
    keep = e[e.source.isin(["checkout-api", "edge-gw-01", "payments-svc"]) & e.log_level.isin(["Error", "Warning", "Fail"])
             & e.message.fillna("").str.lower().str.contains("timeout", regex=False)]
    assert set(C.filter_global(spark, base).toPandas().message_id) == set(keep.message_id)
    words = re.compile(r"(?i)\b(?:error|fail|critical|fatal|exception)\b")
    wd = e[[(bool(words.search(m or "")) or (not pd.isna(lv) and 0 <= lv <= 4)) and ll in ref.CRITICAL
            for m, lv, ll in zip(e.message, e.level, e.log_level)]]
    assert set(C.watchdog_filter(spark, base).toPandas().message_id) == set(wd.message_id)
    crit = e[e.log_level.str.lower().isin(["error", "fail", "critical", "fatal", "warning"])
             | (e.log_level == "Não identificado")].sort_values(["timestamp", "message_id"], na_position="last")
    assert list(C.critical_log_select(spark, base).toPandas().message_id) == list(crit.message_id[:5])


def test_newest_windows(spark, base):
    v = log_view_pd(base).reset_index(drop=True)
    T = v.timestamp.max()
    rec = v[v.timestamp >= T - pd.Timedelta(seconds=300)].sort_values(["timestamp", "message_id"],
                                                                       ascending=[False, True]).head(1000)
    assert list(C.log_export_fetch(spark, base).toPandas().message_id) == list(rec.message_id)
    met = v[(v.timestamp >= T - pd.Timedelta(seconds=300)) & v.message.fillna("").str.contains("METRIC")]
    assert set(C.metric_log_filter(spark, base).toPandas().message_id) == set(met.message_id)


def test_regex_probe_and_samples(spark, base):
    v = log_view_pd(base).reset_index(drop=True)
    pat = re.compile(r"took[=:]\s*[\d.]+s")
    hit = v[[bool(pat.search(m or "")) for m in v.message]].sort_values(["timestamp", "message_id"], na_position="last")
    got = C.regex_probe(spark, base).toPandas()
    assert list(got.message_id) == list(hit.message_id[:20])
    assert (got.total == len(hit)).all()
    assert [list(x) for x in got.matches] == [pat.findall(m) for m in hit.message[:20]]
    e = enriched_pd(base)
    cand = e[e.timestamp.notna() & e.message.notna()].copy()
    cand["h"] = [hashlib.md5(x.encode()).hexdigest() for x in cand.message_id]
    exp = cand.sort_values(["h", "message_id"]).head(2000)
    assert set(C.scatter_sample(spark, base).toPandas().message_id) == set(exp.message_id)
    ps = C.priority_sample(spark, base, budget=500).toPandas()
    assert len(ps) == min(500, len(e)) and ps.message_id.is_unique
    n_err = e.log_level.isin(list(ref.CRITICAL)).sum()
    assert ps.is_error.sum() == min(n_err, 500)


def test_kpis(spark, base):
    e = enriched_pd(base)
    lat = [ref.latency(m) for m in e.message]
    g = C.golden_signals(spark, base).toPandas().iloc[0]
    n_err = e.log_level.isin(["Error", "Fail"]).sum()
    assert g.traffic == len(e) and g.error_count == n_err
    assert np.isclose(g.error_rate_pct, 100 * n_err / len(e))
    vals = [x for x in lat if x is not None]
    assert np.isclose(g.avg_latency_ms, sum(vals) / len(vals))
    cs = e[e.container_name.notna()].groupby("container_name").agg(
        rows=("message_id", "size"), error_rows=("log_level", lambda s: s.isin(["Error", "Fail", "Critical"]).sum()))
    assert_frames_match(cs.reset_index(), C.container_stats(spark, base).toPandas(), "container_name",
                        ["rows", "error_rows"])
    lc = e.groupby("log_level").size().rename("count").reset_index()
    assert_frames_match(lc, C.level_counts(spark, base).toPandas(), "log_level", ["count"])


def test_api_and_cicd_kpis(spark, base):
    api = C.api_metrics(spark, base).toPandas()
    k = C.api_status_kpis(spark, base).toPandas().set_index("status_label")["count"]
    st = api.status
    assert k["total_2xx"] == st.between(200, 299).sum() and k["total_5xx"] == st.between(500, 599).sum()
    assert k["total_0"] == (st == 0).sum()
    if st.isna().any():
        assert k["N/A"] == st.isna().sum()
    top = api.groupby("endpoint").size().rename("count").reset_index().sort_values(
        ["count", "endpoint"], ascending=[False, True]).head(15)
    assert_frames_match(top, C.api_top_endpoints(spark, base).toPandas(), "endpoint", ["count"])
    ci = C.cicd_metrics(spark, base).toPandas()
    kp = C.cicd_kpis(spark, base).toPandas().iloc[0]
    assert kp.runs == len(ci) and kp.non_success == (ci.status != "Success").sum()
    pos = ci.duration_s[ci.duration_s > 0]
    assert (pd.isna(kp.avg_duration_s) and pos.empty) or np.isclose(kp.avg_duration_s, pos.mean())
    box = C.boxplot_stats(spark, base).toPandas().set_index(["kind", "name"])
    for stage, grp in ci.groupby("stage"):
        row = box.loc[("stage", stage)]
        assert np.isclose(row["median"], np.percentile(grp.duration_s, 50)) and row["n"] == len(grp)


def test_store_queries(spark, base):
    st = pd.read_parquet(f"{base}/stored_logs.parquet")
    ok = st.timestamp.str.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
    st["ts"] = pd.to_datetime(st.timestamp.where(ok), errors="coerce", format="mixed")
    sel = st[(st.source == "payments-svc") & st.message.str.contains("deadlock|timeout", case=False, regex=True)
             & (st.ts >= "2026-03-05") & (st.ts < "2026-03-13")]
    sel = sel.sort_values(["ts", "log_hash"], ascending=[False, True]).head(10000)
    assert list(C.store_search(spark, base).toPandas().log_hash) == list(sel.log_hash)
    rec = st.sort_values(["ts", "log_hash"], ascending=[False, True], na_position="last").head(50000)
    assert list(C.recent_logs(spark, base).toPandas().log_hash) == list(rec.log_hash)
    assert sorted(C.unique_sources(spark, base).toPandas().source) == sorted(st.source.unique())


def test_analysis_cache_lookup(spark, base):
    v = log_view_pd(base)
    cache = pd.read_parquet(f"{base}/analysis_cache.parquet").set_index("msg_hash")
    got = C.analysis_cache_lookup(spark, base).toPandas().set_index("message_id")
    for mid, m in zip(v.message_id, v.message):
        h = None if m is None else hashlib.md5(m.encode("utf-8")).hexdigest()
        hit = h is not None and h in cache.index
        assert got.loc[mid, "hit"] == hit
        score = cache.loc[h, "feedback_score"] if hit else None
        assert got.loc[mid, "feedback_score"] == (0 if score is None or pd.isna(score) else score)


def test_store_retention(spark, base):
    from loglens.operators import store as ST
    st = pd.read_parquet(f"{base}/stored_logs.parquet")
    ok = st.timestamp.str.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
    st["ts"] = pd.to_datetime(st.timestamp.where(ok), errors="coerce", format="mixed")
    st = st[st.ts.notna()]
    for days, max_rows, keep in [(30, 100_000, 50_000), (10, 100, 50)]:
        kept = st[st.ts >= st.ts.max() - pd.Timedelta(days=days)]
        if len(kept) > max_rows:
            kept = kept.sort_values(["ts", "log_hash"], ascending=[False, True]).head(keep)
        got = ST.retention(spark.read.parquet(f"{base}/stored_logs.parquet"), days, max_rows, keep).toPandas()
        assert sorted(got.log_hash) == sorted(kept.log_hash)
