"""Enrichment and extraction compared with row-by-row Python versions of the rules."""

import math
import re

import pandas as pd

import reference_impl as ref
from helpers import assert_frames_match, log_view_pd
from loglens.plans import catalog as C


def test_enrich_logs(spark, base):
    exp = ref.enrich(log_view_pd(base), base)
    exp["message_length"] = [None if m is None else len(m) for m in exp.message]
    got = C.enrich_logs(spark, base).toPandas()
    assert_frames_match(exp, got, "message_id", ["log_level", "category", "message_length"])


def test_category_counts_sum_to_rows(spark, base):
    got = C.category_counts(spark, base).toPandas()
    assert got["count"].sum() == len(log_view_pd(base))


def test_mask_pii_and_idempotence(spark, base):
    def mask(m):
        if m is None:
            return None
        m = re.sub(r"\d{3}\.\d{3}\.\d{3}-\d{2}", "***.***.***-**", m)
        m = re.sub(r"[\w.-]+@[\w.-]+\.\w+", "*****@*****.***", m)
        return ref.IPV4.sub("***.***.***.***", m)
    v = log_view_pd(base)
    exp = pd.DataFrame({"message_id": v.message_id, "masked_message": [mask(m) for m in v.message]})
    got = C.mask_pii(spark, base).toPandas()
    assert_frames_match(exp, got, "message_id", ["masked_message"])
    assert all(m is None or mask(m) == m for m in got.masked_message)


def test_trace_id(spark, base):
    def tid(m):
        if m is None:
            return None
        a = ref.UUID.search(m)
        if a:
            return a.group(0)
        b = re.search(r"(?i)TraceId[:=]\s*([a-f0-9]{32})", m)
        return b.group(1) if b else None
    v = log_view_pd(base)
    exp = pd.DataFrame({"message_id": v.message_id, "trace_id": [tid(m) for m in v.message]})
    assert_frames_match(exp, C.trace_id_extract(spark, base).toPandas(), "message_id", ["trace_id"])


def test_latency(spark, base):
    v = log_view_pd(base)
    rows = [(i, ref.latency(m)) for i, m in zip(v.message_id, v.message) if ref.latency(m) is not None]
    exp = pd.DataFrame(rows, columns=["message_id", "latency_ms"])
    assert_frames_match(exp, C.latency_extract(spark, base).toPandas(), "message_id", ["latency_ms"])


def num_after(p, m):
    a = re.search(p + r"\s*[:=]\s*(\d+(\.\d+)?)", m or "")
    return float(a.group(2)) if a else None


def real(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def test_system_metrics(spark, base):
    v = log_view_pd(base)
    rows = []
    for i, m, c, me in zip(v.message_id, v.message, v.cpu_valor, v.mem_valor):
        cpu = real(c) if real(c) is not None else num_after(r"(?i)(cpu|load|processor)", m)
        mem = real(me) if real(me) is not None else num_after(r"(?i)(memory|mem|ram)", m)
        d, n = num_after(r"(?i)(disk|storage|hdd)", m), num_after(r"(?i)(network|net|bw)", m)
        if any(x is not None for x in (cpu, mem, d, n)):
            rows.append((i, cpu, mem, d, n))
    exp = pd.DataFrame(rows, columns=["message_id", "cpu", "mem", "disk", "network"])
    assert_frames_match(exp, C.system_metrics(spark, base).toPandas(), "message_id",
                        ["cpu", "mem", "disk", "network"])


def test_api_metrics(spark, base):
    v = log_view_pd(base)
    rows = []
    for i, m in zip(v.message_id, v.message):
        m = m or ""
        a = re.search(r"\b(GET|POST|PUT|DELETE|PATCH|HEAD|OPTIONS)\s+([^\s?]+)", m)
        if a:
            meth, ep = a.group(1), a.group(2)
        else:
            b = re.search(r"RequestPath[:=]\s*(\S+)", m)
            if not b:
                continue
            meth, ep = "RPC", b.group(1)
        s = re.search(r"(?:^|\s|status[:=]\s*)([1-5]\d{2})(?:\s|$)|status[:=]\s*(0)(?!\d)", m)
        rows.append((i, meth, ep, int(s.group(1) or s.group(2)) if s else None))
    exp = pd.DataFrame(rows, columns=["message_id", "method", "endpoint", "status"])
    assert_frames_match(exp, C.api_metrics(spark, base).toPandas(), "message_id", ["method", "endpoint", "status"])


def test_cicd_metrics(spark, base):
    v = log_view_pd(base)
    rows = []
    for i, m in zip(v.message_id, v.message):
        if m is None or not re.search(r"(?i)pipeline|build|deploy|release|ci/cd|test run", m):
            continue
        st = "Unknown"
        for pat, lab in [(r"(?i)success|pass|completed", "Success"), (r"(?i)fail|error|broken", "Failure"),
                         (r"(?i)start|running|progress", "In Progress")]:
            if re.search(pat, m):
                st = lab
        sg, low = "General", m.lower()
        for w, lab in [("build", "Build"), ("test", "Test"), ("deploy", "Deploy")]:
            if w in low:
                sg = lab
        a = re.search(r"(?i)(duration|took|time)[:\s]+(\d+(\.\d+)?)\s*(s|ms|m)", m)
        d = 0.0
        if a:
            val, u = float(a.group(2)), a.group(4).lower()
            d = val if u == "s" else val / 1000 if u == "ms" else val * 60
        rows.append((i, st, sg, d))
    exp = pd.DataFrame(rows, columns=["message_id", "status", "stage", "duration_s"])
    assert_frames_match(exp, C.cicd_metrics(spark, base).toPandas(), "message_id", ["status", "stage", "duration_s"])


def test_rum_metrics(spark, base):
    v = log_view_pd(base)
    rows = []
    for i, m in zip(v.message_id, v.message):
        if m is None:
            continue
        ev = [(a.start(), "vital", a.group(1), float(a.group(2)), m[:50])
              for a in re.finditer(r"\b(LCP|FID|CLS|FCP|TTFB|INP)\s*[:=]\s*(\d+(\.\d+)?)", m)]
        ev += [(a.start(), "js_error", a.group(1), 1.0, None) for a in re.finditer(r"\b(\w*Error)\b(?=:|\s)", m)]
        for k, e in enumerate(sorted(ev)):
            rows.append((i, k + 1, *e[1:]))
    exp = pd.DataFrame(rows, columns=["message_id", "ordinal", "type", "name", "value", "details"])
    got = C.rum_metrics(spark, base).toPandas()
    assert_frames_match(exp, got, ["message_id", "ordinal"], ["type", "name", "value", "details"])


def test_url_host(spark, base):
    v = log_view_pd(base)
    rows = [(i, k + 1, a.group(1)) for i, m in zip(v.message_id, v.message)
            for k, a in enumerate(re.finditer(r"https?://([\w\-.]+)(?::\d+)?", m or ""))]
    exp = pd.DataFrame(rows, columns=["message_id", "ordinal", "host"])
    assert_frames_match(exp, C.url_host(spark, base).toPandas(), ["message_id", "ordinal"], ["host"])


def test_security_ips(spark, base):
    e = ref.enrich(log_view_pd(base), base)
    tot, err = {}, {}
    for m, lv in zip(e.message, e.log_level):
        for a in ref.IPV4.finditer(m or ""):
            tot[a.group(0)] = tot.get(a.group(0), 0) + 1
            err[a.group(0)] = err.get(a.group(0), 0) + (lv in ("Error", "Fail"))
    rows = []
    for ip, n in tot.items():
        r = err[ip] / n
        rows.append((ip, n, err[ip], r, "Critical" if r > 0.5 and n > 5 else "Suspect" if r > 0.2 else "Normal"))
    exp = pd.DataFrame(rows, columns=["ip", "total_logs", "error_count", "error_rate", "status"])
    assert_frames_match(exp, C.security_ips(spark, base).toPandas(), "ip",
                        ["total_logs", "error_count", "error_rate", "status"])


def test_request_log_parse(spark, base):
    a = pd.read_parquet(f"{base}/access_lines.parquet")
    pat = re.compile(r"^([A-Z]+) (\S+) - (\d{3}) \(([\d.]+)ms\)$")
    n = 0
    for line in a.line:
        g = pat.search(line)
        if g and not g.group(2).endswith(("/health", "_stcore/health", "/metrics")):
            n += 1
    assert C.request_log_parse(spark, base).count() == n


def test_custom_metrics(spark, base):
    v = log_view_pd(base)
    defs = pd.read_parquet(f"{base}/metric_defs.parquet")
    rows = []
    for _, d in defs.iterrows():
        pat = re.compile(d.regex)
        for i, m in zip(v.message_id, v.message):
            if m is None:
                continue
            a = pat.search(m)
            if not a:
                continue
            if d.metric_type == "counter":
                val = 1.0
            else:
                try:
                    val = float(a.group(1))
                except (TypeError, ValueError):
                    val = 0.0
            rows.append((d.metric_id, i, val))
    exp = pd.DataFrame(rows, columns=["metric_id", "message_id", "value"])
    assert_frames_match(exp, C.custom_metrics(spark, base).toPandas(), ["metric_id", "message_id"], ["value"])


def test_alert_rules_batch(spark, base):
    e = ref.enrich(log_view_pd(base), base)
    rules = pd.read_parquet(f"{base}/alert_rules.parquet")
    rows = []
    for _, r in rules.iterrows():
        pat = None
        if r.keyword is not None:
            kw = r.keyword
            flags = 0
            if kw.startswith("(?i)"):
                kw, flags = kw[4:], re.I
            pat = re.compile(kw, flags)
        for i, m, lv in zip(e.message_id, e.message, e.log_level):
            if pat is not None and (m is None or not pat.search(m)):
                continue
            if r.log_levels is not None and lv not in list(r.log_levels):
                continue
            lat = ref.latency(m)
            if not pd.isna(r.latency_threshold_ms) and (lat is None or not lat > r.latency_threshold_ms):
                continue
            rows.append((r.rule_id, i))
    exp = pd.DataFrame(rows, columns=["rule_id", "message_id"]).assign(x=1)
    got = C.alert_rules_batch(spark, base).toPandas().assign(x=1)
    assert_frames_match(exp, got, ["rule_id", "message_id"], ["x"])
