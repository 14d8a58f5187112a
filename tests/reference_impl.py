"""Row-by-row Python versions of the log rules, used as independent checks of the Spark plans."""

from __future__ import annotations

import re

import pandas as pd

LEVEL_FIELD = re.compile(r'(?i)"?LogLevel"?\s*[:=]\s*"?(\w+)"?')
LEVEL_WORDS = [("fail:", "Fail"), ("error:", "Error"), ("exception", "Error"), ("critical:", "Critical"),
               ("fatal:", "Fatal"), ("warning:", "Warning"), ("debug:", "Debug"), ("info:", "Info")]
IPV4 = re.compile(r"(?<!\d)\d{1,3}(?:\.\d{1,3}){3}(?!\d)")
UUID = re.compile(r"(?i)[a-f0-9]{8}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{4}-[a-f0-9]{12}")
LATENCY = re.compile(r"(?i)(?:duration|time|took)[:=]\s*(\d+(?:\.\d+)?)(?:\s*(ms|s|us|µs))?")
CRITICAL = {"Error", "Fail", "Critical", "Fatal"}


def level(m):
    m2 = m or ""
    a = LEVEL_FIELD.search(m2)
    if a:
        v = a.group(1)
    else:
        low = m2.lower()
        v = "Não identificado"
        for k, lv in LEVEL_WORDS:
            if k in low:
                v = lv
                break
    return v.capitalize()


def load_rules(base):
    rules = pd.read_parquet(f"{base}/category_rules.parquet").sort_values("rule_order")
    out = []
    for _, r in rules.iterrows():
        lv = [x.strip().lower() for x in (r.log_levels if r.log_levels is not None else [])]
        kw = [x.strip().lower() for x in (r.keywords if r.keywords is not None else [])]
        out.append((r["name"], [x for x in lv if x], [x for x in kw if x]))
    return out


def category(m, lvl, rules):
    low = (m or "").lower()
    for name, lv, kw in rules:
        if lvl.lower() in lv:
            return name
        if m is not None and any(k in low for k in kw):
            return name
    return "Não categorizado"


def enrich(view: pd.DataFrame, base: str) -> pd.DataFrame:
    rules = load_rules(base)
    out = view.copy()
    out["log_level"] = [level(m) for m in out.message]
    out["category"] = [category(m, lv, rules) for m, lv in zip(out.message, out.log_level)]
    return out


def latency(m):
    if m is None:
        return None
    a = LATENCY.search(m)
    if not a:
        return None
    v = float(a.group(1))
    u = (a.group(2) or "").lower()
    return v * 1000 if u == "s" else v / 1000 if u in ("us", "µs") else v


def num_sig(m, width=None, token="<NUM>"):
    s = re.sub(r"\d+", token, "None" if m is None else m)
    return s[:width] if width else s


def err_sig(m, width=None):
    s = UUID.sub("<UUID>", num_sig(m))
    return s[:width] if width else s


def pattern_sig(m, width=200):
    s = re.sub(r"\d+", "[NUM]", "None" if m is None else m)
    s = UUID.sub("[UUID]", s)
    s = IPV4.sub("[IP]", s)
    s = re.sub(r"[\w.-]+@[\w.-]+\.\w+", "[EMAIL]", s)
    return s[:width]


def sessions(times, gap_us):
    """Runs of sorted integer times where consecutive gaps are at most gap_us: (start, last, n)."""
    out = []
    for t in sorted(times):
        if out and t - out[-1][1] <= gap_us:
            s, _, n = out[-1]
            out[-1] = (s, t, n + 1)
        else:
            out.append((t, t, 1))
    return out
