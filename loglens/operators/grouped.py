"""Per-group pandas functions used by ``applyInPandas``.

Only numpy and pandas are used here, and the module is registered to be
pickled by value, so Python workers need no copy of the package installed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd


def spectral_peaks(pdf: pd.DataFrame, top: int = 3, min_strength: float = 0.15) -> pd.DataFrame:
    """Strongest local maxima of the normalised one-sided spectrum of a bucketed count series."""
    pdf = pdf.sort_values("bucket")
    counts = pdf["count"].to_numpy(dtype=float)
    n = len(counts)
    empty = pd.DataFrame({"period_min": pd.Series([], dtype="float64"),
                          "strength": pd.Series([], dtype="float64")})
    if n < 3:
        return empty
    d = float(pdf["_bs"].iloc[0]) / 60.0
    amp = np.abs(np.fft.rfft(counts - counts.mean()))
    freq = np.arange(len(amp)) / (n * d)
    keep = freq > 2.0 / n
    freq, amp = freq[keep], amp[keep]
    if len(amp) and amp.max() > 0:
        amp = amp / amp.max()
    peaks = [(1.0 / freq[i], float(amp[i])) for i in range(1, len(amp) - 1)
             if amp[i] > amp[i - 1] and amp[i] > amp[i + 1] and amp[i] > min_strength]
    peaks.sort(key=lambda r: -r[1])
    peaks = peaks[:top]
    if not peaks:
        return empty
    return pd.DataFrame({"period_min": [p[0] for p in peaks], "strength": [p[1] for p in peaks]})


def holt_winters(counts, season: int = 60, horizon: int = 60):
    """Additive trend (plus additive season when there are more than two seasons of data).

    Smoothing weights come from a coarse grid search on one-step-ahead squared
    error.  Returns (fitted, forecast clipped at 0).
    """
    y = np.asarray(counts, dtype=float)
    n = len(y)
    seasonal = n > 2 * season
    best = None
    for alpha, beta, gamma in itertools.product((0.2, 0.5, 0.8), (0.05, 0.2),
                                                (0.1, 0.4) if seasonal else (0.0,)):
        if seasonal:
            base = y[:season].mean()
            level, trend = base, (y[season:2 * season].mean() - base) / season
            s = list(y[:season] - base)
        else:
            level, trend, s = y[0], (y[1] - y[0]) if n > 1 else 0.0, [0.0]
        fitted = np.empty(n)
        sse = 0.0
        for t in range(n):
            si = s[t % season] if seasonal else 0.0
            pred = level + trend + si
            fitted[t] = pred
            err = y[t] - pred
            sse += err * err
            new_level = alpha * (y[t] - si) + (1 - alpha) * (level + trend)
            trend = beta * (new_level - level) + (1 - beta) * trend
            if seasonal:
                s[t % season] = gamma * (y[t] - new_level) + (1 - gamma) * si
            level = new_level
        if best is None or sse < best[0]:
            fc = np.array([level + (h + 1) * trend + (s[(n + h) % season] if seasonal else 0.0)
                           for h in range(horizon)])
            best = (sse, fitted, fc)
    return best[1], np.maximum(best[2], 0.0)


def holt_winters_group(pdf: pd.DataFrame, horizon: int = 60, season: int = 60) -> pd.DataFrame:
    pdf = pdf.sort_values("bucket")
    if len(pdf) < 5:
        return pd.DataFrame({"bucket_start": pd.Series([], dtype="datetime64[us, UTC]"),
                             "kind": pd.Series([], dtype="object"), "value": pd.Series([], dtype="float64")})
    counts = pdf["count"].to_numpy(dtype=float)
    fitted, fc = holt_winters(counts, season=season, horizon=horizon)
    step = int(pdf["_bs"].iloc[0])
    last = int(pdf["bucket"].iloc[-1])
    hist_t = pd.to_datetime(pdf["bucket"].to_numpy(), unit="s", utc=True)
    fut_t = pd.to_datetime([last + step * (h + 1) for h in range(horizon)], unit="s", utc=True)
    return pd.concat([
        pd.DataFrame({"bucket_start": hist_t, "kind": "history", "value": counts}),
        pd.DataFrame({"bucket_start": hist_t, "kind": "fitted", "value": fitted}),
        pd.DataFrame({"bucket_start": fut_t, "kind": "forecast", "value": fc}),
    ], ignore_index=True)


def health_events(pdf: pd.DataFrame, limit: float, resend_us: int, with_state: bool = False) -> pd.DataFrame:
    """Alert / recovered events of one metric kind walked in time order.

    With ``with_state`` the walk starts from the columns ``_in_alert`` and
    ``_last_sent`` (state left by earlier input) and the returned frame also
    carries the state after the walk on every row.
    """
    pdf = pdf.sort_values(["_t", "message_id"])
    rows = []
    in_alert, last_sent = False, None
    if with_state and len(pdf):
        in_alert = bool(pdf["_in_alert"].iloc[0]) if not pd.isna(pdf["_in_alert"].iloc[0]) else False
        ls = pdf["_last_sent"].iloc[0]
        last_sent = None if pd.isna(ls) else int(ls)
    for t, mid, v in zip(pdf["_t"].to_numpy(), pdf["message_id"].to_numpy(), pdf["value"].to_numpy()):
        if v > limit:
            if not in_alert or last_sent is None or t - last_sent >= resend_us:
                rows.append(("alert", int(t), float(v), mid))
                last_sent = t
            in_alert = True
        elif in_alert:
            rows.append(("recovered", int(t), float(v), mid))
            in_alert = False
    kind = pdf["kind"].iloc[0] if len(pdf) else None
    out = pd.DataFrame({
        "kind": [kind] * len(rows),
        "event": [r[0] for r in rows],
        "event_time": pd.to_datetime(pd.Series([r[1] for r in rows], dtype="int64"), unit="us", utc=True),
        "value": pd.Series([r[2] for r in rows], dtype="float64"),
        "message_id": [r[3] for r in rows],
    })
    if with_state:
        # one extra row carries the state after the walk
        state = pd.DataFrame({"kind": [kind], "event": ["_state"], "event_time": pd.to_datetime(
            pd.Series([last_sent if last_sent is not None else 0], dtype="int64"), unit="us", utc=True),
            "value": [1.0 if in_alert else 0.0], "message_id": [None if last_sent is None else "sent"]})
        out = pd.concat([out, state], ignore_index=True)
    return out


def file_digests(batches):
    """SHA-256 of each file rebuilt from its lines, fed in (file_path, line_no) order.

    Consumes the partition as a stream of Arrow batches and updates one digest
    at a time, so memory stays bounded by the batch size, whatever the file size.
    """
    import hashlib

    current, digest, lines = None, None, 0
    for pdf in batches:
        for path, line in zip(pdf["file_path"].to_numpy(), pdf["line"].to_numpy()):
            if path != current:
                if current is not None:
                    yield pd.DataFrame({"file_path": [current], "lines": [lines], "sha256": [digest.hexdigest()]})
                current, digest, lines = path, hashlib.sha256(), 0
            digest.update(line.encode("utf-8"))
            digest.update(b"\n")
            lines += 1
    if current is not None:
        yield pd.DataFrame({"file_path": [current], "lines": [lines], "sha256": [digest.hexdigest()]})


def _register_by_value() -> None:
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_register_by_value()
