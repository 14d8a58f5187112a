import numpy as np
import pandas as pd


def assert_frames_match(expected: pd.DataFrame, got: pd.DataFrame, key, cols, rtol=1e-9, atol=1e-9):
    """Same key set and equal values per key (floats within tolerance, NULLs equal)."""
    key = [key] if isinstance(key, str) else list(key)
    expected, got = naive_utc(expected), naive_utc(got)
    e = expected.set_index(key).sort_index()
    g = got.set_index(key).sort_index()
    assert len(e) == len(g), f"row count {len(g)} != expected {len(e)}"
    assert e.index.equals(g.index), f"keys differ: {list(e.index.difference(g.index))[:3]} / {list(g.index.difference(e.index))[:3]}"
    for c in cols:
        ev, gv = e[c], g[c]
        both_null = ev.isna() & gv.isna()
        if ev.dtype.kind in "fiu" and gv.dtype.kind in "fiu":
            same = both_null | np.isclose(ev.astype(float), gv.astype(float), rtol=rtol, atol=atol)
        else:
            same = both_null | (ev.astype(object) == gv.astype(object))
        bad = same[~same]
        assert bad.empty, f"{c}: {len(bad)} differ, e.g. {bad.index[0]!r}: {ev[bad.index[0]]!r} vs {gv[bad.index[0]]!r}"


def naive_utc(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df


def log_view_pd(base: str) -> pd.DataFrame:
    """log_rows with one row per message_id, indexed by it."""
    df = pd.read_parquet(f"{base}/log_rows.parquet").drop_duplicates("message_id")
    return df.set_index("message_id", drop=False)
