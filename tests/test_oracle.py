"""Queries with a DuckDB statement of their result, compared row for row."""

import os

import duckdb
import pandas as pd
import pytest

from helpers import naive_utc
from loglens.plans import catalog as C
from loglens.plans import jobs, oracle, services

TABLES = ["log_rows", "access_lines", "metric_values", "metric_defs", "analysis_cache", "stored_logs",
          "collector_lines"]


def canon(df: pd.DataFrame) -> list:
    df = naive_utc(df)
    rows = [tuple(None if (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else
                  (float(f"{x:.10g}") if isinstance(x, float) else x) for x in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


STATEMENTS = oracle.ORACLE_SQL | {"synthetic_availability": services.SYNTHETIC_AVAILABILITY_SQL}


def query(name):
    return next(getattr(module, name) for module in (C, jobs, services) if hasattr(module, name))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb(spark, base, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    exp = con.execute(STATEMENTS[name]).df()
    got = query(name)(spark, base).toPandas()
    assert list(exp.columns) == list(got.columns)
    for c in exp.columns:
        if isinstance(exp[c].dtype, pd.DatetimeTZDtype) or exp[c].dtype.kind == "M":
            continue
        if exp[c].dtype.kind in "iu" or got[c].dtype.kind in "iu":
            exp[c] = exp[c].astype("Int64")
            got[c] = got[c].astype("Int64")
    assert canon(exp) == canon(got)
