"""Notices of the watchdog against incidents worked out row by row, also with late rows and restarts."""

import pandas as pd

from loglens.plans import catalog as C
from loglens.streaming.watchdog import critical_ranges, watchdog_notices

GAP = pd.Timedelta(seconds=600)


def expected(rows: pd.DataFrame) -> set:
    """``rows`` has timestamp and log_level."""
    rows = rows[rows.timestamp.notna()]
    times = sorted(rows.timestamp[rows.log_level.isin(["Error", "Fail", "Critical", "Fatal"])])
    incidents = []
    for t in times:
        if incidents and t - incidents[-1][1] <= GAP:
            incidents[-1][1] = t
        else:
            incidents.append([t, t])
    opened = {(a, "alert", a) for a, _ in incidents}
    return opened | {(a, "resolved", b + GAP) for a, b in incidents if rows.timestamp.max() > b + GAP}


def test_notices_of_all_rows(spark, base, tmp_path):
    exp = expected(C.enriched(spark, base).select("timestamp", "log_level").toPandas())
    for _ in range(2):  # the second run goes on from the checkpoint and finds nothing new
        got = [tuple(r) for r in watchdog_notices(spark, base, str(tmp_path / "out")).toPandas().itertuples(index=False)]
        assert len(got) == len(set(got)) and set(got) == exp


def test_late_rows_correct_notices_across_restarts(spark, sf01, tmp_path):
    """Made-up rows that come in the wrong order: a late one joins two incidents that had their notices."""
    from loglens.sources.tables import LOG_ROW_SCHEMA
    base, root = tmp_path / "tables", str(tmp_path / "out")
    at = lambda minute: pd.Timestamp("2026-03-01 10:00:00.000001") + pd.Timedelta(minutes=minute)
    seen = []
    for minutes, message in [([0, 5, 20, 25], "LogLevel: Error, broken"), ([60], "all is well"), ([12], "LogLevel: Fail, late"), ([12], "LogLevel: Fail, late"), ([75], "LogLevel: Fatal, down")]:
        new = [{"message_id": str(m), "timestamp": at(m).to_pydatetime(), "message": message} for m in minutes]
        rows = spark.createDataFrame([tuple(r.get(c) for c in LOG_ROW_SCHEMA.names) for r in new], LOG_ROW_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(f"{base}/log_rows.parquet")
        seen += [(at(m), "Info" if "well" in message else "Error") for m in minutes]
        got = {tuple(r) for r in watchdog_notices(spark, str(base), root).toPandas().itertuples(index=False)}
        assert got == expected(pd.DataFrame(seen, columns=["timestamp", "log_level"])), minutes
    assert len(got) == 3


def test_a_burst_of_many_minutes_is_one_range():
    """Made-up times: a critical row every second for five hours, and one more an hour later."""
    times = [*range(0, 18_000), 21_600]
    rows = pd.DataFrame({"time": [t * 1_000_000 for t in times], "critical": True})
    found = pd.concat(critical_ranges(600_000_000)([rows])).dropna()
    assert list(zip(found["first"], found["last"])) == [(0, 17_999_000_000), (21_600_000_000, 21_600_000_000)]
