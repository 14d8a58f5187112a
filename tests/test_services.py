"""Deployments, synthetic checks and failures that follow others, against plain pandas versions."""

import pandas as pd

import reference_impl as ref
from helpers import assert_frames_match, naive_utc
from loglens.plans import catalog as C
from loglens.plans import services


def test_deploy_regressions(spark, base):
    e = naive_utc(C.enrich_logs(spark, base).toPandas())
    e = e[e.timestamp.notna()]
    failed = e[e.log_level.isin(["Error", "Fail"])]
    first_seen = failed.groupby(failed.message.map(ref.err_sig)).timestamp.min()
    runs = naive_utc(C.cicd_metrics(spark, base).toPandas())
    hour, rows = pd.Timedelta(hours=1), []
    for r in runs[(runs.stage == "Deploy") & runs.timestamp.notna()].itertuples():
        t, row = r.timestamp, [r.message_id, r.timestamp, r.status]
        for times in (e.timestamp, failed.timestamp):
            row += [((times >= t - hour) & (times < t)).sum(), ((times >= t) & (times < t + hour)).sum()]
        rows.append([*row, ((first_seen >= t) & (first_seen < t + hour)).sum()])
    columns = ["message_id", "deployed_at", "status", "rows_before", "rows_after", "errors_before", "errors_after", "new_signatures"]
    got = services.deploy_regressions(spark, base)
    assert got.columns == columns and rows
    assert_frames_match(pd.DataFrame(rows, columns=columns), got.toPandas(), "message_id", columns[1:])


def test_incident_cascades(spark, base):
    s = naive_utc(C.incident_sessions(spark, base).toPandas())
    period, sizes = (s.session_start.max() - s.session_start.min()).total_seconds(), s.source.value_counts()
    pairs = s.merge(s, how="cross")
    pairs["delay"] = (pairs.session_start_y - pairs.session_start_x).dt.total_seconds()
    pairs = pairs[(pairs.source_x != pairs.source_y) & (pairs.delay > 0) & (pairs.delay <= 300)]
    exp = pairs.groupby(["source_x", "source_y"]).delay.agg(followups="count", avg_delay_s="mean").reset_index()
    exp = exp.rename(columns={"source_x": "first_source", "source_y": "next_source"})
    exp["first_sessions"], exp["next_sessions"] = exp.first_source.map(sizes), exp.next_source.map(sizes)
    exp["share_pct"] = 100 * exp.followups / exp.first_sessions
    exp["lift"] = exp.followups / (exp.first_sessions * exp.next_sessions * 300 / period)
    got = services.incident_cascades(spark, base).toPandas()
    assert_frames_match(exp, got, ["first_source", "next_source"], [c for c in exp.columns if not c.endswith("_source")])


def test_outages_span_hours_and_end_with_the_last_run(spark):
    """Runs of two checks, made up for the test: F failed, S succeeded, 25 minutes apart."""
    rows = [(name, "u", f"{i:03d}", i * 1_500_000_000, c == "F") for name, runs in (("a", "FFFFFFSSFSSSSSFF"), ("b", "SSSS"), ("c", "F"))
            for i, c in enumerate(runs)]
    runs = spark.createDataFrame(rows, "check_name string, url string, message_id string, at long, failed boolean")
    assert [tuple(r) for r in services.outages(runs).orderBy("check_name").collect()] == [
        ("a", "u", 3, 1500.0 * (6 + 1 + 1), 9000.0), ("c", "u", 1, 0.0, 0.0)]
