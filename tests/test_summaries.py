"""Summaries and exports against pandas versions over the rows that they summarise."""

import re
from collections import Counter

import pandas as pd
import pytest

from helpers import assert_frames_match, naive_utc
from loglens.plans import catalog as C
from loglens.plans import jobs


@pytest.fixture(scope="module")
def rows(spark, base):
    """Results of the queries of row facts, each read once."""
    found = {}

    def of(name):
        if name not in found:
            found[name] = naive_utc(getattr(C, name)(spark, base).toPandas())
        return found[name].copy()
    return of


@pytest.mark.parametrize("name, facts, keys, count", [
    ("security_status_counts", "security_ips", ["status"], "ips"), ("api_method_counts", "api_metrics", ["method"], "count"),
    ("cicd_stage_status", "cicd_metrics", ["stage", "status"], "count")])
def test_counts(spark, base, rows, name, facts, keys, count):
    got = getattr(C, name)(spark, base).toPandas()
    assert_frames_match(rows(facts).groupby(keys).size().rename(count).reset_index(), got, keys, [count])


def test_rum_summaries(spark, base, rows):
    events = rows("rum_metrics")
    errors = events[events.type == "js_error"].groupby("name").size().rename("count").reset_index()
    assert_frames_match(errors, C.js_error_counts(spark, base).toPandas(), "name", ["count"])
    vitals = events[events.type == "vital"].groupby("name").value.agg(samples="size", mean_value="mean").reset_index()
    assert_frames_match(vitals, C.rum_vitals(spark, base).toPandas(), "name", ["samples", "mean_value"])


def test_latency_by_source(spark, base, rows):
    per = rows("latency_extract").dropna(subset="source").groupby("source").latency_ms
    exp = pd.DataFrame({"mean": per.mean(), "count": per.count(), "p95": per.quantile(0.95)}).reset_index()
    exp = exp.sort_values(["mean", "source"], ascending=[False, True]).head(10)
    got = C.latency_by_source(spark, base).toPandas()
    assert list(got.source) == list(exp.source)
    assert_frames_match(exp, got, "source", ["mean", "count", "p95"])


def test_infra_kpis(spark, base, rows):
    m, got = rows("system_metrics"), C.infra_kpis(spark, base).toPandas()
    newest = m.dropna(subset="timestamp").sort_values(["timestamp", "message_id"]).iloc[-1]
    exp = pd.DataFrame([{"max_cpu": m.cpu.max(), "avg_mem": m.mem.mean(), "max_disk": m.disk.max(), "samples": len(m), "cpu_alert": m.cpu.max() > 90,
                         "mem_alert": m.mem.max() > 90, "latest_cpu": newest.cpu, "latest_mem": newest.mem}])
    assert list(got.columns) == list(exp.columns)
    assert_frames_match(exp.assign(k=1), got.assign(k=1), "k", exp.columns)


def test_alert_rule_match(spark, base, rows):
    e = rows("enrich_logs").merge(rows("latency_extract")[["message_id", "latency_ms"]], how="left")
    exp = e[e.log_level.isin(["Error", "Fail"]) & e.message.str.contains("timeout", case=False, na=False) & (e.latency_ms > 5000)]
    assert_frames_match(exp, C.alert_rule_match(spark, base).toPandas(), "message_id", ["timestamp", "source", "message", "log_level", "latency_ms"])


def test_range_pivot_takes_first_values(spark, base):
    points = naive_utc(pd.read_parquet(f"{base}/tsdb_points.parquet"))
    points = points[(points.measurement == "log_entry") & (points.point_time >= points.point_time.max() - pd.Timedelta(hours=24))]
    key, exp = ["point_time", "level", "source", "trace_id"], {}
    for r in points.itertuples():
        point = exp.setdefault(tuple(str(getattr(r, k)) if not pd.isna(getattr(r, k)) else None for k in key), {})
        point.setdefault(r.field, r.str_value if r.field == "message" else r.int_value)
    got = naive_utc(C.tsdb_range_pivot(spark, base).toPandas())
    assert got.point_time.is_monotonic_decreasing and len(got) == len(exp)
    for r in got.itertuples():
        point = exp[tuple(str(getattr(r, k)) if not pd.isna(getattr(r, k)) else None for k in key)]
        for field, value in (("message", r.message), ("duration", r.duration)):
            assert value == point.get(field) or pd.isna(value) and pd.isna(point.get(field))


def test_category_rules_are_cleaned(spark, base):
    raw = pd.read_parquet(f"{base}/category_rules.parquet").set_index("rule_order")
    clean = lambda terms: list(dict.fromkeys(t for t in (x.strip(" ").lower() for x in (terms if terms is not None else []) if x is not None) if t))
    got = C.category_rules_load(spark, base).collect()
    assert sorted(r.rule_order for r in got) == sorted(raw.index)
    for r in got:
        assert (r.name, r.keywords, r.log_levels) == (raw.loc[r.rule_order, "name"],
                                                      clean(raw.loc[r.rule_order, "keywords"]), clean(raw.loc[r.rule_order, "log_levels"]))


def test_a_rule_without_a_name_is_rejected(spark, tmp_path):
    rules = spark.createDataFrame([(1, " ", ["x"], None)], "rule_order int, name string, keywords array<string>, log_levels array<string>")
    rules.write.parquet(str(tmp_path / "category_rules.parquet"))
    with pytest.raises(Exception, match="without a name"):
        C.category_rules_load(spark, str(tmp_path)).collect()


def test_snapshot_and_masked_export_are_written(spark, base, rows, tmp_path):
    e = rows("enrich_logs")
    got = jobs.last_15_min_snapshot(spark, base, out=str(tmp_path / "snapshot")).toPandas()
    columns = ["timestamp", "source", "message", "category", "log_level"]
    assert_frames_match(e[e.timestamp >= e.timestamp.max() - pd.Timedelta(minutes=15)], got, "message_id", columns)
    assert len(pd.read_parquet(tmp_path / "snapshot")) == len(got)
    exp = rows("filter_global").drop(columns="message").merge(rows("mask_pii").rename(columns={"masked_message": "message"}), on="message_id")
    got = jobs.masked_log_export(spark, base, out=str(tmp_path / "masked")).toPandas()
    assert_frames_match(exp, got, "message_id", columns)
    assert_frames_match(exp, pd.read_parquet(tmp_path / "masked"), "message_id", ["message"])


def test_reports(spark, base, rows, tmp_path):
    names = {"anomalies": "volume_anomalies", "rare_logs": "rare_patterns", "new_errors": "regression_report"}
    for _ in range(2):
        got = {r.name: r.rows for r in jobs.report_csv_exports(spark, base, out=str(tmp_path)).select("name", "rows").toPandas().itertuples(index=False)}
        assert got == {name: len(rows(source)) for name, source in names.items()}
    e, report = rows("enrich_logs"), jobs.incident_report(spark, base).toPandas()
    part = {s: g.drop(columns="section") for s, g in report.groupby("section")}
    assert part["total"].value.tolist() == [len(e)]
    levels = {r["item"]: r["value"] for _, r in part["level"].iterrows()}
    assert levels == e.log_level.value_counts().to_dict()
    peaks = rows("volume_anomalies").sort_values("bucket_start").head(20)
    assert [(r["item"], r["value"]) for _, r in part.get("anomaly", report[:0]).iterrows()] == [(str(t), n) for t, n in zip(peaks.bucket_start, peaks["count"])]
    rare = rows("rare_patterns").sort_values(["timestamp", "message_id"], na_position="last").head(10)
    own = part.get("rare", report[:0])
    assert Counter(zip(own["item"], own["detail"])) == Counter(zip(rare.message.str[:80], rare.log_level))
