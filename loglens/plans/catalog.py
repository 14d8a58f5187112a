"""Named queries over the log tables.

Each function takes a ``SparkSession`` and the folder that holds the tables
(``<base>/<table>.parquet``) and returns a DataFrame.  Parameters a user
would change are keyword arguments with the defaults of the dashboard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loglens.functions import patterns as P
from loglens.functions import text as X
from loglens.operators import enrich as E
from loglens.operators import extract as XT
from loglens.operators import relations as R
from loglens.operators import sessions as S
from loglens.operators import signatures as G
from loglens.operators import store as ST
from loglens.operators import timeseries as TS
from loglens.operators.quantiles import summarize
from loglens.plans import log_view
from loglens.session import materialize
from loglens.sources import tables as T

SPLIT = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)


# --- views -------------------------------------------------------------------------------------

def view(spark: SparkSession, base: str) -> DataFrame:
    """Log rows without redelivered copies."""
    return log_view.stored(spark, base).select(*T.LOG_ROW_SCHEMA.names)


def enriched(spark: SparkSession, base: str) -> DataFrame:
    """The stored log view with message_length and category; the category follows the rules as they are now."""
    return E.categorize(log_view.stored(spark, base), T.load_category_rules(spark, base))


def rum_rows(spark: SparkSession, base: str) -> DataFrame:
    return XT.rum_events(view(spark, base))


def latency_rows(spark: SparkSession, base: str) -> DataFrame:
    return log_view.stored(spark, base).where(F.col("latency_ms").isNotNull())


def split_lit() -> "F.Column":
    return F.lit(SPLIT).cast("timestamp")


# --- enrichment and projections -------------------------------------------------------------------

def enrich_logs(spark, base):
    return enriched(spark, base).select(*E.ENRICHED_COLUMNS)


def normalize_columns(spark, base):
    return T.normalize_columns(T.log_rows(spark, base)).select("message_id", "timestamp", "source", "message")


def mask_pii(spark, base):
    return view(spark, base).select("message_id", X.mask_pii("message").alias("masked_message"))


def parse_json_message(spark, base):
    return E.parse_json_message(view(spark, base)).select(
        "message_id", "is_json", "log_level_field", "message_field", "category_field", "message_text")


def json_row_level_category(spark, base):
    parsed = E.parse_json_message(view(spark, base))
    return E.json_level_category(parsed, T.load_category_rules(spark, base)).select(
        "message_id", "json_level", "json_category")


def trace_id_extract(spark, base):
    return log_view.stored(spark, base).select("message_id", "trace_id")


def url_host(spark, base):
    return XT.url_hosts(view(spark, base)).select("message_id", "ordinal", "host")


def explorer_prepare(spark, base):
    prepared = E.explorer_prepare(enriched(spark, base))
    order = [F.col("priority").asc(), F.col("timestamp").desc_nulls_last(), F.col("message_id").asc()]
    buckets = [("_b1", F.col("priority"), lambda c: c.asc()),
               ("_b2", R.minute_of("timestamp"), lambda c: c.desc_nulls_last()),
               # rows without a time are in order of their ids
               ("_b3", F.when(F.col("timestamp").isNull(), F.substring("message_id", 1, 8)), lambda c: c.asc())]
    ranked = R.global_rank(prepared.select("message_id", "priority", "log_id", "has_trace", "is_error",
                                           "timestamp"), order, buckets)
    return ranked.select("message_id", "priority", "log_id", "has_trace", "is_error", "rank")


def format_alert_row(spark, base):
    v = view(spark, base)
    return v.select("message_id", E.format_alert_body(v).alias("body"))


def alert_table_row(spark, base):
    e = enriched(spark, base)
    return e.select("message_id", E.alert_table(e).alias("body"))


def gelf_payload(spark, base):
    v = view(spark, base)
    return v.select("message_id", E.gelf_payload(v).alias("payload"))


# --- extraction ------------------------------------------------------------------------------------

def latency_extract(spark, base):
    return latency_rows(spark, base).select("message_id", "timestamp", "source", "latency_ms")


def system_metrics(spark, base):
    return XT.system_metrics(view(spark, base)).select(
        "message_id", "timestamp", "source", "cpu", "mem", "disk", "network")


def api_metrics(spark, base):
    return XT.api_calls(view(spark, base)).select(
        "message_id", "timestamp", "method", "endpoint", "status", "status_category")


def cicd_metrics(spark, base):
    return XT.cicd_runs(view(spark, base)).select("message_id", "timestamp", "status", "stage", "duration_s")


def rum_metrics(spark, base):
    return rum_rows(spark, base).select(
        "message_id", "ordinal", "timestamp", "type", "name", "value", "details")


def metric_definitions(spark, base) -> list[dict]:
    rows = T.table(spark, base, "metric_defs").orderBy("metric_id").limit(T.MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > T.MAX_CONFIG_ROWS:
        raise ValueError("too many metric definitions for one projection")
    return [r.asDict() for r in rows]


def custom_metrics(spark, base):
    defs = metric_definitions(spark, base)
    return XT.custom_metric_values(view(spark, base), defs).select("metric_id", "message_id", "timestamp", "value")


def metric_threshold_breach(spark, base):
    values = T.table(spark, base, "metric_values")
    defs = T.table(spark, base, "metric_defs").filter(F.col("threshold").isNotNull()).select(
        "metric_id", "name", "threshold")
    return (values.join(defs, "metric_id").filter(F.col("value") > F.col("threshold"))
            .select("metric_id", "name", "timestamp", "value", "threshold"))


def request_log_parse(spark, base):
    return XT.request_lines(T.table(spark, base, "access_lines")).select(
        "logged_at", "instance", "method", "path", "status", "duration_ms")


def multiline_log_records(spark, base):
    return XT.whole_records(T.table(spark, base, "collector_lines"))


def stack_trace_metrics(spark, base):
    paths = XT.stack_paths(enriched(spark, base))
    return paths.groupBy("stack_trace", "depth").agg(F.count(F.lit(1)).alias("count")).select("stack_trace", "count", "depth")


def security_ips(spark, base):
    rows = XT.ip_mentions(enriched(spark, base).filter(F.col("message").contains(".")))
    is_err = F.col("log_level").isin(P.ERROR_LEVELS)
    agg = rows.groupBy("ip").agg(F.count(F.lit(1)).alias("total_logs"), F.count_if(is_err).alias("error_count"))
    rate = F.col("error_count") / F.col("total_logs")
    return agg.select("ip", "total_logs", "error_count", rate.alias("error_rate"),
                      F.when((rate > 0.5) & (F.col("total_logs") > 5), "Critical")
                       .when(rate > 0.2, "Suspect").otherwise("Normal").alias("status"))


# --- counts and KPIs ---------------------------------------------------------------------------------

def category_counts(spark, base):
    return enriched(spark, base).groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def level_counts(spark, base):
    return log_view.stored(spark, base).groupBy("log_level").agg(F.count(F.lit(1)).alias("count"))


def bottlenecks(spark, base, threshold_ms: float = 1000.0):
    slow = latency_rows(spark, base).filter(F.col("latency_ms") > threshold_ms)
    return summarize(slow, "latency_ms", {"p95": 0.95}, ["source"]).select(
        "source", F.col("n").alias("slow_count"), F.col("mean").alias("avg_latency"), F.col("max").alias("max_latency"),
        F.col("p95").alias("p95_latency"))


def latency_summary(spark, base):
    """Count, mean, deviation, extremes and exact percentiles of all extracted latencies."""
    rows = latency_rows(spark, base)
    summary = summarize(rows, "latency_ms", {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99})
    return summary.crossJoin(rows.agg(F.stddev_samp("latency_ms").alias("std"))).select(
        F.coalesce("n", F.lit(0)).alias("count"), "mean", "std", "min", "p50", "p90", "p95", "p99", "max")


def latency_histogram(spark, base, bins: int = 30):
    rows = latency_rows(spark, base).select("latency_ms")
    rng = rows.agg(F.min("latency_ms").alias("_lo"), F.max("latency_ms").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    b = F.when(width == 0, 1).otherwise(
        F.least(F.lit(bins), F.floor((F.col("latency_ms") - F.col("_lo")) / width) + 1)).cast("int")
    counted = rows.crossJoin(F.broadcast(rng)).withColumn("bin", b).groupBy("bin", "_lo", "_hi").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select("bin", (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_start"),
                          (F.col("_lo") + F.col("bin") * width).alias("bin_end"), "count")


def latency_by_source(spark, base, top: int = 10):
    rows = latency_rows(spark, base).filter(F.col("source").isNotNull())
    per = summarize(rows, "latency_ms", {"p95": 0.95}, ["source"]).select("source", "mean", F.col("n").alias("count"), "p95")
    return per.orderBy(F.col("mean").desc(), F.col("source")).limit(top)


def security_status_counts(spark, base):
    return security_ips(spark, base).groupBy("status").agg(F.count(F.lit(1)).alias("ips"))


def golden_signals(spark, base):
    e = log_view.stored(spark, base)
    agg = e.agg(F.count(F.lit(1)).alias("traffic"),
                F.count_if(F.col("log_level").isin(P.ERROR_LEVELS)).alias("error_count"),
                F.avg("latency_ms").alias("avg_latency_ms"))
    return agg.select("traffic", "error_count",
                      F.coalesce(F.try_divide(F.lit(100.0) * F.col("error_count"), F.col("traffic")),
                                 F.lit(0.0)).alias("error_rate_pct"), "avg_latency_ms")


def api_rows(spark, base):
    return XT.api_calls(view(spark, base))


def api_status_kpis(spark, base):
    calls = api_rows(spark, base).select("status")
    dist = calls.groupBy(F.coalesce(F.col("status").cast("string"), F.lit("N/A")).alias("status_label")).agg(
        F.count(F.lit(1)).alias("count"))
    s = F.col("status")
    totals = calls.agg(
        F.count_if(s.between(200, 299)).alias("total_2xx"), F.count_if(s.between(400, 499)).alias("total_4xx"),
        F.count_if(s.between(500, 599)).alias("total_5xx"), F.count_if(s == 0).alias("total_0"))
    stacked = totals.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("status_label"), F.col(n).alias("count"))
        for n in ("total_2xx", "total_4xx", "total_5xx", "total_0")])).alias("_t")).select("_t.*")
    return dist.unionByName(stacked)


def api_method_counts(spark, base):
    return api_rows(spark, base).groupBy("method").agg(F.count(F.lit(1)).alias("count"))


def api_top_endpoints(spark, base, top: int = 15):
    return (api_rows(spark, base).groupBy("endpoint").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("endpoint")).limit(top))


def cicd_rows(spark, base):
    return XT.cicd_runs(view(spark, base))


def cicd_kpis(spark, base):
    ok = F.col("status") == "Success"
    agg = cicd_rows(spark, base).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(ok).alias("_ok"),
        F.avg(F.when(F.col("duration_s") > 0, F.col("duration_s"))).alias("avg_duration_s"),
        F.count_if(~ok).alias("non_success"))
    return agg.select("runs", F.coalesce(F.try_divide(F.lit(100.0) * F.col("_ok"), F.col("runs")),
                                         F.lit(0.0)).alias("success_pct"), "avg_duration_s", "non_success")


def cicd_stage_status(spark, base):
    return cicd_rows(spark, base).groupBy("stage", "status").agg(F.count(F.lit(1)).alias("count"))


def five_numbers(df, kind: str, name_col: str, value_col: str):
    named = df.select(F.col(name_col).alias("name"), F.col(value_col).alias("value"))
    return summarize(named, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["name"]).select(
        F.lit(kind).alias("kind"), "name", "n", "min", "q1", "median", "q3", "max")


def boxplot_stats(spark, base):
    vitals = rum_rows(spark, base).filter(F.col("type") == "vital")
    stages = cicd_rows(spark, base)
    return five_numbers(vitals, "vital", "name", "value").unionByName(
        five_numbers(stages, "stage", "stage", "duration_s"))


def infra_kpis(spark, base):
    m = XT.system_metrics(view(spark, base))
    latest = F.struct(F.col("cpu").alias("cpu"), F.col("mem").alias("mem"))
    order = F.when(F.col("timestamp").isNotNull(), F.struct("timestamp", "message_id"))
    agg = m.agg(F.max("cpu").alias("max_cpu"), F.avg("mem").alias("avg_mem"), F.max("disk").alias("max_disk"),
                F.count(F.lit(1)).alias("samples"), F.max("mem").alias("_max_mem"),
                F.max_by(latest, order).alias("_latest"))
    return agg.select("max_cpu", "avg_mem", "max_disk", "samples",
                      F.coalesce(F.col("max_cpu") > 90, F.lit(False)).alias("cpu_alert"),
                      F.coalesce(F.col("_max_mem") > 90, F.lit(False)).alias("mem_alert"),
                      F.col("_latest.cpu").alias("latest_cpu"), F.col("_latest.mem").alias("latest_mem"))


def container_stats(spark, base):
    e = enriched(spark, base).filter(F.col("container_name").isNotNull())
    return e.groupBy("container_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("log_level").isin("Error", "Fail", "Critical")).alias("error_rows"))


def trace_summary(spark, base):
    rows = R.trace_rows(enriched(spark, base))
    return rows.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("timestamp").alias("start_time"),
        F.max("timestamp").alias("end_time"), F.count_distinct("source").alias("services"),
        F.count_if(F.col("log_level").isin(P.CRITICAL_LEVELS)).alias("errors"),
    ).select("trace_id", "events", "start_time", "end_time",
             ((F.unix_micros("end_time") - F.unix_micros("start_time")) / 1000.0).alias("duration_ms"),
             "services", "errors")


def top_traces(spark, base, top: int = 15):
    rows = log_view.stored(spark, base).select(X.normalized_trace_id("trace_id").alias("trace_id")).where("trace_id IS NOT NULL")
    return (rows.groupBy("trace_id").agg(F.count(F.lit(1)).alias("events"))
            .orderBy(F.col("events").desc(), F.col("trace_id")).limit(top))


def top_stacks(spark, base, top: int = 20):
    return stack_trace_metrics(spark, base).orderBy(F.col("count").desc(), F.col("stack_trace")).limit(top)


def trace_hops(spark, base):
    """How often one service follows another inside a trace, how long that takes and how often it ends in an error."""
    rows = log_view.stored(spark, base)
    hops = materialize(R.trace_hops(rows.withColumn("trace_id", X.normalized_trace_id("trace_id"))))
    gaps = summarize(hops, "gap_ms", {"p95_gap_ms": 0.95}, ["from_source", "to_source"]).select(
        "from_source", "to_source", F.col("n").alias("hops"), F.col("mean").alias("avg_gap_ms"), "p95_gap_ms")
    counts = hops.groupBy("from_source", "to_source").agg(F.count_distinct("trace_id").alias("traces"), F.count_if("is_error").alias("error_hops"))
    return gaps.join(counts, ["from_source", "to_source"]).select(
        "from_source", "to_source", "hops", "traces", "avg_gap_ms", "p95_gap_ms", "error_hops")


def js_error_counts(spark, base):
    return (rum_rows(spark, base).filter(F.col("type") == "js_error")
            .groupBy("name").agg(F.count(F.lit(1)).alias("count")))


def rum_vitals(spark, base):
    return (rum_rows(spark, base).filter(F.col("type") == "vital")
            .groupBy("name").agg(F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean_value")))


def rum_vitals_trend(spark, base, days: int = 7):
    """Web vitals per day over the last ``days`` days before the newest one."""
    vitals = rum_rows(spark, base).where("type = 'vital'").select("timestamp", F.to_date("timestamp").alias("day"), "name", "value")
    return summarize(newest_window(vitals, days * 86_400), "value", {"median": 0.5, "p75": 0.75}, ["day", "name"]).select(
        "day", "name", F.col("n").alias("samples"), F.col("mean").alias("mean_value"), "median", "p75")


def custom_metric_stats(spark, base):
    values = T.table(spark, base, "metric_values")
    defs = T.table(spark, base, "metric_defs").select("metric_id", "name")
    return values.join(defs, "metric_id").groupBy("metric_id", "name").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean"), F.max("value").alias("max"),
        F.min("value").alias("min"))


def cache_stats(spark, base):
    c = T.table(spark, base, "analysis_cache")
    return c.agg(F.count(F.lit(1)).alias("entries"), F.min("cached_at").alias("first_cached"),
                 F.max("cached_at").alias("last_cached"), F.count("feedback_score").alias("rated"))


def store_reconciliation(spark, base):
    return ST.reconcile(T.log_rows(spark, base), T.table(spark, base, "stored_logs"))


def unique_sources(spark, base):
    return T.table(spark, base, "stored_logs").select("source").distinct().orderBy("source")


# --- patterns and periods ---------------------------------------------------------------------------

def rare_patterns(spark, base, threshold: float = 0.01):
    return G.rare_rows(enriched(spark, base), threshold).select(
        "message_id", "timestamp", "source", "message", "log_level")


def log_patterns(spark, base):
    return G.log_patterns(enriched(spark, base))


def incident_groups(spark, base):
    return G.incident_groups(enriched(spark, base))


def period_errors(spark, base):
    return G.error_rows_by_period(enriched(spark, base), split_lit())


def new_error_signatures(spark, base):
    return G.new_signatures(period_errors(spark, base))


def common_error_signatures(spark, base):
    return G.common_signatures(period_errors(spark, base))


def regression_report(spark, base):
    return G.regression_report(period_errors(spark, base))


def dataset_compare(spark, base):
    return G.dataset_compare(enriched(spark, base), split_lit())


def service_dependencies(spark, base):
    v = view(spark, base)
    return R.service_dependencies(v, R.known_names(v))


def dependency_edges_weighted(spark, base, min_count: int = 2):
    return R.weighted_edges(service_dependencies(spark, base), min_count)


def rca_evidence(spark, base):
    return G.rca_evidence(enriched(spark, base))


def critical_log_select(spark, base, n: int = 5):
    e = enriched(spark, base)
    cond = (F.lower("log_level").isin("error", "fail", "critical", "fatal", "warning")
            | (F.col("log_level") == P.UNIDENTIFIED_LEVEL))
    return (e.filter(cond).orderBy(F.col("timestamp").asc_nulls_last(), F.col("message_id")).limit(n)
            .select("message_id", "timestamp", "source", "message", "log_level"))


def analysis_cache_lookup(spark, base):
    return R.analysis_cache_lookup(view(spark, base), T.table(spark, base, "analysis_cache"))


# --- filters --------------------------------------------------------------------------------------

def global_filter(e: DataFrame, sources=None, levels=None, categories=None, search: str = "") -> DataFrame:
    if sources:
        e = e.filter(F.col("source").isin(list(sources)))
    if levels:
        e = e.filter(F.col("log_level").isin(list(levels)))
    if categories:
        e = e.filter(F.col("category").isin(list(categories)))
    if search:
        e = e.filter(F.lower("message").contains(search.lower()))
    return e


FILTER_DEFAULTS = {"sources": ("checkout-api", "edge-gw-01", "payments-svc"),
                   "levels": ("Error", "Warning", "Fail"), "categories": None, "search": "timeout"}


def filter_global(spark, base, **params):
    p = dict(FILTER_DEFAULTS, **params)
    return global_filter(enriched(spark, base), **p).select(
        "message_id", "timestamp", "source", "message", "log_level", "category")


def store_search(spark, base, query: str = "deadlock|timeout", source: str = "payments-svc",
                 start_date: str = "2026-03-05", end_date: str = "2026-03-12", limit: int = 10_000):
    return ST.search(T.table(spark, base, "stored_logs"), query, source, start_date, end_date, limit)


def watchdog_filter(spark, base):
    e = enriched(spark, base)
    suspicious = F.coalesce(F.col("message").rlike(P.WATCHDOG_WORDS), F.lit(False)) | \
        F.coalesce(F.col("level").between(0, 4), F.lit(False))
    return e.filter(suspicious & F.col("log_level").isin(P.CRITICAL_LEVELS)).select(
        "message_id", "timestamp", "source", "message", "level", "LogLevel", "container_name", "log_level")


def newest_window(df: DataFrame, seconds: int, ts: str = "timestamp") -> DataFrame:
    """Rows of the last ``seconds`` before the newest one; the bound is a value, so it reaches the files of ``df``."""
    newest = df.agg(F.unix_micros(F.max(ts)).alias("t")).first()["t"]
    return df.where(F.lit(False) if newest is None else F.col(ts) >= F.timestamp_micros(F.lit(newest - seconds * 1_000_000)))


def metric_log_filter(spark, base, seconds: int = 300):
    v = view(spark, base)
    return newest_window(v, seconds).filter(F.col("message").contains("METRIC")).select(
        "message_id", "timestamp", "source", "message", "cpu_valor", "mem_valor")


def log_export_fetch(spark, base, range_s: int = 300, limit: int = 1000,
                     fields=("timestamp", "source", "message")):
    v = view(spark, base)
    return (newest_window(v, range_s).orderBy(F.col("timestamp").desc(), F.col("message_id")).limit(limit)
            .select("message_id", *fields))


def alert_rule_match(spark, base, levels=("Error", "Fail"), keyword: str = "timeout",
                     latency_threshold_ms: float = 5000.0):
    e = log_view.stored(spark, base)
    if levels:
        e = e.filter(F.col("log_level").isin(list(levels)))
    if keyword:
        e = e.filter(F.col("message").rlike("(?i)" + keyword))
    if latency_threshold_ms:
        e = e.filter(F.col("latency_ms") > latency_threshold_ms)
    return e.select("message_id", "timestamp", "source", "message", "log_level", "latency_ms")


def alert_rule_table(spark, base) -> list[dict]:
    rows = T.table(spark, base, "alert_rules").limit(T.MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > T.MAX_CONFIG_ROWS:
        raise ValueError("too many alert rules for one projection")
    return [r.asDict() for r in rows]


def alert_rules_batch(spark, base):
    return R.alert_matches(enriched(spark, base), alert_rule_table(spark, base))


def regex_probe(spark, base, pattern: str = r"took[=:]\s*[\d.]+s", first: int = 20):
    v = view(spark, base).filter(F.col("message").rlike(pattern))
    total = v.agg(F.count(F.lit(1)).alias("total"))
    head = v.orderBy(F.col("timestamp").asc_nulls_last(), F.col("message_id")).limit(first)
    return head.crossJoin(total).select("message_id", "timestamp",
                                        X.extract_all("message", pattern, 0).alias("matches"), "total")


def trace_lookup(spark, base):
    return R.trace_lookup(view(spark, base), top_traces(spark, base))


def pattern_priority_sort(spark, base, priority_hosts=("edge-gw-01", "checkout-api"), only_source=None):
    pats = G.log_patterns(enriched(spark, base))
    if only_source is not None:
        pats = pats.filter(F.array_contains("sources", only_source))
    hosts = F.array(*[F.lit(h) for h in priority_hosts])
    pats = pats.withColumn("preferred", F.coalesce(F.arrays_overlap("sources", hosts), F.lit(False)))
    order = [F.col("preferred").desc(), F.col("last_seen").desc(), F.col("signature").asc()]
    buckets = [("_b1", F.col("preferred"), lambda c: c.desc()),
               ("_b2", R.minute_of("last_seen"), lambda c: c.desc_nulls_last())]
    return R.global_rank(pats.select("signature", "preferred", "last_seen"), order, buckets)


def explorer_page(spark, base, page: int = 3, size: int = 50):
    if size not in (10, 20, 50):
        raise ValueError("page size must be 10, 20 or 50")
    prepared = E.explorer_prepare(enriched(spark, base))
    order = [F.col("has_trace").desc(), F.col("is_error").desc(), F.col("timestamp").desc_nulls_last(),
             F.col("message_id").asc()]
    head = prepared.orderBy(*order).limit(page * size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.filter(F.col("position") > (page - 1) * size).select(
        "message_id", "position", "timestamp", "source", "message")


# --- time series ----------------------------------------------------------------------------------

def volume_anomalies(spark, base, z_threshold: float = 3.0):
    return TS.volume_anomalies(view(spark, base), z_threshold)


def volume_timeline(spark, base):
    return TS.volume_timeline(view(spark, base))


def activity_heatmap(spark, base):
    return TS.activity_heatmap(view(spark, base))


def timeline_decimate(spark, base, target: int = 500):
    return TS.decimate(volume_timeline(spark, base), target)


def incident_sessions(spark, base):
    return S.incident_sessions(enriched(spark, base))


def alert_cooldown(spark, base):
    return S.alert_cooldown(enriched(spark, base))


def watchdog_alerts(spark, base):
    return S.watchdog_incidents(enriched(spark, base))


def infra_health_alerts(spark, base):
    return S.infra_health_alerts(view(spark, base))


def forecast_linear(spark, base, periods: int = 60):
    return TS.forecast_linear(view(spark, base), periods).drop("slope")


def forecast_holt_winters(spark, base):
    return TS.forecast_holt_winters(view(spark, base))


def forecast_kpis(spark, base):
    return TS.forecast_kpis(TS.forecast_linear(view(spark, base)))


def periodicity(spark, base):
    return TS.periodicity(view(spark, base))


# --- joins ------------------------------------------------------------------------------------------

def context_logs(spark, base, window_s: int = 300):
    return R.context_logs(enriched(spark, base), window_s)


def context_nearest(spark, base):
    return R.context_nearest(enriched(spark, base))


def recent_logs(spark, base, limit: int = 50_000):
    return ST.recent(T.table(spark, base, "stored_logs"), limit)


def scatter_sample(spark, base, n: int = 2000):
    e = enriched(spark, base).filter(F.col("timestamp").isNotNull() & F.col("message_length").isNotNull())
    return (e.orderBy(F.md5("message_id"), F.col("message_id")).limit(n)
            .select("message_id", "timestamp", "message_length", "log_level"))


def priority_sample(spark, base, budget: int = 50_000, seed: int | None = None):
    """All error rows first, then a uniform random sample of the rest, exactly min(budget, rows).

    Each row gets a uniform key from a seeded hash of its id (errors below
    every other row); the ``budget`` smallest keys are kept.  A new seed is
    drawn per call unless one is given.
    """
    import random
    from loglens.operators.topk import top_k
    seed = random.randrange(1 << 30) if seed is None else seed
    e = enriched(spark, base).select("message_id", F.col("log_level").isin(P.CRITICAL_LEVELS).alias("is_error"))
    u = X.uniform_key("message_id", seed)
    keyed = e.withColumn("_k", F.when(F.col("is_error"), u).otherwise(u + 1.0))
    return top_k(keyed, "_k", budget, [F.col("_k"), F.col("message_id")]).drop("_k")


def tsdb_pivot(points: DataFrame) -> DataFrame:
    """One row per logged point with its message and duration; of repeated fields, that with the smallest ``_row`` counts."""
    pts = points.filter(F.col("measurement") == "log_entry")
    keys = ["point_time", "level", "source", "trace_id"]
    first = F.min_by
    return pts.groupBy(*keys).agg(
        first(F.when(F.col("field") == "message", F.col("str_value")),
              F.when(F.col("field") == "message", F.col("_row"))).alias("message"),
        first(F.when(F.col("field") == "duration", F.col("int_value")),
              F.when(F.col("field") == "duration", F.col("_row"))).alias("duration"))


def tsdb_range_pivot(spark, base, range_hours: int = 24, levels=None, search: str | None = None):
    pts = T.in_file_order(T.table(spark, base, "tsdb_points"))
    newest = pts.agg(F.max("point_time").alias("_T"))
    in_range = pts.crossJoin(F.broadcast(newest)).filter(
        F.col("point_time") >= F.col("_T") - F.make_interval(hours=F.lit(range_hours))).drop("_T")
    out = tsdb_pivot(in_range)
    if levels:
        out = out.filter(F.col("level").isin(list(levels)))
    if search:
        out = out.filter(F.lower("message").contains(search.lower()))
    return out.orderBy(F.col("point_time").desc())


def file_integrity(spark, base):
    """SHA-256 of each collected file, rebuilt as its lines in order, each followed by a newline.

    Lines are hash-partitioned by file and sorted by line number inside each
    partition; the digest is updated batch by batch, so no file is ever held
    whole in memory.
    """
    from loglens.operators import grouped
    lines = T.table(spark, base, "collector_lines").select("file_path", "line_no", "line")
    ordered = lines.repartition("file_path").sortWithinPartitions("file_path", "line_no")
    return ordered.mapInPandas(grouped.file_digests, "file_path string, lines long, sha256 string")


def category_rules_load(spark, base):
    rules = T.category_rules_table(spark, base)
    missing = rules.filter(F.col("name").isNull() | (F.trim("name") == "")).agg(F.count(F.lit(1)).alias("_bad"))
    return rules.crossJoin(missing).select(
        F.when(F.col("_bad") == 0, F.col("rule_order")).otherwise(
            F.raise_error(F.lit("category rule without a name"))).cast("int").alias("rule_order"),
        "name", "keywords", "log_levels")


def hourly_latency_percentiles(spark, base, accuracy: int = 10_000):
    rows = latency_rows(spark, base).filter(F.col("timestamp").isNotNull() & F.col("source").isNotNull())
    q = F.percentile_approx("latency_ms", F.array(F.lit(0.5), F.lit(0.95), F.lit(0.99)), accuracy)
    return rows.groupBy("source", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"), F.min("latency_ms").alias("min"),
        F.max("latency_ms").alias("max")
    ).select("source", "hour_start", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
             F.col("_q")[2].alias("p99"), "min", "max")


def source_health_scorecard(spark, base):
    """Per source: rows, error rate, latency, incident sessions and new error signatures.

    The per-row facts every part needs (level, latency, period signature) are
    parsed once into a narrow table kept by a reliable checkpoint; the four
    aggregates then read that table instead of parsing the messages again.
    """
    e = enriched(spark, base)
    is_err = F.col("log_level").isin(P.ERROR_LEVELS)
    all_facts = materialize(e.select(
        "source", "message_id", "timestamp", "log_level", "latency_ms",
        F.when(is_err & F.col("timestamp").isNotNull(), X.error_signature("message", None)).alias("signature"),
        F.when(F.col("timestamp").isNotNull(),
               F.when(F.col("timestamp") >= split_lit(), "main").otherwise("ref")).alias("period")))
    facts = all_facts.filter(F.col("source").isNotNull())
    base_stats = facts.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("log_level").isin(P.ERROR_LEVELS)).alias("_err"))
    latencies = summarize(facts, "latency_ms", {"p95_latency_ms": 0.95}, ["source"]).select(
        "source", F.col("mean").alias("avg_latency_ms"), "p95_latency_ms")
    incidents = S.incident_sessions(facts).groupBy("source").agg(F.count(F.lit(1)).alias("incidents"))
    errs = facts.filter(F.col("signature").isNotNull())
    # signatures of rows without a source still count for the reference period
    new_sigs = G.new_signatures(all_facts.filter(F.col("signature").isNotNull()))
    per_src_new = (errs.filter(F.col("period") == "main").select("source", "signature").distinct()
                   .join(new_sigs, "signature", "left_semi")
                   .groupBy("source").agg(F.count(F.lit(1)).alias("new_signatures")))
    return (base_stats.join(latencies, "source", "left").join(incidents, "source", "left").join(per_src_new, "source", "left")
            .select("source", "rows", (F.lit(100.0) * F.col("_err") / F.col("rows")).alias("error_rate_pct"),
                    "avg_latency_ms", "p95_latency_ms",
                    F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"),
                    F.coalesce("new_signatures", F.lit(0)).cast("long").alias("new_signatures")))
