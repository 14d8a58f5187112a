"""DuckDB SQL that states, independently of Spark, what some queries return.

Views are registered under the table names (log_rows, category_rules, ...).
The statements are used by the tests to compare the Spark plans with an
independent engine.
"""

from __future__ import annotations

# Log view: one row per message_id.
LOG_VIEW = "(SELECT * FROM log_rows QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at) = 1)"

NORMALIZE_COLUMNS_SQL = """
SELECT message_id, "timestamp", coalesce(source, 'Unknown') AS source, coalesce(message, '') AS message
FROM log_rows
"""

REQUEST_LOG_PARSE_SQL = r"""
WITH m AS (
  SELECT logged_at, instance, regexp_extract(line, '^([A-Z]+) (\S+) - (\d{3}) \(([\d.]+)ms\)$',
         ['method', 'path', 'status', 'dur']) AS g
  FROM access_lines
  WHERE regexp_matches(line, '^([A-Z]+) (\S+) - (\d{3}) \(([\d.]+)ms\)$')
)
SELECT logged_at, instance, g.method AS method, g.path AS path, CAST(g.status AS INTEGER) AS status,
       TRY_CAST(g.dur AS DOUBLE) AS duration_ms
FROM m
WHERE NOT (g.path LIKE '%/health' OR g.path LIKE '%\_stcore/health' ESCAPE '\' OR g.path LIKE '%/metrics')
"""

METRIC_THRESHOLD_BREACH_SQL = """
SELECT v.metric_id, d.name, v."timestamp", v.value, d.threshold
FROM metric_values v JOIN metric_defs d ON v.metric_id = d.metric_id
WHERE d.threshold IS NOT NULL AND v.value > d.threshold
"""

CUSTOM_METRIC_STATS_SQL = """
SELECT v.metric_id, d.name, count(*) AS samples, avg(v.value) AS mean, max(v.value) AS max, min(v.value) AS min
FROM metric_values v JOIN metric_defs d ON v.metric_id = d.metric_id
GROUP BY v.metric_id, d.name
"""

CACHE_STATS_SQL = """
SELECT count(*) AS entries, min(cached_at) AS first_cached, max(cached_at) AS last_cached,
       count(feedback_score) AS rated
FROM analysis_cache
"""

UNIQUE_SOURCES_SQL = "SELECT DISTINCT source FROM stored_logs"

FILE_INTEGRITY_SQL = r"""
SELECT file_path, count(*) AS lines,
       sha256(string_agg(line || chr(10), '' ORDER BY line_no)) AS sha256
FROM collector_lines GROUP BY file_path
"""

TRACE_ID_EXTRACT_SQL = f"""
SELECT message_id,
       coalesce(nullif(regexp_extract(message, '(?i)[a-f0-9]{{8}}-[a-f0-9]{{4}}-[a-f0-9]{{4}}-[a-f0-9]{{4}}-[a-f0-9]{{12}}'), ''),
                nullif(regexp_extract(message, '(?i)TraceId[:=]\\s*([a-f0-9]{{32}})', 1), '')) AS trace_id
FROM {LOG_VIEW}
"""

LATENCY_ROWS = f"""
(SELECT message_id, "timestamp", source,
        TRY_CAST(regexp_extract(message, '(?i)(?:duration|time|took)[:=]\\s*(\\d+(?:\\.\\d+)?)(?:\\s*(ms|s|us|µs))?', 1) AS DOUBLE) AS v,
        lower(regexp_extract(message, '(?i)(?:duration|time|took)[:=]\\s*(\\d+(?:\\.\\d+)?)(?:\\s*(ms|s|us|µs))?', 2)) AS u
 FROM {LOG_VIEW}
 WHERE regexp_matches(message, '(?i)(?:duration|time|took)[:=]\\s*\\d'))
"""

LATENCY_MS = "CASE WHEN u = 's' THEN v * 1000 WHEN u IN ('us', 'µs') THEN v / 1000 ELSE v END"

LATENCY_EXTRACT_SQL = f"""
SELECT message_id, "timestamp", source, {LATENCY_MS} AS latency_ms FROM {LATENCY_ROWS}
"""

LATENCY_SUMMARY_SQL = f"""
WITH l AS (SELECT {LATENCY_MS} AS x FROM {LATENCY_ROWS})
SELECT count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95,
       quantile_cont(x, 0.99) AS p99, max(x) AS max
FROM l
"""

BOTTLENECKS_SQL = f"""
WITH l AS (SELECT source, {LATENCY_MS} AS x FROM {LATENCY_ROWS})
SELECT source, count(*) AS slow_count, avg(x) AS avg_latency, max(x) AS max_latency,
       quantile_cont(x, 0.95) AS p95_latency
FROM l WHERE x > 1000 GROUP BY source
"""

METRIC_HISTORY_SQL = """
WITH t AS (SELECT max("timestamp") AS m FROM metric_values)
SELECT v.metric_id, v."timestamp", v.value
FROM metric_values v, t
WHERE v.metric_id IN (SELECT metric_id FROM metric_defs WHERE name = 'cpu_percent')
  AND v."timestamp" >= t.m - INTERVAL 7 DAY
ORDER BY v."timestamp"
"""

ORACLE_SQL = {
    "latency_extract": LATENCY_EXTRACT_SQL,
    "latency_summary": LATENCY_SUMMARY_SQL,
    "bottlenecks": BOTTLENECKS_SQL,
    "metric_history": METRIC_HISTORY_SQL,
    "normalize_columns": NORMALIZE_COLUMNS_SQL,
    "request_log_parse": REQUEST_LOG_PARSE_SQL,
    "metric_threshold_breach": METRIC_THRESHOLD_BREACH_SQL,
    "custom_metric_stats": CUSTOM_METRIC_STATS_SQL,
    "cache_stats": CACHE_STATS_SQL,
    "unique_sources": UNIQUE_SOURCES_SQL,
    "file_integrity": FILE_INTEGRITY_SQL,
    "trace_id_extract": TRACE_ID_EXTRACT_SQL,
}
