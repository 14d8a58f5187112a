"""Facts extracted from log text: latency, host metrics, API calls, CI/CD, RUM, metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions import patterns as P
from loglens.functions import text as X


def latency(view: DataFrame) -> DataFrame:
    """Rows that state a latency, with latency_ms."""
    return (view.withColumn("latency_ms", X.latency_ms("message"))
            .filter(F.col("latency_ms").isNotNull()))


def system_metrics(view: DataFrame) -> DataFrame:
    """CPU / memory from the metric columns when they hold numbers, else from text; disk, network from text."""
    msg = F.col("message")
    out = view.withColumns({
        "cpu": F.coalesce(X.real_number("cpu_valor"), X.number_after(msg, P.CPU_TEXT)),
        "mem": F.coalesce(X.real_number("mem_valor"), X.number_after(msg, P.MEM_TEXT)),
        "disk": X.number_after(msg, P.DISK_TEXT),
        "network": X.number_after(msg, P.NET_TEXT),
    })
    present = X.any_of([F.col(c).isNotNull() for c in ("cpu", "mem", "disk", "network")])
    return out.filter(present)


def status_category(status) -> "F.Column":
    s = F.col(status) if isinstance(status, str) else status
    return (F.when(s == 0, "Client-Side/Network Issue")
             .when(s.between(100, 199), "Informational")
             .when(s.between(200, 299), "Success")
             .when(s.between(300, 399), "Redirection")
             .when(s.between(400, 499), "Client Error")
             .when(s.between(500, 599), "Server Error")
             .otherwise("Unknown"))


def api_calls(view: DataFrame) -> DataFrame:
    """HTTP method/endpoint (or RPC RequestPath) and status of each call-like message."""
    msg = F.col("message")
    http_method = X.extract(msg, P.HTTP_CALL, 1)
    rpc_path = X.extract(msg, P.RPC_PATH, 1)
    status = F.coalesce(X.extract(msg, P.HTTP_STATUS, 1), X.extract(msg, P.HTTP_STATUS, 2)).cast("int")
    out = view.withColumns({
        "method": F.when(http_method.isNotNull(), http_method).when(rpc_path.isNotNull(), F.lit("RPC")),
        "endpoint": F.when(http_method.isNotNull(), X.extract(msg, P.HTTP_CALL, 2)).otherwise(rpc_path),
        "status": status,
    }).filter(F.col("method").isNotNull())
    return out.withColumn("status_category", status_category("status"))


def cicd_runs(view: DataFrame) -> DataFrame:
    """CI/CD lines with status (later rules override earlier), stage and duration in seconds."""
    msg = F.col("message")
    status = (F.when(msg.rlike(P.CICD_RUNNING), "In Progress")
               .when(msg.rlike(P.CICD_FAILURE), "Failure")
               .when(msg.rlike(P.CICD_SUCCESS), "Success")
               .otherwise("Unknown"))
    low = F.lower(msg)
    stage = (F.when(low.contains("deploy"), "Deploy").when(low.contains("test"), "Test")
              .when(low.contains("build"), "Build").otherwise("General"))
    value = (X.extract(msg, P.CICD_DURATION, 1)).try_cast("double")
    unit = F.lower(F.regexp_extract(msg, P.CICD_DURATION, 2))
    seconds = (F.when(value.isNull(), F.lit(0.0)).when(unit == "ms", value / 1000.0)
                .when(unit == "m", value * 60.0).otherwise(value))
    return (view.filter(msg.rlike(P.CICD_LINE))
            .withColumns({"status": status, "stage": stage, "duration_s": seconds}))


def rum_events(view: DataFrame) -> DataFrame:
    """One row per web vital or JavaScript error mentioned, ordinal = position by match start."""
    combined = f"{P.WEB_VITAL}|{P.JS_ERROR}"
    matches = X.extract_all("message", combined, 0)
    exploded = view.select("*", F.posexplode(matches).alias("_pos", "_match"))
    m = F.col("_match")
    vital_name = X.extract(m, "^" + P.WEB_VITAL, 1)
    is_vital = vital_name.isNotNull()
    return (exploded.withColumns({
        "ordinal": (F.col("_pos") + 1).cast("int"),
        "type": F.when(is_vital, "vital").otherwise("js_error"),
        "name": F.when(is_vital, vital_name).otherwise(m),
        "value": F.when(is_vital, (X.extract(m, "^" + P.WEB_VITAL, 2)).try_cast("double")).otherwise(F.lit(1.0)),
        "details": F.when(is_vital, F.substring("message", 1, 50)),
    }).drop("_pos", "_match"))


def url_hosts(view: DataFrame) -> DataFrame:
    """One row per URL mention with its host, ordinal in order of position."""
    hosts = X.extract_all(F.when(F.col("message").contains("://"), F.col("message")), P.URL_HOST, 1)
    return view.select("*", F.posexplode(hosts).alias("_pos", "host")).withColumn(
        "ordinal", (F.col("_pos") + 1).cast("int")).drop("_pos")


def ip_mentions(view: DataFrame) -> DataFrame:
    """One row per IPv4 occurrence in the message."""
    ips = X.extract_all(F.col("message"), P.IPV4, 0)
    return view.select("*", F.explode(ips).alias("ip"))


def gauge_value(raw) -> "F.Column":
    return F.coalesce((raw).try_cast("double"), F.lit(0.0))


def custom_metric_values(view: DataFrame, definitions: Sequence[dict]) -> DataFrame:
    """Every definition applied to every message (first match, case-sensitive).

    The definitions (a small configuration table) are compiled into literal
    patterns inside one projection, so each pattern is compiled once per task
    and the log rows are scanned once; the result is exploded to one row per
    (definition, matching row).
    """
    msg = F.col("message")
    entries = []
    for d in definitions:
        pattern = d["regex"]
        found = msg.rlike(pattern)
        raw = F.regexp_extract(msg, pattern, 1) if _has_group(pattern) else F.lit(None).cast("string")
        value = F.lit(1.0) if d["metric_type"] == "counter" else gauge_value(raw)
        entries.append(F.when(found, F.struct(F.lit(d["metric_id"]).cast("bigint").alias("metric_id"),
                                              value.cast("double").alias("value"))))
    if not entries:
        return view.select("*", F.lit(None).cast("bigint").alias("metric_id"),
                           F.lit(None).cast("double").alias("value")).limit(0)
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return (view.filter(msg.isNotNull())
            .select("*", F.explode(arr).alias("_m"))
            .select("*", "_m.metric_id", "_m.value").drop("_m"))


def _has_group(pattern: str) -> bool:
    import re
    try:
        return re.compile(pattern).groups >= 1
    except re.error:
        return "(" in pattern


def request_lines(access: DataFrame) -> DataFrame:
    """Parsed web request lines; malformed lines and health/metrics probes dropped."""
    line = F.col("line")
    path = F.regexp_extract(line, P.REQUEST_LINE, 2)
    probe = X.any_of([path.endswith(s) for s in P.PROBE_PATH_SUFFIXES])
    return (access.filter(line.rlike(P.REQUEST_LINE))
            .withColumns({
                "method": F.regexp_extract(line, P.REQUEST_LINE, 1),
                "path": path,
                "status": F.regexp_extract(line, P.REQUEST_LINE, 3).cast("int"),
                "duration_ms": (F.regexp_extract(line, P.REQUEST_LINE, 4)).try_cast("double"),
            })
            .filter(~probe))


def collector_points(lines: DataFrame) -> DataFrame:
    """Collector text lines parsed into tagged points; unmatched lines become 'unknown'."""
    t = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    ok = t.rlike(P.COLLECTOR_LINE)

    def g(i):
        return F.regexp_extract(t, P.COLLECTOR_LINE, i)

    ts_text = F.replace(g(1), F.lit(","), F.lit("."))
    return lines.withColumns({
        "event_time": F.when(ok, F.try_to_timestamp(ts_text, F.lit("yyyy-MM-dd HH:mm:ss.SSS"))),
        "level": F.when(ok, g(2)).otherwise("unknown"),
        "source": F.when(ok, g(3)).otherwise("unknown"),
        "trace_id": F.when(ok, F.nullif(g(4), F.lit(""))),
        "message": F.when(ok, g(5)).otherwise(t),
        "duration_ms": F.when(ok, F.nullif(g(6), F.lit("")).cast("bigint")),
    })


def whole_records(lines: DataFrame, block: int = 10_000) -> DataFrame:
    """Lines of log files joined into records: a line that parses, and all that follow up to the next such line.

    Lines above the first one that parses form a record of their own.  Each line finds
    its start inside its block of line numbers; lines ahead of all starts of a block
    take the last start of the blocks before it, so a long file spreads over many tasks.
    """
    begins = F.regexp_replace("line", r"^\s+|\s+$", "").rlike(P.COLLECTOR_LINE)
    parsed = collector_points(lines).withColumns({
        "_begins": begins, "_start": F.when(begins, F.col("line_no")), "_block": F.floor(F.col("line_no") / block)})
    upto = Window.partitionBy("file_path", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = parsed.groupBy("file_path", "_block").agg(F.max("_start").alias("_last")).select(
        "file_path", "_block", F.max("_last").over(earlier).alias("_carried"))
    owned = parsed.withColumn("_own", F.max("_start").over(upto)).join(blocks, ["file_path", "_block"])
    head = F.struct("event_time", "level", "source", "trace_id", "duration_ms")
    text = F.struct("line_no", F.when(F.col("_begins"), F.col("message")).otherwise(F.col("line")).alias("text"))
    records = owned.groupBy("file_path", F.coalesce("_own", "_carried").alias("_record")).agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("lines"), F.max(F.when(F.col("_begins"), head)).alias("_head"),
        F.array_sort(F.collect_list(text)).alias("_texts"))
    return records.select(
        "file_path", "first_line", "lines", "_head.event_time", F.coalesce("_head.level", F.lit("unknown")).alias("level"),
        F.coalesce("_head.source", F.lit("unknown")).alias("source"), "_head.trace_id", "_head.duration_ms",
        F.array_join("_texts.text", "\n").alias("message"))


def stack_paths(enriched: DataFrame) -> DataFrame:
    """The call path of each error or warning, outermost call first, in ``stack_trace`` with its ``depth``.

    Python lists calls outermost first, as ``File "path", line n, in function``; the JVM
    and .NET list them innermost first, as ``at method(...)``.  A row that quotes no
    trace is filed under its source by its whole message, numbers masked.
    """
    message = F.replace("message", F.lit("\\n"), F.lit("\n"))
    files, functions = (F.regexp_extract_all(message, F.lit(P.PYTHON_CALL), F.lit(n)) for n in (1, 2))
    python = F.zip_with(files, functions, lambda file, function: F.concat(file, F.lit(":"), function))
    calls = F.concat(python, F.reverse(F.regexp_extract_all(message, F.lit(P.METHOD_CALL), F.lit(1))))
    plain = F.array(F.coalesce("source", F.lit("Unknown")), F.trim(X.error_signature(message, None)))
    shown = enriched.where(F.col("log_level").isin([*P.CRITICAL_LEVELS, "Warning"]) & (F.trim("message") != ""))
    return (shown.withColumn("_calls", F.when(F.size(calls) > 0, calls).otherwise(plain))
            .withColumns({"stack_trace": F.array_join("_calls", ";"), "depth": F.size("_calls")}).drop("_calls"))
