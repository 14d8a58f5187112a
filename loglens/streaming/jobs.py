"""Streaming jobs: readStream -> transformations -> checkpointed sinks.

Sources are the table files read as a stream (new files are picked up as
they land).  Aggregations use event-time watermarks.  Sinks are either the
exactly-once file sink (append) or ``foreachBatch`` writing one folder per
micro-batch id with overwrite, so a batch replayed after a restart replaces
its own output instead of duplicating it.  Each job function runs the query
until the available input is consumed (``trigger(availableNow=True)`` by
default) and returns the final result read back from the sink.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions import patterns as P
from loglens.operators import enrich as E
from loglens.operators import extract as XT
from loglens.operators import grouped
from loglens.operators import timeseries as TS
from loglens.plans.jobs import LogStore
from loglens.plans.request_history import SKETCH_SIZE
from loglens.session import run_dir
from loglens.sources import tables as TB

WATERMARK = "10 minutes"

ACCESS_SCHEMA = T.StructType([T.StructField("logged_at", T.TimestampType()),
                              T.StructField("instance", T.StringType()),
                              T.StructField("line", T.StringType())])
TSDB_SCHEMA = T.StructType([T.StructField("point_time", T.TimestampType()),
                            T.StructField("measurement", T.StringType()),
                            T.StructField("level", T.StringType()),
                            T.StructField("source", T.StringType()),
                            T.StructField("trace_id", T.StringType()),
                            T.StructField("field", T.StringType()),
                            T.StructField("str_value", T.StringType()),
                            T.StructField("int_value", T.LongType())])


def run(writer, trigger: dict | None = None, log_path: str | None = None):
    """Start the query, wait until the available input is processed, record progress."""
    trig = trigger or {"availableNow": True}
    q = writer.trigger(**trig).start()
    late: dict[int, int] = {}  # by batch, as Spark keeps the progress of the last batches only
    ended = False
    while not ended:
        ended = q.awaitTermination(1)
        for p in q.recentProgress:
            late[p["batchId"]] = sum(op.get("numRowsDroppedByWatermark", 0) for op in (p.get("stateOperators") or []))
    if q.exception() is not None:
        raise q.exception()
    if log_path:
        spark = SparkSession.active()
        spark.createDataFrame([(json.dumps({"batches": len(late), "rows_dropped_by_watermark": sum(late.values())}),)],
                              "progress string").write.mode("overwrite").text(log_path)
    return q


def upsert_writer(df: DataFrame, out: str, checkpoint: str, query_name: str):
    """Update-mode output kept as one folder per micro-batch (overwrite makes replays idempotent)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{out}/batch_id={batch_id}")

    return (df.writeStream.outputMode("update").queryName(query_name)
            .option("checkpointLocation", checkpoint).foreachBatch(write_batch))


def latest_by_key(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """Final state of an upserted result: for each key, the row of the latest batch."""
    rows = spark.read.parquet(out)
    w_latest = F.max_by(F.struct(*[c for c in rows.columns if c not in keys and c not in ("_batch", "batch_id")]),
                        "_batch")
    return rows.groupBy(*keys).agg(w_latest.alias("_r")).select(*keys, "_r.*")


def stream_log_rows(spark: SparkSession, base: str) -> DataFrame:
    return (TB.table_stream(spark, base, "log_rows", TB.LOG_ROW_SCHEMA)
            .filter(F.col("timestamp").isNotNull())
            .withWatermark("timestamp", WATERMARK)
            .dropDuplicatesWithinWatermark(["message_id"]))


def stream_volume(spark: SparkSession, base: str, root: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Per (source, minute) counts with a 10-minute watermark; dropped late rows go to the progress log."""
    root = root or run_dir(spark, "stream_volume")
    counts = (stream_log_rows(spark, base)
              .groupBy("source", F.window("timestamp", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("count"))
              .select("source", F.col("w.start").alias("window_start"), "count"))
    run(upsert_writer(counts, f"{root}/counts", f"{root}/checkpoint", "stream_volume"), trigger,
        f"{root}/progress")
    return latest_by_key(spark, f"{root}/counts", ["source", "window_start"])


def stream_requests(spark: SparkSession, base: str) -> DataFrame:
    lines = TB.table_stream(spark, base, "access_lines", ACCESS_SCHEMA)
    return XT.request_lines(lines).withWatermark("logged_at", WATERMARK)


def _rate(spark, base, key_name: str, key, root, trigger, job):
    root = root or run_dir(spark, job)
    agg = (stream_requests(spark, base)
           .groupBy(F.window("logged_at", "1 minute").alias("w"), key.alias(key_name))
           .agg(F.count(F.lit(1)).alias("requests"))
           .select(F.col("w.start").alias("window_start"), key_name, "requests"))
    run(upsert_writer(agg, f"{root}/rates", f"{root}/checkpoint", job), trigger, f"{root}/progress")
    out = latest_by_key(spark, f"{root}/rates", ["window_start", key_name])
    return out.withColumn("rate", F.col("requests") / 60.0)


def stream_rate_by_status(spark, base, root=None, trigger=None):
    return _rate(spark, base, "status", F.col("status"), root, trigger, "stream_rate_by_status")


def stream_rate_by_endpoint(spark, base, root=None, trigger=None):
    return _rate(spark, base, "endpoint", F.substring_index("path", "?", 1), root, trigger,
                 "stream_rate_by_endpoint")


def stream_latency_quantiles(spark, base, root=None, trigger=None, minutes: int = 5):
    """Request durations over sliding windows of ``minutes``, from sketches of single minutes.

    The stream keeps and stores one quantile sketch a minute.  Windows merge the stored ones, so
    each request enters one state instead of one for every window that covers it.
    """
    root = root or run_dir(spark, "stream_latency_quantiles")
    agg = (stream_requests(spark, base).groupBy(F.window("logged_at", "1 minute").alias("w"))
           .agg(F.count(F.lit(1)).alias("requests"), F.kll_sketch_agg_double("duration_ms", SKETCH_SIZE).alias("sketch"))
           .select(F.unix_seconds("w.start").alias("minute"), "requests", "sketch"))
    run(upsert_writer(agg, f"{root}/minutes", f"{root}/checkpoint", "stream_latency_quantiles"), trigger,
        f"{root}/progress")
    stored = latest_by_key(spark, f"{root}/minutes", ["minute"])
    starts = F.explode(F.sequence(F.col("minute") - 60 * (minutes - 1), F.col("minute"), F.lit(60).cast("long")))
    merged = stored.withColumn("start", starts).groupBy("start").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select(
        F.timestamp_seconds("start").alias("window_start"), F.timestamp_seconds(F.col("start") + 60 * minutes).alias("window_end"), "requests",
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}_ms") for q in (95, 99)])


def stream_sessions(spark, base, root=None, trigger=None, gap: str = "600 seconds"):
    """Error sessions per source via session windows; append mode emits closed sessions only."""
    root = root or run_dir(spark, "stream_sessions")
    rules = TB.load_category_rules(spark, base)
    rows = E.enrich(stream_log_rows(spark, base), rules)
    errors = rows.filter(F.col("log_level").isin(P.CRITICAL_LEVELS) & F.col("source").isNotNull())
    sess = (errors.groupBy("source", F.session_window("timestamp", gap).alias("w"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .select("source", F.col("w.start").alias("session_start"), F.col("w.end").alias("session_end"),
                    "errors"))
    schema = "source string, session_start timestamp, session_end timestamp, errors long"
    run(sess.writeStream.outputMode("append").format("parquet").option("path", f"{root}/sessions")
        .option("checkpointLocation", f"{root}/checkpoint"), trigger, f"{root}/progress")
    return spark.read.schema(schema).parquet(f"{root}/sessions")


def stream_zscore(spark, base, root=None, trigger=None, z_threshold: float = 3.0):
    """Minute counts per source are streamed to a table first and scored from there.

    A source's minutes without rows count 0 from its first one on; rows without a source
    form their own series.
    """
    root = root or run_dir(spark, "stream_zscore")
    counts = stream_volume(spark, base, f"{root}/volume", trigger).select(
        "source", F.unix_seconds("window_start").alias("bucket"), "count")
    return TS.occupied_zscores(counts, keys=("source",)).filter(F.col("z") > z_threshold).select(
        "source", F.timestamp_seconds("bucket").alias("window_start"), "count", "z")


def _ingest_stream(spark, base, root, trigger, with_metrics: bool):
    store = LogStore(spark, f"{root}/store", TB.table(spark, base, "stored_logs"))
    defs = None
    if with_metrics:
        from loglens.plans.catalog import metric_definitions
        defs = metric_definitions(spark, base)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        store.ingest(batch, defs, batch=f"{batch_id:09d}")

    rows = TB.table_stream(spark, base, "log_rows", TB.LOG_ROW_SCHEMA)
    run(rows.writeStream.queryName("store_ingest").option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(ingest_batch), trigger, f"{root}/progress")
    return store


def stream_ingest_dedup(spark, base, root=None, trigger=None):
    """Streaming ingestion: each micro-batch appends rows whose hash is stored nowhere yet."""
    root = root or run_dir(spark, "stream_ingest")
    store = _ingest_stream(spark, base, root, trigger, with_metrics=False)
    return store.appended().select("log_hash", "timestamp", "source", "message")


def stream_metrics_on_ingest(spark, base, root=None, trigger=None):
    """Custom metric values and RUM vitals extracted from each batch's newly stored rows only."""
    root = root or run_dir(spark, "stream_metrics")
    _ingest_stream(spark, base, root, trigger, with_metrics=True)
    values = spark.read.parquet(f"{root}/store/metric_values").select("log_hash", "metric_id", "name", "value")
    rum = spark.read.parquet(f"{root}/store/rum_events").filter(F.col("type") == "vital").select(
        "log_hash", F.lit(None).cast("bigint").alias("metric_id"), "name", "value")
    return values.unionByName(rum)


ALERT_SCHEMA = "source string, alert_time timestamp, message_id string, title string, payload string"


def stream_alert_sink(spark, base, root=None, trigger=None, cooldown_s: int = 3600):
    """Alerts with a per-source one-hour cooldown, appended once each to an alerts table.

    Each micro-batch reads the cooldown state left by the previous batch
    (last emitted time per source, a small versioned table), walks the
    batch's error rows per source in time order, writes its alerts and the
    new state under its batch id.  A replayed batch rewrites the same folders.
    """
    root = root or run_dir(spark, "stream_alerts")
    rules = TB.load_category_rules(spark, base)
    us = cooldown_s * 1_000_000
    state_schema = "source string, last_us long"
    cd_schema = "source string, _t long, message_id string, _emit boolean, last_us long"

    def chain(pdf):
        import pandas as pd
        pdf = pdf.sort_values(["_t", "message_id"])
        last = pdf["_init"].iloc[0]
        last = None if pd.isna(last) else int(last)
        emit = []
        for t in pdf["_t"].to_numpy():
            e = last is None or int(t) - last >= us
            emit.append(bool(e))
            if e:
                last = int(t)
        return pd.DataFrame({"source": pdf["source"].to_numpy(), "_t": pdf["_t"].to_numpy(),
                             "message_id": pdf["message_id"].to_numpy(), "_emit": emit,
                             "last_us": [last] * len(pdf)})

    def alert_batch(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev = [b for b in TB.numbered(sp, f"{root}/state", "batch_id") if b < batch_id]
        state = (sp.read.schema(state_schema).parquet(f"{root}/state/batch_id={max(prev)}") if prev
                 else sp.createDataFrame([], state_schema))
        errors = E.enrich(batch, rules).filter(
            F.col("log_level").isin(P.CRITICAL_LEVELS) & F.col("timestamp").isNotNull()
            & F.col("source").isNotNull())
        cands = errors.select("source", F.unix_micros("timestamp").alias("_t"), "message_id").join(
            state.select("source", F.col("last_us").alias("_init")), "source", "left")
        walked = cands.groupBy("source").applyInPandas(chain, cd_schema).cache()
        emitted = walked.filter("_emit").select(F.col("message_id").alias("_mid"))
        alerts = errors.join(emitted, F.col("message_id") == F.col("_mid"), "left_semi").select(
            "source", F.col("timestamp").alias("alert_time"), "message_id",
            F.concat(F.lit("Watchdog: "), F.col("source")).alias("title"),
            E.format_alert_body(errors).alias("_body"))
        payload = F.to_json(F.struct("title", "source",
                                     F.date_format("alert_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias(
                                         "alert_time"), F.col("_body").alias("body")))
        alerts.select("source", "alert_time", "message_id", "title", payload.alias("payload")).write.mode(
            "overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")
        new_state = walked.groupBy("source").agg(F.max("last_us").alias("last_us"))
        merged = state.join(new_state, "source", "left_anti").unionByName(new_state)
        merged.write.mode("overwrite").parquet(f"{root}/state/batch_id={batch_id}")
        walked.unpersist()

    rows = stream_log_rows(spark, base)
    run(rows.writeStream.queryName("alert_sink").option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(alert_batch), trigger, f"{root}/progress")
    try:
        return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts").select(
            "source", "alert_time", "message_id", "title", "payload")
    except Exception:
        return spark.createDataFrame([], ALERT_SCHEMA)


HEALTH_SCHEMA = "kind string, event string, event_time timestamp, value double, message_id string"


def infra_health_alerts(spark, base, root=None, trigger=None, limit: float = 90.0, resend_s: int = 3600):
    """Host health alerts per metric kind as metric rows stream in; the per-kind state survives restarts.

    Each micro-batch reads the state left by the previous batch (in alert,
    last alert time per kind: a two-row versioned table), walks its metric
    samples per kind in time order, writes its events and the new state under
    its batch id.
    """
    from loglens.operators import sessions as SS
    root = root or run_dir(spark, "infra_health")
    us = resend_s * 1_000_000
    state_schema = "kind string, _in_alert boolean, _last_sent long"

    def walk(pdf):
        return grouped.health_events(pdf, limit, us, with_state=True)

    def health_batch(batch: DataFrame, batch_id: int) -> None:
        sp = batch.sparkSession
        prev = [b for b in TB.numbered(sp, f"{root}/state", "batch_id") if b < batch_id]
        state = (sp.read.schema(state_schema).parquet(f"{root}/state/batch_id={max(prev)}") if prev
                 else sp.createDataFrame([], state_schema))
        samples = SS.metric_samples(batch).select("kind", F.unix_micros("timestamp").alias("_t"), "message_id",
                                                   "value")
        walked = samples.join(state, "kind", "left").groupBy("kind").applyInPandas(walk, HEALTH_SCHEMA).cache()
        walked.filter(F.col("event") != "_state").write.mode("overwrite").parquet(
            f"{root}/events/batch_id={batch_id}")
        new_state = walked.filter(F.col("event") == "_state").select(
            "kind", (F.col("value") > 0).alias("_in_alert"),
            F.when(F.col("message_id").isNotNull(), F.unix_micros("event_time")).alias("_last_sent"))
        state.join(new_state, "kind", "left_anti").unionByName(new_state).write.mode("overwrite").parquet(
            f"{root}/state/batch_id={batch_id}")
        walked.unpersist()

    rows = (TB.table_stream(spark, base, "log_rows", TB.LOG_ROW_SCHEMA)
            .filter(F.col("timestamp").isNotNull())
            .withWatermark("timestamp", WATERMARK).dropDuplicatesWithinWatermark(["message_id"]))
    run(rows.writeStream.queryName("infra_health").option("checkpointLocation", f"{root}/checkpoint")
        .foreachBatch(health_batch), trigger, f"{root}/progress")
    if not TB.numbered(spark, f"{root}/events", "batch_id"):
        return spark.createDataFrame([], HEALTH_SCHEMA)
    return spark.read.schema(HEALTH_SCHEMA).parquet(f"{root}/events").select(
        "kind", "event", "event_time", "value", "message_id")
