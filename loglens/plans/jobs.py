"""Jobs that write tables or files and return what they wrote.

Outputs go to a new folder per run under the shared folder named by
``spark.checkpoint.dir`` (see ``loglens.session``).  Every job writes first
and returns a DataFrame read back from what it wrote, so re-evaluating the
result never repeats the side effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loglens.functions import patterns as P
from loglens.functions import text as X
from loglens.operators import extract as XT
from loglens.operators import signatures as G
from loglens.operators import store as ST
from loglens.operators import timeseries as TS
from loglens.plans import catalog as C
from loglens.plans import log_view
from loglens.session import run_dir
from loglens.sources import files
from loglens.sources import tables as TB

ENRICHED_CSV_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("source", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("category", T.StringType()), T.StructField("log_level", T.StringType()),
    T.StructField("message_length", T.IntegerType()), T.StructField("cpu_valor", T.DoubleType()),
    T.StructField("mem_valor", T.DoubleType()), T.StructField("container_name", T.StringType()),
    T.StructField("image_name", T.StringType()), T.StructField("RequestPath", T.StringType()),
])


def batch_log_analysis(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Command-line flow: read rows with an explicit schema, enrich, write quoted CSV, count categories."""
    out = out or run_dir(spark, "batch_log_analysis")
    enriched = C.enrich_logs(spark, base)
    files.write_quoted_csv(enriched, f"{out}/enriched")
    return enriched.groupBy("category").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), F.col("category"))


DATED_LOG_SCHEMA = T.StructType([*TB.STORED_LOG_SCHEMA, T.StructField("day", T.StringType())])


class LogStore:
    """Hash-keyed log store under ``root``, in versions that replace each other in one step.

    A version starts with the rows that retention kept, the first one with
    ``base_table``, and grows by one folder for every batch, split by the day in the rows'
    timestamp text.  The hash covers that text, so a batch can only repeat rows of its own
    days and reads no others.  Metric values and RUM events are extracted from new rows only.
    """

    def __init__(self, spark: SparkSession, root: str, base_table: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_table = base_table

    @property
    def version(self) -> int:
        """The newest version whose first rows are completely written; 0 starts with the base table."""
        return max((n for n in TB.numbered(self.spark, self.root, "version") if TB.written(self.spark, f"{self.root}/version={n}/start")), default=0)

    def appended(self, but: str | None = None) -> DataFrame:
        """Rows of all batches of this version except ``but``, with their day."""
        path = f"{self.root}/version={self.version}/logs"
        if not TB.numbered(self.spark, path, "batch", number=str):
            return self.spark.createDataFrame([], DATED_LOG_SCHEMA)
        rows = self.spark.read.schema(T.StructType([*DATED_LOG_SCHEMA, T.StructField("batch", T.StringType())])).parquet(path)
        return (rows.where(F.col("batch") != but) if but else rows).select(*DATED_LOG_SCHEMA.names)

    def logs(self, but: str | None = None, days: list[str] | None = None) -> DataFrame:
        """All stored rows, or those that were stored without the batch ``but``, or those of some days."""
        version = self.version
        start = self.base_table if not version else self.spark.read.schema(TB.STORED_LOG_SCHEMA).parquet(f"{self.root}/version={version}/start")
        rows = self.appended(but)
        if start is not None:
            rows = rows.unionByName(start.select(*ST.STORE_COLUMNS, ST.day_of("timestamp").alias("day")))
        if days is not None:
            rows = rows.where(F.col("day").isin(days))
        return rows.select(*ST.STORE_COLUMNS)

    def ingest(self, rows: DataFrame, definitions: list[dict] | None = None, batch: str | None = None) -> DataFrame:
        """Append the rows that are not stored yet and return them.

        A batch without a name gets a new one.  A named batch that comes again, as
        after a restart, replaces what it stored before: its own rows don't count
        as known.
        """
        batch = batch or uuid.uuid4().hex
        days = [r[0] for r in ST.hashed_rows(rows).select(ST.day_of("timestamp")).distinct().toLocalIterator()]
        new = ST.new_store_rows(rows, self.logs(batch, days)).withColumn("day", ST.day_of("timestamp"))
        path = f"{self.root}/version={self.version}/logs/batch={batch}"
        new.select(*DATED_LOG_SCHEMA.names).hint("rebalance", "day").write.partitionBy("day").mode("overwrite").parquet(path)
        written = self.spark.read.schema(DATED_LOG_SCHEMA).parquet(path).select(*ST.STORE_COLUMNS)
        if definitions is not None:
            self.metrics_of(written, definitions).write.mode("overwrite").parquet(
                f"{self.root}/metric_values/batch={batch}")
            self.rum_of(written).write.mode("overwrite").parquet(f"{self.root}/rum_events/batch={batch}")
        return written

    def retain(self, retention_days: int = 30, max_rows: int = 100_000, keep_rows: int = 50_000) -> DataFrame:
        """Replace the store by the rows that retention keeps, and return them.

        The new version counts once it is completely written; until then, and after a
        stop midway, readers see the old one.
        """
        following = self.version + 1
        kept = ST.retention(self.logs(), retention_days, max_rows, keep_rows)
        kept.write.mode("overwrite").parquet(f"{self.root}/version={following}/start")
        return self.logs()

    @staticmethod
    def metrics_of(new_rows: DataFrame, definitions: list[dict]) -> DataFrame:
        rows = new_rows.withColumn("timestamp_ts", X.parse_ts_text("timestamp"))
        vals = XT.custom_metric_values(rows, definitions)
        names = {d["metric_id"]: d["name"] for d in definitions}
        name = F.create_map(*[F.lit(x) for kv in names.items() for x in kv]) if names else None
        return vals.select("log_hash", "metric_id",
                           (F.element_at(name, F.col("metric_id")) if name is not None else F.lit(None)).cast(
                               "string").alias("name"),
                           "value", F.col("timestamp_ts").alias("timestamp"))

    @staticmethod
    def rum_of(new_rows: DataFrame) -> DataFrame:
        rows = new_rows.withColumn("timestamp", X.parse_ts_text("timestamp"))
        return XT.rum_events(rows).select("log_hash", "timestamp", "type", "name", "value", "details")


def store_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Exported rows whose content is not in the store yet, appended to the store."""
    root = root or run_dir(spark, "store")
    store = LogStore(spark, root, TB.table(spark, base, "stored_logs"))
    return store.ingest(TB.log_rows(spark, base), C.metric_definitions(spark, base))


def incident_report(spark: SparkSession, base: str, anomalies: int = 20, rare: int = 10) -> DataFrame:
    e = C.enriched(spark, base)
    total = e.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("total").alias("section"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("string").alias("detail"), "value")
    levels = e.groupBy("log_level").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("level").alias("section"), F.col("log_level").alias("item"),
        F.lit(None).cast("string").alias("detail"), "value")
    anom = TS.volume_anomalies(e).orderBy("bucket_start").limit(anomalies).select(
        F.lit("anomaly").alias("section"), F.date_format("bucket_start", "yyyy-MM-dd HH:mm:ss").alias("item"),
        F.lit(None).cast("string").alias("detail"), F.col("count").alias("value"))
    rare_rows = G.rare_rows(e).orderBy(F.col("timestamp").asc_nulls_last(), "message_id").limit(rare).select(
        F.lit("rare").alias("section"), F.substring("message", 1, 80).alias("item"),
        F.col("log_level").alias("detail"), F.lit(None).cast("long").alias("value"))
    return total.unionByName(levels).unionByName(anom).unionByName(rare_rows)


def last_15_min_snapshot(spark: SparkSession, base: str, minutes: int = 15, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "snapshot")
    snap = C.newest_window(C.enriched(spark, base), minutes * 60).select(
        "message_id", "timestamp", "source", "message", "category", "log_level")
    snap.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def store_retention(spark: SparkSession, base: str, retention_days: int = 30, max_rows: int = 100_000,
                    keep_rows: int = 50_000, root: str | None = None) -> DataFrame:
    """Retention applied to the log store: what it keeps is what the store holds from then on."""
    store = LogStore(spark, root or run_dir(spark, "store"), TB.table(spark, base, "stored_logs"))
    return store.retain(retention_days, max_rows, keep_rows)


def store_sections_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Writes every store section as JSON files, reads them back, and reports the round trip.

    One row per section: rows written, rows read back, and whether the read
    rows equal the written ones as multisets (checked with ``exceptAll``).
    """
    out = out or run_dir(spark, "store_sections")
    logs = TB.table(spark, base, "stored_logs")
    sections = {
        "collected_logs": logs,
        "metric_definitions": TB.table(spark, base, "metric_defs"),
        "metric_values": TB.table(spark, base, "metric_values"),
        "rum_events": LogStore.rum_of(logs),
        "ai_cache": TB.table(spark, base, "analysis_cache"),
    }
    results = []
    for name, df in sections.items():
        path = f"{out}/{name}"
        files.write_json_section(df, path)
        back = files.read_json_section(spark, path, df.schema)
        diff = back.exceptAll(df).unionByName(df.exceptAll(back))
        stats = df.agg(F.count(F.lit(1)).alias("rows_written")).crossJoin(
            back.agg(F.count(F.lit(1)).alias("rows_read"))).crossJoin(
            diff.agg((F.count(F.lit(1)) == 0).alias("round_trip_equal")))
        results.append(stats.select(F.lit(name).alias("section"), "rows_written", "rows_read",
                                    "round_trip_equal", F.lit(path).alias("path")))
    res = results[0]
    for r in results[1:]:
        res = res.unionByName(r)
    return res


def report_csv_exports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "reports")
    e = C.enriched(spark, base)
    reports = {
        "anomalies": TS.volume_anomalies(e),
        "rare_logs": G.rare_rows(e).select("message_id", "timestamp", "source", "message", "log_level"),
        "new_errors": G.regression_report(G.error_rows_by_period(e, C.split_lit())),
    }
    counts = []
    for name, df in reports.items():
        files.write_csv(df, f"{out}/{name}")
        back = files.read_csv_back(spark, f"{out}/{name}", df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows"))
    res = counts[0]
    for c in counts[1:]:
        res = res.unionByName(c)
    return res


def masked_log_export(spark: SparkSession, base: str, out: str | None = None, **params) -> DataFrame:
    """Filtered dashboard rows with personal data masked before anything is written."""
    out = out or run_dir(spark, "masked_export")
    p = dict(C.FILTER_DEFAULTS, **params)
    rows = C.global_filter(C.enriched(spark, base), **p).select(
        "message_id", "timestamp", "source", X.mask_pii("message").alias("message"), "log_level", "category")
    rows.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def metric_definition_delete(spark: SparkSession, base: str, name: str = "cpu_percent", out: str | None = None) -> DataFrame:
    """Delete the definition ``name`` and all samples without a definition; both tables are stored anew, the samples returned."""
    out = out or run_dir(spark, "metric_definition_delete")
    left = TB.table(spark, base, "metric_defs").where(~F.col("name").eqNullSafe(name))
    left.write.mode("overwrite").parquet(f"{out}/metric_defs.parquet")
    samples = ST.drop_orphan_samples(TB.table(spark, base, "metric_values"), TB.table(spark, out, "metric_defs"))
    samples.select("metric_id", "timestamp", "value").write.mode("overwrite").parquet(f"{out}/metric_values.parquet")
    return TB.table(spark, out, "metric_values")


def metric_history(spark: SparkSession, base: str, metric: str = "cpu_percent", days: int = 7, out: str | None = None) -> DataFrame:
    """Store the samples anew without those of deleted definitions, and return the last ``days`` of ``metric``.

    The days end with the newest sample, also if that one's definition is gone.
    """
    out = out or run_dir(spark, "metric_history")
    values, defs = TB.table(spark, base, "metric_values"), TB.table(spark, base, "metric_defs")
    ST.drop_orphan_samples(values, defs).write.mode("overwrite").parquet(f"{out}/metric_values.parquet")
    newest = values.agg(F.max("timestamp").alias("newest"))
    chosen = defs.where(F.col("name") == metric).select("metric_id")
    return (TB.table(spark, out, "metric_values").join(chosen, "metric_id", "left_semi").crossJoin(F.broadcast(newest))
            .where(F.col("timestamp") >= F.col("newest") - F.make_interval(days=F.lit(days)))
            .select("metric_id", "timestamp", "value").orderBy("timestamp"))


def analysis_cache_update(spark: SparkSession, base: str, out: str | None = None, clear: bool = False) -> DataFrame:
    """Save an analysis of every error message, rate those of repeated messages, and store the cache; ``clear`` empties it.

    A new analysis replaces the entry of the same message.
    """
    out = out or run_dir(spark, "analysis_cache")
    cache = TB.table(spark, base, "analysis_cache")
    view = log_view.stored(spark, base).where("message IS NOT NULL")
    errors = view.where(F.col("log_level").isin(P.CRITICAL_LEVELS)).groupBy("message").agg(F.max("timestamp").alias("cached_at"))
    new = errors.select(
        F.md5("message").alias("msg_hash"), F.col("message").alias("original_message"), F.concat(F.lit("Analysis: "), "message").alias("ai_response"),
        "cached_at", F.lit("System").alias("requested_by"), F.lit(0).alias("feedback_score"))
    entries = cache.dropDuplicates(["msg_hash"]).join(new.select("msg_hash"), "msg_hash", "left_anti").select(new.columns).union(new)
    repeated = view.groupBy(F.col("message").alias("original_message")).agg(F.lit(1).alias("rating"), F.count("*").alias("rows")).where("rows > 1")
    rated = entries.join(repeated, "original_message", "left").withColumn("feedback_score", F.coalesce("rating", "feedback_score").cast("int"))
    rated.select(new.columns).where(F.lit(not clear)).write.mode("overwrite").parquet(f"{out}/analysis_cache.parquet")
    return TB.table(spark, out, "analysis_cache")


def add_to_rollup(enriched: DataFrame, path: str) -> None:
    """Add whole days of arrival to the hourly rollup at ``path``.

    Each day of arrival has a part of its own, so a day that comes again replaces
    itself, and late rows reach their hour when the parts are summed.
    """
    hours = enriched.groupBy(F.to_date("received_at").alias("arrived"), F.date_trunc("hour", "timestamp").alias("hour_start"), "source", "log_level", "category").agg(
        F.count("*").alias("rows"), F.count("latency_ms").alias("latencies"), F.sum("latency_ms").alias("latency_sum_ms"), F.max("latency_ms").alias("latency_max_ms"))
    hours.write.partitionBy("arrived").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).groupBy("hour_start", "source", "log_level", "category").agg(
        *[F.sum(c).alias(c) for c in ("rows", "latencies", "latency_sum_ms")], F.max("latency_max_ms").alias("latency_max_ms"))


def hourly_log_rollup(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rows and latencies per hour, source, level and category, kept by day of arrival.

    Days before the newest stored one are complete, so only that day and later ones are read.
    """
    out = out or run_dir(spark, "hourly_rollup")
    rows, days = C.enriched(spark, base), [d for d in TB.numbered(spark, out, "arrived", number=str) if d[0].isdigit()]
    if days:
        rows = rows.where((F.col("received_at") >= F.lit(max(days)).cast("timestamp")) | F.col("received_at").isNull())
    add_to_rollup(rows, out)
    return read_rollup(spark, out)
