"""The hash-keyed log store: ingestion, retention, search, recent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import text as X

STORE_COLUMNS = ["log_hash", "timestamp", "source", "message", "ingested_at"]


def hashed_rows(rows: DataFrame) -> DataFrame:
    """Store form of exported rows: text fields as stored and md5(ts_text || source || message)."""
    ts_text = X.format_ts("timestamp", "NaT")
    src = F.coalesce("source", F.lit("nan"))
    msg = F.coalesce("message", F.lit("nan"))
    return rows.select(
        F.md5(F.concat(ts_text, src, msg).cast("binary")).alias("log_hash"),
        ts_text.alias("timestamp"), src.alias("source"), msg.alias("message"))


def day_of(ts_text: str) -> "F.Column":
    """The part of the store that a row belongs to: the day in its timestamp text, 'NaT' for unknown times."""
    return F.substring(ts_text, 1, 10)


def new_store_rows(rows: DataFrame, store: DataFrame) -> DataFrame:
    """One row per content hash not yet in the store (anti-join on log_hash)."""
    fresh = hashed_rows(rows).dropDuplicates(["log_hash"])
    return (fresh.join(store.select("log_hash"), "log_hash", "left_anti")
            .withColumn("ingested_at", F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")))


def with_parsed_time(store: DataFrame) -> DataFrame:
    return store.withColumn("_ts", X.parse_ts_text("timestamp"))


def retention(store: DataFrame, retention_days: int = 30, max_rows: int = 100_000,
              keep_rows: int = 50_000) -> DataFrame:
    """Rows within retention_days of the newest row; above max_rows only the keep_rows newest."""
    parsed = with_parsed_time(store).filter(F.col("_ts").isNotNull())
    newest = parsed.agg(F.max("_ts").alias("_max"))
    kept = parsed.crossJoin(F.broadcast(newest)).filter(
        F.col("_ts") >= F.col("_max") - F.make_interval(days=F.lit(retention_days)))
    from loglens.operators.topk import top_k
    n = kept.count()
    if n <= max_rows:
        return kept.select(*STORE_COLUMNS)
    keyed = kept.withColumn("_age", -F.unix_micros("_ts"))
    return top_k(keyed, "_age", keep_rows, [F.col("_age"), F.col("log_hash")]).select(*STORE_COLUMNS)


def search(store: DataFrame, query: str | None = None, source: str | None = None,
           start_date: str | None = None, end_date: str | None = None, limit: int = 10_000) -> DataFrame:
    """Store rows by exact source, case-insensitive regex and whole-day date range; newest first."""
    df = with_parsed_time(store)
    if source:
        df = df.filter(F.col("source") == source)
    if query:
        df = df.filter(F.col("message").rlike("(?i)" + query))
    if start_date or end_date:
        df = df.filter(F.col("_ts").isNotNull())
    if start_date:
        df = df.filter(F.col("_ts") >= F.to_timestamp(F.lit(start_date)))
    if end_date:
        df = df.filter(F.col("_ts") < F.to_timestamp(F.lit(end_date)) + F.make_interval(days=F.lit(1)))
    return (df.orderBy(F.col("_ts").desc_nulls_last(), F.col("log_hash")).limit(limit)
            .select("log_hash", "timestamp", "source", "message"))


def recent(store: DataFrame, limit: int = 50_000) -> DataFrame:
    """The newest ``limit`` rows (unknown times last, ties by log_hash)."""
    from loglens.operators.topk import top_k
    keyed = with_parsed_time(store).withColumn("_age", -F.unix_micros("_ts"))
    order = [F.col("_age").asc_nulls_last(), F.col("log_hash")]
    return top_k(keyed, "_age", limit, order).select(*STORE_COLUMNS)


def reconcile(rows: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct log hashes per day and source: exported, stored, in both, missing from the store, only in the store."""
    def hashes(df: DataFrame, stored: bool) -> DataFrame:
        return df.select("log_hash", F.struct(F.lit(stored).alias("stored"), F.substring("timestamp", 1, 10).alias("day"), "source").alias("seen"))
    # a hash that is stored counts where its stored row says
    found = hashes(hashed_rows(rows), False).union(hashes(store, True)).groupBy("log_hash").agg(
        F.max("seen").alias("seen"), F.bool_or(~F.col("seen.stored")).alias("exported"))
    exported, stored = F.col("exported"), F.col("seen.stored")
    return found.groupBy("seen.day", "seen.source").agg(
        F.count_if(exported).alias("exported"), F.count_if(stored).alias("stored"), F.count_if(exported & stored).alias("in_both"),
        F.count_if(exported & ~stored).alias("missing"), F.count_if(stored & ~exported).alias("extra"))


def drop_orphan_samples(values: DataFrame, defs: DataFrame) -> DataFrame:
    """Metric samples whose definition still exists (deleting a definition deletes its samples)."""
    return values.join(defs.select("metric_id"), "metric_id", "left_semi")
