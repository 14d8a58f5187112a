"""Notices of the watchdog: one when an incident opens, one when it has been silent long enough.

Tasks first join the critical rows that they read to ranges of time, so the one task that
keeps the incidents sees few rows however large a burst is.  The incidents and the newest
event time are streaming state, kept in the checkpoint.  A late row may join two incidents or
lengthen one; then the notices that no longer hold are withdrawn or corrected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions import patterns as P
from loglens.operators import enrich as E
from loglens.operators.sessions import incidents_of_minutes
from loglens.session import run_dir
from loglens.sources import tables as TB
from loglens.streaming.jobs import WATERMARK, latest_by_key, run, upsert_writer

NOTICES = "opened_at timestamp, kind string, notice_time timestamp"


def join_ranges(first: np.ndarray, last: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of time as incidents: those at most ``gap`` apart are one."""
    order = np.argsort(first, kind="stable")
    first, reached = first[order], np.maximum.accumulate(last[order])
    opens = np.flatnonzero(np.r_[True, first[1:] - reached[:-1] > gap][:len(first)])
    return first[opens], reached[np.r_[opens[1:] - 1, len(first) - 1][:len(opens)]]


def critical_ranges(gap: int):
    """The function that shrinks rows to (scope, first, last, newest): ranges of critical times, and the newest time of all rows."""
    def shrink(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            if len(rows):
                times = rows.loc[rows["critical"], "time"].to_numpy(np.int64)
                first, last = join_ranges(times, times, gap)
                newest = rows["time"].max()
                # a range of no length at the newest time carries it where no row is critical
                yield pd.DataFrame({"scope": "all", "first": [*first, None], "last": [*last, None], "newest": newest}).astype(
                    {"first": "Int64", "last": "Int64", "newest": "int64"})
    return shrink


def notices_of(first: np.ndarray, last: np.ndarray, newest: int, gap: int) -> dict[tuple[int, str], int]:
    """The notices that incidents have at the time ``newest``."""
    opened = {(a, "alert"): a for a in first.tolist()}
    return opened | {(a, "resolved"): b + gap for a, b in zip(first.tolist(), last.tolist()) if newest > b + gap}


def follow_incidents(gap: int):
    """The function that brings the state of all incidents up to date and returns the notices that changed."""
    def follow(_, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        first, last, newest = (np.array(x, np.int64) for x in state.get) if state.exists else (np.empty(0, np.int64),) * 3
        rows = pd.concat(list(frames))
        before = notices_of(first, last, int(newest.max(initial=0)), gap)
        new = rows.dropna(subset=["first"])
        first, last = join_ranges(np.r_[first, new["first"].to_numpy(np.int64)], np.r_[last, new["last"].to_numpy(np.int64)], gap)
        newest = max([*newest.tolist(), int(rows["newest"].max())])
        now = notices_of(first, last, newest, gap)
        state.update((first.tolist(), last.tolist(), [newest]))
        changed = [(*k, now.get(k)) for k in {**before, **now} if before.get(k) != now.get(k)]
        times = pd.DataFrame(changed, columns=["opened_at", "kind", "notice_time"])
        yield times.assign(**{c: pd.to_datetime(times[c].astype("Int64"), unit="us", utc=True) for c in ("opened_at", "notice_time")})
    return follow


def watchdog_notices(spark: SparkSession, base: str, root: str | None = None, trigger: dict | None = None, gap_s: int = 600) -> DataFrame:
    """An 'alert' for every incident, and a 'resolved' notice once a row is more than ``gap_s`` newer than its last critical row.

    Incidents are runs of critical rows of all sources, each at most ``gap_s`` after the
    one before it.  Every batch writes the notices that it changed under its number, so
    a batch that runs again after a stop replaces its own; a withdrawn notice has no time.
    """
    root = root or run_dir(spark, "watchdog_notices")
    rows = TB.table_stream(spark, base, "log_rows", TB.LOG_ROW_SCHEMA).where("timestamp IS NOT NULL")
    # only messages with one of these words can have a critical level
    leveled = E.with_level(rows.select("timestamp", F.when(F.col("message").rlike(P.CRITICAL_TEXT), F.col("message")).alias("message")))
    times = leveled.select(F.unix_micros("timestamp").alias("time"), F.coalesce(F.col("log_level").isin(P.CRITICAL_LEVELS), F.lit(False)).alias("critical"))
    changed = times.mapInPandas(critical_ranges(gap_s * 1_000_000), "scope string, first long, last long, newest long").groupBy("scope").applyInPandasWithState(
        follow_incidents(gap_s * 1_000_000), NOTICES, "first array<long>, last array<long>, newest array<long>", "update", "NoTimeout")
    run(upsert_writer(changed, f"{root}/notices", f"{root}/checkpoint", "watchdog_notices"), trigger, f"{root}/progress")
    return latest_by_key(spark, f"{root}/notices", ["opened_at", "kind"]).where("notice_time IS NOT NULL")


WATCHDOG_SCHEMA = ("opened_at timestamp, resolved_at timestamp, rows long, alert_message_id string, "
                   "alert_source string, alert_body string")


def watchdog_alerts(spark, base, root=None, trigger=None, gap_s: int = 600):
    """Watchdog over the log stream: incidents of critical rows, alert body of the newest row.

    Rows that mention an error word are selected first (a cheap superset),
    then confirmed by the derived level.  The stream keeps one summary a minute of
    the critical rows of all sources, in the checkpoint and in the table ``minutes``,
    so a burst meets in no single task.  Minutes that are at most 600 s apart form an
    incident, which resolves 600 s after its last row.  Every micro-batch rewrites the
    table ``alerts`` with all open and resolved incidents, and a restart continues.
    Notices of opening and recovery go to a table of their own, ``notices``.
    """
    root = root or run_dir(spark, "watchdog")
    watchdog_notices(spark, base, f"{root}/notices", trigger, gap_s)
    rules = TB.load_category_rules(spark, base)
    # Cheap first pass; every row whose derived level is critical contains one of these words.
    suspicious = F.coalesce(F.col("message").rlike(P.CRITICAL_TEXT), F.lit(False))
    rows = TB.table_stream(spark, base, "log_rows", TB.LOG_ROW_SCHEMA).filter(F.col("timestamp").isNotNull() & suspicious)
    critical = E.enrich(rows.withWatermark("timestamp", WATERMARK), rules).filter(F.col("log_level").isin(P.CRITICAL_LEVELS))
    # copies are looked for among critical rows only, as a copy has the level of its row
    once = critical.select("message_id", "timestamp", "source", E.format_alert_body(critical).alias("body")).dropDuplicatesWithinWatermark(["message_id"])
    latest = F.max_by(F.struct("message_id", "source", "body"), F.struct("timestamp", "message_id"))
    minutes = (once.groupBy(F.window("timestamp", "1 minute").alias("w"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count(F.lit(1)).alias("_n"), latest.alias("_latest"))
               .select(F.col("w.start").alias("minute"), "_first", "_last", "_n", "_latest"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{root}/minutes/batch_id={batch_id}")
        incidents = incidents_of_minutes(latest_by_key(spark, f"{root}/minutes", ["minute"]), gap_s)
        incidents.withColumn("alert_body", F.col("_latest.body")).drop("_latest").write.mode("overwrite").parquet(f"{root}/alerts/batch_id={batch_id}")

    run(minutes.writeStream.outputMode("update").queryName("watchdog")
        .option("checkpointLocation", f"{root}/checkpoint").foreachBatch(write_batch), trigger,
        f"{root}/progress")
    last = max(TB.numbered(spark, f"{root}/alerts", "batch_id"), default=None)
    if last is None:
        return spark.createDataFrame([], WATCHDOG_SCHEMA).drop("alert_body")
    return spark.read.schema(WATCHDOG_SCHEMA).parquet(f"{root}/alerts/batch_id={last}").select(
        "opened_at", "resolved_at", "rows", "alert_message_id", "alert_source")
