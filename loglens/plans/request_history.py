"""Request latencies of hours, days and months from stored hourly summaries.

Each hour of requests is read once and kept as counts and a quantile sketch per method and
endpoint.  Longer periods merge the sketches of their hours and never read a request line.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import extract as XT
from loglens.session import run_dir
from loglens.sources import tables as T

HOURS = "method string, endpoint string, requests long, server_errors long, max_ms double, sketch binary, hour long"

#: Size of a sketch; with this one, ranks are off by well under one in a hundred.
SKETCH_SIZE = 1000


def unread(hours: list[int]) -> Column:
    """Whether ``logged_at`` lies in none of these hours (since 1970), as few ranges of time that the files can be skipped by."""
    keep = F.lit(True)
    start = None
    for hour, following in zip(hours, [*hours[1:], None]):
        start = hour if start is None else start
        if following != hour + 1:
            first, end = (F.lit(datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(hours=h)) for h in (start, hour + 1))
            keep, start = keep & ((F.col("logged_at") < first) | (F.col("logged_at") >= end)), None
    return keep


def add_hours(lines: DataFrame, root: str) -> None:
    """Store a summary of each hour that ``root`` has none of yet; the hours in ``lines`` have to be complete."""
    known = sorted(T.numbered(lines.sparkSession, root, "hour"))
    requests = XT.request_lines(lines.where(unread(known)))
    endpoint = F.regexp_replace(F.substring_index("path", "?", 1), "[0-9]+", "<NUM>")
    hours = requests.groupBy(F.expr("unix_seconds(logged_at) div 3600").alias("hour"), "method", endpoint.alias("endpoint")).agg(
        F.count("*").alias("requests"), F.count_if(F.col("status").between(500, 599)).alias("server_errors"), F.max("duration_ms").alias("max_ms"),
        F.kll_sketch_agg_double("duration_ms", SKETCH_SIZE).alias("sketch"))
    hours.hint("rebalance", "hour").write.partitionBy("hour").mode("append").parquet(root)


def periods(hours: DataFrame) -> DataFrame:
    """Requests and latencies per hour, day and month (UTC), method and endpoint from hourly summaries."""
    start = F.timestamp_seconds(F.col("hour") * 3600)
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, start).alias("period_start")) for g in ("hour", "day", "month")]))
    merged = hours.withColumn("period", grains).groupBy("period.grain", "period.period_start", "method", "endpoint").agg(
        F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"), F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}_ms") for q in (50, 95, 99)]
    return merged.select("grain", "period_start", "method", "endpoint", "requests", "server_errors", *quantiles, "max_ms")


def request_latency_history(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Bring the hourly summaries in ``root`` up to date with the request lines, and report all periods from them."""
    root = root or run_dir(spark, "request_hours")
    add_hours(T.table(spark, base, "access_lines"), root)
    return periods(spark.read.schema(HOURS).parquet(root))
